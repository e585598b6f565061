"""Filters addresses by many wildcard rules at once, with one bit per rule character.

All rules lie side by side in rows of 64-bit words. One step of the automaton
reads the next character of every address of a batch and moves the bits of
all rules together, so the cost follows the addresses' lengths and the number
of words, not the number of rules.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
RESULT = "rule string, verdict string"


@dataclass(frozen=True)
class Rule:
    """A host with all its subdomains, a prefix of the path, and what to do with it.

    ``*`` in the path stands for any run of characters.
    """

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty for null or where no ``://`` is."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


class WildcardAutomaton:
    """Shift-And over bytes for patterns in which ``*`` keeps a state alive.

    A pattern is a list of (byte, loops): after matching up to a byte, the
    state stays for as long as the bytes read are in ``loops``. A pattern
    matches as soon as its last byte is read.
    """

    def __init__(self, rules: Sequence[Rule]) -> None:
        any_byte = np.ones(256, bool)
        in_host = any_byte.copy()
        in_host[ord("/")] = False
        patterns = [self.states(rule, in_host, any_byte) for rule in rules]
        size = sum(map(len, patterns))
        self.words = max(1, -(-size // 64))
        steps = np.zeros((256, self.words * 64), bool)
        loops = np.zeros((256, self.words * 64), bool)
        first = np.zeros(self.words * 64, bool)
        self.last = np.zeros(len(rules), np.int64)
        at = 0
        for i, pattern in enumerate(patterns):
            first[at] = True
            for byte, staying in pattern:
                steps[byte, at] = True
                if staying is not None:
                    loops[:, at] = staying
                at += 1
            self.last[i] = at - 1
        self.steps, self.loops, self.first = map(self.pack, (steps, loops, first))
        final = np.zeros(self.words * 64, bool)
        final[self.last] = True
        self.final = self.pack(final)

    @staticmethod
    def states(rule: Rule, in_host: np.ndarray, any_byte: np.ndarray) -> list[list]:
        """One state per byte of ``.``, the subdomains (none or more), ``.host``, ``/`` and the path."""
        states = [[ord("."), in_host], *([byte, None] for byte in f".{rule.host}/".encode())]
        for byte in rule.path.encode():
            if byte == ord("*"):
                states[-1][1] = any_byte
            else:
                states.append([byte, None])
        return states

    @staticmethod
    def pack(bits: np.ndarray) -> np.ndarray:
        return np.packbits(bits, axis=-1, bitorder="little").view("<u8")

    def matches(self, addresses: list[bytes]) -> np.ndarray:
        """For each address and rule, whether the rule fits a prefix of the address."""
        lengths = np.fromiter(map(len, addresses), np.int64, len(addresses))
        order = np.argsort(-lengths, kind="stable")
        text = np.frombuffer(b"".join(addresses), np.uint8)
        starts = (np.cumsum(lengths) - lengths)[order]
        lengths = lengths[order]
        state = np.zeros((len(addresses), self.words), np.uint64)
        found = np.zeros_like(state)
        one, top = np.uint64(1), np.uint64(63)
        for step in range(int(lengths[0]) if len(lengths) else 0):
            live = int(np.searchsorted(-lengths, -step, side="left"))
            now = state[:live]
            if step and not now.any():
                break
            moved = now << one
            moved[:, 1:] |= now[:, :-1] >> top
            # A pattern's first state is entered at the start of the address only.
            moved &= ~self.first
            if step == 0:
                moved |= self.first
            byte = text[starts[:live] + step]
            state[:live] = (moved & self.steps[byte]) | (now & self.loops[byte])
            found[:live] |= state[:live] & self.final
        hits = np.zeros((len(addresses), len(self.last)), bool)
        hits[order] = (found[:, self.last // 64] >> (self.last % 64).astype(np.uint64)) & one
        return hits


def judge_url(host: Column, path: Column, rules: Sequence[Rule], default: str = ALLOW) -> Column:
    """The longest rule that fits an address, and its verdict, as a struct (rule, verdict).

    A rule fits its host and every subdomain of it if the path starts with
    the rule's path. Of rules of equal length the earlier one wins. Where no
    rule fits, the rule is null and the verdict ``default``. Null hosts and
    paths count as empty; addresses are read whole.
    """
    ranked = sorted(rules, key=lambda rule: -len(rule.name))

    @F.pandas_udf(RESULT)
    def judge(canonical: pd.Series) -> pd.DataFrame:
        hits = WildcardAutomaton(ranked).matches([address.encode() for address in canonical])
        names = np.array([rule.name for rule in ranked] + [None], object)
        verdicts = np.array([rule.verdict for rule in ranked] + [default], object)
        best = np.where(hits.any(axis=1), hits.argmax(axis=1), len(ranked)) if len(ranked) else np.zeros(len(hits), int)
        return pd.DataFrame({"rule": names[best], "verdict": verdicts[best]})

    # Canonical form: the host stands between ".." and a "/" of its own, as it does in the patterns.
    return judge(F.concat(F.lit(".."), F.coalesce(host, F.lit("")), F.lit("/"), F.coalesce(path, F.lit(""))))
