"""Token counts of texts under a byte-level BPE vocabulary, without building the tokens.

Distinct pre-tokens lie side by side in one ragged array of symbols. In each
round every sequence applies its own lowest-ranked pair at all its places at
once; sequences that have no pair left leave the array, and the symbols that
survive are the tokens.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from entitygraph.llm.pieces import SPACED_WORDS, PieceTable, byte_characters, slices, sole_model, sum_by_text

#: The split pattern of byte-level BPE vocabularies of this family.
PRE_TOKENS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
NO_RANK = np.iinfo(np.int64).max


def special_strings(spec: dict) -> list[str]:
    """The strings of a tokenizer file's added tokens, which must each lie within one piece of text."""
    strings = [token["content"] for token in spec.get("added_tokens", [])]
    for string in strings:
        if SPACED_WORDS.findall(f"a{string}a") != [f"a{string}a"]:
            raise ValueError(f"the added token {string!r} would be cut in two")
    return strings


class RankMerger:
    """Counts what is left of pre-tokens after all merges of a tokenizer file."""

    def __init__(self, tokenizer_json: bytes) -> None:
        spec = json.loads(tokenizer_json)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        self.width = max(vocab.values()) + 1
        keys = np.array([vocab[a] * self.width + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.first = np.array([vocab[c] for c in byte_characters()], np.int64)
        specials = sorted(special_strings(spec), key=len, reverse=True)
        self.specials = regex.compile("|".join(map(regex.escape, specials))) if specials else None
        self.table = PieceTable(self.count_words)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(left), NO_RANK)
        keys = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], NO_RANK)

    def count(self, pre_tokens: list[bytes]) -> np.ndarray:
        """Tokens in each pre-token."""
        lengths = np.fromiter(map(len, pre_tokens), np.int64, len(pre_tokens))
        counts = np.zeros(len(pre_tokens), np.int64)
        symbols = self.first[np.frombuffer(b"".join(pre_tokens), np.uint8)]
        owner = np.repeat(np.arange(len(pre_tokens)), lengths)

        def ranks_at(places: np.ndarray) -> np.ndarray:
            after = np.minimum(places + 1, len(symbols) - 1)
            joined = (owner[places] == owner[after]) & (places != after)
            return np.where(joined, self.pair_ranks(symbols[places], symbols[after]), NO_RANK)

        ranks = ranks_at(np.arange(len(symbols)))
        while len(symbols):
            starts = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            sizes = np.diff(np.append(starts, len(symbols)))
            best = np.minimum.reduceat(ranks, starts)
            if (done := best == NO_RANK).any():
                counts[owner[starts[done]]] = sizes[done]
                stay = np.repeat(~done, sizes)
                symbols, owner, ranks = symbols[stay], owner[stay], ranks[stay]
                best, sizes = best[~done], sizes[~done]
                if not len(symbols):
                    break
            hits = np.flatnonzero(ranks == np.repeat(best, sizes))
            # A symbol belongs to one merge: in a run of overlapping pairs every other one counts.
            run = np.concatenate([[True], np.diff(hits) != 1])
            position = np.arange(len(hits))
            hits = hits[(position - np.maximum.accumulate(np.where(run, position, 0))) % 2 == 0]
            symbols[hits] = self.merged[ranks[hits]]
            stay = np.ones(len(symbols), bool)
            stay[hits + 1] = False
            symbols, owner, ranks = symbols[stay], owner[stay], ranks[stay]
            now = hits - np.arange(len(hits))
            touched = np.zeros(len(symbols), bool)
            touched[now] = touched[np.maximum(now - 1, 0)] = True
            changed = np.flatnonzero(touched)
            ranks[changed] = ranks_at(changed)
        return counts

    def count_words(self, words: list[str]) -> np.ndarray:
        """Tokens in each word with its leading white space; a special token's string is one."""
        pre_tokens: dict[str, int] = {}
        members, owners = [], []
        extra = np.zeros(len(words), np.int64)
        for i, word in enumerate(words):
            parts = [word]
            if self.specials and self.specials.search(word):
                parts = self.specials.split(word)
                extra[i] = len(parts) - 1
            for part in parts:
                for pre_token in PRE_TOKENS.findall(part):
                    members.append(pre_tokens.setdefault(pre_token, len(pre_tokens)))
                    owners.append(i)
        counts = self.count([p.encode() for p in pre_tokens])
        if members:
            extra += np.bincount(owners, counts[members], len(words)).astype(np.int64)
        return extra

    def count_texts(self, texts: list[str]) -> np.ndarray:
        numbers, lengths = self.table.number(texts)
        if not len(numbers):
            return np.zeros(len(lengths), np.int64)
        return sum_by_text(self.table.results[numbers], lengths)


def token_count(text: Column, tokenizer_path: str) -> Column:
    """The number of tokens of each text, as its tokenizer file gives them.

    The file is one of the tokenizers library with a byte-level BPE model; it
    is read here and travels with the plan. No begin, end or padding tokens
    are counted; the string of a special token inside a text counts as that
    one token. Null and empty texts have 0 tokens. Texts are counted whole.
    """
    with open(tokenizer_path, "rb") as file:
        tokenizer_json = file.read()

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = sole_model(RankMerger, tokenizer_json)
        for batch in batches:
            for part in slices(batch):
                yield pa.array(own.count_texts(part))

    return count(text)
