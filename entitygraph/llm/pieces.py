"""Numbered text pieces: work on distinct words once, on whole columns of texts in numpy.

Natural text repeats its words, so per-word results (token ids, hashes,
language scores) are computed once for each distinct piece and then gathered
for every occurrence. Memory stays bounded: a numbering that has grown too
large is started afresh between slices of texts, and a process that turns to
another kind of work gives up the model and the numbering of the one before.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa

#: Pieces that any pre-tokenizer of this family handles separately: each opens with its white space
#: and ends before white space, or, after letters and digits only, before a full stop or comma.
#: White space is Unicode's White_Space; Python's ``\s`` also holds U+001C to U+001F.
SPACED_WORDS = re.compile(
    r"[^\S\x1c-\x1f]*+[^\W_]++(?=[., \n])|[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+"
)
#: Distinct pieces, and characters in them, after which a numbering is started afresh.
MAX_PIECES = 300_000
MAX_CHARS = 10_000_000
#: Characters of text that are worked on at once.
SLICE_CHARS = 1_000_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class Numbering(dict):
    """Numbers pieces in the order of their first appearance and lists the new ones."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, piece: str) -> int:
        number = self[piece] = len(self)
        self.new.append(piece)
        return number


class PieceTable:
    """Results per distinct piece, in arrays that grow with the numbering.

    ``resolve`` gets the pieces not seen before and returns one array whose
    first axis follows them, or (lengths, values) where results are ragged.
    """

    #: The only table of this process that holds results.
    current: PieceTable | None = None

    def __init__(
        self,
        resolve: Callable[[list[str]], np.ndarray | tuple[np.ndarray, np.ndarray]],
        split: Callable[[str], list[str]] = SPACED_WORDS.findall,
    ) -> None:
        self.resolve = resolve
        self.split = split
        self.clear()

    def clear(self) -> None:
        self.numbers = Numbering()
        self.chars = 0
        self.results: np.ndarray | None = None
        self.offsets = np.zeros(1, np.int64)

    def number(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """The piece numbers of all texts in a row, and how many belong to each text."""
        if PieceTable.current is not self:
            if PieceTable.current is not None:
                PieceTable.current.clear()
            PieceTable.current = self
        if len(self.numbers) > MAX_PIECES or self.chars > MAX_CHARS:
            self.clear()
        look_up, split = self.numbers.__getitem__, self.split
        found = [np.fromiter(map(look_up, pieces), np.int64, len(pieces)) for pieces in map(split, texts)]
        if new := self.numbers.new:
            self.numbers.new = []
            self.chars += sum(map(len, new))
            self.add(self.resolve(new))
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return (np.concatenate(found) if found else np.zeros(0, np.int64)), lengths

    def add(self, results: np.ndarray | tuple[np.ndarray, np.ndarray]) -> None:
        if isinstance(results, tuple):
            lengths, results = results
            self.offsets = np.concatenate([self.offsets, self.offsets[-1] + np.cumsum(lengths)])
        self.results = results if self.results is None else np.concatenate([self.results, results])

    def ragged(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values of all numbered pieces in a row, and how many belong to each piece."""
        if not len(numbers):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return gather(self.offsets, self.results, numbers)


#: The model of this process, by what it was built from.
models: dict[tuple[Any, ...], Any] = {}


def sole_model(build: Callable[..., Any], *files: bytes) -> Any:
    """``build(*files)``, kept until the process asks for another model.

    Python workers are reused from stage to stage, so a model that stayed
    would add to the memory of every later stage. It goes before the next one
    is built.
    """
    key = (build, *files)
    if key not in models:
        models.clear()
        if PieceTable.current is not None:
            PieceTable.current.clear()
            PieceTable.current = None
        models[key] = build(*files)
    return models[key]


def gather(offsets: np.ndarray, values: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenates ``values[offsets[r]:offsets[r + 1]]`` for every r in rows; also their lengths."""
    lengths = offsets[rows + 1] - offsets[rows]
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    places = np.repeat(offsets[rows] - (ends - lengths), lengths)
    places += np.arange(total)
    return values[places], lengths


def sum_by_text(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sums of consecutive stretches of ``values`` with the given lengths; 0 for empty ones."""
    sums = np.zeros((len(lengths), *values.shape[1:]), values.dtype)
    full = lengths > 0
    if full.any():
        sums[full] = np.add.reduceat(values, (np.cumsum(lengths) - lengths)[full], axis=0)
    return sums


def slices(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in order (null as empty), in lists of about SLICE_CHARS characters.

    A column of long texts takes far more memory as Python strings, so only
    those of one list exist at a time.
    """
    part, size = [], 0
    for value in texts:
        text = value.as_py() or ""
        part.append(text)
        size += len(text)
        if size >= SLICE_CHARS:
            yield part
            part, size = [], 0
    if part:
        yield part
