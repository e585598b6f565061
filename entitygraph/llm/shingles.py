"""Word shingles as weighted sets, their BagMinHash signatures and their exact overlap.

BagMinHash treats a shingle that occurs c times as the weight levels 1 to c.
Every level sends points to the signature's places at random times; a place
keeps its earliest point, and two texts agree on it with a probability equal to
their weighted Jaccard similarity. Levels are drawn in blocks that double in
size (1, 2, 3-4, 5-8, ...): a block is one Poisson process whose points choose
their level, so a shingle costs the logarithm of its count, and a process is
left as soon as its next point comes too late to matter.
"""

from __future__ import annotations

import re

import numpy as np
import xxhash

from entitygraph.llm.pieces import PieceTable, sole_model

WORDS = re.compile(r"[^\W_]+")
SHINGLE = 5
BANDS, ROWS = 20, 5
PLACES = BANDS * ROWS
#: Occurrences that are compared in one matrix product.
COLUMNS = 8192
#: Odd multipliers of a 64-bit mixing function and of positions in a shingle.
MIX_1, MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix(bits: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all others."""
    bits = (bits ^ (bits >> np.uint64(30))) * MIX_1
    bits = (bits ^ (bits >> np.uint64(27))) * MIX_2
    return bits ^ (bits >> np.uint64(31))


def hash_words(words: list[str]) -> np.ndarray:
    return np.fromiter((xxhash.xxh3_64_intdigest(word) for word in words), np.uint64, len(words))


def word_table() -> PieceTable:
    """The hashes of distinct words."""
    return PieceTable(hash_words, WORDS.findall)


def weighted_shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: the text's number, a hash of 48 bits, and the count; sorted.

    Case and punctuation make no difference. A text of one to four words is
    one shingle; a text without words has none. At most 65,536 texts at once.
    """
    table = sole_model(word_table)
    numbers, lengths = table.number(text.lower() for text in texts)
    if not len(numbers):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    words = table.results[numbers]
    ends = np.cumsum(lengths)
    text = np.repeat(np.arange(len(texts)), lengths)
    # Up to five words from each place, but none of the next text.
    left = ends[text] - np.arange(len(words))
    sums = np.zeros(len(words), np.uint64)
    for i in range(SHINGLE):
        following = np.zeros_like(words)
        following[: len(words) - i] = words[i:]
        sums = sums * GOLDEN + np.where(left > i, following, np.uint64(i))
    opens = (left >= SHINGLE) | (np.arange(len(words)) == (ends - lengths)[text])
    keys = (text[opens].astype(np.uint64) << np.uint64(48)) | (mix(sums[opens]) >> np.uint64(16))
    keys.sort()
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    counts = np.diff(np.append(starts, len(keys)))
    keys = keys[starts]
    return (keys >> np.uint64(48)).astype(np.int64), keys & np.uint64((1 << 48) - 1), counts


def signatures(n_texts: int, text: np.ndarray, shingle: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The time of the earliest point at each place, a row per text; infinite for texts without shingles."""
    earliest = np.full(n_texts * PLACES, np.inf)
    blocks = np.ceil(np.log2(count)).astype(np.int64) + 1
    owner = np.repeat(np.arange(len(count)), blocks)
    block = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    # Block 0 is level 1; block b > 0 holds the 2^(b-1) levels above 2^(b-1).
    levels = 2.0 ** np.maximum(block - 1, 0)
    below = np.where(block > 0, levels, 0)
    text, most = text[owner], count[owner]
    state = mix(shingle[owner] + (block.astype(np.uint64) + np.uint64(1)) * GOLDEN)
    time = np.zeros(len(owner))
    while len(state):
        state = state + GOLDEN
        bits, more = mix(state), mix(state ^ MIX_1)
        time = time - np.log((bits >> np.uint64(11)).astype(np.float64) * 2.0**-53 + 2.0**-54) / (levels * PLACES)
        place = text * PLACES + (more % np.uint64(PLACES)).astype(np.int64)
        level = below + np.floor((more >> np.uint64(32)).astype(np.float64) * 2.0**-32 * levels) + 1
        counts = level <= most
        np.minimum.at(earliest, place[counts], time[counts])
        live = time < earliest.reshape(-1, PLACES).max(axis=1)[text]
        state, time, text, most, levels, below = (x[live] for x in (state, time, text, most, levels, below))
    return earliest.reshape(-1, PLACES)


def band_keys(texts: list[str]) -> np.ndarray:
    """One 64-bit key per band and text: texts that agree on all places of a band share its key.

    At a similarity of 0.8, two texts share no key once in 2,900 pairs.
    """
    earliest = signatures(len(texts), *weighted_shingles(texts)).view(np.uint64).reshape(-1, BANDS, ROWS)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), earliest.shape[:2])
    for i in range(ROWS):
        keys = mix(keys * GOLDEN + earliest[:, :, i])
    return keys.view(np.int64)


def similarities(left: list[str], right: list[str]) -> np.ndarray:
    """The weighted Jaccard similarity of the shingles of each pair of texts; 0 if neither has words."""
    (a, a_shingle, a_count), (b, b_shingle, b_count) = weighted_shingles(left), weighted_shingles(right)
    size = np.bincount(a, a_count, len(left)) + np.bincount(b, b_count, len(left))
    if not len(a) or not len(b):
        return np.zeros(len(left))
    a_key = (a.astype(np.uint64) << np.uint64(48)) | a_shingle
    b_key = (b.astype(np.uint64) << np.uint64(48)) | b_shingle
    at = np.minimum(np.searchsorted(a_key, b_key), len(a_key) - 1)
    same = a_key[at] == b_key
    shared = np.bincount(b[same], np.minimum(a_count[at], b_count)[same], len(left))
    return shared / np.maximum(size - shared, 1)


def overlaps(texts: list[str]) -> np.ndarray:
    """The weighted Jaccard similarity of every two of some hundred texts."""
    text, shingle, count = weighted_shingles(texts)
    sizes = np.bincount(text, count, len(texts))
    # An occurrence is a column: the first of a shingle, its second, and so on.
    text, shingle = np.repeat(text, count), np.repeat(shingle, count)
    level = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    column = mix(shingle + level.astype(np.uint64) * GOLDEN)
    order = np.argsort(column, kind="stable")
    text, column = text[order], column[order]
    starts = np.flatnonzero(np.concatenate([[True], column[1:] != column[:-1]]))[: len(column)]
    found = np.diff(np.append(starts, len(column)))
    number = np.repeat(np.cumsum(found > 1) - 1, found)
    twice = np.repeat(found > 1, found)
    text, number = text[twice], number[twice]
    shared = np.zeros((len(texts), len(texts)), np.float32)
    for first in range(0, int(number[-1]) + 1 if len(number) else 0, COLUMNS):
        low, high = np.searchsorted(number, [first, first + COLUMNS])
        held = np.zeros((len(texts), COLUMNS), np.float32)
        held[text[low:high], number[low:high] - first] = 1
        shared += held @ held.T
    return shared / np.maximum(sizes[:, None] + sizes - shared, 1)
