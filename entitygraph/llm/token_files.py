"""Token ids of documents in bit-packed blocks that numpy can read at any place.

A token file is a Parquet table with one row per block. A block holds the ids
of whole documents one after another, each id in as few bits as the
vocabulary needs, with the documents' ids and offsets and its own place in the
shard beside them. 64 ids
fill a whole number of 64-bit words, so packing and unpacking are a few array
operations and any stretch of ids can be read without the rest. Shards follow
the order of the document ids, and so do the blocks in a shard.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from entitygraph.llm.pieces import PieceTable, byte_characters, gather, slices, sole_model

LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))
#: Pieces of a line end, a word and punctuation, each of which byte-level pre-tokenizers leave whole.
#: Only letters of Latin, Greek, Cyrillic and their neighbours: of later scripts, libraries with other
#: versions of Unicode know different ones. Apostrophes are left out, since they open short forms.
PLAIN_WORD = re.compile(f" ?[{LETTERS}]+")
PLAIN_PIECE = re.compile(rf"(\n)?( ?[{LETTERS}]+)?( ?[!-&(-/:-@\[-`{{-~]+)?")
GROUP = 64
#: Ids after which a block is closed; a longer document still lies in one block.
BLOCK_IDS = 1 << 20
BLOCKS = (
    "shard int, first long, width int, n_ids long, doc_ids array<bigint>, offsets array<bigint>, packed binary"
)
#: Ids of a document as little-endian unsigned 32-bit integers.
DOCUMENTS = "doc_id long, shard int, place long, ids binary"


def bit_width(vocabulary: int) -> int:
    """The fewest bits that hold every id of a vocabulary of this size."""
    return max(1, (vocabulary - 1).bit_length())


def pack(ids: np.ndarray, width: int) -> bytes:
    """The ids in ``width`` bits each; the last group of 64 is filled up with zeros."""
    columns = np.zeros((-(-len(ids) // GROUP), GROUP), np.uint64)
    columns.reshape(-1)[: len(ids)] = ids
    words = np.zeros((len(columns), width), np.uint64)
    for i in range(GROUP):
        word, shift = divmod(i * width, 64)
        words[:, word] |= columns[:, i] << np.uint64(shift)
        if shift + width > 64:
            words[:, word + 1] |= columns[:, i] >> np.uint64(64 - shift)
    return words.astype("<u8").tobytes()


def unpack(packed: bytes, width: int, start: int, stop: int) -> np.ndarray:
    """The ids from ``start`` up to ``stop``; only their groups are read."""
    first, last = start // GROUP, -(-stop // GROUP)
    words = np.frombuffer(packed, "<u8", (last - first) * width, first * width * 8).reshape(-1, width)
    ids = np.empty((len(words), GROUP), np.uint32)
    mask = np.uint64((1 << width) - 1)
    for i in range(GROUP):
        word, shift = divmod(i * width, 64)
        column = words[:, word] >> np.uint64(shift)
        if shift + width > 64:
            column = column | words[:, word + 1] << np.uint64(64 - shift)
        ids[:, i] = column & mask
    return ids.reshape(-1)[start - first * GROUP : stop - first * GROUP]


class PieceEncoder:
    """Encodes texts with a tokenizer of the tokenizers library, each distinct piece once.

    Plain pieces go straight to the tokenizer's model if all that comes before it
    is to split them and to spell their bytes; that takes a third of the time.
    """

    def __init__(self, tokenizer_json: bytes) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self.width = bit_width(self.tokenizer.get_vocab_size())
        self.model = self.tokenizer.model if self.only_splits_and_spells() else None
        self.characters = np.array([ord(c) for c in byte_characters()], "<u4")
        self.table = PieceTable(self.encode_pieces)

    def only_splits_and_spells(self) -> bool:
        """Whether the parts of plain pieces reach the model whole, as characters that stand for their bytes."""
        split, added = self.tokenizer.pre_tokenizer, self.tokenizer.get_added_tokens_decoder().values()
        return (
            self.tokenizer.normalizer is None
            and isinstance(split, ByteLevel)
            and split.use_regex
            and not split.add_prefix_space
            and not any(PLAIN_PIECE.fullmatch(token.content.strip()) for token in added)
        )

    def spell(self, parts: list[str]) -> list[str]:
        """The parts with a printable character for each byte."""
        # A byte that UTF-8 never has stands between the parts.
        joined = np.frombuffer(b"\xff".join(map(str.encode, parts)), np.uint8)
        return self.characters[joined].tobytes().decode("utf-32-le").split(chr(self.characters[0xFF]))

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each piece has, and the ids of all in a row."""
        parts: list[str] = []
        others: list[str] = []
        # Where each piece's parts end in ``parts``; -1 for the others.
        ends = []
        for piece in pieces:
            if self.model and PLAIN_WORD.fullmatch(piece):
                parts.append(piece)
                ends.append(len(parts))
            elif self.model and (match := PLAIN_PIECE.fullmatch(piece)):
                parts.extend(filter(None, match.groups()))
                ends.append(len(parts))
            else:
                others.append(piece)
                ends.append(-1)
        ids: list[int] = []
        sizes = [0]
        for part in self.spell(parts) if parts else []:
            for token in self.model.tokenize(part):
                ids.append(token.id)
            sizes.append(len(ids))
        rows = np.array(ends, np.int64)
        plain = rows >= 0
        offsets = [0, *np.array(sizes)[rows[plain]]]
        for encoding in self.tokenizer.encode_batch_fast(others, add_special_tokens=False):
            ids.extend(encoding.ids)
            offsets.append(len(ids))
        # The others come last so far.
        rows[plain], rows[~plain] = np.arange(plain.sum()), np.arange(plain.sum(), len(rows))
        values, lengths = gather(np.array(offsets), np.array(ids, np.int32), rows)
        return lengths, values

    def encode(self, texts: list[str], end_id: int) -> Iterator[np.ndarray]:
        """The ids of each text, followed by the end id."""
        numbers, words = self.table.number(texts)
        ids, sizes = self.table.ragged(numbers)
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(words)])]
        for start, stop in zip(ends[:-1], ends[1:]):
            yield np.append(ids[start:stop], end_id)


def write_token_files(
    docs: DataFrame, doc_id: Column, text: Column, tokenizer_path: str, end_id: int, path: str
) -> None:
    """Encodes whole texts and writes them as token files in ascending order of the document ids.

    Null texts count as empty: only the end id is written for them. Documents
    that share an id follow the hash of their texts; null ids come first. The
    tokenizer must be one whose pre-tokens end before white space (byte-level
    BPE), since each distinct piece of text is encoded once.
    """
    with open(tokenizer_path, "rb") as file:
        tokenizer_json = file.read()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = sole_model(PieceEncoder, tokenizer_json), TaskContext.get().partitionId()
        doc_ids: list[int | None] = []
        parts: list[np.ndarray] = []
        first = size = 0

        def close() -> pa.RecordBatch:
            offsets = [0, *accumulate(map(len, parts))]
            row = {
                "shard": shard, "first": first, "width": encoder.width, "n_ids": size,
                "doc_ids": doc_ids, "offsets": offsets, "packed": pack(np.concatenate(parts), encoder.width),
            }
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            ids = iter(batch.column(0).to_pylist())
            for texts in slices(batch.column(1)):
                for encoded in encoder.encode(texts, end_id):
                    doc_ids.append(next(ids))
                    parts.append(encoded)
                    size += len(encoded)
                    if size >= BLOCK_IDS:
                        yield close()
                        doc_ids, parts, first, size = [], [], first + size, 0
        if parts:
            yield close()

    schema = pa.schema([
        ("shard", pa.int32()), ("first", pa.int64()), ("width", pa.int32()), ("n_ids", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int64())), ("packed", pa.binary()),
    ])
    rows = docs.select(doc_id.cast("long").alias("doc_id"), text.alias("text"))
    ordered = [F.col("doc_id"), F.xxhash64("text")]
    ranges = rows.repartitionByRange(*ordered).sortWithinPartitions(*ordered)
    ranges.mapInArrow(blocks, BLOCKS).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: its id, its place among all ids (``start``) and its ids.

    ``ids`` are little-endian unsigned 32-bit integers, as numpy's ``<u4``.
    """
    files = spark.read.schema(BLOCKS).parquet(path)
    # One row per shard, so as many as tasks that wrote: their sums give each shard's place.
    sizes = files.groupBy("shard").agg(F.sum("n_ids").alias("n_ids")).orderBy("shard").collect()
    before = [0, *accumulate(row["n_ids"] for row in sizes)]
    shards = spark.createDataFrame(
        [(row["shard"], start) for row, start in zip(sizes, before)], "shard int, before long"
    )

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                offsets = np.array(row["offsets"], np.int64)
                ids = unpack(row["packed"], row["width"], 0, int(offsets[-1])).astype("<u4")
                n = len(row["doc_ids"])
                buffers = [None, pa.py_buffer((offsets * 4).astype(np.int32)), pa.py_buffer(ids)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(np.full(n, row["shard"], np.int32)),
                        pa.array(row["first"] + offsets[:-1]),
                        pa.Array.from_buffers(pa.binary(), n, buffers),
                    ],
                    ["doc_id", "shard", "place", "ids"],
                )

    read = files.mapInArrow(documents, DOCUMENTS).join(F.broadcast(shards), "shard")
    return read.select("doc_id", (F.col("before") + F.col("place")).alias("start"), "ids")
