"""Packs documents into token sequences of one length: all ids in a row, cut at fixed places.

Two passes. The first encodes every document where it lies and writes the ids
with the total of each partition; a running sum over these totals gives every
document its place among all ids. The second cuts the ids into windows.
A window that lies within one task's documents is written whole; of the others each
task writes its part as a boundary record, and only those are shuffled to be joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entitygraph.llm.pieces import slices, sole_model
from entitygraph.llm.token_files import PieceEncoder

ID_BYTES = 4
#: Ids that one task gathers before it hands them on.
BATCH_IDS = 1 << 20
ENCODED = "shard int, place long, doc_id long, ids binary"
#: The ids of a window that one task has; a piece is a document's ids from ``start`` on, at ``offset`` in the window.
WINDOWS = (
    "sequence_id long, first long, ids binary, "
    "pieces array<struct<doc_id:long,start:long,length:long,offset:long,doc_tokens:long>>"
)


def encode_documents(docs: DataFrame, doc_id: Column, text: Column, tokenizer_path: str, end_id: int, path: str) -> None:
    """Writes each document's ids, the end id last, and their place in their partition."""
    with open(tokenizer_path, "rb") as file:
        tokenizer_json = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, place = sole_model(PieceEncoder, tokenizer_json), TaskContext.get().partitionId(), 0
        for batch in batches:
            row = 0
            for texts in slices(batch.column(1)):
                ids = [part.astype("<u4") for part in encoder.encode(texts, end_id)]
                places = [place, *accumulate(map(len, ids), initial=place)][1:]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(ids), shard, np.int32)),
                        pa.array(places[:-1], pa.int64()),
                        batch.column(0).slice(row, len(ids)),
                        pa.array([part.tobytes() for part in ids], pa.binary()),
                    ],
                    ["shard", "place", "doc_id", "ids"],
                )
                place, row = places[-1], row + len(ids)

    rows = docs.select(doc_id.cast("long").alias("doc_id"), text.alias("text"))
    rows.mapInArrow(encode, ENCODED).write.parquet(path)


class Windows:
    """Cuts documents that follow one another into windows of ``length`` ids."""

    def __init__(self, length: int) -> None:
        self.length = length
        self.end = -1
        self.ids: list[bytes] = []
        self.pieces: list[dict] = []

    def close(self) -> Iterator[dict]:
        """What is gathered of the current window."""
        if self.pieces:
            window, first = divmod(self.end - sum(p["length"] for p in self.pieces), self.length)
            yield {"sequence_id": window, "first": first, "ids": b"".join(self.ids), "pieces": self.pieces}
            self.ids, self.pieces = [], []

    def add(self, place: int, doc_id: int | None, ids: bytes) -> Iterator[dict]:
        """Takes a document whose first id has the given place among all ids; yields what it fills."""
        if place != self.end:
            yield from self.close()
            self.end = place
        start, size = 0, len(ids) // ID_BYTES
        while start < size:
            offset = self.end % self.length
            length = min(self.length - offset, size - start)
            piece = {"doc_id": doc_id, "start": start, "length": length, "offset": offset, "doc_tokens": size}
            self.pieces.append(piece)
            self.ids.append(ids[start * ID_BYTES : (start + length) * ID_BYTES])
            start += length
            self.end += length
            if offset + length == self.length:
                yield from self.close()


def pack_documents(
    spark: SparkSession,
    docs: DataFrame,
    doc_id: Column,
    text: Column,
    tokenizer_path: str,
    end_id: int,
    length: int,
    path: str,
) -> DataFrame:
    """Writes all documents as sequences of ``length`` ids below ``path`` and returns them.

    One row per sequence: sequence_id, ids (little-endian unsigned 32-bit
    integers) and the pieces of documents in it. No id is left out or repeated;
    only the last sequence is filled up, with the end id. Documents keep the
    order of the table; null and empty texts have the end id alone, repeated
    rows are packed as often as they occur, and an empty table gives no rows.
    """
    encode_documents(docs, doc_id, text, tokenizer_path, end_id, f"{path}/encoded")
    encoded = spark.read.schema(ENCODED).parquet(f"{path}/encoded")
    # One row per partition of the table.
    totals = encoded.groupBy("shard").agg(F.sum(F.octet_length("ids") / ID_BYTES).cast("long")).orderBy("shard").collect()
    before = dict(zip([shard for shard, _ in totals], accumulate((total for _, total in totals), initial=0)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows, rows = Windows(length), []
        for batch in batches:
            for shard, place, doc, ids in zip(*(column.to_pylist() for column in batch.columns)):
                for row in windows.add(before[shard] + place, doc, ids):
                    rows.append(row)
                    if len(rows) * length >= BATCH_IDS:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
        rows.extend(windows.close())
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    piece = pa.struct([(name, pa.int64()) for name in ("doc_id", "start", "length", "offset", "doc_tokens")])
    schema = pa.schema([
        ("sequence_id", pa.int64()), ("first", pa.int64()), ("ids", pa.binary()), ("pieces", pa.list_(piece)),
    ])
    whole = F.octet_length("ids") == length * ID_BYTES
    windows = encoded.mapInArrow(cut, WINDOWS).withColumn("whole", whole)
    windows.write.partitionBy("whole").parquet(f"{path}/windows")
    windows = spark.read.schema(f"{WINDOWS}, whole boolean").parquet(f"{path}/windows")

    parts = F.array_sort(F.collect_list(F.struct("first", "ids", "pieces")))
    joined = windows.where("not whole").groupBy("sequence_id").agg(parts.alias("parts"))
    ids = F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    filled = F.rpad(ids, F.lit(length * ID_BYTES), F.lit(int(end_id).to_bytes(ID_BYTES, "little")))
    joined = joined.select("sequence_id", filled.alias("ids"), F.flatten("parts.pieces").alias("pieces"))
    joined.write.parquet(f"{path}/joined")
    return windows.where("whole").select("sequence_id", "ids", "pieces").unionByName(
        spark.read.schema(joined.schema).parquet(f"{path}/joined")
    )


def list_pieces(sequences: DataFrame) -> DataFrame:
    """One row per piece of a document: its place in the document and in its sequence, and its ids."""
    pieces = sequences.select("sequence_id", F.col("ids").alias("all"), F.explode("pieces").alias("piece"))
    ids = F.substring("all", F.col("piece.offset").cast("int") * ID_BYTES + 1, F.col("piece.length").cast("int") * ID_BYTES)
    return pieces.select("sequence_id", "piece.*", ids.alias("ids"))
