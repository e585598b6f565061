"""Packed sequences compared with the ids of the tokenizer library, on texts made up for the tests."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from entitygraph.llm import packing
from entitygraph.session import new_scratch_dir

TEXTS = ["Hello world.", None, "", "one two three <|endoftext|>", "long " * 900, "same", "same", "日本語のテキスト"] * 3


@pytest.mark.parametrize(("length", "partitions"), [(16, 5), (64, 24), (100_000, 3)])
def test_sequences_hold_every_id_once(spark, tokenizers_dir, length, partitions):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    wanted = {i: tokenizer.encode(text or "", add_special_tokens=False).ids + [0] for i, text in enumerate(TEXTS)}
    table = spark.createDataFrame([(i, text, "x", 1) for i, text in enumerate(TEXTS)], "doc_id long, text string, ids string, shard int")
    sequences = packing.pack_documents(
        spark, table.repartition(partitions), F.col("doc_id"), F.col("text"), path, 0, length, new_scratch_dir(spark, "packed")
    )
    total = sum(map(len, wanted.values()))
    numbers = sorted((row["sequence_id"], len(row["ids"])) for row in sequences.collect())
    assert numbers == [(i, 4 * length) for i in range(-(-total // length))]
    pieces = packing.list_pieces(sequences).collect()
    ends = {}
    for row in sorted(pieces, key=lambda row: (row["sequence_id"], row["offset"])):
        assert row["offset"] == ends.get(row["sequence_id"], 0)
        ends[row["sequence_id"]] = row["offset"] + row["length"]
        assert row["doc_tokens"] == len(wanted[row["doc_id"]])
    for doc, ids in wanted.items():
        own = sorted((row for row in pieces if row["doc_id"] == doc), key=lambda row: row["start"])
        assert [row["start"] for row in own] == np.cumsum([0] + [row["length"] for row in own])[:-1].tolist()
        assert np.frombuffer(b"".join(row["ids"] for row in own), "<u4").tolist() == ids


def test_no_documents(spark, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    table = spark.createDataFrame([], "doc_id long, text string")
    sequences = packing.pack_documents(
        spark, table, F.col("doc_id"), F.col("text"), path, 0, 16, new_scratch_dir(spark, "packed")
    )
    assert packing.list_pieces(sequences).count() == 0
