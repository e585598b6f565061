"""Aligned tokens compared with a walk over the libraries' own tokens, on texts made up for the tests."""

import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from entitygraph.llm import alignment
from entitygraph.llm.token_counts import byte_characters
from entitygraph.session import new_scratch_dir

TEXTS = [
    "Hello world, it's  two\n\n spaces.", None, "", " ", "a  b \n c<|endoftext|>x  <s> </s><0x41> \x1c!\x1c a", "▁ not given back",
    "日本語のテキスト、です。 café naïve", "if (x) {\r\n  y();\r\n}\r\n", "\r", "x \r y\t  z  \x85", "same words", "same words", "𝔘 🙂🙂 ½",
    "unbelievable tokenization " * 500, "x" * 3000, "end ",
]


@pytest.fixture(scope="module")
def files(tokenizers_dir):
    return [os.path.join(tokenizers_dir, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def walk(files):
    """(tokens of a, tokens of b, groups) of each text, each token as (id, end)."""
    a_model, b_model = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a_model.encode_special_tokens = True
    byte = {letter: value for value, letter in enumerate(byte_characters())}
    for text in TEXTS:
        a_ids, b_ids = a_model.encode(f" {text}", add_special_tokens=False).ids, b_model.encode(text or "")
        a = [(i, bytes(byte[c] for c in a_model.id_to_token(i))) for i in a_ids]
        piece = lambda i: bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i) else b_model.id_to_piece(i).replace("▁", " ").encode()
        b = [(i, piece(i)) for i in b_ids]
        if not text or any(b"".join(t for _, t in own) != f" {text}".encode() for own in (a, b)):
            yield [], [], []
            continue
        a, b = ([(i, int(end)) for (i, _), end in zip(own, np.cumsum([len(t) for _, t in own]))] for own in (a, b))
        shared = sorted({end for _, end in a} & {end for _, end in b})
        groups = [[[i for i, end in own if low < end <= high] for own in (a, b)] for low, high in zip([0, *shared], shared)]
        yield a, b, groups


def test_alignment(spark, files):
    wanted = list(walk(files))
    assert not wanted[5][0] and wanted[4][0]
    counts = Counter((a[-1], b[-1]) for _, _, groups in wanted for a, b in groups)
    highest = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    table = spark.createDataFrame([(i, text, "x") for i, text in enumerate(TEXTS)], "doc_id long, text string, links string")
    path = new_scratch_dir(spark, "aligned")
    alignment.align_documents(table, F.col("doc_id"), F.col("text"), *files).write.parquet(path)
    for row in alignment.score_links(spark, spark.read.parquet(path), "doc_id").collect():
        a, b, groups = wanted[row["doc_id"]]
        assert (row["n_a"], row["n_b"], row["n_groups"]) == (len(a), len(b), len(groups))
        assert row["groups"] == ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)
        links = [(a[-1], b[-1]) for a, b in groups]
        assert row["n_links"] == len(links) and row["count_sum"] == sum(counts[link] for link in links)
        assert row["n_best"] == sum(counts[link] == highest[link[1]] for link in links)


def test_no_documents(spark, files):
    path = new_scratch_dir(spark, "aligned")
    empty = spark.createDataFrame([], "doc_id long, text string")
    alignment.align_documents(empty, F.col("doc_id"), F.col("text"), *files).write.parquet(path)
    assert alignment.score_links(spark, spark.read.parquet(path), "doc_id").count() == 0


def test_galloping_finds_shared_ends():
    numbers = np.random.default_rng(1)
    for size in (1, 5, 300):
        a = np.unique(np.append(numbers.integers(1, 2000, size), 2000))
        b = np.unique(np.append(numbers.integers(1, 2000, 900), 2000))
        in_a, in_b = alignment.common_ends(a, b, np.zeros(len(a), int), np.zeros(len(b), int))
        assert a[in_a].tolist() == b[in_b].tolist() == np.intersect1d(a, b).tolist()
