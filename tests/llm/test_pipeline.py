"""Stages of the corpus pipeline on documents made up for the tests."""

import base64

import numpy as np
import pytest

import corpus_pipeline
from entitygraph.llm import byte_bpe


def test_documents_stay_if_none_is_labelled(spark):
    texts = ["some words", "日本語", None, "", "12 !"]
    docs = spark.createDataFrame([(i, text, None, "a") for i, text in enumerate(texts)], "doc_id long, text string, lang string, source string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((row["doc_id"], row["lang"]) for row in kept.collect()) == [(0, "und"), (1, "und")]


def test_token_ids_must_decode_to_the_text(spark, tmp_path, monkeypatch):
    # A vocabulary made up for the test: it lacks most bytes, so that some texts cannot be encoded.
    ranks = b"".join(base64.b64encode(token) + b" %d\n" % rank for rank, token in enumerate([b"a", b"b", b"ab"]))
    (tmp_path / "byte_bpe_multi_50k.tiktoken").write_bytes(ranks)
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    encode = lambda *texts: corpus_pipeline.encode_texts(
        spark, spark.createDataFrame([(1, t, "en", "a") for t in texts], "doc_id long, text string, lang string, source string"), ""
    ).collect()
    assert sorted(row["ids"] for row in encode("aba", None, "")) == [[], [], [2, 0]]
    with pytest.raises(Exception, match="IndexError"):
        encode("aba", "abc")
    with pytest.raises(ValueError, match="do not decode"):
        byte_bpe.check_decoded(ranks, ["ab", "a"], np.array([2, 1]), np.array([1, 1]))
