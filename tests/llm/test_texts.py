"""Token counts, token files, byte-level BPE, fingerprints and mixing on texts made up for the tests."""

import base64
import gc
import os
import tracemalloc
import weakref
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from entitygraph.llm import byte_bpe, fingerprints, mixing, neighbours, pieces, token_files
from entitygraph.llm.token_counts import token_count

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXTS = [
    "Hello world, it's  two\n\n spaces.", None, "", " ", "a  b \n c<|endoftext|>x  <|endoftext|> \x1c!\x1c a",
    "日本語のテキスト、です。" * 40, "é I'm we'll 'S \t\t x\r\n\r\n y", "a" * 5000, "x_,y.z 3.14 ²³ ½", "same", "same",
    "word " * 3000 + "end",
]


@pytest.fixture(scope="module")
def docs(spark):
    # Extra columns with names that the operators use themselves.
    rows = [(i, text, "x", 1) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, size int")


def test_token_counts_and_files(spark, docs, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    wanted = [tokenizer.encode(text or "", add_special_tokens=False).ids for text in TEXTS]
    counted = docs.select("doc_id", token_count(F.col("text"), path)).orderBy("doc_id").collect()
    assert [n for _, n in counted] == list(map(len, wanted))

    folder = f"{spark.sparkContext.getCheckpointDir()}/tokens"
    token_files.write_token_files(docs, F.col("doc_id"), F.col("text"), path, 2, folder)
    rows = token_files.read_token_files(spark, folder).orderBy("doc_id").collect()
    starts = np.cumsum([0] + [len(ids) + 1 for ids in wanted])
    assert [row["start"] for row in rows] == starts[:-1].tolist()
    assert [np.frombuffer(row["ids"], "<u4").tolist() for row in rows] == [ids + [2] for ids in wanted]
    assert zlib.crc32(rows[0]["ids"]) == zlib.crc32(np.array(wanted[0] + [2], "<u4").tobytes())


def test_plain_pieces_go_straight_to_the_model(tokenizers_dir):
    with open(os.path.join(tokenizers_dir, "byte_bpe_50k.json"), "rb") as file:
        encoder = token_files.PieceEncoder(file.read())
    library, asked = encoder.tokenizer, []

    class Watched:
        def encode_batch_fast(self, pieces, **options):
            asked.extend(pieces)
            return library.encode_batch_fast(pieces, **options)

    encoder.tokenizer = Watched()
    letters = [f" a{chr(c)}b" for c in range(0x530) if chr(c).isalpha()]
    others = [" a1", " x\u00b2", " don't", "  two", "\n\nx", "<|endoftext|>", " \u0915\u0916", " "]
    plain = ["word", " word", "\n \u00c8ment\u00e9$$$", "\n", "\nEnd.", " wow!!", " (&", "", *letters]
    pieces = [*others[:4], *plain, *others[4:], "."]
    lengths, ids = encoder.encode_pieces(pieces)
    want = [e.ids for e in library.encode_batch(pieces, add_special_tokens=False)]
    assert lengths.tolist() == list(map(len, want))
    assert ids.tolist() == [i for piece in want for i in piece]
    assert asked == others


@pytest.mark.parametrize("width", [1, 5, 16, 17, 31])
def test_bit_packing_reads_any_stretch(width):
    ids = np.random.default_rng(width).integers(0, 2**width, 1000)
    packed = token_files.pack(ids, width)
    for start, stop in ((0, 1000), (0, 0), (63, 65), (64, 128), (777, 1000)):
        assert token_files.unpack(packed, width, start, stop).tolist() == ids[start:stop].tolist()


def test_byte_bpe_round_trip(docs, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    own = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = docs.select("doc_id", byte_bpe.encode(F.col("text"), path).alias("found"))
    rows = encoded.select("doc_id", "found", byte_bpe.decode(F.col("found"), path).alias("bytes")).orderBy("doc_id")
    for row, text in zip(rows.collect(), TEXTS):
        assert row["found"] == own.encode_ordinary(text or "")
        assert row["bytes"] == (text or "").encode()
    both = byte_bpe.encode_and_decode(docs, F.col("doc_id"), F.col("text"), path).orderBy("doc_id").collect()
    assert [(row["ids"], row["decoded"]) for row in both] == [(row["found"], row["bytes"]) for row in rows.collect()]


def test_arrays_are_decoded_in_parts(spark, docs, tokenizers_dir, monkeypatch):
    path = os.path.join(tokenizers_dir, "byte_bpe_multi_50k.tiktoken")
    monkeypatch.setattr(byte_bpe, "SLICE_IDS", 3)
    rows = spark.createDataFrame([([i] * n,) for i, n in enumerate((0, 2, 1, 9, 0, 4))] + [(None,)], "ids array<int>").coalesce(1)
    content = byte_bpe.parse_ranks(byte_bpe.read_ranks(path))
    found = rows.select("ids", byte_bpe.decode(F.col("ids"), path).alias("bytes")).collect()
    assert all(row["bytes"] == (None if row["ids"] is None else b"".join(content[i] for i in row["ids"])) for row in found)


def test_texts_of_a_column_become_strings_a_slice_at_a_time():
    column = pa.array([None, *(str(i % 10) * 100_000 for i in range(200))])
    tracemalloc.start()
    sizes = [sum(map(len, part)) for part in pieces.slices(column)]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sizes == [pieces.SLICE_CHARS] * 20
    assert peak < 4 * pieces.SLICE_CHARS


def test_a_model_goes_before_the_next_one_is_built():
    class Model:
        def __init__(self):
            self.table = pieces.PieceTable(lambda words: np.array(list(map(len, words))))
            self.table.number(["a few words"])

    first = weakref.ref(pieces.sole_model(Model))
    assert pieces.sole_model(Model) is first()

    def build(content):
        gc.collect()
        return first() is None

    assert pieces.sole_model(build, b"")


def test_fingerprints_estimate_similarity(spark):
    words = [f"w{i}" for i in range(60)]
    rows = [(0, " ".join(words * 2)), (1, " ".join(words * 2)), (2, " ".join(words[:30] * 2)), (3, "other"), (4, None), (5, "")]
    table = spark.createDataFrame(rows, "id long, text string")
    samples = fingerprints.sample_texts(table, ["id"], ["text"], 512)
    found = {row["id"]: row["text"] for row in samples.collect()}
    assert set(found) == {0, 1, 2, 3} and found[0] == found[1]
    near = lambda a, b: np.mean(np.equal(found[a], found[b]))
    assert abs(near(0, 2) - 0.5) < 0.1 and near(0, 3) == 0


def test_every_row_sees_the_next_one(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "ROWS_PER_RANGE", 3)
    ids = [i * i for i in range(40)] + [None, 9, 9]
    table = spark.createDataFrame([(i, f"t{n}") for n, i in enumerate(ids)], "id long, text string")
    ranges = neighbours.split_ranges(table, F.col("id"), F.col("text"))
    rows = ranges.rows.withColumn("next", ranges.follow(F.col("doc_id"))).where("not guest").collect()
    assert len(rows) == len(ids)
    after = {i: j for i, j in zip(sorted(set(ids) - {None}), sorted(set(ids) - {None})[1:])}
    assert all(row["next"] == after[row["doc_id"]] for row in rows if row["doc_id"] not in (9, None, 39 * 39))
    assert sorted(row["next"] for row in rows if row["doc_id"] == 9) == [9, 9, 16]


def test_mix_meets_targets(spark):
    rows = [(i, ("big", "b", None)[min(i % 5, 2)], "w " * (i % 37)) for i in range(900)] + [(None, "b", None), (5, "b", "")]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string")
    arguments = F.col("doc_id"), F.col("source"), F.col("text")
    found = mixing.mix(spark, table, *arguments).collect()
    again = mixing.mix(spark, table.repartition(5), *arguments).collect()
    assert Counter(found) == Counter(again) and len(found) == len(rows)
    taken, targets = Counter(), {row["source"]: row["target"] for row in found}
    for row in found:
        assert row["copies"] <= 2
        taken[row["source"]] += row["copies"] * row["size"]
    assert all(abs(taken[name] - target) < 40 for name, target in targets.items())
    repeated = mixing.repeat_documents(spark, table, *arguments)
    assert repeated.columns == table.columns and repeated.count() == sum(row["copies"] for row in found)


def test_tilts_match_a_search_by_halves(spark):
    draw = np.random.default_rng(2)
    sizes = [draw.geometric(0.01, 3000), np.append(draw.geometric(0.02, 500), 90_000), np.array([0, 0]), np.array([7]), np.array([3, 5])]
    ratios = [0.3, 0.6, 1.0, 2.0, 1.0]
    sizes, ratios = sizes + sizes[:2], ratios + [1.2, 1.97]
    rows = [(i, int(size), int(n)) for i, group in enumerate(sizes) for size, n in zip(*np.unique(group, return_counts=True))]
    sources = pd.DataFrame({"size": [group.sum() for group in sizes], "target": [r * group.sum() for r, group in zip(ratios, sizes)]})
    tilts = mixing.balance(spark.createDataFrame(rows, "number int, size long, n long"), sources, 2)
    for group, ratio, tilt in zip(sizes, ratios, tilts):
        low, high = -20.0, 1.0
        for _ in range(100):
            middle = (low + high) / 2
            words = (group * np.exp(np.minimum(middle * group, np.log(2)))).sum()
            low, high = (middle, high) if words < ratio * group.sum() else (low, middle)
        words = (group * np.exp(np.minimum(tilt * group, np.log(2)))).sum()
        assert words == pytest.approx(ratio * group.sum(), rel=1e-8)
        assert ratio == 2 or not group.any() or tilt == pytest.approx(high, rel=1e-6, abs=1e-12)


def test_mix_prefers_long_documents_when_a_source_grows(spark):
    rows = [(i, source, "w " * (10 + 90 * (i % 2))) for i in range(1000) for source in ("a", "b", "c")]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = mixing.mix(spark, table, F.col("doc_id"), F.col("source"), F.col("text"), growth=1.0).toPandas()
    mean = found.groupby(["source", "size"])["copies"].mean().to_dict()
    assert mean["a", 100] > mean["a", 10] > 1 and mean["c", 100] < mean["c", 10] < 1


def test_mix_makes_up_for_a_very_long_document(spark, monkeypatch):
    monkeypatch.setattr(mixing, "STRATUM", 50)
    rows = [(i, "a", "w " * (1 + i % 5)) for i in range(1000)] + [(1000, "a", "w " * 1001)]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = mixing.mix(spark, table, F.col("doc_id"), F.col("source"), F.col("text")).collect()
    assert len(found) == len(rows)
    assert abs(sum(row["copies"] * row["size"] for row in found) - found[0]["target"]) < 20


def test_targets_are_reshared():
    assert mixing.share_targets({"a": 10, "b": 100, None: 100}, 315, 2) == {"a": 20, "b": pytest.approx(590 / 3), None: pytest.approx(295 / 3)}
    assert mixing.share_targets({}, 0, 2) == {}
    assert mixing.share_targets({"a": 1}, 5, 2) == {"a": 2}
