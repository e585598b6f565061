"""Aligns the tokens that two tokenizers give the same text.

Both tokenizers' tokens end at certain bytes of the text. Ends that they share
cut the text into groups, the smallest stretches that both tokenise on their
own. The shorter list of ends is looked up in the longer one by galloping:
steps of doubling length from a place known to lie before, then a binary search
in the last step. How far the rank moved in each list says which tokens a group has.

The first tokenizer is a byte-level BPE file, the second a sentencepiece model.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb2
from tokenizers import Tokenizer

from entitygraph.llm.pieces import PieceTable, gather, slices, sole_model, sum_by_text
from entitygraph.llm.token_counts import byte_characters
from entitygraph.session import new_scratch_dir

#: A text in pieces that each end before a space that follows another sign; no token spans such a place.
#: White space is Unicode's White_Space, as in `entitygraph.llm.pieces`.
BEFORE_SPACES = re.compile(
    r"[^\S\x1c-\x1f]*+[\S\x1c-\x1f]++(?:[^\S\x1c-\x1f ][^\S\x1c-\x1f]*+[\S\x1c-\x1f]++)*+(?:[^\S\x1c-\x1f ][^\S\x1c-\x1f]*+)?"
    r"|[^\S\x1c-\x1f]+"
)
SPACE = "▁"
#: Linked id pairs that are broadcast at most; more are joined over a shuffle.
BROADCAST_PAIRS = 1_000_000
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, groups string, links array<struct<a:int,b:int,times:long>>"


def gallop(wanted: np.ndarray, ends: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The first place in the ascending ``ends``, from ``start`` on, whose value is not below the one wanted."""
    last = len(ends) - 1
    low, step = start - 1, np.ones(len(wanted), np.int64)
    ahead = np.flatnonzero(ends[np.minimum(start, last)] < wanted)
    while len(ahead):
        low[ahead] += step[ahead]
        step[ahead] *= 2
        ahead = ahead[ends[np.minimum(low[ahead] + step[ahead], last)] < wanted[ahead]]
    high = np.minimum(low + step, last)
    while len(open_ := np.flatnonzero(high - low > 1)):
        middle = (low[open_] + high[open_]) // 2
        below = ends[middle] < wanted[open_]
        low[open_[below]], high[open_[~below]] = middle[below], middle[~below]
    return high


def common_ends(a: np.ndarray, b: np.ndarray, a_start: np.ndarray, b_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ranks in ``a`` and in ``b`` of the ends that both have.

    ``a_start`` has, for each end in ``a``, a rank in ``b`` that is not behind
    it, and ``b_start`` the same for ``b``.
    """
    if len(a) > len(b):
        return common_ends(b, a, b_start, a_start)[::-1]
    found = gallop(a, b, a_start) if len(a) else np.zeros(0, np.int64)
    ranks = np.flatnonzero(b[found] == a)
    return ranks, found[ranks]


class AlignmentTable(PieceTable):
    """The alignment of each distinct piece of text; its ragged results are the linked id pairs."""

    def __init__(self, tokenizer_json: bytes, model: bytes) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        spec = model_pb2.ModelProto.FromString(model)
        # Both get the space before the text as part of the text.
        spec.normalizer_spec.add_dummy_prefix = False
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=spec.SerializeToString())
        byte = {letter: value for value, letter in enumerate(byte_characters())}
        entries = [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]
        self.a_bytes = self.join([bytes(byte.get(letter, 0) for letter in entry) for entry in entries])
        kinds = model_pb2.ModelProto.SentencePiece
        self.b_bytes = self.join([
            bytes([int(p.piece[3:5], 16)]) if p.type == kinds.BYTE else p.piece.replace(SPACE, " ").encode()
            for p in spec.pieces
        ])
        spans = any(SPACE in p.piece.lstrip(SPACE) for p in spec.pieces if p.type != kinds.CONTROL)
        rewrites = spec.normalizer_spec.precompiled_charsmap or spec.normalizer_spec.remove_extra_whitespaces
        super().__init__(self.align, (lambda text: [text]) if spans or rewrites else BEFORE_SPACES.findall)

    @staticmethod
    def join(tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        offsets = np.concatenate([[0], np.cumsum([len(token) for token in tokens])]).astype(np.int64)
        return offsets, np.frombuffer(b"".join(tokens), np.uint8)

    def clear(self) -> None:
        super().clear()
        self.texts: list[str] = []
        self.sizes = np.zeros((0, 3), np.int64)
        self.differ = np.zeros(0, bool)

    def encode(self, pieces: list[str], own: list[list[int]], token_bytes: tuple) -> tuple[list, np.ndarray]:
        """The ids of each piece, and whether their bytes are the piece's."""
        flat = np.fromiter((i for ids in own for i in ids), np.int64)
        joined, sizes = gather(*token_bytes, flat)
        lengths = np.fromiter(map(len, own), np.int64, len(own))
        ends = np.cumsum(sum_by_text(sizes, lengths)).tolist()
        content = joined.tobytes()
        same = [content[i:j] == piece.encode() for i, j, piece in zip([0, *ends], ends, pieces)]
        return own, np.array(same, bool)

    def align(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The linked pairs of each piece, as one number with the id of a in the upper half."""
        a = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        b = self.pieces.encode(pieces, num_threads=1)
        (a, a_same), (b, b_same) = self.encode(pieces, a, self.a_bytes), self.encode(pieces, b, self.b_bytes)
        same = a_same & b_same
        a, b = ([ids if good else [] for ids, good in zip(own, same)] for own in (a, b))
        n_a, n_b = (np.fromiter(map(len, own), np.int64, len(own)) for own in (a, b))
        a_ids, b_ids = (np.fromiter((i for ids in own for i in ids), np.int64) for own in (a, b))
        a_first, b_first = np.cumsum(n_a) - n_a, np.cumsum(n_b) - n_b
        a_ends, b_ends = (np.cumsum(np.diff(o)[ids]) for (o, _), ids in ((self.a_bytes, a_ids), (self.b_bytes, b_ids)))
        in_a, in_b = common_ends(a_ends, b_ends, np.repeat(b_first, n_a), np.repeat(a_first, n_b))
        owner = np.repeat(np.arange(len(pieces)), n_a)[in_a]
        n_groups = np.bincount(owner, minlength=len(pieces))
        self.texts += self.write_groups(a_ids, b_ids, in_a + 1, in_b + 1, n_groups)
        self.sizes = np.concatenate([self.sizes, np.stack([n_a, n_b, n_groups], axis=1)])
        self.differ = np.concatenate([self.differ, ~same])
        return n_groups, a_ids[in_a] << 32 | b_ids[in_b]

    @staticmethod
    def write_groups(a: np.ndarray, b: np.ndarray, a_cuts: np.ndarray, b_cuts: np.ndarray, counts: np.ndarray) -> list[str]:
        """The groups of each piece as text."""
        a, b = list(map(str, a.tolist())), list(map(str, b.tolist()))
        a_cuts, b_cuts = [0, *a_cuts.tolist()], [0, *b_cuts.tolist()]
        groups = [
            f"{','.join(a[i:j])}|{','.join(b[k:m])}"
            for i, j, k, m in zip(a_cuts, a_cuts[1:], b_cuts, b_cuts[1:])
        ]
        ends = np.cumsum(counts).tolist()
        return [";".join(groups[i:j]) for i, j in zip([0, *ends], ends)]

    def align_texts(self, texts: list[str]) -> list[pa.Array]:
        """The columns of `ALIGNED` after the first, for whole texts."""
        numbers, words = self.number([f" {text}" if text else "" for text in texts])
        good = sum_by_text(self.differ[numbers].astype(np.int64), words) == 0
        sizes = sum_by_text(self.sizes[numbers], words) * good[:, None]
        ends = np.cumsum(words).tolist()
        listed = numbers.tolist()
        groups = [
            ";".join(map(self.texts.__getitem__, listed[i:j])) if ok else ""
            for i, j, ok in zip([0, *ends], ends, good.tolist())
        ]
        pairs, lengths = self.ragged(numbers)
        owner = np.repeat(np.repeat(np.arange(len(texts)), words), lengths)
        pairs, owner = pairs[good[owner]], owner[good[owner]]
        # A text's links, each distinct pair once.
        order = np.lexsort((pairs, owner))
        pairs, owner = pairs[order], owner[order]
        first = np.flatnonzero(np.diff(pairs, prepend=-1).astype(bool) | np.diff(owner, prepend=-1).astype(bool))
        times = np.diff(first, append=len(pairs))
        offsets = np.searchsorted(owner[first], np.arange(len(texts) + 1))
        a, b = (pa.array(half.astype(np.int32)) for half in (pairs[first] >> 32, pairs[first] & 0xFFFFFFFF))
        links = pa.StructArray.from_arrays([a, b, pa.array(times)], ["a", "b", "times"])
        return [
            *(pa.array(sizes[:, i]) for i in range(3)),
            pa.array(groups, pa.string()),
            pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), links),
        ]


def align_documents(docs: DataFrame, doc_id: Column, text: Column, tokenizer_path: str, model_path: str) -> DataFrame:
    """The alignment of a byte-level BPE tokenizer (a) with a sentencepiece model (b) on whole texts.

    Both tokenise the text with a space before it, without special tokens. One row per document:
    doc_id, n_a, n_b and n_groups, the numbers of tokens and groups; groups, as
    ``a1,a2|b1;a3|b2,b3`` with the ids of both; links, how often each
    pair of tokens ends a group together. A text that is null, empty, or that a
    tokenizer does not give back byte by byte has no tokens.
    """
    with open(tokenizer_path, "rb") as tokenizer, open(model_path, "rb") as model:
        files = tokenizer.read(), model.read()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = sole_model(AlignmentTable, *files)
        names = ["doc_id", "n_a", "n_b", "n_groups", "groups", "links"]
        for batch in batches:
            row = 0
            for texts in slices(batch.column(1)):
                columns = [batch.column(0).slice(row, len(texts)), *table.align_texts(texts)]
                yield pa.RecordBatch.from_arrays(columns, names)
                row += len(texts)

    return docs.select(doc_id.cast("long").alias("doc_id"), text.alias("text")).mapInArrow(align, ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in all texts: a, b, count; best if no pair with this b has more."""
    links = aligned.select(F.explode("links").alias("link"))
    counts = links.groupBy("link.a", "link.b").agg(F.sum("link.times").alias("count"))
    return counts.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("b")))


def score_links(spark: SparkSession, aligned: DataFrame, row: str) -> DataFrame:
    """Adds how usual each document's links are in the corpus: n_links, n_best and count_sum.

    ``n_best`` counts the links whose pair is the most frequent one of its b id,
    ties included, and ``count_sum`` adds up the frequencies of all links.
    ``aligned`` is read several times, so it must be a stored table, with a
    column named by ``row`` that has a value of its own in each row.
    """
    path = new_scratch_dir(spark, "linked-pairs")
    pair_counts(aligned).write.parquet(path)
    counts = spark.read.parquet(path)
    if counts.count() <= BROADCAST_PAIRS:
        counts = F.broadcast(counts)
    links = aligned.select(row, F.explode("links").alias("link")).select(row, "link.*").join(counts, ["a", "b"])
    scores = links.groupBy(row).agg(
        F.sum("times").alias("n_links"),
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("count")).alias("count_sum"),
    )
    return aligned.join(scores, row, "left").fillna(0, ["n_links", "n_best", "count_sum"])
