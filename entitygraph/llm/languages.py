"""Language identification by words first, then by ever shorter character n-grams.

A word seen in training counts with its frequency in each language. A word
that was not seen is judged by its longest character n-grams that were: from
``MAX_GRAM`` characters down to single ones. The text's language is the one
with the best mean over its words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entitygraph.llm.pieces import PieceTable, slices, sole_model, sum_by_text

UNKNOWN = "und"
MAX_GRAM = 5
#: Letters only, in lower case.
WORDS = regex.compile(r"\p{L}+")
#: The model of a corpus without labels.
NOTHING_LEARNED = b""
#: Added to the rarest term's negative log frequency for terms that a language lacks.
PENALTY = 1.0


def train(
    docs: DataFrame,
    text: Column,
    lang: Column,
    docs_per_language: int = 2000,
    max_words: int = 50_000,
    max_grams: int = 100_000,
) -> bytes:
    """Fits a model on labelled texts: log frequencies of words and n-grams by language.

    Rows without text or language are left out, and copies of a text count
    once per language. Per language, about ``docs_per_language`` different
    texts are drawn by the hash of the text, or all if there are fewer. The model
    keeps the ``max_words`` words and ``max_grams`` n-grams with the highest
    share in any language, so its size has a bound however large the corpus.
    Without any labelled text it is ``NOTHING_LEARNED``.
    """
    labelled = docs.select(text.alias("text"), lang.alias("lang")).dropna()
    # Counted by hash, so that no texts are shuffled.
    counted = labelled.groupBy("lang").agg(F.countDistinct(F.xxhash64("text")).alias("n"))
    sizes = {row["lang"]: row["n"] for row in counted.collect()}
    if not sizes:
        return NOTHING_LEARNED
    share = F.create_map(*[F.lit(v) for name, n in sizes.items() for v in (name, docs_per_language / n)])
    drawn = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000
    words = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))
    terms = labelled.where(drawn).distinct().select("lang", words.alias("term"))
    counts = terms.groupBy("lang", "term").agg(F.count("*").alias("n"))
    padded = F.concat(F.lit(" "), F.col("term"), F.lit(" "))
    grams = F.expr(
        f"flatten(transform(sequence(1, {MAX_GRAM}), k -> "
        "transform(sequence(1, greatest(length(padded) - k + 1, 1)), i -> substring(padded, i, k))))"
    )
    gram_counts = (
        counts.select("lang", "n", padded.alias("padded"))
        .select("lang", "n", F.explode(grams).alias("term"))
        .groupBy("lang", "term")
        .agg(F.sum("n").alias("n"))
    )
    languages = sorted(sizes)
    sink = pa.BufferOutputStream()
    for terms in (frequent_terms(counts, languages, max_words), frequent_terms(gram_counts, languages, max_grams)):
        with pa.ipc.new_stream(sink, terms.schema) as stream:
            stream.write_table(terms)
    return sink.getvalue().to_pybytes()


def frequent_terms(counts: DataFrame, languages: list[str], most: int) -> pa.Table:
    """Each term's negative log share, a column per language, for the terms with the highest share in any.

    The terms stay in Arrow's columns all the way, which take a fraction of the memory of rows.
    """
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    # One row per language.
    shares = counts.join(F.broadcast(totals), "lang")
    share = F.col("n") / F.col("total")
    by_language = [
        F.coalesce(F.max(F.when(F.col("lang") == name, share)), F.lit(0.0)).alias(f"share_{i}")
        for i, name in enumerate(languages)
    ]
    terms = shares.groupBy("term").agg(F.max(share).alias("best"), *by_language)
    found = terms.orderBy(F.desc("best"), "term").limit(most).drop("best").toArrow()
    columns = [column.to_numpy() for column in found.columns[1:]]
    least = min((column[column > 0].min() for column in columns if column.any()), default=1.0)
    floor = PENALTY - math.log10(least)
    scores = [np.round(-np.log10(column, where=column > 0, out=np.full(len(column), -floor)), 4) for column in columns]
    return pa.table([found.column(0), *map(pa.array, scores)], names=["term", *languages])


def scores_by_term(terms: pa.Table) -> dict[str, np.ndarray]:
    return dict(zip(terms.column(0).to_pylist(), np.column_stack([c.to_numpy() for c in terms.columns[1:]])))


class Classifier:
    """Scores texts by a trained model; the results of distinct words are kept."""

    def __init__(self, model: bytes) -> None:
        self.languages: list[str] = []
        self.words: dict[str, np.ndarray] = {}
        self.grams: dict[str, np.ndarray] = {}
        if model != NOTHING_LEARNED:
            source = pa.BufferReader(model)
            words, grams = (pa.ipc.open_stream(source).read_all() for _ in range(2))
            self.languages = words.column_names[1:]
            self.words, self.grams = scores_by_term(words), scores_by_term(grams)
        self.table = PieceTable(self.score_words, WORDS.findall)

    def score_words(self, words: list[str]) -> np.ndarray:
        """A row per word: its negative log frequency in each language; zeros if nothing of it is known."""
        return np.array([self.score(word) for word in words]).reshape(len(words), len(self.languages))

    def score(self, word: str) -> np.ndarray:
        if (known := self.words.get(word)) is not None:
            return known
        padded = f" {word} "
        for size in range(min(MAX_GRAM, len(padded)), 0, -1):
            grams = (self.grams.get(padded[i : i + size]) for i in range(len(padded) - size + 1))
            if seen := [scores for scores in grams if scores is not None]:
                return np.mean(seen, axis=0)
        return np.zeros(len(self.languages))

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        numbers, lengths = self.table.number(text.lower() for text in texts)
        if not self.languages or not len(numbers):
            return [UNKNOWN] * len(lengths), np.zeros(len(lengths))
        means = sum_by_text(self.table.results[numbers], lengths) / np.maximum(lengths, 1)[:, None]
        odds = 10 ** (means.min(axis=1, keepdims=True) - means)
        best = odds.argmax(axis=1)
        found = lengths > 0
        names = [self.languages[i] if some else UNKNOWN for i, some in zip(best, found)]
        return names, np.where(found, 1 / odds.sum(axis=1), 0.0)


def identify(text: Column, model: bytes) -> Column:
    """The language of each whole text as a struct (lang, score).

    ``score`` is the language's share among all, from 0 to 1, by the mean
    over the words. Null texts and texts without letters give ``und`` and 0,
    as do all texts if the model was trained on no rows. Of languages that fit
    equally well, the first by name is given.
    """

    @F.arrow_udf("lang string, score double")
    def identify_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = sole_model(Classifier, model)
        for batch in batches:
            for part in slices(batch):
                names, scores = own.predict(part)
                yield pa.StructArray.from_arrays([pa.array(names), pa.array(scores)], ["lang", "score"])

    return identify_batches(text)
