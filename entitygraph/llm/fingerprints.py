"""Fingerprints of texts by consistent weighted sampling, in DataFrame functions only.

A text is a set of words weighted by their counts. Each of K samples picks one
(word, weight step) of it, with gamma-distributed random numbers that depend on
the word and the sample alone. Two texts pick the same one with a probability
equal to their generalised Jaccard similarity, so the share of equal samples
estimates it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 64
BLOCK = 8
SEPARATORS = r"[^\p{L}\p{M}\p{N}]+"


def uniform(bits: str, upper: bool) -> str:
    """A number above 0 and below 1 from one half of a 64-bit hash, in SQL."""
    half = f"shiftrightunsigned({bits}, 32)" if upper else f"({bits} & 4294967295)"
    return f"(({half} + 0.5D) / 4294967296D)"


def sample_texts(rows: DataFrame, keys: list[str], texts: list[str], samples: int = SAMPLES) -> DataFrame:
    """The samples of each text column of each row, as arrays of doubles under the columns' names.

    ``keys`` must identify a row. If the rows are already distributed by some
    of the keys, nothing is shuffled again. Words are compared in lower case,
    without punctuation. Null texts and texts without words pick nothing: their
    samples are null, and a row without any words is left out.
    """
    counts = [f"n{i}" for i in range(len(texts))]
    variants = F.explode(F.array(*[F.struct(F.col(t).alias("text"), F.lit(i).alias("i")) for i, t in enumerate(texts)]))
    words = (
        rows.select(*keys, variants.alias("v"))
        .select(*keys, F.col("v.i").alias("i"), F.explode(F.split(F.lower("v.text"), SEPARATORS)).alias("word"))
        .where("word != ''")
    )
    terms = words.groupBy(*keys, "word").agg(*[F.count_if(F.col("i") == i).alias(n) for i, n in enumerate(counts)])
    weights = [F.when(F.col(n) > 0, F.ln(n)).alias(n) for n in counts]
    # The samples are drawn in blocks, a row for each: generated code stays small enough to be compiled.
    # Each step is a projection of its own, so that no hash or logarithm is computed twice.
    every = range(BLOCK)
    kept = [*keys, "block", *counts]
    blocks = F.explode(F.sequence(F.lit(0), F.lit(-(-samples // BLOCK) - 1))).alias("block")
    hashes = [f"xxhash64(word, block, {3 * k + i}) AS {name}{k}" for k in every for i, name in enumerate("rcb")]
    drawn = terms.select(*keys, *weights, F.xxhash64("word").alias("word"), blocks).selectExpr(*kept, *hashes)
    gamma = lambda bits: f"-ln({uniform(bits, True)} * {uniform(bits, False)})"
    numbers = [
        column
        for k in every
        for column in (f"{gamma(f'r{k}')} AS r{k}", f"ln({gamma(f'c{k}')}) AS c{k}", f"{uniform(f'b{k}', True)} AS b{k}")
    ]
    # The logarithm of a word's rank in each sample; the word with the smallest one is picked.
    ranks = [f"min(c{k} - r{k} * (floor({n} / r{k} + b{k}) + 1 - b{k})) AS {n}_{k}" for n in counts for k in every]
    picked = drawn.selectExpr(*kept, *numbers).groupBy(*keys, "block").agg(*map(F.expr, ranks))
    arrays = [f"if({n}_0 IS NULL, NULL, struct(block, array({', '.join(f'{n}_{k}' for k in every)}))) AS {n}" for n in counts]
    blocks = picked.selectExpr(*keys, *arrays).groupBy(*keys).agg(*[F.sort_array(F.collect_list(n)).alias(n) for n in counts])
    joined = [f"if(size({n}) = 0, NULL, flatten({n}.col2)) AS {text}" for n, text in zip(counts, texts)]
    return blocks.selectExpr(*keys, *joined)


def fingerprint(samples: Column) -> Column:
    """A text's samples as a string of 4 hexadecimal digits each; empty for a text without words."""
    digits = F.transform(samples, lambda value: F.lpad(F.hex(F.pmod(F.xxhash64(value), F.lit(65536))), 4, "0"))
    return F.coalesce(F.array_join(digits, ""), F.lit(""))


def likeness(left: Column, right: Column) -> Column:
    """The share of equal samples, from 0 to 1; two texts without words are alike."""
    equal = F.size(F.filter(F.zip_with(left, right, lambda a, b: a == b), lambda same: same))
    both = left.isNotNull() & right.isNotNull()
    return F.when(both, equal / F.size(left)).otherwise((left.isNull() & right.isNull()).cast("double"))
