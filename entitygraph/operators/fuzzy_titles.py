"""Titles that differ by one character, found by the keys that a deletion leaves.

If one character was inserted, the shorter title is the longer one with that
character left out. If one was replaced, both are equal once the character at its
place is left out. So every title gives a key per character, titles meet where
keys are equal, and what meets is verified. Keys and titles move as hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What a key stands for besides the place of a replaced character: the whole title of the one or the other side.
WHOLE_LEFT, WHOLE_RIGHT = -1, -2


def deletion_keys(title: Column, whole: int, other: int) -> Column:
    """The keys of a title as an array of hashes; `whole` marks this side's whole titles, `other` the other side's."""
    places = F.when(F.length(title) > 0, F.sequence(F.lit(1), F.length(title))).otherwise(F.array().cast("array<int>"))

    def without(place: Column) -> Column:
        left = F.concat(F.substring(title, F.lit(1), place - 1), F.substring(title, place + 1, F.length(title)))
        return F.array(F.xxhash64(left, place), F.xxhash64(left, F.lit(other)))

    return F.array_distinct(F.concat(F.array(F.xxhash64(title, F.lit(whole))), F.flatten(F.transform(places, without))))


def one_character_apart(left: DataFrame, right: DataFrame) -> DataFrame:
    """All pairs of a ``title`` in `left` and one in `right` that one inserted, removed or replaced character makes equal.

    Both sides hold distinct titles and are read twice. Characters are code
    points; nothing is normalised. Returns title and other_title.
    """
    keyed = lambda side, code, *kinds: side.select(
        F.xxhash64("title").alias(code), F.explode(deletion_keys(F.col("title"), *kinds)).alias("key")
    )
    met = keyed(left, "_a", WHOLE_LEFT, WHOLE_RIGHT).join(keyed(right, "_b", WHOLE_RIGHT, WHOLE_LEFT), "key")
    named = lambda side, code, name: side.select(F.xxhash64("title").alias(code), F.col("title").alias(name))
    return (
        met.select("_a", "_b").distinct()
        .join(named(left, "_a", "title"), "_a")
        .join(named(right, "_b", "other_title"), "_b")
        .filter(F.levenshtein("title", "other_title", 1) == 1)
        .select("title", "other_title")
    )


def fuzzy_title_matches(missing: DataFrame, index: DataFrame) -> DataFrame:
    """Page titles that may be meant by items whose title no page has: line_id, id, title, page_title, wid.

    `missing` has the item lines (line_id, id, title) and `index` one wid per page title.
    """
    pairs = one_character_apart(missing.select("title").distinct(), index.select("title"))
    named = pairs.join(index.select(F.col("title").alias("other_title"), "wid"), "other_title")
    return missing.join(named, "title").select("line_id", "id", "title", F.col("other_title").alias("page_title"), "wid")
