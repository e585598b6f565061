"""Prepares a corpus of documents for training, in stages that are written one after another.

Documents without a recognisable language go, one document of each group of
near-duplicates stays, sources are mixed to their target weights, and what is
left is encoded, and decoded to see that nothing is lost. Each stage reads what
the one before it has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entitygraph.llm import byte_bpe, languages, mixing, near_duplicates
from entitygraph.llm.jobs import tokenizer_file
from entitygraph.session import new_scratch_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents in which no language is found; lang becomes the language found.

    If no document is labelled, there are no languages to tell apart: all
    documents with letters stay, and lang becomes ``und``.
    """
    model = languages.train(docs, F.col("text"), F.col("lang"))
    if model == languages.NOTHING_LEARNED:
        return docs.where(F.col("text").rlike(r"\p{L}")).withColumn("lang", F.lit(languages.UNKNOWN))
    # The generator keeps the filter from being moved below the model, which would then run twice.
    lang = F.explode(F.array(languages.identify(F.col("text"), model).getField("lang"))).alias("lang")
    return docs.drop("lang").select("*", lang).select(docs.columns).where(F.col("lang") != languages.UNKNOWN)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return near_duplicates.drop_duplicates(spark, docs, F.col("doc_id"), F.col("text"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that each source gets its share of words."""
    return mixing.repeat_documents(spark, docs, F.col("doc_id"), F.col("source"), F.col("text"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix; an error if they do not decode to its text."""
    ids = byte_bpe.encode(F.col("text"), tokenizer_file("byte_bpe_multi_50k.tiktoken"), check=True)
    return docs.select("doc_id", "lang", "source", ids.alias("ids"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("mixing", mix_sources),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents below ``sf_dir``, each written as Parquet and read again."""
    path = new_scratch_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
