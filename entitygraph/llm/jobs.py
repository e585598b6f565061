"""Jobs over the corpus tables, each a function of a session and the tables' folder.

They apply the operators of this subpackage to whole tables. Tokenizer files
are taken from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entitygraph.llm import (
    alignment,
    archives,
    byte_bpe,
    fingerprints,
    languages,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    token_files,
    vectors,
)
from entitygraph.llm.token_counts import token_count
from entitygraph.llm.url_filter import ALLOW, BLOCK, Rule, judge_url, url_host, url_path
from entitygraph.session import new_scratch_dir

CONTEXT_TOKENS = 1024
END_ID = 2
SEPARATOR_ID = 0
COSINE = 0.98
URL_RULES = [
    Rule("org", "/", ALLOW),
    Rule("example.org", "/es/", BLOCK),
    Rule("example.org", "/en/1", BLOCK),
    Rule("com", "/fr/", ALLOW),
    Rule("com", "/de/", BLOCK),
]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def judge_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages the address rules let into the corpus, and by which rule."""
    pages = table(spark, tables_dir, "pages")
    judged = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = judged.withColumn("judged", judge_url(F.col("host"), F.col("path"), URL_RULES))
    return judged.select("page_id", "host", "path", "judged.rule", "judged.verdict")


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of each document in bytes and tokens, and whether it exceeds one context of 1,024 tokens."""
    docs = table(spark, tables_dir, "documents")
    counts = docs.select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        token_count(F.col("text"), tokenizer_file("byte_bpe_50k.json")).alias("n_tokens"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def write_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the corpus as token files and reads them back: each document's place and checksum."""
    path = new_scratch_dir(spark, "token-files")
    docs = table(spark, tables_dir, "documents")
    tokenizer = tokenizer_file("byte_bpe_50k.json")
    token_files.write_token_files(docs, F.col("doc_id"), F.col("text"), tokenizer, END_ID, path)
    return token_files.read_token_files(spark, path).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes that they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    docs = table(spark, tables_dir, "documents")
    return byte_bpe.encode_and_decode(docs, F.col("doc_id"), F.col("text"), ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def identify_document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language by a model that is trained on four fifths of the labelled documents."""
    docs = table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = languages.train(docs.where(~held_out), F.col("text"), F.col("lang"))
    found = docs.select("doc_id", held_out.alias("held_out"), languages.identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the pages as web archives and reads them back: one row per record."""
    path = new_scratch_dir(spark, "archives")
    pages = table(spark, tables_dir, "pages")
    archives.write_packages(pages, F.col("page_id"), F.col("url"), F.col("html"), path)
    records = archives.read_packages(spark, path)
    page = lambda name: F.regexp_extract(name, r"(-?\d+)$", 1)
    number = lambda name: F.when(page(name) != "", page(name).cast("long"))
    return records.select(
        number("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), "size").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "digest").alias("payload_digest"),
        "record_type",
        number("refers_to").alias("refers_to"),
    )


def mix_document_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mixes the sources by weight into one and a half times the corpus: the words each document gives."""
    docs = table(spark, tables_dir, "documents")
    mixed = mixing.mix(spark, docs, F.col("doc_id"), F.col("source"), F.col("text"))
    taken = (F.col("copies") * F.col("size")).cast("long")
    return mixed.select("doc_id", "size", "source_size", "target", taken.alias("taken"), "source")


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of documents and of edited versions, to see how likeness follows an edit.

    In the edited text, the last quarter is replaced by the beginning of the
    next document, by id. ``near_edited`` and ``near_next`` are a document's
    likeness to its edited text and to the next document.
    """
    docs = table(spark, tables_dir, "documents")
    ranges = neighbours.split_ranges(docs, F.col("doc_id"), F.coalesce("text", F.lit("")))
    length = F.length("text")
    quarter = F.floor(length / 4).cast("int")
    following = F.coalesce(ranges.follow(F.col("text")), F.lit(""))
    edited = F.concat(F.substring("text", F.lit(1), length - quarter), F.substring(following, F.lit(1), quarter))
    rows = ranges.rows.withColumn("edited", edited)
    keys = ["range", "place"]
    samples = fingerprints.sample_texts(rows, keys, ["text", "edited"])
    facts = rows.select(
        *keys, "guest", "doc_id", length.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256")
    )
    joined = facts.join(samples, keys, "left").withColumn("following", ranges.follow(F.col("text")))
    return joined.where("not guest").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprints.fingerprint(F.col("text")).alias("fingerprint"),
        fingerprints.fingerprint(F.col("edited")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("text"), F.col("edited")).alias("near_edited"),
        fingerprints.likeness(F.col("text"), F.col("following")).alias("near_next"),
    )


def link_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate embeddings of equal label; the one with the smallest id of each component is kept."""
    rows = table(spark, tables_dir, "embeddings")
    linked = vectors.link_vectors(spark, rows, F.col("vec_id"), F.col("embedding"), F.col("label"), COSINE)
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of each document, and which document of each group stays."""
    docs = table(spark, tables_dir, "documents")
    return near_duplicates.mark_duplicates(spark, docs, F.col("doc_id"), F.col("text"))


def pack_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packs the corpus into sequences of 1,024 tokens: where each piece of a document went."""
    docs = table(spark, tables_dir, "documents")
    tokenizer, path = tokenizer_file("byte_bpe_50k.json"), new_scratch_dir(spark, "packed")
    sequences = packing.pack_documents(
        spark, docs, F.col("doc_id"), F.col("text"), tokenizer, SEPARATOR_ID, CONTEXT_TOKENS, path
    )
    return packing.list_pieces(sequences).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def align_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in each document, and how usual its links are."""
    docs = table(spark, tables_dir, "documents")
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    aligned = alignment.align_documents(docs, F.col("doc_id"), F.col("text"), *files)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    path = new_scratch_dir(spark, "aligned")
    counted = ["doc_id", "n_a", "n_b", "n_groups"]
    aligned.select(F.monotonically_increasing_id().alias("row"), *counted, "links", digest).write.parquet(path)
    scored = alignment.score_links(spark, spark.read.parquet(path), "row")
    return scored.select(*counted, "n_links", "n_best", "count_sum", "groups_sha256")
