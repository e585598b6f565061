"""The page link dump: one JSON object per line with `wid`, `title`, `links`.

Every line is classified once by `classify_page_lines`; scanning and
validation are projections of that one pass, so the JSON text is parsed a
single time per plan.

Defaults follow the build: a missing or null `wid` is page 0, a missing or
null `title` is ``"xxx"``, and a blank line or JSON that is not an object is
a page with no fields. A line that is not valid JSON, or whose `wid` is
neither a JSON integer nor a string holding one, is unreadable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entitygraph.functions import json as J
from entitygraph.session import use_json_semantics

DEFAULT_WID = 0
DEFAULT_TITLE = "xxx"
NO_ID_TARGET = "x"

READABLE = ("blank", "not_object", "no_wid", "no_title", "ok")
UNREADABLE = ("broken", "bad_wid")




def _is_number_kind(k: Column) -> Column:
    return (k == "BIGINT") | k.startswith("DECIMAL") | (k == "DOUBLE") | (k == "FLOAT")


def classify_page_lines(lines: DataFrame) -> DataFrame:
    """Add status, wid, title, links, links_ok and redirect to each page line.

    Columns added: ``status`` (see `validate_page_dump`), ``wid`` bigint and
    ``title`` string after defaults (NULL for unreadable lines), ``links``
    as ``array<variant>`` (NULL when absent or not an array),
    ``links_ok`` and ``redirect`` (the title that the page redirects to, NULL
    unless it is a string).
    """
    use_json_semantics(lines.sparkSession)
    parsed = J.parse_once(lines, "line", ["line_id", "dump_file", "line"])
    base = parsed.select(
        "line_id",
        "dump_file",
        "line",
        F.col("line").rlike(r"^[ \t\r\n]*\z").alias("_blank"),
        J.json_valid("_w").alias("_valid"),
        "_w",
    )
    v = F.col("_w")
    is_obj = J.is_object(v, J.VALUE)
    wid_f = J.field(v, f"{J.VALUE}.wid")
    wid_missing = wid_f.isNull() | F.is_variant_null(wid_f)
    wid_kind = F.schema_of_variant(wid_f)
    wid_value = (
        F.when(wid_kind == J.INTEGER_KIND, F.try_variant_get(wid_f, "$", "bigint"))
        .when(wid_kind == "STRING", J.text_to_bigint(F.try_variant_get(wid_f, "$", "string")))
    )
    title_f = J.field(v, f"{J.VALUE}.title")
    title_missing = title_f.isNull() | F.is_variant_null(title_f)
    title_kind = F.schema_of_variant(title_f)
    title_value = (
        F.when(title_kind == "STRING", F.try_variant_get(title_f, "$", "string"))
        .when(_is_number_kind(title_kind), F.try_variant_get(title_f, "$", "string"))
        .otherwise(F.to_json(title_f))
    )
    links_f = J.field(v, f"{J.VALUE}.links")
    links_arr = J.as_array(v, f"{J.VALUE}.links")
    staged = base.select(
        "line_id",
        "dump_file",
        "line",
        "_blank",
        "_valid",
        is_obj.alias("_obj"),
        wid_missing.alias("_wid_missing"),
        wid_value.alias("_wid_value"),
        title_missing.alias("_title_missing"),
        title_value.alias("_title_value"),
        links_f.isNotNull().alias("_links_present"),
        links_arr.alias("links"),
        J.string_field(v, f"{J.VALUE}.redirect").alias("_redirect"),
    )
    obj = F.col("_obj")
    status = (
        F.when(F.col("_blank"), F.lit("blank"))
        .when(~F.col("_valid"), F.lit("broken"))
        .when(obj & ~F.col("_wid_missing") & F.col("_wid_value").isNull(), F.lit("bad_wid"))
        .when(~obj, F.lit("not_object"))
        .when(F.col("_wid_missing"), F.lit("no_wid"))
        .when(F.col("_title_missing"), F.lit("no_title"))
        .otherwise(F.lit("ok"))
    )
    has_bad_link = F.exists(
        F.col("links"),
        lambda e: ~(J.is_object(e) & J.is_present(e, "$.id")),
    )
    links_ok = F.when(
        F.col("status").isin("ok", "no_wid", "no_title"),
        ~(
            (F.col("_links_present") & F.col("links").isNull())
            | F.coalesce(has_bad_link, F.lit(False))
        ),
    )
    readable = F.col("status").isin(*READABLE)
    obj_readable = readable & obj
    return (
        staged.withColumn("status", status)
        .withColumn("links_ok", links_ok)
        .select(
            "line_id",
            "dump_file",
            "line",
            "status",
            F.when(
                readable,
                F.when(obj_readable & ~F.col("_wid_missing"), F.col("_wid_value")).otherwise(
                    F.lit(DEFAULT_WID).cast("bigint")
                ),
            ).alias("wid"),
            F.when(
                readable,
                F.when(obj_readable & ~F.col("_title_missing"), F.col("_title_value")).otherwise(
                    F.lit(DEFAULT_TITLE)
                ),
            ).alias("title"),
            F.when(obj_readable, F.col("links")).alias("links"),
            "links_ok",
            F.when(obj_readable, F.col("_redirect")).alias("redirect"),
        )
    )


def validate_page_dump(lines: DataFrame) -> DataFrame:
    """One row per page line: line_id, dump_file, status, links_ok.

    Status is the first that applies: ``blank`` (empty, or only spaces, tabs and line ends),
    ``broken`` (not valid JSON), ``bad_wid`` (a `wid` that is neither a JSON
    integer nor a string holding one), ``not_object``, ``no_wid``,
    ``no_title``, ``ok``. Only ``broken`` and ``bad_wid`` are unreadable.
    ``links_ok`` is set for object lines: false when `links` is present but
    not an array, or when an element is not an object with an `id`.
    """
    return classify_page_lines(lines).select("line_id", "dump_file", "status", "links_ok")


def unreadable_page_lines(lines: DataFrame) -> DataFrame:
    """The lines a build drops, with their text, for a quarantine table."""
    return (
        classify_page_lines(lines)
        .filter(F.col("status").isin(*UNREADABLE))
        .select("line_id", "dump_file", "status", F.col("line").alias("text"))
    )


def read_pages(lines: DataFrame, on_error: str = "skip") -> DataFrame:
    """Readable page lines: line_id, dump_file, wid, title, n_links, targets.

    ``targets`` lists the title each link element names, in order
    (`link_target`); it is empty when `links` is missing or not an array.
    Unreadable lines are dropped (``on_error="skip"``) or fail the job
    (``"fail"``) in the same pass that parses the dump.
    """
    classified = classify_page_lines(lines)
    if on_error == "fail":
        classified = classified.withColumn("status", J.fail_on(F.col("status"), UNREADABLE, "page"))
    return (
        classified
        .filter(F.col("status").isin(*READABLE))
        .select(
            "line_id",
            "dump_file",
            "wid",
            "title",
            J.size_or_zero("links").alias("n_links"),
            F.coalesce(F.transform("links", link_target), F.array().cast("array<string>")).alias(
                "targets"
            ),
        )
    )


def scan_page_dump(lines: DataFrame) -> DataFrame:
    """One typed row per readable page line: line_id, dump_file, wid, title, n_links."""
    return read_pages(lines).drop("targets")


def page_redirects(lines: DataFrame) -> DataFrame:
    """Readable page lines with the title they redirect to, if any: line_id, wid, title, redirect."""
    readable = classify_page_lines(lines).filter(F.col("status").isin(*READABLE))
    return readable.select("line_id", "wid", "title", "redirect")


def link_target(element: Column) -> Column:
    """The title a link element names: its `id`, or ``"x"`` without one."""
    has_id = J.is_object(element) & J.is_present(element, "$.id")
    return F.when(has_id, F.try_variant_get(element, "$.id", "string")).otherwise(
        F.lit(NO_ID_TARGET)
    )
