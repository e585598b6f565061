"""Column expressions for reading open JSON records held as VARIANT.

Dump lines are schema-less: any field may be missing, null, or of an
unexpected shape. These helpers keep every test JVM-side (no Python UDF),
so they stay inside whole-stage code generation and scale with the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON scalar kinds as `schema_of_variant` names them.
INTEGER_KIND = "BIGINT"
#: Strict JSON, with no limits but a VARIANT's own size.
PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": "2147483647",
    "maxNestingDepth": "2147483647",
    "maxNumLen": "2147483647",
}
#: Last element of the array that a text is parsed in.
END_MARK = "-- end of record --"
#: Bytes of text from which a failed parse can be due to a VARIANT's limit of 128 MiB.
TOO_LARGE = 64 << 20


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_wrap(text: Column | str) -> Column:
    """Parse `[text,"<end mark>"]`; the helper columns below read the result.

    Spark's JSON parser stops after the first complete value, so
    `{"a":1} junk` would parse. Wrapping the text in an array that ends with a
    mark of its own makes any trailing content a syntax error or a missing
    mark, which lets `json_valid` demand that the whole text is one value.
    Long strings and deep nesting are read as they are. A text that is too
    large for a VARIANT cannot be told from a broken one, so it fails the job.
    """
    c = _col(text)
    parsed = F.from_json(F.concat(F.lit("["), c, F.lit(f',"{END_MARK}"]')), "variant", PARSER_OPTIONS)
    message = F.concat(F.lit("a text is too large to be parsed, bytes: "), F.octet_length(c).cast("string"))
    return F.coalesce(parsed, F.when(F.octet_length(c) >= TOO_LARGE, F.raise_error(message).cast("variant")))


def parse_once(df: DataFrame, text: Column | str, keep: list[str], name: str = "_w") -> DataFrame:
    """`df` projected to `keep` plus the wrapped parse of `text` as column `name`.

    The parse is produced by a one-element `explode`, a generator the
    optimizer does not inline into later expressions or filters. Without it,
    a filter on any value derived from the parse is pushed below the
    projection with the parse expression copied into every reference, and
    each line is parsed many times.
    """
    return df.select(*keep, F.explode(F.array(json_wrap(text))).alias(name))


def json_valid(wrapped: Column | str) -> Column:
    """True when the wrapped text was exactly one JSON value."""
    w = _col(wrapped)
    return (
        w.isNotNull()
        & F.coalesce(F.try_variant_get(w, "$[1]", "string") == END_MARK, F.lit(False))
        & F.try_variant_get(w, "$[2]", "variant").isNull()
    )


#: Where the parsed value lies in a wrapped text.
VALUE = "$[0]"


def json_value(wrapped: Column | str) -> Column:
    """The parsed value of a wrapped text (only meaningful when valid).

    Taking a variant out of another builds it anew, so single fields are
    better read from the wrapped text itself, by paths that begin with `VALUE`.
    """
    return F.try_variant_get(_col(wrapped), VALUE, "variant")


def field(v: Column | str, path: str) -> Column:
    """Sub-value at a JSON path; SQL NULL when absent, variant null when JSON null."""
    return F.try_variant_get(_col(v), path, "variant")


def is_object(v: Column | str, path: str = "$") -> Column:
    """True when the value at `path` is a JSON object (cheap: casts to an empty struct)."""
    return F.coalesce(F.try_variant_get(_col(v), path, "struct<>").isNotNull(), F.lit(False))


def as_map(v: Column | str, path: str = "$") -> Column:
    """The object at `path` as `map<string,variant>`, or NULL when it is not an object."""
    return F.try_variant_get(_col(v), path, "map<string,variant>")


def as_array(v: Column | str, path: str = "$") -> Column:
    """The array at `path` as `array<variant>`, or NULL when it is not an array."""
    return F.try_variant_get(_col(v), path, "array<variant>")


def kind(v: Column | str, path: str = "$") -> Column:
    """JSON kind of a scalar at `path` (`BIGINT`, `STRING`, `VOID` for null, ...).

    Only use on values expected to be scalars: for objects the kind string
    lists every nested field.
    """
    return F.schema_of_variant(field(v, path))


def is_present(v: Column | str, path: str) -> Column:
    """True when the key exists and its value is not JSON null."""
    f = field(v, path)
    return f.isNotNull() & ~F.is_variant_null(f)


def size_or_zero(c: Column | str) -> Column:
    """Elements of an array or map; 0 for NULL in every SQL mode."""
    return F.greatest(F.size(_col(c)), F.lit(0)).cast("int")


def count_keys(v: Column | str, path: str) -> Column:
    """Keys of the object at `path`, whose values are not read; 0 when it is not an object."""
    return size_or_zero(F.try_variant_get(_col(v), path, "map<string,struct<>>"))


def string_field(v: Column | str, path: str) -> Column:
    """The value at `path` when it is a JSON string, else NULL."""
    f = field(v, path)
    return F.when(F.schema_of_variant(f) == "STRING", F.try_variant_get(f, "$", "string"))


def integer_field(v: Column | str, path: str) -> Column:
    """The value at `path` when it is a JSON integer that fits a bigint, else NULL."""
    f = field(v, path)
    return F.when(F.schema_of_variant(f) == INTEGER_KIND, F.try_variant_get(f, "$", "bigint"))


def text_to_bigint(text: Column) -> Column:
    """`text` as bigint when it is an optionally signed run of digits that fits, else NULL."""
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("bigint"))


def json_text(v: Column | str) -> Column:
    """Compact JSON text of a variant value."""
    return F.to_json(_col(v))


def empty_variant_map() -> Column:
    """An empty ``map<string,variant>``."""
    return F.expr("cast(map() as map<string,variant>)")


def empty_variant_array() -> Column:
    """An empty ``array<variant>``."""
    return F.expr("cast(array() as array<variant>)")


def fail_on(status: Column, unreadable: tuple[str, ...], dump: str) -> Column:
    """`status`, or a job failure naming the line when the status is unreadable."""
    message = F.concat(F.lit(f"unreadable {dump} dump line "), F.col("line_id").cast("string"))
    return F.when(status.isin(*unreadable), F.raise_error(message)).otherwise(status)
