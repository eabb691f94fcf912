"""Strict JSON checks on VARIANT values.

from_json is lenient (it ignores extra keys and turns numbers into strings),
so the contract is checked on the parsed VARIANT: schema_of_variant names the
JSON type of each value, map_keys lists an object's keys.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(body: Column) -> Column:
    """VARIANT of a body holding exactly one JSON value, else NULL.

    Syntax errors and repeated keys give NULL. Trailing text after a top-level
    object or array is refused too: the last non-blank character must close it.
    """
    v = F.try_parse_json(body)
    t = F.schema_of_variant(v)
    tail = F.substring(F.rtrim(body), -1, 1)
    closes = (
        F.when(t.startswith("OBJECT<"), tail == "}")
        .when(t.startswith("ARRAY<"), tail == "]")
        .otherwise(F.lit(True))
    )
    return F.when(closes, v)


def get(v: Column, path: str) -> Column:
    """Sub-value at a JSON path as VARIANT; SQL NULL when absent."""
    return F.try_variant_get(v, path, "variant")


def jtype(v: Column) -> Column:
    return F.schema_of_variant(v)


def is_string(v: Column) -> Column:
    return jtype(v) == "STRING"


def is_bool(v: Column) -> Column:
    return jtype(v) == "BOOLEAN"


def is_null(v: Column) -> Column:
    return jtype(v) == "VOID"


def is_int(v: Column) -> Column:
    t = jtype(v)
    return t.isin("TINYINT", "SMALLINT", "INT", "BIGINT") | t.rlike(r"\ADECIMAL\(\d+,0\)\z")


def is_number(v: Column) -> Column:
    t = jtype(v)
    return t.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL(")


def is_object(v: Column) -> Column:
    return jtype(v).startswith("OBJECT<")


def is_array(v: Column) -> Column:
    return jtype(v).startswith("ARRAY<")


def as_long(v: Column) -> Column:
    return F.try_variant_get(v, "$", "bigint")


def as_double(v: Column) -> Column:
    return F.try_variant_get(v, "$", "double")


def as_string(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def as_array(v: Column) -> Column:
    return F.try_variant_get(v, "$", "array<variant>")


def keys(v: Column) -> Column:
    """Keys of a JSON object, NULL for any other value."""
    return F.map_keys(F.try_variant_get(v, "$", "map<string,variant>"))


def has_exactly_keys(v: Column, names: list[str]) -> Column:
    return F.array_sort(keys(v)) == F.array(*[F.lit(n) for n in sorted(names)])


def sorted_compact(text: Column) -> Column:
    """Compact JSON text with keys sorted at every level, values unchanged."""
    return F.to_json(F.parse_json(text))


def labels_text(labels: Column) -> Column:
    """A label map as compact JSON with keys sorted: the text key of a series."""
    return F.to_json(F.map_from_entries(F.array_sort(F.map_entries(labels))))


NUMBER = r"-?[0-9][0-9.E+-]*"


def _plain_number(token: Column) -> Column:
    """A JSON number without exponent, needless zeros or decimal point, as far as 38 digits reach."""
    def trimmed(kind: str) -> Column:
        text = token.try_cast(kind).cast("string")
        return F.when(text.contains("."), F.regexp_replace(text, r"\.?0+\z", "")).otherwise(text)

    return F.coalesce(trimmed("decimal(38,18)"), trimmed("decimal(38,0)"), token)


def canonical(v: Column) -> Column:
    """Compact JSON text of a VARIANT, the same for equal values: keys are sorted and numbers written by value.

    Only numbers given with an exponent keep a form of their own in Spark's text, so only texts that may
    hold one are taken apart.
    """
    text = F.to_json(v)
    tokens = F.regexp_extract_all(text, F.lit(rf'"(?:[^"\\]|\\.)*"|{NUMBER}|[^"0-9-]+'), F.lit(0))
    whole = F.array_join(F.transform(tokens, lambda t: F.when(t.rlike(r"\A-?[0-9]"), _plain_number(t)).otherwise(t)), "")
    return F.when(text.rlike(r"[0-9]\.0|[0-9]E"), whole).otherwise(text)
