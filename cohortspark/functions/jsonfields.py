"""Reading free JSON fields (results, custom fields, change values)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_object(c: Column) -> Column:
    """A JSON object as map<string,string>; null unless the text is an object.

    A string value gives its own text, other values compact JSON, and JSON
    null an SQL null, while the key stays present.
    """
    return F.from_json(c, "map<string,string>")


def json_variant_object(c: Column) -> Column:
    """A JSON object as map<string,variant>, keeping each value's JSON type."""
    return F.try_variant_get(F.try_parse_json(c), "$", "map<string,variant>")


def variant_json_text(v: Column) -> Column:
    """Compact JSON text of a variant value; SQL null for JSON null."""
    return F.when(v.isNull() | F.is_variant_null(v), F.lit(None).cast("string")).otherwise(F.to_json(v))


def variant_truthy(v: Column) -> Column:
    """JSON truthiness: true, a non-zero number, a non-empty string or a
    non-empty container. Null, false, 0 and the empty string are false."""
    kind = F.schema_of_variant(v)
    as_text = F.try_variant_get(v, "$", "string")
    as_num = F.try_variant_get(v, "$", "double")
    return (
        F.when(v.isNull() | F.is_variant_null(v), F.lit(False))
        .when(kind == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
        .when(kind == "STRING", F.length(as_text) > 0)
        .when(kind.startswith("OBJECT") | kind.startswith("ARRAY"), F.to_json(v).isin("{}", "[]") == F.lit(False))
        .otherwise(F.coalesce(as_num != 0, F.lit(False)))
    )


def json_string_text(c: Column) -> Column:
    """The text of a JSON string value such as ``"SUCCEEDED"``; null otherwise."""
    v = F.try_parse_json(c)
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def json_long(c: Column) -> Column:
    """A JSON integer value as a long; null otherwise."""
    v = F.try_parse_json(c)
    return F.when(F.schema_of_variant(v).startswith("DECIMAL") | (F.schema_of_variant(v) == "BIGINT"),
                  F.try_variant_get(v, "$", "long"))
