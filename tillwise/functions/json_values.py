"""Strict JSON parsing: a malformed body yields null, and an invalid field does not affect the other fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    get,
    lit,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

# The JSON value types compatible with each column type, as reported by ``schema_of_variant``.
_COMPATIBLE_TYPE_PATTERNS = {
    "boolean": r"^BOOLEAN$",
    "string": r"^STRING$",
    "bigint": r"^BIGINT$",
    "double": r"^(BIGINT|DOUBLE|DECIMAL)",
}


def parse_json_strict(df: DataFrame, column: str) -> Column:
    """Parse a string column as a variant, returning null unless the entire string is a single JSON value.

    Spark ignores trailing content after the first value, so the body is wrapped in an array whose next element
    must be the body's checksum. For duplicate keys, the last value wins. Duplicate keys can only be enabled per
    session, so this modifies the session config of ``df``.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", True)
    body = col(column)
    checksum = xxhash64(body)
    wrapped = try_parse_json(concat(lit("["), body, lit(","), checksum, lit("]")))
    validated = F.filter(
        array(wrapped),
        lambda entries: try_variant_get(entries, "$[1]", "bigint") == checksum,
    )
    return try_variant_get(get(validated, 0), "$[0]", "variant")


def member(value: Column, path: str, kind: str = "variant") -> Column:
    """Extract the field at a dotted ``path`` as type ``kind``, without coercion; null if missing or mistyped."""
    typed = try_variant_get(value, f"$.{path}", kind)
    if kind not in _COMPATIBLE_TYPE_PATTERNS:
        return typed
    return when(
        schema_of_variant(member(value, path)).rlike(_COMPATIBLE_TYPE_PATTERNS[kind]),
        typed,
    )


def is_object(value: Column) -> Column:
    """Return whether a variant is a JSON object."""
    return value.try_cast("map<string, variant>").isNotNull()
