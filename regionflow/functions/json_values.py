"""Strictly typed accessors for JSON from external sources.

Documents are parsed as VARIANT because, unlike ``from_json``, it distinguishes missing keys from
nulls and numbers from strings, and one unexpected value does not affect the other fields.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from regionflow.functions.basics import ColumnOrName, as_column

# The fast parser rejects strings of 20 million characters; shorter documents cannot hit that limit.
_LONG_TEXT_BYTES = 20_000_000
_STRICT_JSON_OPTIONS = {
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
    "maxStringLen": str(2**31 - 1),
}


def parse_object(text: ColumnOrName, fields_ddl: str = "") -> Column:
    """Parse a JSON object into a struct with schema ``fields_ddl``; return null for other input.

    Missing or mistyped fields are null. A document is never treated as malformed because of its
    size: a well-formed document that exceeds the VARIANT size limit raises an explicit error.
    """
    # Spark's parser ignores anything after the first value. Parsing "[text,sentinel]" and finding
    # the sentinel at index 1 confirms that the input is exactly one value. The sentinel is the
    # input's own hash, which the input cannot contain.
    text = as_column(text)
    sentinel = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    # Bind the parsed value in a single-element array so it is parsed once and used twice.
    parsed = F.array(
        _parse_variant(wrapped, is_long=F.octet_length(text) > _LONG_TEXT_BYTES)
    )
    valid = F.filter(
        parsed, lambda pair: F.try_variant_get(pair, "$[1]", "bigint") == sentinel
    )
    return F.try_variant_get(F.get(valid, 0), "$[0]", f"struct<{fields_ddl}>")


def is_json_object(text: ColumnOrName) -> Column:
    """Check whether the entire string is a single JSON object. Never returns null."""
    return parse_object(text).isNotNull()


def is_absent(value: ColumnOrName, path: str) -> Column:
    """Check whether ``path`` is missing. An explicit JSON null counts as present."""
    return F.try_variant_get(value, path, "variant").isNull()


def json_text(value: ColumnOrName, path: str = "$") -> Column:
    """Return the JSON string at ``path``, or null if missing or not a string."""
    # Every JSON value casts to string, but only strings cast to binary.
    return F.try_variant_get(value, path, "binary").cast("string")


def json_number(value: ColumnOrName, path: str = "$") -> Column:
    """Return the JSON number at ``path`` as a double, or null if missing or not a number."""
    return _non_string_literal(value, path).try_cast("double")


def json_whole(value: ColumnOrName, path: str = "$") -> Column:
    """Return the 64-bit integer at ``path`` (``12.0`` is accepted), or null for anything else."""
    literal = _non_string_literal(value, path)
    truncated = F.try_variant_get(value, path, "bigint")
    # Check both types: a double loses the fraction of a large number, a decimal loses a tiny one.
    as_double = literal.try_cast("double")
    as_decimal = literal.try_cast("decimal(38,18)")
    is_integral = (as_double == truncated) & (as_decimal == truncated)
    return F.coalesce(literal.try_cast("bigint"), F.when(is_integral, truncated))


def _parse_variant(json_array: Column, is_long: Column) -> Column:
    """Parse a JSON array string as a VARIANT; return null if it is malformed."""
    size_error = F.raise_error(
        F.lit("a well-formed JSON document is too large to be read")
    )
    error_if_valid = F.when(F.json_array_length(json_array).isNotNull(), size_error)
    slow_path = F.coalesce(
        F.from_json(json_array, "variant", _STRICT_JSON_OPTIONS), error_if_valid
    )
    return F.when(is_long, slow_path).otherwise(F.try_parse_json(json_array))


def _non_string_literal(value: ColumnOrName, path: str) -> Column:
    """Return a non-string value as text; a direct numeric cast accepts ``true`` and ``"12"``."""
    is_non_string = F.try_variant_get(value, path, "binary").isNull()
    return F.when(is_non_string, F.try_variant_get(value, path, "string"))
