"""Strict parsing of JSON objects.

By default, `from_json` accepts single quotes, NaN and trailing text, continues past malformed values, coerces
numbers to strings, and can't distinguish a missing key from a null. Validation is therefore a separate step, and
values are parsed as variants, which preserve JSON types and explicit nulls.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(text: Column) -> Column:
    """Check whether the text is exactly one valid JSON object. Never returns null.

    The text is parsed as the first element of an array, followed by a sentinel that the parser reaches only
    if there is no trailing content. The sentinel is a hash of the text, so the input can't forge it.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(
        F.lit('{"items":['), text, F.lit(',{"seal":'), sentinel, F.lit("}]}")
    )
    schema = "items array<struct<seal string>>, error string"
    parsed = F.from_json(
        wrapped, schema, {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "error"}
    )

    def is_valid(result: Column) -> Column:
        first = F.get(result["items"], 0)
        second = F.get(result["items"], 1)
        return (
            result["error"].isNull() & first.isNotNull() & (second["seal"] == sentinel)
        )

    # `exists` binds the result to a lambda variable, so the text is parsed once rather than once per reference.
    return F.coalesce(F.exists(F.array(parsed), is_valid), F.lit(False))


def variant_values(text: Column, keys: Sequence[str]) -> Column:
    """Parse a valid JSON object into a struct with one variant per key. Missing keys are null."""
    return F.from_json(
        text, ", ".join(f"`{key}` variant" for key in keys), _STRICT_JSON_OPTIONS
    )


def raw_values(text: Column, keys: Sequence[str]) -> Column:
    """Extract each key's value as a string, parsing only objects that contain a nested object.

    A variant can't represent a nested object with duplicate keys, so such a value would appear to be missing.
    """
    schema = ", ".join(f"`{key}` string" for key in keys)
    return F.from_json(F.when(text.like("%{%{%"), text), schema, _STRICT_JSON_OPTIONS)


def value_type(value: Column, raw: Column) -> Column:
    """Return a variant's type, given its `raw_values` entry: null for a missing key, VOID for a JSON null.

    Integer literals are BIGINT, other numbers are DOUBLE or DECIMAL, and strings are STRING.
    """
    is_container = F.substring(raw, 1, 1).isin("{", "[") & ~raw.eqNullSafe(
        as_type(value, "string")
    )
    return F.when(is_container, "CONTAINER").otherwise(
        F.substring_index(F.schema_of_variant(value), "(", 1)
    )


def as_type(value: Column, data_type: str) -> Column:
    """Cast a variant to a Spark type, returning null if the cast fails."""
    return F.try_variant_get(value, "$", data_type)
