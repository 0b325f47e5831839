"""Validate JSON objects and extract their fields without a known schema."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    json_array_length,
    lit,
    schema_of_variant,
    when,
)
from pyspark.sql.types import DataType, StringType, StructType, VariantType

# Spark's JSON functions accept single quotes and unescaped control characters, which are invalid in strict JSON.
_STRICT_JSON_PATTERN = (
    r"""^[ \t\r\n]*+\{(?:[^"']++|"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrtu])*+")*+\z"""
)


def is_json_object(document: Column) -> Column:
    """Check whether the text is exactly one well-formed JSON object. Null input returns false."""

    def get_wrapped_array_length(suffix: str) -> Column:
        return json_array_length(concat(lit("["), document, lit(suffix)))

    # The parser stops after the first value. To detect trailing text, append a sentinel element,
    # which is only counted if the entire document was parsed.
    is_fully_parsed = (get_wrapped_array_length("]") == 1) & (
        get_wrapped_array_length(",0]") == 2
    )
    return coalesce(document.rlike(_STRICT_JSON_PATTERN) & is_fully_parsed, lit(False))


def extract_json_string_or_integer(document: Column, field_name: str) -> Column:
    """Return a top-level field as text if it is a string or an integer of any size, otherwise null."""

    def parse_field(data_type: DataType) -> Column:
        return from_json(document, StructType().add(field_name, data_type))[field_name]

    text = parse_field(StringType())
    return when(
        text.rlike(r"^-?[0-9]+\z")
        | (schema_of_variant(parse_field(VariantType())) == "STRING"),
        text,
    )
