"""Format and parse row images, the serialized row values stored in a shared audit log.

A text image lists the non-key columns as ``name=value, name=value``. This format is lossy because values
are not escaped and nulls are written as empty strings. JSON images are lossless.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    contains,
    lit,
    regexp_extract,
    regexp_like,
    struct,
    substring_index,
    when,
)
from pyspark.sql.types import StringType

from rowtrail.functions.values import parse_value, format_value
from rowtrail.model import Field, TableSpec

# Without these options, JSON serialization drops null fields and truncates timestamps to milliseconds.
LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def format_row_image(spec: TableSpec, prefix: str = "") -> Column:
    """Serialize a row as a text image, reading from columns named ``prefix`` + field name."""
    parts = []
    for position, field in enumerate(spec.value_fields):
        parts.append(lit(f"{', ' if position else ''}{field.name}="))
        parts.append(format_value(col(prefix + field.name), field.type))
    return concat_ws("", *parts)


def extract_last_field_value(image: str, field: Field) -> Column:
    """Parse the field's last occurrence, avoiding false matches in free text earlier in the image."""
    delimiter = f", {field.name}="
    text = substring_index(substring_index(image, delimiter, -1), ",", 1)
    return when(contains(image, lit(delimiter)), parse_value(text, field.type))


def split_by_name(image: str, spec: TableSpec) -> Column:
    """Extract the first occurrence of each field into a struct.

    Tolerates malformed images, but truncates each value at its first comma.
    """
    names = (field.name for field in spec.value_fields)
    return struct(
        *(
            regexp_extract(image, f"(?:^|, ){name}=([^,]*)", 1).alias(name)
            for name in names
        )
    )


def split_by_layout(image: str, spec: TableSpec) -> Column:
    """Split an image into a struct without truncating strings. All fields are empty if the image is malformed."""
    groups = enumerate(spec.value_fields, start=1)
    return struct(
        *(
            regexp_extract(image, _build_image_pattern(spec), group).alias(field.name)
            for group, field in groups
        )
    )


def parse_image_fields(struct_column: str, spec: TableSpec) -> list[Column]:
    """Parse a split image into typed value columns. Splitting in a separate step avoids rescanning each image."""
    return [
        parse_value(col(f"{struct_column}.{field.name}"), field.type).alias(field.name)
        for field in spec.value_fields
    ]


def is_well_formed_image(image: str, spec: TableSpec) -> Column:
    """Check whether the image matches the table's full layout. Only string values may contain commas."""
    return coalesce(regexp_like(image, lit(_build_image_pattern(spec))), lit(False))


def _build_image_pattern(spec: TableSpec) -> str:
    field_patterns = (
        f"{field.name}=({'.*' if isinstance(field.type, StringType) else '[^,]*'})"
        for field in spec.value_fields
    )
    return rf"(?s)^{', '.join(field_patterns)}\z"
