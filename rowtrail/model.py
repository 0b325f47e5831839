"""Table specifications: columns, keys and constraints.

Parquet enforces no constraints, so they are declared once here and the operators derive
validation checks, defaults, cascades and log schemas from them.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    CharType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    VarcharType,
)

# Regex patterns for type names common in relational exports, mapped to their Spark equivalents.
_TYPE_SYNONYMS = {
    r"\bVARCHAR2\b": "VARCHAR",
    r"\bCLOB\b": "STRING",
    r"(?<=\w)\s+NUMBER(?=\s*\()": " DECIMAL",
    r"(?<=\w)\s+NUMBER\b": " DECIMAL(38,10)",
}


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints.

    Attributes:
        required: the column is not nullable.
        max_length: maximum string length, in code points.
        unique: non-null values must be unique.
        stamped: when omitted from an insert, the column defaults to the change timestamp, in whole seconds.
        parent: name of the table that this foreign key references.
        cascade: deleting the parent deletes the row, and the parent need not exist. Otherwise
            the parent must exist and cannot be deleted while it has children.
        counter: the column holds the number of child rows; requests cannot set it.
    """

    name: str
    type: DataType
    required: bool = False
    max_length: int | None = None
    unique: bool = False
    stamped: bool = False
    parent: str | None = None
    cascade: bool = False
    counter: bool = False


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, keys and constraints.

    Attributes:
        name: the table name used in logs and change requests.
        stored_as: the name used for the table's files and folders.
        key: the primary key. A string names an integer column, auto-generated when an insert omits it. A tuple
            names columns of any type whose values must be supplied; such tables support diffs, changes and undo.
        request_key: the key column in the request feed, if it has a different name.
        noun: the entity name used in rejection reasons such as ``no_customer``.
        composite_key: columns that together should also uniquely identify a row.
    """

    name: str
    stored_as: str
    fields: tuple[Field, ...]
    key: str | tuple[str, ...] | None = None
    request_key: str | None = None
    noun: str = "row"
    composite_key: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        # Operators interpolate these names into SQL expressions without quoting.
        if invalid_names := [
            name
            for name in (self.name, *self.columns)
            if not (name.isascii() and name.isidentifier())
        ]:
            raise ValueError(
                f"Not plain identifiers: {', '.join(map(repr, invalid_names))}"
            )
        if not set(self.key_columns) <= set(self.columns):
            raise ValueError(
                f"The key {self.key!r} is not among the fields of {self.name}"
            )

    @classmethod
    def from_field_list(
        cls, name: str, ddl: str, key: str | tuple[str, ...] | None = None
    ) -> TableSpec:
        """Build a table spec from a DDL string such as ``id BIGINT, name VARCHAR(50) NOT NULL``."""
        for pattern, spark_type in _TYPE_SYNONYMS.items():
            ddl = re.sub(pattern, spark_type, ddl, flags=re.IGNORECASE)
        schema = StructType.fromDDL(ddl)
        fields = (
            Field(key, LongType()) if column.name == key else _to_field(column)
            for column in schema
        )
        return cls(name.upper(), name, tuple(fields), key)

    @classmethod
    def from_schema(
        cls, name: str, schema: StructType, key: Sequence[str] = ()
    ) -> TableSpec:
        """Build a table spec from a Spark schema, with the primary key as its only constraint."""
        return cls(
            name.upper(),
            name,
            tuple(Field(column.name, column.dataType) for column in schema),
            tuple(key),
        )

    @property
    def key_columns(self) -> list[str]:
        return [self.key] if self.generates_keys else list(self.key or ())

    @property
    def generates_keys(self) -> bool:
        return isinstance(self.key, str)

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def value_fields(self) -> list[Field]:
        """The non-key fields, in schema order."""
        return [field for field in self.fields if field.name not in self.key_columns]

    @property
    def settable_fields(self) -> list[Field]:
        """The fields that a change request may set."""
        return [field for field in self.value_fields if not field.counter]


Tables = dict[TableSpec, DataFrame]


def _to_field(column: StructField) -> Field:
    if isinstance(column.dataType, (CharType, VarcharType)):
        return Field(
            column.name, StringType(), not column.nullable, column.dataType.length
        )
    return Field(column.name, column.dataType, not column.nullable)
