"""Format and parse values in the text formats used by audit logs and SQL scripts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    nullif,
    regexp_replace,
    replace,
    substring_index,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# Only these formats are accepted. Spark's casts alone would also allow padding, exponents and
# truncated timestamps.
_PARSE_PATTERNS = {
    IntegralType: r"^-?[0-9]+\z",
    DecimalType: r"^-?([0-9]+(\.[0-9]+)?|\.[0-9]+)\z",
    TimestampNTZType: r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z",
}


def format_value(value: Column, data_type: DataType) -> Column:
    """Format a value as text such as ``150``, ``12.5``, ``-.5`` or ``2025-03-04 05:06:07``, preserving nulls."""
    if isinstance(data_type, StringType):
        return value
    text = value.cast("string")
    if isinstance(data_type, (TimestampNTZType, TimestampType)):
        return substring_index(text, ".", 1)
    if isinstance(data_type, DecimalType) and data_type.scale > 0:
        return regexp_replace(regexp_replace(text, r"\.?0+$", ""), r"^(-?)0\.", "$1.")
    return text


def parse_value(text: Column, data_type: DataType) -> Column:
    """Parse text produced by `format_value`. Empty or malformed text returns null instead of raising an error."""
    if isinstance(data_type, StringType):
        return nullif(text, lit(""))
    value = text.try_cast(data_type.simpleString())
    pattern = next(
        (
            pattern
            for type_class, pattern in _PARSE_PATTERNS.items()
            if isinstance(data_type, type_class)
        ),
        None,
    )
    return when(text.rlike(pattern), value) if pattern else value


def sql_literal(value: Column, data_type: DataType) -> Column:
    """Format a value as a standard SQL literal. Only single quotes need escaping."""
    text = format_value(value, data_type)
    if isinstance(data_type, StringType):
        text = concat(lit("'"), replace(text, lit("'"), lit("''")), lit("'"))
    elif isinstance(data_type, (TimestampNTZType, TimestampType)):
        text = concat(lit("TIMESTAMP '"), text, lit("'"))
    elif isinstance(data_type, DateType):
        text = concat(lit("DATE '"), text, lit("'"))
    return coalesce(text, lit("NULL"))


def insert_statement(table: str, schema: StructType, prefix: str = "") -> Column:
    """Build an INSERT statement that recreates a row from columns named ``prefix`` + field name."""
    literals = [
        sql_literal(col(prefix + field.name), field.dataType) for field in schema
    ]
    insert_prefix = f"INSERT INTO {table} ({', '.join(schema.names)}) VALUES ("
    return concat(lit(insert_prefix), concat_ws(", ", *literals), lit(");"))


def change_statement(table: str, schema: StructType, key: str) -> Column:
    """Build the INSERT, UPDATE or DELETE statement for a change record. Updates set only the changed columns."""
    assignments = [
        when(
            expr(f"before.{field.name} IS DISTINCT FROM after.{field.name}"),
            concat(
                lit(f"{field.name} = "),
                sql_literal(col(f"after.{field.name}"), field.dataType),
            ),
        )
        for field in schema
    ]
    where_clause = concat(
        lit(f" WHERE {key} = "),
        sql_literal(col(f"before.{key}"), schema[key].dataType),
        lit(";"),
    )
    return (
        when(expr("op = 'I'"), insert_statement(table, schema, "after."))
        .when(expr("op = 'D'"), concat(lit(f"DELETE FROM {table}"), where_clause))
        .otherwise(
            concat(
                lit(f"UPDATE {table} SET "), concat_ws(", ", *assignments), where_clause
            )
        )
    )
