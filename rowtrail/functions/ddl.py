"""Column expressions that generate migration DDL from a catalog snapshot.

Every expression expects the target schema name in the ``prod`` column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    concat,
    expr,
    format_string,
    lit,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    substring_index,
    transform,
    upper,
    when,
)

_WHITESPACE = " \t\r\n"
_PROCEDURE_HEADER_PATTERN = (
    f'^[{_WHITESPACE}]*(?i:PROCEDURE)[{_WHITESPACE}]+("[^"]*"|[^{_WHITESPACE}(]+)'
)
_TABLE_REFERENCE_PATTERN = (
    '(?<![A-Za-z0-9_$#])(?i:FROM|JOIN|INTO|UPDATE)[ \t]+(?=("[^"]*"|[A-Za-z0-9_$#]+))'
)
_SIZE_PARTS = ("length", "precision", "scale")
_NAME_AND_TYPE = """
    concat_ws('', '"', column_name, '" ', data_type,
        CASE WHEN data_type IN ('VARCHAR2', 'CHAR') THEN concat('(', data_length, ')')
             WHEN data_type = 'NUMBER' THEN concat('(', data_precision, ',', nvl(data_scale, 0), ')')
        END)
"""


def column_definition() -> Column:
    """Build the ``"NAME" TYPE(size) [NOT NULL]`` definition of a catalog column."""
    return expr(f"concat({_NAME_AND_TYPE}, if(nullable = 'N', ' NOT NULL', ''))")


def alter_column(old: str, new: str) -> dict[str, Column]:
    """Build expressions to migrate a column of a populated table from ``old`` to ``new``. Either struct may be null.

    - ``ddl`` adds, drops or modifies the column without adding NOT NULL. It is null if no such statement applies.
    - ``after_backfill`` adds the NOT NULL constraint and should run once every row has a value.
    - ``needs`` flags required manual work: 'known_type' if the type is missing from the catalog, 'conversion' if
      stored values must change type, 'fitting_values' if the column is narrowed, or otherwise 'backfill' if it
      becomes NOT NULL.
    """
    old_type = _sized_type_sql(old)
    new_type = _sized_type_sql(new)
    was_required, is_required = (f"({side}.nullable <=> 'N')" for side in (old, new))
    type_change = f"if({old_type} <=> {new_type}, NULL, {new_type})"
    modify_clause = f"nullif(concat_ws(' ', {type_change}, if({was_required} AND NOT {is_required}, 'NULL', NULL)), '')"
    alter_prefix = """'ALTER TABLE "', prod, '"."', table_name, '" '"""
    quoted_column = """'"', column_name, '"'"""
    adds_not_null = f"{is_required} AND NOT {was_required}"
    is_narrowed = " OR ".join(
        f"{new_size} < {old_size}"
        for old_size, new_size in zip(_capacity_exprs(old), _capacity_exprs(new))
    )
    expressions = {
        "ddl": f"""
            CASE WHEN {new} IS NULL THEN concat({alter_prefix}, 'DROP COLUMN ', {quoted_column}, ';')
                 WHEN {old} IS NULL THEN concat({alter_prefix}, 'ADD (', {quoted_column}, ' ', {new_type}, ');')
                 ELSE concat({alter_prefix}, 'MODIFY (', {quoted_column}, ' ', {modify_clause}, ');') END
        """,
        "needs": f"""
            CASE WHEN {new} IS NULL THEN NULL
                 WHEN {old} IS NULL AND {new_type} IS NULL THEN 'known_type'
                 WHEN {old} IS NOT NULL AND {old}.data_type IS DISTINCT FROM {new}.data_type
                     THEN nvl2({new_type}, 'conversion', 'known_type')
                 WHEN {old_type} != {new_type} AND ({is_narrowed}) THEN 'fitting_values'
                 WHEN {adds_not_null} THEN 'backfill' END
        """,
        "after_backfill": f"if({adds_not_null}, concat({alter_prefix}, 'MODIFY (', {quoted_column}, ' NOT NULL);'), NULL)",
    }
    return {name: expr(expression) for name, expression in expressions.items()}


def primary_key_definition() -> Column:
    """Build the table constraint clause for a primary key."""
    return format_string(
        'CONSTRAINT "%s" PRIMARY KEY (%s)',
        "constraint_name",
        _join_quoted_names("key_columns"),
    )


def foreign_key_definition() -> Column:
    """Build the table constraint clause for a resolved foreign key, remapping ``dev`` references to ``prod``."""
    return format_string(
        'CONSTRAINT "%s" FOREIGN KEY (%s) REFERENCES "%s"."%s" (%s)',
        "constraint_name",
        _join_quoted_names("key_columns"),
        expr("if(r_owner = dev, prod, r_owner)"),
        "r_table_name",
        _join_quoted_names("r_key_columns"),
    )


def create_table(table: str, definitions: Column) -> Column:
    """Build a CREATE TABLE statement with each of the ``definitions`` on its own line."""
    lines = transform(definitions, lambda definition: concat(lit("\n    "), definition))
    return format_string(
        'CREATE TABLE "%s"."%s" (%s\n);', "prod", table, array_join(lines, ",")
    )


def join_source_lines() -> Column:
    """Concatenate a routine's ``source_lines`` in line order, or return an empty string if there are none."""
    return expr("""
        nvl(array_join(sort_array(transform(source_lines, source ->
            struct(source.line IS NULL AS unnumbered, source.line AS line, source.text AS text))).text, ''), '')
        """)


def create_procedure(name_column: str, source_column: str) -> Column:
    """Build a CREATE OR REPLACE PROCEDURE statement with exactly one header and a trailing semicolon."""
    source = col(source_column)
    header = format_string('CREATE OR REPLACE PROCEDURE "%s"."%s"', "prod", name_column)
    body = when(
        source.rlike(_PROCEDURE_HEADER_PATTERN),
        regexp_replace(source, _PROCEDURE_HEADER_PATTERN, ""),
    ).otherwise(concat(lit(" AS\n"), source))
    statement = rtrim(concat(header, body), lit(_WHITESPACE))
    return when(statement.endswith(";"), statement).otherwise(
        concat(statement, lit(";"))
    )


def drop_object() -> Column:
    """Build the DROP statement for a catalog object."""
    return format_string('DROP %s "%s"."%s";', "object_type", "prod", "object_name")


def extract_referenced_tables(line_column: str) -> Column:
    """Extract the table names after FROM, JOIN, INTO or UPDATE in a source line, ignoring any ``--`` comment.

    Quoted identifiers keep their case; unquoted identifiers are uppercased.
    """

    def normalize_identifier(name: Column) -> Column:
        return when(name.startswith('"'), btrim(name, lit('"'))).otherwise(upper(name))

    return transform(
        regexp_extract_all(
            substring_index(line_column, "--", 1), lit(_TABLE_REFERENCE_PATTERN), 1
        ),
        normalize_identifier,
    )


def _sized_type_sql(column: str) -> str:
    """Return SQL that renders a data type with its length, precision and scale, as applicable.

    The catalog counts two bytes per character for NCHAR and NVARCHAR2.
    """
    data_type, length, precision, scale = f"{column}.data_type", *(
        f"{column}.size.data_{part}" for part in _SIZE_PARTS
    )
    return f"""
        concat(nullif({data_type}, ''), nvl(concat('(',
            CASE WHEN {data_type} IN ('VARCHAR2', 'VARCHAR', 'CHAR', 'RAW', 'UROWID') THEN string({length})
                 WHEN {data_type} IN ('NVARCHAR2', 'NCHAR') THEN string(({length} + 1) DIV 2)
                 WHEN {data_type} = 'FLOAT' THEN string({precision})
                 WHEN {data_type} = 'NUMBER' AND nvl({precision}, {scale}) IS NOT NULL
                     THEN concat(nvl(string({precision}), '*'), ',', nvl({scale}, 0))
            END, ')'), ''))
    """


def _capacity_exprs(column: str) -> list[str]:
    """Return SQL expressions for a column's capacity in bytes, integer digits and fractional digits."""
    length, precision, scale = (f"{column}.size.data_{part}" for part in _SIZE_PARTS)
    return [
        length,
        f"nvl({precision} - nvl({scale}, 0), 999)",
        f"nvl({scale}, nvl2({precision}, 0, 999))",
    ]


def _join_quoted_names(names_column: str) -> Column:
    return expr(
        f"""concat_ws(',', transform({names_column}, name -> concat('"', nvl(name, ''), '"')))"""
    )
