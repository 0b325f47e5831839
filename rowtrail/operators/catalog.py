"""A data dictionary snapshot covering any number of schemas, and its foreign key graph."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from rowtrail.functions.ddl import join_source_lines, extract_referenced_tables
from rowtrail.model import TableSpec
from rowtrail.operators import graph
from rowtrail.operators.frames import aggregate, derive_columns
from rowtrail.operators.skew import HotKeys, skew_join
from rowtrail.sources.scratch import materialize
from rowtrail.sources.tables import (
    CATALOG_COLUMNS,
    CATALOG_CONSTRAINTS,
    CATALOG_OBJECTS,
)


class Catalog:
    """Object, column and constraint metadata, each loaded lazily with ``read``.

    Rows may be duplicated, and names are case-sensitive.
    """

    def __init__(self, read: Callable[[TableSpec], DataFrame]):
        self._read = read

    @cached_property
    def objects(self) -> DataFrame:
        return self._read(CATALOG_OBJECTS)

    @cached_property
    def columns(self) -> DataFrame:
        return self._read(CATALOG_COLUMNS)

    @cached_property
    def constraints(self) -> DataFrame:
        return self._read(CATALOG_CONSTRAINTS)

    @property
    def schemas(self) -> DataFrame:
        """The ``owner`` of each existing schema."""
        return self.objects.filter("object_type = 'SCHEMA'").select("owner").distinct()

    @property
    def tables(self) -> DataFrame:
        """The ``owner`` and ``table_name`` of each table, excluding views."""
        return (
            self.objects.filter("object_type = 'TABLE'")
            .selectExpr("owner", "object_name AS table_name")
            .distinct()
        )

    @property
    def procedures(self) -> DataFrame:
        """The ``owner``, ``object_name`` and full ``source`` text of each procedure."""
        procedures = self.objects.filter("object_type = 'PROCEDURE'")
        return procedures.select(
            "owner", "object_name", join_source_lines().alias("source")
        ).distinct()

    def table_uses(self) -> DataFrame:
        """Return each routine's references per ``table_name``, with their line count (``n_lines``) and ``first_line``."""
        routine_key = ["owner", "object_type", "object_name"]
        routines = self.objects.filter(
            "object_type IN ('PROCEDURE', 'FUNCTION', 'PACKAGE', 'TRIGGER')"
        )
        lines = routines.selectExpr(
            *routine_key, "posexplode(source_lines) AS (place, source)"
        )
        references = lines.select(
            *routine_key,
            "place",
            "source.line",
            explode(extract_referenced_tables("source.text")).alias("table_name"),
        )
        return aggregate(
            references,
            [*routine_key, "table_name"],
            n_lines="count(DISTINCT place)",
            first_line="min(line)",
        )

    def foreign_keys(self, with_columns: bool = False) -> DataFrame:
        """Return each foreign key whose referenced constraint exists, with the referenced ``r_table_name``.

        ``with_columns`` adds the ``key_columns`` and the referenced ``r_key_columns``.
        """
        join_key = ["r_owner", "r_constraint_name"]
        extra_columns = ["key_columns"] if with_columns else []
        constraint_columns = ["owner", "constraint_name", "table_name", *extra_columns]
        referencing = (
            self.constraints.filter("constraint_type = 'R'")
            .dropna(subset=join_key)
            .select(*constraint_columns, *join_key)
        )
        referenced = self.constraints.selectExpr(
            *(f"{column} AS r_{column}" for column in constraint_columns)
        )
        return skew_join(
            referencing.distinct(),
            referenced.distinct(),
            join_key,
            hot=HotKeys.of(referencing, join_key),
        )

    def dependencies(self, foreign_keys: DataFrame | None = None) -> DataFrame:
        """Count the foreign keys (``n_keys``) between each ``child`` and ``parent`` table with the same ``owner``.

        Pass ``foreign_keys`` if they have already been resolved.
        """
        same_schema_keys = (foreign_keys or self.foreign_keys()).filter(
            "r_owner = owner"
        )
        edges = same_schema_keys.selectExpr(
            "owner", "table_name AS child", "r_table_name AS parent"
        )
        return aggregate(edges, edges.columns, n_keys="count(*)")

    def contents(self) -> DataFrame:
        """Return ``n_tables`` and ``n_procedures`` for each existing schema."""
        objects = self.objects.filter("object_type IN ('SCHEMA', 'TABLE', 'PROCEDURE')")
        counts = aggregate(
            objects.select("owner", "object_type", "object_name").distinct(),
            ["owner"],
            known="bool_or(object_type = 'SCHEMA')",
            n_tables="count_if(object_type = 'TABLE')",
            n_procedures="count_if(object_type = 'PROCEDURE')",
        )
        return counts.filter("known")

    def impact(self) -> DataFrame:
        """Summarize each referenced table's dependents across all schemas: counts, schema count and maximum distance."""
        edges = self.foreign_keys().selectExpr(
            "struct(owner, table_name) AS child",
            "struct(r_owner AS owner, r_table_name AS table_name) AS parent",
        )
        return aggregate(
            graph.descendant_counts(edges, family="owner").selectExpr(
                "ancestor.*", "family", "distance", "n_nodes"
            ),
            ["owner", "table_name"],
            n_direct="sum(n_nodes) FILTER (WHERE distance = 1)",
            n_total="sum(n_nodes)",
            n_schemas="count(DISTINCT family)",
            max_distance="max(distance)",
        )

    def components(self) -> DataFrame:
        """Return each table's connected component within its schema.

        ``component`` is the smallest table name in the component and ``n_tables`` is its size.
        """
        tables = materialize(self.tables)
        valid_edges = edges = materialize(self.dependencies())
        for side in ("child", "parent"):
            endpoints = tables.withColumnRenamed("table_name", side)
            valid_edges = skew_join(
                valid_edges,
                endpoints,
                ["owner", side],
                "semi",
                HotKeys.of(edges, ["owner", side]),
            )
        non_root_tables = graph.components(valid_edges, ["owner"]).withColumnRenamed(
            "node", "table_name"
        )
        with_component = derive_columns(
            tables.join(non_root_tables, ["owner", "table_name"], "left"),
            component="nvl(component, table_name)",
        )
        component_key = ["owner", "component"]
        sizes = aggregate(non_root_tables, component_key, n_followers="count(*)")
        with_size = skew_join(
            with_component,
            sizes,
            component_key,
            "left",
            HotKeys.of(non_root_tables, component_key),
        )
        return with_size.selectExpr(
            "owner", "table_name", "component", "nvl(n_followers, 0) + 1 AS n_tables"
        )
