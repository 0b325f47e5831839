"""Generate ordered DDL statements from schema differences. Statements are returned as text and never executed."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rowtrail.functions import ddl
from rowtrail.operators import graph_sets
from rowtrail.operators.comparison import COMPARISON_KEY, SchemaComparison
from rowtrail.operators.frames import aggregate, derive_columns, union_all
from rowtrail.operators.sequence import number_rows_per_key
from rowtrail.operators.skew import HotKeys, fan_join, skew_join
from rowtrail.session import run_concurrently
from rowtrail.sources.scratch import materialize

# Sort keys for the objects in a script: parents first, then cycle members, then objects blocked by cycles.
_SCRIPT_ORDER = ("is_procedure", "is_unordered", "is_blocked", "level", "object_name")
_TABLE = [*COMPARISON_KEY, "object_name"]
_DEV_TABLE = ["dev", "object_name"]
_IS_ROOT = "object_type = 'TABLE' AND reason != 'obsolete'"


class Migration:
    """Plans the changes that bring each production schema in line with its development schema."""

    def __init__(self, comparison: SchemaComparison):
        self.comparison = comparison
        self._spark = comparison.pairs.sparkSession
        self._keys = materialize(comparison.catalog.foreign_keys(with_columns=True))
        self._edges = materialize(
            comparison.catalog.dependencies(self._keys).drop("n_keys")
        )

    def closure(self) -> DataFrame:
        """Return missing and changed tables and their transitive dependencies (reason 'dependency'), with the ``distance``."""
        roots = self.comparison.differences.filter(_IS_ROOT)
        start_nodes = roots.selectExpr(*COMPARISON_KEY, "object_name AS node")
        reachable = graph_sets.shortest_distances(
            start_nodes, self._edges.withColumnRenamed("owner", "dev"), ["dev"]
        )
        with_reasons = reachable.withColumnRenamed("node", "object_name").join(
            roots, _TABLE, "left"
        )
        return materialize(
            derive_columns(
                with_reasons, object_type="'TABLE'", reason="nvl(reason, 'dependency')"
            )
        )

    def tables_to_create(self) -> DataFrame:
        """Return the `closure` with each table's ``state``, ``level``, ``cycle`` and sort keys."""
        tables, levels = self._beside_closure(graph_sets.levels_and_cycles)
        table_levels = derive_columns(levels, is_unordered="level IS NULL")
        annotated = derive_columns(
            skew_join(tables, table_levels, _DEV_TABLE, "left"),
            state="CASE WHEN cycle IS NOT NULL THEN 'cyclic' WHEN is_unordered THEN 'blocked' ELSE 'ordered' END",
            level="if(is_unordered, NULL, nvl(level, 0))",
            is_procedure="false",
            is_unordered="is_unordered IS TRUE",
            is_blocked="is_unordered IS TRUE AND cycle IS NULL",
        )
        return materialize(annotated)

    def cycles(self) -> DataFrame:
        """Return the tables to create that are in a dependency cycle, with their ``cycle`` and ``cycle_size``."""
        tables, members = self._beside_closure(graph_sets.cycle_members)
        members_with_size = skew_join(
            members,
            aggregate(members, ["dev", "cycle"], cycle_size="count(*)"),
            ["dev", "cycle"],
        )
        return materialize(skew_join(tables, members_with_size, _DEV_TABLE))

    def objects_to_drop(self) -> DataFrame:
        """Return the obsolete objects with their ``ddl`` and sort keys that put children before parents."""
        obsolete = self.comparison.one_sided.filter("reason = 'obsolete'")
        tables = obsolete.filter("object_type = 'TABLE'")
        reversed_edges = self._edges.filter("child != parent").selectExpr(
            "owner AS prod", "parent AS child", "child AS parent"
        )
        outgoing_edges = fan_join(
            reversed_edges,
            tables.selectExpr(*COMPARISON_KEY, "object_name AS child"),
            ["prod", "child"],
        )
        targets = tables.selectExpr(*COMPARISON_KEY, "object_name AS parent")
        obsolete_edges = skew_join(
            materialize(outgoing_edges), targets, targets.columns, "semi"
        )
        drop_levels = graph_sets.levels(obsolete_edges, COMPARISON_KEY).selectExpr(
            *COMPARISON_KEY,
            "'TABLE' AS object_type",
            "node AS object_name",
            "level",
            "level IS NULL AS is_unordered",
        )
        annotated = derive_columns(
            obsolete.join(drop_levels, [*_TABLE, "object_type"], "left").withColumn(
                "ddl", ddl.drop_object()
            ),
            is_procedure="object_type = 'PROCEDURE'",
            is_unordered="is_unordered IS TRUE",
            is_blocked="false",
        )
        return materialize(annotated)

    def steps(self) -> DataFrame:
        """Return every statement with its ``step`` number: tables to create, then procedures, then drops."""
        procedures = derive_columns(
            procedure_statements(self.comparison, self.comparison.differences),
            is_procedure="true",
        )
        tables, drops = run_concurrently(
            self._spark, self.tables_to_create, self.objects_to_drop
        )
        tables = table_statements(self.comparison, tables, self._keys)
        creates = derive_columns(union_all([tables, procedures]), action="'CREATE'")
        statements = derive_columns(
            union_all([creates, derive_columns(drops, action="'DROP'")]),
            in_cycle="cycle IS NOT NULL",
        )
        return number_rows_per_key(
            materialize(statements), COMPARISON_KEY, ["action", *_SCRIPT_ORDER], "step"
        )

    def _beside_closure(
        self, algorithm: Callable[[DataFrame, Sequence[str]], DataFrame]
    ) -> list[DataFrame]:
        """Compute the `closure` and concurrently run ``algorithm`` on the development schemas that have one.

        In a large schema both take one iteration per level, so running them sequentially would double the runtime.
        """
        schemas = self.comparison.differences.filter(_IS_ROOT).select("dev").distinct()
        edges = skew_join(
            self._edges.withColumnRenamed("owner", "dev"), schemas, ["dev"], "semi"
        )
        return run_concurrently(
            self._spark,
            self.closure,
            lambda: algorithm(edges, ["dev"]).withColumnRenamed("node", "object_name"),
        )


def assign_positions(objects: DataFrame) -> DataFrame:
    """Assign a 1-based ``position`` to each comparison's tables to create or objects to drop."""
    return number_rows_per_key(objects, COMPARISON_KEY, _SCRIPT_ORDER, "position")


def table_statements(
    comparison: SchemaComparison, tables: DataFrame, foreign_keys: DataFrame
) -> DataFrame:
    """Add the ``ddl`` that creates each listed dev table in prod: columns first, then key constraints sorted by name."""
    catalog = comparison.catalog
    join_keys = ["owner", "table_name"]
    dev_tables = tables.selectExpr(*_TABLE, "dev AS owner", "object_name AS table_name")
    hot_keys = HotKeys.of(catalog.constraints, join_keys)
    columns = comparison.columns_of(dev_tables).withColumn(
        "text", ddl.column_definition()
    )
    definitions = [
        columns.selectExpr(
            *_TABLE,
            "int(column_id IS NULL) AS part",
            "column_id",
            "column_name AS name",
            "text",
        )
    ]
    for constraints, definition in (
        (
            catalog.constraints.filter("constraint_type = 'P'"),
            ddl.primary_key_definition(),
        ),
        (foreign_keys, ddl.foreign_key_definition()),
    ):
        table_constraints = fan_join(
            constraints, dev_tables, join_keys, hot_keys
        ).withColumn("text", definition)
        definitions.append(
            table_constraints.selectExpr(
                *_TABLE, "2 AS part", "constraint_name AS name", "text"
            )
        )
    # A table's definitions form a single statement, so they must be collected into one row.
    sorted_definitions = (
        "sort_array(collect_set(struct(part, column_id, name, text))).text"
    )
    bodies = aggregate(union_all(definitions), _TABLE, items=sorted_definitions)
    statement = ddl.create_table("object_name", expr("nvl(items, array())"))
    return (
        tables.join(bodies, _TABLE, "left").withColumn("ddl", statement).drop("items")
    )


def column_statements(comparison: SchemaComparison) -> DataFrame:
    """Return column differences in common tables that need DDL or a manual decision; see `ddl.alter_column`."""
    annotated = comparison.column_differences().withColumns(
        ddl.alter_column("in_prod", "in_dev")
    )
    return annotated.filter("ddl IS NOT NULL OR needs IS NOT NULL")


def procedure_statements(
    comparison: SchemaComparison, differences: DataFrame
) -> DataFrame:
    """Return the missing procedures in ``differences``, with the ``ddl`` that creates each in prod."""
    missing = differences.filter("object_type = 'PROCEDURE' AND reason = 'missing'")
    with_source = skew_join(
        missing,
        comparison.catalog.procedures.withColumnRenamed("owner", "dev"),
        _DEV_TABLE,
    )
    return with_source.withColumn(
        "ddl", ddl.create_procedure("object_name", "source")
    ).drop("source")


def find_blocking_foreign_keys(comparison: SchemaComparison) -> DataFrame:
    """Find foreign keys in any schema that reference an ``obsolete_table`` and will not be dropped with it."""
    obsolete = comparison.one_sided.filter(
        "object_type = 'TABLE' AND reason = 'obsolete'"
    )
    targets = obsolete.selectExpr(
        *COMPARISON_KEY, "prod AS r_owner", "object_name AS r_table_name"
    )
    foreign_keys = materialize(comparison.catalog.foreign_keys())
    referencing_keys = materialize(
        fan_join(foreign_keys, targets, ["r_owner", "r_table_name"])
    )
    dropped_tables = obsolete.selectExpr(
        *COMPARISON_KEY, "prod AS owner", "object_name AS table_name"
    )
    return skew_join(
        referencing_keys, dropped_tables, dropped_tables.columns, "anti"
    ).withColumnRenamed("r_table_name", "obsolete_table")


def find_broken_routines(comparison: SchemaComparison) -> DataFrame:
    """Find references to obsolete tables from prod routines that are not being dropped."""
    obsolete = comparison.one_sided.filter("reason = 'obsolete'")
    tables = obsolete.filter("object_type = 'TABLE'").selectExpr(
        *COMPARISON_KEY, "object_name AS table_name"
    )
    references = materialize(
        comparison.catalog.table_uses().withColumnRenamed("owner", "prod")
    )
    affected = materialize(fan_join(references, tables, ["prod", "table_name"]))
    return materialize(skew_join(affected, obsolete, [*_TABLE, "object_type"], "anti"))


def render_script_lines(plan: DataFrame) -> DataFrame:
    """Render the statements for all pairs as commented SQL, sorted so that the output files concatenate in step order."""
    text_expr = """
        concat(if(step = 1, concat('-- Pair ', pair_id, '\\n'), ''),
               '-- Step ', step, ': ', reason, ' ', lower(object_type), if(in_cycle, ', part of a cycle', ''),
               '\\n', ddl, '\\n')
    """
    return plan.orderBy("pair_id", "step").selectExpr(f"{text_expr} AS text")
