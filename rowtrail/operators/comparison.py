"""Compare many pairs of development and production schemas in one run.

Each distinct (``dev``, ``prod``) is compared once, and the results are then joined back to the requested pairs.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from rowtrail.operators.catalog import Catalog
from rowtrail.operators.frames import aggregate, derive_columns, union_all
from rowtrail.operators.similarity import find_similar_sets
from rowtrail.operators.skew import HotKeys, fan_join, skew_join
from rowtrail.sources.scratch import materialize

COMPARISON_KEY = ("dev", "prod")

# Weight for hot key detection: each comparison row joins to the rows of an entire schema.
_ROWS_PER_SCHEMA = 100
_TABLE_KEY = ("owner", "table_name")
_N_TABLE_BUCKETS = 1 << 19
_UNPIVOT_SIDES_SQL = "stack(2, true, dev, false, prod) AS (is_dev, owner)"
_COLUMN_ATTRIBUTES = (
    "column_name",
    "data_type",
    "data_length",
    "data_precision",
    "data_scale",
    "nullable",
)


def unpivot_schema_pairs(pairs_df: DataFrame) -> DataFrame:
    """Unpivot each pair into two rows with ``side`` ('dev' or 'prod') and the upper-cased schema name as ``owner``."""
    unpivot_expr = "stack(2, 'dev', upper(dev_schema), 'prod', upper(prod_schema)) AS (side, owner)"
    return pairs_df.selectExpr("pair_id", unpivot_expr)


class SchemaComparison:
    """Compute the schema differences for each requested pair. Pairs with an unknown schema are skipped."""

    def __init__(self, catalog: Catalog, pairs_df: DataFrame):
        self.catalog = catalog
        sides_df = skew_join(
            unpivot_schema_pairs(pairs_df),
            derive_columns(catalog.schemas, known="true"),
            ["owner"],
            "left",
        )
        pivot_exprs = {
            side: f"max(owner) FILTER (WHERE side = '{side}')"
            for side in COMPARISON_KEY
        }
        unknown_expr = "collect_list(struct(side, owner)) FILTER (WHERE known IS NULL)"
        self._requested = materialize(
            aggregate(sides_df, ["pair_id"], **pivot_exprs, unknown=unknown_expr)
        )
        self.pairs = self._requested.filter("size(unknown) = 0").drop("unknown")
        self.compared = (
            self.pairs.filter("dev != prod").select(*COMPARISON_KEY).distinct()
        )

    @property
    def errors(self) -> DataFrame:
        """The ``pair_id``, ``side`` and ``owner`` of each schema that does not exist."""
        return self._requested.selectExpr(
            "pair_id", "inline(unknown)", "'unknown_schema' AS error"
        )

    def for_pairs(self, df: DataFrame, *select_exprs: str) -> DataFrame:
        """Join comparison results to every pair that requested them, selecting ``pair_id`` and ``select_exprs``.

        ``df`` should be materialized.
        """
        df = df.selectExpr(*COMPARISON_KEY, *select_exprs)
        hot_comparisons = HotKeys.of(
            self.pairs, COMPARISON_KEY, weight=_ROWS_PER_SCHEMA
        )
        per_pair_df = fan_join(
            df, self.pairs, COMPARISON_KEY, other_hot=hot_comparisons
        )
        return per_pair_df.selectExpr("pair_id", *df.columns[len(COMPARISON_KEY) :])

    def side_by_side(
        self, df: DataFrame, keys: Sequence[str], like: DataFrame | None = None
    ) -> DataFrame:
        """Return the keys whose catalog rows differ by schema, with other columns as ``in_dev`` and ``in_prod``."""
        value_columns = [
            column for column in df.columns if column not in ("owner", *keys)
        ]
        return _find_differences(
            self._per_side(df, df if like is None else like), keys, value_columns
        )

    def objects(self, with_structure: bool = False) -> DataFrame:
        """Return each table and procedure in either schema, with the ``reason`` it differs, or null.

        The reason is 'missing' (only in dev), 'obsolete' (only in prod) or, if ``with_structure`` is set, 'changed'.
        A table is 'changed' if it has columns in dev and its column names or types differ in prod.
        """
        objects_df = self.catalog.objects.filter(
            "object_type IN ('TABLE', 'PROCEDURE')"
        )
        df = objects_df.selectExpr(
            "owner", "object_type", "object_name", "true AS listed"
        )
        agg_exprs = {
            "in_dev": "bool_or(listed AND is_dev)",
            "in_prod": "bool_or(listed AND NOT is_dev)",
        }
        changed_clause = ""
        if with_structure:
            df = union_all([df, self._structures()])
            # Matching dev and prod digests XOR to zero.
            agg_exprs["differs"] = (
                "bool_or(is_dev AND NOT listed) AND (bit_xor(hash_a) != 0 OR bit_xor(hash_b) != 0)"
            )
            changed_clause = "WHEN differs THEN 'changed'"
        group_keys = [*COMPARISON_KEY, "object_type", "object_name"]
        compared_df = aggregate(
            self._per_side(df, like=objects_df), group_keys, **agg_exprs
        ).filter("in_dev OR in_prod")
        reason_expr = f"CASE WHEN NOT in_prod THEN 'missing' WHEN NOT in_dev THEN 'obsolete' {changed_clause} END"
        return compared_df.selectExpr(*group_keys, f"{reason_expr} AS reason")

    @cached_property
    def one_sided(self) -> DataFrame:
        """The missing and obsolete `objects`, materialized. Reuses `differences` if it is already cached."""
        if "differences" in vars(self):
            return self.differences.filter("reason != 'changed'")
        return materialize(self.objects().filter("reason IS NOT NULL"))

    @cached_property
    def differences(self) -> DataFrame:
        """The missing, obsolete and changed `objects`, materialized."""
        return materialize(
            self.objects(with_structure=True).filter("reason IS NOT NULL")
        )

    def in_common_tables(self, df: DataFrame) -> DataFrame:
        """Filter to the rows whose ``table_name`` exists in both schemas."""
        common_df = self.objects().filter("object_type = 'TABLE' AND reason IS NULL")
        tables_df = common_df.withColumnRenamed("object_name", "table_name")
        return materialize(
            skew_join(df, tables_df, [*COMPARISON_KEY, "table_name"], "semi")
        )

    def changed_structures(self) -> DataFrame:
        """Return each changed table with its column count and ``name:type`` list in dev and prod."""
        changed_df = self.differences.filter("reason = 'changed'")
        sides_df = changed_df.selectExpr(
            *COMPARISON_KEY,
            "object_name AS table_name",
            "explode(array(dev, prod)) AS owner",
        )
        column_expr = (
            "struct(column_name, concat(column_name, ':', nvl(data_type, '')) AS text)"
        )
        agg_exprs = {
            f"in_{side}": f"sort_array(collect_set({column_expr}) FILTER (WHERE owner = {side}))"
            for side in COMPARISON_KEY
        }
        return derive_columns(
            materialize(
                aggregate(
                    self.columns_of(sides_df, prefilter=True),
                    [*COMPARISON_KEY, "table_name"],
                    **agg_exprs,
                )
            ),
            **{
                f"{side}_columns": f"bigint(size(in_{side}))" for side in COMPARISON_KEY
            },
            **{
                f"{side}_structure": f"nullif(array_join(in_{side}.text, ','), '')"
                for side in COMPARISON_KEY
            },
        )

    def column_differences(self) -> DataFrame:
        """Return each column that differs in a table common to both schemas, with the first matching ``difference``.

        Table digests are compared first, so the columns of identical tables are never shuffled. The digest is a sum,
        which allows partial aggregation; a duplicate catalog row only causes its table to be compared column by column.
        """
        # Hashing skips nulls, so null flags are needed to distinguish precision-only from scale-only columns.
        hash_inputs = ", ".join(
            f"{column} IS NULL, {column}" for column in _COLUMN_ATTRIBUTES
        )
        digest_expr = f"sum(CAST(xxhash64({hash_inputs}) AS decimal(19)))"
        digests_df = aggregate(
            self.catalog.columns, ["owner", "table_name"], digest=digest_expr
        )
        candidates_df = self.in_common_tables(
            self.side_by_side(digests_df, ["table_name"], like=self.catalog.objects)
        )
        columns_df = derive_columns(
            self.columns_of(
                candidates_df.selectExpr(
                    *COMPARISON_KEY, "table_name", _UNPIVOT_SIDES_SQL
                )
            ),
            size="struct(data_length, data_precision, data_scale)",
        )
        difference_expr = """
            CASE WHEN in_prod IS NULL THEN 'only_in_dev'
                 WHEN in_dev IS NULL THEN 'only_in_prod'
                 WHEN in_dev.data_type IS DISTINCT FROM in_prod.data_type THEN 'type'
                 WHEN in_dev.size != in_prod.size THEN 'size'
                 ELSE 'nullability' END
        """
        diff_df = _find_differences(
            columns_df, ["table_name", "column_name"], ["data_type", "size", "nullable"]
        )
        return derive_columns(diff_df, difference=difference_expr)

    def key_differences(self) -> DataFrame:
        """Return the primary, unique and foreign keys of common tables that exist in only one schema.

        Keys are compared by definition, because generated constraint names differ between databases.
        ``r_owner`` is null for a foreign key that references its own schema.
        """
        constraints_df = self.catalog.constraints
        constraint_columns = ["table_name", "constraint_type", "key_columns"]
        reference_columns = ["r_owner", "r_table_name", "r_key_columns"]
        unique_keys_df = constraints_df.filter("constraint_type IN ('P', 'U')").select(
            "owner", *constraint_columns, "constraint_name"
        )
        foreign_keys_df = derive_columns(
            self.catalog.foreign_keys(with_columns=True).drop("r_constraint_name"),
            constraint_type="'R'",
            r_owner="nullif(r_owner, owner)",
        )
        diff_df = self.side_by_side(
            union_all([unique_keys_df, foreign_keys_df]),
            constraint_columns + reference_columns,
            like=constraints_df,
        )
        return self.in_common_tables(
            diff_df.filter("in_dev IS NULL OR in_prod IS NULL")
        )

    def changed_procedures(self) -> DataFrame:
        """Return the common procedures whose source differs, with its ``length`` under ``in_dev`` and ``in_prod``."""
        digests_df = self.catalog.procedures.selectExpr(
            "owner",
            "object_name",
            "sha2(source, 256) AS digest",
            "bigint(length(source)) AS length",
        )
        return self.side_by_side(
            digests_df, ["object_name"], like=self.catalog.objects
        ).dropna()

    def drift(self) -> DataFrame:
        """Count each pair's differences by type and flag whether the pair is ``in_sync``."""
        count_exprs = {
            f"{reason}_{object_type}s": f"count_if(reason = '{reason}' AND object_type = '{object_type.upper()}')"
            for object_type, reasons in (
                ("table", ["missing", "changed", "obsolete"]),
                ("procedure", ["missing", "obsolete"]),
            )
            for reason in reasons
        }
        counts_df = aggregate(
            self.objects(with_structure=True), COMPARISON_KEY, **count_exprs
        )
        per_pair_df = skew_join(self.pairs, counts_df, COMPARISON_KEY, "left").fillna(0)
        return per_pair_df.selectExpr(
            "pair_id", *count_exprs, f"{' + '.join(count_exprs)} = 0 AS in_sync"
        )

    def rename_candidates(self, min_similarity: float) -> DataFrame:
        """Match missing and obsolete tables whose (column, type) sets meet the minimum Jaccard ``similarity``."""
        tables_df = self.one_sided.filter("object_type = 'TABLE'").selectExpr(
            *COMPARISON_KEY,
            "object_name AS table_name",
            "if(reason = 'missing', dev, prod) AS owner",
        )
        members_df = self.columns_of(tables_df).selectExpr(
            *COMPARISON_KEY,
            "owner = dev AS is_left",
            "table_name AS name",
            "struct(column_name, data_type) AS member",
        )
        similar_df = materialize(
            find_similar_sets(members_df, COMPARISON_KEY, min_similarity)
        )
        return similar_df.withColumnsRenamed(
            {"left_name": "dev_table", "right_name": "prod_table"}
        )

    def columns_of(self, tables_df: DataFrame, prefilter: bool = False) -> DataFrame:
        """Return the catalog's column rows, including duplicates, for each given ``owner`` and ``table_name``.

        ``prefilter`` adds a scan of ``tables_df`` to drop most unrelated rows before the join shuffles them. Only the
        tables' hash bucket IDs are broadcast, at most `_N_TABLE_BUCKETS` regardless of catalog size.
        """
        columns_df = self.catalog.columns
        if prefilter:
            bucket = pmod(xxhash64(*_TABLE_KEY), lit(_N_TABLE_BUCKETS))
            buckets_df = tables_df.select(bucket.alias("wanted")).distinct()
            columns_df = columns_df.join(
                broadcast(buckets_df), bucket == col("wanted"), "semi"
            )
        return fan_join(columns_df, tables_df, _TABLE_KEY, self._large_tables)

    @cached_property
    def _large_tables(self) -> HotKeys:
        return HotKeys.of(self.catalog.columns, _TABLE_KEY)

    def _per_side(self, df: DataFrame, like: DataFrame) -> DataFrame:
        """Join rows to each comparison of their ``owner``. ``like`` is a plain scan with the same hot keys."""
        sides_df = self.compared.selectExpr(*COMPARISON_KEY, _UNPIVOT_SIDES_SQL)
        catalog_hot_keys = HotKeys.of(like, ["owner"])
        comparison_hot_keys = HotKeys.of(sides_df, ["owner"], weight=_ROWS_PER_SCHEMA)
        return fan_join(df, sides_df, ["owner"], catalog_hot_keys, comparison_hot_keys)

    def _structures(self) -> DataFrame:
        """Compute a 128-bit digest of each table's column names and types, ignoring order and duplicate rows.

        A single shuffle and sort serves both to deduplicate a table's hashes and to combine them. Only tables
        too large for one task need a separate shuffle for each step.
        """
        hash_exprs = {
            f"hash_{salt}": f"xxhash64('{salt}', column_name, data_type)"
            for salt in "ab"
        }
        digest_exprs = {name: f"bit_xor({name})" for name in hash_exprs}
        small_df, large_df = self._large_tables.split(
            derive_columns(self.catalog.columns, **hash_exprs).select(
                *_TABLE_KEY, *hash_exprs
            ),
            _TABLE_KEY,
        )
        table_window = "PARTITION BY owner, table_name"
        ordered_window = f"{table_window} ORDER BY hash_a, hash_b"
        ranked_df = derive_columns(
            small_df,
            place=f"row_number() OVER ({ordered_window})",
            first_place=f"rank() OVER ({ordered_window})",
        )
        window_exprs = {
            name: f"{digest_expr} OVER ({table_window})"
            for name, digest_expr in digest_exprs.items()
        }
        small_digests_df = (
            derive_columns(ranked_df.filter("place = first_place"), **window_exprs)
            .filter("place = 1")
            .select(*_TABLE_KEY, *hash_exprs)
        )
        large_digests_df = aggregate(large_df.distinct(), _TABLE_KEY, **digest_exprs)
        # Materialize so that no task holds the sort buffer and the comparison's hash tables at the same time.
        structures_df = materialize(
            union_all([small_digests_df, large_digests_df])
        ).withColumnRenamed("table_name", "object_name")
        return derive_columns(structures_df, object_type="'TABLE'", listed="false")


def _find_differences(
    sides_df: DataFrame, keys: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Return the ``keys`` whose values differ between dev and prod, with the values as ``in_dev`` and ``in_prod``."""
    values_expr = f"struct({', '.join(value_columns)})"
    pivoted_df = aggregate(
        sides_df,
        [*COMPARISON_KEY, *keys],
        in_dev=f"max({values_expr}) FILTER (WHERE is_dev)",
        in_prod=f"max({values_expr}) FILTER (WHERE NOT is_dev)",
    )
    return materialize(pivoted_df.filter("in_dev IS DISTINCT FROM in_prod"))
