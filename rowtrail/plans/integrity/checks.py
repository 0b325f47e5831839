"""Data quality checks on tables and pending requests, run before changes are applied."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtrail.operators import constraints, merge, requests
from rowtrail.operators.frames import union_all
from rowtrail.sources.exports import read_table, read_tables
from rowtrail.sources.output import OutputFolder
from rowtrail.sources.scratch import materialize
from rowtrail.sources.tables import CHANGE_REQUESTS, GROUPS, SCHOOL_SPECS, SHOP_SPECS


def validate_requests(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Ingest the raw request feed: deduplicate, normalize names and validate each request's structure.

    Writes valid requests partitioned by table and quarantines invalid ones with their ``verdict``.
    """
    classified = materialize(
        requests.classify_requests(
            read_table(spark, data_dir, CHANGE_REQUESTS), SCHOOL_SPECS + SHOP_SPECS
        )
    )
    valid_requests = classified.filter("verdict = 'ok'").drop("verdict", "n_deliveries")
    outputs = {
        CHANGE_REQUESTS.stored_as: valid_requests,
        "quarantine": classified.filter("verdict != 'ok'"),
    }
    OutputFolder(spark, output_dir).replace_all(
        outputs, partition_by={CHANGE_REQUESTS.stored_as: ["table_name"]}
    )
    return classified.select(
        "request_id", "table_name", "query_type", "verdict", "n_deliveries"
    )


def affected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the affected row and unmatched request counts per table for the pending updates and deletes."""
    feed = read_table(spark, data_dir, CHANGE_REQUESTS)
    return requests.preview_affected_rows(
        feed, read_tables(spark, data_dir, SCHOOL_SPECS + SHOP_SPECS)
    )


def assign_surrogate_keys(
    spark: SparkSession, data_dir: str, *, first_key: int | None = None
) -> DataFrame:
    """Assign consecutive surrogate keys, in request order, to pending shop inserts without an id."""
    feed = read_table(spark, data_dir, CHANGE_REQUESTS)
    return requests.assign_keys(
        feed, read_tables(spark, data_dir, SHOP_SPECS), first_key
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find group names that would be duplicated after applying all pending inserts and renames."""
    pending_requests = requests.get_deduplicated_requests(
        read_table(spark, data_dir, CHANGE_REQUESTS), GROUPS, "IU"
    )
    return merge.find_unique_violations(
        read_table(spark, data_dir, GROUPS), pending_requests, GROUPS, "name"
    )


def check_constraints(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write and return the key, not-null and length violations in the shop tables, including pending inserts."""
    feed = read_table(spark, data_dir, CHANGE_REQUESTS)
    violations = []
    for spec, existing_rows in read_tables(spark, data_dir, SHOP_SPECS).items():
        combined_rows = existing_rows.union(
            requests.get_deduplicated_requests(feed, spec, "I").selectExpr(
                *spec.columns
            )
        )
        violations += [
            constraints.find_key_violations(combined_rows, spec),
            constraints.find_row_violations(combined_rows, spec),
        ]
    return OutputFolder(spark, output_dir).replace("violations", union_all(violations))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing parent keys referenced by orders, items and students, with the orphan count for each."""
    return constraints.find_missing_parents(
        read_tables(spark, data_dir, SHOP_SPECS + SCHOOL_SPECS)
    )
