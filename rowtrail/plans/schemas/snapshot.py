"""Readers for the catalog snapshot used by all schema jobs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import SparkSession

from rowtrail.operators.catalog import Catalog
from rowtrail.operators.comparison import SchemaComparison
from rowtrail.sources.exports import read_table
from rowtrail.sources.tables import SCHEMA_PAIRS


def read_catalog(spark: SparkSession, folder: str) -> Catalog:
    """Read the catalog snapshot in ``folder``. Only the tables that the job uses need to exist."""
    return Catalog(partial(read_table, spark, folder))


def read_comparison(spark: SparkSession, folder: str) -> SchemaComparison:
    """Build a `SchemaComparison` from the catalog snapshot and schema pairs in ``folder``."""
    return SchemaComparison(
        read_catalog(spark, folder), read_table(spark, folder, SCHEMA_PAIRS)
    )
