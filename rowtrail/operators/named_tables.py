"""Create, populate and drop tables in the Spark catalog.

The tables are external: dropping one removes its catalog entry and leaves its data files in place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rowtrail.model import TableSpec
from rowtrail.operators.constraints import too_long
from rowtrail.operators.frames import max_value
from rowtrail.operators.sequence import number_rows
from rowtrail.sources.files import FileSystem


class NamedTable:
    """The catalog table for a `TableSpec`, named ``spec.stored_as`` unless ``name`` is given."""

    def __init__(self, spark: SparkSession, spec: TableSpec, name: str | None = None):
        self.spark = spark
        self.spec = spec
        self.name = name or spec.stored_as

    def create(self, location: str) -> None:
        """Register the table over the Parquet files at ``location``. Raises if the table already exists."""
        fs = FileSystem(self.spark, location)
        fs.make_folder(location)
        self.spark.catalog.createTable(
            self.name, fs.absolute(location), "parquet", self.spec.schema
        )

    def drop(self, ignore_absent: bool = False) -> None:
        """Drop the table from the catalog. Raises for a managed table, because dropping it would delete its files."""
        catalog = self.spark.catalog
        if (
            catalog.tableExists(self.name)
            and catalog.getTable(self.name).tableType != "EXTERNAL"
        ):
            raise ValueError(f"{self.name} is not an external table")
        self.spark.sql(
            f"DROP TABLE {'IF EXISTS' if ignore_absent else ''} IDENTIFIER(:name)",
            {"name": self.name},
        )

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def append_numbered(self, df: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Append rows with the next sequential keys in ``order_by`` order, and return those rejected as too long."""
        key = self.spec.key
        keyed = number_rows(
            df.filter(f"NOT ({too_long(self.spec)})"),
            order_by,
            key,
            max_value(self.read().select(key)),
        )
        keyed.selectExpr(*self.spec.columns).write.insertInto(self.name)
        return df.filter(too_long(self.spec))
