"""Read declared tables from a folder of Parquet exports."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowtrail.model import Tables, TableSpec
from rowtrail.sources.files import FileSystem
from rowtrail.sources.output import OutputFolder


def read_table(
    spark: SparkSession, data_dir: str, spec: TableSpec, verify: bool = False
) -> DataFrame:
    """Read a table with its declared schema.

    ``data_dir`` contains ``<table>.parquet`` exports or is the output folder of an upstream job. It may
    be a comma-separated list of folders; the table is read from the first one that contains it.

    Columns missing from the Parquet files are read as nulls. With ``verify``, the file schema is validated
    first, and a missing column or type mismatch raises ValueError.
    """
    df = read_from_folders(
        data_folders(spark, data_dir), spec.stored_as, None if verify else spec.schema
    )
    return _verify_table(df, spec) if verify else df


def data_folders(spark: SparkSession, data_dir: str) -> list[OutputFolder]:
    return [OutputFolder(spark, folder) for folder in str(data_dir).split(",")]


def locate_table(
    folders: Iterable[OutputFolder], name: str
) -> str | OutputFolder | None:
    """Return the first match for a table: the `OutputFolder` that published it, its export path, or None."""
    for folder in folders:
        if folder.holds(name):
            return folder
        export_path = f"{folder.root}/{name}.parquet"
        if FileSystem(folder.spark, export_path).exists(export_path):
            return export_path
    return None


def read_from_folders(
    folders: Sequence[OutputFolder], name: str, schema: StructType | None = None
) -> DataFrame:
    """Read a table from the first folder that contains it, inferring the schema if none is given."""
    source = locate_table(folders, name)
    if source is None:
        raise FileNotFoundError(
            f"No table {name} in {','.join(folder.root for folder in folders)}"
        )
    if isinstance(source, OutputFolder):
        return source.read(name, schema)
    return folders[0].spark.read.load(source, "parquet", schema)


def read_tables(
    spark: SparkSession, data_dir: str, specs: Iterable[TableSpec], verify: bool = False
) -> Tables:
    """Read multiple tables with `read_table`, preserving the order of ``specs``."""
    return {spec: read_table(spark, data_dir, spec, verify) for spec in specs}


def find_referenced_specs(
    specs: Iterable[TableSpec], sql_fragments: Iterable[object]
) -> list[TableSpec]:
    """Return the specs whose stored table name appears in any of ``sql_fragments``."""
    tokens = set(re.findall(r"\w+", " ".join(map(str, sql_fragments)).lower()))
    return [spec for spec in specs if spec.stored_as in tokens]


def by_stored_name(tables: Tables) -> dict[str, DataFrame]:
    """Return the DataFrames keyed by stored table name."""
    return {spec.stored_as: df for spec, df in tables.items()}


def _verify_table(df: DataFrame, spec: TableSpec) -> DataFrame:
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {field.type.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in spec.fields
        if actual_types.get(field.name) != field.type.simpleString()
    ]
    if mismatches:
        raise ValueError(
            f"{spec.stored_as} does not match its declaration: {'; '.join(mismatches)}"
        )
    return df.select(*spec.columns)
