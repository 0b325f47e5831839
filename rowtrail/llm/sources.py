"""Readers for corpus tables and vocabulary files."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from rowtrail.sources.files import FileSystem

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_vocabulary_file(
    spark: SparkSession, filename: str, folder: str | None = None
) -> bytes:
    """Read a tokenizer file from ``folder``, which defaults to the TOKENIZER_DIR environment variable.

    The folder can be local to the driver or on any file system that Spark supports.
    """
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(
            f"Name the folder of {filename}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    path = f"{folder}/{filename}"
    return (
        Path(path).read_bytes()
        if Path(folder).is_dir()
        else FileSystem(spark, path).read_bytes(path)
    )
