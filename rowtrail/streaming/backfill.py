"""Backfill of a consumer's tables from an existing export, before live files arrive."""

from __future__ import annotations

import math
from itertools import batched

from pyspark.sql import DataFrame

from rowtrail.model import TableSpec
from rowtrail.sources.exports import data_folders, locate_table, read_table
from rowtrail.sources.files import FileSystem
from rowtrail.sources.output import OutputFolder
from rowtrail.streaming.consumer import BATCH_BYTES, Consumer, read_feed

MIN_PIECES = 3


def backfill(
    consumer: Consumer, data_dir: str, spec: TableSpec, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream a table and any files in the consumer's inbox, in batches of at most ``batch_bytes``.

    A directory export is streamed in place, and files added to it later are picked up. Spark cannot
    stream part of a file, so any other table is first copied to the inbox as `MIN_PIECES` or more files.
    Calling this again resumes without redelivering rows. Raises ValueError if the table has otherwise
    changed in a way that would skip or duplicate rows. Returns the consumer's result.
    """
    output = consumer.output
    spark = consumer.output.spark
    export_df = read_table(spark, data_dir, spec)
    source = locate_table(data_folders(spark, data_dir), spec.stored_as)
    is_folder = isinstance(source, str) and FileSystem(spark, source).is_folder(source)
    _check_unchanged(
        output,
        spec,
        [source] if is_folder else export_df.inputFiles(),
        may_grow=is_folder,
    )

    fs = FileSystem(spark, output.root)
    inbox_dir = f"{output.root}/{spec.stored_as}_inbox"
    fs.make_folder(inbox_dir)
    stream_df = read_feed(spark, inbox_dir, spec, batch_bytes)
    if is_folder:
        consumer.catch_up(
            stream_df.unionByName(read_feed(spark, source, spec, batch_bytes))
        )
        return consumer.result()

    staging_table = f"{spec.stored_as}_backfill"
    if not output.holds(staging_table):
        output.replace(
            staging_table,
            export_df,
            maxRecordsPerFile=math.ceil(export_df.count() / MIN_PIECES),
        )
    (staging_dir,) = output.current_parts(staging_table)
    pending_files = [
        name for name in fs.names(staging_dir) if name.endswith(".parquet")
    ]
    files_per_run = int(
        output.pin(f"{staging_table}.txt", str(len(pending_files) // MIN_PIECES or 1))
    )
    for file_names in list(batched(pending_files, files_per_run)) or [()]:
        for name in file_names:
            fs.move(f"{staging_dir}/{name}", f"{inbox_dir}/{name}")
        consumer.catch_up(stream_df)
    return consumer.result()


def _check_unchanged(
    output: OutputFolder, spec: TableSpec, paths: list[str], may_grow: bool
) -> None:
    """Validate source file paths, sizes and modification times against the previous run, then record them."""
    listing_table = f"{spec.stored_as}_files"
    listing_df = output.spark.read.load(paths, "binaryFile").select(
        "path", "length", "modificationTime"
    )
    if output.holds(listing_table):
        prev_df = output.read(listing_table, listing_df.schema)
        changed_file = prev_df.subtract(listing_df).first() or (
            not may_grow and listing_df.subtract(prev_df).first()
        )
        if changed_file:
            raise ValueError(
                f"{changed_file.path} differs from what was streamed into {output.root}. "
                f"Put new rows into {spec.stored_as}_inbox there, or start again in a new folder"
            )
    output.replace(listing_table, listing_df)
