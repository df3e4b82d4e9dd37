"""Batch and streaming readers for the pipeline's input tables.

Every table is read with its fixed schema (no inference), so column pruning
and filter pushdown reach the Parquet scan and a malformed file fails fast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the table's fixed schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(folder, name))


def read_table_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    max_files_per_trigger: int | None = None,
    path: str | None = None,
):
    """Read a table as a stream of new files.

    The table may be one file or a folder of part files, as for
    :func:`read_table`. Pass ``path`` to stream another folder of part files
    instead (for example a replay split into several micro-batches).
    """
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path is not None:
        return reader.parquet(path)
    # A stream takes a single file only by a pattern, which matches a folder too.
    return reader.parquet(table_path(folder, f"{{{name}}}"))


def spread(df: DataFrame, *keys: str, min_partitions: int | None = None) -> DataFrame:
    """Hash-spread a batch input over the cluster's cores when its scan has
    fewer splits than that (a table stored as one row group reads in one
    task). ``keys`` should be a unique id so no partition is skewed. Inputs
    already split at least as finely pass through unchanged, so large
    tables pay no extra shuffle.
    """
    if df.isStreaming:
        return df
    try:
        target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Without access to the scan's splits (e.g. a remote client session)
        # the input is left as it is.
        return df
    if splits >= target:
        return df
    return df.repartition(target, *keys)
