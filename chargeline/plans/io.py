"""Writing job outputs to the shared folder and reading them back."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Files that one task keeps open at a time; with more partitions it sorts the rest of its rows.
OPEN_FILES = 32


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Write a new Parquet table.

    Rows are first gathered by the partition columns, large partitions being split
    over tasks, so that the number of files follows the size of the table.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_in_place(df: DataFrame, path: str, partition_by: Sequence[str]) -> str:
    """Write a new partitioned Parquet table from where its rows are, without gathering or sorting them.

    For large tables whose input files each hold few of the partitions.
    """
    conf, name = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(name)
    conf.set(name, OPEN_FILES)
    try:
        df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    finally:
        conf.set(name, before)
    return path


def read_parquet(spark: SparkSession, path: str, like: DataFrame | None = None) -> DataFrame:
    reader = spark.read
    if like is not None:
        reader = reader.schema(like.schema)
    out = reader.parquet(path)
    return out.select(*like.columns) if like is not None else out


def read_if_written(spark: SparkSession, path: str | None) -> DataFrame | None:
    """The table at ``path``, or None where nothing has been written yet."""
    if not path:
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def write_and_read(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet and return the written table, in ``df``'s column order."""
    write_parquet(df, path, partition_by)
    return read_parquet(df.sparkSession, path).select(*df.columns)


def join_path(base: str, *parts: str) -> str:
    return os.path.join(base, *parts)
