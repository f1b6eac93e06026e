"""Reading the input tables and keeping intermediate results where every executor can read them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeline.session import new_output_dir

#: Stands for a null id within pandas, which rounds the large integers of a column that has nulls.
_NO_ID = -(1 << 63)


def filled_id(name: str) -> Column:
    """The id column ``name`` with a value in place of null, to pass through pandas exactly."""
    return F.coalesce(F.col(name).cast("long"), F.lit(_NO_ID)).alias(name)


def with_null_ids(df: DataFrame, name: str) -> DataFrame:
    """Undo ``filled_id``."""
    return df.withColumn(name, F.nullif(name, F.lit(_NO_ID)))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the session's shared folder and read it back.

    The result has no lineage to recompute when executors are lost, and later
    steps read only the columns they need.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
