"""Ranks over tables too large for one task.

Rows are dealt out by ranges of the sort key and sorted within each range. A row's
rank is its place in its range plus the rows of all earlier ranges, of which there
are few enough to add up in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargeline.plans.io import join_path, write_and_read
from chargeline.session import new_output_dir

#: Bits of a place that number the rows of one range, as monotonically_increasing_id gives them.
ROW_BITS = 33


def stored_in_order(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """``df``, stored by ranges of ``order``, with a ``place`` that grows in that order.

    It is stored so that all readers see the same ranges, and so that readers of
    a few places can skip the files of others.
    """
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    return write_and_read(placed, join_path(new_output_dir(df.sparkSession, "ordered"), "rows"))


def range_starts(placed: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Per range and group: its first place, its rows, and the rows of the group ``before`` it."""
    ranges = placed.groupBy(F.shiftright("place", ROW_BITS).alias("range"), *groups).agg(F.min("place").alias("first"), F.count("*").alias("rows"))
    # One row for each range and group, not for each ranked row.
    earlier = Window.partitionBy(*(groups or [F.lit(0)])).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    return ranges.withColumn("before", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))


def _numbered(placed: DataFrame, starts: DataFrame, groups: Sequence[str], name: str) -> DataFrame:
    # Ranges follow the groups, so ``starts`` has no more rows than there are ranges and groups together.
    joined = placed.withColumn("range", F.shiftright("place", ROW_BITS)).join(F.broadcast(starts.drop("rows")), ["range", *groups])
    return joined.withColumn(name, F.col("place") - F.col("first") + F.col("before") + 1).drop("range", "place", "first", "before")


def ranked(df: DataFrame, groups: Sequence[str], order: Sequence[Column], name: str) -> DataFrame:
    """``df`` with each row's rank within its group, from 1; ``order`` tells all rows of a group apart."""
    placed = stored_in_order(df, [*map(F.col, groups), *order])
    return _numbered(placed, range_starts(placed, groups), groups, name)


def rows_between(df: DataFrame, order: Sequence[Column], after: int, upto: int, name: str) -> DataFrame:
    """Rows number ``after`` + 1 to ``upto`` of the whole table; only the ranges that hold them are read."""
    placed = stored_in_order(df, order)
    starts = range_starts(placed).filter((F.col("before") < upto) & (F.col("before") + F.col("rows") > after))
    first, last = starts.agg(F.min("range"), F.max("range")).first()
    held = placed.filter(F.lit(False)) if first is None else placed.filter(F.col("place").between(first << ROW_BITS, ((last + 1) << ROW_BITS) - 1))
    return _numbered(held, starts, [], name).filter(F.col(name).between(after + 1, upto))
