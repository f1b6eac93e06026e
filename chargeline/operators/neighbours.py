"""Skew-safe access to a row's neighbours within an ordered key.

A plain ``lag`` over ``Window.partitionBy(key)`` puts every row of a key into one
task. These helpers partition by the key *and* a time bucket (one UTC day by
default), so no task holds more than one bucket of one key however many rows the
key has. The only cross-bucket step is a window over one summary row per
(key, bucket), whose size grows with the time span, not with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_MICROS = 86_400 * 1_000_000


def _bucket(ts: str, bucket_micros: int) -> Column:
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(bucket_micros)).cast("long")


def with_neighbour(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    cols: Sequence[str],
    direction: str = "previous",
    prefix: str | None = None,
    bucket_micros: int = DAY_MICROS,
) -> DataFrame:
    """Add ``<prefix><col>`` holding ``col`` of the previous (or next) row of the same key by ``ts``.

    Rows of one key must have distinct ``ts`` values. The first (or last) row of
    a key gets nulls, and ``<prefix>exists`` tells whether a neighbour exists.
    """
    keys = list(keys)
    prefix = prefix if prefix is not None else ("prev_" if direction == "previous" else "next_")
    forward = direction == "previous"
    b, edge, carry = "_nb_bucket", "_nb_edge", "_nb_carry"
    in_bucket = Window.partitionBy(*keys, b).orderBy(F.col(ts).asc() if forward else F.col(ts).desc())
    out = df.withColumn(b, _bucket(ts, bucket_micros)).withColumn(edge, F.row_number().over(in_bucket) == 1)
    packed = F.struct(*[F.col(c) for c in cols], F.col(ts).alias("_nb_ts"))
    out = out.withColumn("_nb_local", F.lag(packed).over(in_bucket))

    # One row per (key, bucket): its last (or first) row, then the neighbour bucket's.
    per_bucket = out.groupBy(*keys, b).agg(
        (F.max_by(packed, F.col(ts)) if forward else F.min_by(packed, F.col(ts))).alias("_nb_end")
    )
    across = Window.partitionBy(*keys).orderBy(F.col(b).asc() if forward else F.col(b).desc())
    per_bucket = per_bucket.select(*keys, b, F.lag("_nb_end").over(across).alias(carry))

    out = out.join(per_bucket, [*keys, b], "left")
    picked = F.when(F.col(edge), F.col(carry)).otherwise(F.col("_nb_local"))
    out = out.withColumn("_nb_pick", picked)
    out = out.select(
        *[c for c in df.columns],
        *[F.col("_nb_pick")[c].alias(prefix + c) for c in cols],
        F.col("_nb_pick").isNotNull().alias(prefix + "exists"),
    )
    return out

