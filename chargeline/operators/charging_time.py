"""How long a car that has just begun to charge will keep its connector."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeline.functions.timecols import micros, midpoint
from chargeline.operators.history import BASIS_AUTOMATIC_GAP

#: How many stored charges one newer charge outweighs: the sparser polls behind the stored ones missed short charges.
NEWER_WEIGHT = 10
#: Newer charges of a network at which its own median counts as much as that of all networks.
PRIOR_CHARGES = 50
#: Expected minutes where nothing has been learned yet.
UNLEARNED_MINUTES = 45.0
MICROS_PER_MINUTE = 60_000_000


def finished_charges(intervals: DataFrame, before, weight: int = NEWER_WEIGHT) -> DataFrame:
    """Whole minutes of every charge seen to end before an instant; those cut off by a collector gap tell no length.

    ``weight`` says how much each of them counts beside charges from elsewhere.
    """
    keys = ["network", "connector_id"]
    gaps = intervals.filter(F.col("metadata_basis") == BASIS_AUTOMATIC_GAP).select(*keys, F.col("started_at").alias("ended_at"))
    ended = intervals.filter((F.col("status") == "charging") & (F.col("ended_at") < F.lit(before).cast("timestamp")))
    length = micros(midpoint(F.col("last_confirmed_at"), F.col("ended_at"))) - micros(F.col("started_at"))
    minutes = F.round(length / MICROS_PER_MINUTE).cast("long")
    return ended.join(gaps, [*keys, "ended_at"], "left_anti").select("network", minutes.alias("minutes"), F.lit(weight).alias("weight"))


def usual_minutes(charges: DataFrame, networks: DataFrame) -> DataFrame:
    """Per network, the median charge, drawn towards the median of all networks where few charges are known.

    The median has the least mean absolute error of all constants. Charges are
    counted by whole minutes first, so that no task holds them one by one.
    """
    counts = charges.groupBy("network", "minutes").agg(F.sum("weight").alias("n"))
    median = F.percentile("minutes", 0.5, F.col("n"))
    own = counts.groupBy("network").agg(median.alias("own"), F.sum("n").alias("known"))
    overall = counts.agg(F.coalesce(median, F.lit(UNLEARNED_MINUTES)).alias("overall"))
    weight = F.coalesce(F.col("known") / (F.col("known") + PRIOR_CHARGES * NEWER_WEIGHT), F.lit(0.0))
    drawn = F.coalesce("own", F.lit(0.0)) * weight + F.col("overall") * (1 - weight)
    # One row per network beside a single row.
    every = networks.select("network").join(own, "network", "left").join(F.broadcast(overall), F.lit(True))
    return every.select("network", F.greatest(drawn, F.lit(1.0)).alias("predicted_minutes"))


def predict_charging_time(connector_midpoints: DataFrame, usual: DataFrame, since) -> DataFrame:
    """Expected minutes of every charge first seen at ``since`` or later."""
    begun = connector_midpoints.filter((F.col("status") == "charging") & (F.col("first_observed_at") >= F.lit(since).cast("timestamp")))
    expected = F.coalesce("predicted_minutes", F.lit(UNLEARNED_MINUTES)).alias("predicted_minutes")
    return begun.join(F.broadcast(usual), "network", "left").select("network", "connector_id", "first_observed_at", expected)
