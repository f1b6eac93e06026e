"""Zero-safe ratios, rounding and grid cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def zero_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(0.0))


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, or 0.0 when the denominator is zero or null."""
    return F.when(F.coalesce(denominator, F.lit(0.0)) == 0, F.lit(0.0)).otherwise(
        numerator.cast("double") / denominator.cast("double")
    )


def round_to(c: Column, places: int) -> Column:
    return F.round(c.cast("double"), places)


def grid_cell(coordinate: Column, degrees: float) -> Column:
    """Index of the square cell holding a coordinate: floor(coordinate / degrees) in doubles."""
    return F.floor(coordinate.cast("double") / F.lit(float(degrees))).cast("long")
