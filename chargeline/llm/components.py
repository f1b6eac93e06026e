"""Connected components of link tables that may be larger than any one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeline.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b); component is the smallest id reachable.

    Each round hangs the larger neighbours of every id below its smallest
    neighbour, then does the same for the smaller ones. The table stays as
    large as the links and ends as one star for each component, after a number
    of rounds that grows with the logarithm of the longest chain.
    """
    a, b = F.col("a"), F.col("b")
    edges = stored(links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links")
    while True:
        both = edges.union(edges.select(b.alias("a"), a.alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), a).alias("m"))
        large = both.join(least, "a").where(b > a).select(b.alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        joined = large.join(least, "a")
        small = joined.where(b != F.col("m")).select(b.alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
        after = stored(small.where(a != b).distinct(), "links")
        mark = F.struct(F.count("*"), F.bit_xor(F.xxhash64("a", "b")))
        if after.agg(mark).first() == edges.agg(mark).first():
            roots = after.select(b.alias("id")).distinct()
            return after.select(a.alias("id"), b.alias("component")).union(roots.select("id", F.col("id").alias("component")))
        edges = after


class LocalSets:
    """Sets of row numbers that are merged by links, within one task."""

    def __init__(self, n: int):
        self.label = np.arange(n)

    def link(self, i: np.ndarray, j: np.ndarray) -> None:
        while True:
            a, b = self.label[i], self.label[j]
            apart = a != b
            if not apart.any():
                return
            i, j, a, b = i[apart], j[apart], a[apart], b[apart]
            np.minimum.at(self.label, np.maximum(a, b), np.minimum(a, b))
            while (up := self.label[self.label]).tobytes() != self.label.tobytes():
                self.label = up
