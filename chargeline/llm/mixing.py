"""Mixing sources to target weights by Pareto order sampling.

A source's target divided by its size says how many copies of each document the
mix needs. The whole part is certain: every document is taken so many times.
The rest is a sample of fixed size. Each document has an inclusion probability
and a random number u; documents are ranked by the odds of u divided by the
odds of inclusion, and the first are taken until their words fill the target.

No task sees a whole source: ranks are first counted in ranges, and only the
documents in the range where the target is reached are put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargeline.llm.tables import stored

#: Weights of the sources in order of their names, from the start again after the last.
WEIGHTS = (3, 1, 2)
#: Words of the mix for each word of the input.
TOTAL_SHARE = 1.5
#: No source gives more than so many times its words.
MOST_COPIES = 2
WORDS = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, total_share: float = TOTAL_SHARE, most_copies: float = MOST_COPIES) -> DataFrame:
    """(source, source_size, documents, target) of each source in ``sizes`` (source, size).

    Sources share the total by weight. One that would exceed ``most_copies``
    times its size stops there, and the others share the excess by weight. So
    every source gets its weight times one common level, or its limit; sources
    reach their limits in the order of limit to weight. Windows here hold one
    row for each source. ``total_share`` may not exceed ``most_copies``.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    everything = Window.partitionBy(F.lit(0))
    place = F.row_number().over(everything.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.get(F.array(*map(F.lit, weights)), place % len(weights))
    known = by_source.withColumns({"weight": weight, "limit": most_copies * F.col("source_size"), "total": total_share * F.sum("source_size").over(everything)})
    sooner = everything.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    left, weights_left = F.col("total") - F.coalesce(F.sum("limit").over(sooner), F.lit(0)), F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(sooner), F.lit(0))
    shared = known.withColumn("level", left / weights_left).withColumn("full", F.col("limit") <= F.col("level") * F.col("weight"))
    # The first source that stays below its limit sees the final level; those after it see lower ones.
    level = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    target = F.when(F.col("full"), F.col("limit")).otherwise(level * F.col("weight"))
    return shared.select("source", "source_size", "documents", target.cast("double").alias("target"))


def pareto_rank(u: Column, inclusion: Column, preference: Column) -> Column:
    """The odds of ``u`` divided by the odds of inclusion; documents with the lowest are taken first."""
    return (u / (1 - u)) / (inclusion / (1 - inclusion) * preference)


def _sized(docs: DataFrame, preference: Column, seed: int) -> DataFrame:
    text = F.col("text").cast("string")
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", text), 11) + 0.5) / float(1 << 53)
    size = F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")
    return docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), size.alias("size"), u.alias("u"), preference.cast("double").alias("preference"), F.monotonically_increasing_id().alias("row"))


def mixed_sources(
    docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, total_share: float = TOTAL_SHARE, most_copies: float = MOST_COPIES,
    preference: Column | float = 1.0, seed: int = 0,
) -> DataFrame:
    """How many words of each document the mix takes: its size times its number of copies.

    Size is the number of words between ASCII white space, 0 for a null text.
    Documents are taken whole. ``preference``, above 0, multiplies a document's
    odds of inclusion within its source. Where the next document in order no
    longer fits, the one whose size is nearest the rest is taken instead if that
    brings the source closer to its target. The random numbers are hashes of id,
    text and ``seed``, so reruns agree however the table is partitioned. Null is
    a source of its own; repeated rows and null ids are documents like others.
    """
    sized = stored(_sized(docs, F.lit(preference), seed), "document-sizes")
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = source_targets(sized, weights, total_share, most_copies).withColumn("copies", copies)
    plan = plan.withColumn("rest", F.col("target") - F.col("copies") * F.col("source_size")).withColumnRenamed("source", "of")
    # Stored, as the tables of sources below are: its size is known, so documents need not move to be joined to it while it is small.
    plan = stored(plan, "source-plan")
    all_docs = sized.join(plan, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    rank = F.when(F.col("rest") > 0, pareto_rank(F.col("u"), F.col("rest") / F.col("source_size"), F.col("preference")))
    # As many ranges of ranks as documents in a range, so neither grows in proportion to the source.
    ranged = all_docs.withColumn("rank", rank).withColumn("range", F.floor(F.col("rank") / (1 + F.col("rank")) * F.ceil(F.sqrt("documents"))))
    sampled = ranged.where("rest > 0")

    by_range = sampled.groupBy("source", "range", "rest").agg(F.sum("size").alias("words"))
    so_far = F.sum("words").over(Window.partitionBy("source").orderBy("range"))
    edge = by_range.withColumn("before", so_far - F.col("words")).where((F.col("before") <= F.col("rest")) & (F.col("before") + F.col("words") > F.col("rest")))
    edge = stored(edge.select(F.col("source").alias("of"), F.col("range").alias("edge"), "before"), "source-edges")

    place = F.struct("rank", "doc_id", "row")
    last_range = sampled.join(edge, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("edge")))
    filled = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("rank", "doc_id", "row"))
    cut = last_range.withColumn("filled", filled).groupBy("of", "edge", "rest", "before").agg(
        F.max(F.when(F.col("filled") <= F.col("rest"), place)).alias("cut"), F.max(F.when(F.col("filled") <= F.col("rest"), F.col("filled"))).alias("filled")
    )
    cut = stored(cut.select("of", "edge", "cut", (F.col("rest") - F.coalesce("filled", "before")).alias("gap")), "source-cuts")

    first = (F.col("range") < F.col("edge")) | ((F.col("range") == F.col("edge")) & F.coalesce(place <= F.col("cut"), F.lit(False)))
    chosen = ranged.join(cut, F.col("source").eqNullSafe(F.col("of")), "left").drop("of").withColumn("sampled", F.coalesce(first, F.lit(False)))
    miss = F.abs(F.col("size") - F.col("gap"))
    fitting = chosen.where(~F.col("sampled") & (miss < F.col("gap"))).groupBy("source").agg(F.min_by("row", F.struct(miss, place)).alias("filler"))
    fitting = stored(fitting.withColumnRenamed("source", "of"), "source-fillers")
    mixed = chosen.join(fitting, F.col("source").eqNullSafe(F.col("of")), "left")
    extra = (F.col("sampled") | F.coalesce(F.col("row") == F.col("filler"), F.lit(False))).cast("long")
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * (F.col("copies") + extra)).alias("taken"), "source")
