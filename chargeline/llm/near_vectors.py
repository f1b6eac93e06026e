"""All pairs of embeddings above a cosine threshold, by cover trees.

Unit vectors of cosine s are sqrt(2 - 2 s) apart, so close pairs can be found
with the triangle inequality. The top level of the tree is spread over the
cluster: every vector joins its nearest centre, and goes to another cell only if
that may hold a vector within reach of it. A task then builds
a tree with halving radii over each of its two cells and walks both at once,
skipping pairs of nodes that are too far apart and counting pairs of nodes that
are close throughout without looking inside.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeline.llm.components import LocalSets, connected_components
from chargeline.llm.tables import stored

COSINE = 0.95
#: Vectors of one cell that a task holds at most, about; larger cells are split.
CELL_ROWS = 6000
#: Centres of the top level, at most. They are broadcast.
MOST_CENTRES = 1024
LEAF_ROWS = 64
CHILDREN = 32
#: Distances are compared with this slack, so rounding never hides a pair.
SLACK = 1e-7


@dataclass
class Node:
    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)


def cover_tree(x: np.ndarray, rows: np.ndarray) -> Node:
    """Cover ``rows`` of unit vectors by a node, and it by children of half its radius.

    Vectors that have few others within half the radius stay together in one
    last child, which is compared vector by vector.
    """
    centre = x[rows].mean(axis=0)
    away = np.linalg.norm(x[rows] - centre, axis=1)
    node = Node(rows, centre, float(away.max()))
    if len(rows) <= LEAF_ROWS or node.radius <= SLACK:
        return node
    rest, parts = rows, []
    for _ in range(CHILDREN):
        near = np.linalg.norm(x[rest] - x[rest[0]], axis=1) <= node.radius / 2
        parts.append(rest[near])
        rest = rest[~near]
        if not len(rest):
            break
    large = [p for p in parts if len(p) >= LEAF_ROWS // 4]
    loose = np.concatenate([rest, *(p for p in parts if len(p) < LEAF_ROWS // 4)])
    if large and len(large[0]) < len(rows):
        node.children = [cover_tree(x, p) for p in large]
        if len(loose):
            away = np.linalg.norm(x[loose] - (centre := x[loose].mean(axis=0)), axis=1)
            node.children.append(Node(loose, centre, float(away.max())))
    return node


def close_pairs(x: np.ndarray, weight: np.ndarray, a: Node, b: Node, cosine: float) -> tuple[np.ndarray, LocalSets]:
    """Walk two trees at once: for each row the weight of all rows linked to it, and the sets the links form.

    Pass the same node twice to compare its rows among themselves.
    """
    reach = float(np.sqrt(2 - 2 * cosine))
    links, sets = np.zeros(len(x), np.int64), LocalSets(len(x))
    todo = [(a, b)]
    while todo:
        a, b = todo.pop()
        same, apart = a is b, float(np.linalg.norm(a.centre - b.centre))
        if apart - a.radius - b.radius > reach + SLACK:
            continue
        if apart + a.radius + b.radius < reach - SLACK:
            links[a.rows] += weight[b.rows].sum() - (weight[a.rows] if same else 0)
            if not same:
                links[b.rows] += weight[a.rows].sum()
            rows = np.concatenate([a.rows, b.rows])
            sets.link(rows, np.full(len(rows), rows[0]))
        elif same and a.children:
            todo += [(c, d) for i, c in enumerate(a.children) for d in a.children[i:]]
        elif a.children and (a.radius >= b.radius or not b.children):
            todo += [(c, b) for c in a.children]
        elif b.children:
            todo += [(a, c) for c in b.children]
        else:
            for at in range(0, len(a.rows), 512):
                rows = a.rows[at : at + 512]
                near = x[rows] @ x[b.rows].T >= cosine
                if same:
                    near[np.arange(len(rows)), np.arange(at, at + len(rows))] = False
                i, j = np.nonzero(near)
                np.add.at(links, rows[i], weight[b.rows[j]])
                if not same:
                    np.add.at(links, b.rows[j], weight[rows[i]])
                sets.link(rows[i], b.rows[j])
    return links, sets


def _units(values: pd.Series) -> np.ndarray:
    if not len(values):
        return np.zeros((0, 1))
    x = np.array(values.tolist(), np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def cells_in_reach(x: np.ndarray, centres: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """For each unit vector its nearest centre, and which cells may hold vectors within ``reach`` of it.

    A vector of another cell lies on that centre's side of the plane halfway
    between both centres, so it can only be near if the plane is within reach.
    """
    every, squared = np.arange(len(x)), 2 - 2 * x @ centres.T
    cell = squared.argmin(axis=1)
    apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0))
    return cell, squared - squared[every, cell][:, None] <= 2 * (reach + SLACK) * apart[cell] + SLACK


def _cells(vectors: DataFrame, rows: int, reach: float) -> DataFrame:
    """Each vector with the cell of its nearest centre and the other cells it must be compared with; centres come from the data."""
    wanted = int(min(MOST_CENTRES, 1 + rows // CELL_ROWS))
    picked = vectors.orderBy(F.xxhash64("first"), "first").limit(wanted).select("vector").toPandas()
    centres = _units(picked["vector"])

    @F.pandas_udf("cell int, others array<int>")
    def placed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cell, near = cells_in_reach(_units(batch), centres, reach)
            near[np.arange(len(cell)), cell] = False
            yield pd.DataFrame({"cell": cell.astype(np.int32), "others": [np.flatnonzero(n).astype(np.int32) for n in near]})

    return vectors.withColumn("at", placed("vector")).select("first", "copies", "vector", "at.cell", "at.others")


def vector_links(vectors: DataFrame, cosine: float = COSINE) -> tuple[DataFrame, DataFrame]:
    """For distinct vectors (first, copies, vector): partial link counts (first, links), and links (a, b) that connect all linked ones."""
    placed = stored(_cells(vectors, vectors.count(), float(np.sqrt(2 - 2 * cosine))), "vector-cells")
    # A vector meets its own cell and, with those of its cell that may have neighbours there, each other cell in reach.
    met = placed.withColumn("other", F.explode(F.concat(F.array("cell"), "others"))).drop("others")
    # One row for each two cells, of which there are at most the square of MOST_CENTRES.
    sizes = stored(met.groupBy("cell", "other").agg((1 + F.floor(F.count("*") / (2 * CELL_ROWS))).cast("int").alias("parts")), "cell-sizes")
    back = sizes.select(F.col("cell").alias("other"), F.col("other").alias("cell"), F.col("parts").alias("met_parts"))
    # Every block of one side meets every block of the other; a cell meets itself in pairs of blocks.
    sides = met.join(sizes.join(back, ["cell", "other"]), ["cell", "other"])
    sent = sides.withColumn("block", F.pmod(F.xxhash64("first"), F.col("parts")).cast("int")).withColumn("met", F.explode(F.sequence(F.lit(0), F.col("met_parts") - 1)))
    own, alone, side = F.col("cell") == F.col("other"), F.col("block") == F.col("met"), (F.col("cell") > F.col("other")).cast("int")
    sent = sent.select(
        "first", "copies", "vector",
        F.when(own, (F.col("block") > F.col("met")).cast("int")).otherwise(side).alias("side"),
        (own & alone).alias("alone"),
        F.least("cell", "other").alias("c"), F.greatest("cell", "other").alias("d"),
        F.when(own, F.least("block", "met")).when(side == 0, F.col("block")).otherwise(F.col("met")).alias("i"),
        F.when(own, F.greatest("block", "met")).when(side == 0, F.col("met")).otherwise(F.col("block")).alias("j"),
    )

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        ids, x = part["first"].to_numpy(), _units(part["vector"])
        side, every = part["side"].to_numpy(), np.arange(len(part))
        if part["alone"].iloc[0]:
            left = right = cover_tree(x, every)
        elif side.min() == side.max():
            return pd.DataFrame({"first": ids[:0], "links": [], "root": ids[:0]})
        else:
            left, right = cover_tree(x, every[side == 0]), cover_tree(x, every[side == 1])
        links, sets = close_pairs(x, part["copies"].to_numpy(), left, right, cosine)
        found = links > 0
        return pd.DataFrame({"first": ids[found], "links": links[found], "root": ids[sets.label[found]]})

    found = stored(sent.groupBy("c", "d", "i", "j").applyInPandas(compare, "first long, links long, root long"), "vector-links")
    return found.select("first", "links"), found.select(F.col("first").alias("a"), F.col("root").alias("b"))


def near_vectors(embeddings: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Per vector: vec_id, n_links (other vectors of at least ``cosine``), component_id and kept.

    Null, empty and zero vectors and those with null or non-finite components
    link with nothing. Equal vectors are compared once. ``component_id`` is the
    smallest vec_id that links lead to, and ``kept`` marks that vector. Vectors
    without a vec_id link like others; a component of such vectors alone has a
    null ``component_id``, and all of them are kept. All vectors must have the
    same length.
    """
    vector = F.col("embedding").cast("array<double>")
    usable = (F.size(vector) > 0) & F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(vector, lambda v: v != 0)
    digest = F.md5(F.to_json(F.struct("embedding")).cast("binary"))
    # Rows have numbers of their own, since ids may be null or repeated.
    rows = stored(embeddings.select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long"), vector.alias("vector"),
        F.coalesce(usable, F.lit(False)).alias("usable"), digest.alias("digest"),
    ), "vectors")
    copies = rows.where("usable").groupBy("digest").agg(F.min("row").alias("first"), F.min("vec_id").alias("least_id"), F.count("*").alias("copies"))
    members = stored(rows.where("usable").select("row", "vec_id", "digest").join(copies, "digest").drop("digest"), "vector-copies")
    different = members.where("row = first").drop("row", "vec_id")
    distinct = stored(rows.where("usable").select(F.col("row").alias("first"), "vector").join(different.drop("least_id"), "first"), "distinct-vectors")
    counts, links = vector_links(distinct, cosine)
    components = stored(connected_components(links).select(F.col("id").alias("first"), "component"), "vector-components")
    named = components.join(different, "first").groupBy("component").agg(F.min("least_id").alias("component_id"))
    found = members.join(counts.groupBy("first").agg(F.sum("links").alias("links")), "first", "left").join(
        components.join(named, "component"), "first", "left"
    )
    component = F.when(F.col("component").isNull(), F.col("least_id")).otherwise(F.col("component_id"))
    linked = found.select("vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), component.alias("component_id"))
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
