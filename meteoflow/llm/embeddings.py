"""Near-duplicate vectors by a forest of random-projection trees.

Each tree splits the vectors again and again at the median of a random direction.
Vectors close to a split go to both sides, and several trees make up for pairs that
one of them parts. Only vectors in a common leaf are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.operators.components import connected_components
from meteoflow.sources.scratch import materialize

TREES = 5
#: Vectors wanted in a leaf; larger leaves are compared in blocks of this size.
LEAF = 500
#: Vectors that the trees are grown from, at most, and at least in a group that is split.
SAMPLE, FEWEST = 50_000, 8
#: Random directions that a split is chosen from.
TRIED = 8
#: How near to a split a vector goes to both sides, as a part of how far apart the
#: heights of two vectors at the least cosine are on average. With this, a tree of ten levels
#: keeps two of three such pairs together, and five trees lose one in 200.
SPILL = 0.4


class Tree(NamedTuple):
    """Node n splits at `directions[n] @ vector = cuts[n]` into the nodes `children[n]`; a leaf's cut is NaN."""

    directions: np.ndarray
    cuts: np.ndarray
    children: np.ndarray
    margin: float


def _split(vectors: np.ndarray, margin: float, rng: np.random.Generator) -> tuple[np.ndarray, float, np.ndarray]:
    """Of some random directions the one with the fewest vectors near its median, the median, and the heights over it."""
    directions = rng.standard_normal((TRIED, vectors.shape[1]))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    heights = vectors @ directions.T
    medians = np.median(heights, axis=0)
    heights -= medians
    best = (np.abs(heights) <= margin).sum(axis=0).argmin()
    return directions[best], medians[best], heights[:, best]


def grow_tree(vectors: np.ndarray, most: float, margin: float, seed: int) -> Tree:
    """A tree over unit vectors whose leaves hold up to `most` of them, those that spill over included.

    Groups of fewer than FEWEST stay whole, and so do those that no cut makes smaller.
    """
    rng = np.random.default_rng(seed)
    directions, cuts, children = [], [], []
    open_ = [np.arange(len(vectors))]
    while len(cuts) < len(open_):
        own, parts = open_[len(cuts)], []
        open_[len(cuts)] = None
        if len(own) > most and len(own) >= FEWEST:
            direction, cut, over = _split(vectors[own], margin, rng)
            parts = [own[over <= margin], own[over > -margin]]
        if parts and max(map(len, parts)) <= 0.9 * len(own):
            directions.append(direction)
            cuts.append(cut)
            children.append((len(open_), len(open_) + 1))
            open_ += parts
        else:
            directions.append(np.zeros(vectors.shape[1]))
            cuts.append(np.nan)
            children.append((0, 0))
    return Tree(np.array(directions), np.array(cuts), np.array(children), margin)


def leaves(tree: Tree, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, leaf) for each leaf that a vector lies in or near."""
    rows, nodes, found = np.arange(len(vectors)), np.zeros(len(vectors), dtype=np.int64), []
    while len(rows):
        ended = np.isnan(tree.cuts[nodes])
        found.append((rows[ended], nodes[ended]))
        rows, nodes = rows[~ended], nodes[~ended]
        over = np.einsum("ij,ij->i", vectors[rows], tree.directions[nodes]) - tree.cuts[nodes]
        left, right = over <= tree.margin, over > -tree.margin
        rows, nodes = np.concatenate((rows[left], rows[right])), np.concatenate((tree.children[nodes[left], 0], tree.children[nodes[right], 1]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (rows, nodes)


def _unit(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of length one, in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _compare(group: pa.Table, least: float) -> pa.Table:
    """For each row how many vectors it is linked with, and one row that it is connected to.

    A pair that meets in several leaves counts in the first of them alone.
    """
    vectors, copies = _unit(group.column("vector")), group.column("copies").to_numpy()
    blocks, home = group.column("block").to_numpy(), group.column("home")[0].as_py()
    row, column = group.column("row")[0].as_py(), group.column("column")[0].as_py()
    homes = group.column("homes").combine_chunks()
    owner = np.repeat(np.arange(len(vectors)), np.diff(homes.offsets.to_numpy()))
    earlier = homes.flatten().to_numpy()
    owner, earlier = owner[earlier < home], earlier[earlier < home]
    _, earlier = np.unique(earlier, return_inverse=True)
    shared = np.zeros((len(vectors), earlier.max(initial=-1) + 1), dtype=np.float32)
    shared[owner, earlier] = 1

    linked = (vectors @ vectors.T >= least) & (shared @ shared.T == 0)
    sides = (blocks[:, None] == row) & (blocks[None, :] == column)
    linked &= sides | sides.T
    np.fill_diagonal(linked, False)
    label = np.arange(len(vectors))
    while True:
        new = np.minimum(label, np.where(linked, label[None, :], len(label)).min(axis=1, initial=len(label)))
        new = new[new]
        if (new == label).all():
            break
        label = new
    some = linked.any(axis=1)
    ids = group.column("id").combine_chunks()
    return pa.table({"id": ids, "links": linked @ copies, "other": ids.take(pa.array(label))}).filter(pa.array(some))


def near_duplicate_vectors(vectors: DataFrame, *, id: str = "vec_id", vector: str = "embedding", least: float = 0.9, trees: int = TREES) -> DataFrame:
    """id, n_links, component_id and kept for each vector.

    Vectors are linked when their cosine, in double precision, is at least `least`
    and they meet in a leaf of some tree. n_links counts the other vectors linked
    directly, component_id is the smallest id reachable over links, and kept is
    true for that vector. Vectors that are NULL, empty or zero, or that hold NULL
    or non-finite components, and vectors of different lengths, aren't linked.
    Equal vectors count as one until the end. Ids must be unique and not NULL.

    The trees are grown from at most SAMPLE vectors, and every vector is then
    placed in them. Leaves larger than LEAF are compared in pairs of blocks.
    """
    spark = vectors.sparkSession
    kind = vectors.schema[id].dataType.simpleString()
    rows = vectors.select(F.col(id).alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    distinct = rows.where(sound).groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    distinct = materialize(distinct, "distinct-vectors")

    forest = {}
    for size, count in distinct.groupBy(F.size("vector")).count().collect():
        own = distinct.where(F.size("vector") == size)
        sample = own.orderBy(F.xxhash64("id")).limit(SAMPLE).select("vector").toArrow().column(0)
        margin = SPILL * np.sqrt(2 * (1 - least) / size)
        forest[size] = [grow_tree(_unit(sample), LEAF * len(sample) / count, margin, seed) for seed in range(trees)]
    grown = spark.sparkContext.broadcast(forest)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.diff(batch.column("vector").offsets.to_numpy())
            for size in np.unique(lengths):
                own = batch.take(pa.array(np.flatnonzero(lengths == size)))
                unit = _unit(own.column("vector"))
                found = [leaves(tree, unit) for tree in grown.value[int(size)]]
                at = np.concatenate([x[0] for x in found])
                homes = np.concatenate([(int(size) << 40) + (i << 32) + x[1] for i, x in enumerate(found)])
                order = np.argsort(at, kind="stable")
                ends = np.searchsorted(at[order], np.arange(own.num_rows + 1))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(homes[order]))
                yield pa.RecordBatch.from_arrays([*own.columns, lists], names=[*own.schema.names, "homes"])

    placed = distinct.select("id", "vector", "copies").mapInArrow(place, f"id {kind}, vector array<double>, copies long, homes array<long>")
    placed = materialize(placed, "placed-vectors")
    sizes = placed.select(F.explode("homes").alias("home")).groupBy("home").count().where("count > 1")
    blocks = sizes.select("home", F.ceil(F.col("count") / LEAF).alias("blocks"))
    met = placed.withColumn("home", F.explode("homes")).join(blocks, "home").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    met = met.withColumn("against", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    met = met.withColumns({"row": F.least("block", "against"), "column": F.greatest("block", "against")})
    compared = met.groupBy("home", "row", "column").applyInArrow(lambda group: _compare(group, least), f"id {kind}, links long, other {kind}")
    compared = materialize(compared, "vector-links")

    links = compared.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(compared, "id", "other").withColumnRenamed("node", "id")
    found = distinct.join(links, "id", "left").join(components, "id", "left")
    found = found.select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "id")
    return rows.join(found, "vector", "left").select(
        F.col("id").alias(id), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("id")).alias("kept")
    )
