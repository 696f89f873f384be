"""Near-duplicate texts by MinHash with tensored banding.

A text is the set of its five-word shingles. Two small collections of MinHash
tuples are computed for each set, and every pair of a tuple from one and a tuple
from the other is a table key. So a few dozen hash functions give the keys for
which independent bands would take several hundred. Texts that share a key are
compared on their full sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from meteoflow.llm.textbatch import LOWER, byte_table, find_words, hash_words, mix, text_slices, weights
from meteoflow.operators.components import connected_components
from meteoflow.sources.scratch import materialize

#: Tuples in each of the two collections, and MinHashes in a tuple. A pair with
#: similarity s shares a key with probability (1 - (1 - s**TUPLE)**TUPLES)**2:
#: 0.997 at 0.85 and 0.9999 at 0.9.
TUPLES, TUPLE = 7, 3
SHINGLE = 5
#: MinHashes in a sketch, a byte of each. The first ones also make the keys.
SKETCH = 128
#: Estimated similarity from which sets are put into one cluster. The estimate is
#: off by 0.035 on average, so links from 0.8 on are safe, and texts that have
#: half of their shingles in common (similarity 0.33) stay apart.
TIED = 0.55
#: Sets with one key that are compared by sketch with as many others in one group.
MEMBERS = 1 << 12
#: Shingles of a cluster that are compared with as many others in one group.
BLOCK = 1 << 16
#: The block of a cluster's representative.
FIRST = -1
#: The lowest similarity in % for which keys and sketches find the links.
LEAST = 80

_WORD = ~byte_table((9, 13), (32, 32))


def _shingles(part) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, and where each text's begin."""
    data = LOWER[part.data]
    words = find_words(data, part.bounds, _WORD)
    hashes = hash_words(data, words)
    counts = np.diff(words.bounds)
    factors = weights(SHINGLE)
    rolled = np.zeros(len(hashes), dtype=np.uint64)
    for place in range(SHINGLE):
        rolled[: len(hashes) - place] += hashes[place:] * factors[place]
    sizes = np.where(counts >= SHINGLE, counts - SHINGLE + 1, np.minimum(counts, 1))
    firsts = np.cumsum(sizes) - sizes
    text = np.repeat(np.arange(part.size), sizes)
    found = rolled[np.arange(len(text)) - firsts[text] + words.bounds[:-1][text]]
    for i in np.flatnonzero((counts > 0) & (counts < SHINGLE)):
        own = hashes[words.bounds[i] : words.bounds[i + 1]]
        found[firsts[i]] = (own * factors[: len(own)]).sum() + np.uint64(len(own))
    found = mix(found)
    order = np.lexsort((found, text))
    text, found = text[order], found[order]
    new = np.ones(len(found), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (found[1:] != found[:-1])
    return found[new], np.searchsorted(text[new], np.arange(part.size + 1))


def _keys(shingles: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each non-empty set TUPLES * TUPLES keys, and its sketch."""
    filled = np.flatnonzero(np.diff(bounds))
    tuples = np.zeros((2 * TUPLES, len(filled)), dtype=np.uint64)
    sketch = np.zeros((len(filled), SKETCH), dtype=np.uint8)
    for i, factor in enumerate(weights(SKETCH, seed=1)):
        values = shingles * factor
        values ^= values >> np.uint64(32)
        least = np.minimum.reduceat(values * factor, bounds[filled]) if len(filled) else tuples[0]
        sketch[:, i] = mix(least).astype(np.uint8)
        if i < 2 * TUPLES * TUPLE:
            tuples[i // TUPLE] = mix(tuples[i // TUPLE] * np.uint64(31) + least)
    first, second = tuples[:TUPLES].T, tuples[TUPLES:].T
    pairs = first[:, :, None] * np.uint64(3) + second[:, None, :]
    return mix(pairs.reshape(len(filled), TUPLES * TUPLES) + np.arange(TUPLES * TUPLES, dtype=np.uint64)), sketch


def _digests(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 128-bit value for each set that depends on all its members."""
    sums = [np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(shingles + np.uint64(seed)))))[bounds] for seed in (1, 2)]
    return np.stack([np.diff(x) for x in sums], axis=1)


def _signatures(docs: DataFrame) -> DataFrame:
    """id, n_shingles, digest of the set, its keys and its sketch; an empty set has no keys."""
    schema = f"id {docs.schema['id'].dataType.simpleString()}, n_shingles long, digest binary, keys array<long>, sketch binary"

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1)):
                shingles, bounds = _shingles(part)
                sizes = np.diff(bounds)
                keys, sketch = _keys(shingles, bounds)
                ends = np.concatenate(([0], np.cumsum((sizes > 0) * TUPLES * TUPLES)))
                sketches = np.full(part.size, b"", dtype=object)
                sketches[sizes > 0] = [row.tobytes() for row in sketch]
                columns = [
                    batch.column(0).slice(part.first, part.size),
                    pa.array(sizes, pa.int64()),
                    pa.array([row.tobytes() for row in _digests(shingles, bounds)], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys.view(np.int64).ravel())),
                    pa.array(sketches, pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "n_shingles", "digest", "keys", "sketch"])

    return docs.mapInArrow(sign, schema)


@F.arrow_udf(DoubleType())
def _estimate(first: pa.Array, second: pa.Array) -> pa.Array:
    """The share of equal MinHashes in two sketches."""
    sides = [np.frombuffer(b"".join(x.to_pylist()), np.uint8).reshape(-1, SKETCH) for x in (first, second)]
    return pa.array((sides[0] == sides[1]).mean(axis=1))


def _alike(group: pa.Table) -> pa.Table:
    """Links (id, other) that join all sets of a group whose sketches are alike, but no more than needed."""
    ids = group.column("id").combine_chunks()
    sketches = np.frombuffer(b"".join(group.column("sketch").to_pylist()), np.uint8).reshape(-1, SKETCH).T.copy()
    rest, left = sketches, np.arange(len(ids))
    reached, links = [], []
    while len(left):
        if not reached:
            reached.append(left[0])
            rest, left = rest[:, 1:], left[1:]
        one = reached.pop()
        near = (rest == sketches[:, one, None]).sum(axis=0, dtype=np.uint8) >= TIED * SKETCH
        if near.any():
            links += [(one, other) for other in left[near]]
            reached += left[near].tolist()
            rest, left = rest[:, ~near], left[~near]
    links = np.array(links, dtype=np.int64).reshape(-1, 2)
    return pa.table({"id": ids.take(pa.array(links[:, 0])), "other": ids.take(pa.array(links[:, 1]))})


def _clusters(texts: DataFrame) -> DataFrame:
    """id and cluster of all different sets that may have a near copy.

    Sets that share a key are tied if their sketches are alike. Each is first
    judged against the first set with the key, which takes one row per set and key
    and settles keys whose sets are all alike, also where a third of all sets
    share one. Where some set is far from the first one, all sets with the key are
    judged against each other, in pairs of blocks of about MEMBERS sets.
    """
    kind = texts.schema["id"].dataType.simpleString()
    keyed = texts.select(F.explode("keys").alias("key"), "id")
    shared = keyed.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last"), F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("members"))
    # Near copies share most of their keys; one key for the same members is enough.
    shared = shared.where("first < last").groupBy("first", "last", "n", "members").agg(F.min("key").alias("key"))
    ties = keyed.join(shared.select("key", "first", "n"), "key").where("id > first")
    ties = ties.groupBy("id", "first").agg(F.collect_list(F.when(F.col("n") > 2, F.struct("key", "n"))).alias("groups"))
    sketches = texts.select("id", "sketch")
    judged = ties.join(sketches, "id").join(sketches.select(F.col("id").alias("first"), F.col("sketch").alias("other")), "first")
    judged = judged.select("id", "first", F.when(_estimate("sketch", "other") < TIED, F.col("groups")).alias("unsettled"))
    judged = materialize(judged, "ties")

    unsettled = judged.select(F.explode("unsettled").alias("group")).select("group.key", F.ceil(F.col("group.n") / MEMBERS).alias("blocks")).distinct()
    block = F.pmod(F.xxhash64("id"), "blocks")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    placed = keyed.join(unsettled, "key").select("key", "id", block.alias("block"), other)
    pairs = placed.join(sketches, "id").select("key", F.least("block", "other").alias("row"), F.greatest("block", "other").alias("column"), "id", "sketch")
    alike = pairs.groupBy("key", "row", "column").applyInArrow(_alike, f"id {kind}, other {kind}")
    near = judged.where("unsettled is null").select("id", F.col("first").alias("other")).union(alike)
    return connected_components(near, "id", "other").toDF("id", "cluster")


def _linked(group: pa.Table, least: int) -> tuple[list[tuple[int, int]], dict[int, bool]]:
    """Pairs of rows that link the rows of two blocks as their full sets do, but no more than needed.

    Where the first block is the cluster's representative, also the rows that it isn't linked
    with, and whether a set linked with it could be linked with them: what two sets
    don't share is a distance, so they are at most twice as far from it as a link reaches.
    """
    blocks = group.column("block").to_numpy()
    row, column = group.column("row")[0].as_py(), group.column("column")[0].as_py()
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in group.column("shingles")]
    sizes = np.array([len(x) for x in sets])
    right = np.flatnonzero(blocks == column)
    values, owner = np.concatenate([sets[i] for i in right] or [np.zeros(0, np.uint64)]), np.repeat(right, sizes[right])
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]

    parent = list(range(len(sets)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    links, apart = [], {}
    for i in np.flatnonzero(blocks == row):
        low, high = np.searchsorted(values, sets[i]), np.searchsorted(values, sets[i], side="right")
        counts = high - low
        at = np.arange(counts.sum()) + np.repeat(low - np.cumsum(counts) + counts, counts)
        both = np.bincount(owner[at], minlength=len(sets))
        union = sizes[i] + sizes - both
        alike = (both > 0) & (100 * both >= least * union)
        for j in np.flatnonzero(alike):
            a, b = root(int(i)), root(int(j))
            if a != b:
                parent[a] = b
                links.append((int(i), int(j)))
        if row == FIRST:
            near = 100 * both >= (2 * least - 100) * union
            apart = {int(j): bool(near[j]) for j in right if not alike[j]}
    return links, apart


def _compared(docs: DataFrame, placed: DataFrame, least: int) -> DataFrame:
    """Links (id, other) between the full sets of blocks, and rows without `other` for sets apart from a representative.

    `placed` has id, cluster and groups: the pairs of blocks (row, column) that a set is
    compared in, and which of the two blocks it belongs to.
    """
    kind = docs.schema["id"].dataType.simpleString()

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                shingles, bounds = _shingles(part)
                sets = [shingles[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
                own = batch.slice(part.first, part.size).select(["id", "cluster", "groups"])
                yield pa.RecordBatch.from_arrays([*own.columns, pa.array(sets, pa.binary())], names=[*own.schema.names, "shingles"])

    def compare(group: pa.Table) -> pa.Table:
        links, apart = _linked(group, least)
        ids = group.column("id").combine_chunks()
        first, second = [a for a, _ in links] + list(apart), [b for _, b in links] + [None] * len(apart)
        near = pa.array([None] * len(links) + list(apart.values()), pa.bool_())
        return pa.table({"id": ids.take(pa.array(first, pa.int64())), "other": ids.take(pa.array(second, pa.int64())), "near": near})

    groups = "array<struct<block: long, row: long, column: long>>"
    sets = docs.join(placed.select("id", "cluster", F.col("groups").cast(groups)), "id")
    sets = sets.mapInArrow(expand, f"id {kind}, cluster {kind}, groups {groups}, shingles binary")
    pairs = sets.select("id", "cluster", "shingles", F.inline("groups"))
    return pairs.groupBy("cluster", "row", "column").applyInArrow(compare, f"id {kind}, other {kind}, near boolean")


def _pairs(start: Column, count: Column, pair: Callable[[Column], tuple[Column, Column, Column]]) -> Column:
    """(block, row, column) for each of `count` blocks from `start` on."""
    return F.transform(F.sequence(start, start + count - 1), lambda other: F.struct(*[c.cast("long").alias(n) for n, c in zip(("block", "row", "column"), pair(other))]))


def _confirmed(docs: DataFrame, members: DataFrame, least: int) -> DataFrame:
    """Links (id, other) within clusters, from the full sets of their texts.

    A cluster of up to BLOCK shingles is compared in one group. A larger one is cut into
    blocks of that size, so no task holds all of it. All its sets are first compared with
    its representative, the one with the smallest id, which settles a family of
    near copies in one pass. Those apart from it are then compared with each other, and
    with the settled ones where the distances leave room for a link.
    """
    blocks = members.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / BLOCK).alias("blocks"))
    sized = materialize(members.join(blocks, "cluster"), "clusters")
    own, first, zero = F.pmod(F.xxhash64("id"), "blocks"), F.lit(FIRST), F.lit(0).cast("long")
    groups = (
        F.when(F.col("blocks") == 1, _pairs(zero, F.lit(1), lambda _: (zero, zero, zero)))
        .when(F.col("id") == F.col("cluster"), _pairs(zero, F.col("blocks"), lambda other: (first, first, other)))
        .otherwise(_pairs(zero, F.lit(1), lambda _: (own, first, own)))
    )
    found = materialize(_compared(docs, sized.withColumn("groups", groups), least), "links")
    links, apart = found.where("other is not null").select("id", "other"), found.where("other is null").select("id", "near")
    if apart.isEmpty():
        return links

    rest = sized.where("blocks > 1").join(apart, "id", "left")
    left = rest.where("near is not null").groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / BLOCK).alias("left"), F.max("near").alias("any_near"))
    rest = rest.join(left, "cluster")
    # Blocks of the sets apart come first, then those of the settled ones.
    own = F.when(F.col("near").isNull(), F.col("left") + own).otherwise(F.pmod(F.xxhash64("id"), "left"))
    each_other = _pairs(zero, F.col("left"), lambda other: (own, F.least(own, other), F.greatest(own, other)))
    settled = _pairs(F.col("left"), F.col("blocks"), lambda other: (own, own, other))
    groups = F.when(F.col("near"), F.concat(each_other, settled)).when(~F.col("near"), each_other).when(F.col("any_near"), _pairs(zero, F.col("left"), lambda other: (own, other, own)))
    return links.union(_compared(docs, rest.withColumn("groups", groups).where("groups is not null"), least).select("id", "other"))


def near_duplicates(docs: DataFrame, *, id: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """id, n_shingles, component_id and kept for each text.

    Texts are linked whose sets of five-word shingles (words parted by white
    space, A-Z in lower case) have at least `percent` % of their union in common.
    component_id is the smallest id reachable over links, and kept is true for
    that text. A text of one to four words is one shingle; NULL, empty and blank
    texts have none, are linked with nothing and kept. Equal texts count as one
    until the end, so a third of all texts may be copies. `id` is taken as unique;
    of rows that share an id each is returned. Ids must not be NULL. Less than 80 % is
    refused, as the keys would miss links.
    """
    if percent < LEAST:
        raise ValueError(f"percent must be {LEAST} or more")
    docs = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    signed = materialize(_signatures(docs), "signatures")
    distinct = signed.where("n_shingles > 0").groupBy("digest", "n_shingles").agg(F.min("id").alias("id"), F.any_value("keys").alias("keys"), F.any_value("sketch").alias("sketch"))
    distinct = materialize(distinct, "distinct-sets")
    members = _clusters(distinct).join(distinct.select("id", "n_shingles"), "id")
    links = connected_components(_confirmed(docs, members, percent), "id", "other")
    component = distinct.select("digest", F.col("id").alias("node")).join(links, "node", "left").select("digest", F.coalesce("component", "node").alias("component"))
    found = signed.select("id", "n_shingles", "digest").join(component, "digest", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id"))
    return found.select(F.col("id").alias(id), "n_shingles", component.alias("component_id"), (component == F.col("id")).alias("kept"))
