"""Mixing documents so that each source has its share of the words.

The rates at which documents are taken are found by entropy balancing: of all rates
that meet the word targets, those nearest to taking every word once. They have the
form exp(tilt), with one tilt for each value that has a target. Newton steps on the
dual problem, one free variable for each target, find the tilts. Entropy is counted
by word, so a document's rate depends on its source and not on its length. The rates
are then rounded into whole copies, so that each source still meets its target.
"""

from __future__ import annotations

from collections.abc import Mapping
from math import log

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteoflow.sources.scratch import materialize

#: Documents of one source and size that are numbered together.
BLOCK = 100_000
#: Newton steps between two looks at whether the rates still change, and the change that ends them.
STEPS, SETTLED = 4, 1e-7


def count_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def share_targets(groups: DataFrame, *, size: str = "size", weight: str = "weight", share: float = 1.5, limit: int = 2) -> DataFrame:
    """The rows of `groups` with a column `target`: `share` times all sizes, dealt out by weight.

    No group gets more than `limit` times its size; what it can't use goes to the
    others by weight. There is one row for each group, so one task can sort them.
    Weights are above zero. Columns named `target` are replaced.
    """
    # Groups fill up in the order of size by weight. `level` is what a unit of weight gets if all before a group are full.
    full = F.col(size) * F.lit(float(limit))
    by_need = Window.orderBy(F.col(size) / F.col(weight), F.monotonically_increasing_id())
    before, onward = by_need.rowsBetween(Window.unboundedPreceding, -1), by_need.rowsBetween(0, Window.unboundedFollowing)
    every = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum(size).over(every) * F.lit(share) - F.coalesce(F.sum(full).over(before), F.lit(0.0))
    filled = groups.drop("target").withColumn("_level", left / F.sum(weight).over(onward))
    open_ = F.when(full >= F.col("_level") * F.col(weight), F.col("_level"))
    # The first group that isn't full sets the level for all after it; reckoned from a later one it is lower.
    return filled.withColumn("_level", F.max(open_).over(every)).withColumn("target", F.least(full, F.coalesce(F.col("_level") * F.col(weight), full))).drop("_level")


def _key(column: str) -> Column:
    """A text for each value, NULL included."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit(""))


def _balance(cells: DataFrame, sides: int, limit: int) -> DataFrame:
    """`cells` with the rate at which their words are taken.

    A cell holds all words with the same values `key_0`, `key_1`, ... and the words
    that each of these values should end up with, `target_0`, `target_1`, ...
    """
    top = log(limit)
    cells = cells.withColumns({"tilt": F.lit(0.0), "rate": F.lit(1.0)})
    while True:
        cells = cells.withColumn("before", F.col("rate"))
        for side in [*range(sides)] * STEPS:
            same = Window.partitionBy(f"key_{side}")
            taken = F.col("words") * F.exp("tilt")
            missing = F.col(f"target_{side}") - F.sum(taken).over(same)
            # The slope of what is missing. Cells at the limit can give way but not give more.
            slope = F.when(missing < 0, F.sum(taken).over(same)).otherwise(F.sum(F.when(F.col("tilt") < top, taken)).over(same))
            step = F.when(slope > 0, missing / slope).otherwise(0.0)
            cells = cells.withColumn("tilt", F.least(F.col("tilt") + F.coalesce(step, F.lit(0.0)), F.lit(top)))
        cells = materialize(cells.withColumn("rate", F.exp("tilt")), "rates")
        if (cells.agg(F.max(F.abs(F.col("rate") - F.col("before")))).first()[0] or 0) < SETTLED:
            return cells.drop("tilt", "before")


def _round_copies(limit: int):
    def run(classes: pd.DataFrame) -> pd.DataFrame:
        """Whole copies for each size of a cell, from long to short; each size makes up for the ones before."""
        classes = classes.sort_values("size", ascending=False)
        owed, copies = 0.0, []
        for size, count, rate in zip(classes["size"], classes["n"], classes["rate"]):
            owed += rate * size * count
            copies.append(min(limit * count, max(0, round(owed / size))) if size else 0)
            owed -= copies[-1] * size
        return classes.assign(copies=copies)

    return run


def mix_documents(docs: DataFrame, targets: Mapping[str, DataFrame], *, id: str = "doc_id", size: str = "size", limit: int = 2) -> DataFrame:
    """The rows of `docs` with a column `copies`: how often the mix takes each document.

    `targets` names columns of `docs`; for each it has a table of that column's
    values and, as `target`, the words that the documents with the value should add up
    to. NULL is a value like others. Documents whose value has no target are taken
    as often as the other columns say. Targets can't be met beyond `limit` copies
    of every document; where those of two columns contradict each other, the last
    one's are met. Documents without words are never taken.

    `docs` should be narrow, as it is read several times; see `take_copies`. A
    source may hold any share of the rows: it is summed up by size first, and its
    documents of one size are numbered in blocks. Equal runs give equal results.
    """
    keys = [f"key_{i}" for i in range(len(targets))]
    rows = docs.drop("copies").withColumns({key: _key(column) for key, column in zip(keys, targets)})
    classes = materialize(rows.groupBy(*keys, F.coalesce(size, F.lit(0)).cast("long").alias("size")).agg(F.count("*").alias("n")), "sizes")
    cells = classes.groupBy(*keys).agg(F.sum(F.col("size") * F.col("n")).cast("double").alias("words"))
    for i, (column, table) in enumerate(targets.items()):
        wanted = table.select(_key(column).alias(f"key_{i}"), F.col("target").cast("double").alias(f"target_{i}"))
        cells = cells.join(wanted.dropDuplicates([f"key_{i}"]), f"key_{i}", "left")
    rates = _balance(materialize(cells, "cells"), len(keys), limit).select(*keys, "rate")

    kinds = ", ".join(f"{key} string" for key in keys)
    rounded = classes.join(rates, keys).groupBy(*keys).applyInPandas(_round_copies(limit), f"{kinds}, size long, n long, rate double, copies long")
    rounded = materialize(rounded.withColumnRenamed("size", "_size").withColumnRenamed("copies", "_copies"), "copies")

    # Copies are spread evenly over the documents of a size, in the order of a hash.
    rows = rows.withColumn("_size", F.coalesce(size, F.lit(0)).cast("long")).join(rounded, [*keys, "_size"])
    order = F.xxhash64(id)
    rows = rows.withColumn("_block", F.pmod(order, F.ceil(F.col("n") / BLOCK)))
    number = F.row_number().over(Window.partitionBy(*keys, "_size", "_block").orderBy(order, id))
    # In whole numbers, as a double can't tell n * copies from its neighbours.
    upto = lambda place: F.floor((place.cast("decimal(19,0)") * F.col("_copies")) / F.col("n"))
    return rows.withColumn("_number", number).withColumn("copies", (upto(F.col("_number")) - upto(F.col("_number") - 1)).cast("long")).select(*docs.drop("copies").columns, "copies")


def take_copies(docs: DataFrame, mixed: DataFrame, *, id: str = "doc_id") -> DataFrame:
    """Whole documents, each as often as `mixed` takes it."""
    chosen = mixed.where("copies > 0").select(id, F.col("copies").alias("_copies"))
    return docs.join(chosen, id).withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_copies"))).select(*docs.columns)
