"""Backward as-of lookup by arrival order, split so that no key lands in one task.

For each probe row, the value of the last lookup row of the same key with a
smaller order value. A window partitioned by key alone would send a hot key to
one task; instead the order axis is cut into blocks at approximate quantiles,
each (key, block) is scanned by its own window, and a small per-(key, block)
table carries the last value into later blocks.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def order_blocks(df: DataFrame, order: str, blocks: int) -> list[float]:
    """Block boundaries at approximate quantiles of `order` (a bounded list)."""
    if blocks <= 1:
        return [float("-inf"), float("inf")]
    probs = [i / blocks for i in range(1, blocks)]
    cuts = df.approxQuantile(order, probs, 1.0 / (4 * blocks))
    inner = sorted({float(c) for c in cuts if c is not None})
    return [float("-inf"), *inner, float("inf")]


def with_block(df: DataFrame, order: str, splits: list[float], name: str = "_blk") -> DataFrame:
    """Adds the block number of each row (JVM-side binary search)."""
    if len(splits) == 2:  # one block, as in an empty table
        return df.withColumn(name, F.lit(0))
    b = Bucketizer(splits=splits, inputCol="_order_d", outputCol=name, handleInvalid="keep")
    return b.transform(df.withColumn("_order_d", F.col(order).cast("double"))).drop("_order_d").withColumn(
        name, F.col(name).cast("int")
    )


def asof_previous(
    probes: DataFrame,
    refs: DataFrame,
    keys: list[str],
    order: str,
    value: str,
    blocks: int,
    splits: list[float] | None = None,
) -> DataFrame:
    """probes + column `value`: the ref value with the greatest order < the probe's.

    Order values of probes and refs must differ (a probe never looks up itself).
    """
    if splits is None:
        splits = order_blocks(probes.select(order).unionByName(refs.select(order)), order, blocks)
    vtype = refs.schema[value].dataType
    p = with_block(probes, order, splits).withColumn("_ref", F.lit(False)).withColumn(value, F.lit(None).cast(vtype))
    r = with_block(refs.select(*keys, order, value), order, splits).withColumn("_ref", F.lit(True))
    cols = p.columns
    both = p.unionByName(r, allowMissingColumns=True).select(*cols)
    within = Window.partitionBy(*keys, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    both = both.withColumn("_within", F.last(value, ignorenulls=True).over(within))
    last_in_block = r.groupBy(*keys, "_blk").agg(F.max_by(value, order).alias("_block_last"))
    # Every (key, block) that holds probes or refs, with the last ref value of
    # all earlier blocks: a small table, one row per key and block.
    all_blocks = p.select(*keys, "_blk").unionByName(r.select(*keys, "_blk")).distinct()
    before = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    filled = all_blocks.join(last_in_block, [*keys, "_blk"], "left").withColumn(
        "_carry2", F.last("_block_last", ignorenulls=True).over(before)
    )
    out = (
        both.where(~F.col("_ref"))
        .join(filled.select(*keys, "_blk", "_carry2"), [*keys, "_blk"], "left")
        .withColumn(value, F.coalesce("_within", "_carry2"))
    )
    return out.drop("_blk", "_ref", "_within", "_carry2")
