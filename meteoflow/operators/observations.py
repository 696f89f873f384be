"""Queries over landed observations built on the gap rule: outcome labels,
the newest stored row per name, and the lookup of an incoming batch against it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoflow.operators import gap as G
from meteoflow.operators.asof import asof_previous, order_blocks
from meteoflow.sources.scratch import materialize

OUTCOMES = ["kept", "too_soon", "duplicate", "late", "rejected"]


def late_data_outcomes(
    raw: DataFrame, gap: int = G.DEFAULT_GAP_SECONDS, blocks: int | None = None, start: DataFrame | None = None
) -> DataFrame:
    """One row per distinct arrival: seq, name, dt, hw, outcome.

    hw is the time of the name's last kept row before this one. outcome is
    'rejected' (NULL dt), 'kept', or, for a dropped row, 'late' (dt < hw),
    'duplicate' (dt = hw) or 'too_soon' (0 < dt - hw < gap).

    Survivors of the rule carry hw directly. Every other row takes the mark
    after the last survivor that arrived before it: all kept rows up to that
    point are exactly the kept rows before the row. That lookup is a blocked
    as-of join on arrival order, so a hot name is spread over many tasks.
    `start` (name, hw) continues from stored marks, as for a new batch.
    """
    if blocks is None:
        blocks = 4 * int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Block boundaries come from a scan of the arrival column alone.
    splits = order_blocks(raw.select("seq"), "seq", blocks)
    rows = raw.select("seq", "name", "dt").dropDuplicates(["seq"])
    keyed = rows.select("seq", "name", "dt", *G.key_columns(F.col("name")))
    # Needed for the survivors and for all others, and dear to walk again.
    walk = G.gap_walk(raw, gap, start=start)
    surv = materialize(walk.select(G._K0, G._K1, "seq", "kept", "hw_before", "hw_after"), "walk")
    labelled = keyed.join(surv, [G._K0, G._K1, "seq"], "left")
    is_survivor = F.col("kept").isNotNull()
    # Survivor rows carry their marks; every other row (NULL dt included) takes
    # the mark after the last survivor before it, by one as-of lookup.
    probes = labelled.where(~is_survivor).select("seq", "name", "dt", G._K0, G._K1)
    refs = surv.select(G._K0, G._K1, "seq", F.col("hw_after").alias("hw"))
    looked = asof_previous(probes, refs, [G._K0, G._K1], "seq", "hw", blocks, splits)
    direct = labelled.where(is_survivor).select("seq", "name", "dt", F.col("hw_before").alias("hw"), "kept")
    allrows = direct.unionByName(looked.select("seq", "name", "dt", "hw", F.lit(False).alias("kept")))
    if start is not None:
        marks = start.select(*G.key_columns(F.col("name")), F.col("hw").alias("_start"))
        marks = marks.groupBy(G._K0, G._K1).agg(F.max("_start").alias("_start"))
        allrows = (
            allrows.select("*", *G.key_columns(F.col("name")))
            .join(marks, [G._K0, G._K1], "left")
            .withColumn("hw", F.coalesce("hw", "_start"))
            .drop(G._K0, G._K1, "_start")
        )
    diff = F.col("dt") - F.col("hw")
    outcome = (
        F.when(F.col("dt").isNull(), F.lit("rejected"))
        .when(F.col("kept"), F.lit("kept"))
        .when(diff < 0, F.lit("late"))
        .when(diff == 0, F.lit("duplicate"))
        .otherwise(F.lit("too_soon"))
    )
    return allrows.select("seq", "name", "dt", F.col("hw").cast("bigint").alias("hw"), outcome.alias("outcome"))


def late_arrival_stats(raw: DataFrame, gap: int = G.DEFAULT_GAP_SECONDS) -> DataFrame:
    """Per name: rows and counts per outcome, and the greatest lateness (hw - dt)."""
    o = late_data_outcomes(raw, gap)
    counts = [F.count(F.when(F.col("outcome") == k, 1)).alias(k) for k in OUTCOMES]
    return o.groupBy("name").agg(
        F.count("*").alias("rows"),
        *counts,
        F.max(F.when(F.col("outcome") == "late", F.col("hw") - F.col("dt"))).cast("bigint").alias("max_lateness_s"),
    ).select("name", "rows", "kept", "too_soon", "duplicate", "late", "rejected", "max_lateness_s")


def latest_per_key(kept: DataFrame, key: str = "name") -> DataFrame:
    """Per name: the greatest dt, the seq and id of its row, and the kept-row count.

    A partial aggregate, so a hot name is combined map-side.
    """
    return kept.groupBy(key).agg(
        F.max("dt").alias("dt"),
        F.max_by("seq", "dt").alias("seq"),
        F.max_by("id", "dt").alias("id"),
        F.count("*").alias("kept_rows"),
    )


def lookup_latest(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Each batch row paired with its name's newest stored row (any time).

    Columns: seq, name, dt, stored_seq, stored_dt. Names match exactly and NULL
    matches NULL. The per-name table is one row per name; AQE broadcasts it
    when its measured size allows and otherwise splits skewed names.
    """
    latest = stored.groupBy("name").agg(F.max("dt").alias("stored_dt"), F.max_by("seq", "dt").alias("stored_seq"))
    b = batch.select("seq", "name", "dt").dropDuplicates(["seq"])
    joined = b.join(latest.withColumnRenamed("name", "_sname"), b["name"].eqNullSafe(F.col("_sname")), "left")
    return joined.select("seq", "name", "dt", "stored_seq", "stored_dt")
