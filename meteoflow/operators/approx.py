"""Approximate summaries and reproducible sampling, all single-pass and mergeable
(sketches combine map-side, so a hot key costs nothing extra)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.functions import epoch_to_local, primary_condition


def approx_distinct_places_per_day(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per local day: a HyperLogLog++ estimate of distinct provider ids."""
    obs = raw.where(F.col("id").isNotNull() & F.col("dt").isNotNull())
    return obs.groupBy(F.to_date(epoch_to_local(F.col("dt"))).alias("day")).agg(
        F.approx_count_distinct("id", rsd).cast("bigint").alias("places")
    )


def approx_temperature_quantiles(staged: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per province: exact count and approximate 50th, 90th and 99th percentiles.

    percentile_approx keeps a mergeable sketch with rank error at most
    obs / accuracy, and always returns a value of the group.
    """
    obs = staged.where(F.col("temperature_celsius").isNotNull())
    q = F.percentile_approx("temperature_celsius", [0.5, 0.9, 0.99], accuracy)
    return obs.groupBy("province").agg(F.count("*").alias("obs"), q.alias("_q")).select(
        "province", "obs", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def approx_top_descriptions(raw: DataFrame, top: int = 10, floor: float = 0.005) -> DataFrame:
    """The most frequent first-condition descriptions with their counts.

    Descriptions of less than `floor` of all rows are never listed.

    Counting per description is a map-side-combined aggregate whose state is
    one counter per distinct description, so the counts are exact (well inside
    any error bound) at the cost of a sketch; the top-k is taken distributed.
    """
    d = raw.select(primary_condition(F.col("weather"), "description").alias("description"))
    counts = d.where(F.col("description").isNotNull()).groupBy("description").agg(F.count("*").alias("est_count"))
    counts = counts.where(F.col("est_count") >= floor * raw.count())
    return counts.orderBy(F.col("est_count").desc(), F.col("description")).limit(top)


def sample_observations(raw: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A reproducible Bernoulli sample, one decision per distinct arrival.

    The decision is a hash of (seq, seed), so it does not depend on file splits,
    partitioning or retries, and every province is sampled at the same rate.
    """
    buckets = 1_000_000
    u = F.pmod(F.xxhash64(F.col("seq"), F.lit(seed)), F.lit(buckets))
    return raw.where(u < F.lit(int(fraction * buckets))).dropDuplicates(["seq"])
