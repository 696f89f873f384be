"""Which provider places the gap rule mixes: names shared by several ids, and
the connected groups of ids linked through shared names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.operators.components import connected_components


def name_collisions(raw: DataFrame) -> DataFrame:
    """Names used by at least two ids: sorted distinct ids and the name's rows."""
    obs = raw.where(F.col("name").isNotNull() & F.col("id").isNotNull())
    return (
        obs.groupBy("name")
        .agg(F.array_sort(F.collect_set("id")).alias("ids"), F.count("*").alias("rows"))
        .where(F.size("ids") >= 2)
    )


def place_identity_groups(raw: DataFrame) -> DataFrame:
    """id, group_id (smallest id of its component), group_size.

    Ids are linked when they share a name, over any number of names. Each id is
    tied to the smallest id of each of its names, so a name in millions of rows
    is one link per id.
    """
    nodes = raw.where(F.col("id").isNotNull()).select("id").distinct()
    named = raw.where(F.col("id").isNotNull() & F.col("name").isNotNull()).select("id", "name").distinct()
    links = named.join(named.groupBy("name").agg(F.min("id").alias("first")), "name").select("id", "first")
    components = connected_components(links, "id", "first").toDF("id", "component")
    groups = nodes.join(components, "id", "left").select("id", F.coalesce("component", "id").alias("group_id"))
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return groups.join(sizes, "group_id").select("id", "group_id", "group_size")
