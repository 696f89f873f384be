"""Nearest places on the globe, and how a place's readings differ from theirs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoflow.functions.conversions import start_of_hour
from meteoflow.sources.scratch import materialize

#: Cell sizes from finest to coarsest, as powers of two of the earth's radius: 0.4 km to all of it.
_FINEST, _COARSEST = -14, 1


def _cells(power: int) -> list:
    return [F.floor(F.col(axis) / 2.0**power).cast("long") for axis in "xyz"]


def nearest_places(places: DataFrame, count: int = 5) -> DataFrame:
    """id and neighbour: the `count` other places nearest to each by great circle, or all if there are fewer.

    `places` has one row for each `id`, with `latitude` and `longitude` in degrees. Of equally
    near ones those with the smallest id count.

    Places are points in space, in cubic cells. All points nearer than a cell's edge lie
    in the cell itself or the 26 around it. So a place that finds enough of them there is done; the
    others look again in cells of twice the size. The first size is such that few
    places share a cell, wherever they crowd.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    points = places.select("id", (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"))
    # Where many places share one position, only the smallest ids can be neighbours of any other.
    same = Window.partitionBy("x", "y", "z").orderBy("id")
    points = materialize(points.withColumn("rank", F.row_number().over(same)), "places")
    targets = points.where(F.col("rank") <= count + 1).select(F.col("id").alias("neighbour"), "x", "y", "z")
    powers = range(_FINEST, _COARSEST + 1)
    used = targets.agg(F.count("*"), *[F.approx_count_distinct(F.struct(*_cells(p))) for p in powers]).first()
    power = max((p for p, cells in zip(powers, used[1:]) if used[0] <= 2 * cells), default=_FINEST)

    found, left = [], points.select("id", "x", "y", "z")
    while True:
        near = F.sequence(F.lit(-1).cast("long"), F.lit(1).cast("long"))
        around = left
        for name, cell in zip(("cx", "cy", "cz"), _cells(power)):
            around = around.withColumn("step", F.explode(near)).withColumn(name, cell + F.col("step")).drop("step")
        held = targets.select("neighbour", *[F.col(a).alias(f"n{a}") for a in "xyz"], *[c.alias(n) for n, c in zip(("cx", "cy", "cz"), _cells(power))])
        apart = reduce(lambda a, b: a + b, [(F.col(a) - F.col(f"n{a}")) ** 2 for a in "xyz"])
        met = around.join(held, ["cx", "cy", "cz"]).where("id <> neighbour").withColumn("apart", apart)
        if power < _COARSEST:
            met = met.where(F.col("apart") <= 4.0**power)
        rank = F.row_number().over(Window.partitionBy("id").orderBy("apart", "neighbour"))
        met = materialize(met.withColumn("rank", rank).where(F.col("rank") <= count).select("id", "neighbour", "rank"), "neighbours")
        if power == _COARSEST:
            return reduce(DataFrame.union, [*found, met]).select("id", "neighbour")
        done = met.where(F.col("rank") == count).select("id")
        found.append(met.join(done, "id", "left_semi"))
        left = materialize(left.join(done, "id", "left_anti"), "places-left")
        if left.isEmpty():
            return reduce(DataFrame.union, found).select("id", "neighbour")
        power += 1


def neighbour_temperature_bias(staged: DataFrame, count: int = 5) -> DataFrame:
    """id, hours, bias and mean_abs_difference: how much warmer a place reads than its nearest neighbours.

    In each local clock hour the place's mean temperature is compared with the
    average of its neighbours' means, as far as they have one. Places are where their
    latest observation with a position puts them; those without any aren't compared.
    """
    rows = staged.where(F.col("id").isNotNull() & F.col("date_time").isNotNull() & F.col("temperature_celsius").isNotNull())
    placed = F.when(F.col("latitude").isNotNull() & F.col("longitude").isNotNull(), F.struct("date_time", "latitude", "longitude"))
    hourly = rows.groupBy("id", start_of_hour(F.col("date_time")).alias("hour")).agg(F.avg("temperature_celsius").alias("own"), F.max(placed).alias("at"))
    hourly = materialize(hourly, "hourly-temperatures")
    places = hourly.groupBy("id").agg(F.max("at").alias("at")).where("at is not null").select("id", "at.latitude", "at.longitude")
    near = nearest_places(places, count)

    nothing = F.lit(None).cast("double")
    around = hourly.select(F.col("id").alias("neighbour"), "hour", F.col("own").alias("other")).join(near, "neighbour")
    both = hourly.select("id", "hour", "own", nothing.alias("other")).union(around.select("id", "hour", nothing.alias("own"), "other"))
    compared = both.groupBy("id", "hour").agg((F.max("own") - F.avg("other")).alias("d")).where("d is not null")
    return compared.groupBy("id").agg(F.count("*").alias("hours"), F.avg("d").alias("bias"), F.avg(F.abs("d")).alias("mean_abs_difference"))
