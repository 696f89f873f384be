"""Rain systems: reports of rain that touch in space and time, followed hour by hour."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.operators.components import connected_components, shuffled
from meteoflow.sources.scratch import materialize

#: Boxes to a degree of latitude and longitude; a box lasts one hour.
_PER_DEGREE = 2
#: Half of a box's 26 neighbours in space and time: of two that touch, each pair is met from one side.
_LATER = [step for step in product((-1, 0, 1), repeat=3) if step > (0, 0, 0)]


def rain_boxes(observations: DataFrame) -> DataFrame:
    """Boxes of half a degree and one hour with rain: y, x, t, first seq, reports, sums of the positions, most rain."""
    rain, lat, lon = F.col("rain.1h"), F.col("coord.lat"), F.col("coord.lon")
    wet = observations.where((rain > 0) & lat.isNotNull() & lon.isNotNull() & F.col("dt").isNotNull())
    box = [F.floor(lat * _PER_DEGREE).alias("y"), F.floor(lon * _PER_DEGREE).alias("x"), F.floor(F.col("dt") / 3600).alias("t")]
    return wet.groupBy(*box).agg(
        F.min("seq").alias("first"), F.count("*").alias("reports"), F.sum(lat).alias("lat"), F.sum(lon).alias("lon"), F.max(rain).alias("rain")
    )


def track_rain_systems(observations: DataFrame) -> DataFrame:
    """system_id, hour, cells, reports, latitude, longitude and max_rain_mm: each rain system in each of its hours.

    Reports are observations with rain and a position; `seq` tells them apart. Boxes whose
    latitudes, longitudes and hours each differ by one step at most belong to one system, and
    so do all that are linked through others. system_id is the system's smallest `seq`; the
    position is the mean over its reports in that hour. Longitudes don't wrap around.

    Reports are summed up by box first, so a busy place is one row for each hour, and a
    box has 26 neighbours at most, however many reports there are.
    """
    boxes = materialize(rain_boxes(observations), "rain-boxes")
    steps = F.explode(F.array(*[F.struct(*[F.lit(s).alias(n) for s, n in zip(step, ("dy", "dx", "dt"))]) for step in _LATER]))
    around = boxes.select("first", "y", "x", "t", steps.alias("step"))
    around = around.select(F.col("first").alias("other"), *[(F.col(n) + F.col(f"step.d{d}")).alias(n) for n, d in zip("yxt", ("y", "x", "t"))])
    systems = connected_components(around.join(shuffled(boxes), ["y", "x", "t"]), "first", "other")

    followed = boxes.join(shuffled(systems), boxes["first"] == systems["node"], "left").withColumn("system_id", F.coalesce("component", "first"))
    return followed.groupBy("system_id", F.timestamp_seconds(F.col("t") * 3600).alias("hour")).agg(
        F.count("*").alias("cells"),
        F.sum("reports").alias("reports"),
        (F.sum("lat") / F.sum("reports")).alias("latitude"),
        (F.sum("lon") / F.sum("reports")).alias("longitude"),
        F.max("rain").alias("max_rain_mm"),
    )
