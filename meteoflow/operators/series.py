"""Regular hourly series out of irregular observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoflow.functions.conversions import epoch_to_utc_ntz

READINGS = ["temperature_celsius", "humidity_percent", "pressure_hpa", "wind_speed_mps"]
HOUR, DAY = 3600, 86400
#: The longest time between two values that is still bridged.
LONGEST_GAP_SECONDS = 10800


def every_hour(rows: DataFrame) -> DataFrame:
    """id, hour: all full hours between the first and the last `t` of each id.

    The spans are few and short, so Spark would put them together in one task, which
    then makes all hours of all places. They are dealt out before they grow.
    """
    first, last = (F.ceil(F.min("t") / HOUR) * HOUR).cast("long").alias("first"), (F.floor(F.max("t") / HOUR) * HOUR).cast("long").alias("last")
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spans = rows.groupBy("id").agg(first, last).where("first <= last").repartition(tasks)
    return spans.select("id", F.explode(F.sequence("first", "last", F.lit(HOUR).cast("long"))).alias("hour"))


def hourly_weather_series(staged: DataFrame, gap: int = LONGEST_GAP_SECONDS) -> DataFrame:
    """Every reading at every full local hour between a place's first and last observation.

    A value observed exactly then is taken as it is. Otherwise it lies on the straight
    line between the last value before and the first one after, each reading by
    itself; it is NULL where they are more than `gap` seconds apart or one is missing.
    Several rows of one time count as their mean.

    A value only reaches as far as `gap`. So a place is worked on day by day, each
    with the first hours of the next, and no task needs a place's whole record.
    """
    zero = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    rows = staged.where(F.col("id").isNotNull() & F.col("date_time").isNotNull()).withColumn("t", F.timestamp_diff("SECOND", zero, "date_time"))
    rows = rows.groupBy("id", "t").agg(*[F.avg(r).alias(r) for r in READINGS])

    day = F.floor(F.col("t") / DAY)
    days = F.explode(F.when(F.pmod("t", F.lit(DAY)) < gap, F.array(day - 1, day)).otherwise(F.array(day)))
    later = Window.partitionBy("id", "day").orderBy("t").rangeBetween(1, gap)
    after = {f"after_{r}": F.first(F.when(F.col(r).isNotNull(), F.struct("t", F.col(r).alias("value"))), ignorenulls=True).over(later) for r in READINGS}
    paired = rows.withColumn("day", days).withColumns(after).where(F.col("day") == day)

    # Each value serves the hours from its own time until before the next value of its kind.
    first = (F.ceil(F.col("t") / HOUR) * HOUR).cast("long")
    reached = paired.withColumn("hour", F.explode(F.sequence(first, F.greatest(first, F.col("t") + gap), F.lit(HOUR).cast("long"))))

    def at_hour(reading: str):
        value, end = F.col(reading), F.col(f"after_{reading}")
        way = (F.col("hour") - F.col("t")) / (end["t"] - F.col("t"))
        return F.when(F.col("hour") == F.col("t"), value).when(F.col("hour") < end["t"], value + (end["value"] - value) * way)

    values = reached.select("id", "hour", *[at_hour(r).alias(r) for r in READINGS]).where(F.coalesce(*READINGS).isNotNull())
    every = every_hour(rows).select("id", "hour", *[F.lit(None).cast("double").alias(r) for r in READINGS]).union(values)
    return every.groupBy("id", "hour").agg(*[F.max(r).alias(r) for r in READINGS]).withColumn("hour", epoch_to_utc_ntz(F.col("hour")))
