"""Reports over curated observations (the gap-filtered, flattened rows).

Each takes the staged DataFrame and returns a small result. Aggregates are
partial (map-side combined). Per-place time-ordered steps (gaps, episodes,
rolling means) run per (id, local day) block with a small carry table between
days, so even a place holding a large share of rows is split across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoflow.functions import COMPASS_LABELS
from meteoflow.functions.conversions import start_of_hour

DAY_SECONDS = 86400


def _day(col: str = "date_time"):
    return F.to_date(F.col(col))


def _secs(col: str = "date_time"):
    """Seconds of a wall-clock timestamp since the NTZ epoch (session-zone free)."""
    return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(col))


def daily_city_weather(staged: DataFrame) -> DataFrame:
    """Per (id, local date): obs and min, max, mean Celsius temperature."""
    obs = staged.where(F.col("id").isNotNull() & F.col("date_time").isNotNull())
    return obs.groupBy("id", _day().alias("day")).agg(
        F.count("*").alias("obs"),
        F.min("temperature_celsius").alias("min_temp"),
        F.max("temperature_celsius").alias("max_temp"),
        F.avg("temperature_celsius").alias("avg_temp"),
    )


def hourly_province_temperature(staged: DataFrame) -> DataFrame:
    """Per (province, local clock hour): obs and mean Celsius temperature."""
    obs = staged.where(F.col("date_time").isNotNull())
    return obs.groupBy("province", start_of_hour(F.col("date_time")).alias("hour")).agg(
        F.count("*").alias("obs"), F.avg("temperature_celsius").alias("avg_temp")
    ).select("province", F.col("hour").cast("timestamp_ntz").alias("hour"), "obs", "avg_temp")


def wind_rose(staged: DataFrame) -> DataFrame:
    """Per (id, compass label): obs, share of the place's rows, mean speed."""
    obs = staged.where(F.col("id").isNotNull())
    per = obs.groupBy("id", "wind_direction_card").agg(
        F.count("*").alias("obs"), F.avg("wind_speed_mps").alias("avg_speed")
    )
    total = F.sum("obs").over(Window.partitionBy("id"))
    return per.select("id", "wind_direction_card", "obs", (F.col("obs") / total).alias("share"), "avg_speed")


def condition_frequency(staged: DataFrame) -> DataFrame:
    """Per (province, main condition): obs and share of the province's rows."""
    per = staged.groupBy("province", "weather_main").agg(F.count("*").alias("obs"))
    total = F.sum("obs").over(Window.partitionBy("province"))
    return per.select("province", "weather_main", "obs", (F.col("obs") / total).alias("share"))


def daily_top_hottest(staged: DataFrame, top: int = 5) -> DataFrame:
    """Per local date, the `top` places by maximum temperature (ties: smaller id)."""
    obs = staged.where(F.col("id").isNotNull() & F.col("date_time").isNotNull() & F.col("temperature_celsius").isNotNull())
    per = obs.groupBy(_day().alias("day"), "id").agg(F.max("temperature_celsius").alias("max_temp"))
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.col("max_temp").desc(), F.col("id").asc()))
    return per.withColumn("rank", rank).where(F.col("rank") <= top).select(
        "day", F.col("rank").cast("int").alias("rank"), "id", "max_temp"
    )


def _previous_time_blocked(times: DataFrame) -> DataFrame:
    """(id, date_time) distinct rows + `prev`: the id's previous time.

    Within each (id, day) a window gives the previous time; the first row of a
    day takes the last time of the id's latest earlier day from a per-day table.
    """
    t = times.withColumn("_d", _day())
    inday = Window.partitionBy("id", "_d").orderBy("date_time")
    t = t.withColumn("_prev", F.lag("date_time").over(inday))
    days = t.groupBy("id", "_d").agg(F.max("date_time").alias("_last"))
    earlier = Window.partitionBy("id").orderBy("_d").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("id", "_d", F.max("_last").over(earlier).alias("_carry"))
    return t.join(days, ["id", "_d"], "inner").select(
        "id", "date_time", F.coalesce("_prev", "_carry").alias("prev"), "_d"
    )


def observation_gaps(staged: DataFrame, threshold_s: int = 10800) -> DataFrame:
    """Neighbouring distinct observation times of a place more than `threshold_s` apart."""
    times = staged.where(F.col("id").isNotNull() & F.col("date_time").isNotNull()).select("id", "date_time").distinct()
    p = _previous_time_blocked(times)
    secs = F.timestamp_diff("SECOND", F.col("prev"), F.col("date_time"))
    return p.where(F.col("prev").isNotNull() & (secs > threshold_s)).select(
        "id", F.col("prev").alias("gap_start"), F.col("date_time").alias("gap_end"), secs.cast("bigint").alias("gap_seconds")
    )


def daily_coverage(staged: DataFrame) -> DataFrame:
    """Per (id, local date): distinct clock hours observed and hours / 24."""
    obs = staged.where(F.col("id").isNotNull() & F.col("date_time").isNotNull())
    per = obs.groupBy("id", _day().alias("day")).agg(F.count_distinct(F.hour("date_time")).alias("hours"))
    return per.select("id", "day", F.col("hours").cast("int").alias("hours"), (F.col("hours") / 24.0).alias("completeness"))


def condition_episodes(staged: DataFrame) -> DataFrame:
    """Maximal runs of consecutive observations of a place with equal main condition.

    Keys (id, date_time) seen more than once are left out. Runs are found per
    (id, day) with windows; runs that cross midnight are stitched with a small
    per-day table holding each day's first and last condition.
    """
    base = staged.where(F.col("id").isNotNull() & F.col("date_time").isNotNull())
    once = base.groupBy("id", "date_time").agg(F.count("*").alias("_n"), F.first("weather_main").alias("weather_main"))
    rows = once.where(F.col("_n") == 1).drop("_n").withColumn("_d", _day())
    w = Window.partitionBy("id", "_d").orderBy("date_time")
    prev = F.lag("weather_main").over(w)
    first_in_day = F.row_number().over(w) == 1
    rows = rows.withColumn("_first", first_in_day).withColumn(
        "_brk_in", F.when(F.col("_first"), F.lit(False)).otherwise(~prev.eqNullSafe(F.col("weather_main")))
    )
    # Stitch across days: a day's first row continues the previous non-empty
    # day's last run when the conditions match.
    ends = rows.groupBy("id", "_d").agg(
        F.min_by("weather_main", "date_time").alias("_head"), F.max_by("weather_main", "date_time").alias("_tail")
    )
    pw = Window.partitionBy("id").orderBy("_d")
    ends = ends.select("id", "_d", "_head", F.lag("_tail").over(pw).alias("_prev_tail"), F.lag("_d").over(pw).alias("_prev_d"))
    ends = ends.select(
        "id", "_d", (F.col("_prev_d").isNull() | ~F.col("_prev_tail").eqNullSafe(F.col("_head"))).alias("_brk_head")
    )
    rows = rows.join(ends, ["id", "_d"], "inner").withColumn(
        "_brk", F.when(F.col("_first"), F.col("_brk_head")).otherwise(F.col("_brk_in"))
    )
    # Episode start time = the latest break at or before the row: within the day
    # by window, otherwise carried from earlier days.
    rows = rows.withColumn("_start_in", F.max(F.when(F.col("_brk"), F.col("date_time"))).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    last_start = rows.groupBy("id", "_d").agg(F.max(F.when(F.col("_brk"), F.col("date_time"))).alias("_ls"))
    earlier = Window.partitionBy("id").orderBy("_d").rowsBetween(Window.unboundedPreceding, -1)
    last_start = last_start.select("id", "_d", F.max("_ls").over(earlier).alias("_carry"))
    rows = rows.join(last_start, ["id", "_d"], "inner").withColumn("started", F.coalesce("_start_in", "_carry"))
    return rows.groupBy("id", "started").agg(
        F.first("weather_main", ignorenulls=False).alias("weather_main"),
        F.max("date_time").alias("ended"),
        F.count("*").alias("obs"),
    ).select("id", F.col("weather_main"), "started", "ended", "obs")


def frost_streaks(staged: DataFrame, min_days: int = 2) -> DataFrame:
    """Runs of consecutive local dates whose minimum temperature is below 0 C."""
    obs = staged.where(F.col("id").isNotNull() & F.col("date_time").isNotNull() & F.col("temperature_celsius").isNotNull())
    days = obs.groupBy("id", _day().alias("day")).agg(F.min("temperature_celsius").alias("tmin"))
    frost = days.where(F.col("tmin") < 0)
    # Consecutive dates share (date - row number) within a place: the classic
    # gaps-and-islands key. One row per place and date, so the window is small.
    rn = F.row_number().over(Window.partitionBy("id").orderBy("day"))
    frost = frost.withColumn("_island", F.date_sub(F.col("day"), rn))
    streaks = frost.groupBy("id", "_island").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count("*").alias("days"), F.min("tmin").alias("coldest")
    )
    return streaks.where(F.col("days") >= min_days).select(
        "id", "first_day", "last_day", F.col("days").cast("int").alias("days"), "coldest"
    )


def rolling_24h_temperature(staged: DataFrame, hours: int = 24) -> DataFrame:
    """Per (id, time): rows of the id within (t - 24 h, t] and their mean temperature.

    Rows sharing (id, date_time) are first merged into one with their mean.
    The range window is evaluated per (id, day) over the day's rows plus the
    previous day's rows replicated into it, so each task holds two days of one
    place at most.
    """
    obs = staged.where(F.col("id").isNotNull() & F.col("date_time").isNotNull())
    pts = obs.groupBy("id", "date_time").agg(F.avg("temperature_celsius").alias("temp"))
    span = hours * 3600
    pts = pts.withColumn("_s", _secs()).withColumn("_b", F.floor(F.col("_s") / F.lit(span)))
    own = pts.withColumn("_home", F.col("_b")).withColumn("_mine", F.lit(True))
    spill = pts.withColumn("_home", F.col("_b") + 1).withColumn("_mine", F.lit(False))
    both = own.unionByName(spill)
    w = Window.partitionBy("id", "_home").orderBy("_s").rangeBetween(-(span - 1), 0)
    out = both.select(
        "id", "date_time", "_mine",
        F.count("*").over(w).alias("obs_24h"),
        F.avg("temp").over(w).alias("avg_24h"),
    )
    return out.where("_mine").select("id", "date_time", "obs_24h", "avg_24h")


def temperature_anomalies(staged: DataFrame, k: float = 3.0) -> DataFrame:
    """Rows whose temperature is at least k population standard deviations from
    the place's mean; z = (t - mean) / sd."""
    obs = staged.where(F.col("id").isNotNull() & F.col("temperature_celsius").isNotNull())
    stats = obs.groupBy("id").agg(F.avg("temperature_celsius").alias("_m"), F.stddev_pop("temperature_celsius").alias("_s"))
    j = obs.join(stats, "id", "inner")
    z = (F.col("temperature_celsius") - F.col("_m")) / F.col("_s")
    return j.where((F.col("_s") > 0) & (F.abs(F.col("temperature_celsius") - F.col("_m")) >= F.lit(k) * F.col("_s"))).select(
        "id", "date_time", "temperature_celsius", z.alias("z")
    )


def day_length(staged: DataFrame) -> DataFrame:
    """Per (id, local date): earliest sunrise, latest sunset, daylight minutes."""
    obs = staged.where(
        F.col("id").isNotNull() & F.col("date_time").isNotNull() & F.col("sunrise_ts").isNotNull() & F.col("sunset_ts").isNotNull()
    )
    per = obs.groupBy("id", _day().alias("day")).agg(F.min("sunrise_ts").alias("sunrise"), F.max("sunset_ts").alias("sunset"))
    mins = F.timestamp_diff("SECOND", F.col("sunrise"), F.col("sunset")) / 60.0
    return per.select("id", "day", "sunrise", "sunset", mins.cast("double").alias("daylight_minutes"))


__all__ = [
    "COMPASS_LABELS",
    "condition_episodes",
    "condition_frequency",
    "daily_city_weather",
    "daily_coverage",
    "daily_top_hottest",
    "day_length",
    "frost_streaks",
    "hourly_province_temperature",
    "observation_gaps",
    "rolling_24h_temperature",
    "temperature_anomalies",
    "wind_rose",
]
