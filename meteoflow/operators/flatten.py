"""Flattening: one nested observation becomes one row of the 22 curated columns.

A single `select` of built-in expressions: no filter, no explode, no Python,
so it fuses into the scan's whole-stage-codegen span and Parquet reads only the
nested fields it names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow import schemas as S
from meteoflow.functions import compass_point, epoch_to_local, primary_condition, to_celsius
from meteoflow.functions.conversions import ARGENTINA_ZONE

# Plain copies: curated column <- path in the raw document.
COPIED_PATHS = {
    "id": "id",
    "city_name": "name",
    "province": "province",
    "country": "sys.country",
    "latitude": "coord.lat",
    "longitude": "coord.lon",
    "humidity_percent": "main.humidity",
    "pressure_hpa": "main.pressure",
    "wind_speed_mps": "wind.speed",
    "wind_direction_deg": "wind.deg",
    "cloudiness_percent": "clouds.all",
    "visibility_meters": "visibility",
}
CELSIUS_PATHS = {
    "temperature_celsius": "main.temp",
    "feels_like_celsius": "main.feels_like",
    "temp_min_celsius": "main.temp_min",
    "temp_max_celsius": "main.temp_max",
}
CLOCK_PATHS = {"sunrise_ts": "sys.sunrise", "sunset_ts": "sys.sunset", "date_time": "dt"}

# Every path the flattening reads, top-level columns first.
REQUIRED_TOP_LEVEL = ["coord", "main", "sys", "weather", "wind", "clouds", "visibility", "dt"]
REQUIRED_PATHS = REQUIRED_TOP_LEVEL + [
    "id",
    "name",
    "province",
    "coord.lat",
    "coord.lon",
    "main.temp",
    "main.feels_like",
    "main.temp_min",
    "main.temp_max",
    "main.humidity",
    "main.pressure",
    "wind.speed",
    "wind.deg",
    "clouds.all",
    "sys.country",
    "sys.sunrise",
    "sys.sunset",
]


def curated_columns(zone: str = ARGENTINA_ZONE) -> list:
    """The 22 curated expressions over a raw observation, in curated order."""
    exprs = {}
    for name, path in COPIED_PATHS.items():
        exprs[name] = F.col(path)
    for name, path in CELSIUS_PATHS.items():
        exprs[name] = to_celsius(F.col(path))
    for name, path in CLOCK_PATHS.items():
        exprs[name] = epoch_to_local(F.col(path), zone)
    exprs["wind_direction_card"] = compass_point(F.col("wind.deg"))
    exprs["weather_main"] = primary_condition(F.col("weather"), "main")
    exprs["weather_description"] = primary_condition(F.col("weather"), "description")
    # try_cast: an out-of-range reading becomes NULL instead of failing the job
    # under ANSI mode.
    return [exprs[n].try_cast(t).alias(n) for n, t in S.CURATED_COLUMNS]


def flatten_observations(raw: DataFrame, zone: str = ARGENTINA_ZONE) -> DataFrame:
    """22 flat columns per raw row (id BIGINT); nothing is added or dropped."""
    return raw.select(*curated_columns(zone))
