"""Table layouts: the configured locations, the raw provider document, the fetch
log and the flat curated observation.

Every job reads with these explicit schemas; nothing is inferred from a sample,
because one field (temperatures) can arrive as a JSON integer or a float.
"""

from __future__ import annotations

from pyspark.sql import types as T

LOCATIONS = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("province", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ]
)

COORD = T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())])
CONDITION = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("main", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("icon", T.StringType()),
    ]
)
MAIN = T.StructType(
    [
        T.StructField("temp", T.DoubleType()),
        T.StructField("feels_like", T.DoubleType()),
        T.StructField("temp_min", T.DoubleType()),
        T.StructField("temp_max", T.DoubleType()),
        T.StructField("pressure", T.LongType()),
        T.StructField("humidity", T.LongType()),
        T.StructField("sea_level", T.LongType()),
        T.StructField("grnd_level", T.LongType()),
    ]
)
WIND = T.StructType(
    [
        T.StructField("speed", T.DoubleType()),
        T.StructField("deg", T.LongType()),
        T.StructField("gust", T.DoubleType()),
    ]
)
CLOUDS = T.StructType([T.StructField("all", T.LongType())])
SYS = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("sunrise", T.LongType()),
        T.StructField("sunset", T.LongType()),
    ]
)
RAIN = T.StructType([T.StructField("1h", T.DoubleType())])

# The provider document as it comes over the wire (no pipeline fields).
DOCUMENT = T.StructType(
    [
        T.StructField("coord", COORD),
        T.StructField("weather", T.ArrayType(CONDITION)),
        T.StructField("base", T.StringType()),
        T.StructField("main", MAIN),
        T.StructField("visibility", T.LongType()),
        T.StructField("wind", WIND),
        T.StructField("clouds", CLOUDS),
        T.StructField("dt", T.LongType()),
        T.StructField("sys", SYS),
        T.StructField("timezone", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("cod", T.LongType()),
    ]
)

# A landed observation in the raw store: arrival number and time, the document,
# the province of the requested location, and the undocumented `rain` object.
RAW = T.StructType(
    [T.StructField("seq", T.LongType()), T.StructField("ingested_at", T.TimestampType())]
    + list(DOCUMENT.fields)
    + [T.StructField("province", T.StringType()), T.StructField("rain", RAIN)]
)

RAW_COLUMNS = [f.name for f in RAW.fields]

POLL_ATTEMPTS = T.StructType(
    [
        T.StructField("attempt_id", T.LongType()),
        T.StructField("poll_id", T.LongType()),
        T.StructField("location_id", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("latency_ms", T.IntegerType()),
        T.StructField("error", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

# The curated table, in output order. `id` is BIGINT while staged (provider ids
# can exceed 32 bits) and INT once loaded into the target.
CURATED_COLUMNS = [
    ("id", T.LongType()),
    ("city_name", T.StringType()),
    ("province", T.StringType()),
    ("country", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("temperature_celsius", T.DoubleType()),
    ("feels_like_celsius", T.DoubleType()),
    ("temp_min_celsius", T.DoubleType()),
    ("temp_max_celsius", T.DoubleType()),
    ("humidity_percent", T.IntegerType()),
    ("pressure_hpa", T.IntegerType()),
    ("wind_speed_mps", T.DoubleType()),
    ("wind_direction_deg", T.IntegerType()),
    ("wind_direction_card", T.StringType()),
    ("cloudiness_percent", T.IntegerType()),
    ("weather_main", T.StringType()),
    ("weather_description", T.StringType()),
    ("visibility_meters", T.IntegerType()),
    ("sunrise_ts", T.TimestampNTZType()),
    ("sunset_ts", T.TimestampNTZType()),
    ("date_time", T.TimestampNTZType()),
]
CURATED_NAMES = [name for name, _ in CURATED_COLUMNS]
STAGED = T.StructType([T.StructField(n, t) for n, t in CURATED_COLUMNS])
TARGET = T.StructType(
    [T.StructField(n, T.IntegerType() if n == "id" else t) for n, t in CURATED_COLUMNS]
)
CURATED_KEY = ["id", "date_time"]

# Character limits of the curated table's text columns. The compass label is
# widened from 3 to 7 so that 'Unknown' fits.
TEXT_LIMITS = {
    "city_name": 40,
    "province": 40,
    "country": 2,
    "wind_direction_card": 7,
    "weather_main": 40,
    "weather_description": 100,
}

# DDL of the curated target for catalog (Parquet) tables.
TARGET_DDL_COLUMNS = ", ".join(
    f"`{f.name}` {f'VARCHAR({TEXT_LIMITS[f.name]})' if f.name == 'wind_direction_card' else f.dataType.simpleString().upper()}"
    for f in TARGET.fields
)

# Column types of the curated target when Spark creates it over JDBC.
JDBC_COLUMN_TYPES = (
    "city_name VARCHAR(40), province VARCHAR(40), country CHAR(2), "
    "wind_direction_card VARCHAR(7), weather_main VARCHAR(40), weather_description VARCHAR(100)"
)
