import datetime as dt

import pytest
from pyspark.sql import functions as F

from meteoflow.functions import compass_point, epoch_to_local, primary_condition, redact_api_key, to_celsius


def test_celsius(spark):
    df = spark.createDataFrame([(273.15,), (280.0,), (0.0,), (None,), (280.85,)], "k double")
    got = [r[0] for r in df.select(to_celsius(F.col("k"))).collect()]
    assert got == [0.0, 6.85, -273.15, None, 7.7]


@pytest.mark.parametrize(
    "deg,label",
    [(0, "N"), (22, "N"), (23, "NE"), (337, "NW"), (338, "N"), (360, "N"), (-90, "N"), (450, "N"), (None, "Unknown"), (259, "W")],
)
def test_compass_integers(spark, deg, label):
    df = spark.createDataFrame([(deg,)], "d bigint")
    assert df.select(compass_point(F.col("d"))).first()[0] == label


def test_compass_sector_bounds(spark):
    bounds = [22.5, 67.5, 112.5, 157.5, 202.5, 247.5, 292.5, 337.5]
    df = spark.createDataFrame([(b,) for b in bounds] + [(float("nan"),)], "d double")
    got = [r[0] for r in df.select(compass_point(F.col("d"))).collect()]
    assert got == ["NE", "E", "SE", "S", "SW", "W", "NW", "N", "N"]


def test_local_clock_any_session_zone(spark):
    df = spark.createDataFrame([(0,), (1200000000,), (1205631000,), (1205634600,), (1752801398,), (None,)], "e bigint")
    got = [r[0] for r in df.select(epoch_to_local(F.col("e"))).collect()]
    assert got == [
        dt.datetime(1969, 12, 31, 21, 0, 0),
        dt.datetime(2008, 1, 10, 19, 20, 0),
        dt.datetime(2008, 3, 15, 23, 30, 0),
        dt.datetime(2008, 3, 15, 23, 30, 0),
        dt.datetime(2025, 7, 17, 22, 16, 38),
        None,
    ]
    assert dict(df.select(epoch_to_local(F.col("e")).alias("t")).dtypes)["t"] == "timestamp_ntz"


def test_first_condition_without_error(spark):
    df = spark.createDataFrame(
        [([("Rain", "light rain"), ("Mist", "mist")],), ([],), (None,)],
        "w array<struct<main:string,description:string>>",
    )
    got = [tuple(r) for r in df.select(primary_condition(F.col("w"), "main"), primary_condition(F.col("w"), "description")).collect()]
    assert got == [("Rain", "light rain"), (None, None), (None, None)]


def test_api_key_masked(spark):
    # A made-up key in a made-up error message.
    msg = "500 Server Error for url: https://x.example/w?lat=1&lon=2&appid=abc123secret"
    df = spark.createDataFrame([(msg,)], "e string")
    out = df.select(redact_api_key(F.col("e"))).first()[0]
    assert "abc123secret" not in out and out.endswith("appid=***")
