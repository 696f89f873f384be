import datetime as dt

from pyspark.sql import functions as F

from meteoflow import schemas as S
from meteoflow.operators.flatten import flatten_observations
from meteoflow.operators.load import new_records, split_new_rows
from meteoflow.operators import quality as Q
from meteoflow.plans.curate import run_curate
from meteoflow.plans.load import run_load
from meteoflow.sources.tables import read_table

# The provider's published sample document (temperatures as integer and float).
SAMPLE = (
    '{"coord":{"lon":-57.9544,"lat":-34.9214},"weather":[{"id":800,"main":"Clear","description":"clear sky","icon":"01n"}],'
    '"base":"stations","main":{"temp":280.85,"feels_like":280,"temp_min":280.85,"temp_max":280.85,"pressure":1022,'
    '"humidity":66},"visibility":10000,"wind":{"speed":1.66,"deg":259},"clouds":{"all":0},"dt":1752801398,'
    '"sys":{"country":"AR","sunrise":1752749756,"sunset":1752785978},"timezone":-10800,"id":3432043,'
    '"name":"La Plata","cod":200}'
)


def test_golden_row(spark):
    doc = spark.createDataFrame([(SAMPLE, "Buenos Aires")], "payload string, province string")
    raw = doc.select(F.from_json("payload", S.DOCUMENT).alias("d"), "province").select("d.*", "province")
    row = flatten_observations(raw).first().asDict()
    assert row["id"] == 3432043 and row["city_name"] == "La Plata" and row["country"] == "AR"
    assert (row["temperature_celsius"], row["feels_like_celsius"]) == (7.7, 6.85)
    assert (row["wind_direction_deg"], row["wind_direction_card"]) == (259, "W")
    assert (row["weather_main"], row["weather_description"]) == ("Clear", "clear sky")
    assert row["sunrise_ts"] == dt.datetime(2025, 7, 17, 7, 55, 56)
    assert row["sunset_ts"] == dt.datetime(2025, 7, 17, 17, 59, 38)
    assert row["date_time"] == dt.datetime(2025, 7, 17, 22, 16, 38)
    assert list(row) == S.CURATED_NAMES


def _staged(spark, rows):
    base = {n: None for n in S.CURATED_NAMES}
    data = [{**base, **r} for r in rows]
    return spark.createDataFrame(data, S.STAGED)


def test_new_records_and_constraints(spark):
    t = dt.datetime(2025, 7, 1, 12, 0, 0)
    target = spark.createDataFrame([{**{n: None for n in S.CURATED_NAMES}, "id": 1, "date_time": t}], S.TARGET)
    staged = _staged(
        spark,
        [
            {"id": 1, "date_time": t, "city_name": "changed"},
            {"id": 1, "date_time": t + dt.timedelta(seconds=1)},
            {"id": 2, "date_time": t},
            {"id": 2, "date_time": t},
            {"id": None, "date_time": t},
            {"id": 3, "date_time": t, "city_name": "x" * 41},
            {"id": 2**31, "date_time": t},
        ],
    )
    fresh = new_records(staged, target.select("id", "date_time"))
    assert fresh.count() == 6
    ok, bad = split_new_rows(fresh)
    assert [(r.id, r.date_time) for r in ok.collect()] == [(1, t + dt.timedelta(seconds=1))]
    labels = sorted(tuple(r.violations) for r in bad.collect())
    assert labels == [("city_name_length",), ("duplicate_key",), ("duplicate_key",), ("id_range",), ("null_key",)]
    assert dict(ok.dtypes)["id"] == "int"


def test_jobs_rerun_append_nothing(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    raw_path = f"{folder}/raw_observations.parquet"
    staged_path, target_path, rejects = f"{scratch}/staged", f"{scratch}/target", f"{scratch}/rejects"
    n = run_curate(spark, raw_path, staged_path)
    assert n == spark.read.parquet(staged_path).count()
    read_table(spark, folder, "curated_target").write.parquet(target_path)
    first = run_load(spark, staged_path, target_path, rejects)
    assert first > 0
    assert run_load(spark, staged_path, target_path, rejects) == 0
    keys = spark.read.parquet(target_path).groupBy("id", "date_time").count()
    assert keys.where("count > 1").count() == 0


def test_guards(spark):
    empty = spark.createDataFrame([], S.RAW)
    try:
        Q.require_nonempty(empty, "raw")
        raise AssertionError("expected an error")
    except Q.EmptyInputError as e:
        assert "raw" in str(e)
    no_wind = empty.drop("wind", "clouds")
    try:
        Q.require_top_level(no_wind)
        raise AssertionError("expected an error")
    except Q.MissingColumnsError as e:
        assert "wind" in str(e) and "clouds" in str(e)
    report = {r.path: (r.present, r.non_null_rows) for r in Q.require_columns(no_wind).collect()}
    assert report["wind"] == (False, 0) and report["wind.speed"] == (False, 0) and report["dt"] == (True, 0)
