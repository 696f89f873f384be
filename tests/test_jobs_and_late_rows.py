"""Identity groups, whole JSON bodies, hour cuts, late stream rows and guarded snapshots."""

import pytest
from pyspark.sql import functions as F

from meteoflow import schemas as S
from meteoflow.functions.conversions import start_of_hour
from meteoflow.operators.approx import approx_top_descriptions
from meteoflow.operators.attempts import is_json_object, parse_document
from meteoflow.operators.identity import place_identity_groups
from meteoflow.operators.quality import EmptyInputError, MissingColumnsError
from meteoflow.plans.curate import run_curate
from meteoflow.plans.load import run_load
from meteoflow.plans.refresh import refresh_curated, run_refresh
from meteoflow.sources.tables import read_table, scan_locations
from meteoflow.streaming.fetch_stream import fetch_outcome_stream
from meteoflow.streaming.gap_stream import start_gap_stream
from meteoflow.streaming.hourly_stream import snapshot, start_hourly_stream


def test_long_chain_of_shared_names_is_one_group(spark):
    rows = [(i, f"n{i + step}") for i in range(300) for step in (0, 1)] + [(900, "alone"), (901, None), (None, "n5")]
    got = {r.id: (r.group_id, r.group_size) for r in place_identity_groups(spark.createDataFrame(rows, "id long, name string")).collect()}
    assert got == {i: (0, 300) for i in range(300)} | {900: (900, 1), 901: (901, 1)}


def test_a_body_is_read_to_its_end(spark):
    bodies = {'{"dt":1}': True, ' {"a":[1]} ': True, '{"dt":1} junk': False, '{"dt":1}{"dt":2}': False, '{"a":1': False, "[1]": False, "": False, None: False}
    rows = spark.createDataFrame([(b,) for b in bodies], "body string").select(is_json_object(F.col("body"))).collect()
    assert [r[0] for r in rows] == list(bodies.values())
    parsed = spark.createDataFrame([('{"dt":5,"main":{"temp":"NaN"}}',)], "body string").select(parse_document(F.col("body")).alias("d")).first().d
    assert parsed.dt == 5 and parsed["_corrupt_record"] is not None


def test_hours_ignore_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        cut = spark.sql("SELECT TIMESTAMP_NTZ'2025-03-09 02:30:15' AS t").select(start_of_hour(F.col("t")).cast("string")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert cut == "2025-03-09 02:00:00"


def test_rare_descriptions_are_not_listed(spark):
    rows = [([{"description": "clear"}],)] * 300 + [([{"description": "tornado"}],)]
    raw = spark.createDataFrame(rows, "weather array<struct<id:long,main:string,description:string,icon:string>>")
    assert [tuple(r) for r in approx_top_descriptions(raw).collect()] == [("clear", 300)]


def test_rows_that_land_days_late_are_counted(spark, scratch):
    source, times = f"{scratch}/in", ["2025-06-20 10:00:00", "2025-06-21 10:00:00", "2025-06-11 10:00:00"]
    for seq, landed in enumerate(times):
        row = spark.range(1).select(F.lit(seq).cast("long").alias("seq"), F.lit(landed).cast("timestamp").alias("ingested_at"), F.lit(7).cast("long").alias("id"), F.lit(1749600000).cast("long").alias("dt"), F.struct(F.lit(280.0).alias("temp")).alias("main"))
        row.coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(row.schema).option("maxFilesPerTrigger", 1).parquet(source)
        start_hourly_stream(stream, f"{scratch}/out", f"{scratch}/state").awaitTermination()
    assert [r.obs for r in snapshot(spark, f"{scratch}/out").collect()] == [3]


def test_an_unusable_store_leaves_the_snapshot(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/staged")
    spark.createDataFrame([(None, None)], "dt long, name string").write.parquet(f"{scratch}/narrow")
    with pytest.raises(MissingColumnsError, match="clouds"):
        run_curate(spark, f"{scratch}/narrow", f"{scratch}/staged")
    spark.createDataFrame([(None,) * len(S.RAW)], S.RAW).write.parquet(f"{scratch}/blank")
    with pytest.raises(EmptyInputError):
        run_curate(spark, f"{scratch}/blank", f"{scratch}/staged")
    assert spark.read.parquet(f"{scratch}/staged").count() == 3


def test_refresh_runs_from_the_fetch_log_to_the_target(spark, scratch, data_root):
    folder = f"{data_root}/sf0.001"
    attempts = read_table(spark, folder, "poll_attempts")
    run = lambda: run_refresh(spark, f"{folder}/locations.parquet", attempts, f"{scratch}/store", f"{scratch}/target")
    tables = {"raw": "inserted", "quarantine": "rejected", "staged": "staged"}
    rows = lambda: {name: spark.read.parquet(f"{scratch}/store/{name}").count() for name in [*tables, "rejects"]}
    first = run()
    after = rows()
    assert {name: first[count] for name, count in tables.items()} == {name: after[name] for name in tables}
    assert first["fetched"] == first["inserted"] + first["skipped"] + first["rejected"]
    target = spark.read.parquet(f"{scratch}/target")
    expected = refresh_curated(scan_locations(spark, f"{folder}/locations.parquet"), attempts, target.limit(0))
    assert target.count() == first["appended"] > 0 and target.exceptAll(expected).isEmpty()
    second = run()
    assert second["inserted"] == second["appended"] == 0 and rows() == after


def test_attempts_that_land_days_late_settle_their_request(spark, scratch):
    log = [(1, 1, "2025-06-01 10:00:00", 500), (2, 1, "2025-06-09 10:00:00", 200), (1, 2, "2025-06-01 10:00:05", 200), (1, 3, "2025-06-01 10:00:10", 200)]
    for i, (poll, attempt, at, status) in enumerate(log):
        row = spark.createDataFrame([(i, poll, 7, attempt, status, "{}")], "attempt_id long, poll_id long, location_id long, attempt int, http_status int, body string")
        row = row.select("*", F.lit(at).cast("timestamp").alias("requested_at"), F.lit(None).cast("string").alias("error"))
        row.coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = fetch_outcome_stream(spark.readStream.schema(row.schema).parquet(f"{scratch}/in"))
        stream.writeStream.option("checkpointLocation", f"{scratch}/state").trigger(availableNow=True).start(f"{scratch}/out").awaitTermination()
    got = spark.read.parquet(f"{scratch}/out").select("poll_id", "outcome", "attempts", "success_attempt_id").collect()
    assert sorted(map(tuple, got)) == [(1, "success", 2, 2), (2, "success", 1, 1)]


def test_requests_of_a_poll_share_states(spark, scratch):
    """300 places: a third succeed at once, a third at the second attempt, a third fail five times; one has no id."""
    made = [(i, n, 500 if n < (1, 2, 9)[i % 3] else 200) for i in range(300) for n in range(1, (1, 2, 5)[i % 3] + 1)]
    log = [(10 * i + n, 1, i, n, status, "{}", f"2025-06-01 10:00:{5 * n:02}") for i, n, status in made]
    log += [(9001, 1, None, 1, 200, "{}", "2025-06-01 10:00:05"), *log[:40]]
    schema = "attempt_id long, poll_id long, location_id long, attempt int, http_status int, body string, at string"
    rows = spark.createDataFrame(log, schema).withColumn("requested_at", F.col("at").cast("timestamp")).withColumn("error", F.lit(None).cast("string"))
    for part in ("attempt < 2", "attempt >= 2"):
        rows.where(part).write.mode("append").parquet(f"{scratch}/in")
        stream = fetch_outcome_stream(spark.readStream.schema(rows.schema).parquet(f"{scratch}/in")).writeStream
        query = stream.option("checkpointLocation", f"{scratch}/state").trigger(availableNow=True).start(f"{scratch}/out")
        query.awaitTermination()
    got = {r.location_id: (r.poll_id, r.outcome, r.attempts, r.success_attempt_id, r.last_status) for r in spark.read.parquet(f"{scratch}/out").collect()}
    want = {i: ((1, "success", 1, 10 * i + 1, 200), (1, "success", 2, 10 * i + 2, 200), (1, "failed", 5, None, 500))[i % 3] for i in range(300)}
    assert got == want | {None: (1, "success", 1, 9001, 200)}
    assert spark.read.parquet(f"{scratch}/out").count() == 301
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] < 30


def test_files_out_of_order_lose_no_row(spark, scratch):
    files = [[(5, "a", 10_000)], [(1, "b", 10_000), (5, "a", 10_000)], [(1, "b", 10_000), (2, "b", 20_000), (2, "b", 20_000)]]
    for rows in files:
        frame = spark.createDataFrame(rows, "seq long, name string, dt long")
        frame.coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        source = spark.readStream.schema(frame.schema).parquet(f"{scratch}/in")
        start_gap_stream(source, "labels", f"{scratch}/marks", f"{scratch}/out", f"{scratch}/state").awaitTermination()
    got = spark.read.parquet(f"{scratch}/out").select("seq", "name", "outcome").collect()
    assert sorted(map(tuple, got)) == [(1, "b", "kept"), (2, "b", "kept"), (5, "a", "kept")]


def test_a_second_load_adds_no_rejects(spark, scratch, data_root):
    raw = spark.read.schema(S.RAW).parquet(f"{data_root}/sf0.001/raw_observations.parquet")
    raw.union(raw.limit(40).withColumn("id", F.lit(5_000_000_000))).write.parquet(f"{scratch}/raw")
    run_curate(spark, f"{scratch}/raw", f"{scratch}/staged")
    load = lambda: run_load(spark, f"{scratch}/staged", f"{scratch}/target", f"{scratch}/rejects")
    assert load() > 0
    rejects = spark.read.parquet(f"{scratch}/rejects").count()
    assert rejects > 0 and load() == 0
    assert spark.read.parquet(f"{scratch}/rejects").count() == rejects
