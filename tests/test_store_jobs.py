"""Compaction, correction runs, the field inventory and the streaming ingest, against plain models."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from meteoflow import catalog
from meteoflow import schemas as S
from meteoflow.plans.compact import DATE, compact_store, observed_between, run_compaction
from meteoflow.plans.ingest import ingest_observations
from meteoflow.plans.load import run_load
from meteoflow.plans.refresh import run_refresh
from meteoflow.plans.restate import restate_curated, run_restate
from meteoflow.sources.tables import read_table, scan_locations
from meteoflow.sources.versions import current_path, publish
from meteoflow.streaming.ingest_stream import ingest_counts, start_ingest_stream, stored_documents

NOON = dt.datetime(2025, 7, 1, 12)


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def curated(spark, rows, schema):
    blank = dict.fromkeys(S.CURATED_NAMES)
    return spark.createDataFrame([{**blank, **row} for row in rows], schema)


def test_versions_switch_when_complete(spark, scratch):
    table = f"{scratch}/table"
    spark.range(3).write.parquet(table)
    assert current_path(spark, table) == table
    publish(spark.read.parquet(table).where("id > 0"), table)
    assert spark.read.parquet(current_path(spark, table)).count() == 2 and spark.read.parquet(table).count() == 3
    # A version that a stopped run left without its end mark is passed over, and its number isn't used again.
    spark.range(9).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{table}-versions/version=2")
    assert spark.read.parquet(current_path(spark, table)).count() == 2
    assert publish(spark.range(1), table).endswith("version=3") and spark.read.parquet(current_path(spark, table)).count() == 1


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_compaction_keeps_every_row(spark, data_root, scratch, folder):
    stored = catalog.min_gap_filter(spark, f"{data_root}/{folder}").persist()
    stored.repartition(40).write.parquet(f"{scratch}/raw")
    assert run_compaction(spark, f"{scratch}/raw") == stored.count()
    once = spark.read.schema(S.RAW).parquet(current_path(spark, f"{scratch}/raw"))
    assert same_rows(once.drop(DATE), stored)
    zone = dt.timezone(dt.timedelta(hours=-3))
    for r in once.select("dt", DATE).distinct().collect():
        assert r[DATE] == dt.datetime.fromtimestamp(r.dt, zone).date()
    files = once.select(F.input_file_name().alias("file"), DATE).distinct()
    assert files.count() == files.select(DATE).distinct().count()
    assert run_compaction(spark, f"{scratch}/raw") == stored.count()
    assert same_rows(spark.read.schema(S.RAW).parquet(current_path(spark, f"{scratch}/raw")), once)

    start, end = dt.datetime(2025, 6, 10, 22, tzinfo=dt.timezone.utc), dt.datetime(2025, 6, 12, tzinfo=dt.timezone.utc)
    some = observed_between(once, start, end)
    assert same_rows(some.drop(DATE), stored.where(F.col("dt").between(int(start.timestamp()), int(end.timestamp()) - 1)))
    plan = some._jdf.queryExecution().executedPlan().toString()
    assert f"{DATE}#" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_rows_without_a_time_have_a_date_of_their_own(spark, scratch):
    rows = [(1, None), (2, 0), (3, 10_800)]
    got = compact_store(spark.createDataFrame(rows, "seq long, dt long"), f"{scratch}/raw").orderBy("seq").collect()
    assert [r[DATE] for r in got] == [None, dt.date(1969, 12, 31), dt.date(1970, 1, 1)]


def test_restating_replaces_adds_and_keeps(spark, scratch):
    old = [{"id": 1, "date_time": NOON, "city_name": "old", "weather_main": "Rain"}, {"id": 2, "date_time": NOON, "wind_direction_card": "Unk"}, {"id": 3, "date_time": NOON, "city_name": "stays"}]
    new = [
        {"id": 1, "date_time": NOON, "city_name": "new"},
        {"id": 3, "date_time": NOON, "city_name": "twice"},
        {"id": 3, "date_time": NOON, "city_name": "twice"},
        {"id": 4, "date_time": NOON},
        {"id": None, "date_time": NOON},
        {"id": 2**31, "date_time": NOON},
    ]
    target, staged = curated(spark, old, S.TARGET), curated(spark, new, S.STAGED)
    got = {r.id: r for r in restate_curated(staged, target).collect()}
    assert {i: r.action for i, r in got.items()} == {1: "replaced", 2: "kept", 3: "kept", 4: "inserted"}
    assert (got[1].city_name, got[1].weather_main, got[2].wind_direction_card, got[3].city_name) == ("new", None, "Unk", "stays")

    target.write.parquet(f"{scratch}/target")
    staged.write.parquet(f"{scratch}/staged")
    run = lambda: run_restate(spark, f"{scratch}/staged", f"{scratch}/target", f"{scratch}/rejects")
    assert run() == {"kept": 2, "replaced": 1, "inserted": 1}
    after = spark.read.parquet(current_path(spark, f"{scratch}/target"))
    assert spark.read.parquet(f"{scratch}/target").count() == 3 and after.schema.fieldNames() == S.CURATED_NAMES
    assert run() == {"kept": 2, "replaced": 2, "inserted": 0}
    assert same_rows(spark.read.parquet(current_path(spark, f"{scratch}/target")), after)
    assert spark.read.parquet(f"{scratch}/rejects").count() == 4
    # A load after the correction finds the corrected table and has nothing to add.
    assert run_load(spark, f"{scratch}/staged", f"{scratch}/target", f"{scratch}/load-rejects") == 0


def test_restating_loses_no_key(spark, data_root):
    folder = f"{data_root}/odd"
    target, staged = read_table(spark, folder, "curated_target"), catalog.curate_observations(spark, folder)
    old = {(r.id, r.date_time): tuple(r) for r in target.collect()}
    valid, keys = {}, [(r.id, r.date_time) for r in staged.collect()]
    broken = {(r.id, r.date_time) for r in catalog.check_constraints(spark, folder).collect()}
    for r in staged.collect():
        if (r.id, r.date_time) not in broken and keys.count((r.id, r.date_time)) == 1:
            valid[r.id, r.date_time] = tuple(r)
    got = {(r.id, r.date_time): tuple(r) for r in catalog.restate_curated_target(spark, folder).collect()}
    assert got == {
        key: (*(valid.get(key) or old[key]), "kept" if key not in valid else "replaced" if key in old else "inserted") for key in old.keys() | valid.keys()
    }


def fields_of(value, path=""):
    """(path, type) of everything inside a parsed JSON value."""
    names = {str: "string", bool: "boolean", type(None): "null", int: "integer", float: "decimal", dict: "object", list: "array"}
    inner = [(f"{path}.{k}" if path else k, v) for k, v in value.items()] if isinstance(value, dict) else [(f"{path}[]", v) for v in value] if isinstance(value, list) else []
    return {(p, names[type(v)]) for p, v in inner} | {x for p, v in inner for x in fields_of(v, p)}


@pytest.mark.parametrize("folder, cuts", [("sf0.001", 3), ("odd", 5)])
def test_streaming_ingest_equals_the_batch_job(spark, data_root, scratch, folder, cuts):
    log, locations = read_table(spark, f"{data_root}/{folder}", "poll_attempts"), scan_locations(spark, f"{data_root}/{folder}/locations.parquet")
    times = sorted({r.requested_at for r in log.select("requested_at").collect()})
    edges = [times[len(times) * i // cuts] for i in range(cuts)] + [times[-1] + dt.timedelta(seconds=1)]
    for start, end in zip(edges, edges[1:]):
        part = log.where((F.col("requested_at") >= F.lit(start)) & (F.col("requested_at") < F.lit(end)))
        # Records of the part before come again, as copies do.
        part.union(log.where(F.col("requested_at") < F.lit(start)).limit(50)).write.mode("append").parquet(f"{scratch}/in")
        source = spark.readStream.schema(S.POLL_ATTEMPTS).parquet(f"{scratch}/in")
        start_ingest_stream(source, locations, f"{scratch}/out", f"{scratch}/state").awaitTermination()
    want = ingest_observations(locations, log)
    assert sorted(map(repr, stored_documents(spark, f"{scratch}/out").collect())) == sorted(map(repr, want.collect()))
    counts = ingest_counts(spark, f"{scratch}/out").first().asDict()
    summary = {r.outcome: r.n for r in catalog.ingest_summary(spark, f"{data_root}/{folder}").collect()}
    assert counts == {k: summary[k] for k in counts}
    # Another stream that starts from this store finds nothing new in the same log.
    source = spark.readStream.schema(S.POLL_ATTEMPTS).parquet(f"{scratch}/in")
    start_ingest_stream(source, locations, f"{scratch}/more", f"{scratch}/state-2", store=stored_documents(spark, f"{scratch}/out")).awaitTermination()
    assert stored_documents(spark, f"{scratch}/more").isEmpty()


def test_ingest_goes_on_after_compaction(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    log = read_table(spark, folder, "poll_attempts")
    half = log.agg(F.expr("percentile(poll_id, 0.5)")).first()[0]
    run = lambda attempts: run_refresh(spark, f"{folder}/locations.parquet", attempts, f"{scratch}/store", f"{scratch}/target")
    run(log.where(F.col("poll_id") < half))
    run_compaction(spark, f"{scratch}/store/raw")
    run(log)
    stored = spark.read.parquet(current_path(spark, f"{scratch}/store/raw"))
    assert same_rows(stored.select("attempt_id"), catalog.ingest_observations(spark, folder).select("attempt_id"))
    assert run(log)["inserted"] == 0
