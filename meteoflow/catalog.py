"""Ready-made jobs over a folder holding the pipeline's tables.

Each function takes a SparkSession and the folder (with `locations`,
`poll_attempts`, `raw_observations` and `curated_target` as Parquet) and returns
a lazy DataFrame. They are the entry points a scheduler or notebook calls;
the building blocks live in `meteoflow.operators` and `meteoflow.plans`.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.functions import compass_point, epoch_to_local, primary_condition, to_celsius
from meteoflow.operators import approx as AP
from meteoflow.operators import attempts as A
from meteoflow.operators import climate as CL
from meteoflow.operators import fetch_reports as FR
from meteoflow.operators import gap as G
from meteoflow.operators import identity as ID
from meteoflow.operators import inventory as IN
from meteoflow.operators import learn as L
from meteoflow.operators import neighbours as NB
from meteoflow.operators import observations as O
from meteoflow.operators import quality as Q
from meteoflow.operators import rain as RA
from meteoflow.operators import reports as R
from meteoflow.operators import series as SE
from meteoflow.operators.flatten import flatten_observations
from meteoflow.operators.load import new_records as _new_records, rows_to_append
from meteoflow.plans import archive as AR
from meteoflow.plans import backfill as BF
from meteoflow.plans import ingest as I
from meteoflow.plans.compact import compact_store
from meteoflow.plans.curate import curate_observations as _curate
from meteoflow.plans.load import load_new_observations as _load
from meteoflow.plans.refresh import refresh_curated
from meteoflow.plans.restate import restate_curated
from meteoflow.sources import stores
from meteoflow.sources.scratch import materialize, scratch_path
from meteoflow.sources.tables import read_table, scan_locations as _scan_locations, table_path

# The split between the stored past and the newly landed batch in the
# incremental examples: rows ingested before it are the store.
DEFAULT_CUTOFF = _dt.datetime(2025, 7, 1, tzinfo=_dt.timezone.utc)


def _cutoff_literal(cutoff: _dt.datetime = DEFAULT_CUTOFF):
    """The cutoff as a TIMESTAMP literal, independent of the session zone."""
    return F.timestamp_seconds(F.lit(int(cutoff.timestamp())))


def _cutoff_wall_clock(cutoff: _dt.datetime = DEFAULT_CUTOFF):
    """The cutoff as a wall-clock TIMESTAMP_NTZ, to compare with curated times."""
    return F.lit(cutoff.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def _raw(spark, folder):
    return read_table(spark, folder, "raw_observations")


def staged(spark: SparkSession, folder: str) -> DataFrame:
    return _curate(_raw(spark, folder))


# Gap rule -------------------------------------------------------------------


def min_gap_filter(spark: SparkSession, folder: str) -> DataFrame:
    return G.min_gap_filter(_raw(spark, folder))


def min_gap_incremental(spark: SparkSession, folder: str, cutoff: _dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    raw = _raw(spark, folder)
    before = F.col("ingested_at") < _cutoff_literal(cutoff)
    store = G.min_gap_filter(raw.where(before))
    return G.min_gap_incremental(raw.where(~before), store)


def raw_store_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """The gap-filtered raw store, rewritten by observation date under the checkpoint folder and read back."""
    return compact_store(G.min_gap_filter(_raw(spark, folder)), scratch_path(spark, "raw-store"))


def backfill_raw_store(spark: SparkSession, folder: str) -> DataFrame:
    """Landed rows that the gap rule dropped although their place has a hole there."""
    return BF.backfill_raw_store(_raw(spark, folder))


def late_data_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return O.late_data_outcomes(_raw(spark, folder))


def late_arrival_stats(spark: SparkSession, folder: str) -> DataFrame:
    return O.late_arrival_stats(_raw(spark, folder))


def latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    return O.latest_per_key(G.min_gap_filter(_raw(spark, folder)))


def lookup_latest(spark: SparkSession, folder: str, cutoff: _dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    raw = _raw(spark, folder)
    before = F.col("ingested_at") < _cutoff_literal(cutoff)
    store = G.min_gap_filter(raw.where(before))
    return O.lookup_latest(raw.where(~before), store)


# Flattening and scalar conversions ------------------------------------------------


def flatten(spark: SparkSession, folder: str) -> DataFrame:
    return flatten_observations(_raw(spark, folder))


def curate_observations(spark: SparkSession, folder: str) -> DataFrame:
    return _curate(_raw(spark, folder))


def to_celsius_report(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder).dropDuplicates(["seq"])
    return raw.select(
        "seq",
        to_celsius(F.col("main.temp")).alias("temp_c"),
        to_celsius(F.col("main.feels_like")).alias("feels_like_c"),
        to_celsius(F.col("main.temp_min")).alias("temp_min_c"),
        to_celsius(F.col("main.temp_max")).alias("temp_max_c"),
    )


def compass_report(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder).dropDuplicates(["seq"])
    return raw.select("seq", F.col("wind.deg").alias("deg"), compass_point(F.col("wind.deg")).alias("card"))


def local_time_report(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder).dropDuplicates(["seq"])
    return raw.select(
        "seq",
        epoch_to_local(F.col("dt")).alias("date_time"),
        epoch_to_local(F.col("sys.sunrise")).alias("sunrise_ts"),
        epoch_to_local(F.col("sys.sunset")).alias("sunset_ts"),
    )


def primary_condition_report(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder).dropDuplicates(["seq"])
    return raw.select(
        "seq",
        primary_condition(F.col("weather"), "main").alias("weather_main"),
        primary_condition(F.col("weather"), "description").alias("weather_description"),
        F.when(F.col("weather").isNotNull(), F.size("weather")).cast("int").alias("condition_count"),
    )


# Reports over curated rows -----------------------------------------------------


def daily_city_weather(spark: SparkSession, folder: str) -> DataFrame:
    return R.daily_city_weather(staged(spark, folder))


def hourly_province_temperature(spark: SparkSession, folder: str) -> DataFrame:
    return R.hourly_province_temperature(staged(spark, folder))


def wind_rose(spark: SparkSession, folder: str) -> DataFrame:
    return R.wind_rose(staged(spark, folder))


def condition_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return R.condition_frequency(staged(spark, folder))


def daily_top_hottest(spark: SparkSession, folder: str) -> DataFrame:
    return R.daily_top_hottest(staged(spark, folder))


def observation_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return R.observation_gaps(staged(spark, folder))


def daily_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return R.daily_coverage(staged(spark, folder))


def condition_episodes(spark: SparkSession, folder: str) -> DataFrame:
    return R.condition_episodes(staged(spark, folder))


def frost_streaks(spark: SparkSession, folder: str) -> DataFrame:
    return R.frost_streaks(staged(spark, folder))


def rolling_24h_temperature(spark: SparkSession, folder: str) -> DataFrame:
    return R.rolling_24h_temperature(staged(spark, folder))


def temperature_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return R.temperature_anomalies(staged(spark, folder))


def hourly_weather_series(spark: SparkSession, folder: str) -> DataFrame:
    """Readings of each place at every full hour, short gaps bridged."""
    return SE.hourly_weather_series(staged(spark, folder))


def neighbour_temperature_bias(spark: SparkSession, folder: str) -> DataFrame:
    """How much warmer each place reads than its five nearest neighbours."""
    return NB.neighbour_temperature_bias(staged(spark, folder))


def day_length(spark: SparkSession, folder: str) -> DataFrame:
    return R.day_length(staged(spark, folder))


# Fetch log -------------------------------------------------------------------------


def _attempts(spark, folder):
    return read_table(spark, folder, "poll_attempts")


def _locations(spark, folder):
    return _scan_locations(spark, table_path(folder, "locations"))


def scan_locations(spark: SparkSession, folder: str) -> DataFrame:
    return _locations(spark, folder)


def resolve_fetch_attempts(spark: SparkSession, folder: str) -> DataFrame:
    return A.resolve_fetch_attempts(_attempts(spark, folder))


def parse_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return A.parse_payloads(_attempts(spark, folder))


def enrich_province(spark: SparkSession, folder: str) -> DataFrame:
    return A.enrich_province_report(_attempts(spark, folder), _locations(spark, folder))


def reject_bad_documents(spark: SparkSession, folder: str) -> DataFrame:
    return A.reject_bad_documents(_attempts(spark, folder))


def payload_field_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Every field the provider sends, with its types and when it was seen."""
    return IN.payload_field_inventory(_attempts(spark, folder))


def fetch_failure_rates(spark: SparkSession, folder: str) -> DataFrame:
    return FR.fetch_failure_rates(_attempts(spark, folder), _locations(spark, folder))


def retry_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return FR.retry_distribution(_attempts(spark, folder))


def stale_locations(spark: SparkSession, folder: str) -> DataFrame:
    return FR.stale_locations(_attempts(spark, folder), _locations(spark, folder))


def failed_fetch_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Which failed requests lie in a hole of their place's record."""
    return FR.failed_fetch_impact(_attempts(spark, folder), min_gap_filter(spark, folder))


def name_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return FR.name_mismatch(_attempts(spark, folder), _locations(spark, folder))


def ingest_observations(spark: SparkSession, folder: str) -> DataFrame:
    return I.ingest_observations(_locations(spark, folder), _attempts(spark, folder))


def ingest_summary(spark: SparkSession, folder: str) -> DataFrame:
    return I.ingest_summary(_locations(spark, folder), _attempts(spark, folder))


# Guards, constraints and the load ---------------------------------------------------


def _target(spark, folder):
    return read_table(spark, folder, "curated_target")


def require_columns(spark: SparkSession, folder: str) -> DataFrame:
    # The files' own columns, as the declared schema has them all.
    return Q.require_columns(spark.read.parquet(table_path(folder, "raw_observations")))


def require_nonempty(spark: SparkSession, folder: str) -> DataFrame:
    resolved = A.resolve_fetch_attempts(_attempts(spark, folder)).where(F.col("outcome") == "success")
    return Q.stage_counts({"fetch": resolved, "raw": _raw(spark, folder), "staged": staged(spark, folder)})


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    return Q.check_constraints(staged(spark, folder))


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    return Q.duplicate_key_report(staged(spark, folder))


def reconcile_target(spark: SparkSession, folder: str) -> DataFrame:
    return Q.reconcile_target(staged(spark, folder), _target(spark, folder))


def target_value_audit(spark: SparkSession, folder: str) -> DataFrame:
    return Q.target_value_audit(_target(spark, folder))


def new_records(spark: SparkSession, folder: str) -> DataFrame:
    return _new_records(staged(spark, folder), stores.target_keys(_target(spark, folder)))


def load_new_observations(spark: SparkSession, folder: str) -> DataFrame:
    return _load(staged(spark, folder), _target(spark, folder))


def restate_curated_target(spark: SparkSession, folder: str) -> DataFrame:
    """The target after a correction run, with what happened to each row."""
    return restate_curated(staged(spark, folder), _target(spark, folder))


def monthly_climate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Months of each place, each province and all places, over the target after a load."""
    target = _target(spark, folder)
    return CL.monthly_climate_report(target.unionByName(rows_to_append(staged(spark, folder), target)))


def archive_raw_store(spark: SparkSession, folder: str) -> DataFrame:
    """The raw store without the old rows that are safely in the target."""
    return AR.remaining_store(materialize(min_gap_filter(spark, folder), "stored"), _target(spark, folder), DEFAULT_CUTOFF)


def track_rain_systems(spark: SparkSession, folder: str) -> DataFrame:
    """Each rain system over the stored observations, hour by hour."""
    return RA.track_rain_systems(min_gap_filter(spark, folder))


def ensure_curated_table(spark: SparkSession, folder: str) -> DataFrame:
    return stores.ensure_parquet_target(spark, table_path(folder, "curated_target"))


def refresh_curated_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    return refresh_curated(_locations(spark, folder), _attempts(spark, folder), _target(spark, folder))


def count_rows(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    fresh = _new_records(_curate(raw), stores.target_keys(_target(spark, folder)))
    parts = [
        raw.agg(F.count("*").alias("n")).select(F.lit(0).alias("i"), "n"),
        G.min_gap_filter(raw).agg(F.count("*").alias("n")).select(F.lit(1).alias("i"), "n"),
        fresh.agg(F.count("*").alias("n")).select(F.lit(2).alias("i"), "n"),
    ]
    counts = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return counts.groupBy().agg(
        F.max(F.when(F.col("i") == 0, F.col("n"))).alias("raw_rows"),
        F.max(F.when(F.col("i") == 1, F.col("n"))).alias("stored_rows"),
        F.max(F.when(F.col("i") == 2, F.col("n"))).alias("new_rows"),
    )


# Name and identity checks ------------------------------------------------------------


def name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return ID.name_collisions(_raw(spark, folder))


def place_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    return ID.place_identity_groups(_raw(spark, folder))


# Approximate summaries and sampling ---------------------------------------------------


def approx_distinct_places_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return AP.approx_distinct_places_per_day(_raw(spark, folder))


def approx_temperature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return AP.approx_temperature_quantiles(staged(spark, folder))


def approx_top_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    return AP.approx_top_descriptions(_raw(spark, folder))


def sample_observations_by_province(spark: SparkSession, folder: str) -> DataFrame:
    return AP.sample_observations(_raw(spark, folder))


# Learned models -----------------------------------------------------------------------


def forecast_next_hour_temperature(spark: SparkSession, folder: str) -> DataFrame:
    return L.forecast_next_hour_temperature(staged(spark, folder), _cutoff_wall_clock())


def classify_condition(spark: SparkSession, folder: str) -> DataFrame:
    return L.classify_condition(staged(spark, folder), _cutoff_wall_clock())


def detect_reading_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return L.detect_reading_anomalies(staged(spark, folder))
