import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meteoflow.operators import gap as G
from meteoflow.operators import observations as O
from meteoflow.sources.tables import read_table
from tests.models import gap_rule, outcome

SCHEMA = "seq bigint, name string, dt bigint"


def kept_dts(spark, dts, start=None):
    rows = [(i, "a", d) for i, d in enumerate(dts)]
    df = spark.createDataFrame(rows, SCHEMA)
    if start is None:
        out = G.min_gap_filter(df)
    else:
        store = spark.createDataFrame([("a", start)], "name string, dt bigint")
        out = G.min_gap_incremental(df, store)
    return [r.dt for r in out.orderBy("seq").collect()]


@pytest.mark.parametrize(
    "dts,start,expected",
    [
        ([0, 2699, 2700], None, [0, 2700]),
        ([0, 1800, 3600, 5400, 7200], None, [0, 3600, 7200]),
        ([2699, 2701], None, [2699]),
        ([0, 3000], None, [0, 3000]),
        ([100, 100], None, [100]),
        ([10000, 0, 5000, 12700], None, [10000, 12700]),
        ([3000, 4000, 6000, 6700], 1000, [4000, 6700]),
        ([0, 1800, 3600, 5400, 7200], 7200, []),
    ],
)
def test_rule_cases(spark, dts, start, expected):
    assert kept_dts(spark, dts, start) == expected


def _random_rows(rng, n, names, span, dup_rate=0.05):
    rows = []
    seq = 0
    for _ in range(n):
        seq += rng.randint(1, 3)
        name = rng.choice(names)
        dt = rng.randint(0, span)
        if rng.random() < 0.03:
            dt = None
        rows.append((seq, name, dt))
        if rng.random() < dup_rate:
            rows.append((seq, name, dt))  # an exact copy, same arrival number
    return rows


def test_matches_sequential_model_across_days_and_hot_key(spark):
    rng = random.Random(5)
    # One hot name with dense reports over four days, some rare names, a NULL name.
    rows = _random_rows(rng, 4000, ["hot"] * 8 + ["b", "c", None, "", "hot "], 4 * 86400)
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.seq for r in G.min_gap_filter(df).collect()}
    truth = {s for s, (_, k) in gap_rule(rows).items() if k}
    assert got == truth
    assert G.min_gap_filter(df).count() == len(truth)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.tuples(st.sampled_from(["x", "y", None]), st.one_of(st.none(), st.integers(0, 3 * 86400))),
        min_size=1,
        max_size=60,
    ),
    st.integers(60, 9000),
)
def test_property_equals_sequential_model(spark, items, gap):
    rows = [(i * 10, n, d) for i, (n, d) in enumerate(items)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.seq for r in G.min_gap_filter(df, gap=gap).collect()}
    truth = {s for s, (_, k) in gap_rule(rows, gap).items() if k}
    assert got == truth


def test_two_column_order(spark):
    # Ties on the first order column are broken by the second.
    rows = [(5, 2, "a", 0), (5, 1, "a", 100), (6, 0, "a", 2800)]
    df = spark.createDataFrame(rows, "t bigint, aid bigint, name string, dt bigint")
    kept = G.kept_arrivals(df, order=["t", "aid"]).collect()
    assert sorted((r.t, r.aid) for r in kept) == [(5, 1), (6, 0)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_real_tables_match_model(spark, data_root, folder):
    raw = read_table(spark, f"{data_root}/{folder}", "raw_observations")
    rows = [(r.seq, r.name, r.dt) for r in raw.select("seq", "name", "dt").collect()]
    truth = gap_rule(rows)
    got = G.min_gap_filter(raw)
    kept = [r.seq for r in got.select("seq").collect()]
    assert len(kept) == len(set(kept))
    assert set(kept) == {s for s, (_, k) in truth.items() if k}
    assert got.columns == raw.columns


def test_incremental_equals_filter_after_cutoff(spark, data_root):
    raw = read_table(spark, f"{data_root}/sf0.001", "raw_observations")
    cut = F.timestamp_seconds(F.lit(1751328000))
    store = G.min_gap_filter(raw.where(F.col("ingested_at") < cut))
    inc = G.min_gap_incremental(raw.where(F.col("ingested_at") >= cut), store)
    full = G.min_gap_filter(raw).where(F.col("ingested_at") >= cut)
    assert sorted(r.seq for r in inc.select("seq").collect()) == sorted(r.seq for r in full.select("seq").collect())
    # Replaying with the output added to the store adds nothing.
    again = G.min_gap_incremental(raw.where(F.col("ingested_at") >= cut), store.unionByName(inc))
    assert again.count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_outcomes_match_model(spark, data_root, folder):
    raw = read_table(spark, f"{data_root}/{folder}", "raw_observations")
    rows = [(r.seq, r.name, r.dt) for r in raw.select("seq", "name", "dt").collect()]
    dts = {s: d for s, _, d in rows}
    truth = {s: (hw, outcome(dts[s], hw, k)) for s, (hw, k) in gap_rule(rows).items()}
    got = {r.seq: (r.hw, r.outcome) for r in O.late_data_outcomes(raw, blocks=5).collect()}
    assert got == truth


def test_outcomes_with_many_blocks(spark):
    rng = random.Random(11)
    rows = _random_rows(rng, 1500, ["hot"] * 5 + ["z"], 2 * 86400)
    df = spark.createDataFrame(rows, SCHEMA)
    dts = {s: d for s, _, d in rows}
    truth = {s: (hw, outcome(dts[s], hw, k)) for s, (hw, k) in gap_rule(rows).items()}
    got = {r.seq: (r.hw, r.outcome) for r in O.late_data_outcomes(df, blocks=40).collect()}
    assert got == truth


def test_outcomes_continue_from_marks(spark):
    rows = [(1, "a", 5000), (2, "a", 6000), (3, "a", 9000), (4, "a", 1000)]
    df = spark.createDataFrame(rows, SCHEMA)
    start = spark.createDataFrame([("a", 4000)], "name string, hw bigint")
    got = {r.seq: (r.hw, r.outcome) for r in O.late_data_outcomes(df, start=start).collect()}
    truth = gap_rule(rows, start={"a": 4000})
    assert got == {s: (hw, outcome(d, hw, k)) for (s, _, d), (hw, k) in zip(rows, [truth[s] for s, _, _ in rows])}


def test_outcomes_walk_the_rows_once(spark):
    labels = O.late_data_outcomes(spark.createDataFrame([(1, "a", 5000), (2, "a", 6000)], SCHEMA))
    assert "MapInPandas" not in labels._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.seq, r.outcome) for r in labels.collect()) == [(1, "kept"), (2, "too_soon")]
