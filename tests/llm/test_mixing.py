"""Mixing documents by source, on small made-up tables."""

import random

import pytest
from pyspark.sql import functions as F

from meteoflow.llm.mixing import count_words, mix_documents, share_targets, take_copies


def filled(sizes, weights, share, limit):
    """Targets by dealing out again and again what full groups can't use."""
    left, target = share * sum(sizes), [0.0] * len(sizes)
    open_ = set(range(len(sizes)))
    while left > 1e-9 and open_:
        unit, left = left / sum(weights[i] for i in open_), 0.0
        for i in sorted(open_):
            target[i] += unit * weights[i]
            if target[i] >= limit * sizes[i]:
                left += target[i] - limit * sizes[i]
                target[i] = limit * sizes[i]
                open_.discard(i)
    return target


def test_words_and_targets(spark):
    texts = [None, "", " \n", "a", " one\ttwo\x0bthree four five ", "w " * 500_000]
    got = spark.createDataFrame([(t,) for t in texts], "text string").select(count_words(F.col("text"))).collect()
    assert [r[0] for r in got] == [0, 0, 0, 1, 4, 500_000]
    rng = random.Random(5)
    for sizes in ([100, 5, 5, 900, 0, 40], [7], [0, 0], [rng.randrange(1000) for _ in range(40)], [10, 10, 10]):
        weights = [(5, 2, 1)[i % 3] for i in range(len(sizes))]
        table = spark.createDataFrame([*zip(range(len(sizes)), sizes, weights)], "i int, size long, weight int")
        got = [r.target for r in share_targets(table).orderBy("i").collect()]
        assert got == pytest.approx(filled(sizes, weights, 1.5, 2))


def test_sources_meet_their_targets(spark):
    rng = random.Random(6)
    sources = ["hot"] * 6 + ["b", "c", None]
    rows = [(i, rng.choice(sources), int(rng.paretovariate(1.1) * 20) % 9000) for i in range(4000)]
    docs = spark.createDataFrame([*rows, (9000, "b", 0), (9001, None, None)], "doc_id long, source string, size long")
    sums = {s: sum(r[2] for r in rows if r[1] == s) for s in set(sources)}
    wanted = {"hot": 0.3 * sums["hot"], "b": 2.0 * sums["b"], "c": 0.0, None: 1.37 * sums[None]}
    targets = spark.createDataFrame([*wanted.items()], "source string, target double")
    mixed = mix_documents(docs, {"source": targets}).collect()
    assert sorted(r.doc_id for r in mixed) == sorted([r[0] for r in rows] + [9000, 9001])
    assert {r.copies for r in mixed} == {0, 1, 2} and all(r.copies == 0 for r in mixed if not r.size)
    for source, target in wanted.items():
        assert abs(sum(r.copies * (r.size or 0) for r in mixed if r.source == source) - target) <= 60
    # Long documents are taken at the rate of short ones.
    long = [r for r in mixed if r.source == "hot" and r.size and r.size > 100]
    assert 0.2 < sum(r.copies for r in long) / len(long) < 0.4
    again = mix_documents(docs.repartition(5, "size"), {"source": targets}).collect()
    assert sorted((r.doc_id, r.copies) for r in mixed) == sorted((r.doc_id, r.copies) for r in again)


def test_two_columns_at_once(spark):
    rows = [(i, "ab"[i % 2], "xyz"[i % 3], 50 + i % 7, i) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, size long, copies long")
    total = sum(r[3] for r in rows)
    table = lambda column, shares: spark.createDataFrame([(v, s * total) for v, s in shares.items()], f"{column} string, target double")
    mixed = mix_documents(docs, {"source": table("source", {"a": 0.7, "b": 0.3}), "lang": table("lang", {"x": 0.2, "y": 0.3, "z": 0.5})}, limit=3)
    assert mixed.columns == docs.columns
    for column, shares in (("source", {"a": 0.7, "b": 0.3}), ("lang", {"x": 0.2, "y": 0.3, "z": 0.5})):
        for r in mixed.groupBy(column).agg((F.sum(F.col("copies") * F.col("size")) / total).alias("share")).collect():
            assert r.share == pytest.approx(shares[r[column]], abs=0.002)


def test_copies_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b", "s"), (2, "c", "s"), (3, "d e f", "t")], "doc_id long, text string, source string")
    sized = docs.select("doc_id", "source", count_words(F.col("text")).alias("size"))
    targets = spark.createDataFrame([("s", 6.0), ("t", 0.0)], "source string, target double")
    assert sorted(r.doc_id for r in take_copies(docs, mix_documents(sized, {"source": targets})).collect()) == [1, 1, 2, 2]
    assert mix_documents(sized.limit(0), {"source": targets}).count() == 0
    assert share_targets(spark.createDataFrame([], "size long, weight int")).count() == 0
