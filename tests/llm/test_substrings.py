import random

import pytest

from meteoflow.llm import substrings
from meteoflow.llm.substrings import find_repeated_strings


def expected(texts):
    """Every string of 50 bytes looked up among all earlier documents."""
    seen, spans = set(), []
    for text in texts:
        data = (text or "").encode()
        own = [data[i : i + 50] for i in range(len(data) - 49)]
        gone = sorted({j for i, x in enumerate(own) if x in seen for j in range(i, i + 50)})
        spans.append([(a, next(b for b in range(a, len(data) + 1) if b not in set(gone))) for a in gone if a - 1 not in gone] if gone else [])
        seen.update(own)
    return spans


@pytest.mark.parametrize("crowd", [2000, 3])
def test_matches_plain_lookup(spark, monkeypatch, crowd):
    monkeypatch.setattr(substrings, "CROWD", crowd)
    rng = random.Random(8)
    say = lambda n: "".join(rng.choices(["the ", "é", "on", "ß. ", "ra", "\n"], k=n))
    passages = [say(rng.choice([20, 25, 60, 200])) for _ in range(6)]
    texts = [None, "", "a" * 49, "a" * 50, "a" * 120, "b" * 49 + "c"]
    texts += [say(rng.randrange(80)) + rng.choice(passages) + say(rng.randrange(40)) + rng.choice(passages) for _ in range(60)]
    texts += [texts[10], texts[10], texts[20][7:], "a" * 70 + texts[12]]
    rng.shuffle(texts)
    docs = spark.createDataFrame([(3 * i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, start int").repartition(3)
    got = {r.doc_id: [(s.start, s.stop) for s in r.repeated] for r in find_repeated_strings(docs).collect()}
    assert len(got) == len(texts)
    for i, spans in enumerate(expected(texts)):
        assert got[3 * i] == spans, (i, texts[i])


def test_odd_columns_and_rows_without_an_id(spark):
    text = "x1" * 30
    rows = [(1, text, 5, "a", 7), (2, text, None, "b", 7), (None, text, 5, "c", 7)]
    docs = spark.createDataFrame(rows, "id long, text string, spans int, _spans string, repeated int")
    found = find_repeated_strings(docs, id="id")
    assert found.columns == docs.columns
    got = {r._spans: (r.id, r.text, r.spans, [tuple(x) for x in r.repeated]) for r in found.collect()}
    assert got == {"a": (1, text, 5, []), "b": (2, text, None, [(0, 60)]), "c": (None, text, 5, [])}


def test_long_text_and_empty_table(spark):
    rng = random.Random(9)
    long = " ".join(str(rng.random()) for _ in range(60_000))
    docs = spark.createDataFrame([(1, long), (2, "new " + long[500_000:] + " end")], "doc_id long, text string")
    got = {r.doc_id: r.repeated for r in find_repeated_strings(docs).collect()}
    assert got[1] == [] and [tuple(x) for x in got[2]] == [(4, 4 + len(long) - 500_000)]
    assert find_repeated_strings(docs.limit(0)).count() == 0
