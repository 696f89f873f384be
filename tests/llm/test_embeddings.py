import numpy as np

from meteoflow.llm import embeddings
from meteoflow.llm.embeddings import near_duplicate_vectors


def test_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "LEAF", 60)
    rng = np.random.default_rng(6)
    rows = list(rng.standard_normal((900, 24)))
    for _ in range(250):  # pairs just above and below the least cosine
        base = rows[rng.integers(900)]
        other = rng.standard_normal(24)
        other -= base * (other @ base) / (base @ base)
        cosine = rng.uniform(0.86, 0.99)
        rows.append(cosine * base / np.linalg.norm(base) + np.sqrt(1 - cosine**2) * other / np.linalg.norm(other))
    rows += [rows[0] + 0.02 * rng.standard_normal(24) for _ in range(150)] + [rows[5]] * 200 + [3 * rows[6]]
    rows = [row.astype(np.float32) for row in rows]
    unit = np.array(rows, dtype=np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    odd = [None, [], [0.0] * 24, [None, *[1.0] * 23], [float("nan")] * 24, [float("inf")] * 24, [1.0, 2.0], [2.0, 4.0], [5.0]]
    data = [(i, v.tolist()) for i, v in enumerate(rows)] + [(10_000 + i, v) for i, v in enumerate(odd)]
    got = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(data, "vec_id long, embedding array<float>")).collect()}
    assert len(got) == len(data)
    links = np.array([got[i].n_links for i in range(len(rows))])
    assert (links <= near.sum(axis=1)).all() and links.sum() >= 0.95 * near.sum()
    assert all(got[i].component_id == got[5].component_id and got[i].n_links >= 200 for i in range(len(rows) - 201, len(rows) - 1))
    assert [got[10_000 + i].n_links for i in range(len(odd))] == [0, 0, 0, 0, 0, 0, 1, 1, 0]
    assert [got[10_000 + i].kept for i in range(len(odd))] == [True] * 7 + [False, True]
    for i in range(len(rows)):
        assert got[i].kept == (got[i].component_id == i) and got[i].component_id <= i


def test_empty_table(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
