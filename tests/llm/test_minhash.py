import random
import re

import numpy as np
import pytest

from meteoflow.llm import minhash
from meteoflow.llm.minhash import near_duplicates


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(texts, percent):
    """Components over all pairs of sets."""
    sets, label = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return [(len(s), c) for s, c in zip(sets, label)]


def test_matches_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK", 3000)
    rng = random.Random(4)
    texts = [None, "", " \n", "one", "One", "one two", "one two three four", "a b c d e", "A B  c\td e", "É b c d e"]
    for _ in range(12):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([30, 200, 400]))]
        for _ in range(rng.choice([1, 2, 12, 40])):
            copy = list(words)
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(99)}"
            texts.append(" ".join(copy))
            # Later copies are made from earlier ones, so ends of a chain are unlike each other.
            words = copy if rng.random() < 0.3 else words
    texts += ["long " * 200_000, "long " * 200_001]
    rng.shuffle(texts)
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, component_id int")
    got = {r.doc_id: r for r in near_duplicates(docs, percent=85).collect()}
    assert len(got) == len(texts)
    for i, (size, component) in enumerate(expected(texts, 85)):
        assert (got[i].n_shingles, got[i].component_id, got[i].kept) == (size, component, component == i), texts[i]


@pytest.mark.parametrize("block", [1000, 1 << 16])
def test_full_sets_link_like_all_pairs_in_one_large_cluster(spark, monkeypatch, block):
    monkeypatch.setattr(minhash, "BLOCK", block)
    rng = random.Random(8)
    words = [f"w{i}" for i in range(100)]
    # Copies close to the first text, a chain that leads away from it, and a second family.
    texts = [" ".join(words)]
    for k in range(60):
        copy = list(words)
        copy[rng.randrange(100)] = f"x{k}"
        texts.append(" ".join(copy))
    for k in range(0, 60, 3):
        words[k] = f"y{k}"
        texts += [" ".join(words), " ".join(words[:-1])]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    members = docs.selectExpr("id", "0L as cluster", "96L as n_shingles")
    links = minhash._confirmed(docs, members, 85).collect()
    label = list(range(len(texts)))
    for a, b in links:
        old, new = max(label[a], label[b]), min(label[a], label[b])
        label = [new if x == old else x for x in label]
    assert label == [c for _, c in expected(texts, 85)]


def test_refuses_similarities_that_the_keys_would_miss(spark):
    with pytest.raises(ValueError):
        near_duplicates(spark.createDataFrame([], "doc_id long, text string"), percent=60)


def test_copies_meet_in_a_large_family_of_half_alike_texts(spark, monkeypatch):
    monkeypatch.setattr(minhash, "MEMBERS", 50)
    rng = random.Random(1)
    # Sketches made up for the test: all sets share a key, a third of any two sketches is equal, and the last 20 sets are copies.
    width = len(minhash._keys(np.arange(9, dtype=np.uint64), np.array([0, 9]))[1][0])
    family = [bytes(7 if i % 3 == 0 else rng.randrange(256) for i in range(width)) for _ in range(200)]
    sets = [(i, [5], sketch) for i, sketch in enumerate(family + family[-20:])]
    found = minhash._clusters(spark.createDataFrame(sets, "id long, keys array<long>, sketch binary"))
    assert {r.id: r.cluster for r in found.collect()} == {i + more: i for i in range(180, 200) for more in (0, 20)}


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
