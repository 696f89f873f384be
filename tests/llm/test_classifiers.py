"""The three text classifiers on small made-up texts; the insults are invented for the test."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from meteoflow.llm.language import identify_language, labelled_texts, train_language_model
from meteoflow.llm.quality import labelled_sample as quality_sample
from meteoflow.llm.quality import score_quality, train_quality
from meteoflow.llm.textbatch import text_slices
from meteoflow.llm.toxicity import DECAY, SPAN, STRETCH, _letters, _stretches, _tops, labelled_sample, score_toxicity, train_toxicity

SYLLABLES = {"aa": ["ta", "ri", "mo", "ne", "su"], "bb": ["ösch", "kra", "ung", "ter", "eit"], "cc": ["ção", "lha", "dos", "quei", "ra"]}
ODD = [None, "", " \n ", "123 !?", "—", "x" * 3_000_000]


def prose(rng, language, words):
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4))) for _ in range(words))


def test_language_of_unseen_words(spark):
    rng = random.Random(1)
    rows = [(i, prose(rng, language, rng.randint(3, 60)), language) for i, language in enumerate(["aa", "bb", "cc"] * 80)]
    docs = spark.createDataFrame([*rows, (None, "ta", "aa"), (900, None, "aa"), (901, "ta", None)], "doc_id long, text string, lang string")
    texts, labels = labelled_texts(docs.where("doc_id < 150 or doc_id >= 900"), id="doc_id", text="text", language="lang", most=40)
    assert [labels.count(x) for x in ("aa", "bb", "cc")] == [40, 40, 40]
    model = train_language_model(texts, labels)
    got = identify_language(docs.where("doc_id between 150 and 300"), model).collect()
    assert sum(r.language.language == r.lang for r in got) >= 0.97 * len(got)
    odd = identify_language(spark.createDataFrame([(t,) for t in ODD], "text string"), model).collect()
    assert [r.language.language == "und" for r in odd] == [True, True, True, True, True, False]
    assert all(0 <= r.language.score <= 1 for r in odd)
    assert identify_language(docs.limit(3), train_language_model([], [])).first().language.language == "und"


def test_toxicity_finds_altered_insults(spark):
    rng = random.Random(2)
    rows = []
    for i in range(600):
        words, toxic = prose(rng, "aa", rng.randint(20, 120)).split(), i % 3 == 0
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(["blarghead", "Dwuzzle", "fopkin."]))
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    labels = docs.select("doc_id", "label").where("doc_id < 400")
    texts, known = labelled_sample(docs.select("doc_id", "text"), labels, id="doc_id", text="text", label="label", most=150)
    assert len(texts) == 134 + 150
    model = train_toxicity(texts, known)
    got = score_toxicity(docs.where("doc_id >= 400"), model).collect()
    assert sum((r.toxicity >= 0.7) == (r.label == 1) for r in got) >= 0.97 * len(got)
    gapped = [f"tari mone {word} suta" for word in ("blar-ghead", "blarrghead", "dwuz.zle", "clean")]
    odd = [r.toxicity for r in score_toxicity(spark.createDataFrame([(t,) for t in gapped + ODD], "text string"), model).collect()]
    assert min(odd[:3]) > 4 * max(odd[3:])


@pytest.mark.parametrize("labels", [[], [True], [False, False]])
def test_toxicity_of_one_class(spark, labels):
    model = train_toxicity(["some text"] * len(labels), labels)
    score = score_toxicity(spark.createDataFrame([("a",)], "text string"), model).first().toxicity
    assert (score > 0.5) == (labels == [True])


def test_stretches_are_sums_over_gapped_grams():
    text = "an odd ba-d word"
    part = next(text_slices(pa.array([text])))
    letters, firsts = _letters(part.data, part.bounds)
    rng = np.random.default_rng(4)
    weights = rng.standard_normal(1 << 20).astype(np.float32)
    spaced = letters[firsts[0] :].tolist()

    def plain(start):
        total = 0.0
        for first in range(start, start + STRETCH):
            for rest in combinations(range(1, SPAN), 3):
                a, b, c, d = (spaced[first + step] for step in (0, *rest))
                total += DECAY ** (rest[-1] + 1) * weights[a << 15 | b << 10 | c << 5 | d]
        return total

    got = _stretches(letters, weights)[firsts[0] : firsts[0] + len(text) + 1]
    assert np.allclose(got, [plain(i) for i in range(len(text) + 1)], atol=1e-3)


def test_highest_stretch_lies_in_its_own_text():
    part = next(text_slices(pa.array(["some words", "", "the last one"])))
    letters, firsts = _letters(part.data, part.bounds)
    ends = firsts + 1 + np.diff(part.bounds)
    # Everything in the texts counts against them, so the padding between them stands higher.
    heights = _stretches(letters, np.append(np.zeros(1), -np.ones((1 << 20) - 1)).astype(np.float32))
    for most in (1, 5):
        tops = _tops(heights, firsts, ends, most)
        owner = np.searchsorted(firsts, tops, side="right") - 1
        assert set(owner) == {0, 1, 2} and (tops < ends[owner]).all()


def test_quality_rules(spark):
    rng = random.Random(3)
    rows = []
    for i in range(500):
        text, good = prose(rng, "aa", rng.randint(5, 90)), i % 4 != 0
        junk = rng.choice([lambda t: t.upper() + "!!", lambda t: t.replace(" ", "%%% "), lambda t: t.replace(" ", " | ")])
        rows.append((i, text if good else junk(text), int(good)))
    docs = spark.createDataFrame([*rows, (777, None, None)], "doc_id long, text string, label int")
    sample = quality_sample(docs.select("doc_id", "text"), docs.select("doc_id", "label").where("doc_id < 300"), id="doc_id", text="text", label="label")
    model = train_quality(sample)
    assert 0 < len(model.rules) < 100
    got = score_quality(docs.where("doc_id between 300 and 600"), model).collect()
    assert sum((r.quality >= 0.5) == (r.label == 1) for r in got) >= 0.97 * len(got)
    odd = score_quality(spark.createDataFrame([(t, 1) for t in ODD], "text string, quality int"), model).collect()
    assert all(0 <= r.quality <= 1 for r in odd)
    assert score_quality(docs.limit(2), train_quality(sample.where("label = 1"))).first().quality > 0.9
