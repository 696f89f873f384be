"""Spelling variants of made-up words."""

import random
from collections import Counter

from pyspark.sql import functions as F

from meteoflow.llm.spelling import group_variants, letter_runs


def one_edit_apart(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)) :] == b[same + (len(b) >= len(a)) :]


def grouped(words, letters, least, ratio):
    counts = {w: n for w, n in Counter(words).items() if w is not None and n >= least and len(w) >= letters}
    near = {w: [x for x in counts if one_edit_apart(w, x)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x.encode()), default=None)
        form[w] = best if best is not None and counts[best] >= ratio * counts[w] else None
    found = {}
    for w in counts:
        root = w
        while form[root] is not None:
            root = form[root]
        found[w] = (form[w], root, counts[w], len(near[w]), counts.get(form[w]))
    return found


def test_runs_of_letters(spark):
    texts = [None, "", "Ab-cd ÉtÉ9x", "×AbĀcd", "z" * 1_000_000]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "text string").select(letter_runs(F.col("text"))).collect()]
    assert got == [[], [], ["ab", "cd", "ÉtÉ", "x"], ["×ab", "cd"], ["z" * 1_000_000]]
    assert spark.createDataFrame([("abc abcdef ab",)], "text string").select(letter_runs(F.col("text"), 3)).first()[0] == ["abc", "abcdef"]


def test_variants_equal_comparing_all_pairs(spark):
    rng = random.Random(8)
    for alphabet, letters, ratio in (("ab", 1, 2), ("abcdéÿ\U0001d4b3", 3, 3), ("etaoinshr", 4, 10)):
        base = ["".join(rng.choices(alphabet, k=rng.randint(1, 9))) for _ in range(60)]
        words = [None, None, "", ""]
        for word in base:
            words += [word] * rng.choice([1, 2, 5, 30, 300])
            for _ in range(6):
                at, new = rng.randrange(len(word) + 1), rng.choice(alphabet)
                changed = word[:at] + rng.choice([new, "", new + new]) + word[at + rng.randint(0, 1) :]
                words += [changed] * rng.choice([1, 2, 3, 25])
        rng.shuffle(words)
        got = group_variants(spark.createDataFrame([(w, 1) for w in words], "word string, n int"), letters=letters, least=2, ratio=ratio)
        assert {r.word: tuple(r)[1:] for r in got.collect()} == grouped(words, letters, 2, ratio)


def test_long_words_and_no_words(spark):
    long = "ab" * 20_000
    rows = spark.createDataFrame([(w,) for w in [long] * 20 + [long[:777] + long[778:]] * 2 + ["c"] * 3], "word string")
    got = {r.word: r for r in group_variants(rows, letters=1).collect()}
    assert got[long[:777] + long[778:]].root == long and got["c"].form is None and len(got) == 3
    assert group_variants(rows.limit(0)).count() == 0
