import random
import re

import pytest

from meteoflow.llm.decontaminate import cut_spans, find_contamination, remove_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def expected(text, items, width):
    """Every window of every item looked up at every word of the text."""
    words, hit, names = WORD.findall(lower(text)), set(), set()
    for name, phrase in items:
        own = WORD.findall(lower(phrase))
        windows = {tuple(own[i : i + width]) for i in range(max(1, len(own) - width + 1))} if own else set()
        for window in windows:
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i : i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    names.add(str(name))
    return len(words), len(hit), sorted(names)


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_matches_a_plain_search(spark, block_bytes):
    rng = random.Random(5)
    say = lambda n: " ".join(rng.choice(["a", "b", "É", "d9"]) for _ in range(n))
    items = [(i, say(rng.choice([2, 3, 7, 9]))) for i in range(8)] + [(90, "..."), (91, None), (0, "x Y z"), (11, "x y Z")]
    texts = [say(rng.choice([0, 1, 5, 60, 400])) for _ in range(60)] + [None, "", "...", "X-y,z", "x y", "zx\x00y z x y z"]
    texts += [texts[3]] * 3
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(items + items[:3], "item_id long, text string")
    got = {r.doc_id: r.contamination for r in find_contamination(docs, bench, width=4, block_bytes=block_bytes).collect()}
    for i, text in enumerate(texts):
        assert (got[i].n_words, got[i].n_hit, got[i].items) == expected(text, items, 4), text
    rest = {r.doc_id: r.text for r in remove_contamination(docs, bench, width=4, block_bytes=block_bytes).collect()}
    for i, text in enumerate(texts):
        kept = (text or "").encode()
        for span in reversed(got[i].spans):
            kept = kept[: span.start] + kept[span.stop :]
        assert rest[i] == (None if text is None else kept.decode())


def test_long_text_and_removal(spark):
    phrase = " ".join(f"word{i}" for i in range(12))
    text = "é start " * 30000 + phrase.upper() + " stop. " + "end " * 30000
    docs = spark.createDataFrame([(1, text, "kept"), (2, "nothing here", None), (3, None, None)], "doc_id long, text string, contamination string")
    bench = spark.createDataFrame([("q", phrase)], "item_id string, text string")
    found = find_contamination(docs, bench)
    rows = {r.doc_id: r for r in found.select("doc_id", "contamination", cut_spans("text", "contamination.spans").alias("rest")).collect()}
    assert rows[1].contamination.n_hit == 12 and rows[1].contamination.items == ["q"]
    assert rows[1].rest == "é start " * 30000 + " stop. " + "end " * 30000
    assert rows[2].rest == "nothing here" and rows[3].rest is None


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_contamination(docs, none).first().contamination.n_hit == 0
    assert find_contamination(docs.limit(0), none).count() == 0
