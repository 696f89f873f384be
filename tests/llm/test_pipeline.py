"""The corpus pipeline over made-up documents; the insult is invented for the test."""

import random

import corpus_pipeline


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, scratch):
    rng = random.Random(10)
    words = ["".join(rng.choices("aeiourstlnm", k=rng.randint(2, 8))) for _ in range(3000)]
    say = lambda n: " ".join(rng.choices(words, k=n))
    phrase, footer = say(14), "Shared footer of this source"
    texts = {i: f"{say(60)}\n{say(40)}" for i in range(240)}
    toxic, leaked, footed = range(0, 60), range(100, 104), range(60, 100)
    texts |= {i: texts[i].replace(" ", " blarghead ", 1) for i in toxic}
    texts |= {i: f"{texts[i]} {phrase} {say(5)}" for i in leaked}
    texts |= {i: f"{texts[i]}\n{footer}" for i in footed}
    texts |= {300: texts[120], 301: texts[121] + " " + say(2), 302: None, 303: "", 304: None}
    # `_lines` and `contamination` are names that stages use themselves.
    rows = [(i, text, "en", "s" if i % 2 else "t", None if text is None else len(text), "mine", 7) for i, text in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, contamination string, kept int")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([("q1", phrase), ("q2", None)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")

    left = {"documents": docs}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == left["documents"].columns
        docs = left[name] = corpus_pipeline.materialize(docs, name)
    found = {name: {r.doc_id: r.text for r in frame.collect()} for name, frame in left.items()}
    assert set(texts) - set(found["toxicity"]) == set(toxic)
    assert found["line_dedup"].keys() == found["toxicity"].keys()
    assert all(found["line_dedup"][i] == "\n".join(texts[i].split("\n")[:2]) for i in footed)
    assert found["line_dedup"].keys() - found["near_dedup"].keys() == {300, 301}
    assert all(phrase not in (found["decontamination"][i] or "") for i in leaked)
    assert {i for i, text in found["decontamination"].items() if text != found["near_dedup"][i]} == set(leaked)

    pieces = corpus_pipeline.run(spark, scratch).collect()
    assert {p.doc_id for p in pieces} == found["decontamination"].keys()
    for i in found["decontamination"]:
        own = [p for p in pieces if p.doc_id == i]
        assert sum(p.length for p in own) == own[0].doc_tokens
