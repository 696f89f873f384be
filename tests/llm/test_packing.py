import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from meteoflow.llm.packing import attention_cost, balance, pack_documents
from meteoflow.llm.tokens import ByteBpe

TEXTS = ["", " ", "a", "word  two\n\n three ", "x \n y\t z", "é ü  w don't 12 345", "tail ", " <|endoftext|> b<|endoftext|>", "naïve 🙂🙂 text 日本語 の"]


def test_ids_equal_the_tokenizer():
    folder = os.environ["TOKENIZER_DIR"]
    reference = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    bpe = ByteBpe(open(f"{folder}/byte_bpe_50k.tiktoken", "rb").read())
    for text in [*TEXTS, " ".join(TEXTS), "\n".join(TEXTS)]:
        assert np.frombuffer(bpe.encode(text), "<u4").tolist() == reference.encode(text, add_special_tokens=False).ids, text


def test_costs_are_balanced():
    rng = np.random.default_rng(3)
    lengths = rng.integers(1, 900, 4000).tolist()
    count = sum(lengths) // 2048
    costs, used = defaultdict(float), defaultdict(int)
    for _, _, length, sequence, offset in balance(lengths, [2048] * count):
        assert offset == used[sequence]
        used[sequence] += length
        costs[sequence] += attention_cost(length)
    assert set(used.values()) == {2048} and len(used) == count
    assert max(costs.values()) < 1.05 * min(costs.values())


@pytest.mark.parametrize("parts", [1, 5])
def test_round_trip(spark, parts):
    texts = [*TEXTS, None, "long " * 30000, *(f"text {i} " * (i % 70) for i in range(400))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, offset string").repartition(parts)
    rows = pack_documents(docs).collect()
    bpe = ByteBpe(open(os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.tiktoken", "rb").read())
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.tokens) == 4 * r.length > 0
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text in enumerate(texts):
        own = sorted(pieces[i], key=lambda r: r.start)
        whole = b"".join(r.tokens for r in own)
        assert whole == bpe.encode(text or "") + b"\x01\0\0\0"
        assert [r.start for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist()
        assert {r.doc_tokens for r in own} == {len(whole) // 4}
    short = 0
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist()
        size = sum(r.length for r in own)
        assert size <= 2048 and size & (size - 1) == 0
        short += size < 2048
    assert short <= 11 * parts


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
