"""Grouping of spelling variants: words one edit apart, the rarer under the more common.

Comparing all words would take their square. Instead every letter becomes one of a
few symbols, and each reduced word is looked for in the one-edit neighbourhoods of all
others. Over so few symbols a whole neighbourhood is small. Pairs that meet are then
compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log2, log10

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflow.llm.textbatch import mix
from meteoflow.sources.scratch import materialize

#: Symbols times letters that are worked on together.
_ROOM = 1 << 22
_BASE = 0x9E3779B97F4A7C15


def letter_runs(text: Column, least: int = 1) -> Column:
    """The maximal runs of `least` or more Latin letters, with A-Z in lower case; none for NULL."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    runs = F.regexp_extract_all(F.translate(text, upper, upper.lower()), F.lit(rf"[a-zÀ-ÿ]{{{least},}}+"), F.lit(0))
    return F.coalesce(runs, F.array().cast("array<string>"))


def _neighbours(symbols: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of reduced words of one length, and the keys of their neighbours (0: none).

    Two neighbours need to meet from one side only. So a neighbourhood is given without
    longer words, and without those that have a smaller symbol in some place; the
    words in that part have this one as their neighbour.
    """
    rows, length = symbols.shape
    powers = np.ones(length + 1, dtype=np.uint64)
    np.multiply.accumulate(np.full(length, _BASE, dtype=np.uint64), out=powers[1:])
    value = (symbols + np.uint64(1)) * powers[:length]
    before = np.zeros((rows, length + 1), dtype=np.uint64)
    np.cumsum(value, axis=1, out=before[:, 1:])
    whole = before[:, -1:]
    # Without letter i, all behind it move down by one power. Of equal neighbours only the first counts.
    shifted = np.zeros((rows, length), dtype=np.uint64)
    shifted[:, :-1] = (symbols[:, 1:] + np.uint64(1)) * powers[: length - 1]
    behind = shifted[:, ::-1].cumsum(axis=1, dtype=np.uint64)[:, ::-1]
    shorter = mix(before[:, :-1] + behind + np.uint64(length - 1))
    shorter[:, 1:][symbols[:, 1:] == symbols[:, :-1]] = 0
    found = [mix(whole + np.uint64(length)), shorter]
    for more in range(1, count):
        other = mix(whole + np.uint64(more) * powers[:length] + np.uint64(length))
        other[symbols + np.uint64(more) >= count] = 0
        found.append(other)
    return found[0][:, 0], np.concatenate(found, axis=1)


def _reduce(count: int):
    """Each word with the key of its reduced form and those of its neighbours."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("word").to_pylist()
            letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype="<u4")
            lengths = np.array([len(word) for word in words], dtype=np.int64)
            starts = np.cumsum(lengths) - lengths
            for length in np.unique(lengths):
                own = np.flatnonzero(lengths == length)
                step = max(1, _ROOM // (int(length) * count))
                for part in np.split(own, range(step, len(own), step)):
                    symbols = (letters[starts[part][:, None] + np.arange(length)] % count).astype(np.uint64)
                    keys, near = _neighbours(symbols, count)
                    real = near != 0
                    ends = np.concatenate(([0], np.cumsum(real.sum(axis=1))))
                    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(near[real].view(np.int64)))
                    yield pa.RecordBatch.from_arrays([*batch.take(pa.array(part)).columns, pa.array(keys.view(np.int64)), lists], names=["word", "n", "key", "near"])

    return run


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of different words (columns `word` and `n`) that are one inserted, deleted or replaced letter apart.

    Each pair comes once, as word, n, other, other_n. Words are distinct, not NULL
    and not empty. The number of symbols grows with the words, so that few
    different words share a reduced form at any size.
    """
    sizes = words.groupBy(F.length("word").alias("length")).count()
    count = sizes.agg(F.max(F.ceil(F.pow("count", 1 / F.col("length"))))).first()[0]
    reduced = materialize(words.select("word", "n").mapInArrow(_reduce(min(64, max(4, int(count or 0)))), "word string, n long, key long, near array<long>"), "reduced-words")
    sought = reduced.select("word", "n", F.col("key").alias("own"), F.explode("near").alias("key"))
    other = reduced.select("key", F.col("word").alias("other"), F.col("n").alias("other_n"))
    # Words of one reduced form meet from both sides.
    met = sought.join(other, "key").where((F.col("own") != F.col("key")) | (F.col("word") < F.col("other")))
    return met.where(F.levenshtein("word", "other", 1) == 1).select("word", "n", "other", "other_n")


def group_variants(found: DataFrame, *, word: str = "word", letters: int = 7, least: int = 2, ratio: int = 10) -> DataFrame:
    """Each word with the more common word that it is a variant of.

    `found` has one row for each occurrence of a word. Words of at least `letters`
    letters that occur at least `least` times are compared. For each the result has
    `word`, its count `n`, the number `n_near` of words one letter apart, and as `form`
    the most common of them, with its count `form_n`, if that is at least `ratio`
    (2 or more) times as common; of equally common ones the first by code point. `root` is
    the last word reached by going from form to form, or the word itself.

    NULL isn't a word. Equal words are counted before they are shuffled, so a word
    may make up any share of the rows.
    """
    words = found.select(F.col(word).alias("word")).where(F.length("word") >= max(1, letters))
    words = materialize(words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least), "words")
    sides = F.array(F.struct("word", "n", "other", "other_n"), F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")))
    pairs = near_words(words).select(F.inline(sides))
    common = F.when(F.col("other_n") >= ratio * F.col("n"), F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("form")))
    near = materialize(pairs.groupBy("word").agg(F.count("*").alias("n_near"), F.min(common).alias("best")), "near-words")

    # Each form is `ratio` times as common as the word before, which bounds the way to the root; it halves with each step.
    forms = near.where("best is not null").select("word", F.col("best.form").alias("root"))
    most = words.agg(F.max("n")).first()[0] or 1
    roots = forms
    for _ in range(ceil(log2(max(2.0, 1 + log10(most) / log10(ratio))))):
        after = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(roots.join(after, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return words.join(near, "word", "left").join(roots, "word", "left").select(
        "word",
        F.col("best.form").alias("form"),
        F.coalesce("root", "word").alias("root"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        (-F.col("best.less")).alias("form_n"),
    )
