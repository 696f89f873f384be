"""Language identification by known words, with character n-grams for the rest.

A word that the training texts hold scores by its log frequency in each language.
An unseen one is read letter by letter: each place takes the longest n-gram ending
there that is known, and scores by how often that n-gram occurs in each language.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoflow.llm.textbatch import LOWER, Words, byte_table, find_words, hash_words, text_slices

#: Labelled texts of each language that the model learns from, at most.
SAMPLE = 1500
#: Shares of a language that are cut to that number apart from each other.
SHARES = 256
#: Longest n-gram of an unseen word, in bytes.
LONGEST = 5
UNDETERMINED = "und"

_LETTERS = byte_table((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


class LogFrequencies(NamedTuple):
    """Sorted hashes, and a row of log frequencies by language for each; the last row is for all others."""

    keys: np.ndarray
    logs: np.ndarray

    def rows(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The row number of each hash, and whether it is known."""
        if not len(self.keys):
            return np.zeros(len(hashes), dtype=np.int64), np.zeros(len(hashes), dtype=bool)
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        known = self.keys[at] == hashes
        return np.where(known, at, len(self.keys)), known


class LanguageModel(NamedTuple):
    languages: list[str]
    words: LogFrequencies
    grams: list[LogFrequencies]


def _lower(data: np.ndarray) -> np.ndarray:
    """ASCII and Latin-1 capitals in lower case."""
    data = LOWER[data]
    after = np.flatnonzero(data[:-1] == 0xC3) + 1
    data[after[(data[after] >= 0x80) & (data[after] <= 0x9E) & (data[after] != 0x97)]] += 0x20
    return data


def _ends(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Every byte position of every word, the one behind it included, and its word's number."""
    lengths = words.stops - words.starts + 1
    owner = np.repeat(np.arange(len(lengths)), lengths)
    return np.arange(len(owner)) + np.repeat(words.starts - np.cumsum(lengths) + lengths, lengths), owner


def _gram_codes(data: np.ndarray, words: Words, size: int, at: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """The `size` bytes up to each position; bytes before and behind the word read as 1."""
    codes = np.full(len(at), size, dtype=np.uint64)
    for back in range(size - 1, -1, -1):
        place = at - back
        inside = (place >= words.starts[owner]) & (place < words.stops[owner])
        codes = codes << np.uint64(8) | np.where(inside, data[np.clip(place, 0, len(data) - 1)], 1).astype(np.uint64)
    return codes


class _Counts:
    """How often each hash occurs in each language, added up slice by slice."""

    def __init__(self, languages: int) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.seen = np.zeros((0, languages), np.int64)

    def add(self, hashes: np.ndarray, language: np.ndarray) -> None:
        languages = self.seen.shape[1]
        fresh, row = np.unique(hashes, return_inverse=True)
        counts = np.bincount(row * languages + language, minlength=len(fresh) * languages).reshape(-1, languages)
        keys = np.union1d(self.keys, fresh)
        seen = np.zeros((len(keys), languages), np.int64)
        seen[np.searchsorted(keys, self.keys)] = self.seen
        seen[np.searchsorted(keys, fresh)] += counts
        self.keys, self.seen = keys, seen

    def frequencies(self, least: int) -> LogFrequencies:
        """Smoothed log frequencies of all hashes that occur at least `least` times."""
        kept = self.seen.sum(axis=1) >= least
        total, rest = self.seen.sum(axis=0), self.seen[~kept].sum(axis=0)
        logs = np.log((np.vstack((self.seen[kept], np.zeros(len(total)))) + 0.1) / (total + 1.0))
        # Unseen ones together are as likely as all those seen too seldom to be kept.
        logs[-1] = np.log((rest + 1.0) / (total + 2.0))
        return LogFrequencies(self.keys[kept], logs.astype(np.float32))


def train_language_model(texts: list[str], labels: list[str]) -> LanguageModel:
    """Learn from whole texts and their languages. Without any text nothing can be told."""
    languages = sorted(set(labels))
    known = _Counts(max(1, len(languages)))
    grams = [_Counts(max(1, len(languages))) for _ in range(LONGEST)]
    for part in text_slices(pa.array(texts, pa.string())):
        data = _lower(part.data)
        words = find_words(data, part.bounds, _LETTERS)
        if not len(words.starts):
            continue
        own = np.array([languages.index(x) for x in labels[part.first : part.first + part.size]])
        language = np.repeat(own, np.diff(words.bounds))
        hashes = hash_words(data, words)
        known.add(hashes, language)
        # Each different word counts once for its n-grams, as unseen words are mostly rare ones.
        _, first = np.unique(hashes, return_index=True)
        rare = Words(words.starts[first], words.stops[first], words.bounds)
        at, owner = _ends(rare)
        for size, counts in enumerate(grams, 1):
            counts.add(_gram_codes(data, rare, size, at, owner), language[first][owner])
    return LanguageModel(languages, known.frequencies(2), [counts.frequencies(3) for counts in grams])


def _unseen_words(data: np.ndarray, words: Words, grams: list[LogFrequencies]) -> np.ndarray:
    """Log likelihood of each word by language, from the longest known n-grams."""
    at, owner = _ends(words)
    logs = np.tile(grams[0].logs[-1], (len(at), 1))
    open_ = np.arange(len(at))
    for size in range(LONGEST, 0, -1):
        row, known = grams[size - 1].rows(_gram_codes(data, words, size, at[open_], owner[open_]))
        logs[open_[known]] = grams[size - 1].logs[row[known]]
        open_ = open_[~known]
    firsts = np.concatenate(([0], np.cumsum(words.stops - words.starts + 1)[:-1]))
    return np.add.reduceat(logs, firsts, axis=0)


def _identify(part, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Number and chance of each text's most likely language; -1 for a text without a letter."""
    data = _lower(part.data)
    words = find_words(data, part.bounds, _LETTERS)
    hashes = hash_words(data, words)
    row, known = model.words.rows(hashes)
    logs = model.words.logs[row]
    unseen = np.flatnonzero(~known)
    if len(unseen):
        _, first, again = np.unique(hashes[unseen], return_index=True, return_inverse=True)
        different = Words(words.starts[unseen[first]], words.stops[unseen[first]], words.bounds)
        logs[unseen] += _unseen_words(data, different, model.grams)[again]
    total = np.vstack((np.zeros(logs.shape[1]), np.cumsum(logs, axis=0, dtype=np.float64)))[words.bounds]
    total = np.diff(total, axis=0)
    best = total.argmax(axis=1)
    chance = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
    for i in np.flatnonzero(~_has_ascii_letter(part)):
        if not any(map(str.isalpha, part.data[part.bounds[i] : part.bounds[i + 1]].tobytes().decode())):
            best[i], chance[i] = -1, 0.0
    return best, chance


def _has_ascii_letter(part) -> np.ndarray:
    before = np.concatenate(([0], np.cumsum(byte_table((0x41, 0x5A), (0x61, 0x7A))[part.data])))
    return np.diff(before[part.bounds]) > 0


def labelled_texts(docs: DataFrame, *, id: str, text: str, language: str, most: int = SAMPLE) -> tuple[list[str], list[str]]:
    """Up to `most` whole texts of each language, chosen by a hash of their ids."""
    labelled = docs.where(F.col(language).isNotNull() & F.col(text).isNotNull() & F.col(id).isNotNull())
    chosen = labelled.select(id, language, F.xxhash64(id).alias("_hash"))
    # The first ones of each share of a language, then those of all shares: no task reads a whole language.
    for share in ([F.pmod(F.col("_hash"), F.lit(SHARES))], []):
        order = Window.partitionBy(language, *share).orderBy("_hash", id)
        chosen = chosen.withColumn("_row", F.row_number().over(order)).where(F.col("_row") <= most)
    chosen = chosen.select(id).distinct()
    rows = labelled.select(id, text, language).join(F.broadcast(chosen), id).collect()
    rows.sort(key=lambda row: (row[id], row[language], row[text]))
    return [row[text] for row in rows], [row[language] for row in rows]


def identify_language(docs: DataFrame, model: LanguageModel, *, text: str = "text", into: str = "language") -> DataFrame:
    """The rows of `docs` with each whole text's language and the chance of it in struct column `into`.

    `und` with chance 0 stands for a text that is NULL, empty or without any
    letter, and for all texts if the model knows no language. Equally likely
    languages go to the first by name. A column of the same name is replaced.
    """
    names = np.array([*model.languages, UNDETERMINED], dtype=object)

    @F.arrow_udf("language string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        found = [_identify(part, model) if model.languages else (np.full(part.size, -1), np.zeros(part.size)) for part in text_slices(texts)]
        best = np.concatenate([x[0] for x in found]) if found else np.zeros(0, int)
        chance = np.concatenate([x[1] for x in found]) if found else np.zeros(0)
        return pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(chance)], names=["language", "score"])

    return docs.withColumn(into, identify(F.col(text)))
