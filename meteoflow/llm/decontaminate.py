"""Benchmark decontamination: find test phrases in training texts and cut them out.

Each slice of a task's texts becomes a shard with an FM-index of its own, which is
searched for all phrases of the benchmark at once. Texts are never shuffled, and a
phrase that a third of all texts hold costs no more than its occurrences.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from meteoflow.llm.fm_index import FMIndex
from meteoflow.llm.textbatch import LOWER, byte_table, find_words, hash_words, text_slices
from meteoflow.sources.scratch import materialize

#: A word is a run of ASCII digits, letters and all characters beyond ASCII.
WORD = byte_table((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
#: Texts indexed together, in bytes.
SHARD_BYTES = 4 << 20
#: Benchmark text searched for in one pass over the corpus, in bytes. A larger
#: benchmark takes several passes, one after the other, so that neither a task nor
#: the driver holds more than this.
BLOCK_BYTES = 4 << 20

HITS = "n_words long, n_hit long, spans array<struct<start:long,stop:long>>, items array<string>"
_SPAN = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
_SPANS = pa.struct([("spans", pa.list_(_SPAN)), ("items", pa.list_(pa.string()))])


class Phrases(NamedTuple):
    """All windows of a block of items, as rows of word numbers aligned to the right."""

    vocabulary: np.ndarray
    windows: np.ndarray
    lengths: np.ndarray
    owners: np.ndarray
    names: list[str | None]


def phrases(names: list[str | None], texts: list[str | None], width: int) -> Phrases:
    """Windows of `width` consecutive words; a shorter text is one window."""
    runs, owners = [], []
    at = 0
    for part in text_slices(pa.array(texts, pa.string())):
        data = LOWER[part.data]
        found = find_words(data, part.bounds, WORD)
        hashes = hash_words(data, found)
        for first, last in zip(found.bounds[:-1], found.bounds[1:]):
            for start in range(first, max(last - width, first) + 1 if last > first else first):
                runs.append(hashes[start : min(start + width, last)])
                owners.append(at)
            at += 1
    lengths = np.array([len(run) for run in runs], dtype=np.int64)
    vocabulary = np.unique(np.concatenate(runs)) if runs else np.zeros(0, np.uint64)
    windows = np.zeros((len(runs), width), dtype=np.int64)
    for row, run in zip(windows, runs):
        row[width - len(run) :] = 1 + np.searchsorted(vocabulary, run)
    return Phrases(vocabulary, windows, lengths, np.array(owners, dtype=np.int64), names)


def _occurrences(words: np.ndarray, bounds: np.ndarray, sought: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """(window, word position) of every occurrence in one shard of hashed words.

    Only runs of benchmark words that are long enough to hold a window are indexed.
    """
    none = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    if not len(sought.vocabulary) or not len(words):
        return none
    near = np.minimum(np.searchsorted(sought.vocabulary, words), len(sought.vocabulary) - 1)
    known = sought.vocabulary[near] == words
    runs = find_words(known.view(np.uint8), bounds, byte_table((1, 1)))
    long = runs.stops - runs.starts >= sought.lengths.min()
    starts, lengths = runs.starts[long], (runs.stops - runs.starts)[long]
    if not len(starts):
        return none
    ends = np.cumsum(lengths + 1)
    shift = np.repeat(starts - (ends - lengths - 1), lengths + 1)
    place = np.arange(ends[-1]) + shift
    symbols = np.append(near + 1, 0)[place]
    symbols[ends - 1] = 0
    window, at = FMIndex(symbols).search(sought.windows, sought.lengths)
    return window, place[at]


def _scan(sought: Phrases):
    """What each text holds of the phrases, added to what earlier blocks have found in it."""

    @F.arrow_udf(HITS)
    def scan(texts: pa.Array, before: pa.Array) -> pa.Array:
        parts = [_scan_shard(part, before, sought) for part in text_slices(texts, SHARD_BYTES)]
        return pa.concat_arrays(parts) if parts else pa.array([], before.type)

    return scan


def _cut(sought: Phrases):
    """Each text without the phrases, found and cut in one step."""

    @F.arrow_udf(StringType())
    def cut(texts: pa.Array) -> pa.Array:
        none = pa.nulls(len(texts), _SPANS)
        parts = [_without(texts.slice(part.first, part.size), _scan_shard(part, none, sought).field("spans")) for part in text_slices(texts, SHARD_BYTES)]
        return pa.concat_arrays(parts) if parts else texts

    return cut


def _scan_shard(part, before: pa.Array, sought: Phrases) -> pa.Array:
    data = LOWER[part.data]
    words = find_words(data, part.bounds, WORD)
    window, at = _occurrences(hash_words(data, words), words.bounds, sought)
    count = len(words.starts)
    edges = np.bincount(at, minlength=count + 1) - np.bincount(at + sought.lengths[window], minlength=count + 1)

    texts = np.searchsorted(words.bounds, at, side="right") - 1
    names: list[set] = [set() for _ in range(part.size)]
    for text, owner in np.unique(np.stack((texts, sought.owners[window]), axis=1), axis=0) if len(at) else ():
        if sought.names[owner] is not None:
            names[text].add(sought.names[owner])
    for i, earlier in enumerate(before.slice(part.first, part.size).to_pylist()):
        if earlier:
            names[i].update(earlier["items"])
            for span in earlier["spans"]:
                edges[np.searchsorted(words.starts, part.bounds[i] + span["start"])] += 1
                edges[np.searchsorted(words.starts, part.bounds[i] + span["stop"])] -= 1

    covered = (np.cumsum(edges[:count]) > 0).astype(np.uint8)
    runs = find_words(covered, words.bounds, byte_table((1, 1)))
    base = np.repeat(part.bounds[:-1], np.diff(runs.bounds))
    spans = pa.StructArray.from_arrays([words.starts[runs.starts] - base, words.stops[runs.stops - 1] - base], fields=list(_SPAN))
    hits = np.concatenate(([0], np.cumsum(covered, dtype=np.int64)))
    return pa.StructArray.from_arrays(
        [
            pa.array(np.diff(words.bounds), pa.int64()),
            pa.array(np.diff(hits[words.bounds]), pa.int64()),
            pa.ListArray.from_arrays(pa.array(runs.bounds, pa.int32()), spans),
            pa.array([sorted(x) for x in names], pa.list_(pa.string())),
        ],
        names=["n_words", "n_hit", "spans", "items"],
    )


def _blocks(benchmark: DataFrame, item: str, text: str, width: int, block_bytes: int) -> Iterator[tuple[Phrases, bool]]:
    """The phrases of the benchmark, a block at a time, and whether it is the last."""
    items = benchmark.select(F.col(item).cast("string").alias("name"), F.col(text).alias("phrase")).where("phrase is not null").distinct()
    total = items.agg(F.sum(F.octet_length("phrase"))).first()[0] or 0
    blocks = max(1, math.ceil(total / block_bytes))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("name", "phrase"), F.lit(blocks)) == block).collect()
        yield phrases([r.name for r in rows], [r.phrase for r in rows], width), block == blocks - 1


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, *, text: str = "text", item: str = "item_id", item_text: str = "text", width: int = 10, into: str = "contamination", block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """The rows of `docs` with a column `into` that says which benchmark phrases they hold.

    Words are compared in lower case (A-Z). A phrase is any `width` consecutive
    words of a benchmark text, or all words of a shorter one. The new column has
    the text's number of words, how many lie in an occurrence of a phrase, the
    merged occurrences as byte ranges of the UTF-8 text, and the sorted ids of the
    items found. It replaces a column of the same name; all others stay.

    A NULL or empty text has no words and no hits. Benchmark rows without words
    are never found; repeated rows count once; an item whose id is NULL marks
    words but isn't listed. An empty benchmark finds nothing.
    """
    found = docs.withColumn(into, F.lit(None).cast(f"struct<{HITS}>"))
    for sought, last in _blocks(benchmark, item, item_text, width, block_bytes):
        found = found.withColumn(into, _scan(sought)(F.col(text), F.col(into)))
        if not last:
            found = materialize(found, "contamination")
    return found


def remove_contamination(docs: DataFrame, benchmark: DataFrame, *, text: str = "text", item: str = "item_id", item_text: str = "text", width: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The rows of `docs` with texts that lack the benchmark phrases `find_contamination` finds; NULL stays NULL."""
    blocks = _blocks(benchmark, item, item_text, width, block_bytes)
    sought, only = next(blocks)
    if only:
        return docs.withColumn(text, _cut(sought)(F.col(text)))
    # A phrase may reach into one of another block, so all are found before any is cut.
    into = "_".join(["found", *docs.columns])  # longer than any other name
    found = find_contamination(docs, benchmark, text=text, item=item, item_text=item_text, width=width, into=into, block_bytes=block_bytes)
    return found.withColumn(text, cut_spans(F.col(text), F.col(into)["spans"])).select(*docs.columns)


def _without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    kept = []
    for text, cuts in zip(texts, spans):
        if not text.is_valid or not cuts.is_valid or not len(cuts):
            kept.append(text.as_py())
            continue
        data, pieces, at = text.as_buffer().to_pybytes(), [], 0
        for cut in cuts.as_py():
            pieces.append(data[at : cut["start"]])
            at = cut["stop"]
        kept.append(b"".join([*pieces, data[at:]]).decode("utf-8", "ignore"))
    return pa.array(kept, pa.string())


@F.arrow_udf(StringType())
def cut_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Each text without the given byte ranges, which are in order and don't overlap."""
    return _without(texts, spans)
