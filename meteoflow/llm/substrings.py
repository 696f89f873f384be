"""Exact removal of byte strings that an earlier document already has.

Sorting every suffix of a corpus would move each text many times over. Instead each
window of LENGTH bytes is assigned to an anchor inside it, chosen by content alone,
so equal windows have equal anchors. Only windows around anchors that occur in
several documents can repeat. Where all of them have the same text around an anchor,
its digest tells so; where texts differ, their windows are sorted, group by group,
and equal neighbours go to the first document that has them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StructType

from meteoflow.llm.suffix_sort import sort_windows
from meteoflow.llm.textbatch import TextSlice, mix, text_slices, weights
from meteoflow.sources.scratch import materialize

#: Length of the strings that are compared, and of the anchors inside them.
LENGTH, GRAM = 50, 24
#: Anchor places in a window.
SPREAD = LENGTH - GRAM + 1
#: Texts in bytes whose anchors are compared by one task at a time.
BUCKET_BYTES = 16 << 20
#: Different stretches around one anchor that are sorted by one task. Those of more
#: crowded anchors, such as the edges of a passage that many documents share, are
#: dealt to tasks window by window.
CROWD = 2_000

_LAST = np.uint64(2**64 - 1)
_RANGES = ArrayType(StructType().add("start", "long").add("stop", "long"))
#: A stretch of text in one number: its start times this, plus its length.
_ROOM = 128


def _gram_hashes(part: TextSlice) -> np.ndarray:
    """A hash of the GRAM bytes from each position; the largest value where a text has fewer left."""
    base = 0x9E3779B97F4A7C15
    power = lambda exponent: np.uint64(pow(base, exponent, 1 << 64))
    joined = lambda left, right, size: left[: len(right) - size] * power(size) + right[size:]
    single = part.data.astype(np.uint64) + np.uint64(1)
    two = joined(single, single, 1)
    four = joined(two, two, 2)
    eight = joined(four, four, 4)
    sixteen = joined(eight, eight, 8)
    whole = mix(sixteen[:-8] * power(8) + eight[16:])
    hashes = np.full(len(part.data), _LAST)
    hashes[: len(whole)] = whole
    short = part.bounds[1:, None] - np.arange(1, GRAM)
    hashes[short[short >= part.bounds[:-1, None]]] = _LAST
    return hashes


def _over(values: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """`choose` over every `width` consecutive values."""
    size = 1
    while 2 * size <= width:
        values, size = choose(values[:-size], values[size:]), 2 * size
    return choose(values[: len(values) - (width - size)], values[width - size :])


class Anchors(NamedTuple):
    """Anchors of a slice, each with the stretch of text that its windows cover."""

    hashes: np.ndarray
    digests: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


def _anchors(part: TextSlice) -> Anchors:
    """All anchors in order; starts count from that of the text."""
    size = len(part.data)
    if size < LENGTH:
        return Anchors(*(np.zeros(0, kind) for kind in (np.uint64, np.uint64, np.int64, np.int64, np.int64)))
    hashes = _gram_hashes(part)
    least = np.zeros(size, dtype=np.uint64)
    least[: size - SPREAD + 1] = _over(hashes, SPREAD, np.minimum)
    lengths = np.diff(part.bounds)
    left = np.repeat(part.bounds[1:], lengths) - np.arange(size)
    least[left < LENGTH] = 0
    chosen = _over(np.concatenate((np.zeros(SPREAD - 1, np.uint64), least)), SPREAD, np.maximum) == hashes
    at = np.flatnonzero(chosen)
    # The windows of an anchor are neighbours: part of a run of windows with the same hash.
    opens = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    run = np.searchsorted(opens, at, side="right") - 1
    wrong = np.flatnonzero(least[opens[run]] != hashes[at])
    while len(wrong):
        run[wrong] -= 1
        wrong = wrong[least[opens[run[wrong]]] != hashes[at[wrong]]]
    first = np.maximum(opens[run], at - SPREAD + 1)
    stop = np.minimum(np.append(opens[1:], size)[run] - 1, at) + LENGTH
    # Four grams from both ends cover the longest stretch.
    digests = (stop - first).astype(np.uint64)
    for place, factor in zip((first, first + GRAM, stop - 2 * GRAM, stop - GRAM), weights(4)):
        digests = mix(digests * factor + hashes[place])
    owners = np.searchsorted(part.bounds, at, side="right") - 1
    return Anchors(hashes[at], digests, owners, first - part.bounds[owners], stop - first)


def _planes(values: np.ndarray, size: int) -> bytes:
    """The `size` low bytes of each value, all first bytes before all second ones, which compresses well."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :size].T.tobytes()


def _values(planes: list[bytes], size: int) -> np.ndarray:
    """The values of several packs in a row."""
    whole = np.zeros((sum(map(len, planes)) // size, 8), dtype=np.uint8)
    done = 0
    for plane in planes:
        count = len(plane) // size
        whole[done : done + count, :size] = np.frombuffer(plane, np.uint8).reshape(size, count).T
        done += count
    return whole.view("<u8").ravel()


def _compared_anchors(docs: DataFrame, buckets: int) -> DataFrame:
    """What the anchors that several documents share say about the text around them.

    A row is a stretch of a document: id and span. Without an anchor, an earlier
    document has the same stretch. With one, this document is the first to have it,
    and others have different text around that anchor; `crowded` tells of many.

    Anchors travel in packed arrays, one for each slice of texts and bucket of hashes.
    Four bytes of an anchor's hash, its bucket and five bytes of the digest tell
    stretches apart.
    """
    kind = docs.schema["id"].dataType.simpleString()

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                found = _anchors(part)
                bucket = found.hashes % np.uint64(buckets)
                order = np.argsort(bucket.astype(np.uint16) if buckets < 1 << 16 else bucket, kind="stable")
                bucket, owners = bucket[order], found.owners[order]
                keys, digests, starts, lengths = (found.hashes // np.uint64(buckets))[order], found.digests[order], found.starts[order], found.lengths[order]
                cuts = np.append(np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])), len(order)) if len(order) else np.zeros(1, np.int64)
                rows = [slice(a, b) for a, b in zip(cuts[:-1], cuts[1:])]
                fresh = np.append(True, (owners[1:] != owners[:-1]) | (bucket[1:] != bucket[:-1]))[: len(order)]
                firsts = np.flatnonzero(fresh)
                ids = batch.column("id").slice(part.first, part.size).take(pa.array(owners[firsts]))
                counts = np.diff(np.append(firsts, len(order)))
                bounds = pa.array(np.searchsorted(firsts, cuts), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(bucket[cuts[:-1]].astype(np.int64)),
                        pa.ListArray.from_arrays(bounds, ids),
                        pa.array([_planes(counts[a:b], 4) for a, b in zip(bounds.to_numpy()[:-1], bounds.to_numpy()[1:])], pa.binary()),
                        pa.array([_planes(keys[x], 4) for x in rows], pa.binary()),
                        pa.array([_planes(digests[x], 5) for x in rows], pa.binary()),
                        pa.array([_planes(starts[x] * _ROOM + lengths[x], 5) for x in rows], pa.binary()),
                    ],
                    names=["bucket", "ids", "counts", "keys", "digests", "spans"],
                )

    def compare(group: pa.Table) -> pa.Table:
        unpack = lambda name, size: _values(group.column(name).to_pylist(), size)
        ids = group.column("ids").combine_chunks().flatten()
        keys, digests, spans = unpack("keys", 4), unpack("digests", 5), unpack("spans", 5).astype(np.int64)
        different, number = np.unique(ids.to_numpy(), return_inverse=True)
        number = np.repeat(number, unpack("counts", 4).astype(np.int64))
        order = np.argsort(keys)
        # Most anchors occur once; only the others are looked at further.
        same = np.zeros(len(order) + 1, dtype=bool)
        same[1:-1] = keys[order[1:]] == keys[order[:-1]]
        order = order[same[1:] | same[:-1]]
        order = order[np.lexsort((number[order], digests[order], keys[order]))]
        keys, digests, number, spans = keys[order], digests[order], number[order], spans[order]
        new_key = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
        new = new_key | np.append(True, digests[1:] != digests[:-1])[: len(keys)]
        stretches, anchors = np.flatnonzero(new), np.flatnonzero(new_key)
        if not len(anchors):
            return pa.table({"id": ids[:0], "span": pa.array([], pa.int64()), "anchor": pa.array([], pa.int64()), "crowded": pa.array([], pa.bool_())})
        first = number[stretches][np.cumsum(new) - 1]
        known = number > first
        # A stretch needs its text only where first documents of an anchor's stretches differ.
        size = np.diff(np.append(anchors, len(keys)))
        mixed = np.repeat(np.minimum.reduceat(first, anchors) != np.maximum.reduceat(first, anchors), size)
        crowded = np.repeat(np.add.reduceat(new.astype(np.int64), anchors) > CROWD, size)
        kept = np.flatnonzero(known | mixed)
        kept = kept[np.lexsort((spans[kept], number[kept]))]
        anchor = (keys[kept].astype(np.int64) << 24) ^ group.column("bucket")[0].as_py()
        return pa.table(
            {
                "id": pa.array(different).take(pa.array(number[kept])).cast(ids.type),
                "span": spans[kept],
                "anchor": pa.array(anchor, mask=known[kept]),
                "crowded": crowded[kept],
            }
        )

    packed = docs.mapInArrow(gather, f"bucket long, ids array<{kind}>, counts binary, keys binary, digests binary, spans binary")
    return packed.groupBy("bucket").applyInArrow(compare, f"id {kind}, span long, anchor long, crowded boolean")


def _stretches(marked: DataFrame, buckets: int) -> DataFrame:
    """The text of each marked stretch, and the group in which its windows are compared.

    Windows of crowded anchors go one by one, each to the group of its content. Of
    equal ones in a batch only the first document's goes there; the others are known
    to repeat it, and have no text.
    """
    kind = marked.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                own = batch.slice(part.first, part.size)
                marks = own.column("marks").flatten()
                owner = np.repeat(np.arange(part.size), own.column("marks").value_lengths().to_numpy())
                span, anchor, crowded = (marks.field(i).to_numpy(zero_copy_only=False) for i in range(3))
                start, length = span // _ROOM, span % _ROOM
                single = np.where(crowded, length - LENGTH + 1, 1)
                mark = np.repeat(np.arange(len(span)), single)
                start = start[mark] + np.arange(len(mark)) - np.repeat(np.cumsum(single) - single, single)
                length, owner = np.where(crowded, LENGTH, length)[mark], owner[mark]
                text = part.data.tobytes()
                begin = start + part.bounds[owner]
                pieces = [text[a:b] for a, b in zip(begin.tolist(), (begin + length).tolist())]
                group = anchor[mark] % buckets
                ids = own.column("id").to_numpy()
                least: dict[bytes, int] = {}
                alone = np.flatnonzero(crowded[mark])
                for i in alone[np.argsort(ids[owner[alone]], kind="stable")].tolist():
                    group[i] = xxhash.xxh3_64_intdigest(pieces[i]) % buckets
                    if least.setdefault(pieces[i], ids[owner[i]]) < ids[owner[i]]:
                        pieces[i], group[i] = None, i % buckets
                yield pa.RecordBatch.from_arrays(
                    [pa.array(group), own.column("id").take(pa.array(owner)), pa.array(start * _ROOM + length), pa.array(pieces, pa.binary())],
                    names=["group", "id", "span", "stretch"],
                )

    return marked.select("id", "text", "marks").mapInArrow(cut, f"group long, id {kind}, span long, stretch binary")


def _earlier_windows(group: pa.Table) -> pa.Table:
    """The parts of each stretch whose windows an earlier document holds too: id and span."""
    known = group.filter(pc.is_null(group.column("stretch"))).select(["id", "span"])
    group = group.filter(pc.is_valid(group.column("stretch")))
    if not len(group):
        return known
    stretches = group.column("stretch").to_pylist()
    data, bounds = b"".join(stretches), np.cumsum([0, *map(len, stretches)])
    counts = np.diff(bounds) - LENGTH + 1
    owner = np.repeat(np.arange(len(counts)), counts)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    order, same = sort_windows(np.frombuffer(data, np.uint8), bounds[owner] + offset, LENGTH)
    _, rank = np.unique(group.column("id").to_numpy(), return_inverse=True)
    rank = rank[owner]
    runs = np.flatnonzero(~same)
    least = np.repeat(np.minimum.reduceat(rank[order], runs), np.diff(np.append(runs, len(order))))
    covered = np.zeros(len(owner) + 2, dtype=np.int8)
    covered[1:-1][order[least < rank[order]]] = 1
    # Ranges end where a stretch does; a flag before and behind makes all edges visible.
    breaks = np.zeros(len(owner) + 1, dtype=bool)
    breaks[np.cumsum(counts)] = breaks[0] = True
    starts = np.flatnonzero((covered[1:] == 1) & ((covered[:-1] == 0) | breaks))
    stops = np.flatnonzero((covered[:-1] == 1) & ((covered[1:] == 0) | breaks))
    at = owner[starts]
    span = (group.column("span").to_numpy()[at] // _ROOM + offset[starts]) * _ROOM + offset[stops - 1] + LENGTH - offset[starts]
    return pa.concat_tables([known, pa.table({"id": group.column("id").take(pa.array(at)), "span": span}, schema=known.schema)])


@F.arrow_udf(_RANGES)
def _merged(spans: pa.Array) -> pa.Array:
    """Lists of stretches as ranges in order that neither overlap nor touch."""
    counts = pc.fill_null(pc.list_value_length(spans), 0).to_numpy()
    flat = spans.flatten().to_numpy()
    text, start = np.repeat(np.arange(len(spans)), counts), flat // _ROOM
    stop = start + flat % _ROOM
    # Texts laid end to end, so that one running maximum serves them all.
    room = int(stop.max(initial=0)) + 1
    order = np.lexsort((start, text))
    text, start, reach = text[order], start[order], np.maximum.accumulate((text * room + stop)[order])
    opens = np.ones(len(start), dtype=bool)
    opens[1:] = (text * room + start)[1:] > reach[:-1]
    last = np.append(np.flatnonzero(opens)[1:], len(start)) - 1 if len(start) else np.zeros(0, np.int64)
    merged = pa.StructArray.from_arrays([pa.array(start[opens]), pa.array(reach[last] - text[last] * room)], names=["start", "stop"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text[opens], np.arange(len(spans) + 1)), pa.int32()), merged)


def find_repeated_strings(docs: DataFrame, *, id: str = "doc_id", text: str = "text", into: str = "repeated") -> DataFrame:
    """The rows of `docs` with the byte ranges of each UTF-8 text that repeat an earlier document.

    A byte is in a range if any LENGTH bytes around it also occur in a document with
    a smaller id; what happens to that document doesn't matter. `into` holds the
    merged ranges in order as structs of start and stop, none for a NULL or short
    text. Ids are integers and unique; a row without one is compared with nothing.
    Other columns stay, but for one that is named as `into` is.
    """
    keyed = docs.where(F.col(id).isNotNull())
    size = keyed.agg(F.sum(F.octet_length(text))).first()[0] or 0
    buckets = 16 + size // BUCKET_BYTES
    compared = _compared_anchors(keyed.select(F.col(id).alias("id"), F.col(text).alias("text")), buckets)
    compared = materialize(compared, "compared-anchors")

    # Both joins below deal out the same rows by id, so that Spark can do it once for both.
    marks = compared.where("anchor is not null").groupBy("id").agg(F.collect_list(F.struct("span", "anchor", "crowded")).alias("marks"))
    marked = keyed.join(marks, keyed[id] == marks["id"]).select(marks["id"], keyed[text].alias("text"), marks["marks"])
    sorted_ = _stretches(marked, buckets).groupBy("group").applyInArrow(_earlier_windows, compared.select("id", "span").schema)
    spans = compared.where("anchor is null").select("id", "span").union(sorted_).groupBy("id").agg(F.collect_list("span").alias("spans"))
    others = [name for name in docs.columns if name != into]
    found = keyed.join(spans, keyed[id] == spans["id"], "left").select(*(keyed[name] for name in others), _merged(spans["spans"]).alias(into))
    return found.union(docs.where(F.col(id).isNull()).select(*others, F.array().cast(_RANGES).alias(into)))


@F.arrow_udf(BinaryType())
def remaining_bytes(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    """Each text's UTF-8 bytes outside the given ranges, which may part a character; none for NULL."""
    kept = []
    for text, cuts in zip(texts, ranges.to_pylist()):
        data, at, pieces = text.as_buffer().to_pybytes() if text.is_valid else b"", 0, []
        for cut in cuts or []:
            pieces.append(data[at : cut["start"]])
            at = cut["stop"]
        kept.append(b"".join([*pieces, data[at:]]))
    return pa.array(kept, pa.binary())
