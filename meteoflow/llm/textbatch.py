"""Texts of an Arrow column as flat numpy arrays, and the words in them.

The operators here look at every byte of every text. They do so on whole slices
of a batch at once, straight from Arrow's buffers, without a Python object for
each text or word. A slice holds about a megabyte, so that the arrays made from
it stay in cache; only a single longer text makes a longer slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 1 << 20

#: Upper-case ASCII letters to lower case, all other bytes to themselves.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Masks that keep the first 0 to 8 bytes of a little-endian 64-bit value.
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


class TextSlice(NamedTuple):
    """Consecutive texts: text i is data[bounds[i]:bounds[i + 1]]."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def size(self) -> int:
        return len(self.bounds) - 1


def text_slices(texts: pa.Array | pa.ChunkedArray, most: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """The texts' UTF-8 bytes in order, a NULL text as an empty one."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, ends, data = texts.buffers()
    if not len(texts):
        return
    bounds = np.frombuffer(ends, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        stop = max(first + 1, int(np.searchsorted(bounds, bounds[first] + most, side="right")) - 1)
        part = bounds[first : stop + 1]
        yield TextSlice(first, data[part[0] : part[-1]], part - part[0])
        first = stop


def byte_table(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags that is true for the bytes in the given closed ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


class Words(NamedTuple):
    """Word i is data[starts[i]:stops[i]]; text t has the words bounds[t] to bounds[t + 1]."""

    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray


def find_words(data: np.ndarray, bounds: np.ndarray, word_bytes: np.ndarray) -> Words:
    """Maximal runs of word bytes; no word reaches over the end of a text."""
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = word_bytes[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[1:] = inside[1:] != inside[:-1]
    edge[0] = inside[0]
    opens, closes = edge & inside, edge & ~inside
    borders = bounds[1:-1]
    borders = borders[(borders > 0) & (borders < len(data))]
    joined = borders[inside[borders] & inside[borders - 1]]
    opens[joined] = closes[joined] = True
    starts, stops = np.flatnonzero(opens), np.flatnonzero(closes)
    return Words(starts, stops, np.searchsorted(starts, bounds))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one (the finalizer of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def weights(count: int, seed: int = 0) -> np.ndarray:
    """Fixed odd 64-bit factors, the same in every process."""
    return mix(np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 32)) | np.uint64(1)


def hash_words(data: np.ndarray, words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes, the same in every process.

    Words are read eight bytes at a time, all words at once; the few of over 256
    bytes are hashed one by one.
    """
    lengths = words.stops - words.starts
    padded = np.concatenate((data, np.zeros(8, dtype=np.uint8)))
    eights = np.ndarray((len(data) + 1,), dtype="<u8", buffer=padded, strides=(1,))
    hashes = mix(lengths.astype(np.uint64))
    rest = np.flatnonzero(lengths <= 256)
    done = 0
    while len(rest):
        left = lengths[rest] - done
        value = eights[words.starts[rest] + done] & _FIRST_BYTES[np.minimum(left, 8)]
        hashes[rest] = mix(hashes[rest] * np.uint64(0x9E3779B97F4A7C15) + value)
        done += 8
        rest = rest[left > 8]
    for i in np.flatnonzero(lengths > 256):
        hashes[i] = xxhash.xxh3_64_intdigest(data[words.starts[i] : words.stops[i]].tobytes())
    return hashes
