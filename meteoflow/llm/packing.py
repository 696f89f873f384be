"""Pack documents into training sequences of equal length and similar cost.

Each task tokenizes and packs its own documents, a window of some thousand
sequences at a time, so tokens are never shuffled and memory is bounded by the
window and the longest document.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from meteoflow.llm.tokens import ByteBpe

#: Sequences packed together: enough to balance their costs, 8 MB of tokens.
WINDOW = 1024


@lru_cache(maxsize=1)
def _bpe(ranks: bytes) -> ByteBpe:
    """One encoder for all tasks of a Python worker."""
    return ByteBpe(ranks)


def attention_cost(length: int, quadratic: float = 1 / 6144) -> float:
    """Estimated training cost of a piece: linear layers plus attention within it.

    Attention over n tokens costs as much as the linear layers at n = 1 / quadratic,
    which is six times the width of a transformer; 6144 stands for a width of 1024.
    """
    return length + quadratic * length * length


def balance(lengths: list[int], capacities: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Fill all sequences; (document, start, length, sequence, offset) of each piece.

    Documents go in descending length to the sequence of lowest cost that has room.
    One that doesn't fit is cut, and its rest goes on to the next such sequence.
    The documents must hold at least as many tokens as there is room for; what is
    left over belongs to the shortest ones.
    """
    open_ = [(0.0, sequence, 0) for sequence in range(len(capacities))]
    pieces = []
    for document in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        start = 0
        while open_ and start < lengths[document]:
            cost, sequence, used = open_[0]
            length = min(lengths[document] - start, capacities[sequence] - used)
            pieces.append((document, start, length, sequence, used))
            start, used = start + length, used + length
            if used == capacities[sequence]:
                heapq.heappop(open_)
            else:
                heapq.heapreplace(open_, (cost + attention_cost(length), sequence, used))
    return pieces


def _powers_of_two(total: int) -> list[int]:
    return [1 << bit for bit in range(total.bit_length() - 1, -1, -1) if total >> bit & 1]


def pack_documents(docs: DataFrame, *, vocabulary: str | None = None, id: str = "doc_id", text: str = "text", capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """One row per piece of a document, with its tokens and its place in a sequence.

    `vocabulary` is the path of a byte-level BPE vocabulary of ranks, by default
    `byte_bpe_50k.tiktoken` in $TOKENIZER_DIR; the program that starts the job reads
    it. Each document's ids are followed by `end_id`. Columns: the document's id,
    start (its ids before the piece), length, doc_tokens (its ids with the last
    one), sequence_id, offset (in the sequence, without gaps from 0) and tokens
    (the piece's ids as little-endian unsigned 32-bit integers).

    All sequences hold exactly `capacity` tokens, but for the last few of a task,
    whose lengths are powers of two: no sequence needs padding. A NULL or empty
    text is one piece with `end_id` alone. Rows that repeat are packed each by
    itself. Other columns are dropped.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    longs = ["start", "length", "doc_tokens", "sequence_id", "offset"]
    schema = StructType([docs.schema[id], *(StructField(name, LongType()) for name in longs), StructField("tokens", BinaryType())])
    end = end_id.to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _bpe(ranks.value)
        sequence = TaskContext.get().partitionId() << 33
        # Documents that wait for room: id, tokens, and how many are placed.
        waiting: list[tuple[pa.Scalar, bytes, int]] = []
        tokens = 0

        def place(capacities: list[int]) -> pa.RecordBatch:
            nonlocal waiting, tokens, sequence
            lengths = [len(ids) // 4 - placed for _, ids, placed in waiting]
            pieces = balance(lengths, capacities)
            rows, gone = [], [0] * len(waiting)
            for document, start, length, at, offset in pieces:
                key, ids, placed = waiting[document]
                start += placed
                rows.append((key, start, length, len(ids) // 4, sequence + at, offset, ids[4 * start : 4 * (start + length)]))
                gone[document] += length
            waiting = [(key, ids, placed + g) for (key, ids, placed), g, n in zip(waiting, gone, lengths) if g < n]
            tokens -= sum(capacities)
            sequence += len(capacities)
            columns = list(zip(*rows))
            arrays = [pa.array([x.as_py() for x in columns[0]], key_type), *(pa.array(x, pa.int64()) for x in columns[1:6]), pa.array(columns[6], pa.binary())]
            return pa.RecordBatch.from_arrays(arrays, names=[id, *longs, "tokens"])

        for batch in batches:
            key_type = batch.column(0).type
            for key, value in zip(batch.column(0), batch.column(1)):
                waiting.append((key, bpe.encode(value.as_py() or "") + end, 0))
                tokens += len(waiting[-1][1]) // 4
                if tokens >= WINDOW * capacity:
                    yield place([capacity] * (tokens // capacity))
        if tokens:
            yield place([capacity] * (tokens // capacity) + _powers_of_two(tokens % capacity))

    return docs.select(id, text).mapInArrow(pack, schema)
