"""The minimum-gap rule: per key, in arrival order, keep a row when the key has
no kept row yet or when its time is at least `gap` seconds after the last kept
row's time. A kept row counts at once, so the rule compares with the last *kept*
row, not the previous row; lag, session windows and time buckets all differ.

Scale design (exact, and no key is ever gathered into one task):

1. A row can only be kept if every earlier row of its key has a smaller time
   (an earlier row with time >= its own is either kept, making the difference
   <= 0, or was itself too soon). So first collapse each (key, time) to its
   smallest arrival number with a map-side-combined aggregate; repeats and
   copies, however many, vanish here.
2. "No earlier row with time >= t" is a suffix minimum of arrival numbers in
   time order. It is computed per (key, UTC day of time) block, plus the minimum
   over the key's later days from a small per-day table. Because times are whole
   seconds and distinct within a key after step 1, a block holds at most 86,400
   rows whatever the data size or key skew.
3. The rows that remain ("survivors") rise in both time and arrival order, so
   the rule becomes a greedy walk over a sorted list. Each block is summarised
   as a step function from the entering high-water mark to the leaving one
   (monotone, so run-length coded; at most `gap` distinct entry points).
4. A per-key fold over the small table of day summaries gives each block its
   entering high-water mark; a second pass over each block walks the chain.

Only step-1 narrow columns (key, time, arrival number) are shuffled; callers
join the kept arrival numbers back to the wide rows once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_GAP_SECONDS = 2700
BLOCK_SECONDS = 86400

_K0, _K1, _DAY = "_k_null", "_k", "_day"
_BLOCK_KEYS = [_K0, _K1, _DAY]
_NO_SEQ = np.iinfo(np.int64).max


def key_columns(key: Column) -> list[Column]:
    """Two never-NULL columns that group a nullable key exactly.

    NULL becomes its own group, distinct from the empty string, and equality
    stays plain so joins and aggregates on the pair can reuse one partitioning.
    """
    return [key.isNull().alias(_K0), F.coalesce(key.cast("string"), F.lit("")).alias(_K1)]


def _order_columns(order: str | list[str]) -> list[Column]:
    """Arrival order as two longs compared lexicographically (the second is 0
    when a single column orders the rows)."""
    cols = [order] if isinstance(order, str) else list(order)
    if len(cols) == 1:
        return [F.col(cols[0]).cast("bigint"), F.lit(0).cast("bigint")]
    if len(cols) == 2:
        return [F.col(c).cast("bigint") for c in cols]
    raise ValueError("arrival order takes one or two columns")


def distinct_times(obs: DataFrame, key: str = "name", time: str = "dt", order: str | list[str] = "seq") -> DataFrame:
    """One row per (key, time) with the earliest arrival; NULL times dropped."""
    o1, o2 = _order_columns(order)
    return (
        obs.select(*key_columns(F.col(key)), F.col(time).cast("bigint").alias("dt"), o1.alias("seq"), o2.alias("seq2"))
        .where(F.col("dt").isNotNull() & F.col("seq").isNotNull() & F.col("seq2").isNotNull())
        .groupBy(_K0, _K1, "dt")
        .agg(F.min(F.struct("seq", "seq2")).alias("_first"))
        .select(_K0, _K1, "dt", "_first.seq", "_first.seq2")
        # Never NULL (dt is not), and declared so: otherwise joins on the day infer
        # extra filters that make the plan's branches differ and block exchange reuse.
        .withColumn(_DAY, F.coalesce(F.floor(F.col("dt") / F.lit(BLOCK_SECONDS)).cast("bigint"), F.lit(0).cast("bigint")))
    )


def _with_later_minimum(points: DataFrame) -> DataFrame:
    """Clusters the points by block and adds `later_min`: the smallest arrival
    number among the key's later days (NULL on its last day)."""
    blocks = points.repartition(*_BLOCK_KEYS)
    days = blocks.groupBy(*_BLOCK_KEYS).agg(F.min(F.struct("seq", "seq2")).alias("day_min"))
    later = Window.partitionBy(_K0, _K1).orderBy(F.col(_DAY).desc()).rowsBetween(Window.unboundedPreceding, -1)
    # A sentinel instead of NULL: nullable longs reach pandas as float64, which
    # cannot hold large arrival numbers exactly.
    sentinel = F.struct(F.lit(int(_NO_SEQ)).cast("bigint").alias("seq"), F.lit(int(_NO_SEQ)).cast("bigint").alias("seq2"))
    last = F.coalesce(F.min("day_min").over(later), sentinel)
    days = days.select(*_BLOCK_KEYS, last.seq.alias("later_min"), last.seq2.alias("later_min2"))
    return blocks.join(days, _BLOCK_KEYS, "inner")


def _stream_sorted_groups(batches, group_cols, process):
    """Feeds `process` whole groups from a partition sorted by `group_cols`.

    Arrow batches cut groups anywhere; the trailing, possibly unfinished group
    of each batch is carried into the next, so memory holds one batch plus one
    group, never a whole partition.
    """
    carry = None
    for pdf in batches:
        if carry is not None and len(carry):
            pdf = pd.concat([carry, pdf], ignore_index=True)
        if not len(pdf):
            continue
        change = np.zeros(len(pdf), dtype=bool)
        for c in group_cols:
            v = pdf[c].to_numpy()
            change[1:] |= v[1:] != v[:-1]
        starts = np.flatnonzero(change)
        cut = int(starts[-1]) if len(starts) else 0
        carry = pdf.iloc[cut:].reset_index(drop=True)
        if cut:
            out = process(pdf.iloc[:cut].reset_index(drop=True))
            if len(out):
                yield out
    if carry is not None and len(carry):
        out = process(carry)
        if len(out):
            yield out


def _block_layout(pdf: pd.DataFrame):
    """Block number of each row and the start/end offsets of its block."""
    change = np.zeros(len(pdf), dtype=bool)
    if len(pdf):
        change[0] = True
    for c in _BLOCK_KEYS:
        v = pdf[c].to_numpy()
        change[1:] |= v[1:] != v[:-1]
    bid = np.cumsum(change) - 1
    first = np.flatnonzero(change)
    ends = np.append(first[1:], len(pdf))
    return bid, first[bid], ends[bid]


def _survivor_frame(pdf: pd.DataFrame) -> pd.DataFrame:
    """Rows of sorted blocks that no earlier-arriving row of the key dominates."""
    n = len(pdf)
    # Dense ranks of the (seq, seq2) arrival tuples of the rows and of the
    # later-day minima, so one integer comparison orders them exactly.
    first = np.concatenate([pdf["seq"].to_numpy(dtype=np.int64), pdf["later_min"].to_numpy(dtype=np.int64)])
    second = np.concatenate([pdf["seq2"].to_numpy(dtype=np.int64), pdf["later_min2"].to_numpy(dtype=np.int64)])
    order = np.lexsort((second, first))
    fs, ss = first[order], second[order]
    new = np.r_[True, (fs[1:] != fs[:-1]) | (ss[1:] != ss[:-1])]
    rank = np.empty(2 * n, dtype=np.int64)
    rank[order] = np.cumsum(new) - 1
    seq, later = rank[:n], rank[n:]
    bid, _, _ = _block_layout(pdf)
    suffix = pd.Series(seq[::-1]).groupby(bid[::-1]).cummin().to_numpy()[::-1]
    after = np.full(len(seq), _NO_SEQ, dtype=np.int64)
    same_next = np.zeros(len(seq), dtype=bool)
    same_next[:-1] = bid[1:] == bid[:-1]
    after[:-1] = np.where(same_next[:-1], suffix[1:], _NO_SEQ)
    keep = seq < np.minimum(after, later)
    return pdf.loc[keep].reset_index(drop=True)


def _walk_arrays(pdf: pd.DataFrame, gap: int):
    """Within-block chain structure of survivors sorted by (block, time)."""
    dt = pdf["dt"].to_numpy(dtype=np.int64)
    bid, first, end = _block_layout(pdf)
    width = BLOCK_SECONDS + gap + 1
    day = pdf[_DAY].to_numpy(dtype=np.int64)
    pos = bid.astype(np.int64) * width + (dt - day * BLOCK_SECONDS)
    nxt = np.searchsorted(pos, pos + gap, side="left")
    leaves = nxt >= end
    idx = np.arange(len(dt))
    hop = np.where(leaves, idx, nxt)
    while True:
        hop2 = hop[hop]
        if np.array_equal(hop2, hop):
            break
        hop = hop2
    return dt, bid, first, end, pos, nxt, leaves, hop


RUN_SCHEMA = T.StructType(
    [
        T.StructField(_K0, T.BooleanType()),
        T.StructField(_K1, T.StringType()),
        T.StructField(_DAY, T.LongType()),
        T.StructField("run_end", T.LongType()),
        T.StructField("run_exit", T.LongType()),
    ]
)


def _summarise_blocks(gap: int):
    """Per block, the step function entering mark -> leaving mark, as runs.

    A mark from an earlier day is below the block's first time x0, so the first
    kept row is one of those up to the first row >= x0 + gap - 1. Walks from
    neighbouring entry points mostly meet; each run lists the last entry time of
    a stretch of entry points sharing one leaving time.
    """

    def process(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = _survivor_frame(pdf)
        if not len(pdf):
            return pdf.iloc[:0][[_K0, _K1, _DAY]].assign(run_end=[], run_exit=[])
        dt, bid, first, end, pos, _, _, hop = _walk_arrays(pdf, gap)
        limit = np.searchsorted(pos, pos[first] + gap - 1, side="left")
        last_cand = np.minimum(limit, end - 1)
        idx = np.arange(len(dt))
        cand = idx <= last_cand
        exit_t = dt[hop]
        nxt_differs = np.ones(len(dt), dtype=bool)
        nxt_differs[:-1] = exit_t[1:] != exit_t[:-1]
        run_last = cand & ((idx == last_cand) | nxt_differs)
        out = pdf.loc[run_last, [_K0, _K1, _DAY]].copy()
        out["run_end"] = dt[run_last]
        out["run_exit"] = exit_t[run_last]
        return out

    def run(batches):
        yield from _stream_sorted_groups(batches, _BLOCK_KEYS, process)

    return run


ENTRY_SCHEMA = T.StructType(
    [
        T.StructField(_K0, T.BooleanType()),
        T.StructField(_K1, T.StringType()),
        T.StructField(_DAY, T.LongType()),
        T.StructField("entry_hw", T.LongType()),
    ]
)


def _fold_days(gap: int):
    """Per key, in day order, carries the high-water mark across blocks."""

    def process(pdf: pd.DataFrame) -> pd.DataFrame:
        k0 = pdf[_K0].tolist()
        k1 = pdf[_K1].tolist()
        day = pdf[_DAY].tolist()
        ends = pdf["run_end"].tolist()
        exits = pdf["run_exit"].tolist()
        starts = pdf["start_hw"].tolist()
        has_start = pdf["has_start"].tolist()
        out_k0, out_k1, out_day, out_hw = [], [], [], []
        hw = None
        settled = False
        for i in range(len(day)):
            new_key = i == 0 or k0[i] != k0[i - 1] or k1[i] != k1[i - 1]
            if new_key:
                hw = int(starts[i]) if has_start[i] else None
            if new_key or day[i] != day[i - 1]:
                out_k0.append(k0[i])
                out_k1.append(k1[i])
                out_day.append(day[i])
                out_hw.append(hw)
                settled = False
            if settled:
                continue
            if hw is None or ends[i] >= hw + gap:
                hw = int(exits[i])
                settled = True
        return pd.DataFrame(
            {
                _K0: pd.array(out_k0, dtype=bool),
                _K1: pd.array(out_k1, dtype=object),
                _DAY: pd.array(out_day, dtype="int64"),
                "entry_hw": pd.array(out_hw, dtype="Int64"),
            }
        )

    def run(batches):
        yield from _stream_sorted_groups(batches, [_K0, _K1], process)

    return run


WALK_SCHEMA = T.StructType(
    [
        T.StructField(_K0, T.BooleanType()),
        T.StructField(_K1, T.StringType()),
        T.StructField("dt", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("seq2", T.LongType()),
        T.StructField("kept", T.BooleanType()),
        T.StructField("hw_before", T.LongType()),
        T.StructField("hw_after", T.LongType()),
    ]
)


def _walk_blocks(gap: int):
    """Walks each block's chain from its entering mark and labels survivors."""

    def process(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = _survivor_frame(pdf)
        n = len(pdf)
        if not n:
            return pd.DataFrame({f.name: [] for f in WALK_SCHEMA.fields})
        dt, bid, first, end, pos, nxt, leaves, _ = _walk_arrays(pdf, gap)
        has_entry = pdf["has_entry"].to_numpy(dtype=bool)
        entry_v = pdf["entry_hw"].to_numpy(dtype=np.int64)
        day = pdf[_DAY].to_numpy(dtype=np.int64)
        # Start of each block's chain: the first row at least `gap` after the mark.
        target = bid.astype(np.int64) * (BLOCK_SECONDS + gap + 1) + np.maximum(
            entry_v + gap - day * BLOCK_SECONDS, 0
        )
        start = np.where(has_entry, np.searchsorted(pos, target, side="left"), first)
        heads = np.flatnonzero(np.r_[True, bid[1:] != bid[:-1]])
        cur = start[heads]
        stop = end[heads]
        kept = np.zeros(n, dtype=bool)
        live = cur < stop
        while live.any():
            c = cur[live]
            kept[c] = True
            step = np.where(leaves[c], stop[live], nxt[c])
            cur[live] = step
            live = cur < stop
        idx = np.arange(n)
        last_kept = np.maximum.accumulate(np.where(kept, idx, -1))
        in_block = last_kept >= first
        hw_after = np.where(in_block, dt[np.maximum(last_kept, 0)], entry_v)
        after_known = in_block | has_entry
        prev_same = np.r_[False, bid[1:] == bid[:-1]]
        hw_before = np.where(prev_same, np.r_[0, hw_after[:-1]], entry_v)
        before_known = np.where(prev_same, np.r_[False, after_known[:-1]], has_entry)
        return pd.DataFrame(
            {
                _K0: pdf[_K0].to_numpy(dtype=bool),
                _K1: pdf[_K1].to_numpy(dtype=object),
                "dt": dt,
                "seq": pdf["seq"].to_numpy(dtype=np.int64),
                "seq2": pdf["seq2"].to_numpy(dtype=np.int64),
                "kept": kept,
                "hw_before": pd.Series(hw_before, dtype="Int64").where(before_known),
                "hw_after": pd.Series(hw_after, dtype="Int64").where(after_known),
            }
        )

    def run(batches):
        yield from _stream_sorted_groups(batches, _BLOCK_KEYS, process)

    return run


def gap_walk(
    obs: DataFrame,
    gap: int = DEFAULT_GAP_SECONDS,
    key: str = "name",
    time: str = "dt",
    order: str | list[str] = "seq",
    start: DataFrame | None = None,
) -> DataFrame:
    """Runs the rule and returns every survivor (see module doc) with its verdict.

    Columns: the two key columns, dt, seq, kept, hw_before (last kept time
    before the row) and hw_after (last kept time up to and including it).
    `start` optionally gives a stored high-water mark per key, as columns
    (key, `hw`), so that a new batch continues from a store.
    """
    points = distinct_times(obs, key, time, order)
    stored = None
    if start is not None:
        stored = start.select(*key_columns(F.col(key)), F.col("hw").cast("bigint").alias("start_hw"))
        stored = stored.groupBy(_K0, _K1).agg(F.max("start_hw").alias("start_hw"))
        # Rows below the stored mark plus the gap can never be kept, and they
        # cannot change which later rows are: drop them before the fold.
        points = points.join(stored, [_K0, _K1], "left").where(
            F.col("start_hw").isNull() | (F.col("dt") >= F.col("start_hw") + F.lit(gap))
        ).drop("start_hw")
    blocks = _with_later_minimum(points).select(*_BLOCK_KEYS, "dt", "seq", "seq2", "later_min", "later_min2")
    order_cols = [*_BLOCK_KEYS, "dt"]
    runs = blocks.sortWithinPartitions(*order_cols).mapInPandas(_summarise_blocks(gap), RUN_SCHEMA)
    if stored is not None:
        runs = runs.join(stored, [_K0, _K1], "left")
    else:
        runs = runs.withColumn("start_hw", F.lit(None).cast("bigint"))
    runs = runs.select(
        *RUN_SCHEMA.fieldNames(),
        F.col("start_hw").isNotNull().alias("has_start"),
        F.coalesce("start_hw", F.lit(0).cast("bigint")).alias("start_hw"),
    )
    entries = (
        runs.repartition(_K0, _K1)
        .sortWithinPartitions(_K0, _K1, _DAY, "run_end")
        .mapInPandas(_fold_days(gap), ENTRY_SCHEMA)
    )
    return (
        blocks.join(entries, _BLOCK_KEYS, "inner")
        .select(
            *blocks.columns,
            F.col("entry_hw").isNotNull().alias("has_entry"),
            F.coalesce("entry_hw", F.lit(0).cast("bigint")).alias("entry_hw"),
        )
        .sortWithinPartitions(*order_cols)
        .mapInPandas(_walk_blocks(gap), WALK_SCHEMA)
    )


def kept_arrivals(
    obs: DataFrame,
    gap: int = DEFAULT_GAP_SECONDS,
    key: str = "name",
    time: str = "dt",
    order: str | list[str] = "seq",
    start: DataFrame | None = None,
) -> DataFrame:
    """The arrival-order column(s) of the rows the rule keeps, under their own names."""
    cols = [order] if isinstance(order, str) else list(order)
    kept = gap_walk(obs, gap, key, time, order, start).where("kept")
    return kept.select(*[F.col(src).alias(dst) for src, dst in zip(["seq", "seq2"], cols)])


def min_gap_filter(
    obs: DataFrame,
    gap: int = DEFAULT_GAP_SECONDS,
    key: str = "name",
    time: str = "dt",
    order: str | list[str] = "seq",
) -> DataFrame:
    """The kept rows, unchanged, one per arrival.

    Rows sharing an arrival are copies; at most one is returned. Only the
    kept arrival numbers are shuffled back against the wide rows.
    """
    cols = [order] if isinstance(order, str) else list(order)
    kept = kept_arrivals(obs, gap, key, time, order)
    return obs.join(kept, cols, "left_semi").dropDuplicates(cols).select(*obs.columns)


def min_gap_incremental(
    batch: DataFrame,
    store: DataFrame,
    gap: int = DEFAULT_GAP_SECONDS,
    key: str = "name",
    time: str = "dt",
    order: str | list[str] = "seq",
) -> DataFrame:
    """Kept rows of a new batch, continuing from the rows already stored.

    The store holds rows the rule kept earlier; its greatest time per key is
    the starting high-water mark. Replaying a stored batch returns nothing.
    """
    cols = [order] if isinstance(order, str) else list(order)
    marks = store.where(F.col(time).isNotNull()).groupBy(key).agg(F.max(time).alias("hw"))
    kept = kept_arrivals(batch, gap, key, time, order, start=marks)
    return batch.join(kept, cols, "left_semi").dropDuplicates(cols).select(*batch.columns)
