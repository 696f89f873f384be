"""Drop lines that repeat over a large share of a site's pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflow.sources.scratch import materialize

#: Frequent lines that are sent to every task at most, 16 MB; with more of them,
#: pages and lines are joined by host instead.
BROADCAST_LINES = 1_000_000


def _key(line: Column) -> Column:
    """A hash of the line without white space around it; NULL for a blank line."""
    line = F.btrim(line, F.lit(" \t\r\f\v"))
    return F.when(line != "", F.xxhash64(line))


def frequent_lines(pages: DataFrame, *, host: str, text: str, ratio: float, least: int) -> DataFrame:
    """host and lines: hashes of the lines on more than `ratio` of the host's pages, and on `least` at least.

    A page counts once for a line that it repeats. A host has at most 1 / ratio
    times as many frequent lines as its mean page has lines.
    """
    sited = pages.where(F.col(host).isNotNull()).select(F.col(host).alias("host"), F.col(text).alias("text"))
    keys = F.array_distinct(F.transform(F.split("text", "\n"), _key))
    lines = sited.select("host", F.explode(keys).alias("line")).where("line is not null").groupBy("host", "line").agg(F.count("*").alias("pages"))
    totals = sited.groupBy("host").agg(F.count("*").alias("total"))
    frequent = lines.where(F.col("pages") >= least).join(totals, "host").where(F.col("pages") > ratio * F.col("total"))
    return frequent.groupBy("host").agg(F.collect_list("line").alias("lines"))


def drop_boilerplate(pages: DataFrame, *, host: str = "host", text: str = "text", ratio: float = 0.05, least: int = 5) -> DataFrame:
    """The rows of `pages` with `text` rid of its host's frequent lines.

    A line goes from every page of a host if it stands on more than `ratio` of the
    host's pages and on at least `least` of them; white space around it doesn't
    matter. Other lines, blank ones included, keep their order. Rows without a
    host and NULL texts stay as they are. A page that had only such lines is left
    with an empty text. All columns stay.
    """
    frequent = materialize(frequent_lines(pages, host=host, text=text, ratio=ratio, least=least), "frequent-lines")
    known = F.broadcast(frequent) if (frequent.agg(F.sum(F.size("lines"))).first()[0] or 0) <= BROADCAST_LINES else frequent
    kept = F.filter(F.split(pages[text], "\n"), lambda line: ~F.coalesce(F.array_contains(known["lines"], _key(line)), F.lit(False)))
    cleaned = F.when(known["lines"].isNull(), pages[text]).otherwise(F.array_join(kept, "\n")).alias(text)
    return pages.join(known, pages[host] == known["host"], "left").select(*(cleaned if name == text else pages[name] for name in pages.columns))
