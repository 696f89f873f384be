"""Transform job: read the whole raw store, check it, and replace the staged
snapshot of 22 flat curated columns.

Flattening adds, merges and drops nothing, so repeated keys stay (the load
reports them).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow import schemas as S
from meteoflow.operators import attempts as A
from meteoflow.operators import gap as G
from meteoflow.operators import quality as Q
from meteoflow.operators.flatten import REQUIRED_PATHS, flatten_observations
from meteoflow.sources import stores
from meteoflow.sources.scratch import materialize
from meteoflow.sources.versions import current_path

log = logging.getLogger(__name__)


def curate_observations(raw: DataFrame, gap: int = G.DEFAULT_GAP_SECONDS) -> DataFrame:
    """Gap-filtered raw observations, flattened to the 22 curated columns."""
    return flatten_observations(G.min_gap_filter(raw, gap))


def check_raw_store(raw: DataFrame) -> None:
    """Fails on missing top-level columns, then on any missing nested path."""
    Q.require_top_level(raw)
    missing = [p for p in REQUIRED_PATHS if not Q._has_path(raw.schema, p)]
    if missing:
        raise Q.MissingColumnsError(f"missing paths: {', '.join(missing)}")


def documents_as_raw(kept: DataFrame) -> DataFrame:
    """Kept ingest documents parsed with the raw schema, province from the request."""
    doc = A.parse_document(F.col("payload"))
    fields = [doc.getField(f.name).alias(f.name) for f in S.DOCUMENT.fields]
    return kept.select(*fields, F.col("province"))


def run_curate(spark: SparkSession, raw_path: str, staged_path: str, fmt: str = "parquet") -> int:
    """Reads the raw store, checks it, logs its row count and rewrites the
    staged snapshot (unpartitioned). Returns the number of staged rows.

    The store holds either the documents that an ingest kept, as text, or landed
    observations, to which the gap rule is applied first. A store whose files lack
    a column fails with the column's name.
    """
    raw_path = current_path(spark, raw_path)
    stored = stores.scan_raw(spark, raw_path, fmt, infer=True)
    Q.require_nonempty(stored, "raw")
    if "payload" in stored.columns:
        rows = flatten_observations(documents_as_raw(stored))
    else:
        check_raw_store(stored)
        rows = curate_observations(stores.scan_raw(spark, raw_path, fmt))
    # The old snapshot stays in place until the new one is complete and not empty.
    staged = materialize(rows, "staged")
    Q.require_nonempty(staged, "staged")
    stores.write_staged(staged, staged_path)
    count = staged.count()
    log.info("raw rows: %s, staged rows: %s", stored.count(), count)
    return count
