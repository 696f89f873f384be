"""Reading the pipeline's tables from a folder of Parquet files, always with an
explicit schema (so a column missing from the files reads as NULL instead of
shifting the layout, and nothing depends on inference)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteoflow import schemas as S

TABLE_SCHEMAS = {
    "locations": S.LOCATIONS,
    "poll_attempts": S.POLL_ATTEMPTS,
    "raw_observations": S.RAW,
    "curated_target": S.TARGET,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the pipeline's tables, from `<folder>/<name>.parquet`."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def scan_locations(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """The configured location list, one row per entry, values unchanged.

    Accepts Parquet or a UTF-8 JSON array of objects (the hand-edited form);
    the schema is explicit in both cases, so nothing is inferred.
    """
    fmt = fmt or ("json" if path.endswith(".json") else "parquet")
    reader = spark.read.schema(S.LOCATIONS)
    if fmt == "json":
        return reader.option("multiLine", True).option("encoding", "UTF-8").json(path)
    return reader.format(fmt).load(path)
