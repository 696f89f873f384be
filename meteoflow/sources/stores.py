"""The raw store, the staged snapshot and the curated target as Parquet tables
(or any format Spark writes), plus JDBC access to a SQL target.

Raw and curated data are append-only; the staged snapshot is replaced whole.
Nothing here reads rows back through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow import schemas as S


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists, through Hadoop's file system API."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def append_raw(docs: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Appends documents to the raw store whole, unknown fields included."""
    docs.write.mode("append").format(fmt).save(path)


def scan_raw(spark: SparkSession, path: str, fmt: str = "parquet", infer: bool = False) -> DataFrame:
    """The whole raw store, with the declared schema unless inference is asked for."""
    reader = spark.read.format(fmt)
    if not infer:
        reader = reader.schema(S.RAW)
    return reader.load(path)


def write_staged(staged: DataFrame, path: str) -> None:
    """Replaces the staged snapshot, unpartitioned."""
    staged.write.mode("overwrite").parquet(path)


def scan_staged(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(S.STAGED).parquet(path)


def ensure_parquet_target(spark: SparkSession, path: str) -> DataFrame:
    """Creates an empty curated target at `path` if none exists; existing rows stay.

    Returns the target's rows after the step.
    """
    if not path_exists(spark, path):
        spark.createDataFrame([], S.TARGET).write.mode("ignore").parquet(path)
    return spark.read.schema(S.TARGET).parquet(path)


def ensure_catalog_target(spark: SparkSession, database: str, table: str, location: str | None = None) -> DataFrame:
    """CREATE DATABASE / TABLE IF NOT EXISTS for a catalog-managed Parquet target."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS `{database}`.`{table}` ({S.TARGET_DDL_COLUMNS}) USING parquet{where}"
    )
    return spark.table(f"`{database}`.`{table}`")


def target_keys(target: DataFrame) -> DataFrame:
    """Only the key columns of the target: the scan reads nothing else."""
    return target.select(*S.CURATED_KEY)


def append_target(rows: DataFrame, path: str) -> None:
    rows.select(*S.CURATED_NAMES).write.mode("append").parquet(path)


# JDBC ---------------------------------------------------------------------


def scan_jdbc_keys(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    bounds: tuple | None = None,
    partitions: int = 8,
) -> DataFrame:
    """The key columns of a SQL target, read in parallel slices of `id`.

    `bounds` (low, high) splits the scan across tasks; the time range of the
    incoming batch can be pushed down by filtering the result on date_time.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    reader = reader.option("preferTimestampNTZ", "true")
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if bounds is not None:
        reader = (
            reader.option("partitionColumn", "id")
            .option("lowerBound", str(bounds[0]))
            .option("upperBound", str(bounds[1]))
            .option("numPartitions", str(partitions))
        )
    return reader.load().select(*S.CURATED_KEY)


def append_jdbc(rows: DataFrame, url: str, table: str, properties: dict | None = None, batchsize: int = 1000) -> None:
    """Appends rows to a SQL table; never updates. Errors propagate."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batchsize))
    rows.select(*S.CURATED_NAMES).write.jdbc(url, table, mode="append", properties=props)


def ensure_jdbc_target(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> None:
    """Creates the SQL target if absent (an empty write in `ignore` mode)."""
    props = dict(properties or {})
    props["createTableColumnTypes"] = S.JDBC_COLUMN_TYPES
    spark.createDataFrame([], S.TARGET).write.jdbc(url, table, mode="ignore", properties=props)


def empty_like_target(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], S.TARGET)


def with_target_types(rows: DataFrame) -> DataFrame:
    """Curated rows cast to the target's types (id as INT), in curated order."""
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in S.TARGET.fields])


def scan_raw_documents(spark: SparkSession, path: str) -> DataFrame:
    """The ingest's raw store: kept documents with their request and payload."""
    return spark.read.parquet(path)
