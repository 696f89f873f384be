"""Input guards and constraint checks.

Guards return a small report table and raise one named error when asked to
fail; constraint checks label rows with sorted violation arrays so that a load
can either fail or split the rows off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoflow import schemas as S
from meteoflow.operators.flatten import REQUIRED_PATHS, REQUIRED_TOP_LEVEL

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
CARD_LABELS = ["N", "NE", "E", "SE", "S", "SW", "W", "NW", "Unknown"]


class EmptyInputError(RuntimeError):
    """A stage that needs rows got none."""


class MissingColumnsError(KeyError):
    """The raw store lacks columns the flattening reads."""


class ConstraintViolationError(ValueError):
    """Rows would break the curated target's constraints."""


def _has_path(schema: T.StructType, path: str) -> bool:
    node: T.DataType = schema
    for part in path.split("."):
        if not isinstance(node, T.StructType) or part not in node.fieldNames():
            return False
        node = node[part].dataType
    return True


def missing_top_level(df: DataFrame, required: list[str] = REQUIRED_TOP_LEVEL) -> list[str]:
    return [c for c in required if c not in df.columns]


def require_top_level(df: DataFrame, required: list[str] = REQUIRED_TOP_LEVEL) -> None:
    """Raises MissingColumnsError naming every missing top-level column."""
    missing = missing_top_level(df, required)
    if missing:
        raise MissingColumnsError(f"missing top-level columns: {', '.join(missing)}")


def require_columns(raw: DataFrame, paths: list[str] = REQUIRED_PATHS) -> DataFrame:
    """One row per required path: present in the schema, and non-NULL row count.

    All counts come from one aggregate pass.
    """
    spark = raw.sparkSession
    present = {p: _has_path(raw.schema, p) for p in paths}
    aggs = [F.count(F.col(p)).alias(f"c{i}") for i, p in enumerate(paths) if present[p]]
    counts = raw.agg(*aggs) if aggs else None
    rows = []
    for i, p in enumerate(paths):
        value = F.col(f"c{i}") if present[p] else F.lit(0).cast("bigint")
        rows.append(F.struct(F.lit(p).alias("path"), F.lit(present[p]).alias("present"), value.cast("bigint").alias("non_null_rows")))
    base = counts if counts is not None else spark.range(1)
    return base.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def require_nonempty(df: DataFrame, stage: str) -> None:
    """Raises EmptyInputError when the stage's input has no rows."""
    if df.isEmpty():
        raise EmptyInputError(f"stage '{stage}' has no input rows")


def stage_counts(stages: dict[str, DataFrame]) -> DataFrame:
    """stage, rows, ok (rows > 0) for each named input."""
    parts = [df.agg(F.count("*").alias("rows")).select(F.lit(name).alias("stage"), "rows") for name, df in stages.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("stage", "rows", (F.col("rows") > 0).alias("ok"))


def constraint_violations(staged: DataFrame, key_scope: DataFrame | None = None) -> DataFrame:
    """The staged rows plus `violations`: the sorted labels of broken constraints.

    duplicate_key counts the non-NULL key among the given rows (a window on the
    key, which is spread by id and time).
    """
    key_ok = F.col("id").isNotNull() & F.col("date_time").isNotNull()
    dup = F.count("*").over(Window.partitionBy("id", "date_time")) > 1
    checks = [
        ("null_key", ~key_ok),
        ("duplicate_key", key_ok & dup),
        ("id_range", F.col("id").isNotNull() & ~F.col("id").between(INT_MIN, INT_MAX)),
        ("city_name_length", F.char_length("city_name") > S.TEXT_LIMITS["city_name"]),
        ("province_length", F.char_length("province") > S.TEXT_LIMITS["province"]),
        ("weather_main_length", F.char_length("weather_main") > S.TEXT_LIMITS["weather_main"]),
        ("description_length", F.char_length("weather_description") > S.TEXT_LIMITS["weather_description"]),
        ("country_length", F.char_length("country") > S.TEXT_LIMITS["country"]),
        ("card_length", F.char_length("wind_direction_card") > S.TEXT_LIMITS["wind_direction_card"]),
    ]
    labels = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])
    violations = F.array_sort(F.filter(labels, lambda x: x.isNotNull()))
    return staged.withColumn("violations", violations)


def check_constraints(staged: DataFrame) -> DataFrame:
    """id, date_time, city_name, violations for every row breaking a constraint."""
    v = constraint_violations(staged)
    return v.where(F.size("violations") > 0).select("id", "date_time", "city_name", "violations")


def duplicate_key_report(staged: DataFrame) -> DataFrame:
    """Keys (id, date_time) seen at least twice: rows and sorted distinct city names."""
    obs = staged.where(F.col("id").isNotNull() & F.col("date_time").isNotNull())
    return (
        obs.groupBy("id", "date_time")
        .agg(F.count("*").alias("rows"), F.array_sort(F.collect_set("city_name")).alias("names"))
        .where(F.col("rows") >= 2)
    )


def reconcile_target(staged: DataFrame, target: DataFrame) -> DataFrame:
    """Per id: distinct keys in both, only in the target, only staged."""
    s = staged.where(F.col("id").isNotNull() & F.col("date_time").isNotNull()).select(
        F.col("id").cast("bigint").alias("id"), "date_time"
    ).distinct().withColumn("_s", F.lit(True))
    t = target.where(F.col("id").isNotNull() & F.col("date_time").isNotNull()).select(
        F.col("id").cast("bigint").alias("id"), "date_time"
    ).distinct().withColumn("_t", F.lit(True))
    j = s.join(t, ["id", "date_time"], "full_outer")
    return j.groupBy("id").agg(
        F.count(F.when(F.col("_s") & F.col("_t"), 1)).alias("both"),
        F.count(F.when(F.col("_t") & F.col("_s").isNull(), 1)).alias("only_target"),
        F.count(F.when(F.col("_s") & F.col("_t").isNull(), 1)).alias("only_staged"),
    )


def target_value_audit(target: DataFrame) -> DataFrame:
    """Target rows with values outside their domains, with sorted labels."""
    checks = [
        ("card", F.col("wind_direction_card").isNull() | ~F.col("wind_direction_card").isin(*CARD_LABELS)),
        ("clouds", ~F.col("cloudiness_percent").between(0, 100)),
        ("humidity", ~F.col("humidity_percent").between(0, 100)),
        ("sun_order", F.col("sunrise_ts") >= F.col("sunset_ts")),
        ("temp_order", F.col("temp_min_celsius") > F.col("temp_max_celsius")),
    ]
    labels = F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in checks])
    v = target.withColumn("violations", F.array_sort(F.filter(labels, lambda x: x.isNotNull())))
    return v.where(F.size("violations") > 0).select("id", "date_time", "violations")


def empty_report(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)
