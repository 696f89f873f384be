"""Monthly climate of each place, each province and all places together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GROUP = ["level", "province", "group_id"]


def monthly_climate_report(curated: DataFrame) -> DataFrame:
    """Means, records and frost days per month, beside the mean of the month before.

    A mean counts each day of each place once, however often it was observed.
    Records name the row that set them; of equal ones the earliest, then the one of
    the smallest id. Rows without a temperature don't count. NULL is a province of
    its own. The month before is NULL where the group has no row in it.

    Rows are summed up by place and day before they are dealt to the three levels,
    so the group of all places gets a row for each place and month.
    """
    rows = curated.where("temperature_celsius is not null").withColumnRenamed("temperature_celsius", "temp")
    low, high = F.min(F.struct("temp", "date_time", "id")), F.min(F.struct((-F.col("temp")).alias("temp"), "date_time", "id"))
    daily = rows.groupBy("id", "province", F.to_date("date_time").alias("day")).agg(F.count("*").alias("n"), F.sum("temp").alias("total"), low.alias("low"), high.alias("high"))

    no_province, no_id = F.lit(None).cast("string").alias("province"), F.lit(None).cast(curated.schema["id"].dataType).alias("group_id")
    levels = F.array(
        F.struct(F.lit("place").alias("level"), no_province, F.col("id").alias("group_id")),
        F.struct(F.lit("province").alias("level"), F.col("province").alias("province"), no_id),
        F.struct(F.lit("all").alias("level"), no_province, no_id),
    )
    dealt = daily.select(F.explode(levels).alias("group"), "id", "day", "n", "total", "low", "high").select("group.*", "id", "day", "n", "total", "low", "high")
    merged = [F.sum("n").alias("n"), F.min("low").alias("low"), F.min("high").alias("high")]
    days = dealt.groupBy(*GROUP, "id", "day").agg(*merged, (F.sum("total") / F.sum("n")).alias("mean"))
    month = F.trunc("day", "month").alias("month")
    places = days.groupBy(*GROUP, "id", month).agg(*merged, F.sum("mean").alias("means"), F.count("*").alias("days"), F.count_if(F.col("low.temp") < 0).alias("frost"))
    months = places.groupBy(*GROUP, "month").agg(
        *merged, (F.sum("means") / F.sum("days")).alias("avg_temp"), F.count("*").alias("places"), F.sum("frost").alias("frost_days")
    )
    before = F.lag(F.struct("month", "avg_temp")).over(Window.partitionBy(*GROUP).orderBy("month"))
    return months.withColumn("before", before).select(
        "month",
        "level",
        "province",
        F.col("group_id").alias("id"),
        F.col("n").alias("observations"),
        "places",
        "avg_temp",
        "frost_days",
        (-F.col("high.temp")).alias("max_temp"),
        F.col("high.id").alias("max_id"),
        F.col("high.date_time").alias("max_at"),
        F.col("low.temp").alias("min_temp"),
        F.col("low.id").alias("min_id"),
        F.col("low.date_time").alias("min_at"),
        F.when(F.col("before.month") == F.add_months("month", -1), F.col("before.avg_temp")).alias("previous_avg_temp"),
    )
