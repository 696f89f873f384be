"""Learned models over curated observations, trained and scored with Spark ML
(JVM-side, distributed): next-hour temperature, main condition, and unusual
reading combinations per place.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflow.operators.asof import asof_previous
from meteoflow.sources.scratch import materialize

HORIZON_S = 2700
WINDOW_S = 5400
#: Shares of a predicted change that are tried.
SHARES = [k / 10 for k in range(1, 11)]


def _secs(col: str = "date_time") -> Column:
    return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(col))


def _hour_angle(col: Column) -> tuple[Column, Column]:
    a = F.hour(col) * F.lit(2 * 3.141592653589793 / 24)
    return F.sin(a), F.cos(a)


def forecast_features(staged: DataFrame, blocks: int = 32) -> DataFrame:
    """One row per (id, date_time) that follows another of its place by 45 to 90 minutes.

    Columns: its mean temperature (temp), and the latest value more than 45 minutes
    older with its age in seconds (lag_temp, lag_age). Where the only older row is
    45 minutes old to the second, these are NULL.

    The lookup is a blocked as-of join on time, so a busy place is split over
    many tasks.
    """
    obs = (
        staged.where(F.col("id").isNotNull() & F.col("date_time").isNotNull() & F.col("temperature_celsius").isNotNull())
        .groupBy("id", "date_time")
        .agg(F.avg("temperature_celsius").alias("temp"))
        .withColumn("_s", _secs())
    )
    obs = materialize(obs, "temperatures")
    # Orders on a doubled clock: refs at 2s, probes at 2(s - 45 min) - 1, so a
    # ref exactly 45 minutes earlier is too late to be seen.
    refs = obs.select("id", (F.col("_s") * 2).alias("_o"), F.struct("temp", "_s").alias("_lag"))
    probes = obs.select("id", "date_time", "temp", "_s", ((F.col("_s") - HORIZON_S) * 2 - 1).alias("_o"))
    looked = asof_previous(probes, refs, ["id"], "_o", "_lag", blocks)
    edge = obs.select("id", (F.col("_s") + HORIZON_S).alias("_s"), F.lit(True).alias("_edge"))
    lag_age = F.col("_s") - F.col("_lag._s")
    return (
        looked.join(edge, ["id", "_s"], "left")
        .where(F.col("_edge") | (lag_age <= WINDOW_S))
        .select("id", "date_time", "temp", F.col("_lag.temp").alias("lag_temp"), lag_age.alias("lag_age"))
    )


def _with_usual(rows: DataFrame, known: DataFrame, time: str, temp: str, into: str) -> DataFrame:
    """Add the mean temperature of the place's `known` rows in the clock hour of `time`.

    A row's own temperature doesn't count, as later rows can't lean on theirs either. Where
    the place has no other row in that hour, all places' mean in it stands in.
    """
    sums = [F.sum("temp").alias("_sum"), F.count("*").alias("_n")]
    places = known.groupBy("id", F.hour("date_time").alias("_h")).agg(*sums)
    overall = places.groupBy("_h").agg((F.sum("_sum") / F.sum("_n")).alias("_all"))
    own = F.coalesce(F.col(time) < F.col("_known_until"), F.lit(False))
    others = F.col("_n") - own.cast("int")
    usual = F.when(others > 0, (F.col("_sum") - F.when(own, F.col(temp)).otherwise(0.0)) / others)
    joined = rows.withColumn("_h", F.hour(time)).join(places, ["id", "_h"], "left").join(overall, "_h", "left")
    return joined.withColumn(into, F.coalesce(usual, "_all")).drop("_h", "_sum", "_n", "_all")


def forecast_next_hour_temperature(staged: DataFrame, cutoff: Column, validation_days: int = 5) -> DataFrame:
    """id, date_time, forecast for rows at or after `cutoff` (a wall-clock time)
    whose place has an observation 45 to 90 minutes earlier.

    A forecast sees only rows more than 45 minutes older. The model predicts the
    change from the latest of them by linear regression: from the place's daily
    cycle (its mean temperature per clock hour), from how far that value lies off the
    cycle, and from its age. As much of that change is forecast as most surely lowers the
    mean absolute error on the last `validation_days` of training; none if no
    share of it does. Without any older value the usual temperature is forecast.
    """
    feats = forecast_features(staged)
    known_until = F.timestamp_add("SECOND", F.lit(-HORIZON_S), cutoff)
    known = feats.where(F.col("date_time") < known_until)
    f = feats.withColumn("_known_until", known_until).withColumn("lag_time", F.timestamp_add("SECOND", -F.col("lag_age"), F.col("date_time")))
    f = _with_usual(f, known, "date_time", "temp", "usual")
    f = _with_usual(f, known, "lag_time", "lag_temp", "lag_usual")
    s, c = _hour_angle(F.col("date_time"))
    lag_temp, lag_usual = F.coalesce("lag_temp", "usual", F.lit(0.0)), F.coalesce("lag_usual", "lag_temp", "usual", F.lit(0.0))
    f = f.select(
        "id", "date_time", "temp", lag_temp.alias("lag_temp"),
        (F.coalesce("usual", lag_usual) - lag_usual).alias("cycle_delta"),
        (lag_temp - lag_usual).alias("off_cycle"),
        (F.least(F.coalesce("lag_age", F.lit(WINDOW_S)), F.lit(WINDOW_S)) / 3600.0).alias("age_h"),
        s.alias("hs"), c.alias("hc"),
        (F.col("temp") - lag_temp).alias("delta"),
    )
    f = materialize(f, "forecast-features")
    features = ["cycle_delta", "off_cycle", "age_h", "hs", "hc"]
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    train = f.where(F.col("date_time") < cutoff)
    val_start = F.timestamp_add("DAY", F.lit(-validation_days), cutoff)
    fit_part = train.where(F.col("date_time") < val_start)
    val_part = train.where(F.col("date_time") >= val_start)
    test = f.where(F.col("date_time") >= cutoff)
    unchanged = test.select("id", "date_time", F.col("lag_temp").alias("forecast"))
    if train.isEmpty():
        return unchanged
    lr = LinearRegression(featuresCol="features", labelCol="delta", regParam=0.01, elasticNetParam=0.0)
    probe = Pipeline(stages=[assembler, lr]).fit(fit_part if not fit_part.isEmpty() else train)
    # What a share of the predicted change gains over no change, less its standard error.
    gain = lambda share: F.abs("delta") - F.abs(F.col("delta") - share * F.col("prediction"))
    surest = [(F.avg(gain(k)) - F.stddev(gain(k)) / F.sqrt(F.count("*"))).alias(str(k)) for k in SHARES]
    gains = probe.transform(val_part).agg(*surest).first()
    gained, share = max((gains[str(k)] or 0.0, k) for k in SHARES)
    if gained <= 0:
        return unchanged
    model = Pipeline(stages=[assembler, lr]).fit(train)
    return model.transform(test).select("id", "date_time", (F.col("lag_temp") + share * F.col("prediction")).alias("forecast"))


CONDITION_FEATURES = [
    "temperature_celsius",
    "feels_like_celsius",
    "temp_min_celsius",
    "temp_max_celsius",
    "humidity_percent",
    "pressure_hpa",
    "wind_speed_mps",
    "wind_direction_deg",
    "cloudiness_percent",
    "visibility_meters",
    "latitude",
    "longitude",
]


def classify_condition(staged: DataFrame, cutoff: Column, trees: int = 40, depth: int = 10, seed: int = 7) -> DataFrame:
    """id, date_time, predicted main condition for rows at or after `cutoff`.

    A random forest on the numeric readings and the clock hour, trained on the
    earlier rows. Missing readings become a sentinel far outside every range
    (trees split it off), and the label set is the training set's.
    """
    obs = staged.where(F.col("id").isNotNull() & F.col("date_time").isNotNull() & F.col("weather_main").isNotNull())
    cols = [F.coalesce(F.col(c).cast("double"), F.lit(-1e6)).alias(c) for c in CONDITION_FEATURES]
    data = materialize(obs.select("id", "date_time", "weather_main", *cols, F.hour("date_time").cast("double").alias("hour")), "readings")
    train = data.where(F.col("date_time") < cutoff)
    test = data.where(F.col("date_time") >= cutoff)
    indexer = StringIndexer(inputCol="weather_main", outputCol="label", handleInvalid="skip").fit(train)
    assembler = VectorAssembler(inputCols=CONDITION_FEATURES + ["hour"], outputCol="features")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, labelCol="label", featuresCol="features")
    back = IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels)
    model = Pipeline(stages=[indexer, assembler, forest, back]).fit(train)
    scoring = Pipeline(stages=[assembler]).fit(test)
    scored = model.stages[2].transform(scoring.transform(test))
    return back.transform(scored).select("id", "date_time", "predicted")


READINGS = ["temperature_celsius", "pressure_hpa", "humidity_percent", "wind_speed_mps"]


def detect_reading_anomalies(staged: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Scores each observation against its place's normal readings.

    Normal is learned per place: the mean and spread of each reading, with the
    temperature taken relative to the place's mean for that clock hour (its
    daily cycle). The score is the root mean square of the readings' z-scores,
    so an unusual combination scores high even when no single reading is
    extreme; rows scoring at least `threshold` are flagged.
    """
    obs = staged.where(F.col("id").isNotNull() & F.col("date_time").isNotNull()).withColumn("_h", F.hour("date_time"))
    cycle = obs.groupBy("id", "_h").agg(F.avg("temperature_celsius").alias("_tc"))
    obs = obs.join(cycle, ["id", "_h"], "left").withColumn("_tdev", F.col("temperature_celsius") - F.col("_tc"))
    dims = {"_tdev": "_tdev", **{r: r for r in READINGS[1:]}}
    stats = obs.groupBy("id").agg(
        *[F.avg(c).alias(f"m_{k}") for k, c in dims.items()],
        *[F.stddev_pop(c).alias(f"s_{k}") for k, c in dims.items()],
    )
    j = obs.join(stats, "id")
    zs = [
        F.when(F.col(f"s_{k}") > 0, (F.col(c) - F.col(f"m_{k}")) / F.col(f"s_{k}")) for k, c in dims.items()
    ]
    sq = [F.coalesce(z * z, F.lit(0.0)) for z in zs]
    n = sum((F.when(z.isNotNull(), 1).otherwise(0) for z in zs), F.lit(0))
    score = F.when(n > 0, F.sqrt(sum(sq, F.lit(0.0)) / n))
    out = j.select("id", "date_time", *READINGS, score.alias("score"))
    return out.withColumn("is_anomaly", F.coalesce(F.col("score") >= threshold, F.lit(False)))
