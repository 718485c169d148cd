"""Alerts from the prediction monitor: runs of windows outside their limits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.operators.monitoring import FEATURE_DRIFT_SQL, PREDICTION_DRIFT_SQL, WINDOW_PROFILE_SQL

# The most that a window may show of each kind.
LIMITS = {"feature_drift": 0.2, "prediction_drift": 0.1, "data_quality": 0.05}
TOLERANCE = 1e-9

ALERT_KEY = ["granularity", "model_id", "kind", "feature", "first_window"]


def _measured(windows: DataFrame, kind: str, feature: Column, value: Column, limit: float) -> DataFrame:
    rows = windows.select("granularity", "window_start", "model_id", F.lit(kind).alias("kind"), feature.alias("feature"), value.alias("value"))
    return rows.filter(F.col("value") > limit + TOLERANCE)


def drift_alerts(profile: DataFrame, predictions: DataFrame, features: DataFrame, limits: dict[str, float] | None = None) -> DataFrame:
    """One row per alert: a longest run of adjacent windows of one granularity,
    model and feature that all exceed the limit of one kind.

    Takes the monitor's window profiles, prediction drift and feature drift. A
    missing window, one without a value, or one within its limit ends the run.
    peak is the largest value in it; is_open tells whether it lasts until the
    latest window in which the model was called.
    """
    most = LIMITS | (limits or {})
    overall = profile.filter("slice = 'all'")
    outside = [
        _measured(features, "feature_drift", F.col("feature"), F.col("psi"), most["feature_drift"]),
        _measured(predictions, "prediction_drift", F.lit("prediction"), F.abs("diff_prev"), most["prediction_drift"]),
        _measured(overall, "data_quality", F.col("feature"), (F.col("null_count") + F.col("out_of_range")) / F.col("rows"), most["data_quality"]),
    ]
    # Windows are numbered by the calendar. In a run, that number and the place
    # among the exceeding windows grow alike.
    number = F.floor(F.datediff("window_start", F.lit("1970-01-01")) / F.when(F.col("granularity") == "week", 7).otherwise(1))
    series = ["granularity", "model_id", "kind", "feature"]
    place = F.row_number().over(Window.partitionBy(*series).orderBy("window_start"))
    runs = reduce(DataFrame.unionAll, outside).withColumn("_run", number - place).groupBy(*series, "_run")
    alerts = runs.agg(
        F.min("window_start").alias("first_window"),
        F.max("window_start").alias("last_window"),
        F.count("*").cast("int").alias("windows"),
        F.max("value").alias("peak"),
    )
    latest = overall.groupBy("granularity", "model_id").agg(F.max("window_start").alias("_latest"))
    return alerts.join(latest, ["granularity", "model_id"], "left").select(
        *ALERT_KEY, "last_window", "windows", "peak", F.coalesce(F.col("last_window") == F.col("_latest"), F.lit(False)).alias("is_open")
    )


# Reference SQL: alerts at the default limits.
DRIFT_ALERTS_SQL = f"""
WITH profile AS (SELECT * FROM ({WINDOW_PROFILE_SQL}) WHERE slice = 'all'),
measured AS (
  SELECT granularity, window_start, model_id, 'feature_drift' AS kind, feature, psi AS value, 0.2 AS most FROM ({FEATURE_DRIFT_SQL})
  UNION ALL
  SELECT granularity, window_start, model_id, 'prediction_drift', 'prediction', abs(diff_prev), 0.1 FROM ({PREDICTION_DRIFT_SQL})
  UNION ALL
  SELECT granularity, window_start, model_id, 'data_quality', feature, (null_count + out_of_range) / rows, 0.05 FROM profile
),
outside AS (SELECT * FROM measured WHERE value > most + 1e-9),
starts AS (
  SELECT o.*, CASE WHEN lag(window_start) OVER w = window_start - CASE granularity WHEN 'day' THEN INTERVAL 1 DAY ELSE INTERVAL 7 DAY END
    THEN 0 ELSE 1 END AS starts
  FROM outside o WINDOW w AS (PARTITION BY granularity, model_id, kind, feature ORDER BY window_start)
),
runs AS (SELECT *, sum(starts) OVER (PARTITION BY granularity, model_id, kind, feature ORDER BY window_start) AS run FROM starts)
SELECT r.granularity, r.model_id, kind, feature, min(window_start) AS first_window, max(window_start) AS last_window,
  CAST(count(*) AS INTEGER) AS windows, max(value) AS peak, max(window_start) = any_value(l.latest) AS is_open
FROM runs r JOIN (SELECT granularity, model_id, max(window_start) AS latest FROM profile GROUP BY ALL) l
  ON l.granularity = r.granularity AND l.model_id = r.model_id
GROUP BY r.granularity, r.model_id, kind, feature, run
"""
