"""Prediction monitoring jobs over the landed inference log."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.operators import alerts
from hirelake.operators import monitoring as M
from hirelake.plans.hiring import candidates_from
from hirelake.schema import DEFAULT_MODEL_ID
from hirelake.session import written
from hirelake.sources.inputs import read_input
from hirelake.sources.sinks import qualified
from hirelake.sources.tables import overwrite_table, table_exists

_DAY_MS = 86_400_000
INFERENCE_VIEW = "inference_view"
BASELINE_VIEW = "baseline_view"


def _log(spark, base_dir):
    return read_input(spark, base_dir, "inference_log")


def _day_counts(log: DataFrame) -> DataFrame:
    return M.day_counts(M.flatten_inferences(log))


def build_inference_view(spark: SparkSession, base_dir: str, view: str = INFERENCE_VIEW) -> DataFrame:
    """Publish the flattened inference rows as a view over the log."""
    M.flatten_inferences(_log(spark, base_dir)).createOrReplaceTempView(view)
    return spark.table(view)


def baseline_view(spark: SparkSession, base_dir: str, view: str = BASELINE_VIEW) -> DataFrame:
    """Publish decided candidates in the inference shape as a view."""
    M.baseline_view(candidates_from(spark, base_dir)).createOrReplaceTempView(view)
    return spark.table(view)


def attach_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.attach_labels(M.flatten_inferences(_log(spark, base_dir)), candidates_from(spark, base_dir))


def window_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.window_profile(_day_counts(_log(spark, base_dir)))


def prediction_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.prediction_drift(_day_counts(_log(spark, base_dir)), M.baseline_view(candidates_from(spark, base_dir)))


def model_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.model_quality(attach_labels(spark, base_dir))


MONITOR_TABLES = {
    "window_profile": "monitor_window_profiles",
    "prediction_drift": "monitor_prediction_drift",
    "feature_drift": "monitor_feature_drift",
}
DAYS_TABLE = "monitor_day_counts"
MARKS_TABLE = "monitor_log_marks"
BASELINE_TABLE = "monitor_baseline_fingerprint"
ALERTS_TABLE = "monitor_alerts"
NEW_ALERTS_TABLE = "monitor_new_alerts"
WINDOW_KEYS = ["granularity", "window_start", "model_id"]


# More stretches of days than this are read as one.
MOST_STRETCHES = 100


def _monitor_outputs(counts: DataFrame, base: DataFrame) -> dict[str, DataFrame]:
    return {
        "window_profile": M.window_profile(counts),
        "prediction_drift": M.prediction_drift(counts, base),
        "feature_drift": M.feature_drift(counts, base),
    }


def _fingerprint(df: DataFrame) -> DataFrame:
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(F.xxhash64(*df.columns) % 1_000_000_007), F.lit(0)).alias("hash"),
    )


def _log_marks(log: DataFrame) -> DataFrame:
    """Number and hash of the log's rows per day and model.

    A call's payloads never change once it is logged, so they are not read: a
    row is known by its id, time, status and model. One that is repeated or
    removed, or gets another of these, changes the mark of its day.
    """
    day = M.window_start(F.timestamp_millis("timestamp_ms"), "day").alias("timestamp")
    model = F.coalesce("model_id", F.lit(DEFAULT_MODEL_ID)).alias("model_id")
    known_by = F.xxhash64("request_id", "timestamp_ms", "status_code", "model_id")
    rows = log.select(day, model, (known_by % 1_000_000_007).alias("_hash"))
    return rows.groupBy("timestamp", "model_id").agg(F.count("*").alias("rows"), F.sum("_hash").alias("hash"))


def rows_of_days(log: DataFrame, days: list[int]) -> DataFrame:
    """The log's rows of the given days, counted from 1970. The stretches that
    they form are ranges of time, by which a scan skips the rest of the log."""
    day = F.floor(F.col("timestamp_ms") / _DAY_MS)
    stretches: list[list[int]] = []
    for d in sorted(days):
        if stretches and d == stretches[-1][1] + 1:
            stretches[-1][1] = d
        else:
            stretches.append([d, d])
    if len(stretches) > MOST_STRETCHES:
        return log.filter(F.col("timestamp_ms").between(min(days) * _DAY_MS, (max(days) + 1) * _DAY_MS - 1) & day.isin(days))
    ranges = [F.col("timestamp_ms").between(a * _DAY_MS, (b + 1) * _DAY_MS - 1) for a, b in stretches]
    return log.filter(reduce(Column.__or__, ranges, F.lit(False)))


def _shifted(windows: DataFrame, times: int) -> DataFrame:
    """The windows that many steps later."""
    step = F.when(F.col("granularity") == "day", F.expr(M.GRAIN_STEP["day"])).otherwise(F.expr(M.GRAIN_STEP["week"]))
    return windows.withColumn("window_start", F.col("window_start") + step * times)


def _refresh_windows(spark: SparkSession, log: DataFrame, base: DataFrame, changed: DataFrame, names: dict[str, str], database: str | None) -> None:
    """Count the changed days anew and recompute the windows that hold one,
    and for the prediction drift also those after them, whose previous window
    changed. The log is read for the changed days only."""
    days = written(changed.select("timestamp").distinct(), "days")
    # At most one number for each day that the log covers.
    numbers = [r[0] for r in days.select(F.floor(F.unix_millis("timestamp") / _DAY_MS)).collect()]
    kept = spark.table(qualified(DAYS_TABLE, database)).join(days, "timestamp", "left_anti")
    overwrite_table(kept.unionByName(_day_counts(rows_of_days(log, numbers))), DAYS_TABLE, database)

    touched = written(M.with_windows(changed.select("timestamp", "model_id").distinct()).select(*WINDOW_KEYS).distinct(), "touched")
    following = touched.union(_shifted(touched, 1)).distinct()
    needed = written(following.union(_shifted(following, -1)).distinct(), "needed")
    # Every needed day lies in a needed week.
    weeks = needed.filter("granularity = 'week'").select(F.col("window_start").alias("_week")).distinct()
    counts = spark.table(qualified(DAYS_TABLE, database))
    counts = written(counts.join(weeks, M.window_start(F.col("timestamp"), "week") == F.col("_week"), "left_semi"), "day_counts")
    for k, df in _monitor_outputs(counts, base).items():
        keys = following if k == "prediction_drift" else touched
        fresh = df.join(keys, WINDOW_KEYS, "left_semi")
        kept = spark.table(names[k]).join(keys, WINDOW_KEYS, "left_anti")
        overwrite_table(kept.unionByName(fresh), MONITOR_TABLES[k], database)


def refresh_monitor(
    spark: SparkSession, log: DataFrame, candidates: DataFrame, database: str | None = None, full: bool = False
) -> DataFrame:
    """Refresh the monitor for a log and return the feature drift table.

    Publishes the inference and baseline views, and keeps the counts of each
    day and three tables made from them: window profiles, prediction drift and
    feature drift. A refresh compares the log's rows per day and model with
    those of the last one, and replaces only the windows around days that
    differ, whether rows came, came again or went. A changed baseline makes
    all windows new from the stored counts, full=True from the log. The result
    equals a full run on the same log.
    """
    M.flatten_inferences(log).createOrReplaceTempView(INFERENCE_VIEW)
    base = M.baseline_view(candidates)
    base.createOrReplaceTempView(BASELINE_VIEW)
    names = {k: qualified(v, database) for k, v in MONITOR_TABLES.items()}
    have_state = all(table_exists(spark, t, database) for t in [*MONITOR_TABLES.values(), DAYS_TABLE, MARKS_TABLE, BASELINE_TABLE])
    # The baseline's identity is its rows without the load time.
    fp_now = _fingerprint(base.drop("timestamp"))
    marks = written(_log_marks(log), "marks")
    if full or not have_state:
        overwrite_table(_day_counts(log), DAYS_TABLE, database)
    else:
        before = spark.table(qualified(MARKS_TABLE, database))
        changed = written(marks.exceptAll(before).union(before.exceptAll(marks)), "changed")
        if not changed.isEmpty():
            _refresh_windows(spark, log, base, changed, names, database)
    if full or not have_state or not fp_now.exceptAll(spark.table(qualified(BASELINE_TABLE, database))).isEmpty():
        for k, df in _monitor_outputs(spark.table(qualified(DAYS_TABLE, database)), base).items():
            overwrite_table(df, MONITOR_TABLES[k], database)
    overwrite_table(marks, MARKS_TABLE, database)
    overwrite_table(fp_now, BASELINE_TABLE, database)
    return spark.table(names["feature_drift"])


def drift_monitor_refresh(
    spark: SparkSession, base_dir: str, database: str | None = None, full: bool = False
) -> DataFrame:
    return refresh_monitor(spark, _log(spark, base_dir), candidates_from(spark, base_dir), database, full)


def drift_alerts(spark: SparkSession, base_dir: str, database: str | None = None) -> DataFrame:
    """Refresh the monitor and write its alerts as a table, and those that the
    last run did not have as another, for whoever sends them on."""
    drift = drift_monitor_refresh(spark, base_dir, database)
    profile, predictions = (spark.table(qualified(MONITOR_TABLES[k], database)) for k in ("window_profile", "prediction_drift"))
    found = written(alerts.drift_alerts(profile, predictions, drift), "alerts")
    new = found
    if table_exists(spark, ALERTS_TABLE, database):
        new = found.join(spark.table(qualified(ALERTS_TABLE, database)), alerts.ALERT_KEY, "left_anti")
    # The new ones first: a run that stops in between reports them again.
    overwrite_table(new.select(*found.columns), NEW_ALERTS_TABLE, database)
    return spark.table(overwrite_table(found, ALERTS_TABLE, database))


def drift_monitor_increment(spark: SparkSession, base_dir: str, database: str | None = None) -> DataFrame:
    """Refresh the monitor, then again with the rows of inference_log_update,
    and return the drift in the windows that these rows touch."""
    log, update = _log(spark, base_dir), read_input(spark, base_dir, "inference_log_update")
    candidates = candidates_from(spark, base_dir)
    refresh_monitor(spark, log, candidates, database)
    drift = refresh_monitor(spark, log.unionByName(update), candidates, database)
    brought = M.new_values(M.flatten_inferences(update))
    return drift.join(brought, [*WINDOW_KEYS, "feature"]).select(
        *WINDOW_KEYS, "feature", "n", "new_values", "mean_diff", "psi", "ks"
    )


def unify_inference_logs(spark: SparkSession, logs: dict[str, tuple[str, DataFrame]], view: str = "unified_inferences") -> DataFrame:
    """Publish the logs of several endpoints as one view (see unify_logs)."""
    M.unify_logs(logs).createOrReplaceTempView(view)
    return spark.table(view)


def daily_prediction_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.daily_prediction_volume(_log(spark, base_dir))


def approx_latency_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.approx_latency_percentiles(_log(spark, base_dir))


def approx_distinct_scored_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.approx_distinct_scored_candidates(_log(spark, base_dir))


def most_scored_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.most_scored_candidates(_log(spark, base_dir), k=10)
