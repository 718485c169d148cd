"""Odd payloads, names and baselines, on rows made up for the tests."""

from pyspark.sql import functions as F

from hirelake.operators import monitoring
from hirelake.plans.monitoring import rows_of_days
from hirelake.schema import FEATURES

DAY_MS = 86_400_000


def _log(spark, rows):
    schema = "request_id string, timestamp_ms long, status_code int, model_id string, candidate_id string, request string, response string"
    record = '{"dataframe_records":[{' + ",".join(f'"{f}":50' for f in FEATURES) + "}]}"
    return spark.createDataFrame([(str(i), day * DAY_MS, 200, "m", "C1", record + tail, response) for i, (day, tail, response) in enumerate(rows)], schema)


def test_text_after_a_payload_makes_it_invalid(spark):
    rows = [(1, "", '{"predictions":[1]} x'), (1, " x", '{"predictions":[1]}'), (1, "", ' {"predictions":[1]} ')]
    rows += [(1, "", '{"predictions":[1]},{}'), (1, "", '{"predictions":[1]'), (1, "", "[]"), (1, "", ""), (1, "", None)]
    found = monitoring.flatten_inferences(_log(spark, rows)).orderBy("request_id").collect()
    assert [r["prediction"] for r in found] == [None, 1, 1] + [None] * 5
    assert [r[FEATURES[0]] for r in found] == [50.0, None] + [50.0] * 6


def test_drift_without_a_baseline_still_lists_every_feature(spark):
    counts = monitoring.day_counts(monitoring.flatten_inferences(_log(spark, [(1, "", '{"predictions":[1]}')] * 3)))
    rows = monitoring.feature_drift(counts, monitoring.flatten_inferences(_log(spark, []))).collect()
    assert len(rows) == 2 * len(FEATURES)
    assert all(r["n"] == 3 and r["mean_diff"] is None and r["psi"] is None and r["ks"] is None for r in rows)


def test_only_the_days_asked_for_are_read(spark):
    log = _log(spark, [(day, "", None) for day in range(400)])
    for days in ([7], [3, 4, 5, 390], list(range(0, 300, 2))):
        rows = rows_of_days(log, days).select((F.col("timestamp_ms") / DAY_MS).cast("int")).collect()
        assert sorted(r[0] for r in rows) == days
    assert rows_of_days(log, []).count() == 0
