"""Joins with hot keys, changed resumes and monitor alerts, on rows made up for
the tests."""

import datetime as dt

from pyspark.sql import functions as F

from hirelake.operators import joins
from hirelake.operators.alerts import drift_alerts
from hirelake.operators.matching import sourced_candidates
from hirelake.operators.resumes import resume_changes


def test_a_hot_key_is_spread_and_joins_as_before(spark):
    half = F.when(F.col("id") % 2 == 0, "hot").when(F.col("id") % 101 != 0, F.concat(F.lit("k"), F.col("id") % 3000))
    fact = spark.range(60_000).withColumn("key", half)
    dim = spark.range(2500).select(F.concat(F.lit("k"), "id").alias("name"), F.col("id").alias("value"))
    dim = dim.union(spark.createDataFrame([("hot", -1)], "name string, value long"))
    hot = joins.hot_keys(fact, "key")
    assert list(hot) == ["hot"] and 95 <= hot["hot"] <= 105
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        found = joins.join_spread_dimension(fact, dim, "key", "name")
        tasks = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
        assert max(tasks) < 2 * sorted(tasks)[len(tasks) // 2]
        plain = fact.join(dim, F.col("key") == F.col("name"), "left")
        assert found.columns == plain.columns
        assert found.exceptAll(plain).isEmpty() and plain.exceptAll(found).isEmpty()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        spark.conf.set("spark.sql.adaptive.enabled", True)
    assert joins.join_spread_dimension(fact.limit(0), dim, "key", "name").count() == 0


def test_changed_resumes_by_digest(spark):
    schema = "resume_filename string, resume_text string"
    old = spark.createDataFrame([("same", "a"), ("case", "a"), ("gone", "x"), ("blank", "")], schema)
    new = spark.createDataFrame([("same", "a"), ("case", "A"), ("new", "a"), ("blank", " ")], schema)
    changes = resume_changes(old, new)
    assert {tuple(r) for r in changes.collect()} == {("case", "update", "A"), ("gone", "delete", None), ("new", "insert", "a"), ("blank", "update", " ")}
    assert "BroadcastHashJoin" in changes._jdf.queryExecution().toString()
    assert resume_changes(new, new).isEmpty()


def test_alerts_are_longest_runs_of_adjacent_windows(spark):
    def day(i):
        return dt.datetime(2024, 2, 26) + dt.timedelta(days=i)

    psi = {0: 0.3, 1: 0.5, 2: 0.2, 3: 0.21, 5: 0.9, 6: None, 7: 0.4}
    features = spark.createDataFrame([("day", day(i), "m", "f", v) for i, v in psi.items()] + [("week", day(7 * i), "m", "f", 1.0) for i in (0, 1, 3)], "granularity string, window_start timestamp, model_id string, feature string, psi double")
    predictions = spark.createDataFrame([("day", day(i), "m", v) for i, v in enumerate([None, -0.3, 0.1])], "granularity string, window_start timestamp, model_id string, diff_prev double")
    profile = spark.createDataFrame(
        [("day", day(i), "m", s, "f", 20, 1, 1 if i == 4 else 0) for i in range(8) for s in ("all", "0")],
        "granularity string, window_start timestamp, model_id string, slice string, feature string, rows long, null_count long, out_of_range long",
    )
    found = drift_alerts(profile, predictions, features).collect()
    runs = {(r["granularity"], r["kind"], r["first_window"]): (r["last_window"], r["windows"], r["peak"], r["is_open"]) for r in found}
    assert runs == {
        ("day", "feature_drift", day(0)): (day(1), 2, 0.5, False),
        ("day", "feature_drift", day(3)): (day(3), 1, 0.21, False),
        ("day", "feature_drift", day(5)): (day(5), 1, 0.9, False),
        ("day", "feature_drift", day(7)): (day(7), 1, 0.4, True),
        ("week", "feature_drift", day(0)): (day(7), 2, 1.0, False),
        ("week", "feature_drift", day(21)): (day(21), 1, 1.0, False),
        ("day", "prediction_drift", day(1)): (day(1), 1, 0.3, False),
        ("day", "data_quality", day(4)): (day(4), 1, 0.1, False),
    }


def _shuffled_rows(plan):
    """Rows that the shuffles of a plan that has run have written."""
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return _shuffled_rows(plan.executedPlan())
    if kind.endswith("QueryStageExec"):
        return _shuffled_rows(plan.plan())
    own = plan.metrics().apply("shuffleRecordsWritten").value() if kind == "ShuffleExchangeExec" else 0
    return own + sum(_shuffled_rows(plan.children().apply(i)) for i in range(plan.children().size()))


def test_sourcing_does_not_shuffle_candidates_for_every_ranking(spark):
    n = 4000
    gold = spark.range(n).selectExpr(
        "concat('C', id) AS candidate_id", "concat('J', id % 900) AS job_id", "cast(id % 997 AS double) AS total_score", "0 AS hired",
        "cast(id % 11 AS int) AS years_total_experience", "cast(id % 7 AS int) AS years_hr_experience", "cast(id % 5 AS int) AS years_leadership",
    )
    jobs = spark.range(40).selectExpr(
        "concat('J', id) AS job_id", "cast(id % 10 AS int) AS min_years_experience", "cast(id % 4 AS int) AS min_hr_years", "1 AS min_leadership_years"
    )
    found = sourced_candidates(gold, jobs)
    assert len(found.collect()) == 5 * 40
    assert _shuffled_rows(found._jdf.queryExecution().executedPlan()) < 4 * n
