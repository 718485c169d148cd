from pyspark.sql import functions as F
from hirelake.operators import ml as ML
from hirelake.plans import governance, monitoring, retrieval, tables
from hirelake.schema import FEATURES
from tests.conftest import data_dir


def test_silver_rerun_keeps_definition(spark):
    base = data_dir("odd")
    first = tables.build_silver_candidates(spark, base, database="t_rerun")
    spark.sql("ALTER TABLE t_rerun.candidates ALTER COLUMN email COMMENT 'kept'")
    second = tables.build_silver_candidates(spark, base, database="t_rerun")
    assert first.count() == second.count()
    assert spark.table("t_rerun.candidates").schema["email"].metadata.get("comment") == "kept"


def test_json_records_round_trip(spark):
    base = data_dir("odd")
    recs = governance.json_records(spark, base)
    gold = __import__("hirelake.plans.hiring", fromlist=["gold_from"]).gold_from(spark, base)
    parsed = recs.select(F.from_json("record", gold.schema).alias("r")).select("r.*")
    assert parsed.exceptAll(gold).count() == 0 and gold.exceptAll(parsed).count() == 0


def test_profile_quartiles_match_definition(spark):
    base = data_dir("odd")
    prof = {r.column_name: r for r in governance.column_profile(spark, base, database="t_prof").collect()}
    vals = sorted(
        r[0] for r in __import__("hirelake.plans.hiring", fromlist=["x"]).candidates_from(spark, base)
        .select("interview_score").dropna().collect()
    )
    n = len(vals)
    for q, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
        want = next(v for i, v in enumerate(vals) if (i + 1) >= q * n)
        assert prof["interview_score"][name] == want


def test_stratified_split_is_exact_and_stable(spark):
    df = spark.range(0, 2000).select(F.format_string("C%05d", "id").alias("candidate_id"), (F.col("id") % 3 == 0).cast("int").alias("label"))
    a = ML.stratified_split(df.repartition(3)).collect()
    b = ML.stratified_split(df.repartition(11)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    for c in (0, 1):
        n_c = sum(1 for r in a if r.label == c)
        t_c = sum(1 for r in a if r.label == c and r.split == "test")
        assert abs(t_c - 0.3 * n_c) <= 1


def test_exact_auc_against_pairs(spark):
    data = [(0.1, 0), (0.4, 1), (0.4, 0), (0.8, 1), (0.35, 1), (0.9, 0), (0.4, 1)]
    df = spark.createDataFrame(data, "probability double, label int").repartition(3)
    got = ML.exact_auc(df).first().roc_auc
    pos = [p for p, y in data if y == 1]
    neg = [p for p, y in data if y == 0]
    want = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg) / (len(pos) * len(neg))
    assert abs(got - want) < 1e-12


def test_models_learn_and_reload(spark):
    from hirelake.plans import ml

    base = data_dir("sf0.01")
    runs = {r.model_name: r for r in ml.train_hire_models(spark, base, database="t_ml").collect()}
    assert sum(r.is_champion for r in runs.values()) == 1
    for r in runs.values():
        assert r.roc_auc >= 0.85 and r.accuracy >= 0.75
    imp = ml.feature_importance(spark, base).collect()
    assert len(imp) == 16
    pend1 = ml.score_pending_candidates(spark, base).orderBy("candidate_id").collect()
    pend2 = ml.score_pending_candidates(spark, base).orderBy("candidate_id").collect()
    assert pend1 == pend2
    assert all((r.prediction == 1) == (r.probability > 0.5) for r in pend1 if r.probability != 0.5)


def test_inference_view_reads_first_record(spark):
    log = spark.createDataFrame(
        [
            ("r1", 1767225600123, 200, None, "c", '{"dataframe_records": [{"education_score": "85", "experience_score": 90.5}, {"education_score": 1}]}', '{"predictions": [1, 0]}'),
            ("r2", 1767225600123, 200, "m", "c", '{"dataframe_records": [{"education_score": "abc"}', '{"predictions": []}'),
            ("r3", 1767225600123, 500, "m", "c", "{}", "{}"),
        ],
        "request_id string, timestamp_ms long, status_code int, model_id string, candidate_id string, request string, response string",
    )
    from hirelake.operators.monitoring import flatten_inferences

    got = {r.request_id: r for r in flatten_inferences(log).collect()}
    assert set(got) == {"r1", "r2"}
    assert got["r1"].education_score == 85.0 and got["r1"].experience_score == 90.5 and got["r1"].prediction == 1
    assert got["r1"].model_id == "hire-classifier" and got["r1"].timestamp.microsecond == 123000
    assert got["r2"].education_score is None and got["r2"].prediction is None


def test_window_profile_week_starts_monday(spark):
    prof = monitoring.window_profile(spark, data_dir("odd"))
    weeks = prof.filter("granularity = 'week'").select(F.dayofweek("window_start").alias("d")).distinct().collect()
    assert [r.d for r in weeks] == [2]


def test_embeddings_are_unit_and_text_only(spark):
    base = data_dir("odd")
    emb = retrieval.embed_resumes(spark, base)
    norms = emb.select(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x).alias("n")).collect()
    assert all(abs(r.n - 1.0) < 1e-5 for r in norms)
    assert emb.select(F.size("embedding")).distinct().count() == 1


def test_search_scores_in_range(spark):
    res = retrieval.search_resumes(spark, data_dir("odd")).collect()
    assert all(0.0 <= r.score <= 1.0 for r in res)
    per_q = {}
    for r in res:
        per_q.setdefault(r.query_id, []).append(r.rank)
    assert all(sorted(v) == list(range(1, len(v) + 1)) and len(v) <= 3 for v in per_q.values())


def test_features_constant():
    assert len(FEATURES) == 8


def test_incremental_monitor_refresh_equals_full_run(spark, tmp_path):
    """Refresh on the first half of a log, then on the whole log, and
    compare every monitor table with a full run on the whole log."""
    import shutil

    from hirelake.plans import monitoring as MP

    base = data_dir("odd")
    half = tmp_path / "half"
    half.mkdir()
    for f in ("bronze_candidates", "bronze_job_requirements"):
        shutil.copy(f"{base}/{f}.parquet", half / f"{f}.parquet")
    log = spark.read.parquet(f"{base}/inference_log.parquet")
    log.filter(F.col("timestamp_ms") % 2 == 0).coalesce(1).write.parquet(str(half / "inference_log.parquet"))

    MP.drift_monitor_refresh(spark, str(half), database="t_inc")
    MP.drift_monitor_refresh(spark, base, database="t_inc")
    MP.drift_monitor_refresh(spark, base, database="t_full", full=True)
    for t in MP.MONITOR_TABLES.values():
        inc, ful = spark.table(f"t_inc.{t}"), spark.table(f"t_full.{t}")
        cols = ful.columns
        r1 = sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in inc.select(*cols).collect())
        r2 = sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in ful.collect())
        assert r1 == r2, t


def test_approximations_within_stated_error(spark):
    base = data_dir("sf0.01")
    log = spark.read.parquet(f"{base}/inference_log.parquet")
    calls = log.dropDuplicates(["request_id"]).withColumn("model_id", F.coalesce("model_id", F.lit("hire-classifier")))
    approx = {(r.request_date, r.model_id): r for r in monitoring.approx_latency_percentiles(spark, base).collect()}
    groups = {}
    for r in calls.select("request_date", "model_id", "execution_ms").collect():
        groups.setdefault((r.request_date, r.model_id), []).append(r.execution_ms)
    for key, vals in groups.items():
        vals.sort()
        n = len(vals)
        a = approx[key]
        assert a.calls == n
        for q, v in ((0.5, a.p50), (0.95, a.p95), (0.99, a.p99)):
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n + 1
    exact = {
        r.request_date: r.n
        for r in log.filter("status_code = 200 AND candidate_id IS NOT NULL")
        .groupBy("request_date").agg(F.countDistinct("candidate_id").alias("n")).collect()
    }
    for r in monitoring.approx_distinct_scored_candidates(spark, base).collect():
        assert abs(r.distinct_candidates - exact[r.request_date]) <= 0.05 * exact[r.request_date]


def test_approx_profile_close_to_exact(spark):
    base = data_dir("odd")
    ex = {r.column_name: r for r in governance.column_profile(spark, base, database="t_prof2").collect()}
    ap = {r.column_name: r for r in governance.approx_column_profile(spark, base).collect()}
    assert set(ex) == set(ap)
    for c, e in ex.items():
        a = ap[c]
        assert (a.rows, a.nulls, a.min_value, a.max_value) == (e.rows, e.nulls, e.min_value, e.max_value)
        assert abs(a.distinct_values - e.distinct_values) <= 0.05 * max(e.distinct_values, 1)
        if e.mean is not None:
            assert abs(a.mean - e.mean) <= 1e-9 * max(1.0, abs(e.mean))


def test_embedding_for_text_without_word_tokens(spark):
    from hirelake.operators.retrieval import embed_texts

    df = spark.createDataFrame([(1, "— … —"), (2, "   "), (3, "Payroll audit")], "k int, resume_text string")
    got = {r.k: r.embedding for r in embed_texts(df).collect()}
    assert set(got) == {1, 3}
    assert abs(sum(x * x for x in got[1]) - 1.0) < 1e-5
