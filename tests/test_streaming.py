from pyspark.sql import functions as F

from hirelake.operators import monitoring as M
from hirelake.operators import predictions as P
from hirelake.plans import predictions, retrieval, streams
from hirelake.schema import FEATURES
from tests.conftest import data_dir


def _rows(df, cols):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.select(*cols).collect())


def test_dedup_stream_equals_distinct_rows_and_survives_restart(spark):
    base = data_dir("odd")
    log = spark.read.parquet(f"{base}/inference_log.parquet")
    first = streams.stream_dedup_inference_log(spark, base, run_id="restart-test")
    again = streams.stream_dedup_inference_log(spark, base, run_id="restart-test")
    want = log.dropDuplicates(["request_id"])
    assert first.count() == want.count() == again.count()
    assert first.select("request_id").distinct().count() == first.count()
    assert first.exceptAll(want.select(*first.columns)).count() == 0


def test_window_stream_equals_batch(spark):
    base = data_dir("odd")
    got = streams.stream_inference_windows(spark, base)
    flat = M.with_windows(M.flatten_inferences(spark.read.parquet(f"{base}/inference_log.parquet")))
    want = flat.groupBy("granularity", "window_start", "model_id").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("prediction").alias("positive_rate"), *[F.avg(f).alias(f) for f in FEATURES]
    )
    cols = want.columns
    assert _rows(got, cols) == _rows(want, cols)


def test_scoring_stream_equals_batch_rule(spark):
    base = data_dir("odd")
    got = streams.stream_prediction_scoring(spark, base, use_model=False, run_id="rule-stream")
    again = streams.stream_prediction_scoring(spark, base, use_model=False, run_id="rule-stream")
    want = P.rule_recommendations(predictions.prepared_requests(spark, base))
    cols = [c for c in want.columns if c != "missing_features"]
    assert _rows(got, cols) == _rows(want, cols) == _rows(again, cols)


def test_synced_index_equals_rebuild(spark):
    base = data_dir("odd")
    synced = retrieval.sync_resume_index(spark, base)
    from hirelake.operators.retrieval import index_rows

    rebuilt = index_rows(retrieval.resume_table_from(spark, base, version=2), 2)
    a = {r.candidate_id: list(r.embedding) for r in synced.collect()}
    b = {r.candidate_id: list(r.embedding) for r in rebuilt.collect()}
    assert a == b
    versions = {r.version for r in synced.collect()}
    assert versions <= {1, 2}


def test_model_stream_equals_batch_and_log_round_trips(spark, tmp_path):
    base = data_dir("sf0.01")
    log_path = str(tmp_path / "log")
    batch = predictions.score_prediction_requests(spark, base, log_path=log_path)
    stream = streams.stream_prediction_scoring(spark, base, run_id="model-stream")
    cols = [c for c in batch.columns if c != "missing_features"]
    assert _rows(stream, cols) == _rows(batch, cols)
    assert batch.filter("verdict = 'Refused' AND prediction IS NOT NULL").count() == 0
    assert batch.filter("source = 'model' AND (probability < 0 OR probability > 1)").count() == 0

    logged = M.flatten_inferences(spark.read.parquet(log_path))
    answered = batch.filter("prediction IS NOT NULL")
    assert logged.count() == answered.count()
    prepared = predictions.prepared_requests(spark, base)
    want = answered.select(F.col("request_id").cast("string").alias("request_id"), "prediction").join(
        prepared.select(F.col("request_id").cast("string").alias("request_id"), *[F.col(f).cast("double").alias(f) for f in FEATURES]),
        "request_id",
    )
    got = logged.select("request_id", "prediction", *FEATURES)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
