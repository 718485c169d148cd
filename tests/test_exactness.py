"""Ranks, streams, search and the monitor on inputs that used to expose
lost rows, late rows or single odd values."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from hirelake.functions.text import word_tokens
from hirelake.operators import monitoring, retrieval
from hirelake.operators.ml import exact_auc
from hirelake.operators.ranking import global_rank
from hirelake.plans import monitoring as jobs
from hirelake.sources.csv import csv_scan
from hirelake.streaming import jobs as streams


def test_global_rank_numbers_every_row_of_a_wide_table(spark):
    wide = spark.range(300_000).select("id", *[F.sha2(F.concat(F.lit(str(i)), "id"), 256).alias(f"c{i}") for i in range(5)])
    ranked = global_rank(wide, [F.col("c0"), F.col("id")])
    assert ranked.select("id").distinct().count() == 300_000
    lowest, highest, distinct = ranked.agg(F.min("rank"), F.max("rank"), F.countDistinct("rank")).first()
    assert (lowest, highest, distinct) == (1, 300_000, 300_000)


def test_auc_is_the_same_each_time_and_equals_sparks(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    scores = spark.range(200_000).select(F.rand(5).alias("probability"), (F.rand(6) < 0.3).cast("double").alias("label"))
    scores = scores.cache()
    first, again = (exact_auc(scores).first()[0] for _ in range(2))
    spark_auc = BinaryClassificationEvaluator(rawPredictionCol="probability", numBins=0).evaluate(scores)
    assert first == again == pytest.approx(spark_auc, abs=1e-9)


def test_stream_keeps_rows_that_arrive_in_reverse_order(spark, tmp_path):
    log = spark.read.parquet(f"{data_dir('odd')}/inference_log.parquet")
    folder = tmp_path / "in"
    days = sorted(r[0] for r in log.select("request_date").distinct().collect())
    thirds = [days[: len(days) // 3], days[len(days) // 3 : 2 * len(days) // 3], days[2 * len(days) // 3 :]]
    out, state = str(tmp_path / "out"), str(tmp_path / "state")
    for part in reversed(thirds):
        log.filter(F.col("request_date").isin(part)).coalesce(1).write.mode("append").parquet(f"{folder}/inference_log.parquet")
        # The first run sees a folder that holds one file.
        streams.dedup_inference_log(streams.read_stream(spark, str(folder), "inference_log"), out, state)
    found = spark.read.parquet(out).select(*log.columns)
    assert found.exceptAll(log.distinct()).isEmpty() and log.distinct().exceptAll(found).isEmpty()


def test_refresh_after_new_late_repeated_and_removed_rows_equals_a_full_run(spark, tmp_path):
    import shutil

    base = data_dir("odd")
    log = spark.read.parquet(f"{base}/inference_log.parquet")
    last = log.agg(F.max("request_date")).first()[0]
    earlier = log.filter(F.col("request_date") < last)
    copies = earlier.orderBy("timestamp_ms", "request_id").limit(3)
    steps = [earlier, log, log.unionAll(copies), log.filter(F.crc32(F.col("request_id").cast("binary")) % 50 != 0)]
    for i, rows in enumerate(steps):
        folder = tmp_path / str(i)
        folder.mkdir()
        for name in ("bronze_candidates", "bronze_job_requirements"):
            shutil.copy(f"{base}/{name}.parquet", folder / f"{name}.parquet")
        rows.coalesce(1).write.parquet(str(folder / "inference_log.parquet"))
        jobs.drift_monitor_refresh(spark, str(folder), database="t_steps")
        if i == 0:
            continue
        jobs.drift_monitor_refresh(spark, str(folder), database="t_whole", full=True)
        for table in jobs.MONITOR_TABLES.values():
            want, got = ({_rounded(r) for r in spark.table(f"{d}.{table}").collect()} for d in ("t_whole", "t_steps"))
            assert got == want, (i, table)


def _rounded(row):
    return tuple(sorted((k, round(v, 8) if isinstance(v, float) else v) for k, v in row.asDict().items()))


def test_search_returns_k_resumes_even_without_common_words(spark):
    queries = spark.createDataFrame([(1, "java"), (2, "cobol"), (3, " ")], "query_id long, query_text string")
    rows = [("C3", "java java"), ("C1", "python"), ("C2", "go"), ("C4", "sql"), ("C5", "")]
    resumes = spark.createDataFrame(rows, "candidate_id string, resume_text string")
    top = retrieval.similarity_top_k(queries, resumes, 3).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.rank, r.candidate_id, r.score) for r in top] == [
        (1, 1, "C3", 1.0), (1, 2, "C1", 0.0), (1, 3, "C2", 0.0),
        (2, 1, "C1", 0.0), (2, 2, "C2", 0.0), (2, 3, "C3", 0.0),
    ]


def test_huge_prediction_is_null(spark):
    log = spark.read.parquet(f"{data_dir('odd')}/inference_log.parquet").filter("status_code = 200").limit(1)
    flat = monitoring.flatten_inferences(log.withColumn("response", F.lit('{"predictions": [99999999999]}')))
    assert flat.first()["prediction"] is None


def test_doubled_quotes_in_csv(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,title\n1,"Head of ""People"", EMEA"\n')
    assert csv_scan(spark, str(tmp_path / "a.csv")).first()["title"] == 'Head of "People", EMEA'


def test_id_that_ends_in_a_line_break_is_invalid(spark):
    ids = spark.createDataFrame([("C12\n",), ("c0012",)], "candidate_id string")
    files = spark.createDataFrame([("resume_12.pdf",)], "resume_filename string")
    found = {r.lookup_id: r.status for r in retrieval.resume_lookup(ids, files).collect()}
    assert found == {"C12\n": "invalid", "c0012": "found"}


def test_words_are_found_before_they_are_lower_cased(spark):
    row = spark.createDataFrame([("İstanbul HR",)], "t string").select(word_tokens("t").alias("w")).first()
    assert len(row["w"]) == 2
