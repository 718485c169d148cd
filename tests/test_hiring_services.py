"""Requirement checks, sourcing, evaluation pairs, exports, masking, search
over the stored index, and the log of several endpoints."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from hirelake.functions.masking import count_phone_numbers, mask_phone_numbers
from hirelake.operators import matching, monitoring, quality
from hirelake.plans import governance, hiring, ml, retrieval
from hirelake.plans import monitoring as monitor
from hirelake.sources.inputs import read_input
from hirelake.sources.sinks import read_json_lines
from reference import duck, rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (hiring.check_job_requirements, matching.REQUIREMENT_CHECKS_SQL),
        (hiring.source_candidates_for_jobs, matching.SOURCED_CANDIDATES_SQL),
    ],
)
def test_equals_reference_sql(spark, scale, job, sql):
    base = data_dir(scale)
    found = rows(job(spark, base).collect())
    assert found and found == rows(duck(base, sql))


def test_export_reads_back_the_same_and_damage_is_reported(spark, tmp_path):
    assert [r["status"] for r in governance.json_records_folder(spark, data_dir("odd")).select("status").distinct().collect()] == ["same"]
    table = spark.createDataFrame([("a", 1), ("b", None), ("c", 3), ("d", 4)], "id string, n int")
    lines = ['{"id":"a","n":1}', '{"id":"b","n":0}', '{"id":"d","n":4}', '{"id":"d","n":4}', '{"id":"e","n":5}', '{"id":"c","n"']
    (tmp_path / "part.json").write_text("\n".join(lines))
    found = quality.compare_records(table, read_json_lines(spark, str(tmp_path), table.schema), "id")
    assert {r["id"]: r["status"] for r in found.collect()} == {
        "a": "same", "b": "changed", "c": "missing", "d": "repeated", "e": "extra", None: "invalid"
    }


def test_phone_numbers_in_texts(spark):
    # Numbers made up for the test.
    cases = {
        "call 555-123-4567.": ("call ***-***-4567.", 1),
        "+1 555.123 4567\n(x)": ("***-***-4567\n(x)", 1),
        "5+1-555-123-4567": ("5***-***-4567", 1),
        "1555-123-4567 555-123-45678 555--123-4567": (None, 0),
        "555-123-4567 555-123-9999": ("***-***-4567 ***-***-9999", 2),
        "": ("", 0),
    }
    df = spark.createDataFrame([(t,) for t in cases], "t string")
    masked = df.select("t", mask_phone_numbers(F.col("t")).alias("m"), count_phone_numbers(F.col("t")).alias("n"))
    assert {r["t"]: (r["m"], r["n"]) for r in masked.collect()} == {t: (m if n else t, n) for t, (m, n) in cases.items()}
    assert masked.select(count_phone_numbers(F.col("m")).alias("n")).filter("n > 0").isEmpty()
    assert retrieval.mask_resume_texts(spark, data_dir()).count() == retrieval.resume_table_from(spark, data_dir()).count()


def test_readers_differ_only_in_the_phones_they_see(spark):
    # Readers and groups made up for the test; the case of a group's name counts.
    readers = {"reader-a": ["all", "the boss's"], "reader-b": ["all", "The Boss's"], "reader-c": []}
    seen = governance.publish_reader_views(spark, data_dir(), readers, "the boss's")
    full = hiring.candidates_from(spark, data_dir()).select("candidate_id", "phone")
    whose = {r: seen.filter(F.col("reader") == r).drop("reader") for r in readers}
    assert whose["reader-a"].select("candidate_id", "phone").exceptAll(full).isEmpty()
    assert not whose["reader-a"].exceptAll(whose["reader-b"]).isEmpty()
    assert whose["reader-b"].exceptAll(whose["reader-c"]).isEmpty()
    assert whose["reader-c"].filter("phone NOT LIKE '***-***-%'").isEmpty()
    assert whose["reader-a"].drop("phone").exceptAll(whose["reader-b"].drop("phone")).isEmpty()
    unknown = spark.table("candidates_for_reader")
    assert unknown.filter("phone NOT LIKE '***-***-%'").isEmpty() and unknown.count() == full.count()


def test_index_search_equals_brute_force(spark):
    import zlib

    def vector(text):
        v = np.zeros(256)
        for t in re.findall(r"[^\W_]+", text or ""):
            v[zlib.crc32(t.lower().encode()) % 256] += 1
        return v / (np.linalg.norm(v) or 1)

    found = retrieval.search_resume_index(spark, data_dir(), exact=True).toPandas()
    resumes = retrieval.resume_table_from(spark, data_dir()).select("candidate_id", "resume_text").toPandas()
    index = np.stack([vector(t) for t in resumes["resume_text"]])
    queries = {r["query_id"]: vector(r["query_text"]) for r in read_input(spark, data_dir(), "search_queries").collect()}
    assert set(found["query_id"]) == {q for q, v in queries.items() if v.any()}
    for query_id, part in found.groupby("query_id"):
        best = np.sort(index @ queries[query_id])[::-1][:3]
        assert np.allclose(part.sort_values("rank")["score"], best, atol=1e-6)

    last = found.groupby("query_id")["score"].min()
    near = retrieval.search_resume_index(spark, data_dir()).toPandas()
    assert not near.duplicated(["query_id", "candidate_id"]).any() and near["rank"].max() <= 3
    right = near["score"] >= near["query_id"].map(last) - 1e-6
    assert right.sum() >= 0.9 * len(found)


def test_replayed_verdicts_add_up_and_repeat(spark):
    first = ml.replay_log_on_champion(spark, data_dir()).collect()
    assert first and rows(first) == rows(ml.replay_log_on_champion(spark, data_dir()).collect())
    for r in first:
        assert r["champion_positive"] == r["logged_positive"] - r["hire_to_reject"] + r["reject_to_hire"]


def test_increment_equals_the_touched_windows_of_a_full_run(spark):
    base = data_dir("odd")
    found = monitor.drift_monitor_increment(spark, base)
    log, update = (read_input(spark, base, t) for t in ("inference_log", "inference_log_update"))
    cols = [c for c in found.columns if c != "new_values"]
    touched = monitoring.with_windows(monitoring.flatten_inferences(update)).select(*monitor.WINDOW_KEYS).distinct()
    full = monitoring.feature_drift(
        monitoring.day_counts(monitoring.flatten_inferences(log.unionByName(update))), monitoring.baseline_view(hiring.candidates_from(spark, base))
    )
    expected = full.join(touched, monitor.WINDOW_KEYS, "left_semi")
    assert rows(found.select(*cols).collect()) == rows(expected.select(*cols).collect())


def test_logs_with_other_time_and_model_columns(spark):
    log = read_input(spark, data_dir(), "inference_log")
    plain = monitoring.flatten_inferences(log)
    dated = log.drop("timestamp_ms", "model_id").withColumnRenamed("request_date", "date")
    logs = {"x": ("one", log), "y": ("two", dated), "z": ("three", dated.drop("date"))}
    found = monitor.unify_inference_logs(spark, logs)
    rest = [c for c in plain.columns if c not in ("timestamp", "model_id")]
    for source in logs:
        part = found.filter(F.col("source") == source)
        assert part.select(*rest).exceptAll(plain.select(*rest)).isEmpty() and part.count() == plain.count()
    y = found.filter("source = 'y'")
    assert y.filter("model_id <> 'two' OR timestamp <> date_trunc('day', timestamp)").isEmpty()
