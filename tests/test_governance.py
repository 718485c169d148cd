"""Governance and answer-extraction rules on small rows built here."""

from pyspark.sql import functions as F
from hirelake.operators import quality as Q
from hirelake.plans import governance, hiring
from hirelake.schema import CANDIDATE_COLUMNS, FEATURES, JOB_COLUMNS
from tests.conftest import data_dir


def test_masked_view_law(spark):
    base = data_dir("odd")
    silver = hiring.candidates_from(spark, base).drop("ingested_at")
    admin = governance.publish_masked_candidates(spark, base, reader_is_admin=True).drop("ingested_at")
    assert admin.exceptAll(silver).count() == 0 and silver.exceptAll(admin).count() == 0
    other = governance.publish_masked_candidates(spark, base, reader_is_admin=False)
    bad = other.join(silver.select("candidate_id", F.col("phone").alias("raw")), "candidate_id").filter(
        F.col("raw").isNotNull() & (F.col("phone") != F.concat(F.lit("***-***-"), F.right("raw", F.lit(4))))
    )
    assert bad.count() == 0
    assert other.filter(F.col("phone").isNull()).count() == silver.filter(F.col("phone").isNull()).count()


def test_data_dictionary_tags(spark):
    rows = {r.column_name: r for r in governance.data_dictionary(spark, data_dir("odd"), database="t_dict").collect()}
    assert len(rows) == 28 and rows["candidate_id"].position == 1 and rows["ingested_at"].data_type == "timestamp"
    assert rows["email"].sensitivity == "internal" and rows["email"].pii_type == "email"
    assert rows["phone"].pii_type == "phone" and rows["hired"].sensitivity == "internal" and rows["hired"].pii_type is None
    assert rows["first_name"].sensitivity is None
    assert all(r.comment for r in rows.values())


def _cand(spark, rows):
    full = []
    for cid, first, job in rows:
        r = {c: None for c in CANDIDATE_COLUMNS}
        r.update(candidate_id=cid, first_name=first, job_id=job)
        full.append(tuple(r[c] for c in CANDIDATE_COLUMNS))
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in CANDIDATE_COLUMNS))


def test_key_rules_on_small_rows(spark):
    from hirelake.operators.cleaning import silver_candidates, silver_jobs

    bronze = _cand(
        spark,
        [
            ("C1", "a", "J1"), ("C1 ", "a", "J1"),  # same after trimming: a repeat, not a conflict
            ("C2", "a", "J1"), ("C2", "b", "J1"),  # conflicting rows
            (None, "x", "J1"), ("  ", "y", "J1"),  # missing keys
            ("C3", "z", "J9"), ("C4", "z", None),  # unknown and missing job
        ],
    )
    jobs = spark.createDataFrame([tuple("J1" if c == "job_id" else None for c in JOB_COLUMNS)], ", ".join(f"{c} string" for c in JOB_COLUMNS))
    got = {r.rule: r.violations for r in Q.key_violations(bronze, silver_candidates(bronze), silver_jobs(jobs)).collect()}
    assert got == {"null_key": 2, "duplicate_key": 2, "extra_rows": 2, "conflicting_key": 1, "unknown_job": 2}


def test_score_violations_counts(spark):
    bronze = _cand(spark, [("C1", "a", "J1"), ("C2", "b", "J1")])
    vals = {"C1": ("8.6", "-5", "n/a", "1"), "C2": (" 85 ", "101", "", "2")}
    cols = ["education_score", "experience_score", "leadership_score", "hired"]
    for cid, v in vals.items():
        for c, x in zip(cols, v):
            bronze = bronze.withColumn(c, F.when(F.col("candidate_id") == cid, F.lit(x)).otherwise(F.col(c)))
    got = {r.feature: r for r in Q.score_violations(bronze).collect()}
    assert len(got) == 9 and set(FEATURES) <= set(got)
    assert (got["education_score"].null_count, got["education_score"].unreadable) == (1, 1)
    assert got["experience_score"].out_of_range == 2
    assert (got["leadership_score"].null_count, got["leadership_score"].unreadable) == (2, 1)
    assert got["hired"].out_of_range == 1


def test_value_distribution_keeps_the_values_of_a_column_apart(spark, capsys):
    df = spark.createDataFrame([(str(i % 4), i) for i in range(10)] + [(None, None)], "kind string, points int")
    shares = Q.value_distribution(df, ("kind",), ("points",))
    got = {(r.column_name, r.bucket): (r["count"], r.share) for r in shares.collect()}
    assert got["kind", "0"] == (3, 3 / 11) and got["kind", None] == (1, 1 / 11) and len(got) == 7
    shares.explain()
    assert "Window" not in capsys.readouterr().out
