"""Unit tests on small rows built here, including odd ones."""

from datetime import datetime

from pyspark.sql import functions as F

from hirelake.functions.masking import mask_phone
from hirelake.functions.numbers import round_ratio, to_double, to_int
from hirelake.operators.cleaning import dedup_by_key, silver_candidates
from hirelake.operators.ranking import global_rank
from hirelake.schema import CANDIDATE_COLUMNS, FEATURES


def test_casts_refuse_bad_text(spark):
    df = spark.createDataFrame([(" 85 ",), ("8.6",), ("n/a",), ("",), ("1,5",), ("-5",), ("1d",), ("95k",)], "s string")
    got = df.select(to_int("s").alias("i"), to_double("s").alias("d")).collect()
    assert [r.i for r in got] == [85, None, None, None, None, -5, None, None]
    assert [r.d for r in got] == [85.0, 8.6, None, None, None, -5.0, None, None]


def test_round_ratio_is_half_away_from_zero(spark):
    df = spark.createDataFrame([(1671, 20), (-1671, 20), (1, 3), (5, 0)], "n long, d long")
    got = [r.v for r in df.select(round_ratio("n", "d").alias("v")).collect()]
    assert got == [83.6, -83.6, 0.3, None]


def test_mask_phone(spark):
    df = spark.createDataFrame([("+1-555-123-4567",), ("12",), (None,)], "phone string")
    masked = [r.p for r in df.select(mask_phone("phone", False).alias("p")).collect()]
    admin = [r.p for r in df.select(mask_phone("phone", True).alias("p")).collect()]
    assert masked == ["***-***-4567", "***-***-12", None]
    assert admin == ["+1-555-123-4567", "12", None]


def _bronze(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in CANDIDATE_COLUMNS))


def _row(cid, first="Ann", interview="80", hired="1", job="JR1"):
    base = {c: None for c in CANDIDATE_COLUMNS}
    base.update(candidate_id=cid, first_name=first, job_id=job, hired=hired)
    for f in FEATURES:
        base[f] = "70"
    base["interview_score"] = interview
    return tuple(base[c] for c in CANDIDATE_COLUMNS)


def test_silver_keys_trim_and_dedup(spark):
    bronze = _bronze(
        spark,
        [
            _row(" C1 ", first="Zed"),
            _row("C1", first="Amy"),
            _row("C1", first=None),
            _row("", first="Blank"),
            _row(None, first="Null"),
            _row("\tC2", first="Tab"),
            _row("C3", interview="8.6"),
        ],
    )
    silver = silver_candidates(bronze, at=datetime(2026, 3, 1)).collect()
    by_id = {r.candidate_id: r for r in silver}
    assert set(by_id) == {"C1", "\tC2", "C3"}
    assert by_id["C1"].first_name == "Amy"  # NULL sorts last, 'Amy' < 'Zed'
    assert by_id["C3"].interview_score is None


def test_dedup_result_does_not_depend_on_partitioning(spark):
    bronze = _bronze(spark, [_row("C1", first=n) for n in ["b", "a", "c", None]] * 3)
    a = dedup_by_key(bronze.repartition(1), "candidate_id").collect()
    b = dedup_by_key(bronze.repartition(7), "candidate_id").collect()
    assert a == b and a[0].first_name == "a"


def test_global_rank_is_dense_and_ordered(spark):
    df = spark.range(0, 5000).select(F.col("id"), (F.col("id") * 7919 % 1000).alias("v")).repartition(13)
    ranked = global_rank(df, [F.col("v").desc(), F.col("id")]).collect()
    ranks = sorted(r["rank"] for r in ranked)
    assert ranks == list(range(1, 5001))
    order = sorted(ranked, key=lambda r: r["rank"])
    keys = [(-r.v, r.id) for r in order]
    assert keys == sorted(keys)


def test_silver_double_cast_refuses_java_forms(spark):
    rows = [_row(f"C{i}") for i in range(6)]
    budgets = ["7.9", " 12 ", "1d", "1,5", "NaN", ".5"]
    idx = CANDIDATE_COLUMNS.index("budget_managed_millions")
    rows = [r[:idx] + (b,) + r[idx + 1:] for r, b in zip(rows, budgets)]
    got = {r.candidate_id: r.budget_managed_millions for r in silver_candidates(_bronze(spark, rows)).collect()}
    assert [got[f"C{i}"] for i in range(6)] == [7.9, 12.0, None, None, None, 0.5]
