"""Silver to gold: each candidate joined to its job, with the total score."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions.scoring import total_score
from hirelake.operators.joins import join_dimension, join_spread_dimension
from hirelake.schema import GOLD_COLUMNS, SCORE_WEIGHTS_TENTHS


def weighted_score(df: DataFrame, weights: dict[str, int] | None = None) -> DataFrame:
    """Add total_score: exact tenths, NULL when any of the 8 scores is NULL."""
    return df.withColumn("total_score", total_score(weights))


def gold_summary(candidates: DataFrame, jobs: DataFrame, weights: dict[str, int] | None = None, spread: bool = False) -> DataFrame:
    """One row per silver candidate with its job's fields and total score.

    The job table is a dimension: it is broadcast when it is provably small
    and shuffled otherwise; an unknown job leaves the job fields NULL. With
    spread, the candidates of a job that has a large share of all are split first.
    """
    job_side = jobs.select(
        "job_id",
        F.col("title").alias("job_title"),
        "department",
        F.col("location").alias("job_location"),
        "salary_min",
        "salary_max",
    )
    if spread:
        joined = join_spread_dimension(candidates, job_side.withColumnRenamed("job_id", "_job"), "job_id", "_job")
    else:
        joined = join_dimension(candidates, job_side, "job_id", "left")
    return weighted_score(joined, weights).select(*GOLD_COLUMNS)


def _gold_sql() -> str:
    from hirelake.operators.cleaning import SILVER_CANDIDATES_SQL, SILVER_JOBS_SQL

    total = " + ".join(f"{w} * c.{f}" for f, w in SCORE_WEIGHTS_TENTHS.items())
    cand = GOLD_COLUMNS[:25]
    return (
        f"SELECT {', '.join('c.' + x for x in cand)}, ({total}) / 10.0 AS total_score, c.hired, "
        "j.title AS job_title, j.department, j.location AS job_location, j.salary_min, j.salary_max "
        f"FROM ({SILVER_CANDIDATES_SQL}) c LEFT JOIN ({SILVER_JOBS_SQL}) j ON c.job_id = j.job_id"
    )


# Reference SQL: the gold summary.
GOLD_SQL = _gold_sql()
