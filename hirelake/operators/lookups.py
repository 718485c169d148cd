"""Candidate and job lookups offered as DataFrame functions and as SQL
table functions with the same results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.operators.analytics import hire_analytics
from hirelake.operators.ranking import rank_in_groups
from hirelake.schema import FEATURES

CANDIDATE_PROFILE_COLUMNS = [
    "candidate_id", "first_name", "last_name", "email", "current_title", "current_company",
    "years_total_experience", "years_hr_experience", "years_leadership", "education_level",
    "certifications", "job_id", "job_title", *FEATURES, "total_score", "hired",
]
TOP_CANDIDATE_COLUMNS = ["rank", "candidate_id", "first_name", "last_name", "job_id", "job_title", "total_score", "hired"]
JOB_CANDIDATE_COLUMNS = [
    "candidate_id", "first_name", "last_name", "job_id", "job_title", "total_score", "hired",
    "education_level", "certifications", "years_total_experience",
]
PENDING_COLUMNS = ["candidate_id", "first_name", "last_name", "job_id", "job_title", *FEATURES, "total_score"]


def get_candidate(gold: DataFrame, candidate_id: str) -> DataFrame:
    """One candidate's profile by exact, case-sensitive id."""
    return gold.filter(F.col("candidate_id") == F.lit(candidate_id)).select(*CANDIDATE_PROFILE_COLUMNS)


def get_top_candidates(gold: DataFrame, job_id: str, top_n: int = 5) -> DataFrame:
    """The top_n scored candidates of one job, ties by candidate_id."""
    scored = gold.filter((F.col("job_id") == F.lit(job_id)) & F.col("total_score").isNotNull())
    ranked = rank_in_groups(scored, ["job_id"], [F.col("total_score").desc(), F.col("candidate_id")], max(top_n, 0))
    return ranked.select(F.col("rank").cast("int").alias("rank"), *TOP_CANDIDATE_COLUMNS[1:])


def get_candidates_by_job(gold: DataFrame, job_id: str) -> DataFrame:
    """Everyone who applied for one job, scored first by total."""
    return (
        gold.filter(F.col("job_id") == F.lit(job_id))
        .select(*JOB_CANDIDATE_COLUMNS)
        .orderBy(F.col("total_score").desc_nulls_last())
    )


def get_pending_candidates(gold: DataFrame) -> DataFrame:
    """Candidates without a hiring decision, by job then total."""
    return (
        gold.filter(F.col("hired").isNull())
        .select(*PENDING_COLUMNS)
        .orderBy(F.col("job_id"), F.col("total_score").desc_nulls_last())
    )


def get_hire_analytics(gold: DataFrame) -> DataFrame:
    """Hiring statistics per job over decided candidates."""
    return hire_analytics(gold)


def _gold_sql() -> str:
    from hirelake.operators.gold import GOLD_SQL

    return f"({GOLD_SQL})"


# Reference SQL for the lookups, with the parameters the registered jobs use.
GET_CANDIDATE_SQL = f"SELECT {', '.join(CANDIDATE_PROFILE_COLUMNS)} FROM {_gold_sql()} WHERE candidate_id = 'C0000000001'"
GET_TOP_CANDIDATES_SQL = (
    "SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY total_score DESC, candidate_id) AS INTEGER) AS rank, "
    f"{', '.join(TOP_CANDIDATE_COLUMNS[1:])} FROM {_gold_sql()} WHERE job_id = 'JR0000001' AND total_score IS NOT NULL) WHERE rank <= 5"
)
GET_CANDIDATES_BY_JOB_SQL = f"SELECT {', '.join(JOB_CANDIDATE_COLUMNS)} FROM {_gold_sql()} WHERE job_id = 'JR0000001'"
GET_PENDING_CANDIDATES_SQL = f"SELECT {', '.join(PENDING_COLUMNS)} FROM {_gold_sql()} WHERE hired IS NULL"
