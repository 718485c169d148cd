"""Job board: the listing and display descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.operators.joins import join_dimension
from hirelake.operators.ranking import global_rank

LISTING_COLUMNS = [
    "job_id", "title", "department", "location", "min_years_experience", "required_education",
    "preferred_certifications", "required_skills", "preferred_skills", "salary_min", "salary_max",
    "team_size", "reporting_to",
]


def job_listing(jobs: DataFrame) -> DataFrame:
    """Every job with its display columns; description NULL when the table
    has no description column; ranked by job_id."""
    desc = F.col("description") if "description" in jobs.columns else F.lit(None).cast("string")
    rows = jobs.select(*LISTING_COLUMNS, desc.alias("description"))
    return global_rank(rows, [F.col("job_id").asc()]).select("rank", *LISTING_COLUMNS, "description")


def job_descriptions(jobs: DataFrame, blurbs: DataFrame) -> DataFrame:
    """A display description per job: its own when non-empty, else its
    default blurb, else ''."""
    b = blurbs.select("job_id", F.col("blurb"))
    joined = join_dimension(jobs.select("job_id", "description"), b, "job_id", "left")
    return joined.select(
        "job_id", F.coalesce(F.nullif(F.col("description"), F.lit("")), F.col("blurb"), F.lit("")).alias("description")
    )


def _silver_jobs_sql() -> str:
    from hirelake.operators.cleaning import SILVER_JOBS_SQL

    return SILVER_JOBS_SQL


# Reference SQL: the job listing and display descriptions.
JOB_LISTING_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY job_id) AS INTEGER) AS rank, "
    + ", ".join(LISTING_COLUMNS)
    + f", description FROM ({_silver_jobs_sql()})"
)
JOB_DESCRIPTIONS_SQL = (
    "SELECT j.job_id, coalesce(nullif(j.description, ''), b.blurb, '') AS description "
    f"FROM ({_silver_jobs_sql()}) j LEFT JOIN job_blurbs b ON j.job_id = b.job_id"
)
