"""SQL functions over the gold summary: one scalar mask and five table
functions. The bodies are SQL, so Catalyst inlines them into the calling
query and pushes their filters down to the scan."""

from __future__ import annotations

from pyspark.sql import SparkSession

from hirelake.functions.masking import register_mask_phone
from hirelake.schema import FEATURES

_F8 = ", ".join(FEATURES)
_F8_TYPES = ", ".join(f"{f} INT" for f in FEATURES)


def register_hiring_functions(spark: SparkSession, gold_view: str) -> list[str]:
    """Register the table functions over the table or view `gold_view`."""
    defs = {
        "get_candidate": (
            "(candidate_id STRING) RETURNS TABLE (candidate_id STRING, first_name STRING, last_name STRING, "
            "email STRING, current_title STRING, current_company STRING, years_total_experience INT, "
            "years_hr_experience INT, years_leadership INT, education_level STRING, certifications STRING, "
            f"job_id STRING, job_title STRING, {_F8_TYPES}, total_score DOUBLE, hired INT) RETURN "
            "SELECT candidate_id, first_name, last_name, email, current_title, current_company, years_total_experience, "
            "years_hr_experience, years_leadership, education_level, certifications, job_id, job_title, "
            f"{_F8}, total_score, hired FROM {gold_view} g WHERE g.candidate_id = get_candidate.candidate_id"
        ),
        "get_top_candidates": (
            "(job_id STRING, top_n INT DEFAULT 5) RETURNS TABLE (rank INT, candidate_id STRING, first_name STRING, "
            "last_name STRING, job_id STRING, job_title STRING, total_score DOUBLE, hired INT) RETURN "
            "SELECT rank, candidate_id, first_name, last_name, job_id, job_title, total_score, hired FROM ("
            "SELECT CAST(row_number() OVER (ORDER BY total_score DESC, candidate_id) AS INT) AS rank, g.* "
            f"FROM {gold_view} g WHERE g.job_id = get_top_candidates.job_id AND g.total_score IS NOT NULL) "
            "WHERE rank <= get_top_candidates.top_n"
        ),
        "get_candidates_by_job": (
            "(job_id STRING) RETURNS TABLE (candidate_id STRING, first_name STRING, last_name STRING, job_id STRING, "
            "job_title STRING, total_score DOUBLE, hired INT, education_level STRING, certifications STRING, "
            "years_total_experience INT) RETURN "
            "SELECT candidate_id, first_name, last_name, job_id, job_title, total_score, hired, education_level, "
            f"certifications, years_total_experience FROM {gold_view} g WHERE g.job_id = get_candidates_by_job.job_id "
            "ORDER BY total_score DESC NULLS LAST"
        ),
        "get_pending_candidates": (
            "() RETURNS TABLE (candidate_id STRING, first_name STRING, last_name STRING, job_id STRING, "
            f"job_title STRING, {_F8_TYPES}, total_score DOUBLE) RETURN "
            f"SELECT candidate_id, first_name, last_name, job_id, job_title, {_F8}, total_score FROM {gold_view} "
            "WHERE hired IS NULL ORDER BY job_id, total_score DESC NULLS LAST"
        ),
        "get_hire_analytics": (
            "() RETURNS TABLE (job_id STRING, job_title STRING, total_candidates BIGINT, hired_count BIGINT, "
            "hire_rate_pct DOUBLE, avg_total_score DOUBLE, avg_interview_score DOUBLE, avg_leadership_score DOUBLE) RETURN "
            "SELECT job_id, max(job_title), count(*), CAST(sum(hired) AS BIGINT), "
            f"{_round_sql('sum(hired) * 100', 'count(hired)')}, "
            f"{_round_sql('sum(CAST(round(total_score * 10) AS BIGINT))', 'count(total_score) * 10')}, "
            f"{_round_sql('sum(interview_score)', 'count(interview_score)')}, "
            f"{_round_sql('sum(leadership_score)', 'count(leadership_score)')} "
            f"FROM {gold_view} WHERE hired IS NOT NULL GROUP BY job_id"
        ),
    }
    for name, body in defs.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{body}")
    register_mask_phone(spark)
    return list(defs)


def _round_sql(num: str, den: str) -> str:
    """Spark SQL: num / den rounded half away from zero to 1 place, exactly."""
    n = f"(CAST({num} AS BIGINT) * 10)"
    d = f"CAST({den} AS BIGINT)"
    return f"CASE WHEN {d} > 0 THEN sign({n}) * ((abs({n}) * 2 + {d}) div ({d} * 2)) / 10.0D END"
