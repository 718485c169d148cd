"""Hiring analytics jobs: each takes a session and the folder of landed
input tables, derives silver and gold in the same plan, and answers one
question. Catalyst prunes the columns each question needs down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelake.operators import analytics as A
from hirelake.operators.cleaning import silver_candidates, silver_jobs
from hirelake.operators.gold import gold_summary
from hirelake.operators.matching import requirement_checks, sourced_candidates
from hirelake.schema import BRONZE_CANDIDATES, BRONZE_JOBS
from hirelake.sources.inputs import read_input


def candidates_from(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver candidates cleaned from the landed candidate records."""
    return silver_candidates(read_input(spark, base_dir, BRONZE_CANDIDATES))


def jobs_from(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver jobs cleaned from the landed job records."""
    return silver_jobs(read_input(spark, base_dir, BRONZE_JOBS))


def gold_from(spark: SparkSession, base_dir: str) -> DataFrame:
    """The gold candidate scoring summary."""
    return gold_summary(candidates_from(spark, base_dir), jobs_from(spark, base_dir))


def score_by_outcome(spark, base_dir):
    return A.score_by_outcome(gold_from(spark, base_dir))


def hire_rate_by_education(spark, base_dir):
    return A.hire_rate_by_education(gold_from(spark, base_dir))


def avg_score_by_job(spark, base_dir):
    return A.avg_score_by_job(gold_from(spark, base_dir))


def hired_certifications(spark, base_dir):
    return A.hired_certifications(candidates_from(spark, base_dir))


def qualified_count(spark, base_dir):
    return A.qualified_count(candidates_from(spark, base_dir), degree="MBA", years=10)


def hiring_summary(spark, base_dir):
    return A.hiring_summary(gold_from(spark, base_dir))


def overview_counters(spark, base_dir):
    return A.overview_counters(gold_from(spark, base_dir))


def kpi_by_education(spark, base_dir):
    return A.kpi_by_education(gold_from(spark, base_dir))


def kpi_by_decision(spark, base_dir):
    return A.kpi_by_decision(gold_from(spark, base_dir))


def kpi_by_location(spark, base_dir):
    return A.kpi_by_location(gold_from(spark, base_dir))


def metric_query(spark, base_dir, dimensions=("EducationLevel", "HireDecision"), measures=None, places=None):
    """Any named measures by any named dimensions; by default every measure
    by education level and decision, unrounded."""
    from hirelake.operators.metrics import MEASURES, metric_query as run

    return run(gold_from(spark, base_dir), list(dimensions), list(measures or MEASURES), places)


def hiring_funnel_by_job(spark, base_dir):
    return A.hiring_funnel_by_job(gold_from(spark, base_dir))


def candidate_scores(spark, base_dir):
    return A.candidate_scores(gold_from(spark, base_dir))


def score_breakdown(spark, base_dir):
    return A.score_breakdown(gold_from(spark, base_dir))


def recommended_candidates(spark, base_dir):
    return A.recommended_candidates(gold_from(spark, base_dir), threshold=80.0)


def awaiting_interview(spark, base_dir):
    return A.awaiting_interview(gold_from(spark, base_dir))


def rank_within_job(spark, base_dir):
    return A.rank_within_job(gold_from(spark, base_dir), n=5)


def leaderboard(spark, base_dir):
    return A.leaderboard(gold_from(spark, base_dir))


def top_overall(spark, base_dir):
    return A.top_overall(gold_from(spark, base_dir), k=5)


def check_job_requirements(spark, base_dir):
    return requirement_checks(candidates_from(spark, base_dir), jobs_from(spark, base_dir))


def source_candidates_for_jobs(spark, base_dir):
    return sourced_candidates(gold_from(spark, base_dir), jobs_from(spark, base_dir), n=5)


def completeness_counts(spark, base_dir):
    return A.completeness_counts(candidates_from(spark, base_dir))


def preview_columns(spark, base_dir):
    from hirelake.operators.ranking import preview

    return preview(candidates_from(spark, base_dir), ["candidate_id", "first_name", "job_id", "no_such_column"], "candidate_id", 5)
