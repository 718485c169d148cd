"""Table-writing stages: bronze, silver, gold and the resume table, and the
refresh job that runs them in dependency order.

Each stage publishes through hirelake.sources.tables, so readers never see
a half-written table. A refresh has a run id; running it again with the
same id after a stop reuses every stage that finished and completes the
rest, ending with the same tables as an uninterrupted run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.operators.cleaning import silver_candidates, silver_jobs
from hirelake.operators.gold import gold_summary
from hirelake.operators.resumes import latest_load, resume_table
from hirelake.plans.hiring import candidates_from, jobs_from
from hirelake.schema import (
    BRONZE_CANDIDATES,
    BRONZE_JOBS,
    GOLD_SUMMARY,
    RESUMES,
    SILVER_CANDIDATES,
    SILVER_JOBS,
)
from hirelake.sources.csv import csv_multiline_scan, csv_scan
from hirelake.sources.inputs import read_input
from hirelake.sources.sinks import qualified
from hirelake.sources.tables import overwrite_table, replace_table


def row_counts(spark: SparkSession, tables: list[tuple[str, str]]) -> DataFrame:
    """(table_name, row_count) for each (label, qualified table name)."""
    parts = [
        spark.table(full).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(label).alias("table_name"), "row_count")
        for label, full in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_bronze(
    spark: SparkSession, candidates_path: str, jobs_path: str, database: str | None = None, run_id: str | None = None
) -> DataFrame:
    """Land candidate (header CSV) and job (quoted multi-line CSV) records as
    all-string bronze tables, replacing table and schema; report rows."""
    cand = replace_table(csv_scan(spark, candidates_path), BRONZE_CANDIDATES, database, run_id)
    jobs = replace_table(csv_multiline_scan(spark, jobs_path), BRONZE_JOBS, database, run_id)
    return row_counts(spark, [(BRONZE_CANDIDATES, cand), (BRONZE_JOBS, jobs)])


def build_silver_candidates(spark: SparkSession, base_dir: str, database: str | None = None) -> DataFrame:
    """Write silver 'candidates' (definition kept on reruns) and return it."""
    return spark.table(overwrite_table(candidates_from(spark, base_dir), SILVER_CANDIDATES, database))


def build_silver_jobs(spark: SparkSession, base_dir: str, database: str | None = None) -> DataFrame:
    """Write silver 'job_requirements' (definition kept on reruns) and return it."""
    return spark.table(overwrite_table(jobs_from(spark, base_dir), SILVER_JOBS, database))


def build_gold_summary(spark: SparkSession, base_dir: str, database: str | None = None) -> DataFrame:
    """Write gold 'candidate_scoring_summary' (definition kept) and return it."""
    return spark.table(overwrite_table(gold_summary(candidates_from(spark, base_dir), jobs_from(spark, base_dir), spread=True), GOLD_SUMMARY, database))


def build_resume_table(spark: SparkSession, base_dir: str, database: str | None = None) -> DataFrame:
    """Replace 'hr_resumes': current-load texts joined to silver candidates."""
    texts = latest_load(read_input(spark, base_dir, "resume_texts"))
    return spark.table(replace_table(resume_table(candidates_from(spark, base_dir), texts), RESUMES, database))


def refresh_hiring_tables(
    spark: SparkSession,
    candidates_path: str,
    jobs_path: str,
    resume_texts: DataFrame,
    database: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run bronze, silver, gold and resume-table stages in order.

    Later stages read the tables earlier ones published, which cuts the
    lineage at every stage. Pass the run_id of a stopped run to finish it.
    """
    run_id = run_id or uuid.uuid4().hex
    load_bronze(spark, candidates_path, jobs_path, database, run_id)
    cand = overwrite_table(
        silver_candidates(spark.table(qualified(BRONZE_CANDIDATES, database))), SILVER_CANDIDATES, database, run_id
    )
    jobs = overwrite_table(silver_jobs(spark.table(qualified(BRONZE_JOBS, database))), SILVER_JOBS, database, run_id)
    gold = overwrite_table(gold_summary(spark.table(cand), spark.table(jobs), spread=True), GOLD_SUMMARY, database, run_id)
    resumes = replace_table(resume_table(spark.table(cand), latest_load(resume_texts)), RESUMES, database, run_id)
    return row_counts(
        spark,
        [
            (BRONZE_CANDIDATES, qualified(BRONZE_CANDIDATES, database)),
            (BRONZE_JOBS, qualified(BRONZE_JOBS, database)),
            (SILVER_CANDIDATES, cand),
            (SILVER_JOBS, jobs),
            (GOLD_SUMMARY, gold),
            (RESUMES, resumes),
        ],
    )
