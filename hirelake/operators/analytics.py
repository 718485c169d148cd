"""Hiring questions over the silver and gold tables.

Grouped questions are single aggregations (partial aggregation before the
shuffle); means are exact: integer sums over counts, rounded half away
from zero with integer arithmetic. Reference SQL for each question sits
beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions.numbers import ratio, round_ratio
from hirelake.functions.scoring import score_tenths
from hirelake.functions.sqltext import round_ratio as sql_round
from hirelake.functions.sqltext import tenths as sql_tenths
from hirelake.functions.text import full_name
from hirelake.operators.cleaning import SILVER_CANDIDATES_SQL
from hirelake.operators.gold import GOLD_SQL
from hirelake.operators.metrics import metric_query
from hirelake.operators.ranking import global_rank, rank_in_groups, top_k
from hirelake.schema import FEATURES, RECOMMEND_THRESHOLD

GOLD = f"({GOLD_SQL}) g"
SILVER = f"({SILVER_CANDIDATES_SQL}) s"


def _mean_total(places: int = 1):
    """Rounded mean of non-NULL total_score."""
    return round_ratio(F.sum(score_tenths("total_score")), F.count("total_score") * 10, places)


def _sql_mean_total() -> str:
    return sql_round(f"sum({sql_tenths('total_score')})", "count(total_score) * 10")


def score_by_outcome(gold: DataFrame) -> DataFrame:
    """Interviewed candidates by hire outcome (pending is its own group):
    rounded mean total and head count."""
    return (
        gold.filter(F.col("interview_score").isNotNull())
        .groupBy("hired")
        .agg(_mean_total().alias("avg_score"), F.count(F.lit(1)).alias("count"))
    )


SCORE_BY_OUTCOME_SQL = (
    f"SELECT hired, {_sql_mean_total()} AS avg_score, count(*) AS count FROM {GOLD} "
    "WHERE interview_score IS NOT NULL GROUP BY hired"
)


def hire_rate_by_education(gold: DataFrame) -> DataFrame:
    """Decided candidates by raw education text: count, hires, hire rate %."""
    return (
        gold.filter(F.col("hired").isNotNull())
        .groupBy("education_level")
        .agg(
            F.count(F.lit(1)).alias("total_candidates"),
            F.sum(F.col("hired").cast("long")).alias("hired_count"),
            round_ratio(F.sum(F.col("hired").cast("long")) * 100, F.count("hired")).alias("hire_rate_pct"),
        )
    )


HIRE_RATE_BY_EDUCATION_SQL = (
    f"SELECT education_level, count(*) AS total_candidates, CAST(sum(hired) AS BIGINT) AS hired_count, "
    f"{sql_round('sum(hired) * 100', 'count(hired)')} AS hire_rate_pct FROM {GOLD} "
    "WHERE hired IS NOT NULL GROUP BY education_level"
)


def avg_score_by_job(gold: DataFrame) -> DataFrame:
    """Rounded mean total per job over scored candidates."""
    return (
        gold.filter(F.col("total_score").isNotNull())
        .groupBy("job_id", "job_title")
        .agg(_mean_total().alias("avg_score"))
    )


AVG_SCORE_BY_JOB_SQL = (
    f"SELECT job_id, job_title, {_sql_mean_total()} AS avg_score FROM {GOLD} "
    "WHERE total_score IS NOT NULL GROUP BY job_id, job_title"
)


def hired_certifications(candidates: DataFrame) -> DataFrame:
    """Hires per whole (unsplit) certification string."""
    return (
        candidates.filter(F.col("hired") == 1)
        .groupBy("certifications")
        .agg(F.count(F.lit(1)).alias("hired_count"))
    )


HIRED_CERTIFICATIONS_SQL = (
    f"SELECT certifications, count(*) AS hired_count FROM {SILVER} WHERE hired = 1 GROUP BY certifications"
)


def qualified_count(candidates: DataFrame, degree: str = "MBA", years: int = 10) -> DataFrame:
    """Candidates with exactly this degree text and more than `years` HR years."""
    return candidates.agg(
        F.count_if((F.col("education_level") == F.lit(degree)) & (F.col("years_hr_experience") > F.lit(years))).alias(
            "candidate_count"
        )
    )


QUALIFIED_COUNT_SQL = (
    f"SELECT count(*) FILTER (WHERE education_level = 'MBA' AND years_hr_experience > 10) AS candidate_count FROM {SILVER}"
)


def hiring_summary(gold: DataFrame) -> DataFrame:
    """Per job over all candidates: count, hires, rounded mean and top total."""
    return gold.groupBy("job_id", "job_title").agg(
        F.count(F.lit(1)).alias("total_candidates"),
        F.count_if(F.col("hired") == 1).alias("hired_count"),
        _mean_total().alias("avg_score"),
        F.max("total_score").alias("top_score"),
    )


HIRING_SUMMARY_SQL = (
    f"SELECT job_id, job_title, count(*) AS total_candidates, count(*) FILTER (WHERE hired = 1) AS hired_count, "
    f"{_sql_mean_total()} AS avg_score, max(total_score) AS top_score FROM {GOLD} GROUP BY job_id, job_title"
)


def overview_counters(gold: DataFrame) -> DataFrame:
    """Headline counters: candidates, hires, unrounded mean total."""
    return gold.agg(
        F.count(F.lit(1)).alias("total_candidates"),
        F.count_if(F.col("hired") == 1).alias("hired_count"),
        ratio(F.sum(score_tenths("total_score")).cast("double"), F.count("total_score") * 10).alias("avg_total_score"),
    )


OVERVIEW_COUNTERS_SQL = (
    f"SELECT count(*) AS total_candidates, count(*) FILTER (WHERE hired = 1) AS hired_count, "
    f"CAST(sum({sql_tenths('total_score')}) AS DOUBLE) / nullif(count(total_score) * 10, 0) AS avg_total_score FROM {GOLD}"
)


def kpi_by_education(gold: DataFrame) -> DataFrame:
    return metric_query(
        gold,
        ["EducationLevel"],
        {
            "TotalCandidates": "TotalCandidates",
            "AvgTotalScore": "AvgTotalScore",
            "HireRatePct": "HireRate",
            "AvgLeadershipScore": "AvgLeadershipScore",
        },
        places=1,
    )


KPI_BY_EDUCATION_SQL = (
    f"SELECT education_level AS EducationLevel, count(DISTINCT candidate_id) AS TotalCandidates, "
    f"{_sql_mean_total()} AS AvgTotalScore, {sql_round('sum(hired) * 100', 'count(hired)')} AS HireRatePct, "
    f"{sql_round('sum(leadership_score)', 'count(leadership_score)')} AS AvgLeadershipScore "
    f"FROM {GOLD} GROUP BY education_level"
)


def kpi_by_decision(gold: DataFrame) -> DataFrame:
    return metric_query(
        gold,
        ["HireDecision"],
        [
            "TotalCandidates",
            "AvgTotalScore",
            "AvgExperienceScore",
            "AvgLeadershipScore",
            "AvgCertificationScore",
            "AvgInterviewScore",
        ],
        places=1,
    )


KPI_BY_DECISION_SQL = (
    "SELECT CASE WHEN hired = 1 THEN 'Hired' ELSE 'Not Hired' END AS HireDecision, "
    f"count(DISTINCT candidate_id) AS TotalCandidates, {_sql_mean_total()} AS AvgTotalScore, "
    + ", ".join(
        f"{sql_round(f'sum({c})', f'count({c})')} AS {name}"
        for c, name in [
            ("experience_score", "AvgExperienceScore"),
            ("leadership_score", "AvgLeadershipScore"),
            ("certification_score", "AvgCertificationScore"),
            ("interview_score", "AvgInterviewScore"),
        ]
    )
    + f" FROM {GOLD} GROUP BY 1"
)


def kpi_by_location(gold: DataFrame) -> DataFrame:
    return metric_query(
        gold,
        ["Location"],
        {"TotalCandidates": "TotalCandidates", "AvgTotalScore": "AvgTotalScore", "HireRatePct": "HireRate"},
        places=1,
    )


KPI_BY_LOCATION_SQL = (
    f"SELECT location AS Location, count(DISTINCT candidate_id) AS TotalCandidates, {_sql_mean_total()} AS AvgTotalScore, "
    f"{sql_round('sum(hired) * 100', 'count(hired)')} AS HireRatePct FROM {GOLD} GROUP BY location"
)


def hiring_funnel_by_job(gold: DataFrame) -> DataFrame:
    """Per job: applicants not scored, scored and pending, decided, hired."""
    hired_null = F.col("hired").isNull()
    scored = F.col("total_score").isNotNull()
    return (
        gold.groupBy("job_id")
        .agg(
            F.max("job_title").alias("job_title"),
            F.count(F.lit(1)).alias("applicants"),
            F.count_if(hired_null & ~scored).alias("not_scored"),
            F.count_if(hired_null & scored).alias("pending"),
            F.count_if(~hired_null).alias("decided"),
            F.count_if(F.col("hired") == 1).alias("hired_count"),
        )
        .withColumn("hire_rate_pct", round_ratio(F.col("hired_count") * 100, F.col("decided")))
    )


HIRING_FUNNEL_BY_JOB_SQL = (
    "SELECT job_id, max(job_title) AS job_title, count(*) AS applicants, "
    "count(*) FILTER (WHERE hired IS NULL AND total_score IS NULL) AS not_scored, "
    "count(*) FILTER (WHERE hired IS NULL AND total_score IS NOT NULL) AS pending, "
    "count(*) FILTER (WHERE hired IS NOT NULL) AS decided, count(*) FILTER (WHERE hired = 1) AS hired_count, "
    f"{sql_round('count(*) FILTER (WHERE hired = 1) * 100', 'count(*) FILTER (WHERE hired IS NOT NULL)')} AS hire_rate_pct "
    f"FROM {GOLD} GROUP BY job_id"
)

def _best_first():
    """Total descending with NULL last, then candidate_id: a total order."""
    return [F.col("total_score").desc_nulls_last(), F.col("candidate_id").asc()]


def candidate_scores(gold: DataFrame) -> DataFrame:
    """Dashboard table: every candidate, best first, with a three-way status."""
    status = (
        F.when(F.col("hired") == 1, F.lit("Hired"))
        .when(F.col("hired") == 0, F.lit("Not Hired"))
        .otherwise(F.lit("Pending"))
    )
    rows = gold.select(
        "candidate_id",
        full_name("first_name", "last_name").alias("candidate_name"),
        "job_id",
        "job_title",
        "total_score",
        *FEATURES,
        status.alias("hire_status"),
        "location",
    )
    ranked = global_rank(rows, _best_first())
    return ranked.select("rank", *rows.columns)


CANDIDATE_SCORES_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY total_score DESC NULLS LAST, candidate_id) AS INTEGER) AS rank, "
    "candidate_id, first_name || ' ' || last_name AS candidate_name, job_id, job_title, total_score, "
    + ", ".join(FEATURES)
    + ", CASE WHEN hired = 1 THEN 'Hired' WHEN hired = 0 THEN 'Not Hired' ELSE 'Pending' END AS hire_status, location "
    f"FROM {GOLD}"
)

SHORT_NAMES = ["education", "experience", "leadership", "certification", "skills_match", "industry", "interview", "culture_fit"]


def score_breakdown(gold: DataFrame) -> DataFrame:
    """Scored candidates under short score names; pending reads Not Hired."""
    rows = gold.filter(F.col("total_score").isNotNull()).select(
        "candidate_id",
        "total_score",
        full_name("first_name", "last_name").alias("candidate_name"),
        "job_id",
        *[F.col(f).alias(s) for f, s in zip(FEATURES, SHORT_NAMES)],
        F.when(F.col("hired") == 1, F.lit("Hired")).otherwise(F.lit("Not Hired")).alias("hire_status"),
    )
    ranked = global_rank(rows, _best_first())
    return ranked.select("rank", "candidate_name", "job_id", *SHORT_NAMES, "total_score", "hire_status")


SCORE_BREAKDOWN_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY total_score DESC, candidate_id) AS INTEGER) AS rank, "
    "first_name || ' ' || last_name AS candidate_name, job_id, "
    + ", ".join(f"{f} AS {s}" for f, s in zip(FEATURES, SHORT_NAMES))
    + ", total_score, CASE WHEN hired = 1 THEN 'Hired' ELSE 'Not Hired' END AS hire_status "
    f"FROM {GOLD} WHERE total_score IS NOT NULL"
)


def recommended_candidates(gold: DataFrame, threshold: float = RECOMMEND_THRESHOLD) -> DataFrame:
    """Flag totals at or above the threshold; NULL when unscored."""
    return gold.select(
        "candidate_id", "job_id", "total_score", (F.col("total_score") >= F.lit(float(threshold))).alias("recommended")
    )


RECOMMENDED_CANDIDATES_SQL = f"SELECT candidate_id, job_id, total_score, total_score >= 80.0 AS recommended FROM {GOLD}"


def awaiting_interview(gold: DataFrame) -> DataFrame:
    """Candidates without an interview score and their early scores."""
    return gold.filter(F.col("interview_score").isNull()).select(
        "candidate_id", "first_name", "last_name", "job_id", "education_score", "experience_score"
    )


AWAITING_INTERVIEW_SQL = (
    f"SELECT candidate_id, first_name, last_name, job_id, education_score, experience_score FROM {GOLD} "
    "WHERE interview_score IS NULL"
)


def rank_within_job(gold: DataFrame, n: int = 5) -> DataFrame:
    """Top n scored candidates of every job, distinct ranks from 1."""
    scored = gold.filter(F.col("total_score").isNotNull() & F.col("job_id").isNotNull())
    ranked = rank_in_groups(
        scored.select("job_id", "candidate_id", "first_name", "last_name", "job_title", "total_score", "hired"),
        ["job_id"],
        [F.col("total_score").desc(), F.col("candidate_id").asc()],
        n,
    )
    return ranked.select(
        "job_id", F.col("rank").cast("int").alias("rank"), "candidate_id", "first_name", "last_name", "job_title", "total_score", "hired"
    )


RANK_WITHIN_JOB_SQL = (
    "SELECT * FROM (SELECT job_id, CAST(row_number() OVER (PARTITION BY job_id ORDER BY total_score DESC, candidate_id) AS INTEGER) AS rank, "
    f"candidate_id, first_name, last_name, job_title, total_score, hired FROM {GOLD} "
    "WHERE total_score IS NOT NULL AND job_id IS NOT NULL) WHERE rank <= 5"
)


def leaderboard(gold: DataFrame) -> DataFrame:
    """Every candidate by total, unscored last."""
    rows = gold.select("candidate_id", "first_name", "last_name", "job_id", "total_score", "hired")
    return global_rank(rows, _best_first()).select("rank", *rows.columns)


LEADERBOARD_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY total_score DESC NULLS LAST, candidate_id) AS INTEGER) AS rank, "
    f"candidate_id, first_name, last_name, job_id, total_score, hired FROM {GOLD}"
)


def top_overall(gold: DataFrame, k: int = 5) -> DataFrame:
    """The k best scored candidates across jobs."""
    rows = gold.filter(F.col("total_score").isNotNull()).select(
        "candidate_id", "first_name", "last_name", "job_id", "total_score", "hired"
    )
    return top_k(rows, _best_first(), k).select(F.col("rank").cast("int").alias("rank"), *rows.columns)


TOP_OVERALL_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY total_score DESC, candidate_id) AS INTEGER) AS rank, "
    f"candidate_id, first_name, last_name, job_id, total_score, hired FROM {GOLD} WHERE total_score IS NOT NULL "
    "ORDER BY total_score DESC, candidate_id LIMIT 5"
)


def completeness_counts(candidates: DataFrame) -> DataFrame:
    """Total, interviewed, not interviewed and training-eligible, in one pass."""
    interviewed = F.col("interview_score").isNotNull()
    eligible = interviewed & F.col("skills_match_score").isNotNull() & F.col("culture_fit").isNotNull() & F.col("hired").isNotNull()
    return candidates.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(interviewed).alias("interviewed"),
        F.count_if(~interviewed).alias("not_interviewed"),
        F.count_if(eligible).alias("training_eligible"),
    )


COMPLETENESS_COUNTS_SQL = (
    "SELECT count(*) AS total, count(*) FILTER (WHERE interview_score IS NOT NULL) AS interviewed, "
    "count(*) FILTER (WHERE interview_score IS NULL) AS not_interviewed, "
    "count(*) FILTER (WHERE interview_score IS NOT NULL AND skills_match_score IS NOT NULL AND culture_fit IS NOT NULL "
    f"AND hired IS NOT NULL) AS training_eligible FROM {SILVER}"
)


def hire_analytics(gold: DataFrame) -> DataFrame:
    """Per job over decided candidates: counts, hire rate and rounded means."""
    g = gold.filter(F.col("hired").isNotNull())
    return g.groupBy("job_id").agg(
        F.max("job_title").alias("job_title"),
        F.count(F.lit(1)).alias("total_candidates"),
        F.sum(F.col("hired").cast("long")).alias("hired_count"),
        round_ratio(F.sum(F.col("hired").cast("long")) * 100, F.count("hired")).alias("hire_rate_pct"),
        _mean_total().alias("avg_total_score"),
        round_ratio(F.sum(F.col("interview_score").cast("long")), F.count("interview_score")).alias("avg_interview_score"),
        round_ratio(F.sum(F.col("leadership_score").cast("long")), F.count("leadership_score")).alias("avg_leadership_score"),
    )


HIRE_ANALYTICS_SQL = (
    "SELECT job_id, max(job_title) AS job_title, count(*) AS total_candidates, CAST(sum(hired) AS BIGINT) AS hired_count, "
    f"{sql_round('sum(hired) * 100', 'count(hired)')} AS hire_rate_pct, {_sql_mean_total()} AS avg_total_score, "
    f"{sql_round('sum(interview_score)', 'count(interview_score)')} AS avg_interview_score, "
    f"{sql_round('sum(leadership_score)', 'count(leadership_score)')} AS avg_leadership_score "
    f"FROM {GOLD} WHERE hired IS NOT NULL GROUP BY job_id"
)
