"""Candidates against the requirements of jobs: the job applied for, and
every other job they could be approached for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.text import strip_whitespace
from hirelake.operators.joins import join_computed_dimension
from hirelake.session import written

# Years a candidate must reach, by the job's column that asks for them.
YEARS_FOR = {
    "min_years_experience": "years_total_experience",
    "min_hr_years": "years_hr_experience",
    "min_leadership_years": "years_leadership",
}


def listed(text: Column) -> Column:
    """The distinct entries of a ';'-separated text, in order; empty for NULL."""
    entries = F.filter(F.transform(F.split(text, ";"), strip_whitespace), lambda e: e != "")
    return F.coalesce(F.array_sort(F.array_distinct(entries)), F.array().cast("array<string>"))


def requirement_checks(candidates: DataFrame, jobs: DataFrame) -> DataFrame:
    """Whether each candidate meets what the job applied for asks.

    An absent minimum is met by everyone; unknown years leave the answer
    open (NULL). Candidates without a known job have NULL in every check.
    """
    asked = jobs.select(F.col("job_id").alias("_job"), *YEARS_FOR, "preferred_certifications")
    j = join_computed_dimension(
        candidates.select("candidate_id", "job_id", "certifications", *YEARS_FOR.values()),
        asked, F.col("job_id") == F.col("_job"), "left", "requirements",
    )
    known = F.col("_job").isNotNull()
    meets = [F.when(known, F.col(least).isNull() | (F.col(years) >= F.col(least))) for least, years in YEARS_FOR.items()]
    wanted, own = listed(F.col("preferred_certifications")), listed(F.col("certifications"))
    return j.select(
        "candidate_id",
        "job_id",
        meets[0].alias("meets_experience"),
        meets[1].alias("meets_hr_years"),
        meets[2].alias("meets_leadership"),
        (meets[0] & meets[1] & meets[2]).alias("qualified"),
        F.when(known, F.array_intersect(wanted, own)).alias("preferred_held"),
        F.when(known, F.array_except(wanted, own)).alias("preferred_missing"),
    )


# Stands for unknown years and for an absent minimum: below every INT, so
# that unknown years reach an absent minimum and no other.
_NONE = -(2**31) - 1


def _level(column: str) -> Column:
    return F.coalesce(F.col(column).cast("long"), F.lit(_NONE))


def sourced_candidates(gold: DataFrame, jobs: DataFrame, n: int = 5) -> DataFrame:
    """For each job the n best scored candidates who applied elsewhere, are
    not hired and reach its minimum years, and the size of that pool.

    Jobs are never paired with candidates one by one. A candidate stands at the
    highest minimums, of all that jobs ask for, that its years reach. Jobs that ask
    for the same years share one ranking, made from the best of each such place;
    so candidates are shuffled once, however many rankings they could be in.
    Leaving out the applicants of one job removes at most n entries from a ranking
    that holds at most n per job, so its first 2n always hold the answer.
    """
    years, least = list(YEARS_FOR.values()), list(YEARS_FOR)
    asked = written(jobs.select("job_id", *[_level(c).alias(c) for c in least]), "asked")
    pool = gold.filter("total_score IS NOT NULL AND NOT hired <=> 1").select(
        "candidate_id", F.col("job_id").alias("applied_job_id"), "total_score", *[_level(c).alias(c) for c in years]
    )
    best = [F.col("total_score").desc(), F.col("candidate_id")]

    def first(df: DataFrame, keys: list[str], count: int) -> DataFrame:
        return df.withColumn("_r", F.row_number().over(Window.partitionBy(*keys).orderBy(*best))).filter(F.col("_r") <= count).drop("_r")

    def ranking(df: DataFrame) -> DataFrame:
        return first(first(df, [*least, "applied_job_id"], n), least, 2 * n)

    # One row with the distinct minimums of all jobs.
    steps = F.broadcast(asked.agg(*[F.collect_set(c).alias(f"_{c}") for c in least]))

    def reached(minimum: str, level: str) -> Column:
        return F.filter(f"_{minimum}", lambda s: s <= F.col(level))

    places = [F.array_max(reached(m, y)).alias(m) for m, y in YEARS_FOR.items()]
    placed = pool.crossJoin(steps).select("candidate_id", "applied_job_id", "total_score", *places).dropna(subset=least)
    placed = written(placed, "pool")

    # Who stands at a place also counts at all lower ones, one minimum at a time.
    top, sizes = ranking(placed), placed.groupBy(*least).agg(F.count("*").alias("_all"))
    for minimum in least:
        lower = F.explode(reached(minimum, minimum)).alias(minimum)
        top, sizes = (df.crossJoin(steps).select(*[c for c in df.columns if c != minimum], lower) for df in (top, sizes))
        top, sizes = ranking(top), sizes.groupBy(*least).agg(F.sum("_all").alias("_all"))

    # The job's own applicants count in the shared pool and must go again.
    own_places = [F.col(m).alias(f"_{m}") for m in least]
    applicants = placed.groupBy(F.col("applied_job_id").alias("job_id"), *own_places).agg(F.count("*").alias("_n"))
    own = applicants.join(asked, "job_id").filter(" AND ".join(f"_{m} >= {m}" for m in least)).groupBy("job_id").agg(F.sum("_n").alias("_own"))
    others = asked.join(top, least).filter(~F.col("applied_job_id").eqNullSafe(F.col("job_id")))
    ranked = others.withColumn("rank", F.row_number().over(Window.partitionBy("job_id").orderBy(*best))).filter(F.col("rank") <= n)
    size = (F.col("_all") - F.coalesce("_own", F.lit(0))).alias("pool_size")
    return ranked.join(sizes, least).join(own, "job_id", "left").select(
        "job_id", "rank", "candidate_id", "applied_job_id", "total_score", size
    )


def _checks_sql() -> str:
    from hirelake.operators.cleaning import SILVER_CANDIDATES_SQL, SILVER_JOBS_SQL

    def entries(c: str) -> str:
        trimmed = f"list_transform(string_split({c}, ';'), lambda e: regexp_replace(e, '^\\s+|\\s+$', '', 'g'))"
        return f"coalesce(list_sort(list_distinct(list_filter({trimmed}, lambda e: e <> ''))), [])"

    meets = [f"CASE WHEN j.job_id IS NOT NULL THEN j.{m} IS NULL OR c.{y} >= j.{m} END" for m, y in YEARS_FOR.items()]
    return (
        f"WITH c AS (SELECT *, {entries('certifications')} AS own FROM ({SILVER_CANDIDATES_SQL})), "
        f"j AS (SELECT *, {entries('preferred_certifications')} AS wanted FROM ({SILVER_JOBS_SQL})) "
        f"SELECT c.candidate_id, c.job_id, {', '.join(meets)}, {' AND '.join(f'({m})' for m in meets)}, "
        "CASE WHEN j.job_id IS NOT NULL THEN list_filter(wanted, lambda e: list_contains(own, e)) END, "
        "CASE WHEN j.job_id IS NOT NULL THEN list_filter(wanted, lambda e: NOT list_contains(own, e)) END "
        "FROM c LEFT JOIN j ON c.job_id = j.job_id"
    )


def _sourced_sql() -> str:
    from hirelake.operators.cleaning import SILVER_JOBS_SQL
    from hirelake.operators.gold import GOLD_SQL

    reach = " AND ".join(f"(j.{m} IS NULL OR g.{y} >= j.{m})" for m, y in YEARS_FOR.items())
    return (
        "SELECT j.job_id, row_number() OVER w AS rank, g.candidate_id, g.job_id AS applied_job_id, g.total_score, "
        f"count(*) OVER (PARTITION BY j.job_id) AS pool_size FROM ({GOLD_SQL}) g JOIN ({SILVER_JOBS_SQL}) j "
        f"ON g.job_id IS DISTINCT FROM j.job_id AND {reach} "
        "WHERE g.total_score IS NOT NULL AND g.hired IS DISTINCT FROM 1 "
        "WINDOW w AS (PARTITION BY j.job_id ORDER BY g.total_score DESC, g.candidate_id) QUALIFY rank <= 5"
    )


# Reference SQL: applicants against their job's requirements.
REQUIREMENT_CHECKS_SQL = _checks_sql()
# Reference SQL: the five best candidates of other jobs, pairing all of them.
SOURCED_CANDIDATES_SQL = _sourced_sql()
