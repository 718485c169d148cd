"""Governance, quality and job-board jobs over the landed tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions.masking import register_mask_phone
from hirelake.functions.text import text_literal
from hirelake.operators import jobs as J
from hirelake.operators import lookups as L
from hirelake.operators import quality as Q
from hirelake.operators import resumes as R
from hirelake.plans.hiring import candidates_from, gold_from, jobs_from
from hirelake.plans.sql_functions import register_hiring_functions
from hirelake.plans.tables import build_silver_candidates
from hirelake.schema import BRONZE_CANDIDATES, SILVER_CANDIDATES
from hirelake.session import fresh_path
from hirelake.sources.inputs import read_input
from hirelake.sources.sinks import qualified, read_json_lines, write_json_lines
from hirelake.sources.tables import overwrite_table

PROFILES = "column_profiles"


def key_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.key_violations(read_input(spark, base_dir, BRONZE_CANDIDATES), candidates_from(spark, base_dir), jobs_from(spark, base_dir))


def publish_masked_candidates(
    spark: SparkSession, base_dir: str, reader_is_admin: bool = False, view: str = "candidates_masked"
) -> DataFrame:
    """Publish silver candidates as a reader sees them, through the SQL
    phone mask, as a view; the base rows are untouched."""
    candidates = candidates_from(spark, base_dir)
    phone = f"{register_mask_phone(spark)}(phone, {str(bool(reader_is_admin)).upper()}) AS phone"
    candidates.selectExpr(*[phone if c == "phone" else f"`{c}`" for c in candidates.columns]).createOrReplaceTempView(view)
    return spark.table(view)


def publish_reader_view(
    spark: SparkSession, base_dir: str, groups: DataFrame, admin_group: str, database: str | None = None, view: str = "candidates_for_reader"
) -> str:
    """Publish one view of silver candidates for all readers. Phones are shown
    to those who `groups` (reader, group_name) puts in the admin group, and
    masked for everyone else. The session variable hirelake_reader says who
    reads; it starts as the session's user."""
    build_silver_candidates(spark, base_dir, database)
    members = overwrite_table(groups.select("reader", "group_name"), "reader_groups", database)
    fn = register_mask_phone(spark)
    spark.sql("DECLARE OR REPLACE VARIABLE hirelake_reader STRING DEFAULT session_user()")
    admin = (
        f"(SELECT count(*) > 0 FROM {members} WHERE reader = session.hirelake_reader "
        f"AND group_name = {text_literal(admin_group)})"
    )
    table = qualified(SILVER_CANDIDATES, database)
    cols = [f"{fn}(phone, {admin}) AS phone" if c == "phone" else f"`{c}`" for c in spark.table(table).columns]
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view} AS SELECT {', '.join(cols)} FROM {table}")
    return view


def as_reader(spark: SparkSession, view: str, reader: str) -> DataFrame:
    """What one reader sees in a view for all readers."""
    spark.sql("SET VARIABLE hirelake_reader = :reader", args={"reader": reader})
    seen = spark.table(view)
    spark.sql("SET VARIABLE hirelake_reader = DEFAULT")
    return seen


def publish_reader_views(spark: SparkSession, base_dir: str, readers: dict[str, list[str]], admin_group: str) -> DataFrame:
    """Publish the view for all readers, and return what each given one, named
    with its groups, sees."""
    groups = spark.createDataFrame([(r, g) for r, gs in readers.items() for g in gs], "reader string, group_name string")
    view = publish_reader_view(spark, base_dir, groups, admin_group)
    seen = [as_reader(spark, view, r).select(F.lit(r).alias("reader"), "candidate_id", "first_name", "last_name", "phone") for r in readers]
    return reduce(DataFrame.unionAll, seen)


def data_dictionary(spark: SparkSession, base_dir: str, database: str | None = None) -> DataFrame:
    """Write silver candidates, attach comments and tags, list them."""
    build_silver_candidates(spark, base_dir, database)
    table = qualified(SILVER_CANDIDATES, database)
    Q.apply_data_dictionary(spark, table)
    return Q.data_dictionary(spark, table)


def _profile_input(spark, base_dir):
    return candidates_from(spark, base_dir).drop("ingested_at")


def publish_profile(candidates: DataFrame, database: str | None = None, run_id: str | None = None) -> DataFrame:
    """Exact profile of silver candidates, also written as a long table
    keyed by table and column."""
    prof = Q.column_profile(candidates.drop("ingested_at"))
    full = overwrite_table(prof.select(F.lit(SILVER_CANDIDATES).alias("table_name"), "*"), PROFILES, database, run_id)
    return candidates.sparkSession.table(full).drop("table_name")


def column_profile(spark: SparkSession, base_dir: str, database: str | None = None) -> DataFrame:
    """Profile and publish the landed candidates."""
    return publish_profile(candidates_from(spark, base_dir), database)


def approx_column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.approx_column_profile(_profile_input(spark, base_dir))


def value_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.value_distribution(candidates_from(spark, base_dir))


def score_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.score_violations(read_input(spark, base_dir, BRONZE_CANDIDATES))


def job_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    return J.job_listing(jobs_from(spark, base_dir))


def job_descriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    return J.job_descriptions(jobs_from(spark, base_dir), read_input(spark, base_dir, "job_blurbs"))


def json_records(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Gold rows as JSON objects keyed by column name, NULLs kept; also
    written as JSON lines to a folder."""
    gold = gold_from(spark, base_dir)
    write_json_lines(gold, out_path or fresh_path(spark, "exports", "gold_json"))
    record = F.to_json(F.struct(*[F.col(c) for c in gold.columns]), {"ignoreNullFields": "false"})
    return gold.select("candidate_id", record.alias("record"))


def json_records_folder(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export gold as JSON lines, read the folder back and compare it with gold."""
    gold = gold_from(spark, base_dir)
    path = write_json_lines(gold, fresh_path(spark, "exports", "gold_json"))
    return Q.compare_records(gold, read_json_lines(spark, path, gold.schema), "candidate_id")


def _gold_view(spark: SparkSession, base_dir: str, name: str = "candidate_scoring_summary_v") -> str:
    gold_from(spark, base_dir).createOrReplaceTempView(name)
    register_hiring_functions(spark, name)
    return name


def get_candidate(spark: SparkSession, base_dir: str, candidate_id: str = "C0000000001") -> DataFrame:
    _gold_view(spark, base_dir)
    return spark.sql("SELECT * FROM get_candidate(:cid)", args={"cid": candidate_id})


def get_top_candidates(spark: SparkSession, base_dir: str, job_id: str = "JR0000001", top_n: int = 5) -> DataFrame:
    _gold_view(spark, base_dir)
    return spark.sql("SELECT * FROM get_top_candidates(:job, :n)", args={"job": job_id, "n": top_n})


def get_candidates_by_job(spark: SparkSession, base_dir: str, job_id: str = "JR0000001") -> DataFrame:
    _gold_view(spark, base_dir)
    return spark.sql(
        "SELECT * FROM get_candidates_by_job(:job) ORDER BY total_score DESC NULLS LAST", args={"job": job_id}
    )


def get_pending_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    _gold_view(spark, base_dir)
    return spark.sql("SELECT * FROM get_pending_candidates() ORDER BY job_id, total_score DESC NULLS LAST")


def get_hire_analytics(spark: SparkSession, base_dir: str) -> DataFrame:
    _gold_view(spark, base_dir)
    return spark.sql("SELECT * FROM get_hire_analytics()")


def get_candidate_frame(spark: SparkSession, base_dir: str, candidate_id: str = "C0000000001") -> DataFrame:
    """The DataFrame form of get_candidate."""
    return L.get_candidate(gold_from(spark, base_dir), candidate_id)


def resume_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    texts = read_input(spark, base_dir, "resume_texts")
    return R.resume_changes(texts.filter(F.col("version") == 1), texts.filter(F.col("version") == 2))


def snapshot_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.snapshot_drift(read_input(spark, base_dir, "resume_texts"), 1, 2)
