"""Resume retrieval jobs over the landed tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions.masking import count_phone_numbers, mask_phone_numbers
from hirelake.operators import resumes as R
from hirelake.operators import retrieval as V
from hirelake.operators.vector_index import build_vector_index, search_vector_index
from hirelake.operators.vector_search import hashed_word_counts, search_vectors
from hirelake.plans.hiring import candidates_from
from hirelake.session import shared_path
from hirelake.sources.inputs import read_input
from hirelake.sources.tables import overwrite_table


def resume_table_from(spark: SparkSession, base_dir: str, version: int | None = None) -> DataFrame:
    texts = read_input(spark, base_dir, "resume_texts")
    load = R.latest_load(texts) if version is None else texts.filter(F.col("version") == version)
    return R.resume_table(candidates_from(spark, base_dir), load)


def embed_resumes(spark: SparkSession, base_dir: str) -> DataFrame:
    return V.embed_resumes(resume_table_from(spark, base_dir))


def _queries(spark, base_dir):
    return read_input(spark, base_dir, "search_queries").select("query_id", "query_text")


def search_resumes(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """Top k resumes per query, with the winners' names, titles and texts
    joined on only after ranking."""
    resumes = resume_table_from(spark, base_dir)
    top = V.similarity_top_k(_queries(spark, base_dir), resumes.select("candidate_id", "resume_text"), k)
    info = resumes.select("candidate_id", "first_name", "last_name", "current_title", "resume_text")
    return top.join(info, "candidate_id").select(
        "query_id", "rank", "candidate_id", "score", "first_name", "last_name", "current_title", "resume_text"
    )


def approx_resume_search(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    resumes = resume_table_from(spark, base_dir).select("candidate_id", "resume_text")
    return V.approx_similarity_top_k(_queries(spark, base_dir), resumes, k)


def resume_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    files = R.latest_load(read_input(spark, base_dir, "resume_texts"))
    return V.resume_lookup(read_input(spark, base_dir, "prediction_requests"), files)


def sync_resume_index(
    spark: SparkSession,
    base_dir: str,
    index_root: str | None = None,
    embed: Callable[[DataFrame, str], DataFrame] = V.embed_texts,
) -> DataFrame:
    """Build the index from load 1, then sync it with the changes to load 2.

    Each version of the index is written to its own folder and the next
    version reads the previous folder, so no job overwrites what it reads;
    rerunning a version rewrites only that version's folder.
    """
    root = index_root or shared_path(spark, "resume_index", uuid.uuid4().hex)
    synced = synced_index(candidates_from(spark, base_dir), read_input(spark, base_dir, "resume_texts"), root, embed)
    synced.write.mode("overwrite").parquet(f"{root}/v2")
    return spark.read.parquet(f"{root}/v2")


def synced_index(
    cands: DataFrame, texts: DataFrame, root: str, embed: Callable[[DataFrame, str], DataFrame] = V.embed_texts
) -> DataFrame:
    """The index of load 1, written below root, with the changes to load 2."""
    v1 = texts.filter(F.col("version") == 1)
    v2 = texts.filter(F.col("version") == 2)
    V.index_rows(R.resume_table(cands, v1), 1, embed).write.mode("overwrite").parquet(f"{root}/v1")
    changes = R.resume_changes(v1, v2)
    return V.sync_index(cands.sparkSession.read.parquet(f"{root}/v1"), changes, cands, 2, embed)


def search_resume_index(
    spark: SparkSession,
    base_dir: str,
    embed: Callable[[DataFrame, str], DataFrame] = hashed_word_counts,
    k: int = 3,
    exact: bool = False,
) -> DataFrame:
    """Answer the searches from the stored index, once it is in step with the
    latest resumes; only the queries are embedded for it.

    A query is compared with the resumes in the lists nearest to it, which hold
    about 95% of the best ones; with exact, it is compared with all.
    """
    index = sync_resume_index(spark, base_dir, embed=embed)
    queries = embed(_queries(spark, base_dir).distinct(), "query_text").select("query_id", "embedding")
    found = search_vectors(queries, index, k) if exact else search_vector_index(queries, build_vector_index(index), k)
    info = resume_table_from(spark, base_dir).select("candidate_id", "first_name", "last_name", "current_title", "resume_text")
    return found.join(info, "candidate_id").select(
        "query_id", "rank", "candidate_id", "score", "first_name", "last_name", "current_title", "resume_text"
    )


def mask_resume_texts(spark: SparkSession, base_dir: str, database: str | None = None) -> DataFrame:
    """Publish the resume table with the phone numbers in its texts masked."""
    text = F.col("resume_text")
    masked = resume_table_from(spark, base_dir).select(
        "candidate_id", "resume_filename", mask_phone_numbers(text).alias("resume_text"), count_phone_numbers(text).alias("masked_numbers")
    )
    return spark.table(overwrite_table(masked, "hr_resumes_masked", database))
