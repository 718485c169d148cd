"""Resume retrieval: embeddings, exact and approximate similarity search,
resume lookup by candidate id, and incremental index upkeep.

Default embeddings are hashed term frequencies (MLlib HashingTF), L2
normalised: they match words, not meaning, and depend only on the text (no
corpus-wide weights), so an incrementally synced index equals a rebuild.

Searches compare blocks of queries with blocks of resumes (see text_search), and
only each query's top k survives the final ranking.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.text import has_visible_text, strip_whitespace, word_tokens
from hirelake.operators.text_search import nearest_texts, searchable
from hirelake.session import written

EMBEDDING_DIM = 512


def embed_texts(df: DataFrame, text_col: str = "resume_text", dim: int = EMBEDDING_DIM) -> DataFrame:
    """Add `embedding`: unit-length hashed term frequencies as array<float>.

    A text with visible characters but no letter or digit run counts its
    stripped text as its one token, so every readable text gets a vector;
    blank texts are dropped.
    """
    words = word_tokens(F.col(text_col))
    fallback = F.array(strip_whitespace(F.col(text_col)))
    tokens = F.when(F.size(words) > 0, words).when(has_visible_text(text_col), fallback)
    toks = df.withColumn("_tokens", tokens).filter(F.col("_tokens").isNotNull())
    tf = HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=dim).transform(toks)
    unit = Normalizer(inputCol="_tf", outputCol="_unit", p=2.0).transform(tf)
    return unit.withColumn("embedding", vector_to_array("_unit", "float32")).drop("_tokens", "_tf", "_unit")


def embed_resumes(resumes: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    """One vector per readable resume, keyed by candidate."""
    readable = resumes.filter(has_visible_text("resume_text"))
    return embed_texts(readable.select("candidate_id", "resume_text"), dim=dim).select("candidate_id", "embedding")


def _top_k(scores: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("query_id").orderBy(F.col("score").desc(), F.col("candidate_id"))
    top = scores.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return top.select("query_id", F.col("rank").cast("int"), "candidate_id", "score")


def similarity_top_k(queries: DataFrame, resumes: DataFrame, k: int = 3) -> DataFrame:
    """Exact top-k resumes per query by cosine of token count vectors.

    queries: (query_id, query_text); resumes: (candidate_id, resume_text).
    Ties break by candidate_id; queries without a token give no rows. A query
    that shares words with fewer than k resumes is filled up with others,
    at score 0.
    """
    q = searchable(queries, "query_id", "query_text")
    return _top_k(nearest_texts(q, searchable(resumes, "candidate_id", "resume_text"), k), k)


def approx_similarity_top_k(queries: DataFrame, resumes: DataFrame, k: int = 3, probe_tokens: int = 3) -> DataFrame:
    """Approximate top-k: a resume is a candidate for a query only when it
    holds one of the query's `probe_tokens` rarest tokens (fewest resumes);
    each candidate's score is then the exact cosine over all tokens.
    """
    q = searchable(queries, "query_id", "query_text")
    r = written(searchable(resumes, "candidate_id", "resume_text"), "resume_words")

    def tokens(df: DataFrame, key: str) -> DataFrame:
        return df.select(key, F.explode(F.array_distinct(F.split("words", " "))).alias("token"))

    doc_freq = tokens(r, "candidate_id").groupBy("token").agg(F.count(F.lit(1)).alias("_df"))
    w = Window.partitionBy("query_id").orderBy(F.col("_df").asc(), F.col("token"))
    rarest = tokens(q, "query_id").distinct().join(doc_freq, "token").withColumn("_r", F.row_number().over(w))
    probes = rarest.filter(F.col("_r") <= probe_tokens).groupBy("query_id").agg(F.array_join(F.collect_list("token"), " ").alias("probes"))
    return _top_k(nearest_texts(q.join(probes, "query_id"), r, k, fill=False), k)


def resume_lookup(ids: DataFrame, files: DataFrame) -> DataFrame:
    """Map candidate ids to resume file names ('C' + digits, either case,
    to resume_NN.pdf) and report found, missing or invalid."""
    raw = F.col("lookup_id")
    # \z is the very end; $ would also match before a final line break.
    digits = F.regexp_extract(raw, r"^[Cc]([0-9]+)\z", 1)
    valid = raw.rlike(r"^[Cc][0-9]+\z")
    number = F.regexp_replace(digits, r"^0+(?=[0-9])", "")
    padded = F.when(F.length(number) >= 2, number).otherwise(F.lpad(number, 2, "0"))
    fname = F.when(valid, F.concat(F.lit("resume_"), padded, F.lit(".pdf")))
    req = ids.select(F.col("candidate_id").alias("lookup_id")).filter(raw.isNotNull()).distinct().withColumn(
        "resume_filename", fname
    )
    present = files.select(F.col("resume_filename").alias("_f")).distinct().withColumn("_found", F.lit(True))
    j = req.join(present, req["resume_filename"] == present["_f"], "left")
    status = F.when(F.col("resume_filename").isNull(), F.lit("invalid")).when(F.col("_found"), F.lit("found")).otherwise(
        F.lit("missing")
    )
    return j.select("lookup_id", "resume_filename", status.alias("status"))


def index_rows(resumes: DataFrame, version: int, embed: Callable[[DataFrame, str], DataFrame] = embed_texts) -> DataFrame:
    """Index rows (candidate_id, resume_filename, embedding, version) for
    readable resumes. `embed` adds the column `embedding` for a text column."""
    readable = resumes.filter(has_visible_text("resume_text"))
    return embed(readable.select("candidate_id", "resume_filename", "resume_text"), "resume_text").select(
        "candidate_id", "resume_filename", "embedding", F.lit(version).cast("long").alias("version")
    )


def sync_index(
    index: DataFrame,
    changes: DataFrame,
    candidates: DataFrame,
    version: int,
    embed: Callable[[DataFrame, str], DataFrame] = embed_texts,
) -> DataFrame:
    """Apply a change set to an index: keep rows of unchanged files, embed
    only inserted and updated files (version = this load), drop deleted
    ones; one row per candidate."""
    keep = index.join(changes.select("resume_filename"), "resume_filename", "left_anti")
    changed = changes.filter(F.col("change_type").isin("insert", "update")).select(
        "resume_filename", F.col("new_text").alias("resume_text")
    )
    fresh = index_rows(
        candidates.select("candidate_id", "resume_filename").join(changed, "resume_filename"), version, embed
    )
    return keep.unionByName(fresh)


def _silver_sql() -> str:
    from hirelake.operators.cleaning import SILVER_CANDIDATES_SQL

    return SILVER_CANDIDATES_SQL


# Reference SQL: resume lookups against the current load.
RESUME_LOOKUP_SQL = (
    "WITH ids AS (SELECT DISTINCT candidate_id AS lookup_id FROM prediction_requests WHERE candidate_id IS NOT NULL), "
    "f AS (SELECT DISTINCT resume_filename FROM resume_texts WHERE version = (SELECT max(version) FROM resume_texts)), "
    "m AS (SELECT lookup_id, CASE WHEN regexp_full_match(lookup_id, '[Cc][0-9]+') THEN "
    "'resume_' || CASE WHEN length(CAST(CAST(substr(lookup_id, 2) AS HUGEINT) AS VARCHAR)) >= 2 THEN CAST(CAST(substr(lookup_id, 2) AS HUGEINT) AS VARCHAR) "
    "ELSE lpad(CAST(CAST(substr(lookup_id, 2) AS HUGEINT) AS VARCHAR), 2, '0') END || '.pdf' END AS resume_filename FROM ids) "
    "SELECT lookup_id, m.resume_filename, CASE WHEN m.resume_filename IS NULL THEN 'invalid' "
    "WHEN f.resume_filename IS NOT NULL THEN 'found' ELSE 'missing' END AS status "
    "FROM m LEFT JOIN f ON m.resume_filename = f.resume_filename"
)
