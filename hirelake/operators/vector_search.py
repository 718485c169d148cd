"""Search over stored vectors, and an embedding of hashed word counts.

An embedder is a function of a DataFrame and the name of its text column
that returns the DataFrame with a column `embedding` added, an array of
numbers of one fixed length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.text import word_tokens
from hirelake.session import written

# Sizes of one block of work: its scores take about 160 MB.
ROWS_PER_BLOCK = 20_000
QUERIES_PER_BLOCK = 1_000


def hashed_word_counts(df: DataFrame, text_col: str, dim: int = 256) -> DataFrame:
    """Embed a text as the counts of its words, by the words' CRC-32 modulo
    `dim`; a text without words has only zeros."""

    @F.pandas_udf("array<float>")
    def counted(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for codes in parts:
            yield codes.map(lambda c: np.bincount(np.asarray(c, "int64"), minlength=dim).astype("float32"))

    codes = F.transform(word_tokens(F.col(text_col)), lambda t: F.crc32(t.cast("binary")) % dim)
    return df.withColumn("embedding", counted(F.coalesce(codes, F.array().cast("array<long>"))))


def nonzero(embedding: str) -> Column:
    return F.exists(embedding, lambda x: x != 0)


def search_vectors(queries: DataFrame, index: DataFrame, k: int = 3) -> DataFrame:
    """The k stored vectors of highest cosine for each query, exactly.

    queries: (query_id, embedding); index: (candidate_id, embedding). Vectors
    of zeros neither search nor are found. Ties go to the lower id.
    """
    whole = F.lit(0).alias("list")
    return search_lists(
        queries.filter(nonzero("embedding")).select("query_id", "embedding", whole),
        index.filter(nonzero("embedding")).select("candidate_id", "embedding", whole),
        k,
    )


def search_lists(queries: DataFrame, index: DataFrame, k: int) -> DataFrame:
    """The k vectors of highest cosine for each query among those of its lists.

    queries: (query_id, embedding, list), a row for each list that a query
    searches; index: (candidate_id, embedding, list). Lists and their queries
    are dealt into blocks of bounded size; each task scores one block of
    queries against one block of rows and passes on k rows a query.
    """

    def blocks(df: DataFrame, size: int, name: str) -> DataFrame:
        return df.groupBy("list").agg(F.ceil(F.count("*") / size).cast("int").alias(name))

    def every(blocks: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))

    def dealt(key: str, blocks: str) -> Column:
        return F.pmod(F.xxhash64(key), F.col(blocks)).cast("int")

    counts = written(blocks(index, ROWS_PER_BLOCK, "_rows").join(blocks(queries, QUERIES_PER_BLOCK, "_queries"), "list"), "blocks")
    q = queries.join(counts, "list").select("query_id", "embedding", "list", dealt("query_id", "_queries").alias("_q"), every("_rows").alias("_r"))
    r = index.join(counts, "list").select("candidate_id", "embedding", "list", dealt("candidate_id", "_rows").alias("_r"), every("_queries").alias("_q"))

    def best(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(rows):
            rows = rows.sort_values("candidate_id")
            ids = rows["candidate_id"].to_numpy()
            q = np.stack(queries["embedding"]).astype("float64")
            r = np.stack(rows["embedding"]).astype("float64")
            scores = (q @ r.T) / np.outer(np.linalg.norm(q, axis=1), np.linalg.norm(r, axis=1))
            for query_id, s in zip(queries["query_id"], scores):
                last = np.partition(s, -k)[-k] if len(s) > k else -np.inf
                near = np.flatnonzero(s >= last)
                near = near[np.argsort(-s[near], kind="stable")][:k]
                found += [(query_id, ids[i], float(s[i])) for i in near]
        return pd.DataFrame(found, columns=["query_id", "candidate_id", "score"])

    near = q.groupBy("list", "_q", "_r").cogroup(r.groupBy("list", "_q", "_r")).applyInPandas(
        best, "query_id long, candidate_id string, score double"
    )
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "candidate_id")
    return near.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
