"""Token counts of documents, from a cache of texts already counted.

The cache is a Parquet folder of (content digest, tokenizer digest, count).
Documents are looked up by the digest of their text; only distinct texts that
the cache lacks are encoded, and their counts are appended to it.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from importlib.metadata import version

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelake.llm.tokens import byte_level_counts
from hirelake.llm.words import small_batches
from hirelake.session import shared_path
from hirelake.sources.inputs import read_input

TOKEN_LIMIT = 512

_CACHE = "content binary, tokenizer string, n_tokens long"


def tokenizer_digest(path: str) -> str:
    """Identifies a tokenizer by its file's content and the library's version."""
    with open(path, "rb") as f:
        return hashlib.sha256(f.read() + version("tokenizers").encode()).hexdigest()


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_dir: str) -> DataFrame:
    """Add n_bytes (UTF-8) and n_tokens to documents with a column `text`.

    NULL text counts as empty. Columns that already have one of these names
    are replaced. cache_dir is a folder of shared storage, made when absent;
    one job at a time may write to it. A job that stops halfway leaves either
    all of its new counts there or none that a later job would repeat.
    """
    spark = docs.sparkSession
    small_batches(spark)
    tokenizer = tokenizer_digest(tokenizer_path)
    content = F.coalesce("text", F.lit(""))
    keyed = docs.withColumn("_content", F.unhex(F.sha2(content, 256)))

    @F.pandas_udf(T.LongType())
    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(byte_level_counts(batch, tokenizer_path), dtype="int64")

    spark.createDataFrame([], _CACHE).write.mode("append").parquet(cache_dir)
    known = spark.read.schema(_CACHE).parquet(cache_dir).filter(F.col("tokenizer") == tokenizer)
    distinct = keyed.groupBy("_content").agg(F.first(content).alias("text"))
    missing = distinct.join(known, F.col("_content") == F.col("content"), "left_anti")
    counted = missing.select(F.col("_content").alias("content"), F.lit(tokenizer).alias("tokenizer"), encode("text").alias("n_tokens"))
    counted.write.mode("append").parquet(cache_dir)

    known = spark.read.schema(_CACHE).parquet(cache_dir).filter(F.col("tokenizer") == tokenizer)
    counts = known.select(F.col("content").alias("_content"), F.col("n_tokens").alias("_tokens"))
    sized = keyed.withColumn("n_bytes", F.octet_length(content).cast("long")).drop("n_tokens")
    return sized.join(counts, "_content").withColumnRenamed("_tokens", "n_tokens").drop("_content")


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every document by byte_bpe_50k.json in the folder
    TOKENIZER_DIR, and whether they pass TOKEN_LIMIT. Each input folder has a
    cache of its own in the shared folder."""
    docs = read_input(spark, base_dir, "documents", ["doc_id", "text"])
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    cache = shared_path(spark, "token_counts", hashlib.sha256(base_dir.encode()).hexdigest()[:16])
    counted = count_tokens(docs, path, cache)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
