"""An index of stored vectors that is searched in part.

The vectors are clustered by direction, and each belongs to the list of its
nearest centre. There are about as many lists as the square root of the number
of vectors, and a query is compared with the vectors of its nearest lists only.
How many lists that must be depends on the vectors and the queries: it is
measured on a sample of queries that are also answered in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.operators.vector_search import nonzero, search_lists, search_vectors
from hirelake.session import written

# Every worker holds the centres, so there are no more than these. Centres are
# fitted to so many vectors a list; every vector is indexed.
MOST_LISTS = 1 << 14
FITTED_PER_LIST = 64

# Queries answered in full to measure how many lists are needed, and the share
# of their places that those lists must hold.
TRIAL_QUERIES = 200
RECALL = 0.95


@dataclass
class VectorIndex:
    """rows: (candidate_id, embedding, list); centres: one unit vector a list."""

    rows: DataFrame
    centres: np.ndarray


def _nearest(embedding: Column, centres: Broadcast, count: int) -> Column:
    """The `count` lists whose centres are nearest, in no order."""

    @F.pandas_udf("array<int>")
    def near(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            if len(batch):
                scores = np.stack(batch) @ centres.value.T
                yield pd.Series(list(np.argpartition(-scores, count - 1, axis=1)[:, :count].astype("int32")))
            else:
                yield batch

    return near(embedding)


def build_vector_index(vectors: DataFrame) -> VectorIndex:
    """Index vectors (candidate_id, embedding) of one length. Vectors of zeros
    have no direction and are left out."""
    vectors = written(vectors.filter(nonzero("embedding")).select("candidate_id", "embedding"), "vectors")
    n = vectors.count()
    lists = min(math.isqrt(n) + 1, MOST_LISTS)
    sample = vectors.filter(F.pmod(F.xxhash64("candidate_id"), F.lit(max(n, 1))) < lists * FITTED_PER_LIST)
    points = sample.select(array_to_vector("embedding").alias("features"))
    if n:
        fitted = KMeans(k=max(lists, 2), distanceMeasure="cosine", maxIter=10, seed=1).fit(points).clusterCenters()
        centres = np.array([c / np.linalg.norm(c) for c in fitted if np.any(c)], dtype="float32")
    else:
        centres = np.empty((0, 0), dtype="float32")
    held = vectors.sparkSession.sparkContext.broadcast(centres)
    rows = vectors.withColumn("list", F.get(_nearest(F.col("embedding"), held, 1), 0))
    return VectorIndex(written(rows, "vector_index"), centres)


def lists_needed(queries: DataFrame, index: VectorIndex, k: int = 3, recall: float = RECALL) -> int:
    """How many of its nearest lists a query must search, so that they hold
    this share of the k best vectors, by a sample of the queries."""
    trial = queries.orderBy(F.xxhash64("query_id"), "query_id").limit(TRIAL_QUERIES)
    trial = written(trial, "trial")
    best = search_vectors(trial, index.rows, k).select("query_id", "candidate_id")
    found = best.join(index.rows.select("candidate_id", "list"), "candidate_id").join(trial, "query_id")
    centres = index.rows.sparkSession.sparkContext.broadcast(index.centres)

    @F.pandas_udf("int")
    def nearer(embeddings: pd.Series, lists: pd.Series) -> pd.Series:
        """Number of lists at least as near as the given one."""
        scores = np.stack(embeddings) @ centres.value.T
        return pd.Series((scores >= scores[np.arange(len(lists)), lists][:, None]).sum(axis=1).astype("int32"))

    # At most k numbers for each query of the sample.
    ranks = [r[0] for r in found.select(nearer("embedding", "list")).collect()]
    return int(np.quantile(ranks, recall, method="higher")) if ranks else 1


def search_vector_index(queries: DataFrame, index: VectorIndex, k: int = 3, probes: int | None = None) -> DataFrame:
    """Up to k stored vectors of highest cosine for each query (query_id,
    embedding), from the lists nearest to it.

    Scores are exact; a place may hold a less similar vector than a full search
    would find. probes: how many lists each query searches, by default as many
    as lists_needed measures.
    """
    queries = written(queries.filter(nonzero("embedding")).select("query_id", "embedding"), "queries")
    if not len(index.centres):
        return search_vectors(queries, index.rows, k)
    probes = min(probes or lists_needed(queries, index, k), len(index.centres))
    return search_lists(probed_lists(queries, index, probes), index.rows, k)


def probed_lists(queries: DataFrame, index: VectorIndex, probes: int) -> DataFrame:
    """(query_id, embedding, list): the lists that each query searches."""
    held = queries.sparkSession.sparkContext.broadcast(index.centres)
    return queries.withColumn("list", F.explode(_nearest(F.col("embedding"), held, probes)))
