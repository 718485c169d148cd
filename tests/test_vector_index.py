"""The vector index against a full search, on made-up vectors in clusters."""

import numpy as np

from hirelake.operators.vector_index import build_vector_index, lists_needed, probed_lists, search_vector_index
from hirelake.operators.vector_search import search_vectors


def _clustered(spark, n, seed, id_type):
    """n vectors around 150 directions; a third of them are copies of one."""
    rng = np.random.default_rng(seed)
    centres = np.random.default_rng(0).normal(size=(150, 24))
    points = centres[rng.integers(0, 150, n)] + 0.35 * rng.normal(size=(n, 24))
    points[: n // 3] = points[0]
    name = "candidate_id" if id_type == "string" else "query_id"
    rows = [(f"C{i:06d}" if id_type == "string" else i, p.tolist()) for i, p in enumerate(points)]
    return spark.createDataFrame(rows, f"{name} {id_type}, embedding array<float>")


def test_most_places_are_right_and_few_vectors_are_compared(spark):
    queries, compared = _clustered(spark, 300, 1, "long"), []
    for n in (1500, 12_000):
        vectors = _clustered(spark, n, 2, "string")
        index = build_vector_index(vectors)
        assert index.rows.count() == n
        exact = search_vectors(queries, vectors).toPandas()
        found = search_vector_index(queries, index).toPandas()
        last = exact.groupby("query_id")["score"].min()
        assert (found["score"] >= found["query_id"].map(last) - 1e-6).sum() >= 0.9 * len(exact)
        # The copies of one vector fill a list of their own, at any size.
        sizes = index.rows.filter("candidate_id >= 'C%06d'" % (n // 3)).groupBy("list").count()
        probes = probed_lists(queries, index, lists_needed(queries, index))
        compared.append(probes.join(sizes, "list").agg({"count": "sum"}).first()[0] / 300)
    assert compared[1] < 4 * compared[0] and compared[1] < 12_000 / 8


def test_odd_vectors(spark):
    rows = [("a", [0.0, 0.0]), ("b", [1.0, 0.0]), ("c", [1.0, 0.0])]
    vectors = spark.createDataFrame(rows, "candidate_id string, embedding array<float>")
    queries = spark.createDataFrame([(1, [2.0, 0.1]), (2, [0.0, 0.0])], "query_id long, embedding array<float>")
    found = search_vector_index(queries, build_vector_index(vectors)).collect()
    assert sorted((r["query_id"], r["rank"], r["candidate_id"]) for r in found) == [(1, 1, "b"), (1, 2, "c")]
    nothing = build_vector_index(vectors.limit(0))
    assert search_vector_index(queries, nothing).count() == 0
