"""Searches by word counts against a plain comparison of all pairs."""

import math
import random
from collections import Counter

import pytest

from hirelake.operators import retrieval, text_search


@pytest.fixture
def tables(spark, monkeypatch):
    """Made-up texts of few words, with copies, in several blocks."""
    monkeypatch.setattr(text_search, "TEXTS_PER_BLOCK", 60)
    monkeypatch.setattr(text_search, "QUERIES_PER_BLOCK", 15)
    rng = random.Random(4)
    words = ["team", "Payroll", "safety", "Éva", "audit", "2024", "vendor"]
    texts = {f"C{i:03}": ", ".join(rng.choices(words, k=rng.randint(0, 12))) for i in range(300)}
    texts |= {f"D{i:03}": "Team audit audit" for i in range(90)} | {"E1": "rare vendor"}
    queries = {i: " ".join(rng.choices([*words, "unknown"], k=rng.randint(0, 4))).upper() for i in range(40)}
    queries |= {40: "unknown", 41: "rare", 42: "audit"}
    q = spark.createDataFrame(list(queries.items()), "query_id long, query_text string")
    return queries, texts, q, spark.createDataFrame(list(texts.items()), "candidate_id string, resume_text string")


def _counts(text):
    return Counter(text.lower().replace(",", " ").split())


def _best(queries, texts, probes=None):
    """The three best texts of each query; with probes, of those that have one
    of its rarest words."""
    held = {i: c for i, t in texts.items() if (c := _counts(t))}
    frequency = Counter(w for c in held.values() for w in c)
    found = set()
    for i, text in queries.items():
        q = _counts(text)
        rarest = sorted((w for w in q if w in frequency), key=lambda w: (frequency[w], w.encode()))[:probes]
        scores = []
        for t, c in held.items():
            if q and (probes is None or any(w in c for w in rarest)):
                norms = math.sqrt(sum(n * n for n in q.values())) * math.sqrt(sum(n * n for n in c.values()))
                scores.append((-round(sum(n * c[w] for w, n in q.items()) / norms, 6), t))
        found |= {(i, rank, t, -s) for rank, (s, t) in enumerate(sorted(scores)[:3], 1)}
    return found


def _rows(df):
    return {(r.query_id, r.rank, r.candidate_id, r.score) for r in df.collect()}


def test_exact_search_equals_comparing_all_pairs(tables):
    queries, texts, q, r = tables
    assert _rows(retrieval.similarity_top_k(q, r, 3)) == _best(queries, texts)


def test_search_passes_on_few_texts_however_many_share_a_word(tables):
    _, _, q, r = tables
    q, r = text_search.searchable(q, "query_id", "query_text"), text_search.searchable(r, "candidate_id", "resume_text")
    blocks, queries = math.ceil(r.count() / 60), q.count()
    assert text_search.nearest_texts(q, r, 3).count() <= 2 * 3 * blocks * queries


def test_counts_beyond_single_precision_are_exact(spark):
    texts = [("C1", "pay " * 5000 + "team"), ("C2", "pay " * 5000 + "team " * 2)]
    r = spark.createDataFrame(texts, "candidate_id string, resume_text string")
    q = spark.createDataFrame([(1, "pay " * 5000 + "team " * 3)], "query_id long, query_text string")
    dots = text_search.nearest_texts(text_search.searchable(q, "query_id", "query_text"), text_search.searchable(r, "candidate_id", "resume_text"), 2)
    assert {(x.candidate_id, x.score) for x in dots.collect()} == {("C1", 1.0), ("C2", 1.0)}


def test_approximate_search_scores_all_texts_with_a_rare_word(tables):
    queries, texts, q, r = tables
    assert _rows(retrieval.approx_similarity_top_k(q, r, 3, probe_tokens=2)) == _best(queries, texts, probes=2)
