"""Severity of toxic language by cumulative-link ordinal regression.

One weight per term gives a text its position on a line; ordered thresholds
cut the line into grades. All thresholds share the weights, so each labelled
grade helps to place the others. A text's severity is its expected grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelake.llm.words import encoded, small_batches
from hirelake.session import written
from hirelake.sources.inputs import read_input

# The model is fitted on at most so many labelled documents, taken in the
# order of a hash of their ids, and on so many terms.
SAMPLE_DOCS = 20_000
MAX_TERMS = 2_000
MIN_DOCS = 5

# A term counts when it is in toxic documents more or less often than chance
# would have it, by this many standard deviations.
MIN_SURPRISE = 3.0

# A term marks toxic text when this share of the sample's documents that hold
# it are toxic; a toxic document with SEVERE_TERMS of them is severe.
MARK_SHARE = 0.7
SEVERE_TERMS = 3

_PLAIN = bytes(
    b + 32 if 65 <= b <= 90 else 32 if b < 128 and not chr(b).isalnum() else b for b in range(256)
)


def text_terms(text: str | None) -> set[bytes]:
    """Distinct words of a text, without ASCII punctuation and upper case."""
    return set(encoded(text).translate(_PLAIN).split())


@dataclass
class OrdinalModel:
    """Term weights and rising thresholds, one between each two grades."""

    weights: dict[bytes, float]
    thresholds: np.ndarray

    def above(self, text: str | None) -> np.ndarray:
        """Probability that the text's grade lies above each threshold."""
        place = sum(self.weights[t] for t in self.weights.keys() & text_terms(text))
        return 1 / (1 + np.exp(np.clip(self.thresholds - place, -50, 50)))


def fit_ordinal(terms: list[bytes], docs: list[list[int]], grades: np.ndarray, penalty: float = 2e-4) -> OrdinalModel:
    """Maximum likelihood with an L2 penalty, by gradient steps over sparse rows.

    docs: the positions in `terms` of each document's terms; grades from 0 on.
    """
    sizes = np.array([len(d) for d in docs])
    row = np.repeat(np.arange(len(docs)), sizes)
    column = np.fromiter((t for d in docs for t in d), dtype=np.int64, count=int(sizes.sum()))
    top = int(grades.max())
    shares = [np.clip((grades > k).mean(), 1e-4, 1 - 1e-4) for k in range(top)]
    # Thresholds are a first one and positive steps, so they stay in order.
    cuts = np.log([(1 - s) / s for s in shares])
    free = np.concatenate([np.zeros(len(terms)), cuts[:1], np.log(np.maximum(np.diff(cuts), 1e-2))])
    mean, square = np.zeros_like(free), np.zeros_like(free)
    for step in range(1, 301):
        weights, steps = free[: len(terms)], np.exp(free[len(terms) + 1 :])
        limits = np.concatenate([[-np.inf], free[len(terms)] + np.concatenate([[0.0], np.cumsum(steps)]), [np.inf]])
        place = np.bincount(row, weights[column], minlength=len(docs))
        over, under = limits[grades + 1] - place, limits[grades] - place
        p_over, p_under = 1 / (1 + np.exp(-np.clip(over, -50, 50))), 1 / (1 + np.exp(-np.clip(under, -50, 50)))
        p_over[grades == top], p_under[grades == 0] = 1.0, 0.0
        chance = np.maximum(p_over - p_under, 1e-9)
        d_over, d_under = p_over * (1 - p_over) / chance, p_under * (1 - p_under) / chance
        pull = (d_over - d_under) / len(docs)
        by_limit = np.bincount(grades, -d_over, minlength=top + 1)[:top]
        by_limit += np.bincount(grades, d_under, minlength=top + 1)[1:]
        by_limit /= len(docs)
        after = np.cumsum(by_limit[::-1])[::-1]
        slope = np.concatenate(
            [np.bincount(column, pull[row], minlength=len(terms)) + penalty * weights, after[:1], after[1:] * steps]
        )
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        free = free - 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    thresholds = free[len(terms)] + np.concatenate([[0.0], np.cumsum(np.exp(free[len(terms) + 1 :]))])
    return OrdinalModel(dict(zip(terms, free[: len(terms)].tolist(), strict=True)), thresholds)


def fit_severity(docs: DataFrame, labels: DataFrame) -> OrdinalModel | None:
    """Fit the model on documents (doc_id, text) labelled toxic 1 or 0.

    Labels only tell toxic documents from clean ones (grade 0). The terms
    found mostly in toxic documents tell mild (1) from severe (2). Without
    labelled documents of both kinds there is no model.
    """
    spark = docs.sparkSession
    small_batches(spark)
    chosen = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCS)

    @F.pandas_udf(T.ArrayType(T.BinaryType()))
    def terms_of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda x: sorted(text_terms(x)))

    labelled = docs.join(F.broadcast(chosen), "doc_id").select("doc_id", "toxic", terms_of("text").alias("terms"))
    labelled = written(labelled, "labelled")
    toxic_share = labelled.agg(F.avg("toxic")).first()[0]
    if toxic_share in (None, 0.0, 1.0):
        return None
    counts = labelled.select("toxic", F.explode("terms").alias("term")).groupBy("term")
    counts = counts.agg(F.count("*").alias("docs"), F.sum("toxic").alias("toxic")).filter(F.col("docs") >= MIN_DOCS)
    spread = F.sqrt(F.col("docs") * toxic_share * (1 - toxic_share))
    surprise = F.abs(F.col("toxic") - F.col("docs") * toxic_share) / spread
    best = counts.filter(surprise >= MIN_SURPRISE).orderBy(surprise.desc(), "term").limit(MAX_TERMS).collect()
    terms = [bytes(r["term"]) for r in best]
    marks = {i for i, r in enumerate(best) if r["toxic"] >= MARK_SHARE * r["docs"]}
    place = {t: i for i, t in enumerate(terms)}

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def known(found: pd.Series) -> pd.Series:
        return found.map(lambda ts: [place[bytes(t)] for t in ts if bytes(t) in place])

    rows = labelled.select("toxic", known("terms").alias("terms")).collect()
    grades = [0 if not r["toxic"] else 2 if len(marks.intersection(r["terms"])) >= SEVERE_TERMS else 1 for r in rows]
    return fit_ordinal(terms, [r["terms"] for r in rows], np.array(grades))


def grade_toxicity(docs: DataFrame, model: OrdinalModel | None) -> DataFrame:
    """Add severity (expected grade, from 0 on), toxic_chance and toxic (a
    chance of one half or more) to documents with `text`.

    NULL text counts as empty. Without a model all three are NULL. Columns
    that already have one of these names are replaced.
    """
    small_batches(docs.sparkSession)
    found = T.StructType([T.StructField("severity", T.DoubleType()), T.StructField("toxic_chance", T.DoubleType())])
    held = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(found)
    def grade(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            above = [held.value.above(x) for x in batch]
            yield pd.DataFrame({"severity": [a.sum() for a in above], "toxic_chance": [a[0] for a in above]}, dtype="float64")

    graded = docs.withColumn("_grade", F.lit(None).cast(found) if model is None else grade("text"))
    chance = F.col("_grade.toxic_chance")
    new = {"severity": F.col("_grade.severity"), "toxic_chance": chance, "toxic": chance >= 0.5}
    return graded.withColumns(new).drop("_grade")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Severity of every document, by a model fitted on the labelled ones."""
    docs = read_input(spark, base_dir, "documents", ["doc_id", "text"])
    model = fit_severity(docs, read_input(spark, base_dir, "labels", ["doc_id", "toxic"]))
    return grade_toxicity(docs, model).drop("text")
