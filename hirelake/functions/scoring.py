"""The weighted total score of a candidate."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelake.schema import SCORE_WEIGHTS_TENTHS


def total_tenths(weights: dict[str, int] | None = None) -> Column:
    """Weighted sum of the 8 integer scores in tenths, as LONG.

    NULL when any score is NULL; out-of-range scores count as they are.
    """
    weights = weights or SCORE_WEIGHTS_TENTHS
    terms = [F.col(c).cast("long") * F.lit(w) for c, w in weights.items()]
    return reduce(lambda a, b: a + b, terms)


def total_score(weights: dict[str, int] | None = None) -> Column:
    """The total score: an exact number of tenths as DOUBLE."""
    return total_tenths(weights) / F.lit(10.0)


def score_tenths(c) -> Column:
    """A total score column back to integral tenths (exact for whole tenths)."""
    x = F.col(c) if isinstance(c, str) else c
    return F.round(x * 10).cast("long")
