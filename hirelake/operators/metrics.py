"""Shared hiring measures and dimensions over the gold summary.

Each measure is defined once, as a numerator and an optional denominator
aggregate, so a query can report it unrounded or rounded exactly half away
from zero. metric_query groups base rows by any named dimensions and
computes any named measures in one aggregation.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions.numbers import round_ratio
from hirelake.functions.scoring import score_tenths


@dataclass(frozen=True)
class Measure:
    """value = numerator / denominator (or numerator alone when no denominator).

    Both are zero-argument callables that build the aggregate column.
    """

    numerator: Callable[[], Column]
    denominator: Callable[[], Column] | None = None

    def value(self, num: Column, den: Column | None, places: int | None) -> Column:
        if den is None:
            return num
        if places is None:
            return F.when(den != 0, num.cast("double") / den)
        return round_ratio(num, den, places)


def _mean_of(c: str) -> Measure:
    return Measure(lambda: F.sum(F.col(c).cast("long")), lambda: F.count(F.col(c)))


# Dimensions: plain columns, and the hired/not-hired decision.
DIMENSIONS: dict[str, Callable[[], Column]] = {
    "EducationLevel": lambda: F.col("education_level"),
    "Location": lambda: F.col("location"),
    "Certifications": lambda: F.col("certifications"),
    "CurrentCompany": lambda: F.col("current_company"),
    "HireDecision": lambda: F.when(F.col("hired") == 1, F.lit("Hired")).otherwise(F.lit("Not Hired")),
}

# Measures. Means skip their own NULLs; the hire rate leaves pending
# candidates (hired NULL) out of its denominator.
MEASURES: dict[str, Measure] = {
    "TotalCandidates": Measure(lambda: F.count_distinct(F.col("candidate_id"))),
    "HireRate": Measure(lambda: F.sum(F.col("hired").cast("long")) * 100, lambda: F.count(F.col("hired"))),
    "AvgTotalScore": Measure(lambda: F.sum(score_tenths("total_score")), lambda: F.count(F.col("total_score")) * 10),
    "AvgLeadershipScore": _mean_of("leadership_score"),
    "AvgExperienceScore": _mean_of("experience_score"),
    "AvgCertificationScore": _mean_of("certification_score"),
    "AvgInterviewScore": _mean_of("interview_score"),
}


def metric_query(
    gold: DataFrame,
    dimensions: list[str],
    measures: list[str] | dict[str, str],
    places: int | None = None,
) -> DataFrame:
    """Named measures by named dimensions, aggregated from base rows.

    `measures` is a list of measure names, or a dict output-name -> measure
    name. `places` rounds every ratio measure exactly; None leaves them
    unrounded.
    """
    if isinstance(measures, (list, tuple)):
        measures = {m: m for m in measures}
    unknown = [d for d in dimensions if d not in DIMENSIONS] + [m for m in measures.values() if m not in MEASURES]
    if unknown:
        raise ValueError(f"unknown dimensions or measures: {unknown}")
    dim_cols = [f"_dim_{i}" for i in range(len(dimensions))]
    keyed = gold.select(*[DIMENSIONS[d]().alias(k) for d, k in zip(dimensions, dim_cols)], *gold.columns)
    aggs = []
    for out, name in measures.items():
        m = MEASURES[name]
        aggs.append(m.numerator().alias(f"_num_{out}"))
        if m.denominator is not None:
            aggs.append(m.denominator().alias(f"_den_{out}"))
    grouped = keyed.groupBy(*dim_cols).agg(*aggs)
    outs = []
    for out, name in measures.items():
        m = MEASURES[name]
        den = F.col(f"_den_{out}") if m.denominator is not None else None
        outs.append(m.value(F.col(f"_num_{out}"), den, places).alias(out))
    return grouped.select(*[F.col(k).alias(d) for d, k in zip(dimensions, dim_cols)], *outs)
