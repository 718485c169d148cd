"""Ranks, orderings and top-k.

A rank over a whole table must not funnel every row through one task, so
global_rank sorts with a range-partitioned shuffle, numbers rows inside
each sorted partition, and adds the row counts of the partitions before
it. The numbered rows are written out first: a second evaluation of the
same sort may choose other partition bounds, and counts taken from one
would not fit the other. Ranks per group use a window
partitioned by the group; with a `rank <= n` filter Spark keeps only the
top n of each group before the shuffle, so a hot group stays small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.session import written


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Add a 1-based rank by `order`, which must be a total order (unique keys).

    Distributed: a range-partitioned sort, per-partition positions from
    monotonically_increasing_id, and per-partition offsets from a small
    aggregate (one row per partition) joined back.
    """
    tagged = (
        written(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()), "ranked")
        .withColumn("_pid", F.shiftright(F.col("_mid"), 33))
        .withColumn("_pos", F.col("_mid") - F.shiftleft(F.col("_pid"), 33))
    )
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    ranked = tagged.join(offsets, "_pid").withColumn(
        rank_col, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_pos") + 1).cast("int")
    )
    return ranked.drop("_mid", "_pid", "_pos", "_off")


def rank_in_groups(df: DataFrame, group: list[str], order: list[Column], n: int | None, rank_col: str = "rank") -> DataFrame:
    """Distinct integer ranks within each group by `order`; keep rank <= n."""
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    if n is not None:
        ranked = ranked.filter(F.col(rank_col) <= F.lit(n))
    return ranked


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows by `order` with ranks 1..k (a bounded top-k, then a
    rank over at most k rows)."""
    if k <= 0:
        return df.limit(0).withColumn(rank_col, F.lit(None).cast("int"))
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def preview(df: DataFrame, columns: list[str], key: str, n: int = 5) -> DataFrame:
    """The first n rows by key of whichever requested columns exist, in the
    requested order; absent names are skipped."""
    present = [c for c in columns if c in df.columns]
    return df.orderBy(F.col(key).asc_nulls_last()).limit(n).select(*present)


def running_total(df: DataFrame, keys: list[str], order: str, value: str | dict[str, str], out: str | None = None) -> DataFrame:
    """Add running sums: per group of `keys`, the sum of a value column over
    rows whose `order` is at or before the row's (order values unique per
    group). `value` is one column (written to `out`) or a dict of output
    column -> value column, all summed in the same pass.

    Distributed: rows are range-partitioned by (keys, order); each task
    sums its own rows in order, and each group gets the totals of the
    partitions before it from a small table of per-partition totals (at
    most one row per partition and group). No group is gathered into one
    task, however many rows it has.
    """
    sums = value if isinstance(value, dict) else {out: value}
    parts = written(df.repartitionByRange(*keys, order).withColumn("_pid", F.spark_partition_id()), "ranges")
    totals = parts.groupBy("_pid", *keys).agg(*[F.sum(v).alias(f"_t_{o}") for o, v in sums.items()])
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_pid", *keys, *[F.coalesce(F.sum(f"_t_{o}").over(before), F.lit(0)).alias(f"_off_{o}") for o in sums]
    )
    within = Window.partitionBy("_pid", *keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    running = parts.select("*", *[F.sum(v).over(within).alias(f"_run_{o}") for o, v in sums.items()])
    joined = running.join(offsets, ["_pid", *keys])
    return joined.select(
        *[c for c in df.columns],
        *[(F.col(f"_off_{o}") + F.col(f"_run_{o}")).alias(o) for o in sums],
    )
