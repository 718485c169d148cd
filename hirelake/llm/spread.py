"""Running totals along a shuffled line of rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A group's line is cut into this many slices, each summed on its own.
SLICES = 2048


def running_start(df: DataFrame, group: list[str], key: Column, value: Column, out: str) -> DataFrame:
    """Add `out`: the sum of `value` over the rows of the same group that come
    before a row in the order of the hash of `key`.

    key must tell the rows of a group apart. A slice is a range of hashes, so
    rows know theirs by themselves; only the slices' totals are added up in
    one place per group, however many rows the group has. NULL is a group.
    """
    place = F.xxhash64(key)
    # The top bits, so that slices follow each other as their hashes do.
    sliced = df.withColumns({"_place": place, "_key": key, "_value": value}).withColumn(
        "_slice", F.shiftright("_place", 64 - SLICES.bit_length() + 1)
    )
    totals = sliced.groupBy(*group, "_slice").agg(F.sum("_value").alias("_total"))
    before = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *[F.col(g).alias(f"_{g}") for g in group],
        F.col("_slice").alias("_from"),
        F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before"),
    )
    within = Window.partitionBy(*group, "_slice").orderBy("_place", "_key").rowsBetween(Window.unboundedPreceding, -1)
    summed = sliced.withColumn("_within", F.coalesce(F.sum("_value").over(within), F.lit(0)))
    same = F.col("_slice") == F.col("_from")
    for g in group:
        same = same & F.col(g).eqNullSafe(F.col(f"_{g}"))
    return summed.join(offsets, same).select(*df.columns, (F.col("_before") + F.col("_within")).alias(out))
