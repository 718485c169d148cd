"""Join helpers for fact-to-dimension joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.session import written

# A key with more than one in so many rows of the fact table is hot, so there
# are fewer hot keys than this.
HOT_SHARE = 200

# Keys that the search for hot ones tracks at a time.
TRACKED = 10_000


def join_dimension(fact: DataFrame, dim: DataFrame, on, how: str = "left") -> DataFrame:
    """Join a fact table to a dimension.

    Spark broadcasts a side that its size statistics put below the session's
    threshold; otherwise the join shuffles, and adaptive execution splits the
    partition of a hot key.
    """
    return fact.join(dim, on, how)


def join_computed_dimension(fact: DataFrame, dim: DataFrame, on, how: str = "left", name: str = "dimension") -> DataFrame:
    """As join_dimension, for a dimension that an aggregate or window over the
    join's key has just computed.

    Such a side is already partitioned by the key, which keeps Spark from
    splitting a hot one. Written out and read back, it is a plain table.
    """
    return join_dimension(fact, written(dim, name), on, how)


def hot_keys(fact: DataFrame, key: str) -> dict:
    """The hot keys of a column, and into how many parts each is to be split.

    One pass with a frequent-items sketch: nothing is shuffled by the key.
    """
    top = F.expr(f"approx_top_k(`{key}`, {HOT_SHARE}, {TRACKED})")
    rows, found = fact.agg(F.count(key), top).first()
    return {item: -(-n * HOT_SHARE // rows) for item, n in found or [] if item is not None and n * HOT_SHARE > rows}


def join_spread_dimension(fact: DataFrame, dim: DataFrame, key: str, dim_key: str) -> DataFrame:
    """Left join of a fact table to a dimension with one row per `dim_key`, also
    where a few keys hold most of the fact's rows.

    The rows of a hot key are dealt over several parts by their hash, and its
    dimension row is repeated for each part; all other rows join as usual. Both
    key columns stay, so their names must differ.
    """
    hot = hot_keys(fact, key)
    if not hot:
        return fact.join(dim, fact[key] == dim[dim_key], "left")
    # Fewer than HOT_SHARE rows.
    parts = F.broadcast(fact.sparkSession.createDataFrame(list(hot.items()), f"_hot {fact.schema[key].dataType.simpleString()}, _parts long"))
    part = F.pmod(F.xxhash64(*fact.columns), F.coalesce("_parts", F.lit(1)))
    dealt = fact.join(parts, fact[key] == parts["_hot"], "left").select(*fact.columns, part.alias("_part"))
    copies = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("_parts", F.lit(1)) - 1))
    repeated = dim.join(parts, dim[dim_key] == parts["_hot"], "left").select(*dim.columns, copies.alias("_copy"))
    joined = dealt.join(repeated, (dealt[key] == repeated[dim_key]) & (dealt["_part"] == repeated["_copy"]), "left")
    return joined.drop("_part", "_copy")
