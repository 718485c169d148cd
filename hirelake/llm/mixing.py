"""Mix sources to target weights.

The mix holds 1.5 times the words of all documents, shared among the sources
by weight, but no source is repeated more than twice. Each source's documents
are put in a random order, which is read from the start, and again if need
be, until its target is reached.

That line is cut into blocks. A splitting tree decides how many blocks of each
source every output shard gets: a node deals its blocks out to two halves at
random without replacement, so the composition of each half follows the
multivariate hypergeometric law and the quotas add up exactly. The shards then
take disjoint ranges of each source's blocks and shuffle what they took.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelake.llm.rows import keyed_rows
from hirelake.llm.spread import running_start
from hirelake.llm.words import word_count
from hirelake.session import written
from hirelake.sources.inputs import read_input

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_REPEATS = 2

# Levels of the splitting tree, so 2 ** LEVELS shards, and the blocks that all
# sources have together; a source has one at least.
LEVELS = 5
BLOCKS = 2048


def source_targets(sized: DataFrame) -> DataFrame:
    """Words and target of every source of documents (source, size).

    Sources in code-point order, NULL last, take the weights in turn. What a
    source cannot take is shared among the others by weight: with sources in
    the order in which they fill up, the first that stays below its limit
    tells how many words a unit of weight gets.
    """
    sums = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(WEIGHTS)
    weighed = sums.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in WEIGHTS]), turn))
    limit = F.col("source_size") * float(MOST_REPEATS)
    filling = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    full = F.coalesce(F.sum(limit).over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * SHARE - full) / weight_left
    levels = weighed.withColumn("level", level)
    reached = F.max(F.when(F.col("level") * F.col("weight") <= limit, F.col("level"))).over(everything)
    poured = levels.withColumn("reached", reached)
    return poured.select("source", "source_size", F.least(limit, F.col("reached") * F.col("weight")).alias("target"))


def split_quotas(targets: DataFrame) -> DataFrame:
    """(source, block, shard): which shard gets each block of each source."""
    total = F.sum("target").over(Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    quota = F.greatest(F.round(F.col("target") / total * BLOCKS), F.lit(1)).cast("int")
    # A few thousand rows whatever the documents' size: one task deals them
    # out without any exchange.
    quotas = targets.coalesce(1).filter("target > 0").select("source", F.lit(0).alias("node"), quota.alias("blocks"))
    for level in range(LEVELS):
        units = quotas.select("source", "node", F.explode(F.sequence(F.lit(1), F.col("blocks"))).alias("unit"))
        draw = F.xxhash64(F.lit(level), "node", F.coalesce("source", F.lit("\0")), "unit")
        order = Window.partitionBy("node").orderBy(draw, "source", "unit")
        size = F.count("*").over(Window.partitionBy("node"))
        dealt = units.select("source", "node", F.row_number().over(order).alias("rank"), size.alias("size"))
        half = F.when(F.col("rank") * 2 <= F.col("size"), 0).otherwise(1)
        quotas = dealt.groupBy("source", (F.col("node") * 2 + half).alias("node")).agg(F.count("*").cast("int").alias("blocks"))
    before = Window.partitionBy("source").orderBy("node").rowsBetween(Window.unboundedPreceding, -1)
    ranges = quotas.withColumn("from", F.coalesce(F.sum("blocks").over(before), F.lit(0)))
    block = F.explode(F.sequence(F.col("from"), F.col("from") + F.col("blocks") - 1)).alias("block")
    return ranges.select("source", F.col("node").alias("shard"), block)


def draw_documents(docs: DataFrame) -> DataFrame:
    """What the mix takes of each row of docs (row, doc_id, source, size).

    `row` tells the rows apart. Returns one row for each time a document is
    taken: its columns, source_size, target, copy (0 or 1), n_words (its
    first words; less than size only where the source's target ends) and
    shard. A document that is not taken has one row with n_words 0 and no
    shard.
    """
    targets = written(source_targets(docs), "targets")
    shards = written(split_quotas(targets), "quotas")
    counts = shards.groupBy("source").agg(F.count("*").alias("blocks"))
    targets = written(_same_source(targets, counts, "left").drop("_source"), "targets")

    line = running_start(docs, ["source"], F.struct("doc_id", "size"), F.col("size"), "start")
    line = _same_source(line, targets, "inner").drop("_source")
    quota = F.round("target").cast("long")
    copy = F.explode(F.array(*[F.lit(i) for i in range(MOST_REPEATS)])).alias("copy")
    copies = line.select("*", copy).withColumn("start", F.col("start") + F.col("copy") * F.col("source_size"))
    copies = copies.withColumn("n_words", F.greatest(F.least("size", quota - F.col("start")), F.lit(0)))
    copies = copies.filter("n_words > 0 OR copy = 0")
    block = F.when(F.col("n_words") > 0, F.floor(F.col("start") * F.col("blocks") / F.greatest(quota, F.lit(1))))
    placed = copies.withColumn("block", block)
    found = _same_source(placed, shards, "left", (placed.block == shards.block))
    return found.select(*docs.columns, "source_size", "target", "copy", "n_words", "shard")


def _same_source(left: DataFrame, right: DataFrame, how: str, also: Column | None = None) -> DataFrame:
    """Join on source, in which NULL equals NULL."""
    right = right.withColumnRenamed("source", "_source")
    same = left["source"].eqNullSafe(right["_source"])
    return left.join(right, same if also is None else same & also, how)


def _sized(docs: DataFrame) -> DataFrame:
    return docs.withColumns({"size": word_count(F.col("text")), "row": F.monotonically_increasing_id()})


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document the mix takes, and to which shards
    they go. NULL text has no words and is never taken."""
    docs = read_input(spark, base_dir, "documents", ["doc_id", "source", "text"])
    sized = written(_sized(docs).select("row", "doc_id", "source", "size"), "sizes")
    keys = ["row", "doc_id", "size", "source_size", "target"]
    taken = draw_documents(sized).groupBy(*keys).agg(
        F.sum("n_words").alias("taken"), F.sort_array(F.collect_set("shard")).alias("shards")
    )
    return taken.drop("row")


def mix_stage(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The mix itself: each document as often as it is taken, shard by shard in
    random order.

    Documents stay whole, also the one within which its source's target ends.
    Those without words are never taken; repeated rows count each on their own.
    All columns keep their names and values.
    """
    keyed = keyed_rows(docs)
    sizes = keyed.select("row", "document.doc_id", "document.source", word_count(F.col("document.text")).alias("size"))
    drawn = draw_documents(written(sizes, "sizes")).filter("n_words > 0")
    mix = keyed.join(drawn.select("row", "copy", "shard"), "row")
    # A shard spreads over many tasks; the hash shuffles it within each.
    spread = mix.withColumn("place", F.xxhash64("row", "copy")).repartition("shard", F.pmod("place", F.lit(64)))
    return spread.sortWithinPartitions("shard", "place").select("document.*")
