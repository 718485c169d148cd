"""Find stretches of text that repeat themselves over and over.

A run is a stretch of words with one smallest period, at least LEAST_REPEATS
periods long, that no word beside it extends. Documents are cut into tiles that
overlap. Short periods share the tiles; every octave of longer ones has larger
tiles of its own, so that the work for a document of n words grows as n log n.

A tile is solved by itself. Its boundaries lie one octave apart. From each, the
words ahead are compared with themselves: where they first come again tells the
one period that a run over this boundary can have. How far they agree with the
words one period on, ahead and behind, gives a fragment of the run. Fragments
of one document and period are then stitched together.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelake.llm.words import encoded, mixed, small_batches, word_hashes
from hirelake.session import written

LEAST_REPEATS = 4
LEAST_WORDS = 6

# Words that a tile of short periods has, besides its overlaps, and how many
# times the octave's lowest period it has at least.
TILE_WORDS = 1 << 15
TILE_PERIODS = 16

# Texts longer than this have their tiles dealt out to all tasks.
LONG_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_TILES = "content binary, low long, high long, begin long, words binary"


def tiles(n: int) -> Iterator[tuple[int, int, int, int]]:
    """(low, high, begin, end): words begin to end are a tile for the octaves
    of periods from low up to high, for a text of n words."""
    low, top = 1, max(TILE_WORDS // TILE_PERIODS, 1)
    while LEAST_REPEATS * low <= n:
        high = max(top, low)
        size = high * TILE_PERIODS
        for at in range(0, n, size):
            yield low, high, max(at - high, 0), min(at + size + 4 * high, n)
        low = 2 * high


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for content, text in zip(batch["content"], batch["text"], strict=True):
            words = word_hashes(encoded(text))[0]
            rows += [(content, low, high, a, words[a:b].tobytes()) for low, high, a, b in tiles(len(words))]
        yield pd.DataFrame(rows, columns=["content", "low", "high", "begin", "words"])


def fragments(words: np.ndarray, low: int, high: int) -> Iterator[tuple[int, int, int]]:
    """(period, begin, end) of what a tile has of runs whose period lies in the
    octaves from low to high, each once."""
    grams, size, octave = words, 1, 1
    while octave <= high and len(words) >= LEAST_REPEATS * octave:
        while size < 2 * octave:
            grams = mixed(grams[:-size] * _BASE + grams[size:])
            size *= 2
        if octave >= low:
            yield from _octave(words, grams, octave)
        octave *= 2


def _octave(words: np.ndarray, grams: np.ndarray, octave: int) -> Iterator[tuple[int, int, int]]:
    """grams: hashes of the stretches of 2 * octave words."""
    ahead = np.repeat(grams[::octave], octave)[: len(grams)]
    again = np.flatnonzero(grams[octave:] == ahead[: len(grams) - octave])
    if not len(again):
        return
    # Words that come again within less than an octave have a shorter period.
    soon = grams == ahead
    soon[::octave] = False
    boundaries, first = np.unique(again // octave, return_index=True)
    apart = ~np.isin(boundaries, np.flatnonzero(soon) // octave)
    boundaries, periods = boundaries[apart] * octave, again[first][apart] + octave - boundaries[apart] * octave
    for period in np.unique(periods).tolist():
        differs = np.flatnonzero(words[period:] != words[:-period])
        ends = np.concatenate([[-1], differs, [len(words) - period]])
        for k in np.unique(np.searchsorted(ends, boundaries[periods == period])).tolist():
            yield period, int(ends[k - 1]) + 1, int(ends[k]) + period


def _solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [
            (tile.content, period, tile.begin + begin, tile.begin + end)
            for tile in batch.itertuples()
            for period, begin, end in fragments(np.frombuffer(tile.words, dtype=np.uint64), tile.low, tile.high)
        ]
        yield pd.DataFrame(rows, columns=["content", "period", "begin", "end"])


def text_runs(texts: DataFrame) -> DataFrame:
    """(content, start, length, period) of every run in texts (content, text).

    content identifies a text; equal rows count once.
    """
    small_batches(texts.sparkSession)
    long = F.octet_length("text") > LONG_BYTES
    dealt = texts.filter(long).mapInPandas(_cut, _TILES).repartition("content", "low", "begin")
    cut = texts.filter(~long).mapInPandas(_cut, _TILES).union(dealt)
    return stitch(cut.mapInPandas(_solve, "content binary, period long, begin long, end long"))


def stitch(found: DataFrame) -> DataFrame:
    """Runs from their fragments (content, period, begin, end)."""
    # Fragments of one run share a period at least, those of two runs do not.
    order = Window.partitionBy("content", "period").orderBy("begin", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("begin") > reached - F.col("period"), F.lit(True)).cast("int")
    numbered = found.distinct().withColumn("apart", apart).withColumn("run", F.sum("apart").over(order))
    runs = numbered.groupBy("content", "period", "run").agg(F.min("begin").alias("start"), F.max("end").alias("end"))
    runs = runs.select("content", "start", (F.col("end") - F.col("start")).alias("length"), "period")
    return runs.filter(F.col("length") >= F.greatest(F.lit(LEAST_WORDS), LEAST_REPEATS * F.col("period")))


def collapse(text: str | None, runs: list[tuple[int, int, int]]) -> str:
    """The text's words joined by one space, without those that repeat the
    first period of a run."""
    words = encoded(text).split()
    steps = np.zeros(len(words) + 1, dtype=np.int64)
    for start, length, period in runs:
        steps[start + period] += 1
        steps[start + length] -= 1
    if runs:
        words = [words[i] for i in np.flatnonzero(np.cumsum(steps[:-1]) == 0).tolist()]
    return b" ".join(words).decode("utf-8", "surrogatepass")


_RUN = T.StructType([T.StructField(c, T.LongType()) for c in ("start", "length", "period")])


@F.pandas_udf(T.StructType([T.StructField("text", T.StringType()), T.StructField("strongest", _RUN)]))
def _collapsed(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    for texts, runs in batches:
        rows = []
        for text, own in zip(texts, runs, strict=True):
            own = [(r["start"], r["length"], r["period"]) for r in own]
            best = max(own, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=None)
            rows.append((collapse(text, own), best and dict(zip(("start", "length", "period"), best, strict=True))))
        yield pd.DataFrame(rows, columns=["text", "strongest"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Replace `text` by what remains when each run keeps its first period only.

    Adds runs, an array of (start, length, period) by start and period, counted
    in words, and strongest, the run with most periods (of equal ones the first,
    then the shortest period), NULL without runs. Words are joined by single
    spaces. NULL text becomes empty. Repeated rows all stay; columns that
    already have one of the new names are replaced.
    """
    content = F.unhex(F.sha2("text", 256))
    texts = docs.select(content.alias("content"), "text").filter("text IS NOT NULL")
    # Fewer than the text has words.
    found = text_runs(texts).groupBy(F.col("content").alias("_content")).agg(
        F.array_sort(F.collect_list(F.struct("start", "period", "length"))).alias("_runs")
    )
    found = written(found, "runs")
    kept = [c for c in docs.columns if c not in ("text", "runs", "strongest")]
    joined = docs.join(found, content == F.col("_content"), "left")
    runs = F.coalesce(
        F.transform("_runs", lambda r: F.struct(r.start.alias("start"), r.length.alias("length"), r.period.alias("period"))),
        F.array().cast(T.ArrayType(_RUN)),
    )
    joined = joined.select(*kept, "text", runs.alias("runs"))
    judged = joined.withColumn("_left", _collapsed("text", "runs"))
    return judged.select(*kept, F.col("_left.text").alias("text"), "runs", F.col("_left.strongest").alias("strongest"))
