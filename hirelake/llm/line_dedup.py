"""Delete passages that repeat earlier text, by winnowing over runs of words.

Every run of RUN words has a hash. Among the runs that begin at PLACES words in
a row, the one whose first word has the smallest hash is a fingerprint of the
text. Whatever MIN_WORDS words are repeated, wherever lines begin or end, the
same run of them is a fingerprint in both places.

Fingerprints that occur more than once are joined to their first occurrence in
the order of doc_id and word. The later ones are deleted, together with the
words before and after them, as far as these are the same there. Repetitions shorter
than RUN words never go. Those between RUN and MIN_WORDS stay where they occur
twice; where they occur more often, they may go.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelake.llm.words import WORD, word_count
from hirelake.session import written
from hirelake.sources.inputs import read_input

MIN_WORDS = 50
RUN = 35
PLACES = MIN_WORDS - RUN + 1

# The lower bits of a word's number in its text, beside the upper ones of its hash.
_NUMBER = (1 << 31) - 1


def _hashes(text: Column) -> Column:
    """Hash of every word."""
    return F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w))


def _fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, own, mark, at): hash and first word of the chosen runs."""
    # A filter on the words would make Spark look for them twice.
    hashed = docs.select("doc_id", "own", _hashes(F.col("text")).alias("words"))
    n = F.size("words")
    first = F.slice("words", F.lit(1), F.when(n >= MIN_WORDS, n - (RUN - 1)).otherwise(0))
    # Of equal words the first one is the least.
    numbered = F.transform(first, lambda w, i: w.bitwiseAND(~_NUMBER).bitwiseOR(i.cast("long")))
    least, width = hashed.withColumn("least", numbered), 1
    while width < PLACES:
        step = min(width, PLACES - width)
        ahead = F.slice("least", F.lit(step + 1), F.size("least"))
        least, width = least.withColumn("least", F.zip_with("least", ahead, lambda a, b: F.least(a, b))), width + step
    chosen = F.transform(F.array_distinct("least"), lambda x: x.bitwiseAND(_NUMBER).cast("int"))
    run = F.transform("chosen", lambda at: F.struct(F.xxhash64(F.slice("words", at + 1, RUN)).alias("mark"), at.alias("at")))
    return least.select("doc_id", "own", "words", chosen.alias("chosen")).select("doc_id", "own", F.inline(run))


def _repeated(marks: DataFrame) -> DataFrame:
    """Ranges of words (own, begin, last, clipped, sure) that begin and end with
    a fingerprint that occurred before, and where these did: (own, at) of the
    first one's and the last one's origin. Ranges that are not sure go only if
    they have MIN_WORDS."""
    often = marks.groupBy("mark").agg(F.count("*").alias("n")).filter("n > 1")
    hits = written(marks.join(written(often, "repeated_marks"), "mark"), "hits")
    place = F.struct("doc_id", "own", "at")
    origins = written(hits.groupBy("mark").agg(F.min(place).alias("origin")), "origins")
    later = hits.join(origins, "mark").filter(place != F.col("origin"))
    # Within one document a passage may overlap its first occurrence, which stays.
    stays = F.when(F.col("own") == F.col("origin.own"), F.col("origin.at") + RUN).otherwise(0)
    later = later.select(
        "own",
        F.greatest("at", stays).alias("begin"),
        (F.col("at") + RUN - 1).alias("last"),
        (stays > F.col("at")).alias("clipped"),
        "n",
        F.greatest(F.col("at") - stays, F.lit(0)).alias("room"),
        F.struct("origin.own", "origin.at").alias("origin"),
    ).filter("begin <= last")

    # Ranges that touch become one.
    order = Window.partitionBy("own").orderBy("begin", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = later.withColumn("apart", F.coalesce(F.col("begin") > reached + 1, F.lit(True)).cast("int"))
    joined = apart.withColumn("range", F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    ranges = joined.groupBy("own", "range").agg(
        F.min(F.struct("begin", "clipped", "room", "origin")).alias("start"),
        F.max(F.struct("last", "origin")).alias("end"),
        # With a single other occurrence, that one tells how long the passage is.
        F.max(F.col("clipped") | (F.col("n") > 2)).alias("sure"),
    )
    return ranges.select(
        "own", "sure", "start.begin", "start.clipped", "start.room", F.col("start.origin").alias("first"), "end.last", F.col("end.origin").alias("final")
    )


def _asked(ranges: DataFrame) -> DataFrame:
    """(_own, _places, _touched): where a document's fingerprints are the origin
    of a range, and whether it has ranges itself."""
    places = [ranges.select(f"{side}.own", F.col(f"{side}.at").alias("at"), F.lit(False).alias("touched")) for side in ("first", "final")]
    own = ranges.select("own", F.lit(None).cast("int"), F.lit(True)).distinct()
    both = places[0].union(places[1]).distinct().union(own).groupBy(F.col("own").alias("_own"))
    return both.agg(F.collect_list("at").alias("_places"), F.max("touched").alias("_touched"))


def _surroundings(texts: DataFrame, ranges: DataFrame) -> DataFrame:
    """(_own, _gone): the ranges of each document, with the hashes of the words
    before their first origin, nearest first, and after their last one. texts
    has the places that _asked found."""
    words = texts.filter(F.size("_places") > 0).select("_own", "_places", _hashes(F.col("text")).alias("words"))
    around = F.transform(
        "_places",
        lambda at: F.struct(
            at.alias("at"),
            F.reverse(F.slice("words", F.greatest(at - PLACES + 2, F.lit(1)), F.least(at, F.lit(PLACES - 1)))).alias("before"),
            F.slice("words", at + RUN + 1, PLACES - 1).alias("after"),
        ),
    )
    # Repeated rows have the same surroundings.
    around = words.select(F.col("_own").alias("own"), F.inline(around)).dropDuplicates(["own", "at"])
    around = written(around, "surroundings")

    def side(name: str, words: str) -> DataFrame:
        return around.select(F.struct("own", "at").alias(name), words)

    found = ranges.join(side("first", "before"), "first").join(side("final", "after"), "final")
    before = F.slice("before", F.lit(1), F.least("room", F.lit(PLACES)))
    gone = F.struct("begin", "clipped", "last", "sure", before.alias("before"), "after")
    return found.groupBy(F.col("own").alias("_own")).agg(F.collect_list(gone).alias("_gone"))


def _extended(gone: Column, words: Column) -> Column:
    """The ranges, with the words around them that are the same as around
    their origins."""

    def same(found: Column, here: Callable[[Column], Column]) -> Column:
        """How many words of `found`, from the first on, are those here."""
        differs = F.filter(F.transform(found, lambda w, i: F.when(w.eqNullSafe(here(i)), -1).otherwise(i)), lambda i: i >= 0)
        return F.coalesce(F.get(differs, 0), F.size(found))

    def extended(r: Column) -> Column:
        return F.struct(
            (r.begin - same(r.before, lambda i: F.get(words, r.begin - 1 - i))).alias("begin"),
            r.clipped.alias("clipped"),
            (r["last"] + same(r.after, lambda i: F.get(words, r["last"] + 1 + i))).alias("last"),
            r.sure.alias("sure"),
        )

    return F.filter(F.transform(gone, extended), lambda r: r.sure | (r["last"] - r.begin + 1 >= MIN_WORDS))


def _without(text: Column, gone: Column) -> Column:
    """(at, kept, removed): number of words, the lines that remain, and how many
    do not. gone has ranges of words (begin, clipped, last)."""

    def next_line(done: Column, x: Column) -> Column:
        at, end = done["at"], done["at"] + x.n
        # A text that repeats itself over several lines keeps the one in which
        # the first occurrence ends.
        hits = F.filter(gone, lambda r: (r.begin < F.greatest(end, at + 1)) & (r["last"] >= at) & ~(r.clipped & (r.begin > at) & (r["last"] >= end)))
        # In an array of one, so that it is found once and not for every word.
        return F.get(F.transform(F.array(hits), lambda found: cut(done, x, found)), 0)

    def cut(done: Column, x: Column, hits: Column) -> Column:
        at, end = done["at"], done["at"] + x.n
        opening = F.when(x.n == 0, at - 1).otherwise(at)
        whole = F.exists(hits, lambda r: (r.begin <= opening) & (r["last"] >= F.greatest(end - 1, at)))
        gap = r"[\x20\x09-\x0D]*"
        pieces = F.regexp_extract_all(x.line, F.lit(gap + WORD + gap), F.lit(0))
        rest = F.filter(pieces, lambda _, i: ~F.exists(hits, lambda r: (r.begin <= at + i) & (r["last"] >= at + i)))
        left = F.when((x.n == 0) | (F.size(hits) == 0), x.line).otherwise(F.array_join(rest, ""))
        return F.struct(
            end.alias("at"),
            F.when(whole, done.kept).otherwise(F.concat(done.kept, F.array(left))).alias("kept"),
            (done.removed + whole.cast("int")).alias("removed"),
        )

    lines = F.transform(F.split(text, "\n"), lambda line: F.struct(line.alias("line"), word_count(line).cast("int").alias("n")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("kept"), F.lit(0).alias("removed"))
    return F.aggregate(lines, start, next_line)


def delete_repeated_passages(docs: DataFrame) -> DataFrame:
    """Replace `text` by what remains of it and add n_lines, its number of
    lines before, and n_removed, how many of them were deleted as a whole.

    docs has doc_id and text; other columns are kept, but for ones named
    n_lines or n_removed. A text deleted as a whole becomes empty. NULL and
    empty texts stay as they are. Rows equal in doc_id and text count as one
    document. Documents without doc_id come first.
    """
    own = F.xxhash64("doc_id", "text")
    texts = docs.select("doc_id", own.alias("own"), "text")
    ranges = written(_repeated(written(_fingerprints(texts), "fingerprints")), "ranges")
    n_lines = F.coalesce(F.size(F.split("text", "\n")), F.lit(0))
    docs = docs.drop("n_lines", "n_removed").withColumns({"n_lines": n_lines, "n_removed": F.lit(0)})
    # The texts move once; after that only those with repetitions do.
    found = written(docs.join(_asked(ranges), own == F.col("_own"), "left"), "documents")
    gone = written(_surroundings(found, ranges), "gone")
    cut = found.filter("_touched").join(gone, "_own").withColumn("_words", _hashes(F.col("text")))
    cut = cut.withColumn("_gone", _extended(F.col("_gone"), F.col("_words")))
    # A filter on the remaining text cannot pass the explode, which would repeat
    # all this work inside the filter.
    cut = cut.select("*", F.explode(F.array(_without(F.col("text"), F.col("_gone")))).alias("_left"))
    cut = cut.withColumns({"text": F.array_join("_left.kept", "\n"), "n_removed": F.col("_left.removed")})
    return found.filter("_touched IS NULL OR NOT _touched").select(*docs.columns).union(cut.select(*docs.columns))


def deduplicated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents without the passages that repeat earlier ones."""
    return delete_repeated_passages(read_input(spark, base_dir, "documents", ["doc_id", "text"]))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents without repeated passages; those of which nothing
    remains go. n_chars, where there is one, follows the text.

    Other columns keep their values, whatever their names. NULL and empty texts
    stay, and so do repeated rows, unless their text is a repetition.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    bare = docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *others).alias("others"))
    left = delete_repeated_passages(bare).filter((F.col("n_removed") == 0) | (word_count(F.col("text")) > 0))
    kept = {c: F.col(c) if c in ("doc_id", "text") else F.col("others")[c] for c in docs.columns}
    if "n_chars" in kept:
        kept["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return left.select(*[column.alias(c) for c, column in kept.items()])
