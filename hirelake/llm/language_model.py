"""Score texts with an n-gram language model kept in a Bloom filter.

The filter holds counts by their logarithm, in half octaves: an n-gram is
entered at every level up to that of its count, and a reader asks for one level
after the other until one is missing. It holds every n-gram, so it grows with the
corpus. It is cut into segments by key. While all of them fit, every worker gets
them; beyond that they stay where they are, and the different n-grams of every few
hundred texts are sent to their segments.

A word's probability mixes how often it followed the word before it with how
frequent it is by itself. Counts of pairs are rounded down, those of the word
before up, and the false hits to be expected over the whole vocabulary are part of
the total. So the chances of all words that can come next add up to no more than 1,
unless a word has far more false hits than others.
"""

from __future__ import annotations

import itertools
import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelake.llm.words import encoded, mixed, small_batches, word_hashes
from hirelake.session import written
from hirelake.sources.inputs import read_input

# Words whose exact counts every worker holds: the most frequent ones.
KNOWN_WORDS = 300_000

# A segment takes the n-grams of about so many words; small corpora have
# LEAST_SEGMENTS. Each entry has ENTRY_BITS bits, which keeps false hits near 1
# in 100.
SEGMENT_WORDS = 1 << 21
LEAST_SEGMENTS = 1 << 10
ENTRY_BITS = 10
PROBES = 5
FALSE_HITS = (1 - math.exp(-PROBES / ENTRY_BITS)) ** PROBES

# The lowest count of each level: 1, 2, 3, 4, 6, 8, 12 and so on.
STEPS = np.array(sorted({1, *(2**k for k in range(1, 62)), *(3 * 2**k for k in range(60))}))

# The largest filter that is sent to every worker, in bytes.
HELD_BYTES = 1 << 27

# After a word seen n times, NEW_WEIGHT * n**NEW_POWER stands for words by their
# own frequency, against n for those that followed it.
NEW_WEIGHT = 10.0
NEW_POWER = 0.7

_END = np.uint64(1)
_LEVEL_STEP = np.uint64(0xD6E8FEB86659FD93)
_WORD_SALT = np.uint64(0xA0761D6478BD642F)
_HALF = np.uint64(32)

# Items that a task gathers before it passes them on.
_GATHERED = 1_000_000

# Keys looked up together, so that what is known of them stays in the cache.
_LOOKED_UP = 1 << 15

# Texts whose n-grams are sent to the segments together: 2**_CHUNK_BITS.
_CHUNK_BITS = 9


def _segment(keys: np.ndarray, segments: int) -> np.ndarray:
    """The segment of each key; it rises with the key."""
    return ((keys >> _HALF) * np.uint64(segments) >> _HALF).astype(np.int64)


def _by_segment(keys: np.ndarray, segments: int) -> tuple[np.ndarray, list[slice]]:
    """The segments that sorted keys have, and where their keys are."""
    found, starts = np.unique(_segment(keys, segments), return_index=True)
    return found, list(map(slice, starts.tolist(), [*starts[1:].tolist(), len(keys)]))


def _hashed(keys: np.ndarray, level: int) -> np.ndarray:
    """Hashes that place keys at a level. The top bits of a key chose its segment,
    so they are mixed again."""
    return mixed(keys + np.full(1, level + 1, dtype=np.uint64) * _LEVEL_STEP)


def _steps(h: np.ndarray) -> np.ndarray:
    """How far apart the probes for each hash are."""
    return h >> _HALF | np.uint64(1)


def _spots(h: np.ndarray, size: np.ndarray | np.uint64) -> np.ndarray:
    """The bit for each hash in a segment of `size` bits."""
    return ((h & np.uint64(0xFFFFFFFF)) * size >> _HALF).view(np.int64)


def count_levels(counts: np.ndarray) -> np.ndarray:
    """Number of levels at which a count is entered."""
    return np.searchsorted(STEPS, counts, side="right")


def filter_segment(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A segment with each key at all levels up to the logarithm of its count,
    as large as its entries need."""
    levels = count_levels(counts)
    bits = np.zeros(int(levels.sum()) * ENTRY_BITS // 8 + 8, dtype=np.uint8)
    for level in range(int(levels.max(initial=0))):
        h = _hashed(keys[levels > level], level)
        step = _steps(h)
        for _ in range(PROBES):
            at = _spots(h, np.uint64(8 * len(bits)))
            np.bitwise_or.at(bits, at >> 3, (1 << (at & 7)).astype(np.uint8))
            h += step
    return bits


def look_up(bits: np.ndarray, keys: np.ndarray, starts: np.ndarray | None = None) -> np.ndarray:
    """Number of levels at which the filter has each key. starts: where its
    segments begin, and its end; by default it is one segment."""
    keys, at = np.unique(keys, return_inverse=True)
    starts = np.array([0, len(bits)]) if starts is None else starts
    parts = [_levels(bits, keys[i : i + _LOOKED_UP], starts) for i in range(0, len(keys), _LOOKED_UP)]
    return np.concatenate([np.empty(0, np.uint8), *parts])[at]


def _levels(bits: np.ndarray, keys: np.ndarray, starts: np.ndarray) -> np.ndarray:
    segment = _segment(keys, len(starts) - 1)
    first, size = 8 * starts[segment], 8 * np.diff(starts)[segment].astype(np.uint64)
    found = np.zeros(len(keys), dtype=np.uint8)
    left = np.flatnonzero(size)
    level = 0
    while len(left):
        h = _hashed(keys[left], level)
        state = left, h, _steps(h), first[left], size[left]
        # Most keys that are missing show it at the first probe.
        for probes in (1, PROBES - 1):
            left, h, step, start, bound = state
            hit = np.ones(len(left), dtype=np.uint8)
            for _ in range(probes):
                at = _spots(h, bound) + start
                hit &= bits[at >> 3] >> (at & 7).astype(np.uint8)
                h += step
            kept = np.flatnonzero(hit)
            if len(kept) < len(left):
                state = tuple(x[kept] for x in state)
        left = state[0]
        level += 1
        found[left] = level
    return found


def level_counts(levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lowest and the highest count that a number of levels stands for."""
    bounds = np.concatenate([[0], STEPS]).astype(np.float64)
    return bounds[levels], np.maximum(bounds[levels + 1] - 1, 0)


def _pair_keys(words: np.ndarray) -> np.ndarray:
    """Key of every word with the one before it; the end of a text also stands
    before the first word of the next."""
    return mixed(np.roll(words, 1) * np.uint64(0x9E3779B97F4A7C15) + words)


def _words(texts: Iterable[str | None]) -> list[bytes]:
    """The words of all texts, each text followed by an empty word."""
    return list(itertools.chain.from_iterable([*encoded(x, lower=True).split(), b""] for x in texts))


def _hashes(words: list[bytes]) -> np.ndarray:
    """Hash of each word; the empty word has that of the end of a text."""
    hashes = np.full(len(words), _END)
    hashes[np.fromiter(map(bool, words), dtype=bool, count=len(words))] = word_hashes(b" ".join(words))[0]
    return hashes


@dataclass
class FrequentWords:
    """Exact counts of the most frequent words, by their hashes in rising order."""

    hashes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, words: list[bytes], counts: np.ndarray) -> FrequentWords:
        # The last entry stands for all words beyond the others.
        hashes, counts = np.append(_hashes(words), ~np.uint64(0)), np.append(counts, 0.0)
        order = np.argsort(hashes)
        return cls(hashes[order], counts[order])

    def count(self, hashes: np.ndarray) -> np.ndarray:
        """Counts of words, 0 for those that are not frequent."""
        # Texts repeat their words, and sorted ones are found faster.
        hashes, place = np.unique(hashes, return_inverse=True)
        at = np.searchsorted(self.hashes, hashes)
        return np.where(self.hashes[at] == hashes, self.counts[at], 0.0)[place]


@dataclass
class _Tokens:
    """The words of several texts in a row, each text followed by its end, an
    empty word. counts are 0 where they are not known."""

    sizes: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: Iterable[str | None], known: FrequentWords | None) -> _Tokens:
        data = [encoded(x, lower=True) for x in texts]
        sizes = np.fromiter((len(d.split()) + 1 for d in data), dtype=np.int64, count=len(data))
        hashes = np.full(sizes.sum(), _END)
        inner = np.ones(len(hashes), dtype=bool)
        inner[np.cumsum(sizes) - 1] = False
        hashes[inner] = word_hashes(b" ".join(data))[0]
        return cls(sizes, hashes, known.count(hashes) if known else np.zeros(len(hashes)))

    def keys(self) -> np.ndarray:
        """What the filter is asked for: all pairs, then the rarer words."""
        return np.concatenate([_pair_keys(self.hashes), self.hashes[self.counts == 0] ^ _WORD_SALT])

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum of the values of each text's words."""
        return np.add.reduceat(values, np.cumsum(self.sizes) - self.sizes) if len(self.sizes) else values


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    gathered: list[pa.Table] = []

    def passed_on() -> list[pa.RecordBatch]:
        summed = pa.concat_tables(gathered).group_by("word", use_threads=False).aggregate([("n", "sum")])
        gathered.clear()
        return summed.select(["word", "n_sum"]).rename_columns(["word", "n"]).to_batches()

    for batch in batches:
        words = pa.array(_words(batch.column("text").to_pandas()), pa.binary())
        gathered.append(pa.table(words.value_counts().flatten(), ["word", "n"]))
        if sum(map(len, gathered)) > 2 * _GATHERED:
            yield from passed_on()
    if gathered:
        yield from passed_on()
    # Workers live on, and Arrow would keep the memory for its next arrays.
    pa.default_memory_pool().release_unused()


@dataclass
class Chances:
    """Probabilities from counts. tokens, distinct: number of tokens and of
    distinct ones learned from; false_hits: for a word with the count of each
    step, the most that false hits add to the words that follow it (three
    deviations above their mean)."""

    tokens: int
    distinct: int
    false_hits: np.ndarray

    @classmethod
    def of(cls, tokens: int, distinct: int, classes: list[tuple[int, int]]) -> Chances:
        """classes: number of distinct words of similar frequency, and of their tokens."""
        words, total = np.array(classes, dtype=np.float64).reshape(-1, 2).T
        trust = cls._trust(STEPS[:, None], total / words, max(tokens, 1))
        mean, variance = ((words * FALSE_HITS * trust**k).sum(axis=1) for k in (1, 2))
        return cls(tokens, distinct, mean + 3 * np.sqrt(variance))

    @staticmethod
    def _trust(before: np.ndarray, word: np.ndarray, tokens: int) -> np.ndarray:
        """How far to believe a hit for two words, given their counts: by how
        often they would meet by chance, against false hits."""
        likely = before * word / tokens
        return likely / (likely + FALSE_HITS)

    @property
    def whole(self) -> float:
        return self.tokens + 0.5 * (self.distinct + 1)

    def after(self, before: np.ndarray, word: np.ndarray, pair: np.ndarray) -> np.ndarray:
        """Probability of words, given the counts of the words before them
        (rounded up), their own and those of the pairs (rounded down)."""
        new = NEW_WEIGHT * np.maximum(before, 1) ** NEW_POWER
        # A true pair can also seem a step more frequent than it is.
        false = np.where(before > 0, self.false_hits[np.searchsorted(STEPS, before)], 0) + FALSE_HITS * before
        # No pair occurs more often than its words.
        followed = np.minimum(pair, np.minimum(before, word)) * self._trust(before, word, max(self.tokens, 1))
        return (followed + new * (word + 0.5) / self.whole) / (before + new + false)

    def score(self, tokens: _Tokens, levels: np.ndarray) -> np.ndarray:
        """log10 probability of each text, given what the filter has of its keys."""
        (low, high), n = level_counts(levels), len(tokens.hashes)
        word, before = tokens.counts.copy(), tokens.counts.copy()
        word[tokens.counts == 0], before[tokens.counts == 0] = low[n:], high[n:]
        return tokens.sums(np.log10(self.after(np.roll(before, 1), word, low[:n])))


@dataclass
class LanguageModel:
    """known: exact counts of frequent words, held by every worker; held: the
    filter and where its segments begin, if workers hold it too; stored:
    (segment, bits), the filter as a table."""

    known: Broadcast
    held: Broadcast | None
    chances: Chances
    segments: int
    stored: DataFrame


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n) over all texts. Words are UTF-8 with A-Z in lower case; the
    empty word stands for the ends of texts."""
    counted = texts.select("text").mapInArrow(_word_counts, "word binary, n long")
    return written(counted.groupBy("word").agg(F.sum("n").alias("n")), "words")


def _least_count(counts: DataFrame) -> int:
    """The lowest count that at most KNOWN_WORDS words reach."""
    above = Window.orderBy(F.desc("n")).rowsBetween(Window.unboundedPreceding, 0)
    words = counts.groupBy("n").agg(F.count("*").alias("words")).withColumn("words", F.sum("words").over(above))
    return words.filter(F.col("words") <= KNOWN_WORDS).agg(F.coalesce(F.min("n"), F.lit(1 << 62))).first()[0]


def fit_language_model(texts: DataFrame, counts: DataFrame) -> LanguageModel:
    """Learn from all texts, given their word counts."""
    by_size = counts.groupBy(F.floor(F.log2("n"))).agg(F.count("*").alias("words"), F.sum("n").alias("tokens"))
    classes = [(r["words"], r["tokens"]) for r in by_size.collect()]
    distinct, tokens = (sum(c) for c in zip((0, 0), *classes, strict=True))
    frequent = counts.filter(F.col("n") >= _least_count(counts)).toPandas()
    words = FrequentWords.of(list(map(bytes, frequent["word"])), frequent["n"].to_numpy())
    known = texts.sparkSession.sparkContext.broadcast(words)
    del frequent, words
    segments = max(LEAST_SEGMENTS, tokens // SEGMENT_WORDS)

    def packed(keys: np.ndarray, n: np.ndarray) -> pd.DataFrame:
        """One row per segment, from sorted keys."""
        found, parts = _by_segment(keys, segments)
        n = n.astype(np.int64)
        columns = {"keys": [keys[p].tobytes() for p in parts], "n": [n[p].tobytes() for p in parts]}
        return pd.DataFrame({"segment": found, **columns})

    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gathered: list[np.ndarray] = []

        def passed_on() -> pd.DataFrame:
            keys, n = np.unique(np.concatenate([np.empty(0, np.uint64), *gathered]), return_counts=True)
            gathered.clear()
            return packed(keys, n)

        for batch in batches:
            gathered.append(_pair_keys(_Tokens.of(batch["text"], None).hashes))
            if sum(map(len, gathered)) > _GATHERED:
                yield passed_on()
        yield passed_on()

    def rare_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gathered: list[tuple[np.ndarray, np.ndarray]] = []

        def passed_on() -> pd.DataFrame:
            keys = np.concatenate([np.empty(0, np.uint64), *[k for k, _ in gathered]])
            n = np.concatenate([np.empty(0, np.int64), *[n for _, n in gathered]])
            gathered.clear()
            order = np.argsort(keys)
            return packed(keys[order], n[order])

        for batch in batches:
            hashes = _hashes(list(map(bytes, batch["word"])))
            rare = known.value.count(hashes) == 0
            gathered.append((hashes[rare] ^ _WORD_SALT, batch["n"].to_numpy()[rare]))
            if sum(len(k) for k, _ in gathered) > _GATHERED:
                yield passed_on()
        yield passed_on()

    def made(rows: pd.DataFrame) -> pd.DataFrame:
        keys, at = np.unique(np.frombuffer(b"".join(rows["keys"]), dtype=np.uint64), return_inverse=True)
        n = np.zeros(len(keys), dtype=np.int64)
        np.add.at(n, at, np.frombuffer(b"".join(rows["n"]), dtype=np.int64))
        return pd.DataFrame({"segment": rows["segment"].iloc[:1], "bits": [filter_segment(keys, n).tobytes()]})

    schema = "segment long, keys binary, n binary"
    grams = texts.select("text").mapInPandas(pairs, schema).union(counts.mapInPandas(rare_words, schema))
    stored = written(grams.groupBy("segment").applyInPandas(made, "segment long, bits binary"), "segments")
    return LanguageModel(known, _held_filter(stored, segments), Chances.of(tokens, distinct, classes), segments, stored)


def _held_filter(stored: DataFrame, segments: int) -> Broadcast | None:
    """Send the filter to every worker, if it is no larger than HELD_BYTES. The
    driver takes one part of it at a time and keeps no copy."""
    if stored.agg(F.coalesce(F.sum(F.length("bits")), F.lit(0))).first()[0] > HELD_BYTES:
        return None
    sizes = np.zeros(segments + 1, dtype=np.int64)
    for row in stored.select("segment", F.length("bits").alias("size")).collect():
        sizes[row["segment"] + 1] = row["size"]
    starts = np.cumsum(sizes)
    bits = np.zeros(starts[-1], dtype=np.uint8)
    for row in stored.toLocalIterator():
        bits[starts[row["segment"]] : starts[row["segment"] + 1]] = np.frombuffer(row["bits"], dtype=np.uint8)
    return stored.sparkSession.sparkContext.broadcast((bits, starts))


def _scores_by_segment(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """(_row, _score) of texts given as (_row, _text), by a filter that no
    worker holds as a whole."""
    known, segments, chances = model.known, model.segments, model.chances

    def asked(rows: pd.DataFrame) -> pd.DataFrame:
        keys = np.unique(_Tokens.of(rows.sort_values("_row")["_text"], known.value).keys())
        found, parts = _by_segment(keys, segments)
        return pd.DataFrame({"chunk": rows["chunk"].iloc[0], "segment": found, "keys": [keys[p].tobytes() for p in parts]})

    def answered(asks: pd.DataFrame, segment: pd.DataFrame) -> pd.DataFrame:
        bits = np.frombuffer(b"".join(segment["bits"]), dtype=np.uint8)
        # All at once: many texts ask for the same n-grams.
        levels = look_up(bits, np.frombuffer(b"".join(asks["keys"]), dtype=np.uint64)).tobytes()
        ends = list(itertools.accumulate(len(k) // 8 for k in asks["keys"]))
        return asks[["chunk", "segment"]].assign(levels=[levels[i:j] for i, j in zip([0, *ends], ends, strict=False)])

    def scored(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("_row")
        tokens = _Tokens.of(rows["_text"], known.value)
        # Segments rise with the keys, so their answers line up with them.
        levels = np.frombuffer(b"".join(answers.sort_values("segment")["levels"]), dtype=np.uint8)
        levels = levels[np.unique(tokens.keys(), return_inverse=True)[1]]
        return pd.DataFrame({"_row": rows["_row"], "_score": chances.score(tokens, levels)})

    chunks = texts.withColumn("chunk", F.shiftright("_row", _CHUNK_BITS)).groupBy("chunk")
    asks = chunks.applyInPandas(asked, "chunk long, segment long, keys binary").groupBy("segment")
    answers = asks.cogroup(model.stored.groupBy("segment")).applyInPandas(answered, "chunk long, segment long, levels binary")
    return chunks.cogroup(answers.groupBy("chunk")).applyInPandas(scored, "_row long, _score double")


def score_texts(docs: DataFrame, model: LanguageModel, counts: DataFrame) -> DataFrame:
    """Add n_tokens, n_known, train_tokens, base_score and score to documents
    with `text`.

    base_score is the log10 probability by exact counts of single words, score
    that of the model. Workers know the frequent words; the others of each
    document are looked up in `counts`. NULL text counts as empty: its one
    token is its end. Columns that already have one of these names are replaced.
    """
    small_batches(docs.sparkSession)
    known, held, chances = model.known, model.held, model.chances
    whole = held is not None

    def by_filter(tokens: _Tokens) -> dict:
        if not whole:
            return {}
        bits, starts = held.value
        return {"score": chances.score(tokens, look_up(bits, tokens.keys(), starts))}

    schema = "n_tokens long, n_frequent long, frequent double, rare array<struct<word: binary, n: long>>"

    @F.pandas_udf(f"{schema}, score double" if whole else schema)
    def scored(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            tokens, words = _Tokens.of(batch, known.value), _words(batch)
            common = tokens.counts > 0
            logs = np.where(common, np.log10(tokens.counts + 0.5), 0.0)
            rare: list[list[dict]] = [[] for _ in tokens.sizes]
            owner = np.repeat(np.arange(len(rare)), tokens.sizes)
            unknown = np.flatnonzero(~common)
            found = Counter(zip(owner[unknown].tolist(), map(words.__getitem__, unknown.tolist()), strict=True))
            for (i, word), n in found.items():
                rare[i].append({"word": word, "n": n})
            yield pd.DataFrame(
                {
                    "n_tokens": tokens.sizes,
                    "n_frequent": tokens.sums(common.astype(np.int64)),
                    "frequent": tokens.sums(logs),
                    "rare": rare,
                    **by_filter(tokens),
                }
            )

    new = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    rest = [c for c in docs.columns if c not in (*new, "text")]
    carried = [] if whole else [F.col("text").alias("_text")]
    found = docs.select(*rest, *carried, scored("text").alias("_found")).withColumn("_row", F.monotonically_increasing_id())
    found = written(found, "scores")
    rare = found.select("_row", F.explode("_found.rare").alias("rare")).select("_row", "rare.*")
    rare = rare.join(counts.withColumnRenamed("n", "count"), "word", "left")
    known = F.when(F.col("count").isNotNull(), F.col("n")).otherwise(0)
    sums = rare.groupBy("_row").agg(
        F.sum(known).alias("_known"), F.sum(F.col("n") * F.log10(F.coalesce("count", F.lit(0)) + 0.5)).alias("_rare")
    )
    joined = found.join(sums, "_row", "left")
    if whole:
        joined = joined.withColumn("_score", F.col("_found.score"))
    else:
        joined = joined.join(_scores_by_segment(found.select("_row", "_text"), model), "_row", "left")
    logs = F.col("_found.frequent") + F.coalesce("_rare", F.lit(0.0))
    return joined.select(
        *rest,
        F.col("_found.n_tokens").alias("n_tokens"),
        (F.col("_found.n_frequent") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        F.lit(chances.tokens).cast("long").alias("train_tokens"),
        (logs - F.col("_found.n_tokens") * math.log10(chances.whole)).alias("base_score"),
        F.col("_score").alias("score"),
    )


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score all documents with a model of four fifths of them; the others
    are held out. The checksum of doc_id decides which."""
    small_batches(spark)
    docs = read_input(spark, base_dir, "documents", ["doc_id", "text"])
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 1
    docs = docs.withColumn("held_out", held_out)
    training = docs.filter("NOT held_out").select("text")
    counts = count_words(training)
    return score_texts(docs, fit_language_model(training, counts), counts)
