"""Quality rules on repeated text.

A page that repeats itself teaches a model little. For every document the
rules measure how many of its characters lie in lines or word n-grams that
already occurred earlier in the same text, for several n-gram lengths, and
reject the document when a share passes its limit or symbols abound.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelake.llm.words import encoded, gram_hashes, small_batches, word_hashes
from hirelake.sources.inputs import read_input

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_WORDS_PERCENT = 50

# More symbols than this per word mark menus, tables and debris.
MAX_SYMBOLS_PER_WORD = 0.1

# Largest share of characters that may lie in repeated lines, and in repeated
# n-grams by their length in words.
MAX_LINE_SHARE = 0.20
MAX_GRAM_SHARE = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_SHARES = ["line_share", *(f"gram{n}_share" for n in MAX_GRAM_SHARE)]
_MEASURES = T.StructType(
    [T.StructField(c, T.LongType()) for c in _COUNTS] + [T.StructField(c, T.DoubleType()) for c in _SHARES]
)


def _copies(keys: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Those positions, of the ones given, whose key occurs at two or more."""
    own = keys[among]
    ordered = np.sort(own)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    return among[np.isin(own, twice)] if len(twice) else among[:0]


def _covered(starts: np.ndarray, n: int, size: int) -> np.ndarray:
    """Marks the words that lie in an n-gram starting at one of the positions."""
    steps = np.zeros(size + 1, dtype=np.int64)
    steps[starts] += 1
    steps[starts + n] -= 1
    return np.cumsum(steps[:-1]) > 0


def _line_copies(text: str) -> tuple[int, int]:
    """Number and word characters of lines equal to an earlier line."""
    lines = [x for x in text.split("\n") if x.strip(" \t\r\x0b\x0c")]
    if len(set(lines)) == len(lines):
        return 0, 0
    seen, count, chars = set(), 0, 0
    for line in lines:
        if line in seen:
            count += 1
            chars += int(word_hashes(encoded(line))[1].sum())
        seen.add(line)
    return count, chars


def measure_text(text: str | None) -> tuple:
    """The measures of one text, in the order of the result's columns."""
    text = text or ""
    words, chars = word_hashes(encoded(text))
    total = int(chars.sum())
    dup_lines, dup_chars = _line_copies(text)
    grams = gram_hashes(words, 3)
    # A longer n-gram repeats only where the first three of its words do.
    among = _copies(grams, np.arange(len(grams)))
    repeat_words = int(_covered(among, 3, len(words)).sum()) if len(among) else 0
    shares = []
    for n in MAX_GRAM_SHARE:
        grams = gram_hashes(words, n) if len(among) else words[:0]
        among = _copies(grams, among[among < len(grams)])
        later = np.delete(among, np.searchsorted(among, among[np.unique(grams[among], return_index=True)[1]]))
        shares.append(float(chars[_covered(later, n, len(words))].sum() / total) if len(later) else 0.0)
    symbols = sum(text.count(c) for c in SYMBOLS)
    return len(words), total, symbols, dup_lines, repeat_words, dup_chars / max(total, 1), *shares


@F.pandas_udf(_MEASURES)
def _measures(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in texts:
        yield pd.DataFrame([measure_text(x) for x in batch], columns=_COUNTS + _SHARES)


def judge_repetition(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add one struct column `quality` with the measures, base_failed and kept.

    NULL text counts as empty and fails. Rows, order and other columns stay as
    they are; a column already named `quality` is replaced.
    """
    small_batches(docs.sparkSession)
    measured = docs.withColumn("quality", _measures(F.col(text)))
    q = F.col("quality")
    base = (q.n_words < MIN_WORDS) | (100 * q.n_repeat_words > MAX_REPEAT_WORDS_PERCENT * q.n_words)
    poor = (q.line_share > MAX_LINE_SHARE) | (q.n_symbols > MAX_SYMBOLS_PER_WORD * q.n_words)
    for n, most in MAX_GRAM_SHARE.items():
        poor = poor | (q[f"gram{n}_share"] > most)
    return measured.withColumn("quality", q.withField("base_failed", base).withField("kept", ~base & ~poor))


def repetition_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its repetition measures and the verdict on it."""
    return judge_repetition(read_input(spark, base_dir, "documents", ["doc_id", "text"])).select("doc_id", "quality.*")


def keep_good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents that pass the quality rules, unchanged, whatever columns they
    have. NULL and empty texts fail; repeated rows pass or fail alike."""
    whole = docs.select("text", F.struct(*docs.columns).alias("document"))
    return judge_repetition(whole).filter("quality.kept").select("document.*")
