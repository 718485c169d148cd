"""Search for the texts nearest to a query by the cosine of their word counts.

Queries and texts are dealt into blocks of bounded size, and each task compares
one block of queries with one block of texts. There the texts' counts lie by
word, so a query adds up those of its own words only. A task passes on little
more than k texts a query, however many share a word with it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions.text import joined_words
from hirelake.session import written

# The most rows and characters of a block, about.
TEXTS_PER_BLOCK, QUERIES_PER_BLOCK = 1 << 15, 1 << 18
BLOCK_CHARS = 1 << 26

# Scores are rounded to this, so texts whose scores differ by less can tie.
PRECISION = 1e-6

# The counts of a word that one in so many texts has are kept for all texts.
_DENSE = 8
# Counts are added up in single precision, which is exact below this.
_EXACT = 1 << 24
# Rows into which a block's scores are laid to find a bound for the best ones.
_LANES = 64
# Pairs that a task gathers before it picks the best.
_GATHERED = 1 << 20


def searchable(df: DataFrame, key: str, text_col: str) -> DataFrame:
    """(key, words): the words of each text, with spaces between them. Rows
    without a word or a key vanish."""
    # A test on the words themselves would make Spark find them twice.
    found = df.filter(F.col(key).isNotNull() & F.col(text_col).rlike(r"[\p{L}\p{N}]"))
    return found.select(key, joined_words(F.col(text_col)).alias("words"))


def _counts(words: pa.ChunkedArray, owner: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words, and the word, owner and number of each pair of them
    that occurs, by word and owner."""
    split = pc.split_pattern(words, " ")
    owner = np.repeat(owner, pc.list_value_length(split).to_numpy())
    codes = pc.list_flatten(split).combine_chunks().dictionary_encode()
    size = int(owner.max(initial=0)) + 1
    pairs, n = np.unique(codes.indices.to_numpy().astype(np.int64) * size + owner, return_counts=True)
    return codes.dictionary, pairs // size, pairs % size, n


class _Block:
    """Texts by word."""

    def __init__(self, rows: pa.Table):
        self.ids, owner = np.unique(rows["candidate_id"].to_numpy(), return_inverse=True)
        self.words, word, self._text, n = _counts(rows["words"], owner)
        self.squares = np.bincount(self._text, n.astype(np.float64) ** 2, len(self.ids))
        self.most = int(n.max())
        self._n = n.astype(np.float64)
        self._starts = np.searchsorted(word, np.arange(len(self.words) + 1)).tolist()
        self._width = -(-len(self.ids) // _LANES)
        self._inverse = np.zeros(self._width * _LANES, dtype=np.float32)
        self._inverse[: len(self.ids)] = 1 / np.sqrt(self.squares)
        self._dense: dict[int, np.ndarray] = {}
        self._dots, self._scores, self._row = (np.empty_like(self._inverse) for _ in range(3))

    def _add(self, dots: np.ndarray, word: int, times: int) -> None:
        a, b = self._starts[word], self._starts[word + 1]
        if (b - a) * _DENSE < len(self.ids):
            dots[self._text[a:b]] += times * self._n[a:b]
            return
        if word not in self._dense:
            self._dense[word] = np.zeros(len(self._inverse), dtype=np.float32)
            self._dense[word][self._text[a:b]] = self._n[a:b]
        row = self._dense[word]
        dots += row if times == 1 else np.multiply(row, times, out=self._row, dtype=np.float32)

    def near(self, words: list[tuple[int, int]], probes: int, norm: float, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The texts that can be among the k nearest, in order, and their dot
        products. words: those of the query that the block has, with their
        numbers; only texts with one of the first `probes` of them count."""
        exact = self.most * sum(n for _, n in words) < _EXACT
        dots = self._dots if exact else np.empty(len(self._inverse))
        dots.fill(0)
        for word, n in words[:probes]:
            self._add(dots, word, n)
        probed = dots > 0 if probes < len(words) else None
        for word, n in words[probes:]:
            self._add(dots, word, n)
        scores = np.multiply(dots, self._inverse, out=self._scores, casting="same_kind")
        if probed is not None:
            scores *= probed
        # The k-th best of all is no lower than the k-th best of the columns' best.
        scores = scores.reshape(_LANES, -1)
        best, least = scores.max(axis=0), 0.0
        if self._width >= k:
            least = np.partition(best, -k)[-k] - 2 * PRECISION * norm
        columns = np.flatnonzero(best >= least if least > 0 else best > 0)
        lane, column = np.nonzero(scores[:, columns] >= least if least > 0 else scores[:, columns] > 0)
        found = lane * self._width + columns[column]
        return found, dots[found]


def _best(query: np.ndarray, text: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Which pairs can be among the k best of their query once scores are
    rounded and ties go to the first text."""
    order = np.lexsort((text, -score, query))
    query, score, at = query[order], score[order], np.arange(len(order))
    new = np.append(True, query[1:] != query[:-1])[: len(at)]
    other = new | np.append(True, score[1:] != score[:-1])[: len(at)]
    first, equal = (np.maximum.accumulate(np.where(x, at, 0)) for x in (new, other))
    last = np.minimum(first + k - 1, len(at) - 1)
    least = np.where(query[last] == query, score[last], -1.0)
    return order[(at - equal < k) & (score >= least - PRECISION)]


def _compared(queries: pa.Table, rows: pa.Table, k: int, fill: bool) -> dict[str, np.ndarray]:
    """The best pairs of two blocks. fill: texts that share no word with a
    query follow those that do."""
    block = _Block(rows)
    ids, owner = np.unique(queries["query_id"].to_numpy(), return_inverse=True)
    words, word, query, n = _counts(queries["words"], owner)
    squares = np.bincount(query, n.astype(np.float64) ** 2, len(ids))
    probing = np.ones(len(word), dtype=bool)
    if "probes" in queries.column_names:
        probed, probe, prober, _ = _counts(queries["probes"], owner)
        probe = pc.index_in(probed, words).to_numpy()[probe]
        probing = np.isin(word * len(ids) + query, probe.astype(np.int64) * len(ids) + prober)
    place = pc.fill_null(pc.index_in(words, block.words), -1).to_numpy()[word]
    # By query, words to probe first; only words that the block has.
    order = np.lexsort((~probing, query))
    order = order[place[order] >= 0]
    starts = np.searchsorted(query[order], np.arange(len(ids) + 1)).tolist()
    probes = np.bincount(query[order], probing[order], len(ids)).astype(int).tolist()
    pairs = list(zip(place[order].tolist(), n[order].tolist(), strict=True))
    firsts = np.arange(min(2 * k, len(block.ids)))

    found: list[np.ndarray] = []
    gathered: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def picked() -> np.ndarray:
        q, t, dot = map(np.concatenate, zip(*gathered, strict=True))
        gathered.clear()
        best = _best(q, t, dot / np.sqrt(squares[q] * block.squares[t]), k)
        return np.stack([q[best], t[best], dot[best].astype(np.int64)])

    size = 0
    for i, norm in enumerate(np.sqrt(squares).tolist()):
        near, dots = np.empty(0, np.int64), np.empty(0)
        if probes[i]:
            near, dots = block.near(pairs[starts[i] : starts[i + 1]], probes[i], norm, k)
        if fill and len(near) < k:
            # Of the first 2k texts at least k are not taken already.
            others = np.setdiff1d(firsts, near)
            near, dots = np.append(near, others), np.append(dots, np.zeros(len(others)))
        gathered.append((np.full(len(near), i), near, dots.astype(np.float64)))
        size += len(near)
        if size > _GATHERED:
            found.append(picked())
            size = 0
    if gathered:
        found.append(picked())
    q, t, dot = np.concatenate(found, axis=1)
    return {
        "query_id": ids[q],
        "candidate_id": block.ids[t],
        "_dot": dot,
        "_query": squares[q].astype(np.int64),
        "_text": block.squares[t].astype(np.int64),
    }


def nearest_texts(queries: DataFrame, texts: DataFrame, k: int, fill: bool = True) -> DataFrame:
    """(query_id, candidate_id, score) with the k texts of highest cosine for
    each query, and some more; scores have 6 places.

    queries: (query_id, words), texts: (candidate_id, words), as `searchable`
    makes them; rows with the same id count as one text. With a column `probes`
    in queries, only texts that have one of these words are found. fill: texts
    that share no word with a query are found too, at score 0.
    """
    texts, queries = written(texts, "texts"), written(queries, "queries")

    def blocks(df: DataFrame, rows: int) -> int:
        n, chars = df.agg(F.count("*"), F.coalesce(F.sum(F.length("words")), F.lit(0))).first()
        return max(-(-n // rows), -(-chars // BLOCK_CHARS), 1)

    def dealt(key: str, count: int) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    n_q, n_t = blocks(queries, QUERIES_PER_BLOCK), blocks(texts, TEXTS_PER_BLOCK)
    q = queries.select("*", dealt("query_id", n_q).alias("_q"), every(n_t).alias("_t"))
    t = texts.select("*", dealt("candidate_id", n_t).alias("_t"), every(n_q).alias("_q"))
    types = {c: df.schema[c].dataType.simpleString() for df, c in ((queries, "query_id"), (texts, "candidate_id"))}

    def compared(queries: pa.Table, texts: pa.Table) -> pa.Table:
        ids = [queries.schema.field("query_id"), texts.schema.field("candidate_id")]
        schema = pa.schema([*ids, *[(c, pa.int64()) for c in ("_dot", "_query", "_text")]])
        if not len(queries) or not len(texts):
            return schema.empty_table()
        return pa.table(_compared(queries, texts, k, fill), schema=schema)

    result = ", ".join(f"{c} {t}" for c, t in types.items()) + ", _dot long, _query long, _text long"
    pairs = q.groupBy("_q", "_t").cogroup(t.groupBy("_q", "_t")).applyInArrow(compared, result)
    cosine = F.col("_dot") / (F.sqrt("_query") * F.sqrt("_text"))
    return pairs.select("query_id", "candidate_id", F.round(cosine, 6).alias("score"))
