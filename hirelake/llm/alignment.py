"""Compare how two tokenizers cut the same texts.

Equal texts are brought together first, so each distinct text is encoded and
aligned once and counts for as many documents as hold it. Tokens are aligned by
their bytes: where tokens of both end, a group ends, and two tokens are linked
where they share a byte.

No token of either tokenizer reaches over a single space between two other
characters, except as its first byte. Texts are therefore encoded word by word,
and a worker remembers the words it has seen.
"""

from __future__ import annotations

import functools
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.tokens import Memory, load_tokenizer, marked_space, packed_ids, spaced_chunks
from hirelake.llm.words import small_batches
from hirelake.session import written
from hirelake.sources.inputs import read_input

# Words that a worker remembers for each tokenizer; beyond that it starts afresh.
MEMORY = 500_000

# Most id pairs whose counts every worker gets, the most frequent ones: 17 bytes
# each. The others are joined.
HELD_PAIRS = 1 << 20

# Id pairs that a task gathers before it passes them on.
_GATHERED = 4_000_000

_ALIGNED = "content binary, copies long, n_a long, n_b long, n_groups long, groups string, pairs array<long>, times array<int>"
_SUMS = "content binary, n_links long, n_best long, count_sum long, pairs array<long>, times array<int>"
_HALF = 32


def byte_alphabet() -> dict[str, int]:
    """The byte for each character in which byte-level tokenizers write their
    tokens: visible Latin-1 characters stand for themselves, the characters
    from U+0100 on for the other bytes in order."""
    seen = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in seen]
    return {chr(b): b for b in seen} | {chr(256 + i): b for i, b in enumerate(others)}


def piece_bytes(piece: str) -> bytes:
    """The bytes that a SentencePiece piece stands for."""
    if len(piece) == 6 and piece.startswith("<0x") and piece.endswith(">"):
        return bytes.fromhex(piece[3:5])
    return piece.replace("▁", " ").encode()


class _Pieces(Memory):
    """Ids of chunks by a SentencePiece model. A chunk without a space in front
    is the end of a word; only stops come like that."""

    before_stop = staticmethod(str.isalpha)

    def _encode(self, chunks: list[str]) -> None:
        model = _pieces(self._path)
        ends = [c for c in chunks if not c.startswith(" ")]
        self.update((c, self._keep([model.piece_to_id(c)])) for c in ends)
        words = [c for c in chunks if c.startswith(" ")]
        # The model puts the first space there itself.
        self.update(zip(words, map(self._keep, model.encode([c[1:] for c in words], num_threads=1)), strict=True))


@functools.lru_cache(maxsize=2)
def _pieces(path: str):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path)


class _Side:
    """The ids of one tokenizer, and each id's bytes and how it is written
    inside a group and at the end of its side."""

    def __init__(self, memory: Memory, tokens: list[bytes], last: str):
        self.memory, self.tokens = memory, tokens
        self.sizes = np.array(list(map(len, tokens)), dtype=np.int64)
        self.written = np.array([f"{i}{end}" for end in (",", last) for i in range(len(tokens))], dtype=object)

    def ids(self, chunks: list[list[str]]) -> list[np.ndarray]:
        return [np.frombuffer(b"".join(found), dtype="<u4").astype(np.int64) for found in self.memory.recall(chunks)]

    def gives_back(self, ids: np.ndarray, data: bytes) -> bool:
        return b"".join(map(self.tokens.__getitem__, ids.tolist())) == data


class Aligner:
    """Aligns texts by a byte-level tokenizer (a .json file), which gets a space
    before each text, and a SentencePiece model, which adds one itself."""

    def __init__(self, byte_level: str, pieces: str):
        tokenizer, model, alphabet = load_tokenizer(byte_level, plain=True), _pieces(pieces), byte_alphabet()
        tokens = [bytes(alphabet[c] for c in tokenizer.id_to_token(i)) for i in range(tokenizer.get_vocab_size())]
        self._a = _Side(Memory(byte_level, packed_ids, marked_space, plain=True, size=MEMORY), tokens, "|")
        tokens = [piece_bytes(model.id_to_piece(i)) for i in range(model.get_piece_size())]
        self._b = _Side(_Pieces(pieces, packed_ids, size=MEMORY), tokens, ";")

    def align(self, texts: list[str]) -> Iterator[tuple[int, int, int, str, np.ndarray]]:
        """For each text: tokens of both, groups, the groups as text, and all
        links, a pair of ids as one number. Texts that their tokens do not give
        back have none."""
        chunks = [spaced_chunks(" " + x) for x in texts]
        for text, a, b in zip(texts, self._a.ids(chunks), self._b.ids(chunks), strict=True):
            data = (" " + text).encode()
            if text and self._a.gives_back(a, data) and self._b.gives_back(b, data):
                yield len(a), len(b), *self._aligned(a, b, len(data))
            else:
                yield 0, 0, 0, "", np.empty(0, dtype=np.int64)

    def _aligned(self, a: np.ndarray, b: np.ndarray, size: int) -> tuple[int, str, np.ndarray]:
        a_ends, b_ends = np.cumsum(self._a.sizes[a]), np.cumsum(self._b.sizes[b])
        ends = np.zeros((3, size + 1), dtype=np.int64)
        ends[0, a_ends] = ends[1, b_ends] = 1
        ends[2] = ends[0] & ends[1]
        # At every byte: how many tokens of both and groups ended before it.
        a_done, b_done, done = np.cumsum(ends, axis=1) - ends
        either = np.flatnonzero(ends[0] | ends[1])
        links = a[a_done[either]] << _HALF | b[b_done[either]]

        groups = np.flatnonzero(ends[2])
        # A group's first ids come after the second ones of all groups before it.
        a_before, b_before = a_done[groups] + 1, np.concatenate([[0], b_done[groups] + 1])
        written = np.empty(len(a) + len(b), dtype=object)
        written[np.arange(len(a)) + b_before[done[a_ends]]] = self._a.written[a + len(self._a.tokens) * ends[2, a_ends]]
        written[np.arange(len(b)) + a_before[done[b_ends]]] = self._b.written[b + len(self._b.tokens) * ends[2, b_ends]]
        return len(groups), "".join(written.tolist())[:-1], links


@functools.lru_cache(maxsize=1)
def _aligner(byte_level: str, pieces: str) -> Aligner:
    """A worker keeps its aligner, with all words seen, from task to task."""
    return Aligner(byte_level, pieces)


def _totals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(a, b, n): documents that hold each pair, summed up per task."""
    keys, weights = [], []

    def passed_on() -> pd.DataFrame:
        found, at = np.unique(np.concatenate([np.empty(0, np.int64), *keys]), return_inverse=True)
        n = np.bincount(at, np.concatenate([np.empty(0), *weights]), len(found)).astype(np.int64)
        keys.clear(), weights.clear()
        return pd.DataFrame({"a": found >> _HALF, "pair": found, "n": n})

    for batch in batches:
        for pairs, copies in zip(batch["pairs"], batch["copies"], strict=True):
            keys.append(pairs)
            weights.append(np.full(len(pairs), float(copies)))
        if sum(map(len, keys)) > _GATHERED:
            yield passed_on()
    yield passed_on()


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(a, pair, n, best): in how many documents each id pair is linked, and
    whether no other pair of its first id is linked in more."""
    totals = aligned.select("copies", "pairs").mapInPandas(_totals, "a long, pair long, n long")
    totals = written(totals.groupBy("a", "pair").agg(F.sum("n").alias("n")), "pair_counts")
    most = totals.groupBy("a").agg(F.max("n").alias("most"))
    return written(totals.join(most, "a").select("a", "pair", "n", (F.col("n") == F.col("most")).alias("best")), "best_pairs")


def _frequent(counts: DataFrame) -> DataFrame:
    """At most HELD_PAIRS pairs, with all those of higher counts first."""
    level = F.floor(F.log2("n"))
    held, least = 0, None
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        held += row["count"]
        if held > HELD_PAIRS:
            break
        least = row["level"]
    return counts.filter(F.lit(False) if least is None else level >= least)


def _link_sums(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """(content, n_links, n_best, count_sum) of each distinct text."""
    frequent = _frequent(counts).select("pair", "n", "best").toPandas().sort_values("pair")
    held = aligned.sparkSession.sparkContext.broadcast(tuple(frequent[c].to_numpy() for c in ("pair", "n", "best")))

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, n, best = held.value
        for batch in batches:
            rows = []
            for content, pairs, times in zip(batch["content"], batch["pairs"], batch["times"], strict=True):
                at = np.searchsorted(known, pairs)
                found = np.zeros(len(pairs), dtype=bool)
                inside = at < len(known)
                found[inside] = known[at[inside]] == pairs[inside]
                at, here = at[found], times[found].astype(np.int64)
                rows.append((content, times.sum(), here[best[at].astype(bool)].sum(), (here * n[at]).sum(), pairs[~found], times[~found]))
            yield pd.DataFrame(rows, columns=["content", "n_links", "n_best", "count_sum", "pairs", "times"])

    sums = written(aligned.select("content", "pairs", "times").mapInPandas(summed, _SUMS), "link_sums")
    rest = sums.select("content", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("content", "link.*")
    rest = rest.join(counts.withColumnRenamed("pair", "pairs"), "pairs").groupBy("content").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"), F.sum(F.col("times") * F.col("n")).alias("more")
    )
    return sums.join(rest, "content", "left").select(
        "content",
        "n_links",
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"),
    )


def align_documents(docs: DataFrame, byte_level: str, pieces: str, digests: bool = False) -> tuple[DataFrame, DataFrame]:
    """Align the tokens of two tokenizers over all documents.

    docs has doc_id and text. Returns two tables. The first has a row for each
    row of docs: doc_id, n_a and n_b (tokens), n_groups, groups (as in
    "1,2|7;3|8,9": ids of both, by group), n_links, n_best (links to a partner
    that no other exceeds for that id) and count_sum (documents that hold each
    link, summed). With digests, groups is its SHA-256 instead. NULL and empty
    texts, and those that the tokens do not give back byte by byte, have zeros
    and no groups. The second table, (a, b, n_docs, best), says in how many
    documents two ids are linked.
    """
    small_batches(docs.sparkSession)

    def aligned_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = _aligner(byte_level, pieces)
        for batch in batches:
            rows = []
            for content, copies, found in zip(batch["content"], batch["copies"], aligner.align(batch["text"]), strict=True):
                *sizes, groups, links = found
                pairs, times = np.unique(links, return_counts=True)
                shown = hashlib.sha256(groups.encode()).hexdigest() if digests and groups else groups
                rows.append((content, copies, *sizes, shown, pairs, times.astype(np.int32)))
            yield pd.DataFrame(rows, columns=["content", "copies", "n_a", "n_b", "n_groups", "groups", "pairs", "times"])

    content = F.unhex(F.sha2("text", 256))
    distinct = docs.filter("text != ''").groupBy("text").agg(F.count("*").alias("copies"))
    aligned = distinct.select(content.alias("content"), "copies", "text").mapInPandas(aligned_texts, _ALIGNED)
    aligned = written(aligned, "aligned")
    counts = pair_counts(aligned)
    measures = ["n_a", "n_b", "n_groups", "groups", "n_links", "n_best", "count_sum"]
    texts = aligned.select("content", *measures[:4]).join(_link_sums(aligned, counts), "content")
    found = docs.select("doc_id", content.alias("content")).join(written(texts, "alignments"), "content", "left")
    found = found.select("doc_id", *[F.coalesce(c, F.lit("" if c == "groups" else 0)).alias(c) for c in measures])
    b = F.col("pair").bitwiseAND((1 << _HALF) - 1)
    return found, counts.select("a", b.alias("b"), F.col("n").alias("n_docs"), "best")


def aligned_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of byte_bpe_50k.json and piece_bpe_32k.model, both in the
    folder TOKENIZER_DIR, lie over each other in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    docs = read_input(spark, base_dir, "documents", ["doc_id", "text"])
    paths = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return align_documents(docs, *paths, digests=True)[0].withColumnRenamed("groups", "groups_sha256")
