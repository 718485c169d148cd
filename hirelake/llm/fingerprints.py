"""SimHash fingerprints of documents, and search within a Hamming radius.

Each pair of neighbouring words is hashed to 64 bits and votes on every bit
of the fingerprint, as often as it occurs in the text. Texts that share most
of their word pairs get fingerprints that differ in few bits.

To find all fingerprints within RADIUS bits of a given one, the 64 bits are
cut into BLOCKS blocks. Two fingerprints that differ in at most RADIUS bits
agree on at least BLOCKS - RADIUS whole blocks, so a table for each choice of
that many blocks, looked up by equality, misses none.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.words import encoded, gram_hashes, small_batches, word_hashes
from hirelake.session import written
from hirelake.sources.inputs import read_input

BITS = 64
RADIUS = 3
BLOCKS = 6

# Every QUERY_STEP-th id is searched against all fingerprints.
QUERY_STEP = 50

_BYTE_VOTES = 2 * np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64) - 1
_BYTE_PLACE = (np.arange(8, dtype=np.int64) * 256)[None, :]


def fingerprint(text: str | None) -> int:
    """64-bit SimHash of a text, in which the case of A-Z does not count.

    A text of one word is its own term; one without words gets 0.
    """
    words = word_hashes(encoded(text, lower=True))[0]
    terms = gram_hashes(words, 2) if len(words) > 1 else words
    votes = np.zeros((8, 8), dtype=np.int64)
    for at in range(0, len(terms), 1 << 16):
        octets = terms[at : at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        seen = np.bincount((octets + _BYTE_PLACE).ravel(), minlength=2048).reshape(8, 256)
        votes += seen @ _BYTE_VOTES
    return int.from_bytes(np.packbits(votes.ravel() > 0).tobytes(), "big")


def likeness(a: int, b: int) -> float:
    """Cosine similarity of two texts as their fingerprints estimate it, 0 to 1."""
    return max(0.0, float(np.cos(np.pi * (a ^ b).bit_count() / BITS)))


def _with_next(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fingerprint each document of a sorted run and its edited text, whose
    last quarter is replaced by the opening of the document that follows."""
    held = None
    for batch in batches:
        rows = []
        for doc_id, text, guest in zip(batch["doc_id"], batch["text"], batch["guest"], strict=True):
            text = text or ""
            if held is None and guest:
                break
            own = fingerprint(text)
            if held is not None:
                rows.append(_compared(*held, text, own))
            held = None if guest else (doc_id, text, own)
            if guest:
                break
        yield pd.DataFrame(rows, columns=_COLUMNS).astype({"doc_id": "Int64"})


def _compared(doc_id: int | None, text: str, own: int, after: str, after_print: int) -> tuple:
    quarter = len(text) // 4
    edited = text[: len(text) - quarter] + after[:quarter]
    changed = own if edited == text else fingerprint(edited)
    digest = hashlib.sha256(encoded(edited)).hexdigest()
    prints = f"{own:016x}", f"{changed:016x}"
    return doc_id, len(text), digest, *prints, likeness(own, changed), likeness(own, after_print)


_COLUMNS = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
_SCHEMA = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of its edited text, one row per document.

    docs has doc_id (integer, meant to be unique) and text; other columns are
    ignored. NULL text counts as empty, a NULL id sorts before all others, and
    rows that repeat an id follow each other by text. The last document is
    followed by the first. An empty table gives an empty result.

    Documents are dealt out by ranges of ids whose bounds are ids that occur,
    so each range begins with a known document; that one also goes to the
    range before, as the follower of its last document. Texts move once.
    """
    spark = docs.sparkSession
    small_batches(spark)
    keyed = docs.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("double"), F.lit(-1e300)).alias("place"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = keyed.agg(F.percentile_approx("place", [i / parts for i in range(parts)])).first()[0]
    bounds = sorted(set(bounds or [0.0]))
    cuts = Bucketizer(splits=[-float("inf"), *bounds[1:], float("inf")], inputCol="place", outputCol="part")
    ranged = (cuts.transform(keyed) if len(bounds) > 1 else keyed.withColumn("part", F.lit(0.0))).withColumn(
        "part", F.col("part").cast("int")
    )
    before = F.pmod(F.col("part") - 1, F.lit(len(bounds)))
    opens = F.array_contains(F.array(*[F.lit(b) for b in bounds]), F.col("place"))
    follower = F.struct(before.alias("part"), F.lit(True).alias("guest"))
    own = F.struct("part", F.lit(False).alias("guest"))
    dealt = ranged.withColumn("to", F.explode(F.when(opens, F.array(own, follower)).otherwise(F.array(own))))
    return (
        dealt.select("to.part", "to.guest", "doc_id", "text")
        .repartitionById(len(bounds), F.col("part"))
        .sortWithinPartitions("guest", F.col("doc_id").asc_nulls_first(), "text")
        .mapInPandas(_with_next, _SCHEMA)
    )


def _tables() -> list[int]:
    """One mask for each choice of blocks that must agree, as signed 64 bits."""
    edges = [BITS * i // BLOCKS for i in range(BLOCKS + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in itertools.pairwise(edges)]
    masks = [sum(chosen) for chosen in itertools.combinations(blocks, BLOCKS - RADIUS)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def near_fingerprints(asked: DataFrame, prints: DataFrame) -> DataFrame:
    """Count, for each distinct fingerprint in `asked` (column print, a 64-bit
    integer), the rows of `prints` within RADIUS bits, equal ones included.

    Equal fingerprints are counted first and looked up once. Of the tables in
    which two fingerprints meet, only the first one counts them.
    """
    masks = F.array(*[F.lit(m).cast("long") for m in _tables()])
    table = F.posexplode(masks).alias("table", "mask")
    stored = prints.groupBy("print").agg(F.count("*").alias("copies"))
    stored = stored.select("print", "copies", table).withColumn("part", F.col("print").bitwiseAND(F.col("mask")))
    asked = asked.select("print").distinct().select(F.col("print").alias("asked"), table)
    asked = asked.withColumn("part", F.col("asked").bitwiseAND(F.col("mask"))).drop("mask")
    apart = F.col("asked").bitwiseXOR(F.col("print"))
    first = F.array_position(F.transform(masks, lambda m: apart.bitwiseAND(m) == 0), True) - 1
    met = asked.join(stored, ["table", "part"]).filter((F.bit_count(apart) <= RADIUS) & (F.col("table") == first))
    return met.groupBy(F.col("asked").alias("print")).agg(F.sum("copies").alias("n_near"))


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of all documents; for every QUERY_STEP-th id also n_near,
    the number of other documents within RADIUS bits (NULL for the rest)."""
    found = written(fingerprint_documents(read_input(spark, base_dir, "documents", ["doc_id", "text"])), "fingerprints")
    high, low = (F.conv(F.substring("fingerprint", i, 8), 16, 10).cast("long") for i in (1, 9))
    found = found.withColumn("print", F.shiftleft(high, 32).bitwiseOR(low))
    chosen = F.col("doc_id") % QUERY_STEP == 0
    near = near_fingerprints(found.filter(chosen), found)
    joined = found.join(near, "print", "left")
    return joined.withColumn("n_near", F.when(chosen, F.col("n_near") - 1)).drop("print")
