"""Pack tokenized documents into training sequences of one length.

A document is cut into full sequences and a shorter rest. The rests are packed
by their length histogram alone, which has at most one entry per length:
longest first, each goes to the pack with the most room, all packs of one
pattern at once. The n-th piece of a length then takes the n-th place that the
patterns have for it.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.spread import running_start
from hirelake.llm.tokens import word_level_ids
from hirelake.llm.words import small_batches
from hirelake.session import written
from hirelake.sources.inputs import read_input

SEQUENCE_TOKENS = 2048
END_ID = 1


def pack_histogram(histogram: dict[int, int], room: int) -> list[tuple[int, tuple[int, ...]]]:
    """Packs as (how many, lengths in order) for pieces counted by length.

    Every length lies between 1 and room. The pack with the most room left
    takes a piece first; a new one opens only where none has enough.
    """
    open_packs: dict[int, list[tuple[int, tuple[int, ...]]]] = {}
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            gap = max(open_packs, default=0)
            if gap < length:
                fit = min(room // length, left)
                count = left // fit
                open_packs.setdefault(room - fit * length, []).append((count, (length,) * fit))
                left -= count * fit
                continue
            count, pattern = open_packs[gap].pop()
            # As many of this length as go in before another pack has more room.
            other = gap if open_packs[gap] else max((g for g in open_packs if g != gap), default=0)
            fit = min(max(1, (gap - max(other, length)) // length + 1), gap // length, left)
            used = min(count, left // fit)
            if used < count:
                open_packs[gap].append((count - used, pattern))
            if not open_packs[gap]:
                del open_packs[gap]
            open_packs.setdefault(gap - fit * length, []).append((used, pattern + (length,) * fit))
            left -= used * fit
    return [pack for packs in open_packs.values() for pack in packs]


def place_table(packs: list[tuple[int, tuple[int, ...]]]) -> pd.DataFrame:
    """For every place of a pattern: its length, the first rank among the
    pieces of that length that it takes, its offset and first sequence."""
    rows, sequence, taken = [], 0, {}
    for count, pattern in packs:
        offset = 0
        for length in pattern:
            rows.append((length, taken.get(length, 0), offset, sequence))
            taken[length] = taken.get(length, 0) + count
            offset += length
        sequence += count
    places = pd.DataFrame(rows, columns=["length", "rank", "offset", "sequence"], dtype="int64")
    return places.sort_values(["length", "rank"], ignore_index=True)


def _pieces(batches: Iterator[pd.DataFrame], path: str, room: int) -> Iterator[pd.DataFrame]:
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    end = np.array([END_ID], dtype="<u4").tobytes()
    for batch in batches:
        rows = []
        for doc_id, ids in zip(batch["doc_id"], word_level_ids(batch["text"], path), strict=True):
            ids += end
            for at in range(0, len(ids), 4 * room):
                piece = ids[at : at + 4 * room]
                rows.append((doc_id, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
        yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})


def pack_documents(docs: DataFrame, tokenizer_path: str, room: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of a document, with its sequence and offset there.

    docs has doc_id (integer) and text. A document's ids are those of its text
    and END_ID; NULL text counts as empty, so it has that one id. start,
    length and ids_crc32 say which ids a piece holds. Rows that repeat an id
    are packed each on their own. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    small_batches(spark)
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
    cut = docs.select("doc_id", "text").mapInPandas(functools.partial(_pieces, path=tokenizer_path, room=room), schema)
    cut = written(cut.withColumn("piece", F.monotonically_increasing_id()), "pieces")

    histogram = {r["length"]: r["count"] for r in cut.groupBy("length").count().collect()}
    places = spark.sparkContext.broadcast(place_table(pack_histogram(histogram, room)).to_numpy().T)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        lengths, ranks, offsets, sequences = places.value
        wanted = length.to_numpy() << 48 | rank.to_numpy()
        at = np.searchsorted(lengths << 48 | ranks, wanted, "right") - 1
        return pd.DataFrame({"sequence_id": sequences[at] + rank.to_numpy() - ranks[at], "offset": offsets[at]})

    ranked = running_start(cut, ["length"], F.col("piece"), F.lit(1), "rank")
    placed = ranked.withColumn("place", place("length", "rank"))
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "place.sequence_id", "place.offset")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 ids, by the tokenizer
    word_bpe_49k.json in the folder TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_input(spark, base_dir, "documents", ["doc_id", "text"]), path)


def pack_stage(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The given documents, packed as packed_documents does it."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
