"""Token ids of a corpus in binary blocks of fixed-width numbers.

A store is a Parquet folder. Each row is a block: whole documents in ascending
order, their ids written one after the other in as many bits as the vocabulary
needs. An id's place in a block follows from its number, so numpy unpacks any
stretch at once. Every row tells where its block begins in its part, and a part
begins where the ids of the parts before it end.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelake.llm.tokens import load_tokenizer, word_level_ids
from hirelake.llm.words import small_batches
from hirelake.session import fresh_path
from hirelake.sources.inputs import read_input

END_ID = 2

# A block ends with the document that brings it to so many ids.
BLOCK_IDS = 1 << 16

_BLOCKS = "part int, first long, n_ids long, width int, doc_ids array<long>, ends array<long>, packed binary"


def pack_bits(ids: np.ndarray, width: int) -> bytes:
    """The lowest `width` bits of every id, without gaps."""
    octets = np.ascontiguousarray(ids, dtype="<u4").view(np.uint8).reshape(-1, 4)
    return np.packbits(np.unpackbits(octets, axis=1, count=width, bitorder="little"), bitorder="little").tobytes()


def unpack_bits(packed: bytes, width: int, start: int, stop: int) -> np.ndarray:
    """The ids from number start up to stop; no others are touched."""
    begin, end = start * width, stop * width
    octets = np.frombuffer(packed, dtype=np.uint8)[begin // 8 : (end + 7) // 8]
    bits = np.unpackbits(octets, bitorder="little")[begin % 8 :][: end - begin].reshape(-1, width)
    ids = np.zeros((stop - start, 4), dtype=np.uint8)
    ids[:, : (width + 7) // 8] = np.packbits(bits, axis=1, bitorder="little")
    return ids.view("<u4").ravel()


def _blocks(batches: Iterator[pd.DataFrame], path: str, width: int) -> Iterator[pd.DataFrame]:
    part, end = TaskContext.get().partitionId(), np.array([END_ID], dtype="<u4").tobytes()
    first, doc_ids, held, size = 0, [], [], 0

    def block() -> pd.DataFrame:
        ends = np.cumsum([len(x) // 4 for x in held])
        packed = pack_bits(np.frombuffer(b"".join(held), dtype="<u4"), width)
        return pd.DataFrame(
            {"part": part, "first": first, "n_ids": size, "width": width, "doc_ids": [doc_ids], "ends": [ends], "packed": [packed]}
        )

    for batch in batches:
        ids = batch["doc_id"].astype("Int64").astype(object).where(batch["doc_id"].notna(), None)
        for doc_id, tokens in zip(ids, word_level_ids(batch["text"], path), strict=True):
            doc_ids.append(doc_id)
            held.append(tokens + end)
            size += len(held[-1]) // 4
            if size >= BLOCK_IDS:
                yield block()
                first, doc_ids, held, size = first + size, [], [], 0
    if held:
        yield block()


def write_tokens(docs: DataFrame, tokenizer_path: str, store: str) -> None:
    """Write the ids of all documents to a new folder, in ascending doc_id.

    docs has doc_id (integer) and text. The tokenizer is one that drops white
    space and case; END_ID follows each document. NULL and empty texts have
    that one id. Documents without an id come first; rows that repeat an id are
    all kept, next to each other. An empty table gives an empty store.
    """
    small_batches(docs.sparkSession)
    width = max(load_tokenizer(tokenizer_path).get_vocab_size() - 1, END_ID).bit_length()
    # The row number lets rows that share an id go to different tasks.
    order = ["doc_id", "_row"]
    ordered = docs.select("doc_id", "text").withColumn("_row", F.monotonically_increasing_id())
    ordered = ordered.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")
    ordered.mapInPandas(functools.partial(_blocks, path=tokenizer_path, width=width), _BLOCKS).write.parquet(store)


def _placed_blocks(spark: SparkSession, store: str) -> DataFrame:
    """The blocks of a store; `first` counts from the start of the corpus."""
    blocks = spark.read.schema(_BLOCKS).parquet(store)
    # One row per part, however many documents there are.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("_ids"))
    parts = parts.select("part", F.coalesce(F.sum("_ids").over(before), F.lit(0)).alias("_before"))
    return blocks.join(parts, "part").withColumn("first", F.col("first") + F.col("_before")).drop("_before", "part")


def _documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for block in batch.itertuples():
            ids = unpack_bits(block.packed, block.width, 0, block.n_ids)
            starts = np.concatenate([[0], block.ends[:-1]]).astype(np.int64)
            found = {
                "doc_id": pd.array(block.doc_ids, dtype="Int64") if None not in block.doc_ids else pd.array(list(block.doc_ids), dtype="Int64"),
                "start": block.first + starts,
                "n_tokens": block.ends - starts,
                "ids": [ids[a:b].tobytes() for a, b in zip(starts, block.ends, strict=True)],
            }
            yield pd.DataFrame(found)


def read_documents(spark: SparkSession, store: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document in a store: the number
    of ids before it, how many it has, and these as little-endian unsigned
    32-bit integers."""
    return _placed_blocks(spark, store).mapInPandas(_documents, "doc_id long, start long, n_tokens long, ids binary")


def read_ids(spark: SparkSession, store: str, start: int, stop: int) -> np.ndarray:
    """The corpus's ids from number start up to stop, which come to the caller.
    Only the blocks that hold some of them are fetched."""
    blocks = _placed_blocks(spark, store).filter((F.col("first") < stop) & (F.col("first") + F.col("n_ids") > start))
    found = [np.empty(0, dtype="<u4")]
    for b in blocks.select("first", "n_ids", "width", "packed").orderBy("first").toLocalIterator():
        found.append(unpack_bits(b["packed"], b["width"], max(start - b["first"], 0), min(stop - b["first"], b["n_ids"])))
    return np.concatenate(found)


def stored_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the ids of all documents by word_bpe_49k.json in the folder
    TOKENIZER_DIR, read them back, and tell where each document lies."""
    store = fresh_path(spark, "token_store")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_tokens(read_input(spark, base_dir, "documents", ["doc_id", "text"]), path, store)
    return read_documents(spark, store).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
