"""Near-duplicate documents by MinHash.

1. Each text becomes its set of word shingles, sketched by many universal
   hash minima. Texts with equal sets form one class from the start.
2. Classes that agree on all minima of a band are candidates. They are not
   paired: each points at the smallest class of its band, and the connected
   components of those pointers are families of possible duplicates.
3. Each family's texts are brought together once, in blocks of bounded size,
   and compared on their full sets. Only links that join what was apart
   leave the task, at most one per document and block.
4. The connected components of the confirmed links are the groups.

Comparing whole families finds every link inside them, whichever band brought
the two texts together.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.components import connected_components
from hirelake.llm.rows import numbered_rows
from hirelake.llm.words import encoded, gram_hashes, mixed, small_batches, word_hashes
from hirelake.session import written
from hirelake.sources.inputs import read_input

# With 24 bands of 6 minima, two texts of similarity 0.85 share a band in all
# but one of 80,000 cases, and two of 0.8 in all but one of 1,500.
BANDS = 24
ROWS = 6

# Most texts of a family that one block holds; two blocks meet in a task.
BLOCK_TEXTS = 1000


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of `size` words, A-Z in lower case.
    A shorter text is one shingle; a text without words has none."""
    words = word_hashes(encoded(text, lower=True))[0]
    return np.unique(gram_hashes(words, min(size, len(words)))) if len(words) else words


@functools.lru_cache(maxsize=1)
def _hash_family() -> tuple[np.ndarray, np.ndarray]:
    keys = mixed(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64)).astype(np.uint32)
    return keys[::2, None] | np.uint32(1), keys[1::2, None]


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One 64-bit key per band, from the minima of its universal hashes."""
    factor, shift = _hash_family()
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(BANDS * ROWS, 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(short), 2048):
        np.minimum(lowest, (short[at : at + 2048] * factor + shift).min(axis=1), out=lowest)
    bands = lowest.astype(np.uint64).reshape(BANDS, ROWS)
    return np.concatenate([gram_hashes(b, ROWS) for b in bands]) + np.arange(BANDS, dtype=np.uint64)


def _sketches(batches: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = [shingle_set(x, size) for x in batch["text"]]
        keys = [
            (int(s.sum()) ^ len(s), int(mixed(s).sum())) if len(s) else (None, None) for s in sets
        ]
        yield pd.DataFrame(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(s) for s in sets],
                "set_key": [None if a is None else f"{a:016x}{b:016x}" for a, b in keys],
                "bands": [band_keys(s).view(np.int64) if len(s) else None for s in sets],
            }
        ).astype({"doc_id": "Int64"})


def _joined(left: list[np.ndarray], right: list[np.ndarray], percent: int, links: list[tuple[int, int]]) -> None:
    """Append the pairs of positions (left, right) whose sets are similar
    enough, unless earlier pairs already connect them. right may be left."""
    same = left is right
    root = list(range(len(left) + (0 if same else len(right))))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    base = 0 if same else len(left)
    sizes = np.array([len(s) for s in right])
    owner = np.repeat(np.arange(len(right)), sizes)
    values = np.concatenate(right)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    for i, own in enumerate(left):
        lo, hi = np.searchsorted(values, own, "left"), np.searchsorted(values, own, "right")
        count = hi - lo
        shift = np.repeat(lo - np.concatenate([[0], np.cumsum(count)[:-1]]), count)
        shared = np.bincount(owner[shift + np.arange(len(shift))], minlength=len(right))
        alike = 100 * shared >= percent * (len(own) + sizes - shared)
        for j in np.flatnonzero(alike[: i if same else None]):
            a, b = find(i), find(base + int(j))
            if a != b:
                root[a] = b
                links.append((i, int(j)))


def _confirmed(batches: Iterator[pd.DataFrame], size: int, percent: int) -> Iterator[pd.DataFrame]:
    """Compare the texts of each (family, block, other block), which arrive
    together and in order; a block is held only while its group lasts."""
    held: dict[int, tuple[list, list]] = {}
    group = None

    def finish() -> pd.DataFrame:
        sides = [held[k] for k in sorted(held)]
        links: list[tuple[int, int]] = []
        if sides:
            _joined(sides[0][1], sides[-1][1], percent, links)
        pairs = [(sides[0][0][i], sides[-1][0][j]) for i, j in links]
        return pd.DataFrame(pairs, columns=["a", "b"], dtype="int64")

    for batch in batches:
        rows = zip(batch["family"], batch["first"], batch["second"], batch["side"], batch["doc_id"], batch["text"], strict=True)
        for family, first, second, side, doc_id, text in rows:
            if group != (family, first, second):
                if held:
                    yield finish()
                held, group = {}, (family, first, second)
            ids, sets = held.setdefault(side, ([], []))
            ids.append(doc_id)
            sets.append(shingle_set(text, size))
    if held:
        yield finish()


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a similarity of percent / 100.

    docs has doc_id (integer) and text. Returns one row per row of docs:
    doc_id, n_shingles, component_id (the smallest doc_id that links reach)
    and kept (doc_id = component_id). NULL text and text without words have
    no shingles and stand alone. Rows that repeat an id share its component.
    Rows with a NULL id are left as they are, kept, in no component.
    """
    spark = docs.sparkSession
    small_batches(spark)
    texts = docs.select("doc_id", "text")
    sketched = texts.mapInPandas(
        functools.partial(_sketches, size=size), "doc_id long, n_shingles long, set_key string, bands array<long>"
    )
    sketched = written(sketched, "sketches")

    whole = sketched.filter("set_key IS NOT NULL AND doc_id IS NOT NULL")
    classes = written(whole.groupBy("set_key").agg(F.min("doc_id").alias("class_id")), "classes")
    member = whole.select("set_key", "doc_id").join(classes, "set_key").select("doc_id", "class_id")

    firsts = whole.join(classes, (whole.set_key == classes.set_key) & (whole.doc_id == classes.class_id), "left_semi")
    banded = firsts.select("doc_id", F.explode("bands").alias("band")).distinct()
    lowest = banded.groupBy("band").agg(F.min("doc_id").alias("low"), F.count("*").alias("n")).filter("n > 1")
    pointers = banded.join(written(lowest, "bands"), "band").select(F.col("doc_id").alias("a"), F.col("low").alias("b"))
    families = written(connected_components(pointers), "families")

    links = _family_links(texts, families, size, percent)
    copies = member.select(F.col("doc_id").alias("a"), F.col("class_id").alias("b"))
    groups = connected_components(links.union(copies))
    roots = written(groups, "groups").withColumnRenamed("node", "doc_id")
    found = sketched.select("doc_id", "n_shingles").join(roots, "doc_id", "left")
    found = found.withColumn("component_id", F.coalesce("root", "doc_id")).drop("root")
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def _family_links(texts: DataFrame, families: DataFrame, size: int, percent: int) -> DataFrame:
    """Confirmed links (a, b) inside each family, enough to connect it."""
    blocks = families.groupBy("root").agg(F.ceil(F.count("*") / BLOCK_TEXTS).cast("int").alias("blocks"))
    placed = families.join(written(blocks, "blocks"), "root").withColumn("own", F.pmod(F.hash("node"), "blocks"))
    # Each block meets every block, itself included, in a group of its own.
    placed = placed.withColumn("met", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = placed.select(
        F.col("node").alias("doc_id"),
        F.col("root").alias("family"),
        F.least("own", "met").alias("first"),
        F.greatest("own", "met").alias("second"),
        F.col("own").alias("side"),
    )
    group = ["family", "first", "second"]
    return (
        texts.dropDuplicates(["doc_id"])
        .join(dealt, "doc_id")
        .repartition(*group)
        .sortWithinPartitions(*group, "side", "doc_id")
        .mapInPandas(functools.partial(_confirmed, size=size, percent=percent), "a long, b long")
    )


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles."""
    return near_duplicate_groups(read_input(spark, base_dir, "documents", ["doc_id", "text"]), size=3, percent=85)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates (five-word shingles,
    similarity 0.8), unchanged: the one with the smallest id.

    Rows are told apart by their place, so copies go also where they share a
    doc_id or have none; a row with an id stays before one without. Texts that
    are NULL or have no words are no copies of each other. All columns keep
    their names and values.
    """
    rows = numbered_rows(docs)
    groups = near_duplicate_groups(rows.select(F.col("number").alias("doc_id"), "document.text"))
    groups = written(groups.select(F.col("doc_id").alias("number"), "component_id", "kept"), "row_groups")
    repeated = groups.filter("NOT kept").select("component_id").distinct()
    members = groups.join(repeated, "component_id", "left_semi").select("number", "component_id")
    own = F.col("document.doc_id")
    order = F.struct(own.isNull().alias("missing"), own.alias("doc_id"), "number").alias("place")
    members = written(members.join(rows.select("number", order), "number"), "group_members")
    first = written(members.groupBy("component_id").agg(F.min("place").alias("first")), "group_firsts")
    copies = members.join(first, "component_id").filter("number <> first.number").select("number")
    return rows.join(written(copies, "copies"), "number", "left_anti").select("document.*")
