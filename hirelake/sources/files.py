"""Landed files: a manifest of what arrived, and text extraction.

Files are listed with Spark's binaryFile source; the manifest selects only
path and length, so file contents are never read for it. Extraction reads
contents in tasks and applies a caller-supplied bytes-to-pages function
per file inside mapInPandas (Arrow batches), so files spread over tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Extractor = Callable[[bytes], list[str]]


def list_files(files: DataFrame) -> DataFrame:
    """(file_name, path, length) of files (path, length)."""
    return files.select(F.element_at(F.split("path", "/"), -1).alias("file_name"), "path", "length")


def file_manifest(files: DataFrame, expected: DataFrame) -> DataFrame:
    """Expected file names marked present or missing, and landed files no
    one expected marked unexpected. expected has one column, file_name."""
    exp = expected.select("file_name").filter(F.col("file_name").isNotNull()).distinct().withColumn("_exp", F.lit(True))
    got = files.select("file_name", "path", "length")
    j = exp.join(got, "file_name", "full_outer")
    status = (
        F.when(F.col("_exp") & F.col("path").isNotNull(), F.lit("present"))
        .when(F.col("_exp"), F.lit("missing"))
        .otherwise(F.lit("unexpected"))
    )
    return j.select("file_name", status.alias("status"), "path", "length")


def plain_text_pages(data: bytes) -> list[str]:
    """Pages of a UTF-8 text document, separated by form feeds."""
    return data.decode("utf-8").split("\f")


def read_files(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """(path, length, content) of files under folder ending in suffix."""
    reader = spark.read.format("binaryFile").option("pathGlobFilter", f"*{suffix}")
    return reader.option("recursiveFileLookup", "true").load(folder).select("path", "length", "content")


def extract_document_text(files: DataFrame, extractor: Extractor = plain_text_pages) -> DataFrame:
    """One row per file (path, content): its pages joined by newlines and
    stripped. A page without text gives ''; a file the extractor cannot read
    gives '' and keeps its row, with the reason in `error`."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            texts, errors = [], []
            for data in b["content"]:
                try:
                    pages = extractor(bytes(data))
                    texts.append("\n".join(p or "" for p in pages).strip())
                    errors.append(None)
                except Exception as e:  # an unreadable file keeps its row
                    texts.append("")
                    errors.append(f"{type(e).__name__}: {e}")
            yield pd.DataFrame({"file_name": [p.rsplit("/", 1)[-1] for p in b["path"]], "text": texts, "error": errors})

    return files.select("path", "content").mapInPandas(run, "file_name string, text string, error string")
