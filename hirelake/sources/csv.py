"""Header CSV sources: every field a string, under its header name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _string_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def _reader(spark: SparkSession, columns: list[str] | None):
    r = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        # An unquoted empty field is NULL and a quoted one ("") is the empty
        # string: naming NUL as the null marker keeps the two apart.
        .option("nullValue", "\u0000")
        # A quote inside a quoted field is doubled.
        .option("escape", '"')
    )
    if columns:
        r = r.schema(_string_schema(columns)).option("enforceSchema", False)
    return r


def csv_scan(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """One row per line-delimited record; empty unquoted fields are NULL.

    Without `columns` the header names every column and all are strings.
    Line-delimited files split across tasks, so large files scan in parallel.
    """
    df = _reader(spark, columns).csv(path)
    return _all_strings(df)


def csv_multiline_scan(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """As csv_scan, for records whose quoted fields hold commas, line breaks
    and doubled quotes. Such a file cannot be split, so the scan is parallel
    by file: land many files, not one huge one.
    """
    df = _reader(spark, columns).option("multiLine", True).csv(path)
    return _all_strings(df)


def _all_strings(df: DataFrame) -> DataFrame:
    return df.select([df[c].cast("string").alias(c) for c in df.columns])
