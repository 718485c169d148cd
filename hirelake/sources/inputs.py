"""Reading the landed input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_input(spark: SparkSession, base_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read the Parquet table `name` under `base_dir`, optionally a column subset.

    Selecting columns here lets the scan read only those columns.
    """
    df = spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def table_scan(spark: SparkSession, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read chosen columns of a catalog table or view."""
    df = spark.table(name)
    return df.select(*columns) if columns else df
