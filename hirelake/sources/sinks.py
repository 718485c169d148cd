"""Table and file sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType


def ensure_database(spark: SparkSession, database: str | None) -> None:
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


def qualified(name: str, database: str | None) -> str:
    return f"`{database}`.`{name}`" if database else f"`{name}`"


def write_json_lines(df: DataFrame, path: str) -> str:
    """Write rows as JSON lines, keeping NULL fields as null."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)
    return path


def read_json_lines(spark: SparkSession, path: str, schema: StructType, invalid: str = "_invalid") -> DataFrame:
    """Read JSON lines as rows of a schema; `invalid` holds the text of a line
    that is no such record, and is NULL elsewhere."""
    reader = spark.read.schema(StructType([*schema.fields, StructField(invalid, StringType())]))
    return reader.option("columnNameOfCorruptRecord", invalid).json(path)


def append_partitioned(df: DataFrame, path: str, partition_by: str) -> str:
    """Append rows to a Parquet folder partitioned by one column."""
    df.write.mode("append").partitionBy(partition_by).parquet(path)
    return path
