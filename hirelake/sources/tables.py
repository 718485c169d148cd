"""Publishing DataFrames as catalog tables, atomically for readers.

Every write lands in a new folder under a shared root; the catalog table is
then pointed at the finished folder in one metadata step, so a reader sees
either the previous rows or the new ones, never a half-written table. A
write keyed by a run id can be resumed: when that run's folder is already
complete, the table is pointed at it without recomputing.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from hirelake.session import shared_path
from hirelake.sources.sinks import ensure_database, qualified


def tables_root(spark: SparkSession) -> str:
    return shared_path(spark, "tables")


def _complete(spark: SparkSession, path: str) -> bool:
    """True when a finished Parquet write exists at path (its commit marker)."""
    try:
        spark.read.text(f"{path}/_SUCCESS").limit(1).collect()
        return True
    except AnalysisException:
        return False
    except Exception as e:  # missing paths surface as Java errors on some file systems
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            return False
        raise


def table_exists(spark: SparkSession, name: str, database: str | None = None) -> bool:
    return spark.catalog.tableExists(f"{database}.{name}" if database else name)


def _point_table(spark: SparkSession, full: str, path: str, exists: bool, keep_definition: bool) -> None:
    # A table that keeps its columns is re-pointed, so it is never absent.
    if exists and (keep_definition or spark.table(full).dtypes == spark.read.parquet(path).dtypes):
        spark.sql(f"ALTER TABLE {full} SET LOCATION '{path}'")
        spark.sql(f"REFRESH TABLE {full}")
        return
    if exists:
        spark.sql(f"DROP TABLE {full}")
    spark.sql(f"CREATE TABLE {full} USING parquet LOCATION '{path}'")


def publish_table(
    df: DataFrame,
    name: str,
    database: str | None = None,
    keep_definition: bool = True,
    run_id: str | None = None,
    root: str | None = None,
) -> str:
    """Write df as table `name` and return its qualified name.

    keep_definition=True keeps an existing table's schema, comments and
    properties and only replaces its rows (matched by column name);
    keep_definition=False replaces the schema too. With a run_id, a
    completed write of the same run is reused instead of recomputed.
    """
    spark = df.sparkSession
    ensure_database(spark, database)
    full = qualified(name, database)
    exists = table_exists(spark, name, database)
    if exists and keep_definition:
        df = df.select(*spark.table(full).columns)
    folder = f"{root or tables_root(spark)}/{database or 'default'}/{name}/{run_id or uuid.uuid4().hex}"
    if not (run_id and _complete(spark, folder)):
        df.write.mode("overwrite").parquet(folder)
    _point_table(spark, full, folder, exists, keep_definition)
    return full


def replace_table(df: DataFrame, name: str, database: str | None = None, run_id: str | None = None) -> str:
    """Replace a table's rows and schema."""
    return publish_table(df, name, database, keep_definition=False, run_id=run_id)


def overwrite_table(df: DataFrame, name: str, database: str | None = None, run_id: str | None = None) -> str:
    """Create the table on first write, then replace only its rows."""
    return publish_table(df, name, database, keep_definition=True, run_id=run_id)
