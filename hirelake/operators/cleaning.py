"""Bronze to silver: trim, require a key, deduplicate, cast, stamp.

Each step is a DataFrame transform; the silver builders chain them. One
shuffle (on the key) does the deduplication; everything else is a narrow
projection that stays inside whole-stage code generation.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelake.functions.numbers import DECIMAL_TEXT
from hirelake.functions.text import trim_spaces
from hirelake.schema import (
    CANDIDATE_COLUMNS,
    CANDIDATE_DOUBLE_COLUMNS,
    CANDIDATE_INT_COLUMNS,
    JOB_COLUMNS,
    JOB_DOUBLE_COLUMNS,
    JOB_INT_COLUMNS,
)


def trim_strings(df: DataFrame) -> DataFrame:
    """Trim spaces (U+0020) from both ends of every string column, in one select."""
    return df.selectExpr(
        *[
            f"trim(`{f.name}`) AS `{f.name}`" if isinstance(f.dataType, T.StringType) else f"`{f.name}`"
            for f in df.schema.fields
        ]
    )


def require_key(df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose key is NULL or empty."""
    return df.filter(F.col(key).isNotNull() & (F.col(key) != ""))


def dedup_by_key(df: DataFrame, key: str) -> DataFrame:
    """One row per key: the row that sorts first by the other columns in table
    order, each ascending with NULL last.

    One shuffle on the key, then a sort inside each key's partition; Spark
    keeps only the first row per key inside each task before the shuffle,
    so repeated copies of a hot key never travel. The choice depends only
    on the values, never on the order rows arrive in.
    """
    order = ", ".join(f"`{c}` ASC NULLS LAST" for c in df.columns if c != key)
    first = f"row_number() OVER (PARTITION BY `{key}` ORDER BY {order}) AS _first"
    return df.selectExpr("*", first).filter("_first = 1").drop("_first")


# The decimal-number pattern inside a SQL string literal, backslashes escaped.
_DECIMAL_SQL = DECIMAL_TEXT.replace("\\", "\\\\")


def cast_columns(df: DataFrame, ints: list[str], doubles: list[str], strict: bool = False) -> DataFrame:
    """Cast text columns to INT or DOUBLE in one select.

    By default bad text becomes NULL; with strict=True it fails the query.
    """
    cast = "CAST" if strict else "TRY_CAST"

    def conv(c: str) -> str:
        if c in ints:
            return f"{cast}(`{c}` AS INT) AS `{c}`"
        if c in doubles:
            if strict:
                return f"CAST(`{c}` AS DOUBLE) AS `{c}`"
            return f"CASE WHEN `{c}` RLIKE '{_DECIMAL_SQL}' THEN TRY_CAST(`{c}` AS DOUBLE) END AS `{c}`"
        return f"`{c}`"

    return df.selectExpr(*[conv(c) for c in df.columns])


def audit_stamp(df: DataFrame, at: datetime | None = None) -> DataFrame:
    """Add ingested_at: one timestamp for the whole run (or the given one)."""
    stamp = F.lit(at).cast("timestamp") if at is not None else F.current_timestamp()
    return df.withColumn("ingested_at", stamp)


def silver_candidates(bronze: DataFrame, at: datetime | None = None, strict: bool = False) -> DataFrame:
    """Typed candidate table with one row per candidate_id."""
    return (
        bronze.select(*CANDIDATE_COLUMNS)
        .transform(trim_strings)
        .transform(lambda d: require_key(d, "candidate_id"))
        .transform(lambda d: dedup_by_key(d, "candidate_id"))
        .transform(lambda d: cast_columns(d, CANDIDATE_INT_COLUMNS, CANDIDATE_DOUBLE_COLUMNS, strict))
        .transform(lambda d: audit_stamp(d, at))
    )


def silver_jobs(bronze: DataFrame, at: datetime | None = None, strict: bool = False) -> DataFrame:
    """Typed job table with one row per job_id."""
    return (
        bronze.select(*JOB_COLUMNS)
        .transform(trim_strings)
        .transform(lambda d: require_key(d, "job_id"))
        .transform(lambda d: dedup_by_key(d, "job_id"))
        .transform(lambda d: cast_columns(d, JOB_INT_COLUMNS, JOB_DOUBLE_COLUMNS, strict))
        .transform(lambda d: audit_stamp(d, at))
    )


def _silver_sql(table: str, key: str, columns: list[str], ints: list[str], doubles: list[str]) -> str:
    from hirelake.functions.sqltext import double_of, int_of

    trimmed = ", ".join(f"trim({c}) AS {c}" for c in columns)
    order = ", ".join(f"{c} ASC NULLS LAST" for c in columns if c != key)

    def conv(c: str) -> str:
        if c in ints:
            return f"{int_of(c)} AS {c}"
        if c in doubles:
            return f"{double_of(c)} AS {c}"
        return c

    return (
        f"SELECT {', '.join(conv(c) for c in columns)} FROM ("
        f"SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS _rn "
        f"FROM (SELECT {trimmed} FROM {table}) WHERE {key} IS NOT NULL AND {key} <> '') WHERE _rn = 1"
    )


# Reference SQL: silver candidates and jobs without the run stamp.
SILVER_CANDIDATES_SQL = _silver_sql(
    "bronze_candidates", "candidate_id", CANDIDATE_COLUMNS, CANDIDATE_INT_COLUMNS, CANDIDATE_DOUBLE_COLUMNS
)
SILVER_JOBS_SQL = _silver_sql("bronze_job_requirements", "job_id", JOB_COLUMNS, JOB_INT_COLUMNS, JOB_DOUBLE_COLUMNS)
