"""Resume texts: the current load, the resume table, and change sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.session import written


def latest_load(texts: DataFrame) -> DataFrame:
    """Rows of the largest version (the current full load).

    The version is a one-row aggregate, broadcast into a filter join.
    """
    top = texts.agg(F.max("version").alias("_v"))
    return texts.join(F.broadcast(top), F.col("version") == F.col("_v")).drop("_v")


def resume_table(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Candidates joined to their extracted resume text by exact file name.

    Unreadable ('' or blank) texts keep their row; candidates without a
    file and files without a candidate are left out.
    """
    c = candidates.select("candidate_id", "first_name", "last_name", "current_title", "resume_filename")
    t = texts.select("resume_filename", "resume_text", "ingested_at")
    return c.join(t, "resume_filename", "inner").select(
        "candidate_id", "first_name", "last_name", "current_title", "resume_filename", "resume_text", "ingested_at"
    )


RESUME_TABLE_SQL_TEMPLATE = (
    "SELECT s.candidate_id, s.first_name, s.last_name, s.current_title, s.resume_filename, t.resume_text, t.ingested_at "
    "FROM ({silver}) s JOIN resume_texts t ON s.resume_filename = t.resume_filename "
    "WHERE t.version = (SELECT max(version) FROM resume_texts)"
)


def resume_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Inserted, updated and deleted files between two loads, by file name.

    Texts compare by their SHA-256, so only names and digests are shuffled to
    find the changes. These are written out; while they are few, Spark sends
    them to the new texts and no text moves. Load times are ignored; unchanged
    files give no row.
    """
    digest = F.sha2("resume_text", 256)
    o = old.select("resume_filename", digest.alias("_old"))
    n = new.select("resume_filename", digest.alias("_new"))
    j = o.join(n, "resume_filename", "full_outer").withColumn("_in_old", F.col("_old").isNotNull()).withColumn(
        "_in_new", F.col("_new").isNotNull()
    )
    change = (
        F.when(~F.col("_in_old"), F.lit("insert"))
        .when(~F.col("_in_new"), F.lit("delete"))
        .when(F.col("_old") != F.col("_new"), F.lit("update"))
    )
    changed = j.select("resume_filename", change.alias("change_type"), "_new").filter(F.col("change_type").isNotNull())
    changed = written(changed.distinct(), "resume_changes")
    texts = new.select("resume_filename", digest.alias("_new"), F.col("resume_text").alias("new_text"))
    brought = texts.join(changed.filter("change_type <> 'delete'"), ["resume_filename", "_new"])
    gone = changed.filter("change_type = 'delete'").withColumn("new_text", F.lit(None).cast("string"))
    columns = ["resume_filename", "change_type", "new_text"]
    return brought.select(*columns).union(gone.select(*columns))


RESUME_CHANGES_SQL = (
    "WITH o AS (SELECT resume_filename, resume_text FROM resume_texts WHERE version = 1), "
    "n AS (SELECT resume_filename, resume_text FROM resume_texts WHERE version = 2) "
    "SELECT coalesce(o.resume_filename, n.resume_filename) AS resume_filename, "
    "CASE WHEN o.resume_filename IS NULL THEN 'insert' WHEN n.resume_filename IS NULL THEN 'delete' ELSE 'update' END AS change_type, "
    "n.resume_text AS new_text FROM o FULL OUTER JOIN n ON o.resume_filename = n.resume_filename "
    "WHERE o.resume_filename IS NULL OR n.resume_filename IS NULL OR o.resume_text <> n.resume_text"
)


def snapshot_drift(texts: DataFrame, before_version: int = 1, after_version: int = 2) -> DataFrame:
    """Row count, blank share and mean length (code points) of two loads,
    from one pass over the texts with per-load conditional aggregates."""
    aggs = []
    for tag, v in (("b", before_version), ("a", after_version)):
        in_v = F.col("version") == F.lit(v)
        n = F.count_if(in_v)
        aggs += [
            n.cast("double").alias(f"{tag}_row_count"),
            (F.count_if(in_v & ~F.col("resume_text").rlike(r"\S")) / F.when(n > 0, n)).alias(f"{tag}_blank_share"),
            F.avg(F.when(in_v, F.char_length("resume_text"))).cast("double").alias(f"{tag}_mean_chars"),
        ]
    both = texts.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(m).alias("metric"), F.col(f"b_{m}").alias("before"), F.col(f"a_{m}").alias("after"))
            for m in ("row_count", "blank_share", "mean_chars")
        ]
    )
    return both.select(F.inline(rows)).withColumn("change", F.col("after") - F.col("before"))


SNAPSHOT_DRIFT_SQL = (
    "WITH s AS (SELECT v, count(r) AS n, count(r) FILTER (WHERE NOT regexp_matches(r, '\\S')) AS blank, avg(length(r)) AS mean_chars "
    "FROM (SELECT 1 AS v UNION ALL SELECT 2) vs LEFT JOIN (SELECT version AS vv, resume_text AS r FROM resume_texts) t ON t.vv = vs.v GROUP BY v), "
    "b AS (SELECT * FROM s WHERE v = 1), a AS (SELECT * FROM s WHERE v = 2) "
    "SELECT 'row_count' AS metric, CAST(b.n AS DOUBLE) AS before, CAST(a.n AS DOUBLE) AS after, CAST(a.n - b.n AS DOUBLE) AS change FROM a, b "
    "UNION ALL SELECT 'blank_share', b.blank / nullif(b.n, 0), a.blank / nullif(a.n, 0), a.blank / nullif(a.n, 0) - b.blank / nullif(b.n, 0) FROM a, b "
    "UNION ALL SELECT 'mean_chars', b.mean_chars, a.mean_chars, a.mean_chars - b.mean_chars FROM a, b"
)


def _resume_table_sql() -> str:
    from hirelake.operators.cleaning import SILVER_CANDIDATES_SQL

    return RESUME_TABLE_SQL_TEMPLATE.format(silver=SILVER_CANDIDATES_SQL)


# Reference SQL: the resume table of the current load.
RESUME_TABLE_SQL = _resume_table_sql()
