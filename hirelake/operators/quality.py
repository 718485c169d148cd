"""Data quality and governance: key rules, masking, the data dictionary,
column profiles, value distributions and score rule violations.

Profiles unpivot columns into long (column_name, value) rows and aggregate
per column, so the work spreads over tasks by column and value rather than
collecting any column into one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelake.functions.masking import mask_phone
from hirelake.functions.numbers import to_int
from hirelake.operators.cleaning import dedup_by_key, require_key, trim_strings
from hirelake.operators.joins import join_dimension
from hirelake.operators.ranking import running_total
from hirelake.schema import CANDIDATE_COLUMNS, FEATURES


def _rows(pairs: list[tuple[str, Column]], name_col: str, value_col: str) -> Column:
    """An array of (name, value) structs, for turning one wide row into many."""
    return F.array(*[F.struct(F.lit(n).alias(name_col), v.alias(value_col)) for n, v in pairs])


def key_violations(bronze: DataFrame, candidates: DataFrame, jobs: DataFrame, key: str = "candidate_id") -> DataFrame:
    """Counts of the declared-but-unenforced key rules: null_key,
    duplicate_key, extra_rows, conflicting_key and unknown_job."""
    trimmed = trim_strings(bronze.select(*CANDIDATE_COLUMNS))
    k = F.col(key)
    missing = trimmed.agg(F.count_if(k.isNull() | (k == "")).alias("null_key"))
    keyed = require_key(trimmed, key)
    # Distinct full rows first (identical copies collapse inside each task
    # before the shuffle), then rows and variants per key (partial counts
    # per task), so a key repeated on a large share of rows stays cheap.
    variants = keyed.groupBy(*keyed.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = variants.groupBy(key).agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_variants"))
    dup = per_key.agg(
        F.count_if(F.col("_rows") > 1).alias("duplicate_key"),
        F.coalesce(F.sum(F.col("_rows") - 1), F.lit(0)).cast("long").alias("extra_rows"),
        F.count_if(F.col("_variants") > 1).alias("conflicting_key"),
    )
    job_ids = jobs.select(F.col("job_id").alias("_job")).distinct()
    c = candidates.select("job_id")
    unknown = join_dimension(c, job_ids, c["job_id"] == job_ids["_job"], "left").agg(
        F.count_if(F.col("_job").isNull() | F.col("job_id").isNull() | (F.col("job_id") == "")).alias("unknown_job")
    )
    parts = [
        missing.select(F.inline(_rows([("null_key", F.col("null_key"))], "rule", "violations"))),
        dup.select(
            F.inline(
                _rows(
                    [(r, F.col(r)) for r in ("duplicate_key", "extra_rows", "conflicting_key")], "rule", "violations"
                )
            )
        ),
        unknown.select(F.inline(_rows([("unknown_job", F.col("unknown_job"))], "rule", "violations"))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("rule", F.col("violations").cast("long"))


def masked_view(df: DataFrame, reader_is_admin: bool | Column = False) -> DataFrame:
    """The table as a reader sees it: phone masked unless the reader is an admin."""
    return df.select([mask_phone("phone", reader_is_admin).alias("phone") if c == "phone" else F.col(c) for c in df.columns])


# Declared tags: sensitivity and personal-data type per column.
SENSITIVITY_TAGS = {"email": "internal", "phone": "internal", "hired": "internal"}
PII_TAGS = {"email": "email", "phone": "phone"}

# Column descriptions for the silver candidate table.
CANDIDATE_COMMENTS = {
    "candidate_id": "Unique candidate identifier",
    "first_name": "Candidate first name",
    "last_name": "Candidate last name",
    "email": "Candidate email address (personal data)",
    "phone": "Candidate phone number (personal data, masked for non-admin readers)",
    "current_title": "Current job title",
    "current_company": "Current employer",
    "years_total_experience": "Total years of work experience",
    "years_hr_experience": "Years of HR experience",
    "years_leadership": "Years in leadership roles",
    "education_level": "Highest education, free text as supplied",
    "certifications": "Certifications, semicolon-separated",
    "industries": "Industries worked in, comma-separated",
    "direct_reports_managed": "Number of direct reports managed",
    "budget_managed_millions": "Budget managed, in millions",
    "location": "Candidate location",
    "resume_filename": "File name of the candidate's resume",
    "job_id": "Job the candidate applied for",
    "education_score": "Education score, 0-100",
    "experience_score": "Experience score, 0-100",
    "leadership_score": "Leadership score, 0-100",
    "certification_score": "Certification score, 0-100",
    "skills_match_score": "Skills match score, 0-100; set at interview",
    "industry_relevance_score": "Industry relevance score, 0-100",
    "interview_score": "Interview score, 0-100; set at interview",
    "culture_fit": "Culture fit score, 0-100; set at interview",
    "hired": "Hiring decision: 1 hired, 0 not hired, NULL pending",
    "ingested_at": "Time the row was loaded",
}


def apply_data_dictionary(spark, table: str, comments: dict[str, str] | None = None) -> None:
    """Store column comments and sensitivity tags as table metadata."""
    comments = comments or CANDIDATE_COMMENTS
    cols = spark.table(table).columns
    for c in cols:
        text = comments.get(c, c.replace("_", " ").capitalize()).replace("'", "\\'")
        spark.sql(f"ALTER TABLE {table} ALTER COLUMN `{c}` COMMENT '{text}'")
    props = {f"tag.{c}.sensitivity": v for c, v in SENSITIVITY_TAGS.items() if c in cols}
    props.update({f"tag.{c}.pii_type": v for c, v in PII_TAGS.items() if c in cols})
    if props:
        kv = ", ".join(f"'{k}' = '{v}'" for k, v in props.items())
        spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ({kv})")


def data_dictionary(spark, table: str) -> DataFrame:
    """One row per column of `table`: position, type, tags and comment, read
    back from the table's stored metadata."""
    schema = spark.table(table).schema
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    rows = [
        (
            f.name,
            i + 1,
            f.dataType.simpleString(),
            props.get(f"tag.{f.name}.sensitivity"),
            props.get(f"tag.{f.name}.pii_type"),
            f.metadata.get("comment"),
        )
        for i, f in enumerate(schema.fields)
    ]
    return spark.createDataFrame(
        rows,
        "column_name string, position int, data_type string, sensitivity string, pii_type string, comment string",
    )


def _numeric(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType))


def _long_values(df: DataFrame) -> DataFrame:
    """(column_name, is_num, s, d): every cell once, text and numeric forms."""
    cells = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(_numeric(df, c)).alias("is_num"),
            F.col(c).cast("string").alias("s"),
            (F.col(c).cast("double") if _numeric(df, c) else F.lit(None).cast("double")).alias("d"),
        )
        for c in df.columns
    ]
    return df.select(F.inline(F.array(*cells)))


PROFILE_SCHEMA = (
    "column_name string, rows bigint, nulls bigint, distinct_values bigint, min_value string, max_value string, "
    "mean double, stddev double, q1 double, median double, q3 double"
)


def column_profile(df: DataFrame) -> DataFrame:
    """Exact profile per column: rows, nulls, distinct non-NULL values,
    min/max as text, and for numbers mean, sample deviation and quartiles
    (the smallest value with at least q of the values at or below it).

    Cells are first counted per (column, value), which combines repeats
    before the shuffle; every statistic then comes from those counts.
    """
    counts = _long_values(df).groupBy("column_name", "is_num", "s", "d").agg(F.count(F.lit(1)).alias("n"))
    nn = F.col("s").isNotNull()
    base = counts.groupBy("column_name", "is_num").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(~nn, F.col("n"))), F.lit(0)).alias("nulls"),
        F.count_if(nn).alias("distinct_values"),
        F.sum(F.when(nn, F.col("n"))).alias("_k"),
        F.min(F.when(nn, F.col("s"))).alias("_smin"),
        F.max(F.when(nn, F.col("s"))).alias("_smax"),
        F.min("d").alias("_dmin"),
        F.max("d").alias("_dmax"),
        (F.sum(F.col("d") * F.col("n")) / F.sum(F.when(F.col("d").isNotNull(), F.col("n")))).alias("mean"),
    )
    num = counts.filter(F.col("is_num") & F.col("d").isNotNull()).join(
        base.select("column_name", "mean", "_k"), "column_name"
    )
    cum = running_total(num, ["column_name"], "d", "n", "_cum")

    def q(p: float) -> Column:
        return F.min(F.when(F.col("_cum") >= F.lit(p) * F.col("_k"), F.col("d")))

    moments = cum.groupBy("column_name").agg(
        F.when(F.first("_k") > 1, F.sqrt(F.sum(F.col("n") * (F.col("d") - F.col("mean")) ** 2) / (F.first("_k") - 1))).alias(
            "stddev"
        ),
        q(0.25).alias("q1"),
        q(0.5).alias("median"),
        q(0.75).alias("q3"),
    )
    out = base.join(moments, "column_name", "left")
    is_int = F.col("column_name").isin([c for c in df.columns if _numeric(df, c) and not isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType))])

    def as_text(d: Column) -> Column:
        return F.when(is_int, d.cast("long").cast("string")).otherwise(d.cast("string"))

    return out.select(
        "column_name",
        F.col("rows").cast("long"),
        F.col("nulls").cast("long"),
        F.col("distinct_values").cast("long"),
        F.when(F.col("is_num"), as_text(F.col("_dmin"))).otherwise(F.col("_smin")).alias("min_value"),
        F.when(F.col("is_num"), as_text(F.col("_dmax"))).otherwise(F.col("_smax")).alias("max_value"),
        F.when(F.col("is_num"), F.col("mean")).alias("mean"),
        "stddev",
        "q1",
        "median",
        "q3",
    )


def approx_column_profile(df: DataFrame, rsd: float = 0.01, accuracy: int = 1_000) -> DataFrame:
    """The column profile in one pass over the data: exact counts, range,
    mean and sample deviation; distinct counts by HyperLogLog++ (relative
    error rsd) and quartiles by a quantile sketch (rank error 1/accuracy).

    Cells are unpivoted to (column, value) and aggregated per column, so
    each sketch is merged from per-task partials.
    """
    ints = [c for c in df.columns if _numeric(df, c) and not isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType))]
    prof = _long_values(df).groupBy("column_name", "is_num").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("s").isNull()).alias("nulls"),
        F.approx_count_distinct("s", rsd).alias("distinct_values"),
        F.min("s").alias("_smin"),
        F.max("s").alias("_smax"),
        F.min("d").alias("_dmin"),
        F.max("d").alias("_dmax"),
        F.avg("d").alias("mean"),
        F.stddev_samp("d").alias("stddev"),
        F.percentile_approx("d", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    is_int = F.col("column_name").isin(ints)

    def as_text(d: Column) -> Column:
        return F.when(is_int, d.cast("long").cast("string")).otherwise(d.cast("string"))

    num = F.col("is_num")
    return prof.select(
        "column_name",
        "rows",
        "nulls",
        "distinct_values",
        F.when(num, as_text(F.col("_dmin"))).otherwise(F.col("_smin")).alias("min_value"),
        F.when(num, as_text(F.col("_dmax"))).otherwise(F.col("_smax")).alias("max_value"),
        F.when(num, F.col("mean")).alias("mean"),
        F.when(num, F.col("stddev")).alias("stddev"),
        F.when(num, F.col("_q")[0]).alias("q1"),
        F.when(num, F.col("_q")[1]).alias("median"),
        F.when(num, F.col("_q")[2]).alias("q3"),
    )


SCORE_BUCKETS = ["below 0"] + [f"[{i},{i + 10})" for i in range(0, 90, 10)] + ["[90,100]", "above 100"]


def score_bucket(c) -> Column:
    """'below 0', '[0,10)' ... '[80,90)', '[90,100]', 'above 100'; NULL stays NULL."""
    x = F.col(c) if isinstance(c, str) else c
    lo = (F.floor(x / 10) * 10).cast("int")
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(x < 0, F.lit("below 0"))
        .when(x > 100, F.lit("above 100"))
        .when(x >= 90, F.lit("[90,100]"))
        .otherwise(F.format_string("[%d,%d)", lo, lo + 10))
    )


def score_bin_index(c) -> Column:
    """0 for below 0, 1..10 for the ten bins, 11 for above 100."""
    x = F.col(c) if isinstance(c, str) else c
    return (
        F.when(x < 0, F.lit(0))
        .when(x > 100, F.lit(11))
        .when(x >= 90, F.lit(10))
        .otherwise((F.floor(x / 10) + 1).cast("int"))
    )


def compare_records(table: DataFrame, records: DataFrame, key: str, invalid: str = "_invalid") -> DataFrame:
    """Records read back from an export against the table it was made from.

    One row per key on either side, with the values as read and a status:
    same, changed, missing (only the table has the key), extra (only the
    export has it) or repeated (several records have it; the one that sorts
    first is shown). Lines that are no record, or have no key, are one row
    without values and the status invalid.
    """
    cols = table.columns
    valid = F.col(invalid).isNull() & F.col(key).isNotNull()
    read = records.select(F.when(valid, F.col(key)).alias("_key"), F.when(valid, F.struct(*cols)).alias("_read"))
    read = read.groupBy("_key").agg(F.min("_read").alias("_read"), F.count("*").alias("_n"))
    kept = table.select(F.col(key).alias("_id"), F.struct(*cols).alias("_kept"))
    j = kept.join(read, F.col("_id") == F.col("_key"), "full_outer")
    status = (
        F.when(F.col("_n").isNull(), "missing")
        .when(F.col("_key").isNull(), "invalid")
        .when(F.col("_n") > 1, "repeated")
        .when(F.col("_id").isNull(), "extra")
        .when(F.col("_read").eqNullSafe(F.col("_kept")), "same")
        .otherwise("changed")
    )
    values = [F.coalesce("_key", "_id").alias(c) if c == key else F.col("_read").getField(c).alias(c) for c in cols]
    return j.select(*values, status.alias("status"))


def value_distribution(
    df: DataFrame,
    categorical: tuple[str, ...] = ("education_level", "location", "certifications"),
    scores: tuple[str, ...] = tuple(FEATURES),
) -> DataFrame:
    """Count and share per category value, or per 10-point bin for scores."""
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("bucket")) for c in categorical]
    cells += [F.struct(F.lit(c).alias("column_name"), score_bucket(c).alias("bucket")) for c in scores]
    counts = df.select(F.inline(F.array(*cells))).groupBy("column_name", "bucket").agg(F.count(F.lit(1)).alias("count"))
    # One row per column, so the values of a column need not meet in one task.
    totals = counts.groupBy("column_name").agg(F.sum("count").alias("_total"))
    shared = counts.join(F.broadcast(totals), "column_name")
    return shared.withColumn("share", F.col("count") / F.col("_total")).drop("_total")


def score_violations(bronze: DataFrame, columns: tuple[str, ...] = (*FEATURES, "hired")) -> DataFrame:
    """Per score column: rows, NULLs in silver, out-of-range values, and text
    that silver could not read as an integer, over the rows silver keeps."""
    kept = dedup_by_key(require_key(trim_strings(bronze.select(*CANDIDATE_COLUMNS)), "candidate_id"), "candidate_id")
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in columns:
        v = to_int(c)
        bad = (v != 0) & (v != 1) if c == "hired" else (v < 0) | (v > 100)
        aggs += [
            F.count_if(v.isNull()).alias(f"{c}__null"),
            F.count_if(bad).alias(f"{c}__oor"),
            F.count_if(v.isNull() & F.col(c).isNotNull() & (F.col(c) != "")).alias(f"{c}__bad"),
        ]
    wide = kept.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("feature"),
            F.col("_rows").alias("rows"),
            F.col(f"{c}__null").alias("null_count"),
            F.col(f"{c}__oor").alias("out_of_range"),
            F.col(f"{c}__bad").alias("unreadable"),
        )
        for c in columns
    ]
    return wide.select(F.inline(F.array(*entries)))


def _sql_bucket(c: str) -> str:
    return (
        f"CASE WHEN {c} IS NULL THEN NULL WHEN {c} < 0 THEN 'below 0' WHEN {c} > 100 THEN 'above 100' "
        f"WHEN {c} >= 90 THEN '[90,100]' ELSE '[' || CAST(({c} // 10) * 10 AS VARCHAR) || ',' || CAST(({c} // 10) * 10 + 10 AS VARCHAR) || ')' END"
    )


def _silver_sql() -> str:
    from hirelake.operators.cleaning import SILVER_CANDIDATES_SQL

    return SILVER_CANDIDATES_SQL


def _silver_jobs_sql() -> str:
    from hirelake.operators.cleaning import SILVER_JOBS_SQL

    return SILVER_JOBS_SQL


# Reference SQL: counts and shares per category or score bin.
VALUE_DISTRIBUTION_SQL = (
    "WITH s AS (" + _silver_sql() + "), cells AS ("
    + " UNION ALL ".join(
        [f"SELECT '{c}' AS column_name, {c} AS bucket FROM s" for c in ("education_level", "location", "certifications")]
        + [f"SELECT '{c}' AS column_name, {_sql_bucket(c)} AS bucket FROM s" for c in FEATURES]
    )
    + "), g AS (SELECT column_name, bucket, count(*) AS count FROM cells GROUP BY ALL) "
    "SELECT column_name, bucket, count, count / sum(count) OVER (PARTITION BY column_name) AS share FROM g"
)

# Reference SQL: the five key rules.
KEY_VIOLATIONS_SQL = (
    "WITH t AS (SELECT " + ", ".join(f"trim({c}) AS {c}" for c in CANDIDATE_COLUMNS) + " FROM bronze_candidates), "
    "k AS (SELECT * FROM t WHERE candidate_id IS NOT NULL AND candidate_id <> ''), "
    "v AS (SELECT candidate_id, count(*) AS n FROM k GROUP BY ALL), "
    "p AS (SELECT candidate_id, sum(n) AS rows_, count(*) AS variants FROM (SELECT *, count(*) AS n FROM k GROUP BY ALL) GROUP BY candidate_id) "
    "SELECT 'null_key' AS rule, (SELECT count(*) FROM t WHERE candidate_id IS NULL OR candidate_id = '') AS violations "
    "UNION ALL SELECT 'duplicate_key', (SELECT count(*) FROM p WHERE rows_ > 1) "
    "UNION ALL SELECT 'extra_rows', (SELECT coalesce(sum(rows_ - 1), 0) FROM p) "
    "UNION ALL SELECT 'conflicting_key', (SELECT count(*) FROM p WHERE variants > 1) "
    f"UNION ALL SELECT 'unknown_job', (SELECT count(*) FROM ({_silver_sql()}) c WHERE c.job_id IS NULL OR c.job_id = '' "
    f"OR c.job_id NOT IN (SELECT job_id FROM ({_silver_jobs_sql()})))"
)


def _score_violations_sql() -> str:
    others = [c for c in CANDIDATE_COLUMNS if c != "candidate_id"]
    trimmed = ", ".join(f"trim({c}) AS {c}" for c in CANDIDATE_COLUMNS)
    order = ", ".join(f"{c} ASC NULLS LAST" for c in others)
    from hirelake.functions.sqltext import int_of

    parts = []
    for c in (*FEATURES, "hired"):
        v = int_of(c)
        bad = f"({v}) NOT IN (0, 1)" if c == "hired" else f"(({v}) < 0 OR ({v}) > 100)"
        parts.append(
            f"SELECT '{c}' AS feature, count(*) AS rows, count(*) FILTER (WHERE ({v}) IS NULL) AS null_count, "
            f"count(*) FILTER (WHERE {bad}) AS out_of_range, "
            f"count(*) FILTER (WHERE ({v}) IS NULL AND {c} IS NOT NULL AND {c} <> '') AS unreadable FROM k"
        )
    return (
        f"WITH t AS (SELECT {trimmed} FROM bronze_candidates), "
        f"k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY candidate_id ORDER BY {order}) AS _rn FROM t "
        "WHERE candidate_id IS NOT NULL AND candidate_id <> '') WHERE _rn = 1) " + " UNION ALL ".join(parts)
    )


# Reference SQL: score rule violations over the rows silver keeps.
SCORE_VIOLATIONS_SQL = _score_violations_sql()
