"""Prediction monitoring over the inference log.

The log's JSON payloads are parsed with from_json into typed structs (no
repeated path lookups). Each day is summed up once, as counts per model,
prediction, feature and value. Such counts add up: day and week windows,
their profiles and their drift from the baseline all come from them, so their
cost follows the number of distinct values, never the number of log rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelake.functions.numbers import to_double
from hirelake.operators.joins import join_computed_dimension
from hirelake.operators.quality import score_bin_index
from hirelake.operators.ranking import running_total
from hirelake.schema import DEFAULT_MODEL_ID, FEATURES

REQUEST_SCHEMA = T.StructType(
    [T.StructField("dataframe_records", T.ArrayType(T.StructType([T.StructField(f, T.StringType()) for f in FEATURES])))]
)
RESPONSE_SCHEMA = T.StructType([T.StructField("predictions", T.ArrayType(T.StringType()))])

# Day windows and Monday-based week windows on UTC epoch time, as
# (length, offset) in microseconds: epoch day 0 was a Thursday, so weeks
# are offset by 4 days to start on Mondays.
_DAY_US = 86_400_000_000
GRANULARITIES = {"day": (_DAY_US, 0), "week": (7 * _DAY_US, 4 * _DAY_US)}
GRAIN_STEP = {"day": "INTERVAL 1 DAY", "week": "INTERVAL 7 DAYS"}


def _integral(s: Column) -> Column:
    d = to_double(s)
    return F.when(d == F.floor(d), d.try_cast("int"))


def _from_valid_json(payload: str, schema: T.StructType) -> Column:
    """The payload's fields, NULL when it is not one valid JSON object. from_json
    stops at the end of an object and ignores what follows, so the payload is
    read as the only item of a list."""
    items = F.from_json(F.concat(F.lit("["), F.col(payload), F.lit("]")), T.ArrayType(schema))
    # In an array of one, so that the payload is parsed once.
    return F.get(F.transform(F.array(items), lambda found: F.when(F.size(found) == 1, F.get(found, 0))), 0)


def event_time(log: DataFrame) -> Column:
    """When a call was made, from the first of these columns that the log has:
    epoch milliseconds, or a date (midnight UTC). Without any, the run time."""
    if "timestamp_ms" in log.columns:
        return F.timestamp_millis("timestamp_ms")
    for day in ("request_date", "date"):
        if day in log.columns:
            return F.timestamp_seconds(F.unix_date(F.col(day).cast("date")) * F.lit(86_400))
    return F.current_timestamp()


def flatten_inferences(log: DataFrame, default_model: str = DEFAULT_MODEL_ID, all_records: bool = False) -> DataFrame:
    """Successful calls as typed rows: time, model, prediction and the 8
    features of the first record (or of every record with all_records).

    The log's time column may vary (event_time), and it may have no model_id.
    """
    model = F.coalesce("model_id", F.lit(default_model)) if "model_id" in log.columns else F.lit(default_model)
    ok = log.filter(F.col("status_code") == 200)
    req = _from_valid_json("request", REQUEST_SCHEMA).getField("dataframe_records")
    resp = _from_valid_json("response", RESPONSE_SCHEMA).getField("predictions")
    parsed = ok.select(
        "request_id",
        "candidate_id",
        event_time(log).alias("timestamp"),
        model.alias("model_id"),
        req.alias("_records"),
        resp.alias("_preds"),
        "status_code",
    )
    if all_records:
        parsed = parsed.select(
            "*", F.posexplode_outer("_records").alias("_pos", "_rec")
        ).withColumn("_pred", F.try_element_at("_preds", (F.col("_pos") + 1).cast("int")))
    else:
        parsed = parsed.withColumn("_rec", F.try_element_at("_records", F.lit(1))).withColumn(
            "_pred", F.try_element_at("_preds", F.lit(1))
        )
    return parsed.select(
        "request_id",
        "candidate_id",
        "timestamp",
        "model_id",
        _integral(F.col("_pred")).alias("prediction"),
        *[to_double(F.col("_rec").getField(f)).alias(f) for f in FEATURES],
        "status_code",
    )


def unify_logs(logs: dict[str, tuple[str, DataFrame]]) -> DataFrame:
    """The logs of several endpoints as one table of typed rows. `logs` maps
    each source to its endpoint's name, which stands in where a row names no
    model, and its log."""
    parts = [flatten_inferences(log, name).select(F.lit(source).alias("source"), "*") for source, (name, log) in logs.items()]
    return reduce(DataFrame.unionAll, parts)


def new_values(inferences: DataFrame) -> DataFrame:
    """Non-NULL values per window, model and feature, 0 included."""
    keys = ["granularity", "window_start", "model_id"]
    counts = with_windows(inferences).groupBy(*keys).agg(*[F.count(f).alias(f) for f in FEATURES])
    cells = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("new_values")) for f in FEATURES])
    return counts.select(*keys, F.inline(cells))


def baseline_view(candidates: DataFrame, default_model: str = DEFAULT_MODEL_ID) -> DataFrame:
    """Decided candidates in the inference shape; the true outcome stands in
    for the prediction."""
    return candidates.filter(F.col("hired").isNotNull()).select(
        "candidate_id",
        F.col("ingested_at").alias("timestamp"),
        F.lit(default_model).alias("model_id"),
        F.col("hired").alias("prediction"),
        *[F.col(f).cast("double").alias(f) for f in FEATURES],
    )


def attach_labels(inferences: DataFrame, candidates: DataFrame) -> DataFrame:
    """Each inference row with the hiring decision of its candidate, if any.

    One candidate may hold a large share of the log, so the labels are joined
    as a plain table, which lets Spark split that candidate's rows.
    """
    labels = candidates.select(F.col("candidate_id").alias("_cid"), F.col("hired").alias("label"))
    j = join_computed_dimension(inferences, labels, F.col("candidate_id") == F.col("_cid"), "left", "labels")
    return j.select("request_id", "timestamp", "model_id", "candidate_id", "prediction", "label")


def window_start(ts: Column, granularity: str) -> Column:
    """Start of the tumbling day or week (from Monday) window holding ts."""
    length, offset = GRANULARITIES[granularity]
    us = F.unix_micros(ts) - F.lit(offset)
    return F.timestamp_micros(F.floor(us / F.lit(length)).cast("long") * F.lit(length) + F.lit(offset))


def with_windows(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Expand each row into its day and week windows: adds granularity and
    window_start (two rows per input row)."""
    keys = F.array(
        *[F.struct(F.lit(g).alias("granularity"), window_start(F.col(ts), g).alias("window_start")) for g in GRANULARITIES]
    )
    return df.select("*", F.inline(keys))


def day_counts(inferences: DataFrame) -> DataFrame:
    """(timestamp, model_id, prediction, feature, value, n): the rows of each
    day, model and prediction by the value of every feature, NULL included.
    timestamp is the day's start. Counts of the same keys may be added up."""
    cells = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in FEATURES])
    day = window_start(F.col("timestamp"), "day").alias("timestamp")
    keys = ["timestamp", "model_id", "prediction", "feature", "value"]
    return inferences.select(day, "model_id", "prediction", F.inline(cells)).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def window_profile(counts: DataFrame) -> DataFrame:
    """Per granularity, window, model, slice ('all', '0', '1') and feature:
    rows, NULLs, mean, min, max and out-of-range values, from day counts."""
    slices = F.filter(
        F.array(F.lit("all"), F.col("prediction").cast("string")), lambda s: s.isNotNull() & s.isin("all", "0", "1")
    )
    sliced = with_windows(counts).withColumn("slice", F.explode(slices))
    x, n = F.col("value"), F.col("n")

    def rows(where: Column) -> Column:
        return F.sum(F.when(where, n).otherwise(0))

    return sliced.groupBy("granularity", "window_start", "model_id", "slice", "feature").agg(
        F.sum("n").alias("rows"),
        rows(x.isNull()).alias("null_count"),
        (F.sum(x * n) / F.sum(F.when(x.isNotNull(), n))).alias("mean"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
        rows((x < 0) | (x > 100)).alias("out_of_range"),
    )


PSI_FLOOR = 1e-6
N_BINS = 12


def feature_drift(counts: DataFrame, baseline: DataFrame) -> DataFrame:
    """Per granularity, window, model and feature, from day counts: n, mean
    difference from the baseline, PSI over 12 fixed bins (shares floored at
    1e-6) and the two-sample Kolmogorov-Smirnov statistic. Features that the
    baseline lacks have NULL for all but n."""
    keys = ["granularity", "window_start", "model_id", "feature"]
    valued = F.col("value").isNotNull()

    # Per-value counts: windows, and the baseline.
    wv = with_windows(counts.filter(valued)).groupBy(*keys, "value").agg(F.sum("n").alias("_wc"))
    bv = day_counts(baseline).filter(valued).groupBy("feature", "value").agg(F.sum("n").alias("_bc"))
    wn = wv.groupBy(*keys).agg(F.sum("_wc").alias("n"), (F.sum(F.col("value") * F.col("_wc")) / F.sum("_wc")).alias("_wmean"))
    bn = bv.groupBy("feature").agg(F.sum("_bc").alias("_nb"), (F.sum(F.col("value") * F.col("_bc")) / F.sum("_bc")).alias("_bmean"))
    groups = wn.join(F.broadcast(bn), "feature", "left")

    # KS: merge window and baseline value counts per group, cumulate both.
    bv_rep = groups.select(*keys).join(bv, "feature")
    merged = wv.join(bv_rep, [*keys, "value"], "full_outer").na.fill(0, ["_wc", "_bc"])
    ks = (
        running_total(merged, keys, "value", {"_cw": "_wc", "_cb": "_bc"})
        .join(groups.select(*keys, "n", "_nb"), keys)
        .groupBy(*keys)
        .agg(F.max(F.abs(F.col("_cw") / F.col("n") - F.col("_cb") / F.col("_nb"))).alias("ks"))
    )

    # PSI: bin counts on a full grid of 12 bins per group.
    wb = wv.groupBy(*keys, score_bin_index("value").alias("bin")).agg(F.sum("_wc").alias("_wc"))
    bb = bv.groupBy("feature", score_bin_index("value").alias("bin")).agg(F.sum("_bc").alias("_bc"))
    grid = groups.select(*keys, "n", "_nb").withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(N_BINS - 1))))
    binned = grid.join(wb, [*keys, "bin"], "left").join(F.broadcast(bb), ["feature", "bin"], "left").na.fill(0, ["_wc", "_bc"])
    p = F.greatest(F.col("_wc") / F.col("n"), F.lit(PSI_FLOOR))
    q = F.greatest(F.col("_bc") / F.col("_nb"), F.lit(PSI_FLOOR))
    psi = binned.groupBy(*keys).agg(F.sum(F.when(F.col("_nb") > 0, (p - q) * F.log(p / q))).alias("psi"))

    return (
        groups.join(psi, keys)
        .join(ks, keys)
        .select(*keys, F.col("n").cast("long"), (F.col("_wmean") - F.col("_bmean")).alias("mean_diff"), "psi", "ks")
    )


def prediction_drift(counts: DataFrame, baseline: DataFrame) -> DataFrame:
    """Positive rate per window and model, from day counts, against the
    immediately preceding window and the baseline, with Pearson's chi-square
    on the 2x2 table."""
    gkeys = ["granularity", "window_start", "model_id"]
    # Every row counts once for each feature.
    w = with_windows(counts.filter(F.col("prediction").isNotNull() & (F.col("feature") == FEATURES[0])))
    rates = w.groupBy(*gkeys).agg(
        F.sum("n").alias("n"),
        F.sum(F.when(F.col("prediction") == 1, F.col("n")).otherwise(0)).alias("_pos"),
        (F.sum(F.col("prediction") * F.col("n")) / F.sum("n")).alias("positive_rate"),
    )
    base = baseline.filter(F.col("prediction").isNotNull()).agg(
        F.count(F.lit(1)).alias("_bn"), F.count_if(F.col("prediction") == 1).alias("_bpos")
    )
    prev = rates.select(
        "granularity",
        "model_id",
        F.col("window_start").alias("_prev_start"),
        F.col("positive_rate").alias("prev_rate"),
    )
    step = F.when(F.col("granularity") == "day", F.expr(GRAIN_STEP["day"])).otherwise(F.expr(GRAIN_STEP["week"]))
    j = rates.withColumn("_prev_start", F.col("window_start") - step).join(
        prev, ["granularity", "model_id", "_prev_start"], "left"
    )
    # The baseline is a one-row aggregate, attached to every window row.
    j = j.withColumn("_k", F.lit(1)).join(F.broadcast(base.withColumn("_k", F.lit(1))), "_k", "left")
    a, b_ = F.col("_pos"), F.col("n") - F.col("_pos")
    c, d = F.col("_bpos"), F.col("_bn") - F.col("_bpos")
    total = a + b_ + c + d
    cells = [
        (a, F.col("n"), a + c),
        (b_, F.col("n"), b_ + d),
        (c, F.col("_bn"), a + c),
        (d, F.col("_bn"), b_ + d),
    ]
    expected = [row * col / total for _, row, col in cells]
    chi = sum(((obs - e) ** 2) / e for (obs, _, _), e in zip(cells, expected))
    any_zero = expected[0] == 0
    for e in expected[1:]:
        any_zero = any_zero | (e == 0)
    baseline_rate = F.when(F.col("_bn") > 0, F.col("_bpos") / F.col("_bn"))
    return j.select(
        *gkeys,
        F.col("n").cast("long"),
        "positive_rate",
        "prev_rate",
        baseline_rate.alias("baseline_rate"),
        (F.col("positive_rate") - F.col("prev_rate")).alias("diff_prev"),
        (F.col("positive_rate") - baseline_rate).alias("diff_baseline"),
        F.when(~any_zero, chi).alias("chi_square"),
    )


def model_quality(labelled: DataFrame) -> DataFrame:
    """Accuracy per window and model over rows with a prediction and a label."""
    w = with_windows(labelled.filter(F.col("prediction").isNotNull() & F.col("label").isNotNull()))
    p, y = F.col("prediction"), F.col("label")
    return (
        w.groupBy("granularity", "window_start", "model_id")
        .agg(
            F.count(F.lit(1)).alias("labelled"),
            F.count_if((p == 1) & (y == 1)).alias("tp"),
            F.count_if((p == 1) & (y == 0)).alias("fp"),
            F.count_if((p == 0) & (y == 0)).alias("tn"),
            F.count_if((p == 0) & (y == 1)).alias("fn"),
        )
        .withColumn("accuracy", (F.col("tp") + F.col("tn")) / F.col("labelled"))
    )


def distinct_calls(log: DataFrame, columns: list[str], default_model: str = DEFAULT_MODEL_ID) -> DataFrame:
    """The log's calls once each, with model_id defaulted.

    Rows logged twice for one request_id are identical copies, so distinct
    rows over (request_id, the needed columns) are the distinct calls: a
    hash aggregate that drops repeats inside each task before the shuffle.
    """
    cols = ["request_id", *[c for c in columns if c != "request_id"]]
    return log.select(*cols).distinct().withColumn("model_id", F.coalesce("model_id", F.lit(default_model)))


def daily_prediction_volume(log: DataFrame, default_model: str = DEFAULT_MODEL_ID) -> DataFrame:
    """Calls, successes, errors, throttles, error rate and mean latency per
    day and model."""
    s = F.col("status_code")
    return (
        distinct_calls(log, ["request_date", "model_id", "status_code", "execution_ms"], default_model)
        .groupBy("request_date", "model_id")
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.count_if(s == 200).alias("ok"),
            F.count_if((s >= 500) & (s < 600)).alias("errors"),
            F.count_if(s == 429).alias("throttled"),
            F.avg("execution_ms").alias("mean_execution_ms"),
        )
        .withColumn("error_rate", (F.col("calls") - F.col("ok")) / F.col("calls"))
        .select("request_date", "model_id", "calls", "ok", "errors", "throttled", "error_rate", "mean_execution_ms")
    )


def approx_latency_percentiles(log: DataFrame, default_model: str = DEFAULT_MODEL_ID, accuracy: int = 10_000) -> DataFrame:
    """Sketch-based p50, p95, p99 latency per day and model (rank error
    about 1/accuracy), with exact call counts."""
    return (
        distinct_calls(log, ["request_date", "model_id", "execution_ms"], default_model)
        .groupBy("request_date", "model_id")
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.percentile_approx("execution_ms", [0.5, 0.95, 0.99], accuracy).alias("_p"),
        )
        .select(
            "request_date",
            "model_id",
            "calls",
            F.col("_p")[0].cast("long").alias("p50"),
            F.col("_p")[1].cast("long").alias("p95"),
            F.col("_p")[2].cast("long").alias("p99"),
        )
    )


def approx_distinct_scored_candidates(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct scored candidates per day."""
    return (
        log.filter((F.col("status_code") == 200) & F.col("candidate_id").isNotNull())
        .groupBy("request_date")
        .agg(F.approx_count_distinct("candidate_id", rsd).alias("distinct_candidates"))
    )


def most_scored_candidates(log: DataFrame, k: int = 10) -> DataFrame:
    """The k most-scored candidates with their share of all scored calls.

    Per-candidate counts are partially aggregated before the shuffle, so a
    hot candidate costs one counter per task, not a large group.
    """
    calls = (
        log.filter((F.col("status_code") == 200) & F.col("candidate_id").isNotNull())
        .select("request_id", "candidate_id")
        .distinct()
        .groupBy("candidate_id")
        .agg(F.count(F.lit(1)).alias("calls"))
    )
    total = calls.agg(F.sum("calls").alias("_total")).withColumn("_k", F.lit(1))
    top = calls.orderBy(F.col("calls").desc(), F.col("candidate_id")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("calls").desc(), F.col("candidate_id"))))
    return ranked.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k").select(
        F.col("rank").cast("int"), "candidate_id", "calls", (F.col("calls") / F.col("_total")).alias("share")
    )


def _sql_double(x: str) -> str:
    from hirelake.functions.sqltext import double_of

    return double_of(x)


def _inference_view_sql() -> str:
    feats = ", ".join(
        f"{_sql_double(f"CASE WHEN json_valid(request) THEN json_extract_string(request, '$.dataframe_records[0].{f}') END")} AS {f}"
        for f in FEATURES
    )
    p = "CASE WHEN json_valid(response) THEN json_extract_string(response, '$.predictions[0]') END"
    d = _sql_double(p)
    return (
        "SELECT request_id, candidate_id, make_timestamp(timestamp_ms * 1000) AS timestamp, "
        f"coalesce(model_id, '{DEFAULT_MODEL_ID}') AS model_id, "
        f"CASE WHEN ({d}) = floor({d}) THEN CAST({d} AS INTEGER) END AS prediction, {feats}, status_code "
        "FROM inference_log WHERE status_code = 200"
    )


# Reference SQL: the flattened inference view.
INFERENCE_VIEW_SQL = _inference_view_sql()

# Reference SQL: serving health per day and model.
DAILY_PREDICTION_VOLUME_SQL = (
    f"WITH d AS (SELECT DISTINCT request_id, request_date, coalesce(model_id, '{DEFAULT_MODEL_ID}') AS model_id, status_code, execution_ms FROM inference_log) "
    "SELECT request_date, model_id, count(*) AS calls, count(*) FILTER (WHERE status_code = 200) AS ok, "
    "count(*) FILTER (WHERE status_code >= 500 AND status_code < 600) AS errors, count(*) FILTER (WHERE status_code = 429) AS throttled, "
    "(count(*) - count(*) FILTER (WHERE status_code = 200)) / count(*) AS error_rate, avg(execution_ms) AS mean_execution_ms "
    "FROM d GROUP BY request_date, model_id"
)

# Reference SQL: most-scored candidates.
MOST_SCORED_CANDIDATES_SQL = (
    "WITH c AS (SELECT candidate_id, count(*) AS calls FROM (SELECT DISTINCT request_id, candidate_id FROM inference_log "
    "WHERE status_code = 200 AND candidate_id IS NOT NULL) GROUP BY candidate_id) "
    "SELECT CAST(row_number() OVER (ORDER BY calls DESC, candidate_id) AS INTEGER) AS rank, candidate_id, calls, "
    "calls / (SELECT sum(calls) FROM c) AS share FROM c ORDER BY calls DESC, candidate_id LIMIT 10"
)


def _windowed_sql(source: str) -> str:
    return (
        f"SELECT 'day' AS granularity, date_trunc('day', timestamp) AS window_start, * FROM ({source}) "
        f"UNION ALL SELECT 'week', date_trunc('week', timestamp), * FROM ({source})"
    )


def _window_profile_sql() -> str:
    per_feature = " UNION ALL ".join(
        f"SELECT granularity, window_start, model_id, slice, '{f}' AS feature, {f} AS value FROM s" for f in FEATURES
    )
    return (
        f"WITH w AS ({_windowed_sql(INFERENCE_VIEW_SQL)}), "
        "s AS (SELECT *, 'all' AS slice FROM w UNION ALL SELECT *, CAST(prediction AS VARCHAR) FROM w WHERE prediction IN (0, 1)), "
        f"l AS ({per_feature}) "
        "SELECT granularity, window_start, model_id, slice, feature, count(*) AS rows, count(*) FILTER (WHERE value IS NULL) AS null_count, "
        "avg(value) AS mean, min(value) AS min, max(value) AS max, count(*) FILTER (WHERE value < 0 OR value > 100) AS out_of_range "
        "FROM l GROUP BY ALL"
    )


def _labels_sql() -> str:
    from hirelake.operators.cleaning import SILVER_CANDIDATES_SQL

    return (
        f"SELECT v.request_id, v.timestamp, v.model_id, v.candidate_id, v.prediction, s.hired AS label "
        f"FROM ({INFERENCE_VIEW_SQL}) v LEFT JOIN ({SILVER_CANDIDATES_SQL}) s ON v.candidate_id = s.candidate_id"
    )


# Reference SQL: feature profiles per window and slice; labels on logged
# predictions; accuracy per window.
WINDOW_PROFILE_SQL = _window_profile_sql()
ATTACH_LABELS_SQL = _labels_sql()
MODEL_QUALITY_SQL = (
    f"WITH w AS ({_windowed_sql(ATTACH_LABELS_SQL)}) "
    "SELECT granularity, window_start, model_id, count(*) AS labelled, "
    "count(*) FILTER (WHERE prediction = 1 AND label = 1) AS tp, count(*) FILTER (WHERE prediction = 1 AND label = 0) AS fp, "
    "count(*) FILTER (WHERE prediction = 0 AND label = 0) AS tn, count(*) FILTER (WHERE prediction = 0 AND label = 1) AS fn, "
    "(count(*) FILTER (WHERE prediction = 1 AND label = 1) + count(*) FILTER (WHERE prediction = 0 AND label = 0)) / count(*) AS accuracy "
    "FROM w WHERE prediction IS NOT NULL AND label IS NOT NULL GROUP BY ALL"
)


def _baseline_sql() -> str:
    from hirelake.operators.cleaning import SILVER_CANDIDATES_SQL

    feats = ", ".join(f"CAST({f} AS DOUBLE) AS {f}" for f in FEATURES)
    return f"SELECT candidate_id, hired AS prediction, {feats} FROM ({SILVER_CANDIDATES_SQL}) WHERE hired IS NOT NULL"


def _prediction_drift_sql() -> str:
    return (
        f"WITH w AS ({_windowed_sql(INFERENCE_VIEW_SQL)}), "
        "r AS (SELECT granularity, window_start, model_id, count(*) AS n, count(*) FILTER (WHERE prediction = 1) AS pos, "
        "avg(prediction) AS positive_rate FROM w WHERE prediction IS NOT NULL GROUP BY ALL), "
        f"b AS (SELECT count(*) AS bn, count(*) FILTER (WHERE prediction = 1) AS bpos FROM ({_baseline_sql()})), "
        "j AS (SELECT r.*, p.positive_rate AS prev_rate, b.bn, b.bpos, CAST(b.bpos AS DOUBLE) / nullif(b.bn, 0) AS baseline_rate, "
        "CAST(r.n + b.bn AS DOUBLE) AS t FROM r LEFT JOIN r p ON p.granularity = r.granularity AND p.model_id = r.model_id "
        "AND p.window_start = r.window_start - CASE WHEN r.granularity = 'day' THEN INTERVAL 1 DAY ELSE INTERVAL 7 DAY END, b), "
        "e AS (SELECT *, n * (pos + bpos) / t AS e1, n * (n - pos + bn - bpos) / t AS e2, bn * (pos + bpos) / t AS e3, "
        "bn * (n - pos + bn - bpos) / t AS e4 FROM j) "
        "SELECT granularity, window_start, model_id, n, positive_rate, prev_rate, baseline_rate, positive_rate - prev_rate AS diff_prev, "
        "positive_rate - baseline_rate AS diff_baseline, CASE WHEN e1 = 0 OR e2 = 0 OR e3 = 0 OR e4 = 0 THEN NULL ELSE "
        "(pos - e1) ^ 2 / e1 + ((n - pos) - e2) ^ 2 / e2 + (bpos - e3) ^ 2 / e3 + ((bn - bpos) - e4) ^ 2 / e4 END AS chi_square FROM e"
    )


def _bin_sql(v: str) -> str:
    return f"CASE WHEN {v} < 0 THEN 0 WHEN {v} > 100 THEN 11 WHEN {v} >= 90 THEN 10 ELSE CAST(floor({v} / 10) AS INTEGER) + 1 END"


def _feature_drift_sql() -> str:
    wl = " UNION ALL ".join(
        f"SELECT granularity, window_start, model_id, '{f}' AS feature, {f} AS value FROM w WHERE {f} IS NOT NULL" for f in FEATURES
    )
    bl = " UNION ALL ".join(f"SELECT '{f}' AS feature, {f} AS value FROM b0 WHERE {f} IS NOT NULL" for f in FEATURES)
    k = "granularity, window_start, model_id, feature"
    return (
        f"WITH w AS ({_windowed_sql(INFERENCE_VIEW_SQL)}), b0 AS ({_baseline_sql()}), wl AS ({wl}), bl AS ({bl}), "
        f"g AS (SELECT {k}, count(*) AS n, avg(value) AS wmean FROM wl GROUP BY ALL), "
        "bg AS (SELECT feature, count(*) AS nb, avg(value) AS bmean FROM bl GROUP BY ALL), "
        f"wv AS (SELECT {k}, value, count(*) AS wc FROM wl GROUP BY ALL), "
        "bv AS (SELECT feature, value, count(*) AS bc FROM bl GROUP BY ALL), "
        f"vals AS (SELECT {k}, value FROM wv UNION SELECT g.granularity, g.window_start, g.model_id, g.feature, bv.value FROM g JOIN bv USING (feature)), "
        f"cum AS (SELECT vals.{k.replace(', ', ', vals.')}, vals.value, "
        f"sum(coalesce(wv.wc, 0)) OVER (PARTITION BY vals.{k.replace(', ', ', vals.')} ORDER BY vals.value) AS cw, "
        f"sum(coalesce(bv.bc, 0)) OVER (PARTITION BY vals.{k.replace(', ', ', vals.')} ORDER BY vals.value) AS cb "
        "FROM vals LEFT JOIN wv USING (granularity, window_start, model_id, feature, value) LEFT JOIN bv USING (feature, value)), "
        f"ks AS (SELECT {k}, max(abs(cw / g.n - cb / bg.nb)) AS ks FROM cum JOIN g USING ({k}) JOIN bg USING (feature) GROUP BY ALL), "
        f"wb AS (SELECT {k}, {_bin_sql('value')} AS bin, count(*) AS wc FROM wl GROUP BY ALL), "
        f"bb AS (SELECT feature, {_bin_sql('value')} AS bin, count(*) AS bc FROM bl GROUP BY ALL), "
        f"grid AS (SELECT g.*, bg.nb, bg.bmean, bins.bin FROM g JOIN bg USING (feature), range(0, 12) bins(bin)), "
        f"psi AS (SELECT {k}, sum((greatest(coalesce(wb.wc, 0) / grid.n, 1e-6) - greatest(coalesce(bb.bc, 0) / grid.nb, 1e-6)) "
        "* ln(greatest(coalesce(wb.wc, 0) / grid.n, 1e-6) / greatest(coalesce(bb.bc, 0) / grid.nb, 1e-6))) AS psi "
        "FROM grid LEFT JOIN wb USING (granularity, window_start, model_id, feature, bin) LEFT JOIN bb USING (feature, bin) GROUP BY ALL) "
        f"SELECT {k}, g.n, g.wmean - bg.bmean AS mean_diff, psi.psi, ks.ks FROM g JOIN bg USING (feature) JOIN psi USING ({k}) JOIN ks USING ({k})"
    )


# Reference SQL: positive-rate drift and feature drift per window.
PREDICTION_DRIFT_SQL = _prediction_drift_sql()
FEATURE_DRIFT_SQL = _feature_drift_sql()
