"""Answering tables of prediction requests: overrides on stored scores,
refusal of incomplete rows, the 75-point rule or a model, and a log entry
for every answered request."""

from __future__ import annotations



from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions.scoring import total_tenths
from hirelake.functions.text import strip_whitespace
from hirelake.operators.joins import join_spread_dimension
from hirelake.operators.ml import scored
from hirelake.schema import FEATURES, RULE_HIRE_THRESHOLD

OUTPUT_COLUMNS = [
    "request_id", "candidate_id", "name", "job_id", "missing_features", "composite_score",
    "prediction", "probability", "verdict", "past_outcome", "source",
]


def apply_overrides(requests: DataFrame, candidates: DataFrame) -> DataFrame:
    """Normalise ids, look up stored scores, let supplied scores win (0
    counts as supplied), and list the features still missing.

    Rows repeated for one request_id are identical copies, so distinct rows
    are the distinct requests.
    """
    req = requests.distinct().withColumn(
        "_cid", F.upper(strip_whitespace(F.col("candidate_id")))
    )
    stored = candidates.select(
        F.col("candidate_id").alias("_sid"),
        "first_name",
        "last_name",
        F.col("job_id").alias("_job"),
        F.col("hired").alias("past_outcome"),
        *[F.col(f).alias(f"_s_{f}") for f in FEATURES],
    )
    j = join_spread_dimension(req, stored, "_cid", "_sid")
    matched = F.col("_sid").isNotNull()
    person = F.trim(F.concat(F.coalesce("first_name", F.lit("")), F.lit(" "), F.coalesce("last_name", F.lit(""))))
    name = F.when(matched & (person != ""), person).otherwise(F.col("_cid"))
    feats = [F.coalesce(F.col(f), F.col(f"_s_{f}")).alias(f) for f in FEATURES]
    out = j.select(
        "request_id",
        F.col("_cid").alias("candidate_id"),
        name.alias("name"),
        F.when(matched, F.col("_job")).otherwise(F.lit("unknown")).alias("job_id"),
        "past_outcome",
        *feats,
    )
    missing = F.filter(F.array(*[F.when(F.col(f).isNull(), F.lit(f)) for f in FEATURES]), lambda x: x.isNotNull())
    return out.withColumn("missing_features", missing)


def _complete() -> Column:
    return F.size("missing_features") == 0


def _verdict(prediction: Column) -> Column:
    return (
        F.when(~_complete(), F.lit("Refused"))
        .when(prediction == 1, F.lit("Recommend Hire"))
        .otherwise(F.lit("Not Recommended"))
    )


def rule_recommendations(prepared: DataFrame, threshold: float = RULE_HIRE_THRESHOLD) -> DataFrame:
    """Recommend when the weighted total, in exact tenths, reaches the threshold."""
    tenths = total_tenths()
    composite = F.when(_complete(), tenths / F.lit(10.0))
    prediction = F.when(_complete(), (tenths >= F.lit(int(round(threshold * 10)))).cast("int"))
    return prepared.select(
        "*", composite.alias("composite_score"), prediction.alias("prediction"), F.lit(None).cast("double").alias("probability")
    ).select(
        "request_id", "candidate_id", "name", "job_id", "missing_features", "composite_score", "prediction",
        "probability", _verdict(F.col("prediction")).alias("verdict"), "past_outcome", F.lit("rule").alias("source"),
    )


def model_recommendations(prepared: DataFrame, model: PipelineModel | None, threshold: float = RULE_HIRE_THRESHOLD) -> DataFrame:
    """The model's prediction and class-1 probability for complete rows;
    refused rows are never sent to the model. Without a model, the rule."""
    if model is None:
        return rule_recommendations(prepared, threshold)
    composite = F.when(_complete(), total_tenths() / F.lit(10.0))
    complete = prepared.filter(_complete())
    features = complete.select("request_id", *[F.col(f).cast("double").alias(f) for f in FEATURES])
    preds = scored(model, features).select("request_id", F.col("prediction").alias("_p"), F.col("probability").alias("_prob"))
    j = prepared.join(preds, "request_id", "left")
    return j.select(
        "request_id", "candidate_id", "name", "job_id", "missing_features", composite.alias("composite_score"),
        F.col("_p").alias("prediction"), F.col("_prob").alias("probability"), _verdict(F.col("_p")).alias("verdict"),
        "past_outcome", F.when(_complete(), F.lit("model")).otherwise(F.lit("rule")).alias("source"),
    )


def inference_log_rows(answered: DataFrame, prepared: DataFrame, model_id: str, at: Column | None = None) -> DataFrame:
    """Log rows for answered (not refused) requests in the served-model log
    shape: request and response JSON, status, time, model and candidate."""
    at = at if at is not None else F.current_timestamp()
    rec = F.struct(*[F.col(f) for f in FEATURES])
    j = answered.filter(F.col("prediction").isNotNull()).select("request_id", "prediction", "probability").join(
        prepared.select("request_id", "candidate_id", *FEATURES), "request_id"
    )
    return j.select(
        F.col("request_id").cast("string").alias("request_id"),
        F.unix_millis(at).alias("timestamp_ms"),
        F.to_date(at).alias("request_date"),
        F.lit(200).alias("status_code"),
        F.lit(0).cast("long").alias("execution_ms"),
        F.lit(model_id).alias("model_id"),
        "candidate_id",
        F.to_json(F.struct(F.array(rec).alias("dataframe_records"))).alias("request"),
        F.to_json(F.struct(F.array(F.col("prediction")).alias("predictions"))).alias("response"),
    )




def _rule_sql() -> str:
    from hirelake.operators.cleaning import SILVER_CANDIDATES_SQL
    from hirelake.schema import SCORE_WEIGHTS_TENTHS

    feats = ", ".join(f"coalesce(r.{f}, s.{f}) AS {f}" for f in FEATURES)
    missing = "list_filter([" + ", ".join(f"CASE WHEN {f} IS NULL THEN '{f}' END" for f in FEATURES) + "], lambda x: x IS NOT NULL)"
    tenths = " + ".join(f"{w} * {f}" for f, w in SCORE_WEIGHTS_TENTHS.items())
    return (
        f"WITH s AS ({SILVER_CANDIDATES_SQL}), r AS (SELECT DISTINCT * FROM prediction_requests), "
        "j AS (SELECT r.request_id, upper(regexp_replace(r.candidate_id, '^\\s+|\\s+$', '', 'g')) AS cid, r.* EXCLUDE (request_id, candidate_id) FROM r), "
        f"m AS (SELECT j.request_id, j.cid, s.candidate_id AS sid, s.first_name, s.last_name, s.job_id AS sjob, s.hired, "
        + ", ".join(f"coalesce(j.{f}, s.{f}) AS {f}" for f in FEATURES)
        + " FROM j LEFT JOIN s ON j.cid = s.candidate_id), "
        f"x AS (SELECT *, {missing} AS missing_features, ({tenths}) AS tenths FROM m) "
        "SELECT request_id, cid AS candidate_id, "
        "CASE WHEN sid IS NOT NULL AND trim(coalesce(first_name, '') || ' ' || coalesce(last_name, '')) <> '' "
        "THEN trim(coalesce(first_name, '') || ' ' || coalesce(last_name, '')) ELSE cid END AS name, "
        "CASE WHEN sid IS NOT NULL THEN sjob ELSE 'unknown' END AS job_id, missing_features, "
        "CASE WHEN len(missing_features) = 0 THEN tenths / 10.0 END AS composite_score, "
        "CASE WHEN len(missing_features) = 0 THEN CAST(tenths >= 750 AS INTEGER) END AS prediction, "
        "CASE WHEN len(missing_features) > 0 THEN 'Refused' WHEN tenths >= 750 THEN 'Recommend Hire' ELSE 'Not Recommended' END AS verdict, "
        "hired AS past_outcome, 'rule' AS source FROM x"
    ).replace(feats, feats)


# Reference SQL: rule-based answers to prediction requests.
RULE_RECOMMENDATIONS_SQL = _rule_sql()
