"""Prediction-request jobs: rule-based, model-served, and streaming."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelake.operators import predictions as P
from hirelake.plans.hiring import candidates_from
from hirelake.plans.ml import champion
from hirelake.schema import DEFAULT_MODEL_ID
from hirelake.session import reliable_checkpoint, shared_path
from hirelake.sources.inputs import read_input
from hirelake.sources.sinks import append_partitioned


def prepared_requests(spark: SparkSession, base_dir: str, requests: DataFrame | None = None) -> DataFrame:
    reqs = requests if requests is not None else read_input(spark, base_dir, "prediction_requests")
    return P.apply_overrides(reqs, candidates_from(spark, base_dir))


def rule_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.rule_recommendations(prepared_requests(spark, base_dir)).drop("probability")


def score_prediction_requests(
    spark: SparkSession, base_dir: str, use_model: bool = True, log_path: str | None = None
) -> DataFrame:
    """Serve every request with the champion model (the rule without one)
    and append the answered ones to the inference log, partitioned by date."""
    prepared = reliable_checkpoint(prepared_requests(spark, base_dir))
    model = champion(spark, base_dir) if use_model else None
    answered = reliable_checkpoint(P.model_recommendations(prepared, model))
    log = P.inference_log_rows(answered, prepared, DEFAULT_MODEL_ID)
    append_partitioned(log, log_path or shared_path(spark, "logs", "inference_log"), "request_date")
    return answered
