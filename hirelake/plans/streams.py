"""Streaming jobs over the landed tables, drained with availableNow."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from hirelake.plans.hiring import candidates_from
from hirelake.plans.ml import champion
from hirelake.session import shared_path, written
from hirelake.streaming import jobs as S


def _paths(spark: SparkSession, name: str, run_id: str | None) -> tuple[str, str]:
    root = shared_path(spark, "streams", name, run_id or uuid.uuid4().hex)
    return f"{root}/out", f"{root}/checkpoint"


def stream_dedup_inference_log(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    out, ckpt = _paths(spark, "dedup_inference_log", run_id)
    S.dedup_inference_log(S.read_stream(spark, base_dir, "inference_log"), out, ckpt)
    return spark.read.parquet(out).select(
        "request_id", "timestamp_ms", "request_date", "status_code", "execution_ms", "model_id", "candidate_id", "request", "response"
    )


def stream_inference_windows(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    out, ckpt = _paths(spark, "inference_windows", run_id)
    S.inference_windows(S.read_stream(spark, base_dir, "inference_log"), out, ckpt)
    return S.latest_windows(spark, out)


def stream_prediction_scoring(spark: SparkSession, base_dir: str, run_id: str | None = None, use_model: bool = True) -> DataFrame:
    out, ckpt = _paths(spark, "prediction_scoring", run_id)
    model = champion(spark, base_dir) if use_model else None
    S.score_requests(
        S.read_stream(spark, base_dir, "prediction_requests"),
        written(candidates_from(spark, base_dir), "candidates"),
        model,
        out,
        out.rsplit("/", 1)[0] + "/inference_log",
        ckpt,
    )
    return spark.read.parquet(out).drop("batch").select(
        "request_id", "candidate_id", "name", "job_id", "missing_features", "composite_score", "prediction",
        "probability", "verdict", "past_outcome", "source",
    )
