"""The daily run: from new source records to tables, profile, resume index,
models, predictions and drift figures."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from hirelake.plans.champions import served_model, train_and_serve
from hirelake.plans.governance import PROFILES, publish_profile
from hirelake.plans.ml import pending_predictions
from hirelake.plans.monitoring import MONITOR_TABLES, refresh_monitor
from hirelake.plans.retrieval import synced_index
from hirelake.plans.tables import refresh_hiring_tables, row_counts
from hirelake.schema import BRONZE_CANDIDATES, BRONZE_JOBS, GOLD_SUMMARY, RESUMES, SILVER_CANDIDATES, SILVER_JOBS
from hirelake.session import shared_path
from hirelake.sources.sinks import qualified
from hirelake.sources.tables import overwrite_table

RESUME_INDEX = "resume_index"
HIRE_MODELS = "hire_models"
PENDING_PREDICTIONS = "pending_predictions"

log = logging.getLogger(__name__)


def daily_hiring_run(
    spark: SparkSession,
    candidates_path: str,
    jobs_path: str,
    resume_texts: DataFrame,
    inference_log: DataFrame,
    database: str | None = None,
    run_id: str | None = None,
    train_model: bool = True,
) -> DataFrame:
    """Refresh all tables from the landed files and return their row counts.

    Each step reads the tables that this run wrote. A step that fails holds
    back only those that need its result; the run then ends with an error that
    names both. Passing the run_id again, from any process, completes it:
    tables that were written are kept. Without train_model, the model served
    last makes the predictions.
    """
    run_id = run_id or uuid.uuid4().hex

    def candidates() -> DataFrame:
        return spark.table(qualified(SILVER_CANDIDATES, database))

    def index() -> None:
        synced = synced_index(candidates(), resume_texts, shared_path(spark, RESUME_INDEX, run_id))
        overwrite_table(synced, RESUME_INDEX, database, run_id)

    def models() -> None:
        if train_model:
            overwrite_table(train_and_serve(spark, candidates(), database), HIRE_MODELS, database, run_id)

    def predictions() -> None:
        found = pending_predictions(served_model(spark, database), candidates())
        overwrite_table(found, PENDING_PREDICTIONS, database, run_id)

    steps = [
        ("tables", [], lambda: refresh_hiring_tables(spark, candidates_path, jobs_path, resume_texts, database, run_id)),
        ("profile", ["tables"], lambda: publish_profile(candidates(), database, run_id)),
        ("index", ["tables"], index),
        ("models", ["tables"], models),
        ("predictions", ["tables", "models"], predictions),
        ("drift", ["tables"], lambda: refresh_monitor(spark, inference_log, candidates(), database)),
    ]
    missing: dict[str, str] = {}
    for name, needs, step in steps:
        held_by = [n for n in needs if n in missing]
        if held_by:
            missing[name] = f"needs {', '.join(held_by)}"
            continue
        try:
            step()
        except Exception as e:
            log.exception("Step %s of run %s failed", name, run_id)
            missing[name] = f"{type(e).__name__}: {str(e)[:500]}"
    if missing:
        reasons = "; ".join(f"{name} ({why})" for name, why in missing.items())
        raise RuntimeError(f"Run {run_id} is incomplete: {reasons}")

    tables = {t: t for t in (BRONZE_CANDIDATES, BRONZE_JOBS, SILVER_CANDIDATES, SILVER_JOBS, GOLD_SUMMARY, RESUMES)}
    tables |= {"column_profile": PROFILES, RESUME_INDEX: RESUME_INDEX, HIRE_MODELS: HIRE_MODELS}
    tables |= {PENDING_PREDICTIONS: PENDING_PREDICTIONS, "drift_metrics": MONITOR_TABLES["feature_drift"]}
    return row_counts(spark, [(label, qualified(t, database)) for label, t in tables.items()])
