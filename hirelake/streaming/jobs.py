"""Structured Streaming jobs over landed tables read as streams.

All jobs keep their progress in a checkpoint folder under the shared
folder and write idempotently: a file sink with its own commit log, or
foreachBatch output keyed by batch id (a replayed batch overwrites its own
folder). Run them with trigger(availableNow=True) to drain what has
landed, or with a processing-time trigger to run continuously.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelake.operators import monitoring as M
from hirelake.operators import predictions as P
from hirelake.schema import DEFAULT_MODEL_ID, FEATURES

ALLOWED_LATENESS = "4 days"


def read_stream(spark: SparkSession, folder: str, table: str, files_per_trigger: int | None = None) -> DataFrame:
    """The landed table `table` in `folder` as a stream of its files.

    A table landed as one file (`<table>.parquet`) is picked out of the
    folder by name; a table landed as a folder of files streams that folder.
    """
    path = f"{folder.rstrip('/')}/{table}.parquet"
    landed = spark.read.parquet(path)
    r = spark.readStream.schema(landed.schema)
    if files_per_trigger:
        r = r.option("maxFilesPerTrigger", files_per_trigger)
    files = landed.inputFiles()
    if files and files[0].endswith(f"/{table}.parquet"):
        return r.option("pathGlobFilter", f"{table}.parquet").parquet(folder)
    return r.parquet(path)


def _run(writer, available_now: bool = True):
    q = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        q.awaitTermination()
    return q


def dedup_inference_log(log: DataFrame, out_path: str, checkpoint: str, available_now: bool = True):
    """Append the log without retried duplicates (same request_id) to a
    Parquet table partitioned by request_date.

    Rows may arrive in any order and however late: every id seen stays in the
    state, with no watermark that would drop old rows. Sessions with very
    many ids should keep the state in the RocksDB provider.
    """
    deduped = log.dropDuplicates(["request_id"])
    w = (
        deduped.writeStream.format("parquet")
        .partitionBy("request_date")
        .option("checkpointLocation", checkpoint)
        .option("path", out_path)
        .outputMode("append")
    )
    return _run(w, available_now)


def inference_windows(log: DataFrame, out_path: str, checkpoint: str, available_now: bool = True):
    """Per-model counts, positive rate and feature means in tumbling daily
    and weekly (from Monday) windows, one streaming query per window size.

    Update mode emits changed windows each batch; the watermark lets the
    state of closed windows go. Each batch's rows land in their own folder.
    """
    flat = M.flatten_inferences(log).withWatermark("timestamp", ALLOWED_LATENESS)
    queries = []
    for gran, (length, offset) in {"day": ("1 day", "0 seconds"), "week": ("1 week", "4 days")}.items():
        agg = flat.groupBy(F.window("timestamp", length, startTime=offset).alias("w"), "model_id").agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg("prediction").alias("positive_rate"),
            *[F.avg(f).alias(f) for f in FEATURES],
        )
        out = agg.select(F.lit(gran).alias("granularity"), F.col("w.start").alias("window_start"), "model_id", "rows", "positive_rate", *FEATURES)

        def write_batch(batch: DataFrame, batch_id: int, gran=gran) -> None:
            batch.write.mode("overwrite").parquet(f"{out_path}/granularity={gran}/batch={batch_id}")

        w = out.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", f"{checkpoint}/{gran}")
        queries.append(_run(w, available_now))
    return queries


def latest_windows(spark: SparkSession, out_path: str) -> DataFrame:
    """The final value of every window: its row from the latest batch."""
    rows = spark.read.parquet(out_path)
    keys = ["granularity", "window_start", "model_id"]
    latest = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("batch").desc()))
    cols = ["granularity", "window_start", "model_id", "rows", "positive_rate", *FEATURES]
    return rows.withColumn("_r", latest).filter("_r = 1").select(*cols)


def score_requests(
    requests: DataFrame,
    candidates: DataFrame,
    model: PipelineModel | None,
    out_path: str,
    log_path: str,
    checkpoint: str,
    model_id: str = DEFAULT_MODEL_ID,
    available_now: bool = True,
):
    """Answer requests as they arrive, once per request_id, with the same
    rules as the batch job; answers and log rows are written per batch."""
    unique = requests.dropDuplicates(["request_id"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        prepared = P.apply_overrides(batch, candidates)
        answered = P.model_recommendations(prepared, model)
        answered.write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")
        answers = batch.sparkSession.read.parquet(f"{out_path}/batch={batch_id}")
        P.inference_log_rows(answers, prepared, model_id).write.mode("overwrite").partitionBy("request_date").parquet(
            f"{log_path}/batch={batch_id}"
        )

    w = unique.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _run(w, available_now)
