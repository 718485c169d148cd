"""Session settings and the shared folder that jobs write their state to."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every hirelake session wants: UTC times, adaptive execution
# (runtime re-planning, skew-join splitting, partition coalescing).
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "hirelake", **conf) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**SESSION_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as spark.checkpoint.dir names it.

    The configured path is the same for every application, so state written
    below it (models, stream checkpoints, indexes) is found again after a
    restart. Where the setting is absent, a folder inside the SQL warehouse
    is used, which is shared storage on a cluster too.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_hirelake_state"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, for outputs that must survive executors."""
    return "/".join([shared_root(spark), "hirelake", *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path under the shared folder."""
    return shared_path(spark, *parts, uuid.uuid4().hex)


def reliable_checkpoint(df):
    """Materialize df to the shared checkpoint folder and cut its lineage;
    the rows survive the loss of any executor."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write df once to a new folder under the shared root and read it back.

    Cuts the lineage like a checkpoint, but in Parquet: later reads take only
    the columns they need, know their size, and survive lost executors.
    """
    path = fresh_path(df.sparkSession, "work", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
