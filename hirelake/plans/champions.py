"""Which hire/no-hire model is served, and when another takes its place."""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from hirelake.operators import ml as ML
from hirelake.plans.ml import evaluate, model_path, models_for, runs_for
from hirelake.session import reliable_checkpoint, written
from hirelake.sources.sinks import qualified
from hirelake.sources.tables import overwrite_table, table_exists

SERVED_TABLE = "served_models"
CONTESTS_TABLE = "champion_contests"
SERVED = "served"


def _last_served(spark: SparkSession, database: str | None) -> Row:
    return spark.table(qualified(SERVED_TABLE, database)).orderBy(F.col("place").desc()).first()


def served_model(spark: SparkSession, database: str | None = None, steps_back: int = 0) -> PipelineModel:
    """The served model, or the one that was served so many replacements ago."""
    history = spark.table(qualified(SERVED_TABLE, database)).orderBy(F.col("place").desc())
    return PipelineModel.load(history.offset(steps_back).first()["path"])


def serve(spark: SparkSession, key: str, name: str, database: str | None = None) -> None:
    """Serve a saved model from now on. Serving the served one changes nothing."""
    path = model_path(spark, key, name)
    row = spark.createDataFrame([(0, name, path)], "place long, model_name string, path string")
    if table_exists(spark, SERVED_TABLE, database):
        last = _last_served(spark, database)
        if last["path"] == path:
            return
        row = spark.table(qualified(SERVED_TABLE, database)).union(row.withColumn("place", F.lit(last["place"] + 1)))
    overwrite_table(row, SERVED_TABLE, database)


def train_and_serve(spark: SparkSession, candidates: DataFrame, database: str | None = None) -> DataFrame:
    """Fit the three models on decided candidates and serve the best; return
    the metrics of all three."""
    split = reliable_checkpoint(ML.stratified_split(ML.training_rows(candidates)))
    runs, _, key = runs_for(split)
    runs = written(runs, "model_runs")
    serve(spark, key, runs.filter("is_champion").first()["model_name"], database)
    return runs


def retrain_champion(
    spark: SparkSession, earlier: DataFrame, new: DataFrame, database: str | None = None, run_id: str | None = None
) -> DataFrame:
    """Fit the models anew after new decisions, and replace the served one only
    by a model that beats it on decisions that neither has seen.

    earlier and new are silver candidates; the served model must have been
    fitted on earlier ones alone. A stratified 30% of the new decisions is held
    out; the models are fitted on all others. The highest ROC AUC wins, the
    served model in a tie and where there is none. Every contest's figures
    stay in a table, and replaced models stay loadable. Repeating a run_id
    gives that contest's figures again.
    """
    run_id = run_id or uuid.uuid4().hex
    past = None
    if table_exists(spark, CONTESTS_TABLE, database):
        past = spark.table(qualified(CONTESTS_TABLE, database))
        if not past.filter(F.col("run_id") == run_id).isEmpty():
            return _settled(spark, past, run_id, database)
    held = ML.stratified_split(ML.training_rows(new))
    split = reliable_checkpoint(ML.training_rows(earlier).withColumn("split", F.lit("train")).unionByName(held))
    test = split.filter("split = 'test'")
    models, key = models_for(split)
    figures = None
    for name, model in {SERVED: served_model(spark, database), **models}.items():
        one = evaluate(model, test).select(F.lit(name).alias("contender"), F.col("n").alias("n_test"), "accuracy", "roc_auc", "f1")
        figures = one if figures is None else figures.union(one)
    order = [F.col("roc_auc").desc_nulls_last(), (F.col("contender") != SERVED), "contender"]
    # Four rows. Without a figure for the served model, it stays.
    unknown = F.max(F.expr(f"contender = '{SERVED}' AND roc_auc IS NULL")).over(Window.partitionBy())
    best = F.row_number().over(Window.orderBy(*order)) == 1
    champion = F.when(unknown, F.col("contender") == SERVED).otherwise(best)
    at = F.lit(_last_served(spark, database)["place"])
    contest = figures.withColumns({"is_champion": champion, "run_id": F.lit(run_id), "data_key": F.lit(key), "served_place": at})
    contests = spark.table(overwrite_table(contest if past is None else past.unionByName(contest), CONTESTS_TABLE, database))
    return _settled(spark, contests, run_id, database)


def _settled(spark: SparkSession, contests: DataFrame, run_id: str, database: str | None) -> DataFrame:
    """Return the figures of a contest, and serve its winner unless that was done
    or another model has been served since."""
    own = contests.filter(F.col("run_id") == run_id)
    winner = own.filter("is_champion").first()
    if winner["contender"] != SERVED and winner["served_place"] == _last_served(spark, database)["place"]:
        serve(spark, winner["data_key"], winner["contender"], database)
    return own.select("contender", "n_test", "accuracy", "roc_auc", "f1", "is_champion")
