"""Model training, evaluation and scoring jobs.

Fitted models are saved under the shared folder, keyed by a fingerprint of
the training rows, so scoring jobs reuse the models trained on the same
data instead of fitting again, and a lost driver can resume from them.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelake.operators import ml as ML
from hirelake.operators.monitoring import flatten_inferences
from hirelake.plans.hiring import candidates_from, gold_from
from hirelake.schema import FEATURES
from hirelake.session import reliable_checkpoint, shared_path
from hirelake.sources.inputs import read_input
from hirelake.sources.tables import overwrite_table

CHAMPION = "champion"


def split_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training rows with their train/test split, lineage cut by a reliable
    checkpoint so the many passes of model fitting read it directly."""
    rows = ML.training_rows(candidates_from(spark, base_dir))
    return reliable_checkpoint(ML.stratified_split(rows, test=0.3, seed=42))


def _fingerprint(split: DataFrame) -> str:
    row = split.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(F.xxhash64(*split.columns) % 1_000_000_007), F.lit(0)).alias("h"),
    ).first()
    return f"n{row['n']}_h{row['h']}"


def model_path(spark: SparkSession, key: str, name: str) -> str:
    return shared_path(spark, "models", key, name)


def _try_load(path: str) -> PipelineModel | None:
    try:
        return PipelineModel.load(path)
    except Exception as e:
        if "does not exist" in str(e):
            return None
        raise


def fitted_models(spark: SparkSession, base_dir: str, names: tuple[str, ...] = tuple(ML.MODEL_NAMES)) -> tuple[dict[str, PipelineModel], DataFrame, str]:
    """The named fitted models for this data, the split rows and the data key."""
    split = split_rows(spark, base_dir)
    models, key = models_for(split, names)
    return models, split, key


def models_for(split: DataFrame, names: tuple[str, ...] = tuple(ML.MODEL_NAMES)) -> tuple[dict[str, PipelineModel], str]:
    """The named models fitted on the rows with split = 'train' (loaded when
    saved before, otherwise fitted and saved), and the key of the data."""
    spark = split.sparkSession
    key = _fingerprint(split)
    train = split.filter(F.col("split") == "train")
    models: dict[str, PipelineModel] = {}
    for name in names:
        path = model_path(spark, key, name)
        m = _try_load(path)
        if m is None:
            if name == "logistic_regression":
                m = ML.logistic_pipeline(train, train.count()).fit(train)
            elif name == "random_forest":
                m = ML.forest_pipeline().fit(ML.with_class_weights(train))
            else:
                m = ML.boosted_pipeline().fit(train)
            m.write().overwrite().save(path)
        models[name] = m
    return models, key


def evaluate(model: PipelineModel, test: DataFrame) -> DataFrame:
    return ML.classifier_metrics(ML.scored(model, test))


def _single(spark, base_dir, name):
    models, split, _ = fitted_models(spark, base_dir, (name,))
    test = split.filter(F.col("split") == "test")
    sizes = split.agg(F.count_if(F.col("split") == "train").alias("n_train"), F.count_if(F.col("split") == "test").alias("n_test"))
    m = evaluate(models[name], test)
    return sizes.withColumn("_k", F.lit(1)).join(m.withColumn("_k", F.lit(1)), "_k").select(
        "n_train", "n_test", "accuracy", "roc_auc", "f1"
    )


def train_logistic(spark: SparkSession, base_dir: str) -> DataFrame:
    return _single(spark, base_dir, "logistic_regression")


def train_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    return _single(spark, base_dir, "random_forest")


def train_boosted(spark: SparkSession, base_dir: str) -> DataFrame:
    return _single(spark, base_dir, "gradient_boosting")


def model_runs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, dict[str, PipelineModel], str]:
    """Hold-out metrics per model with the champion flagged."""
    return runs_for(split_rows(spark, base_dir))


def runs_for(split: DataFrame) -> tuple[DataFrame, dict[str, PipelineModel], str]:
    """Metrics per model on the rows with split = 'test', the champion flagged
    (highest ROC AUC, ties by name); the models; the key of the data."""
    models, key = models_for(split)
    test = split.filter(F.col("split") == "test")
    parts = [evaluate(m, test).select(F.lit(n).alias("model_name"), "accuracy", "roc_auc", "f1") for n, m in models.items()]
    runs = parts[0]
    for p in parts[1:]:
        runs = runs.unionByName(p)
    best = F.row_number().over(Window.orderBy(F.col("roc_auc").desc_nulls_last(), F.col("model_name")))
    return runs.withColumn("is_champion", best == 1), models, key


def champion(spark: SparkSession, base_dir: str) -> PipelineModel:
    """The champion model for this data: the saved one when present,
    otherwise chosen from the three models' hold-out metrics and saved."""
    split = split_rows(spark, base_dir)
    path = model_path(spark, _fingerprint(split), CHAMPION)
    saved = _try_load(path)
    if saved is not None:
        return saved
    runs, models, _ = model_runs(spark, base_dir)
    name = runs.filter("is_champion").select("model_name").first()["model_name"]
    models[name].write().overwrite().save(path)
    return models[name]


def train_hire_models(spark: SparkSession, base_dir: str, database: str | None = None) -> DataFrame:
    """Fit, evaluate and save the three models, save the champion, write a
    run table and the tree models' feature importances."""
    runs, models, key = model_runs(spark, base_dir)
    name = runs.filter("is_champion").select("model_name").first()["model_name"]
    models[name].write().overwrite().save(model_path(spark, key, CHAMPION))
    overwrite_table(importances(spark, models), "feature_importances", database)
    return spark.table(overwrite_table(runs, "model_runs", database))


def importances(spark: SparkSession, models: dict[str, PipelineModel]) -> DataFrame:
    """Impurity-based importance per feature for both tree models, ranked
    within each model (ties by feature order)."""
    rows = []
    for name in ("random_forest", "gradient_boosting"):
        vec = models[name].stages[-1].featureImportances.toArray()
        order = sorted(range(len(FEATURES)), key=lambda i: (-vec[i], i))
        rank = {i: r + 1 for r, i in enumerate(order)}
        rows += [(name, f, float(vec[i]), rank[i]) for i, f in enumerate(FEATURES)]
    return spark.createDataFrame(rows, "model_name string, feature string, importance double, rank int")


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    models, _, _ = fitted_models(spark, base_dir)
    return importances(spark, models)


def stratified_split(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = ML.training_rows(candidates_from(spark, base_dir))
    return ML.stratified_split(rows).select("candidate_id", F.col("label").alias("hired"), "split")


def standardize_features(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = ML.training_rows(candidates_from(spark, base_dir))
    return ML.standardize(rows, rows).select("candidate_id", *FEATURES)


def classifier_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metrics of the 75-point rule on decided, scored gold rows."""
    g = gold_from(spark, base_dir).filter(F.col("total_score").isNotNull() & F.col("hired").isNotNull())
    scored = g.select(
        (F.col("total_score") / 100).alias("probability"),
        (F.col("total_score") >= 75).cast("int").alias("prediction"),
        F.col("hired").alias("label"),
    )
    return ML.classifier_metrics(scored)


def pending_predictions(model: PipelineModel, candidates: DataFrame) -> DataFrame:
    """The model's predictions for complete candidates awaiting a decision."""
    pending = candidates.filter(F.col("hired").isNull()).dropna(subset=FEATURES)
    rows = pending.select("candidate_id", *[F.col(f).cast("double").alias(f) for f in FEATURES])
    return ML.scored(model, rows).select("candidate_id", "prediction", "probability")


def score_pending_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Champion predictions for complete candidates awaiting a decision."""
    return pending_predictions(champion(spark, base_dir), candidates_from(spark, base_dir))


def replay_log_on_champion(spark: SparkSession, base_dir: str, database: str | None = None) -> DataFrame:
    """Score all complete logged requests again with the champion, write its
    verdicts next to the logged ones, and count the differences per model."""
    calls = flatten_inferences(read_input(spark, base_dir, "inference_log")).filter("prediction IN (0, 1)")
    calls = calls.dropna(subset=FEATURES).dropDuplicates(["request_id"])
    rows = calls.select("request_id", "model_id", F.col("prediction").alias("logged"), *FEATURES)
    again = ML.scored(champion(spark, base_dir), rows).select(
        "request_id", "model_id", "logged", F.col("prediction").alias("replayed"), "probability"
    )
    verdicts = spark.table(overwrite_table(again, "replayed_verdicts", database))
    agreeing = F.count_if(F.col("logged") == F.col("replayed"))
    return verdicts.groupBy("model_id").agg(
        F.count("*").alias("n"),
        F.count_if(F.expr("logged = 1")).alias("logged_positive"),
        F.count_if(F.expr("replayed = 1")).alias("champion_positive"),
        F.count_if(F.expr("logged = 1 AND replayed = 0")).alias("hire_to_reject"),
        F.count_if(F.expr("logged = 0 AND replayed = 1")).alias("reject_to_hire"),
        (agreeing / F.count("*")).alias("agreement"),
    )
