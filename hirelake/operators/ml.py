"""Hire/no-hire models with Spark ML: training rows, an exact stratified
split, standardization, three classifiers, exact metrics and scoring.

Nothing is collected to the driver: the split and the ROC AUC use per-
bucket counts with cumulative offsets (a table of bucket counts), so no
window ever holds a whole class in one task.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.operators.ranking import running_total
from hirelake.schema import FEATURES

SPLIT_BUCKETS = 1024
# Scores are 0-100 with some out-of-range values; enough bins to split at
# every integer value.
MAX_BINS = 256
MODEL_NAMES = ("logistic_regression", "random_forest", "gradient_boosting")


def training_rows(candidates: DataFrame) -> DataFrame:
    """Decided, interviewed candidates with all 8 features: features as
    DOUBLE, label = hired."""
    need = ["interview_score", "skills_match_score", "culture_fit", "hired"]
    rows = candidates.dropna(subset=need).dropna(subset=FEATURES)
    return rows.select("candidate_id", *[F.col(f).cast("double").alias(f) for f in FEATURES], F.col("hired").cast("int").alias("label"))


def stratified_split(df: DataFrame, test: float = 0.3, seed: int = 42, label: str = "label", key: str = "candidate_id") -> DataFrame:
    """Add split = 'train' or 'test': per class, the first round(test * n_c)
    rows by a seeded hash of the key go to test.

    Rows are ordered by (hash bucket, hash, key). Bucket counts per class
    give each bucket's offset; rows are ranked only inside their bucket, so
    the work spreads over classes x buckets. The result depends only on the
    keys and the seed, not on partitioning.
    """
    h = F.xxhash64(F.lit(seed), F.col(key))
    tagged = df.withColumn("_h", h).withColumn("_b", F.pmod(F.col("_h"), F.lit(SPLIT_BUCKETS)))
    counts = tagged.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_n"))
    per_class = Window.partitionBy(label)
    offsets = counts.select(
        label,
        "_b",
        (F.sum("_n").over(per_class.orderBy("_b")) - F.col("_n")).alias("_off"),
        F.round(F.sum("_n").over(per_class) * F.lit(test)).cast("long").alias("_cut"),
    )
    pos = F.row_number().over(Window.partitionBy(label, "_b").orderBy("_h", key))
    ranked = tagged.join(F.broadcast(offsets), [label, "_b"]).withColumn("_pos", F.col("_off") + pos)
    split = F.when(F.col("_pos") <= F.col("_cut"), F.lit("test")).otherwise(F.lit("train"))
    return ranked.withColumn("split", split).drop("_h", "_b", "_off", "_cut", "_pos")


def standardize(fit: DataFrame, df: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """(x - mean) / sd with the fitting set's mean and population deviation;
    a zero deviation divides by 1. The statistics are one broadcast row."""
    stats = fit.agg(*[F.avg(f).alias(f"_m_{f}") for f in features], *[F.stddev_pop(f).alias(f"_s_{f}") for f in features])
    j = df.withColumn("_k", F.lit(1)).join(F.broadcast(stats.withColumn("_k", F.lit(1))), "_k")
    z = {
        f: ((F.col(f) - F.col(f"_m_{f}")) / F.when(F.col(f"_s_{f}") == 0, F.lit(1.0)).otherwise(F.col(f"_s_{f}"))).alias(f)
        for f in features
    }
    return j.select([z.get(c, F.col(c)) for c in df.columns])


def _assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=FEATURES, outputCol="features")


def standardization_stage(train: DataFrame, features: list[str] = FEATURES) -> SQLTransformer:
    """A pipeline stage that standardizes the features in place with the
    training part's mean and population deviation (0 divides by 1).

    The statistics are one aggregate row; baking them into the stage's SQL
    saves them with the fitted model.
    """
    row = train.agg(*[F.avg(f).alias(f"m{i}") for i, f in enumerate(features)],
                    *[F.stddev_pop(f).alias(f"s{i}") for i, f in enumerate(features)]).first()
    exprs = []
    for i, f in enumerate(features):
        m = float(row[f"m{i}"] or 0.0)
        sd = float(row[f"s{i}"] or 0.0) or 1.0
        exprs.append(f"({f} - ({m!r})) / ({sd!r}) AS {f}")
    others = "* EXCEPT (" + ", ".join(features) + ")"
    return SQLTransformer(statement=f"SELECT {others}, {', '.join(exprs)} FROM __THIS__")


def logistic_pipeline(train: DataFrame, n_train: int, max_iter: int = 200) -> Pipeline:
    """L2 logistic regression with inverse strength C = 1 on the summed log
    loss (Spark's mean-loss objective with regParam = 1 / (C * n)), on
    features standardized by the training mean and population deviation."""
    return Pipeline(
        stages=[
            standardization_stage(train),
            _assembler(),
            LogisticRegression(
                featuresCol="features", labelCol="label", maxIter=max_iter, regParam=1.0 / max(n_train, 1),
                elasticNetParam=0.0, standardization=False, fitIntercept=True, tol=1e-8,
            ),
        ]
    )


def forest_pipeline(seed: int = 42) -> Pipeline:
    return Pipeline(
        stages=[
            _assembler(),
            RandomForestClassifier(
                featuresCol="features", labelCol="label", weightCol="class_weight", numTrees=100, maxDepth=5,
                seed=seed, maxBins=MAX_BINS, featureSubsetStrategy="sqrt",
            ),
        ]
    )


def boosted_pipeline(seed: int = 42) -> Pipeline:
    return Pipeline(
        stages=[
            _assembler(),
            GBTClassifier(
                featuresCol="features", labelCol="label", maxIter=100, stepSize=0.1, maxDepth=3, seed=seed,
                maxBins=MAX_BINS, lossType="logistic",
            ),
        ]
    )


def with_class_weights(train: DataFrame) -> DataFrame:
    """class_weight = n / (2 * n_class), so both classes weigh the same."""
    counts = train.groupBy("label").agg(F.count(F.lit(1)).alias("_nc"))
    total = F.sum("_nc").over(Window.partitionBy())
    weights = counts.select("label", (total / (2 * F.col("_nc"))).alias("class_weight"))
    return train.join(F.broadcast(weights), "label")


def scored(model: PipelineModel, df: DataFrame) -> DataFrame:
    """prediction (0/1 INT) and class-1 probability for each row."""
    out = model.transform(df)
    return out.withColumn("prediction", F.col("prediction").cast("int")).withColumn(
        "probability", vector_to_array("probability")[1]
    )


def exact_auc(scores: DataFrame, score: str = "probability", label: str = "label") -> DataFrame:
    """ROC AUC as the chance that a random positive outscores a random
    negative, ties counting one half, exactly: one row with auc (NULL when
    a class is absent).

    Counts of positives and negatives per distinct score get a distributed
    running count of negatives (range partitions plus per-partition
    offsets), so no window gathers all scores into one task.
    """
    per_score = scores.groupBy(score).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) == 0).alias("_neg")
    )
    below = running_total(per_score.withColumn("_all", F.lit(0)), ["_all"], score, "_neg", "_cum_neg")
    contrib = below.agg(
        F.sum(F.col("_pos") * (F.col("_cum_neg") - F.col("_neg") * 0.5)).alias("_u"),
        F.sum("_pos").alias("_p"),
        F.sum("_neg").alias("_n"),
    )
    return contrib.select(F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_u") / (F.col("_p") * F.col("_n"))).alias("roc_auc"))


def classifier_metrics(scores: DataFrame, label: str = "label", prediction: str = "prediction", probability: str = "probability") -> DataFrame:
    """n, confusion counts (1 positive), accuracy, class-1 F1 (0 when
    undefined) and exact ROC AUC in one row."""
    p, y = F.col(prediction), F.col(label)
    counts = scores.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((p == 1) & (y == 1)).alias("tp"),
        F.count_if((p == 1) & (y == 0)).alias("fp"),
        F.count_if((p == 0) & (y == 0)).alias("tn"),
        F.count_if((p == 0) & (y == 1)).alias("fn"),
    )
    auc = exact_auc(scores.select(F.col(probability).alias("probability"), F.col(label).alias("label")))
    f1_den = 2 * F.col("tp") + F.col("fp") + F.col("fn")
    return (
        counts.withColumn("_k", F.lit(1))
        .join(auc.withColumn("_k", F.lit(1)), "_k")
        .select(
            "n", "tp", "fp", "tn", "fn",
            F.when(F.col("n") > 0, (F.col("tp") + F.col("tn")) / F.col("n")).alias("accuracy"),
            F.when(F.col("n") == 0, F.lit(None).cast("double"))
            .when(f1_den == 0, F.lit(0.0))
            .otherwise(2 * F.col("tp") / f1_den)
            .alias("f1"),
            "roc_auc",
        )
    )


def _gold_sql() -> str:
    from hirelake.operators.gold import GOLD_SQL

    return GOLD_SQL


# Reference SQL: metrics of the 75-point rule, with ROC AUC from pairwise
# comparisons of per-score counts.
CLASSIFIER_METRICS_SQL = (
    f"WITH s AS (SELECT total_score / 100 AS p, CAST(total_score >= 75 AS INTEGER) AS pred, hired AS y FROM ({_gold_sql()}) "
    "WHERE total_score IS NOT NULL AND hired IS NOT NULL), "
    "c AS (SELECT p, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg FROM s GROUP BY p), "
    "u AS (SELECT sum(a.pos * b.neg * CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0 END) AS u FROM c a, c b), "
    "m AS (SELECT count(*) AS n, count(*) FILTER (WHERE pred = 1 AND y = 1) AS tp, count(*) FILTER (WHERE pred = 1 AND y = 0) AS fp, "
    "count(*) FILTER (WHERE pred = 0 AND y = 0) AS tn, count(*) FILTER (WHERE pred = 0 AND y = 1) AS fn FROM s) "
    "SELECT n, tp, fp, tn, fn, (tp + tn) / nullif(n, 0) AS accuracy, "
    "CASE WHEN n = 0 THEN NULL WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1, "
    "CASE WHEN (tp + fn) > 0 AND (fp + tn) > 0 THEN (SELECT u FROM u) / ((tp + fn) * (fp + tn)) END AS roc_auc FROM m"
)
