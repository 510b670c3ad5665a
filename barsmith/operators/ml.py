"""Next-bar direction classifier on the label table's features (Spark ML).

A standardised logistic regression and its decision threshold are fitted on
the 'train' split only, and every split is scored. The threshold is the one
with most correct training rows. Its two extremes call all bars up or none, so
on train the model is never worse than the class prior.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions.columns import finite

FEATURES = ("bb_mid_20", "bb_std_20", "bb_dev_20", "atr_14", "vwap_30", "obv",
            "bb_low_20", "bb_high_20")

# Thresholds tried between probabilities 0 and 1.
STEPS = 1000


def best_cut(scored: DataFrame) -> int:
    """The step from which on to predict 1, so that most rows (label, step) are right."""
    rows = scored.groupBy("step").agg(F.count_if(F.col("label") == 1).alias("up"), F.count("*").alias("n")).collect()
    counts = {r["step"]: (r["up"], r["n"] - r["up"]) for r in rows}
    right = sum(up for up, _ in counts.values())  # with everything called up
    best, cut = right, 0
    for step in sorted(counts):
        up, down = counts[step]
        right += down - up
        if right > best:
            best, cut = right, step + 1
    return cut


def usable_rows(labels: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Label rows with finite features, which a model can score."""
    cond = F.lit(True)
    for c in features:
        cond = cond & finite(c)
    return labels.where(cond)


def training_rows(labels: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Label rows usable for training: a known next close and finite features."""
    return usable_rows(labels, features).where(F.col("close_fwd1").isNotNull())


def fit_direction_model(rows: DataFrame, features: Sequence[str] = FEATURES,
                        max_iter: int = 25, reg: float = 0.0) -> PipelineModel:
    """A logistic regression of ``target_up_1``, which standardises the features itself."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(features), outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="target_up_1", maxIter=max_iter,
                           regParam=reg, standardization=True),
    ]).fit(rows)


def score_rows(rows: DataFrame, model_path: str) -> DataFrame:
    """The stored model's probability of a higher next close (``prob_up``) for each row."""
    scored = PipelineModel.load(model_path).transform(rows)
    return scored.select("symbol", "interval_", "timestamp", "split", vector_to_array("probability")[1].alias("prob_up"))


def direction_report(labels: DataFrame, features: Sequence[str] = FEATURES,
                     max_iter: int = 25, reg: float = 0.0) -> DataFrame:
    """Per split: rows, share of up labels and accuracy of the fitted classifier."""
    rows = training_rows(labels, features).withColumn("label", F.col("target_up_1").cast("double"))
    train = rows.where(F.col("split") == "train")
    stats = rows.groupBy("split").agg(F.count(F.lit(1)).alias("n_rows"),
                                      F.avg("label").alias("base_rate"))
    if train.isEmpty():
        return stats.select("split", "n_rows", "base_rate",
                            F.lit(None).cast("double").alias("accuracy"))
    model = fit_direction_model(train, features, max_iter, reg)
    step = F.floor(vector_to_array("probability")[1] * STEPS).cast("int")
    scored = model.transform(rows).select("split", "label", step.alias("step"))
    cut = best_cut(scored.where(F.col("split") == "train"))
    scored = scored.withColumn("prediction", (F.col("step") >= cut).cast("double"))
    acc = scored.groupBy("split").agg(
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"))
    return stats.join(acc, on="split", how="left").select("split", "n_rows", "base_rate", "accuracy")
