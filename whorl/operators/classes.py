"""Pattern-class model: a random forest over the images' ridge-flow features.

Training rows are split by card, not by image, so the two impressions of one
finger never sit on both sides of the split and inflate the held-out score.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PATTERN_CLASSES = ("A", "L", "R", "T", "W")
# Share of cards held out to measure the model, the split's seed and the forest's settings.
HELD_OUT_SHARE = 0.2
SPLIT_SEED = 42
FOREST = dict(numTrees=200, maxDepth=8, seed=42)


def held_out(card: Column) -> Column:
    """True for the held-out cards (a fixed hash of the card), so the split is repeatable."""
    return (F.abs(F.xxhash64(card, F.lit(SPLIT_SEED))) % 1000) < int(HELD_OUT_SHARE * 1000)


def fit_pattern_model(data: DataFrame) -> tuple[PipelineModel, DataFrame]:
    """Train on rows (image_id, pattern_class, flow array<double>, held_out boolean).

    Returns the model and its predictions for the held-out rows
    (image_id, pattern_class, predicted_class).
    """
    rows = data.select("image_id", "pattern_class", array_to_vector("flow").alias("features"), "held_out")
    indexer = StringIndexer(inputCol="pattern_class", outputCol="label", stringOrderType="alphabetAsc")
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", **FOREST)
    model = Pipeline(stages=[indexer, forest]).fit(rows.where(~F.col("held_out")))
    named = IndexToString(inputCol="prediction", outputCol="predicted_class", labels=model.stages[0].labels)
    # Only the forest predicts: held-out rows may have a class that no training row has. The copy
    # leaves out the training summary, whose session can't be sent to tasks after an observed write.
    forest_model = model.stages[1].copy()
    predictions = named.transform(forest_model.transform(rows.where(F.col("held_out"))))
    return model, predictions.select("image_id", "pattern_class", "predicted_class")


def class_metrics(predictions: DataFrame) -> DataFrame:
    """Per class on the held-out images: support, precision, recall, F1, plus overall accuracy.

    Every class that is either true or predicted somewhere gets a row; the
    overall counts are one row, joined to every class row.
    """
    hit = F.col("pattern_class") == F.col("predicted_class")
    classes = (predictions.select(F.col("pattern_class").alias("c"))
               .union(predictions.select(F.col("predicted_class").alias("c"))).distinct())
    truth = predictions.groupBy(F.col("pattern_class").alias("c")).agg(
        F.count("*").alias("support"), F.count(F.when(hit, 1)).alias("correct"))
    predicted = predictions.groupBy(F.col("predicted_class").alias("c")).agg(F.count("*").alias("predicted"))
    total = predictions.agg(F.count("*").alias("n"), F.count(F.when(hit, 1)).alias("ok"))
    m = (classes.join(truth, "c", "left").join(predicted, "c", "left").crossJoin(F.broadcast(total))
         .na.fill(0, ["support", "correct", "predicted"]))
    precision = F.when(F.col("predicted") > 0, F.col("correct") / F.col("predicted"))
    recall = F.when(F.col("support") > 0, F.col("correct") / F.col("support"))
    return m.select(
        F.col("c").alias("pattern_class"), F.col("support").cast("long"), F.col("predicted").cast("long"),
        F.col("correct").cast("long"), precision.alias("precision"), recall.alias("recall"),
        F.when(precision + recall > 0, 2 * precision * recall / (precision + recall)).alias("f1"),
        (F.col("ok") / F.col("n")).alias("accuracy"), F.col("n").cast("long").alias("held_out"))
