"""Jobs that measure extraction: scan quality per image, and accuracy on prints marked by examiners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whorl.operators import extraction_checks as checks
from whorl.operators.classes import class_metrics
from whorl.plans.common import log, output_dir, write_observed
from whorl.plans.extraction import run_extraction
from whorl.sources.tables import read_table, replace_table, table_path


def extraction_quality(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Share of print blocks at each quality level and minutia count per loaded image, to find scans worth recapturing."""
    return checks.extraction_quality(run_extraction(spark, root, out))


def extraction_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """How many of the examiners' marks the builtin extractor finds, and how many of its own minutiae are marked."""
    return checks.extraction_accuracy(read_table(spark, root, "study_prints"))


def pattern_class_accuracy(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Predict every classified print by a model trained on other fingers only.

    Writes predictions to ``<out>/class_predictions`` and the accuracy, overall and per
    class, to ``<out>/class_accuracy``; returns the predictions.
    """
    out = output_dir(spark, out, "pattern_class_accuracy")
    flows = replace_table(checks.labelled_flows(read_table(spark, root, "study_prints")), table_path(out, "study_flows"))
    predictions, counts = write_observed(checks.cross_validate(flows), table_path(out, "class_predictions"), {
        "tested": F.count("predicted"), "correct": F.count(F.when(F.col("label") == F.col("predicted"), 1))})
    tested = predictions.where(F.col("predicted").isNotNull()).select(
        F.col("label").alias("pattern_class"), F.col("predicted").alias("predicted_class"))
    replace_table(class_metrics(tested), table_path(out, "class_accuracy"))
    log.info("pattern_class_accuracy: %s, per class at %s", counts, table_path(out, "class_accuracy"))
    return predictions
