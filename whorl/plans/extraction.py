"""Extraction jobs: minutiae and ridge maps of every loaded image, and a
pattern-class model trained on the images' ridge flow.

Both start from a fresh load of the image database (checksum lists, image
files and sidecars), so they see exactly the images the loader accepts.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whorl.operators import classes as cl
from whorl.operators import extraction as ex
from whorl.operators.intake import card_of
from whorl.plans.common import log, output_dir, write_observed
from whorl.plans.intake import load_images
from whorl.sources.tables import table_path

# Rows per Arrow batch handed to the extractor: images are about 15 kB each, so a
# batch stays a few megabytes however large the table.
IMAGE_BATCH_ROWS = 256


@contextmanager
def _arrow_batch_rows(spark: SparkSession, rows: int):
    """Run actions inside the block with at most ``rows`` rows per Arrow batch."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key, None)
    spark.conf.set(key, str(rows))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def _loaded_images(spark: SparkSession, root: str, out: str) -> tuple[DataFrame, int]:
    images = load_images(spark, root, out=out)
    # The written table's row count comes from its file footers.
    return images, images.count()


def run_extraction(spark: SparkSession, root: str, out: str | None = None,
                   on_error: str = "record") -> DataFrame:
    """Load the images and replace ``<out>/features`` with the builtin extractor's output.

    One row per loaded image: eight outputs (``brw`` and the seven texts) or an
    ``error``. Feature ids derive from image id and extractor, so a rerun or a
    retried task writes the same rows. Extracted and failed images are counted
    during the write.
    """
    out = output_dir(spark, out, "run_extraction")
    images, n_images = _loaded_images(spark, root, out)
    features = ex.extract_builtin(ex.spread_images(images.select("image_id", "png"), n_images), on_error)
    with _arrow_batch_rows(spark, IMAGE_BATCH_ROWS):
        stored, counts = write_observed(features, table_path(out, "features"), {
            "extracted": F.count(F.when(F.col("error").isNull(), 1)),
            "failed": F.count(F.col("error")),
            "minutiae": F.sum(F.regexp_count(F.col("xyt"), F.lit("\n"))),
        })
    log.info("run_extraction: %d images, %s", n_images, counts)
    return stored


def pattern_class_model(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Train a random forest that predicts pattern class from ridge flow; report held-out scores.

    Labels are the sidecar classes of the loaded images. Features summarise each
    image's block directions over a 4 x 4 grid of the print, its curvature and
    its core and delta counts. A fifth of the cards (both impressions) is held
    out; the model trains on the rest and is saved to ``<out>/model``; held-out
    predictions go to ``<out>/predictions``. Returns one row per class.
    """
    out = output_dir(spark, out, "pattern_class_model")
    images, n_images = _loaded_images(spark, root, out)
    labelled = images.where(F.col("pattern_class").isin(*cl.PATTERN_CLASSES))
    with _arrow_batch_rows(spark, IMAGE_BATCH_ROWS):
        flows, counts = write_observed(
            ex.flow_features(ex.spread_images(labelled.select("image_id", "png"), n_images)),
            table_path(out, "flow_features"),
            {"featured": F.count("flow"), "unreadable": F.count("error")})
    card, _ = card_of(F.col("image_id"))
    data = (flows.where(F.col("flow").isNotNull())
            .join(labelled.select("image_id", "pattern_class"), "image_id")
            .withColumn("held_out", cl.held_out(card)))
    model, scored = cl.fit_pattern_model(data)
    model.write().overwrite().save(table_path(out, "model"))
    predictions, _ = write_observed(scored, table_path(out, "predictions"), {
        "held_out": F.count("*"),
        "correct": F.count(F.when(F.col("pattern_class") == F.col("predicted_class"), 1))})
    log.info("pattern_class_model: %s, model at %s", counts, table_path(out, "model"))
    return cl.class_metrics(predictions)


def card_mate_rank(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Extract every loaded image, then rank each first impression's own mate among all second impressions.

    The whole flow from files to scores: load, builtin extraction (written to
    ``<out>/features``), then one all-pairs search of first against second
    impressions. Returns one row per first impression whose mate was extracted.
    """
    out = output_dir(spark, out, "card_mate_rank")
    features = run_extraction(spark, root, out=out)
    return ex.mate_ranks(features)


def load_pattern_model(path: str) -> PipelineModel:
    """A model saved by ``pattern_class_model`` (its ``<out>/model`` folder)."""
    return PipelineModel.load(path)
