"""The builtin extractor as a Spark operator, and flow features for classification.

Images are spread over tasks by a hash of their id and handed to NumPy one
Arrow batch at a time (``mapInPandas``); each image gives one row. An image
that cannot be read gives a row with its ``error`` and null outputs, so one
bad file never fails the job (``on_error="raise"`` fails it instead).
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from whorl.functions import ridges

# Task code of these modules travels with each job (pickled by value), so
# executors need no installed copy of the library to run it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(ridges)

# Name of the builtin extractor, recorded on every feature row.
BUILTIN_EXTRACTOR = "whorl-ridge-1"
# Images per task: about 20 ms of work each, so a task runs for under a minute.
IMAGES_PER_TASK = 2000

FEATURE_OUTPUTS = ("brw", "dm", "hcm", "lcm", "lfm", "min", "qm", "xyt")
EXTRACTED_SCHEMA = ("image_id string, brw binary, dm string, hcm string, lcm string, lfm string, "
                    "min string, qm string, xyt string, error string")
FEATURE_COLUMNS = ["feature_id", "image_id", "extractor", *FEATURE_OUTPUTS, "error"]


def spread_images(images: DataFrame, n_images: int | None = None) -> DataFrame:
    """Hash-spread images over enough tasks that each holds about IMAGES_PER_TASK.

    The count comes from the caller when known (a written table's row count is
    read from file footers); otherwise the session's shuffle partitions are used.
    """
    spark = images.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if n_images is not None:
        n = max(n, math.ceil(n_images / IMAGES_PER_TASK))
    return images.repartition(n, F.xxhash64("image_id"))


def extract_builtin(images: DataFrame, on_error: str = "record") -> DataFrame:
    """One feature row per image of ``images`` (image_id, png) by the builtin extractor."""
    if on_error not in ("record", "raise"):
        raise ValueError("on_error must be 'record' or 'raise'")
    names = [c.split()[0] for c in EXTRACTED_SCHEMA.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for image_id, png in zip(batch["image_id"], batch["png"]):
                try:
                    row = {"image_id": image_id, **ridges.extract(png), "error": None}
                except ridges.ImageError as ex:
                    if on_error == "raise":
                        raise RuntimeError(f"cannot extract {image_id}: {ex}") from None
                    row = {"image_id": image_id, **dict.fromkeys(FEATURE_OUTPUTS), "error": str(ex)}
                out.append(row)
            yield pd.DataFrame(out, columns=names, dtype=object)

    extracted = images.select("image_id", "png").mapInPandas(run, EXTRACTED_SCHEMA)
    return extracted.select(feature_id(F.col("image_id"), F.lit(BUILTIN_EXTRACTOR)).alias("feature_id"),
                            "image_id", F.lit(BUILTIN_EXTRACTOR).alias("extractor"),
                            *FEATURE_OUTPUTS, "error")


def feature_id(image_id, extractor):
    """Stable id of one image's features from one extractor: re-running gives the same ids."""
    return F.sha2(F.concat_ws("\u0000", image_id, extractor), 256).substr(1, 32)


FLOW_GRID = 4
FLOW_SCHEMA = "image_id string, flow array<double>, error string"


def flow_features(images: DataFrame) -> DataFrame:
    """Per image (image_id, png): the ridge-flow summary used to classify patterns."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for image_id, png in zip(batch["image_id"], batch["png"]):
                try:
                    out.append((image_id, ridges.orientation_features(png, FLOW_GRID), None))
                except ridges.ImageError as ex:
                    out.append((image_id, None, str(ex)))
            yield pd.DataFrame(out, columns=["image_id", "flow", "error"], dtype=object)

    return images.select("image_id", "png").mapInPandas(run, FLOW_SCHEMA)


def mate_ranks(features: DataFrame) -> DataFrame:
    """Each first impression searched against every second impression, by the builtin scorer.

    ``features`` holds image_id, xyt and error (extracted minutiae). Per first
    impression with a scorable mate (the second impression of its card): the
    mate's score, the best score of any other second impression, and the
    mate's rank, 1 + the number of other second impressions scoring at least
    as high. Ties count against the mate, so an all-zero search ranks it last.
    All probe x gallery pairs are scored as one bucketed edge join, as in the
    one-to-many search; pairs without agreements score 0.
    """
    from whorl.operators.intake import card_of
    from whorl.operators.matching import block_votes
    from whorl.operators.templates import with_minutiae

    card, impression = card_of(F.col("image_id"))
    usable = (features.where(F.col("error").isNull() & F.col("xyt").isNotNull())
              .select(F.col("image_id").alias("template_id"), "xyt", card.alias("card"), impression.alias("imp")))
    probes = with_minutiae(usable.where(F.col("imp") == "f"), ["template_id"])
    gallery = with_minutiae(usable.where(F.col("imp") == "s"), ["template_id"])
    votes = block_votes(probes, gallery, [])
    cards = usable.select(F.col("template_id").alias("_id"), "card", "imp")
    mates = (cards.where(F.col("imp") == "f").select(F.col("_id").alias("probe_id"), "card")
             .join(cards.where(F.col("imp") == "s").select(F.col("_id").alias("mate_id"), "card"), "card"))
    mate_scores = (mates.join(votes.select("probe_id", F.col("gallery_id").alias("mate_id"), "score"),
                              ["probe_id", "mate_id"], "left")
                   .withColumn("mate_score", F.coalesce(F.col("score"), F.lit(0)).cast("int")))
    others = (votes.join(mates.select("probe_id", "mate_id"), "probe_id")
              .where(F.col("gallery_id") != F.col("mate_id")))
    at_least = (others.join(mate_scores.select("probe_id", "mate_score"), "probe_id")
                .groupBy("probe_id").agg(
                    F.count(F.when(F.col("score") >= F.col("mate_score"), 1)).alias("_ge"),
                    F.count("*").alias("_voted"),
                    F.max("score").alias("best_other")))
    n_gallery = gallery.agg(F.count("*").alias("_n"))
    ranked = (mate_scores.join(at_least, "probe_id", "left").crossJoin(F.broadcast(n_gallery))
              .na.fill(0, ["_ge", "_voted"]))
    # Other second impressions without any agreeing edge score 0: they tie a mate scoring 0.
    silent = F.col("_n") - 1 - F.col("_voted")
    ties_and_above = F.col("_ge") + F.when(F.col("mate_score") == 0, silent).otherwise(0)
    return ranked.select("probe_id", "mate_id", "mate_score",
                         F.coalesce(F.col("best_other"), F.lit(0)).cast("int").alias("best_other_score"),
                         (ties_and_above + 1).cast("int").alias("rank"))
