"""Cells exported from the older key-value store: versions, decoding and import.

A cell is ``(row_key, family, qualifier, version, value)``. Image records hold
UTF-8 metadata cells; score records hold UTF-8 probe and gallery ids and a
4-byte big-endian score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from whorl.functions.columns import int_be_decode, int_be_encode, is_utf8, report_line, utf8_text

SCORE_FAMILY = "Bozorth3"
IMAGE_FAMILY = "Image"


def decode_cells(cells: DataFrame) -> DataFrame:
    """The latest version of each cell and how many distinct versions it has.

    Exported-twice cells are identical rows; ``max(struct(version, value))`` picks
    the latest and aggregates map-side, so repeats never cross the network.
    """
    return (cells.groupBy("row_key", "family", "qualifier")
            .agg(F.max(F.struct("version", "value")).alias("_l"),
                 F.countDistinct("version").cast("int").alias("n_versions"))
            .select("row_key", "family", "qualifier", F.col("_l.version").alias("version"),
                    F.col("_l.value").alias("value"), "n_versions"))


def utf8_column(latest: DataFrame) -> DataFrame:
    """Non-score cells decoded as UTF-8 (null when the bytes are not valid UTF-8)."""
    return latest.where(F.col("qualifier") != "score").select(
        "row_key", "family", "qualifier", utf8_text("value").alias("text"), is_utf8("value").alias("valid"))


def int_be_column(latest: DataFrame) -> DataFrame:
    """Score cells decoded as signed 32-bit big-endian integers (null unless 4 bytes)."""
    return latest.where((F.col("family") == SCORE_FAMILY) & (F.col("qualifier") == "score")).select(
        "row_key", int_be_decode("value").alias("score"), F.octet_length("value").cast("int").alias("n_bytes"))


def import_legacy_scores(latest: DataFrame) -> DataFrame:
    """Typed score records: one row per score row_key, pivoted from its cells."""
    cells = latest.where(F.col("family") == SCORE_FAMILY)
    return cells.groupBy("row_key").agg(
        F.max(F.when(F.col("qualifier") == "probeId", utf8_text("value"))).alias("probe_id"),
        F.max(F.when(F.col("qualifier") == "galleryId", utf8_text("value"))).alias("gallery_id"),
        F.max(F.when(F.col("qualifier") == "score", int_be_decode("value"))).alias("score"))


def import_legacy_images(latest: DataFrame) -> DataFrame:
    """Typed image metadata, reconciling the two writers' qualifier spellings.

    'Class'/'class' and 'History'/'history': the later version wins, the
    lower-case spelling on a tie; invalid UTF-8 gives null.
    """
    cells = latest.where(F.col("family") == IMAGE_FAMILY)

    def pick(upper: str, lower: str):
        # Rank by (version, lower-case wins ties) and keep the text of the best.
        cand = F.when(F.col("qualifier").isin(upper, lower),
                      F.struct(F.col("version"), (F.col("qualifier") == lower).alias("_low"),
                               utf8_text("value").alias("_t")))
        return F.max(cand)["_t"]

    return cells.groupBy("row_key").agg(
        F.max(F.when(F.col("qualifier") == "gender", utf8_text("value"))).alias("gender"),
        pick("Class", "class").alias("pattern_class"),
        pick("History", "history").alias("history"),
    ).select(F.col("row_key").alias("image_key"), "gender", "pattern_class", "history")


def top_matches(scores: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest scores overall; ties by probe then gallery, nulls last.

    The ordered limit plans as a per-partition top-k (TakeOrderedAndProject), so
    only ``k`` rows per partition reach the final merge.
    """
    order = [F.col("score").desc(), F.col("probe_id").asc_nulls_last(), F.col("gallery_id").asc_nulls_last()]
    top = scores.where(F.col("score").isNotNull()).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      F.col("probe_id").alias("probe"), F.col("gallery_id").alias("gallery"), "score")


def format_report(top: DataFrame) -> DataFrame:
    """Each top match as one line ``'<probe> -> <gallery>: <score>'``."""
    return top.select("rank", report_line("probe", "gallery", "score").alias("line"))


def encode_cells(scores: DataFrame) -> DataFrame:
    """Typed score rows back to cells: one UTF-8 or big-endian cell per non-null field."""
    cells = scores.select("row_key", F.explode(F.array(
        F.struct(F.lit("probeId").alias("qualifier"), F.encode("probe_id", "UTF-8").alias("value")),
        F.struct(F.lit("galleryId").alias("qualifier"), F.encode("gallery_id", "UTF-8").alias("value")),
        F.struct(F.lit("score").alias("qualifier"), int_be_encode("score").alias("value")),
    )).alias("c"))
    return cells.where(F.col("c.value").isNotNull()).select(
        "row_key", F.lit(SCORE_FAMILY).alias("family"), "c.qualifier", "c.value")


def legacy_rescored(cells: DataFrame) -> DataFrame:
    """Score cells rewritten with a different value: first and last decoded values."""
    scores = cells.where((F.col("family") == SCORE_FAMILY) & (F.col("qualifier") == "score"))
    agg = scores.groupBy("row_key").agg(
        F.countDistinct("version").cast("int").alias("n_versions"),
        F.countDistinct("value").alias("n_values"),
        F.min(F.struct("version", "value")).alias("_first"),
        F.max(F.struct("version", "value")).alias("_last"))
    return agg.where((F.col("n_versions") >= 2) & (F.col("n_values") >= 2)).select(
        "row_key", int_be_decode("_first.value").alias("old_score"),
        int_be_decode("_last.value").alias("new_score"), "n_versions")
