"""The whole run in one session, and the per-stage counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whorl.operators import grouping, intake as ik
from whorl.plans.common import output_dir, templates_current
from whorl.plans.intake import load_images
from whorl.plans.matching import DEFAULT_GROUPS, match_report, score_groups
from whorl.sources.tables import read_table


def stage_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows each stage produces: entries, stems, images, rejects, templates, groups, pairs.

    Every count is one aggregate over a lazily planned stage; the counts are
    unioned into a single small result computed in one job.
    """
    listed = ik.read_manifest(read_table(spark, root, "manifest_lines"))
    pairs = ik.pair_files(listed)
    candidates = ik.load_candidates(pairs, read_table(spark, root, "image_files"),
                                    read_table(spark, root, "sidecar_files"))
    current = templates_current(spark, root)
    groups = grouping.make_groups(current, **DEFAULT_GROUPS)
    scored = score_groups(groups, current, "probe", "gallery")

    def n(stage: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count("*").alias("n")).select(F.lit(stage).alias("stage"), "n")

    g = groups.groupBy().agg(F.count(F.when(F.col("group_name") == "probe", 1)).alias("p"),
                             F.count(F.when(F.col("group_name") == "gallery", 1)).alias("g"))
    group_rows = g.select(F.explode(F.array(
        F.struct(F.lit("probes").alias("stage"), F.col("p").alias("n")),
        F.struct(F.lit("gallery").alias("stage"), F.col("g").alias("n")),
        F.struct(F.lit("pairs").alias("stage"), (F.col("p") * F.col("g")).alias("n")))).alias("s")
    ).select("s.stage", "s.n")
    parts = [n("entries", listed), n("stems", pairs),
             n("images", candidates.where(F.col("reason").isNull())),
             n("rejects", candidates.where(F.col("reason").isNotNull())),
             n("templates", current), group_rows, n("scored", scored)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("stage", F.col("n").cast("bigint").alias("n"))


def run_pipeline(spark: SparkSession, root: str, out: str | None = None, **group_args) -> DataFrame:
    """Load the images, then draw groups, score all pairs and return the top ten."""
    out = output_dir(spark, out, "run_pipeline")
    load_images(spark, root, out)
    return match_report(spark, root, out, **group_args)
