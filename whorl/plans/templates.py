"""Template jobs: the gallery of current templates, parsing and quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whorl.operators import templates as tp
from whorl.plans.common import output_dir, templates_current, write_observed
from whorl.sources.tables import merge_latest, read_table, table_path


def current_templates(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Upsert every template delivery into ``<out>/gallery``, the latest winning."""
    out = output_dir(spark, out, "current_templates")
    deliveries = tp.current_templates(read_table(spark, root, "templates"))
    return merge_latest(deliveries, table_path(out, "gallery"), "template_id", "extracted_at",
                        tp.TEMPLATE_COLUMNS)


def explode_minutiae(spark: SparkSession, root: str) -> DataFrame:
    """One row per valid minutia of every current template."""
    return tp.explode_minutiae(templates_current(spark, root))


def template_validation(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Line counts and status per template; broken templates go to ``<out>/quarantine``."""
    out = output_dir(spark, out, "template_validation")
    checked = read_table(spark, root, "templates").transform(tp.current_templates)
    status = tp.template_validation(checked)
    stored, _ = write_observed(status, table_path(out, "template_status"), {"templates": F.count("*")})
    quarantine = (checked.join(stored.where(F.col("status").isin(*tp.QUARANTINED_STATUSES)),
                               "template_id", "left_semi"))
    write_observed(quarantine.join(stored.select("template_id", "status"), "template_id"),
                   table_path(out, "quarantine"), {"quarantined": F.count("*")})
    return stored


def minutiae_stats(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean quality and bounding box of each current template's minutiae."""
    return tp.minutiae_stats(templates_current(spark, root))


def best_minutiae(spark: SparkSession, root: str) -> DataFrame:
    """Each current template's 150 best minutiae by quality."""
    return tp.best_minutiae(templates_current(spark, root))


def enrolment_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per subject: templates, fingers, usable templates and enrolment sites."""
    return tp.enrolment_coverage(templates_current(spark, root))
