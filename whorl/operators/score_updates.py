"""Keep stored match scores up to date without scoring every pair again.

Every stored score names the delivery of each template that it was computed from
(``probe_at``, ``gallery_at``). When templates are delivered, a pair keeps its score if both
deliveries are still the current ones. Only the others are scored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from whorl.operators.grouping import group_members
from whorl.operators.pair_scores import score_all
from whorl.operators.templates import with_minutiae

STORED = ["probe_id", "gallery_id", "score", "probe_at", "gallery_at"]
EMPTY = "probe_id long, gallery_id long, score int, probe_at timestamp, gallery_at timestamp"


def _side(groups: DataFrame, current: DataFrame, group: str, stored: DataFrame, name: str) -> DataFrame:
    """Members of ``group`` with minutiae, delivery time and whether stored scores cover this delivery."""
    members = with_minutiae(current.join(group_members(groups, group), "template_id", "left_semi"), ["template_id", "extracted_at"])
    covered = stored.select(F.col(f"{name}_id").alias("template_id"), F.col(f"{name}_at").alias("extracted_at"), F.lit(True).alias("covered")).distinct()
    return members.join(covered, ["template_id", "extracted_at"], "left").withColumn("covered", F.coalesce("covered", F.lit(False)))


def updated_scores(stored: DataFrame, groups: DataFrame, current: DataFrame, probe_name: str = "probe",
                   gallery_name: str = "gallery") -> DataFrame:
    """All pairs of the two groups with the columns of ``STORED`` and ``change``.

    change: 'kept' for a stored score that still holds, 'rescored' for a pair that was stored
    for other deliveries, 'new' for any other. Pairs of templates that left their group are gone.
    New probes meet the whole gallery, and the other probes only the new part of the gallery.
    """
    probes = _side(groups, current, probe_name, stored, "probe")
    gallery = _side(groups, current, gallery_name, stored, "gallery")
    scored = score_all(probes.where("not covered"), gallery).unionByName(
        score_all(probes.where("covered"), gallery.where("not covered"))).drop("n_agreements")

    at = lambda side, name: side.select(F.col("template_id").alias(f"{name}_id"), F.col("extracted_at").alias(f"{name}_at"))
    kept = (stored.join(at(probes, "probe"), ["probe_id", "probe_at"], "left_semi")
            .join(at(gallery, "gallery"), ["gallery_id", "gallery_at"], "left_semi"))
    before = stored.select("probe_id", "gallery_id", F.lit("rescored").alias("before"))
    changed = (scored.join(at(probes, "probe"), "probe_id").join(at(gallery, "gallery"), "gallery_id")
               .join(before, ["probe_id", "gallery_id"], "left").withColumn("change", F.coalesce("before", F.lit("new"))))
    return kept.select(*STORED, F.lit("kept").alias("change")).unionByName(changed.select(*STORED, "change"))
