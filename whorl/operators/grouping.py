"""Probe and gallery groups: repeatable samples, their pairs and lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from whorl.functions.columns import in_sample
from whorl.operators.templates import TEMPLATE_COLUMNS

# Largest group broadcast to every task when pairing; above it Spark pairs the
# two groups by shuffling both.
BROADCAST_GROUP_ROWS = 1_000_000


def check_group_arguments(probe_name: str, probe_fraction: float,
                          gallery_name: str, gallery_fraction: float) -> None:
    """Refuse equal group names and fractions outside [0, 1]."""
    if probe_name == gallery_name:
        raise ValueError(f"probe and gallery groups need different names, both are {probe_name!r}")
    for name, fraction in ((probe_name, probe_fraction), (gallery_name, gallery_fraction)):
        if not 0.0 <= float(fraction) <= 1.0:
            raise ValueError(f"fraction of group {name!r} must lie in [0, 1], got {fraction}")


def sample_group(current: DataFrame, name: str, fraction: float, seed: int) -> DataFrame:
    """Members of group ``name``: eligible templates whose hash falls below ``fraction``."""
    eligible = current.where(F.col("xyt").isNotNull())
    return (eligible.where(in_sample(seed, name, F.col("template_id"), fraction))
            .select(F.lit(name).alias("group_name"), "template_id"))


def make_groups(current: DataFrame, probe_name: str = "probe", probe_fraction: float = 0.001,
                gallery_name: str = "gallery", gallery_fraction: float = 0.01,
                seed: int = 42) -> DataFrame:
    """Two independent repeatable samples of the current templates, as memberships.

    A template may belong to both groups. Both samples scan the templates once
    each and are concatenated without a shuffle.
    """
    check_group_arguments(probe_name, probe_fraction, gallery_name, gallery_fraction)
    return (sample_group(current, probe_name, probe_fraction, seed)
            .unionByName(sample_group(current, gallery_name, gallery_fraction, seed)))


def group_members(groups: DataFrame, name: str) -> DataFrame:
    """Template ids of group ``name``; exact, case-sensitive match."""
    return groups.where(F.col("group_name") == F.lit(name)).select("template_id")


def pair_all(groups: DataFrame, probe_name: str = "probe", gallery_name: str = "gallery",
             broadcast_probes: bool | None = None) -> DataFrame:
    """Every ordered (probe, gallery) pair of the two named groups.

    The output is the product of the two groups by definition. The probe group
    (the small sample) is broadcast when its size is checked below
    ``BROADCAST_GROUP_ROWS``, so the gallery is streamed once without a shuffle.
    """
    probes = group_members(groups, probe_name).select(F.col("template_id").alias("probe_id"))
    gallery = group_members(groups, gallery_name).select(F.col("template_id").alias("gallery_id"))
    if broadcast_probes is None:
        broadcast_probes = probes.count() <= BROADCAST_GROUP_ROWS
    if broadcast_probes:
        probes = F.broadcast(probes)
    return gallery.crossJoin(probes).select("probe_id", "gallery_id")


def with_lineage(groups: DataFrame, current: DataFrame) -> DataFrame:
    """Each membership with its full current template record as a struct."""
    record = current.select("template_id", F.struct(*TEMPLATE_COLUMNS).alias("template"))
    return groups.select("group_name", "template_id").join(record, "template_id").select(
        "group_name", "template_id", "template")


def project_nested(lineage: DataFrame) -> DataFrame:
    """Flat columns pulled out of the nested template record."""
    return lineage.select("group_name", "template_id", F.col("template.subject_id").alias("subject_id"),
                          F.col("template.finger").alias("finger"))


def groups_cte(probe_name: str = "probe", probe_fraction: float = 0.001, gallery_name: str = "gallery",
               gallery_fraction: float = 0.01, seed: int = 42) -> str:
    """Reference SQL (DuckDB) CTE ``groups`` over CTE ``cur``, for the tests."""
    def one(name: str, fraction: float) -> str:
        return (f"SELECT '{name}' AS group_name, template_id FROM cur WHERE xyt IS NOT NULL AND "
                f"('0x' || substr(md5('{seed}:{name}:' || template_id::VARCHAR), 1, 8))::BIGINT "
                f"< {fraction!r} * 4294967296")
    return f"groups AS ({one(probe_name, probe_fraction)} UNION ALL {one(gallery_name, gallery_fraction)})"
