"""Helpers shared by the jobs: inputs, output folders and observed writes."""

from __future__ import annotations

import logging
import os

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from whorl.operators.requests import request_dedup
from whorl.operators.templates import current_templates
from whorl.session import work_dir
from whorl.sources.tables import read_table

log = logging.getLogger("whorl")


def output_dir(spark: SparkSession, out: str | None, job: str) -> str:
    """``out`` if given, else a fresh folder for ``job`` under the shared folder."""
    return out if out else work_dir(spark, job)


def templates_current(spark: SparkSession, root: str) -> DataFrame:
    """The current (latest delivered) templates of the ``templates`` table."""
    return current_templates(read_table(spark, root, "templates"))


def requests_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The de-duplicated verification requests."""
    return request_dedup(read_table(spark, root, "verify_requests"))


def write_observed(df: DataFrame, path: str, metrics: dict[str, Column],
                   partition_by: list[str] | None = None) -> tuple[DataFrame, dict]:
    """Overwrite ``path`` with ``df``, counting ``metrics`` during the same pass.

    Returns a reader of the written table (lineage cut at the table) and the
    metric values, which are also logged.
    """
    obs = Observation(os.path.basename(path.rstrip("/")) or "table")
    observed = df.observe(obs, *[c.alias(name) for name, c in metrics.items()])
    writer = observed.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    values = obs.get
    log.info("wrote %s: %s", path, values)
    return df.sparkSession.read.schema(df.schema).parquet(path), values
