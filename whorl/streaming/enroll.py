"""Upsert template deliveries from a stream into the gallery table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from whorl.operators.templates import TEMPLATE_COLUMNS, current_templates
from whorl.plans.common import output_dir
from whorl.sources.tables import TEMPLATES, merge_latest, read_latest, table_path
from whorl.streaming.common import checkpoint_path, file_stream, run_batches


def enroll_stream(deliveries: DataFrame, gallery: str, checkpoint: str, until_done: bool = True):
    """Merge each batch of deliveries into ``gallery`` by template_id, latest winning.

    A batch is first reduced to its latest version per template and then added
    under its own id. Older versions, repeated rows and replayed
    batches leave the gallery unchanged.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        merge_latest(current_templates(batch), gallery, "template_id", "extracted_at", TEMPLATE_COLUMNS, batch_id)

    return run_batches(deliveries, checkpoint, sink, until_done=until_done, name=None)


def stream_enroll_templates(spark: SparkSession, root: str, out: str | None = None,
                            source: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Stream the template deliveries at ``source`` (default the templates table) into
    ``<out>/gallery`` and return the gallery."""
    out = output_dir(spark, out, "stream_enroll_templates")
    source = source or table_path(root, "templates")
    gallery = table_path(out, "gallery")
    enroll_stream(file_stream(spark, source, TEMPLATES, files_per_batch), gallery,
                  checkpoint_path(out, "enroll"))
    return read_latest(spark, gallery, "template_id", "extracted_at", TEMPLATE_COLUMNS)
