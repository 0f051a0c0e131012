"""Score verification requests as they arrive, once per request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whorl.operators.requests import REQUEST_COLUMNS
from whorl.operators.templates import latest_by_key
from whorl.operators.verification import score_requests
from whorl.plans.common import output_dir, templates_current
from whorl.sources.tables import VERIFY_REQUESTS, path_exists, table_path
from whorl.streaming.common import checkpoint_path, file_stream, run_batches

OUTPUT_COLUMNS = ["request_id", "probe_template_id", "gallery_template_id", "score"]


def verify_stream(requests: DataFrame, current: DataFrame, target: str, checkpoint: str,
                  until_done: bool = True):
    """Append one scored row per new request_id to the table at ``target``.

    Each batch keeps its earliest row per request and drops ids already in the
    target, so a retry however late, or a batch replayed after a restart, adds
    nothing. No streaming state grows with the number of requests: the target
    table itself records which requests are done.
    """
    spark = requests.sparkSession

    def sink(batch: DataFrame, batch_id: int) -> None:
        first = latest_by_key(batch.withColumn("_neg", -F.unix_micros("received_at")), "request_id", "_neg",
                              ["request_id", "_neg", *[c for c in REQUEST_COLUMNS if c != "request_id"]])
        fresh = first.select("request_id", "probe_template_id", "gallery_template_id")
        if path_exists(spark, target):
            fresh = fresh.join(spark.read.parquet(target).select("request_id"), "request_id", "left_anti")
        scored = score_requests(fresh, current).select(*OUTPUT_COLUMNS)
        scored.write.mode("append").parquet(target)

    return run_batches(requests, checkpoint, sink, until_done=until_done)


def stream_verify(spark: SparkSession, root: str, out: str | None = None, source: str | None = None,
                  files_per_batch: int | None = None) -> DataFrame:
    """Stream the requests at ``source`` (default the requests table) into
    ``<out>/verify_stream`` and return the scored rows."""
    out = output_dir(spark, out, "stream_verify")
    source = source or table_path(root, "verify_requests")
    target = table_path(out, "verify_stream")
    verify_stream(file_stream(spark, source, VERIFY_REQUESTS, files_per_batch), templates_current(spark, root),
                  target, checkpoint_path(out, "verify"))
    return spark.read.parquet(target).select(*OUTPUT_COLUMNS)
