"""Load checksum lists as they arrive into the images table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whorl.operators import intake as ik
from whorl.plans.common import output_dir
from whorl.sources.tables import IMAGES, MANIFEST_LINES, merge_latest, path_exists, read_latest, read_table, table_path
from whorl.streaming.common import checkpoint_path, file_stream, run_batches

IMAGE_COLUMNS = [f.name for f in IMAGES.fields]


def incremental_load(lines: DataFrame, image_files: DataFrame, sidecar_files: DataFrame, seen: str,
                     images: str, checkpoint: str, until_done: bool = True):
    """Keep every line seen, reload the stems each batch touches, upsert changed images.

    A batch's lines are stored in their own partition of ``seen`` (a replayed
    batch overwrites the same partition). The stems the batch names are then
    rebuilt from all lines seen so far, so a stem whose two lines arrive in
    different batches loads once both are present. The images loaded last win.
    """
    spark = lines.sparkSession

    def sink(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(seen))
        touched = ik.pair_files(ik.read_manifest(batch)).select("stem")
        all_lines = spark.read.parquet(seen).drop("batch_id")
        listed = ik.read_manifest(all_lines)
        pairs = ik.pair_files(listed).join(touched, "stem", "left_semi")
        loaded = ik.load_images(ik.load_candidates(pairs, image_files, sidecar_files), image_files)
        merge_latest(loaded.withColumn("loaded_in", F.lit(batch_id)), images, "image_id", "loaded_in",
                     [*IMAGE_COLUMNS, "loaded_in"], batch_id)

    return run_batches(lines, checkpoint, sink, until_done=until_done)


def incremental_load_images(spark: SparkSession, root: str, out: str | None = None, source: str | None = None,
                            files_per_batch: int | None = None) -> DataFrame:
    """Stream the checksum-list lines at ``source`` (default the lines table) into
    ``<out>/images`` and return the images table."""
    out = output_dir(spark, out, "incremental_load_images")
    source = source or table_path(root, "manifest_lines")
    images = table_path(out, "images")
    incremental_load(file_stream(spark, source, MANIFEST_LINES, files_per_batch),
                     read_table(spark, root, "image_files"), read_table(spark, root, "sidecar_files"),
                     table_path(out, "seen_lines"), images, checkpoint_path(out, "intake"))
    if not path_exists(spark, images):
        return spark.createDataFrame([], IMAGES)
    return read_latest(spark, images, "image_id", "loaded_in", [*IMAGE_COLUMNS, "loaded_in"]).select(*IMAGE_COLUMNS)
