"""Explicit schemas and readers for the intake tables.

Every read names its schema, so nothing is inferred and a changed file layout
fails loudly instead of silently changing types.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("manifest", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

IMAGE_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modified", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

SIDECAR_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modified", T.TimestampType()),
    T.StructField("text", T.StringType()),
])

TEMPLATES = T.StructType([
    T.StructField("template_id", T.LongType()),
    T.StructField("subject_id", T.LongType()),
    T.StructField("finger", T.IntegerType()),
    T.StructField("impression", T.IntegerType()),
    T.StructField("site", T.StringType()),
    T.StructField("capture", T.StringType()),
    T.StructField("extractor", T.StringType()),
    T.StructField("extracted_at", T.TimestampType()),
    T.StructField("xyt", T.StringType()),
])

VERIFY_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("station", T.StringType()),
    T.StructField("probe_template_id", T.LongType()),
    T.StructField("gallery_template_id", T.LongType()),
    T.StructField("purpose", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

LEGACY_CELLS = T.StructType([
    T.StructField("row_key", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("version", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])

# Prints that examiners classified and marked by hand, to measure extraction with.
STUDY_PRINTS = T.StructType([
    T.StructField("print_id", T.LongType()),
    T.StructField("finger_id", T.LongType()),
    T.StructField("impression", T.IntegerType()),
    T.StructField("pattern_class", T.StringType()),
    T.StructField("marks", T.ArrayType(T.StructType([
        T.StructField("x", T.IntegerType()), T.StructField("y", T.IntegerType())]))),
    T.StructField("content", T.BinaryType()),
])

STATIONS = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("site", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("opened_at", T.TimestampType()),
    T.StructField("closed_at", T.TimestampType()),
])

# Output tables written by the jobs.
IMAGES = T.StructType([
    T.StructField("image_id", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("pattern_class", T.StringType()),
    T.StructField("history", T.StringType()),
    T.StructField("png", T.BinaryType()),
    T.StructField("png_checksum", T.StringType()),
])

GROUPS = T.StructType([
    T.StructField("group_name", T.StringType()),
    T.StructField("template_id", T.LongType()),
])

SCORES = T.StructType([
    T.StructField("probe_id", T.LongType()),
    T.StructField("gallery_id", T.LongType()),
    T.StructField("score", T.IntegerType()),
])

SCHEMAS = {
    "manifest_lines": MANIFEST_LINES,
    "image_files": IMAGE_FILES,
    "sidecar_files": SIDECAR_FILES,
    "templates": TEMPLATES,
    "verify_requests": VERIFY_REQUESTS,
    "legacy_cells": LEGACY_CELLS,
    "stations": STATIONS,
    "study_prints": STUDY_PRINTS,
    "images": IMAGES,
    "groups": GROUPS,
    "scores": SCORES,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: a ``.parquet`` file or folder."""
    return os.path.join(root, f"{name}.parquet") if not root.endswith(".parquet") else root


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored under ``root`` with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return a reader of the new table.

    Reading the written table back cuts the lineage, so later stages start from
    stored files and a lost executor never forces the whole job to rerun.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_table(df: DataFrame, path: str) -> DataFrame:
    """Add ``df``'s rows to the table at ``path`` (created when absent); return a reader of it."""
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly distributed) file system."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath)


DELIVERY_COLUMN = "_delivery"


def merge_latest(updates: DataFrame, path: str, key: str | list[str], order: str, columns: list[str],
                 delivery: str | int | None = None) -> DataFrame:
    """Upsert ``updates`` into the table at ``path``: per ``key``, greatest ``order`` wins.

    A delivery is only ever added, as a folder of its own, and ``read_latest`` picks
    the winners. Cost follows the delivery, not the table, and a crash can't touch rows
    written earlier. A stream names each batch by its id: a replayed batch replaces
    its own folder. Without a name a delivery gets a new one.
    """
    name = uuid.uuid4().hex if delivery is None else str(delivery)
    updates.select(*columns).write.mode("overwrite").parquet(f"{path}/{DELIVERY_COLUMN}={name}")
    return read_latest(updates.sparkSession, path, key, order, columns)


def read_latest(spark: SparkSession, path: str, key: str | list[str], order: str, columns: list[str]) -> DataFrame:
    """The current rows of a table that ``merge_latest`` writes."""
    from whorl.operators.templates import latest_by_key

    keys = [key] if isinstance(key, str) else list(key)
    return latest_by_key(spark.read.parquet(path), keys, order, columns).select(*columns)


def compact_latest(spark: SparkSession, path: str, target: str, key: str | list[str], order: str,
                   columns: list[str]) -> DataFrame:
    """Write the current rows of ``path`` to the new table ``target`` as one delivery, when many have piled up."""
    return merge_latest(read_latest(spark, path, key, order, columns), target, key, order, columns, "compacted")
