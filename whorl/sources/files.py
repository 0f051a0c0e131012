"""Read a folder of scanned cards into the three intake tables.

A card folder holds checksum lists (``*.lst``), image files and one metadata sidecar
(``.txt``) per image, at any depth. Spark's own file sources list such a folder on the driver,
skip empty files and encode odd characters of some names. Here executors list the folders, one
level after the other, and read the files, so every file keeps its exact name and an empty one
its row. Compacting the small files into three Parquet tables once lets every later job scan
columns instead of opening thousands of files again.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whorl.session import work_dir
from whorl.sources.tables import SCHEMAS, replace_table, table_path

# Size of a written file, and the folders that one task lists.
TARGET_BYTES = 128 << 20
FOLDERS_PER_TASK = 50

_LISTED = "path string, is_folder boolean, modified timestamp, length long"


def _children(folder: str):
    """A function for ``mapInArrow`` that lists the folders in column ``path``, relative to ``folder``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        root = root.rstrip("/")
        for batch in batches:
            for path in batch.column("path").to_pylist():
                found = store.get_file_info(fs.FileSelector(f"{root}/{path}".rstrip("/") or "/"))
                yield pa.RecordBatch.from_arrays([
                    pa.array([f.path[len(root):].lstrip("/") for f in found], pa.string()),
                    pa.array([f.type == fs.FileType.Directory for f in found], pa.bool_()),
                    pa.array([f.mtime or datetime.fromtimestamp(0, timezone.utc) for f in found], pa.timestamp("us", "UTC")),
                    pa.array([f.size or 0 for f in found], pa.int64())], ["path", "is_folder", "modified", "length"])
    return run


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every file below ``folder``: path (relative, as it is named), modified, length, kind.

    kind is 'list' for names that end in ``.lst``, 'sidecar' for ``.txt``, else 'image'. Each
    level's folders are listed by executors and stored, so no list passes through the driver.
    """
    store = work_dir(spark, "card-folder")
    folders, depth = spark.createDataFrame([("",)], "path string"), 0
    while True:
        level = f"{store}/level={depth}"
        folders.mapInArrow(_children(folder), _LISTED).write.parquet(level)
        found = spark.read.parquet(level).where("is_folder").select("path")
        n = found.count()
        if not n:
            break
        folders, depth = found.repartition(1 + n // FOLDERS_PER_TASK), depth + 1
    path = F.col("path")
    kind = F.when(path.endswith(".lst"), "list").when(path.endswith(".txt"), "sidecar").otherwise("image")
    return spark.read.parquet(store).where("not is_folder").select("path", "modified", "length", kind.alias("kind"))


def read_files(files: DataFrame, folder: str) -> DataFrame:
    """Add ``content``, the bytes of each file in ``files`` (path, modified, length), dealt into parts of about ``TARGET_BYTES``.

    ``length`` becomes the number of bytes read.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for k, path in enumerate(batch.column("path").to_pylist()):
                with store.open_input_stream(f"{root.rstrip('/')}/{path}", compression=None) as file:
                    content = file.read()
                yield pa.RecordBatch.from_arrays([batch.column("path").slice(k, 1), batch.column("modified").slice(k, 1),
                                                  pa.array([len(content)], pa.int64()), pa.array([content], pa.binary())],
                                                 ["path", "modified", "length", "content"])

    size = files.agg(F.sum("length")).first()[0] or 0
    dealt = files.select("path", "modified").repartition(1 + size // TARGET_BYTES, F.xxhash64("path"))
    return dealt.mapInArrow(read, "path string, modified timestamp, length long, content binary")


def list_lines(lists: DataFrame) -> DataFrame:
    """One row per line of every checksum list (path, content): line_id, manifest, line_no, line.

    Only ``\\n`` ends a line, and the last one may lack it. ``line_id`` is unique within the result.
    """
    text = F.col("content").cast("string")
    whole = F.when(text.endswith("\n"), F.substring(text, F.lit(1), F.char_length(text) - 1)).otherwise(text)
    lines = lists.where("length > 0").select(F.col("path").alias("manifest"), F.posexplode(F.split(whole, "\n")).alias("k", "line"))
    return lines.select(F.monotonically_increasing_id().alias("line_id"), "manifest", (F.col("k") + 1).cast("int").alias("line_no"), "line")


def compact_card_folder(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Write ``manifest_lines``, ``image_files`` and ``sidecar_files`` under ``out``, each as few large files.

    The intake jobs then take ``out`` as their table folder. Returns one row per file: path,
    kind, length, md5 and n_rows, the number of table rows that it gave.
    """
    files = list_files(spark, folder)

    def write(df: DataFrame, name: str) -> DataFrame:
        return replace_table(df.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[name].fields]), table_path(out, name))

    of_kind = lambda kind: read_files(files.where(F.col("kind") == kind), folder)
    images = write(of_kind("image"), "image_files")
    sidecars = write(of_kind("sidecar").withColumn("text", F.col("content").cast("string")), "sidecar_files")
    lists = replace_table(of_kind("list"), f"{work_dir(spark, 'card-lists')}/lists")
    lines = write(list_lines(lists), "manifest_lines")

    report = lambda df, kind, content, n: df.select("path", F.lit(kind).alias("kind"), F.octet_length(content).cast("long").alias("length"),
                                                    F.md5(content).alias("md5"), n.cast("long").alias("n_rows"))
    n_lines = lines.groupBy(F.col("manifest").alias("path")).agg(F.count("*").alias("n"))
    return (report(images, "image", F.col("content"), F.lit(1))
            .unionByName(report(sidecars, "sidecar", F.col("text").cast("binary"), F.lit(1)))
            .unionByName(report(lists.join(n_lines, "path", "left"), "list", F.col("content"), F.coalesce("n", F.lit(0)))))
