"""Tables that are replaced as a whole and stay readable when a write fails.

A table is a folder with one subfolder per version. A writer only adds a version, and Spark
marks it as complete when all of its files are in place. Readers take the newest complete
version, so a failed or running write changes nothing for them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _versions(spark: SparkSession, path: str) -> list[str]:
    """Names of the complete versions of the table at ``path``, oldest first."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not store.exists(folder):
        return []
    done = spark._jvm.org.apache.hadoop.fs.Path
    return sorted(f.getPath().getName() for f in store.listStatus(folder) if store.exists(done(f.getPath(), "_SUCCESS")))


def read_version(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of the table at ``path``."""
    versions = _versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"{path} holds no complete version of a table")
    return spark.read.parquet(f"{path}/{versions[-1]}")


def has_version(spark: SparkSession, path: str) -> bool:
    """Whether the table at ``path`` was ever written to its end."""
    return bool(_versions(spark, path))


def write_version(df: DataFrame, path: str) -> DataFrame:
    """Add ``df`` as the newest version of the table at ``path`` and return a reader of it.

    ``df`` may read the version before. Older versions stay for jobs that still read them.
    """
    versions = _versions(df.sparkSession, path)
    number = int(versions[-1].split("-")[0]) + 1 if versions else 1
    target = f"{path}/{number:010d}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)
