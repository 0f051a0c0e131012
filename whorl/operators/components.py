"""Connected components of a graph given as links, on DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from whorl.session import work_dir


def _stored(df: DataFrame) -> DataFrame:
    path = work_dir(df.sparkSession, "components")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _towards_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node among them and itself.

    ``larger_only`` moves only neighbours larger than the node; otherwise ``links``
    holds each node with its smaller neighbours and the node moves too.
    """
    smallest = links.groupBy("a").agg(F.min("b").alias("least_b")).select("a", F.least("a", "least_b").alias("to"))
    moved = links.join(smallest, "a")
    if larger_only:
        moved = moved.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("to").alias("b"))
    else:
        moved = moved.select("b", "to").union(smallest.select("a", "to")).toDF("a", "b")
    return moved.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node of its component.

    ``links`` has two columns of one orderable type. Returns (node, component);
    nodes without a link to another node aren't in the result. Links with a null
    end are ignored. Two alternating steps pull each neighbourhood to its smallest
    node until every component is a star. The number of rounds grows with the
    logarithm of the component size, also on long chains, and there is no cap.
    """
    pairs = links.toDF("a", "b").where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    pairs, before = _stored(pairs.distinct()), None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            return pairs.union(pairs.select("b", "b").distinct()).toDF("node", "component")
        before = state
        both = pairs.union(pairs.select("b", "a"))
        pairs = _stored(_towards_smallest(both, larger_only=True))
        pairs = _stored(_towards_smallest(pairs, larger_only=False))
