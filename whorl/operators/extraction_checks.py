"""How good the builtin extractor and the pattern-class model are, measured on prints that examiners marked."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from whorl.operators import classes as cl
from whorl.operators import extraction as ex
from whorl.operators.templates import minutiae_array

# As in ``extraction``: executors need no installed copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Farthest distance in pixels between a mark and the minutia found for it.
REACH = 8
# Parts of the fingers that are predicted by models trained on the others.
FOLDS = 5


def extraction_quality(features: DataFrame) -> DataFrame:
    """Per image: minutiae, print blocks and the share of print blocks at each quality level, 0 to 4.

    A block without contrast is background, unless print lies on both sides of it in its
    row: such a gap in the print counts as level 0. Shares are null without print, and
    everything but image_id is null when extraction failed.
    """
    rows = F.regexp_replace("qm", r"(?m)^[0 ]+|[0 ]+$", "")
    blocks = features.select("image_id", F.regexp_count("xyt", F.lit("\n")).alias("n_minutiae"),
                             *[F.regexp_count(rows, F.lit(str(level))).alias(f"n_{level}") for level in range(5)])
    n = sum((F.col(f"n_{level}") for level in range(1, 5)), F.col("n_0"))
    return blocks.select("image_id", "n_minutiae", n.alias("n_blocks"),
                         *[F.when(n > 0, F.col(f"n_{level}") / n).alias(f"share_{level}") for level in range(5)])


def _matching_size(marks: np.ndarray, found: np.ndarray) -> int:
    """The most pairs of a mark and a found position within reach, each used once (augmenting paths)."""
    near = ((marks[:, None] - found[None]) ** 2).sum(axis=2) <= REACH ** 2
    owner, taken = {}, {}

    def place(start: int) -> bool:
        queue, reached_by = [start], {}
        for mark in queue:
            for place in np.flatnonzero(near[mark]).tolist():
                if place in reached_by:
                    continue
                reached_by[place] = mark
                if place in owner:
                    queue.append(owner[place])
                    continue
                while place is not None:  # hand every mark on the way its new place
                    mark = reached_by[place]
                    owner[place], taken[mark], place = mark, place, taken.get(mark)
                return True
        return False

    return sum(place(mark) for mark in range(len(marks)))


@F.pandas_udf(T.IntegerType())
def _n_matched(mark_x: pd.Series, mark_y: pd.Series, found_x: pd.Series, found_y: pd.Series) -> pd.Series:
    points = lambda x, y: np.stack([x, y], axis=1).astype(np.int64)
    return pd.Series([_matching_size(points(a, b), points(c, d)) for a, b, c, d in zip(mark_x, mark_y, found_x, found_y)], dtype="int64")


def _positions(points: Column) -> Column:
    """Distinct (x, y) of an array of structs, without nulls."""
    whole = F.filter(points, lambda p: p["x"].isNotNull() & p["y"].isNotNull())
    return F.array_distinct(F.transform(whole, lambda p: F.struct(p["x"].alias("x"), p["y"].alias("y"))))


def extraction_accuracy(prints: DataFrame) -> DataFrame:
    """Per marked print: distinct marks, distinct positions found, and how many of them pair up one to one.

    ``prints`` holds print_id, marks and content. Only the content reaches the extractor.
    n_found and n_matched are null when it can't be read.
    """
    marked = prints.where(F.col("marks").isNotNull())
    images = marked.select(F.col("print_id").cast("string").alias("image_id"), F.col("content").alias("png"))
    extracted = ex.extract_builtin(ex.spread_images(images)).select(
        F.col("image_id").cast("long").alias("print_id"), _positions(minutiae_array("xyt")).alias("found"))
    both = marked.select("print_id", _positions(F.col("marks")).alias("marks")).join(extracted, "print_id")
    empty = F.array().cast("array<struct<x:int,y:int>>")
    found = F.coalesce("found", empty)
    matched = _n_matched(F.col("marks")["x"], F.col("marks")["y"], found["x"], found["y"])
    return both.select("print_id", F.size("marks").alias("n_marks"), F.when(F.col("found").isNotNull(), F.size("found")).alias("n_found"),
                       F.when(F.col("found").isNotNull(), matched).alias("n_matched"))


def labelled_flows(prints: DataFrame) -> DataFrame:
    """print_id, finger_id, pattern_class and ridge flow of every print with one of the five classes.

    The flow is null when the content can't be read.
    """
    labelled = prints.where(F.col("pattern_class").isin(*cl.PATTERN_CLASSES))
    images = labelled.select(F.col("print_id").cast("string").alias("image_id"), F.col("content").alias("png"))
    flows = ex.flow_features(ex.spread_images(images)).select(F.col("image_id").cast("long").alias("print_id"), "flow")
    return labelled.select("print_id", "finger_id", "pattern_class").join(flows, "print_id")


def cross_validate(flows: DataFrame) -> DataFrame:
    """print_id, label and predicted class of every row, by models that never saw a print of its finger.

    Fingers are dealt to folds by hash. The smallest finger_id has a fold of its own, so that
    two fingers are enough to give every fold something to learn from. ``predicted`` is null
    without a flow or without another finger.
    """
    usable = flows.where(F.col("flow").isNotNull())
    first = usable.agg(F.min("finger_id")).first()[0]
    fold = F.when(F.col("finger_id") == F.lit(first), FOLDS).otherwise(F.pmod(F.xxhash64("finger_id"), F.lit(FOLDS)))
    dealt = usable.withColumn("fold", fold.cast("int")).withColumnRenamed("print_id", "image_id")
    folds = [r.fold for r in dealt.select("fold").distinct().collect()]
    result = flows.select("print_id", F.col("pattern_class").alias("label"))
    if len(folds) < 2:
        return result.withColumn("predicted", F.lit(None).cast("string"))
    parts = [cl.fit_pattern_model(dealt.withColumn("held_out", F.col("fold") == k))[1] for k in sorted(folds)]
    predicted = parts[0]
    for part in parts[1:]:
        predicted = predicted.unionByName(part)
    return result.join(predicted.select(F.col("image_id").alias("print_id"), F.col("predicted_class").alias("predicted")), "print_id", "left")
