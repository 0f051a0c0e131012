"""Extraction measured on marked prints, and the helpers behind it. Made-up rows stand in where noted."""

import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from compare import data_dir
from whorl.operators import extraction_checks as checks
from whorl.plans import extraction_checks as jobs
from whorl.sources.tables import read_table


def test_largest_matching_equals_brute_force():
    rng = random.Random(3)
    for _ in range(60):
        marks, found = (np.array([[rng.randint(0, 18), rng.randint(0, 18)] for _ in range(rng.randint(0, 5))], np.int64).reshape(-1, 2)
                        for _ in range(2))
        short, long = sorted((marks, found), key=len)
        near = lambda a, b: ((a - b) ** 2).sum() <= checks.REACH ** 2
        best = max(sum(near(a, long[j]) for a, j in zip(short, order)) for order in itertools.permutations(range(len(long)), len(short)))
        assert checks._matching_size(marks, found) == best


def test_the_extractor_finds_what_examiners_marked(spark):
    rows = jobs.extraction_accuracy(spark, data_dir("sf0.001")).collect()
    prints = read_table(spark, data_dir("sf0.001"), "study_prints")
    assert len(rows) == prints.where("marks IS NOT NULL").count()
    read = [r for r in rows if r.n_found is not None]
    assert all(r.n_matched is None for r in rows if r.n_found is None)
    matched = sum(r.n_matched for r in read)
    assert matched >= 0.8 * sum(r.n_marks for r in read) and matched >= 0.7 * sum(r.n_found for r in read)


def test_odd_marks_count_once_and_nulls_not(spark):
    # A made-up print that can't be read, with a repeated mark, a null mark and one without y.
    odd = spark.createDataFrame([(1, [(3, 4), (3, 4), None, (5, None)], b"no image"), (2, None, b""), (3, [], None)],
                                "print_id long, marks array<struct<x:int,y:int>>, content binary")
    assert {tuple(r) for r in checks.extraction_accuracy(odd).collect()} == {(1, 1, None, None), (3, 0, None, None)}


def test_pattern_classes_of_unseen_fingers(spark, out_dir):
    rows = jobs.pattern_class_accuracy(spark, data_dir("sf0.001"), out_dir).where("predicted IS NOT NULL").collect()
    assert sum(r.label == r.predicted for r in rows) >= 0.8 * len(rows) > 0
    assert spark.read.parquet(f"{out_dir}/class_accuracy.parquet").select("accuracy").distinct().count() == 1


def test_every_prediction_needs_another_finger(spark):
    flow = F.array(*[F.lit(float(k)) for k in range(3)])
    one = spark.createDataFrame([(1, 7, "A"), (2, 7, "A")], "print_id long, finger_id long, pattern_class string").withColumn("flow", flow)
    assert [r.predicted for r in checks.cross_validate(one).collect()] == [None, None]
    # With two fingers each is predicted by what the other shows.
    two = one.unionByName(one.select((F.col("print_id") + 2).alias("print_id"), F.lit(8).cast("long").alias("finger_id"),
                                     F.lit("W").alias("pattern_class"), "flow"))
    assert {r.print_id: r.predicted for r in checks.cross_validate(two).collect()} == {1: "W", 2: "W", 3: "A", 4: "A"}


def test_quality_shares(spark):
    # Made-up quality maps: one with a gap inside the print, one blank, one failed.
    features = spark.createDataFrame([("a", "1 2 3 4\n", "0 4 0 3 0\n0 0 0 0 0\n2 1 4 0 0\n"), ("b", "", "0 0\n0 0\n"), ("c", None, None)],
                                     "image_id string, xyt string, qm string")
    rows = {r.image_id: tuple(r)[1:] for r in checks.extraction_quality(features).collect()}
    assert rows["a"] == (1, 6, 1 / 6, 1 / 6, 1 / 6, 1 / 6, 2 / 6)
    assert rows["b"] == (0, 0, *[None] * 5) and rows["c"] == (None,) * 7
