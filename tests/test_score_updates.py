"""Stored scores after new deliveries, and tables that survive a failed write. All templates are made up."""

import datetime
import random

import pytest
from pyspark.sql import functions as F

from whorl.operators.pair_scores import score_all
from whorl.operators.score_updates import EMPTY, STORED, updated_scores
from whorl.operators.templates import with_minutiae
from whorl.sources.versions import has_version, read_version, write_version

GROUPS = [("probe", 1), ("probe", 2), ("probe", 5), ("gallery", 2), ("gallery", 3), ("gallery", 4)]


def _current(spark, rows):
    rng = lambda k: random.Random(k)
    text = lambda seed: "\n".join(f"{rng(seed * 99 + k).randint(0, 200)} {rng(seed * 98 + k).randint(0, 200)} {k * 17 % 360} 9" for k in range(25))
    return spark.createDataFrame([(i, datetime.datetime(2026, 1, day), text(seed)) for i, day, seed in rows],
                                 "template_id long, extracted_at timestamp, xyt string")


def test_only_changed_pairs_are_scored(spark):
    groups = spark.createDataFrame(GROUPS, "group_name string, template_id long")
    before = _current(spark, [(1, 1, 1), (2, 1, 2), (3, 1, 1), (4, 1, 4)])
    first = updated_scores(spark.createDataFrame([], EMPTY), groups, before)
    rows = {(r.probe_id, r.gallery_id): r for r in first.collect()}
    assert len(rows) == 6 and {r.change for r in rows.values()} == {"new"} and rows[1, 3].score > 0

    # A stored score that no scoring gives shows whether a pair was scored again.
    marked = spark.createDataFrame([tuple(r)[:5] for r in rows.values()], EMPTY).withColumn("score", F.lit(-1)).select(*STORED)
    # Template 3 is delivered again, 5 is new, and 4 is gone.
    after = _current(spark, [(1, 1, 1), (2, 1, 2), (3, 9, 7), (5, 9, 2)])
    second = {(r.probe_id, r.gallery_id): r for r in updated_scores(marked, groups, after).collect()}
    assert {k: r.change for k, r in second.items()} == {
        (1, 2): "kept", (2, 2): "kept", (1, 3): "rescored", (2, 3): "rescored", (5, 2): "new", (5, 3): "new"}
    side = lambda ids: with_minutiae(after.where(F.col("template_id").isin(ids)), ["template_id"])
    whole = {(r.probe_id, r.gallery_id): r.score for r in score_all(side([1, 2, 5]), side([2, 3])).collect()}
    assert {k: r.score for k, r in second.items()} == {k: -1 if second[k].change == "kept" else v for k, v in whole.items()}
    again = updated_scores(spark.createDataFrame([tuple(r)[:5] for r in second.values()], EMPTY), groups, after)
    assert {r.change for r in again.collect()} == {"kept"}


def test_a_failed_write_leaves_the_old_version(spark, out_dir):
    path = f"{out_dir}/table"
    assert not has_version(spark, path)
    with pytest.raises(FileNotFoundError):
        read_version(spark, path)
    write_version(spark.range(3), path)
    with pytest.raises(Exception, match="planned failure"):
        write_version(spark.range(9).withColumn("id", F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("planned failure")))), path)
    assert read_version(spark, path).count() == 3
    # A new version may read the one before.
    write_version(read_version(spark, path).withColumn("id", F.col("id") + 1), path)
    assert sorted(r.id for r in read_version(spark, path).collect()) == [1, 2, 3]
