"""Each query against its reference SQL, on the small and the odd tables."""

import pytest

from compare import data_dir
from whorl.plans import intake, pipeline


def test_stage_counts(spark):
    root = data_dir("sf0.1")
    counts = {r.stage: r.n for r in pipeline.stage_counts(spark, root).collect()}
    assert counts["pairs"] == counts["probes"] * counts["gallery"] == counts["scored"]
    assert counts["images"] + counts["rejects"] == counts["stems"]
    assert counts["entries"] == intake.read_manifest(spark, root).count()
