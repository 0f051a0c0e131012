"""Components of long chains, merges that survive a crash, and reports over stored scores."""

import pytest
from compare import data_dir
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from whorl.operators.components import connected_components
from whorl.plans import matching
from whorl.sources.tables import compact_latest, merge_latest, read_latest


def test_components_of_a_chain_a_star_and_odd_links(spark):
    chain = [(k * 37 % 101, (k + 1) * 37 % 101) for k in range(100)]
    links = chain + [(200, 201 + k) for k in range(50)] + [(300, 300), (None, 5), (401, 400), (400, 401)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {k: 0 for k in range(101)} | {k: 200 for k in range(200, 251)} | {400: 400, 401: 400}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_merge_keeps_earlier_rows_when_a_batch_fails_and_is_replayed(spark, out_dir):
    path, columns = f"{out_dir}/gallery", ["id", "at", "v"]
    rows = lambda *r: spark.createDataFrame(list(r), "id long, at long, v string")
    current = lambda: sorted(map(tuple, read_latest(spark, path, "id", "at", columns).collect()))
    merge_latest(rows((1, 1, "a"), (2, 1, "b")), path, "id", "at", columns, 0)
    stop = F.when(F.col("id") == 3, F.raise_error(F.lit("stopped"))).otherwise(F.col("v"))
    second = rows((1, 2, "c"), (2, 0, "old"), (3, 1, "d"))
    with pytest.raises(Exception, match="stopped"):
        merge_latest(second.withColumn("v", stop), path, "id", "at", columns, 1)
    assert {r[0] for r in current()} >= {1, 2}
    for _ in range(2):
        merge_latest(second, path, "id", "at", columns, 1)
        assert current() == [(1, 2, "c"), (2, 1, "b"), (3, 1, "d")]
    compacted = compact_latest(spark, path, f"{out_dir}/compacted", "id", "at", columns)
    assert sorted(map(tuple, compacted.collect())) == current()


def test_stored_scores_answer_without_matching_again(spark, out_dir):
    root = data_dir("sf0.1")
    with pytest.raises(AnalysisException):
        matching.query_scores(spark, f"{out_dir}/none").collect()
    scores = matching.match_groups(spark, root, out_dir).collect()
    best = sorted(scores, key=lambda r: (-r.score, r.probe_id, r.gallery_id))[:10]
    assert [tuple(r) for r in matching.query_scores(spark, out_dir).collect()] == [(r.probe_id, r.gallery_id, r.score) for r in best]
    counted = matching.query_scores(spark, out_dir, "SELECT count(*) AS n FROM scores JOIN groups ON probe_id = template_id AND group_name = 'probe'")
    assert counted.first()["n"] == len(scores)
