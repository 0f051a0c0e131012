"""Both scorers against a brute-force scorer, and its invariances.

Templates here are made up for the test: random minutiae, and copies of them
turned by a multiple of 90 degrees and shifted.
"""

import math
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from whorl.operators import matching as mt
from whorl.operators import pair_scores
from whorl.operators.pair_scores import score_all, score_candidates, score_listed
from whorl.operators.templates import explode_minutiae, with_minutiae


def brute_force_score(p, g):
    """Direct statement of the score: every probe edge against every gallery edge."""
    def edges(ms):
        out = []
        for a in ms:
            for b in ms:
                dx, dy = b[0] - a[0], b[1] - a[1]
                d2 = dx * dx + dy * dy
                if a is b or not 1 <= d2 <= 15625:
                    continue
                rnd = lambda v: int(math.floor(v + 0.5)) if v >= 0 else -int(math.floor(-v + 0.5))
                phi = rnd(math.degrees(math.atan2(dy, dx))) % 360
                out.append((rnd(math.sqrt(d2)), phi, (a[2] - phi) % 360, (b[2] - phi) % 360))
        return out

    def gap(x, y):
        return min(abs(x - y), 360 - abs(x - y))

    votes = {}
    for pd_, pphi, p1, p2 in edges(p):
        for gd, gphi, g1, g2 in edges(g):
            if abs(pd_ - gd) <= 3 and gap(p1, g1) <= 11 and gap(p2, g2) <= 11:
                b = (((gphi - pphi) % 360) + 15) % 360 // 30
                votes[b] = votes.get(b, 0) + 1
    return max(votes.values()) // 2 if votes else 0


def xyt(ms):
    return "\n".join(" ".join(str(v) for v in m) for m in ms)


def random_template(rng, n):
    return [(rng.randint(96, 415), rng.randint(96, 415), rng.randint(0, 359), rng.randint(1, 100)) for _ in range(n)]


def turned(ms, quarter, shift=(0, 0)):
    out = []
    for x, y, t, q in ms:
        for _ in range(quarter):
            x, y, t = 511 - y, x, (t + 90) % 360
        out.append((x + shift[0], y + shift[1], t, q))
    return out


@pytest.fixture(scope="module")
def templates(spark):
    rng = random.Random(7)
    base = [random_template(rng, n) for n in (25, 30, 18, 1, 0)]
    rows = []
    for i, ms in enumerate(base):
        rows.append((i, ms))
    # Mates of template 0 and 1: turned and shifted copies, and one with a dropped minutia.
    rows.append((10, turned(base[0], 1)))
    rows.append((11, turned(base[0], 2, (5, -7))))
    rows.append((12, turned(base[1], 3)[1:]))
    rows.append((13, [(x + 3, y - 2, t, q) for x, y, t, q in base[1]]))
    return rows


def _with_m(spark, rows):
    df = spark.createDataFrame([(i, xyt(ms)) for i, ms in rows], "template_id bigint, xyt string")
    return with_minutiae(df, ["template_id"])


def test_listed_pairs_equal_brute_force(spark, templates):
    by_id = dict(templates)
    pairs = [(p, g) for p in by_id for g in by_id]
    pdf = spark.createDataFrame(pairs, "probe_id bigint, gallery_id bigint")
    got = {(r.probe_id, r.gallery_id): r.score for r in score_listed(pdf, _with_m(spark, templates)).collect()}
    want = {(p, g): brute_force_score(by_id[p], by_id[g]) for p, g in pairs}
    assert got == want


def test_block_votes_equal_listed_pairs(spark, templates):
    side = _with_m(spark, templates)
    block = {(r.probe_id, r.gallery_id): r.score for r in mt.block_votes(side, side, []).collect()}
    forced = {(r.probe_id, r.gallery_id): r.score
              for r in mt.block_votes(side, side, [], broadcast_probes=False).collect()}
    ids = [i for i, _ in templates]
    pdf = spark.createDataFrame([(p, g) for p in ids for g in ids], "probe_id bigint, gallery_id bigint")
    listed = {(r.probe_id, r.gallery_id): r.score
              for r in score_listed(pdf, side).collect() if r.score > 0}
    whole = {(r.probe_id, r.gallery_id): r.score for r in score_all(side, side).collect()}
    assert len(whole) == len(ids) ** 2 and {k: v for k, v in whole.items() if v} == block == listed == forced


def test_candidates_in_blocks_equal_listed_pairs(spark, templates, monkeypatch):
    monkeypatch.setattr(pair_scores, "BLOCK_PROBES", 2)
    monkeypatch.setattr(pair_scores, "BLOCK_GALLERY", 3)
    side = _with_m(spark, templates)
    ids = [i for i, _ in templates]
    # Some pairs only, one of them twice, and a gallery template that isn't there.
    pairs = [(p, g) for p in ids for g in ids if (p + g) % 3] + [(0, 10), (0, 10), (0, 99)]
    pdf = spark.createDataFrame(pairs, "probe_id bigint, gallery_id bigint")
    got = [tuple(r) for r in score_candidates(pdf, side, side).collect()]
    assert len(got) == len(set(pairs)) and sorted(got) == sorted(tuple(r) for r in score_listed(pdf, side).collect())


def test_work_beyond_one_chunk_and_unknown_templates(spark, templates, monkeypatch):
    side = _with_m(spark, templates)
    pairs = spark.createDataFrame([(0, 10), (1, 12), (1, 99), (None, 1)], "probe_id bigint, gallery_id bigint")
    monkeypatch.setattr(pair_scores, "CHUNK", 50)
    by_id = dict(templates)
    probes, gallery = ([r.m for r in side.where(F.col("template_id").isin(ids)).orderBy("template_id").collect()] for ids in ([0, 1], [10, 12]))
    kind = pa.list_(pa.struct([(name, pa.int32()) for name in ("x", "y", "theta", "quality")]))
    column = lambda rows: pa.array([[r.asDict() for r in m] for m in rows], kind)
    assert pair_scores._scores(column(probes), column(gallery))[0].to_pylist() == [
        brute_force_score(by_id[0], by_id[10]), brute_force_score(by_id[1], by_id[12])]
    unknown = score_listed(pairs, side).where("gallery_id = 99 or probe_id is null").collect()
    assert [r.score for r in unknown] == [0, 0]


def test_scoring_is_dealt_out_over_all_tasks(spark, templates):
    side = _with_m(spark, templates).coalesce(1)
    pairs = side.select("template_id", F.col("m").alias("probe_m"), F.col("m").alias("gallery_m"))
    assert pair_scores.score_rows(pairs).rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_score_ignores_rotation_and_translation(spark, templates):
    by_id = dict(templates)
    pdf = spark.createDataFrame([(0, 0), (0, 10), (0, 11), (1, 13)], "probe_id bigint, gallery_id bigint")
    got = {(r.probe_id, r.gallery_id): r.score for r in score_listed(pdf, _with_m(spark, templates)).collect()}
    assert got[(0, 10)] == got[(0, 0)] == got[(0, 11)] == brute_force_score(by_id[0], by_id[0])
    assert got[(1, 13)] == brute_force_score(by_id[1], by_id[1])


def test_empty_and_single_minutia_score_zero(spark, templates):
    pdf = spark.createDataFrame([(3, 0), (4, 0), (4, 4), (0, 3)], "probe_id bigint, gallery_id bigint")
    got = score_listed(pdf, _with_m(spark, templates)).collect()
    assert len(got) == 4 and all(r.score == 0 for r in got)


def test_scores_do_not_depend_on_partitioning(spark, templates):
    side = _with_m(spark, templates)
    a = sorted(mt.block_votes(side, side, []).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(mt.block_votes(side.repartition(5), side, []).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


def test_scorer_plan_runs_no_python(spark, templates):
    side = _with_m(spark, templates)
    plan = mt.block_votes(side, side, [], broadcast_probes=True)._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_explode_keeps_odd_lines_exactly(spark):
    # Made-up template text with every kind of malformed line.
    text = "\r\n".join(["  10\t20 30 40 ", "10 20 30", "a b c d", "-1 5 5 5", "+5 007 359 100",
                        "512 0 0 0", "5 5 360 5", "5 5 5 101", "-0 0 0 0", "", "   ", "1 2 3 4 5", "1 2 3 4"])
    df = spark.createDataFrame([(1, text + "\n")], "template_id bigint, xyt string")
    got = [(r.k, r.x, r.y, r.theta, r.quality) for r in explode_minutiae(df).orderBy("k").collect()]
    assert got == [(0, 10, 20, 30, 40), (1, 5, 7, 359, 100), (2, 0, 0, 0, 0), (3, 1, 2, 3, 4)]


def test_minutiae_of_many_pairs_match_at_once(spark, templates):
    m = {r.template_id: [(e.x * 512 + e.y) * 512 + e.theta for e in r.m] for r in _with_m(spark, templates).collect()}
    pairs = [(0, 0), (0, 10), (0, 4), (4, 0), (4, 4), (1, 12), (1, 13), (3, 1), (0, 11)]
    column = lambda ids: pa.array([m[i] for i in ids], pa.list_(pa.int32()))
    alone = [[k, *row[1:]] for k, (p, g) in enumerate(pairs) for row in pair_scores.minutia_pairs(column([p]), column([g])).tolist()]
    together = pair_scores.minutia_pairs(column([p for p, _ in pairs]), column([g for _, g in pairs])).tolist()
    assert together == alone and {row[0] for row in together} == {0, 1, 5, 6, 8}


def test_pairs_of_a_probe_are_scored_in_a_row(spark, templates, monkeypatch):
    monkeypatch.setattr(pair_scores, "PROBE_PAIRS", 3)
    ids = [i for i, _ in templates]
    pairs = spark.createDataFrame([(p, g) for g in ids for p in ids], "probe_id bigint, gallery_id bigint")
    tasks = pair_scores._listed(pairs, _with_m(spark, templates)).select("probe_id").rdd.glom().collect()
    probes = [[r.probe_id for r in rows] for rows in tasks]
    assert all(rows == sorted(rows) for rows in probes) and sum(map(len, probes)) == len(ids) ** 2
    # A probe with many pairs is dealt out over several tasks.
    assert any(sum(i in rows for rows in probes) > 1 for i in ids)
