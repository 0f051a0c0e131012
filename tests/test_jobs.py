"""Job semantics: arguments, round trips, repeatability and edge cases."""

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from whorl.operators import cells as cl
from whorl.operators import grouping, intake as ik
from whorl.plans import legacy, matching
from whorl.plans.common import templates_current
from whorl.sources.tables import read_table


def test_make_groups_fractions_and_names(spark, out_dir):
    root = data_dir("sf0.01")
    cur = templates_current(spark, root)
    eligible = cur.where("xyt IS NOT NULL").count()
    assert grouping.make_groups(cur, "p", 0.0, "g", 1.0).groupBy("group_name").count().collect() == \
        [("g", eligible)] or grouping.make_groups(cur, "p", 0.0, "g", 1.0).where("group_name = 'p'").count() == 0
    assert grouping.make_groups(cur, "p", 1.0, "g", 0.0).where("group_name = 'p'").count() == eligible
    with pytest.raises(ValueError):
        matching.make_groups(spark, root, out_dir, probe_name="same", gallery_name="same")
    with pytest.raises(ValueError):
        matching.make_groups(spark, root, out_dir, probe_fraction=1.5)


def test_jobs_repeat_exactly(spark, out_dir):
    root = data_dir("sf0.1")
    a = sorted(matching.match_groups(spark, root, out_dir + "/a").collect())
    b = sorted(matching.match_groups(spark, root, out_dir + "/b").collect())
    assert a == b and len(a) > 0


def test_unknown_group_gives_no_pairs(spark):
    root = data_dir("sf0.1")
    cur = templates_current(spark, root)
    groups = grouping.make_groups(cur)
    assert grouping.pair_all(groups, "probe", "nobody").count() == 0
    assert grouping.pair_all(groups, "Probe", "gallery").count() == 0
    same = grouping.pair_all(groups, "gallery", "gallery").count()
    n = groups.where("group_name = 'gallery'").count()
    assert same == n * n


def test_encode_then_import_returns_rows(spark):
    root = data_dir("odd")
    imported = cl.import_legacy_scores(cl.decode_cells(read_table(spark, root, "legacy_cells")))
    cells = cl.encode_cells(imported).withColumn("version", F.current_timestamp())
    back = cl.import_legacy_scores(cl.decode_cells(cells.select("row_key", "family", "qualifier", "version", "value")))
    keep = imported.where("probe_id IS NOT NULL OR gallery_id IS NOT NULL OR score IS NOT NULL")
    assert sorted(back.collect()) == sorted(keep.collect())


def test_top_matches_breaks_ties_by_ids(spark):
    scores = spark.createDataFrame([("b", "x", 5), ("a", "y", 5), ("a", "x", 5), (None, "x", 5), ("c", "c", 9),
                                    ("d", "d", None)], "probe_id string, gallery_id string, score int")
    rows = [(r.rank, r.probe, r.gallery, r.score) for r in cl.top_matches(scores, 4).collect()]
    assert rows == [(1, "c", "c", 9), (2, "a", "x", 5), (3, "a", "y", 5), (4, "b", "x", 5)]


def test_intake_edge_cases(spark):
    # Made-up checksum-list lines and sidecars covering the awkward cases.
    lines = spark.createDataFrame([
        (1, "db/md5/l.lst", 1, "AA  a.v1/b.png "), (2, "db/md5/l.lst", 2, "bb  a.v1/b.txt\r"),
        (3, "db/md5/l.lst", 3, "cc  a.v1/c.txt"), (4, "db/md5/l.lst", 4, "dd  ./a.v1//c.png"),
        (5, "db/md5/l.lst", 5, "# note"), (6, "db/md5/l.lst", 6, "   "), (7, "db/md5/l.lst", 7, "ee  lone.png"),
    ], "line_id bigint, manifest string, line_no int, line string")
    pairs = {r.stem: r for r in ik.pair_files(ik.read_manifest(lines)).collect()}
    assert set(pairs) == {"db/a.v1/b", "db/a.v1/c", "db/lone"}
    assert pairs["db/a.v1/c"].png_path == "db/a.v1/c.png" and pairs["db/a.v1/b"].png_checksum == "aa"
    assert not pairs["db/lone"].complete
    sidecars = spark.createDataFrame([
        ("s1", "Gender: M\r\nClass: L\r\nHistory: a: b\r\n"), ("s2", "Gender: M\nClass: L\n"),
        ("s3", "Gender: \nClass: L\nHistory: x"), ("s4", "﻿Gender: F\nClass: W\nHistory: h\nExtra: 1"),
        ("s5", ""), ("s6", "Gender M\nClass: L\nHistory: x"),
    ], "path string, text string")
    meta = {r.path: r for r in ik.read_metadata(sidecars).collect()}
    assert (meta["s1"].gender, meta["s1"].pattern_class, meta["s1"].history, meta["s1"].valid) == ("M", "L", "a", True)
    assert meta["s4"].valid and meta["s4"].history == "h"
    assert not any(meta[p].valid for p in ("s2", "s3", "s5", "s6"))
    reasons = {r.path: r.reason for r in ik.sidecar_validation(sidecars).collect()}
    assert reasons == {"s2": "short", "s3": "no_value", "s5": "empty", "s6": "no_separator"}


def test_duplicate_images_exact(spark):
    files = spark.createDataFrame([("b", b"same"), ("a", b"same"), ("c", b"other"), ("d", b""), ("e", b"")],
                                  "path string, content binary")
    rows = ik.duplicate_images(files).collect()
    assert [(r.n_files, r.paths) for r in rows] == [(2, ["a", "b"])]


def test_image_format_check(spark):
    sig = bytes.fromhex("89504E470D0A1A0A")
    ihdr = bytes.fromhex("0000000D49484452") + (128).to_bytes(4, "big") + (96).to_bytes(4, "big")
    iend = bytes.fromhex("0000000049454E44AE426082")
    files = spark.createDataFrame([("ok", sig + ihdr + iend), ("cut", sig + ihdr), ("short", sig), ("e", b""),
                                   ("txt", b"hello world")], "path string, content binary")
    got = {r.path: (r.status, r.width, r.height, r.length) for r in ik.image_format_check(files).collect()}
    assert got["ok"] == ("png", 128, 96, 36) and got["cut"] == ("truncated", 128, 96, 24)
    assert got["short"] == ("truncated", None, None, 8) and got["e"] == ("empty", None, None, 0)
    assert got["txt"][0] == "not_png"


def test_approximate_queries_within_bounds(spark):
    from whorl.plans import verification
    root = data_dir("sf0.1")
    exact = {r.station: r.n for r in verification.request_dedup(spark, root).groupBy("station")
             .agg(F.countDistinct("probe_template_id").alias("n")).collect()}
    approx = {r.station: r.approx_probes for r in verification.approx_distinct_probes(spark, root).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[s] - exact[s]) <= 0.05 * exact[s] for s in exact)


def test_impostor_quantiles_rank_bound(spark):
    from whorl.operators import verification as vf
    root = data_dir("sf0.01")
    from whorl.plans.verification import _kinded
    kinded = _kinded(spark, root).cache()
    scores = sorted(r.score for r in kinded.where("kind = 'impostor'").collect())
    n = len(scores)
    for r in vf.impostor_quantiles(kinded).collect():
        ranks = [i + 1 for i, s in enumerate(scores) if s == r.score]
        assert any(abs(k - r.q * n) <= max(1, 0.001 * n) for k in ranks)
