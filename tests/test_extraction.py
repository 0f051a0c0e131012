"""The builtin extractor and the pattern-class model.

Images here are made up for the tests: ridge waves with minutiae planted at
known points, and per-class ridge flows with known labels.
"""

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import data_dir
from images import encode_png, ridge_image
from whorl.functions import ridges
from whorl.operators import classes, extraction
from whorl.plans import extraction as extraction_jobs
from whorl.plans import intake

PERIOD = 9.0


def _points(xyt: str) -> list[tuple[int, int, int]]:
    return [tuple(int(v) for v in line.split()[:3]) for line in xyt.splitlines()]


@pytest.mark.parametrize("ftype", [0, 1, 2, 3, 4])
def test_png_filters_decode_alike(ftype):
    a = ridge_image([(64, 64, 1)], noise=20, seed=ftype)
    assert np.array_equal(ridges.decode_png(encode_png(a, ftype)), np.clip(np.rint(a), 0, 255))


@pytest.mark.parametrize("planted", [
    [(64, 64, 1)],
    [(50, 60, 1), (80, 70, -1)],
    [(40, 45, 1), (85, 80, 1)],
])
def test_planted_minutiae_are_found(planted):
    found = _points(ridges.extract(encode_png(ridge_image(planted, period=PERIOD, noise=15)))["xyt"])
    for px, py, _ in planted:
        assert min(np.hypot(x - px, y - py) for x, y, _ in found) <= PERIOD
    assert len(found) <= len(planted) + 1


def test_quarter_turn_turns_minutiae():
    a = ridge_image([(50, 60, 1), (80, 70, -1)], noise=10)
    n = a.shape[0]
    before = _points(ridges.extract(encode_png(a))["xyt"])
    after = _points(ridges.extract(encode_png(np.rot90(a)))["xyt"])
    assert len(before) == len(after) > 0
    for x, y, t in before:
        # np.rot90 maps (x, y) to (y, n - 1 - x) and turns directions by -90 degrees.
        match = min(after, key=lambda m: np.hypot(m[0] - y, m[1] - (n - 1 - x)))
        assert np.hypot(match[0] - y, match[1] - (n - 1 - x)) <= 3
        assert min((match[2] - (t - 90)) % 360, (t - 90 - match[2]) % 360) <= 25


def test_unreadable_and_blank_images():
    good = encode_png(ridge_image([(64, 64, 1)]))
    for data, message in [(b"", "empty"), (None, "empty"), (b"GIF89a....", "not a PNG"),
                          (good[: len(good) // 2], "truncated")]:
        with pytest.raises(ridges.ImageError, match=message):
            ridges.extract(data)
    blank = ridges.extract(encode_png(np.full((128, 128), 255.0)))
    assert blank["xyt"] == "" and blank["min"] == "0\n"
    assert set(blank["qm"].split()) == {"0"} and set(blank["dm"].split()) == {"-1"}


def test_extract_builtin_rows(spark):
    good = encode_png(ridge_image([(64, 64, 1)]))
    images = spark.createDataFrame(
        [("a", good), ("b", b""), ("c", None), ("d", b"\x89PNG\r\n\x1a\nbroken")], "image_id string, png binary")
    rows = {r.image_id: r for r in extraction.extract_builtin(images).collect()}
    assert set(rows) == {"a", "b", "c", "d"}
    assert rows["a"].error is None and len(rows["a"].brw) == 128 * 128 and rows["a"].xyt
    assert all(rows[k].error and rows[k].xyt is None for k in "bcd")
    again = {r.image_id: r.feature_id for r in extraction.extract_builtin(images).collect()}
    assert again == {k: r.feature_id for k, r in rows.items()}
    assert len(set(again.values())) == 4
    with pytest.raises(Exception, match="cannot extract"):
        extraction.extract_builtin(images, on_error="raise").collect()


def test_run_extraction_covers_every_loaded_image(spark, out_dir):
    root = data_dir("odd")
    features = extraction_jobs.run_extraction(spark, root, out=out_dir)
    loaded = intake.load_images(spark, root, out=out_dir + "/load")
    assert features.count() == loaded.count()
    assert features.select("feature_id").distinct().count() == features.count()
    assert sorted(r.image_id for r in features.select("image_id").collect()) == \
        sorted(r.image_id for r in loaded.select("image_id").collect())
    bad = features.where(F.col("error").isNotNull()).count()
    assert features.where(F.col("xyt").isNotNull()).count() + bad == features.count()


# Made-up flows per class: a main ridge angle per class, and concentric rings for W.
_CLASS_FIELDS = {
    "A": lambda x, y: 2 * np.pi / PERIOD * y,
    "L": lambda x, y: 2 * np.pi / PERIOD * (x + y) / np.sqrt(2),
    "R": lambda x, y: 2 * np.pi / PERIOD * (x - y) / np.sqrt(2),
    "T": lambda x, y: 2 * np.pi / PERIOD * x,
    "W": lambda x, y: 2 * np.pi / PERIOD * np.hypot(x - 64, y - 64),
}


def test_pattern_model_learns_known_classes(spark):
    rng = np.random.default_rng(7)
    rows = []
    for card in range(60):
        label = "ALRTW"[card % 5]
        for imp in "fs":
            pts = [(int(rng.integers(40, 88)), int(rng.integers(40, 88)), 1)]
            png = encode_png(ridge_image(pts, field=_CLASS_FIELDS[label], noise=12, seed=int(rng.integers(1e6))))
            rows.append((f"{imp}{card:07d}_01", f"c{card}", label, png))
    images = spark.createDataFrame(rows, "image_id string, card string, pattern_class string, png binary")
    flows = extraction.flow_features(images).join(images.select("image_id", "card", "pattern_class"), "image_id")
    data = flows.withColumn("held_out", classes.held_out(F.col("card")))
    _, predictions = classes.fit_pattern_model(data)
    held = predictions.join(images.select("image_id", "card"), "image_id")
    # Both impressions of a card fall on the same side of the split.
    train_cards = {r.card for r in data.where(~F.col("held_out")).select("card").collect()}
    assert not train_cards & {r.card for r in held.select("card").collect()}
    metrics = classes.class_metrics(predictions).collect()
    assert metrics and metrics[0].held_out >= 10
    assert metrics[0].accuracy >= 0.9
    assert sum(m.support for m in metrics) == metrics[0].held_out


def _xyt(rng, n):
    # Made-up minutiae: random points and angles inside a 512-pixel frame.
    return "".join(f"{int(rng.integers(20, 490))} {int(rng.integers(20, 490))} {int(rng.integers(0, 360))} 60\n"
                   for _ in range(n))


def test_mate_ranks_find_identical_mates_first(spark):
    rng = np.random.default_rng(3)
    shared = _xyt(rng, 25)
    rows = [("c/f1_01", shared, None), ("c/s1_01", shared, None),
            ("c/f2_01", _xyt(rng, 25), None), ("c/s2_01", _xyt(rng, 25), None),
            ("c/s3_01", _xyt(rng, 25), None), ("c/f4_01", None, "empty file")]
    features = spark.createDataFrame(rows, "image_id string, xyt string, error string")
    got = {r.probe_id: r for r in extraction.mate_ranks(features).collect()}
    # f4 has no features and no mate; f1 and f2 each have theirs.
    assert set(got) == {"c/f1_01", "c/f2_01"}
    assert got["c/f1_01"].mate_id == "c/s1_01"
    assert got["c/f1_01"].rank == 1 and got["c/f1_01"].mate_score > got["c/f1_01"].best_other_score
    # Brute force for f2: 1 + other second impressions scoring at least the mate's score.
    pairs = spark.createDataFrame([("c/f2_01", g) for g in ("c/s1_01", "c/s2_01", "c/s3_01")],
                                  "probe_id string, gallery_id string")
    from whorl.operators.pair_scores import score_listed
    from whorl.operators.templates import with_minutiae
    scores = {r.gallery_id: r.score for r in score_listed(
        pairs, with_minutiae(features.where("xyt is not null").withColumnRenamed("image_id", "template_id"),
                             ["template_id"])).collect()}
    mate = scores["c/s2_01"]
    assert got["c/f2_01"].mate_score == mate
    assert got["c/f2_01"].rank == 1 + sum(1 for g, v in scores.items() if g != "c/s2_01" and v >= mate)
