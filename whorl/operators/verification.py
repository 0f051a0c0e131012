"""One-to-one verification: scoring requests and measuring error rates.

A request claims its probe template is the same finger as its gallery
template. It is *genuine* when the two current templates share subject_id and
finger (a template compared with itself included), else *impostor*.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from whorl.operators.pair_scores import score_listed
from whorl.operators.templates import with_minutiae


def scorable_templates(current: DataFrame) -> DataFrame:
    """template_id and minutiae ``m`` of current templates with non-null xyt."""
    return with_minutiae(current.where(F.col("xyt").isNotNull()), ["template_id"])


def score_requests(requests: DataFrame, current: DataFrame) -> DataFrame:
    """``requests`` with ``score`` for (probe_template_id, gallery_template_id).

    score is null when the gallery id is null, either id has no current template
    or either current xyt is null; a template without valid minutiae scores 0.
    Each distinct pair is scored once however many requests name it.
    """
    with_m = scorable_templates(current)
    ids = with_m.select("template_id")
    pairs = (requests.where(F.col("gallery_template_id").isNotNull())
             .select(F.col("probe_template_id").alias("probe_id"),
                     F.col("gallery_template_id").alias("gallery_id")).distinct())
    scorable = (pairs.join(ids.withColumnRenamed("template_id", "probe_id"), "probe_id", "left_semi")
                .join(ids.withColumnRenamed("template_id", "gallery_id"), "gallery_id", "left_semi"))
    scored = score_listed(scorable, with_m)
    return requests.join(
        scored.select(F.col("probe_id").alias("probe_template_id"),
                      F.col("gallery_id").alias("gallery_template_id"), "score"),
        ["probe_template_id", "gallery_template_id"], "left")


def verify_pairs(dedup: DataFrame, current: DataFrame) -> DataFrame:
    """Each de-duplicated request with the score of its probe against its gallery."""
    return score_requests(dedup.select("request_id", "probe_template_id", "gallery_template_id"),
                          current).select("request_id", "probe_template_id", "gallery_template_id", "score")


def verify_decisions(verified: DataFrame, threshold: int = 40) -> DataFrame:
    """'match' at or above ``threshold``, 'no_match' below it, 'unscored' without a score."""
    decision = (F.when(F.col("score").isNull(), "unscored")
                .when(F.col("score") >= threshold, "match").otherwise("no_match"))
    return verified.select("request_id", "score", decision.alias("decision"))


def with_kind(verified: DataFrame, current: DataFrame) -> DataFrame:
    """Scored requests with ``kind``: 'genuine' or 'impostor'."""
    who = current.select("template_id", "subject_id", "finger")
    p = who.select(F.col("template_id").alias("probe_template_id"),
                   F.col("subject_id").alias("p_subject"), F.col("finger").alias("p_finger"))
    g = who.select(F.col("template_id").alias("gallery_template_id"),
                   F.col("subject_id").alias("g_subject"), F.col("finger").alias("g_finger"))
    joined = (verified.where(F.col("score").isNotNull())
              .join(p, "probe_template_id").join(g, "gallery_template_id"))
    genuine = (F.col("p_subject") == F.col("g_subject")) & (F.col("p_finger") == F.col("g_finger"))
    return joined.withColumn("kind", F.when(genuine, "genuine").otherwise("impostor")).drop(
        "p_subject", "p_finger", "g_subject", "g_finger")


def score_histogram(kinded: DataFrame) -> DataFrame:
    """Requests per (kind, score)."""
    return kinded.groupBy("kind", "score").agg(F.count("*").alias("n"))


def error_rates(kinded: DataFrame, max_threshold: int = 100) -> DataFrame:
    """False match and false non-match rates at every threshold 0..max_threshold.

    Works on the (kind, score) histogram with scores above ``max_threshold``
    folded into one bucket, so the sweep touches at most max_threshold + 2
    rows per kind: running sums over that small grid give both rates.
    """
    top = max_threshold + 1
    folded = kinded.select("kind", F.least(F.col("score"), F.lit(top)).alias("s"))
    hist = folded.groupBy("s").agg(
        F.count(F.when(F.col("kind") == "genuine", 1)).alias("g"),
        F.count(F.when(F.col("kind") == "impostor", 1)).alias("i"))
    grid = kinded.sparkSession.range(0, top + 1).select(F.col("id").cast("int").alias("s"))
    dense = grid.join(hist, "s", "left").na.fill(0, ["g", "i"])
    # A single ordered window over the fixed-size grid of max_threshold + 2 rows.
    ordered = Window.orderBy("s")
    swept = dense.select(
        "s",
        F.coalesce(F.sum("g").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("fnm"),
        F.sum("i").over(ordered.rowsBetween(0, Window.unboundedFollowing)).alias("fm"),
        F.sum("g").over(ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("n_genuine"),
        F.sum("i").over(ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("n_impostor"))
    return swept.where(F.col("s") <= max_threshold).select(
        F.col("s").alias("t"),
        F.when(F.col("n_impostor") > 0, F.col("fm") / F.col("n_impostor")).alias("fmr"),
        F.when(F.col("n_genuine") > 0, F.col("fnm") / F.col("n_genuine")).alias("fnmr"),
        F.col("n_genuine").cast("bigint").alias("n_genuine"),
        F.col("n_impostor").cast("bigint").alias("n_impostor"))


def station_error_rates(kinded: DataFrame, dedup: DataFrame, threshold: int = 40) -> DataFrame:
    """Per station: false non-match and false match rates at ``threshold``."""
    with_station = kinded.join(dedup.select("request_id", "station"), "request_id")
    genuine = F.col("kind") == "genuine"
    impostor = F.col("kind") == "impostor"
    agg = with_station.groupBy("station").agg(
        F.count(F.when(genuine, 1)).alias("n_genuine"),
        F.count(F.when(impostor, 1)).alias("n_impostor"),
        F.count(F.when(genuine & (F.col("score") < threshold), 1)).alias("fnm"),
        F.count(F.when(impostor & (F.col("score") >= threshold), 1)).alias("fm"))
    return agg.select(
        "station",
        F.when(F.col("n_genuine") > 0, F.col("fnm") / F.col("n_genuine")).alias("fnmr"),
        F.when(F.col("n_impostor") > 0, F.col("fm") / F.col("n_impostor")).alias("fmr"),
        "n_genuine", "n_impostor")


QUANTILES = (0.5, 0.9, 0.99, 0.999)


def impostor_quantiles(kinded: DataFrame, quantiles: tuple[float, ...] = QUANTILES,
                       accuracy: int = 10000) -> DataFrame:
    """Approximate impostor score quantiles (rank error at most n / accuracy).

    ``percentile_approx`` keeps a mergeable quantile sketch per partition, so the
    scores are never sorted or gathered in one place.
    """
    impostors = kinded.where(F.col("kind") == "impostor")
    est = impostors.agg(F.percentile_approx("score", list(quantiles), accuracy).alias("v"))
    qarr = F.array(*[F.lit(float(q)) for q in quantiles])
    return (est.select(F.posexplode(qarr).alias("i", "q"), "v")
            .select("q", F.get(F.col("v"), F.col("i")).cast("int").alias("score")))


def versions_as_of(requests: DataFrame, templates: DataFrame) -> DataFrame:
    """Per request: the key of each side's template version in force at requested_at.

    An as-of join on keys alone: each side joins only its own template's
    delivery times (a handful per template), keeps those not after the request
    and takes the latest with a partially aggregated max. A version's key is its
    template id and delivery time, so requests naming the same version share
    one scoring, and no template text moves with the requests. The key is null
    when no version qualifies.
    """
    deliveries = templates.select("template_id", "extracted_at").distinct()

    def side(id_col: str, prefix: str) -> DataFrame:
        v = deliveries.select(F.col("template_id").alias(id_col), F.col("extracted_at").alias("_at"))
        joined = requests.select("request_id", id_col, "requested_at").join(v, id_col).where(
            F.col("_at") <= F.col("requested_at"))
        best = joined.groupBy("request_id", id_col).agg(F.max("_at").alias("_at"))
        return best.select("request_id", version_key(F.col(id_col), F.col("_at")).alias(f"{prefix}_version"))
    return (requests.select("request_id").join(side("probe_template_id", "p"), "request_id", "left")
            .join(side("gallery_template_id", "g"), "request_id", "left"))


def version_key(template_id, extracted_at):
    """``"<template_id>:<extracted_at in microseconds>"``: one delivered version of a template."""
    return F.concat_ws(":", template_id.cast("string"), F.unix_micros(extracted_at).cast("string"))


def verify_as_of(dedup: DataFrame, templates: DataFrame, verified: DataFrame) -> DataFrame:
    """Scores against the template versions in force at request time.

    ``verified`` holds each request's score against the latest versions. A
    request whose two as-of versions are both the latest ones keeps that score;
    only requests naming an older version are scored again, by the listed-pair
    scorer on version keys. ``changed`` flags a differing score or exactly one
    null compared with ``verified``.
    """
    from whorl.operators.pair_scores import score_listed
    from whorl.operators.templates import with_minutiae

    req = dedup.where(F.col("gallery_template_id").isNotNull())
    versions = versions_as_of(req, templates)
    keyed = (versions.where(F.col("p_version").isNotNull() & F.col("g_version").isNotNull())
             .join(req.select("request_id", "probe_template_id", "gallery_template_id"), "request_id"))
    latest = templates.groupBy("template_id").agg(
        version_key(F.col("template_id"), F.max("extracted_at")).alias("latest_version"))
    keyed = (keyed.join(latest.select(F.col("template_id").alias("probe_template_id"),
                                      F.col("latest_version").alias("p_latest")), "probe_template_id")
             .join(latest.select(F.col("template_id").alias("gallery_template_id"),
                                 F.col("latest_version").alias("g_latest")), "gallery_template_id"))
    current = (F.col("p_version") == F.col("p_latest")) & (F.col("g_version") == F.col("g_latest"))
    same = keyed.where(current).select("request_id", F.lit(True).alias("_same"))
    older = keyed.where(~current)
    # Texts of the versions an older-version request needs: one row per version
    # key (copies of a delivery are equal), joined once rather than per request.
    needed = (older.select(F.col("p_version").alias("template_id"))
              .unionByName(older.select(F.col("g_version").alias("template_id"))).distinct())
    texts = (templates.where(F.col("xyt").isNotNull())
             .select(version_key(F.col("template_id"), F.col("extracted_at")).alias("template_id"), "xyt")
             .join(needed, "template_id", "left_semi")
             .dropDuplicates(["template_id"]))
    usable_ids = texts.select("template_id")
    pairs = (older.select("request_id", F.col("p_version").alias("probe_id"), F.col("g_version").alias("gallery_id"))
             .join(usable_ids.withColumnRenamed("template_id", "probe_id"), "probe_id", "left_semi")
             .join(usable_ids.withColumnRenamed("template_id", "gallery_id"), "gallery_id", "left_semi"))
    rescored = pairs.join(score_listed(pairs, with_minutiae(texts, ["template_id"])), ["probe_id", "gallery_id"])
    joined = (verified.select("request_id", F.col("score").alias("latest"))
              .join(rescored.select("request_id", F.col("score").alias("_older")), "request_id", "left")
              .join(same, "request_id", "left"))
    score = F.when(F.col("_same"), F.col("latest")).otherwise(F.col("_older"))
    return joined.select("request_id", score.cast("int").alias("score"),
                         (~score.eqNullSafe(F.col("latest"))).alias("changed"))
