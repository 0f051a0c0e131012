"""Quality classifier: document evidence combined with what its site is like.

Two logistic regressions, trained on labelled documents, give each text its
log-odds of being low quality and of being toxic. A hierarchical empirical Bayes
model then adds what is known of the site: the share of bad documents per host,
and per path below it, is shrunk towards the level above, so that a host with
few documents keeps close to the corpus average and a large one speaks for itself.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whorl.llm.flagged_terms import count_flagged, flagged_terms, labelled_sample
from whorl.llm.text import evaluated, filled, stored, words_of

# The site of a document: its host, then the path below it.
HOST, PATH = "source", "lang"
# How far a site's own record may move a document's log-odds either way.
MAX_SHIFT = 2.0


@dataclass(frozen=True)
class Evidence:
    """A linear score over ``text_features``: log-odds of a label."""

    weights: list[float]
    intercept: float

    def log_odds(self, features: list[Column]) -> Column:
        return sum((F.lit(w) * f for w, f in zip(self.weights, features)), F.lit(self.intercept))


@dataclass(frozen=True)
class QualityModel:
    """Evidence for low quality and for toxicity, and the flagged terms that the latter counts."""

    low: Evidence
    toxic: Evidence
    terms: list[str]


N_FEATURES = 7


def text_features(df: DataFrame, keep: list[str], terms: list[str]) -> DataFrame:
    """``keep`` plus n_words and ``features``: numbers from 0 to 1 that describe the text's make-up.

    Per word: symbols, exclamation and question marks, runs of capitals, digits and
    words that repeat the one before; then whether flagged terms occur, and how
    many. All are 0 for a text without words.
    """
    text = filled(F.col("text"))
    count = lambda pattern: F.regexp_count(text, F.lit(pattern))
    df = evaluated(df, keep, words=words_of(F.col("text")), flagged=count_flagged(text, terms),
                   counts=F.array(*[count(p) for p in ("[#*$%&|<>]", "[!?]", "[A-Z]{3}", "[0-9]")]))
    repeated = F.size(F.filter("words", lambda w, i: F.coalesce(w == F.get("words", i - 1), F.lit(False))))
    share = lambda n: F.least(n / F.greatest(F.size("words"), F.lit(1)), F.lit(1.0))
    flagged = [F.least(F.col("flagged"), F.lit(most)) / most for most in (1, 3)]
    features = F.array(*[share(F.get("counts", F.lit(k))) for k in range(4)], share(repeated), *flagged)
    return df.select(*keep, F.size("words").alias("n_words"), features.alias("features"))


def _fit(rows: DataFrame, label: str) -> Evidence:
    """A regression of ``label`` on the features; no evidence when the label has one value only."""
    counts = {r[label]: r["count"] for r in rows.groupBy(label).count().collect()}
    bad, good = counts.get(1, 0), counts.get(0, 0)
    if not bad or not good:
        return Evidence([], math.log((bad + 0.5) / (good + 0.5)))
    fitted = LogisticRegression(maxIter=30, regParam=0.001).fit(
        rows.select(F.col(label).cast("double").alias("label"), array_to_vector("features").alias("features")))
    return Evidence([float(w) for w in fitted.coefficients], float(fitted.intercept))


def fit_quality_model(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Train on a bounded sample of labelled documents (``flagged_terms.MAX_LABELLED``)."""
    sample = stored(labelled_sample(documents, labels), "quality-sample")
    terms = flagged_terms(sample)
    labelled = sample.select("text", (1 - F.col("quality")).alias("low"), "toxic")
    rows = stored(text_features(labelled, ["low", "toxic"], terms), "quality-features")
    return QualityModel(_fit(rows, "low"), _fit(rows, "toxic"), terms)


def site_priors(scored: DataFrame) -> DataFrame:
    """Per host and path, the share of bad documents, shrunk level by level.

    ``scored`` has host, path and ``bad``, the probability from the text alone. A
    level's estimate is (sum of bad + m * estimate above) / (documents + m). The
    strength m comes from the data: the less the sites of a level differ, the larger
    it is (beta-binomial moments). Returns host, path, n, site_bad and corpus_bad.
    """
    paths = scored.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("bad").alias("bad"))
    hosts = paths.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("bad").alias("host_bad"))
    corpus = hosts.agg((F.sum("host_bad") / F.sum("host_n")).alias("corpus_bad"))

    def strength(rows: DataFrame, n: str, bad: str, name: str) -> DataFrame:
        """One row: how many documents the estimate above counts for."""
        mean = F.sum(bad) / F.sum(n)
        spread = F.sum(F.col(n) * F.pow(F.col(bad) / F.col(n), F.lit(2))) / F.sum(n) - mean * mean
        sampling = mean * (1 - mean) * F.count("*") / F.sum(n)
        between = F.greatest(spread - sampling, F.lit(1e-4))
        return rows.agg(F.least(F.greatest(mean * (1 - mean) / between - 1, F.lit(10.0)), F.lit(10_000.0)).alias(name))

    # Each of the three tables joined here has one row.
    known = (corpus.crossJoin(strength(hosts, "host_n", "host_bad", "host_m"))
             .crossJoin(strength(paths, "n", "bad", "path_m")))
    hosts = hosts.crossJoin(known).withColumn(
        "host_share", (F.col("host_bad") + F.col("host_m") * F.col("corpus_bad")) / (F.col("host_n") + F.col("host_m")))
    site = (F.col("bad") + F.col("path_m") * F.col("host_share")) / (F.col("n") + F.col("path_m"))
    return paths.join(hosts, "host").select("host", "path", "n", site.alias("site_bad"), "corpus_bad")


def classify_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """One row per document row: doc_id, text log-odds, site_bad, p_low, p_toxic, kept.

    A document is kept when neither probability reaches one half. Null and empty
    texts carry no evidence of quality and aren't kept. Missing hosts and paths
    form a site of their own. Repeated rows are judged alike.
    """
    key = lambda name: F.coalesce(F.concat(F.lit("="), F.col(name)), F.lit(""))
    rows = documents.select("doc_id", "text", key(HOST).alias("host"), key(PATH).alias("path"))
    names = ["doc_id", "host", "path"]
    rows = text_features(rows, names, model.terms)
    features = [F.get("features", F.lit(k)) for k in range(N_FEATURES)]
    scored = stored(rows.select(*names, "n_words", model.low.log_odds(features).alias("low_odds"),
                                model.toxic.log_odds(features).alias("toxic_odds")), "quality-evidence")
    probability = lambda odds: 1 / (1 + F.exp(-odds))
    logit = lambda p: F.log(p / (1 - p))
    bounded = lambda p: F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    bad = F.greatest(probability(F.col("low_odds")), probability(F.col("toxic_odds")))
    sites = stored(site_priors(scored.select("host", "path", bad.alias("bad"))), "quality-sites")
    shift = logit(bounded(F.col("site_bad"))) - logit(bounded(F.col("corpus_bad")))
    shift = F.least(F.greatest(shift, F.lit(-MAX_SHIFT)), F.lit(MAX_SHIFT))
    judged = scored.join(sites, ["host", "path"]).select(
        "doc_id", "low_odds", "toxic_odds", "site_bad", "n_words",
        probability(F.col("low_odds") + shift).alias("p_low"), probability(F.col("toxic_odds") + shift).alias("p_toxic"))
    kept = (F.col("n_words") > 0) & (F.col("p_low") < 0.5) & (F.col("p_toxic") < 0.5)
    return judged.withColumn("kept", kept)
