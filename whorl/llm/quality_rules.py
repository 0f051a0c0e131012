"""Quality rules: text statistics and a decision list learned from labelled documents.

Each document gets a row of statistics. Fixed base rules reject texts that are
too short or too repetitive. For the rest, sequential covering learns an ordered
list of threshold conjunctions from labelled documents ("symbols_per_word >= 0.6
and n_words >= 40 -> reject"), which runs as one Spark conditional expression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whorl.llm.flagged_terms import count_flagged, flagged_terms, labelled_sample
from whorl.llm.text import WORD, constants, evaluated, filled, stored, words_of

# A power of two: hashes of windows are put together by halves.
WINDOW = 8
BINS = 32
FEATURES = ["symbols_per_word", "marks_per_word", "capital_share", "chars_per_word",
            "dup_line_share", "repeat_share", "n_flagged"]


def _repeated_words(df: DataFrame, keep: list[str]) -> DataFrame:
    """Add n_repeat_words: words inside windows that occur twice or more in the text.

    Windows are compared by a 64-bit hash. Sorting (hash, position) puts equal
    windows side by side; the words they cover follow from the gaps between
    their sorted positions. Texts without a repeat stop after the first step.
    """
    df = evaluated(df, keep, windows=F.transform("words", lambda w: F.xxhash64(w)))
    step = 1
    while step < WINDOW:
        # Hashes of twice as many words, from those of the two halves.
        n = F.greatest(F.size("windows") - step, F.lit(0))
        df = evaluated(df, keep, windows=F.zip_with(
            F.slice("windows", 1, n), F.slice("windows", step + 1, n), lambda a, b: F.xxhash64(a, b)))
        step *= 2
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    df = evaluated(df, keep, pairs=F.when(repeats, F.sort_array(F.transform(
        "windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    same = lambda p, i, step: F.coalesce(F.get("pairs", i + step)["h"] == p["h"], F.lit(False))
    twice = F.filter("pairs", lambda p, i: F.when(i > 0, same(p, i, -1)).otherwise(False) | same(p, i, 1))
    df = evaluated(df, keep, at=F.sort_array(F.transform(twice, lambda p: p["i"])))
    gaps = F.transform("at", lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get("at", i + 1) - p, F.lit(WINDOW))))
    covered = F.aggregate(gaps, F.lit(0).cast("long"), lambda total, g: total + g)
    return df.select(*keep, F.coalesce(covered, F.lit(0).cast("long")).alias("n_repeat_words"))


def text_statistics(documents: DataFrame, terms: list[str], keep: list[str]) -> DataFrame:
    """``keep`` columns plus statistics of every whole text.

    n_words, word_chars (code points in words), n_symbols (``#*$%&|<>``),
    n_dup_lines (lines with a word that equal an earlier line), n_repeat_words
    (words in 8-word windows found at least twice), and the ratios in
    ``FEATURES``, which the decision list tests. Null and empty texts give 0.
    """
    text = filled(F.col("text"))
    with_word = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    df = evaluated(documents, keep, words=words_of(F.col("text")), full_lines=with_word,
                   counted=F.regexp_replace(text, "[^#*$%&|<>!?A-Z]+", ""),
                   n_flagged=count_flagged(text, terms).cast("long"))
    count = lambda pattern: F.regexp_count("counted", F.lit(pattern)).cast("long")
    df = df.select(*keep, "words", "n_flagged", count("[#*$%&|<>]").alias("n_symbols"),
                   count("[!?]").alias("n_marks"), count("[A-Z]").alias("n_capitals"),
                   F.size("words").cast("long").alias("n_words"),
                   F.char_length(F.concat_ws("", "words")).cast("long").alias("word_chars"),
                   F.size("full_lines").cast("long").alias("n_lines"),
                   (F.size("full_lines") - F.size(F.array_distinct("full_lines"))).cast("long").alias("n_dup_lines"))
    df = _repeated_words(df, [c for c in df.columns if c != "words"])
    per = lambda a, b: F.col(a) / F.greatest(F.col(b), F.lit(1))
    return df.select("*", per("n_symbols", "n_words").alias("symbols_per_word"),
                     per("n_marks", "n_words").alias("marks_per_word"),
                     per("n_capitals", "word_chars").alias("capital_share"),
                     per("word_chars", "n_words").alias("chars_per_word"),
                     per("n_dup_lines", "n_lines").alias("dup_line_share"),
                     per("n_repeat_words", "n_words").alias("repeat_share"))


@dataclass(frozen=True)
class Condition:
    """``feature`` at least (or below) ``threshold``."""

    feature: str
    at_least: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value >= self.threshold if self.at_least else value < self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.at_least else '<'} {self.threshold:g}"


Rule = tuple[Condition, ...]


def _holds(rule: Rule) -> Column:
    met = F.lit(True)
    for condition in rule:
        met = met & condition.column()
    return met


def _best_condition(rows: DataFrame, edges: dict[str, list[float]]) -> tuple[Condition, int, int] | None:
    """The condition that best separates bad from good ``rows``, with the counts it covers.

    ``bins`` holds each feature's number of thresholds reached. One grouped count per
    feature and bin gives the counts of every threshold.
    """
    long = rows.select("bad", F.posexplode("bins").alias("feature", "bin"))
    counted = long.groupBy("feature", "bin").agg(
        F.sum("bad").alias("bad"), F.sum(1 - F.col("bad")).alias("good")).collect()
    best = None
    for place, (feature, cuts) in enumerate(edges.items()):
        bins = {r["bin"]: (r["bad"], r["good"]) for r in counted if r["feature"] == place}
        for k, cut in enumerate(cuts, start=1):
            for at_least in (True, False):
                side = [v for b, v in bins.items() if (b >= k) == at_least]
                bad, good = sum(v[0] for v in side), sum(v[1] for v in side)
                # The share of bad rows with a prior of one bad in three, weighed by how many are caught.
                score = (bad + 1) / (bad + good + 3) * (bad ** 0.25)
                if bad and (best is None or score > best[0] + 1e-12):
                    best = (score, Condition(feature, at_least, cut), int(bad), int(good))
    return best and best[1:]


def learn_decision_list(rows: DataFrame, max_rules: int = 8, max_conditions: int = 3,
                        min_precision: float = 0.9, min_bad: int = 4) -> list[Rule]:
    """An ordered list of rejecting rules for ``rows`` of ``FEATURES`` and ``bad`` (0 or 1).

    Sequential covering: grow a conjunction on two thirds of the rows, one
    condition at a time, until it covers (almost) no good rows. Then drop the last
    conditions as long as its precision on the other third doesn't fall. Keep the
    rule if it is right on at least ``min_precision`` of all rows it covers, and go
    on with the rows that it doesn't cover. Only counts reach the driver.
    """
    held_out = F.pmod(F.xxhash64("row_id"), F.lit(3)) == 0
    shares = F.array(*[F.lit(k / BINS) for k in range(1, BINS)])
    cuts = rows.agg(*[F.percentile_approx(f, shares, 2000).alias(f) for f in FEATURES],
                    *[F.percentile_approx(F.when(F.col("bad") == 1, F.col(f)), shares, 2000).alias(f"bad_{f}")
                      for f in FEATURES]).first()
    edges = {f: sorted({*(cuts[f] or []), *(cuts[f"bad_{f}"] or [])}) for f in FEATURES}
    reached = lambda f: (F.size(F.filter(constants(edges[f], "double"), lambda e: F.col(f) >= e))
                         if edges[f] else F.lit(0))
    rules: list[Rule] = []
    # The sample is bounded and each of its rows is a few numbers: one task counts them without a shuffle.
    left = stored(rows.withColumn("bins", F.array(*[reached(f) for f in FEATURES])), "quality-bins").coalesce(1)
    while len(rules) < max_rules:
        grown: Rule = ()
        covered = left.where(~held_out)
        while len(grown) < max_conditions:
            found = _best_condition(covered, edges)
            if found is None or found[0] in grown:
                break
            grown += (found[0],)
            covered = covered.where(found[0].column())
            if found[2] <= 0.01 * found[1]:
                break
        if not grown:
            break
        sizes = range(1, len(grown) + 1)
        counts = left.agg(*[F.sum(F.when(_holds(grown[:k]) & part, v)).alias(f"{name}{k}")
                            for k in sizes for name, part, v in (
                                ("held_bad", held_out, F.col("bad")), ("held", held_out, F.lit(1)),
                                ("bad", F.lit(True), F.col("bad")), ("all", F.lit(True), F.lit(1)))]).first()
        precision = lambda name, of, k: (counts[f"{name}{k}"] or 0) / max(1, counts[f"{of}{k}"] or 0)
        size = len(grown)
        while size > 1 and precision("held_bad", "held", size - 1) >= precision("held_bad", "held", size):
            size -= 1
        if precision("bad", "all", size) < min_precision or (counts[f"bad{size}"] or 0) < min_bad:
            break
        rules.append(grown[:size])
        left = left.where(~_holds(grown[:size]))
    return rules


def rejected_by(rules: list[Rule]) -> Column:
    """The number (from 1) of the first rule that rejects a row of statistics, else null."""
    verdict = F.lit(None).cast("int")
    for k, rule in reversed(list(enumerate(rules, start=1))):
        verdict = F.when(_holds(rule), F.lit(k)).otherwise(verdict)
    return verdict


def fit_quality_rules(documents: DataFrame, labels: DataFrame) -> tuple[list[Rule], list[str]]:
    """Learn the decision list and the flagged terms from a bounded sample of labelled documents.

    A document is bad when its label says low quality or toxic. The bound on the
    sample is ``flagged_terms.MAX_LABELLED``. Without usable labels both lists are empty.
    """
    sample = stored(labelled_sample(documents, labels), "quality-sample")
    terms = flagged_terms(sample)
    bad = sample.select(F.col("doc_id").alias("row_id"), "text",
                        F.when((F.col("quality") == 0) | (F.col("toxic") == 1), 1).otherwise(0).alias("bad"))
    rows = stored(text_statistics(bad, terms, ["row_id", "bad"]).select("row_id", "bad", *FEATURES), "quality-rows")
    return learn_decision_list(rows), terms


def apply_quality_rules(documents: DataFrame, rules: list[Rule], terms: list[str]) -> DataFrame:
    """One row per document row: doc_id, its statistics, base_failed, rule and kept.

    ``base_failed``: under 20 words, or over 30 % of the words inside repeated
    windows. ``rule``: the first learned rule that rejects the text. ``kept``: neither.
    Null and empty texts have no words and so fail. Repeated rows are judged alike.
    """
    stats = text_statistics(documents, terms, ["doc_id"])
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    judged = stats.select("*", failed.alias("base_failed"), rejected_by(rules).alias("rule"))
    return judged.select("*", (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"))
