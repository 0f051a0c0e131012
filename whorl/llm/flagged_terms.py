"""Terms that labelled texts show to be abusive, learned from document labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whorl.llm.text import constants, evaluated, filled, fold, stored

# Everything but letters: ASCII other than A-Z and a-z.
LETTER_GAP = "[\\x00-\\x40\\x5B-\\x60\\x7B-\\x7F]+"

# A term is a word, or the start of longer words: their first 5 or 7 letters and a star.
STEMS = (5, 7)

MAX_LABELLED = 20_000
MAX_TERMS = 500
MIN_EVIDENCE = 25.0


def labelled_sample(documents: DataFrame, labels: DataFrame, max_rows: int = MAX_LABELLED) -> DataFrame:
    """At most about ``max_rows`` labelled documents: doc_id, text, source, lang, quality, toxic.

    The rows kept are those whose hashed id falls under the share that fits the
    bound, so reruns agree. A document without both labels isn't used, and one
    with several label rows takes the worst of each.
    """
    known = (labels.where("doc_id is not null and quality is not null and toxic is not null")
             .groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic")))
    share = min(1.0, max_rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < int(share * 1_000_003) + 1)
    return documents.select("doc_id", "text", "source", "lang").join(chosen, "doc_id")


def _stem(word: Column, n: int) -> Column:
    """The first ``n`` letters of a longer word and a star; null for shorter words."""
    return F.when(F.char_length(word) > n, F.concat(F.substring(word, 1, n), F.lit("*")))


def flagged_terms(sample: DataFrame, label: str = "toxic", max_terms: int = MAX_TERMS) -> list[str]:
    """Terms that mark documents with ``label`` = 1, strongest first, at most ``max_terms``.

    A term's support is the number of different words before it, on either side
    of the label: copies of one text repeat its phrases and so count once. The
    evidence is the log-likelihood ratio of that support against each side's
    size; the least evidence asked for suits tests of a million words at once.
    """
    words = evaluated(sample, [label], words=F.split(fold(filled(F.col("text"))), LETTER_GAP))
    pairs = words.select(label, F.inline(F.transform("words", lambda w, i: F.struct(
        w.alias("term"), F.xxhash64(F.get("words", i - 1)).alias("before"))))).where("term != ''").distinct()
    forms = F.array("term", *[_stem(F.col("term"), n) for n in STEMS])
    pairs = pairs.select(label, "before", F.explode(forms).alias("term")).where("term is not null").distinct()
    # Stored, since the totals read it again.
    by_term = stored(pairs.groupBy("term").agg(
        F.sum(F.col(label)).alias("a"), F.sum(1 - F.col(label)).alias("b")), "quality-terms")
    total = by_term.agg(F.sum("a").alias("all_a"), F.sum("b").alias("all_b"))
    n, share = F.col("a") + F.col("b"), F.col("all_a") / (F.col("all_a") + F.col("all_b"))
    part = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    evidence = 2 * (part(F.col("a"), n * share) + part(F.col("b"), n * (1 - share)))
    # The totals are one row.
    strong = (by_term.crossJoin(total).where(F.col("a") > share * n)
              .withColumn("evidence", evidence).where(F.col("evidence") >= MIN_EVIDENCE)
              .where(F.col("a") >= 0.95 * n)
              .orderBy(F.desc("evidence"), "term").limit(max_terms))
    return [row["term"] for row in strong.select("term").collect()]


def count_flagged(text: Column, terms: list[str]) -> Column:
    """How many different ``terms`` the text's words match, in any case.

    One lookup of every word's first letters leaves few words to compare with the terms.
    """
    if not terms:
        return F.lit(0)
    start = min(STEMS)
    starts = sorted({t.rstrip("*")[:start] for t in terms})
    words = F.filter(F.split(F.lower(filled(text)), LETTER_GAP), lambda w: F.substring(w, 1, start).isin(starts))

    def matches(words: Column) -> Column:
        whole = [t for t in terms if not t.endswith("*")]
        total = F.size(F.array_intersect(words, constants(whole))) if whole else F.lit(0)
        for n in STEMS:
            if stems := [t for t in terms if t.endswith("*") and len(t) == n + 1]:
                total = total + F.size(F.array_intersect(F.transform(words, lambda w: _stem(w, n)), constants(stems)))
        return total

    # Inside an array of one, the words are computed once for all comparisons.
    return F.get(F.transform(F.array(words), matches), F.lit(0))
