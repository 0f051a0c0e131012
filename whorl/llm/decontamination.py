"""Benchmark decontamination with a positional inverted index.

The benchmark's windows of consecutive words are looked up in the corpus like
phrases in a search engine. The index has one posting (term, doc_id, position)
for each corpus word that the benchmark also uses. A window's lists are
intersected from its rarest term on, each position shifted by the term's offset,
so that frequent words are looked at only where the rare ones already agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whorl.llm.text import fold, stored, words_of

# Every ASCII character but digits and letters separates words.
GAP = "[\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"
WINDOW = 10
FIRST_TERMS = 2


def index_words(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, in order."""
    return words_of(text, GAP)


def postings(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """The corpus index for ``terms`` (term): one row (doc_id, term, pos) for each occurrence."""
    words = documents.select("doc_id", F.posexplode(index_words(F.col("text"))).alias("pos", "word"))
    return words.select("doc_id", "pos", fold(F.col("word")).alias("term")).join(terms, "term")


def benchmark_windows(benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """Each item's windows: item_id, phrase (words joined by blanks), terms (the words).

    An item of fewer than ``size`` words is one window; one without words has none.
    """
    items = benchmark.select("item_id", F.transform(index_words(F.col("text")), fold).alias("words"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - size, F.lit(0)))
    return (items.where("item_id is not null and size(words) > 0")
            .select("item_id", "words", F.explode(starts).alias("start"))
            .select("item_id", F.slice("words", F.col("start") + 1, size).alias("terms"))
            .select("item_id", F.concat_ws(" ", "terms").alias("phrase"), "terms").distinct())


def _ranked_terms(documents: DataFrame, windows: DataFrame) -> DataFrame:
    """Per window and word: phrase, n_terms, term, shift (its place in the window), rarity (0: rarest).

    Windows with a term that the corpus lacks can't occur and are left out.
    """
    placed = (windows.select("phrase", "terms").distinct()
              .select("phrase", F.size("terms").alias("n_terms"), F.posexplode("terms").alias("shift", "term")))
    counts = postings(documents, placed.select("term").distinct()).groupBy("term").agg(F.count("*").alias("n"))
    ranked = (placed.join(counts, "term")
              .groupBy("phrase", "n_terms").agg(F.sort_array(F.collect_list(F.struct("n", "shift", "term"))).alias("t"))
              .where(F.size("t") == F.col("n_terms")))  # at most ``WINDOW`` terms each
    return ranked.select("phrase", "n_terms", F.posexplode("t").alias("rarity", "t")).select(
        "phrase", "n_terms", "t.term", "t.shift", "rarity")


def phrase_matches(documents: DataFrame, windows: DataFrame) -> DataFrame:
    """Every occurrence of a window in the corpus: doc_id, start, phrase, n_terms.

    The ``FIRST_TERMS`` rarest terms are intersected over the whole corpus. The
    other terms are then looked up only in the documents that are left.
    """
    ranked = stored(_ranked_terms(documents, windows), "window-terms")
    early = ranked.where(F.col("rarity") < FIRST_TERMS)
    lists = postings(documents, early.select("term").distinct()).join(early, "term")
    needed = F.least(F.col("n_terms"), F.lit(FIRST_TERMS))
    begun = (lists.groupBy("phrase", "n_terms", "doc_id", (F.col("pos") - F.col("shift")).alias("start"))
             .agg(F.count("*").alias("met")).where(F.col("met") == needed).drop("met"))
    begun = stored(begun, "phrase-candidates")

    rest = ranked.where(F.col("rarity") >= FIRST_TERMS)
    expected = begun.join(rest.drop("n_terms"), "phrase").select(
        "doc_id", "phrase", "n_terms", "start", (F.col("start") + F.col("shift")).alias("pos"), "term")
    left = documents.select("doc_id", "text").join(begun.select("doc_id").distinct(), "doc_id", "left_semi")
    found = (postings(left, rest.select("term").distinct()).join(expected, ["doc_id", "pos", "term"])
             .groupBy("doc_id", "phrase", "n_terms", "start").agg(F.count("*").alias("met"))
             .where(F.col("met") == F.col("n_terms") - FIRST_TERMS).drop("met"))
    return found.unionByName(begun.where(F.col("n_terms") <= FIRST_TERMS)).select("doc_id", "start", "phrase", "n_terms")


def proximity_matches(documents: DataFrame, windows: DataFrame, slop: int = 5) -> DataFrame:
    """Windows whose rarest terms occur in a document in almost the right distance.

    Returns doc_id, phrase and ``n_near``: how often the two rarest terms stand at
    their distance in the window, give or take ``slop`` words. This catches edited
    passages that ``phrase_matches`` no longer finds. Single-word windows aren't searched.
    """
    ranked = _ranked_terms(documents, windows).where("n_terms > 1 and rarity < 2")
    lists = stored(postings(documents, ranked.select("term").distinct()).join(ranked, "term")
                   .select("doc_id", "phrase", "rarity", (F.col("pos") - F.col("shift")).alias("start")), "near-lists")
    width = slop + 1
    first = lists.where("rarity = 0").select("doc_id", "phrase", "start", F.explode(F.array(
        *[F.floor(F.col("start") / width) + k for k in (-1, 0, 1)])).alias("cell"))
    second = lists.where("rarity = 1").select(
        "doc_id", "phrase", F.col("start").alias("other"), F.floor(F.col("start") / width).alias("cell"))
    near = first.join(second, ["doc_id", "phrase", "cell"]).where(F.abs(F.col("start") - F.col("other")) <= slop)
    return near.groupBy("doc_id", "phrase").agg(F.countDistinct("start").alias("n_near"))


def contamination(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """One row per document row: doc_id, n_words, n_hit, n_items, items_sha256, contaminated.

    ``n_hit`` counts the words inside any occurrence of a benchmark window,
    ``n_items`` the items with such windows; ``items_sha256`` is the digest of
    their ids, sorted as strings and joined by commas. Null and empty texts have no
    words, and an empty benchmark marks nothing. Rows that repeat a doc_id must
    repeat its text. Rows without a doc_id are never contaminated.
    """
    windows = stored(benchmark_windows(benchmark, size), "benchmark-windows")
    distinct = documents.select("doc_id", "text").where("doc_id is not null").dropDuplicates(["doc_id"]) \
        if _has_repeats(documents) else documents.select("doc_id", "text").where("doc_id is not null")
    found = stored(phrase_matches(distinct, windows), "phrase-matches")
    hit = (found.select("doc_id", F.explode(F.sequence("start", F.col("start") + F.col("n_terms") - 1)).alias("pos"))
           .distinct().groupBy("doc_id").agg(F.count("*").alias("n_hit")))
    # A document has at most as many items as the benchmark.
    items = (found.select("doc_id", "phrase").distinct().join(windows.select("phrase", "item_id"), "phrase")
             .groupBy("doc_id").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items")))
    counted = documents.select("doc_id", F.size(index_words(F.col("text"))).cast("long").alias("n_words"))
    out = counted.join(hit.join(items, "doc_id"), "doc_id", "left")
    return out.select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                      F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
                      F.sha2(F.coalesce(F.concat_ws(",", "items"), F.lit("")), 256).alias("items_sha256"),
                      F.col("n_hit").isNotNull().alias("contaminated"))


def _has_repeats(documents: DataFrame) -> bool:
    """Whether a doc_id stands on more than one row."""
    return not documents.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").isEmpty()
