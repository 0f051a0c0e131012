"""Rank all documents for each of a set of search items, by whole-number BM25 scores.

A score depends only on how often a document holds the items' words and on its length.
Each document is therefore cut down to its *bag*: the counts of the words that any item
uses. Documents with the same bag and the same length factor form a class. Grouping hashes
the classes and compares whole bags, so a class never mixes two of them. Each class is
scored once, and only the classes that reach a place among an item's best are expanded into
their documents, in ascending order of doc_id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from whorl.llm.decontamination import index_words
from whorl.llm.text import fold, stored
from whorl.llm.word_bytes import folded_words, text_blocks

TOP = 50
# Items, and words of all items together, that are searched at once; more take several rounds.
ROUND_ITEMS, ROUND_WORDS = 2_000, 2_000_000
# Scores held at once: classes times items.
BLOCK_SCORES = 4_000_000

BAG = np.dtype([("term", "<i4"), ("count", "<i4")])


def item_words(items: DataFrame) -> DataFrame:
    """The distinct words of every item: item_id, term. Rows that repeat an item_id are one item."""
    words = items.where("item_id is not null").select("item_id", F.explode(index_words(F.col("text"))).alias("word"))
    return words.select("item_id", fold(F.col("word")).alias("term")).distinct()


def document_bags(documents: DataFrame, terms: list[str]) -> DataFrame:
    """Per row: doc_id, n (all its words) and bag, the counts of its words among ``terms``.

    A bag lists (number of the term, count) in order of terms as packed bytes, so equal bags are equal values.
    """
    known = pa.array([t.encode() for t in terms], pa.large_binary())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            words, bounds = folded_words(block.column("text"))
            term = pc.index_in(words, value_set=known).fill_null(-1).to_numpy().astype(np.int64)
            row = np.repeat(np.arange(len(block)), np.diff(bounds))
            keys, counts = np.unique((row * len(terms) + term)[term >= 0], return_counts=True)
            entries = np.empty(len(keys), BAG)
            entries["term"], entries["count"] = keys % len(terms), counts
            offsets = np.searchsorted(keys, np.arange(len(block) + 1) * len(terms)) * BAG.itemsize
            bags = pa.Array.from_buffers(pa.large_binary(), len(block), [None, pa.py_buffer(offsets), pa.py_buffer(entries)])
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(np.diff(bounds)), bags.cast(pa.binary())],
                                             ["doc_id", "n", "bag"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n long, bag binary")


def unpacked(bags: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All entries of a column of bags, and the bounds of each bag's entries."""
    column = bags.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    entries = np.frombuffer(data, BAG, (offsets[-1] - offsets[0]) // BAG.itemsize, offsets[0]) if offsets[-1] > offsets[0] else np.empty(0, BAG)
    return entries, (offsets - offsets[0]) // BAG.itemsize


def document_frequencies(bags: DataFrame, n_terms: int) -> DataFrame:
    """In how many documents each term occurs: term (its number), df."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            total += np.bincount(unpacked(batch.column("bag"))[0]["term"], minlength=n_terms)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"term": used, "df": total[used]})

    return bags.select("bag").mapInArrow(count, "term long, df long").groupBy("term").agg(F.sum("df").alias("df"))


def class_scores(classes: DataFrame, weights: np.ndarray, postings: np.ndarray, first: np.ndarray, n_items: int, top: int) -> DataFrame:
    """Scores of classes (class, first, m, bag) that may be among an item's ``top``: class, first, item (its number), score.

    Term ``t`` has the items ``postings[first[t]:first[t + 1]]``. Each task leaves out what can't
    be in its own best ``top`` and keeps all ties.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros((top, n_items), np.int64)
        rows_at_once = max(1, BLOCK_SCORES // n_items)
        for whole in batches:
            for begin in range(0, len(whole), rows_at_once):
                batch = whole.slice(begin, rows_at_once)
                entries, bounds = unpacked(batch.column("bag"))
                row = np.repeat(np.arange(len(batch)), np.diff(bounds))
                m = batch.column("m").to_numpy()[row]
                count, term = entries["count"].astype(np.int64), entries["term"]
                value = weights[term] * (1_000_000_000 * count // (1000 * count + 20 * m))
                scores = np.zeros((len(batch), n_items), np.int64)
                # A term's value goes to each of its items.
                sizes = first[term + 1] - first[term]
                entry = np.repeat(np.arange(len(term)), sizes)
                item = postings[np.arange(len(entry)) - np.repeat(np.cumsum(sizes) - sizes - first[term], sizes)]
                np.add.at(scores.reshape(-1), row[entry] * n_items + item, value[entry])
                best = np.partition(np.concatenate([best, scores]), -top, axis=0)[-top:]
                r, i = np.nonzero((scores > 0) & (scores >= best[0]))
                same = [batch.column(c).take(pa.array(r)) for c in ("class", "first")]
                yield pa.RecordBatch.from_arrays([*same, pa.array(i), pa.array(scores[r, i])], ["class", "first", "item", "score"])

    return classes.select("class", "first", "m", "bag").mapInArrow(score, "class long, first long, item long, score long")


def _search_round(documents: DataFrame, words: DataFrame, top: int) -> DataFrame:
    """``rank_documents`` for items whose words, ``words``, fit into every task."""
    spark = documents.sparkSession
    rows = words.orderBy("term", "item_id").collect()  # about ``ROUND_WORDS`` at most, or one item's
    if not rows:
        return spark.createDataFrame([], f"item_id {words.schema['item_id'].dataType.simpleString()}, rank int, doc_id long, score long")
    terms = sorted({r["term"] for r in rows})
    items = sorted({r["item_id"] for r in rows})
    number, item_number = {t: k for k, t in enumerate(terms)}, {i: k for k, i in enumerate(items)}
    pairs = np.array(sorted((number[r["term"]], item_number[r["item_id"]]) for r in rows), np.int64)
    first = np.searchsorted(pairs[:, 0], np.arange(len(terms) + 1))

    bags = stored(document_bags(documents, terms), "document-bags")
    total = bags.agg(F.count(F.when(F.col("n") > 0, 1)).alias("N"), F.sum("n").alias("L")).first()
    n_docs, n_words = total["N"], max(total["L"] or 0, 1)
    weight = F.floor(1000 * F.log((2.0 * n_docs + 2) / (2 * F.col("df") + 1)))
    weights = np.zeros(len(terms), np.int64)
    for r in document_frequencies(bags, len(terms)).select("term", weight.alias("w")).collect():  # one row per term
        weights[r["term"]] = r["w"]

    # Decimals hold the product for any corpus size.
    m = F.expr(f"100 - 50 + (50 * cast(n as decimal(20, 0)) * {n_docs}BD) div {n_words}BD").cast("long")
    measured = bags.where("doc_id is not null and length(bag) > 0").select("doc_id", m.alias("m"), "bag")
    classes = stored(measured.groupBy(F.xxhash64("m", "bag").alias("hash"), "m", "bag").agg(F.min("doc_id").alias("first"))
                     .withColumn("class", F.monotonically_increasing_id()), "bag-classes")
    scored = class_scores(classes, weights, pairs[:, 1], first, len(items), top)
    order = [F.desc("score"), "first"]
    best = stored(scored.withColumn("place", F.row_number().over(Window.partitionBy("item").orderBy(*order)))
                  .where(F.col("place") <= top).select("item", "class", "score"), "best-classes")
    # At most ``top`` classes an item are expanded, and of each only its first ``top`` documents can have a place.
    wanted = classes.join(F.broadcast(best.select("class").distinct()), "class", "left_semi").select("class", "hash", "m", "bag")
    members = (measured.withColumn("hash", F.xxhash64("m", "bag")).join(F.broadcast(wanted), ["hash", "m", "bag"]).select("class", "doc_id")
               .withColumn("place", F.row_number().over(Window.partitionBy("class").orderBy("doc_id"))).where(F.col("place") <= top))
    ranked = (best.join(members.drop("place"), "class")
              .withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")))
              .where(F.col("rank") <= top))
    names = spark.createDataFrame(list(enumerate(items)), "item long, item_id " + words.schema["item_id"].dataType.simpleString())
    return ranked.join(F.broadcast(names), "item").select("item_id", F.col("rank").cast("int"), "doc_id", "score")


def rank_documents(documents: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """Each item's ``top`` documents with a score above 0: item_id, rank, doc_id, score.

    Equal scores are ranked by ascending doc_id. Null and empty texts match nothing, nor do
    rows without an id. Rows that repeat an item_id are one item with all their words; a
    repeated document row takes a place of its own.
    """
    words = stored(item_words(items), "item-words")
    size = words.agg(F.count("*").alias("words"), F.count_distinct("item_id").alias("items")).first()
    rounds = 1 + max(size["words"] // ROUND_WORDS, size["items"] // ROUND_ITEMS)
    if rounds == 1:
        return _search_round(documents, words, top)
    part = F.pmod(F.xxhash64("item_id"), F.lit(rounds))
    results = [_search_round(documents, words.where(part == k), top) for k in range(rounds)]
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out
