"""Draw documents that resemble a target text collection, by hashed n-gram importance weights.

Every word and word pair falls into one of ``BUCKETS`` buckets by its CRC-32. A bucket's
gain is the log ratio of its frequency in the target texts to that in the corpus, and a
document's weight the mean gain of its features. Gumbel noise drawn from the document's id
turns the highest scores into a weighted sample without replacement that reruns repeat.

The checksums are computed for many features at once: the distinct features of a batch are
grouped by length into byte matrices, and one step per column updates all checksums of a
group. They are then dealt back to every place where the feature stands.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from whorl.llm.text import stored
from whorl.llm.word_bytes import folded_words, text_blocks

BUCKETS = 10_000
# A longer feature, rarely more than one word without any blank, gets its checksum by itself.
LONGEST_COLUMN = 256

_TABLE = np.array([zlib.crc32(bytes([b])) for b in range(256)], np.uint32)
# crc32 of one byte starts from an inverted register; undo that to get the plain step table.
_STEP = (_TABLE ^ np.uint32(0xFFFFFFFF) ^ np.uint32(0x00FFFFFF))[np.arange(256) ^ 0xFF]


def checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of every slice ``data[start:end]``."""
    sizes = ends - starts
    out = np.zeros(len(starts), np.uint32)
    order = np.argsort(sizes, kind="stable")
    lengths, first = np.unique(sizes[order], return_index=True)
    for length, rows in zip(lengths, np.split(order, first[1:])):
        if length > LONGEST_COLUMN:
            out[rows] = [zlib.crc32(data[starts[r]:ends[r]]) for r in rows]
            continue
        matrix = data[starts[rows, None] + np.arange(length)]
        register = np.full(len(rows), 0xFFFFFFFF, np.uint32)
        for column in matrix.T:
            register = _STEP[(register ^ column) & np.uint32(0xFF)] ^ (register >> np.uint32(8))
        out[rows] = ~register
    return out


def feature_buckets(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all words and of all pairs that start at a word, and the bounds of each text's words.

    A text's last word starts no pair: its pair bucket is -1.
    """
    words, bounds = folded_words(texts)
    n = len(words)
    if not n:
        return np.empty(0, np.int64), np.empty(0, np.int64), bounds
    encoded = words.dictionary_encode()
    code = encoded.indices.to_numpy().astype(np.int64)
    # The words again, with one blank between them.
    offsets = np.frombuffer(words.buffers()[1], np.int64)
    letters = np.frombuffer(words.buffers()[2], np.uint8)
    line = np.full(len(letters) + n, ord(" "), np.uint8)
    line[np.arange(len(letters)) + np.repeat(np.arange(n), np.diff(offsets))] = letters
    start, end = offsets[:-1] + np.arange(n), offsets[1:] + np.arange(n)

    last = np.zeros(n, bool)
    last[bounds[1:][bounds[1:] > bounds[:-1]] - 1] = True
    head = np.flatnonzero(~last)
    size = len(encoded.dictionary)
    place, distinct = pd.factorize(np.concatenate([code, size + code[head] * size + code[head + 1]]))
    # Any place of a feature shows its bytes; the first one is kept.
    at = np.empty(len(distinct), np.int64)
    at[place[::-1]] = np.arange(len(place))[::-1]
    starts, ends = np.concatenate([start, start[head]]), np.concatenate([end, end[head + 1]])
    bucket = (checksums(line, starts[at], ends[at]) % np.uint32(buckets)).astype(np.int64)[place]
    pairs = np.full(n, -1, np.int64)
    pairs[head] = bucket[n:]
    return bucket[:n], pairs, bounds


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """How many features of all texts fall into each bucket: bucket, n. Empty buckets have no row."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for block in text_blocks(batches):
            words, pairs, _ = feature_buckets(block.column("text"), buckets)
            total += np.bincount(words, minlength=buckets) + np.bincount(pairs[pairs >= 0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": total[used]})

    return texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(documents: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Every bucket's gain: 1000 times the log of its smoothed frequency in ``target`` over that in ``documents``."""
    s, t = (stored(bucket_counts(texts, buckets), "bucket-counts") for texts in (documents, target))
    total = lambda counts: float(counts.agg(F.sum("n")).first()[0] or 0)
    s_all, t_all = total(s), total(t)
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("double") + 1
    ratio = count("t") * (s_all + buckets) / (count("s") * (t_all + buckets))
    rows = (documents.sparkSession.range(buckets).withColumnRenamed("id", "bucket")
            .join(s.withColumnRenamed("n", "s"), "bucket", "left").join(t.withColumnRenamed("n", "t"), "bucket", "left")
            .select("bucket", F.floor(1000 * F.log(ratio)).alias("gain")))
    gains = np.zeros(buckets, np.int64)
    for row in rows.collect():  # one row per bucket, whatever the size of the corpus
        gains[row["bucket"]] = row["gain"]
    return gains


def document_weights(documents: DataFrame, gains: np.ndarray) -> DataFrame:
    """Per row: doc_id, n_words, n_features and weight, the mean gain of its features rounded down (0 without any)."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        padded = np.append(gains, 0)  # the last word of a text starts no pair and looks up place -1
        for block in text_blocks(batches):
            words, pairs, bounds = feature_buckets(block.column("text"), len(gains))
            sums = np.concatenate([[0], np.cumsum(padded[words] + padded[pairs])])
            n = np.diff(bounds)
            features = np.maximum(2 * n - 1, 0)
            weight = (sums[bounds[1:]] - sums[bounds[:-1]]) // np.maximum(features, 1)
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(n), pa.array(features), pa.array(weight)],
                                             ["doc_id", "n_words", "n_features", "weight"])

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """1000 times standard Gumbel noise, rounded down, fixed by seed and id."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(documents: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20,
             seed: int = 7, buckets: int = BUCKETS) -> DataFrame:
    """One row per document row: doc_id, n_features, weight, score, rank.

    Of the documents with at least ``min_words`` words, the ``percent`` with the highest
    scores are drawn and ranked from 1, equal scores by ascending doc_id. The others' rank is
    null. Null and empty texts have no features and weight 0. A row without a doc_id has
    neither score nor rank and doesn't count. An empty target changes only the weights.
    """
    weighed = document_weights(documents, bucket_gains(documents, target, buckets))
    scored = stored(weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)), "document-scores")
    able = (F.col("n_words") >= min_words) & F.col("score").isNotNull()
    # Scores are whole numbers in a fixed range of some ten thousands, so one task can add up their counts.
    by_score = scored.where(able).groupBy("score").agg(F.count("*").alias("n"))
    places = by_score.select("score", F.coalesce(F.sum("n").over(
        Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("above"))
    drawn = scored.where(able).count() * percent // 100
    # Only documents whose score may be drawn are put in order, a score at a time.
    within = Window.partitionBy("score").orderBy("doc_id", "weight", "n_features")
    ranked = (scored.where(able).join(F.broadcast(places.where(F.col("above") < drawn)), "score")
              .withColumn("rank", F.col("above") + F.row_number().over(within)))
    columns = ["doc_id", "n_features", "weight", "score"]
    chosen = ranked.select(*columns, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
    others = scored.join(F.broadcast(places.where(F.col("above") < drawn).select(F.col("score").alias("drawn"))),
                         able & (F.col("score") == F.col("drawn")), "left_anti")
    return chosen.unionByName(others.select(*columns, F.lit(None).cast("long").alias("rank")))
