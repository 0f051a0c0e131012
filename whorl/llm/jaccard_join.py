"""Join documents whose shingle sets are at least 80 % alike.

All shingles have one global order, by how many documents hold them and then by
hash. The join is partitioned vertically: the range of shingles is cut into
fragments, each task counts one fragment for all documents, and the partial
counts are summed per document or pair.

1. Equal sets form one class, which its smallest doc_id represents.
2. Each fragment finds the shingles that two or more documents share. A document
   less than 80 % of whose shingles are shared can't have a partner and drops out.
3. Two similar sets share one of the rarest 20 % (plus one) of either's shingles.
   Documents that meet in such a shingle are compared: first each with one hub
   per shingle, which joins most copies to their group, then exactly those pairs
   whose groups are still apart.
4. A pair's overlap is again counted by fragment and summed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whorl.llm.shingles import shingle_sets
from whorl.llm.text import stored
from whorl.operators.components import connected_components

PERCENT = 80
FRAGMENT_SHINGLES = 4_000_000
PAIR_FRAGMENTS = 8
FLUSH_SHINGLES = 1_000_000


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id, set size and a 128-bit signature of the set."""
    for batch in batches:
        sizes, low, high = [], [], []
        for _, shingles in shingle_sets(batch.column("text")):
            sizes.append(len(shingles))
            low.append(int(np.bitwise_xor.reduce(shingles).view(np.int64)) if len(shingles) else 0)
            high.append(int((shingles * (shingles >> np.uint64(32) | np.uint64(1))).sum().view(np.int64)) if len(shingles) else 0)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(low, pa.int64()), pa.array(high, pa.int64())],
            ["doc_id", "n_shingles", "low", "high"])


def _to_bytes(hashes: np.ndarray) -> bytes:
    """The upper 48 bits of every hash: enough to tell shingles apart, and a quarter less to move."""
    return (hashes >> np.uint64(16)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _from_bytes(data: list[bytes]) -> np.ndarray:
    packed = np.frombuffer(b"".join(data), np.uint8).reshape(-1, 6)
    hashes = np.zeros((len(packed), 8), np.uint8)
    hashes[:, 2:] = packed
    return hashes.view("<u8").ravel()


PACKED = "part int, docs binary, sizes binary, counts binary, hashes binary, rarity binary"
_PACKED_NAMES = ["part", "docs", "sizes", "counts", "hashes", "rarity"]


def _pack(part: np.ndarray, n_parts: int, docs: np.ndarray, sizes: np.ndarray, hashes: np.ndarray,
          rarity: np.ndarray | None = None) -> pa.RecordBatch:
    """One row per part with its shingles, run by run of equal documents."""
    order = np.argsort(part, kind="stable")
    part, docs, sizes, hashes = part[order], docs[order], sizes[order], hashes[order]
    rarity = None if rarity is None else rarity[order]
    edges = np.searchsorted(part, np.arange(n_parts + 1))
    rows: list[list] = [[] for _ in _PACKED_NAMES]
    for p in np.flatnonzero(np.diff(edges)):
        a, b = edges[p], edges[p + 1]
        runs = np.flatnonzero(np.r_[True, docs[a + 1:b] != docs[a:b - 1]])
        values = (int(p), docs[a:b][runs].tobytes(), sizes[a:b][runs].astype(np.int32).tobytes(),
                  np.diff(np.r_[runs, b - a]).astype(np.int32).tobytes(), _to_bytes(hashes[a:b]),
                  b"" if rarity is None else rarity[a:b].tobytes())
        for column, value in zip(rows, values):
            column.append(value)
    types = [pa.int32(), *[pa.binary()] * 5]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(rows, types)], _PACKED_NAMES)


def _unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """doc_id, set size, hash and rarity of every shingle in the packed rows."""
    read = lambda name, kind: np.concatenate([np.frombuffer(v, kind) for v in table.column(name).to_pylist()])
    counts = read("counts", np.int32)
    return (np.repeat(read("docs", np.int64), counts), np.repeat(read("sizes", np.int32), counts),
            _from_bytes(table.column("hashes").to_pylist()), read("rarity", np.uint8))


def _fragment_of(hashes: np.ndarray, n: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)).astype(np.int32)


def _fragments(df: DataFrame, n: int) -> DataFrame:
    """Cut every document's set into ``n`` fragments of the hash range."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, sets, size = [], [], 0

        def flush() -> pa.RecordBatch:
            counts = np.array([len(s) for s in sets])
            hashes = np.concatenate(sets)
            return _pack(_fragment_of(hashes, n), n, np.repeat(np.array(docs, np.int64), counts), np.repeat(counts, counts), hashes)

        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for row, shingles in shingle_sets(batch.column("text")):
                if len(shingles):
                    docs.append(ids[row])
                    sets.append(shingles)
                    size += len(shingles)
                if size >= FLUSH_SHINGLES:
                    yield flush()
                    docs, sets, size = [], [], 0
        if size:
            yield flush()

    return df.select("doc_id", "text").mapInArrow(cut, PACKED)


def _shared(fragments: DataFrame, n_parts: int) -> DataFrame:
    """Within each fragment keep the shingles of two or more documents, dealt out by document."""
    def count(table: pa.Table) -> pa.Table:
        docs, sizes, hashes, _ = _unpack(table)
        order = np.argsort(hashes, kind="stable")
        ordered = hashes[order]
        first = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
        holders = np.diff(np.r_[first, len(ordered)])
        df = np.empty(len(hashes), np.int64)
        df[order] = np.repeat(holders, holders)
        keep = df > 1
        part = (docs[keep].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % np.uint64(n_parts)
        # Rarity in steps of a quarter power of two: fine enough to order by.
        rarity = np.minimum(4 * np.log2(df[keep]), 255).astype(np.uint8)
        return pa.Table.from_batches([_pack(part.astype(np.int32), n_parts, docs[keep], sizes[keep], hashes[keep], rarity)])

    return fragments.groupBy("part").applyInArrow(count, PACKED)


def _candidate_sets(shared: DataFrame) -> DataFrame:
    """Sum the fragments: documents with enough shared shingles, as doc_id, n, unshared, shingles.

    ``shingles`` holds the shared ones, rarest first. The others come before them in
    the global order.
    """
    def collect(table: pa.Table) -> pa.Table:
        docs, sizes, hashes, rarity = _unpack(table)
        order = np.lexsort((hashes, rarity, docs))
        docs, sizes, hashes = docs[order], sizes[order], hashes[order]
        edges = np.flatnonzero(np.r_[True, docs[1:] != docs[:-1], True]) if len(docs) else np.zeros(1, int)
        rows = [(int(docs[a]), int(sizes[a]), int(sizes[a]) - int(b - a), hashes[a:b].view(np.int64))
                for a, b in zip(edges[:-1], edges[1:]) if 100 * (b - a) >= PERCENT * sizes[a]]
        columns = list(zip(*rows)) or [[], [], [], []]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())))],
                        ["doc_id", "n", "unshared", "shingles"])

    return shared.groupBy("part").applyInArrow(collect, "doc_id long, n long, unshared long, shingles array<long>")


def _linked(pairs: DataFrame, segments: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) whose sets are alike: overlaps are counted by fragment, then summed."""
    one, other = (segments.select(F.col("doc_id").alias(d), "fragment", F.col("hashes").alias(f"{d}_hashes"),
                                  F.col("n").alias(f"{d}_n")) for d in ("a", "b"))
    partial = pairs.join(one, "a").join(other, ["b", "fragment"]).select(
        "a", "b", "a_n", "b_n", F.size(F.array_intersect("a_hashes", "b_hashes")).alias("common"))
    both = F.sum("common")
    return partial.groupBy("a", "b", "a_n", "b_n").agg(both.alias("common")).where(
        100 * F.col("common") >= PERCENT * (F.col("a_n") + F.col("b_n") - F.col("common"))).select("a", "b")


def _may_link(n: Column, place: Column, other_n: Column, other_place: Column) -> Column:
    """Whether sets that first meet in a shingle at these places of their orders can be alike.

    They share nothing before it, so at most what follows in the shorter rest is common.
    """
    most = F.least(n - place, other_n - other_place)
    return (100 + PERCENT) * most >= PERCENT * (n + other_n)


def _links(sets: DataFrame) -> DataFrame:
    """Links (a, b) between different sets that connect all groups of similar documents."""
    prefix = F.col("n") - F.ceil(F.col("n") * PERCENT / 100) + 1 - F.col("unshared")
    keys = stored(sets.where(prefix > 0).select(
        "doc_id", "n", "unshared", F.posexplode(F.slice("shingles", F.lit(1), prefix.cast("int"))).alias("place", "key"))
        .withColumn("place", F.col("place") + F.col("unshared")), "jaccard-keys")
    cut = F.explode(F.transform(F.sequence(F.lit(0), F.lit(PAIR_FRAGMENTS - 1)), lambda f: F.struct(
        f.alias("fragment"), F.filter("shingles", lambda h: F.pmod(F.shiftright(h, 16), F.lit(PAIR_FRAGMENTS)) == f).alias("hashes"))))
    segments = stored(sets.select("doc_id", "n", cut.alias("s")).select("doc_id", "n", "s.fragment", "s.hashes")
                      .where(F.size("hashes") > 0), "jaccard-segments")

    # The hub of a shingle is the document with the fewest shingles of its own: mostly the original.
    hubs = keys.groupBy("key").agg(F.min(F.struct(F.col("unshared") / F.col("n"), "doc_id", "n", "place")).alias("hub"), F.count("*").alias("m")).where("m > 1")
    stars = (keys.join(hubs, "key").where((F.col("doc_id") != F.col("hub.doc_id")) & _may_link(
                 F.col("n"), F.col("place"), F.col("hub.n"), F.col("hub.place")))
             .select(F.least("doc_id", "hub.doc_id").alias("a"), F.greatest("doc_id", "hub.doc_id").alias("b")).distinct())
    links = stored(_linked(stars, segments), "jaccard-links")

    groups = connected_components(links)
    placed = stored(keys.join(groups, keys["doc_id"] == groups["node"], "left").select(
        "key", "doc_id", "n", "place", F.coalesce("component", "doc_id").alias("group")), "jaccard-groups")
    # The largest group of each shingle needs no look at its own members.
    sizes = placed.groupBy("key", "group").agg(F.count("*").alias("members"))
    largest = sizes.groupBy("key").agg(F.max(F.struct("members", "group")).alias("top"), F.count("*").alias("groups")).where("groups > 1")
    apart = placed.join(largest.select("key", F.col("top.group").alias("top")), "key")
    right = apart.select("key", F.col("doc_id").alias("other"), F.col("n").alias("other_n"),
                         F.col("place").alias("other_place"), F.col("group").alias("other_group"))
    rest = (apart.where(F.col("group") != F.col("top")).join(right, "key")
            .where((F.col("group") != F.col("other_group")) & _may_link(F.col("n"), F.col("place"), F.col("other_n"), F.col("other_place")))
            .select(F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b")).distinct())
    rest = rest.join(stars, ["a", "b"], "left_anti")
    return links.union(stored(_linked(rest, segments), "jaccard-links"))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Group documents by similar text: doc_id, n_shingles, class_id, component_id, one row per row.

    Two documents link when their sets of 5-word shingles (A-Z folded) have a
    Jaccard similarity of 0.8 or more. ``class_id`` is the smallest doc_id with the
    same set, ``component_id`` the smallest reachable over links. Null, empty and
    blank texts have no shingles and stay alone. Rows that repeat a doc_id must
    repeat its text; a row without a doc_id links with nothing and keeps null ids.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    summary = stored(texts.mapInArrow(_summaries, "doc_id long, n_shingles long, low long, high long"), "jaccard-summaries")
    same = summary.where("n_shingles > 0 and doc_id is not null").groupBy("n_shingles", "low", "high").agg(F.min("doc_id").alias("class_id"))
    classes = stored(same, "jaccard-classes")
    total = summary.agg(F.sum("n_shingles").alias("n")).first()["n"] or 0
    n_parts = int(total // FRAGMENT_SHINGLES) + 8

    shared = _shared(_fragments(texts.where("doc_id is not null and text is not null"), n_parts), n_parts)
    sets = _candidate_sets(shared).join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi")
    groups = connected_components(_links(stored(sets, "jaccard-sets")))

    labelled = classes.join(groups, classes["class_id"] == groups["node"], "left").select(
        "n_shingles", "low", "high", "class_id", F.coalesce("component", "class_id").alias("component_id"))
    return summary.join(labelled, ["n_shingles", "low", "high"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("class_id", "doc_id")).alias("class_id"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
