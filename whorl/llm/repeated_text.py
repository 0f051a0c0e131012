"""Remove long byte strings that occur more than once in the corpus.

Equal strings of ``LENGTH`` bytes are found by sorting the suffixes of many texts
together, column by column. One task can't hold all suffixes, so they are dealt
out first: every string belongs to its anchor, the 64 bytes inside it with the
smallest hash. Equal strings have equal anchors in the same place, so each anchor's
texts can be lined up and sorted apart from all others.

1. Each document is cut into pieces, runs of neighbouring strings with one anchor.
   Pieces with equal bytes form a class; all strings of a class of two or more repeat.
2. Where one anchor has several classes, the pieces are inserted one symbol each
   per round, from left to right. A round updates the order of the pieces by what
   precedes the column, a positional Burrows-Wheeler transform, and the length that
   neighbours in it have in common. A common length of ``LENGTH`` marks a repeat.
3. The repeated ranges of a class go back to every document that holds it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from whorl.llm.shingles import mixed, string_bytes
from whorl.llm.text import stored

LENGTH = 400
ANCHOR = 64
WIDTH = LENGTH - ANCHOR + 1
BLOCK_BYTES = 1_000_000
PIECES_PER_PART = 20_000
# Anchors with more classes than this are compared by string hashes, spread over all tasks.
MAX_CLASSES = 5_000

_random = np.random.Generator(np.random.PCG64(20260302))
_BYTE = _random.integers(1, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_PAD = 256

PIECES = "doc_id long, anchor long, content long, start int, n int, offset int"


class _Powers:
    """Powers of the hash base and of its inverse, made longer when a text needs it."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, BLOCK_BYTES + 1)
            self.up, self.down = (np.cumprod(np.r_[np.uint64(1), np.full(size, base, np.uint64)])
                                  for base in (_BASE, pow(_BASE, -1, 2**64)))
        return self.up[:n], self.down[:n]


def _string_hashes(sums: np.ndarray, down: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges from ``start`` to ``end``, from running sums of the text."""
    return mixed((sums[end] - sums[start]) * down[start])


def _running_sums(data: np.ndarray, powers: _Powers) -> tuple[np.ndarray, np.ndarray]:
    up, down = powers.upto(len(data) + 1)
    return np.r_[np.uint64(0), np.cumsum(_BYTE[data] * up[:-1])], down


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values, in linear time."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n - width + 1], ahead[width - 1:n])


def _cut_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All pieces of each text: anchor and content hash, start, number of strings, place of the anchor."""
    powers = _Powers()
    names = ["doc_id", "anchor", "content", "start", "n", "offset"]
    for batch in batches:
        ids = batch.column("doc_id").to_numpy()
        data, bounds = string_bytes(batch.column("text"))
        row = 0
        while row < len(ids):
            end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + BLOCK_BYTES, "right")) - 1)
            block, edges = data[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row]
            first, row = row, end
            if len(block) < LENGTH:
                continue
            sums, down = _running_sums(block, powers)
            at = np.arange(len(block) - ANCHOR + 1, dtype=np.int64)
            grams = _string_hashes(sums, down, at, at + ANCHOR)
            chosen = _sliding_min(grams & np.uint64(0xFFFFFFFF00000000) | at.astype(np.uint64), WIDTH)
            chosen = (chosen & np.uint64(0xFFFFFFFF)).astype(np.int64)
            doc = np.repeat(np.arange(len(edges) - 1), np.diff(edges))[:len(chosen)]
            inside = np.arange(len(chosen)) + LENGTH <= edges[doc + 1]
            new = np.r_[True, (chosen[1:] != chosen[:-1]) | (doc[1:] != doc[:-1])] & inside
            starts = np.flatnonzero(new)
            if not len(starts):
                continue
            # A run ends at the next start or where strings would leave the text.
            n = np.minimum(np.r_[starts[1:], len(chosen)], edges[doc[starts] + 1] - LENGTH + 1) - starts
            owner = doc[starts]
            content = _string_hashes(sums, down, starts, starts + n - 1 + LENGTH) + n.astype(np.uint64)
            yield pa.RecordBatch.from_arrays([
                pa.array(ids[first + owner], pa.int64()), pa.array(grams[chosen[starts]].view(np.int64)),
                pa.array(content.view(np.int64)), pa.array((starts - edges[owner]).astype(np.int32)),
                pa.array(n.astype(np.int32)), pa.array((chosen[starts] - starts).astype(np.int32))], names)


def _with_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted pieces of each text."""
    for batch in batches:
        rows = []
        for text, wanted in zip(batch.column("text").to_pylist(), batch.column("wanted").to_pylist()):
            data = text.encode()
            rows += [{**{k: w[k] for k in ("part", "anchor", "content", "n", "offset")},
                      "data": data[w["start"]:w["start"] + w["n"] - 1 + LENGTH]} for w in wanted]
        yield pa.RecordBatch.from_pylist(rows, _ALIGNED)


_ALIGNED = pa.schema([("part", pa.int32()), ("anchor", pa.int64()), ("content", pa.int64()), ("n", pa.int32()),
                      ("offset", pa.int32()), ("data", pa.binary())])
ALIGNED = "part int, anchor long, content long, n int, offset int, data binary"
RANGES = "anchor long, content long, begin int, end int"


def repeated_columns(symbols: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Where rows of one group share their last ``LENGTH`` symbols with another row.

    ``symbols`` has one piece per row, lined up and padded with 256; equal ``group``
    numbers stand together. Entry [i, k] tells whether the string that ends in column
    k of row i repeats. Every round takes one column: rows are sorted stably by its
    symbol, which keeps them ordered by their reversed beginnings, and ``common``
    holds the column from which a row equals the one before it.
    """
    m, width = symbols.shape
    order = np.arange(m)
    common = np.zeros(m, np.int64)
    out = np.zeros((m, width), bool)
    for k in range(width):
        symbol = symbols[order, k]
        key = group[order] * 257 + symbol
        moved = np.argsort(key, kind="stable")
        # Between two rows that become neighbours, the shortest common part counts.
        spans = np.empty(2 * m, np.int64)
        spans[0::2] = np.r_[moved[0], moved[:-1] + 1]
        spans[1::2] = moved + 1
        same = np.r_[False, key[moved[1:]] == key[moved[:-1]]] & (symbol[moved] != _PAD)
        longest = np.full(m, k + 1, np.int64)
        if same.any():
            pairs = spans.reshape(-1, 2)[same].ravel()
            longest[same] = np.maximum.reduceat(np.r_[common, 0], pairs)[0::2]
        common, order = longest, order[moved]
        if k >= LENGTH - 1:
            before = common <= k - LENGTH + 1
            out[order, k] = before | np.r_[before[1:], False]
    return out


def _sort_pieces(table: pa.Table) -> pa.Table:
    """Repeated byte ranges of the pieces of some anchors, relative to each piece."""
    anchor, content = (table.column(c).to_numpy() for c in ("anchor", "content"))
    n, offset = (table.column(c).to_numpy().astype(np.int64) for c in ("n", "offset"))
    data = table.column("data").to_pylist()
    rank = np.argsort(anchor, kind="stable")
    group = np.cumsum(np.r_[False, anchor[rank][1:] != anchor[rank][:-1]])
    found: list[list] = [[], [], [], []]
    a = 0
    while a < len(rank):
        b = min(len(rank), a + MAX_CLASSES)
        if b < len(rank):
            b = max(int(np.searchsorted(group, group[b])), int(np.searchsorted(group, group[a], "right")))
        rows = rank[a:b]
        shift = WIDTH - 1 - offset[rows]
        symbols = np.full((b - a, WIDTH - 1 + LENGTH), _PAD, np.int64)
        for i, r in enumerate(rows):
            symbols[i, shift[i]:shift[i] + len(data[r])] = np.frombuffer(data[r], np.uint8)
        ends = repeated_columns(symbols, group[a:b] - group[a])
        edge = np.diff(np.pad(ends, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        (i, first), (_, last) = np.nonzero(edge == 1), np.nonzero(edge == -1)
        for column, values in zip(found, (anchor[rows[i]], content[rows[i]], first - LENGTH + 1 - shift[i], last - shift[i])):
            column.append(values)
        a = b
    columns = [np.concatenate(c) if c else np.empty(0, np.int64) for c in found]
    return pa.table([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                     pa.array(columns[2].astype(np.int32)), pa.array(columns[3].astype(np.int32))],
                    ["anchor", "content", "begin", "end"])


def _hash_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every string of a piece by place and hash, for anchors too large to line up in one task."""
    powers = _Powers()
    for batch in batches:
        for row in batch.to_pylist():
            sums, down = _running_sums(np.frombuffer(row["data"], np.uint8), powers)
            at = np.arange(row["n"])
            hashes = _string_hashes(sums, down, at, at + LENGTH).view(np.int64)
            same = lambda v: pa.array(np.full(len(at), v, np.int64))
            yield pa.RecordBatch.from_arrays(
                [same(row["anchor"]), same(row["content"]), pa.array(at.astype(np.int32)), pa.array(hashes)],
                ["anchor", "content", "begin", "string"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the ranges out of each text and count what goes."""
    for batch in batches:
        rows = []
        for doc_id, text, ranges in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "ranges"))):
            data, kept, at, removed, spans = (text or "").encode(), [], 0, 0, 0
            last = -1
            for r in sorted((r["begin"], r["end"]) for r in ranges or []):
                begin, end = max(r[0], at), r[1]
                spans += r[0] > last
                if end > at:
                    kept.append(data[at:begin])
                    removed += end - begin
                    at = end
                last = max(last, end)
            kept.append(data[at:])
            rows.append({"doc_id": doc_id, "n_bytes": len(data), "n_removed": removed, "n_spans": spans,
                         "kept": b"".join(kept)})
        yield pa.RecordBatch.from_pylist(rows, pa.schema([
            ("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
            ("kept", pa.binary())]))


def repeated_ranges(documents: DataFrame) -> DataFrame:
    """Byte ranges (doc_id, begin, end) covered by strings of ``LENGTH`` bytes that start anywhere else too.

    Ranges of one document may overlap. Null texts and texts under ``LENGTH`` bytes have none.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where(
        (F.octet_length("text") >= LENGTH) & F.col("doc_id").isNotNull())
    pieces = stored(texts.mapInArrow(_cut_pieces, PIECES), "repeat-pieces")
    classes = pieces.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "start", "n", "offset")).alias("p"))
    anchors = classes.groupBy("anchor").agg(F.count("*").alias("classes"), F.sum("copies").alias("all"))
    known = stored(classes.join(anchors.where("all > 1").drop("all"), "anchor"), "repeat-classes")
    whole = known.where("copies > 1").select(
        "anchor", "content", F.lit(0).alias("begin"), (F.col("p.n") - 1 + LENGTH).alias("end"))

    several = known.where("classes > 1")
    n_parts = several.count() // PIECES_PER_PART + 8
    hot = F.col("classes") > MAX_CLASSES
    part = F.when(hot, -1).otherwise(F.pmod(F.xxhash64("anchor"), F.lit(n_parts)).cast("int"))
    wanted = several.groupBy(F.col("p.doc_id").alias("doc_id")).agg(F.collect_list(F.struct(
        part.alias("part"), "anchor", "content", "p.start", "p.n", "p.offset")).alias("wanted"))
    aligned = stored(texts.join(wanted, "doc_id").select("text", "wanted").mapInArrow(_with_bytes, ALIGNED), "repeat-aligned")
    sorted_ranges = aligned.where("part >= 0").groupBy("part").applyInArrow(_sort_pieces, RANGES)

    strings = aligned.where("part < 0").mapInArrow(_hash_strings, "anchor long, content long, begin int, string long")
    twice = strings.groupBy("anchor", "string").agg(F.count("*").alias("m")).where("m > 1").drop("m")
    hashed = strings.join(twice, ["anchor", "string"]).select("anchor", "content", "begin", (F.col("begin") + LENGTH).alias("end"))

    ranges = stored(whole.unionByName(sorted_ranges).unionByName(hashed), "repeat-ranges")
    return pieces.join(ranges, ["anchor", "content"]).select(
        "doc_id", (F.col("start") + F.col("begin")).alias("begin"), (F.col("start") + F.col("end")).alias("end"))


def cut_repeats(documents: DataFrame) -> DataFrame:
    """Per document row: doc_id, n_bytes, n_removed, n_spans and ``kept``, the bytes that stay.

    Texts are judged as UTF-8 bytes, null as empty; every occurrence of a repeated
    string goes. Rows that repeat a doc_id count as further copies of its text. Rows
    without a doc_id keep their text and aren't compared.
    """
    # The ranges of a document are at most as many as its bytes.
    ranges = repeated_ranges(documents).groupBy("doc_id").agg(F.collect_set(F.struct("begin", "end")).alias("ranges"))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.join(ranges, "doc_id", "left").mapInArrow(
        _remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def remove_repeats(documents: DataFrame, with_text: bool = False) -> DataFrame:
    """The counts of ``cut_repeats`` with kept_sha256, the digest of the bytes that stay.

    ``with_text`` adds them as ``text``. A removal can cut through a character;
    U+FFFD stands for what is left of it.
    """
    text = [F.make_valid_utf8(F.col("kept").cast("string")).alias("text")] if with_text else []
    return cut_repeats(documents).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), *text)
