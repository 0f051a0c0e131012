"""Score template pairs whose minutiae stand in one row or one task.

The scorer is the one that ``matching`` defines. Here the edges never leave the task: each
row brings the minutiae of both templates, and NumPy builds, matches and counts the edges
of many pairs at once. Only minutiae are shuffled, once for each listed pair. When two whole
groups are compared, probes travel in blocks, so a template moves once per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from whorl.operators.matching import ANGLE_TOL, BIN_OFFSET, BIN_WIDTH, D_TOL, MAX_EDGE_SQ, spread

BINS = 360 // BIN_WIDTH
# Minutia pairs and edge combinations that a task holds at once.
CHUNK = 500_000
# What a pair counts for besides its minutia pairs: its room in the index.
PAIR = 1000
# Templates of a block, and the most probes sent to every task with their minutiae.
BLOCK_PROBES = 500
BLOCK_GALLERY = 1000
BROADCAST_PROBES = 50_000
# Listed pairs of one probe that stay in one task.
PROBE_PAIRS = 1000
# Scored pairs that a task hands back at once.
ROWS = 10_000

# Length and direction of every edge short enough to count, by its steps in y and x.
REACH = int(MAX_EDGE_SQ ** 0.5)
_DX, _DY = np.meshgrid(np.arange(-REACH, REACH + 1), np.arange(-REACH, REACH + 1))
_LENGTH = np.rint(np.sqrt(_DX ** 2 + _DY ** 2)).astype(np.int32).ravel()
_DIRECTION = (np.rint(np.degrees(np.arctan2(_DY, _DX))).astype(np.int16) % 360).ravel()
# Lengths of a cell of the index, with room for the tolerance at both ends.
LENGTHS = REACH + 2 + 2 * D_TOL
# Rotation bin by difference of directions; negative differences count from the end.
_TURN = (np.concatenate([np.arange(360), np.arange(-360, 0)]) % 360 + BIN_OFFSET) % 360 // BIN_WIDTH


def packed(m: Column | str) -> Column:
    """Minutiae as one number each (x, y and theta), a tenth of the bytes to shuffle."""
    return F.transform(m, lambda e: (e["x"] * 512 + e["y"]) * 512 + e["theta"])


def _is_packed(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType.elementType, T.IntegerType)


def _sizes(minutiae: pa.Array) -> np.ndarray:
    """Number of minutiae per template, 0 for null."""
    return pc.fill_null(pc.list_value_length(minutiae), 0).to_numpy().astype(np.int64)


def _places(minutiae: pa.Array) -> tuple[np.ndarray, ...]:
    """Number of minutiae per template, and x, y and theta of all, from packed or plain minutiae."""
    sizes = _sizes(minutiae)
    flat = minutiae.flatten()
    if pa.types.is_struct(flat.type):
        return sizes, *(flat.field(name).to_numpy().astype(np.int32) for name in ("x", "y", "theta"))
    numbers = flat.to_numpy()
    return sizes, numbers >> 18, numbers >> 9 & 511, numbers & 511


def _edges(minutiae: pa.Array) -> tuple[np.ndarray, ...]:
    """Edges of every template, each in one direction: template, d, phi, b1, b2 and both ends, counted over all minutiae."""
    sizes, x, y, theta = _places(minutiae)
    theta = theta.astype(np.int16)  # small numbers make the comparisons faster
    template = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    place = np.arange(len(x), dtype=np.int32)
    after = np.repeat(np.cumsum(sizes), sizes) - place - 1  # minutiae that follow in the same template
    a = np.repeat(place, after)
    b = np.arange(len(a), dtype=np.int32) + np.repeat((place + 1 - (np.cumsum(after) - after)).astype(np.int32), after)
    dx, dy = x[b] - np.repeat(x, after), y[b] - np.repeat(y, after)
    square = dx * dx + dy * dy
    near = np.flatnonzero((square >= 1) & (square <= MAX_EDGE_SQ))
    a, b = a[near], b[near]
    step = (dy[near] + REACH) * (2 * REACH + 1) + dx[near] + REACH
    phi = _DIRECTION[step]
    relative = lambda angle: angle + np.where(angle < 0, np.int16(360), np.int16(0))
    return template[a], _LENGTH[step], phi, relative(theta[a] - phi), relative(theta[b] - phi), a, b


def _close(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    gap = np.abs(a - b)
    return (gap <= ANGLE_TOL) | (gap >= 360 - ANGLE_TOL)


def _probe_edges(minutiae: pa.Array) -> tuple[np.ndarray, ...]:
    """Edges in both directions. The gallery has one direction, so agreements count half of all votes."""
    template, d, phi, b1, b2, a, b = _edges(minutiae)
    back = lambda angle: np.where(angle < 180, angle + np.int16(180), angle - np.int16(180))
    return (np.tile(template, 2), np.tile(d, 2), np.concatenate([phi, back(phi)]),
            np.concatenate([b1, back(b2)]), np.concatenate([b2, back(b1)]),
            np.concatenate([a, b]), np.concatenate([b, a]))


def _portions(work: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Begin and end of runs whose ``work`` adds up to ``most`` or less, of one place at least."""
    total = np.cumsum(work)
    begin = 0
    while begin < len(work):
        done = total[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(total, done + most, "right")))
        yield begin, end
        begin = end


class _Index:
    """Gallery edges in cells of equal group and about equal relative directions, in order of length.

    Only edges of one group meet. A cell is ``width`` degrees wide in both directions: narrow
    cells leave fewer edges to compare, wide ones make a smaller index.
    """

    def __init__(self, group: np.ndarray, n_groups: int, edges: tuple[np.ndarray, ...], width: int):
        self.width, self.turns = width, 360 // width
        cell = (group * self.turns + edges[3] // np.int16(width)) * self.turns + edges[4] // np.int16(width)
        key = cell * LENGTHS + edges[1] + D_TOL
        order = np.argsort(key, kind="stable")
        self.edges = tuple(column[order] for column in edges)
        self.first = np.zeros(n_groups * self.turns ** 2 * LENGTHS + 1, np.int32)
        np.cumsum(np.bincount(key, minlength=len(self.first) - 1), out=self.first[1:])

    def agreeing(self, group: np.ndarray, probe: tuple[np.ndarray, ...],
                 wanted: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, ...]]:
        """Agreeing edges in portions: places in ``probe`` and in ``self.edges``, and the rotation bin.

        With ``wanted`` (true or false by probe and gallery template) only those templates meet.
        """
        _, d, phi, b1, b2 = probe[:5]
        _, _, g_phi, g_b1, g_b2 = self.edges[:5]
        # The cells that each direction's tolerance touches, from the first one on.
        low = (np.arange(360) - ANGLE_TOL) % 360
        reach = (low % self.width + 2 * ANGLE_TOL) // self.width
        start = group * self.turns ** 2 * LENGTHS + d
        ones, others = ([(reach[b] >= i, ((low // self.width + i) % self.turns * size)[b]) for i in range(reach.max() + 1)]
                        for b, size in ((b1, self.turns * LENGTHS), (b2, LENGTHS)))
        edge, key = [], []
        for (in_one, one), (in_other, other) in product(ones, others):
            edge.append(np.flatnonzero(in_one & in_other))
            key.append((start + one + other)[edge[-1]])
        edge, key = np.concatenate(edge), np.concatenate(key)
        first = self.first[key]
        count = self.first[key + 2 * D_TOL + 1] - first
        some = np.flatnonzero(count)
        edge, first, count = edge[some], first[some], count[some]
        for begin, end in _portions(count, CHUNK):
            n = count[begin:end]
            p = np.repeat(edge[begin:end], n)
            g = np.arange(len(p)) + np.repeat(first[begin:end] - (np.cumsum(n) - n), n)
            if wanted is not None:
                row = probe[0][edge[begin:end]].astype(np.int64) * wanted.shape[1]
                asked = np.flatnonzero(wanted.ravel()[np.repeat(row, n) + self.edges[0][g]])
                p, g = p[asked], g[asked]
            for own, b in ((b1, g_b1), (b2, g_b2)):
                agree = np.flatnonzero(_close(own[p], b[g]))
                p, g = p[agree], g[agree]
            yield p, g, _TURN[g_phi[g] - phi[p]]


def _runs(minutiae: pa.Array) -> np.ndarray:
    """Whether each template differs from the one before it."""
    sizes, x, y, theta = _places(minutiae)
    row = np.repeat(np.arange(len(sizes)), sizes)
    before = np.maximum(np.arange(len(row)) - sizes[row], 0)
    other = (x != x[before]) | (y != y[before]) | (theta != theta[before])
    return (np.bincount(row[other], minlength=len(sizes)) > 0) | (np.diff(sizes, prepend=-1) != 0)


def _met(probes: pa.Array, gallery: pa.Array) -> tuple[np.ndarray, tuple[np.ndarray, ...], _Index]:
    """Each pair's place among the different probes, the edges of these, and an index of the gallery's.

    Each pair stands in one place of both columns. A probe that stands in several places in a
    row is looked up once among the edges of all its gallery templates.
    """
    new = _runs(probes)
    run = np.cumsum(new) - 1
    edges, other = _probe_edges(probes.take(pa.array(np.flatnonzero(new)))), _edges(gallery)
    return run, edges, _Index(run[other[0]], int(new.sum()), other, 45)


def _votes(n: int, edges: tuple[np.ndarray, ...], index: _Index) -> np.ndarray:
    votes = np.zeros(n * BINS, np.int64)
    for _, g, turn in index.agreeing(edges[0], edges):
        votes += np.bincount(index.edges[0][g] * BINS + turn, minlength=len(votes))
    return votes.reshape(-1, BINS)


def pair_votes(probes: pa.Array, gallery: pa.Array) -> np.ndarray:
    """Votes per pair and rotation bin for two columns of minutiae, each pair in one place of both."""
    return _votes(len(probes), *_met(probes, gallery)[1:])


def product_votes(probes: pa.Array, gallery: pa.Array,
                  wanted: np.ndarray | None = None) -> Iterator[tuple[int, int, int, int, np.ndarray]]:
    """Every probe against every gallery template: begin and end of a run of probes, then of gallery templates, and votes.

    The votes are an array by probe, gallery template and rotation bin. The gallery's edges are
    indexed once for all probes. Pairs that aren't ``wanted`` (by probe and gallery template) get no votes.
    """
    sizes, other_sizes = _sizes(probes), _sizes(gallery)
    for g_begin, g_end in _portions(other_sizes ** 2 + 1, 10 * CHUNK):
        other = _edges(gallery.slice(g_begin, g_end - g_begin))
        index = _Index(np.zeros(len(other[0]), np.int64), 1, other, 12)
        n = g_end - g_begin
        for begin, end in _portions(sizes ** 2 + 20 * n, CHUNK // 2):
            edges = _probe_edges(probes.slice(begin, end - begin))
            votes = np.zeros((end - begin) * n * BINS, np.int64)
            asked = None if wanted is None else np.ascontiguousarray(wanted[begin:end, g_begin:g_end])
            for p, g, turn in index.agreeing(np.zeros(len(edges[0]), np.int64), edges, asked):
                votes += np.bincount((edges[0][p] * n + index.edges[0][g]) * BINS + turn, minlength=len(votes))
            yield begin, end, g_begin, g_end, votes.reshape(end - begin, n, BINS)


def minutia_pairs(probes: pa.Array, gallery: pa.Array) -> np.ndarray:
    """Corresponding minutiae of each pair: rows of pair, probe place, gallery place and support.

    Support is the number of agreements in the pair's fullest rotation bin (the lowest of
    equals) whose edges start at the two minutiae. A combination stays if none of its probe
    minutia and none of its gallery minutia comes before it by support, then places.
    """
    run, edges, index = _met(probes, gallery)
    best = _votes(len(probes), edges, index).argmax(axis=1)
    size, width = _sizes(probes), _sizes(gallery)
    # Ends of edges count over all minutiae; a pair's combinations lie together.
    p_first = (np.cumsum(size * _runs(probes)) - size)[np.searchsorted(run, run)]
    g_first = np.cumsum(width) - width
    room = np.cumsum(size * width)
    begin = room - size * width
    support = np.zeros(int(room[-1]) if len(room) else 0, np.int64)
    for p, g, turn in index.agreeing(edges[0], edges):
        pair = index.edges[0][g]
        p, g, pair = (places[turn == best[pair]] for places in (p, g, pair))
        # The reversed edges agree as well: their ends are the starts of another agreement.
        for end in (5, 6):
            at = begin[pair] + (edges[end][p] - p_first[pair]) * width[pair] + index.edges[end][g] - g_first[pair]
            support += np.bincount(at, minlength=len(support))
    found = np.flatnonzero(support)
    pair = np.searchsorted(room, found, "right")
    order = np.lexsort((-support[found], pair))
    found, pair = found[order], pair[order]
    p, g = (found - begin[pair]) // width[pair], (found - begin[pair]) % width[pair]
    first = lambda places: np.isin(np.arange(len(places)), np.unique(places, return_index=True)[1])
    keep = first(np.cumsum(size)[pair] - size[pair] + p) & first(g_first[pair] + g)
    return np.stack([pair[keep], p[keep], g[keep], support[found[keep]]], axis=1)


def _shares(probes: pa.Array, gallery: pa.Array) -> Iterator[tuple[int, int]]:
    """Begin and end of runs of pairs that may be compared at once, so that memory stays bounded."""
    return _portions(_sizes(gallery) ** 2 + np.where(_runs(probes), _sizes(probes) ** 2, 0) + PAIR, CHUNK)


def _scores(probes: pa.Array, gallery: pa.Array) -> list[pa.Array]:
    """Score and number of agreements of every pair."""
    scores, agreements = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for begin, end in _shares(probes, gallery):
        votes = pair_votes(probes.slice(begin, end - begin), gallery.slice(begin, end - begin))
        scores.append(votes.max(axis=1))
        agreements.append(2 * votes.sum(axis=1))
    return [pa.array(np.concatenate(scores), pa.int32()), pa.array(np.concatenate(agreements), pa.int64())]


def _with_scores(fields: list[T.StructField]) -> T.StructType:
    return T.StructType([*fields, T.StructField("score", T.IntegerType()), T.StructField("n_agreements", T.LongType())])


def score_rows(pairs: DataFrame) -> DataFrame:
    """Replace the columns ``probe_m`` and ``gallery_m`` (minutiae) of each row by ``score`` and ``n_agreements``.

    Null minutiae count as none; without an agreement both numbers are 0. Scoring is far more
    work than the size of its input tells, so the rows are dealt out evenly over all tasks first.
    """
    names = [f.name for f in pairs.schema.fields if f.name not in ("probe_m", "gallery_m")]
    small = pairs.select(*names, *[(name if _is_packed(pairs, name) else packed(name).alias(name)) for name in ("probe_m", "gallery_m")])
    return _scored(spread(small, *names))


def _scored(pairs: DataFrame) -> DataFrame:
    """``score_rows`` where the rows stand."""
    kept = [f for f in pairs.schema.fields if f.name not in ("probe_m", "gallery_m")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(f.name) for f in kept]
            yield pa.RecordBatch.from_arrays([*columns, *_scores(batch.column("probe_m"), batch.column("gallery_m"))],
                                             [*[f.name for f in kept], "score", "n_agreements"])

    return pairs.mapInArrow(score, _with_scores(kept))


def _listed(pairs: DataFrame, with_m: DataFrame) -> DataFrame:
    """The distinct pairs with both templates' minutiae, dealt out over all tasks and each probe's pairs in a row.

    A probe with very many pairs is dealt out in parts of ``PROBE_PAIRS``. The minutiae are
    parsed once for both sides. They are far larger than the planner expects, so they are
    never sent whole to every task.
    """
    n = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    templates = with_m.select("template_id", packed("m").alias("m")).repartition(n, "template_id")
    side = lambda name: templates.select(F.col("template_id").alias(f"{name}_id"), F.col("m").alias(f"{name}_m")).hint("merge")
    place = F.row_number().over(Window.partitionBy("probe_id").orderBy("gallery_id"))
    ids = pairs.select("probe_id", "gallery_id").distinct().withColumn("part", F.floor(place / PROBE_PAIRS))
    return (ids.join(side("probe"), "probe_id", "left").join(side("gallery"), "gallery_id", "left")
            .repartition(n, F.xxhash64("probe_id", "part")).sortWithinPartitions("probe_id")
            .select("probe_id", "gallery_id", "probe_m", "gallery_m"))


def score_listed(pairs: DataFrame, with_m: DataFrame) -> DataFrame:
    """Each distinct (probe_id, gallery_id) of ``pairs`` with score and n_agreements.

    ``with_m`` holds template_id and its minutiae ``m``. A pair with an unknown template scores 0.
    """
    return _scored(_listed(pairs, with_m))


def corresponding_minutiae(pairs: DataFrame, with_m: DataFrame) -> DataFrame:
    """Which minutiae of the two templates correspond, for each distinct (probe_id, gallery_id) of ``pairs``.

    Returns probe_id, gallery_id, probe_k, gallery_k (places among the template's minutiae),
    their positions and ``support`` (see ``minutia_pairs``). Pairs without agreement have no row.
    """
    listed = _listed(pairs, with_m)
    found = T.StructField("found", T.ArrayType(T.ArrayType(T.LongType())))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            probes, gallery = batch.column("probe_m"), batch.column("gallery_m")
            for begin, end in _shares(probes, gallery):
                part = batch.slice(begin, end - begin)
                rows = minutia_pairs(part.column("probe_m"), part.column("gallery_m"))
                ends = np.searchsorted(rows[:, 0], np.arange(len(part) + 1)).astype(np.int32)
                three = pa.ListArray.from_arrays(np.arange(0, 3 * len(rows) + 1, 3, dtype=np.int32), rows[:, 1:].ravel())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.ListArray.from_arrays(ends, three)], [*part.schema.names, "found"])

    matched = listed.mapInArrow(match, T.StructType([*listed.schema.fields, found])).withColumn("found", F.explode("found"))
    k, g = F.col("found")[0].cast("int"), F.col("found")[1].cast("int")
    p, g_m = F.col("probe_m")[k], F.col("gallery_m")[g]
    x, y = (lambda m: F.shiftright(m, 18)), (lambda m: F.shiftright(m, 9).bitwiseAND(511))
    return matched.select("probe_id", "gallery_id", k.alias("probe_k"), g.alias("gallery_k"),
                          x(p).alias("probe_x"), y(p).alias("probe_y"), x(g_m).alias("gallery_x"), y(g_m).alias("gallery_y"),
                          F.col("found")[2].alias("support"))


def _blocks(side: DataFrame, name: str, keys: list[str], size: int) -> tuple[DataFrame, int]:
    """``side`` (template_id, m) gathered in blocks of equal ``keys`` and about ``size`` templates at most, and its number of rows.

    Each block is a row with the keys, the templates as ``name`` and a number.
    """
    rows, most = side.groupBy(*keys).count().agg(F.coalesce(F.sum("count"), F.lit(0)), F.coalesce(F.max("count"), F.lit(0))).first()
    number = F.pmod(F.xxhash64("template_id"), F.lit(1 + most // size))
    return (side.select("template_id", packed("m").alias("m"), *keys, number.alias(f"{name}_block"))
            .groupBy(*keys, f"{name}_block").agg(F.collect_list(F.struct("template_id", "m")).alias(name))), rows


def score_all(probes: DataFrame, gallery: DataFrame, on: str | None = None) -> DataFrame:
    """Every probe against every gallery template: probe_id, gallery_id, score, n_agreements.

    Both sides hold template_id (of any type, such as a struct with the subject) and ``m``;
    with ``on`` only templates equal in that column meet. The result is the product of the
    two groups by definition. Both are gathered in blocks, and each pair of blocks is scored
    at once: the edges of a gallery block are indexed once for all probes of the other.
    """
    keys = [on] if on else []
    blocks, n = _blocks(probes, "probes", keys, BLOCK_PROBES)
    side, _ = _blocks(gallery, "gallery", keys, BLOCK_GALLERY)
    if n <= BROADCAST_PROBES:
        blocks = F.broadcast(blocks)
    met = side.join(blocks, on) if on else side.crossJoin(blocks)
    ids = [T.StructField(name, side.schema["template_id"].dataType) for name, side in (("probe_id", probes), ("gallery_id", gallery))]
    schema = _with_scores(ids)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for k in range(len(batch)):
                one, other = (batch.column(name).slice(k, 1).flatten() for name in ("probes", "gallery"))
                for begin, end, g_begin, g_end, votes in product_votes(one.field("m"), other.field("m")):
                    p, g = (pa.array(places.ravel()) for places in np.mgrid[begin:end, g_begin:g_end])
                    found.append(pa.RecordBatch.from_arrays([
                        one.field("template_id").take(p), other.field("template_id").take(g),
                        pa.array(votes.max(axis=2).ravel(), pa.int32()), pa.array(2 * votes.sum(axis=2).ravel(), pa.int64())], schema.names))
                    if sum(map(len, found)) >= ROWS:
                        yield pa.concat_batches(found)
                        found = []
            if found:
                yield pa.concat_batches(found)

    return spread(met, *keys, "gallery_block", "probes_block").select("probes", "gallery").mapInArrow(score, schema)


def score_candidates(pairs: DataFrame, probes: DataFrame, gallery: DataFrame) -> DataFrame:
    """``score_listed`` for pairs in which each probe meets a large part of the gallery.

    Both sides hold template_id and ``m``. Templates meet in blocks as in ``score_all``, and
    only the listed pairs are compared. So a gallery template moves, and its edges are built,
    once for a block of probes and not once for each pair.
    """
    blocks, n = _blocks(probes.dropDuplicates(["template_id"]), "probes", [], BLOCK_PROBES)
    if n <= BROADCAST_PROBES:
        blocks = F.broadcast(blocks)
    number = lambda name, rows, size: F.pmod(F.xxhash64(name), F.lit(1 + rows // size))
    asked = (pairs.groupBy("gallery_id", number("probe_id", n, BLOCK_PROBES).alias("probes_block"))
             .agg(F.collect_set("probe_id").alias("probe_ids")))
    side = gallery.select(F.col("template_id").alias("gallery_id"), packed("m").alias("m")).dropDuplicates(["gallery_id"])
    met = (asked.join(side.hint("merge"), "gallery_id", "left")
           .groupBy("probes_block", number("gallery_id", gallery.count(), BLOCK_GALLERY).alias("gallery_block"))
           .agg(F.collect_list(F.struct("gallery_id", "m", "probe_ids")).alias("gallery")).join(blocks, "probes_block"))
    schema = _with_scores([pairs.schema["probe_id"], pairs.schema["gallery_id"]])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                one, other = (batch.column(name).slice(k, 1).flatten() for name in ("probes", "gallery"))
                ids = other.field("probe_ids")
                wanted = np.zeros((len(one), len(other)), bool)
                wanted[pc.index_in(ids.flatten(), one.field("template_id")).to_numpy(), np.repeat(np.arange(len(other)), _sizes(ids))] = True
                for begin, end, g_begin, g_end, votes in product_votes(one.field("m"), other.field("m"), wanted):
                    p, g = np.nonzero(wanted[begin:end, g_begin:g_end])
                    votes = votes[p, g]
                    yield pa.RecordBatch.from_arrays([
                        one.field("template_id").take(pa.array(begin + p)), other.field("gallery_id").take(pa.array(g_begin + g)),
                        pa.array(votes.max(axis=1), pa.int32()), pa.array(2 * votes.sum(axis=1), pa.int64())], schema.names)

    return spread(met, "gallery_block", "probes_block").select("probes", "gallery").mapInArrow(score, schema)
