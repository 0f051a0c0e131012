"""The builtin minutiae scorer and the searches built on it.

A template's *edges* are its ordered minutia pairs ``(a, b)`` no further apart
than ``MAX_EDGE``. Each edge carries its length ``d``, direction ``phi`` and the
two minutia directions relative to it (``b1``, ``b2``); these ignore rotation
and translation. A probe edge and a gallery edge *agree* when ``d`` differs by
at most ``D_TOL`` and ``b1`` and ``b2`` each differ by at most ``ANGLE_TOL``
degrees around the circle. Every agreement votes for the rotation bin of
``phi_gallery - phi_probe``; a pair's score is the largest bin's votes div 2.

The agreement test is a band join. It runs as an equi-join on a bucket key:
each gallery edge sits in one bucket ``(d div 7, b1 div 24, b2 div 24)`` and
each probe edge is expanded to the (at most eight) buckets its tolerances
touch, then the exact test is applied. Bucket widths are at least the
tolerance windows, so no agreeing combination is lost, and each one is found
exactly once. Everything stays in built-in expressions, joins and
aggregations: no Python runs per row.

Every edge appears in both directions, and reversing both edges of an
agreeing combination gives another agreeing combination in the same rotation
bin. So the gallery keeps one direction of each edge (``a`` before ``b`` in the
template) while the probe keeps both: each bin then counts exactly half of its
full votes, which is the score itself (the largest full count div 2). This
halves the gallery rows and the join output. Reversal is exact: for every
possible offset the rounded reversed angle is the rounded angle plus 180.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Scorer parameters: length tolerance, angle tolerance (degrees), largest squared
# edge length, rotation-bin width and offset (bins are centred on multiples of 30).
D_TOL = 3
ANGLE_TOL = 11
MAX_EDGE_SQ = 15625
BIN_WIDTH = 30
BIN_OFFSET = 15

# Bucket widths for the equi-join: at least 2 * tolerance + 1; 360 / 24 = 15 angle
# buckets exactly, so wrapping at 360 degrees never leaves a partial bucket.
D_BUCKET = 7
ANGLE_BUCKET = 24
ANGLE_BUCKETS = 360 // ANGLE_BUCKET

# Largest number of probe edge buckets broadcast to every task in an all-pairs
# search; above it both sides are shuffled on the bucket key instead.
BROADCAST_EDGE_ROWS = 2_000_000


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-spread rows by ``keys`` (template_id by default) over ``spark.sql.shuffle.partitions`` tasks.

    Used before a step that multiplies each row many times. The partitioning
    expression is a hash of the key rather than the key itself, so Spark keeps
    this exchange even right after an aggregation on the key, whose exchange
    adaptive execution merges into a few tasks by input bytes alone.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, F.xxhash64(*(keys or ["template_id"])))


def _bucket(d: Column, b1: Column, b2: Column) -> Column:
    return (d * (ANGLE_BUCKETS * ANGLE_BUCKETS) + b1 * ANGLE_BUCKETS + b2).cast("int")


def template_edges(with_m: DataFrame, keys: list[str], one_direction: bool = True) -> DataFrame:
    """Edges of every row's minutiae array ``m``, carrying the columns ``keys``.

    With ``one_direction`` only the direction with ``a`` before ``b`` is kept;
    ``both_directions`` restores the other.

    Both ends come from the row's own array (two generators, no join). Each
    template yields hundreds of edges from one short row, so the rows are first
    spread first (see ``spread``).
    """
    a = spread(with_m).select(*keys, "m", F.posexplode("m").alias("ka", "a"))
    ab = a.select(*keys, "ka", "a", F.posexplode("m").alias("kb", "b"))
    dx = F.col("b.x") - F.col("a.x")
    dy = F.col("b.y") - F.col("a.y")
    d2 = dx * dx + dy * dy
    phi = F.pmod(F.round(F.degrees(F.atan2(dy, dx))).cast("int"), F.lit(360))
    keep = d2.between(1, MAX_EDGE_SQ)
    if one_direction:
        keep = keep & (F.col("ka") < F.col("kb"))
    edges = (ab.where(keep)
             .select(*keys,
                     F.round(F.sqrt(d2)).cast("int").alias("d"),
                     phi.alias("phi"), F.col("a.theta").alias("ta"), F.col("b.theta").alias("tb")))
    return edges.select(*keys, "d", "phi",
                        F.pmod(F.col("ta") - F.col("phi"), F.lit(360)).alias("b1"),
                        F.pmod(F.col("tb") - F.col("phi"), F.lit(360)).alias("b2"))


def both_directions(edges: DataFrame) -> DataFrame:
    """One-direction edges plus their reversals: (d, phi + 180, b2 - 180, b1 - 180)."""
    keys = [c for c in edges.columns if c not in ("d", "phi", "b1", "b2")]
    flipped = F.struct(F.col("d"), F.pmod(F.col("phi") + 180, F.lit(360)).alias("phi"),
                       F.pmod(F.col("b2") + 180, F.lit(360)).alias("b1"),
                       F.pmod(F.col("b1") + 180, F.lit(360)).alias("b2"))
    forward = F.struct("d", "phi", "b1", "b2")
    return edges.select(*keys, F.explode(F.array(forward, flipped)).alias("_e")).select(
        *keys, "_e.d", "_e.phi", "_e.b1", "_e.b2")


def gallery_buckets(edges: DataFrame) -> DataFrame:
    """Gallery edges with the one bucket each belongs to."""
    bucket = _bucket(F.floor(F.col("d") / D_BUCKET), F.floor(F.col("b1") / ANGLE_BUCKET), F.floor(F.col("b2") / ANGLE_BUCKET))
    return edges.withColumn("bucket", bucket)


def probe_buckets(edges: DataFrame) -> DataFrame:
    """Probe edges, one row per distinct bucket their tolerance windows touch."""
    def angle_span(c: str) -> Column:
        lo = F.floor(F.pmod(F.col(c) - ANGLE_TOL, F.lit(360)) / ANGLE_BUCKET)
        hi = F.floor(F.pmod(F.col(c) + ANGLE_TOL, F.lit(360)) / ANGLE_BUCKET)
        return F.array_distinct(F.array(lo, hi))

    d_span = F.array_distinct(F.array(F.floor((F.col("d") - D_TOL) / D_BUCKET),
                                      F.floor((F.col("d") + D_TOL) / D_BUCKET)))
    return (edges
            .withColumn("_bd", F.explode(d_span))
            .withColumn("_b1", F.explode(angle_span("b1")))
            .withColumn("_b2", F.explode(angle_span("b2")))
            .withColumn("bucket", _bucket(F.col("_bd"), F.col("_b1"), F.col("_b2")))
            .drop("_bd", "_b1", "_b2"))


def _circular_gap(a: Column, b: Column) -> Column:
    gap = F.abs(a - b)
    return F.least(gap, F.lit(360) - gap)


def agreement(p: str = "p_", g: str = "g_") -> Column:
    """The exact agreement test between columns prefixed ``p`` and ``g``."""
    return ((F.abs(F.col(p + "d") - F.col(g + "d")) <= D_TOL)
            & (_circular_gap(F.col(p + "b1"), F.col(g + "b1")) <= ANGLE_TOL)
            & (_circular_gap(F.col(p + "b2"), F.col(g + "b2")) <= ANGLE_TOL))


def rotation_bin(p: str = "p_", g: str = "g_") -> Column:
    rotation = F.pmod(F.col(g + "phi") - F.col(p + "phi"), F.lit(360))
    return F.floor(F.pmod(rotation + BIN_OFFSET, F.lit(360)) / BIN_WIDTH).cast("int")


def _prefixed(df: DataFrame, prefix: str, keep: list[str]) -> DataFrame:
    return df.select(*[F.col(c).alias(prefix + c) for c in keep])


def votes_to_scores(votes: DataFrame) -> DataFrame:
    """Per pair: the score and the total number of agreements.

    ``votes`` count one-direction gallery edges, half of each bin's full votes,
    so the largest of them is the score and twice their sum the agreements.
    """
    return votes.groupBy("probe_id", "gallery_id").agg(
        F.max("votes").cast("int").alias("score"),
        (F.sum("votes") * 2).alias("n_agreements"))


def _bin_votes(agreeing: DataFrame) -> DataFrame:
    return (agreeing.groupBy("probe_id", "gallery_id", rotation_bin().alias("bin"))
            .agg(F.count("*").alias("votes")))


def block_votes(probes: DataFrame, gallery: DataFrame, block: list[str],
                pair_filter: Column | None = None, broadcast_probes: bool | None = None,
                carry: list[str] | None = None) -> DataFrame:
    """Scores of every (probe, gallery) pair sharing the ``block`` columns.

    ``probes`` and ``gallery`` hold ``template_id``, the ``block`` columns and the
    minutiae array ``m``. With no block this is the all-against-all search. Only
    pairs with at least one agreement appear; the caller supplies zero scores.
    ``pair_filter`` may refer to ``probe_id``, ``gallery_id`` and ``p_``/``g_``
    prefixed block and ``carry`` columns.

    The probe side is broadcast only when its bucket rows are counted and found
    below ``BROADCAST_EDGE_ROWS``; the gallery side then never shuffles before
    the vote aggregation, which combines map-side.
    """
    cols = ["d", "phi", "b1", "b2", "bucket"]
    keys = ["template_id", *block, *(carry or [])]
    pe = _prefixed(probe_buckets(both_directions(template_edges(probes, keys))), "p_", [*keys, *cols])
    ge = _prefixed(gallery_buckets(template_edges(gallery, keys)), "g_", [*keys, *cols])
    if broadcast_probes is None:
        broadcast_probes = pe.count() <= BROADCAST_EDGE_ROWS
    if broadcast_probes:
        pe = F.broadcast(pe)
    else:
        # Size estimates of exploded edges are far below their real size; never
        # let the planner broadcast them unchecked.
        pe, ge = pe.hint("shuffle_hash"), ge.hint("shuffle_hash")
    cond = F.col("p_bucket") == F.col("g_bucket")
    for b in block:
        cond = cond & (F.col("p_" + b) == F.col("g_" + b))
    joined = (ge.join(pe, cond).where(agreement())
              .withColumnRenamed("p_template_id", "probe_id")
              .withColumnRenamed("g_template_id", "gallery_id"))
    if pair_filter is not None:
        joined = joined.where(pair_filter)
    return votes_to_scores(_bin_votes(joined))


def rank_within_probe(scores: DataFrame, k: int) -> DataFrame:
    """Top ``k`` gallery templates per probe by score desc, gallery_id asc.

    ``row_number() <= k`` over a probe window plans as a per-partition group
    limit before the shuffle, so at most ``k`` rows per probe cross the network.
    """
    w = Window.partitionBy("probe_id").orderBy(F.col("score").desc(), F.col("gallery_id").asc())
    return (scores.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("probe_id", F.col("rank").cast("int").alias("rank"), "gallery_id", "score"))


# Reference SQL (DuckDB) for the tests. It states the scorer without buckets: an
# exact self-join for edges, and the agreement test over every probe edge joined
# to the gallery edges of equal template pair and length within D_TOL (each
# probe edge is offered at the seven lengths d-3..d+3, an exact equi-join).
# Requires CTEs ``minutiae`` (template_id, k, x, y, theta, quality) and ``pairs``.
EDGES_CTES = f"""
edge_ends AS (
  SELECT a.template_id, a.k AS start, b.x - a.x AS dx, b.y - a.y AS dy, a.theta AS ta, b.theta AS tb
  FROM minutiae a JOIN minutiae b ON a.template_id = b.template_id AND a.k <> b.k
  WHERE a.template_id IN (SELECT probe_id FROM pairs UNION SELECT gallery_id FROM pairs)
),
edge_base AS (
  SELECT template_id, start, round(sqrt(dx * dx + dy * dy))::INTEGER AS d,
         ((round(degrees(atan2(dy, dx)))::INTEGER % 360) + 360) % 360 AS phi, ta, tb
  FROM edge_ends WHERE dx * dx + dy * dy BETWEEN 1 AND {MAX_EDGE_SQ}
),
edges AS (
  SELECT template_id, start, d, phi, ((ta - phi) % 360 + 360) % 360 AS b1, ((tb - phi) % 360 + 360) % 360 AS b2
  FROM edge_base
)"""

# Requires CTEs ``edges`` and ``pairs`` (probe_id, gallery_id); gives ``pair_scores``
# (probe_id, gallery_id, score, n_agreements) for pairs with any agreement.
PAIR_SCORES_CTES = f"""
distinct_pairs AS (SELECT DISTINCT probe_id, gallery_id FROM pairs),
probe_side AS (
  SELECT pr.probe_id, pr.gallery_id, e.start, e.d + o.o AS dd, e.phi, e.b1, e.b2
  FROM distinct_pairs pr JOIN edges e ON e.template_id = pr.probe_id,
       (SELECT unnest(range(-{D_TOL}, {D_TOL} + 1)) AS o) o
),
gallery_side AS (
  SELECT pr.probe_id, pr.gallery_id, e.start, e.d, e.phi, e.b1, e.b2
  FROM distinct_pairs pr JOIN edges e ON e.template_id = pr.gallery_id
),
agreeing AS (
  SELECT p.probe_id, p.gallery_id, p.start AS probe_k, g.start AS gallery_k,
         ((((g.phi - p.phi) % 360 + 360) % 360 + {BIN_OFFSET}) % 360) // {BIN_WIDTH} AS bin
  FROM probe_side p JOIN gallery_side g
    ON p.probe_id = g.probe_id AND p.gallery_id = g.gallery_id AND p.dd = g.d
  WHERE least(abs(p.b1 - g.b1), 360 - abs(p.b1 - g.b1)) <= {ANGLE_TOL}
    AND least(abs(p.b2 - g.b2), 360 - abs(p.b2 - g.b2)) <= {ANGLE_TOL}
),
bin_votes AS (SELECT probe_id, gallery_id, bin, count(*) AS votes FROM agreeing GROUP BY ALL),
pair_scores AS (
  SELECT probe_id, gallery_id, (max(votes) // 2)::INTEGER AS score, sum(votes)::BIGINT AS n_agreements
  FROM bin_votes GROUP BY ALL
)"""
