"""Mix sources to target weights by entropy balancing.

Each document is taken 0, 1 or 2 times. Starting from a fair distribution over
those copies (2 draws at 1/2), the mix closest to it in entropy that meets every
source's word target tilts the distribution exponentially with the document's
size: the expected copies are ``2 / (1 + exp(-tilt * size))``. The tilts solve a
convex dual, one unknown per source, by Newton steps over grouped sums. The
rates are then rounded to whole copies so that each source's words stay near its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from whorl.llm.text import WORD, filled, stored

MAX_COPIES = 2
WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
ROWS_PER_RUN = 50_000
MILLION = 1_000_000


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """Add ``target`` to ``sources`` (source, source_size).

    By code point order, null last, the sources weigh ``weights`` in turn and
    split ``share`` of all words. No target exceeds MAX_COPIES times its source's
    size: target = min(limit, weight * level), where one level makes the targets
    add up. With the sources in order of limit / weight, the level is the first
    one that leaves the remaining sources under their limits. One row per source
    is sorted here, never documents.
    """
    everything = Window.partitionBy(F.lit(0))
    by_name = everything.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    table = sources.withColumn("place", F.row_number().over(by_name) - 1)
    table = table.select("*", (F.col("source_size") * float(MAX_COPIES)).alias("limit"), F.get(
        F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights)).cast("int")).alias("weight"))
    by_limit = everything.orderBy(F.col("limit") / F.col("weight"), "place")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    total = share * F.sum("source_size").over(everything)
    free_words = total - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    free_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    table = table.withColumn("level", free_words / free_weight)
    fits = F.when(F.col("level") <= F.col("limit") / F.col("weight"), F.col("level"))
    level = F.coalesce(F.max(fits).over(everything), F.lit(float("inf")))
    return table.withColumn("level", level).withColumn(
        "target", F.least("limit", F.col("weight") * F.col("level"))).drop("place", "limit", "weight", "level")


def _rate(tilt: Column, size: Column, mean: Column) -> Column:
    """Expected copies; a null tilt stands for a source that is taken in full, twice."""
    return F.coalesce(MAX_COPIES / (1 + F.exp(-tilt * size / mean)), F.lit(float(MAX_COPIES)))


def solve_tilts(sizes: DataFrame, targets: DataFrame, max_steps: int = 60, tolerance: float = 1e-6) -> DataFrame:
    """Add to ``targets`` (key, source_size, target) the ``tilt`` that meets each target.

    ``sizes`` (key, size, n) counts documents by size: all that the dual's
    gradient and Hessian need. Each Newton step is a grouped sum over it. The
    gradient grows with the tilt, so every step also narrows an interval that
    holds the answer; a step that leaves it is replaced by its midpoint. The tilt
    of a source whose target is its limit would be infinite and is null.
    """
    mean = sizes.groupBy("key").agg((F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("mean"))
    known = stored(targets.join(mean, "key", "left"), "mix-sources")
    open_target = F.col("target") < MAX_COPIES * F.col("source_size") * (1 - 1e-9)
    state = stored(known.where(open_target).select(
        "key", "source_size", "target", "mean", F.lit(0.0).alias("tilt"), F.lit(-60.0).alias("low"),
        F.lit(60.0).alias("high"), F.lit(False).alias("done")), "mix-tilts")
    names = state.columns
    words = F.col("n") * F.col("size")
    rate = _rate(F.col("tilt"), F.col("size"), F.col("mean"))
    gap, tilt = F.col("taken") - F.col("target"), F.col("tilt")
    for _ in range(max_steps):
        if state.where(~F.col("done")).isEmpty():
            break
        sums = sizes.join(state, "key").groupBy(*names).agg(
            F.sum(words * rate).alias("taken"),
            F.sum(words * F.col("size") / F.col("mean") * rate * (1 - rate / MAX_COPIES)).alias("slope"))
        low = F.when(gap < 0, tilt).otherwise(F.col("low"))
        high = F.when(gap >= 0, tilt).otherwise(F.col("high"))
        newton = tilt - gap / F.greatest(F.col("slope"), F.lit(1e-300))
        done = (F.abs(gap) <= tolerance * F.col("source_size")) | (high - low < 1e-9)
        step = F.when(done, tilt).when((newton > low) & (newton < high), newton).otherwise((low + high) / 2)
        state = stored(sums.select("key", "source_size", "target", "mean", step.alias("tilt"), low.alias("low"),
                                   high.alias("high"), done.alias("done")), "mix-tilts")
    # Sums of doubles vary in their last digits from run to run; rounded tilts don't.
    return known.join(state.select("key", F.round("tilt", 7).alias("tilt")), "key", "left")


def _rounded(rated: DataFrame) -> DataFrame:
    """Turn ``rate`` (in millionths of a copy) into whole ``copies``.

    Within a source, documents are lined up by size; a document gets a copy each
    time the running sum of rates passes a whole number plus a half, so
    neighbours of like size make up for each other. The line is cut into runs of
    one size class and hash part, each with about ``ROWS_PER_RUN`` rows, whose
    starting sums come from a small table: no source is sorted in one task.
    """
    rated = rated.withColumn("class", F.floor(4 * F.log2(F.col("size").cast("double"))))
    parts = rated.groupBy("key", "class").agg(F.ceil(F.count("*") / ROWS_PER_RUN).alias("parts"))
    placed = rated.join(parts, ["key", "class"]).withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts"))).drop("parts")
    run = ["key", "class", "part"]
    before = Window.partitionBy("key").orderBy("class", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(*run).agg(F.sum("rate").alias("rates")).select(
        *run, F.coalesce(F.sum("rates").over(before), F.lit(0)).alias("start"))
    so_far = Window.partitionBy(*run).orderBy("size", "doc_id", "row").rowsBetween(Window.unboundedPreceding, 0)
    line = placed.withColumn("sum", F.sum("rate").over(so_far)).join(starts, run)
    passed = lambda at: F.floor((at + MILLION // 2) / MILLION)
    end = F.col("start") + F.col("sum")
    return line.withColumn("copies", (passed(end) - passed(end - F.col("rate"))).cast("int")).drop("sum", "start", "class", "part", "rate")


def _corrected(mixed: DataFrame, rounds: int = 3) -> DataFrame:
    """Add or drop one copy per source and round where that brings its words nearer the target."""
    for _ in range(rounds):
        gap = mixed.groupBy("key").agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("gap"))
        can = F.when(F.col("gap") > 0, F.col("copies") < MAX_COPIES).otherwise(F.col("copies") > 0)
        miss = F.abs(F.abs("gap") - F.col("size"))
        picks = (mixed.join(gap, "key").where(can & (miss < F.abs("gap"))).groupBy("key", "gap")
                 .agg(F.min(F.struct(miss.alias("miss"), "doc_id", "row")).alias("pick"))
                 .select(F.col("pick.row").alias("row"), F.signum("gap").cast("int").alias("change")))
        mixed = stored(mixed.join(picks, "row", "left").withColumn(
            "copies", F.col("copies") + F.coalesce("change", F.lit(0))).drop("change"), "mix-copies")
    return mixed


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                row: str | None = None) -> DataFrame:
    """How often each document goes into the mix.

    Returns doc_id, source, size (words), source_size, target (both of its source),
    copies (0 to 2) and taken (copies * size), one row per document row. Null and
    empty texts have size 0 and are taken once, as they cost nothing. Documents
    without a source form one source. Exact repeats of a row count separately.
    ``row`` may name a column with a different whole number in every row, which is then
    returned too: doc_ids can be null or repeated, so they don't always find the row again.
    """
    size = F.regexp_count(filled(F.col("text")), F.lit(WORD)).cast("long")
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    sized = stored(documents.select("doc_id", "source", size.alias("size"), key.alias("key"),
                                    (F.col(row) if row else F.monotonically_increasing_id()).alias("row")), "mix-documents")
    totals = sized.groupBy("key", "source").agg(F.sum("size").alias("source_size"))
    sizes = stored(sized.where("size > 0").groupBy("key", "size").agg(F.count("*").alias("n")), "mix-sizes")
    sources = stored(solve_tilts(sizes, source_targets(totals, weights, share)).drop("source"), "mix-tilts")

    rate = F.round(MILLION * _rate(F.col("tilt"), F.col("size"), F.col("mean"))).cast("long")
    rated = sized.join(sources, "key").withColumn("rate", rate).drop("tilt", "mean")
    empty = rated.where("size = 0").withColumn("copies", F.lit(1))
    columns = ["doc_id", "source", "size", "source_size", "target", "copies", *(["row"] if row else [])]
    mixed = _corrected(stored(_rounded(rated.where("size > 0")), "mix-copies")).select(*columns)
    mixed = mixed.unionByName(empty.select(*columns)).withColumn("taken", (F.col("copies") * F.col("size")).cast("long"))
    return mixed.withColumnRenamed("row", row) if row else mixed
