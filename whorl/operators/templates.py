"""Minutiae templates: latest versions, parsing, validation and summaries.

A template's ``xyt`` text holds one ``x y theta quality`` line per minutia. The
parse runs as built-in array expressions on each row, so a template never
leaves its partition until an operator needs to group by something else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


TEMPLATE_COLUMNS = ["template_id", "subject_id", "finger", "impression", "site",
                    "capture", "extractor", "extracted_at", "xyt"]

# The cap on minutiae per template used by best_minutiae.
MINUTIAE_CAP = 150


def latest_by_key(df: DataFrame, key: str | list[str], order: str, columns: list[str]) -> DataFrame:
    """One row per ``key`` (a column or columns): the row with the greatest ``order``.

    Written as ``max(struct(order, ...))`` so Spark aggregates partially before the
    shuffle: redeliveries of one key collapse map-side, and a hot key never
    gathers all its rows into one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in columns if c not in (*keys, order)]
    best = F.max(F.struct(F.col(order).alias("_o"), *[F.col(c) for c in rest])).alias("_best")
    return (df.groupBy(*keys).agg(best)
            .select(*keys, F.col("_best._o").alias(order), *[F.col(f"_best.{c}").alias(c) for c in rest])
            .select(*columns))


def current_templates(templates: DataFrame) -> DataFrame:
    """The latest delivered version of every template, all columns as delivered."""
    return latest_by_key(templates, "template_id", "extracted_at", TEMPLATE_COLUMNS)


# Line-level grammar of a valid minutia, as one multi-line regular expression:
# (?m) anchors ^ and $ at every line, (?d) makes '\n' the only line end, and the
# optional \x00-\x20 runs (minus '\n') at both ends are the stripped characters.
# Each number pattern accepts exactly the optionally signed decimal integers of
# its inclusive range (leading zeros allowed), so a match is a valid line.
_PAD = r"[\x00-\x09\x0b-\x20]*"
_SEP = r"[ \t]+"
_NEG_ZERO = r"-0+"
_X_OR_Y = r"(?:\+?0*(?:51[01]|50[0-9]|[1-4][0-9][0-9]|[1-9][0-9]|[0-9])|" + _NEG_ZERO + ")"
_THETA = r"(?:\+?0*(?:3[0-5][0-9]|[12][0-9][0-9]|[1-9][0-9]|[0-9])|" + _NEG_ZERO + ")"
_QUALITY = r"(?:\+?0*(?:100|[1-9][0-9]|[0-9])|" + _NEG_ZERO + ")"
VALID_LINE = ("(?md)^" + _PAD + "(" + _X_OR_Y + ")" + _SEP + "(" + _X_OR_Y + ")" + _SEP
              + "(" + _THETA + ")" + _SEP + "(" + _QUALITY + ")" + _PAD + "$")
# A line that is not empty once stripped: it holds a character above \x20.
NON_EMPTY_LINE = r"(?md)^[^\n]*[^\x00-\x20][^\n]*$"

MINUTIA_TYPE = "array<struct<x:int,y:int,theta:int,quality:int>>"


def minutiae_array(xyt: Column | str) -> Column:
    """Valid minutiae of ``xyt`` in text order as array<struct<x,y,theta,quality>>.

    Null ``xyt`` gives null; text without valid lines gives an empty array. The
    four fields are pulled by one regular expression per field and zipped, all
    inside generated code.
    """
    xyt = F.col(xyt) if isinstance(xyt, str) else xyt
    fields = [F.regexp_extract_all(xyt, F.lit(VALID_LINE), g).cast("array<int>") for g in (1, 2, 3, 4)]
    return F.arrays_zip(*fields).cast(MINUTIA_TYPE)


def n_valid_lines(xyt: Column) -> Column:
    return F.regexp_count(xyt, F.lit(VALID_LINE))


def n_non_empty_lines(xyt: Column) -> Column:
    return F.regexp_count(xyt, F.lit(NON_EMPTY_LINE))


def with_minutiae(current: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``current`` rows with column ``m``, their parsed valid minutiae."""
    keep = keep if keep is not None else [c for c in current.columns if c != "xyt"]
    return current.select(*keep, minutiae_array("xyt").alias("m"))


def explode_minutiae(current: DataFrame) -> DataFrame:
    """One row per valid minutia line; ``k`` is its 0-based position among valid lines."""
    return (with_minutiae(current, ["template_id"])
            .select("template_id", F.posexplode("m").alias("k", "mm"))
            .select("template_id", F.col("k").cast("int").alias("k"),
                    "mm.x", "mm.y", "mm.theta", "mm.quality"))


def _validation_columns() -> list[Column]:
    """n_valid, n_invalid and status of the row's ``xyt``, computed on the row itself."""
    xyt = F.col("xyt")
    n_valid = F.coalesce(n_valid_lines(xyt), F.lit(0))
    n_invalid = F.coalesce(n_non_empty_lines(xyt), F.lit(0)) - n_valid
    status = (F.when(xyt.isNull(), "failed")
              .when(n_invalid > 0, "malformed")
              .when(n_valid == 0, "empty")
              .when(n_valid == 1, "single")
              .otherwise("ok"))
    return [n_valid.cast("int").alias("n_valid"), n_invalid.cast("int").alias("n_invalid"),
            status.alias("status")]


def template_validation(current: DataFrame) -> DataFrame:
    """Valid and malformed line counts per template and a status.

    status: 'failed' (null xyt), 'malformed' (any invalid line), 'empty' (no valid
    line), 'single' (one), else 'ok'.
    """
    return current.select("template_id", *_validation_columns())


QUARANTINED_STATUSES = ("failed", "malformed", "empty")


def minutiae_stats(current: DataFrame) -> DataFrame:
    """Count, mean quality and bounding box of each template's valid minutiae.

    Computed from the parsed array on the template's own row: no shuffle.
    """
    m = F.col("m")
    n = F.size(m)

    def agg(field: str, how) -> Column:
        values = F.transform(m, lambda e: e[field])
        return F.when(n > 0, how(values))

    mean_q = F.aggregate(F.transform(m, lambda e: e["quality"].cast("double")), F.lit(0.0),
                         lambda acc, v: acc + v) / n
    return with_minutiae(current, ["template_id"]).select(
        "template_id",
        F.coalesce(n, F.lit(0)).cast("int").alias("n_minutiae"),
        F.when(n > 0, mean_q).alias("mean_quality"),
        agg("x", F.array_min).alias("min_x"), agg("x", F.array_max).alias("max_x"),
        agg("y", F.array_min).alias("min_y"), agg("y", F.array_max).alias("max_y"),
    )


def best_minutiae(current: DataFrame, cap: int = MINUTIAE_CAP) -> DataFrame:
    """Each template's ``cap`` highest-quality minutiae, ties by smaller k.

    Ranks within each template's own parsed array (sort by quality desc, k asc,
    then slice), so no window shuffle over the exploded rows is needed.
    """
    indexed = with_minutiae(current, ["template_id"]).select(
        "template_id",
        F.transform("m", lambda e, i: F.struct((-e["quality"]).alias("nq"), i.alias("k"),
                                               e["x"].alias("x"), e["y"].alias("y"),
                                               e["theta"].alias("theta"),
                                               e["quality"].alias("quality"))).alias("m"))
    kept = indexed.select("template_id", F.slice(F.array_sort("m"), 1, cap).alias("m"))
    return (kept.select("template_id", F.explode("m").alias("e"))
            .select("template_id", F.col("e.k").cast("int").alias("k"), "e.x", "e.y",
                    "e.theta", "e.quality"))


def enrolment_coverage(current: DataFrame) -> DataFrame:
    """Per subject: templates, distinct fingers, usable ('ok') templates and sites."""
    rows = current.select("subject_id", "finger", "site", *_validation_columns())
    return rows.groupBy("subject_id").agg(
        F.count("*").cast("int").alias("n_templates"),
        F.countDistinct("finger").cast("int").alias("n_fingers"),
        F.count(F.when(F.col("status") == "ok", 1)).cast("int").alias("n_usable"),
        F.array_sort(F.collect_set("site")).alias("sites"),
    )


# Reference SQL (DuckDB) over the input tables, used by the tests as an
# independent statement of each result. The minutia parse here tokenizes and
# casts line by line instead of using one regular expression.
CURRENT_TEMPLATES_SQL = """
SELECT template_id, subject_id, finger, impression, site, capture, extractor, extracted_at, xyt
FROM templates
QUALIFY row_number() OVER (PARTITION BY template_id ORDER BY extracted_at DESC) = 1
"""

MINUTIAE_CTES = """
cur AS (""" + CURRENT_TEMPLATES_SQL + """),
raw_lines AS (
  SELECT template_id, unnest(string_split(xyt, chr(10))) AS raw,
         unnest(range(len(string_split(xyt, chr(10))))) AS pos
  FROM cur WHERE xyt IS NOT NULL
),
stripped AS (
  SELECT template_id, pos, regexp_replace(raw, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS line
  FROM raw_lines
),
tokens AS (
  SELECT template_id, pos, line, string_split_regex(line, '[ \\t]+') AS t
  FROM stripped WHERE line <> ''
),
parsed AS (
  SELECT template_id, pos,
         regexp_full_match(line, '[+-]?[0-9]+[ \\t]+[+-]?[0-9]+[ \\t]+[+-]?[0-9]+[ \\t]+[+-]?[0-9]+') AS shape,
         TRY_CAST(t[1] AS DOUBLE) AS x, TRY_CAST(t[2] AS DOUBLE) AS y,
         TRY_CAST(t[3] AS DOUBLE) AS theta, TRY_CAST(t[4] AS DOUBLE) AS quality
  FROM tokens
),
checked AS (
  SELECT *, coalesce(shape AND x BETWEEN 0 AND 511 AND y BETWEEN 0 AND 511
                     AND theta BETWEEN 0 AND 359 AND quality BETWEEN 0 AND 100, false) AS valid
  FROM parsed
),
minutiae AS (
  SELECT template_id,
         (row_number() OVER (PARTITION BY template_id ORDER BY pos) - 1)::INTEGER AS k,
         x::INTEGER AS x, y::INTEGER AS y, theta::INTEGER AS theta, quality::INTEGER AS quality
  FROM checked WHERE valid
)"""

EXPLODE_MINUTIAE_SQL = "WITH " + MINUTIAE_CTES + "\nSELECT * FROM minutiae"

VALIDATION_CTES = """,
counts AS (
  SELECT template_id, count(*) FILTER (WHERE valid) AS n_valid, count(*) FILTER (WHERE NOT valid) AS n_invalid
  FROM checked GROUP BY template_id
),
validation AS (
  SELECT c.template_id, coalesce(n.n_valid, 0)::INTEGER AS n_valid, coalesce(n.n_invalid, 0)::INTEGER AS n_invalid,
         CASE WHEN c.xyt IS NULL THEN 'failed'
              WHEN coalesce(n.n_invalid, 0) > 0 THEN 'malformed'
              WHEN coalesce(n.n_valid, 0) = 0 THEN 'empty'
              WHEN n.n_valid = 1 THEN 'single' ELSE 'ok' END AS status
  FROM cur c LEFT JOIN counts n USING (template_id)
)"""

TEMPLATE_VALIDATION_SQL = "WITH " + MINUTIAE_CTES + VALIDATION_CTES + "\nSELECT * FROM validation"

MINUTIAE_STATS_SQL = "WITH " + MINUTIAE_CTES + """,
agg AS (
  SELECT template_id, count(*) AS n, avg(quality) AS mq, min(x) AS min_x, max(x) AS max_x,
         min(y) AS min_y, max(y) AS max_y
  FROM minutiae GROUP BY template_id
)
SELECT c.template_id, coalesce(a.n, 0)::INTEGER AS n_minutiae, a.mq::DOUBLE AS mean_quality,
       a.min_x, a.max_x, a.min_y, a.max_y
FROM cur c LEFT JOIN agg a USING (template_id)
"""

BEST_MINUTIAE_SQL = "WITH " + MINUTIAE_CTES + """
SELECT template_id, k, x, y, theta, quality FROM minutiae
QUALIFY row_number() OVER (PARTITION BY template_id ORDER BY quality DESC, k) <= 150
"""

ENROLMENT_COVERAGE_SQL = "WITH " + MINUTIAE_CTES + VALIDATION_CTES + """
SELECT c.subject_id, count(*)::INTEGER AS n_templates, count(DISTINCT c.finger)::INTEGER AS n_fingers,
       count(*) FILTER (WHERE v.status = 'ok')::INTEGER AS n_usable,
       list_sort(list_distinct(list(c.site))) AS sites
FROM cur c JOIN validation v USING (template_id)
GROUP BY c.subject_id
"""
