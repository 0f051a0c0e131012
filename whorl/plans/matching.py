"""Matching jobs: groups, all-pairs scoring, the top-ten report and searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from whorl.operators import grouping, print_index, searches
from whorl.operators.grouping import groups_cte
from whorl.operators.matching import EDGES_CTES, PAIR_SCORES_CTES
from whorl.operators.score_updates import EMPTY, STORED, updated_scores
from whorl.operators.templates import MINUTIAE_CTES, TEMPLATE_COLUMNS, with_minutiae
from whorl.plans.common import log, output_dir, templates_current, write_observed
from whorl.plans.extraction import run_extraction
from whorl.sources.tables import path_exists, read_table, replace_table, table_path
from whorl.sources.versions import has_version, read_version, write_version

DEFAULT_GROUPS = dict(probe_name="probe", probe_fraction=0.001,
                      gallery_name="gallery", gallery_fraction=0.01, seed=42)


def _default_groups(spark: SparkSession, root: str) -> DataFrame:
    return grouping.make_groups(templates_current(spark, root), **DEFAULT_GROUPS)


def make_groups(spark: SparkSession, root: str, out: str | None = None,
                probe_name: str = "probe", probe_fraction: float = 0.001,
                gallery_name: str = "gallery", gallery_fraction: float = 0.01,
                seed: int = 42) -> DataFrame:
    """Draw the probe and gallery samples and replace ``<out>/groups``.

    Arguments are checked before anything is written; the probe and gallery
    counts are observed during the write and logged.
    """
    grouping.check_group_arguments(probe_name, probe_fraction, gallery_name, gallery_fraction)
    out = output_dir(spark, out, "make_groups")
    groups = grouping.make_groups(templates_current(spark, root), probe_name, probe_fraction,
                                  gallery_name, gallery_fraction, seed)
    stored, counts = write_observed(groups, table_path(out, "groups"), {
        "probes": F.count(F.when(F.col("group_name") == probe_name, 1)),
        "gallery": F.count(F.when(F.col("group_name") == gallery_name, 1)),
    })
    log.info("groups: %d probes, %d gallery", counts["probes"], counts["gallery"])
    return stored


def pair_all(spark: SparkSession, root: str) -> DataFrame:
    """Every ordered (probe, gallery) pair of the default groups."""
    return grouping.pair_all(_default_groups(spark, root), "probe", "gallery")


def with_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Default-group memberships with their full current template records."""
    return grouping.with_lineage(_default_groups(spark, root), templates_current(spark, root))


def project_nested(spark: SparkSession, root: str) -> DataFrame:
    """Lineage rows flattened to group, template, subject and finger."""
    return grouping.project_nested(with_lineage(spark, root))


def score_groups(groups: DataFrame, current: DataFrame, probe_name: str, gallery_name: str) -> DataFrame:
    """Every pair of the two named groups with its score (0 without votes)."""
    return searches.score_groups(groups, current, probe_name, gallery_name).drop("n_agreements")


def match_groups(spark: SparkSession, root: str, out: str | None = None,
                 probe_name: str = "probe", gallery_name: str = "gallery",
                 groups_dir: str | None = None) -> DataFrame:
    """Score every probe against every gallery template; replace ``<out>/scores``.

    Reads the groups table from ``groups_dir`` (drawing the default groups into
    ``<out>`` first when none is given) and keeps the two named groups.
    """
    out = output_dir(spark, out, "match_groups")
    if groups_dir is None:
        make_groups(spark, root, out)
        groups_dir = out
    groups = read_table(spark, groups_dir, "groups")
    current = templates_current(spark, root)
    scores = score_groups(groups, current, probe_name, gallery_name)
    stored, counts = write_observed(scores, table_path(out, "scores"), {"pairs": F.count("*")})
    log.info("scored %d pairs", counts["pairs"])
    return stored


def update_scores(spark: SparkSession, root: str, store: str, probe_name: str = "probe", probe_fraction: float = 0.001,
                  gallery_name: str = "gallery", gallery_fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Bring the scores kept in ``store`` up to date with the templates under ``root``.

    The first run scores all pairs; later ones only those that are new or have a changed
    template, and a run without deliveries scores none. Replaces the tables ``groups``
    and ``scores`` of the store (see ``sources.versions``) and returns every pair with
    ``change``: 'new', 'rescored' or 'kept'. A failed run leaves the old scores readable.
    """
    grouping.check_group_arguments(probe_name, probe_fraction, gallery_name, gallery_fraction)
    current = templates_current(spark, root)
    groups = write_version(grouping.make_groups(current, probe_name, probe_fraction, gallery_name, gallery_fraction, seed), f"{store}/groups")
    scores = f"{store}/scores"
    stored = read_version(spark, scores) if has_version(spark, scores) else spark.createDataFrame([], EMPTY)
    updated = write_version(updated_scores(stored.select(*STORED), groups, current, probe_name, gallery_name), scores)
    return updated.select("probe_id", "gallery_id", "score", "change")


def match_report(spark: SparkSession, root: str, out: str | None = None,
                 probe_name: str = "probe", probe_fraction: float = 0.001,
                 gallery_name: str = "gallery", gallery_fraction: float = 0.01,
                 seed: int = 42, k: int = 10) -> DataFrame:
    """The whole matching run: draw groups, score all pairs, report the top ``k``.

    The report ranks pairs by score overall (not per probe), ties by probe then
    gallery id; Spark plans the ordered limit as a per-partition top-k.
    """
    out = output_dir(spark, out, "match_report")
    make_groups(spark, root, out, probe_name, probe_fraction, gallery_name, gallery_fraction, seed)
    scores = match_groups(spark, root, out, probe_name, gallery_name, groups_dir=out)
    return top_pairs(scores, k)


def top_pairs(scores: DataFrame, k: int) -> DataFrame:
    """The ``k`` best pairs overall, ranked; ties by probe, then gallery."""
    order = [F.col("score").desc(), F.col("probe_id"), F.col("gallery_id")]
    return scores.orderBy(*order).limit(k).select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        F.col("probe_id").alias("probe"), F.col("gallery_id").alias("gallery"), "score")


TOP_TEN = """SELECT probe_id AS probe, gallery_id AS gallery, score FROM scores
ORDER BY score DESC, probe_id, gallery_id LIMIT 10"""


def query_scores(spark: SparkSession, store: str, statement: str = TOP_TEN) -> DataFrame:
    """Run a SELECT over the tables that ``match_groups`` stored in ``store``: ``scores`` and ``groups``.

    Nothing is scored again, so the answer stays the same until the next match. The
    names are views of a session of their own and hide none of the caller's. Fails
    when no scores are stored.
    """
    session = spark.newSession()
    read_table(session, store, "scores").createOrReplaceTempView("scores")
    if path_exists(session, table_path(store, "groups")):
        read_table(session, store, "groups").createOrReplaceTempView("groups")
    return session.sql(statement)


def scores_with_lineage(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every score of the default groups with the full current records of both templates."""
    record = F.struct(*TEMPLATE_COLUMNS)
    current = templates_current(spark, root)
    probes = current.select(F.col("template_id").alias("probe_id"), record.alias("probe"))
    gallery = current.select(F.col("template_id").alias("gallery_id"), record.alias("gallery"))
    return (match_groups(spark, root, out).join(probes, "probe_id").join(gallery, "gallery_id")
            .select("probe_id", "gallery_id", "score", "probe", "gallery"))


def match_card_images(spark: SparkSession, root: str, out: str | None = None,
                      probe_name: str = "probe", probe_fraction: float = 0.001,
                      gallery_name: str = "gallery", gallery_fraction: float = 0.01,
                      seed: int = 42, k: int = 10) -> DataFrame:
    """From card images to the report: load, extract, draw groups, score all pairs, rank the top ``k``.

    Replaces ``images``, ``features``, ``groups`` and ``scores`` under ``out``. Images
    whose extraction failed stay in ``features`` with their error and join no group.
    """
    grouping.check_group_arguments(probe_name, probe_fraction, gallery_name, gallery_fraction)
    out = output_dir(spark, out, "match_card_images")
    features = run_extraction(spark, root, out)
    current = features.where(F.col("error").isNull()).select(
        F.col("image_id").alias("template_id"), F.coalesce("xyt", F.lit("")).alias("xyt"))
    drawn = grouping.make_groups(current, probe_name, probe_fraction, gallery_name, gallery_fraction, seed)
    groups, _ = write_observed(drawn, table_path(out, "groups"), {
        "probes": F.count(F.when(F.col("group_name") == probe_name, 1)),
        "gallery": F.count(F.when(F.col("group_name") == gallery_name, 1))})
    scores, _ = write_observed(score_groups(groups, current, probe_name, gallery_name),
                               table_path(out, "scores"), {"pairs": F.count("*")})
    return top_pairs(scores, k)


def _default_scores(spark: SparkSession, root: str) -> DataFrame:
    current = templates_current(spark, root)
    return score_groups(grouping.make_groups(current, **DEFAULT_GROUPS), current, "probe", "gallery")


def score_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Scores of every ordered pair of mated current templates."""
    return searches.score_mates(templates_current(spark, root)).select("probe_id", "gallery_id", "score")


def mate_score_summary(spark: SparkSession, root: str) -> DataFrame:
    """Genuine-score spread per subject and finger."""
    return searches.mate_score_summary(searches.score_mates(templates_current(spark, root)))


def identify(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ten best gallery templates of each probe of the default groups."""
    return searches.identify(_default_scores(spark, root), k)


def candidate_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Default-group pairs with at least one agreeing edge combination."""
    current = templates_current(spark, root)
    return searches.candidate_pairs(grouping.make_groups(current, **DEFAULT_GROUPS), current)


def rank_identification(spark: SparkSession, root: str) -> DataFrame:
    """Closed-set identification accuracy of the default groups at ranks 1-10."""
    current = templates_current(spark, root)
    groups = grouping.make_groups(current, **DEFAULT_GROUPS)
    members = current.join(groups, "template_id", "left_semi")
    return searches.rank_identification(score_groups(groups, current, "probe", "gallery"), members)


def gallery_dedup(spark: SparkSession, root: str, threshold: int = 40) -> DataFrame:
    """Cross-subject matches within the default gallery."""
    current = templates_current(spark, root)
    return searches.gallery_dedup(grouping.make_groups(current, **DEFAULT_GROUPS), current,
                                  threshold=threshold)


def identity_clusters(spark: SparkSession, root: str, threshold: int = 40) -> DataFrame:
    """Connected components of default-gallery subjects linked by matches."""
    current = templates_current(spark, root)
    return searches.identity_clusters(grouping.make_groups(current, **DEFAULT_GROUPS), current,
                                      threshold=threshold)


def approx_identify(spark: SparkSession, root: str, k: int = 10, index: str | None = None) -> DataFrame:
    """Search the default probes among all usable current templates, scoring only likely ones.

    ``index`` is a folder that ``build_print_index`` wrote for these templates; without it
    the index is built first.
    """
    current = templates_current(spark, root)
    groups = grouping.make_groups(current, **DEFAULT_GROUPS)
    probes = searches.group_side(groups, current, "probe", [])
    gallery = with_minutiae(current.where(F.col("xyt").isNotNull()), ["template_id"])
    stored = spark.read.parquet(index) if index else build_print_index(spark, root)
    return print_index.approx_identify(probes, gallery, stored, k)


def build_print_index(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the search index of all usable current templates to ``<out>/print_index.parquet``."""
    out = output_dir(spark, out, "print_index")
    gallery = with_minutiae(templates_current(spark, root).where(F.col("xyt").isNotNull()), ["template_id"])
    return replace_table(print_index.index_templates(gallery), table_path(out, "print_index"))


# Reference SQL (DuckDB) for the tests, over the input tables.

_GROUP_PAIRS = (MINUTIAE_CTES + ",\n" + groups_cte() + """,
pairs AS (
  SELECT p.template_id AS probe_id, g.template_id AS gallery_id
  FROM groups p JOIN groups g ON p.group_name = 'probe' AND g.group_name = 'gallery'
),""" + EDGES_CTES + "," + PAIR_SCORES_CTES + """,
scores AS (
  SELECT pr.probe_id, pr.gallery_id, coalesce(s.score, 0)::INTEGER AS score
  FROM pairs pr LEFT JOIN pair_scores s USING (probe_id, gallery_id)
)""")

MAKE_GROUPS_SQL = "WITH " + MINUTIAE_CTES + ",\n" + groups_cte() + "\nSELECT * FROM groups"

PAIR_ALL_SQL = "WITH " + _GROUP_PAIRS + "\nSELECT probe_id, gallery_id FROM pairs"

MATCH_GROUPS_SQL = "WITH " + _GROUP_PAIRS + "\nSELECT * FROM scores"

MATCH_REPORT_SQL = "WITH " + _GROUP_PAIRS + """
SELECT (row_number() OVER (ORDER BY score DESC, probe_id, gallery_id))::INTEGER AS rank,
       probe_id AS probe, gallery_id AS gallery, score
FROM scores ORDER BY score DESC, probe_id, gallery_id LIMIT 10
"""

IDENTIFY_SQL = "WITH " + _GROUP_PAIRS + """
SELECT probe_id, rank::INTEGER AS rank, gallery_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY probe_id ORDER BY score DESC, gallery_id) AS rank FROM scores
) WHERE rank <= 10
"""

CANDIDATE_PAIRS_SQL = "WITH " + _GROUP_PAIRS + "\nSELECT probe_id, gallery_id, n_agreements FROM pair_scores"

WITH_LINEAGE_SQL = "WITH " + MINUTIAE_CTES + ",\n" + groups_cte() + """
SELECT g.group_name, g.template_id,
       {'template_id': c.template_id, 'subject_id': c.subject_id, 'finger': c.finger,
        'impression': c.impression, 'site': c.site, 'capture': c.capture, 'extractor': c.extractor,
        'extracted_at': c.extracted_at, 'xyt': c.xyt} AS template
FROM groups g JOIN cur c USING (template_id)
"""

PROJECT_NESTED_SQL = "WITH " + MINUTIAE_CTES + ",\n" + groups_cte() + """
SELECT g.group_name, g.template_id, c.subject_id, c.finger FROM groups g JOIN cur c USING (template_id)
"""

_MATE_PAIRS = (MINUTIAE_CTES + """,
pairs AS (
  SELECT p.template_id AS probe_id, g.template_id AS gallery_id, p.subject_id, p.finger
  FROM cur p JOIN cur g ON p.subject_id = g.subject_id AND p.finger = g.finger
                       AND p.template_id <> g.template_id
),""" + EDGES_CTES + "," + PAIR_SCORES_CTES + """,
scores AS (
  SELECT pr.probe_id, pr.gallery_id, pr.subject_id, pr.finger, coalesce(s.score, 0)::INTEGER AS score
  FROM pairs pr LEFT JOIN pair_scores s USING (probe_id, gallery_id)
)""")

SCORE_PAIRS_SQL = "WITH " + _MATE_PAIRS + "\nSELECT probe_id, gallery_id, score FROM scores"

MATE_SCORE_SUMMARY_SQL = "WITH " + _MATE_PAIRS + """
SELECT subject_id, finger, count(*) AS n_pairs, min(score) AS min_score, max(score) AS max_score,
       avg(score)::DOUBLE AS mean_score
FROM scores GROUP BY subject_id, finger
"""

RANK_IDENTIFICATION_SQL = "WITH " + _GROUP_PAIRS + """,
labelled AS (
  SELECT s.*, s.probe_id = s.gallery_id AS is_self,
         s.probe_id <> s.gallery_id AND p.subject_id = g.subject_id AND p.finger = g.finger AS is_mate
  FROM scores s JOIN cur p ON p.template_id = s.probe_id JOIN cur g ON g.template_id = s.gallery_id
),
best AS (SELECT probe_id, max(score) AS best FROM labelled WHERE is_mate GROUP BY probe_id),
ranked AS (
  SELECT b.probe_id, 1 + count(*) FILTER (WHERE NOT l.is_self AND NOT l.is_mate AND l.score >= b.best) AS rank
  FROM best b JOIN labelled l USING (probe_id) GROUP BY b.probe_id
),
grid AS (SELECT unnest(range(1, 11)) AS r)
SELECT r::INTEGER AS r,
       CASE WHEN (SELECT count(*) FROM ranked) > 0
            THEN (SELECT count(*) FROM ranked WHERE rank <= r)::DOUBLE / (SELECT count(*) FROM ranked) END AS rate,
       (SELECT count(*) FROM ranked)::BIGINT AS n_probes
FROM grid
"""

_GALLERY_DEDUP = (MINUTIAE_CTES + ",\n" + groups_cte() + """,
gal AS (SELECT c.* FROM cur c JOIN groups g USING (template_id) WHERE g.group_name = 'gallery'),
pairs AS (
  SELECT a.template_id AS probe_id, b.template_id AS gallery_id, a.subject_id AS subject_a, b.subject_id AS subject_b
  FROM gal a JOIN gal b ON a.finger = b.finger AND a.subject_id <> b.subject_id AND a.template_id < b.template_id
),""" + EDGES_CTES + "," + PAIR_SCORES_CTES + """,
dups AS (
  SELECT pr.probe_id AS template_a, pr.gallery_id AS template_b, pr.subject_a, pr.subject_b, s.score
  FROM pairs pr JOIN pair_scores s USING (probe_id, gallery_id) WHERE s.score >= 40
)""")

GALLERY_DEDUP_SQL = "WITH " + _GALLERY_DEDUP + "\nSELECT * FROM dups"

IDENTITY_CLUSTERS_SQL = "WITH RECURSIVE " + _GALLERY_DEDUP + """,
nodes AS (SELECT DISTINCT subject_id FROM gal),
links AS (SELECT subject_a AS s, subject_b AS t FROM dups UNION SELECT subject_b, subject_a FROM dups),
reach(s, t) AS (
  SELECT subject_id, subject_id FROM nodes
  UNION
  SELECT r.s, l.t FROM reach r JOIN links l ON l.s = r.t
),
comp AS (SELECT s AS subject_id, min(t) AS cluster_id FROM reach GROUP BY s)
SELECT subject_id, cluster_id, (count(*) OVER (PARTITION BY cluster_id))::INTEGER AS cluster_size FROM comp
"""
