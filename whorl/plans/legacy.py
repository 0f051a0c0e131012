"""Jobs over the cell export of the older store: decoding, import, report, export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whorl.operators import cells as cl
from whorl.plans.common import output_dir, write_observed
from whorl.sources.tables import read_table, table_path


def _latest(spark: SparkSession, root: str) -> DataFrame:
    return cl.decode_cells(read_table(spark, root, "legacy_cells"))


def decode_cells(spark: SparkSession, root: str) -> DataFrame:
    """The latest version of every exported cell."""
    return _latest(spark, root)


def utf8_column(spark: SparkSession, root: str) -> DataFrame:
    """Id and text cells decoded as UTF-8."""
    return cl.utf8_column(_latest(spark, root))


def int_be_column(spark: SparkSession, root: str) -> DataFrame:
    """Score cells decoded as big-endian integers."""
    return cl.int_be_column(_latest(spark, root))


def import_legacy_scores(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Import the old score records; write the typed table ``<out>/legacy_scores``."""
    out = output_dir(spark, out, "import_legacy_scores")
    stored, _ = write_observed(cl.import_legacy_scores(_latest(spark, root)),
                               table_path(out, "legacy_scores"), {"scores": F.count("*")})
    return stored


def import_legacy_images(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Import the old image metadata; write the typed table ``<out>/legacy_images``."""
    out = output_dir(spark, out, "import_legacy_images")
    stored, _ = write_observed(cl.import_legacy_images(_latest(spark, root)),
                               table_path(out, "legacy_images"), {"images": F.count("*")})
    return stored


def top_matches(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ten best stored score records overall."""
    return cl.top_matches(cl.import_legacy_scores(_latest(spark, root)), k)


def format_report(spark: SparkSession, root: str) -> DataFrame:
    """The top matches as report lines."""
    return cl.format_report(top_matches(spark, root))


def encode_cells(spark: SparkSession, root: str) -> DataFrame:
    """The imported score records exported back to cells."""
    return cl.encode_cells(cl.import_legacy_scores(_latest(spark, root)))


def legacy_rescored(spark: SparkSession, root: str) -> DataFrame:
    """Score cells rewritten with a different value."""
    return cl.legacy_rescored(read_table(spark, root, "legacy_cells"))


# Reference SQL (DuckDB) for the tests, over the input tables.
LATEST_CELLS_CTES = """
latest AS (
  SELECT row_key, family, qualifier, arg_max(version, version) AS version, arg_max(value, version) AS value,
         count(DISTINCT version)::INTEGER AS n_versions
  FROM legacy_cells GROUP BY row_key, family, qualifier
)"""

_INT_BE = ("CASE WHEN octet_length({0}) = 4 THEN (('0x' || hex({0}))::BIGINT "
           "- CASE WHEN ('0x' || hex({0}))::BIGINT >= 2147483648 THEN 4294967296 ELSE 0 END)::INTEGER END")

DECODE_CELLS_SQL = "WITH " + LATEST_CELLS_CTES + "\nSELECT * FROM latest"

UTF8_COLUMN_SQL = "WITH " + LATEST_CELLS_CTES + """
SELECT row_key, family, qualifier, try(decode(value)) AS text, try(decode(value)) IS NOT NULL AS valid
FROM latest WHERE qualifier <> 'score'
"""

INT_BE_COLUMN_SQL = "WITH " + LATEST_CELLS_CTES + """
SELECT row_key, """ + _INT_BE.format("value") + """ AS score, octet_length(value)::INTEGER AS n_bytes
FROM latest WHERE family = 'Bozorth3' AND qualifier = 'score'
"""

SCORES_CTES = LATEST_CELLS_CTES + """,
imported AS (
  SELECT row_key,
         max(try(decode(value))) FILTER (WHERE qualifier = 'probeId') AS probe_id,
         max(try(decode(value))) FILTER (WHERE qualifier = 'galleryId') AS gallery_id,
         max(""" + _INT_BE.format("value") + """) FILTER (WHERE qualifier = 'score') AS score
  FROM latest WHERE family = 'Bozorth3' GROUP BY row_key
)"""

IMPORT_LEGACY_SCORES_SQL = "WITH " + SCORES_CTES + "\nSELECT * FROM imported"

IMPORT_LEGACY_IMAGES_SQL = "WITH " + LATEST_CELLS_CTES + """,
img AS (SELECT *, try(decode(value)) AS text FROM latest WHERE family = 'Image'),
ranked AS (
  SELECT row_key, qualifier, text,
         row_number() OVER (PARTITION BY row_key, lower(qualifier) ORDER BY version DESC, qualifier = lower(qualifier) DESC) AS rn
  FROM img WHERE qualifier IN ('Class', 'class', 'History', 'history')
)
SELECT k.row_key AS image_key,
       (SELECT max(text) FROM img g WHERE g.row_key = k.row_key AND g.qualifier = 'gender') AS gender,
       (SELECT max(text) FROM ranked r WHERE r.row_key = k.row_key AND lower(r.qualifier) = 'class' AND rn = 1) AS pattern_class,
       (SELECT max(text) FROM ranked r WHERE r.row_key = k.row_key AND lower(r.qualifier) = 'history' AND rn = 1) AS history
FROM (SELECT DISTINCT row_key FROM img) k
"""

TOP_MATCHES_SQL = "WITH " + SCORES_CTES + """
SELECT (row_number() OVER (ORDER BY score DESC, probe_id ASC NULLS LAST, gallery_id ASC NULLS LAST))::INTEGER AS rank,
       probe_id AS probe, gallery_id AS gallery, score
FROM imported WHERE score IS NOT NULL
ORDER BY score DESC, probe_id ASC NULLS LAST, gallery_id ASC NULLS LAST LIMIT 10
"""

FORMAT_REPORT_SQL = "WITH top AS (" + TOP_MATCHES_SQL.split("WITH ", 1)[0] + TOP_MATCHES_SQL + """)
SELECT rank, coalesce(probe, 'null') || ' -> ' || coalesce(gallery, 'null') || ': ' || score::VARCHAR AS line FROM top
"""

ENCODE_CELLS_SQL = "WITH " + SCORES_CTES + """
SELECT row_key, 'Bozorth3' AS family, 'probeId' AS qualifier, encode(probe_id) AS value FROM imported WHERE probe_id IS NOT NULL
UNION ALL SELECT row_key, 'Bozorth3', 'galleryId', encode(gallery_id) FROM imported WHERE gallery_id IS NOT NULL
UNION ALL SELECT row_key, 'Bozorth3', 'score',
       unhex(lpad(hex((score::BIGINT + CASE WHEN score < 0 THEN 4294967296 ELSE 0 END)), 8, '0'))
FROM imported WHERE score IS NOT NULL
"""

LEGACY_RESCORED_SQL = """
WITH s AS (SELECT DISTINCT row_key, version, value FROM legacy_cells WHERE family = 'Bozorth3' AND qualifier = 'score'),
agg AS (
  SELECT row_key, count(DISTINCT version)::INTEGER AS n_versions, count(DISTINCT value) AS n_values,
         arg_min(value, version) AS first_v, arg_max(value, version) AS last_v
  FROM s GROUP BY row_key
)
SELECT row_key, """ + _INT_BE.format("first_v") + " AS old_score, " + _INT_BE.format("last_v") + """ AS new_score, n_versions
FROM agg WHERE n_versions >= 2 AND n_values >= 2
"""
