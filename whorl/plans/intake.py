"""Intake jobs: from checksum lists, image files and sidecars to the images table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whorl.operators import intake as ik
from whorl.plans.common import output_dir, write_observed
from whorl.sources.tables import SCHEMAS, path_exists, read_table, table_path

INTAKE_TABLES = ("manifest_lines", "image_files", "sidecar_files")


def check_inputs(spark: SparkSession, root: str, names=INTAKE_TABLES) -> None:
    """Fail before any output is replaced when an input is missing or mis-shaped."""
    for name in names:
        path = table_path(root, name)
        if not path_exists(spark, path):
            raise FileNotFoundError(f"input table {name} not found at {path}")
        found = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
        for field in SCHEMAS[name].fields:
            if found.get(field.name) != field.dataType:
                raise ValueError(f"input table {name} lacks column {field.name} {field.dataType.simpleString()}")


def _listed(spark: SparkSession, root: str) -> DataFrame:
    return ik.read_manifest(read_table(spark, root, "manifest_lines"))


def _candidates(spark: SparkSession, root: str) -> DataFrame:
    return ik.load_candidates(ik.pair_files(_listed(spark, root)), read_table(spark, root, "image_files"),
                              read_table(spark, root, "sidecar_files"))


def _images(spark: SparkSession, root: str) -> DataFrame:
    return ik.load_images(_candidates(spark, root), read_table(spark, root, "image_files"))


def read_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every kept checksum-list line as a listed file."""
    return _listed(spark, root)


def pair_files(spark: SparkSession, root: str) -> DataFrame:
    """Listed files grouped by stem."""
    return ik.pair_files(_listed(spark, root))


def keep_existing(spark: SparkSession, root: str) -> DataFrame:
    """Complete stems and whether both files exist."""
    return ik.keep_existing(ik.pair_files(_listed(spark, root)), read_table(spark, root, "image_files"),
                            read_table(spark, root, "sidecar_files"))


def read_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Every sidecar parsed into gender, pattern class and history."""
    return ik.read_metadata(read_table(spark, root, "sidecar_files"))


def sidecar_validation(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Invalid sidecars with their reason; written to ``<out>/sidecar_quarantine``."""
    out = output_dir(spark, out, "sidecar_validation")
    sidecars = read_table(spark, root, "sidecar_files")
    bad = ik.sidecar_validation(sidecars)
    quarantine = sidecars.join(bad, "path")
    stored, _ = write_observed(quarantine, table_path(out, "sidecar_quarantine"), {"quarantined": F.count("*")})
    return stored.select("path", "reason", "n_lines")


def load_images(spark: SparkSession, root: str, out: str | None = None, lists: str | None = None) -> DataFrame:
    """Load the image database: replace ``<out>/images`` and write ``<out>/load_rejects``.

    ``lists`` is the folder holding the checksum-list table (default ``root``).
    Inputs are checked before anything is replaced; entries, stems, images and
    rejects are counted while the tables are written.
    """
    lists = lists or root
    check_inputs(spark, lists, ("manifest_lines",))
    check_inputs(spark, root, ("image_files", "sidecar_files"))
    out = output_dir(spark, out, "load_images")
    listed = ik.read_manifest(read_table(spark, lists, "manifest_lines"))
    image_files = read_table(spark, root, "image_files")
    candidates = ik.load_candidates(ik.pair_files(listed), image_files, read_table(spark, root, "sidecar_files"))
    # Candidates feed two writes; checkpoint them once to the shared folder.
    candidates = candidates.checkpoint()
    _, rej = write_observed(ik.load_rejects(candidates), table_path(out, "load_rejects"),
                            {"rejects": F.count("*")})
    images, img = write_observed(ik.load_images(candidates, image_files), table_path(out, "images"),
                                 {"images": F.count("*")})
    counts = {"entries": listed.count(), "stems": candidates.count(), **img, **rej}
    from whorl.plans.common import log
    log.info("load_images: %s", counts)
    return images


def load_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Listed stems that cannot load, with the first reason."""
    return ik.load_rejects(_candidates(spark, root))


def verify_manifest_checksums(spark: SparkSession, root: str) -> DataFrame:
    """Listed checksums against the MD5 of the files' bytes."""
    return ik.verify_manifest_checksums(_listed(spark, root), read_table(spark, root, "image_files"),
                                        read_table(spark, root, "sidecar_files"))


def orphan_files(spark: SparkSession, root: str) -> DataFrame:
    """Files that no checksum list mentions."""
    return ik.orphan_files(_listed(spark, root), read_table(spark, root, "image_files"),
                           read_table(spark, root, "sidecar_files"))


def image_format_check(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Classify image files; those not 'png' are written to ``<out>/image_quarantine``."""
    out = output_dir(spark, out, "image_format_check")
    files = read_table(spark, root, "image_files")
    checked = ik.image_format_check(files)
    stored, _ = write_observed(checked, table_path(out, "image_status"), {"files": F.count("*")})
    bad = files.join(stored.where(F.col("status") != "png").select("path", "status"), "path")
    write_observed(bad, table_path(out, "image_quarantine"), {"quarantined": F.count("*")})
    return stored


def duplicate_images(spark: SparkSession, root: str) -> DataFrame:
    """Identical image bytes under several paths."""
    return ik.duplicate_images(read_table(spark, root, "image_files"))


def class_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Loaded images by gender and pattern class."""
    return ik.class_distribution(_images(spark, root))


def impression_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Cards whose impressions disagree on gender or class."""
    return ik.impression_conflicts(_images(spark, root))


def preview_images(spark: SparkSession, root: str) -> DataFrame:
    """The first ten image ids of the loaded images."""
    return ik.preview_images(_images(spark, root))


# Reference SQL (DuckDB) for the tests, over the input tables.
_STRIP = "regexp_replace({0}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"

LISTED_CTES = """
kept_lines AS (
  SELECT line_id, manifest, """ + _STRIP.format("line") + """ AS l FROM manifest_lines
),
listed AS (
  SELECT line_id, manifest, lower(split_part(l, ' ', 1)) AS checksum,
         regexp_extract(manifest, '^(.*)/[^/]*/[^/]*$', 1) || '/' ||
         regexp_replace(regexp_replace(string_split(l, ' ')[-1], '/+', '/', 'g'), '^(\\./)+', '') AS path
  FROM kept_lines WHERE l <> '' AND NOT starts_with(l, '#')
),
typed AS (
  SELECT path, checksum, regexp_extract(path, '(\\.[^./]*)$', 1) AS ext FROM listed
),
pairs AS (
  SELECT left(path, length(path) - length(ext)) AS stem,
         min(path) FILTER (WHERE ext = '.png') AS png_path, min(path) FILTER (WHERE ext = '.txt') AS txt_path,
         min(checksum) FILTER (WHERE ext = '.png') AS png_checksum, min(checksum) FILTER (WHERE ext = '.txt') AS txt_checksum
  FROM typed WHERE ext IN ('.png', '.txt') GROUP BY 1
)"""

META_CTES = """
sc AS (
  SELECT path, text, string_split(text, chr(10)) AS raw FROM sidecar_files
),
sc_lines AS (
  SELECT path, text, len(raw) - CASE WHEN ends_with(text, chr(10)) THEN 1 ELSE 0 END AS n_lines,
         regexp_replace(coalesce(raw[1], ''), '\\r$', '') AS l1, regexp_replace(coalesce(raw[2], ''), '\\r$', '') AS l2,
         regexp_replace(coalesce(raw[3], ''), '\\r$', '') AS l3
  FROM sc
),
sc_vals AS (
  SELECT path, text, n_lines,
         n_lines >= 1 AND contains(l1, ': ') AS s1, n_lines >= 2 AND contains(l2, ': ') AS s2,
         n_lines >= 3 AND contains(l3, ': ') AS s3,
         """ + _STRIP.format("coalesce(string_split(l1, ': ')[2], '')") + """ AS v1,
         """ + _STRIP.format("coalesce(string_split(l2, ': ')[2], '')") + """ AS v2,
         """ + _STRIP.format("coalesce(string_split(l3, ': ')[2], '')") + """ AS v3
  FROM sc_lines
),
meta AS (
  SELECT path, n_lines, text, s1, s2, s3, v1, v2, v3,
         n_lines >= 3 AND s1 AND s2 AND s3 AND v1 <> '' AND v2 <> '' AND v3 <> '' AS valid
  FROM sc_vals
)"""

LOAD_CTES = LISTED_CTES + "," + META_CTES + """,
cand AS (
  SELECT p.*, m.valid, m.v1 AS gender, m.v2 AS pattern_class, m.v3 AS history,
         CASE WHEN p.png_path IS NULL OR p.txt_path IS NULL THEN 'missing_entry'
              WHEN i.path IS NULL OR m.path IS NULL THEN 'missing_file'
              WHEN NOT m.valid THEN 'bad_sidecar' END AS reason
  FROM pairs p LEFT JOIN image_files i ON i.path = p.png_path LEFT JOIN meta m ON m.path = p.txt_path
),
images AS (
  SELECT c.stem AS image_id, c.gender, c.pattern_class, c.history, i.content AS png, c.png_checksum
  FROM cand c JOIN image_files i ON i.path = c.png_path WHERE c.reason IS NULL
)"""

READ_MANIFEST_SQL = "WITH " + LISTED_CTES + "\nSELECT line_id, manifest, checksum, path FROM listed"

PAIR_FILES_SQL = "WITH " + LISTED_CTES + """
SELECT *, png_path IS NOT NULL AND txt_path IS NOT NULL AS complete FROM pairs
"""

KEEP_EXISTING_SQL = "WITH " + LISTED_CTES + """
SELECT p.stem, i.path IS NOT NULL AS png_exists, s.path IS NOT NULL AS txt_exists,
       i.path IS NOT NULL AND s.path IS NOT NULL AS kept
FROM pairs p LEFT JOIN image_files i ON i.path = p.png_path LEFT JOIN sidecar_files s ON s.path = p.txt_path
WHERE p.png_path IS NOT NULL AND p.txt_path IS NOT NULL
"""

READ_METADATA_SQL = "WITH " + META_CTES + """
SELECT path, CASE WHEN valid THEN v1 END AS gender, CASE WHEN valid THEN v2 END AS pattern_class,
       CASE WHEN valid THEN v3 END AS history, valid
FROM meta
"""

SIDECAR_VALIDATION_SQL = "WITH " + META_CTES + """
SELECT * FROM (
  SELECT path, CASE WHEN """ + _STRIP.format("text") + """ = '' THEN 'empty'
                    WHEN n_lines < 3 THEN 'short'
                    WHEN NOT (s1 AND s2 AND s3) THEN 'no_separator'
                    WHEN v1 = '' OR v2 = '' OR v3 = '' THEN 'no_value' END AS reason,
         n_lines::INTEGER AS n_lines
  FROM meta
) WHERE reason IS NOT NULL
"""

LOAD_IMAGES_SQL = "WITH " + LOAD_CTES + "\nSELECT * FROM images"

LOAD_REJECTS_SQL = "WITH " + LOAD_CTES + "\nSELECT stem, reason FROM cand WHERE reason IS NOT NULL"

VERIFY_MANIFEST_CHECKSUMS_SQL = "WITH " + LISTED_CTES + """,
actual AS (
  SELECT path, md5(content) AS actual FROM image_files
  UNION ALL SELECT path, md5(text) FROM sidecar_files
)
SELECT l.path, l.checksum, a.actual, l.checksum = a.actual AS ok
FROM (SELECT DISTINCT path, checksum FROM listed) l JOIN actual a USING (path)
"""

ORPHAN_FILES_SQL = "WITH " + LISTED_CTES + """
SELECT path, kind FROM (SELECT path, 'image' AS kind FROM image_files UNION ALL SELECT path, 'sidecar' FROM sidecar_files)
WHERE path NOT IN (SELECT path FROM listed)
"""

IMAGE_FORMAT_CHECK_SQL = """
WITH c AS (
  SELECT path, content, octet_length(content) AS n,
         CASE WHEN octet_length(content) = 0 THEN 'empty'
              WHEN octet_length(content) < 8 OR hex(content[1:8]) <> '89504E470D0A1A0A' THEN 'not_png'
              WHEN octet_length(content) < 12 OR hex(content[octet_length(content) - 11:]) <> '0000000049454E44AE426082' THEN 'truncated'
              ELSE 'png' END AS status
  FROM image_files
)
SELECT path, status,
       CASE WHEN status IN ('png', 'truncated') AND n >= 24 THEN ('0x' || hex(content[17:20]))::BIGINT END AS width,
       CASE WHEN status IN ('png', 'truncated') AND n >= 24 THEN ('0x' || hex(content[21:24]))::BIGINT END AS height,
       n::BIGINT AS length
FROM c
"""

DUPLICATE_IMAGES_SQL = """
SELECT md5(content) AS content_md5, count(*) AS n_files, list_sort(list(path)) AS paths
FROM image_files WHERE octet_length(content) > 0
GROUP BY content HAVING count(*) >= 2
"""

CLASS_DISTRIBUTION_SQL = "WITH " + LOAD_CTES + """
SELECT gender, pattern_class, count(*) AS n_images FROM images GROUP BY ALL
"""

IMPRESSION_CONFLICTS_SQL = "WITH " + LOAD_CTES + """,
tagged AS (
  SELECT regexp_replace(image_id, '(^|/)[^/]([^/]*)$', '\\1\\2') AS card,
         regexp_extract(image_id, '(?:^|/)([^/])[^/]*$', 1) AS imp, gender, pattern_class
  FROM images
),
cards AS (
  SELECT card, count(*) FILTER (WHERE imp = 'f') AS nf, count(*) FILTER (WHERE imp = 's') AS ns,
         max(gender) FILTER (WHERE imp = 'f') AS f_gender, max(gender) FILTER (WHERE imp = 's') AS s_gender,
         max(pattern_class) FILTER (WHERE imp = 'f') AS f_class, max(pattern_class) FILTER (WHERE imp = 's') AS s_class
  FROM tagged GROUP BY card
)
SELECT card, f_gender, s_gender, f_class, s_class FROM cards
WHERE nf = 1 AND ns = 1 AND (f_gender IS DISTINCT FROM s_gender OR f_class IS DISTINCT FROM s_class)
"""

PREVIEW_IMAGES_SQL = "WITH " + LOAD_CTES + """
SELECT (row_number() OVER (ORDER BY image_id))::INTEGER AS rank, image_id FROM images ORDER BY image_id LIMIT 10
"""
