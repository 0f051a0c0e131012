"""Verification jobs: request hygiene, one-to-one scoring and error rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whorl.operators import requests as rq
from whorl.operators import verification as vf
from whorl.operators.matching import EDGES_CTES, PAIR_SCORES_CTES
from whorl.operators.templates import CURRENT_TEMPLATES_SQL, MINUTIAE_CTES
from whorl.plans.common import output_dir, requests_dedup, templates_current, write_observed
from whorl.sources.tables import read_table, table_path


def request_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per verification request."""
    return requests_dedup(spark, root)


def late_requests(spark: SparkSession, root: str, max_lag_seconds: int = 7200) -> DataFrame:
    """Requests that arrived late, or before their own request time."""
    return rq.late_requests(requests_dedup(spark, root), max_lag_seconds)


def audit_sample(spark: SparkSession, root: str, seed: int = 42, name: str = "audit",
                 fraction: float = 0.01) -> DataFrame:
    """A repeatable one per cent sample of requests for manual review."""
    return rq.audit_sample(requests_dedup(spark, root), seed, name, fraction)


def station_daily_load(spark: SparkSession, root: str) -> DataFrame:
    """Requests per station and UTC day, with the station's region and kind."""
    return rq.station_daily_load(requests_dedup(spark, root), read_table(spark, root, "stations"))


def closed_station_requests(spark: SparkSession, root: str) -> DataFrame:
    """Requests from missing, unknown, not yet open or closed stations."""
    return rq.closed_station_requests(requests_dedup(spark, root), read_table(spark, root, "stations"))


def approx_distinct_probes(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct probe templates per station."""
    return rq.approx_distinct_probes(read_table(spark, root, "verify_requests"))


def _verified(spark: SparkSession, root: str) -> DataFrame:
    return vf.verify_pairs(requests_dedup(spark, root), templates_current(spark, root))


def verify_pairs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Score every request's probe against its claimed gallery; write ``<out>/verify_scores``."""
    out = output_dir(spark, out, "verify_pairs")
    stored, _ = write_observed(_verified(spark, root), table_path(out, "verify_scores"), {
        "requests": F.count("*"), "scored": F.count("score")})
    return stored


def verify_decisions(spark: SparkSession, root: str, threshold: int = 40) -> DataFrame:
    """Match, no-match or unscored per request at ``threshold``."""
    return vf.verify_decisions(_verified(spark, root), threshold)


def _kinded(spark: SparkSession, root: str) -> DataFrame:
    return vf.with_kind(_verified(spark, root), templates_current(spark, root))


def score_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Genuine and impostor score distributions."""
    return vf.score_histogram(_kinded(spark, root))


def error_rates(spark: SparkSession, root: str) -> DataFrame:
    """False match and false non-match rates at thresholds 0-100."""
    return vf.error_rates(_kinded(spark, root))


def station_error_rates(spark: SparkSession, root: str, threshold: int = 40) -> DataFrame:
    """Per-station error rates at ``threshold``."""
    return vf.station_error_rates(_kinded(spark, root), requests_dedup(spark, root), threshold)


def impostor_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate impostor score quantiles 0.5, 0.9, 0.99 and 0.999."""
    return vf.impostor_quantiles(_kinded(spark, root))


def verify_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Scores against the template versions in force at each request's time."""
    dedup = requests_dedup(spark, root)
    verified = vf.verify_pairs(dedup, templates_current(spark, root))
    return vf.verify_as_of(dedup, read_table(spark, root, "templates"), verified)


# Reference SQL (DuckDB) for the tests, over the input tables.

_STRIP = "regexp_replace({0}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"

DEDUP_CTES = """
dedup AS (
  SELECT request_id, upper(""" + _STRIP.format("station") + """) AS station, probe_template_id,
         gallery_template_id, purpose, requested_at, received_at, n_rows::INTEGER AS n_rows
  FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at) AS rn,
               count(*) OVER (PARTITION BY request_id) AS n_rows
        FROM verify_requests)
  WHERE rn = 1
)"""

REQUEST_DEDUP_SQL = "WITH " + DEDUP_CTES + "\nSELECT * FROM dedup"

LATE_REQUESTS_SQL = "WITH " + DEDUP_CTES + """,
lagged AS (
  SELECT *, ((epoch_us(received_at) - epoch_us(requested_at)) // 1000000
             + CASE WHEN epoch_us(received_at) < epoch_us(requested_at)
                         AND (epoch_us(received_at) - epoch_us(requested_at)) % 1000000 <> 0 THEN 1 ELSE 0 END
            )::BIGINT AS lag_seconds
  FROM dedup
)
SELECT request_id, station, requested_at, received_at, lag_seconds,
       CASE WHEN lag_seconds > 7200 THEN 'late' ELSE 'early' END AS kind
FROM lagged WHERE lag_seconds > 7200 OR lag_seconds < 0
"""

AUDIT_SAMPLE_SQL = "WITH " + DEDUP_CTES + """
SELECT request_id, station, probe_template_id, gallery_template_id, requested_at FROM dedup
WHERE ('0x' || substr(md5('42:audit:' || request_id::VARCHAR), 1, 8))::BIGINT < 0.01 * 4294967296
"""

STATION_DAILY_LOAD_SQL = "WITH " + DEDUP_CTES + """
SELECT d.station, d.day, s.region, s.kind, d.n_requests FROM (
  SELECT station, (requested_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS n_requests FROM dedup GROUP BY ALL
) d LEFT JOIN stations s ON s.station = d.station
"""

CLOSED_STATION_REQUESTS_SQL = "WITH " + DEDUP_CTES + """
SELECT * FROM (
  SELECT d.request_id, d.station, d.requested_at,
         CASE WHEN d.station IS NULL THEN 'missing'
              WHEN s.station IS NULL THEN 'unknown'
              WHEN d.requested_at < s.opened_at THEN 'not_open'
              WHEN s.closed_at IS NOT NULL AND d.requested_at >= s.closed_at THEN 'closed' END AS reason
  FROM dedup d LEFT JOIN stations s ON s.station = d.station
) WHERE reason IS NOT NULL
"""

VERIFIED_CTES = MINUTIAE_CTES + "," + DEDUP_CTES + """,
pairs AS (
  SELECT DISTINCT d.probe_template_id AS probe_id, d.gallery_template_id AS gallery_id
  FROM dedup d JOIN cur p ON p.template_id = d.probe_template_id AND p.xyt IS NOT NULL
               JOIN cur g ON g.template_id = d.gallery_template_id AND g.xyt IS NOT NULL
),""" + EDGES_CTES + "," + PAIR_SCORES_CTES + """,
verified AS (
  SELECT d.request_id, d.probe_template_id, d.gallery_template_id,
         CASE WHEN pr.probe_id IS NULL THEN NULL ELSE coalesce(s.score, 0) END::INTEGER AS score
  FROM dedup d
  LEFT JOIN pairs pr ON pr.probe_id = d.probe_template_id AND pr.gallery_id = d.gallery_template_id
  LEFT JOIN pair_scores s ON s.probe_id = d.probe_template_id AND s.gallery_id = d.gallery_template_id
),
kinded AS (
  SELECT v.*, CASE WHEN p.subject_id = g.subject_id AND p.finger = g.finger THEN 'genuine' ELSE 'impostor' END AS kind
  FROM verified v JOIN cur p ON p.template_id = v.probe_template_id JOIN cur g ON g.template_id = v.gallery_template_id
  WHERE v.score IS NOT NULL
)"""

VERIFY_PAIRS_SQL = "WITH " + VERIFIED_CTES + "\nSELECT * FROM verified"

# The same scoring over template versions: each (template_id, extracted_at) is a
# version keyed "id:micros", and each request names the latest version of each
# side not after requested_at (ASOF join); null when none qualifies.
_VERSIONS_CUR = """cur AS (
  SELECT DISTINCT template_id::VARCHAR || ':' || epoch_us(extracted_at)::VARCHAR AS template_id,
         subject_id, finger, xyt
  FROM templates
)"""
_AS_OF_DEDUP = DEDUP_CTES.replace("dedup AS (", "dedup_ids AS (", 1) + """,
versions AS (SELECT DISTINCT template_id, extracted_at FROM templates),
dedup AS (
  SELECT d.request_id, d.station,
         p.template_id::VARCHAR || ':' || epoch_us(p.extracted_at)::VARCHAR AS probe_template_id,
         g.template_id::VARCHAR || ':' || epoch_us(g.extracted_at)::VARCHAR AS gallery_template_id,
         d.purpose, d.requested_at, d.received_at, d.n_rows
  FROM dedup_ids d
  ASOF LEFT JOIN versions p ON p.template_id = d.probe_template_id AND d.requested_at >= p.extracted_at
  ASOF LEFT JOIN versions g ON g.template_id = d.gallery_template_id AND d.requested_at >= g.extracted_at
)"""
_AS_OF_CTES = (VERIFIED_CTES.replace("cur AS (" + CURRENT_TEMPLATES_SQL + ")", _VERSIONS_CUR, 1)
               .replace(DEDUP_CTES, _AS_OF_DEDUP, 1))
VERIFY_AS_OF_SQL = ("SELECT a.request_id, a.score, a.score IS DISTINCT FROM b.score AS changed\n"
                    "FROM (WITH " + _AS_OF_CTES + "\nSELECT request_id, score FROM verified) a\n"
                    "JOIN (" + VERIFY_PAIRS_SQL + ") b USING (request_id)")

VERIFY_DECISIONS_SQL = "WITH " + VERIFIED_CTES + """
SELECT request_id, score, CASE WHEN score IS NULL THEN 'unscored' WHEN score >= 40 THEN 'match' ELSE 'no_match' END AS decision
FROM verified
"""

SCORE_HISTOGRAM_SQL = "WITH " + VERIFIED_CTES + "\nSELECT kind, score, count(*) AS n FROM kinded GROUP BY ALL"

ERROR_RATES_SQL = "WITH " + VERIFIED_CTES + """,
grid AS (SELECT unnest(range(0, 101))::INTEGER AS t),
totals AS (SELECT count(*) FILTER (WHERE kind = 'genuine') AS ng, count(*) FILTER (WHERE kind = 'impostor') AS ni FROM kinded)
SELECT t,
       CASE WHEN ni > 0 THEN (SELECT count(*) FROM kinded WHERE kind = 'impostor' AND score >= t)::DOUBLE / ni END AS fmr,
       CASE WHEN ng > 0 THEN (SELECT count(*) FROM kinded WHERE kind = 'genuine' AND score < t)::DOUBLE / ng END AS fnmr,
       ng::BIGINT AS n_genuine, ni::BIGINT AS n_impostor
FROM grid, totals
"""

STATION_ERROR_RATES_SQL = "WITH " + VERIFIED_CTES + """
SELECT d.station,
       CASE WHEN count(*) FILTER (WHERE kind = 'genuine') > 0 THEN
         (count(*) FILTER (WHERE kind = 'genuine' AND score < 40))::DOUBLE / count(*) FILTER (WHERE kind = 'genuine') END AS fnmr,
       CASE WHEN count(*) FILTER (WHERE kind = 'impostor') > 0 THEN
         (count(*) FILTER (WHERE kind = 'impostor' AND score >= 40))::DOUBLE / count(*) FILTER (WHERE kind = 'impostor') END AS fmr,
       count(*) FILTER (WHERE kind = 'genuine') AS n_genuine, count(*) FILTER (WHERE kind = 'impostor') AS n_impostor
FROM kinded k JOIN dedup d USING (request_id) GROUP BY d.station
"""
