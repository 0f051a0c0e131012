"""Verification requests: de-duplication, timing, stations and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from whorl.functions.columns import in_sample, normalise_station

REQUEST_COLUMNS = ["request_id", "station", "probe_template_id", "gallery_template_id",
                   "purpose", "requested_at", "received_at"]


def request_dedup(requests: DataFrame) -> DataFrame:
    """One row per request_id: its earliest-received row, the station normalised.

    ``min(struct(received_at, ...))`` aggregates partially before the shuffle, so
    retries of a hot station or request collapse map-side.
    """
    rest = [c for c in REQUEST_COLUMNS if c not in ("request_id", "received_at")]
    first = F.min(F.struct(F.col("received_at").alias("_r"), *[F.col(c) for c in rest])).alias("_f")
    agg = requests.groupBy("request_id").agg(first, F.count("*").cast("int").alias("n_rows"))
    return agg.select(
        "request_id", normalise_station("_f.station").alias("station"),
        *[F.col(f"_f.{c}").alias(c) for c in rest if c != "station"],
        F.col("_f._r").alias("received_at"), "n_rows",
    ).select(*REQUEST_COLUMNS, "n_rows")


def late_requests(dedup: DataFrame, max_lag_seconds: int = 7200) -> DataFrame:
    """Requests received more than ``max_lag_seconds`` after their time, or before it."""
    # Whole seconds, truncated toward zero (integral ``div`` truncates).
    lag = F.expr("(unix_micros(received_at) - unix_micros(requested_at)) div 1000000")
    flagged = dedup.withColumn("lag_seconds", lag.cast("bigint")).withColumn(
        "kind", F.when(F.col("lag_seconds") > max_lag_seconds, "late")
        .when(F.col("lag_seconds") < 0, "early"))
    return flagged.where(F.col("kind").isNotNull()).select(
        "request_id", "station", "requested_at", "received_at", "lag_seconds", "kind")


def audit_sample(dedup: DataFrame, seed: int = 42, name: str = "audit", fraction: float = 0.01) -> DataFrame:
    """A repeatable sample of requests by hash of seed, name and request id."""
    if not 0.0 <= float(fraction) <= 1.0:
        raise ValueError(f"fraction must lie in [0, 1], got {fraction}")
    return dedup.where(in_sample(seed, name, F.col("request_id"), fraction)).select(
        "request_id", "station", "probe_template_id", "gallery_template_id", "requested_at")


def station_daily_load(dedup: DataFrame, stations: DataFrame) -> DataFrame:
    """Requests per (station, UTC day) with the station's region and kind.

    Counts are aggregated first and the fixed-size station list is joined to the
    small aggregate, not to every request.
    """
    utc_day = F.date_from_unix_date(F.floor(F.unix_micros("requested_at") / 86_400_000_000).cast("int"))
    daily = dedup.groupBy("station", utc_day.alias("day")).agg(
        F.count("*").alias("n_requests"))
    # The station list is a fixed reference table (hundreds of rows), safe to broadcast.
    info = F.broadcast(stations.select("station", "region", "kind"))
    return daily.join(info, "station", "left").select("station", "day", "region", "kind", "n_requests")


def closed_station_requests(dedup: DataFrame, stations: DataFrame) -> DataFrame:
    """Requests with no station, an unknown one, or one outside its open period."""
    info = F.broadcast(stations.select(F.col("station").alias("_s"), "opened_at", "closed_at"))
    joined = dedup.select("request_id", "station", "requested_at").join(
        info, F.col("station") == F.col("_s"), "left")
    reason = (F.when(F.col("station").isNull(), "missing")
              .when(F.col("_s").isNull(), "unknown")
              .when(F.col("requested_at") < F.col("opened_at"), "not_open")
              .when(F.col("closed_at").isNotNull() & (F.col("requested_at") >= F.col("closed_at")), "closed"))
    return (joined.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("request_id", "station", "requested_at", "reason"))


def approx_distinct_probes(requests: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct probe templates per normalised station.

    Sketches merge map-side, so a station sending a third of all requests costs
    one small sketch per partition, not a shuffle of its ids.
    """
    return requests.groupBy(normalise_station("station").alias("station")).agg(
        F.approx_count_distinct("probe_template_id", relative_sd).cast("bigint").alias("approx_probes"))
