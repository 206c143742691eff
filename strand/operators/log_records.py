"""Log records parsed from packed messages, and reports on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strand.functions.text import interval_start

LOG_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z\z"


def parse_log_records(records: DataFrame) -> DataFrame:
    """Records of the form ``time|level|service|rest`` with ``logged_at``, ``level``, ``service``
    and ``rest``; ``well_formed`` is false where any other text stands. Empty records are left out."""
    part = lambda i: F.get(F.split("record", r"\|", 4), F.lit(i))
    logged_at = F.when(part(0).rlike(LOG_TIME), part(0).try_cast("timestamp"))
    well_formed = logged_at.isNotNull() & (part(1) != "") & (part(2) != "") & part(3).isNotNull()
    return records.where(F.col("record") != "").withColumns({
        "logged_at": logged_at, "level": part(1), "service": part(2), "rest": part(3),
        "well_formed": F.coalesce(well_formed, F.lit(False))})


def service_report(parsed: DataFrame) -> DataFrame:
    """Records and errors of each service in each minute of the records' own time."""
    is_error = F.upper("level") == "ERROR"
    return parsed.where("well_formed").groupBy(interval_start(F.col("logged_at"), 60).alias("minute"), "service").agg(
        F.count(F.lit(1)).alias("n_records"), F.count_if(is_error).alias("n_errors")
    )


def latency_report(parsed: DataFrame, seconds: int = 300) -> DataFrame:
    """Requests, errors and latencies of each service and path per ``seconds`` of the records' own time.

    A record is a request if its rest holds, between single spaces, ``path=``, ``status=`` with three
    digits and ``ms=`` with 1 to 15; of several such parts the first counts. ``p50_ms`` is the
    smallest latency that at least half of the group's requests do not exceed, ``p95_ms`` likewise.
    """
    parts = F.split("rest", " ")

    def value(name: str) -> Column:
        return F.substring(F.get(F.filter(parts, lambda p: p.startswith(f"{name}=")), F.lit(0)), len(name) + 2, 2**31 - 1)

    found = parsed.where("well_formed").select(
        interval_start(F.col("logged_at"), seconds).alias("interval_start"), "service",
        value("path").alias("path"), value("status").alias("status"), value("ms").alias("ms"))
    asked = found.where((F.col("path") != "") & F.col("status").rlike(r"\A[0-9]{3}\z") & F.col("ms").rlike(r"\A[0-9]{1,15}\z"))
    smallest = lambda share: F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY CAST(ms AS BIGINT))").cast("long")
    return asked.groupBy("interval_start", "service", "path").agg(
        F.count(F.lit(1)).alias("n_requests"), F.count_if(F.col("status") >= "500").alias("n_errors"),
        smallest(0.5).alias("p50_ms"), smallest(0.95).alias("p95_ms"))
