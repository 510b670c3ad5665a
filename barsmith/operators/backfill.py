"""Backfill orders -> exchange request chunks, and what came back for them.

An order names symbols, an interval and a time range (ISO text, or a
lookback from the time it was placed). It is cut into request chunks whose
width keeps each request under the exchange's 1,000-bar cap; consecutive
chunks share their boundary (both ends are inclusive), so the boundary bar
arrives twice and landing keeps its first copy.

The plan is a pure DataFrame expansion (``sequence`` + ``explode``); nothing
is looped over on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions.columns import SUPPORTED_INTERVALS
from barsmith.functions.timeparse import parse_instant

DEFAULT_INTERVAL = "1h"
DEFAULT_LOOKBACK_DAYS = 30

# Request width per interval, in hours: at most 1,000 bars per request.
CHUNK_HOURS = {
    "1m": 12,
    "5m": 2 * 24,
    "15m": 6 * 24,
    "30m": 12 * 24,
    "1h": 24 * 24,
    "4h": 96 * 24,
    "1d": 999 * 24,
}

REQUEST_KEY = ("order_id", "symbol", "start_ms", "end_ms")


def chunk_ms(interval: Column) -> Column:
    expr = None
    for code, hours in CHUNK_HOURS.items():
        ms = F.lit(hours * 3_600_000).cast("long")
        expr = F.when(interval == code, ms) if expr is None else expr.when(interval == code, ms)
    return expr


def resolve_orders(orders: DataFrame) -> DataFrame:
    """Orders with their effective interval, range (epoch ms) and rejection reason.

    Adds ``interval_eff``, ``start_ms``, ``end_ms``, ``step_ms`` and
    ``reason`` (NULL for accepted orders).
    """
    interval = F.coalesce(F.col("interval"), F.lit(DEFAULT_INTERVAL))
    lookback = F.coalesce(F.col("lookback_days"), F.lit(DEFAULT_LOOKBACK_DAYS)).cast("long")
    placed_ms = F.unix_millis(F.col("placed_at"))
    start_ms = F.when(F.col("start_text").isNotNull(), F.unix_millis(parse_instant("start_text"))) \
        .otherwise(placed_ms - lookback * F.lit(86_400_000))
    end_ms = F.when(F.col("end_text").isNotNull(), F.unix_millis(parse_instant("end_text"))) \
        .otherwise(placed_ms)
    resolved = orders.select(
        "*",
        interval.alias("interval_eff"),
        start_ms.alias("start_ms"),
        end_ms.alias("end_ms"),
        chunk_ms(interval).alias("step_ms"),
    )
    reason = (F.when(~F.col("interval_eff").isin(list(SUPPORTED_INTERVALS)), F.lit("unsupported interval"))
              .when(F.col("symbols").isNull() | (F.size("symbols") == 0), F.lit("no symbols"))
              .when(F.col("start_ms").isNull() | F.col("end_ms").isNull(), F.lit("unparsable time"))
              .when(F.col("start_ms") >= F.col("end_ms"), F.lit("start not before end")))
    return resolved.withColumn("reason", reason)


def rejected_orders(orders: DataFrame) -> DataFrame:
    """Orders that cannot be planned, with the reason."""
    return (resolve_orders(orders).where(F.col("reason").isNotNull())
            .select("order_id", "reason"))


def plan_chunks(orders: DataFrame) -> DataFrame:
    """One row per (order_id, symbol, chunk_no) of every accepted order.

    ``start_ms``/``end_ms`` are the chunk bounds, both inclusive; the last
    chunk is clipped to the order's end. Each distinct symbol text is kept
    as given.
    """
    ok = resolve_orders(orders).where(F.col("reason").isNull())
    n = F.ceil((F.col("end_ms") - F.col("start_ms")) / F.col("step_ms")).cast("int")
    chunks = ok.select(
        "order_id", F.col("interval_eff").alias("interval"), "start_ms", "end_ms", "step_ms",
        F.explode(F.array_distinct("symbols")).alias("symbol"),
    ).select("*", F.explode(F.sequence(F.lit(0), n - 1)).alias("chunk_no"))
    c_start = F.col("start_ms") + F.col("chunk_no").cast("long") * F.col("step_ms")
    return chunks.select(
        "order_id", "symbol", "interval", F.col("chunk_no").cast("int").alias("chunk_no"),
        c_start.alias("start_ms"),
        F.least(c_start + F.col("step_ms"), F.col("end_ms")).alias("end_ms"),
    )


def request_outcomes(responses: DataFrame) -> DataFrame:
    """Per requested range: attempts, successes and the latest status."""
    return responses.groupBy(*REQUEST_KEY).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("http_status") == 200).alias("n_ok"),
        F.max_by("http_status", F.struct("requested_at", "attempt", "response_id")).alias("last_status"),
    )


def missing_chunks(plan: DataFrame, responses: DataFrame) -> DataFrame:
    """Planned chunks with no successful response, with attempts and last status."""
    outcomes = request_outcomes(responses)
    joined = plan.join(outcomes, on=list(REQUEST_KEY), how="left")
    return (joined.where(F.coalesce(F.col("n_ok"), F.lit(0)) == 0)
            .select("order_id", "symbol", "interval", "chunk_no", "start_ms", "end_ms",
                    F.coalesce(F.col("attempts"), F.lit(0)).cast("long").alias("attempts"),
                    F.col("last_status").cast("int").alias("last_status")))


def retry_report(responses: DataFrame) -> DataFrame:
    """Per exchange request: attempts by outcome, success, first/last time, refetches."""
    s = F.col("http_status")
    return responses.groupBy("order_id", "symbol", "interval", "start_ms", "end_ms").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(s == 429).alias("n_429"),
        F.count_if((s >= 500) & (s <= 599)).alias("n_5xx"),
        F.count_if(s.isNull()).alias("n_timeout"),
        F.count_if(s.isNotNull() & (s != 200) & (s != 429) & ~((s >= 500) & (s <= 599))).alias("n_other"),
        (F.count_if(s == 200) > 0).alias("succeeded"),
        F.min("requested_at").alias("first_at"),
        F.max("requested_at").alias("last_at"),
        (F.count_if(s == 200) > 1).alias("refetched"),
    )
