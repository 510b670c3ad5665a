"""Exchange kline (candle) responses -> bars.

A successful response body is a JSON array of arrays: element 0 is the bar's
open time in epoch ms, elements 1-5 are open, high, low, close and volume as
strings or bare numbers; later elements are ignored. Decoding is
``from_json`` + ``posexplode`` on the executors. A number that does not parse
fails the job (``raise_error``), whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.columns import utc_date

PAYLOAD_SCHEMA = "array<array<string>>"
FIELDS = ("open", "high", "low", "close", "volume")


def _strict(text: Column, to: str, what: str) -> Column:
    parsed = text.try_cast(to)
    return F.when(text.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit(f"unparsable {what}: "), text))).otherwise(parsed)


def decode_payloads(responses: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per bar of every status-200 response.

    Output: ``carry`` columns, ``pos`` (position in the payload), ``open_ms``
    and the five OHLCV doubles. An empty array gives no rows.
    """
    ok = responses.where(F.col("http_status") == 200)
    arr = F.from_json(F.col("payload"), PAYLOAD_SCHEMA, {"mode": "FAILFAST"})
    exploded = ok.select(*carry, F.posexplode(arr).alias("pos", "_bar"))
    bar = F.col("_bar")
    return exploded.select(
        *carry, "pos",
        _strict(bar.getItem(0), "double", "open time").cast("long").alias("open_ms"),
        *[_strict(bar.getItem(i + 1), "double", name).alias(name) for i, name in enumerate(FIELDS)],
    )


def bars_in_range(decoded: DataFrame) -> DataFrame:
    """Keep bars whose open time lies within their request's inclusive range."""
    return decoded.where((F.col("open_ms") >= F.col("start_ms")) & (F.col("open_ms") <= F.col("end_ms")))


def first_seen(decoded: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """One row per ``(*keys, open_ms)``: earliest request, then earliest payload position."""
    w = Window.partitionBy(*keys, "open_ms").orderBy("requested_at", "pos", "response_id")
    return (decoded.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1).drop("_rank"))


def land_responses(responses: DataFrame, orders: DataFrame, source: str) -> DataFrame:
    """Landing rows from exchange responses, first copy per order, symbol, interval and bar.

    ``run_date`` is the UTC date the order was placed, or of its first
    request when the order is unknown.
    """
    carry = ("response_id", "order_id", "symbol", "interval", "start_ms", "end_ms", "requested_at")
    bars = first_seen(bars_in_range(decode_payloads(responses, carry)),
                      ("order_id", "symbol", "interval"))
    first_request = responses.groupBy("order_id").agg(F.min("requested_at").alias("_first_at"))
    placed = orders.select("order_id", F.col("placed_at").alias("_placed_at"))
    dated = (bars.join(first_request, on="order_id", how="left")
             .join(placed, on="order_id", how="left"))
    return dated.select(
        "order_id",
        (F.col("open_ms") * F.lit(1_000_000)).alias("timestamp"),
        *FIELDS,
        "symbol", "interval",
        F.lit(source).alias("source"),
        utc_date(F.coalesce(F.col("_placed_at"), F.col("_first_at"))).alias("run_date"),
    )


def distinct_bars_per_order(responses: DataFrame) -> DataFrame:
    """Distinct (symbol, open time) pairs decoded per order, within request ranges."""
    carry = ("order_id", "symbol", "start_ms", "end_ms")
    return (bars_in_range(decode_payloads(responses, carry))
            .groupBy("order_id").agg(F.count_distinct("symbol", "open_ms").alias("bars")))
