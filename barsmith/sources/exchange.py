"""Fetching klines from an exchange, spread over executors.

Planned request chunks (see :func:`barsmith.operators.backfill.plan_chunks`)
are routed over ``concurrency`` tasks; each task calls the caller's
``fetch`` function for its chunks with retries and exponential backoff, and
emits one row per attempt in the exchange-response schema, so the result
lands through the same decoding as stored responses.

``fetch(request, attempt)`` receives the chunk's row as a dict and the
attempt number (1-based) and returns ``(http_status, body)``; a timeout is
``(None, None)``. Spark may rerun a task, so ``fetch`` must be safe to
repeat (reading historical klines is).
"""

from __future__ import annotations

import datetime as dt
import hashlib
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

from barsmith.schemas import KLINE_RESPONSES

MAX_ATTEMPTS = 6
BASE_DELAY_S = 1.0
MAX_DELAY_S = 20.0
RATE_LIMIT_EXTRA_S = 2.0
PAUSE_S = 0.15  # after each request that is done with

Fetch = Callable[[dict, int], tuple]


def backoff_delay(attempt: int, status, base: float = BASE_DELAY_S, cap: float = MAX_DELAY_S) -> float:
    """Delay before the next attempt: exponential from ``base``, capped; longer on 429."""
    delay = min(cap, base * (2 ** (attempt - 1)))
    if status == 429:
        delay += RATE_LIMIT_EXTRA_S
    return delay


def _response_id(order_id, symbol, start_ms, end_ms, attempt) -> int:
    digest = hashlib.sha256(f"{order_id}|{symbol}|{start_ms}|{end_ms}|{attempt}".encode()).digest()
    return int.from_bytes(digest[:8], "big") & 0x7FFF_FFFF_FFFF_FFFF


def _fetch_partition(fetch: Fetch, max_attempts: int, sleep: Callable[[float], None],
                     retry_on: tuple[type[Exception], ...], keep_failed: bool):
    cols = [f.name for f in KLINE_RESPONSES.fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for request in pdf.to_dict("records"):
                for attempt in range(1, max_attempts + 1):
                    requested_at = dt.datetime.now(dt.timezone.utc)
                    try:
                        status, body = fetch(request, attempt)
                    except retry_on:
                        status, body = None, None
                    out.append({
                        "response_id": _response_id(request["order_id"], request["symbol"],
                                                    request["start_ms"], request["end_ms"], attempt),
                        "order_id": request["order_id"], "symbol": request["symbol"],
                        "interval": request["interval"], "start_ms": request["start_ms"],
                        "end_ms": request["end_ms"], "attempt": attempt,
                        "requested_at": requested_at, "http_status": status, "payload": body,
                    })
                    if status == 200:
                        break
                    if attempt < max_attempts:
                        sleep(backoff_delay(attempt, status))
                    elif not keep_failed:
                        raise RuntimeError(f"no answer after {attempt} attempts (last status {status}): {request}")
                sleep(PAUSE_S)
            frame = pd.DataFrame(out, columns=cols)
            frame["http_status"] = frame["http_status"].astype("Int32")
            frame["attempt"] = frame["attempt"].astype("int32")
            yield frame
    return run


def fetch_klines(plan: DataFrame, fetch: Fetch, concurrency: int = 8,
                 max_attempts: int = MAX_ATTEMPTS,
                 sleep: Callable[[float], None] = time.sleep,
                 retry_on: tuple[type[Exception], ...] = (TimeoutError, ConnectionError),
                 keep_failed: bool = False) -> DataFrame:
    """One exchange-response row per attempt for every planned chunk.

    ``concurrency`` tasks share the chunks, which bounds the number of
    requests in flight against the exchange. Name the exceptions of your HTTP
    client that are worth another attempt in ``retry_on``. A request without an
    answer after all attempts fails the job, unless ``keep_failed`` asks for its
    rows. Write the result to a table before landing it: every read of this
    DataFrame sends the requests again.
    """
    routed = plan.repartition(concurrency, "order_id", "symbol", "chunk_no")
    return routed.mapInPandas(_fetch_partition(fetch, max_attempts, sleep, retry_on, keep_failed), KLINE_RESPONSES)
