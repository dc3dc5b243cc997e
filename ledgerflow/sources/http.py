"""Paced HTTP requests as a distributed Spark stage.

Requests are a DataFrame; ``mapInPandas`` sends them from the executors, each partition at
its share of the allowed rate, and lands status, body and error text. The transport is
injected, so credentials live in the transport object (never in a column) and tests can
replay recorded replies. Responses should be written to storage before anything else reads
them: a retried task re-sends its requests.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


class HttpTransport:
    """GET ``base_url + path``; an API key, if given, is appended as a query parameter."""

    def __init__(self, base_url: str, api_key: str | None = None, timeout: float = 10.0):
        self.base_url = base_url.rstrip("/")
        self.api_key = api_key
        self.timeout = timeout

    def get(self, path: str) -> tuple[int | None, str | None, str | None]:
        url = self.base_url + path
        if self.api_key:
            url += ("&" if "?" in url else "?") + urllib.parse.urlencode({"apikey": self.api_key})
        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as r:
                return r.status, r.read().decode("utf-8", "replace"), None
        except urllib.error.HTTPError as e:
            return e.code, e.read().decode("utf-8", "replace"), str(e)
        except Exception as e:  # network errors land as data, they do not stop the batch
            return None, None, f"{type(e).__name__}: {e}"


class OfflineTransport:
    """A transport for runs without a configured service: every request fails as a network
    error, which lands like any other failed request."""

    def get(self, path: str):
        return None, None, "no market-data service configured"


FETCH_SCHEMA = "kind string, symbol string, period string, path string, attempt int, " \
               "wait_before double, fetched_at timestamp, status int, body string, error string"


def fetch(requests: DataFrame, transport, partitions: int = 8, min_interval: float = 2.0,
          max_attempts: int = 1, waits: tuple[float, ...] = (1.0, 2.0), sleep=time.sleep,
          retry_on_status: bool = False) -> DataFrame:
    """Send one GET per request row and land every attempt.

    The rate limit is global: with ``partitions`` senders each waits ``min_interval *
    partitions`` seconds between its own requests. An exception (or, with
    ``retry_on_status``, a non-200 status) is retried up to ``max_attempts`` with the given
    waits; each attempt becomes one output row.
    """
    per_partition = min_interval * partitions

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                wait = 0.0
                for attempt in range(1, max_attempts + 1):
                    if last is not None and per_partition > 0:
                        pause = per_partition - (time.monotonic() - last)
                        if pause > 0:
                            sleep(pause)
                    last = time.monotonic()
                    status, body, error = transport.get(row.path)
                    out.append((row.kind, row.symbol, row.period, row.path, attempt, wait,
                                datetime.now(timezone.utc), status, body, error))
                    failed = error is not None and status is None
                    if retry_on_status:
                        failed = failed or status != 200
                    if not failed or attempt == max_attempts:
                        break
                    wait = waits[min(attempt - 1, len(waits) - 1)]
                    sleep(wait)
            yield pd.DataFrame(out, columns=["kind", "symbol", "period", "path", "attempt", "wait_before",
                                             "fetched_at", "status", "body", "error"])

    cols = requests.select("kind", "symbol", F.col("period").cast("string"), "path")
    return cols.repartition(partitions).mapInPandas(run, FETCH_SCHEMA)


PROFILE_COLUMNS = ["symbol", "attempt", "fetched_at", "status", "error", "body"]
PROFILE_WAITS = (1.0, 2.0)  # seconds before the second and the third attempt

#: Takes the symbols to look up and the number of the attempt; gives symbol, fetched_at, status, error and body.
ProfileService = Callable[[DataFrame, int], DataFrame]


def profile_service(transport, partitions: int = 8, min_interval: float = 0.0) -> ProfileService:
    """Looks profiles up at the market-data service, one request for each symbol."""

    def answer(symbols: DataFrame, attempt: int) -> DataFrame:
        paths = symbols.select(F.lit("profile").alias("kind"), "symbol", F.lit(None).cast("string").alias("period"),
                               F.concat(F.lit("/stable/profile?symbol="), F.url_encode("symbol")).alias("path"))
        return fetch(paths, transport, partitions=partitions, min_interval=min_interval)

    return answer


def replayed(landed: DataFrame) -> ProfileService:
    """Answers from landed replies: the n-th attempt for a symbol gets its n-th reply."""
    order = Window.partitionBy("symbol").orderBy("attempt", "fetched_at", "body", "status", "error")
    known = landed.withColumn("nth", F.row_number().over(order))

    def answer(symbols: DataFrame, attempt: int) -> DataFrame:
        found = symbols.join(known.where(F.col("nth") == attempt).drop("attempt"), "symbol", "left")
        return found.withColumn("error", F.when(F.col("nth").isNull(), "no reply").otherwise(F.col("error")))

    return answer


def fetch_profiles(symbols: DataFrame, service: ProfileService, out_dir: str,
                   waits: tuple[float, ...] = PROFILE_WAITS, sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """One row for every request sent while looking up the market profile of each symbol.

    Each round requests all symbols whose last landed attempt failed, and lands the replies in
    ``out_dir`` before they are read, so nothing is sent again, however often the result is
    read. A lookup fails without status 200 or without a body of valid JSON; an empty array is
    a reply like any other. Null and blank symbols are never sent. The result has the columns
    of the landed profile table, so it feeds the same outcome reduction.
    """
    spark, rounds = symbols.sparkSession, []
    wanted = symbols.where(F.trim("symbol") != "").select("symbol").distinct()
    for attempt, wait in enumerate((0.0, *waits), start=1):
        if wait:
            sleep(wait)
        replies = service(wanted, attempt).withColumn("attempt", F.lit(attempt)).select(PROFILE_COLUMNS)
        rounds.append(f"{out_dir.rstrip('/')}/round-{attempt}")
        replies.write.parquet(rounds[-1])
        replies = spark.read.schema(replies.schema).parquet(rounds[-1])
        good = (F.col("status") == 200) & F.try_parse_json("body").isNotNull()
        wanted = replies.where(~F.coalesce(good, F.lit(False))).select("symbol")
        if wanted.isEmpty():
            break
    return spark.read.schema(replies.schema).parquet(*rounds)
