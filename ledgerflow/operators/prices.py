"""Daily closes and return volatility from the trade stream.

Trades are first reduced to one row per (symbol, day, tick_id), which removes redelivered
copies and spreads a heavily traded symbol over many tasks, then to one row per (symbol,
day) with partial aggregation, so the shuffle carries at most a row per task and day for
even the busiest symbol. Volatility windows then run over trading days, whose number per
symbol is small whatever the trade volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def valid_trades(ticks: DataFrame) -> DataFrame:
    """Trades with a usable price, dated by the UTC day of their trade time."""
    return (ticks.where(F.col("price").isNotNull() & (F.col("price") != 0))
            .select(*TRADE_FIELDS, F.to_date(F.col("ts")).alias("trade_date")))


# A redelivered trade repeats its id and every value; only its arrival time differs. Ids
# alone are not unique, so a trade is identified by the whole record.
TRADE_FIELDS = ["tick_id", "symbol", "ts", "price", "size", "venue"]


def unique_trades(trades: DataFrame) -> DataFrame:
    """One row per distinct trade record, so redelivered copies count once."""
    return trades.select("symbol", "trade_date", *[c for c in TRADE_FIELDS if c != "symbol"]).distinct()


def closes_from_trades(trades: DataFrame) -> DataFrame:
    """Close (last trade by time, ties by greater tick id, then price), number of trades and volume per day."""
    return trades.groupBy("symbol", "trade_date").agg(
        F.max_by(F.col("price"), F.struct("ts", "tick_id", "price")).alias("close"),
        F.count(F.lit(1)).alias("n_trades"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("volume"))


def daily_closes(ticks: DataFrame) -> DataFrame:
    return closes_from_trades(unique_trades(valid_trades(ticks)))


def price_volatility(closes: DataFrame, n: int = 20) -> DataFrame:
    """Close-to-close return per trading day and its sample deviation over the last n days."""
    w = Window.partitionBy("symbol").orderBy("trade_date")
    ret = closes.select("symbol", "trade_date",
                        (F.col("close") / F.lag("close").over(w) - 1).alias("daily_return"))
    frame = w.rowsBetween(1 - n, 0)
    cnt = F.count("daily_return").over(frame)
    return ret.select("symbol", "trade_date", "daily_return",
                      F.when(cnt >= 2, F.stddev_samp("daily_return").over(frame)).alias("volatility"),
                      cnt.cast("int").alias("n_returns"))
