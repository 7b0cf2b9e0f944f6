"""Market analytics over valid stock ticks.

Inputs are valid ticks (``sources.feeds.valid_ticks``): distinct records with a
finite positive price and an ``event_time`` column. Every operator is a plain
DataFrame plan, so the same code runs on a table or, where Spark allows it,
on a stream.

Per-tick alerts compare a tick with the running state of its window. That is summed up
in short blocks of time, so a busy symbol is spread over its blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.columns import EVENT_ORDER, MINUTE_MS, floor_div, guarded_ratio, order_key
from eventide.functions.sequence import running_windows

#: Ticks of one symbol that are sorted together, in time.
BLOCK_MS = 10_000

def order_cols() -> list[Column]:
    return [F.col(c) for c in EVENT_ORDER]


def _window_cols() -> list[Column]:
    return [F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end")]


def overview(ticks: DataFrame) -> DataFrame:
    """Per-minute market summary.

    total volume, volume-weighted price (null when the volume sums to 0), number
    of distinct symbols, and the distinct symbols in order of first appearance:
    ``top_gainers`` is the first three, ``top_losers`` the last three. These
    names are positional labels; ``movers`` ranks by return.

    Two aggregation levels: per (minute, symbol), then per minute. The first
    one combines map-side, so a hot symbol never reaches one task whole.
    """
    per_symbol = (
        ticks.groupBy(F.window("event_time", "1 minute").alias("window"), "symbol")
        .agg(F.sum("volume").alias("volume"),
             F.sum(F.col("price") * F.col("volume")).alias("turnover"),
             F.min(order_key()).alias("first_seen"))
    )
    per_minute = per_symbol.groupBy("window").agg(
        F.sum("volume").alias("total_volume"),
        F.sum("turnover").alias("turnover"),
        F.count("symbol").alias("active_symbols"),
        F.sort_array(F.collect_list(F.struct("first_seen", "symbol"))).alias("seen"),
    )
    symbols = F.transform("seen", lambda s: s["symbol"])
    return per_minute.select(
        *_window_cols(),
        F.col("total_volume").cast("bigint").alias("total_volume"),
        F.try_divide(F.col("turnover"), F.col("total_volume")).alias("average_price"),
        F.col("active_symbols").cast("bigint").alias("active_symbols"),
        F.slice(symbols, 1, 3).alias("top_gainers"),
        F.slice(symbols, F.greatest(F.size(symbols) - 2, F.lit(1)), 3).alias("top_losers"),
        F.lit("NEUTRAL").alias("market_trend"),
    )


def moving_average(ticks: DataFrame, size: str = "5 minutes", slide: str = "1 minute") -> DataFrame:
    """Unweighted mean price and tick count per symbol over hopping windows."""
    return (
        ticks.select("symbol", "price", F.window("event_time", size, slide).alias("window"))
        .groupBy("symbol", "window")
        .agg(F.avg("price").alias("average_price"), F.count("*").alias("tick_count"))
        .select("symbol", *_window_cols(), "average_price", "tick_count")
    )


def volume_stats(ticks: DataFrame, size: str = "1 minute") -> DataFrame:
    """Mean volume, latest volume (in event order) and tick count per symbol and minute."""
    return (
        ticks.groupBy("symbol", F.window("event_time", size).alias("window"))
        .agg(F.avg("volume").alias("average_volume"),
             F.max_by("volume", order_key()).alias("latest_volume"),
             F.count("*").alias("tick_count"))
        .select("symbol", *_window_cols(), "average_volume", "latest_volume", "tick_count")
    )


def _window_bounds(size_ms: int) -> dict[str, Column]:
    return {"window_start": F.timestamp_millis("window_ms"), "window_end": F.timestamp_millis(F.col("window_ms") + size_ms)}


def moving_average_alerts(ticks: DataFrame, threshold: float = 0.05, size_ms: int = 5 * MINUTE_MS,
                          slide_ms: int = MINUTE_MS, alert_on_first: bool = False, block_ms: int = BLOCK_MS) -> DataFrame:
    """Ticks that move their symbol's running mean price by more than ``threshold``.

    In each window, the k-th tick in event order compares the mean of the first
    k prices with the mean of the first k-1. A window's first tick has no
    previous mean; with ``alert_on_first`` it is reported with a change of 0.
    """
    rows = running_windows(ticks.select("symbol", "event_time", *EVENT_ORDER, "price"), "symbol", "price", EVENT_ORDER,
                           size_ms, slide_ms, block_ms)
    change = F.col("mean") - F.col("previous_mean")
    alert = F.abs(change) / F.col("previous_mean") > F.lit(threshold)
    if alert_on_first:
        alert = F.coalesce(alert, F.col("previous_mean").isNull())
    return rows.filter(alert).withColumns(_window_bounds(size_ms)).select(
        "symbol", "window_start", "window_end", "topic_partition", "record_offset", "event_time",
        F.col("mean").alias("current_average"), F.col("previous_mean").alias("previous_average"),
        F.coalesce(guarded_ratio(change, F.col("previous_mean")) * 100, F.lit(0.0))
        .alias("change_percent"),
        F.lit("MOVING_AVERAGE_CHANGE").alias("alert_type"),
    )


def volume_surges(ticks: DataFrame, multiplier: float = 3.0, size_ms: int = MINUTE_MS, block_ms: int = BLOCK_MS) -> DataFrame:
    """Ticks whose volume exceeds ``multiplier`` times the running mean volume of their minute.

    The mean includes the tick itself, so at least four ticks are needed for a
    threefold surge.
    """
    rows = running_windows(ticks.select("symbol", "event_time", *EVENT_ORDER, "volume"), "symbol", "volume", EVENT_ORDER,
                           size_ms, size_ms, block_ms)
    return rows.filter(F.col("volume") > F.lit(multiplier) * F.col("mean")).withColumns(_window_bounds(size_ms)).select(
        "symbol", "window_start", "window_end", "topic_partition", "record_offset", "event_time",
        F.col("volume").alias("current_volume"),
        F.col("mean").alias("average_volume"),
        guarded_ratio(F.col("volume").cast("double"), F.col("mean")).alias("surge_multiplier"),
        F.lit("VOLUME_SURGE").alias("alert_type"),
    )


def volatility_scores(ticks: DataFrame, lookback: int = 20, chunk_ms: int = 60_000) -> DataFrame:
    """Mean absolute return over each tick's last ``lookback`` prices, per symbol.

    The frame has no time bound, so a plain ``Window.partitionBy(symbol)`` would
    put a hot symbol in one task. Instead each symbol is split into time chunks
    of ``chunk_ms``; each chunk is a partition, and the last ``lookback - 1``
    prices before the chunk are carried into it:

    1. the tail (last ``lookback - 1`` ticks) of every chunk is kept; the union
       of tails holds, for any tail tick, the ``lookback - 1`` ticks before it;
    2. over the tails only (bounded by chunks, not by data), the prices ending
       at each chunk's last tick are collected and shifted to the next chunk;
    3. those carried prices are prepended to the chunk's ticks and the score
       is an ordinary sliding frame.
    """
    carry_len = lookback - 1
    base = ticks.select("symbol", "price", "event_time", *EVENT_ORDER).withColumn(
        "chunk", F.floor(F.col("timestamp") / F.lit(chunk_ms)).cast("bigint"))
    in_chunk = Window.partitionBy("symbol", "chunk").orderBy(*[c.desc() for c in order_cols()])
    tails = base.withColumn("from_end", F.row_number().over(in_chunk)).filter(
        F.col("from_end") <= carry_len)
    along_tails = (Window.partitionBy("symbol").orderBy(*order_cols())
                   .rowsBetween(-(carry_len - 1), Window.currentRow))
    chunk_ends = tails.withColumn(
        "recent", F.collect_list(F.struct(*EVENT_ORDER, "price")).over(along_tails)
    ).filter(F.col("from_end") == 1).select("symbol", "chunk", "recent")
    carried = chunk_ends.withColumn(
        "carried", F.lag("recent").over(Window.partitionBy("symbol").orderBy("chunk"))
    ).filter(F.col("carried").isNotNull())
    carry_rows = carried.select("symbol", "chunk", F.explode("carried").alias("c")).select(
        "symbol", "c.price", F.lit(None).cast("timestamp").alias("event_time"),
        "c.timestamp", "c.topic_partition", "c.record_offset", "chunk",
        F.lit(True).alias("is_carry"))
    rows = base.withColumn("is_carry", F.lit(False)).unionByName(carry_rows)
    ordered = Window.partitionBy("symbol", "chunk").orderBy(*order_cols())
    prev = F.lag("price").over(ordered)
    rows = rows.withColumn("ret", F.abs(F.col("price") - prev) / prev)
    frame = ordered.rowsBetween(-(carry_len - 1), Window.currentRow)
    rows = rows.withColumn("volatility_score", F.coalesce(F.avg("ret").over(frame), F.lit(0.0)))
    return rows.filter(~F.col("is_carry")).drop("is_carry", "ret", "chunk")


def volatility_alerts(ticks: DataFrame, threshold: float = 0.02, lookback: int = 20,
                      period: int = 5, chunk_ms: int = 60_000) -> DataFrame:
    """Ticks whose volatility score exceeds ``threshold``. ``period`` is only a label."""
    return volatility_scores(ticks, lookback, chunk_ms).filter(
        F.col("volatility_score") > F.lit(threshold)).select(
        "symbol", "topic_partition", "record_offset", "event_time", "volatility_score",
        F.lit(threshold).alias("threshold"), F.lit(period).alias("period"),
        F.lit("HIGH_VOLATILITY").alias("alert_type"),
    )


def movers(ticks: DataFrame, size: str = "1 minute", top: int = 3, flat: float = 1e-12) -> DataFrame:
    """Rank symbols per window by return (last / first price - 1).

    Top gainers by highest return, top losers by lowest, ties by symbol; the
    trend is the sign of the mean return.
    """
    per_symbol = (
        ticks.groupBy(F.window("event_time", size).alias("window"), "symbol")
        .agg(F.min_by("price", order_key()).alias("first_price"),
             F.max_by("price", order_key()).alias("last_price"))
        .withColumn("ret", F.col("last_price") / F.col("first_price") - 1)
    )
    per_window = per_symbol.groupBy("window").agg(
        # 0.0 - ret turns a zero return into +0.0, so ties fall to the symbol.
        F.sort_array(F.collect_list(F.struct(F.lit(0.0) - F.col("ret"), F.col("symbol"))))
        .alias("by_gain"),
        F.sort_array(F.collect_list(F.struct(F.col("ret") + F.lit(0.0), F.col("symbol"))))
        .alias("by_loss"),
        F.avg("ret").alias("mean_return"),
    )
    def pick(ranked: str) -> Column:
        return F.transform(F.slice(ranked, 1, top), lambda s: s["symbol"])

    return per_window.select(
        *_window_cols(),
        pick("by_gain").alias("top_gainers"),
        pick("by_loss").alias("top_losers"),
        "mean_return",
        F.when(F.col("mean_return") > flat, "BULLISH")
        .when(F.col("mean_return") < -flat, "BEARISH")
        .otherwise("NEUTRAL").alias("market_trend"),
    )


def price_bars(ticks: DataFrame, bar_ms: int = MINUTE_MS) -> DataFrame:
    """Open, high, low, close and volume per symbol and bar, from its first tick's bar to its last's.

    A bar without ticks has no volume and repeats the close before it. It is filled in from
    the table of bars, whose size does not depend on the number of ticks.
    """
    turnover = F.sum(F.col("price") * F.col("volume"))
    bars = ticks.groupBy("symbol", (floor_div(F.col("timestamp"), bar_ms) * bar_ms).alias("bar")).agg(
        F.min_by("price", order_key()).alias("open_price"), F.max("price").alias("high_price"),
        F.min("price").alias("low_price"), F.max_by("price", order_key()).alias("close_price"),
        F.try_divide(turnover, F.sum("volume")).alias("average_price"), F.sum("volume").alias("volume"), F.count("*").alias("ticks"))
    following = F.lead("bar").over(Window.partitionBy("symbol").orderBy("bar"))
    filled = bars.withColumn("last", F.coalesce(following - bar_ms, "bar")).withColumn(
        "start", F.explode(F.sequence("bar", "last", F.lit(bar_ms).cast("bigint"))))
    traded = F.col("start") == F.col("bar")
    price = lambda name: F.when(traded, F.col(name)).otherwise(F.col("close_price")).alias(name)
    return filled.select(
        "symbol", F.timestamp_millis("start").alias("window_start"), F.timestamp_millis(F.col("start") + bar_ms).alias("window_end"),
        price("open_price"), price("high_price"), price("low_price"), "close_price",
        F.when(traded, F.col("average_price")).alias("average_price"),
        F.when(traded, F.col("volume")).otherwise(0).alias("volume"), F.when(traded, F.col("ticks")).otherwise(0).alias("ticks"))
