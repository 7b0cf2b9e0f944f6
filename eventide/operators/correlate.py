"""Cross-feed correlation: search tagging and time-bounded joins between feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.columns import MINUTE_MS, floor_div, is_finite
from eventide.functions.sequence import latest_at

# Ticker symbols watched in search pages, in the order they are tried.
WATCH_LIST = ["AAPL", "GOOGL", "MSFT", "AMZN", "TSLA", "META", "NVDA", "NFLX"]

JOIN_WINDOW_MS = 120_000


def first_watched_symbol(page: str | Column = "page", watch_list: list[str] = WATCH_LIST) -> Column:
    """The first watch-list symbol contained in the upper-cased page, by list order.

    A regex alternation would pick by position in the text; this picks by the
    list ('tsla vs aapl' gives AAPL). Null when nothing matches or page is null.
    """
    text = F.upper(F.col(page) if isinstance(page, str) else page)
    return F.coalesce(*[F.when(text.contains(s), F.lit(s)) for s in watch_list])


def tagged_searches(events: DataFrame, watch_list: list[str] = WATCH_LIST) -> DataFrame:
    """SEARCH events (exact type) with the symbol their page mentions, or null."""
    return events.filter(F.col("event_type") == "SEARCH").withColumn(
        "symbol", first_watched_symbol("page", watch_list))


def interval_join(left: DataFrame, right: DataFrame, on: list[tuple[str, str]],
                  left_ms: str, right_ms: str, width_ms: int = JOIN_WINDOW_MS) -> DataFrame:
    """Inner join on equal keys and ``abs(left_ms - right_ms) <= width_ms`` (inclusive).

    A join on the keys alone pairs every row of a key with every other and
    puts a hot key in one task. Both sides are also keyed by the time bucket
    ``floor(t / width)``; the right side is copied into its bucket and the two
    neighbours, so each matching pair meets in exactly one bucket, and a hot
    key is spread over its buckets (and AQE splits a hot bucket further).
    The right side's columns must not collide with the left's.
    """
    lb = left.withColumn("_bucket", floor_div(F.col(left_ms), width_ms))
    rb = right.withColumn(
        "_bucket", F.explode(F.sequence(floor_div(F.col(right_ms), width_ms) - 1,
                                        floor_div(F.col(right_ms), width_ms) + 1)))
    cond = [lb["_bucket"] == rb["_bucket"]]
    cond += [lb[lk] == rb[rk] for lk, rk in on]
    cond.append(F.abs(lb[left_ms] - rb[right_ms]) <= width_ms)
    joined = lb.join(rb, cond, "inner")
    return joined.drop(lb["_bucket"]).drop(rb["_bucket"])


def stock_interest(ticks: DataFrame, searches: DataFrame, width_ms: int = JOIN_WINDOW_MS) -> DataFrame:
    """Every valid tick paired with every tagged search of its symbol within ``width_ms``."""
    t = ticks.select("symbol", F.col("topic_partition").alias("tick_partition"),
                     F.col("record_offset").alias("tick_offset"),
                     F.col("timestamp").alias("tick_ms"), "event_time",
                     F.col("price").alias("stock_price"))
    s = searches.filter(F.col("symbol").isNotNull()).select(
        F.col("symbol").alias("search_symbol"),
        F.col("topic_partition").alias("search_partition"),
        F.col("record_offset").alias("search_offset"),
        F.col("timestamp").alias("search_ms"), "user_id")
    pairs = interval_join(t, s, [("symbol", "search_symbol")], "tick_ms", "search_ms", width_ms)
    return pairs.select(
        "symbol", "tick_partition", "tick_offset", "search_partition", "search_offset",
        "event_time", "stock_price", "user_id",
        F.abs(F.col("tick_ms") - F.col("search_ms")).alias("time_lag"),
        F.lit("USER_SEARCH_STOCK_PRICE").alias("correlation_type"))


def search_price_moves(ticks: DataFrame, searches: DataFrame, width_ms: int = JOIN_WINDOW_MS,
                       chunk_ms: int = MINUTE_MS) -> DataFrame:
    """Every tagged search with its symbol's price at that time and ``width_ms`` later.

    The later price is that of the last tick after the search, and null if there was none
    in between. Each search looks up two times, so both prices come from one as-of join.
    """
    tagged = searches.filter(F.col("symbol").isNotNull()).select(
        "topic_partition", "record_offset", "user_id", "symbol", F.col("timestamp").alias("search_ms"))
    lookups = tagged.withColumn("timestamp", F.explode(F.array("search_ms", F.col("search_ms") + width_ms)))
    found = latest_at(ticks, lookups, ["symbol"], "timestamp", ["topic_partition", "record_offset"],
                      ["timestamp", "price"], chunk_ms, "tick")
    at_search = F.col("timestamp") == F.col("search_ms")
    moves = found.groupBy("topic_partition", "record_offset", "user_id", "symbol", "search_ms").agg(
        F.max(F.when(at_search, F.col("tick.price"))).alias("price_before"),
        F.max(F.when(~at_search & (F.col("tick.timestamp") > F.col("search_ms")), F.col("tick.price"))).alias("price_after"))
    return moves.select(
        "topic_partition", "record_offset", "user_id", "symbol", F.timestamp_millis("search_ms").alias("event_time"),
        "price_before", "price_after",
        ((F.col("price_after") - F.col("price_before")) / F.col("price_before") * 100).alias("change_percent"))


def sensor_weather(readings: DataFrame, weather: DataFrame, sites: DataFrame,
                   min_deviation: float = 10.0, width_ms: int = JOIN_WINDOW_MS) -> DataFrame:
    """Temperature readings paired with their site's station readings within ``width_ms``
    whose temperatures differ by more than ``min_deviation``.

    The site lookup is a dimension table: Spark broadcasts it when its size
    estimate is under ``spark.sql.autoBroadcastJoinThreshold`` and shuffles it
    otherwise.
    """
    sensors = (readings.filter((F.col("sensor_type") == "temperature") & is_finite("value"))
               .join(sites.select("location", F.col("station_id").alias("site_station")),
                     "location", "inner")
               .select(F.col("topic_partition").alias("sensor_partition"),
                       F.col("record_offset").alias("sensor_offset"), "sensor_id", "site_station",
                       F.col("timestamp").alias("sensor_ms"), "event_time",
                       F.col("value").alias("sensor_temperature")))
    stations = (weather.filter(is_finite("temperature"))
                .select(F.col("topic_partition").alias("weather_partition"),
                        F.col("record_offset").alias("weather_offset"), "station_id",
                        F.col("timestamp").alias("weather_ms"),
                        F.col("temperature").alias("weather_temperature")))
    pairs = interval_join(sensors, stations, [("site_station", "station_id")], "sensor_ms",
                          "weather_ms", width_ms)
    pairs = pairs.withColumn(
        "deviation", F.abs(F.col("sensor_temperature") - F.col("weather_temperature")))
    return pairs.filter(F.col("deviation") > min_deviation).select(
        "sensor_partition", "sensor_offset", "weather_partition", "weather_offset", "sensor_id",
        "station_id", "event_time", "sensor_temperature", "weather_temperature", "deviation",
        F.lit("WEATHER_SENSOR_CORRELATION").alias("alert_type"))


def pairs_per_tick_time(ticks: DataFrame, searches: DataFrame, width_ms: int = JOIN_WINDOW_MS) -> DataFrame:
    """Per symbol and tick time, the ticks and the pairs that ``stock_interest`` makes of them.

    Pairs are counted, not made: each time takes the number of searches around it.
    As in ``interval_join``, searches are copied into neighbouring time buckets, so
    that a hot symbol is spread over its buckets.
    """
    bucket, none = floor_div(F.col("timestamp"), width_ms), F.lit(0).cast("bigint")
    t = ticks.groupBy("symbol", "timestamp").agg(F.count("*").alias("ticks")).select(
        "symbol", "timestamp", "ticks", none.alias("searches"), bucket.alias("bucket"))
    s = searches.groupBy("symbol", "timestamp").agg(F.count("*").alias("searches")).select(
        "symbol", "timestamp", none.alias("ticks"), "searches",
        F.explode(F.sequence(bucket - 1, bucket + 1)).alias("bucket"))
    around = Window.partitionBy("symbol", "bucket").orderBy("timestamp").rangeBetween(-width_ms, width_ms)
    return t.unionByName(s).withColumn("pairs", F.col("ticks") * F.sum("searches").over(around)).filter(
        "ticks > 0").select("symbol", "timestamp", "ticks", "pairs")


def symbol_interest_summary(ticks: DataFrame, searches: DataFrame,
                            watch_list: list[str] = WATCH_LIST) -> DataFrame:
    """Per watched symbol and hour: searches, distinct searchers, ticks and pairs.

    Partial aggregates over one hour key, combined with a union and a final sum,
    so no side is joined row by row.
    """
    def hour(c: Column) -> Column:
        return F.window(c, "1 hour").start.alias("hour_start")

    tagged = searches.filter(F.col("symbol").isNotNull())
    s = tagged.groupBy("symbol", hour(F.col("event_time"))).agg(
        F.count("*").alias("searches"), F.count_distinct("user_id").alias("searching_users"))
    t = pairs_per_tick_time(ticks.filter(F.col("symbol").isin(watch_list)), tagged).groupBy(
        "symbol", hour(F.timestamp_millis("timestamp"))).agg(
        F.sum("ticks").alias("ticks"), F.sum("pairs").alias("pairs"))
    return s.unionByName(t, allowMissingColumns=True).groupBy("symbol", "hour_start").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
          for c in ["searches", "searching_users", "ticks", "pairs"]])
