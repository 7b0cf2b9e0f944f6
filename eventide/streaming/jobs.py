"""Streaming forms of the analytics, and how they are run.

Inputs are prepared first: ``valid_ticks``, ``distinct_feed`` (raw feeds,
de-duplicated in the stream) or ``landed_feed`` (feeds already landed once,
one row per record). Each ``*_stream`` function turns prepared streams into
the streaming result of one analytic; ``run`` starts it against a sink with
its own checkpoint. Append-mode results go to the file sink (exactly once with the
checkpoint); update-mode results are written per micro-batch into
``batch_id=N`` folders, overwritten if the batch is replayed, and
``latest_by_key`` reads the current row of every key from them.

Watermark delays are parameters (``delay_ms``); rows older than the watermark
are dropped, and ``finish`` reports how many per micro-batch.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from eventide.functions.columns import EVENT_ORDER, is_finite
from eventide.operators import correlate, market, sensors, users
from eventide.sources.feeds import distinct_records, valid_price, with_event_time
from eventide.streaming import stateful

DEFAULT_DELAY_MS = 600_000

#: Event time of the row that ends a feed. No result at or after it is real.
END_OF_INPUT = datetime(2200, 1, 1, tzinfo=timezone.utc)


def watermarked(feed: DataFrame, delay_ms: int = DEFAULT_DELAY_MS) -> DataFrame:
    """A raw feed stream with ``event_time`` and a watermark ``delay_ms`` behind it."""
    return with_event_time(feed).withWatermark("event_time", f"{delay_ms} milliseconds")


# Preparing inputs: raw feeds are de-duplicated here; landed feeds already are.

def valid_ticks(ticks: DataFrame, delay_ms: int = DEFAULT_DELAY_MS) -> DataFrame:
    """Distinct ticks with a valid price, from a raw tick stream."""
    return distinct_records(watermarked(ticks, delay_ms).filter(valid_price()))


def distinct_feed(feed: DataFrame, delay_ms: int = DEFAULT_DELAY_MS) -> DataFrame:
    """Distinct records of a raw feed stream."""
    return distinct_records(watermarked(feed, delay_ms))


def finite_readings(readings: DataFrame) -> DataFrame:
    """Readings with a finite value, from a prepared sensor stream."""
    return readings.filter(is_finite("value"))


def landed_feed(landed: DataFrame, delay_ms: int = DEFAULT_DELAY_MS) -> DataFrame:
    """A landed feed stream (one row per record, ``event_time`` set) watermarked and
    given back its epoch-millisecond ``timestamp``."""
    return (landed.withColumn("timestamp", F.unix_millis("event_time"))
            .withWatermark("event_time", f"{delay_ms} milliseconds"))


# Results, from prepared inputs ------------------------------------------------------

def market_overview_stream(ticks: DataFrame) -> DataFrame:
    """Per-minute overview, each minute emitted once it closes (append)."""
    return market.overview(ticks)


def moving_average_stream(ticks: DataFrame) -> DataFrame:
    """Five-minute moving averages, changed windows emitted each batch (update)."""
    return market.moving_average(ticks)


def moving_average_alerts_stream(ticks: DataFrame) -> DataFrame:
    return stateful.moving_average_alerts(ticks)


def volume_surges_stream(ticks: DataFrame) -> DataFrame:
    return stateful.volume_surges(ticks)


def volatility_alerts_stream(ticks: DataFrame) -> DataFrame:
    return stateful.volatility_alerts(ticks)


def sensor_anomalies_stream(readings: DataFrame) -> DataFrame:
    return stateful.sensor_anomalies(sensors.with_sensor_key(finite_readings(readings)))


def sensor_statistics_stream(readings: DataFrame) -> DataFrame:
    """Ten-minute sensor statistics, changed windows emitted each batch (update)."""
    return sensors.statistics(finite_readings(readings))


def user_segments_stream(events: DataFrame) -> DataFrame:
    """Hourly user segments, changed hours emitted each batch (update)."""
    return users.segments(events)


def conversion_funnel_stream(events: DataFrame) -> DataFrame:
    """Daily funnels with a purchase, changed days emitted each batch (update)."""
    return users.funnels(events).drop("purchase_time")


def user_sessions_stream(events: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Sessions per session id, each emitted once the watermark passes its last event
    plus the gap (append). A late event that bridges two sessions merges them, as
    Spark's session windows merge overlapping sessions in state."""
    order = F.struct(*EVENT_ORDER)
    agg = events.groupBy("session_id", F.session_window("event_time", gap).alias("session")).agg(
        F.min("timestamp").alias("first_ms"), F.max("timestamp").alias("last_ms"),
        F.min_by("user_id", order).alias("user_id"), F.count("*").alias("total_events"),
        F.sort_array(F.collect_list(F.struct(*EVENT_ORDER, F.col("event_type").alias("t"))))
        .alias("steps"),
        F.bool_or(F.col("event_type") == "PURCHASE").alias("is_converted"))
    return agg.select(
        "session_id", F.timestamp_millis("first_ms").alias("session_start"),
        F.timestamp_millis("last_ms").alias("session_end"), "user_id", "total_events",
        F.floor((F.col("last_ms") - F.col("first_ms")) / 60_000).cast("bigint").alias("duration_minutes"),
        F.transform("steps", lambda s: s["t"]).alias("event_types"), "is_converted")


def _range_join(left: DataFrame, right: DataFrame, keys: list[tuple[str, str]], left_t: str, right_t: str,
                left_ms: str, right_ms: str, width_ms: int) -> DataFrame:
    """Stream-stream inner join on keys and |left_t - right_t| <= width (inclusive).

    Rows meet in time buckets, as in the batch join, so a row is compared with the buffered
    rows around its time and not with all of its key. The bounds on the event times let
    Spark drop buffered rows that the watermark has passed.
    """
    width = F.expr(f"INTERVAL {width_ms} MILLISECONDS")
    return correlate.interval_join(left, right, keys, left_ms, right_ms, width_ms).filter(
        (F.col(right_t) >= F.col(left_t) - width) & (F.col(right_t) <= F.col(left_t) + width))


def stock_interest_stream(ticks: DataFrame, events: DataFrame,
                          width_ms: int = correlate.JOIN_WINDOW_MS) -> DataFrame:
    """Every valid tick paired once with every tagged search of its symbol within
    ``width_ms``. Buffered rows leave state once the watermark is ``width_ms`` past them."""
    t = ticks.select(
        "symbol", F.col("topic_partition").alias("tick_partition"),
        F.col("record_offset").alias("tick_offset"), F.col("event_time").alias("tick_time"),
        F.col("timestamp").alias("tick_ms"), F.col("price").alias("stock_price"))
    s = correlate.tagged_searches(events).filter(F.col("symbol").isNotNull()).select(
        F.col("symbol").alias("search_symbol"), F.col("topic_partition").alias("search_partition"),
        F.col("record_offset").alias("search_offset"), F.col("event_time").alias("search_time"),
        F.col("timestamp").alias("search_ms"), "user_id")
    pairs = _range_join(t, s, [("symbol", "search_symbol")], "tick_time", "search_time",
                        "tick_ms", "search_ms", width_ms)
    return pairs.select(
        "symbol", "tick_partition", "tick_offset", "search_partition", "search_offset",
        F.col("tick_time").alias("event_time"), "stock_price", "user_id",
        F.abs(F.col("tick_ms") - F.col("search_ms")).alias("time_lag"),
        F.lit("USER_SEARCH_STOCK_PRICE").alias("correlation_type"))


def sensor_weather_stream(readings: DataFrame, weather: DataFrame, sites: DataFrame,
                          min_deviation: float = 10.0,
                          width_ms: int = correlate.JOIN_WINDOW_MS) -> DataFrame:
    """Temperature readings joined through the static site lookup to their station's
    weather readings within ``width_ms``, large deviations emitted once."""
    r = readings.filter((F.col("sensor_type") == "temperature") & is_finite("value")).join(
        sites.select("location", F.col("station_id").alias("site_station")), "location").select(
        F.col("topic_partition").alias("sensor_partition"),
        F.col("record_offset").alias("sensor_offset"), "sensor_id", "site_station",
        F.col("event_time").alias("sensor_time"), F.col("timestamp").alias("sensor_ms"),
        F.col("value").alias("sensor_temperature"))
    w = weather.filter(is_finite("temperature")).select(
        F.col("topic_partition").alias("weather_partition"),
        F.col("record_offset").alias("weather_offset"), "station_id",
        F.col("event_time").alias("weather_time"), F.col("timestamp").alias("weather_ms"),
        F.col("temperature").alias("weather_temperature"))
    pairs = _range_join(r, w, [("site_station", "station_id")], "sensor_time", "weather_time",
                        "sensor_ms", "weather_ms", width_ms)
    pairs = pairs.withColumn("deviation",
                             F.abs(F.col("sensor_temperature") - F.col("weather_temperature")))
    return pairs.filter(F.col("deviation") > min_deviation).select(
        "sensor_partition", "sensor_offset", "weather_partition", "weather_offset", "sensor_id",
        "station_id", F.col("sensor_time").alias("event_time"), "sensor_temperature",
        "weather_temperature", "deviation", F.lit("WEATHER_SENSOR_CORRELATION").alias("alert_type"))


# Running ---------------------------------------------------------------------------

@dataclass
class StreamRun:
    """A started stream, where it writes and where it keeps its checkpoint."""
    query: StreamingQuery
    output: str
    checkpoint: str


def run(df: DataFrame, output: str, checkpoint: str, mode: str = "append",
        available_now: bool = True, name: str | None = None,
        processing_time: str | None = None) -> StreamRun:
    """Start ``df`` against a Parquet sink with its own checkpoint.

    ``available_now`` processes what has arrived and stops (restart it later
    with the same checkpoint to continue); otherwise the stream runs on
    ``processing_time`` triggers until stopped.
    """
    if mode == "append":
        writer = df.writeStream.format("parquet").option("path", output)
    else:
        def write_batch(batch: DataFrame, batch_id: int) -> None:
            batch.write.mode("overwrite").parquet(os.path.join(output, f"batch_id={batch_id}"))
        writer = df.writeStream.foreachBatch(write_batch)
    writer = writer.outputMode(mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return StreamRun(writer.start(), output, checkpoint)


def run_to_end(df: DataFrame, output: str, checkpoint: str, mode: str = "append",
               name: str | None = None) -> StreamRun:
    """Run over everything available, then stop."""
    started = run(df, output, checkpoint, mode, True, name)
    started.query.awaitTermination()
    return started


def latest_by_key(spark: SparkSession, output: str, keys: list[str]) -> DataFrame:
    """The last row emitted for each key by an update-mode run."""
    rows = spark.read.parquet(output)
    latest = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return rows.withColumn("_n", F.row_number().over(latest)).filter("_n = 1").drop("_n", "batch_id")


DROP_COUNTS = ("job string, batch_id bigint, operator int, operator_name string, input_rows bigint, "
               "dropped_by_watermark bigint")


def drop_counts(job: str, progress: StreamingQueryProgress) -> list[tuple]:
    """Rows that one micro-batch dropped behind the watermark, per stateful operator."""
    return [(job, int(progress.batchId), i, op.operatorName, int(progress.numInputRows),
             int(op.numRowsDroppedByWatermark)) for i, op in enumerate(progress.stateOperators)]


def finish(job: str, query: StreamingQuery, poll_seconds: int = 5) -> list[tuple]:
    """Wait for a query that ends by itself; returns the drop counts of all its micro-batches.

    Spark keeps only the latest progress reports, so they are gathered on the way.
    """
    counts, ended = {}, False
    while not ended:
        ended = query.awaitTermination(poll_seconds)
        # A batch can be reported more than once, its last report without rows.
        for progress in query.recentProgress:
            for row in drop_counts(job, progress):
                counts[row[1:3]] = max(row, counts.get(row[1:3], row), key=lambda r: r[4:])
    return list(counts.values())


def finish_all(spark: SparkSession, runs: dict[str, StreamRun], table: str) -> None:
    """Wait for runs that end by themselves, and add their drop counts to ``table``.

    All are watched at once, so that no long run loses reports while another is waited for.
    """
    with ThreadPoolExecutor(max(len(runs), 1)) as pool:
        counts = list(pool.map(lambda job: finish(job, runs[job].query), runs))
    rows = [row for found in counts for row in found]
    if rows:
        # The counts are few, so one task writes them.
        counted = spark.sparkContext.parallelize(rows, 1)
        spark.createDataFrame(counted, DROP_COUNTS).write.mode("append").parquet(table)
