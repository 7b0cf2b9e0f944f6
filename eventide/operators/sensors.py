"""Sensor analytics: window statistics, z-score anomalies, maintenance, health, silences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.columns import DAY_MS, EVENT_ORDER, MINUTE_MS, guarded_ratio, is_finite, order_key
from eventide.functions.sequence import previous_row, running_windows, with_chunk
from eventide.operators.rules import lag_ms

LOW_BATTERY_MAINTENANCE = 20
OFFLINE_AFTER_MS = 5 * MINUTE_MS


def with_sensor_key(readings: DataFrame) -> DataFrame:
    """``sensor_key`` = sensor id and type joined by '_' (exact text)."""
    return readings.withColumn("sensor_key", F.concat_ws("_", "sensor_id", "sensor_type"))


def statistics(readings: DataFrame, size: str = "10 minutes", slide: str = "1 minute") -> DataFrame:
    """Count, mean, sample standard deviation (0 below two readings) and latest value
    per sensor key over hopping windows."""
    return (
        with_sensor_key(readings)
        .select("sensor_key", "value", *EVENT_ORDER, F.window("event_time", size, slide).alias("window"))
        .groupBy("sensor_key", "window")
        .agg(F.count("*").alias("reading_count"),
             F.avg("value").alias("mean_value"),
             F.coalesce(F.stddev_samp("value"), F.lit(0.0)).alias("std_dev"),
             F.max_by("value", order_key()).alias("latest_value"))
        .select("sensor_key", F.col("window.start").alias("window_start"),
                F.col("window.end").alias("window_end"), "reading_count", "mean_value", "std_dev",
                "latest_value")
    )


def anomalies(readings: DataFrame, threshold: float = 2.5, size_ms: int = 10 * MINUTE_MS,
              slide_ms: int = MINUTE_MS, block_ms: int = MINUTE_MS) -> DataFrame:
    """Readings whose z-score against the running mean and sample deviation of their
    window (this reading included) exceeds ``threshold``."""
    rows = running_windows(with_sensor_key(readings).select("sensor_key", "value", "event_time", *EVENT_ORDER),
                           "sensor_key", "value", EVENT_ORDER, size_ms, slide_ms, block_ms, deviation=True)
    rows = rows.withColumn("z_score", guarded_ratio(F.col("value") - F.col("mean"), F.col("deviation")))
    return rows.filter(F.abs("z_score") > threshold).select(
        "sensor_key", F.timestamp_millis("window_ms").alias("window_start"),
        F.timestamp_millis(F.col("window_ms") + size_ms).alias("window_end"), "topic_partition", "record_offset", "event_time",
        F.col("value").alias("current_value"), "mean", F.col("deviation").alias("standard_deviation"), "z_score",
        F.lit("SENSOR_ANOMALY").alias("alert_type"))


def maintenance(readings: DataFrame, low_battery: int = LOW_BATTERY_MAINTENANCE,
                offline_after_ms: int = OFFLINE_AFTER_MS, now: Column | None = None) -> DataFrame:
    """Readings that call for maintenance: low battery, else stale on arrival.

    Ingest time stands for "now" unless ``now`` is given (``F.current_timestamp()``
    for the wall clock); with ingest time a re-run gives the same rows.
    """
    rows = readings.withColumn("age_ms", lag_ms(now)).withColumn(
        "maintenance_type",
        F.when(F.col("battery_level") < low_battery, "LOW_BATTERY")
        .when(F.col("age_ms") > offline_after_ms, "OFFLINE"))
    return rows.filter(F.col("maintenance_type").isNotNull()).select(
        "topic_partition", "record_offset", "sensor_id", "battery_level",
        F.timestamp_millis("timestamp").alias("last_seen"), "age_ms", "maintenance_type",
        F.lit("SENSOR_MAINTENANCE").alias("alert_type"))


def health_report(readings: DataFrame, low_battery: int = LOW_BATTERY_MAINTENANCE,
                  offline_after_ms: int = OFFLINE_AFTER_MS) -> DataFrame:
    """One line per sensor: readings, first/last seen, last and lowest battery, flags,
    unusable readings. "Now" is the latest event time in the table."""
    per_sensor = readings.groupBy("sensor_id").agg(
        F.count("*").alias("readings"),
        F.min("timestamp").alias("first_ms"),
        F.max("timestamp").alias("last_ms"),
        F.max_by("battery_level", order_key()).alias("last_battery_level"),
        F.min("battery_level").alias("min_battery_level"),
        F.count_if(~is_finite("value")).alias("unusable_readings"),
    )
    # The table's latest event time, a scalar subquery evaluated once.
    as_of = readings.agg(F.max("timestamp")).scalar()
    return per_sensor.withColumn("as_of_ms", as_of).select(
        "sensor_id", "readings",
        F.timestamp_millis("first_ms").alias("first_seen"),
        F.timestamp_millis("last_ms").alias("last_seen"),
        "last_battery_level", "min_battery_level",
        F.coalesce(F.col("last_battery_level") < low_battery, F.lit(False)).alias("low_battery"),
        ((F.col("as_of_ms") - F.col("last_ms")) > offline_after_ms).alias("offline"),
        F.col("unusable_readings").cast("bigint"),
    )


def battery_forecast(readings: DataFrame, low_battery: int = LOW_BATTERY_MAINTENANCE, renewed_above: int = 10,
                     draining_from: float = -0.01, chunk_ms: int = MINUTE_MS) -> DataFrame:
    """Days until each sensor's battery falls to ``low_battery``, by the least-squares line of its levels.

    A level more than ``renewed_above`` over the one before shows a new battery, and only
    readings from the last such one on count. A line that falls by less than
    ``draining_from`` points a day gives no forecast.

    Readings are summed up per (sensor, time chunk) to count, means and moments, which are
    then merged, so a busy sensor is spread over its chunks.
    """
    rows = with_chunk(readings.filter(F.col("battery_level").between(0, 100)).select(
        "sensor_id", "battery_level", *EVENT_ORDER), "timestamp", chunk_ms)
    rows = previous_row(rows, ["sensor_id"], EVENT_ORDER, ["battery_level"]).withColumn(
        "renewed", F.coalesce(F.col("battery_level") - F.col("previous.battery_level") > renewed_above, F.lit(False)))
    later = lambda *keys: Window.partitionBy("sensor_id", *keys).rowsBetween(1, Window.unboundedFollowing)
    is_last = lambda window: ~F.coalesce(F.bool_or("renewed").over(window), F.lit(False))
    day = (F.col("timestamp") - F.col("chunk") * chunk_ms) / DAY_MS
    chunks = rows.withColumn("counts", is_last(later("chunk").orderBy(*EVENT_ORDER))).filter("counts").groupBy(
        "sensor_id", "chunk").agg(
        F.count("*").alias("n"), F.bool_or("renewed").alias("renewed"), F.min("timestamp").alias("first_ms"),
        F.max("timestamp").alias("last_ms"), F.max_by("battery_level", order_key()).alias("last_level"),
        F.avg(day).alias("day"), F.avg("battery_level").alias("level"),
        F.var_pop(day).alias("day_variance"), F.covar_pop(day, "battery_level").alias("covariance"))
    chunks = chunks.withColumn("counts", is_last(later().orderBy("chunk"))).filter("counts")
    # Days are taken from the sensor's first chunk on, which keeps the digits of short spans.
    whole = Window.partitionBy("sensor_id")
    chunks = chunks.withColumn("day", F.col("day") + (F.col("chunk") - F.min("chunk").over(whole)) * chunk_ms / DAY_MS)
    apart = {c: F.col(c) - F.sum(F.col(c) * F.col("n")).over(whole) / F.sum("n").over(whole) for c in ("day", "level")}
    merged = chunks.withColumns(apart).groupBy("sensor_id").agg(
        F.sum("n").alias("readings"), F.max_by("last_level", "chunk").alias("last_level"),
        F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms"),
        F.sum(F.col("n") * (F.col("covariance") + F.col("day") * F.col("level"))).alias("together"),
        F.sum(F.col("n") * (F.col("day_variance") + F.col("day") * F.col("day"))).alias("spread"))
    slope = F.when(F.col("last_ms") > F.col("first_ms"), F.try_divide("together", "spread"))
    left = F.when(F.col("last_level") < low_battery, 0.0).when(
        F.col("level_per_day") <= draining_from, (F.col("last_level") - low_battery) / -F.col("level_per_day"))
    return merged.withColumn("level_per_day", slope).select(
        "sensor_id", "readings", "last_level", F.timestamp_millis("last_ms").alias("last_seen"), "level_per_day",
        left.alias("days_left"))


def silences(records: DataFrame, source_col: str, limit_ms: int = MINUTE_MS,
             chunk_ms: int = MINUTE_MS) -> DataFrame:
    """Periods longer than ``limit_ms`` in which a source sent nothing, per topic.

    Gaps between consecutive event times, plus a still-open silence when the
    table's latest event time is more than ``limit_ms`` past a source's last one.
    The previous time is found per (source, time chunk), so one busy source
    does not occupy one task.
    """
    times = records.select(F.col("topic").alias("source_topic"),
                           F.col(source_col).alias("source_id"), "timestamp", "topic_partition",
                           "record_offset")
    times = with_chunk(times, "timestamp", chunk_ms)
    keys = ["source_topic", "source_id"]
    with_prev = previous_row(times, keys, EVENT_ORDER, ["timestamp"], out="previous")
    gaps = with_prev.filter(F.col("timestamp") - F.col("previous.timestamp") > limit_ms).select(
        *keys,
        F.timestamp_millis("previous.timestamp").alias("silent_from"),
        F.timestamp_millis("timestamp").alias("silent_until"),
        (F.col("timestamp") - F.col("previous.timestamp")).alias("silent_ms"))
    last = times.groupBy(*keys).agg(F.max("timestamp").alias("last_ms"))
    # One row per topic: its latest event time.
    as_of = times.groupBy("source_topic").agg(F.max("timestamp").alias("as_of_ms"))
    still_open = last.join(F.broadcast(as_of), "source_topic").filter(
        F.col("as_of_ms") - F.col("last_ms") > limit_ms).select(
        *keys,
        F.timestamp_millis("last_ms").alias("silent_from"),
        F.lit(None).cast("timestamp").alias("silent_until"),
        (F.col("as_of_ms") - F.col("last_ms")).alias("silent_ms"))
    return gaps.unionByName(still_open)
