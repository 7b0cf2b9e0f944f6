"""Stateful stream processors for the per-tick alerts (running window statistics and
volatility), with ``applyInPandasWithState``.

Spark rejects analytic ``Window`` frames on streams, so these keep the running
state themselves. Rows reach a processor unsorted and across micro-batches;
to give exactly the batch result, each row waits in state until the watermark
has passed it (no earlier row can still arrive), and rows are then evaluated
in (timestamp, partition, offset) order. Event-time timeouts wake a key when
the watermark passes its oldest waiting row or a window end, and state of
closed windows is dropped.

Running windows are grouped by (slot, window-start bucket), where a slot is a
share of the keys: a call into Python costs as much as hundreds of rows, and with
a state for each key there would be a call for every few rows. A row is sent only
to the one or two buckets its windows start in, and a busy key still spreads over
many buckets. Volatility keeps each symbol's last prices with no time bound.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventide.functions.columns import EVENT_ORDER

ROW_FIELDS = ["timestamp", "topic_partition", "record_offset", "value", "key"]

#: Groups that share out the keys of a time bucket. More of them spread a large stream over more tasks.
SLOTS = 128

RUNNING_STATE = T.StructType([
    # Waiting rows, as parallel arrays.
    T.StructField("wait_ts", T.ArrayType(T.LongType())),
    T.StructField("wait_part", T.ArrayType(T.IntegerType())),
    T.StructField("wait_off", T.ArrayType(T.LongType())),
    T.StructField("wait_value", T.ArrayType(T.DoubleType())),
    T.StructField("wait_key", T.ArrayType(T.StringType())),
    # Running statistics of each key's open windows: count, sum, mean and M2 for the deviation.
    T.StructField("win_key", T.ArrayType(T.StringType())),
    T.StructField("win_start", T.ArrayType(T.LongType())),
    T.StructField("win_count", T.ArrayType(T.LongType())),
    T.StructField("win_sum", T.ArrayType(T.DoubleType())),
    T.StructField("win_mean", T.ArrayType(T.DoubleType())),
    T.StructField("win_m2", T.ArrayType(T.DoubleType())),
])

RUNNING_OUTPUT = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("window_ms", T.LongType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("record_offset", T.LongType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("previous_mean", T.DoubleType()),
    T.StructField("mean", T.DoubleType()),
    T.StructField("deviation", T.DoubleType()),
])

OUTPUT_NAMES = [f.name for f in RUNNING_OUTPUT.fields]


def _running_processor(size_ms: int, step_ms: int, bucket_ms: int, keep):
    """A processor for one (slot, bucket): the windows of the slot's keys whose start lies
    in the bucket. It folds waiting rows into each window's running statistics in
    event order and emits (row, window) pairs for which ``keep(value,
    previous_mean, mean, deviation)`` holds."""
    per_row = size_ms // step_ms

    def process(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        bucket = int(key[1])
        low, high = bucket * bucket_ms, (bucket + 1) * bucket_ms
        if state.exists:
            w_ts, w_part, w_off, w_val, w_key, s_key, s_start, s_count, s_sum, s_mean, s_m2 = state.get
            waiting = list(zip(w_ts, w_part, w_off, w_val, w_key))
            stats = dict(zip(zip(s_key, s_start), zip(s_count, s_sum, s_mean, s_m2)))
        else:
            waiting, stats = [], {}
        if not state.hasTimedOut:
            for pdf in pdfs:
                waiting.extend(zip(*(pdf[field].tolist() for field in ROW_FIELDS)))
        wm = max(int(state.getCurrentWatermarkMs()), 0)
        waiting.sort(key=lambda row: row[:4])
        split = 0
        while split < len(waiting) and waiting[split][0] < wm:
            split += 1
        ready, waiting = waiting[:split], waiting[split:]
        out = {n: [] for n in OUTPUT_NAMES}
        for ts, part, off, x, name in ready:
            last = ts - ts % step_ms
            for k in range(per_row):
                w = last - k * step_ms
                if w < low or w >= high:
                    continue
                n, total, mean, m2 = stats.get((name, w), (0, 0.0, 0.0, 0.0))
                previous = total / n if n else None
                n += 1
                total += x
                delta = x - mean
                delta_n = delta / n
                mean += delta_n
                m2 += delta * (delta - delta_n)
                stats[name, w] = (n, total, mean, m2)
                current = total / n
                deviation = math.sqrt(m2 / (n - 1)) if n > 1 else 0.0
                if keep(x, previous, current, deviation):
                    out["key"].append(name)
                    out["window_ms"].append(w)
                    out["topic_partition"].append(part)
                    out["record_offset"].append(off)
                    out["timestamp"].append(ts)
                    out["value"].append(x)
                    out["previous_mean"].append(previous)
                    out["mean"].append(current)
                    out["deviation"].append(deviation)
        # Windows the watermark has passed are complete: drop their state.
        stats = {window: v for window, v in stats.items() if window[1] + size_ms > wm}
        if not waiting and not stats:
            state.remove()
        else:
            state.update((*([row[i] for row in waiting] for i in range(len(ROW_FIELDS))),
                          *([window[i] for window in stats] for i in range(2)),
                          *([v[i] for v in stats.values()] for i in range(4))))
            wake = [waiting[0][0]] if waiting else []
            wake += [w + size_ms for _, w in stats]
            state.setTimeoutTimestamp(max(min(wake), wm, 1))
        yield pd.DataFrame(out, columns=OUTPUT_NAMES)

    return process


def running_window_rows(rows: DataFrame, key: str, value: str, size_ms: int, step_ms: int,
                        bucket_ms: int, keep, slots: int = SLOTS) -> DataFrame:
    """Evaluate each row against the running statistics of its windows, on a stream.

    Windows are ``size_ms`` long and start every ``step_ms`` (epoch-aligned).
    State is grouped by (slot of the key, bucket of window start); a row goes to the one
    or two buckets its windows start in, so rows are not copied per window.
    ``rows`` is watermarked on ``event_time``.
    """
    first = (F.col("timestamp") - F.col("timestamp") % step_ms) - F.lit(size_ms - step_ms)
    buckets = F.sequence(F.floor(first / F.lit(bucket_ms)).cast("bigint"),
                         F.floor(F.col("timestamp") / F.lit(bucket_ms)).cast("bigint"))
    spread = rows.select(
        F.col(key).alias("key"), "event_time", "timestamp", "topic_partition", "record_offset",
        F.col(value).cast("double").alias("value"), F.explode(buckets).alias("bucket"),
        F.pmod(F.hash(key), F.lit(slots)).alias("slot"))
    out = spread.groupBy("slot", "bucket").applyInPandasWithState(
        _running_processor(size_ms, step_ms, bucket_ms, keep), RUNNING_OUTPUT, RUNNING_STATE,
        "append", GroupStateTimeout.EventTimeTimeout)
    return out.withColumns({
        "window_start": F.timestamp_millis("window_ms"),
        "window_end": F.timestamp_millis(F.col("window_ms") + F.lit(size_ms)),
        "event_time": F.timestamp_millis("timestamp"),
    })


def _moving_average_filter(threshold: float):
    def keep(value, previous, mean, deviation):
        return previous is not None and abs(mean - previous) / previous > threshold
    return keep


def _surge_filter(multiplier: float):
    def keep(value, previous, mean, deviation):
        return value > multiplier * mean
    return keep


def _anomaly_filter(threshold: float):
    def keep(value, previous, mean, deviation):
        z = (value - mean) / deviation if deviation != 0 else 0.0
        return abs(z) > threshold
    return keep


def moving_average_alerts(ticks: DataFrame, threshold: float = 0.05,
                          bucket_ms: int = 21_600_000) -> DataFrame:
    """Streaming form of ``operators.market.moving_average_alerts``."""
    rows = running_window_rows(ticks, "symbol", "price", 300_000, 60_000, bucket_ms,
                               _moving_average_filter(threshold))
    change = F.col("mean") - F.col("previous_mean")
    return rows.select(
        F.col("key").alias("symbol"), "window_start", "window_end", "topic_partition",
        "record_offset", "event_time", F.col("mean").alias("current_average"),
        F.col("previous_mean").alias("previous_average"),
        (change / F.col("previous_mean") * 100).alias("change_percent"),
        F.lit("MOVING_AVERAGE_CHANGE").alias("alert_type"))


def volume_surges(ticks: DataFrame, multiplier: float = 3.0, bucket_ms: int = 21_600_000) -> DataFrame:
    """Streaming form of ``operators.market.volume_surges``."""
    rows = running_window_rows(ticks, "symbol", "volume", 60_000, 60_000, bucket_ms,
                               _surge_filter(multiplier))
    return rows.select(
        F.col("key").alias("symbol"), "window_start", "window_end", "topic_partition",
        "record_offset", "event_time", F.col("value").cast("bigint").alias("current_volume"),
        F.col("mean").alias("average_volume"),
        F.coalesce(F.try_divide(F.col("value"), F.col("mean")), F.lit(0.0)).alias("surge_multiplier"),
        F.lit("VOLUME_SURGE").alias("alert_type"))


def sensor_anomalies(readings: DataFrame, threshold: float = 2.5,
                     bucket_ms: int = 21_600_000) -> DataFrame:
    """Streaming form of ``operators.sensors.anomalies``; ``readings`` carry ``sensor_key``."""
    rows = running_window_rows(readings, "sensor_key", "value", 600_000, 60_000, bucket_ms,
                               _anomaly_filter(threshold))
    z = F.coalesce(F.try_divide(F.col("value") - F.col("mean"), F.col("deviation")), F.lit(0.0))
    return rows.select(
        F.col("key").alias("sensor_key"), "window_start", "window_end", "topic_partition",
        "record_offset", "event_time", F.col("value").alias("current_value"), "mean",
        F.col("deviation").alias("standard_deviation"), z.alias("z_score"),
        F.lit("SENSOR_ANOMALY").alias("alert_type"))


# Volatility -------------------------------------------------------------------------

VOLATILITY_STATE = T.StructType([
    T.StructField("wait_ts", T.ArrayType(T.LongType())),
    T.StructField("wait_part", T.ArrayType(T.IntegerType())),
    T.StructField("wait_off", T.ArrayType(T.LongType())),
    T.StructField("wait_price", T.ArrayType(T.DoubleType())),
    T.StructField("recent", T.ArrayType(T.DoubleType())),
])

VOLATILITY_OUTPUT = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("record_offset", T.LongType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("volatility_score", T.DoubleType()),
])


def _volatility_processor(threshold: float, lookback: int):
    def process(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        cols = ["timestamp", "topic_partition", "record_offset", "price"]
        if state.exists:
            w_ts, w_part, w_off, w_price, recent = state.get
            waiting = pd.DataFrame({"timestamp": list(w_ts), "topic_partition": list(w_part),
                                    "record_offset": list(w_off), "price": list(w_price)})
            recent = list(recent)
        else:
            waiting = pd.DataFrame({c: [] for c in cols})
            recent = []
        if not state.hasTimedOut:
            new = [p[cols] for p in pdfs]
            if new:
                waiting = pd.concat([waiting] + new, ignore_index=True)
        wm = max(int(state.getCurrentWatermarkMs()), 0)
        mask = waiting["timestamp"].astype("int64") < wm
        ready = waiting[mask].sort_values(["timestamp", "topic_partition", "record_offset"])
        waiting = waiting[~mask]
        out = {f.name: [] for f in VOLATILITY_OUTPUT.fields}
        for ts, part, off, price in ready.itertuples(index=False):
            recent = (recent + [float(price)])[-lookback:]
            returns = [abs(b - a) / a for a, b in zip(recent, recent[1:])]
            score = sum(returns) / len(returns) if returns else 0.0
            if score > threshold:
                out["symbol"].append(key[0])
                out["topic_partition"].append(int(part))
                out["record_offset"].append(int(off))
                out["timestamp"].append(int(ts))
                out["volatility_score"].append(score)
        state.update((waiting["timestamp"].astype("int64").tolist(),
                      waiting["topic_partition"].astype("int64").tolist(),
                      waiting["record_offset"].astype("int64").tolist(),
                      waiting["price"].astype("float64").tolist(), recent))
        if len(waiting):
            state.setTimeoutTimestamp(max(int(waiting["timestamp"].min()), wm, 1))
        yield pd.DataFrame(out, columns=[f.name for f in VOLATILITY_OUTPUT.fields])

    return process


def volatility_alerts(ticks: DataFrame, threshold: float = 0.02, lookback: int = 20,
                      period: int = 5) -> DataFrame:
    """Streaming form of ``operators.market.volatility_alerts``: each symbol's last
    ``lookback`` prices are kept as state, with no time bound."""
    rows = ticks.select("symbol", "event_time", *EVENT_ORDER, "price")
    out = rows.groupBy("symbol").applyInPandasWithState(
        _volatility_processor(threshold, lookback), VOLATILITY_OUTPUT, VOLATILITY_STATE, "append",
        GroupStateTimeout.EventTimeTimeout)
    return out.select(
        "symbol", "topic_partition", "record_offset",
        F.timestamp_millis("timestamp").alias("event_time"), "volatility_score",
        F.lit(threshold).alias("threshold"), F.lit(period).alias("period"),
        F.lit("HIGH_VOLATILITY").alias("alert_type"))
