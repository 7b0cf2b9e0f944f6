"""Volatility alerts on a live stream in which one symbol may carry most ticks.

A tick waits until the watermark has passed it, as an earlier one can still arrive before.
Those that it has passed are scored together by the batch operator, which divides each symbol
by time, so no task holds a whole symbol. What the next micro-batch needs is written as its
state: the ticks that wait, and the last prices of each symbol, however old these are. Rows
carry the number of their micro-batch, and a batch reads only the state of the one before,
so a replayed batch writes the same rows again and readers see them once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.columns import EVENT_ORDER, MINUTE_MS, RECORD_NAME
from eventide.operators import health, market
from eventide.session import job_folder
from eventide.sources.feeds import read_table_stream, valid_price, with_event_time
from eventide.streaming.upsert import BATCH

TABLES = {
    "alerts": f"symbol STRING, topic_partition INT, record_offset BIGINT, event_time TIMESTAMP, volatility_score DOUBLE, "
              f"threshold DOUBLE, period INT, alert_type STRING, {BATCH} BIGINT",
    "state": f"symbol STRING, price DOUBLE, topic STRING, timestamp BIGINT, topic_partition INT, record_offset BIGINT, {BATCH} BIGINT",
    # Ticks before closed_ms are scored; a tick that arrives behind it is late and dropped.
    "progress": f"closed_ms BIGINT, late_ticks BIGINT, {BATCH} BIGINT",
}
LOOKBACK = 20


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.schema(TABLES[table]).parquet(os.path.join(folder, table))


def _scored_until(spark: SparkSession, folder: str, before: int | None = None) -> tuple[int | None, int]:
    """The time up to which ticks are scored, and the number of the last micro-batch (-1 for none)."""
    done = _read(spark, folder, "progress")
    last = (done if before is None else done.where(F.col(BATCH) < before)).agg(F.max(F.struct(BATCH, "closed_ms"))).first()[0]
    return (last["closed_ms"], last[BATCH]) if last else (None, -1)


def _state(spark: SparkSession, folder: str, number: int) -> DataFrame:
    return _read(spark, folder, "state").where(F.col(BATCH) == number).drop(BATCH)


def _alerts_from(ticks: DataFrame, from_ms: int | None, chunk_ms: int) -> DataFrame:
    """Alerts of the ticks from a time on; those before only lend their prices."""
    alerts = market.volatility_alerts(with_event_time(ticks), lookback=LOOKBACK, chunk_ms=chunk_ms)
    return alerts if from_ms is None else alerts.where(F.unix_millis("event_time") >= from_ms)


def score_batch(batch: DataFrame, number: int, folder: str, delay_ms: int, chunk_ms: int) -> None:
    """Score the ticks that a micro-batch lets the watermark pass, and keep what the next one needs."""
    spark = batch.sparkSession
    closed, last = _scored_until(spark, folder, number)
    late = F.lit(False) if closed is None else F.col("timestamp") < closed
    newest, late_ticks = batch.agg(F.max("timestamp"), F.count_if(late)).first()
    closes = max((ms for ms in (closed, None if newest is None else newest - delay_ms) if ms is not None), default=None)
    if closes is None:
        return
    add = lambda rows, table: rows.withColumn(BATCH, F.lit(number).cast("bigint")).write.mode("append").partitionBy(BATCH).parquet(
        os.path.join(folder, table))
    state = _state(spark, folder, last)
    ticks = state.unionByName(batch.where(~late).select(*state.columns)).dropDuplicates(RECORD_NAME).persist()
    passed = ticks.where(F.col("timestamp") < closes)
    add(_alerts_from(passed, closed, chunk_ms), "alerts")
    # Spark keeps the first rows by this order in each partition before it shuffles them by symbol.
    newest_first = Window.partitionBy("symbol").orderBy(*(F.desc(c) for c in EVENT_ORDER))
    lent = passed.withColumn("place", F.row_number().over(newest_first)).where(F.col("place") < LOOKBACK).drop("place")
    add(ticks.where(F.col("timestamp") >= closes).unionByName(lent), "state")
    ticks.unpersist()
    add(spark.range(1).select(F.lit(closes).cast("bigint").alias("closed_ms"), F.lit(late_ticks).cast("bigint").alias("late_ticks")), "progress")


def score_stream(ticks: DataFrame, folder: str, delay_ms: int = health.LATE_DELAY_MS, chunk_ms: int = MINUTE_MS) -> None:
    """Score what a stream of raw ticks has that is new since the last run with this folder."""
    for table, columns in TABLES.items():
        ticks.sparkSession.createDataFrame([], columns).write.mode("append").partitionBy(BATCH).parquet(os.path.join(folder, table))
    ticks.where(valid_price()).writeStream.foreachBatch(
        lambda batch, number: score_batch(batch, number, folder, delay_ms, chunk_ms)).option(
        "checkpointLocation", os.path.join(folder, "checkpoint")).trigger(availableNow=True).start().awaitTermination()


def alerts(spark: SparkSession, folder: str, drained: bool = False, chunk_ms: int = MINUTE_MS) -> DataFrame:
    """The alerts so far; with ``drained``, also those of ticks that wait for earlier ones, as if none came any more."""
    found = _read(spark, folder, "alerts").dropDuplicates(["topic_partition", "record_offset"]).drop(BATCH)
    if not drained:
        return found
    closed, last = _scored_until(spark, folder)
    return found.unionByName(_alerts_from(_state(spark, folder, last).dropDuplicates(RECORD_NAME), closed, chunk_ms))


def late_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Valid ticks dropped as late, copies of known ones included, per micro-batch."""
    return _read(spark, folder, "progress").distinct().select(BATCH, "late_ticks")


def stream_volatility_alerts_by_chunk(spark: SparkSession, tables_dir: str, folder: str | None = None,
                                      delay_ms: int = health.LATE_DELAY_MS, chunk_ms: int = MINUTE_MS,
                                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Volatility alerts of the tick stream, each symbol divided by time.

    Given the ``folder`` of an earlier run, it goes on behind its last micro-batch.
    """
    folder = folder or job_folder(spark, "volatility_alerts_by_chunk")
    score_stream(read_table_stream(spark, tables_dir, "stock_ticks", max_files_per_trigger), folder, delay_ms, chunk_ms)
    return alerts(spark, folder, drained=True, chunk_ms=chunk_ms)
