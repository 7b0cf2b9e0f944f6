"""Landing the feeds: one clean row per record, rejected records to a quarantine.

``land_feed`` runs a checkpointed stream whose micro-batches are merged into the landed
table on the record name, so a replayed micro-batch, a rerun or a restart never adds a
row twice.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.columns import RECORD_NAME, event_time, is_finite
from eventide.session import job_folder
from eventide.sources.feeds import read_table_stream, tick_rejection_reason

ENVELOPE_HEAD = ["topic", "topic_partition", "record_offset", "record_key"]

LANDED_COLUMNS = {
    "stock_ticks": ENVELOPE_HEAD + ["symbol", "price", "volume", "event_time", "exchange", "bid",
                                    "ask", "market_cap", "ingest_time"],
    "user_events": ENVELOPE_HEAD + ["event_id", "user_id", "event_type", "event_time",
                                    "session_id", "page", "user_agent", "ip_address", "country",
                                    "device", "ingest_time"],
    "sensor_readings": ENVELOPE_HEAD + ["sensor_id", "sensor_type", "location", "value", "unit",
                                        "event_time", "battery_level", "metadata", "ingest_time"],
    "weather_readings": ENVELOPE_HEAD + ["station_id", "temperature", "humidity", "pressure",
                                         "wind_speed", "wind_direction", "event_time", "latitude",
                                         "longitude", "ingest_time"],
}

#: Feeds of which no record is ever rejected.
ACCEPTED_WHOLE = {"user_events"}

WEATHER_MEASURES = ["temperature", "humidity", "pressure", "wind_speed"]


def _number_reason(c: str) -> Column:
    x = F.col(c)
    return (F.when(x.isNull(), F.lit(f"missing_{c}"))
            .when(~is_finite(c), F.lit(f"not_finite_{c}")))


def rejection_reason(feed: str) -> Column:
    """Why a record of ``feed`` is kept out of the landed table, or null."""
    if feed == "stock_ticks":
        return tick_rejection_reason()
    if feed == "sensor_readings":
        return _number_reason("value")
    if feed == "weather_readings":
        return F.coalesce(*[_number_reason(c) for c in WEATHER_MEASURES])
    return F.lit(None).cast("string")


def _prepared(feed_df: DataFrame, feed: str) -> DataFrame:
    df = feed_df.withColumn("event_time", event_time("timestamp"))
    if feed == "weather_readings":
        df = df.withColumns({"latitude": F.col("location.latitude"),
                             "longitude": F.col("location.longitude")})
    return df.withColumn("reason", rejection_reason(feed))


def landed_layout(feed_df: DataFrame, feed: str) -> DataFrame:
    """Rows of a feed, accepted or not, with the columns of its landed table."""
    return _prepared(feed_df, feed).select(*LANDED_COLUMNS[feed])


def without_known(batch: DataFrame, known: DataFrame) -> DataFrame:
    """The rows of ``batch`` whose record name is not in ``known``.

    Offsets grow within a topic partition, so only known rows at or above the
    batch's smallest offset per partition can collide; that range filter
    reaches the Parquet scan, so a large table is read in a sliver. The
    bounds are one row per topic partition. Nothing is compared with an empty table.
    """
    if known.isEmpty():
        return batch
    bounds = batch.groupBy("topic", "topic_partition").agg(F.min("record_offset").alias("low")).collect()
    near = F.lit(False)
    for b in bounds:
        near |= ((F.col("topic") == b["topic"]) & (F.col("topic_partition") == b["topic_partition"])
                 & (F.col("record_offset") >= b["low"]))
    return batch.join(known.filter(near).select(*RECORD_NAME), RECORD_NAME, "left_anti")


def merge_new_records(batch: DataFrame, target: str) -> None:
    """Append the rows of ``batch`` whose record name is not yet in ``target``.

    Few records are copies, so rows are brought together first and sorted once there, not
    also before the shuffle.
    """
    known = batch.sparkSession.read.schema(batch.schema).parquet(target)
    new = without_known(batch, known).repartition(*RECORD_NAME)
    new.dropDuplicates(RECORD_NAME).write.mode("append").parquet(target)


def ensure_table(spark: SparkSession, df: DataFrame, path: str) -> None:
    """Create an empty Parquet table with ``df``'s schema unless one exists."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException as error:
        # Any other failure to read must not pass for a missing table.
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in df.schema]
        spark.range(0).select(*columns).write.mode("append").parquet(path)


def start_landing(spark: SparkSession, tables_dir: str, feed: str, target_dir: str | None = None,
                  checkpoint_dir: str | None = None, max_files_per_trigger: int | None = None,
                  available_now: bool = True, processing_time: str | None = None):
    """Start landing a feed from its table folder as a checkpointed stream.

    Returns (query, landed path, quarantine path). With ``available_now`` it
    stops once the files present are consumed; started again with the same
    checkpoint, it resumes where it stopped.
    """
    root = target_dir or job_folder(spark, f"land_{feed}")
    landed_path = os.path.join(root, "landed")
    quarantine_path = os.path.join(root, "quarantine")
    checkpoint = checkpoint_dir or os.path.join(root, "_checkpoint")
    source = read_table_stream(spark, tables_dir, feed, max_files_per_trigger)
    prepared = _prepared(source, feed)
    out_cols = LANDED_COLUMNS[feed] + ["reason"]
    ensure_table(spark, prepared.select(*LANDED_COLUMNS[feed]), landed_path)
    ensure_table(spark, prepared.select(*out_cols), quarantine_path)

    def merge(batch: DataFrame, epoch_id: int) -> None:
        # Reading the files again costs less than keeping a large batch in memory.
        rows = batch.select(*out_cols)
        merge_new_records(rows.filter(F.col("reason").isNull()).drop("reason"), landed_path)
        if feed not in ACCEPTED_WHOLE:
            merge_new_records(rows.filter(F.col("reason").isNotNull()), quarantine_path)

    writer = prepared.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(), landed_path, quarantine_path


def land_feed(spark: SparkSession, tables_dir: str, feed: str, target_dir: str | None = None,
              checkpoint_dir: str | None = None, max_files_per_trigger: int | None = None,
              ) -> tuple[str, str]:
    """Land the files of a feed present now, then stop; returns the paths of the
    landed and quarantine tables."""
    query, landed_path, quarantine_path = start_landing(
        spark, tables_dir, feed, target_dir, checkpoint_dir, max_files_per_trigger)
    query.awaitTermination()
    return landed_path, quarantine_path
