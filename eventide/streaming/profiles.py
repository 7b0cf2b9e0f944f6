"""One current profile per user, kept up to date as user events land.

Three tables, to which each micro-batch appends rows with its number: the names of the
records taken in, the sessions that came or went, and the profiles that changed. A batch
reads only what earlier ones wrote, so a replayed batch writes the same rows again, and
readers see them once. No record is too late: sessions are kept as intervals, which a late
record can extend or join, and the owners of the sessions concerned are corrected.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.columns import RECORD_NAME, order_key
from eventide.operators.users import SESSION_GAP_MS, numbered_events
from eventide.session import job_folder
from eventide.sources.feeds import read_table_stream
from eventide.sources.landing import without_known
from eventide.streaming.upsert import BATCH, latest_rows

ORDER_TYPE = "STRUCT<timestamp: BIGINT, topic_partition: INT, record_offset: BIGINT>"
SESSION = ["session_id", "first_ms", "last_ms", "first_order", "user_id", "is_converted"]
TABLES = {
    "records": f"topic STRING, topic_partition INT, record_offset BIGINT, {BATCH} BIGINT",
    # A session that came has the change 1, one that went -1.
    "sessions": f"session_id STRING, first_ms BIGINT, last_ms BIGINT, first_order {ORDER_TYPE}, user_id STRING, "
                f"is_converted BOOLEAN, change BIGINT, {BATCH} BIGINT",
    "profiles": f"user_id STRING, events BIGINT, purchases BIGINT, sessions BIGINT, converted_sessions BIGINT, first_ms BIGINT, "
                f"last_ms BIGINT, country STRUCT<at: {ORDER_TYPE}, name: STRING>, device STRUCT<at: {ORDER_TYPE}, name: STRING>, "
                f"{BATCH} BIGINT",
}


def _of_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose key is among ``keys``, null included."""
    wanted = keys.select(F.col(key).alias("_wanted")).distinct()
    return rows.join(wanted, F.col(key).eqNullSafe(F.col("_wanted")), "left_semi")


def _joined(pieces: DataFrame, gap_ms: int) -> DataFrame:
    """Sessions from pieces of sessions: pieces no further apart than ``gap_ms`` are one."""
    along = Window.partitionBy("session_id").orderBy("first_ms", "last_ms", "first_order")
    until = F.max("last_ms").over(along.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("first_ms") - until > gap_ms, F.lit(True)).cast("int")
    return pieces.withColumn("starts", starts).withColumn("session_no", F.sum("starts").over(along)).groupBy(
        "session_id", "session_no").agg(
        F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms"), F.min_by("user_id", "first_order").alias("user_id"),
        F.min("first_order").alias("first_order"), F.bool_or("is_converted").alias("is_converted")).select(*SESSION)


def session_changes(events: DataFrame, known: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Sessions that come and go with new ``events``, given all changes ``known`` before."""
    pieces = numbered_events(events, ["user_id", "event_type"], gap_ms).groupBy("session_id", "session_no").agg(
        F.min("timestamp").alias("first_ms"), F.max("timestamp").alias("last_ms"), F.min(order_key()).alias("first_order"),
        F.min_by("user_id", order_key()).alias("user_id"),
        F.coalesce(F.bool_or(F.col("event_type") == "PURCHASE"), F.lit(False)).alias("is_converted")).select(*SESSION)
    total = F.sum("change").alias("change")
    before = _of_keys(known, events, "session_id").groupBy(*SESSION).agg(total).where("change = 1")
    after = _joined(before.select(*SESSION).unionByName(pieces), gap_ms)
    return after.withColumn("change", F.lit(1).cast("bigint")).unionByName(
        before.withColumn("change", -F.col("change"))).groupBy(*SESSION).agg(total).where("change <> 0")


def profile_changes(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """What new events and changed sessions add to each user's profile; users whose profile stays the same have no row."""
    latest = lambda name: F.max(F.when(F.col(name) != "", F.struct(order_key().alias("at"), F.col(name).alias("name"))))
    own = events.groupBy("user_id").agg(
        F.count("*").alias("events"), F.count_if(F.col("event_type") == "PURCHASE").alias("purchases"),
        F.min("timestamp").alias("first_ms"), F.max("timestamp").alias("last_ms"),
        latest("country").alias("country"), latest("device").alias("device"))
    begun = sessions.groupBy("user_id").agg(
        F.sum("change").alias("sessions"), F.sum(F.when(F.col("is_converted"), F.col("change")).otherwise(0)).alias("converted_sessions"))
    return _summed(own.unionByName(begun.where("sessions <> 0 OR converted_sessions <> 0"), allowMissingColumns=True))


def _summed(parts: DataFrame) -> DataFrame:
    """Parts of profiles as one profile per user."""
    counts = ["events", "purchases", "sessions", "converted_sessions"]
    return parts.groupBy("user_id").agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts), F.min("first_ms").alias("first_ms"),
        *(F.max(c).alias(c) for c in ("last_ms", "country", "device")))


def take_in(batch: DataFrame, number: int, folder: str) -> None:
    """Bring the profiles up to date with a micro-batch of user events; taken in again, it changes nothing."""
    spark = batch.sparkSession
    path = {name: os.path.join(folder, name) for name in TABLES}
    written = lambda name: spark.read.schema(TABLES[name]).parquet(path[name])
    add = lambda rows, name: rows.withColumn(BATCH, F.lit(number).cast("bigint")).write.mode("append").parquet(path[name])
    new = without_known(batch.dropDuplicates(RECORD_NAME), written("records").where(F.col(BATCH) < number)).persist()
    add(session_changes(new, written("sessions").where(F.col(BATCH) < number).distinct()), "sessions")
    changes = profile_changes(new, written("sessions").where(F.col(BATCH) == number).distinct()).persist()
    current = _of_keys(written("profiles").where(F.col(BATCH) < number), changes, "user_id")
    add(_summed(latest_rows(current, ["user_id"]).unionByName(changes)), "profiles")
    add(new.select(*RECORD_NAME), "records")
    changes.unpersist()
    new.unpersist()


def update_profiles(events: DataFrame, folder: str) -> None:
    """Take in what a stream of user events has that is new since the last run with this folder."""
    for name, columns in TABLES.items():
        events.sparkSession.createDataFrame([], columns).write.mode("append").parquet(os.path.join(folder, name))
    events.writeStream.foreachBatch(lambda batch, number: take_in(batch, number, folder)).option(
        "checkpointLocation", os.path.join(folder, "checkpoint")).trigger(availableNow=True).start().awaitTermination()


def profiles(spark: SparkSession, folder: str) -> DataFrame:
    """The current profile of each user."""
    rows = latest_rows(spark.read.schema(TABLES["profiles"]).parquet(os.path.join(folder, "profiles")), ["user_id"])
    return rows.select(
        "user_id", "events", "purchases", "sessions", "converted_sessions", F.timestamp_millis("first_ms").alias("first_seen"),
        F.timestamp_millis("last_ms").alias("last_seen"), F.col("country.name").alias("last_country"),
        F.col("device.name").alias("last_device"))


def user_profile_job(spark: SparkSession, tables_dir: str, folder: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """One profile per user: visits, purchases, last known country and device.

    Given the ``folder`` of an earlier run, only new records are taken in.
    """
    folder = folder or job_folder(spark, "user_profiles")
    update_profiles(read_table_stream(spark, tables_dir, "user_events", max_files_per_trigger), folder)
    return profiles(spark, folder)
