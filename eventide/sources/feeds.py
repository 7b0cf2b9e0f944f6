"""Reading the landed feed tables and the shared clean-up steps.

Each feed table holds the decoded payload plus the record envelope (topic,
partition, offset, key, ingest time). A record redelivered by the broker
appears twice, identical; ``distinct_records`` keeps one copy per record name.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide import schemas
from eventide.functions.columns import RECORD_NAME, event_time, is_finite


def table_path(tables_dir: str, name: str) -> str:
    """Location of a table: ``<dir>/<name>.parquet`` (a file or a folder of files)."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema (never inferred)."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_table_stream(spark: SparkSession, tables_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a stream of files, with its declared schema.

    ``<dir>/<name>.parquet`` may be a folder that files keep arriving in, or a
    single file among other tables' files. Files are taken in arrival order; ``max_files_per_trigger``
    bounds the size of each micro-batch.
    """
    reader = spark.readStream.schema(schemas.TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A path with a pattern may name a file or a folder; a plain one must be a folder.
    return reader.parquet(table_path(tables_dir, f"{{{name}}}"))


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per record name; redelivered copies are identical, so any copy will do.

    On a stream, state is kept only for records within the watermark, which
    requires ``event_time`` to carry one; copies share their event time.
    """
    if df.isStreaming:
        return df.dropDuplicates(RECORD_NAME + ["event_time"])
    return df.dropDuplicates(RECORD_NAME)


def with_event_time(df: DataFrame) -> DataFrame:
    return df.withColumn("event_time", event_time("timestamp"))


def tick_rejection_reason(price: str = "price"):
    """Why a tick's price is rejected, or null when it is accepted."""
    p = F.col(price)
    return (F.when(p.isNull(), F.lit("missing_price"))
            .when(F.isnan(p) | (F.abs(p) == F.lit(float("inf"))), F.lit("not_finite"))
            .when(p <= 0, F.lit("non_positive")))


def valid_price(price: str = "price"):
    return is_finite(price) & (F.col(price) > 0)


def valid_ticks(ticks: DataFrame) -> DataFrame:
    """Distinct ticks with a finite, positive price, with ``event_time``.

    Copies of a record are identical, so filtering before de-duplicating gives
    the same rows and shuffles less.
    """
    return distinct_records(with_event_time(ticks).filter(valid_price()))


def finite_sensor_readings(readings: DataFrame) -> DataFrame:
    """Distinct sensor readings whose value is finite, with ``event_time``."""
    return distinct_records(with_event_time(readings).filter(is_finite("value")))
