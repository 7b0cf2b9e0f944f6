"""The topic consumer and the publisher: what stops, crashes and replays leave behind."""

import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from eventide import schemas
from eventide.sources import topics as kafka
from eventide.sources.feeds import read_table


def in_parts(spark, tables_dir, name, folder, parts=3):
    """The table as so many files, each of which becomes a micro-batch."""
    frame = read_table(spark, tables_dir, name)
    for part in range(parts):
        frame.where(F.pmod(F.hash("topic_partition", "record_offset"), F.lit(parts)) == part).coalesce(1).write.mode(
            "append").parquet(f"{folder}/{name}.parquet")


def last(pattern):
    return max((p for p in glob.glob(pattern) if os.path.basename(p).isdigit()), key=lambda p: int(os.path.basename(p)))


def forget(path):
    """Remove a log entry and its checksum, as if the job had stopped before writing it."""
    os.remove(path)
    checksum = os.path.join(os.path.dirname(path), f".{os.path.basename(path)}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)


def test_kafka_columns_and_positions(spark):
    row = ("t", 3, 41, b"k", b"v", None)
    source = spark.createDataFrame([row], "topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp")
    records = kafka.from_kafka(source)
    assert records.columns == schemas.RAW_RECORDS.fieldNames() and tuple(records.first()) == row
    sent = kafka.to_kafka(records, F.upper("topic"), F.lit("é"), F.col("record_value"))
    assert sent.dtypes == [("topic", "string"), ("key", "binary"), ("value", "binary")]
    assert tuple(sent.first()) == ("T", "é".encode(), b"v")
    positions = spark.createDataFrame([("t", 1, 8), ("other", 0, 5)], "topic string, topic_partition int, next_offset bigint")
    assert json.loads(kafka.starting_offsets({"t": 2, "u": 1}, positions)) == {"t": {"0": -2, "1": 8}, "u": {"0": -2}}
