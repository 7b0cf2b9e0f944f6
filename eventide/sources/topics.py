"""Topics on a Kafka broker: the columns, options and positions that Spark's Kafka source and sink take.

They need the Kafka connector on the classpath. Without a broker, topics are Parquet
folders, which every job reads and writes in the same columns.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

KAFKA_RENAMES = {"partition": "topic_partition", "offset": "record_offset",
                 "key": "record_key", "value": "record_value", "timestamp": "record_time"}

#: What Kafka takes for the earliest record of a partition.
EARLIEST = -2


def from_kafka(records: DataFrame) -> DataFrame:
    """Records of the Kafka source in the columns of raw records."""
    return records.select("topic", *(F.col(name).alias(own) for name, own in KAFKA_RENAMES.items()))


def to_kafka(records: DataFrame, topic: Column, key: Column, value: Column) -> DataFrame:
    """Rows in the columns that the Kafka sink writes: each goes to the topic it names."""
    return records.select(topic.alias("topic"), key.cast("binary").alias("key"), value.cast("binary").alias("value"))


def starting_offsets(partitions: dict[str, int], positions: DataFrame | None = None) -> str:
    """The ``startingOffsets`` option for topics with so many partitions each.

    ``positions`` has ``topic``, ``topic_partition`` and ``next_offset``, as the topic
    consumer reports them: one row for each partition. Others start at their first record.
    """
    offsets = {topic: dict.fromkeys(map(str, range(count)), EARLIEST) for topic, count in partitions.items()}
    for row in positions.collect() if positions else []:
        if row.topic in offsets:
            offsets[row.topic][str(row.topic_partition)] = row.next_offset
    return json.dumps(offsets)


def read_topics(spark: SparkSession, partitions: dict[str, int], kafka: dict[str, str],
                positions: DataFrame | None = None) -> DataFrame:
    """Raw records of the topics as a stream, from ``positions`` or else from the earliest.

    A stream with a checkpoint goes on from there and doesn't look at ``positions``; these
    serve when the checkpoint is lost or the topics are read by a new job.
    """
    return from_kafka(spark.readStream.format("kafka").options(**kafka).option("subscribe", ",".join(partitions)).option(
        "startingOffsets", starting_offsets(partitions, positions)).load())


def kafka_writer(records: DataFrame, kafka: dict[str, str]) -> DataStreamWriter:
    """A writer of ``to_kafka`` rows. Kafka may get a batch again after a failure, so its readers must allow for copies."""
    return records.writeStream.format("kafka").options(**kafka)
