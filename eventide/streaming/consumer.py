"""The feed consumer as a checkpointed stream: validation, threshold rules and counts.

Each feed is read as a stream. Every micro-batch keeps the records whose name
no earlier batch processed (a redelivery in a later batch is skipped), writes
one row per record and rule that fires, and appends the accepted and failed
counts per topic. Spark commits the batch's offsets only after the batch has
been written, so a stop resumes from the first unprocessed file and a replayed
batch finds its records already processed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.columns import RECORD_NAME
from eventide.operators import health, rules
from eventide.session import job_folder
from eventide.sources import landing
from eventide.sources.feeds import read_table_stream


def _consume_batch(feed: str, root: str):
    names_path = os.path.join(root, "processed", feed)
    rules_path = os.path.join(root, "rules")
    counts_path = os.path.join(root, "counts")

    def consume(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        records = batch.dropDuplicates(RECORD_NAME)
        # Names processed by earlier batches only, so a replayed batch sees what it saw.
        seen = spark.read.parquet(names_path).filter(F.col("batch_id") < batch_id)
        new = landing.without_known(records, seen).persist()
        checks = rules.consumer_rule_checks({feed: new})
        checks.write.mode("overwrite").parquet(os.path.join(rules_path, f"feed={feed}",
                                                            f"batch_id={batch_id}"))
        (new.groupBy("topic").agg(
            F.count_if(~health.failure_condition(feed)).alias("accepted"),
            F.count_if(health.failure_condition(feed)).alias("failed"))
         .withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").parquet(os.path.join(counts_path, f"feed={feed}",
                                                       f"batch_id={batch_id}")))
        landing.merge_new_records(new.select(*RECORD_NAME, F.lit(batch_id).cast("bigint").alias("batch_id")),
                                  names_path)
        new.unpersist()

    return consume


def start_consumer(spark: SparkSession, tables_dir: str, folder: str | None = None,
                   available_now: bool = True, processing_time: str = "30 seconds") -> dict:
    """Start one consumer stream per feed; returns the queries and the output folder."""
    root = folder or job_folder(spark, "consumer")
    queries = {}
    for feed in health.FEEDS:
        source = read_table_stream(spark, tables_dir, feed)
        landing.ensure_table(spark, source.select(*RECORD_NAME, F.lit(0).cast("bigint").alias("batch_id")),
                             os.path.join(root, "processed", feed))
        writer = (source.writeStream.foreachBatch(_consume_batch(feed, root))
                  .option("checkpointLocation", os.path.join(root, "checkpoints", feed)))
        writer = (writer.trigger(availableNow=True) if available_now
                  else writer.trigger(processingTime=processing_time))
        queries[feed] = writer.start()
    return {"queries": queries, "folder": root}


def consume_available(spark: SparkSession, tables_dir: str, folder: str | None = None) -> str:
    """Consume what is available in every feed, then stop; returns the output folder."""
    started = start_consumer(spark, tables_dir, folder)
    for query in started["queries"].values():
        query.awaitTermination()
    return started["folder"]


def rule_rows(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, "rules")).drop("feed", "batch_id")


def counts(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted and failed records per topic over everything consumed so far."""
    return spark.read.parquet(os.path.join(folder, "counts")).groupBy("topic").agg(
        F.sum("accepted").alias("accepted"), F.sum("failed").alias("failed"))


def rule_checks_job(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Run the consumer over what the feeds hold and return each rule that fired per record.

    Accepted and failed counts are in ``counts`` of the same folder; given the
    ``folder`` of an earlier run, it resumes there.
    """
    return rule_rows(spark, consume_available(spark, tables_dir, folder))
