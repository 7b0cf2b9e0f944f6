"""A keyed table kept current from an update-mode stream.

Each micro-batch appends its changed rows with the number of the batch; readers
take the latest row of each key. Nothing that was written before is changed, so
a failure at any point leaves the table as it was, and a replayed batch, whose
rows carry the same number, adds nothing that readers see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.streaming.jobs import StreamRun

BATCH = "batch_number"


def merge_batch(batch: DataFrame, table: str, keys: list[str], number: int) -> None:
    """Add a batch's rows to ``table`` as the latest of their keys."""
    batch.dropDuplicates(keys).withColumn(BATCH, F.lit(number).cast("long")).write.mode("append").parquet(table)


def upsert_stream(df: DataFrame, table: str, checkpoint: str, keys: list[str],
                  available_now: bool = True) -> StreamRun:
    """Keep ``table`` equal to the latest row per key of update-mode stream ``df``."""
    writer = (df.writeStream.outputMode("update")
              .foreachBatch(lambda batch, number: merge_batch(batch, table, keys, number))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return StreamRun(writer.start(), table, checkpoint)


def latest_rows(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The latest row of each key, from rows that batches added."""
    values = [c for c in rows.columns if c != BATCH]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH).alias("latest")).select("latest.*")


def read_upserted(spark: SparkSession, table: str, keys: list[str]) -> DataFrame:
    """The latest row of each key in ``table``."""
    return latest_rows(spark.read.parquet(table), keys)
