"""Contiguous shards of near-equal bytes.

Rows are put in order over partitions. The sizes of whole partitions, summed up
in order, tell where each partition starts in the running total of all bytes, so
every partition can place its own rows; cutting that total at equal steps gives
the shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.frames import cut_lineage

SHARDS = 24
ROW_BYTES = 8


def row_size(text: str) -> Column:
    """UTF-8 bytes of the text, none for null, and a fixed share for the rest of the row."""
    return F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long") + ROW_BYTES


def plan_shards(rows: DataFrame, order: list[str], size: str = "size", shards: int = SHARDS) -> DataFrame:
    """Every row with its ``shard`` and its ``slot``, gapless from 0 within the shard.

    ``order`` sets the order that shards follow, nulls first; rows equal in it may
    stand in any order among themselves, and repeated rows get slots of their own.
    A row goes to the shard that its middle byte falls in, so shards differ from
    the mean by one row's size at most, and a row above that size can leave a
    neighbouring shard empty. ``rows`` should be narrow: keys and sizes, not texts.
    """
    own = [c for c in rows.columns if c not in ("shard", "slot")]
    key = [F.col(c) for c in order]
    # The rows travel as one column, so that none of their names can clash with those used here.
    placed = cut_lineage(rows.repartitionByRange(*key, size).sortWithinPartitions(*key, size).select(
        F.struct(*own).alias("row"), F.col(size).alias("bytes"), F.monotonically_increasing_id().alias("place")))
    # The id holds the partition in its upper bits and the row's place in its lower 33.
    placed = placed.withColumn("part", F.shiftright("place", 33))
    parts = placed.groupBy("part").agg(F.sum("bytes").alias("bytes"), F.count("*").alias("rows"))
    # One row for each partition.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("bytes", "rows")))
    total = parts.agg(F.sum("bytes")).scalar()
    within = Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    ranked = placed.join(F.broadcast(starts), "part").select(
        "row", "bytes", (F.col("rows_before") + F.col("place").bitwiseAND((1 << 33) - 1)).alias("rank"),
        (F.col("bytes_before") + F.sum("bytes").over(within)).alias("through"), total.alias("total"))
    middle = (2 * F.col("through") - F.col("bytes")).cast("decimal(38,0)")
    cut = ranked.withColumn("shard", F.least(
        F.lit(shards - 1), F.floor(middle * shards / (2 * F.greatest(F.col("total"), F.lit(1)))).cast("int")))
    # One row for each shard.
    first = cut.groupBy("shard").agg(F.min("rank").alias("first"))
    return cut.join(F.broadcast(first), "shard").select("row.*", "shard", (F.col("rank") - F.col("first")).alias("slot"))


def write_shards(documents: DataFrame, plan: DataFrame, key: str, path: str) -> None:
    """Write the documents as one folder per shard, each in slot order. ``key`` names documents uniquely."""
    documents.drop("shard", "slot").join(plan.select(key, "shard", "slot"), key).repartitionByRange(
        "shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's size, checksum, shard and slot, for shards of near-equal bytes in order of id."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    rows = documents.select("doc_id", row_size("text").alias("size"),
                            F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return plan_shards(rows, ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
