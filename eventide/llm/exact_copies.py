"""Exact copies: groups of documents whose texts are equal byte for byte.

Texts are grouped by a 128-bit hash and, within it, by their bytes, so Spark sums
up the copies of a text in each partition before it sends the text once. That
grouping also shows whether different texts share a hash. If any do, all are hashed
again in another way, so a hash that is left stands for one text and documents find
their group by it alone. Everything is DataFrame expressions.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.frames import cut_lineage, fresh

#: So many of the largest groups are broadcast. The others hold a thousandth of the rows each at most.
LARGEST_GROUPS = 1000


def content_hash(text: Column, attempt: int) -> Column:
    """128 bits of a text; later attempts tell apart texts made to collide in earlier ones."""
    return F.md5(F.concat(F.lit(f"{attempt} " * attempt), text))


def _groups(documents: DataFrame, text: Column, key: str, largest: bool,
            content: Callable[[Column, int], Column]) -> tuple[DataFrame, Callable[[Column], Column]]:
    """Hash, kept key and size of each text that several rows share, and the hash function that fits."""
    for attempt in itertools.count():
        exact = documents.groupBy(content(text, attempt).alias("hash"), text.alias("bytes")).agg(
            (F.max if largest else F.min)(key).alias("keep"), F.count("*").alias("size"))
        groups = cut_lineage(exact.groupBy("hash").agg(
            F.count("*").alias("texts"), F.min("keep").alias("keep"), F.sum("size").alias("size")).where("size > 1"))
        if groups.where("texts > 1").isEmpty():
            return groups.drop("texts"), lambda value: content(value, attempt)


def group_copies(documents: DataFrame, text: str = "text", key: str = "doc_id", copies: str = "copies",
                 largest: bool = False, content: Callable[[Column, int], Column] = content_hash) -> DataFrame:
    """Every document with its group in the struct ``copies``: key to ``keep``, ``size`` and whether it is ``kept``.

    Kept is the row with the smallest key, or the largest one if ``largest``. A null
    text equals an empty one; nothing else about a text is changed. A null key is kept
    only if its group has no other, and rows that repeat both text and key are kept or
    dropped together. A column named like ``copies`` is replaced, others pass through.
    """
    hashed, known, spread = (fresh(documents, stem) for stem in ("hash_", "known_", "spread_"))
    groups, content_of = _groups(documents, F.coalesce(F.col(text), F.lit("")), key, largest, content)
    group = groups.select(F.col("hash"), F.struct("keep", "size").alias("group"))
    large = groups.orderBy(F.desc("size"), "hash").limit(LARGEST_GROUPS).select(
        F.col("hash").alias(hashed), F.struct("keep", "size").alias(known))
    rows = documents.withColumn(hashed, content_of(F.coalesce(F.col(text), F.lit("")))).join(F.broadcast(large), hashed, "left")
    # Rows of a large group need no second look, so they are spread over all tasks of the join.
    looked_up = rows.withColumn(spread, F.when(F.col(known).isNull(), F.col(hashed)).otherwise(
        F.concat(F.lit("row "), F.monotonically_increasing_id()))).join(
        group.select(F.col("hash").alias(spread), F.col("group").alias(f"{known}2")), spread, "left")
    own = F.struct(F.col(key).alias("keep"), F.lit(1).cast("long").alias("size"))
    found = F.coalesce(known, f"{known}2", own)
    return looked_up.withColumn(copies, F.struct(
        found.keep.alias("keep"), found.size.alias("size"), F.col(key).eqNullSafe(found.keep).alias("kept"))).drop(
        hashed, known, f"{known}2", spread)


def remove_copies(documents: DataFrame, text: str = "text", key: str = "doc_id", largest: bool = False) -> DataFrame:
    """One document of each text, chosen as in ``group_copies``."""
    copies = fresh(documents, "copies")
    return group_copies(documents, text, key, copies, largest).where(F.col(copies).kept).drop(copies)


def copy_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of equal texts, of which the newest (largest id) stays."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id", "text", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))
    return group_copies(documents, largest=True).select(
        "doc_id", F.col("copies.keep").alias("keep_id"), F.col("copies.size").alias("group_size"), "copies.kept", "text_sha256")
