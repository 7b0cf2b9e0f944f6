"""Shards are whole, contiguous, gapless and near equal in bytes."""

import zlib
from itertools import groupby

from pyspark.sql import functions as F

from eventide.llm import shards


def test_plan(spark):
    rows = [(None if i % 50 == 0 else i // 2, 8 + (i * 7919) % 500, "own") for i in range(2000)]
    frame = spark.createDataFrame(rows, "id long, size long, shard string")
    plan = shards.plan_shards(frame.repartition(7), ["id"], shards=9).collect()
    assert sorted((r.id or -1, r.size) for r in plan) == sorted((i or -1, s) for i, s, _ in rows)
    plan.sort(key=lambda r: (r.shard, r.slot))
    ids = [-1 if r.id is None else r.id for r in plan]
    assert ids == sorted(ids)
    mean = sum(s for _, s, _ in rows) / 9
    for _, group in groupby(plan, key=lambda r: r.shard):
        group = list(group)
        assert [r.slot for r in group] == list(range(len(group)))
        assert abs(sum(r.size for r in group) - mean) <= 508
    assert shards.plan_shards(frame.limit(0), ["id"]).count() == 0


def test_documents(spark, tables_odd, tmp_path):
    plan = shards.document_shards(spark, tables_odd).cache()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables_odd}/documents.parquet").collect()}
    rows = plan.collect()
    assert len(rows) == len(texts) and {r.shard for r in rows} == set(range(24))
    for r in rows:
        raw = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(raw) + 8, zlib.crc32(raw))
    documents = spark.read.parquet(f"{tables_odd}/documents.parquet")
    shards.write_shards(documents, plan, "doc_id", f"{tmp_path}/out")
    written = spark.read.parquet(f"{tmp_path}/out").groupBy("shard").agg(F.count("*").alias("n"))
    assert {r.shard: r.n for r in written.collect()} == {
        r.shard: r["count"] for r in plan.groupBy("shard").count().collect()}


def test_other_columns_stay(spark):
    frame = spark.createDataFrame([(i, 1, i, i, i) for i in range(9)], "id int, size int, part int, row int, place int")
    rows = shards.plan_shards(frame, ["id"], shards=3).collect()
    assert sorted(tuple(r)[:5] for r in rows) == [(i, 1, i, i, i) for i in range(9)] and {r.shard for r in rows} == {0, 1, 2}
