import os
from datetime import datetime, timezone

from eventide import schemas
from eventide.sources import landing


def _tick(offset, price, symbol="AAPL", ts=1_709_510_400_000):
    ingest = datetime.fromtimestamp(ts / 1000 + 0.2, tz=timezone.utc)
    return (symbol, price, 100, ts + offset, "NSD", None, None, 1, symbol,
            schemas.STOCK_TOPIC, 0, offset, ingest)


def _write(spark, folder, rows):
    spark.createDataFrame(rows, schemas.STOCK_TICKS).coalesce(1).write.mode("append").parquet(
        os.path.join(folder, "stock_ticks.parquet"))


def _landed(spark, path):
    return sorted((r.topic_partition, r.record_offset) for r in spark.read.parquet(path).collect())


def test_land_dedupes_quarantines_and_resumes(spark, tmp_path):
    tables = str(tmp_path / "tables")
    target = str(tmp_path / "landed")
    first = [_tick(0, 10.0), _tick(0, 10.0), _tick(1, 0.0), _tick(2, float("nan")), _tick(3, None),
             _tick(4, -0.0), _tick(5, 11.0)]
    _write(spark, tables, first)
    landed_path, quarantine_path = landing.land_feed(spark, tables, "stock_ticks", target_dir=target)
    assert _landed(spark, landed_path) == [(0, 0), (0, 5)]
    reasons = {r.record_offset: r.reason for r in spark.read.parquet(quarantine_path).collect()}
    assert reasons == {1: "non_positive", 2: "not_finite", 3: "missing_price", 4: "non_positive"}

    # More input arrives, with a redelivered copy of a record already landed.
    _write(spark, tables, [_tick(5, 11.0), _tick(6, 12.0)])
    landing.land_feed(spark, tables, "stock_ticks", target_dir=target)
    assert _landed(spark, landed_path) == [(0, 0), (0, 5), (0, 6)]

    # A rerun from a fresh checkpoint over the same input adds nothing.
    landing.land_feed(spark, tables, "stock_ticks", target_dir=target,
                      checkpoint_dir=str(tmp_path / "fresh_checkpoint"))
    assert _landed(spark, landed_path) == [(0, 0), (0, 5), (0, 6)]
    row = [r for r in spark.read.parquet(landed_path).collect() if r.record_offset == 6][0]
    assert row.event_time.timestamp() * 1000 == 1_709_510_400_006


def test_landed_columns_for_every_feed(spark, tables_odd):
    for feed, cols in landing.LANDED_COLUMNS.items():
        df = spark.read.parquet(landing.land_feed(spark, tables_odd, feed)[0])
        assert df.columns == cols
        assert df.count() == df.dropDuplicates(["topic", "topic_partition", "record_offset"]).count()


def test_nothing_is_compared_with_an_empty_table(spark, tmp_path):
    ticks, path = spark.createDataFrame([_tick(0, 10.0)], schemas.STOCK_TICKS), str(tmp_path / "table")
    landing.ensure_table(spark, ticks, path)
    known = spark.read.schema(ticks.schema).parquet(path)
    assert "Join" not in landing.without_known(ticks, known)._jdf.queryExecution().toString()
    ticks.write.mode("append").parquet(path)
    assert landing.without_known(ticks, spark.read.schema(ticks.schema).parquet(path)).isEmpty()
