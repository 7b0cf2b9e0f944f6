"""Volatility alerts by chunk: equal to the batch alerts for any chunk length, division into batches, stop or crash."""

import pytest
from conftest import spark_rows
from pyspark.sql import functions as F
from test_topic_consumer import forget, last

from eventide.plans import batch
from eventide.sources.feeds import read_table
from eventide.streaming import volatility

HOUR = 3_600_000


def arriving(spark, tables_dir, folder, parts=4, one_symbol=False):
    """Ticks in files that overlap in event time by up to an hour."""
    ticks = read_table(spark, tables_dir, "stock_ticks").withColumn(
        "at", F.col("timestamp") + F.pmod(F.hash("topic_partition", "record_offset"), F.lit(HOUR)))
    if one_symbol:
        ticks = ticks.withColumn("symbol", F.lit("AAPL"))
    cuts = [float("-inf"), *ticks.approxQuantile("at", [n / parts for n in range(1, parts)], 0.0), float("inf")]
    for low, high in zip(cuts, cuts[1:]):
        ticks.where((F.col("at") >= low) & (F.col("at") < high)).drop("at").coalesce(1).write.mode("append").parquet(
            f"{folder}/stock_ticks.parquet")
    return str(folder)


@pytest.mark.parametrize("one_symbol, chunk_ms", [(False, 60_000), (True, 7 * HOUR)])
def test_equals_the_batch_alerts(spark, tables_odd, tmp_path, one_symbol, chunk_ms):
    tables, folder = arriving(spark, tables_odd, tmp_path / "tables", one_symbol=one_symbol), str(tmp_path / "job")
    run = lambda: spark_rows(volatility.stream_volatility_alerts_by_chunk(spark, tables, folder, HOUR, chunk_ms, 1))
    expected = spark_rows(batch.volatility_alerts(spark, tables))
    assert expected and run() == expected
    assert volatility.late_ticks(spark, folder).agg(F.sum("late_ticks")).first()[0] == 0
    assert 0 < volatility.alerts(spark, folder).count() <= len(expected)
    # The last batch is taken in again, as after a stop before its commit.
    forget(last(f"{folder}/checkpoint/commits/*"))
    assert run() == expected


def test_late_ticks_are_counted(spark, tables_small, tmp_path):
    tables, folder = arriving(spark, tables_small, tmp_path / "tables"), str(tmp_path / "job")
    volatility.stream_volatility_alerts_by_chunk(spark, tables, folder, delay_ms=0, max_files_per_trigger=1)
    newest, late = None, 0
    for path in sorted((tmp_path / "tables" / "stock_ticks.parquet").glob("*.parquet"), key=lambda p: p.stat().st_mtime_ns):
        times = [r.timestamp for r in spark.read.parquet(str(path)).where("price > 0 AND price < double('infinity')").collect()]
        late += sum(newest is not None and t < newest for t in times)
        newest = max([*times, newest or 0])
    assert late > 0 and volatility.late_ticks(spark, folder).agg(F.sum("late_ticks")).first()[0] == late
