"""Physical plan checks: the batch analytics stay on the JVM, never pair rows in a
nested loop, never put a whole table in one window partition, and push filters
and column pruning into the Parquet scan."""

import re

import pytest

from eventide.plans import batch
from eventide.streaming import jobs

BATCH = [n for n in dir(batch) if not n.startswith("_") and callable(getattr(batch, n))
         and n not in {"read_table", "valid_ticks", "with_event_time", "distinct_records", "feed_tables",
                       "finite_sensor_readings", "valid_tick_rows", "distinct_events",
                       "distinct_readings", "distinct_weather", "sustained_alerts"}
         and getattr(getattr(batch, n), "__module__", "") == batch.__name__]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH)
def test_plan_shape(spark, tables_small, name):
    plan = _plan(getattr(batch, name)(spark, tables_small))
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    for line in plan.splitlines():
        if re.match(r"^\W*Window \[", line):
            assert "], [], [" not in line, f"unpartitioned window in {name}: {line}"


def test_filters_and_columns_reach_the_scan(spark, tables_small):
    plan = _plan(batch.high_volume_trades(spark, tables_small))
    assert "PushedFilters: [IsNotNull(price)" in plan or "GreaterThan(price" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "exchange" not in scan and "market_cap" not in scan


@pytest.mark.parametrize("name, condition", [
    ("validate_ticks", "price"), ("high_volume_trades", "volume"), ("wide_spreads", "ask"),
    ("extreme_weather", "temperature"), ("high_wind", "wind_speed"), ("sensor_temperature_alerts", "value"),
    ("low_battery", "battery_level"), ("purchase_events", "PURCHASE"), ("login_events", "LOGIN"),
    ("conversion_events", "SIGNUP"), ("lag_alerts", "ingest_time"), ("search_symbols", "SEARCH"),
    ("stock_interest", "SEARCH"), ("sensor_weather", "temperature"), ("conversion_funnel", "SIGNUP")])
def test_rules_filter_before_the_shuffle(spark, tables_small, name, condition):
    """The rule's own condition stands in a filter between a scan and the first exchange above it."""
    below = [part.split("FileScan")[0] for part in _plan(getattr(batch, name)(spark, tables_small)).split("Exchange ")]
    assert any(condition in line for part in below[1:] for line in part.splitlines() if "Filter " in line)


def test_streaming_interest_join_meets_in_time_buckets(spark, tables_small):
    """A tick is compared with the searches around its time, not with all of its symbol."""
    pairs = jobs.stock_interest_stream(batch.valid_tick_rows(spark, tables_small), batch.distinct_events(spark, tables_small))
    joins = [line for line in _plan(pairs).splitlines() if "Join [" in line]
    assert joins and all("_bucket" in line for line in joins)


def test_streaming_weather_join_meets_in_time_buckets(spark, tables_small):
    """A reading is compared with the weather around its time, not with all of its station."""
    pairs = jobs.sensor_weather_stream(batch.distinct_readings(spark, tables_small), batch.distinct_weather(spark, tables_small),
                                       batch.read_table(spark, tables_small, "site_stations"))
    assert any("Join [" in line and "_bucket" in line and "station_id" in line for line in _plan(pairs).splitlines())


def test_search_term_conversions_number_events_once(spark, tables_small):
    """Terms, users and purchases come from one numbering of the events, which is what is shuffled most."""
    plan = _plan(batch.search_term_conversions(spark, tables_small))
    assert plan.count("FileScan") <= 4
