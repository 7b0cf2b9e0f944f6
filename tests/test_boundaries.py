"""Both sides of every threshold, on small made-up feeds."""

import pytest
from builders import BASE_MS, events, readings, sites, ticks, weather

from eventide.operators import correlate, market, rules, sensors, users
from eventide.sources.feeds import distinct_records, finite_sensor_readings, valid_ticks, with_event_time

MIN = 60_000


def _prices(spark, prices, **kw):
    return valid_ticks(ticks(spark, [{"price": p, **kw} for p in prices]))


def test_rejected_prices(spark):
    df = ticks(spark, [{"price": p} for p in [0.0, -0.0, float("nan"), None, float("inf"), -3.0, 1.0]])
    reasons = [r.reason for r in rules.rejected_ticks(df).orderBy("record_offset").collect()]
    assert reasons == ["non_positive", "non_positive", "not_finite", "missing_price", "not_finite",
                       "non_positive"]


def test_rule_thresholds_are_strict(spark):
    t = valid_ticks(ticks(spark, [{"volume": 100_000}, {"volume": 100_001},
                                  {"price": 100.0, "bid": 99.5, "ask": 100.5},
                                  {"price": 100.0, "bid": 99.0, "ask": 101.0000001},
                                  {"price": 150.0, "bid": 151.0, "ask": 149.0}]))
    assert [r.record_offset for r in rules.high_volume_trades(t).collect()] == [1]
    assert [r.record_offset for r in rules.wide_spreads(t).collect()] == [3]
    w = weather(spark, [{"temperature": 50.0}, {"temperature": 50.1}, {"temperature": -20.0},
                        {"temperature": -20.1}, {"temperature": float("nan")},
                        {"wind_speed": 50.0}, {"wind_speed": 50.5}, {"wind_speed": float("nan")}])
    assert sorted(r.record_offset for r in rules.extreme_weather(w).collect()) == [1, 3]
    assert [r.record_offset for r in rules.high_wind(w).collect()] == [6]
    s = readings(spark, [{"value": 50.0}, {"value": 50.5}, {"value": -5.0}, {"value": -999.0},
                         {"value": 60.0, "sensor_type": "Temperature"}, {"value": float("nan")},
                         {"battery_level": 10}, {"battery_level": 9}, {"battery_level": -1},
                         {"battery_level": None}])
    assert sorted(r.record_offset for r in rules.sensor_temperature_alerts(s).collect()) == [1, 3]
    assert sorted(r.record_offset for r in rules.low_battery(s).collect()) == [7, 8]


def test_lag_limits(spark):
    e = events(spark, [{"lag": 500}, {"lag": 501}, {"lag": -50}])
    got = rules.lag_alerts({"user_events": e})
    assert [(r.record_offset, r.lag_ms) for r in got.collect()] == [(1, 501)]


def test_maintenance_examples(spark):
    s = readings(spark, [{"battery_level": 19, "lag": 400_000}, {"battery_level": 20, "lag": 300_000},
                         {"battery_level": 20, "lag": 300_001}, {"battery_level": None, "lag": 10}])
    got = {r.record_offset: r.maintenance_type
           for r in sensors.maintenance(distinct_records(s)).collect()}
    assert got == {0: "LOW_BATTERY", 2: "OFFLINE"}


def test_search_symbols_by_list_order(spark):
    e = events(spark, [{"event_type": "SEARCH", "page": p}
                       for p in ["/search?q=tsla vs aapl", "metadata", None, "/page/7", "nflx"]]
               + [{"event_type": "search", "page": "AAPL"}])
    got = [r.symbol for r in correlate.tagged_searches(with_event_time(e)).orderBy("record_offset").collect()]
    assert got == ["AAPL", "META", None, None, "NFLX"]


def test_moving_average_alert_is_strict(spark):
    assert market.moving_average_alerts(_prices(spark, [100.0, 110.0])).count() == 0
    rows = market.moving_average_alerts(_prices(spark, [100.0, 112.0])).collect()
    # The second tick alerts in each of the five windows that hold both ticks.
    assert len(rows) == 5
    assert all(abs(r.change_percent - 6.0) < 1e-9 for r in rows)


def test_volume_surge_needs_four_ticks(spark):
    assert market.volume_surges(valid_ticks(ticks(spark, [{"volume": v} for v in [1, 1, 1000]]))).count() == 0
    got = market.volume_surges(valid_ticks(ticks(spark, [{"volume": v} for v in [1, 1, 1, 1000]]))).collect()
    assert [r.record_offset for r in got] == [3]


def _z_scores(spark, values):
    df = finite_sensor_readings(readings(spark, [{"value": v} for v in values]))
    return sensors.anomalies(df, threshold=-1.0)


def test_anomaly_examples(spark):
    last = [r for r in _z_scores(spark, [10.0] * 7 + [100.0]).collect() if r.record_offset == 7]
    assert all(abs(r.z_score - 2.4748737341529163) < 1e-9 for r in last)
    assert sensors.anomalies(finite_sensor_readings(
        readings(spark, [{"value": v} for v in [10.0] * 7 + [100.0]]))).count() == 0
    alerts = sensors.anomalies(finite_sensor_readings(
        readings(spark, [{"value": v} for v in [10.0] * 8 + [100.0]]))).collect()
    assert alerts and all(abs(r.z_score - 2.6666666666666665) < 1e-9 for r in alerts)
    flat = _z_scores(spark, [5.0] * 4).collect()
    assert all(r.z_score == 0.0 for r in flat)


def test_volatility_returns_to_zero(spark):
    prices = [1.0, 2.0] + [2.0] * 25
    scores = market.volatility_scores(_prices(spark, prices), chunk_ms=5_000).orderBy("record_offset")
    values = [r.volatility_score for r in scores.collect()]
    assert values[0] == 0.0
    assert values[1] == pytest.approx(1.0)
    assert values[19] > 0 and values[20] == 0.0


def test_overview_zero_volume_and_short_lists(spark):
    t = valid_ticks(ticks(spark, [{"symbol": "B", "volume": 0}, {"symbol": "A", "volume": 0}]))
    row = market.overview(t).collect()[0]
    assert row.average_price is None
    assert row.top_gainers == ["B", "A"] and row.top_losers == ["B", "A"]


def _sessions(spark, times, types=None):
    rows = [{"timestamp": BASE_MS + t, "event_type": (types or {}).get(i, "PAGE_VIEW")}
            for i, t in enumerate(times)]
    return users.sessions(with_event_time(distinct_records(events(spark, rows))), chunk_ms=10 * MIN)


def test_session_gap(spark):
    assert _sessions(spark, [0, 1_800_000]).count() == 1
    assert _sessions(spark, [0, 1_800_001]).count() == 2
    # A late event between two runs joins them into one session.
    bridged = _sessions(spark, [0, 40 * MIN, 20 * MIN]).collect()
    assert len(bridged) == 1 and bridged[0].total_events == 3 and bridged[0].duration_minutes == 40


def test_journey_needs_purchase_or_six_events(spark):
    assert users.journeys(_sessions(spark, [i * 1000 for i in range(5)])).count() == 0
    assert users.journeys(_sessions(spark, [i * 1000 for i in range(6)])).count() == 1
    assert users.journeys(_sessions(spark, [0], {0: "PURCHASE"})).count() == 1


def test_segments(spark):
    rows = []
    for user, n in [("u3", 3), ("u4", 4), ("u10", 10), ("u11", 11)]:
        rows += [{"user_id": user, "timestamp": BASE_MS + i * 1000} for i in range(n)]
    got = {r.user_id: r.segment for r in users.segments(with_event_time(events(spark, rows))).collect()}
    assert got == {"u3": "LOW_ENGAGEMENT", "u4": "MEDIUM_ENGAGEMENT", "u10": "MEDIUM_ENGAGEMENT",
                   "u11": "HIGH_ENGAGEMENT"}
    many = [{"user_id": "u", "event_type": t, "timestamp": BASE_MS + i}
            for i, t in enumerate(["PURCHASE", "CLICK", "SEARCH", "LOGIN", "LOGOUT"] * 34 + ["CLICK"])]
    row = users.segments(with_event_time(events(spark, many))).collect()[0]
    assert (row.segment, row.activity_score, row.engagement_level) == ("CUSTOMER", 10.0, "HIGH")


def test_funnel_time_to_last_purchase(spark):
    e = events(spark, [{"event_type": "ADD_TO_CART", "timestamp": BASE_MS},
                       {"event_type": "PURCHASE", "timestamp": BASE_MS + 2 * MIN},
                       {"event_type": "PURCHASE", "timestamp": BASE_MS + 5 * MIN + 59_999},
                       {"event_type": "CLICK", "timestamp": BASE_MS + 6 * MIN}])
    row = users.funnels(with_event_time(e)).collect()[0]
    assert row.touchpoints == 3 and row.time_to_convert == 5
    assert row.funnel_steps == ["ADD_TO_CART", "PURCHASE", "PURCHASE"]


def test_interval_join_bounds(spark):
    t = valid_ticks(ticks(spark, [{"timestamp": BASE_MS}]))
    s = correlate.tagged_searches(with_event_time(events(spark, [
        {"event_type": "SEARCH", "page": "aapl", "timestamp": BASE_MS + 120_000},
        {"event_type": "SEARCH", "page": "aapl", "timestamp": BASE_MS - 120_000},
        {"event_type": "SEARCH", "page": "aapl", "timestamp": BASE_MS + 120_001}])))
    got = sorted(r.time_lag for r in correlate.stock_interest(t, s).collect())
    assert got == [120_000, 120_000]
    r = with_event_time(readings(spark, [{"value": 40.0, "timestamp": BASE_MS}]))
    w = with_event_time(weather(spark, [{"temperature": 20.0, "timestamp": BASE_MS + 120_000},
                                        {"temperature": 20.0, "timestamp": BASE_MS + 120_001},
                                        {"temperature": 35.0, "timestamp": BASE_MS}]))
    pairs = correlate.sensor_weather(r, w, sites(spark, [("site_a", "station_1")])).collect()
    assert [p.weather_offset for p in pairs] == [0]


def test_maintenance_with_wall_clock(spark):
    from pyspark.sql import functions as F

    s = readings(spark, [{"battery_level": 80, "lag": 10}])
    # A reading from 2024 is long stale against the wall clock, fresh against its ingest time.
    assert sensors.maintenance(distinct_records(s)).count() == 0
    row = sensors.maintenance(distinct_records(s), now=F.current_timestamp()).collect()[0]
    assert row.maintenance_type == "OFFLINE"


def test_a_quote_that_is_no_number_is_no_wide_spread(spark):
    frame = valid_ticks(ticks(spark, [{"bid": 1.0, "ask": float("nan")}, {"bid": float("nan"), "ask": 2.0}, {"bid": 90.0, "ask": 110.0}]))
    assert [r.record_offset for r in rules.wide_spreads(frame).collect()] == [2]
    assert [r.record_offset for r in frame.filter(rules.wide_spread_condition()).collect()] == [2]
