"""The running and chunked operators against plain Python folds of their definitions,
on random inputs (random times, so rows cross window and chunk boundaries)."""

import statistics

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from builders import BASE_MS, events, readings, ticks

from eventide.operators import market, sensors, users
from eventide.sources.feeds import distinct_records, valid_ticks, with_event_time

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

tick_rows = st.lists(
    st.tuples(st.integers(0, 600_000), st.sampled_from(["A", "B"]),
              st.floats(1.0, 200.0, allow_nan=False), st.integers(0, 5000)),
    min_size=1, max_size=60)


def _frame(spark, rows):
    return valid_ticks(ticks(spark, [
        {"timestamp": BASE_MS + t, "symbol": s, "price": round(p, 2), "volume": v, "offset": i}
        for i, (t, s, p, v) in enumerate(rows)]))


def _ordered(rows):
    return sorted(((BASE_MS + t, i, s, round(p, 2), v) for i, (t, s, p, v) in enumerate(rows)))


@SETTINGS
@given(rows=tick_rows)
def test_volatility_matches_fold(spark, rows):
    expected = {}
    history = {}
    for ts, off, sym, price, _ in _ordered(rows):
        recent = (history.get(sym, []) + [price])[-20:]
        history[sym] = recent
        returns = [abs(b - a) / a for a, b in zip(recent, recent[1:])]
        expected[off] = sum(returns) / len(returns) if returns else 0.0
    got = {r.record_offset: r.volatility_score
           for r in market.volatility_scores(_frame(spark, rows), chunk_ms=45_000).collect()}
    assert got.keys() == expected.keys()
    assert all(abs(got[k] - expected[k]) < 1e-9 for k in got)


@SETTINGS
@given(rows=tick_rows, block_ms=st.sampled_from([500, 60_000]))
def test_moving_average_alerts_match_fold(spark, rows, block_ms):
    expected = set()
    state = {}
    for ts, off, sym, price, _ in _ordered(rows):
        last = ts // 60_000 * 60_000
        for start in range(last - 4 * 60_000, last + 1, 60_000):
            n, total = state.get((sym, start), (0, 0.0))
            if n:
                prev, cur = total / n, (total + price) / (n + 1)
                if abs(cur - prev) / prev > 0.05:
                    expected.add((sym, start, off))
            state[(sym, start)] = (n + 1, total + price)
    got = {(r.symbol, int(r.window_start.timestamp() * 1000), r.record_offset)
           for r in market.moving_average_alerts(_frame(spark, rows), block_ms=block_ms).collect()}
    assert got == expected


@SETTINGS
@given(rows=tick_rows, block_ms=st.sampled_from([500, 60_000]))
def test_volume_surges_match_fold(spark, rows, block_ms):
    expected = set()
    state = {}
    for ts, off, sym, _, volume in _ordered(rows):
        key = (sym, ts // 60_000)
        n, total = state.get(key, (0, 0.0))
        n, total = n + 1, total + volume
        state[key] = (n, total)
        if volume > 3 * (total / n):
            expected.add(off)
    got = {r.record_offset for r in market.volume_surges(_frame(spark, rows), block_ms=block_ms).collect()}
    assert got == expected


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(0, 900_000), st.one_of(st.just(0.1), st.floats(-50.0, 50.0))), min_size=1, max_size=50),
       block_ms=st.sampled_from([5000, 60_000]))
def test_anomalies_match_fold(spark, rows, block_ms):
    """Also where readings stay the same, so that their deviation is 0 in any order of summing up."""
    state, expected, close = {}, set(), set()
    for ts, off, value in sorted((BASE_MS + t, i, round(v, 3)) for i, (t, v) in enumerate(rows)):
        for start in range(ts // 60_000 * 60_000 - 9 * 60_000, ts // 60_000 * 60_000 + 1, 60_000):
            values = state.setdefault(start, [])
            values.append(value)
            if len(set(values)) > 1:
                z = abs(value - statistics.mean(values)) / statistics.stdev(values)
                close |= {(start, off)} if abs(z - 2.5) < 1e-9 else set()
                expected |= {(start, off)} if z > 2.5 else set()
    found = sensors.anomalies(with_event_time(readings(spark, [
        {"timestamp": BASE_MS + t, "value": round(v, 3), "offset": i} for i, (t, v) in enumerate(rows)])), block_ms=block_ms)
    assert {(int(r.window_start.timestamp() * 1000), r.record_offset) for r in found.collect()} - close == expected - close


@SETTINGS
@given(times=st.lists(st.integers(0, 4 * 3_600_000), min_size=1, max_size=40),
       ids=st.lists(st.sampled_from(["s1", "s2"]), min_size=40, max_size=40))
def test_sessions_match_fold(spark, times, ids):
    rows = [{"timestamp": BASE_MS + t, "session_id": ids[i], "offset": i} for i, t in enumerate(times)]
    expected = set()
    for sid in {r["session_id"] for r in rows}:
        mine = sorted((r["timestamp"], r["offset"]) for r in rows if r["session_id"] == sid)
        start = prev = None
        count = 0
        for ts, _ in mine:
            if prev is None or ts - prev > 1_800_000:
                if start is not None:
                    expected.add((sid, start, prev, count))
                start, count = ts, 0
            prev = ts
            count += 1
        expected.add((sid, start, prev, count))
    got = users.sessions(with_event_time(distinct_records(events(spark, rows))), chunk_ms=1_200_000)
    got = {(r.session_id, int(r.session_start.timestamp() * 1000),
            int(r.session_end.timestamp() * 1000), r.total_events) for r in got.collect()}
    assert got == expected


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(0, 400_000), st.one_of(st.none(), st.integers(-5, 110))), min_size=1, max_size=40))
def test_battery_forecast_matches_fold(spark, rows):
    """One sensor with all readings, in chunks of a few readings each."""
    counted = []
    for ts, _, level in sorted((BASE_MS + t, i, level) for i, (t, level) in enumerate(rows) if level is not None and 0 <= level <= 100):
        counted = [] if counted and level - counted[-1][1] > 10 else counted
        counted.append((ts, level))
    found = sensors.battery_forecast(distinct_records(with_event_time(readings(spark, [
        {"timestamp": BASE_MS + t, "battery_level": level, "offset": i} for i, (t, level) in enumerate(rows)]))), chunk_ms=30_000).collect()
    assert len(found) == bool(counted)
    if counted:
        days, levels = [(ts - counted[0][0]) / 86_400_000 for ts, _ in counted], [level for _, level in counted]
        slope = statistics.linear_regression(days, levels).slope if len(set(days)) > 1 else None
        row, last = found[0], levels[-1]
        assert (row.readings, row.last_level, int(row.last_seen.timestamp() * 1000)) == (len(counted), last, counted[-1][0])
        assert (row.level_per_day is None) == (slope is None)
        assert slope is None or abs(row.level_per_day - slope) <= 1e-6 * max(1, abs(slope))
        if last < 20:
            assert row.days_left == 0
        elif slope is None or slope > -0.001:
            assert row.days_left is None
        elif slope < -0.1:
            assert abs(row.days_left - (last - 20) / -slope) < 1e-6


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(0, 3 * 3_600_000), st.sampled_from(["s1", None]), st.sampled_from(["u1", "u2"]),
                               st.sampled_from(["PURCHASE", "PAGE_VIEW", "/s?q=A%20b", "/s?x=1&q=a++B#q=c", "/s?q=%zz+", "/s?q=+", "/s"])),
                     min_size=1, max_size=40))
def test_term_conversions_match_fold(spark, rows):
    terms = {"/s?q=A%20b": "a b", "/s?x=1&q=a++B#q=c": "a b", "/s?q=%zz+": "%zz"}
    expected, session = {}, {}
    for t, i in sorted((t, i) for i, (t, *_) in enumerate(rows)):
        _, sid, user, what = rows[i]
        number, latest = session.get(sid, (0, None))
        number += latest is None or t - latest > 1_800_000
        session[sid] = (number, t)
        if what in terms:
            entry = expected.setdefault(terms[what], [0, set(), {}])
            entry[0] += 1
            entry[1].add(user)
            entry[2].setdefault((sid, number), False)
        elif what == "PURCHASE":
            for entry in expected.values():
                if (sid, number) in entry[2]:
                    entry[2][sid, number] = True
    found = users.term_conversions(with_event_time(distinct_records(events(spark, [
        {"timestamp": BASE_MS + t, "session_id": sid, "user_id": user, "offset": i,
         "event_type": "SEARCH" if what.startswith("/") else what, "page": what} for i, (t, sid, user, what) in enumerate(rows)]))),
        chunk_ms=600_000)
    assert {r.term: (r.searches, r.users, r.sessions, r.converted_sessions) for r in found.collect()} == {
        term: (n, len(who), len(held), sum(held.values())) for term, (n, who, held) in expected.items()}
