"""As-of joins, gap percentiles and incidents against plain loops, with one key that holds
all rows and chunks so small that most of them are empty."""

import math
import random

import pytest
from builders import BASE_MS, events, ticks
from pyspark.sql import functions as F

from eventide.operators import correlate, health, users
from eventide.sources.feeds import distinct_records, valid_ticks, with_event_time


@pytest.mark.parametrize("chunk_ms", [700, 10_000_000_000])
def test_search_price_moves(spark, chunk_ms):
    rng = random.Random(5)
    at = lambda: BASE_MS + 1000 * rng.choice([rng.randrange(300), rng.randrange(3000)])
    trades = [{"timestamp": at(), "symbol": rng.choice(["AAPL", "AAPL", "MSFT"]), "price": float(rng.randrange(1, 90)),
               "partition": rng.randrange(2), "offset": i} for i in range(120)]
    searches = [{"timestamp": at(), "event_type": "SEARCH", "page": rng.choice(["/search?q=aapl", "/search?q=MSFT", "/search?q=x"]),
                 "offset": i} for i in range(80)]
    found = correlate.search_price_moves(valid_ticks(ticks(spark, trades)), correlate.tagged_searches(
        with_event_time(distinct_records(events(spark, searches)))), chunk_ms=chunk_ms).collect()
    expected = {}
    for s in searches:
        symbol = next((w for w in ("AAPL", "MSFT") if w in s["page"].upper()), None)
        if symbol:
            own = sorted((t["timestamp"], t["partition"], t["offset"], t["price"]) for t in trades if t["symbol"] == symbol)
            before = [t[3] for t in own if t[0] <= s["timestamp"]]
            after = [t[3] for t in own if s["timestamp"] < t[0] <= s["timestamp"] + 120_000]
            expected[s["offset"]] = (symbol, before[-1] if before else None, after[-1] if after else None)
    assert {r.record_offset: (r.symbol, r.price_before, r.price_after) for r in found} == expected
    assert len(found) == len(expected) and {True, False} == {r.change_percent is None for r in found}


@pytest.mark.parametrize("ids", [["s1"], ["s1", "s2", None]])
def test_gap_profile(spark, ids):
    rng = random.Random(6)
    rows = [{"timestamp": BASE_MS + rng.choice([1, 1000, 400_000]) * rng.randrange(40), "session_id": rng.choice(ids),
             "user_id": rng.choice(["u1", "u1", "u2", None]), "offset": i} for i in range(200)]
    gaps, last = {}, {}
    for r in sorted(rows, key=lambda r: (r["timestamp"], r["offset"])):
        if r["session_id"] in last:
            gaps.setdefault(r["user_id"], []).append(r["timestamp"] - last[r["session_id"]])
        last[r["session_id"]] = r["timestamp"]
    at = lambda own, percent: sorted(own)[math.ceil(len(own) * percent / 100) - 1]
    expected = {(u, len(g), at(g, 50), at(g, 95), at(g, 99), max(g), sum(x > 1_800_000 for x in g)) for u, g in gaps.items()}
    found = users.gap_profile(distinct_records(events(spark, rows)), chunk_ms=1000, block_ms=300)
    assert {tuple(r) for r in found.collect()} == expected


def test_incidents(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["a", "b", None]), rng.randrange(400) * 50_000) for _ in range(300)] + [("edge", 0), ("edge", 300_000), ("edge", 600_001)]
    frame = spark.createDataFrame(rows, "name string, ms bigint").withColumn("at", F.timestamp_millis("ms"))
    expected = set()
    for name in {n for n, _ in rows}:
        own = sorted(ms for n, ms in rows if n == name)
        cuts = [0] + [i for i in range(1, len(own)) if own[i] - own[i - 1] > 300_000] + [len(own)]
        expected |= {(name, own[a], own[b - 1], b - a) for a, b in zip(cuts, cuts[1:])}
    found = health.alert_incidents([("KIND", frame, "name", "at")], chunk_ms=120_000).select(
        "subject", F.unix_millis("incident_start"), F.unix_millis("incident_end"), "alerts")
    assert {tuple(r) for r in found.collect()} == expected
