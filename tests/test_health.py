"""Feed-health queries without a DuckDB statement, against brute-force versions."""

import math
from datetime import datetime, timezone

from pyspark.sql import functions as F

from eventide import schemas
from eventide.operators import health

T0 = 1_709_510_400  # seconds, a whole minute


def _ts(seconds: float) -> datetime:
    return datetime.fromtimestamp(seconds, tz=timezone.utc)


def _brute_force(series_rows, step=30, window=300):
    """series_rows: {series: [(t_seconds, failed, sent, error)]} -> set of alert rows."""
    rules = [("PRODUCER_FAILURE_RATE", 1, ">", 0.02, 300), ("PRODUCER_THROUGHPUT_DROP", 2, "<", 100.0, 600),
             ("CONSUMER_ERROR_RATE", 3, ">", 0.05, 300)]
    out = set()
    for (kind, series), rows in series_rows.items():
        times = [r[0] for r in rows]
        first = math.ceil(min(times) / step) * step
        last = math.ceil((max(times) + window) / step) * step
        instants = list(range(first, last + 1, step))
        for rule, idx, op, limit, duration in rules:
            if (rule == "CONSUMER_ERROR_RATE") != (kind == "topic"):
                continue
            holds = []
            for t in instants:
                rate = sum(1 for r in rows if t - window < r[0] <= t and r[idx]) / window
                holds.append(rate > limit if op == ">" else rate < limit)
            i = 0
            while i < len(instants):
                if not holds[i]:
                    i += 1
                    continue
                j = i
                while j + 1 < len(instants) and holds[j + 1]:
                    j += 1
                if instants[j] - instants[i] >= duration:
                    resolved = None if j == len(instants) - 1 else instants[j] + step
                    out.add((rule, series, instants[i], instants[i] + duration, resolved))
                i = j + 1
    return out


def test_sustained_alerts_match_brute_force(spark):
    attempts, consumed, series = [], [], {}
    for i in range(150):  # one attempt every 8 s for 20 minutes; failing from 4 to 13 minutes
        t = T0 + 3 + i * 8
        failed = 240 <= t - T0 < 780
        attempts.append((i, "p1", schemas.STOCK_TOPIC, "protobuf", "k", 10, _ts(t),
                         "FAILED" if failed else "SENT", "TimeoutException" if failed else None, None))
        series.setdefault(("producer", "p1"), []).append((t, failed, not failed, False))
    for i in range(90):  # a consumed record every 10 s; errors for 6 minutes
        t = T0 + i * 10 + 0.5
        error = 120 <= i * 10 < 480
        consumed.append((schemas.USER_TOPIC, _ts(t), error))
        series.setdefault(("topic", schemas.USER_TOPIC), []).append((t, False, False, error))
    a = spark.createDataFrame(attempts, schemas.SEND_ATTEMPTS)
    c = spark.createDataFrame(consumed, "topic string, record_time timestamp, is_error boolean")
    got = {(r.rule, r.series, int(r.pending_since.timestamp()), int(r.fired_at.timestamp()),
            None if r.resolved_at is None else int(r.resolved_at.timestamp()))
           for r in health.sustained_alerts(a, c).collect()}
    assert got == _brute_force(series)
    assert {r[0] for r in got} == {"PRODUCER_FAILURE_RATE", "PRODUCER_THROUGHPUT_DROP",
                                   "CONSUMER_ERROR_RATE"}


def test_lag_quantiles_within_rank_bound(spark, tables_odd):
    from eventide.plans import batch

    got = {r.topic: r for r in batch.approx_lag_quantiles(spark, tables_odd).collect()}
    lags = (batch.feed_tables(spark, tables_odd))
    for name, df in lags.items():
        values = sorted(r[0] for r in df.dropDuplicates(["topic", "topic_partition", "record_offset"])
                        .select((F.unix_millis("ingest_time") - F.col("timestamp")).alias("l")).collect())
        n = len(values)
        row = got[df.select("topic").first()[0]]
        assert row.record_count == n
        for q, v in [(0.5, row.p50_lag_ms), (0.95, row.p95_lag_ms), (0.99, row.p99_lag_ms)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_active_users_within_ten_percent(spark, tables_odd):
    from eventide.plans import batch

    events = batch.distinct_events(spark, tables_odd)
    exact = {r.w: r.n for r in events.groupBy(F.window("event_time", "1 hour").start.alias("w")).agg(
        F.count_distinct("user_id").alias("n")).collect()}
    for r in batch.approx_active_users(spark, tables_odd).collect():
        assert abs(r.active_users - exact[r.window_start]) <= 0.1 * exact[r.window_start]
