"""Streaming forms on small made-up inputs written as files that arrive one per
micro-batch, each input ending with a far-future row so every window closes."""

import os

import pytest
from builders import BASE_MS, events, ticks

from eventide.operators import market, users
from eventide.sources.feeds import distinct_records, read_table_stream, valid_ticks, with_event_time
from eventide.sources.landing import ensure_table
from eventide.streaming import jobs, stateful, upsert

MIN = 60_000
END_MS = BASE_MS + 7 * 86_400_000


def _write_files(frames, folder, table):
    for df in frames:
        df.coalesce(1).write.mode("append").parquet(os.path.join(folder, f"{table}.parquet"))


def _run(df, tmp_path, name, mode="append"):
    out, ckpt = str(tmp_path / name / "out"), str(tmp_path / name / "ckpt")
    jobs.run_to_end(df, out, ckpt, mode)
    return df.sparkSession.read.parquet(out)


def test_stream_sessions_gap_and_bridge(spark, tmp_path):
    folder = str(tmp_path / "in")
    first = [{"session_id": "a", "timestamp": BASE_MS, "offset": 0},
             {"session_id": "a", "timestamp": BASE_MS + 30 * MIN, "offset": 1},
             {"session_id": "b", "timestamp": BASE_MS, "offset": 2},
             {"session_id": "b", "timestamp": BASE_MS + 30 * MIN + 1, "offset": 3},
             {"session_id": "c", "timestamp": BASE_MS, "offset": 4},
             {"session_id": "c", "timestamp": BASE_MS + 50 * MIN, "offset": 5}]
    # The late event bridges c's two runs; the last row (made up) closes every session.
    second = [{"session_id": "c", "timestamp": BASE_MS + 25 * MIN, "offset": 6},
              {"session_id": "end", "timestamp": END_MS, "offset": 7}]
    _write_files([events(spark, first), events(spark, second)], folder, "user_events")
    source = read_table_stream(spark, folder, "user_events", max_files_per_trigger=1)
    out = _run(jobs.user_sessions_stream(jobs.distinct_feed(source, 60 * MIN)), tmp_path, "s")
    got = sorted((r.session_id, r.total_events) for r in out.collect() if r.session_id != "end")
    assert got == [("a", 2), ("b", 1), ("b", 1), ("c", 3)]


def test_stateful_alerts_ignore_arrival_order(spark, tmp_path):
    folder = str(tmp_path / "in")
    prices = [100.0, 112.0, 101.0, 130.0, 90.0, 91.0, 140.0]
    rows = [{"price": p, "timestamp": BASE_MS + i * 7_000, "offset": i, "volume": 1 + i * 100}
            for i, p in enumerate(prices)]
    late_first = [rows[i] for i in (3, 4, 5, 6)]
    early_later = [rows[i] for i in (0, 1, 2)]
    end = [{"price": 1.0, "timestamp": END_MS, "offset": 99}]
    _write_files([ticks(spark, late_first), ticks(spark, early_later), ticks(spark, end)],
                 folder, "stock_ticks")
    source = read_table_stream(spark, folder, "stock_ticks", max_files_per_trigger=1)
    stream = _run(jobs.moving_average_alerts_stream(jobs.valid_ticks(source, 10 * MIN)),
                  tmp_path, "ma")
    batch_rows = market.moving_average_alerts(valid_ticks(ticks(spark, rows)))

    def keys(df):
        return sorted((r.window_start, r.record_offset, round(r.change_percent, 9))
                      for r in df.collect() if r.record_offset != 99)

    assert keys(stream) == keys(batch_rows) and keys(batch_rows)


def test_upsert_replay_leaves_table_unchanged(spark, tmp_path):
    table, keys = str(tmp_path / "table"), ["symbol", "window_start"]
    moving = market.moving_average(valid_ticks(ticks(spark, [{"price": p} for p in (1.0, 2.0, 3.0)])))
    rows = lambda: sorted(tuple(r) for r in upsert.read_upserted(spark, table, keys).collect())
    upsert.merge_batch(moving, table, keys, 0)
    first = rows()
    changed = moving.limit(1).withColumn("tick_count", moving["tick_count"] + 10)
    upsert.merge_batch(changed, table, keys, 1)
    after = rows()
    assert len(after) == len(first) and len(set(after) - set(first)) == 1
    # Replayed batches, the earlier one too, change nothing.
    upsert.merge_batch(changed, table, keys, 1)
    upsert.merge_batch(moving, table, keys, 0)
    assert rows() == after


def test_unreadable_table_is_not_taken_for_a_missing_one(spark, tmp_path):
    (tmp_path / "table").mkdir()
    (tmp_path / "table" / "part-0.parquet").write_text("not Parquet, made up for the test")
    with pytest.raises(Exception):
        ensure_table(spark, spark.range(1), str(tmp_path / "table"))


def test_sessions_batch_matches_stream_keys(spark):
    rows = [{"session_id": "s", "timestamp": BASE_MS + t * MIN, "offset": i}
            for i, t in enumerate([0, 10, 45, 46, 120])]
    got = users.sessions(with_event_time(distinct_records(events(spark, rows))))
    assert sorted(r.total_events for r in got.collect()) == [1, 2, 2]


def test_interest_join_drops_buffered_rows_that_the_watermark_passed(spark, tmp_path):
    folder = str(tmp_path / "in")
    # Made-up searches and ticks of one symbol; the last row of each feed moves the watermark past the others.
    times = [{"timestamp": BASE_MS + i * MIN, "offset": i} for i in range(40)] + [{"timestamp": END_MS, "offset": 99}]
    searches = [{**row, "event_type": "SEARCH", "page": "/search?q=AAPL"} for row in times]
    _write_files([ticks(spark, times)], folder, "stock_ticks")
    _write_files([events(spark, searches)], folder, "user_events")
    feeds = [jobs.watermarked(read_table_stream(spark, folder, name)) for name in ("stock_ticks", "user_events")]
    run = jobs.run_to_end(jobs.stock_interest_stream(*feeds), str(tmp_path / "out"), str(tmp_path / "ckpt"))
    # Each tick meets the searches up to two minutes before and after it.
    assert spark.read.parquet(run.output).where("tick_offset < 99").count() == 40 * 5 - 6
    kept = [op.numRowsTotal for op in run.query.lastProgress.stateOperators]
    assert max(op.numRowsTotal for progress in run.query.recentProgress for op in progress.stateOperators) > 40
    assert kept and max(kept) <= 4


def test_keys_share_the_state_of_running_windows(spark, tmp_path):
    folder = str(tmp_path / "in")
    # Made-up prices of many symbols, some of which jump.
    rows = [{"symbol": f"S{i % 400}", "price": 100.0 + 40 * (i % 7 == 0), "timestamp": BASE_MS + i * 50, "offset": i}
            for i in range(1200)]
    _write_files([ticks(spark, rows), ticks(spark, [{"timestamp": END_MS, "offset": 9999}])], folder, "stock_ticks")
    source = read_table_stream(spark, folder, "stock_ticks", max_files_per_trigger=1)
    run = jobs.run_to_end(jobs.moving_average_alerts_stream(jobs.watermarked(source.filter("price > 0"))),
                          str(tmp_path / "out"), str(tmp_path / "ckpt"))
    found = lambda df: sorted((r.symbol, r.window_start, r.record_offset, round(r.change_percent, 9)) for r in df.collect())
    expected = found(market.moving_average_alerts(valid_ticks(ticks(spark, rows))))
    assert expected and found(spark.read.parquet(run.output)) == expected
    # BASE_MS starts a bucket, and the windows of its first minutes reach into the one before.
    states = max(op.numRowsTotal for progress in run.query.recentProgress for op in progress.stateOperators)
    assert 0 < states <= 2 * stateful.SLOTS


def test_late_row_counts_are_written_by_one_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "finish", lambda job, query: [(job, n, 0, "dedupe", 1, 0) for n in range(8)])
    jobs.finish_all(spark, {"ticks": jobs.StreamRun(None, "", "")}, str(tmp_path / "late"))
    assert len(list((tmp_path / "late").glob("part-*"))) == 1
    assert spark.read.parquet(str(tmp_path / "late")).count() == 8
