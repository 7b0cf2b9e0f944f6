"""User profiles: the same whatever the arrival order, the division into runs, and the crashes between."""

import pytest
from builders import BASE_MS, events
from conftest import assert_same_rows, spark_rows
from test_topic_consumer import forget, in_parts, last

from eventide import statements
from eventide.streaming import profiles

MIN = 60_000


@pytest.mark.parametrize("tables", ["tables_small", "tables_odd"])
def test_same_rows(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    assert_same_rows(profiles.user_profile_job(spark, tables_dir), statements.load("user_profile_job"), tables_dir)


def test_runs_and_a_crash(spark, tables_odd, tmp_path):
    """Records come in three mixed parts, each its own batch; the last batch is taken in twice."""
    tables, folder = str(tmp_path / "tables"), str(tmp_path / "job")
    in_parts(spark, tables_odd, "user_events", tables)
    profiles.user_profile_job(spark, tables, folder, max_files_per_trigger=1)
    forget(last(f"{folder}/checkpoint/commits/*"))
    assert_same_rows(profiles.user_profile_job(spark, tables, folder), statements.load("user_profile_job"), tables_odd)


def test_late_record_joins_sessions(spark, tmp_path):
    """A late event of another user joins two sessions, and an earlier one then takes over who began them."""
    tables, folder = str(tmp_path / "tables"), str(tmp_path / "job")

    def run(*rows):
        events(spark, [{"user_id": user, "timestamp": BASE_MS + minute * MIN, "offset": offset, "event_type": kind}
                       for user, minute, offset, kind in rows]).coalesce(1).write.mode("append").parquet(f"{tables}/user_events.parquet")
        found = profiles.user_profile_job(spark, tables, folder).collect()
        return {r.user_id: (r.events, r.purchases, r.sessions, r.converted_sessions) for r in found}

    assert run(("a", 20, 0, "LOGIN"), ("a", 70, 1, "PURCHASE")) == {"a": (2, 1, 2, 1)}
    assert run(("b", 45, 2, "SEARCH")) == {"a": (2, 1, 1, 1), "b": (1, 0, 0, 0)}
    assert run(("c", 0, 3, "SEARCH")) == {"a": (2, 1, 0, 0), "b": (1, 0, 0, 0), "c": (1, 0, 1, 1)}
    written = spark.read.parquet(f"{folder}/profiles")
    once = spark_rows(written)
    # Nothing new: no profile is written, and a copy of a known record is nothing new.
    assert run(("c", 0, 3, "SEARCH"))["c"] == (1, 0, 1, 1)
    assert spark_rows(spark.read.parquet(f"{folder}/profiles")) == once
    # The user whose event changed no session of theirs was written once.
    assert written.where("user_id = 'b'").count() == 1
