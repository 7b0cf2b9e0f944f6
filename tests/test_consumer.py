"""The streaming consumer equals the batch rule checks and counts, and a rerun over the
same input adds nothing."""

from pyspark.sql import functions as F

from eventide.operators import health, rules
from eventide.plans import batch
from eventide.streaming import consumer


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_consumer_matches_batch_and_resumes(spark, tables_small, tmp_path):
    folder = str(tmp_path / "consumer")
    consumer.consume_available(spark, tables_small, folder)
    cols = ["topic", "topic_partition", "record_offset", "record_key", "rule", "lag_ms"]
    want = _rows(rules.consumer_rule_checks(batch.feed_tables(spark, tables_small)).select(*cols))
    assert _rows(consumer.rule_rows(spark, folder).select(*cols)) == want
    counts = {r.topic: (r.accepted, r.failed) for r in consumer.counts(spark, folder).collect()}
    expected = {r.topic: (r.accepted, r.failed)
                for r in health.message_counts(batch.feed_tables(spark, tables_small)).collect()}
    assert counts == expected
    consumer.consume_available(spark, tables_small, folder)
    assert _rows(consumer.rule_rows(spark, folder).select(*cols)) == want
    assert consumer.counts(spark, folder).agg(F.sum("accepted")).first()[0] == sum(
        a for a, _ in expected.values())
