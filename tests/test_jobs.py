"""The streaming jobs against the batch analytics they publish."""

import json
import os

import pytest

from conftest import _close, normalized_rows, spark_rows
from eventide.plans import batch
from eventide.sources.feeds import read_table
from eventide.streaming import consumer


def parsed(frame):
    return normalized_rows([tuple(r)[:-1] + (json.loads(r.payload),) for r in frame.collect()])


def assert_same(got, expected):
    assert len(got) == len(expected)
    assert not [(g, e) for g, e in zip(got, expected) if not _close(g, e)][:3]


def test_consumer_reports_each_rule_once(spark, tables_small, tmp_path):
    folder = str(tmp_path)
    expected = spark_rows(batch.consumer_rule_checks(spark, tables_small))
    assert_same(spark_rows(consumer.rule_checks_job(spark, tables_small, folder)), expected)
    assert_same(spark_rows(consumer.rule_checks_job(spark, tables_small, folder)), expected)
