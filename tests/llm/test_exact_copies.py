"""Exact copies against a plain grouping by text, also where hashes collide."""

import os

import pytest
from conftest import assert_same_rows
from pyspark.sql import functions as F

from eventide import statements
from eventide.llm import exact_copies

ROWS = [(1, "a", "x"), (2, "a ", "x"), (3, "a", None), (3, "a", None), (None, "a", "x"), (4, None, "x"), (5, "", "x"),
        (None, "alone", "x"), (6, "A", "x"), (7, "é" * 300_000, "x"), (8, "é" * 300_000, "x"), (9, "é", "x")]


def plain(rows, pick):
    groups = {}
    for key, text, _ in rows:
        groups.setdefault(text or "", []).append(key)
    out = []
    for key, text, _ in rows:
        group = groups[text or ""]
        keep = pick((k for k in group if k is not None), default=None)
        out.append((key, keep, len(group), key == keep))
    return sorted(out, key=repr)


@pytest.mark.parametrize("largest", [False, True])
@pytest.mark.parametrize("content", [
    exact_copies.content_hash,
    # Texts of one length collide at first, so that they have to be hashed again.
    lambda text, attempt: F.length(text).cast("string") if attempt == 0 else F.md5(text)])
def test_against_plain_grouping(spark, largest, content):
    frame = spark.createDataFrame(ROWS, "doc_id int, text string, hash_ string").repartition(3)
    found = exact_copies.group_copies(frame, largest=largest, content=content)
    assert found.columns == [*frame.columns, "copies"]
    assert sorted(((r.doc_id, *r.copies) for r in found.collect()), key=repr) == plain(ROWS, max if largest else min)


def test_more_groups_than_are_broadcast(spark, monkeypatch):
    monkeypatch.setattr(exact_copies, "LARGEST_GROUPS", 3)
    rows = [(i, f"text {i % 40 if i % 3 else 0}", "x") for i in range(500)]
    found = exact_copies.group_copies(spark.createDataFrame(rows, "doc_id int, text string, own string"))
    assert sorted(((r.doc_id, *r.copies) for r in found.collect()), key=repr) == plain(rows, min)


def test_remove_copies(spark):
    frame = spark.createDataFrame(ROWS, "doc_id int, text string, copies string")
    kept = exact_copies.remove_copies(frame)
    assert kept.columns == frame.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 2, 4, 6, 7, 9]
    assert exact_copies.remove_copies(frame.limit(0)).count() == 0


def test_report_against_statement(spark, tables_odd):
    sql = statements.load("exact_copies").replace("FROM documents", f"FROM '{os.path.join(tables_odd, 'documents.parquet')}'")
    assert_same_rows(exact_copies.copy_report(spark, tables_odd), sql, tables_odd)
