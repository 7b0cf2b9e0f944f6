"""Every batch query that has a DuckDB statement returns the same rows as DuckDB
running that statement, on the small tables and on the odd ones (nulls, repeats,
dirty values)."""

import pytest
from conftest import assert_same_rows

from eventide import statements
from eventide.plans import batch

NAMES = [n for n in statements.available() if hasattr(batch, n)]


@pytest.mark.parametrize("name", NAMES)
def test_small_tables(spark, tables_small, name):
    assert_same_rows(getattr(batch, name)(spark, tables_small), statements.load(name), tables_small)


@pytest.mark.parametrize("name", NAMES)
def test_odd_tables(spark, tables_odd, name):
    assert_same_rows(getattr(batch, name)(spark, tables_odd), statements.load(name), tables_odd)
