from conftest import assert_same_rows

from eventide import statements
from eventide.plans import batch


def test_market_overview_matches_its_statement(spark, tables_small):
    df = batch.market_overview(spark, tables_small)
    assert_same_rows(df, statements.load("market_overview"), tables_small)
