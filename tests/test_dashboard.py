"""Tests for dashboard settings, text formatting and band boundaries."""

import pytest
from depthline.plans import book, book_sql
from tests.support import assert_results_equal, get_sorted_rows, run_sql


def test_quote_tiles(spark, data_dir):
    tiles = book.dashboard_quote_tiles(spark, data_dir).toArrow()
    expected = run_sql(book_sql.QUOTE_TILE_PRICES, data_dir)
    assert_results_equal(tiles.select(expected.column_names), expected)
    for side in ("bid", "ask"):
        for size, text in get_sorted_rows(tiles, f"{side}_size", f"{side}_size_text"):
            assert size == (text and float(text.replace(",", "")))


@pytest.mark.parametrize(
    "query",
    [book.quote_for_product, book.dashboard_depth_chart, book.dashboard_ladders],
)
def test_filters_by_product_id(spark, odd_dir, query):
    filtered = query(spark, odd_dir, product_id="TIN-USD").toArrow()
    assert filtered.num_rows > 0
    assert_results_equal(
        filtered, query(spark, odd_dir).where("product_id = 'TIN-USD'")
    )


def test_unknown_product_id_returns_empty_result(spark, odd_dir):
    assert book.dashboard_quote_tiles(spark, odd_dir, product_id="NO-SUCH").isEmpty()


@pytest.mark.parametrize(
    "settings", [{"bps": 0}, {"bps": 15}, {"bps": 1010}, {"rows": 0}]
)
def test_rejects_unsupported_settings(spark, odd_dir, settings):
    with pytest.raises(ValueError):
        book.dashboard_ladders(spark, odd_dir, **settings)
