"""Tests that micro-batch I/O is limited to the affected markets, regardless of store size. Markets are synthetic."""

import pytest

from depthline.sources.store import Store
from tests.streams import JOBS, write_source_file, make_kafka_record
from tests.support import (
    make_arrow_table,
    make_level,
    make_level_changes,
    get_sorted_rows,
    work_of,
)

NUM_LEVELS = 500


def test_single_record_io_does_not_scale_with_market_count(spark, tmp_path):
    def measure_batch(num_markets):
        (base_dir := tmp_path / str(num_markets)).mkdir()
        levels = [
            (f"M{n:03}-USD", str(100_000 - step))
            for n in range(num_markets)
            for step in range(NUM_LEVELS)
        ]
        book = [
            make_kafka_record(n, f"{market}-buy-{price}", market, price=price)
            for n, (market, price) in enumerate(levels)
        ]
        for records in (book, [make_kafka_record(len(book), "M007-USD-buy-100000")]):
            write_source_file(
                base_dir, "level_topic", make_arrow_table("level_topic", records)
            )
            with work_of(spark) as metrics:
                JOBS["dashboard"].run(spark, base_dir)
        bids = dict(
            get_sorted_rows(
                Store(spark, base_dir / "target").read("nbbo"),
                "product_id",
                "nbb_price",
            )
        )
        assert bids == {market: 100_000 for market, _ in levels} | {"M007-USD": 99_999}
        return metrics

    small_metrics = measure_batch(30)
    large_metrics = measure_batch(300)
    assert (
        NUM_LEVELS
        < large_metrics["outputRecords"]
        == small_metrics["outputRecords"]
        < NUM_LEVELS + 30
    )
    assert (
        NUM_LEVELS
        < large_metrics["inputRecords"]
        < min(small_metrics["inputRecords"] + 3000, 8000)
    )


@pytest.mark.parametrize("name", ["quote_ticks", "late_rows"])
def test_late_row_reprocesses_only_affected_market(spark, tmp_path, name):
    markets = [f"M{n:03}-USD" for n in range(200)]
    rows = make_level_changes(
        make_level("buy", 1 + n, 1, market, -10 * n)
        for n in range(NUM_LEVELS)
        for market in markets
    )
    late_row = rows.pop((NUM_LEVELS - 20) * len(markets) + 7)
    for batch in (rows, [late_row]):
        write_source_file(
            tmp_path, "level_changes", make_arrow_table("level_changes", batch)
        )
        with work_of(spark) as metrics:
            JOBS[name].run(spark, tmp_path)
    output_df = (
        Store(spark, tmp_path / "target")
        .read(JOBS[name].output)
        .where(f"seq >= {len(markets)}")
    )
    assert (
        output_df.count()
        == output_df.select("seq").distinct().count()
        == (NUM_LEVELS - 1) * len(markets)
    )
    assert metrics["outputRecords"] < 30 and metrics["inputRecords"] < len(rows) / 10
