"""Tests for physical plan properties that make no difference on small inputs but matter at scale."""

import re

import pytest
from pyspark.sql import functions as F

from depthline.book.quality import find_timestamp_collisions
from depthline.history.levels import build_level_versions
from depthline.operators import ordered
from depthline.plans import book, feed, replay, topic
from depthline.session import checkpointed
from depthline.sources.store import Store
from depthline.sources.tables import load
from depthline.streaming.views import MarketFilter


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_plan_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_messages_are_parsed_once_and_flattened_without_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(feed.level_rows_json(spark, sample_dir))
    assert plan.count("from_json(") == 1
    assert "Exchange" not in get_plan_operators(plan)


def test_topic_is_partially_aggregated_before_single_shuffle_and_parsed_after(
    spark, sample_dir, plan_of
):
    plan = plan_of(topic.stage_book(spark, sample_dir))
    assert get_plan_operators(plan).count("Exchange") == 1
    assert plan.count("from_json(") == 1
    assert (
        plan.index("partial_max_by")
        < plan.index("hashpartitioning")
        < plan.index("from_json(")
    )
    assert "appended_at" not in plan


def test_market_filter_is_pushed_down(spark, sample_dir, plan_of):
    plan = plan_of(book.quote_for_product(spark, sample_dir, "ORE-USD"))
    assert re.search(r"PushedFilters: .*EqualTo\(product_id,ORE-USD\)", plan)


def test_as_of_filter_is_pushed_down(spark, sample_dir, plan_of):
    plan = plan_of(replay.book_as_of(spark, sample_dir))
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(message_created_at_utc", plan)
    assert "message_key" not in plan


def test_quotes_are_broadcast_only_within_threshold(
    spark, crowded, sample_dir, plan_of
):
    assert "Exchange" not in get_plan_operators(
        plan_of(book.depth_band(spark, sample_dir))
    )
    assert "BroadcastExchange" not in get_plan_operators(
        plan_of(book.depth_band(crowded, sample_dir))
    )


def test_chained_running_columns_share_one_shuffle_and_one_sort(
    spark, sample_dir, plan_of
):
    operators = get_plan_operators(
        plan_of(build_level_versions(load(spark, sample_dir, "level_changes")))
    )
    assert (
        operators.count("Scan"),
        operators.count("Exchange"),
        operators.count("Sort"),
    ) == (1, 1, 1)


def test_timestamp_collision_check_uses_one_shuffle_and_one_sort(
    spark, sample_dir, plan_of
):
    operators = get_plan_operators(
        plan_of(find_timestamp_collisions(load(spark, sample_dir, "level_changes")))
    )
    assert (
        operators.count("Exchange"),
        operators.count("Sort"),
        operators.count("HashAggregate"),
    ) == (1, 1, 0)


def test_skewed_levels_require_only_two_scans(crowded, odd_dir, plan_of, monkeypatch):
    plans = []

    def capture_plan_and_checkpoint(df):
        plans.append(plan_of(df))
        return checkpointed(df)

    monkeypatch.setattr(ordered, "checkpointed", capture_plan_and_checkpoint)
    plans.append(plan_of(build_level_versions(load(crowded, odd_dir, "level_changes"))))
    assert len(plans) > 1
    assert (
        sum(
            len(re.findall(r"^\(\d+\) Scan parquet", plan, re.MULTILINE))
            for plan in plans
        )
        == 2
    )


def test_non_broadcast_lookup_join_preserves_filter_pushdown(
    crowded, sample_dir, plan_of
):
    plan = plan_of(book.depth_band(crowded, sample_dir).where("size > 7"))
    assert re.search(r"PushedFilters: .*GreaterThan\(size,7", plan)


def test_unskewed_markets_are_replayed_with_one_shuffle(spark, sample_dir, plan_of):
    operators = get_plan_operators(plan_of(replay.quote_history(spark, sample_dir)))
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, 1)


def test_correlations_avoid_single_partition_exchange(spark, sample_dir, plan_of):
    assert "SinglePartition" not in plan_of(
        replay.market_correlations(spark, sample_dir)
    )


def test_market_list_filter_is_pushed_down_on_upserted_book(
    spark, sample_dir, tmp_path, plan_of
):
    store = Store(spark, tmp_path)
    levels_df = load(spark, sample_dir, "book_levels")
    for version in (1, 2):
        store.upsert(
            "book",
            levels_df.withColumn("version", F.lit(version)),
            ["message_key"],
            "version",
        )
    market_predicate = MarketFilter.of(
        spark.createDataFrame([("ORE-USD",), ("TIN-USD",)], "product_id string")
    ).condition
    assert re.search(
        r"PushedFilters: .*In\(product_id",
        plan_of(store.read("book").where(market_predicate)),
    )
