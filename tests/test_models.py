"""Tests for model sample selection, holdout accuracy, look-ahead bias, and detection of synthetic patterns."""

import numpy as np
import pandas as pd
import pytest

from depthline.history.surveillance import detect_layering_episodes
from depthline.models.direction import predict_direction
from depthline.models.shapes import cluster_books
from depthline.models.survival import predict_survival
from depthline.plans import replay
from depthline.sources.tables import load
from tests.support import (
    BASE_TIME,
    timestamp_at,
    make_df,
    make_level,
    make_level_changes,
    get_sorted_rows,
)


def area_under_curve(labels, scores):
    labels = np.array(labels)
    ranks = pd.Series(scores).rank().to_numpy()
    num_positives = labels.sum()
    return (ranks[labels].mean() - (num_positives + 1) / 2) / (
        len(labels) - num_positives
    )


@pytest.mark.parametrize("predict", [predict_direction, predict_survival])
def test_scores_have_no_lookahead_bias(spark, odd_dir, predict):
    changes_df = load(spark, odd_dir, "level_changes")
    truncated_df = changes_df.where(
        "message_created_at_utc < timestamp_ntz '2024-03-05 00:15:00'"
    )
    truncated_scores, full_scores = (
        {row[:2]: row[-1] for row in get_sorted_rows(predict(df, str(BASE_TIME)))}
        for df in (truncated_df, changes_df)
    )
    assert len(set(truncated_scores.values())) > 10
    assert truncated_scores == pytest.approx(
        {sample_key: full_scores[sample_key] for sample_key in truncated_scores}
    )


def test_scores_default_to_one_half_without_training_data(spark):
    changes_df = make_df(
        spark,
        "level_changes",
        make_level_changes(
            [make_level("buy", 1, 1), make_level("buy", 1, 0, second=60)]
        ),
    )
    assert get_sorted_rows(predict_survival(changes_df, str(BASE_TIME))) == [
        (0, "ORE-USD", True, 0.5)
    ]


def test_identical_book_shapes_share_a_cluster(spark):
    price_steps = {"ORE-USD": 1, "TIN-USD": 1, "WAX-USD": 0.001}
    levels = [
        make_level("sell", 100 + step * n, 1, market)
        for market, step in price_steps.items()
        for n in range(20)
    ]
    clusters = dict(
        get_sorted_rows(
            cluster_books(make_df(spark, "book_levels", levels)),
            "product_id",
            "cluster_id",
        )
    )
    assert clusters["ORE-USD"] == clusters["TIN-USD"] != clusters["WAX-USD"]


def make_market_with_stacked_bids(
    market,
    sizes=(50, 50, 50, 50),
    top=99.875,
    ask_after=104,
    pulled_at=(1010, 1010, 1011, 1011),
):
    """Build level updates with small background bids, four stacked bids at second 1000, and an ask update 5s later."""
    levels = [make_level("buy", 100, 1, market), make_level("sell", 101, 1, market)]
    for second in range(10, 900, 20):
        levels += [
            make_level("buy", 99.25, 1, market, second),
            make_level("buy", 99.25, 0, market, second + 5),
        ]
    levels += [
        make_level("sell", 101, 0, market, 1005),
        make_level("sell", ask_after, 1, market, 1005),
    ]
    for n, (size, second) in enumerate(zip(sizes, pulled_at)):
        levels += [
            make_level("buy", top - n / 8, size, market, 1000),
            make_level("buy", top - n / 8, 0, market, second),
        ]
    return levels


def test_layering_flags_only_stacks_canceled_together_after_price_move(session):
    changes = make_level_changes(
        make_market_with_stacked_bids("PUSHED", sizes=[20] * 4, ask_after=102)
        + make_market_with_stacked_bids("PUSHED-HARD")
        + make_market_with_stacked_bids("NO-MOVE", ask_after=101)
        + make_market_with_stacked_bids("MOVED-AGAINST", ask_after=100.5)
        + make_market_with_stacked_bids(
            "LEFT-SLOWLY", pulled_at=(1010, 1020, 1030, 1040)
        )
        + make_market_with_stacked_bids("SMALL", sizes=[0.25] * 4)
        + make_market_with_stacked_bids("ONE-LARGE", sizes=(500, 0.5, 0.5, 0.5))
        + make_market_with_stacked_bids("FAR-AWAY", top=80)
        + [
            make_level("buy", float("nan"), 500, "PUSHED", 1000),
            make_level("BUY", 90, 500, "PUSHED", 1000),
        ]
    )
    episodes_df = detect_layering_episodes(
        make_df(session, "level_changes", changes * 2)
    )
    assert get_sorted_rows(
        episodes_df,
        "review_rank",
        "product_id",
        "side",
        "posted_at",
        "pulled_at",
        "levels",
        "stack_size",
    ) == [
        (1, "PUSHED-HARD", "buy", timestamp_at(1000), timestamp_at(1010), 4, 200.0),
        (2, "PUSHED", "buy", timestamp_at(1000), timestamp_at(1010), 4, 80.0),
    ]


def test_layering_episodes_are_ranked_by_score(spark, large_sample_dir):
    ranks, scores = zip(
        *get_sorted_rows(
            replay.layering_surveillance(spark, large_sample_dir),
            "review_rank",
            "score",
        )
    )
    assert list(ranks) == list(range(1, len(ranks) + 1))
    assert list(scores) == sorted(scores, reverse=True)
