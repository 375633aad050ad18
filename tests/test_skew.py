"""Test hot group detection and splitting, and compare skew-aware operators against plain Python implementations."""

import statistics
from collections import Counter
from itertools import groupby
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from depthline.operators import ordered, ranking, skew
from depthline.operators.ordered import OrderedGroups
from depthline.operators.skew import HotGroups, Lookup
from depthline.session import HOT_GROUP_ROWS, LARGEST_GROUP_ROWS
from tests.support import get_sorted_rows, create_session

GROUP_SIZES = {
    "hot": 900,
    "warm": 300,
    "single": 1,
    **{f"cold {n}": 10 for n in range(30)},
}


def make_rows():
    rng = Random(0)
    values = [None] * 20 + list(range(-5, 10))
    return [
        (key, n, rng.choice(values))
        for key, size in sorted(GROUP_SIZES.items())
        for n in range(size)
    ]


ROWS = make_rows()


def make_shuffled_df(session, rows=ROWS):
    shuffled_rows = Random(1).sample(rows, len(rows))
    return session.createDataFrame(
        pa.table(list(map(list, zip(*shuffled_rows))), names=["key", "n", "value"])
    )


def groups(rows=ROWS):
    return [list(group) for _, group in groupby(rows, key=lambda row: row[0])]


def get_non_null_values(rows):
    return [value for *_, value in rows if value is not None]


def test_small_tables_have_no_hot_group(spark):
    assert HotGroups.find(make_shuffled_df(spark), ["key"], ["n"]) is None


def test_oversized_group_is_hot_regardless_of_partition_count(spark):
    session = create_session(
        spark,
        {
            "spark.sql.shuffle.partitions": 1,
            HOT_GROUP_ROWS: 16,
            LARGEST_GROUP_ROWS: 500,
        },
    )
    df = make_shuffled_df(session)
    assert get_sorted_rows(
        HotGroups.find(df, ["key"], ["n"]).among(df).select("key").distinct()
    ) == [("hot",)]


@pytest.mark.parametrize("ties_first", [False, True])
def test_hot_groups_are_split_into_small_contiguous_slices(crowded, ties_first):
    df = make_shuffled_df(crowded)
    order_by = [F.lit(1.5), F.lpad("n", 4, "0").cast("binary")] if ties_first else ["n"]
    hot_groups = HotGroups.find(df, ["key"], order_by)
    sliced_rows = get_sorted_rows(
        hot_groups.sliced(df, "slice", *order_by), "key", "n", "slice"
    )
    assert {key for key, *_ in sliced_rows} == {"hot", "warm"}
    assert (
        max(Counter((key, slice_id) for key, _, slice_id in sliced_rows).values())
        < len(ROWS) / 16
    )
    assert all(
        get_non_null_values(group) == sorted(get_non_null_values(group))
        for group in groups(sliced_rows)
    )


def test_slice_size_is_bounded_regardless_of_slice_count(spark):
    session = create_session(spark, {HOT_GROUP_ROWS: 8, LARGEST_GROUP_ROWS: 8})
    df = session.range(150_000).selectExpr(
        "if(id < 30000, -1, id div 10) AS key", "id AS n"
    )
    hot_groups = HotGroups.find(df, ["key"], ["n"])
    assert len(hot_groups.tiers) == 2
    assert hot_groups.outside(df).isEmpty()
    slice_sizes_df = hot_groups.sliced(df, "slice", "n").groupBy("key", "slice").count()
    max_slice_rows, total_rows = slice_sizes_df.agg(
        F.max("count"), F.sum("count")
    ).first()
    assert max_slice_rows <= 8 and total_rows == 150_000


def test_running_columns_span_multi_tier_slice_boundaries(spark, monkeypatch):
    monkeypatch.setattr(skew, "_CUTS_PER_NODE", 5)
    df = make_shuffled_df(create_session(spark, {HOT_GROUP_ROWS: 16}))
    numbered_df = (
        OrderedGroups.of(df, ["key"], ["n"]).running(position=ordered.position()).rows()
    )
    assert get_sorted_rows(numbered_df) == [(*row, row[1] + 1) for row in ROWS]


def test_running_columns_match_reference(session):
    ordered_groups = OrderedGroups.of(
        make_shuffled_df(session), ["key"], ["n"]
    ).running(
        position=ordered.position(),
        through=ordered.cumulative_sum("value"),
        before=ordered.sum_before("value"),
        total=ordered.group_sum("value"),
        greatest=ordered.max_before("value"),
        least=ordered.min_before("value"),
        last=ordered.forward_fill(F.col("value")),
        previous=ordered.previous("n"),
        following=ordered.next_value("n"),
    )
    expected = []
    for group in groups():
        for n, row in enumerate(group):
            exclusive_prefix, inclusive_prefix = get_non_null_values(
                group[:n]
            ), get_non_null_values(group[: n + 1])
            sums = [
                sum(values) if values else None
                for values in (
                    inclusive_prefix,
                    exclusive_prefix,
                    get_non_null_values(group),
                )
            ]
            max_min_last = (
                max(exclusive_prefix, default=None),
                min(exclusive_prefix, default=None),
                inclusive_prefix[-1] if inclusive_prefix else None,
            )
            expected.append(
                (
                    *row,
                    n + 1,
                    *sums,
                    *max_min_last,
                    n - 1 if n else None,
                    n + 1 if n + 1 < len(group) else None,
                )
            )
    assert get_sorted_rows(ordered_groups.rows()) == expected


def test_chained_steps_exclude_duplicates_and_filtered_rows(session):
    rows_with_duplicates = ROWS + ROWS[::7] + [ROWS[500]] * 800
    ordered_groups = (
        OrderedGroups.of(
            make_shuffled_df(session, rows_with_duplicates),
            ["key"],
            ["n"],
            has_copies=True,
        )
        .running(previous=ordered.previous("n"))
        .where(~F.col("n").eqNullSafe(F.col("previous")))
        .running(position=ordered.position())
        .where(F.col("value") == 9)
        .running(previous=ordered.previous("position"))
    )
    expected = []
    for group in groups([row for row in ROWS if row[2] == 9]):
        positions = [n + 1 for _, n, _ in group]
        expected += [
            (*row, *position_pair)
            for row, *position_pair in zip(group, positions, [None, *positions])
        ]
    assert (
        get_sorted_rows(
            ordered_groups.rows(), "key", "n", "value", "position", "previous"
        )
        == expected
    )


def test_exact_median(session):
    medians_df = ranking.exact_median(
        make_shuffled_df(session).dropna(), ["key"], "value", "median"
    )
    assert get_sorted_rows(medians_df) == [
        (group[0][0], statistics.median(get_non_null_values(group)))
        for group in groups()
        if get_non_null_values(group)
    ]


@pytest.mark.parametrize("count", [3, 1100])
def test_top_n_per_group(crowded, count):
    rows = ROWS + [("wide", n, None) for n in range(1200)]
    top_df = ranking.top_n_per_group(
        make_shuffled_df(crowded, rows), ["key"], ["n"], count, "rank"
    )
    assert get_sorted_rows(top_df) == [
        (*row, row[1] + 1) for row in rows if row[1] < count
    ]


def test_latest_per_key_ranks_nulls_lowest(spark):
    latest_df = ranking.latest_per_key(make_shuffled_df(spark), ["key"], ["value", "n"])
    expected = [
        max(group, key=lambda row: (-99 if row[2] is None else row[2], row[1]))
        for group in groups()
    ]
    assert get_sorted_rows(latest_df) == expected


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_respects_broadcast_threshold_with_identical_join_results(
    session, spark, how
):
    labels = {"hot": "a", "single": "b", "unused": "c"}
    fact_rows = ROWS + [(None, n, 0) for n in range(400)]
    lookup = Lookup.of(
        session.createDataFrame(list(labels.items()), "key string, label string")
    )
    assert lookup.fits_broadcast == (session is spark)
    expected = [
        (*row, labels.get(row[0]))
        for row in fact_rows
        if how == "left" or row[0] in labels
    ]
    assert (
        get_sorted_rows(
            lookup.attach_to(make_shuffled_df(session, fact_rows), ["key"], how)
        )
        == expected
    )
