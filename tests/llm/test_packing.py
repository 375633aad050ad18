"""Test that packing places every piece exactly once, without gaps, in a near-minimal number of sequences."""

import math
import zlib
from collections import Counter, defaultdict
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from depthline.llm import packing, queries
from depthline.llm.packing_plan import build_linear_groups, plan_packing
from depthline.llm.queries import BYTE_TOKENIZER, END_ID
from depthline.llm.tokens import tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    create_documents_df,
    reference_token_ids,
    collect_rows,
    read_sample_rows,
)


def validate_and_count_sequences(placements, capacity):
    """Validate the `(sequence_id, offset, length)` placements and return the number of sequences they use."""
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    assert max(end_offsets.values(), default=0) <= capacity
    assert list(end_offsets) == list(range(len(end_offsets)))
    return len(end_offsets)


def count_planned_sequences(plan):
    return max(
        placement.first_sequence + placement.pieces // placement.per_sequence
        for placement in plan
    )


def expected_pieces(rows, capacity):
    for (doc_id, _), ids in zip(rows, reference_token_ids(text for _, text in rows)):
        ends = range(len(ids) // 4, 0, -capacity)[::-1]
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece, start, end - start, ids[4 * start : 4 * end]


def test_groups_have_equal_cardinality_even_across_ties():
    assert build_linear_groups({9: 1, 7: 5, 4: 2}, 3) == [{9: 1, 7: 2}, {7: 3}, {4: 2}]


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 40)),
    st.integers(1, 30),
    st.sampled_from([0, 0.1, 0.25, 1]),
)
def test_plan_places_each_piece_exactly_once(histogram, num_groups, small_share):
    placements, ranks = [], []
    for (
        length,
        first_rank,
        num_pieces,
        first_sequence,
        per_sequence,
        offset,
    ) in plan_packing(histogram, 60, num_groups, small_share):
        ranks += [(length, first_rank + n) for n in range(num_pieces)]
        placements += [
            (
                first_sequence + n // per_sequence,
                offset + n % per_sequence * length,
                length,
            )
            for n in range(num_pieces)
        ]
    assert sorted(ranks) == [
        (length, rank)
        for length, count in sorted(histogram.items())
        for rank in range(count)
    ]
    validate_and_count_sequences(placements, 60)


def test_configuration_packing_is_optimal_where_best_fit_is_not():
    histogram = {520: 600, 272: 600, 264: 600, 240: 1200}
    assert (
        count_planned_sequences(plan_packing(histogram, 1024, 5, small_share=1)) == 1100
    )
    assert (
        count_planned_sequences(plan_packing(histogram, 1024, 5, small_share=0.1))
        == 900
    )


@pytest.mark.parametrize("scale", [1, 10**9])
def test_plan_is_compact_and_near_optimal_at_any_scale(scale):
    rng = Random(0)
    length_counts = Counter(
        int(rng.lognormvariate(6.3, 1)) % 1024 + 1 for _ in range(20_000)
    )
    plan = plan_packing(
        {length: count * scale for length, count in length_counts.items()},
        1024,
        384,
        0.25,
    )
    assert len(plan) < 10_000
    assert (
        count_planned_sequences(plan)
        <= 1.005 * scale * sum(length_counts.elements()) / 1024
    )


def test_splits_packs_and_assembles_edge_case_documents(session):
    pieces_df = packing.split_into_pieces(
        create_documents_df(session, EDGE_CASE_ROWS),
        tokenizer_path(BYTE_TOKENIZER),
        END_ID,
        64,
    )
    packed_df = packing.pack_pieces(pieces_df, 64)
    rows = collect_rows(packed_df)
    assert Counter(row[:5] for row in rows) == Counter(
        expected_pieces(EDGE_CASE_ROWS, 64)
    )
    num_sequences = validate_and_count_sequences(
        [(sequence_id, offset, length) for *_, length, _, sequence_id, offset in rows],
        64,
    )

    sequences = dict(
        collect_rows(packing.assemble_sequences(packed_df), "sequence_id", "ids")
    )
    assert len(sequences) == num_sequences
    assert all(
        sequences[sequence_id][4 * offset :].startswith(ids)
        for *_, ids, sequence_id, offset in rows
    )


def test_rows_with_invalid_length_get_null_placement(spark):
    rows = [(length, "own", "own", "old") for length in (None, 0, 9, 8)]
    packed_df = packing.pack_pieces(
        spark.createDataFrame(
            rows, "length int, rank string, row string, offset string"
        ),
        8,
    )
    assert packed_df.columns == ["length", "rank", "row", "sequence_id", "offset"]
    placements = {
        length: placement
        for length, *placement in collect_rows(
            packed_df, "length", "sequence_id", "offset"
        )
    }
    assert placements == {8: [0, 0]} | dict.fromkeys((None, 0, 9), [None, None])


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(
            packing.pack_pieces(
                queries.build_checksummed_pieces(create_documents_df(spark, [])), 1024
            )
        )
        == []
    )


def test_sample_packs_within_one_percent_of_lower_bound(spark, sample_dir):
    packed_df = queries.packed_pieces(spark, sample_dir)
    pieces = expected_pieces(read_sample_rows(sample_dir, "doc_id", "text"), 1024)
    expected = [(*row, zlib.crc32(ids)) for *row, ids in pieces]
    assert collect_row_counts(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == Counter(expected)
    lower_bound = math.ceil(sum(row[3] for row in expected) / 1024)
    assert (
        validate_and_count_sequences(
            collect_rows(packed_df, "sequence_id", "offset", "length"), 1024
        )
        <= 1.01 * lower_bound
    )
