"""Test SimHash near-duplicate groups against brute-force pairwise comparison."""

import re
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from depthline.llm import queries, simhash
from depthline.llm.pigeonring import Ring
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    create_documents_df,
    collect_rows,
    generate_text,
    read_sample_rows,
)

ROWS = [
    *EDGE_CASE_ROWS,
    *[(50 + n, f"{generate_text(9, 1500)} variant {n}") for n in range(20)],
]


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * (hashes >> np.uint64(bit) & np.uint64(1)).sum() > len(hashes)
    )


def reference_components(fingerprints, max_distance=3):
    """Map each unsigned fingerprint to its connected component."""
    components = {value: {value} for value in fingerprints}
    for a, b in combinations(components, 2):
        if (a ^ b).bit_count() <= max_distance and components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def expected_rows(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    components = reference_components(value for _, value in fingerprints)
    rows_with_id = [row for row in fingerprints if row[0] is not None]
    return [
        (
            doc_id,
            fingerprint,
            min(
                (
                    member_id
                    for member_id, value in rows_with_id
                    if value in components[fingerprint]
                ),
                default=None,
            ),
        )
        for doc_id, fingerprint in fingerprints
    ]


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3, 4])
def test_all_differences_within_max_distance_pass_chain_filter_in_some_bucket(
    max_distance,
):
    ring = Ring(max_distance)
    bits = [1 << bit for bit in range(64)]
    differences = np.array(
        [
            sum(flipped_bits)
            for n in range(max_distance + 1)
            for flipped_bits in combinations(bits, n)
        ],
        np.uint64,
    )
    matched = np.zeros(len(differences), bool)
    for probe, mask in enumerate(ring.masks):
        in_bucket = np.flatnonzero(differences & np.uint64(mask) == 0)
        matched[in_bucket[ring.linked(differences[in_bucket], probe)]] = True
    assert matched.all()


def test_chain_filter_prunes_nearly_all_random_collisions():
    ring = Ring(3)
    differences = np.random.default_rng(0).integers(
        0, 2**64, 10_000, np.uint64
    ) & ~np.uint64(ring.masks[0])
    assert len(ring.chain_holds(differences, ring.starts[0][0])) < 10


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_bucket_splitting_preserves_pairs_within_max_distance(max_distance):
    ring = Ring(max_distance)
    bits = [1 << bit for bit in range(64)]
    differences = np.array(
        [sum(flipped_bits) for flipped_bits in combinations(bits, max_distance)],
        np.uint64,
    )
    for probe, mask in enumerate(ring.masks):
        in_bucket = differences[differences & np.uint64(mask) == 0]
        assert (
            (in_bucket[:, None] & np.array(ring.finer_masks(probe), np.uint64) == 0)
            .any(axis=1)
            .all()
        )


def test_skewed_bucket_avoids_all_pairs_comparison(spark):
    values = np.unique(np.random.default_rng(0).integers(0, 2**32, 5000))
    bucketed_df = simhash.assign_buckets(
        spark.createDataFrame(pa.table({"fingerprint": values})),
        Ring(3),
        block_rows=100,
    )
    bucket_sizes = np.array(
        collect_rows(bucketed_df.groupBy("probe", "bucket").count(), "count")
    )
    assert (bucket_sizes * (bucket_sizes - 1)).sum() < 0.01 * len(values) ** 2


@pytest.mark.parametrize("block_rows", [10, 50], ids=["split", "in_blocks"])
def test_components_match_reference_with_skewed_buckets_and_long_chains(
    spark, block_rows
):
    rng = Random(0)
    values = [rng.getrandbits(64) for _ in range(100)]
    values += [values[0] ^ rng.getrandbits(22) for _ in range(700)]
    for _ in range(40):
        values.append(values[-1] ^ sum(1 << bit for bit in rng.sample(range(64), 3)))
    signed_df = spark.createDataFrame(
        [((value + 2**63) % 2**64 - 2**63,) for value in values], "fingerprint long"
    )
    actual = {}
    for value, component in collect_rows(
        simhash.fingerprint_components(signed_df, 3, block_rows)
    ):
        actual.setdefault(component, set()).add(value % 2**64)
    expected = {
        frozenset(group)
        for group in reference_components(values).values()
        if len(group) > 1
    }
    assert len(expected) > 20
    assert set(map(frozenset, actual.values())) == expected


def test_edge_case_groups_match_reference(session):
    actual = collect_rows(simhash.near_duplicates(create_documents_df(session, ROWS)))
    assert Counter(
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in actual
    ) == Counter(expected_rows(ROWS))


def test_drop_near_duplicates_keeps_one_complete_row_per_group(spark):
    docs_df = create_documents_df(spark, ROWS)
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    canonical_rows = {
        row
        for row, (doc_id, _, group_id) in zip(ROWS, expected_rows(ROWS))
        if doc_id == group_id
    }
    assert collect_row_counts(deduplicated_df, "doc_id", "text") == Counter(
        canonical_rows
    )


@pytest.mark.parametrize(
    "operator", [simhash.near_duplicates, simhash.drop_near_duplicates]
)
def test_empty_input_returns_no_rows(spark, operator):
    assert collect_rows(operator(create_documents_df(spark, []))) == []


def test_sample_groups_match_reference(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "doc_id", "text")
    expected = {
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in expected_rows(rows)
    }
    assert (
        set(collect_rows(queries.near_duplicate_groups(spark, sample_dir))) == expected
    )
