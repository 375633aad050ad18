"""Tests for exact deduplication against plain Python and SQL reference implementations."""

import hashlib
import re
from collections import Counter, defaultdict
from random import Random

import pytest

from depthline.llm import exact_dedup, queries, queries_sql
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    create_documents_df,
    collect_rows,
)
from tests.support import assert_results_equal, run_sql

ROWS = [
    *EDGE_CASE_ROWS,
    *[(100 + n, "a frequent text" + " " * (n % 3)) for n in range(300)],
    *[(102, "a frequent text  ")] * 50,
    (None, "a frequent text\n\n"),
    (7, "a\N{NO-BREAK SPACE}frequent text"),
]


def expected_duplicate_groups():
    groups = defaultdict(list)
    for doc_id, text in ROWS:
        groups[
            hashlib.sha256(
                re.sub(r"[\x20\x09-\x0D]", "", text or "").encode()
            ).hexdigest()
        ].append((doc_id, text))
    for group in groups.values():
        group.sort(key=lambda row: (-len(row[1] or ""), row[0] is None, row[0]))
    return groups


@pytest.mark.parametrize("counters", [1, 4, None])
def test_mark_duplicates_is_independent_of_heavy_hitters(spark, counters):
    expected = Counter(
        (doc_id, group[0][0], len(group), rank == 0, digest)
        for digest, group in expected_duplicate_groups().items()
        for rank, (doc_id, _) in enumerate(group)
    )
    assert (
        collect_row_counts(
            exact_dedup.mark_duplicates(create_documents_df(spark, ROWS), counters)
        )
        == expected
    )


def test_drop_duplicates_keeps_one_full_row_per_group(session):
    docs_df = create_documents_df(session, ROWS)
    deduplicated_df = exact_dedup.drop_duplicates(docs_df, counters=2)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_row_counts(deduplicated_df, "doc_id", "text") == Counter(
        group[0] for group in expected_duplicate_groups().values()
    )


def test_misra_gries_is_bounded_and_finds_all_heavy_hitters(spark):
    rng = Random(0)
    digests = [str(int(rng.paretovariate(0.6))) for _ in range(5000)]
    digests_df = spark.createDataFrame(
        [(n // 700, digest) for n, digest in enumerate(digests)],
        "stretch int, digest string",
    )
    summary = dict(collect_rows(exact_dedup.misra_gries(digests_df, 19)))
    counts = Counter(digests)
    assert len(summary) <= 19
    assert (
        summary.keys()
        >= {digest for digest, count in counts.items() if count > 500}
        != set()
    )
    assert all(0 < counts[digest] - count <= 250 for digest, count in summary.items())


@pytest.mark.parametrize(
    "operator", [exact_dedup.mark_duplicates, exact_dedup.drop_duplicates]
)
def test_empty_input_returns_no_rows(spark, operator):
    assert collect_rows(operator(create_documents_df(spark, []))) == []


def test_duplicate_groups_match_sql_on_sample_data(spark, sample_dir):
    expected = run_sql(queries_sql.EXACT_DUPLICATE_GROUPS, sample_dir)
    assert_results_equal(queries.exact_duplicate_groups(spark, sample_dir), expected)
