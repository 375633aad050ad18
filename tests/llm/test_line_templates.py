"""Tests for template mining against a plain Python reference implementation. All test lines are synthetic."""

import math
import re
from collections import Counter, defaultdict
from random import Random

import pytest

from depthline.llm import queries
from depthline.llm.line_templates import TemplateTree, drop_recurring_lines
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    create_documents_df,
    collect_rows,
    generate_text,
    read_sample_rows,
)


def expected_cleaned_rows(rows):
    lines = [
        (
            row,
            line_no,
            ["<digits>" if re.search("[0-9]", token) else token for token in tokens],
        )
        for row in rows
        for line_no, line in enumerate((row[1] or "").split("\n"))
        if (tokens := re.findall(r"[^\x20\x09-\x0D]+", line))
    ]
    support = Counter(
        (len(tokens), *tokens[:2], *indexed_token)
        for *_, tokens in lines
        for indexed_token in enumerate(tokens)
    )
    occurrences_by_template = defaultdict(set)
    for row, line_no, tokens in lines:
        token_supports = [
            support[(len(tokens), *tokens[:2], *indexed_token)]
            for indexed_token in enumerate(tokens)
        ]
        support_cutoff = sorted(token_supports)[-math.ceil(7 * len(tokens) / 10)]
        if support_cutoff >= 3:
            occurrences_by_template[
                tuple(
                    token if 2 * count > support_cutoff else None
                    for token, count in zip(tokens, token_supports)
                )
            ].add((row, line_no))
    dropped_lines = set().union(
        *(
            occurrences
            for occurrences in occurrences_by_template.values()
            if len({row for row, _ in occurrences}) >= 3
        )
    )
    return Counter(
        (
            doc_id,
            text
            and "\n".join(
                line
                for line_no, line in enumerate(text.split("\n"))
                if ((doc_id, text), line_no) not in dropped_lines
            ),
        )
        for doc_id, text in rows
    )


def test_drops_templates_with_variable_fields_and_preserves_prose(spark):
    bylines = zip(
        ("ada", "bo", "cy", "ada", "di"), ("news", "sport", "arts", "food", "news")
    )
    bodies = [
        f"{generate_text(n, 40)}\n\nsaid twice in {'ab'[n % 2] * (n // 2 + 1)}"
        for n in range(5)
    ]
    rows = [
        (
            n,
            f"Posted by {name} in {topic} with {n}7 replies from our readers\n{bodies[n]}\n  Page {n} of 9\r",
        )
        for n, (name, topic) in enumerate(bylines)
    ]
    below_threshold_rows = [
        (8, "only here\n" * 9),
        (8, "only here\n" * 9),
        (9, "only here"),
    ]
    cleaned_df = drop_recurring_lines(
        create_documents_df(spark, rows + below_threshold_rows),
        TemplateTree(similarity=0.8),
    )
    assert collect_row_counts(cleaned_df, "doc_id", "text") == Counter(
        [*enumerate(bodies), *below_threshold_rows]
    )


def test_keep_first_preserves_template_in_first_document(spark):
    rows = [(doc_id, f"Visitor number {n}") for n, doc_id in enumerate((7, None, 5, 6))]
    cleaned_df = drop_recurring_lines(create_documents_df(spark, rows), keep_first=True)
    assert dict(collect_rows(cleaned_df, "doc_id", "text")) == {
        5: "Visitor number 2",
        6: "",
        7: "",
        None: "",
    }


@pytest.mark.parametrize(
    "leaf_tokens", [1000, 200_000], ids=["across_tasks", "within_tasks"]
)
def test_matches_reference_on_edge_cases_and_skewed_leaves(session, leaf_tokens):
    rng = Random(0)

    def generate_line():
        return " ".join(
            rng.choices(
                ["a", "b", "c", "d", "e", "v1"], [9, 4, 2, 1, 1, 1], k=rng.randrange(12)
            )
        )

    rows = [
        *EDGE_CASE_ROWS,
        *[
            (
                doc_id,
                "\n".join(
                    [
                        generate_line(),
                        "the same footer",
                        generate_line(),
                        generate_line(),
                    ]
                ),
            )
            for doc_id in range(100, 400)
        ],
    ]
    docs_df = create_documents_df(session, rows)
    cleaned_df = drop_recurring_lines(docs_df, TemplateTree(leaf_tokens=leaf_tokens))
    assert cleaned_df.columns == [*docs_df.columns, "dropped_lines"]
    assert collect_row_counts(cleaned_df, "doc_id", "text") == expected_cleaned_rows(
        rows
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "\n \n")]], ids=["no_rows", "no_tokens"]
)
def test_empty_or_blank_input_is_unchanged(spark, rows):
    assert collect_row_counts(
        drop_recurring_lines(create_documents_df(spark, rows)), "doc_id", "text"
    ) == Counter(rows)


def test_matches_reference_on_sample_data(spark, sample_dir):
    actual = collect_rows(
        queries.documents_without_boilerplate(spark, sample_dir), "doc_id", "text"
    )
    assert Counter(actual) == expected_cleaned_rows(
        read_sample_rows(sample_dir, "doc_id", "text")
    )
