"""Test that each stage of the corpus pipeline operates only on its input."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from depthline.llm.frames import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    reference_token_ids,
    collect_rows,
    generate_text,
    read_sample_rows,
)


def collect_stage_outputs(spark, rows):
    docs_df = create_documents_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    results = [docs_df]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], "unused"), name))
    assert [result.dtypes for result in results[:-1]] == [docs_df.dtypes] * len(
        corpus_pipeline.STAGES
    )
    return results[1:]


def test_each_stage_removes_expected_content(spark):
    # The password is fake test data.
    texts = [
        generate_text(0, 4000),
        "1 2 3",
        generate_text(0, 4000).replace(" ", "", 5),
        generate_text(0, 4000) + " ta",
        "ta passwd=madeup1",
    ]
    *filtered_dfs, packed_df = collect_stage_outputs(
        spark, [(doc_id, text, "aa") for doc_id, text in enumerate(texts)]
    )
    ids_by_stage = [
        sorted(doc_id for (doc_id,) in collect_rows(docs_df, "doc_id"))
        for docs_df in filtered_dfs
    ]
    assert ids_by_stage == [[0, 2, 3, 4], [0, 3, 4], [0, 4], [0, 4]]

    expected_texts = {0: texts[0], 4: "ta passwd=[SECRET]"}
    assert sorted(collect_rows(filtered_dfs[-1], "doc_id", "text", "n_chars")) == [
        (doc_id, text, len(text)) for doc_id, text in expected_texts.items()
    ]
    token_counts = Counter()
    for doc_id, length in collect_rows(packed_df, "doc_id", "length"):
        token_counts[doc_id] += length
    assert token_counts == {
        doc_id: len(ids) // 4
        for doc_id, ids in zip(
            expected_texts, reference_token_ids(expected_texts.values())
        )
    }


@pytest.mark.parametrize(
    "rows",
    [[], [(*row, "aa" if n % 4 else None) for n, row in enumerate(EDGE_CASE_ROWS)]],
    ids=len,
)
def test_all_stages_handle_empty_and_edge_case_input(spark, rows):
    *_, redacted_df, packed_df = collect_stage_outputs(spark, rows)
    assert bool(redacted_df.count()) == bool(rows)
    assert (
        packed_df.where("piece = 0").count()
        == redacted_df.count()
        == redacted_df.select("text").distinct().count()
    )


def test_pipeline_deduplicates_sample_and_retains_nearly_all_distinct_texts(
    spark, sample_dir
):
    texts = dict(read_sample_rows(sample_dir, "doc_id", "text"))
    retained_texts = [
        texts[doc_id]
        for (doc_id,) in collect_rows(
            corpus_pipeline.run(spark, sample_dir).where("piece = 0"), "doc_id"
        )
    ]
    assert (
        len(retained_texts)
        == len(set(retained_texts))
        > 0.99 * len(set(texts.values()))
    )
