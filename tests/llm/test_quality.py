"""Test perplexities against the recursive Kneser-Ney definition and the classifier against held-out labels."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from depthline.llm import quality, queries
from depthline.llm.kneser_ney import END, START, KneserNey, estimate_discounts
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    collect_rows,
    generate_text,
    read_sample_rows,
)

TRUSTED_TEXTS = [None, "", *(generate_text(seed, 150) for seed in range(20, 26))]
NGRAM_ORDER = 4


def extract_ngrams(text):
    padded = START * (NGRAM_ORDER - 1) + (text or "").encode() + END
    return [
        padded[end - NGRAM_ORDER : end] for end in range(NGRAM_ORDER, len(padded) + 1)
    ]


def build_reference_model():
    counts = {
        NGRAM_ORDER: Counter(
            ngram for text in TRUSTED_TEXTS for ngram in extract_ngrams(text)
        )
    }
    for n in range(NGRAM_ORDER - 1, 0, -1):
        counts[n] = Counter(ngram[1:] for ngram in counts[n + 1])
    discounts_by_order = {
        n: (0, *estimate_discounts(Counter(ngram_counts.values())))
        for n, ngram_counts in counts.items()
    }
    counts_by_context = defaultdict(list)
    for ngram, count in (
        entry for ngram_counts in counts.values() for entry in ngram_counts.items()
    ):
        counts_by_context[ngram[:-1]].append(count)

    def probability(ngram):
        if not ngram:
            return 1 / 256
        count = counts[len(ngram)][ngram]
        context_counts = counts_by_context[ngram[:-1]]
        discounts = discounts_by_order[len(ngram)]
        if not context_counts:
            return probability(ngram[1:])
        return (
            count
            - discounts[min(count, 3)]
            + sum(discounts[min(n, 3)] for n in context_counts) * probability(ngram[1:])
        ) / sum(context_counts)

    return probability


@pytest.fixture(scope="module")
def model(spark):
    return KneserNey.fit(
        create_documents_df(spark, enumerate(TRUSTED_TEXTS)), NGRAM_ORDER
    )


def test_estimates_discounts_from_counts_of_counts():
    assert estimate_discounts({1: 100, 2: 50, 3: 30, 4: 15}) == pytest.approx(
        (0.5, 1.1, 2.0)
    )
    assert (
        estimate_discounts({1: 5, 2: 1})
        == estimate_discounts({1: 1, 2: 1, 3: 90, 4: 1})
        == (0.5, 1.0, 1.5)
    )


def test_probabilities_sum_to_one_for_any_context(spark, model):
    contexts = [b"sta", b"?ta", b"???", START * 3]
    ngrams = [
        (int.from_bytes(context + bytes([next_byte]), "big"),)
        for context in contexts
        for next_byte in range(256)
    ]
    probabilities_df = model.probabilities(spark.createDataFrame(ngrams, "gram long"))
    totals_df = probabilities_df.groupBy(F.shiftright("gram", 8)).agg(
        F.sum("probability").alias("sum")
    )
    assert [total for (total,) in collect_rows(totals_df, "sum")] == pytest.approx(
        [1] * len(contexts)
    )


def test_edge_case_perplexities_match_reference_across_blocks(spark, model):
    probability = build_reference_model()
    rows = [*EDGE_CASE_ROWS, *[EDGE_CASE_ROWS[4]] * 30]
    expected = []
    for doc_id, text in rows:
        ngram_counts = Counter(extract_ngrams(text))
        neg_log_likelihood = -sum(
            count * math.log(probability(ngram))
            for ngram, count in ngram_counts.items()
        )
        expected.append(
            (str(doc_id), math.exp(neg_log_likelihood / ngram_counts.total()))
        )
    actual = collect_rows(
        quality.compute_perplexities(
            create_documents_df(spark, rows), model, block_bytes=10_000
        ),
        "doc_id",
        "perplexity",
    )
    assert sorted((str(n), value) for n, value in actual) == [
        (n, pytest.approx(value)) for n, value in sorted(expected)
    ]


def test_quantile_threshold_is_computed_per_language(spark, model):
    foreign_syllables = ("qui", "zb", "wy", "ta")
    rows = [(n, generate_text(n, 100), "home") for n in range(8)] + [
        (n, generate_text(n, 100, foreign_syllables), None) for n in range(8, 16)
    ]
    rows += [(16, generate_text(8, 100, foreign_syllables), "home"), (17, None, "rare")]
    classified_df = quality.classify_quality(create_documents_df(spark, rows), model)
    assert dict(collect_rows(classified_df, "doc_id", "keep")) == {
        n: n != 16 for n in range(18)
    }


def test_keeps_short_noisy_text_but_rejects_long_noisy_text(spark, model):
    noisy_text = f"x q z w j {generate_text(30, 20)}"
    rows = [(n, generate_text(n, 300)) for n in range(12)] + [
        (12, noisy_text),
        (13, " ".join([noisy_text] * 100)),
    ]
    classified_df = quality.classify_quality(create_documents_df(spark, rows), model)
    assert dict(collect_rows(classified_df, "doc_id", "keep")) == {
        n: n != 13 for n in range(14)
    }
    perplexity_by_id = dict(collect_rows(classified_df, "doc_id", "perplexity"))
    assert perplexity_by_id[12] > perplexity_by_id[13]


def test_empty_model_is_uniform_and_empty_input_returns_no_rows(spark):
    empty_model = KneserNey.fit(create_documents_df(spark, []), order=2)
    classified_df = quality.classify_quality(
        create_documents_df(spark, [(1, "any")]), empty_model
    )
    assert collect_rows(classified_df, "perplexity", "keep") == [
        (pytest.approx(256), True)
    ]
    assert (
        collect_rows(
            quality.classify_quality(create_documents_df(spark, []), empty_model)
        )
        == []
    )


def test_classifier_generalizes_to_held_out_sample_labels(spark, sample_dir, tmp_path):
    queries.load(spark, sample_dir).write.parquet(str(tmp_path / "documents.parquet"))
    queries.load(spark, sample_dir, "labels").where("doc_id % 2 = 0").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    keep_by_id = dict(
        collect_rows(queries.document_quality(spark, str(tmp_path)), "doc_id", "keep")
    )
    labels = read_sample_rows(sample_dir, "doc_id", "quality", table="labels")
    low_quality, high_quality = (
        [
            keep_by_id[doc_id]
            for doc_id, label in labels
            if doc_id % 2 and label == target_label
        ]
        for target_label in (0, 1)
    )
    assert (
        sum(high_quality) / len(high_quality) > 0.98
        and sum(low_quality) / len(low_quality) < 0.2
    )
