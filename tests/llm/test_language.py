"""Tests for language identification against a per-word Python reference scorer and on held-out documents."""

import math
from collections import Counter, defaultdict
from itertools import product

import pyarrow as pa
import pytest
import regex

from depthline.llm import language, queries
from depthline.llm.language import LanguageModel
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    create_documents_df,
    collect_rows,
    generate_text,
    read_sample_rows,
)
from tests.support import create_session, work_of

# Three synthetic test languages.
SYLLABLES = {
    "aa": ("ta", "ren", "mo", "ké"),
    "bb": ("ta", "zu", "ßol", "mo"),
    "cc": ("да", "ни", "ко"),
}
LABELLED_ROWS = [
    (n, generate_text(n, 30, syllables), lang)
    for lang, syllables in SYLLABLES.items()
    for n in range(3)
]
INVALID_ROWS = [(7, generate_text(7, 30), None), (8, None, "dd"), (None, "123", "dd")]


def extract_words(text):
    return [
        word
        for word in regex.findall(r"[\p{L}\p{M}]+", (text or "").lower())
        if regex.search(r"\p{L}", word)
    ]


def extract_features(word, size):
    padded = f" {word} " if size > 1 else word
    return (
        [padded[end - size : end] for end in range(size, len(padded) + 1)]
        if size
        else [word]
    )


def reference_prediction(text, counts):
    scores = dict.fromkeys(SYLLABLES, 0.0)
    for word in extract_words(text):
        for size in (0, 5, 4, 3, 2, 1):
            if known_features := [
                feature
                for feature in extract_features(word, size)
                if any(counts[lang, size][feature] for lang in scores)
            ]:
                for lang in scores:
                    feature_counts = counts[lang, size]
                    scores[lang] += sum(
                        math.log(
                            feature_counts[feature] / feature_counts.total() or 1e-7
                        )
                        for feature in known_features
                    ) / len(known_features)
                break
    best_lang = max(scores, key=scores.get)
    return best_lang, pytest.approx(
        1 / sum(math.exp(score - scores[best_lang]) for score in scores.values()),
        abs=1e-5,
    )


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(create_documents_df(spark, LABELLED_ROWS + INVALID_ROWS))


def test_unseen_words_back_off_to_shorter_ngrams(spark, model):
    counts = defaultdict(Counter)
    for _, text, lang in LABELLED_ROWS:
        for size in range(6):
            counts[lang, size].update(
                feature
                for word in extract_words(text)
                for feature in extract_features(word, size)
            )
    texts = [
        "ta",
        "MO, ta!",
        "tamotamotamo",
        "xtax",
        "xqß",
        "KÉ3zu",
        "qqq",
        "да ta",
        *(generate_text(n, 2) for n in range(40)),
    ]
    predictions = collect_rows(
        language.identify_language(create_documents_df(spark, enumerate(texts)), model),
        "text",
        "lang_pred",
        "score",
    )
    assert {text: prediction for text, *prediction in predictions} == {
        text: list(reference_prediction(text, counts)) for text in texts
    }


def test_fit_computes_all_word_and_ngram_frequencies(session):
    edge_cases = [
        (1, "", "aa"),
        (1, "ta " + "z" * 70, "aa"),
        (None, "Zu zu", "bb"),
        (2, "é", ""),
    ]
    rows = LABELLED_ROWS + LABELLED_ROWS[:2] + INVALID_ROWS + edge_cases
    counts = defaultdict(Counter)
    for _, text, lang in rows:
        for size in range(6):
            counts[lang, size].update(
                feature
                for word in extract_words(text)
                for feature in extract_features(word, size)
            )
    expected = {
        (lang, size, feature): pytest.approx(
            math.log(1e7 * count / feature_counts.total())
        )
        for (lang, size), feature_counts in counts.items()
        for feature, count in feature_counts.items()
        if lang is not None and len(feature) <= 64
    }
    fitted_model = LanguageModel.fit(create_documents_df(session, rows))
    assert expected == {
        (
            fitted_model.languages[level.languages[entry]].as_py(),
            level.size,
            feature,
        ): level.gains[entry]
        for level in fitted_model.levels
        for feature, start, end in zip(
            level.features.to_pylist(), level.bounds, level.bounds[1:]
        )
        for entry in range(start, end)
    }


def test_totals_are_broadcast_only_within_size_limit(
    spark, crowded, monkeypatch, capsys
):
    plans = []
    original_most_frequent = language._most_frequent

    def capture_plan(frequencies_df, count):
        frequencies_df.explain()
        plans.append(capsys.readouterr().out)
        return original_most_frequent(frequencies_df, count)

    monkeypatch.setattr(language, "_most_frequent", capture_plan)
    for session in (
        create_session(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}),
        crowded,
    ):
        LanguageModel.fit(create_documents_df(session, LABELLED_ROWS))
    assert "Exchange hashpartitioning" not in plans[0]
    assert "BroadcastExchange" not in plans[1]


def test_each_word_is_shuffled_once(spark):
    words = ["".join(letters) for letters in product("ab", repeat=12)]
    docs_df = create_documents_df(spark, [(1, " ".join(words), "aa")])
    with work_of(spark) as metrics:
        LanguageModel.fit(docs_df)
    assert len(words) <= metrics["shuffleWriteRecords"] < 1.1 * len(words)


@pytest.mark.parametrize("distinct", [5, 100])
def test_partial_aggregation_flushes_when_buffer_is_full(monkeypatch, distinct):
    monkeypatch.setattr(language, "_COUNTS_HELD", 10)
    words = [f"w{n % distinct}" for n in range(100)]
    batches = list(
        language._aggregate_counts(
            pa.table({"lang": ["aa"], "word": [word], "count": [1]}) for word in words
        )
    )
    counts = pa.Table.from_batches(batches).to_pydict()
    assert dict(zip(counts["word"], counts["count"])) == Counter(words)
    assert len(counts["word"]) == distinct and max(map(len, batches)) <= 11


def test_sorting_counts_reduces_shuffle_size(spark, monkeypatch):
    docs_df = spark.createDataFrame(
        [(generate_text(1, 20_000), lang) for lang in SYLLABLES],
        "text string, lang string",
    )

    def measure_shuffle_bytes():
        with work_of(spark) as metrics:
            LanguageModel.fit(docs_df)
        return metrics["shuffleWriteBytes"]

    sorted_bytes = measure_shuffle_bytes()
    monkeypatch.setattr(language, "_alike_together", lambda counts: counts.to_batches())
    assert sorted_bytes < 0.85 * measure_shuffle_bytes()


def test_only_texts_without_letters_are_undetermined(spark, model):
    predictions = collect_rows(
        language.identify_language(create_documents_df(spark, EDGE_CASE_ROWS), model),
        "doc_id",
        "text",
        "lang_pred",
        "score",
    )
    assert Counter(row[:2] for row in predictions) == Counter(EDGE_CASE_ROWS)
    for _, text, lang, score in predictions:
        assert (
            lang in SYLLABLES and 0 < score <= 1
            if extract_words(text)
            else (lang, score) == ("und", 0)
        )


def test_unknown_scripts_and_texts_without_letters_are_rejected(spark, model):
    valid_rows = [
        (1, generate_text(50, 20)),
        (1, generate_text(50, 20)),
        (None, "нида"),
    ]
    docs_df = create_documents_df(
        spark, [*valid_rows, (2, None), (3, "42"), (4, "日本語")]
    )
    filtered_df = language.filter_by_language_score(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert collect_row_counts(filtered_df, "doc_id", "text") == Counter(valid_rows)


def test_size_limited_model_identifies_every_language(spark):
    small_model = LanguageModel.fit(
        create_documents_df(spark, LABELLED_ROWS), max_entries=40
    )
    assert 30 < sum(len(level.gains) for level in small_model.levels) <= 40
    assert all(
        label == predicted
        for label, predicted in collect_rows(
            language.identify_language(
                create_documents_df(spark, LABELLED_ROWS), small_model
            ),
            "lang",
            "lang_pred",
        )
    )


def test_empty_model_predicts_undetermined_and_empty_input_returns_no_rows(
    spark, model
):
    empty_model = LanguageModel.fit(create_documents_df(spark, INVALID_ROWS))
    assert collect_rows(
        language.identify_language(
            create_documents_df(spark, [(1, "ta")]), empty_model
        ),
        "lang_pred",
        "score",
    ) == [("und", 0)]
    assert (
        collect_rows(language.identify_language(create_documents_df(spark, []), model))
        == []
    )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels = dict(read_sample_rows(sample_dir, "doc_id", "lang"))
    predictions = collect_rows(queries.document_languages(spark, sample_dir))
    label_matches = [
        lang == labels[doc_id] for doc_id, held_out, lang, _ in predictions if held_out
    ]
    assert (
        len(predictions) == len(labels)
        and 0.25 < len(label_matches) / len(predictions) < 0.4
    )
    assert sum(label_matches) / len(label_matches) > 0.99
