"""Word-based language identification with character n-gram backoff (Jauhiainen et al., 2016).

An in-vocabulary word is scored by its log frequency in each language. An out-of-vocabulary word is padded with a
space on each side and gets the mean score of its longest known n-grams. A language that lacks a known word or
n-gram receives a fixed penalty. The prediction is the language with the highest total over all words in the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthline.llm import arrays
from depthline.llm.frames import (
    map_column,
    map_slices,
    broadcast_model,
    materialize,
    temp_column_name,
    text_or_empty,
)
from depthline.operators.skew import Lookup

UNDETERMINED = "und"

_WORD_LEVEL = 0
_PENALTY = 7 * np.log(10)
_MAX_WORD_LENGTH = 64
_BINS_PER_DOUBLING = 16
_COUNTS_HELD = 1_000_000
_MAX_BUFFERED_COUNTS = 32_768
_WORD_BATCH_SIZE = 50_000
_FEATURE_KEY = ("lang", "size", "feature")
_WORD_COUNTS_SCHEMA = "lang string, word string, count long"
_FEATURE_COUNTS_SCHEMA = "lang string, size long, feature string, count long"


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize `texts` and return the distinct lowercase words, plus each occurrence's word index and text index.

    Whitespace-delimited chunks are deduplicated before regex matching, which avoids most of the work.
    """
    chunk_lists = pc.ascii_split_whitespace(texts)
    chunks = chunk_lists.flatten().dictionary_encode()
    parts = pc.split_pattern_regex(pc.utf8_lower(chunks.dictionary), r"[^\pL\pM]+")
    is_word = np.asarray(pc.match_substring_regex(parts.flatten(), r"\pL"))
    words = parts.flatten().filter(is_word).dictionary_encode()
    counts = np.bincount(
        np.asarray(parts.value_parent_indices())[is_word], minlength=len(parts)
    )
    chunk_idx = np.asarray(chunks.indices)
    word_idx = np.asarray(words.indices)[
        arrays.concat_ranges(
            arrays.lengths_to_offsets(counts)[chunk_idx], counts[chunk_idx]
        )
    ]
    return (
        words.dictionary,
        word_idx,
        np.repeat(np.asarray(chunk_lists.value_parent_indices()), counts[chunk_idx]),
    )


def _extract_features(words: pa.Array, size: int) -> tuple[pa.Array, np.ndarray]:
    """Return the n-grams of `size` characters (whole words for `_WORD_LEVEL`) and each one's source word index."""
    if size == _WORD_LEVEL:
        return words, np.arange(len(words))
    data, offsets = arrays.to_flat_bytes(
        pc.binary_join_element_wise("", words.cast(pa.string()), "", " " * (size > 1))
    )
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    starts = char_offsets[:-size]
    ends = char_offsets[size:]
    word_idx = arrays.offsets_to_row_indices(offsets)[starts]
    within_word = ends <= offsets[word_idx + 1]
    starts, lengths = starts[within_word], (ends - starts)[within_word]
    ngrams = arrays.from_flat_bytes(
        data[arrays.concat_ranges(starts, lengths)],
        arrays.lengths_to_offsets(lengths),
        pa.string(),
    )
    return ngrams, word_idx[within_word]


def _alike_together(counts: pa.Table) -> list[pa.RecordBatch]:
    """Sort and batch the rows so that adjacent ones share a text prefix, which improves shuffle compression."""
    *label_cols, text_col, count_col = counts.column_names
    counts = counts.append_column(
        "length", pc.binary_length(counts[text_col])
    ).combine_chunks()
    counts = counts.sort_by(
        [(name, "ascending") for name in (*label_cols, count_col, "length", text_col)]
    )
    return counts.drop_columns("length").to_batches(_MAX_BUFFERED_COUNTS)


def _aggregate_counts(tables: Iterator[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate `count` by key in a bounded buffer, flushing when it is still over half full after merging."""

    def sum_by_key(partials: list[pa.Table]) -> pa.Table:
        keys = partials[0].column_names[:-1]
        sums = (
            pa.concat_tables(partials)
            .group_by(keys, use_threads=False)
            .aggregate([("count", "sum")])
        )
        return sums.rename_columns([*keys, "count"])

    buffer = []
    for table in tables:
        buffer.append(table)
        if sum(map(len, buffer)) > _COUNTS_HELD:
            buffer = [sum_by_key(buffer)]
            if len(buffer[0]) > _COUNTS_HELD // 2:
                yield from _alike_together(buffer.pop())
    if buffer:
        yield from _alike_together(sum_by_key(buffer))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    for batch in batches:
        (words, word_idx, text_idx), labels = (
            _words(batch["text"]),
            batch["lang"].dictionary_encode(),
        )
        pair_counts = pc.value_counts(
            np.asarray(labels.indices, np.int64)[text_idx] * len(words) + word_idx
        )
        label_idx, word_idx = np.divmod(
            np.asarray(pair_counts.field("values")), max(1, len(words))
        )
        columns = [
            labels.dictionary.take(label_idx),
            words.take(word_idx),
            pair_counts.field("counts"),
        ]
        yield pa.table(columns, ["lang", "word", "count"])


def _count_features(
    batches: Iterator[pa.RecordBatch], sizes: list[int]
) -> Iterator[pa.Table]:
    for batch in batches:
        for size in sizes:
            features, word_idx = _extract_features(
                batch["word"].cast(pa.string()), size
            )
            lang = batch["lang"].take(word_idx)
            count = batch["count"].take(word_idx)
            yield pa.table(
                {
                    "lang": lang,
                    "size": np.full(len(word_idx), size),
                    "feature": features,
                    "count": count,
                }
            )


def _most_frequent(frequencies: DataFrame, count: int) -> pa.Table:
    """Collect up to `count` of the most frequent features, using a histogram cutoff to avoid a single-task sort."""
    binned = frequencies.withColumn(
        "rarity", F.floor(-_BINS_PER_DOUBLING * F.log2("frequency"))
    )
    histogram = sorted(binned.groupBy("rarity").count().collect())
    top_bins = [
        rarity
        for (rarity, _), total in zip(
            histogram, accumulate(size for _, size in histogram)
        )
        if total <= count
    ]
    top_features = binned.where(F.col("rarity") <= max(top_bins, default=-1))
    return top_features.select("lang", "size", "feature", "frequency").toArrow()


@dataclass(frozen=True)
class _BackoffLevel:
    """Sparse feature-by-language scores for whole words or n-grams of one size, stored as gains over the penalty."""

    size: int
    features: pa.Array
    bounds: np.ndarray
    languages: np.ndarray
    gains: np.ndarray

    @classmethod
    def of(cls, size: int, entries: pa.Table, languages: pa.Array) -> _BackoffLevel:
        entries = entries.filter(pc.field("size") == size).sort_by(
            [("feature", "ascending"), ("lang", "ascending")]
        )
        features = (
            entries["feature"].combine_chunks().cast(pa.string()).dictionary_encode()
        )
        gains = (_PENALTY + np.log(np.asarray(entries["frequency"]))).clip(0)
        offsets = arrays.lengths_to_offsets(np.bincount(np.asarray(features.indices)))
        return cls(
            size,
            features.dictionary,
            offsets,
            np.asarray(pc.index_in(entries["lang"], languages)),
            gains,
        )

    def score(
        self, words: pa.Array, language_count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the words with a known feature at this level, and each word's mean gain per language."""
        features, word_idx = _extract_features(words, self.size)
        feature_idx = np.asarray(pc.index_in(features, self.features).fill_null(-1))
        word_idx = word_idx[feature_idx >= 0]
        feature_idx = feature_idx[feature_idx >= 0]
        entry_counts = self.bounds[feature_idx + 1] - self.bounds[feature_idx]
        entry_idx = arrays.concat_ranges(self.bounds[feature_idx], entry_counts)
        flat_idx = (
            np.repeat(word_idx, entry_counts) * language_count
            + self.languages[entry_idx]
        )
        sums = np.bincount(
            flat_idx, self.gains[entry_idx], len(words) * language_count
        ).reshape(-1, language_count)
        match_counts = np.bincount(word_idx, minlength=len(words))
        return match_counts > 0, sums / match_counts.clip(1)[:, None]


@dataclass(frozen=True)
class LanguageModel:
    """A language identification model, with `languages` in byte order and `levels` in backoff order."""

    languages: pa.Array
    levels: list[_BackoffLevel]

    @classmethod
    def fit(
        cls, labelled: DataFrame, max_ngram_size: int = 5, max_entries: int = 500_000
    ) -> LanguageModel:
        """Fit word and n-gram frequencies on the full `text` of rows with a non-null `lang`, ignoring other columns.

        To bound the broadcast size, the model keeps at most `max_entries` (language, feature) pairs, chosen by
        relative frequency, and excludes words over 64 characters. Excluded words are scored by their n-grams.
        Languages with no words are omitted.
        """
        sizes = list(range(max_ngram_size, 0, -1))
        rows = labelled.select(
            F.col("lang").cast("string").alias("lang"), text_or_empty().alias("text")
        ).dropna()
        words = map_slices(
            rows,
            "text",
            lambda batches: _aggregate_counts(_count_words(batches)),
            _WORD_COUNTS_SCHEMA,
        )
        words = materialize(
            words.groupBy("lang", "word").agg(F.sum("count").alias("count")), "words"
        )
        ngrams = map_slices(
            words,
            "word",
            lambda batches: _aggregate_counts(_count_features(batches, sizes)),
            _FEATURE_COUNTS_SCHEMA,
        )
        # Counts are pre-aggregated in bounded memory. Repartition first so Spark does not buffer them again map-side.
        ngrams = (
            ngrams.repartition(*_FEATURE_KEY)
            .groupBy(*_FEATURE_KEY)
            .agg(F.sum("count").alias("count"))
        )
        word_features = words.select(
            "lang",
            F.lit(_WORD_LEVEL).alias("size"),
            F.col("word").alias("feature"),
            "count",
        )
        counts = materialize(ngrams, "ngrams").unionByName(word_features)
        totals = Lookup.of(
            counts.groupBy("lang", "size").agg(F.sum("count").alias("total"))
        )
        with_totals = totals.attach_to(counts, ["lang", "size"])
        frequencies = with_totals.withColumn(
            "frequency", F.col("count") / F.col("total")
        )
        entries = _most_frequent(
            frequencies.where(F.length("feature") <= _MAX_WORD_LENGTH), max_entries
        )
        languages = entries["lang"].unique().sort().cast(pa.string())
        return cls(
            languages,
            [
                _BackoffLevel.of(size, entries, languages)
                for size in [_WORD_LEVEL, *sizes]
            ],
        )

    def _word_gains(self, words: pa.Array) -> np.ndarray:
        gains = np.zeros((len(words), len(self.languages)), np.float32)
        unscored_idx = np.arange(len(words))
        for level in self.levels:
            if len(unscored_idx):
                is_known, gains[unscored_idx] = level.score(
                    words.take(unscored_idx), len(self.languages)
                )
                unscored_idx = unscored_idx[~is_known]
        return gains

    def predict(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return each text's predicted language and its softmax probability over the model's languages."""
        if not len(self.languages):
            return pa.repeat(UNDETERMINED, len(texts)), pa.repeat(0.0, len(texts))
        words, word_idx, text_idx = _words(texts.cast(pa.string()))
        batches = [
            words[start : start + _WORD_BATCH_SIZE]
            for start in range(0, len(words) + 1, _WORD_BATCH_SIZE)
        ]
        gains = np.concatenate([self._word_gains(batch) for batch in batches])
        scores = np.stack(
            [np.bincount(text_idx, column[word_idx], len(texts)) for column in gains.T],
            axis=1,
        )
        has_words = np.bincount(text_idx, minlength=len(texts)) > 0
        probabilities = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        predictions = self.languages.take(scores.argmax(axis=1))
        return pc.if_else(has_words, predictions, UNDETERMINED), pa.array(
            probabilities * has_words
        )


def _with_predictions(
    docs: DataFrame, model: LanguageModel, language: str, score: str
) -> DataFrame:
    get_model = broadcast_model(docs.sparkSession, model)
    return map_column(
        docs,
        "text",
        f"{language} string, {score} double",
        lambda: get_model().predict,
        keep_source=True,
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace `lang_pred` and `score` (0 to 1), based only on the full `text`. Does not shuffle.

    Null texts and texts without letters get `und` with score 0, as do all texts if the model has no languages.
    Ties are broken by language sort order; a text with no known features ties across all languages.
    """
    return _with_predictions(docs, model, "lang_pred", "score")


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows whose `identify_language` score exceeds `min_score`, with their columns unchanged."""
    language_col = temp_column_name("language")
    score_col = temp_column_name("score")
    return (
        _with_predictions(docs, model, language_col, score_col)
        .where(F.col(score_col) > min_score)
        .drop(language_col, score_col)
    )
