"""An interpolated modified Kneser-Ney model (Chen and Goodman, 1998) with counts stored in Spark DataFrames.

The model predicts UTF-8 bytes, so it needs no word boundaries and has no out-of-vocabulary words. Each n-gram is
packed into one integer in big-endian order. Two bytes that never occur in UTF-8 mark the start and end of a text.

An n-gram has at most 256 extensions on either side, so the joins in this module have no hot keys.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depthline.llm import arrays
from depthline.llm.frames import map_slices, materialize, text_or_empty

START, END = b"\xff", b"\xfe"
SYMBOLS = 256

_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_MAX_BUFFERED_NGRAMS = 2_000_000


def extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of the n-grams ending at each byte and end marker, and each text's offset into it."""
    data, offsets = arrays.to_flat_bytes(
        pc.binary_join_element_wise(START * 7, texts.cast(pa.binary()), END, b"")
    )
    windows = np.ndarray(len(data) - 7, ">i8", data, strides=1)
    is_predicted = np.ones(len(windows), bool)
    is_predicted[
        arrays.concat_ranges(offsets[1:-1] - 7, np.full(len(texts) - 1, 7))
    ] = False
    return (windows & (SYMBOLS**order - 1))[is_predicted], offsets - 7 * np.arange(
        len(offsets)
    )


def count_ngrams(slices: Iterable[pa.Array], order: int) -> Iterator[pa.RecordBatch]:
    """Yield `(gram, count)` batches for slices of texts. An n-gram repeats only if the buffer fills and is flushed."""
    buffer = pa.schema({"gram": pa.int64(), "count": pa.int64()}).empty_table()
    for texts in slices:
        counts = pa.table(
            pc.value_counts(extract_ngrams(texts, order)[0]).flatten(),
            buffer.column_names,
        )
        sums = (
            pa.concat_tables([buffer, counts])
            .group_by("gram", use_threads=False)
            .aggregate([("count", "sum")])
        )
        buffer = sums.rename_columns(buffer.column_names)
        if buffer.num_rows > _MAX_BUFFERED_NGRAMS:
            yield from buffer.to_batches()
            buffer = buffer.schema.empty_table()
    yield from buffer.to_batches()


def count_corpus_ngrams(docs: DataFrame, order: int) -> DataFrame:
    """Return a materialized `(gram, count)` table of all n-grams in `text`. Null text is treated as empty."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return count_ngrams((batch["text"] for batch in batches), order)

    partial_counts = map_slices(
        docs.select(text_or_empty().alias("text")),
        "text",
        count_partition,
        "gram long, count long",
    )
    return materialize(
        partial_counts.groupBy("gram").agg(F.sum("count").alias("count")), "ngrams"
    )


def estimate_discounts(counts_of_counts: Mapping[int, int]) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with each count from 1 to 4.

    Falls back to fixed discounts if the data is too sparse or skewed to produce positive estimates.
    """
    n = [counts_of_counts.get(count, 0) for count in range(5)]
    if not all(n[1:]):
        return _FALLBACK_DISCOUNTS
    discounts = tuple(
        count - (count + 1) * n[1] / (n[1] + 2 * n[2]) * n[count + 1] / n[count]
        for count in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else _FALLBACK_DISCOUNTS


def _suffix(num_bytes: int) -> Column:
    return F.col("gram") % F.lit(SYMBOLS**num_bytes)


@dataclass(frozen=True)
class KneserNey:
    """A model stored as `(n, context, backoff, shares)` rows. `shares` maps next bytes to discounted probabilities."""

    order: int
    contexts: DataFrame

    @classmethod
    def fit(cls, reference_docs: DataFrame, order: int = 5) -> KneserNey:
        """Fit on the full `text` of `reference_docs`, treating null as empty. An empty corpus gives a uniform model."""
        if not 1 <= order <= 7:
            raise ValueError("the order must be from 1 to 7")
        counts_by_order = {order: count_corpus_ngrams(reference_docs, order)}
        # Lower orders use continuation counts: the number of distinct bytes that precede the n-gram.
        for n in range(order - 1, 0, -1):
            counts_by_order[n] = (
                counts_by_order[n + 1].groupBy(_suffix(n).alias("gram")).count()
            )
        counts = reduce(
            DataFrame.unionByName,
            (df.withColumn("n", F.lit(n)) for n, df in counts_by_order.items()),
        )
        counts = materialize(counts, "adjusted-counts")
        counts_of_counts = (
            counts.where(F.col("count") <= 4)
            .groupBy("n", "count")
            .agg(F.count("*"))
            .collect()
        )
        discounts = [
            estimate_discounts(
                {
                    count: num_grams
                    for n, count, num_grams in counts_of_counts
                    if n == size
                }
            )
            for size in range(order + 1)
        ]
        discount = F.array(*[F.lit(list(row)) for row in discounts])[F.col("n")][
            F.least("count", F.lit(3)) - 1
        ]
        contexts = counts.groupBy("n", F.shiftright("gram", 8).alias("context")).agg(
            F.sum("count").alias("total"),
            F.sum(discount).alias("taken"),
            F.map_from_entries(
                F.collect_list(F.struct(_suffix(1), F.col("count") - discount))
            ).alias("left"),
        )
        discounted_probs = F.transform_values(
            "left", lambda _, count: count / F.col("total")
        ).alias("shares")
        backoff = (F.col("taken") / F.col("total")).alias("backoff")
        return cls(
            order,
            materialize(
                contexts.select("n", "context", backoff, discounted_probs), "kneser-ney"
            ),
        )

    def probabilities(self, grams: DataFrame, n: int | None = None) -> DataFrame:
        """Return `(gram, probability)` with P(last byte | preceding bytes) for each distinct `gram` of `n` bytes.

        `grams` is scanned once per order, so it should be materialized.
        """
        n = self.order if n is None else n
        distinct_grams = grams.select("gram").distinct()
        contexts = self.contexts.where(F.col("n") == n)
        joined = distinct_grams.withColumn("context", F.shiftright("gram", 8)).join(
            contexts, "context", "left"
        )
        joined = joined.select(
            "gram",
            _suffix(n - 1).alias("suffix"),
            F.coalesce(F.try_element_at("shares", _suffix(1)), F.lit(0.0)).alias(
                "share"
            ),
            F.coalesce("backoff", F.lit(1.0)).alias("backoff"),
        )
        if n == 1:
            joined = joined.withColumn("shorter", F.lit(1 / SYMBOLS))
        else:
            lower_order_probs = self.probabilities(
                distinct_grams.select(_suffix(n - 1).alias("gram")), n - 1
            )
            joined = joined.join(
                lower_order_probs.toDF("suffix", "shorter"), "suffix", "left"
            )
        return joined.select(
            "gram",
            (F.col("share") + F.col("backoff") * F.col("shorter")).alias("probability"),
        )
