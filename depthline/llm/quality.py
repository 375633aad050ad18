"""Score document quality by perplexity under a language model trained on trusted text.

The model stays distributed. Documents are hash-partitioned into blocks, each block's distinct n-grams are looked up
with a join against the sharded counts, and the block is scored from the resulting probabilities.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depthline.llm import arrays
from depthline.llm.frames import map_slices, materialize, select_text_columns
from depthline.llm.kneser_ney import (
    KneserNey,
    count_corpus_ngrams,
    count_ngrams,
    extract_ngrams,
)
from depthline.operators.skew import Lookup
from depthline.session import get_shuffle_partitions

_BINS_PER_DOUBLING = 1000
_COMPRESSED_SCHEMA = (
    "doc_id long, lang string, n_bytes long, block int, packed binary, copies long"
)
_SCORED_SCHEMA = (
    "doc_id long, lang string, n_bytes long, copies long, perplexity double"
)


def _compress_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress texts for the shuffle, far better than Spark would, and collapse duplicate rows into counts."""
    compress = zstandard.ZstdCompressor(level=1).compress
    for batch in batches:
        compressed = pa.array(
            map(compress, arrays.as_list(batch["text"].cast(pa.binary()))), pa.binary()
        )
        table = pa.table(batch.drop_columns("text").append_column("packed", compressed))
        row_counts = table.group_by(table.column_names, use_threads=False).aggregate(
            [([], "count_all")]
        )
        yield from row_counts.rename_columns(
            [*table.column_names, "copies"]
        ).to_batches()


def _decompress_texts(block: pa.Table) -> Iterator[pa.Array]:
    decompress = zstandard.ZstdDecompressor().decompress
    for start, end in arrays.stretches(
        arrays.lengths_to_offsets(np.asarray(block["n_bytes"])), arrays.SLICE_BYTES
    ):
        yield pa.array(
            map(decompress, arrays.as_list(block["packed"][start:end])), pa.binary()
        )


def compute_perplexities(
    docs: DataFrame, model: KneserNey, block_bytes: int = 64 * 1024 * 1024
) -> DataFrame:
    """Return `(doc_id, lang, n_bytes, perplexity)` for every row.

    Perplexity is per byte over the full text, including the end-of-text marker. Null text is treated as empty, so
    only that marker is scored. Each task holds about `block_bytes` of text.
    """
    spark, order = docs.sparkSession, model.order
    rows = select_text_columns(docs, F.col("lang").cast("string").alias("lang"))
    rows = rows.withColumn("n_bytes", F.octet_length("text").cast("long"))
    total_bytes = rows.agg(F.sum("n_bytes")).first()[0] or 0
    num_blocks = max(
        spark.sparkContext.defaultParallelism, math.ceil(total_bytes / block_bytes)
    )
    rows_with_block = rows.withColumn(
        "block", F.pmod(F.hash("doc_id", "text"), F.lit(num_blocks))
    )
    num_partitions = max(num_blocks, get_shuffle_partitions(spark))
    blocks = map_slices(
        rows_with_block, "text", _compress_documents, _COMPRESSED_SCHEMA
    ).repartition(num_partitions, "block")

    def get_distinct_ngrams(block: pa.Table) -> pa.Table:
        ngrams = (
            pa.Table.from_batches(count_ngrams(_decompress_texts(block), order))["gram"]
            .unique()
            .sort()
        )
        return pa.table(
            {"asker": pa.repeat(block["block"][0], len(ngrams)), "gram": ngrams}
        )

    def score_block(block: pa.Table, lookup: pa.Table) -> pa.Table:
        keys = lookup["gram"].combine_chunks()
        losses = -np.log(np.asarray(lookup["probability"]))
        mean_losses = []
        for texts in _decompress_texts(block):
            ngrams, offsets = extract_ngrams(texts, order)
            mean_losses.append(
                np.add.reduceat(
                    losses[np.asarray(pc.index_in(ngrams, keys))], offsets[:-1]
                )
                / np.diff(offsets)
            )
        return block.drop_columns(["block", "packed"]).append_column(
            "perplexity", [np.exp(np.concatenate(mean_losses))]
        )

    block_ngrams = blocks.groupBy("block").applyInArrow(
        get_distinct_ngrams, "asker int not null, gram long not null"
    )
    probabilities = materialize(
        model.probabilities(count_corpus_ngrams(docs, order)), "probabilities"
    )
    block_probs = block_ngrams.join(
        probabilities.hint("merge"), "gram", "left"
    ).repartition(num_partitions, "asker")
    scored = (
        blocks.groupBy("block")
        .cogroup(block_probs.groupBy("asker"))
        .applyInArrow(score_block, _SCORED_SCHEMA)
    )
    return scored.withColumn("copies", F.explode(F.sequence(F.lit(1), "copies"))).drop(
        "copies"
    )


def compute_language_quantiles(scored: DataFrame, quantile: float) -> DataFrame:
    """Return `(lang, quantile)` with each language's perplexity at the given `quantile`, accurate to 0.1%.

    Uses a histogram of all documents, which reduces a language of any size to a few thousand rows.
    """
    counts = scored.groupBy(
        "lang", F.ceil(F.log2("perplexity") * _BINS_PER_DOUBLING).alias("bin")
    ).count()
    lang_window = Window.partitionBy("lang")
    reaches_quantile = F.sum("count").over(
        lang_window.orderBy("bin")
    ) >= quantile * F.sum("count").over(lang_window)
    upper_bins = (
        counts.withColumn("reached", reaches_quantile).where("reached").groupBy("lang")
    )
    return upper_bins.agg(
        F.pow(F.lit(2.0), F.min("bin") / _BINS_PER_DOUBLING).alias("quantile")
    )


def classify_quality(
    docs: DataFrame,
    model: KneserNey,
    quantile: float = 0.75,
    tolerance: float = 1.15,
    noise: float = 4.0,
) -> DataFrame:
    """Return the output of `compute_perplexities` with `threshold` and `keep` columns added.

    `keep` is true for perplexities up to `tolerance` times the language's perplexity at `quantile`. Log perplexity
    is a mean over n bytes and has higher variance for short texts, so it may exceed that limit by `noise / sqrt(n)`.
    With `tolerance=1` and `noise=0`, the fraction kept in each language is `quantile`. Increase `tolerance` for a
    corpus whose good documents vary widely.

    A null `lang` is treated as a separate language. Equal perplexities get the same decision, and duplicate rows
    are preserved. Columns other than `doc_id`, `text` and `lang` are ignored. Empty input produces empty output.
    """
    scored = materialize(compute_perplexities(docs, model), "perplexities")
    # Wrap the join key in a struct to make the join null-safe.
    lang_key = F.struct("lang").alias("language")
    quantiles = Lookup.of(
        compute_language_quantiles(scored, quantile).select(lang_key, "quantile")
    )
    threshold = (
        F.col("quantile") * tolerance * F.exp(noise / F.sqrt(F.col("n_bytes") + 1))
    )
    with_quantiles = quantiles.attach_to(scored.select("*", lang_key), ["language"])
    keep = F.col("perplexity") <= threshold
    return with_quantiles.select(
        *scored.columns, threshold.alias("threshold"), keep.alias("keep")
    )
