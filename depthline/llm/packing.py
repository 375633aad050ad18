"""Pack documents into fixed-capacity training sequences, splitting only those that exceed the capacity.

The whole corpus is treated as one bin packing problem. Spark computes a histogram of piece lengths, `packing_plan`
turns it into placements, and each piece is matched to a placement by its rank among pieces of the same length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depthline.llm import arrays
from depthline.llm.frames import map_slices, materialize, select_text_columns
from depthline.llm.packing_plan import Placement, plan_packing
from depthline.llm.tokens import document_encoder_factory
from depthline.session import get_shuffle_partitions

_SALTS_PER_PARTITION = 4


def _split_token_ids(
    doc_ids: pa.Array, token_ids: pa.Array, capacity: int
) -> pa.RecordBatch:
    flat_ids, offsets = arrays.to_flat_ids(token_ids)
    doc_lengths = np.diff(offsets)
    piece_counts = -(-doc_lengths // capacity)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_idx = arrays.concat_ranges(0, piece_counts)
    end = doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
    start = (end - capacity).clip(0)
    columns = {
        "doc_id": doc_ids.take(doc_idx),
        "piece": piece_idx.astype(np.int32),
        "start": start,
        "length": end - start,
    }
    return pa.record_batch(
        columns
        | {
            "ids": arrays.from_flat_ids(
                flat_ids, arrays.lengths_to_offsets(end - start)
            )
        }
    )


def split_into_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it into `(doc_id, piece, start, length, ids)` rows.

    A document that fits in `capacity` yields one piece. Longer ones are split into pieces of `capacity` tokens, of
    which only the first may be shorter. A null or empty text yields one piece containing `end_id`. Rows with null or
    duplicate ids are processed normally, and other columns are ignored.
    """
    make_encoder = document_encoder_factory(docs.sparkSession, tokenizer_file, end_id)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = None
        for batch in batches:
            encode = encode or make_encoder()
            yield _split_token_ids(batch["doc_id"], *encode(batch["text"]), capacity)

    return map_slices(
        select_text_columns(docs),
        "text",
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _rank_within_length(items: DataFrame) -> DataFrame:
    """Add a zero-based `rank` within each length. Salting avoids skew, since most pieces may be at full capacity."""
    salt_count = _SALTS_PER_PARTITION * get_shuffle_partitions(items.sparkSession)
    salted = items.withColumn("lane", F.pmod(F.xxhash64("row"), F.lit(salt_count)))
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    rank_offsets = (
        salted.groupBy("length", "lane")
        .count()
        .select("length", "lane", preceding_count.alias("earlier"))
    )
    local_rank = F.row_number().over(
        Window.partitionBy("length", "lane").orderBy("row")
    )
    return salted.join(rank_offsets, ["length", "lane"]).withColumn(
        "rank", F.col("earlier") + local_rank - 1
    )


def _create_plan_df(spark: SparkSession, placements: list[Placement]) -> DataFrame:
    values = np.array(placements, np.int64).reshape(-1, len(Placement._fields))
    return spark.createDataFrame(pa.table(dict(zip(Placement._fields, values.T))))


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    group_count: int = 384,
    small_fraction: float = 0.25,
) -> DataFrame:
    """Assign each row of `pieces` a `sequence_id` and an `offset` within that sequence, based only on its `length`.

    Sequences are numbered from 0 and filled without gaps. A higher `group_count` wastes less space on rounding but
    takes longer to plan. Collect and broadcast sizes depend on `capacity` and `group_count`, not the piece count.

    Duplicate rows are placed separately. Rows whose length is null or outside 1 to `capacity` get nulls in both
    columns. Existing `sequence_id` and `offset` columns are replaced and all others are kept. Empty input gives an
    empty result.
    """
    length = F.col("length").cast("long")
    items = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("piece"),
        F.when(length.between(1, capacity), length).alias("length"),
        F.monotonically_increasing_id().alias("row"),
    )
    items = materialize(items, "pieces")
    valid_items = items.where(F.col("length").isNotNull())
    invalid_items = items.where(F.col("length").isNull())
    histogram = dict(valid_items.groupBy("length").count().collect())
    plan = _create_plan_df(
        pieces.sparkSession,
        plan_packing(histogram, capacity, group_count, small_fraction),
    )
    relative_rank = F.col("rank") - F.col("first_rank")
    assigned = (
        _rank_within_length(valid_items)
        .join(F.broadcast(plan), "length")
        .where((relative_rank >= 0) & (relative_rank < F.col("pieces")))
    )
    return assigned.select(
        "piece.*",
        (
            F.col("first_sequence")
            + F.call_function("div", relative_rank, F.col("per_sequence"))
        ).alias("sequence_id"),
        (
            F.col("offset") + relative_rank % F.col("per_sequence") * F.col("length")
        ).alias("offset"),
    ).unionByName(invalid_items.select("piece.*"), allowMissingColumns=True)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one `(sequence_id, ids, doc_ids, offsets)` row per sequence.

    `packed` is the output of `pack_pieces(split_into_pieces(...))`. `offsets` holds each piece's start position.
    """
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    sequences = (
        packed.where(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(sorted_pieces)
    )
    return sequences.select(
        "sequence_id",
        token_ids.alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )
