"""Near-duplicate detection with SimHash (Charikar, 2002), exact for the given Hamming distance threshold.

Exact duplicates share a fingerprint, so only distinct fingerprints are searched, bucketed by `pigeonring` masks.
An oversized bucket is split by a second ring over its remaining bits. Any bucket still too large for one step is
partitioned into blocks that are compared pairwise, so no bucket is truncated. Tasks emit a spanning forest instead of
all matching pairs, and the connected components form the duplicate groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthline.llm import arrays
from depthline.llm.frames import (
    document_key,
    map_column,
    deduplicate_by_key,
    materialize,
    temp_column_name,
    text_or_empty,
)
from depthline.llm.pigeonring import Ring
from depthline.operators.graph import connected_components
from depthline.operators.skew import Lookup
from depthline.operators.tiles import label_components

SEED = 42

_SHINGLE_BATCH_SIZE = 65_536
_PAIR_BATCH_SIZE = 1024 * 1024


def compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash as a bitwise strict majority of the XXH64 hashes of all shingles, including repeats.

    Words are split on ASCII whitespace, with A-Z lowercased. Fewer than `shingle_words` words form a single
    shingle, and text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while batch := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bit_counts += (
            np.unpackbits(np.frombuffer(batch, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(batch) // 8
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles), "big", signed=True
    )


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    def kernel(texts: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                [
                    compute_fingerprint(text, shingle_words)
                    for text in arrays.as_list(texts)
                ],
                pa.int64(),
            )
        ]

    keyed = docs.select(
        document_key().alias("key"), text_or_empty().cast("binary").alias("text")
    )
    return materialize(
        map_column(keyed, "text", "fingerprint long", lambda: kernel), "fingerprints"
    )


def _to_signed_int64(masks: list[int]) -> list[int]:
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _with_block_counts(entries: DataFrame, block_rows: int) -> tuple[DataFrame, Lookup]:
    """Return `entries` with each bucket's block count in `blocks`, plus a lookup of the multi-block buckets."""
    block_counts = entries.groupBy("probe", "bucket").agg(
        F.ceil(F.count("*") / block_rows).cast("int").alias("blocks")
    )
    large_buckets = Lookup.of(block_counts.where(F.col("blocks") > 1))
    return (
        large_buckets.attach_to(entries, ["probe", "bucket"], "left").fillna(
            {"blocks": 1}
        ),
        large_buckets,
    )


def assign_buckets(
    distinct_fingerprints: DataFrame, ring: Ring, block_rows: int
) -> DataFrame:
    """Return `(probe, bucket, fingerprint, blocks)` such that every near-duplicate pair shares at least one bucket.

    A bucket is split if that replicates its rows fewer times than pairwise block comparison would. At distance 3, a
    sub-bucket has at most 18 unconstrained bits, which bounds its size in any corpus. A sub-bucket's `probe` equals
    its parent's, modulo the number of masks.
    """
    fingerprint = F.col("fingerprint")
    num_probes = len(ring.masks)
    keys = F.array(
        *[
            fingerprint.bitwiseAND(F.lit(mask).cast("long"))
            for mask in _to_signed_int64(ring.masks)
        ]
    )
    entries = distinct_fingerprints.select(
        fingerprint, F.posexplode(keys).alias("probe", "bucket")
    )
    with_counts, large_buckets = _with_block_counts(entries, block_rows)
    is_oversized = F.col("blocks") > num_probes
    if large_buckets.is_empty or large_buckets.rows.where(is_oversized).isEmpty():
        return with_counts
    sub_bucket_masks = [
        (probe, probe + num_probes * index, mask)
        for probe in range(num_probes)
        for index, mask in enumerate(_to_signed_int64(ring.finer_masks(probe)), 1)
    ]
    masks = distinct_fingerprints.sparkSession.createDataFrame(
        sub_bucket_masks, "probe int, part int, mask long"
    )
    sub_buckets = (
        with_counts.where(is_oversized)
        .join(F.broadcast(masks), "probe")
        .select(
            fingerprint,
            F.col("part").alias("probe"),
            fingerprint.bitwiseAND(F.col("mask")).alias("bucket"),
        )
    )
    return with_counts.where(~is_oversized).unionByName(
        _with_block_counts(sub_buckets, block_rows)[0]
    )


def _build_tiles(entries: DataFrame) -> DataFrame:
    """Return `(probe, left, right)` for each pair of blocks in a bucket. An empty `right` marks a self-comparison."""
    num_blocks = F.col("blocks")
    block = F.col("block")
    partner = F.col("partner")
    return (
        entries.withColumn("block", F.pmod(F.hash("fingerprint"), num_blocks))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .withColumns(
            {"low": F.least(block, partner), "high": F.greatest(block, partner)}
        )
        .repartition("probe", "bucket", "low", "high")
        .groupBy("bucket", "probe", "low", "high")
        .agg(
            F.collect_list(F.when(block == F.col("low"), F.col("fingerprint"))).alias(
                "left"
            ),
            F.collect_list(F.when(block != F.col("low"), F.col("fingerprint"))).alias(
                "right"
            ),
        )
        .where(
            F.when(F.col("low") == F.col("high"), F.size("left") > 1).otherwise(
                F.size("right") > 0
            )
        )
        .select("probe", "left", "right")
    )


def _iter_pair_batches(
    tiles: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the candidate pairs in `tiles` as bounded batches of left and right fingerprints."""
    (left, left_offsets), (right, right_offsets) = arrays.flatten_lists(
        tiles["left"]
    ), arrays.flatten_lists(tiles["right"])
    fingerprints = np.concatenate([left, right])
    tile_ids = arrays.offsets_to_row_indices(left_offsets)
    is_self_join = np.diff(right_offsets)[tile_ids] == 0
    starts = np.where(
        is_self_join, np.arange(len(left)) + 1, len(left) + right_offsets[tile_ids]
    )
    pair_counts = (
        np.where(
            is_self_join,
            left_offsets[tile_ids + 1],
            len(left) + right_offsets[tile_ids + 1],
        )
        - starts
    )
    for low, high in arrays.stretches(
        arrays.lengths_to_offsets(pair_counts), _PAIR_BATCH_SIZE
    ):
        yield np.repeat(left[low:high], pair_counts[low:high]), fingerprints[
            arrays.concat_ranges(starts[low:high], pair_counts[low:high])
        ]


def _spanning_forest(edges: list[np.ndarray]) -> np.ndarray:
    """Reduce `edges` to at most one edge per fingerprint while preserving the connected components."""
    nodes, endpoints = np.unique(np.hstack(edges), return_inverse=True)
    roots = nodes[label_components(endpoints.reshape(2, -1), len(nodes))]
    return np.stack([nodes, roots])[:, nodes != roots]


def fingerprint_components(
    fingerprints: DataFrame, max_distance: int, block_rows: int = 1024
) -> DataFrame:
    """Return `(fingerprint, component)` for each fingerprint within `max_distance` bits of a different one."""
    ring = Ring(max_distance)

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in batches:
            edges = [np.empty((2, 0), np.int64)]
            probes = tiles["probe"].to_numpy() % len(ring.masks)
            for probe in np.unique(probes):
                for a, b in _iter_pair_batches(tiles.filter(probes == probe)):
                    matches = ring.linked((a ^ b).view(np.uint64), probe)
                    edges.append(_spanning_forest([np.stack([a[matches], b[matches]])]))
            yield pa.record_batch(list(_spanning_forest(edges)), names=["a", "b"])

    tiles = _build_tiles(
        assign_buckets(fingerprints.select("fingerprint").distinct(), ring, block_rows)
    )
    return connected_components(tiles.mapInArrow(find_edges, "a long, b long")).toDF(
        "fingerprint", "component"
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return `(key, fingerprint, component)` for every row."""
    fingerprints = _fingerprint_documents(docs, shingle_words)
    joined = Lookup.of(fingerprint_components(fingerprints, max_distance)).attach_to(
        fingerprints, ["fingerprint"], "left"
    )
    return joined.withColumn("component", F.coalesce("component", "fingerprint"))


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return `(doc_id, fingerprint, component_id)` for every row, where `component_id` is the group's smallest id.

    Documents match if their fingerprints differ in at most `max_distance` bits, and groups are the connected
    components of those matches. Null and blank texts have fingerprint 0 and are matched like any other. Duplicate
    rows are preserved. A group with only null ids has a null `component_id`. Other columns are ignored. Empty input
    produces empty output.
    """
    rows = _assign_components(docs, shingle_words, max_distance).select(
        "key.doc_id", "fingerprint", "component"
    )
    groups = rows.groupBy("component").agg(
        F.min("doc_id").alias("least_id"), F.count("*").alias("size")
    )
    with_min_id = Lookup.of(groups.where(F.col("size") > 1).drop("size")).attach_to(
        rows, ["component"], "left"
    )
    return with_min_id.select(
        "doc_id", "fingerprint", F.coalesce("least_id", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per `near_duplicates` group, with all columns, choosing the smallest id (nulls last)."""
    key = temp_column_name("key")
    min_key = F.min(F.struct(F.col("key.doc_id").isNull(), "key"))["key"]
    keys_to_keep = (
        _assign_components(docs, shingle_words, max_distance)
        .groupBy("component")
        .agg(min_key.alias(key))
    )
    return (
        deduplicate_by_key(docs.withColumn(key, document_key()), key, F.col(key))
        .join(keys_to_keep, key, "left_semi")
        .drop(key)
    )
