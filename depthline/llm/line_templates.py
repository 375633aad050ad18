"""Boilerplate removal: drop lines whose template recurs across documents, even if their variable fields differ.

Lines are parsed like log messages, using a fixed-depth parse tree (He et al., 2017). Tokens containing a digit are
masked as variable fields up front. Each line is routed to a leaf by its token count and then its leading tokens.

Within a leaf, a token's support is the number of lines that have it at the same position. A line's constants are
the top `similarity` fraction of its tokens by support, plus any others with more than half the minimum support of
that set; the remaining tokens are variable fields. Using counts instead of sequential comparisons makes templates
independent of line order and allows a leaf of any size to be distributed across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depthline.llm import arrays
from depthline.llm.expressions import let
from depthline.llm.frames import (
    document_key,
    map_slices,
    materialize,
    temp_column_name,
    text_or_empty,
)
from depthline.operators.skew import Lookup

_KEY_TYPE = "struct<doc_id: long, text_hash: long>"
_LINES_SCHEMA = f"key {_KEY_TYPE}, line_no int, leaf long, tokens array<int>"
_TEMPLATES_SCHEMA = f"key {_KEY_TYPE}, line_no int, template long"
_LINE_OVERHEAD_TOKENS = 50
_TOKEN_BATCH_SIZE = 2_000_000


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, which makes sums of hashes safe to use as keys."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (values ^ (values >> np.uint64(31))).view(np.int64)


def _placed(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash each token together with its position in the line."""
    return _mix64((arrays.concat_ranges(0, np.diff(offsets)) << 32) + tokens)


@dataclass(frozen=True)
class TemplateTree:
    """A line template parser. A template is recurring if it appears in at least `min_documents` documents.

    Leaves with more than `leaf_tokens` tokens are split across tasks, which does not affect the result.
    """

    leading_tokens: int = 2
    similarity: float = 0.7
    min_documents: int = 3
    leaf_tokens: int = 200_000

    def parse(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return `(key, line_no, leaf, tokens)` for each non-blank line. Tokens are hashed; variable fields are 0."""
        lines = pc.split_pattern(batch["text"], "\n")
        token_lists = pc.ascii_split_whitespace(lines.flatten())
        words = token_lists.flatten().dictionary_encode()
        vocabulary = arrays.as_list(words.dictionary.cast(pa.binary()))
        hashes = np.fromiter(
            map(xxhash.xxh32_intdigest, vocabulary), np.uint32, len(vocabulary)
        ).view(np.int32)
        hashes[np.asarray(pc.match_substring_regex(words.dictionary, "[0-9]"))] = 0
        is_token = np.asarray(pc.binary_length(token_lists.flatten())) > 0
        tokens = hashes[np.asarray(words.indices)[is_token]]
        counts = np.bincount(
            np.asarray(token_lists.value_parent_indices())[is_token],
            minlength=len(token_lists),
        )
        non_blank_idx = np.flatnonzero(counts)
        counts, offsets = counts[non_blank_idx], arrays.lengths_to_offsets(
            counts[non_blank_idx]
        )
        prefix_lengths = np.minimum(counts, max(1, self.leading_tokens))
        prefix_hashes = _placed(
            tokens[arrays.concat_ranges(offsets[:-1], prefix_lengths)],
            arrays.lengths_to_offsets(prefix_lengths),
        )
        columns = {
            "key": batch["key"].take(
                np.asarray(lines.value_parent_indices())[non_blank_idx]
            ),
            "line_no": arrays.concat_ranges(0, np.asarray(lines.value_lengths()))[
                non_blank_idx
            ].astype(np.int32),
            "leaf": _mix64(
                np.add.reduceat(
                    prefix_hashes, arrays.lengths_to_offsets(prefix_lengths)[:-1]
                )
                + counts
            ),
            "tokens": pa.ListArray.from_arrays(offsets, tokens),
        }
        return pa.record_batch(columns)

    def generalise(self, lines: pa.RecordBatch, support: np.ndarray) -> pa.RecordBatch:
        """Return `(key, line_no, template)` for lines with enough support to recur. `template` is a hash."""
        tokens, offsets = arrays.flatten_lists(lines["tokens"])
        line_idx = arrays.offsets_to_row_indices(offsets)
        stride = support.max() + 1
        min_constants = (
            np.ceil(np.diff(offsets) * self.similarity - 1e-9).astype(np.int64).clip(1)
        )
        min_support = (
            np.sort(line_idx * stride + support)[offsets[1:] - min_constants] % stride
        )
        constants = np.where(
            2 * support > min_support[line_idx], _placed(tokens, offsets), 0
        )
        template_hashes = _mix64(
            np.add.reduceat(constants, offsets[:-1]) + np.asarray(lines["leaf"])
        )
        templates = lines.select(["key", "line_no"]).append_column(
            "template", pa.array(template_hashes)
        )
        return templates.filter(min_support >= self.min_documents)


def _rebatch_by_leaf(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup lines into batches of bounded size without splitting a leaf. The input must be sorted by leaf."""
    buffer = []
    for batch in batches:
        lines = pa.concat_batches([*buffer, batch])
        leaf_starts = np.unique(np.asarray(lines["leaf"]), return_index=True)[1]
        for start, end in arrays.stretches(
            arrays.flatten_lists(lines["tokens"])[1][leaf_starts], _TOKEN_BATCH_SIZE
        ):
            yield lines[leaf_starts[start] : leaf_starts[end]]
        buffer = [lines[leaf_starts[-1] :]]
    yield from buffer


def _cells(lines: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct cells and each token's cell index. A cell is a hash of (leaf, position, token)."""
    tokens, offsets = arrays.flatten_lists(lines["tokens"])
    hashes = _placed(tokens, offsets) + np.repeat(
        np.asarray(lines["leaf"]), np.diff(offsets)
    )
    cells = pa.array(hashes).dictionary_encode()
    return cells.dictionary, np.asarray(cells.indices)


def _assign_templates_within_tasks(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    def assign_templates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_leaf(batches):
            _, cell_idx = _cells(batch)
            yield tree.generalise(batch, np.bincount(cell_idx)[cell_idx])

    return (
        lines.drop("load")
        .repartition("leaf")
        .sortWithinPartitions("leaf")
        .mapInArrow(assign_templates, _TEMPLATES_SCHEMA)
    )


def _assign_templates_across_tasks(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Assign templates for skewed leaves by salting them into blocks and summing shared cell counts across blocks."""
    salt = F.pmod(
        F.xxhash64(F.monotonically_increasing_id()),
        F.ceil(F.col("load") / tree.leaf_tokens),
    )
    blocks = materialize(
        lines.withColumn("block", F.xxhash64("leaf", salt)).drop("load"),
        "crowded-leaves",
    )

    def count_cells(block: pa.Table) -> pa.Table:
        cells, cell_idx = _cells(pa.concat_batches(block.to_batches()))
        return pa.table(
            {
                "block": pa.repeat(block["block"][0], len(cells)),
                "cell": cells,
                "count": np.bincount(cell_idx),
            }
        )

    def assign_templates(block: pa.Table, totals: pa.Table) -> pa.Table:
        batch = pa.concat_batches(block.to_batches())
        cells, cell_idx = _cells(batch)
        support = np.bincount(cell_idx)
        support[np.asarray(pc.index_in(totals["cell"], cells))] = totals["total"]
        return pa.table(tree.generalise(batch, support[cell_idx]))

    counts = materialize(
        blocks.groupBy("block").applyInArrow(
            count_cells, "block long, cell long, count long"
        ),
        "cells",
    )
    cell_stats = counts.groupBy("cell").agg(
        F.sum("count").alias("total"), F.count("*").alias("blocks")
    )
    totals = Lookup.of(cell_stats.where(F.col("blocks") > 1).drop("blocks")).attach_to(
        counts.drop("count"), ["cell"]
    )
    return (
        blocks.groupBy("block")
        .cogroup(totals.groupBy("block"))
        .applyInArrow(assign_templates, _TEMPLATES_SCHEMA)
    )


def find_recurring_lines(
    docs: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Return `(key, line_no, template, documents, first_doc_id)` for each line with a recurring template.

    `key` is the `document_key`, so rows with the same id and text count as one document. Line numbers start at 0.
    """
    keyed = docs.select(document_key().alias("key"), text_or_empty().alias("text"))
    lines = map_slices(
        keyed, "text", lambda batches: map(tree.parse, batches), _LINES_SCHEMA
    )
    leaf_loads = lines.groupBy("leaf").agg(
        F.sum(F.size("tokens") + _LINE_OVERHEAD_TOKENS).alias("load")
    )
    skewed_leaves = Lookup.of(leaf_loads.where(F.col("load") > tree.leaf_tokens))
    with_load = skewed_leaves.attach_to(lines, ["leaf"], "left")
    templates = _assign_templates_within_tasks(
        with_load.where(F.col("load").isNull()), tree
    )
    if not skewed_leaves.is_empty:
        templates = templates.unionByName(
            _assign_templates_across_tasks(
                with_load.where(F.col("load").isNotNull()), tree
            )
        )
    templates = materialize(templates, "line-templates")
    template_stats = templates.groupBy("template").agg(
        F.count_distinct(F.xxhash64("key")).alias("documents"),
        F.min("key.doc_id").alias("first_doc_id"),
    )
    recurring = Lookup.of(
        template_stats.where(F.col("documents") >= tree.min_documents)
    )
    return recurring.attach_to(templates, ["template"]).select(
        "key", "line_no", "template", "documents", "first_doc_id"
    )


def drop_recurring_lines(
    docs: DataFrame, tree: TemplateTree = TemplateTree(), keep_first: bool = False
) -> DataFrame:
    """Remove recurring lines from `text`, and add or replace `dropped_lines` with their line numbers.

    Every line reported by `find_recurring_lines` is removed, so deduplicate documents first, or set `keep_first` to
    retain each template in the document with the smallest id. Lines are split on line feeds. Blank lines and null
    texts are preserved, and a text that loses all its lines becomes empty. All rows and other columns are kept.
    """
    key_col = temp_column_name("key")
    line_nos_col = temp_column_name("numbers")
    recurring = find_recurring_lines(docs, tree)
    if keep_first:
        recurring = recurring.where(
            ~F.col("key.doc_id").eqNullSafe(F.col("first_doc_id"))
        )
    line_nos_by_doc = recurring.groupBy("key").agg(
        F.sort_array(F.collect_set("line_no"))
    )
    joined = Lookup.of(line_nos_by_doc.toDF(key_col, line_nos_col)).attach_to(
        docs.withColumn(key_col, document_key()), [key_col], "left"
    )

    def join_remaining_lines(lines: Column) -> Column:
        lower = F.concat(F.array(F.lit(-1)), line_nos_col)
        upper = F.concat(line_nos_col, F.array(F.size(lines)))
        return F.array_join(
            F.flatten(
                F.zip_with(
                    lower, upper, lambda lo, hi: F.slice(lines, lo + 2, hi - lo - 1)
                )
            ),
            "\n",
        )

    text = F.when(F.col(line_nos_col).isNull(), F.col("text")).otherwise(
        let(F.split("text", "\n"), join_remaining_lines)
    )
    return joined.withColumns(
        {"text": text, "dropped_lines": F.coalesce(line_nos_col, F.array())}
    ).drop(key_col, line_nos_col)
