"""Read and write a corpus as binary files of Simple-8b encoded token ids, sorted by ascending `doc_id`.

The target directory contains `shards/*.s8b` and the Parquet table `manifest`, which lists each shard with its
global token offset. Each task attempt writes unique file names and Spark commits the manifest last, so a failed
or retried task can leave orphaned files but cannot corrupt the corpus.

A shard is a sequence of little-endian 64-bit words: `MAGIC`, the block size, five section lengths in words,
and the five sections, each Simple-8b encoded:

    doc ids in two's complement | doc id null mask (1 = null) | tokens per document | block offsets | token ids

Block offsets are measured in words from the start of the token ids, which allows random access to any token range.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depthline.llm import arrays, simple8b
from depthline.llm.frames import map_slices, materialize, select_text_columns
from depthline.llm.tokens import document_encoder_factory
from depthline.session import get_shuffle_partitions
from depthline.sources.files import HadoopPath

MAGIC = b"S8BTOKS1"

_HEADER_WORDS = 7
_ID_BATCH_SIZE = 1024 * 1024
_MANIFEST_SCHEMA = "file string, start long, documents long, tokens long"


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path."""
    scheme, authority, path = re.fullmatch(r"(\w+):(//[^/]*)?(.*)", uri).groups()
    fs, root = FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{authority or '//'}/"
    )
    return fs, root.rstrip("/") + path


def _encode_shard(documents: pa.RecordBatch, block_size: int) -> list[np.ndarray]:
    """Encode `(doc_id, ids)` rows as a shard's header and sections, excluding `MAGIC`."""
    ids, doc_offsets = arrays.to_flat_ids(documents["ids"])
    step = max(1, _ID_BATCH_SIZE // block_size) * block_size
    encoded = [
        simple8b.encode(ids[start : start + step], block_size)
        for start in range(0, len(ids), step)
    ]
    block_offsets = arrays.lengths_to_offsets(
        np.concatenate([np.diff(offsets) for _, offsets in encoded])
    )
    doc_ids = documents["doc_id"]
    sections = (
        np.asarray(doc_ids.fill_null(0)),
        np.asarray(doc_ids.is_null()),
        np.diff(doc_offsets),
        block_offsets,
    )
    index = [
        simple8b.encode(section.astype(simple8b.WORD), block_size)[0]
        for section in sections
    ]
    header = np.array([block_size, *map(len, index), block_offsets[-1]], simple8b.WORD)
    return [header, *index, *[words for words, _ in encoded]]


class ShardReader:
    """Loads a shard's index and reads token ids on demand. `bounds` holds the documents' token offsets."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        if file.read_at(len(MAGIC), 0) != MAGIC:
            raise ValueError("not a shard of token ids")
        _, self._block_size, *lengths = self._words(0, _HEADER_WORDS).tolist()
        offsets = _HEADER_WORDS + arrays.lengths_to_offsets(lengths)
        if file.size() != offsets[-1] * simple8b.WORD.itemsize:
            raise ValueError("the shard's size does not match its header")
        doc_ids, is_null, token_counts, block_offsets = (
            simple8b.decode(self._words(start, end)).astype(np.int64)
            for start, end in zip(offsets, offsets[1:-1])
        )
        self.doc_ids = pa.array(doc_ids, mask=is_null == 1)
        self.bounds = arrays.lengths_to_offsets(token_counts)
        self._block_starts = offsets[-2] + block_offsets

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at positions `[start, end)`, decoding only the blocks that contain them."""
        start_block = start // self._block_size
        end_block = -(-end // self._block_size)
        values = simple8b.decode(
            self._words(self._block_starts[start_block], self._block_starts[end_block])
        )
        return values[start - start_block * self._block_size :][: end - start].astype(
            arrays.TOKEN_ID_DTYPE
        )

    def _words(self, start: int, end: int) -> np.ndarray:
        word_size = simple8b.WORD.itemsize
        return np.frombuffer(
            self._file.read_at((end - start) * word_size, start * word_size),
            simple8b.WORD,
        )


def _split_into_shards(
    batches: Iterator[pa.RecordBatch], shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch `(doc_id, ids)` rows to at most `shard_tokens` tokens each. A longer document gets its own batch."""
    buffer, buffered_tokens = [], 0
    for batch in batches:
        offsets = arrays.to_flat_ids(batch["ids"])[1]
        for start, end in arrays.stretches(offsets, shard_tokens):
            if (
                buffer
                and buffered_tokens + offsets[end] - offsets[start] > shard_tokens
            ):
                shard = pa.concat_batches(buffer)
                buffer = []
                buffered_tokens = 0
                yield shard
            buffer.append(batch.slice(start, end - start))
            buffered_tokens += offsets[end] - offsets[start]
    if buffer:
        yield pa.concat_batches(buffer)


def _build_manifest(shards: DataFrame) -> DataFrame:
    """Compute each shard's global token offset. The single-partition window processes only one row per task."""
    task_totals = shards.groupBy("task").agg(F.sum("tokens").alias("tokens"))
    task_offset = F.sum("tokens").over(
        Window.partitionBy(F.col("task") >= 0).orderBy("task")
    ) - F.col("tokens")
    local_offset = F.sum("tokens").over(
        Window.partitionBy("task").orderBy("number")
    ) - F.col("tokens")
    with_offsets = shards.join(
        task_totals.select("task", task_offset.alias("before_task")), "task"
    )
    return with_offsets.select(
        "file",
        (F.col("before_task") + local_offset).alias("start"),
        "documents",
        "tokens",
    )


def write_token_files(
    docs: DataFrame,
    target: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = 8 * 1024 * 1024,
    block_size: int = 512,
) -> None:
    """Write each document's token ids, followed by `end_id`, to the new directory `target`.

    Executors must be able to access `target` through PyArrow. Null text is treated as empty, and documents are
    never split across shards. Null doc ids sort first. Rows with duplicate doc ids are all written, ordered by
    text hash. Other columns are ignored, and empty input produces an empty manifest. Raises `FileExistsError`
    if `target` already contains a corpus.
    """
    target_dir = HadoopPath(docs.sparkSession, target)
    if "manifest" in target_dir.children():
        raise FileExistsError(f"{target} already holds token files")
    uri = target_dir.absolute()
    make_encoder = document_encoder_factory(docs.sparkSession, tokenizer_file, end_id)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = None
        for batch in batches:
            encode = encode or make_encoder()
            yield pa.record_batch(
                [batch["doc_id"], *encode(batch["text"])], names=["doc_id", "ids"]
            )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (fs, root), partition_id = (
            _resolve_file_system(uri),
            TaskContext.get().partitionId(),
        )
        fs.create_dir(f"{root}/shards")
        for shard_index, documents in enumerate(
            _split_into_shards(tokenize_batches(batches), shard_tokens)
        ):
            name = f"shards/{partition_id:06}-{shard_index:04}-{uuid.uuid4().hex}.s8b"
            with fs.open_output_stream(f"{root}/{name}") as file:
                file.writelines([MAGIC, *_encode_shard(documents, block_size)])
            counts = {
                "documents": documents.num_rows,
                "tokens": len(arrays.to_flat_ids(documents["ids"])[0]),
            }
            yield pa.RecordBatch.from_pylist(
                [{"task": partition_id, "number": shard_index, "file": name} | counts]
            )

    # The row id only breaks ties between duplicates, so a heavily duplicated row can span several partitions.
    sort_keys = ["doc_id", "text_hash", "row"]
    keyed = select_text_columns(docs).withColumns(
        {"text_hash": F.xxhash64("text"), "row": F.monotonically_increasing_id()}
    )
    sorted_docs = (
        keyed.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    shards = map_slices(
        sorted_docs,
        "text",
        write,
        "task long, number long, file string, documents long, tokens long",
    )
    _build_manifest(materialize(shards, "shards")).write.parquet(f"{uri}/manifest")


def read_token_files(spark: SparkSession, target: str) -> DataFrame:
    """Read each document in `target` as `(doc_id, start, ids)`, where `start` is its global token offset."""
    uri = HadoopPath(spark, target).absolute()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _resolve_file_system(uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with fs.open_input_file(f"{root}/{entry['file']}") as file:
                shard = ShardReader(file)
                for start_doc, end_doc in arrays.stretches(
                    shard.bounds, _ID_BATCH_SIZE
                ):
                    offsets = shard.bounds[start_doc : end_doc + 1]
                    ids = arrays.from_flat_ids(
                        shard.ids(offsets[0], offsets[-1]), offsets - offsets[0]
                    )
                    starts = entry["start"] + offsets[:-1]
                    yield pa.record_batch(
                        {
                            "doc_id": shard.doc_ids[start_doc:end_doc],
                            "start": starts,
                            "ids": ids,
                        }
                    )

    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{uri}/manifest")
    repartitioned = manifest.select("file", "start").repartitionByRange(
        get_shuffle_partitions(spark), "start"
    )
    return repartitioned.mapInArrow(read, "doc_id long, start long, ids binary")
