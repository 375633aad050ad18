"""Test that Simple-8b encoding and the token files built on it round-trip losslessly."""

import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from depthline.llm import queries, simple8b
from depthline.llm.queries import BYTE_TOKENIZER, END_ID
from depthline.llm.token_files import ShardReader, read_token_files, write_token_files
from depthline.llm.tokens import tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    reference_token_ids,
    collect_rows,
    generate_text,
    read_sample_rows,
)
from tests.support import create_session

same_width_runs = st.integers(0, 64).flatmap(
    lambda bits: st.lists(st.integers(0, 2**bits - 1), max_size=130)
)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(same_width_runs, max_size=6), st.sampled_from([1, 7, 128, 512]))
def test_blocks_decode_independently(runs, block_size):
    values = [value for run in runs for value in run]
    words, offsets = simple8b.encode(np.array(values, np.uint64), block_size)
    assert simple8b.decode(words).tolist() == values
    blocks = [
        simple8b.decode(words[start:end]).tolist()
        for start, end in zip(offsets, offsets[1:])
    ]
    assert blocks == [
        values[start : start + block_size]
        for start in range(0, len(values), block_size)
    ]


def test_encode_packs_maximum_values_per_word():
    values = (
        [0] * 120 + [1] * 60 + [2**15 - 1] * 4 + [2**15, 1, 1, 2**60 - 1, 2**60 + 5]
    )
    words, _ = simple8b.encode(np.array(values, np.uint64), 512)
    assert [word >> 60 for word in words.tolist()] == [1, 2, 12, 13, 15, 0, 0]
    assert words[-2:].tolist() == [5, 2**28]


def write(spark, rows, output_dir, **options):
    write_token_files(
        create_documents_df(spark, rows),
        str(output_dir),
        tokenizer_path(BYTE_TOKENIZER),
        END_ID,
        **options
    )


def test_edge_case_documents_round_trip_in_order_across_shards(spark, tmp_path):
    session = create_session(spark, {"spark.sql.adaptive.enabled": "false"})
    output_dir = tmp_path / "with space"
    write(session, EDGE_CASE_ROWS, output_dir, shard_tokens=100, block_size=16)
    (output_dir / "shards/left-by-a-lost-task.s8b").write_bytes(b"cut off")
    starts, doc_ids, ids = zip(
        *sorted(
            collect_rows(
                read_token_files(session, str(output_dir)), "start", "doc_id", "ids"
            )
        )
    )
    assert len(list(output_dir.glob("shards/*.s8b"))) > 8
    assert Counter(zip(doc_ids, ids)) == Counter(
        zip(
            [doc_id for doc_id, _ in EDGE_CASE_ROWS],
            reference_token_ids(text for _, text in EDGE_CASE_ROWS),
        )
    )
    assert doc_ids == (None, None, *sorted(doc_ids[2:]))
    assert starts == (0, *accumulate(len(packed_ids) // 4 for packed_ids in ids[:-1]))


def test_shard_reader_supports_range_reads_and_detects_corruption(spark, tmp_path):
    write(spark, [(1, generate_text(0, 2000))], tmp_path, block_size=32)
    (data,), (ids,) = [
        path.read_bytes() for path in tmp_path.glob("shards/*")
    ], reference_token_ids([generate_text(0, 2000)])
    assert (
        ShardReader(pa.BufferReader(data)).ids(1000, 1100).tobytes() == ids[4000:4400]
    )
    assert len(data) < 0.6 * len(ids)
    for corrupt_data in (data[:-8], b"x" + data[1:]):
        with pytest.raises(ValueError, match="shard"):
            ShardReader(pa.BufferReader(corrupt_data))


def test_empty_input_writes_empty_corpus_that_cannot_be_overwritten(spark, tmp_path):
    write(spark, [], tmp_path)
    assert collect_rows(read_token_files(spark, str(tmp_path))) == []
    with pytest.raises(FileExistsError):
        write(spark, [(1, "more")], tmp_path)


def test_sample_index_matches_reference(spark, sample_dir):
    doc_ids, texts = zip(*sorted(read_sample_rows(sample_dir, "doc_id", "text")))
    ids = reference_token_ids(texts)
    token_counts = [len(packed_ids) // 4 for packed_ids in ids]
    expected = list(
        zip(doc_ids, [0, *accumulate(token_counts)], token_counts, map(zlib.crc32, ids))
    )
    assert sorted(collect_rows(queries.token_file_index(spark, sample_dir))) == expected
