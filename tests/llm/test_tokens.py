"""Test that chunked tokenization and the backtracking encoder produce the same IDs as the `tokenizers` library."""

import hashlib
import json
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from depthline.llm import bpe, queries
from depthline.llm.queries import BYTE_TOKENIZER, END_ID, WORD_TOKENIZER
from depthline.llm.tokens import (
    BYTE_SYMBOLS,
    ChunkedEncoder,
    pack_ids,
    tokenize,
    tokenizer_path,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    create_documents_df,
    reference_token_ids,
    collect_rows,
    read_sample_rows,
)

parametrize_tokenizers = pytest.mark.parametrize(
    "name", [BYTE_TOKENIZER, WORD_TOKENIZER]
)


@pytest.fixture(scope="module")
def rows():
    """Return edge-case rows, random strings of chunk-boundary characters, and each Latin character in context."""
    rng = Random(0)
    fragments = [
        *"ab sS'.,\n\t1é×ÿ!",
        "  ",
        "'ll",
        "<|endoftext|>",
        "\xa0",
        "\x85",
        " ",
        "́",
        "語",
    ]
    random_texts = ["".join(rng.choices(fragments, k=30)) for _ in range(1500)]
    latin_texts = [f"a{c}b {c} {c}{c}. x{c} 1{c}'s" for c in map(chr, range(0x400))]
    return [*EDGE_CASE_ROWS, *enumerate(random_texts + latin_texts, 100)]


@parametrize_tokenizers
def test_chunked_tokenization_matches_reference(spark, rows, name):
    expected = zip(
        (doc_id for doc_id, _ in rows),
        reference_token_ids((text for _, text in rows), name),
    )
    assert sorted(
        collect_rows(
            tokenize(create_documents_df(spark, rows), tokenizer_path(name), END_ID)
        ),
        key=str,
    ) == sorted(expected, key=str)


def test_only_chunks_beyond_cache_capacity_are_reencoded():
    encoded_chunks = []

    def encode_code_points(chunk):
        encoded_chunks.append(chunk)
        return chunk.encode("utf-32-le")

    encode = ChunkedEncoder(encode_code_points, remembered=3)
    for batch in (["a b b"], [""], ["a c d", ""], ["a d c b"]):
        assert encode(pa.array(batch)).to_pylist() == [
            text.encode("utf-32-le") for text in batch
        ]
    assert encoded_chunks == ["a", " b", " c", " d", " d"]


@parametrize_tokenizers
def test_bpe_encode_and_decode_match_reference(spark, rows, name):
    path = tokenizer_path(name)
    decode = Tokenizer.from_file(path).decode
    expected = [
        (
            doc_id,
            ids,
            decode(np.frombuffer(ids, "<u4").tolist(), skip_special_tokens=False),
        )
        for (doc_id, _), ids in zip(
            rows, reference_token_ids((text for _, text in rows), name, end=())
        )
    ]
    actual = collect_rows(
        bpe.decode(bpe.encode(create_documents_df(spark, rows), path), path)
    )
    assert len(actual) == len(expected)
    assert set(actual) == set(expected)


def reference_bpe_merge(word, merges):
    symbols = list(word)
    while candidates := [
        (merges.index(pair), pos)
        for pos, pair in enumerate(zip(symbols, symbols[1:]))
        if pair in merges
    ]:
        _, pos = min(candidates)
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
    return symbols


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    st.text("abc", min_size=20, max_size=80),
    st.lists(st.text("abc", min_size=1), max_size=10),
    st.randoms(),
)
def test_backtracking_encoder_matches_reference_for_random_merges(text, words, rng):
    merges = []
    while len(symbols := reference_bpe_merge(text, merges)) > 3:
        merges.append(rng.choice(list(zip(symbols, symbols[1:]))))
    vocab = list(dict.fromkeys([*BYTE_SYMBOLS, *map("".join, merges)]))
    table = bpe.MergeTable(
        {
            "vocab": {token: token_id for token_id, token in enumerate(vocab)},
            "merges": merges,
        }
    )
    encoder = bpe.BacktrackingEncoder(table)
    for word in (text, text[1:], text * 2, *words):
        assert [
            vocab[token_id] for token_id in encoder.encode(word)
        ] == reference_bpe_merge(word, merges)


def test_decode_skips_null_and_unknown_ids(spark):
    encoded_rows = [
        (None, "old"),
        (b"", "old"),
        (pack_ids([2**32 - 1, 512, 60_000]), "old"),
    ]
    decoded_df = bpe.decode(
        spark.createDataFrame(encoded_rows, "ids binary, text string"),
        tokenizer_path(WORD_TOKENIZER),
    )
    assert collect_row_counts(decoded_df, "text") == {("",): 2, ("in",): 1}


def test_empty_input_returns_no_rows(spark):
    path = tokenizer_path(WORD_TOKENIZER)
    assert (
        collect_rows(bpe.decode(bpe.encode(create_documents_df(spark, []), path), path))
        == []
    )


def test_rejects_unsupported_tokenizer_config(spark, tmp_path):
    with open(tokenizer_path(BYTE_TOKENIZER), encoding="utf-8") as file:
        (tmp_path / "other.json").write_text(
            json.dumps(json.load(file) | {"normalizer": {"type": "NFKC"}})
        )
    with pytest.raises(ValueError, match="only byte-level BPE"):
        bpe.encode(create_documents_df(spark, []), str(tmp_path / "other.json"))


def test_sample_digests_match_reference(spark, sample_dir):
    doc_ids, texts = zip(*read_sample_rows(sample_dir, "doc_id", "text"))
    decode = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER)).decode
    expected = set()
    for doc_id, tokens in zip(
        doc_ids, reference_token_ids(texts, WORD_TOKENIZER, end=())
    ):
        text = decode(
            np.frombuffer(tokens, "<u4").tolist(), skip_special_tokens=False
        ).encode()
        expected.add(
            (
                doc_id,
                len(tokens) // 4,
                hashlib.sha256(tokens).hexdigest(),
                hashlib.sha256(text).hexdigest(),
            )
        )
    assert set(collect_rows(queries.bpe_round_trip(spark, sample_dir))) == expected
