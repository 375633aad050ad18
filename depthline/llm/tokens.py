"""Tokenize documents using a tokenizer file from the `tokenizers` library.

Most words in a corpus repeat. Texts are therefore split into chunks at boundaries that no token can span. Each
task encodes a distinct chunk once and concatenates the cached token ids to encode the full texts.
"""

from __future__ import annotations

import codecs
import json
import os
import re
import struct
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from depthline.llm import arrays
from depthline.llm.frames import Kernel, map_column, select_text_columns
from depthline.sources.files import HadoopPath

# Byte-level vocabularies map visible Latin-1 bytes to themselves and the rest to code points starting at U+0100.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_VISIBLE_BYTES = [byte for byte in range(256) if byte not in _VISIBLE_BYTES]
BYTE_SYMBOLS = "".join(
    chr(byte if byte in _VISIBLE_BYTES else 0x100 + _NON_VISIBLE_BYTES.index(byte))
    for byte in range(256)
)

_CHUNK_START_CHARS = " ,.\n"
_SINGLE_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
_CHUNK_CACHE_SIZE = 1_000_000


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path to `name` in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """Read a tokenizer file's JSON on the driver. Paths without a scheme are local; executors need no access."""
    return HadoopPath(
        spark, path if "://" in path else f"file://{os.path.abspath(path)}"
    ).read_text()


def pack_ids(ids: Sequence[int]) -> bytes:
    """Serialize token ids as little-endian uint32 values."""
    return struct.pack(f"<{len(ids)}I", *ids)


def to_byte_symbols(text: str) -> str:
    """Map the UTF-8 bytes of `text` to byte-level vocabulary symbols."""
    return codecs.charmap_decode(text.encode(), "strict", BYTE_SYMBOLS)[0]


class ChunkedEncoder:
    """Encodes texts in chunks, caching up to `remembered` of them and calling `encode_chunk` only on cache misses.

    Texts are split between a visible character and a space, and between `a`-`z` and a comma, period or newline.
    """

    def __init__(
        self, encode_chunk: Callable[[str], bytes], remembered: int = _CHUNK_CACHE_SIZE
    ):
        self._encode_chunk = encode_chunk
        self._remembered = remembered
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.binary())

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = arrays.to_flat_bytes(texts)
        chunk_offsets = self._cuts(data, text_offsets)
        chunks = arrays.from_flat_bytes(
            data, chunk_offsets, pa.string()
        ).dictionary_encode()
        ids, token_offsets = arrays.to_flat_ids(
            self._ids_of(chunks.dictionary).take(chunks.indices)
        )
        return arrays.from_flat_ids(
            ids, token_offsets[np.searchsorted(chunk_offsets, text_offsets)]
        )

    @staticmethod
    def _cuts(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        # Visible ASCII and two-byte characters at or above U+00C0 are never whitespace.
        ends_visible_char = (data > 0x20) & (data < 0x7F)
        ends_visible_char[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
        is_letter = (data >= ord("a")) & (data <= ord("z"))
        is_delimiter = np.logical_or.reduce(
            [data == ord(delimiter) for delimiter in _CHUNK_START_CHARS]
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (ends_visible_char[:-1] & (data[1:] == ord(" "))) | (
            is_letter[:-1] & is_delimiter[1:]
        )
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, chunks: pa.Array) -> pa.Array:
        """Return token ids for distinct `chunks`. Hashing `chunks` rather than the cache keeps the hash table small."""
        matches = pc.index_in(self._known, chunks)
        cache_indices = np.full(len(chunks), -1)
        cache_indices[np.asarray(matches.drop_null())] = pc.indices_nonzero(
            matches.is_valid()
        )
        misses = chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))
        ids = pa.concat_arrays(
            [
                self._known_ids,
                pa.array(map(self._encode_chunk, arrays.as_list(misses)), pa.binary()),
            ]
        )
        # Frequent chunks tend to appear early, so stop adding entries once the cache is full.
        if len(self._known) < self._remembered:
            self._known = pa.concat_arrays([self._known, misses])[: self._remembered]
            self._known_ids = ids[: self._remembered]
        return ids.take(cache_indices)


def has_plain_added_tokens(config: dict) -> bool:
    """Return True if all added tokens match literally and can neither span chunks nor be part of a word."""
    flags = ("lstrip", "rstrip", "single_word", "normalized")
    return not any(
        any(map(token.get, flags))
        or set(token["content"]) & set(_CHUNK_START_CHARS)
        or token["content"].isalpha()
        for token in config["added_tokens"]
    )


def is_plain_byte_level(config: dict) -> bool:
    """Return True if the tokenizer uses the standard byte-level regex with no normalizer or prefix space."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_standard = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    return (
        is_standard
        and not pre_tokenizer["add_prefix_space"]
        and config["normalizer"] is None
    )


def _make_library_encoder(
    tokenizer_json: str, supports_chunking: bool
) -> Callable[[pa.Array], pa.Array]:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenize_word = tokenizer.model.tokenize

    def encode_text(text: str) -> bytes:
        return pack_ids(tokenizer.encode(text, add_special_tokens=False).ids)

    def encode_chunk(chunk: str) -> bytes:
        # Single words can skip pre-tokenization, which accounts for most of the library's work.
        if _SINGLE_WORD_PATTERN.fullmatch(chunk):
            return pack_ids(
                [token.id for token in tokenize_word(to_byte_symbols(chunk))]
            )
        return encode_text(chunk)

    if supports_chunking:
        return ChunkedEncoder(encode_chunk)
    return lambda texts: pa.array(map(encode_text, arrays.as_list(texts)), pa.binary())


def document_encoder_factory(
    spark: SparkSession, tokenizer_file: str, end_id: int
) -> Callable[[], Kernel]:
    """Return a factory that tasks call to build a kernel that tokenizes texts and appends `end_id`."""
    broadcast_json = spark.sparkContext.broadcast(read_tokenizer(spark, tokenizer_file))
    config = json.loads(broadcast_json.value)
    end_bytes = pack_ids([end_id])
    supports_chunking = is_plain_byte_level(config) and has_plain_added_tokens(config)

    def make_kernel() -> Kernel:
        encode = _make_library_encoder(broadcast_json.value, supports_chunking)
        return lambda texts: [
            pc.binary_join_element_wise(encode(texts), end_bytes, b"")
        ]

    return make_kernel


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Tokenize each row's full text into `(doc_id, ids)`, appending `end_id` but adding no other special tokens.

    Null text is treated as empty. Rows with null or duplicate doc ids are kept, and other columns are dropped.
    """
    return map_column(
        select_text_columns(docs),
        "text",
        "ids binary",
        document_encoder_factory(docs.sparkSession, tokenizer_file, end_id),
    )
