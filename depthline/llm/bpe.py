"""Byte-pair encoding (BPE) by backtracking instead of merging, and decoding with an offset table.

A token sequence is a word's BPE encoding if and only if every adjacent pair is compatible, meaning that BPE encodes
the pair's concatenated strings as that same pair. The encoder uses Aho-Corasick to find the longest token at the
current position and accepts it if it is compatible with the previous token. Otherwise it tries shorter tokens or
backtracks. Only one compatible sequence ends at any position, so no position is entered twice and the running time
is linear in the word length.

Vocabularies are byte-level BPE files from the `tokenizers` library, with or without an end-of-word suffix.
"""

from __future__ import annotations

import json
import re
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from itertools import starmap

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from depthline.llm import arrays
from depthline.llm.frames import (
    Kernel,
    map_column,
    broadcast_model,
    select_text_columns,
)
from depthline.llm.tokens import (
    BYTE_SYMBOLS,
    ChunkedEncoder,
    has_plain_added_tokens,
    to_byte_symbols,
    is_plain_byte_level,
    pack_ids,
    read_tokenizer,
)

# Tokenizer file settings that identify vocabularies that lowercase text and drop whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

_WORD_END_SHIFT = 0x200
_NO_TOKEN = -1
_PAIR_CACHE_SIZE = 600_000
_WORD_CACHE_SIZE = 100_000


class MergeTable:
    """A vocabulary's merge rules and the tokens that BPE can actually produce with them.

    Token strings use one character per byte. With an end-of-word suffix, the last byte of a word is shifted
    into a separate code point range.
    """

    def __init__(self, model: dict):
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self.size = max(vocabulary.values()) + 1
        self.end_shift = _WORD_END_SHIFT if suffix else 0
        self.spellings = {vocabulary[symbol]: symbol for symbol in BYTE_SYMBOLS}
        self.spellings |= {
            vocabulary[symbol + suffix]: chr(ord(symbol) + self.end_shift)
            for symbol in BYTE_SYMBOLS
        }
        self._never = len(model["merges"])
        self._merged_at: dict[int, int] = {}
        self._made_at, self._heads, self._tails = ([-1] * self.size for _ in range(3))
        for rank, merge in enumerate(model["merges"]):
            parts = merge.split(" ") if isinstance(merge, str) else merge
            left = vocabulary[parts[0]]
            right = vocabulary[parts[1]]
            token = vocabulary["".join(parts)]
            if (
                left in self.spellings
                and right in self.spellings
                and self.compatible(left, right)
            ):
                self.spellings[token] = self.spellings[left] + self.spellings[right]
                self._made_at[token], self._heads[token], self._tails[token] = (
                    rank,
                    left,
                    right,
                )
                self._merged_at[left * self.size + right] = rank

    def compatible(self, left: int, right: int) -> bool:
        """Return True if BPE encodes the two tokens' concatenated strings as the same two tokens.

        Undoes their merges in reverse rank order, checking at each step that the pair at the boundary has no merge
        that would have been applied first. When ranks are equal, the leftmost merge is applied first.
        """
        pair_ranks = self._merged_at
        token_ranks = self._made_at
        vocab_size = self.size
        rank_limit = self._never
        while pair_ranks.get(left * vocab_size + right, rank_limit) >= rank_limit:
            if token_ranks[left] > token_ranks[right]:
                rank_limit = token_ranks[left]
                left = self._tails[left]
            elif token_ranks[right] >= 0:
                rank_limit = token_ranks[right] + 1
                right = self._heads[right]
            else:
                return True
        return False


class BacktrackingEncoder:
    """Single-word encoder that lazily caches token pair compatibility."""

    def __init__(self, merges: MergeTable):
        self._merges = merges
        self._compatible: dict[int, bool] = {}
        self._lengths = [0] * merges.size
        self._next_shorter = [_NO_TOKEN] * merges.size
        # The automaton reports matches by end position, longest first. Reversing the strings gives start positions.
        self._automaton = ahocorasick.Automaton()
        tokens = {token_text: token for token, token_text in merges.spellings.items()}
        for token_text, token in tokens.items():
            self._automaton.add_word(token_text[::-1], token)
            self._lengths[token] = len(token_text)
            prefixes = (token_text[:end] for end in range(len(token_text) - 1, 0, -1))
            self._next_shorter[token] = next(
                (tokens[prefix] for prefix in prefixes if prefix in tokens), _NO_TOKEN
            )
        self._automaton.make_automaton()

    def encode(self, word: str) -> list[int]:
        """Return the token ids for a word given as byte symbols."""
        merges = self._merges
        pair_cache = self._compatible
        lengths = self._lengths
        next_shorter = self._next_shorter
        if len(pair_cache) > _PAIR_CACHE_SIZE:
            pair_cache.clear()
        reversed_word = chr(ord(word[-1]) + merges.end_shift) + word[-2::-1]
        longest_matches: dict[int, int] = {}
        deque(
            starmap(longest_matches.setdefault, self._automaton.iter(reversed_word)),
            maxlen=0,
        )
        tokens = []
        position = len(word) - 1
        vocab_size = merges.size
        token = longest_matches[position]
        while True:
            is_compatible = True
            if (
                tokens
                and (
                    is_compatible := pair_cache.get(
                        pair_key := tokens[-1] * vocab_size + token
                    )
                )
                is None
            ):
                is_compatible = pair_cache[pair_key] = merges.compatible(
                    tokens[-1], token
                )
            if is_compatible:
                tokens.append(token)
                position -= lengths[token]
                if position < 0:
                    return tokens
                token = longest_matches[position]
            else:
                while (token := next_shorter[token]) == _NO_TOKEN:
                    token = tokens.pop()
                    position += lengths[token]


@dataclass(frozen=True)
class _PreTokenizer:
    """Pre-tokenization rules: match added tokens, then normalize and split the text between them."""

    added: dict[str, int]
    description: str
    is_lower_case_words: bool

    @classmethod
    def of(cls, config: dict) -> _PreTokenizer:
        normalizers = (config["normalizer"] or {}).get("normalizers")
        splitters = (config["pre_tokenizer"] or {}).get("pretokenizers")
        is_lower_case_words = (
            normalizers == _WORD_NORMALIZERS and splitters == _WORD_SPLITTERS
        )
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        is_plain_bpe = config["model"]["type"] == "BPE" and not any(
            map(config["model"].get, unsupported_options)
        )
        is_supported_split = is_lower_case_words or is_plain_byte_level(config)
        if not (is_plain_bpe and is_supported_split and has_plain_added_tokens(config)):
            raise ValueError(
                "only byte-level BPE with the standard or the lower-case word split is supported"
            )
        empty_model_config = config | {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        return cls(added_tokens, json.dumps(empty_model_config), is_lower_case_words)

    def word_splitter(self) -> Callable[[str], list[str]]:
        """Return a function that splits text containing no added tokens into words of byte symbols."""
        tokenizer = Tokenizer.from_str(self.description)
        normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        split = tokenizer.pre_tokenizer.pre_tokenize_str
        find_words = regex.compile(_WORD_PATTERN).findall

        def split_with_tokenizer(text: str) -> list[str]:
            return [word for word, _ in split(normalize(text))]

        # Below U+0250, all Unicode versions agree and NFC is a no-op. Otherwise only the tokenizer's tables are exact.
        def split_with_regex(text: str) -> list[str]:
            if text.isascii() and text.isprintable():
                return find_words(text.lower())
            if ord(max(text)) >= 0x250:
                return split_with_tokenizer(text)
            return [to_byte_symbols(word) for word in find_words(text.lower())]

        return split_with_regex if self.is_lower_case_words else split_with_tokenizer


def _build_text_encoder(
    pre_tokenizer: _PreTokenizer, encoder: BacktrackingEncoder
) -> ChunkedEncoder:
    split_words = pre_tokenizer.word_splitter()
    added_token_pattern = "|".join(
        map(re.escape, sorted(pre_tokenizer.added, key=len, reverse=True))
    )
    added_token_regex = re.compile(f"({added_token_pattern or '(?!)'})")

    @lru_cache(_WORD_CACHE_SIZE)
    def encode_word(word: str) -> bytes:
        return pack_ids(encoder.encode(word))

    def encode_plain(text: str) -> bytes:
        return b"".join(map(encode_word, split_words(text)))

    def encode_chunk(chunk: str) -> bytes:
        if not added_token_regex.search(chunk):
            return encode_plain(chunk)
        parts = added_token_regex.split(chunk)
        return b"".join(
            (
                pack_ids([pre_tokenizer.added[part]])
                if part in pre_tokenizer.added
                else encode_plain(part)
            )
            for part in parts
        )

    return ChunkedEncoder(encode_chunk)


class _OffsetTable:
    """Decoding table that stores all token bytes in one buffer, with an offset for each token id."""

    def __init__(self, config: dict):
        self._is_byte_level = config["decoder"] is not None
        if self._is_byte_level and config["decoder"]["type"] != "ByteLevel":
            raise ValueError(
                "only tokenizers with the byte-level decoder or none are supported"
            )
        tokens = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        }
        tokens |= {token["id"]: token["content"] for token in config["added_tokens"]}
        symbol_to_byte = {symbol: byte for byte, symbol in enumerate(BYTE_SYMBOLS)}

        def to_bytes(token: str) -> bytes:
            if not self._is_byte_level:
                return f" {token}".encode()
            return (
                bytes(map(symbol_to_byte.get, token))
                if symbol_to_byte.keys() >= set(token)
                else token.encode()
            )

        # Out-of-range ids map to an empty sentinel entry after the last token.
        self._entries = pa.array(
            [
                to_bytes(tokens[i]) if i in tokens else b""
                for i in range(max(tokens) + 2)
            ],
            pa.binary(),
        )

    def decode(self, ids: pa.Array) -> list[pa.Array]:
        flat_ids, row_offsets = arrays.to_flat_ids(ids)
        data, token_offsets = arrays.to_flat_bytes(
            self._entries.take(np.minimum(flat_ids, len(self._entries) - 1))
        )
        text_bytes = arrays.from_flat_bytes(
            data, token_offsets[row_offsets], pa.binary()
        )
        if self._is_byte_level:
            return [
                pa.array(
                    [
                        text.decode(errors="replace")
                        for text in arrays.as_list(text_bytes)
                    ],
                    pa.string(),
                )
            ]
        return [pc.binary_replace_slice(text_bytes, 0, 1, b"").cast(pa.string())]


def _broadcast_encoder(
    spark: SparkSession, config: dict
) -> Callable[[], ChunkedEncoder]:
    pre_tokenizer = _PreTokenizer.of(config)
    make_encoder = broadcast_model(
        spark, BacktrackingEncoder(MergeTable(config["model"]))
    )
    return lambda: _build_text_encoder(pre_tokenizer, make_encoder())


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return `(doc_id, ids)` per row, matching `tokenizers` on the full text without adding special tokens.

    Null text is treated as empty and produces no tokens. Rows with a null or duplicate `doc_id` are encoded normally.
    Other columns are ignored, and empty input returns an empty DataFrame. No shuffle is required.
    """
    make_encoder = _broadcast_encoder(
        docs.sparkSession, json.loads(read_tokenizer(docs.sparkSession, tokenizer_file))
    )

    def make_kernel() -> Kernel:
        encode_texts = make_encoder()
        return lambda texts: [encode_texts(texts)]

    return map_column(select_text_columns(docs), "text", "ids binary", make_kernel)


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add or replace the `text` column by decoding `ids` as `tokenizers` does, including special tokens.

    If the tokenizer has no decoder, token strings are joined with spaces. Null or empty `ids` decode to an empty
    string, and out-of-vocabulary ids are skipped.
    """
    make_table = broadcast_model(
        encoded.sparkSession,
        _OffsetTable(json.loads(read_tokenizer(encoded.sparkSession, tokenizer_file))),
    )
    return map_column(
        encoded, "ids", "text string", lambda: make_table().decode, keep_source=True
    )


def round_trip(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Compute `decode(encode(docs))` to show each text as a model sees it, with one Python worker per task, not two."""
    spark = docs.sparkSession
    config = json.loads(read_tokenizer(spark, tokenizer_file))
    make_encoder = _broadcast_encoder(spark, config)
    make_table = broadcast_model(spark, _OffsetTable(config))

    def make_kernel() -> Kernel:
        encode_texts, table = make_encoder(), make_table()
        return lambda texts: [ids := encode_texts(texts), *table.decode(ids)]

    return map_column(
        select_text_columns(docs), "text", "ids binary, text string", make_kernel
    )
