"""Encode texts to token ids with any ``tokenizers`` tokenizer, using a per-word cache where possible.

A BPE tokenizer with end-of-word markers drops whitespace, so a text's ids are the concatenation of its words' ids.
Each word is therefore encoded once and cached. Any other tokenizer receives the full texts unchanged.
"""

import json
import re
import unicodedata
from array import array
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer

from pricewatch.llm.arrays import (
    ASCII_WHITE_SPACE,
    get_data_and_offsets,
    lengths_to_offsets,
    split_words,
)
from pricewatch.llm.byte_level import byte_alphabet

_CACHED_WORDS = 1 << 20
_MAX_CACHED_LENGTH = 64

# End of the Latin, Greek and Cyrillic blocks. These have long been stable, so they split the same way across
# Unicode versions.
_STABLE_SCRIPTS_END = chr(0x530)

# Normalizers that need no context beyond a word, and the pre-tokenizers used with end-of-word markers.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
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


class TextEncoder:
    """Encoder that matches ``tokenizers`` output exactly, without added special tokens, truncation or padding."""

    def __init__(self, tokenizer_json: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._has_added_token = re.compile(
            "|".join(map(re.escape, added_tokens)) or "(?!)"
        ).search
        self._by_word = _encodes_word_by_word(json.loads(tokenizer_json))
        self._cache: dict[bytes, bytes] = {}
        if self._by_word:
            normalize = self._tokenizer.normalizer.normalize_str
            self._normal_forms = [
                normalize(chr(code_point))
                for code_point in range(ord(_STABLE_SCRIPTS_END))
            ]
            self._split = regex.compile(_WORD_PATTERN).findall
            self._alphabet = byte_alphabet()
            self._tokenize = self._tokenizer.model.tokenize

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        if not self._by_word:
            chunks = pa.array(
                map(self._library_ids, texts.to_pylist()), pa.large_binary()
            )
            counts = [1] * len(texts)
        else:
            words, counts = split_words(texts, ASCII_WHITE_SPACE)
            dict_encoded = words.dictionary_encode()
            get_cached = self._cache.get
            word_ids = [
                get_cached(word) or self._word_ids(word)
                for word in dict_encoded.dictionary.to_numpy(False).tolist()
            ]
            chunks = pa.array(word_ids, pa.large_binary()).take(dict_encoded.indices)
            self._forget_rare_words()
        data, offsets = get_data_and_offsets(chunks)
        return np.frombuffer(data, np.uint32), offsets[lengths_to_offsets(counts)] // 4

    def _word_ids(self, word: bytes) -> bytes:
        """Encode and cache a word, reusing cached pre-token ids if it needs normalizing or splitting."""
        text = word.decode()
        is_stable_unicode = text.isascii() or (
            max(text) < _STABLE_SCRIPTS_END and unicodedata.is_normalized("NFC", text)
        )
        if not (is_stable_unicode and text.isprintable()) or self._has_added_token(
            text
        ):
            ids = self._library_ids(text)
        elif text.isalpha() and text == text.lower():
            ids = self._pretoken_ids(word)
        else:
            ids = b"".join(
                map(self._part_ids, self._split(text.translate(self._normal_forms)))
            )
        if len(word) <= _MAX_CACHED_LENGTH:
            self._cache[word] = ids
        return ids

    def _part_ids(self, pretoken: str) -> bytes:
        word = pretoken.encode()
        if pretoken.isalpha():
            return self._cache.get(word) or self._word_ids(word)
        # Words never contain spaces, so a space-prefixed cache key cannot collide with a word.
        ids = self._cache.get(cache_key := b" " + word) or self._pretoken_ids(word)
        if len(word) <= _MAX_CACHED_LENGTH:
            self._cache[cache_key] = ids
        return ids

    def _pretoken_ids(self, pretoken: bytes) -> bytes:
        byte_level_text = (
            pretoken.decode()
            if pretoken.isascii()
            else pretoken.decode("latin-1").translate(self._alphabet)
        )
        return array(
            "I", [token.id for token in self._tokenize(byte_level_text)]
        ).tobytes()

    def _library_ids(self, text: str) -> bytes:
        return array(
            "I", self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()

    def _forget_rare_words(self) -> None:
        """On overflow, evict the newest entries down to 75% of capacity, since frequent words tend to appear early."""
        if len(self._cache) > _CACHED_WORDS:
            for word in list(
                islice(reversed(self._cache), len(self._cache) - _CACHED_WORDS * 3 // 4)
            ):
                del self._cache[word]


def _encodes_word_by_word(config: dict) -> bool:
    normalizers = (config["normalizer"] or {}).get("normalizers")
    pretokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers")
    may_span_words = any(
        token["normalized"] or re.search(r"\s", token["content"])
        for token in config["added_tokens"]
    )
    dropout = config["model"].get("dropout")
    return (
        (normalizers, pretokenizers) == (_WORD_NORMALIZERS, _WORD_SPLITTERS)
        and not may_span_words
        and not dropout
    )
