"""Byte-level BPE with separate pre-tokenization and encoding steps, so the expensive encoding can be cached.

The tokenizer splits text into pre-tokens (roughly words) and encodes each one independently.
"""

import json
import re
from collections.abc import Iterator
from itertools import chain

from tokenizers import Token, Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from pricewatch.errors import ConfigurationError

_CHUNK_CHARS = 1 << 18

# A space after a non-whitespace character always starts a new pre-token.
_CHUNK_BOUNDARY = re.compile(r"(?<=\S) ")
_NON_BMP_CHAR = re.compile("[\U00010000-\U0010ffff]")


class ByteLevelSteps:
    """Tokenization steps for a ``tokenizers`` JSON definition. Special tokens are treated as ordinary text."""

    def __init__(self, tokenizer_json: str) -> None:
        self.special_strings = _get_special_tokens(json.loads(tokenizer_json))
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenize = self.tokenizer.model.tokenize
        self._alphabet = byte_alphabet()
        char_classes = _character_classes(self.tokenizer)
        self._pattern = _pretoken_pattern(char_classes, chr(0x10FFFF))
        # Character classes within the Basic Multilingual Plane compile to bitmaps, which match several times faster.
        self._basic_pattern = _pretoken_pattern(char_classes, chr(0xFFFF))

    def pretokens(self, text: str) -> Iterator[str]:
        """Yield pre-tokens, scanning the text in chunks to avoid building one large list."""
        return chain.from_iterable(self._stretches(text))

    def tokens(self, pretoken: str) -> list[Token]:
        """Encode a single pre-token with the underlying ``tokenizers`` model."""
        return self._tokenize(
            pretoken.encode().decode("latin-1").translate(self._alphabet)
        )

    def bytes_by_id(self) -> dict[int, bytes]:
        """Map each token id to the bytes it represents."""
        char_to_byte = {ord(char): byte for byte, char in self._alphabet.items()}
        base_vocab = self.tokenizer.get_vocab(with_added_tokens=False).items()
        added = {
            token_id: token.content.encode()
            for token_id, token in self.tokenizer.get_added_tokens_decoder().items()
        }
        return added | {
            token_id: token.translate(char_to_byte).encode("latin-1")
            for token, token_id in base_vocab
            if token_id not in added
        }

    def _stretches(self, text: str) -> Iterator[list[str]]:
        pattern = (
            self._pattern
            if not text.isascii() and _NON_BMP_CHAR.search(text)
            else self._basic_pattern
        )
        start = 0
        while start < len(text):
            boundary = _CHUNK_BOUNDARY.search(text, start + _CHUNK_CHARS)
            end = boundary.start() if boundary else len(text)
            yield pattern.findall(text, start, end)
            start = end


def _get_special_tokens(config: dict) -> list[str]:
    """Validate that the config defines a supported byte-level tokenizer and return its added tokens."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    has_options = any(
        token[option]
        for token in added_tokens
        for option in ("single_word", "lstrip", "rstrip")
    )
    if (
        not is_byte_level
        or pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
        or has_options
    ):
        raise ConfigurationError(
            "This needs a byte-level tokenizer that neither normalises nor pads texts"
        )
    return [token["content"] for token in added_tokens]


def byte_alphabet() -> dict[int, str]:
    """Map non-printable bytes to the characters that represent them in a byte-level vocabulary."""
    alphabet = sorted(ByteLevel.alphabet())
    unprintable = [byte for byte in range(256) if chr(byte) not in alphabet]
    return dict(zip(unprintable, alphabet[-len(unprintable) :]))


def _character_classes(tokenizer: Tokenizer) -> list[list[tuple[str, str]]]:
    """Probe the tokenizer for letter, digit and whitespace ranges, as its Unicode version may differ from Python's."""
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    # Only the first four Unicode planes contain letters, digits or whitespace.
    characters = "".join(map(chr, [*range(0x80, 0xD800), *range(0xE000, 0x40000)]))
    ranges = [(chr(code_point), chr(code_point)) for code_point in range(0x80)]
    ranges += [
        (characters[start], characters[end - 1])
        for _, (start, end) in pre_tokenize(characters)
    ]
    return [
        [
            char_range
            for char_range in ranges
            if len(pre_tokenize(probe + char_range[0])) == 1
        ]
        for probe in "a1\t"
    ]


def _pretoken_pattern(
    char_classes: list[list[tuple[str, str]]], max_char: str
) -> re.Pattern:
    letter, digit, space = (
        "".join(f"{first}-{last}" for first, last in ranges if last <= max_char)
        for ranges in char_classes
    )
    contraction = "'(?:[stmd]|re|ve|ll)"
    other = f"^{space}{letter}{digit}"
    return re.compile(
        f" ?(?:[{letter}]+|[{digit}]+)|{contraction}| ?[{other}]+|[{space}]+(?![^{space}])|[{space}]+"
    )
