"""Normalisation and pre-tokenization: the steps of a `tokenizer.json` file that run before BPE merges."""

import json
import re
import unicodedata
from collections.abc import Callable
from functools import partial

import regex
from tokenizers import Tokenizer

# In the byte-level alphabet, printable bytes map to themselves and the rest to consecutive code points from U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte <= 0x20 or 0x7F <= byte <= 0xA0 or byte == 0xAD
]
_UNICODE_TO_BYTE = dict(enumerate(_NON_PRINTABLE_BYTES, start=0x100))
_BYTE_TO_UNICODE = {byte: code_point for code_point, byte in _UNICODE_TO_BYTE.items()}
# Default split pattern of the byte-level pre-tokenizer, used when the file specifies none.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Split pattern of tokenizers with an end-of-word marker. Its matches contain no whitespace and never split further.
_NO_WHITESPACE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Anything except Latin, Greek, Cyrillic and general punctuation, which all Unicode versions in use treat identically.
_VERSION_DEPENDENT = re.compile(r"[^\x00-\u052f\u2000-\u2064]")
_COLLAPSE_SPACES = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}


def encode_byte_level(word: bytes) -> str:
    """Encode bytes in the byte-level alphabet."""
    return word.decode("latin-1").translate(_BYTE_TO_UNICODE)


def decode_byte_level(encoded: str) -> str:
    """Decode a byte-level string to text, replacing invalid UTF-8 with U+FFFD."""
    return (
        encoded.translate(_UNICODE_TO_BYTE).encode("latin-1").decode(errors="replace")
    )


class PreTokenizer:
    """Splits text into the UTF-8 encoded words to which a byte-level tokenizer applies its merges.

    Whether newer characters are letters, and how they combine, depends on the Unicode version. Text that may contain
    them is therefore normalised and split by the `tokenizers` package, the slower reference implementation.
    """

    def __init__(self, spec: dict):
        tokenizer = Tokenizer.from_str(json.dumps(spec))
        self._exact_normalizer = tokenizer.normalizer
        self._exact_splitter = tokenizer.pre_tokenizer
        self._words = regex.compile(
            _word_pattern(_steps(spec["pre_tokenizer"], "pretokenizers"))
        )
        self._keeps_blanks = self._words.pattern != _NO_WHITESPACE_PATTERN
        normalizer_steps = _steps(spec["normalizer"], "normalizers")
        self._normalizers = [
            _build_normalizer(step)
            for step in normalizer_steps
            if self._keeps_blanks or step != _COLLAPSE_SPACES
        ]

    def stretches(self, text: str) -> list[bytes]:
        """Normalise text and split it into chunks of whole words, using a fast whitespace split where that is exact."""
        if _is_unicode_version_independent(text):
            for normalize in self._normalizers:
                text = normalize(text)
        elif self._exact_normalizer is not None:
            text = self._exact_normalizer.normalize_str(text)
        return self._split(text) if self._keeps_blanks else text.encode().split()

    def words(self, chunk: bytes) -> list[bytes]:
        """Split a chunk returned by `stretches` into words. Each word is itself a valid chunk."""
        return (
            [chunk]
            if self._keeps_blanks or chunk.isalpha()
            else self._split(chunk.decode())
        )

    def _split(self, text: str) -> list[bytes]:
        if _is_unicode_version_independent(text):
            return list(map(str.encode, self._words.findall(text, concurrent=False)))
        return [
            decode_byte_level(word).encode()
            for word, _ in self._exact_splitter.pre_tokenize_str(text)
        ]


def _is_unicode_version_independent(text: str) -> bool:
    return text.isascii() or not _VERSION_DEPENDENT.search(text)


def _steps(step: dict | None, sequence_key: str) -> list[dict]:
    return step.get(sequence_key, [step]) if step else []


def _build_normalizer(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" | "NFKC" | "NFKD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Lowercase"}:
            # Lowercase each character independently, bypassing the final-sigma rule.
            return lambda text: text.replace("Σ", "σ").lower()
        case {"type": "Replace", "pattern": {"Regex": pattern}, "content": content}:
            return partial(regex.compile(pattern).sub, lambda _: content)
    raise ValueError(f"unsupported tokenizer: it normalises by {step}")


def _word_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(f"unsupported tokenizer: it splits by {steps}")
