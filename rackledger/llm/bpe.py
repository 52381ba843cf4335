"""Byte-pair encoding (BPE) and decoding of documents using a `tokenizer.json` vocabulary. Requires no shuffle."""

import json
import os
import re
from array import array
from collections.abc import Callable, Iterable
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact

from rackledger.llm.documents import text_bytes
from rackledger.llm.frames import map_rows, share
from rackledger.llm.word_splitting import (
    PreTokenizer,
    decode_byte_level,
    encode_byte_level,
)

DEFAULT_VOCABULARY = "word_bpe_49k.json"

_CACHED_WORDS = 1 << 19
_LONGEST_CACHED_WORD = 40


class MergeTable:
    """BPE merge rules for a vocabulary of `size` IDs, given as (left, right, merged) tuples in rank order."""

    def __init__(self, merges: Iterable[tuple[int, int, int]], size: int):
        # The ID `size` is a sentinel with no merge rules. It terminates each word and marks symbols removed by a merge.
        self._gone = size
        self._ranks = [{} for _ in range(size + 1)]
        self._merged = []
        for rank, (left, right, merged) in enumerate(merges):
            self._ranks[left][right] = rank
            self._merged.append(merged)

    def merge(self, word: Iterable[int]) -> list[int]:
        """Merge a word's symbols until no rule applies: lowest rank first, then leftmost.

        The symbols form a doubly linked list, and a priority queue holds the candidate merges. An entry becomes stale
        when another merge consumes one of its symbols, and is skipped when popped. Runs in O(n log n) for n symbols.
        """
        ranks, sentinel = self._ranks, self._gone
        symbols = [*word, sentinel]
        num_symbols = len(symbols)
        prev_pos = list(range(-1, num_symbols))
        next_pos = list(range(1, num_symbols + 1))
        queue = [
            (rank, pos)
            for pos in range(num_symbols - 2)
            if (rank := ranks[symbols[pos]].get(symbols[pos + 1])) is not None
        ]
        heapify(queue)
        while queue:
            rank, pos = heappop(queue)
            right = next_pos[pos]
            if ranks[symbols[pos]].get(symbols[right]) != rank:
                continue
            merged = self._merged[rank]
            left = prev_pos[pos]
            new_right = next_pos[right]
            symbols[pos], symbols[right] = merged, sentinel
            next_pos[pos], prev_pos[new_right] = new_right, pos
            if (rank := ranks[symbols[left]].get(merged)) is not None:
                heappush(queue, (rank, left))
            if (rank := ranks[merged].get(symbols[new_right])) is not None:
                heappush(queue, (rank, pos))
        return [symbol for symbol in symbols if symbol != sentinel]


class _WordCache(dict):
    """A memoization cache for short text chunks. Evicts the newest half when full, as frequent chunks appear early."""

    def __init__(self, compute: Callable[[bytes], bytes]):
        self.compute = compute

    def __missing__(self, word: bytes) -> bytes:
        result = self.compute(word)
        if len(self) >= _CACHED_WORDS:
            for _ in range(_CACHED_WORDS // 2):
                self.popitem()
        if len(word) <= _LONGEST_CACHED_WORD:
            self[word] = result
        return result


class BytePairCodec:
    """A byte-level BPE tokenizer loaded from a file, by default `DEFAULT_VOCABULARY` in `$TOKENIZER_DIR`.

    Special tokens are recognized in the input but never added, and no truncation or padding is applied. Files that
    require features beyond ranked merges, end-of-word suffixes and byte-level decoding are rejected. Executors do
    not need a copy of the file.
    """

    def __init__(self, path: str | None = None):
        spec = json.loads(
            Path(
                path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
            ).read_bytes()
        )
        _validate_tokenizer_spec(spec)
        model = spec["model"]
        self._split = PreTokenizer(spec)
        vocab = model["vocab"]
        alphabet = encode_byte_level(bytes(range(256)))
        self._inner_ids = [vocab.get(char) for char in alphabet]
        self._final_ids = [
            vocab.get(char + (model.get("end_of_word_suffix") or ""))
            for char in alphabet
        ]
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        special_pattern = "|".join(
            map(re.escape, sorted(self._special, key=len, reverse=True))
        )
        self._around_special = re.compile(f"({special_pattern or '(?!)'})")

        self._decodes_bytes = bool(spec["decoder"])
        encoded_special = {
            encode_byte_level(token.encode()): token_id
            for token, token_id in self._special.items()
        }
        token_to_id = vocab | (
            encoded_special if self._decodes_bytes else self._special
        )
        self._strings = np.full(max(token_to_id.values()) + 1, "", object)
        self._strings[list(token_to_id.values())] = np.array(list(token_to_id), object)
        self._known = self._strings != ""

        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = MergeTable(
            ((vocab[a], vocab[b], vocab[a + b]) for a, b in pairs), len(self._strings)
        )
        self._cache = _WordCache(self._encode_stretch)

    def encode(self, text: str) -> np.ndarray:
        """Encode text as token IDs."""
        packed_ids = []
        for index, part in enumerate(self._around_special.split(text)):
            if index % 2:
                packed_ids.append(array("i", [self._special[part]]).tobytes())
            else:
                packed_ids += map(self._cache.__getitem__, self._split.stretches(part))
        return np.frombuffer(b"".join(packed_ids), np.intc)

    def decode(self, ids: np.ndarray) -> str:
        """Decode token IDs, skipping unknown ones. Uses the byte-level decoder if configured, else joins on spaces."""
        ids = ids[(ids >= 0) & (ids < len(self._strings))]
        tokens = self._strings[ids[self._known[ids]]].tolist()
        return (
            decode_byte_level("".join(tokens))
            if self._decodes_bytes
            else " ".join(tokens)
        )

    def _encode_stretch(self, chunk: bytes) -> bytes:
        if (words := self._split.words(chunk)) != [chunk]:
            return b"".join(map(self._cache.__getitem__, words))
        symbols = [
            *map(self._inner_ids.__getitem__, chunk[:-1]),
            self._final_ids[chunk[-1]],
        ]
        return array(
            "i",
            self._merges.merge([symbol for symbol in symbols if symbol is not None]),
        ).tobytes()


def _validate_tokenizer_spec(spec: dict) -> None:
    model_options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    token_flags = ("single_word", "lstrip", "rstrip", "normalized")
    unsupported = [option for option in model_options if spec["model"].get(option)]
    unsupported += [
        f"{flag} tokens"
        for flag in token_flags
        if any(token[flag] for token in spec["added_tokens"])
    ]
    if spec["model"]["type"] != "BPE":
        unsupported.append(f"a {spec['model']['type']} model")
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        unsupported.append(f"a {spec['decoder']['type']} decoder")
    if unsupported:
        raise ValueError(f"unsupported tokenizer: it needs {', '.join(unsupported)}")


def encode_documents(
    docs: DataFrame, codec: BytePairCodec, *, decoded: bool = False
) -> DataFrame:
    """Tokenize documents, returning `doc_id`, `token_ids` and optionally the `decoded` text from the same pass.

    Null or empty text produces no tokens, and long texts and words are not truncated. Each input row produces one
    output row, including duplicates and rows with a null ID. Other columns are ignored. Empty input returns an
    empty DataFrame.
    """
    broadcast_codec = share(docs.sparkSession, codec)

    def encode(text: bytes) -> tuple:
        ids = broadcast_codec.value.encode(text.decode(errors="replace"))
        return (ids, broadcast_codec.value.decode(ids)) if decoded else (ids,)

    schema = (
        "token_ids array<int>, decoded string" if decoded else "token_ids array<int>"
    )
    return map_rows(docs, ["doc_id"], [text_bytes()], encode, schema)


def decode_documents(encoded: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode `token_ids`, returning `doc_id` and `decoded`. Null arrays, null IDs and unknown IDs produce no text."""
    broadcast_codec = share(encoded.sparkSession, codec)

    def decode(ids: list[int] | None) -> tuple[str]:
        return (broadcast_codec.value.decode(np.array(ids or [], np.int64)),)

    return map_rows(
        encoded, ["doc_id"], [array_compact("token_ids")], decode, "decoded string"
    )
