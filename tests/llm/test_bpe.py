"""Test byte-pair encoding against the `tokenizers` package and a brute-force merge implementation."""

import json
import os
from functools import cache
from hashlib import sha256
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rackledger.llm import bpe, queries
from tests.llm.support import documents, make_edge_case_rows, generate_text
from tests.support import assert_rows, frame, get_physical_plan

pytestmark = pytest.mark.side_by_side

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
# Synthetic inputs on which tokenizer implementations tend to differ.
EDGE_CASE_TEXTS = [
    "It's ΟΔΟΣ İstanbul e\u0301 ǅ ẞ 12½ they'LL",
    "a<|endoftext|>b <|startoftext|><|ENDOFTEXT|> <|endoftext|",
    "x\x1c\x1f y\x85\xa0\u2028z\u200b  \n\n \t end  ",
    "日本語 😀\u200d👩 \U00011f00 \u1ac0\u0301 한",
    "plain 語,word it's'll ''s .'s \u0301a J\u030c \xa0 \u3000 a\u2003b <\n\u0338 10,5",
    "a" * 5000 + " " + "ab" * 3000,
]


@cache
def both(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return bpe.BytePairCodec(path), Tokenizer.from_file(path)


def expected(name, text):
    _, reference = both(name)
    ids = reference.encode(text or "", add_special_tokens=False).ids
    return ids, reference.decode(ids, skip_special_tokens=False)


def assert_matches_reference(name, text):
    codec, _ = both(name)
    ids = codec.encode(text)
    assert (ids.tolist(), codec.decode(ids)) == expected(name, text)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_edge_cases_and_unicode_ranges_match_reference(name):
    chars = [*map(chr, range(0x530)), *map(chr, range(0x2000, 0x2065))]
    for text in EDGE_CASE_TEXTS + [
        f"a{char}b {char}{char}1{char}\u0323 \u0345{char}." for char in chars
    ]:
        assert_matches_reference(name, text)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, derandomize=True, database=None)
@given(st.text() | st.text("ab 'sA\n1.Σ\u0301"))
def test_arbitrary_text_matches_reference(name, text):
    assert_matches_reference(name, text)


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(0, 2), max_size=30))
def test_merge_matches_brute_force(token_ids):
    merges = [
        (1, 0, 3),
        (0, 0, 4),
        (0, 1, 5),
        (4, 4, 6),
        (3, 2, 7),
        (4, 0, 8),
        (2, 3, 9),
        (5, 5, 10),
    ]
    merged_ids = list(token_ids)
    ranks = {merge[:2]: rank for rank, merge in enumerate(merges)}
    while candidates := [
        (ranks[pair], i)
        for i, pair in enumerate(zip(merged_ids, merged_ids[1:]))
        if pair in ranks
    ]:
        rank, i = min(candidates)
        merged_ids[i : i + 2] = merges[rank][2:]
    assert bpe.MergeTable(merges, 11).merge(token_ids) == merged_ids


def test_full_cache_does_not_affect_encoding(monkeypatch):
    monkeypatch.setattr(bpe, "_CACHED_WORDS", 8)
    assert (
        bpe.BytePairCodec().encode(generate_text(1, 300)).tolist()
        == expected(TOKENIZER_FILES[0], generate_text(1, 300))[0]
    )


def test_edge_case_rows_round_trip_without_shuffle(spark):
    codec, _ = both("byte_bpe_50k.json")
    decoded_df = bpe.decode_documents(
        bpe.encode_documents(documents(spark, make_edge_case_rows()), codec), codec
    )
    assert_rows(
        decoded_df, [(doc_id, text or "") for doc_id, text, _ in make_edge_case_rows()]
    )
    assert "hashpartitioning" not in get_physical_plan(decoded_df)
    assert bpe.encode_documents(documents(spark, []), codec).isEmpty()


def test_decode_skips_null_and_unknown_ids(spark):
    df = frame(
        spark,
        "doc_id bigint, token_ids array<int>",
        [(1, None), (2, [320, None, -1, 99_999, 49_407])],
    )
    assert_rows(
        bpe.decode_documents(df, both(TOKENIZER_FILES[0])[0]),
        [(1, ""), (2, "a</w> <|endoftext|>")],
    )


def test_pre_tokenizer_pattern_preserves_leading_space(tmp_path):
    spec = json.loads(
        Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILES[0]).read_bytes()
    )
    spec["pre_tokenizer"]["pretokenizers"][0]["pattern"] = {"Regex": r" ?\p{L}+"}
    (tmp_path / "spaced.json").write_text(json.dumps(spec))
    assert_matches_reference(str(tmp_path / "spaced.json"), "one two\nthree \t four")


def test_rejects_unsupported_tokenizer_config(tmp_path):
    spec = json.loads(
        Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILES[0]).read_bytes()
    )
    (tmp_path / "other.json").write_text(
        json.dumps(spec | {"pre_tokenizer": {"type": "Whitespace"}})
    )
    with pytest.raises(ValueError, match="unsupported"):
        bpe.BytePairCodec(str(tmp_path / "other.json"))


def test_sample_document_digests_match_reference(spark, sample_folder):
    expected_rows = []
    for doc in pq.read_table(f"{sample_folder}/documents.parquet").to_pylist():
        ids, decoded = expected(TOKENIZER_FILES[0], doc["text"])
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), decoded)
        )
        expected_rows.append((doc["doc_id"], len(ids), *digests))
    assert_rows(queries.token_digests(spark, sample_folder), expected_rows)
