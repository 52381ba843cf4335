"""Tests comparing suffix arrays with a naive sort, and passage deduplication with brute-force window counts."""

import random
import re
from collections import Counter
from hashlib import sha256
from os.path import commonprefix

import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from rackledger.llm import passage_dedup, queries
from rackledger.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from tests.llm.support import documents, make_edge_case_rows, generate_text
from tests.support import assert_rows, get_data_dir

pytestmark = pytest.mark.side_by_side

COMMON_PASSAGE_ROWS = [
    (
        n,
        f"{generate_text(n, 12)} {generate_text(0, 12)} {generate_text(n + 500, 12)}",
        "a",
    )
    for n in range(1, 120)
]


def fibonacci_word(steps):
    return (
        fibonacci_word(steps - 1) + fibonacci_word(steps - 2)
        if steps > 1
        else b"ab"[steps:][:1]
    )


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(st.binary() | st.text("\0ab", max_size=200).map(str.encode))
@example(fibonacci_word(15))
@example(b"\xff" * 700)
@example((generate_text(1, 200) * 3).encode())
def test_suffix_array_and_lcp_match_brute_force(data):
    suffix_array = build_suffix_array(data)
    suffixes = [data[start:] for start in suffix_array]
    assert suffixes == sorted(data[start:] for start in range(len(data)))
    expected_lcp = [len(commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)]
    assert (
        compute_permuted_lcp(data, suffix_array)[suffix_array].tolist() == expected_lcp
    )


def brute_force_dedup(rows, width):
    encoded_docs = [(row[0], (row[1] or "").encode()) for row in rows]
    window_counts = Counter(
        data[i : i + width]
        for _, data in encoded_docs
        for i in range(len(data) - width + 1)
    )
    for doc_id, data in encoded_docs:
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - width + 1):
            if window_counts[data[i : i + width]] > 1:
                duplicate_mask[i : i + width] = b"x" * width
        deduped = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        yield doc_id, deduped, tuple(
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        )


def assert_matches_brute_force(spark, rows, width, **options):
    result_rows = passage_dedup.remove_repeated_passages(
        documents(spark, rows), min_bytes=width, **options
    ).collect()
    actual = Counter(
        (doc_id, bytes(deduped), tuple(map(tuple, spans)))
        for doc_id, deduped, spans in result_rows
    )
    assert actual == Counter(brute_force_dedup(rows, width))


def test_handles_boundaries_overlaps_and_edge_case_rows(spark):
    letters = "".join(random.Random(1).choices("abcdefgh", k=3000))
    at_threshold = letters[:400]
    too_short = letters[400:799]
    split_passage = letters[800:1400]
    intra_doc = letters[1400:2000]
    texts = [
        *[f"1{at_threshold}2", f"3{at_threshold}4", f"5{too_short}6", f"7{too_short}8"],
        *[
            split_passage,
            split_passage[:300],
            split_passage[300:],
            f"{intra_doc}|{intra_doc}",
        ],
        *[
            "y" * 400,
            "z" * 401,
            "ab" * 40_000,
            "é" + letters[2000:2400] + "é",
            "©" + letters[2000:2400] + "ß",
        ],
        make_edge_case_rows()[3][1][13_000:19_000],
    ]
    assert_matches_brute_force(
        spark,
        make_edge_case_rows() + [(i, text, "a") for i, text in enumerate(texts)],
        400,
    )


@pytest.mark.parametrize("width", [1, 14])
def test_removes_dense_repeats_across_many_small_shards(spark, width):
    rng = random.Random(width)
    rows = [
        (n, "".join(rng.choices("ab", k=rng.randrange(90))) + chr(200 + n), "a")
        for n in range(100)
    ]
    assert_matches_brute_force(spark, rows, width, shard_bytes=2000)


def test_common_passage_is_spread_across_shards_without_missing_duplicates(
    spark, monkeypatch
):
    max_shard_sizes = []
    original_search = passage_dedup._search

    def search_spy(chunks_df, *limits):
        max_shard_sizes.append(
            max(
                row[2]
                for row in chunks_df.groupBy("anchor", "part")
                .agg(F.sum(length("data")))
                .collect()
            )
        )
        return original_search(chunks_df, *limits)

    truncated_rows = [
        (-n, text[: text.index(generate_text(0, 12)) + n], "a")
        for n, text, _ in COMMON_PASSAGE_ROWS[20:70]
    ]
    monkeypatch.setattr(passage_dedup, "_search", search_spy)
    assert_matches_brute_force(
        spark,
        COMMON_PASSAGE_ROWS + COMMON_PASSAGE_ROWS[:1] * 50 + truncated_rows,
        60,
        shard_bytes=600,
    )
    assert len(max_shard_sizes) > 1
    assert max(max_shard_sizes) < 3 * 600


def test_handles_empty_input_and_text_without_repeats(spark):
    assert_matches_brute_force(spark, [], 400)
    assert_matches_brute_force(spark, [(1, generate_text(1, 500), "a")], 400)


def test_sample_document_digests_match_brute_force(spark):
    data_dir = get_data_dir("sf0.001")
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    ]
    expected = []
    for doc_id, deduped, spans in brute_force_dedup(rows, 400):
        removed_bytes = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                len(deduped) + removed_bytes,
                removed_bytes,
                len(spans),
                sha256(deduped).hexdigest(),
            )
        )
    assert_rows(queries.repeated_passages(spark, data_dir), expected)
