"""Tests for SimHash and vantage-point trees, checked against brute-force pairwise comparison."""

import re
from functools import cache

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from rackledger.llm import queries, simhash
from rackledger.llm.vantage_trees import VantageForest, cluster_fingerprints
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_extra_values,
)
from tests.support import assert_rows, frame

pytestmark = pytest.mark.side_by_side

BASE_WORDS = generate_text(1, 900).split()
ROWS = [
    *make_edge_case_rows(),
    *[(n, generate_text(n, n % 9), "a") for n in range(100, 140)],
    *[
        (n, " ".join(BASE_WORDS[: n * 5] + ["changed"] + BASE_WORDS[n * 5 + 1 :]), "b")
        for n in range(40)
    ],
    (50, "One  TWO\nÉ", "a"),
    (51, "one two É", "a"),
    (52, "one two é", "a"),
    (53, "same " * 70_000, "a"),
]


def compute_reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def label_connected_components(adjacency):
    labels = np.arange(len(adjacency))
    while (
        (min_adjacent_labels := np.where(adjacency, labels, len(labels)).min(axis=1))
        < labels
    ).any():
        labels = np.minimum(labels, min_adjacent_labels)
    return labels


def close(fingerprints, max_distance):
    return np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance


def make_clustered_fingerprints(seed):
    rng = np.random.default_rng(seed)

    def make_bit_masks(count, max_set_bits, bit_width=64):
        return np.bitwise_or.reduce(
            np.uint64(1)
            << rng.integers(bit_width, size=(max_set_bits, count), dtype=np.uint64)
        )

    base_fingerprints = rng.integers(2**64, size=500, dtype=np.uint64)
    variants = np.bitwise_xor.accumulate(
        [
            base_fingerprints,
            make_bit_masks(500, 4),
            make_bit_masks(500, 5),
            make_bit_masks(500, 2),
        ]
    )
    return np.unique(
        np.concatenate(
            [*variants, base_fingerprints[0] ^ make_bit_masks(1500, 6, bit_width=18)]
        )
    )


@pytest.mark.parametrize("distance", [0, 1, 3, 4, 7])
def test_pairs_within_hamming_distance_share_a_small_cell(distance):
    fingerprints = make_clustered_fingerprints(distance)
    same_cell = np.zeros((len(fingerprints), len(fingerprints)), bool)
    for _, members in VantageForest(fingerprints[::2], distance, leaf_size=40).cells(
        fingerprints
    ):
        same_cell[np.ix_(members, members)] = True
        assert len(members) < 400
    assert same_cell[close(fingerprints, distance)].all()
    assert same_cell.mean() < 0.7
    assert (
        cluster_fingerprints(fingerprints, distance)
        == label_connected_components(close(fingerprints, distance))
    ).all()


def test_overlapping_shards_preserve_connected_components_with_few_edges(spark):
    fingerprints = make_clustered_fingerprints(9)
    fingerprints_df = frame(
        spark,
        "fingerprint bigint",
        [(value,) for value in fingerprints.view(np.int64).tolist()],
    )
    edges = np.array(
        simhash.build_spanning_edges(fingerprints_df, 4, shard_rows=200).collect()
    ).view(np.uint64)
    adjacency = np.zeros((len(fingerprints), len(fingerprints)), bool)
    adjacency[tuple(fingerprints.searchsorted(edges.T))] = True
    assert (
        label_connected_components(adjacency | adjacency.T)
        == label_connected_components(close(fingerprints, 4))
    ).all()
    assert len(edges) < close(fingerprints, 4).sum() / 10


@cache
def components():
    rows = sorted(ROWS, key=lambda row: (row[0] is None, row[0]))
    fingerprints = np.array(
        [compute_reference_simhash(text) for _, text, _ in rows], np.uint64
    )
    return (
        rows,
        fingerprints.tolist(),
        label_connected_components(close(fingerprints, 4)),
    )


def test_assigns_fingerprint_and_min_doc_id_in_component(spark):
    rows, fingerprints, labels = components()
    assert len(set(labels)) < len(set(fingerprints))
    expected = [
        (row[0], f"{value:016x}", rows[label][0])
        for row, value, label in zip(rows, fingerprints, labels)
    ]
    assert_rows(
        queries.near_duplicates(spark, {"documents": documents(spark, ROWS)}), expected
    )


def test_deduplication_keeps_one_unchanged_row_per_component(spark):
    rows, _, labels = components()
    assert_rows(
        simhash.drop_near_duplicates(documents(spark, ROWS)),
        with_extra_values(rows[label] for label in set(labels)),
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.find_near_duplicates(documents(spark, [])).isEmpty()
