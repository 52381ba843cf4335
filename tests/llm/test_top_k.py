"""Tests for top-k inner product search, checked against brute-force search."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from rackledger.llm import norm_buckets, queries, queries_sql
from rackledger.llm.norm_buckets import NO_FLOOR, Vectors
from rackledger.llm.top_k import quantize, top_inner_products
from tests.llm.support import assert_matches_corpus_sql, with_conflicting_columns
from tests.support import assert_rows, frame

pytestmark = pytest.mark.side_by_side

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(query_rows, candidate_rows, k):
    for query_id, query in query_rows:
        products = [
            (sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidate_rows
            if vec_id != query_id
        ]
        ranked = sorted(
            (-min(max(score, -(2**63)), 2**63 - 1), vec_id)
            for score, vec_id in products
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], start=1)
        )


def make_vectors(values):
    return Vectors(np.arange(len(values)), values, np.linalg.norm(values, axis=1))


@pytest.mark.parametrize("block_rows", [25, 10_000])
def test_matches_brute_force_with_varied_norms_and_duplicate_vectors(spark, block_rows):
    rng = random.Random(1)
    rows = [
        (n, [rng.randint(-9, 9) * 2 ** (n % 7) for _ in range(5)]) for n in range(200)
    ]
    rows += [(n, [500, 0, -500, 0, 1]) for n in range(200, 300)]
    vectors_df = with_conflicting_columns(frame(spark, VECTORS_SCHEMA, rows))
    result_df = top_inner_products(
        vectors_df.filter("vec_id % 5 = 0"), vectors_df, 10, block_rows=block_rows
    )
    assert_rows(result_df, brute_force_top_k(rows[::5], rows, 10))


def test_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [0, 0]),
        (2, []),
        (3, [5]),
        *[(4, [-1, -2, -3])] * 2,
        (5, [2**62, 1]),
        (6, [2**31 + 1, 3]),
    ]
    vectors_df = frame(
        spark, VECTORS_SCHEMA, valid_rows + [(7, None), (8, [1, None]), (None, [9, 9])]
    )
    assert_rows(
        top_inner_products(vectors_df, vectors_df, 10, block_rows=3),
        brute_force_top_k(dict(valid_rows).items(), valid_rows, 10),
    )


def test_empty_queries_or_candidates_return_no_rows(spark):
    vectors_df = frame(spark, VECTORS_SCHEMA, [(1, [1]), (2, [2])])
    assert top_inner_products(vectors_df, vectors_df.limit(0), 3).isEmpty()
    assert top_inner_products(vectors_df.limit(0), vectors_df, 3).isEmpty()


def test_quantize_rounds_down_and_rejects_non_finite_values(spark):
    vectors = [
        [0.5, -0.0001],
        [],
        None,
        [1.0, None],
        [float("nan")],
        [float("-inf")],
        [3e38],
    ]
    vectors_df = frame(spark, "v array<float>", [(vector,) for vector in vectors])
    actual = [row[0] for row in vectors_df.select(quantize(col("v"), 1024)).collect()]
    assert actual == [[512, -1], [], None, None, None, None, [2**63 - 1]]


@pytest.mark.parametrize(
    "length_spread", [0.0, 2.0], ids=["by coordinates", "by length"]
)
def test_pruning_skips_most_inner_products_without_missing_matches(
    monkeypatch, length_spread
):
    rng = np.random.default_rng(2)
    directions = rng.normal(size=(8, 16))[rng.integers(8, size=8000)] + rng.normal(
        0, 0.05, (8000, 16)
    )
    scales = (
        1000
        * rng.lognormal(0, length_spread, 8000)
        / np.linalg.norm(directions, axis=1)
    )
    shard = make_vectors((directions * scales[:, None]).astype(np.int64))
    product_counts = []
    original_exact_products = norm_buckets._exact_products
    monkeypatch.setattr(
        norm_buckets,
        "_exact_products",
        lambda *args: product_counts.append(args[2].sum())
        or original_exact_products(*args),
    )
    matches = norm_buckets.search_shard(
        shard.take(slice(20)), np.full(20, NO_FLOOR), shard, 5
    )
    rows = list(enumerate(shard.values.tolist()))
    assert matches.T.tolist() == [
        [query_id, vec_id, score]
        for query_id, _, vec_id, score in brute_force_top_k(rows[:20], rows, 5)
    ]
    assert sum(product_counts) < 0.3 * 20 * 8000


def test_top_k_on_sample_embeddings_matches_sql(spark, sample_folder):
    result_df = queries.embedding_top_k(spark, sample_folder)
    assert_matches_corpus_sql(result_df, queries_sql.EMBEDDING_TOP_K, sample_folder)
