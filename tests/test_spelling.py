"""Test fuzzy matching at edit distance 1 against a brute-force pairwise comparison."""

import random

import pytest

from rackledger.operators.spelling import find_one_edit_pairs
from tests.support import assert_rows, frame

pytestmark = pytest.mark.side_by_side


def is_one_edit(left, right):
    if len(left) == len(right):
        return sum(a != b for a, b in zip(left, right, strict=True)) == 1
    shorter, longer = sorted((left, right), key=len)
    return any(
        longer[:index] + longer[index + 1 :] == shorter for index in range(len(longer))
    )


def test_one_edit_pairs_match_brute_force(spark):
    rng = random.Random(6)

    def generate_names(*extra):
        return {
            "".join(rng.choices("aé\U0001f5a5 ", k=rng.randrange(5)))
            for _ in range(150)
        } | set(extra)

    queries = generate_names("x" * 900 + "y")
    candidates = generate_names("x" * 900, "x" * 901, "y" + "x" * 900)
    pairs_df = find_one_edit_pairs(
        frame(spark, "a string", zip(queries)),
        frame(spark, "b string", zip(candidates)),
    )
    assert_rows(
        pairs_df,
        [
            (left, right)
            for left in queries
            for right in candidates
            if is_one_edit(left, right)
        ],
    )
