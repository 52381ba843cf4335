"""Test exact deduplication against a dictionary-based reference implementation."""

import re
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from rackledger.llm import exact_dedup, queries, queries_sql
from tests.llm.support import (
    assert_matches_corpus_sql,
    documents,
    make_edge_case_rows,
    generate_text,
    with_extra_values,
)
from tests.support import assert_rows, get_physical_plan, settings

pytestmark = pytest.mark.side_by_side

COMMON_PREFIX = "the same long opening of many texts "
ROWS = [
    *make_edge_case_rows(),
    *[
        (doc_id, COMMON_PREFIX + generate_text(doc_id % 250, 5), "a")
        for doc_id in range(600)
    ],
    *[(doc_id, "hot" + " " * (doc_id % 7) + "text", "b") for doc_id in range(600, 900)],
    (None, "hot      text", "b"),
    (900, "Hot text", "b"),
    (901, "hot\u00a0text", "b"),
    (902, make_edge_case_rows()[3][1] + "!", "b"),
]


def get_expected_groups():
    groups = defaultdict(list)
    for row in sorted(
        ROWS, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0])
    ):
        groups[b"".join((row[1] or "").encode().split())].append(row)
    return groups


@pytest.mark.parametrize("partitions", ["1", "8"])
def test_groups_duplicates_across_partition_boundaries(spark, partitions):
    expected = [
        (row[0], rows[0][0], len(rows), i == 0, sha256(content).hexdigest())
        for content, rows in get_expected_groups().items()
        for i, row in enumerate(rows)
    ]
    with settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        assert_rows(exact_dedup.find_exact_duplicates(documents(spark, ROWS)), expected)


def test_keeps_one_unmodified_row_per_group(spark):
    assert_rows(
        exact_dedup.drop_exact_duplicates(documents(spark, ROWS)),
        with_extra_values(rows[0] for rows in get_expected_groups().values()),
    )


def test_splits_skewed_group_in_one_shuffle_without_python_udfs(spark):
    runs = exact_dedup._assign_sorted_runs(documents(spark, ROWS))
    plan = get_physical_plan(runs)
    assert plan.count("Exchange hashpartitioning") == 1
    assert not re.search("Python|InArrow|Pandas", plan)
    assert runs.agg(F.max("run_size")).first()[0] < 50


def test_empty_input_returns_no_rows(spark):
    assert exact_dedup.find_exact_duplicates(documents(spark, [])).isEmpty()


def test_sample_documents_match_reference_sql(spark, sample_folder):
    assert_matches_corpus_sql(
        queries.exact_duplicates(spark, sample_folder),
        queries_sql.EXACT_DUPLICATES,
        sample_folder,
    )
