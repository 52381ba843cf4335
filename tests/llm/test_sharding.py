"""Tests for the Feistel permutation, global row numbering and shard assignment."""

from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    lit,
    spark_partition_id,
    struct,
    when,
)

from rackledger.llm import queries
from rackledger.llm.feistel import permute
from rackledger.llm.ranges import range_partition_id
from rackledger.llm.sharding import assign_shards, write_shards
from rackledger.operators.skew import SKEW_THRESHOLD_CONF
from tests.llm.support import documents, make_edge_case_rows
from tests.support import assert_rows, settings

pytestmark = pytest.mark.side_by_side

ROWS = [(i * 3, f"text {i}", "a") for i in range(500)]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 1000, 4097])
def test_permutation_is_bijective(size):
    assert sorted(permute(np.arange(size), size, 7)) == list(range(size))


def test_permutation_decorrelates_adjacent_indices_and_depends_on_key():
    indices = np.arange(10_000)
    first = permute(indices, 10_000, 1)
    second = permute(indices, 10_000, 2)
    for left, right in ((indices, first), (first[1:], first[:-1]), (first, second)):
        assert abs(np.corrcoef(left, right)[0, 1]) < 0.05
    assert (permute(indices[5:9], 10_000, 1) == first[5:9]).all()
    assert len(set(permute(indices + 2**61, 2**62 + 1, 1))) == 10_000


def test_shard_and_slot_depend_only_on_row_number(spark):
    positions = permute(np.arange(len(ROWS)), len(ROWS), 5).tolist()
    expected = [
        (row[0], position % 7, position // 7) for row, position in zip(ROWS, positions)
    ]
    for num_partitions, rows in (("2", ROWS), ("13", ROWS[::-1])):
        with settings(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            assert_rows(
                assign_shards(documents(spark, rows), 7, seed=5).select(
                    "doc_id", "shard", "slot"
                ),
                expected,
            )


def test_shards_are_balanced_and_contiguous_with_edge_case_rows(spark):
    rows = ROWS + make_edge_case_rows()
    docs_df = documents(spark, rows).withColumn("tags", create_map(lit("k"), lit("v")))
    sharded_df = assign_shards(docs_df, 24)
    assert sharded_df.columns == docs_df.columns
    result_rows = sharded_df.collect()
    assert Counter(row[:3] for row in result_rows) == Counter(rows)
    assert sorted(row.slot * 24 + row.shard for row in result_rows) == list(
        range(len(rows))
    )
    assert {row.position for row in result_rows} == {"extra"}
    assert assign_shards(documents(spark, []), 24).isEmpty()


def test_skew_handling_spreads_hot_key_and_duplicates_without_changing_result(spark):
    rows = (
        ROWS + [(None, f"nameless {i}", None) for i in range(1500)] + [ROWS[7]] * 1500
    )
    expected = assign_shards(documents(spark, rows), 5).collect()
    skew_conf = {
        SKEW_THRESHOLD_CONF: "100",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, skew_conf):
        sharded_df = assign_shards(documents(spark, rows[::-1]), 5)
        assert_rows(sharded_df, expected)
        assert (
            max(
                size
                for _, size in sharded_df.groupBy(spark_partition_id())
                .agg(count("slot"))
                .collect()
            )
            < 1000
        )


def test_range_partitions_are_balanced_with_skewed_key_prefix(spark):
    df = spark.range(30_000).withColumn(
        "source", when(col("id") % 3 > 0, col("id") % 100)
    )
    partition_sizes_df = df.groupBy(
        range_partition_id(df, struct("source", "id"))
    ).count()
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 1500


def test_shard_files_are_written_in_slot_order(spark, tmp_path):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_shards(
            assign_shards(documents(spark, ROWS).select("doc_id", "text"), 2),
            str(tmp_path / "out"),
        )
    files = sorted((tmp_path / "out" / "shard=1").glob("*.parquet"))
    assert len(files) > 1
    assert [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ] == list(range(250))


def test_document_shards_reports_sizes_and_checksums(spark):
    result_df = queries.document_shards(
        spark, {"documents": documents(spark, [(1, "é", "a"), (2, None, "a")])}
    )
    assert_rows(
        result_df.drop("shard", "slot"),
        [(1, 10, crc32("é".encode()), "rows", None), (2, 8, 0, "rows", None)],
    )
