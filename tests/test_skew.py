"""Test that a hot key with a third of all rows is spread across tasks without changing the result."""

import pytest
from pyspark.sql.functions import col, count, lit, md5, nullif, spark_partition_id, when

from rackledger.operators.ordered import apply_per_group, sum_before
from rackledger.operators.skew import SKEW_THRESHOLD_CONF, find_skewed_groups, skew_join
from tests.support import assert_rows, frame, settings

NUM_ROWS = 90_000
# Lower the thresholds so that small test tables are handled like large tables on a cluster.
LARGE_TABLE_SETTINGS = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    SKEW_THRESHOLD_CONF: "1000",
}


def make_skewed_df(spark, hot_key):
    key = when(col("id") % 3 == 0, lit(hot_key)).otherwise(col("id") % 5000)
    return spark.range(NUM_ROWS, numPartitions=16).withColumn("k", key)


def get_max_partition_share(df):
    sizes = [
        size for _, size in df.groupBy(spark_partition_id()).agg(count("id")).collect()
    ]
    assert sum(sizes) == NUM_ROWS
    return max(sizes) / NUM_ROWS


@pytest.mark.parametrize("adaptive", ["true", "false"])
@pytest.mark.parametrize("hot_key", [7, None])
def test_skew_join_splits_hot_key_with_aggregated_lookup(spark, adaptive, hot_key):
    with settings(
        spark, {**LARGE_TABLE_SETTINGS, "spark.sql.adaptive.enabled": adaptive}
    ):
        df = make_skewed_df(spark, hot_key).withColumn(
            "id", md5(nullif("id", lit(-1)).cast("string"))
        )
        lookup_df = spark.range(10_000).groupBy((col("id") % 5000).alias("k")).count()
        plain_join_df = df.join(lookup_df, "k", "left")
        skew_join_df = skew_join(df, lookup_df, "k")
        assert get_max_partition_share(plain_join_df.checkpoint()) > 1 / 3
        assert get_max_partition_share(skew_join_df.checkpoint()) < 1 / 10


@pytest.mark.parametrize("adaptive", ["true", "false"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_skew_join_matches_plain_join(spark, hot_groups_split, adaptive, nulls_match):
    skewed_rows = [(key, value) for key in ("hot", None) for value in range(9)]
    df = frame(spark, "k string, v int", skewed_rows + [("b", 1)] * 2)
    lookup_df = frame(
        spark, "k string, w int", [("hot", 1), ("hot", 2), (None, 3), ("c", 4)]
    )
    join_condition = (
        df.k.eqNullSafe(lookup_df.k) if nulls_match else df.k == lookup_df.k
    )
    with settings(spark, {"spark.sql.adaptive.enabled": adaptive}):
        for how in ("left", "inner", "left_semi", "left_anti"):
            expected = map(
                tuple,
                df.join(lookup_df, join_condition, how).drop(lookup_df.k).collect(),
            )
            assert_rows(
                skew_join(df, lookup_df, "k", how, nulls_match=nulls_match), expected
            )


def test_only_groups_above_threshold_are_skewed(spark):
    assert find_skewed_groups(make_skewed_df(spark, 7), ["k"]) == []
    with settings(spark, LARGE_TABLE_SETTINGS):
        assert len(find_skewed_groups(make_skewed_df(spark, 7), ["k"])) == 1


def test_running_total_splits_skewed_group_across_partitions(spark):
    with settings(spark, LARGE_TABLE_SETTINGS):
        scans = {"before": sum_before(lit(1))}
        totals_df = apply_per_group(
            make_skewed_df(spark, -1),
            ["k"],
            lambda df, groups: groups.scan(df, ["id"], scans),
        ).checkpoint()
        assert get_max_partition_share(totals_df) < 1 / 10
        assert totals_df.filter("k = -1 AND before * 3 <> id").isEmpty()
