"""Test that the task count scales with the input while the rows per task stay bounded."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, format_string, spark_partition_id

from rackledger.operators import ordered, skew, spelling
from rackledger.plans import catalog
from rackledger.sources.tables import read_table
from tests.support import assert_rows, get_physical_plan, settings

MAX_ROWS_PER_TASK = 2_000
TOTAL_ROWS = 30 * MAX_ROWS_PER_TASK


@pytest.fixture(autouse=True)
def small_tasks(spark):
    with settings(
        spark,
        {
            skew.SKEW_THRESHOLD_CONF: str(MAX_ROWS_PER_TASK),
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        yield


def test_view_reader_sessions_scale_shuffle_partitions_to_input(
    spark, sample_folder, monkeypatch
):
    reader_sessions = []
    original_client_totals = catalog._client_totals

    def client_totals_spy(mapped_df, stage):
        reader_sessions.append(mapped_df.sparkSession)
        return original_client_totals(mapped_df, stage)

    monkeypatch.setattr(catalog, "_client_totals", client_totals_spy)
    catalog.catalog_view_deployment(spark, sample_folder)
    num_readings = read_table(spark, sample_folder, "sustainability").count()
    assert len(reader_sessions) == 2
    for session in reader_sessions:
        assert skew.get_shuffle_partitions(session) * MAX_ROWS_PER_TASK >= num_readings
        assert (
            session.conf.get(
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"
            )
            == "8m"
        )
    assert skew.get_shuffle_partitions(spark) == 8


def get_max_partition_rows(df, column):
    return (
        df.groupBy(spark_partition_id())
        .agg(count(column).alias("rows"))
        .agg(F.max("rows"))
        .first()[0]
    )


def test_percentiles_over_many_small_groups_bound_partition_size(spark):
    input_df = spark.range(TOTAL_ROWS).selectExpr("id div 5 AS k", "id % 5 AS v")
    medians_df = ordered.apply_per_group(
        input_df, ["k"], lambda df, groups: groups.with_percentile(df, "p", "v", 50)
    )
    assert_rows(medians_df.groupBy("p").count(), [(2, TOTAL_ROWS)])
    assert get_max_partition_rows(medians_df, "p") < 2 * MAX_ROWS_PER_TASK


def test_as_of_join_on_hot_key_bounds_partition_size(spark):
    events_df = spark.range(TOTAL_ROWS).selectExpr("'hot' AS k", "id AS t", "id AS n")
    joined_df = ordered.as_of_join(
        events_df, events_df.filter("t % 1000 = 0"), ["k"], "t", "n"
    )
    assert joined_df.filter("as_of.t = t - t % 1000").count() == TOTAL_ROWS
    # Slices are hash-partitioned, so one task may receive several.
    assert get_max_partition_rows(joined_df, "as_of") < 6 * MAX_ROWS_PER_TASK


@pytest.mark.parametrize(
    ("how", "kept"), [("left", TOTAL_ROWS), ("inner", TOTAL_ROWS * 3 // 4)]
)
def test_size_aware_skew_join_bounds_partition_size_for_hot_and_null_keys(
    spark, how, kept
):
    df = spark.range(TOTAL_ROWS).selectExpr(
        "id", "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 4 = 1 THEN id END AS k"
    )
    joined_df = skew.size_aware_skew_join(
        df, spark.range(TOTAL_ROWS).selectExpr("id AS k", "-id AS found"), "k", how
    )
    assert_rows(
        joined_df.selectExpr(
            "count(*)", "count(DISTINCT id)", "count_if(found <=> -k)"
        ),
        [(kept, kept, kept)],
    )
    assert (
        get_max_partition_rows(joined_df, coalesce("found", "id"))
        < 6 * MAX_ROWS_PER_TASK
    )


def test_one_edit_join_scales_partitions_to_edit_positions(spark):
    names_df = spark.range(2_000).select(format_string("name%05d", "id").alias("name"))
    plan = get_physical_plan(
        spelling.find_one_edit_pairs(names_df, names_df.toDF("known"))
    )
    assert (
        plan.count(
            f", {skew.compute_num_partitions(spark, 4 * 10 * 2_000)}), REPARTITION_BY_NUM"
        )
        == 2
    )
