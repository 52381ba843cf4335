"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from rackledger.estate.enrichment import enrich_vms
from rackledger.operators.skew import SKEW_THRESHOLD_CONF
from rackledger.plans import audits, capacity, metering, reports
from rackledger.sources.tables import read_table, read_tables
from tests.support import get_physical_plan, settings


@pytest.fixture(autouse=True)
def large_tables(spark):
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        },
    ):
        yield


def test_unused_columns_are_pruned(spark, sample_folder):
    plan = get_physical_plan(
        capacity.cluster_capacity_coefficient(spark, sample_folder)
    )
    columns = {
        col
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
        for col in re.findall(r"(\w+):", schema)
    }
    assert columns == {
        "record_id",
        "vm_name",
        "power_state",
        "cluster_name",
        "cpus",
        "vm_memory_mb",
    }


def test_filters_are_pushed_down(spark, sample_folder):
    assert "GreaterThanOrEqual(energy_wh,0)" in get_physical_plan(
        metering.hourly_energy_profile(spark, sample_folder)
    )


@pytest.mark.parametrize("name", ["clients", "catalog:default.lasting_clients"])
def test_client_view_scans_readings_once_with_filter_pushdown(
    spark, sample_folder, name
):
    view_df = reports.sustainability_mapping(spark, sample_folder, name)
    plan = get_physical_plan(
        view_df.filter("energy_wh > 500").select("energy_wh", "client")
    )
    [scan] = re.findall(r"FileScan.*sustainability\.parquet.*", plan)
    assert "GreaterThan(energy_wh,500)" in scan
    assert "cpu_pct" not in plan
    assert plan.rindex("Generate explode") < plan.index("Join")


def test_skewed_meter_percentiles_scan_readings_at_most_three_times(
    spark, sample_folder
):
    readings_df = read_table(spark, sample_folder, "sustainability")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    with settings(spark, {SKEW_THRESHOLD_CONF: "500"}):
        metering.energy_outliers(
            spark,
            {"sustainability": readings_df.mapInArrow(count_rows, readings_df.schema)},
        ).collect()
    assert rows_read.value == 3 * readings_df.count()


def test_service_dedup_drops_duplicates_before_single_shuffle(spark, sample_folder):
    _, pre_shuffle_plan = get_physical_plan(
        reports.service_dedup(spark, sample_folder)
    ).split("Exchange")
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_vm_keyed_inputs_are_shuffled_once_without_forced_broadcast(
    spark, sample_folder
):
    plan = get_physical_plan(
        enrich_vms(*read_tables(spark, sample_folder, *reports.INVENTORY_TABLES))
    )
    assert (
        len(
            re.findall(r"Exchange hashpartitioning\((vm_key|_groupingexpression)", plan)
        )
        == 3
    )
    assert "Broadcast" not in plan


def test_energy_outliers_use_single_shuffle_without_skew(spark, sample_folder):
    assert (
        get_physical_plan(metering.energy_outliers(spark, sample_folder)).count(
            "Exchange"
        )
        == 1
    )


def test_orphan_audit_aggregates_before_join(spark, sample_folder):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        plan = get_physical_plan(audits.orphan_reference_audit(spark, sample_folder))
    assert plan.index("Join") < plan.index("partial_count")
