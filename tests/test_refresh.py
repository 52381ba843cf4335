"""Test writing all reports and resuming after a failure."""

import pytest
from pyspark.sql.functions import assert_true, isnull

from rackledger.plans import refresh, reports_sql
from rackledger.sources.schemas import SCHEMAS
from rackledger.sources.tables import SchemaError, read_table
from tests.support import assert_matches_sql

REFRESH_CONFIG = refresh.Refresh("monday")


@pytest.fixture
def tables(spark, messy_folder):
    return {table: read_table(spark, messy_folder, table) for table in SCHEMAS}


def test_restart_reruns_only_failed_report(spark, tables, messy_folder, tmp_path):
    target = str(tmp_path)
    failing_df = tables["service_records"].filter(
        assert_true(isnull("record_id"), "stopped").isNull()
    )
    with pytest.raises(Exception, match="stopped"):
        refresh.refresh_reports(
            spark, tables | {"service_records": failing_df}, target, REFRESH_CONFIG
        )
    with pytest.raises(refresh.IncompleteReportError):
        refresh.read_report(spark, target, "service_dedup")

    assert refresh.refresh_reports(spark, tables, target, REFRESH_CONFIG) == [
        "service_dedup"
    ]
    assert refresh.refresh_reports(spark, tables, target, REFRESH_CONFIG) == []
    assert refresh.refresh_reports(
        spark, tables, target, refresh.Refresh("tuesday"), ["hba_pivot"]
    ) == ["hba_pivot"]
    assert_matches_sql(
        refresh.get_report_sizes(spark, target), reports_sql.REPORT_SIZES, messy_folder
    )
    assert_matches_sql(
        refresh.read_report(spark, target, "service_dedup"),
        reports_sql.SERVICE_DEDUP,
        messy_folder,
    )


def test_same_run_is_not_skipped_when_source_changes(
    spark, messy_folder, empty_folder, tmp_path
):
    for source in (messy_folder, empty_folder):
        assert refresh.refresh_reports(
            spark, source, str(tmp_path), REFRESH_CONFIG, ["service_dedup"]
        ) == ["service_dedup"]
    assert refresh.read_report(spark, str(tmp_path), "service_dedup").isEmpty()


def test_writes_nothing_when_any_schema_is_invalid(spark, tables, tmp_path):
    with pytest.raises(SchemaError):
        refresh.refresh_reports(
            spark, tables | {"companies": spark.range(1)}, str(tmp_path), REFRESH_CONFIG
        )
    assert not list(tmp_path.iterdir())
