"""Test streaming jobs across restarts with late data, duplicate records and mid-run failures."""

import uuid

import pyarrow.parquet as pq
import pytest

from rackledger.sources.schemas import SCHEMAS
from rackledger.sources.tables import SchemaError
from rackledger.streaming.energy import (
    AttributedReadings,
    BusyPeriods,
    ClientDailyEnergy,
)
from rackledger.streaming.inventory import CleanServices, EnrichedVms, PowerTransitions
from rackledger.streaming.job import Pace
from tests.support import make_arrow_table, assert_rows, at, stopped_after


class StreamingHarness:
    """Manage landing directories and create a new job instance for each run."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.source = {table: str(folder / table) for table in SCHEMAS}
        for table in SCHEMAS:
            (folder / table).mkdir()
        self.deliver(
            "companies",
            {"sys_id": "c1", "company_name": "Alpha", "company_cluster": "North"},
        )
        self.deliver(
            "config_items",
            {"item_class": "hardware", "item_name": "HV1", "company": "c1"},
        )

    def deliver(self, table, *rows):
        pq.write_table(
            make_arrow_table(table, rows),
            self.folder / table / f"{uuid.uuid4()}.parquet",
        )

    def job(self, kind):
        return kind(self.spark, str(self.folder / "target"))

    def run(self, kind):
        self.job(kind).catch_up(self.source)
        return self.job(kind).read()

    def run_and_stop(self, kind):
        """Fail after the batch is written but before the checkpoint commit, so that Spark replays the batch."""
        with stopped_after(kind, "apply"):
            self.run(kind)


@pytest.fixture
def landing(spark, tmp_path):
    return StreamingHarness(spark, tmp_path)


def reading(reading_id, hour, **overrides):
    timestamps = {"measured_at": at(hours=hour), "received_at": at(hours=hour + 1)}
    return {
        "reading_id": reading_id,
        "resource_name": "hv1 ",
        "energy_wh": 10,
        "cpu_pct": 80.0,
        **timestamps,
        **overrides,
    }


def test_every_reading_is_attributed_exactly_once(landing):
    landing.deliver("sustainability", reading(1, 0), reading(1, 0), {"reading_id": 2})
    landing.run_and_stop(AttributedReadings)
    landing.deliver("sustainability", reading(3, 9000), reading(1, 0))
    attributed_df = landing.run(AttributedReadings).select(
        "reading_id", "resource_name", "client", "client_cluster"
    )
    assert_rows(
        attributed_df,
        [
            (1, "hv1 ", "alpha", "north"),
            (2, None, None, None),
            (3, "hv1 ", "alpha", "north"),
        ],
    )


def test_daily_totals_include_reading_arriving_one_year_late(landing):
    landing.deliver(
        "sustainability",
        reading(1, 0, received_at=at(hours=48)),
        reading(2, 30, resource_name=None),
    )
    landing.run_and_stop(ClientDailyEnergy)
    landing.deliver(
        "sustainability",
        reading(3, 5, received_at=at(days=365)),
        reading(4, 5, energy_wh=-1),
    )
    expected = [("alpha", at().date(), 2, 20, 1), (None, at(days=1).date(), 1, 10, 0)]
    assert_rows(landing.run(ClientDailyEnergy), expected)


def test_late_reading_updates_daily_total_without_rereading_history(landing):
    landing.deliver("sustainability", reading(1, 0), reading(2, 3))
    landing.run(ClientDailyEnergy)
    # Corrupt the stored readings so that any attempt to reread them fails.
    [wal_file] = (landing.folder / "target" / "journal").rglob("*.parquet")
    wal_file.write_text("not Parquet")
    landing.deliver("sustainability", reading(3, 5, received_at=at(days=9)))
    assert_rows(landing.run(ClientDailyEnergy), [("alpha", at().date(), 3, 30, 1)])


def test_late_reading_merges_two_busy_periods(landing):
    landing.deliver("sustainability", reading(1, 0), reading(2, 50, cpu_pct=99.0))
    landing.deliver("sustainability", reading(3, 75.001), reading(4, 25, cpu_pct=255.0))
    assert landing.run(BusyPeriods).count() == 3
    landing.deliver("sustainability", reading(5, 25), reading(1, 0))
    landing.run_and_stop(BusyPeriods)
    expected = [
        ("hv1", at(), at(hours=50), 3, 99.0),
        ("hv1", at(hours=75.001), at(hours=75.001), 1, 80.0),
    ]
    assert_rows(landing.run(BusyPeriods), expected)


def test_higher_ranked_service_record_replaces_existing_record(landing):
    def make_record(record_id, server, sys_id):
        return {"record_id": record_id, "server_name": server, "service_sys_id": sys_id}

    landing.deliver(
        "service_records",
        make_record(1, "a", "sys9"),
        make_record(2, None, None),
        make_record(3, "b", "x"),
    )
    landing.run_and_stop(CleanServices)
    landing.deliver(
        "service_records", make_record(4, "A ", "SYS10"), make_record(5, None, "")
    )
    assert_rows(
        landing.run(CleanServices).select("server_name", "record_id"),
        [("a", 4), (None, 2), ("b", 3)],
    )


def test_vm_details_are_joined_regardless_of_arrival_order(landing):
    def make_disk(record_id, vm_name, capacity_mb):
        return {
            "record_id": record_id,
            "vm_name": vm_name,
            "detail_kind": "disk",
            "disk_capacity_mb": capacity_mb,
        }

    landing.deliver(
        "vm_details",
        make_disk(1, "early", 2048),
        make_disk(2, "orphan", 1024),
        make_disk(3, None, 1024),
    )
    landing.deliver("vm_info", {"record_id": 1, "vm_name": "late"}, {"record_id": 2})
    assert_rows(
        landing.run(EnrichedVms).select("vm_name", "disk_capacity_gb"),
        [("late", None), (None, None)],
    )
    landing.deliver(
        "vm_details", make_disk(4, "LATE", 3072), make_disk(5, "early", 1024)
    )
    landing.deliver("vm_info", {"record_id": 3, "vm_name": "Early "})
    enriched_df = landing.run(EnrichedVms).select("vm_name", "disk_capacity_gb")
    assert_rows(enriched_df, [("early", 2), ("late", 3), (None, None)])


def test_late_export_updates_power_transitions(landing, either_grouping):
    def make_export(record_id, day, state):
        return {
            "record_id": record_id,
            "object_id": "m",
            "exported_at": at(days=day),
            "power_state": state,
        }

    landing.deliver(
        "vm_info",
        make_export(1, 1, "on"),
        make_export(2, 5, "off"),
        make_export(3, 9, "OFF"),
        make_export(4, 2, None),
    )
    assert_rows(landing.run(PowerTransitions), [(2, "m", at(days=5), "on", "off")])
    landing.deliver(
        "vm_info",
        make_export(5, 3, "off"),
        make_export(6, 7, "on"),
        make_export(2, 5, "off"),
    )
    landing.run_and_stop(PowerTransitions)
    expected = [
        (5, "m", at(days=3), "on", "off"),
        (6, "m", at(days=7), "off", "on"),
        (3, "m", at(days=9), "on", "off"),
    ]
    assert_rows(landing.run(PowerTransitions), expected)


def test_interval_trigger_keeps_query_active_and_limits_files_per_batch(landing):
    landing.deliver("service_records", {"server_name": "a"})
    landing.deliver("service_records", {"server_name": "b", "record_id": 2})
    job = landing.job(CleanServices)
    query = job.start(landing.source, Pace(interval="1 second", files_per_batch=1))
    try:
        query.processAllAvailable()
        assert (query.isActive, query.lastProgress.batchId, job.read().count()) == (
            True,
            1,
            2,
        )
    finally:
        query.stop()


def test_schema_mismatch_fails_at_startup(landing):
    with pytest.raises(SchemaError):
        landing.job(CleanServices).catch_up(
            {"service_records": landing.source["companies"]}
        )
