"""Tests for incremental merges of overlapping, replayed, late-arriving and interrupted batches."""

from rackledger.incremental import daily_energy
from rackledger.incremental.vm_snapshot import VmSnapshot
from rackledger.sources.keyed_table import KeyedTable
from tests.support import assert_rows, at, source_table, stopped_at


def test_vm_snapshot_merge_is_idempotent_across_failures_and_replays(spark, tmp_path):
    def make_batch(*rows):
        columns = ("record_id", "vm_name", "power_state", "exported_at")
        return source_table(
            spark, "vm_info", [dict(zip(columns, row, strict=True)) for row in rows]
        )

    def read_snapshot():
        return snapshot.read().select(
            "vm_name", "record_id", "first_seen", "last_seen", "records"
        )

    first_batch = make_batch(
        (1, "a", "poweredOn", at(days=5)),
        (1, "a", "poweredOn", at(days=5)),
        (2, None, None, at(days=5)),
    )
    second_batch = make_batch(
        (3, " A", "poweredOff", at(days=9)), (1, "a", "poweredOn", at(days=5))
    )
    snapshot = VmSnapshot(spark, str(tmp_path))
    snapshot.merge(first_batch)
    with stopped_at(KeyedTable, "upsert"):
        snapshot.merge(second_batch)
    assert_rows(
        read_snapshot(),
        [("a", 1, at(days=5), at(days=5), 1), (None, 2, at(days=5), at(days=5), 1)],
    )

    snapshot = VmSnapshot(spark, str(tmp_path))
    for batch in (make_batch((4, None, None, at(days=1))), second_batch):
        snapshot.merge(batch)
    assert_rows(
        read_snapshot(),
        [("a", 1, at(days=5), at(days=9), 2), (None, 4, at(days=1), at(days=5), 2)],
    )


def test_daily_energy_rewrites_only_partitions_with_late_data(spark, tmp_path):
    def make_batch(received_day, *rows):
        columns = ("reading_id", "resource_name", "measured_at", "energy_wh")
        readings = [
            dict(zip(columns, row, strict=True), received_at=at(days=received_day))
            for row in rows
        ]
        return source_table(spark, "sustainability", readings)

    first_batch = make_batch(
        2,
        (1, "m", at(), 10),
        (2, "m", at(days=1), 20),
        (3, "m", None, 5),
        (4, "m", at(), -1),
    )
    late_batch = make_batch(
        9, (5, "M ", at(hours=5), 1), (5, "M ", at(hours=5), 1), (6, None, at(), None)
    )
    table = daily_energy.DailyEnergy(spark, str(tmp_path))
    table.merge(first_batch)
    unaffected_partition = tmp_path / "daily" / "reading_date=2024-01-02"
    original_files = set(unaffected_partition.iterdir())
    with stopped_at(daily_energy, "replace_partitions"):
        table.merge(late_batch)
    table.merge(late_batch)

    assert_rows(
        table.read(),
        [
            ("m", at().date(), 2, 11, at(days=9)),
            ("m", at(days=1).date(), 1, 20, at(days=2)),
        ],
    )
    assert set(unaffected_partition.iterdir()) == original_files
    expected_reasons = [(3, "no_time"), (4, "negative_energy"), (6, "no_energy")]
    assert_rows(table.quarantined().select("reading_id", "reason"), expected_reasons)
