"""Test the history, chargeback and project jobs against hand-calculated results."""

from datetime import date
from functools import partial

import pytest

from rackledger.plans import chargeback, history, projects, renames
from tests.support import at
from tests.worked import (
    assert_job_output,
    booking,
    entry,
    export,
    item,
    reading,
    duplicate_record,
    vm,
)

pytestmark = pytest.mark.side_by_side


def test_vm_snapshot_diff(spark):
    exports = [
        export("m", -1, "changed", cpus=1, os="x"),
        export("m", 5, " Changed", cpus=2),
        export("m", -1, "same", os="x"),
        export("m", 5, "same", os="X "),
        export("m", 6, "same", cpus=9, power_state="poweredOff"),
        export("m", 0, None),
        export("m", 31, "too late"),
    ]
    expected = [("changed", "changed", "cpus,os", 1, 2), (None, "added", None, None, 6)]
    assert_job_output(spark, history.vm_snapshot_diff, expected, vm_info=exports)


def test_vm_change_history(spark, either_grouping):
    day_cpu_pairs = [(9, None), (1, None), (3, 64), (3, None), (5, 2), (7, 2)]
    exports = [export("M", day, cpus=cpus) for day, cpus in day_cpu_pairs] + [
        export(None, 1)
    ]
    periods = [
        (1, at(days=1), at(days=5), None),
        (2, at(days=5), at(days=9), 2),
        (3, at(days=9), None, None),
    ]
    expected = [
        ("m", *period, "poweredon", None, None, cpus, None) for *period, cpus in periods
    ]
    assert_job_output(spark, history.vm_change_history, expected, vm_info=exports)


def test_cluster_daily_capacity(spark):
    exports = [
        export("a", -400, cluster_name="c", cpus=1, vm_memory_mb=5),
        export("a", 1.9, cpus=1),
        export("b", 1.1, cluster_name="c", cpus=8),
        export("b", 1.1, cluster_name="C", cpus=2),
        export("b", 2, cluster_name="c", power_state="suspended"),
        export(None, 0, cluster_name="c"),
    ]
    daily_totals = [
        (1, "c", 1, 1, 5),
        (2, "c", 1, 2, 0),
        (2, None, 1, 1, 0),
        (3, None, 1, 1, 0),
    ]
    job = partial(
        history.cluster_daily_capacity,
        first_day=date(2024, 1, 1),
        last_day=date(2024, 1, 3),
    )
    assert_job_output(
        spark,
        job,
        [(date(2024, 1, day), *rest) for day, *rest in daily_totals],
        vm_info=exports,
    )


def test_lifecycle_monthly_fleet(spark):
    periods = [
        (at(), at(days=70)),
        (at(days=30), None),
        (at(), at()),
        (at(days=200), at()),
        (None, at()),
    ]
    lifecycle_rows = [
        {"vm_name": "same", "created_date": start, "checked_out_date": end}
        for start, end in periods
    ]
    expected = [
        (None, date(2024, 1, 1), 3, 1, 2),
        (None, date(2024, 2, 1), 0, 0, 2),
        (None, date(2024, 3, 1), 0, 1, 1),
    ]
    assert_job_output(
        spark,
        history.lifecycle_monthly_fleet,
        expected,
        server_lifecycle=lifecycle_rows,
    )


def naming(object_id, name, start_day, end_day=None):
    timestamps = [None if day is None else at(days=day) for day in (start_day, end_day)]
    return {
        "object_id": object_id,
        "vm_name": name,
        "valid_from": timestamps[0],
        "valid_to": timestamps[1],
    }


def test_stale_name_references(spark):
    name_history = [
        naming("m", "Old", 1, 5),
        naming("m", "new", 5),
        naming("n", "old", None, 1),
        naming("n", "reused", 1, 2),
    ]
    name_history += [naming("n", "new", 2, 3), naming("n", "other", 3)]
    expected = [
        ("project_vms.vm_name", "old", "m", "new", 2),
        ("sustainability.resource_name", "old", "m", "new", 1),
    ]
    assert_job_output(
        spark,
        renames.stale_name_references,
        expected,
        vm_name_history=name_history,
        vm_info=[
            export("M", 4, "old"),
            export("x", 1, "old"),
            export("x", 9, "reused"),
        ],
        project_vms=[
            booking(name, None) for name in (" OLD", "old", "new", "reused", "unknown")
        ],
        sustainability=[reading("old")],
        config_items=[item("1", "offering", "old")],
        server_lifecycle=[entry("reused", None)],
        service_records=[],
    )


def test_name_history_audit(spark, either_grouping):
    periods = [(None, 1), (1, 2), (2, 4), (3, 4), (5, None), (6, 5), (7, 8)]
    name_history = [naming("m", f"name{start}", start, end) for start, end in periods]
    name_history += [
        *duplicate_record(naming("n", "fine", 0), record_id=8),
        naming(None, "lost", 0),
    ]
    findings = {
        1: "no_start",
        3: "overlap",
        4: "gap",
        5: "never_closed",
        6: "ends_before_start",
        7: "no_successor",
    }
    expected = [
        (record_id, "m", name_history[record_id - 1]["vm_name"].lower(), finding)
        for record_id, finding in findings.items()
    ]
    assert_job_output(
        spark,
        renames.name_history_audit,
        [*expected, (10, None, "lost", "no_machine")],
        vm_name_history=name_history,
    )


def test_customer_chargeback_monthly(spark, either_grouping):
    vm_spec = {
        "tag_customer": "A",
        "cluster_name": "c",
        "cpus": 2,
        "vm_memory_mb": 4096,
        "vm_provisioned_mb": 102_400,
    }
    exports = [
        *duplicate_record(export("m", -1, **vm_spec), record_id=1),
        export("m", 0.5, **vm_spec | {"tag_customer": "overruled at once"}),
        export("m", 0.5, power_state="poweredOff", **vm_spec),
        export(
            "m",
            1.5,
            **vm_spec | {"cpus": -1, "vm_memory_mb": None, "vm_provisioned_mb": 0},
        ),
        export("n", 30, cpus=1),
        export("n", 40, cpus=9),
        export(None, 0, **vm_spec),
    ]
    # January's cost is 24 + 48 / 4 + 3600 / 100 = 72 for customer "a" and 24 for the null customer.
    expected = [
        ("a", "new", date(2023, 12, 1), 1, 48.0, 96.0, 2400.0, 1.0),
        ("a", "new", date(2024, 1, 1), 1, 24.0, 48.0, 3600.0, 0.75),
        (None, None, date(2024, 1, 1), 1, 24.0, 0.0, 0.0, 0.25),
    ]
    billing_functions = [("c", "old"), ("C", "New"), (None, "x")]
    clusters = [
        {"cluster_name": name, "billing_function": billing_function}
        for name, billing_function in billing_functions
    ]
    assert_job_output(
        spark,
        chargeback.customer_chargeback_monthly,
        expected,
        vm_info=exports,
        cluster_info=clusters,
    )


def test_project_partition_totals(spark):
    bookings = [
        *[
            booking(
                "A",
                "s-e-r-P-1",
                high_availability="1",
                vm_cpus=" 2",
                vm_memory_gb="1.5E0",
            )
        ]
        * 2,
        booking(
            "b", "x-y-z-p-1 ", high_availability="1", vm_cpus="4.5", vm_memory_gb=" "
        ),
        booking("c", "a-b", high_availability="yes", vm_memory_gb="NaN"),
        booking("d", None, high_availability="0", vm_cpus=""),
        booking(
            "e",
            "s-e-r-p-1",
            high_availability="1",
            vm_cpus="9",
            install_status="RETIRED",
        ),
        booking(
            "f", "s-e-r-p-1", high_availability="1", vm_cpus="9", install_status=None
        ),
    ]
    expected = [
        *[("A", "p-1", "Bisite", 2, 1.5, 4, 3.0)] * 2,
        ("b", "p-1", "Bisite", None, 0.0, 4, 3.0),
        ("c", None, None, None, None, None, None),
        ("d", "-", "Monosite", 0, None, 0, None),
    ]
    assert_job_output(
        spark, projects.project_partition_totals, expected, project_vms=bookings
    )


def test_project_distinct_rows(spark):
    input_rows = [
        ("A", "p", None),
        ("a ", "P", None),
        (" a", "p", None),
        ("a", "p", ""),
    ]
    distinct_rows = [("A", "P", None, 2), (" a", "p", None, 1), ("a", "p", "", 1)]
    assert_job_output(
        spark,
        projects.project_distinct_rows,
        [
            (name, project, None, cpus, None, "Installed", row_count)
            for name, project, cpus, row_count in distinct_rows
        ],
        project_vms=[
            booking(name, project, vm_cpus=cpus) for name, project, cpus in input_rows
        ],
    )


def test_project_energy(spark):
    bookings = [
        booking("a", "x-y-z"),
        booking("A", "X-y-z"),
        booking("a", "bad"),
        booking("b", "x-y-z"),
    ]
    bookings += [
        booking("a", None, install_status="Retired"),
        booking(None, "x-y-z"),
        booking("c", None),
    ]
    readings = [
        *duplicate_record(reading("a", 5), reading_id=1),
        reading("b", -1),
        reading("c", 0),
    ]
    expected = [("x-y-z", 2, 1, 2.5), (None, 1, 1, 2.5), ("-", 1, 1, 0.0)]
    assert_job_output(
        spark,
        projects.project_energy,
        expected,
        project_vms=bookings,
        sustainability=readings,
    )


def test_project_booking_drift(spark):
    booked_sizes = [
        ("grown", "2", "1"),
        ("exact", "4", "1.5"),
        ("exact", "n/a", "2"),
        ("gone", "8", "8"),
        (None, "1", "1"),
    ]
    assert_job_output(
        spark,
        projects.project_booking_drift,
        [("x-y-z", 5, 2, 2, 6, -0.5)],
        project_vms=[
            booking(name, "X-y-z", vm_cpus=cpus, vm_memory_gb=memory)
            for name, cpus, memory in booked_sizes
        ],
        vm_info=[
            vm("Grown", cpus=8),
            vm("exact", cpus=4, vm_memory_mb=1536),
            vm(None, cpus=64),
        ],
    )
