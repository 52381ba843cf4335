"""Test the audit jobs against hand-calculated results."""

import pytest

from rackledger.estate.enrichment import SIZE_COLUMNS
from rackledger.plans import audits, identity, sensitivity, validation
from rackledger.sources.schemas import SCHEMAS
from tests.support import assert_rows, estate
from tests.worked import (
    assert_job_output,
    booking,
    detail,
    entry,
    export,
    host,
    item,
    reading,
    stopped,
    duplicate_record,
    vm,
)

pytestmark = pytest.mark.side_by_side


def test_source_scan_validation(spark):
    companies = [
        {"company_name": name} for name in (None, "", "  ", " a", "é😀b ", "a\t")
    ]
    source = estate(
        spark,
        **dict.fromkeys(SCHEMAS, ()) | {"companies": companies, "vm_info": [vm("a")]},
    )
    profile_df = validation.source_scan_validation(spark, source)
    expected = [
        ("companies", "company_name", 6, 1, 2, 2, 4),
        ("vm_info", "cpus", 1, 1, None, None, None),
        ("host_adapters", "device", 0, 0, 0, 0, None),
    ]
    assert_rows(
        profile_df.filter("column_name IN ('company_name', 'cpus', 'device')"), expected
    )


def test_service_duplicate_report(spark):
    records = [
        {"server_name": "a", "service_sys_id": "s1", "app_id": "X"},
        *duplicate_record(
            {"server_name": "A ", "service_sys_id": "S1", "app_id": "x"}, record_id=2
        ),
        *duplicate_record(
            {"server_name": "a", "service_sys_id": "s2", "service_id": "k"}, record_id=4
        ),
        {"service_sys_id": None},
        {"service_sys_id": ""},
    ]
    expected = [(1, 2, ""), (4, 2, "service_id,app_id"), (7, 6, "")]
    assert_job_output(
        spark, audits.service_duplicate_report, expected, service_records=records
    )


def test_lookup_ambiguity_audit(spark):
    details = [
        *[detail("a", "cpu", sockets=sockets) for sockets in (1, 1, None)],
        *[detail("a", "tools", tools_version=version) for version in ("N/A", "n/a ")],
        *[detail(None, "disk", disk_capacity_mb=size) for size in (1, 2)],
    ]
    assert_job_output(
        spark,
        audits.lookup_ambiguity_audit,
        [("cpu", "a", 3, 2), ("datastore", "d", 2, 2)],
        vm_details=details,
        datastores=[
            {"datastore_name": "D", "free_pct": 1},
            *duplicate_record({"datastore_name": "d"}, record_id=2),
        ],
        cluster_info=[{"cluster_name": "c"}, {"cluster_name": "c"}],
        server_lifecycle=[entry("a", "Retired"), entry(" a", "Installed")],
    )


def test_mapping_fanout_audit(spark):
    items = [
        item("1", "hardware", "m", company="c1"),
        item("2", "hardware", "M", company="unknown"),
        item("3", "server", "m", display_company="twin"),
        item("4", "server", "n", display_company="twin"),
        item("5", "server", "single"),
        item("6", "server", "unmetered", display_company="twin"),
    ]
    readings = [
        *duplicate_record(reading("m", 10), reading_id=1),
        reading("m", -2),
        reading("n", None),
        reading("single"),
    ]
    assert_job_output(
        spark,
        audits.mapping_fanout_audit,
        [("m", 2, 2, 4, 3, 54), ("n", 0, 2, 2, 1, 0)],
        config_items=items,
        companies=[
            {"sys_id": "c1", "company_name": "Twin"},
            {"sys_id": "c2", "company_name": "twin "},
        ],
        sustainability=readings,
    )


def test_orphan_reference_audit(spark):
    expected = [
        ("vm_info.cluster_name", "", 2),
        ("host_info.host_cluster", " c", 1),
        ("host_adapters.host_name", "h", 1),
        ("vm_details.vm_name", "gone", 1),
        ("service_records.parent_offering_id", "s", 1),
        ("config_items.company", "c9", 1),
        ("sustainability.resource_name", "title", 1),
    ]
    assert_job_output(
        spark,
        audits.orphan_reference_audit,
        expected,
        vm_info=[
            *duplicate_record(vm("a", cluster_name=" "), record_id=1),
            vm("b", cluster_name="C "),
            vm(None),
        ],
        cluster_info=[{"cluster_name": "c"}, {"cluster_name": "c"}],
        host_info=[host("h.dc", " c")],
        host_adapters=[{"host_name": "h"}, {"host_name": "H.dc"}],
        vm_details=[detail("gone", "cpu"), detail(None, "cpu")],
        service_records=[
            {"server_name": "A", "parent_offering_id": "s"},
            {"parent_offering_id": "O"},
        ],
        config_items=[
            item("s", "server", "m", company="c9"),
            item("o", "offering", "title", company="c1"),
        ],
        companies=[{"sys_id": "C1"}],
        sustainability=[reading("title"), reading("m")],
    )


def test_inventory_reconciliation(spark):
    expected = [
        ("new", True, False, False, True, None, "unregistered"),
        ("old", True, True, False, False, "retired", "retired_but_present"),
        ("fine", True, True, False, False, None, None),
        ("lost", False, True, False, False, "installed", "installed_but_absent"),
        ("booked", False, False, True, False, None, None),
    ]
    lifecycle_rows = [
        entry("old", "Installed"),
        entry(" old", "Retired"),
        entry("fine", None),
        entry("lost", "Installed"),
    ]
    assert_job_output(
        spark,
        audits.inventory_reconciliation,
        expected,
        vm_info=[vm(" New"), vm("old"), vm("fine"), vm(" "), vm(None)],
        server_lifecycle=lifecycle_rows,
        project_vms=[booking("booked", None)],
        config_items=[item("1", "server", "new"), item("2", "hardware", "old")],
    )


def test_vm_name_collisions(spark):
    exports = [
        export("live", 1, " X", cluster_name="c1", cpus=8),
        export(
            "standby",
            1,
            "x",
            cluster_name="c2",
            cpus=2,
            vm_provisioned_mb=50,
            power_state="poweredOff",
        ),
        export("blank", 1, "x", power_state=None),
        export("renamed", 2, "y"),
        export("renamed", 1, "x", cpus=64),
        export(None, 1, "y"),
    ]
    assert_job_output(
        spark, audits.vm_name_collisions, [("x", 3, 2, "live", 2, 50)], vm_info=exports
    )


def test_vm_spec_consistency(spark):
    details = [
        *duplicate_record(detail("a", "disk"), record_id=1),
        detail("a", "cpu", sockets=2, cores_per_socket=2),
        detail("A", "cpu", sockets=2, cores_per_socket=4),
        detail("b", "cpu", sockets=2),
    ]
    vms = [
        vm("a", cpus=4, num_virtual_disks=1, nics=0),
        vm("b", num_virtual_disks=2),
        vm(None, cpus=1),
    ]
    expected = [
        ("a", "cpus", 4, 8),
        ("b", "num_virtual_disks", 2, 0),
        ("b", "nics", None, 0),
    ]
    assert_job_output(
        spark, audits.vm_spec_consistency, expected, vm_info=vms, vm_details=details
    )


def test_ip_address_conflicts(spark):
    invalid_ips = "0.0.0.0, 192.0.2.01, 192.0.2.256"
    ips_by_vm = {"B": f"192.0.2.1 , {invalid_ips}", "a": f"{invalid_ips},192.0.2.1"}
    ips_by_vm |= {"c": "192.0.2.2,192.0.2.2", None: "192.0.2.2"}
    details = [
        detail(name, "network", ipv4_address=ips) for name, ips in ips_by_vm.items()
    ]
    details.append(detail("d", "disk", ipv4_address="192.0.2.1"))
    assert_job_output(
        spark,
        audits.ip_address_conflicts,
        [("192.0.2.1", 2, "a", "b")],
        vm_details=details,
    )


def test_vm_placement_audit(spark):
    vms = [
        vm("fine", host_name="H1", cluster_name="live"),
        vm("stray", host_name="h9.dc", cluster_name="old"),
        vm("moved", host_name="h1", cluster_name=None),
        vm("late", host_name="h2", cluster_name="OLD"),
        stopped("off", host_name="h9"),
    ]
    statuses = [("live", "Retired"), ("live", "Installed"), ("old", "RETIRED")]
    expected = [
        ("stray", "old", "h9", None, "unknown_host"),
        ("moved", None, "h1", "live", "host_in_other_cluster"),
        ("late", "old", "h2", "old", "retired_cluster"),
    ]
    assert_job_output(
        spark,
        audits.vm_placement_audit,
        expected,
        vm_info=vms,
        host_info=[host("h1.dc", "old"), host("h1.lan", "live"), host("h2", "old")],
        cluster_info=[
            {"cluster_name": name, "install_status": status}
            for name, status in statuses
        ],
    )


def test_unmatched_resource_suggestions(spark):
    items = [
        item("1", "server", "web1"),
        item("2", "hardware", "WEB2"),
        item("3", "offering", "mail"),
    ]
    readings = [
        *duplicate_record(reading("web"), reading_id=1),
        *map(reading, ["web1.", "ewb1", "mail", "Web1", "", None]),
    ]
    expected = [
        ("web", "web1", "one_edit", 1),
        ("web", "web2", "one_edit", 1),
        ("web1.", "web1", "domain", 1),
        ("ewb1", None, None, 1),
        ("mail", None, None, 1),
    ]
    assert_job_output(
        spark,
        identity.unmatched_resource_suggestions,
        expected,
        config_items=items,
        sustainability=readings,
    )


def test_size_truncation_audit(spark):
    vms = [
        vm("a", vm_unshared_mb=-512, vm_memory_mb=1536, vm_path="[d] a"),
        *duplicate_record(
            vm("b", vm_unshared_mb=0, vm_memory_mb=2048, vm_path="[D] b"), record_id=2
        ),
        stopped("a", vm_memory_mb=9999),
    ]
    expected_metrics = [
        (2, 1, 1, 0, -0.5),
        (2, 1, 0, 3, 3.5),
        (0,) * 5,
        (1, 1, 1, 0, 0.75),
        (2, 2, 0, 4, 4.5),
        (0,) * 5,
    ]
    assert_job_output(
        spark,
        sensitivity.size_truncation_audit,
        [
            (None, column, *metrics)
            for column, metrics in zip(SIZE_COLUMNS, expected_metrics)
        ],
        vm_info=vms,
        vm_details=[detail("a", "disk", disk_capacity_mb=size) for size in (768, 256)],
        datastores=[{"datastore_name": "d", "capacity_mb": 2304}],
        cluster_info=[],
        server_lifecycle=[],
    )


def test_case_sensitivity_audit(spark):
    vm_os_pairs = [("a", "WINDOWS 10"), ("A ", "Red Hat 9"), (None, "windows")]
    status_cpu_pairs = [
        ("RETIRED", " 4 "),
        ("retired", "n/a"),
        ("Retired ", "8"),
        (None, "8"),
    ]
    expected = [
        ("nb_vm", "c", 1, 2),
        ("os_windows", "c", 1, 0),
        ("os_others", "c", 0, 1),
        ("bookings", "p-1", 0, 2),
        ("total_cpu", "p-1", 0, 4),
    ]
    assert_job_output(
        spark,
        sensitivity.case_sensitivity_audit,
        expected,
        vm_info=[
            vm(name, os=os, cluster_name=cluster)
            for (name, os), cluster in zip(vm_os_pairs, "cCc")
        ],
        project_vms=[
            booking("a", "s-e-r-P-1", install_status=status, vm_cpus=cpus)
            for status, cpus in status_cpu_pairs
        ],
    )
