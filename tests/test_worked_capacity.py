"""Test the capacity, inventory and storage jobs against hand-calculated results."""

from datetime import date
from functools import partial

import pytest

from rackledger.plans import capacity, inventory, storage
from tests.support import at
from tests.worked import (
    assert_job_output,
    detail,
    entry,
    export,
    host,
    stopped,
    duplicate_record,
    vm,
)

pytestmark = pytest.mark.side_by_side

HOSTS = [
    host("h1.old", "elsewhere", host_memory_mb=1),
    host("H1.dc", "C", cpu_num=2, cpu_core=4, host_memory_mb=100),
    host("h2", "c", cpu_num=0, cpu_core=4, host_memory_mb=60),
    host("h3", "solo"),
]
HOST_VMS = [
    *duplicate_record(
        vm(" a", host_name="h1.dc", cluster_name="c", cpus=4, vm_memory_mb=60),
        record_id=1,
    ),
    stopped("A", host_name="h2", cluster_name="c", cpus=9, vm_memory_mb=9),
    vm("b", host_name="H1", cluster_name="C ", cpus=8, vm_provisioned_mb=7),
    stopped("c", host_name="h2", cluster_name="c", cpus=1, vm_memory_mb=5),
    vm(
        None,
        host_name="unknown",
        cluster_name="ghost",
        vm_memory_mb=3,
        data_center="DC",
    ),
]
DATASTORES = [
    {"datastore_name": "d1", "capacity_mb": 1},
    {
        "datastore_name": "D1",
        "capacity_mb": 2048,
        "free_space_mb": 9,
        "address": "x" * 20 + "BAY1-tail",
    },
    *duplicate_record(
        {"datastore_name": "d2", "capacity_mb": 0, "address": "y" * 20 + "bay1"},
        record_id=3,
    ),
    {"datastore_name": "unused", "address": "short"},
    {"datastore_name": None, "capacity_mb": 5},
]
DATASTORE_VMS = [
    vm("a", vm_path="[D1] a/a.vmx", cluster_name="c1", vm_provisioned_mb=1536),
    vm("b", vm_path="d1] b", cluster_name="c2"),
    vm("c", vm_path="[d2] c", cluster_name="c2", vm_provisioned_mb=512),
    vm("d", vm_path="[unlisted] d", cluster_name="c2", vm_provisioned_mb=512),
    vm("e", vm_path="[unlisted] e", cluster_name="c3"),
    vm("f", vm_path="]d1[ f", cluster_name="c4"),
    vm("g", vm_path="[] g", cluster_name="c4"),
    vm("h", vm_path="[d2] h"),
]


def test_cluster_host_totals(spark):
    hosts = [
        *duplicate_record(host("a.dc", "c", num_cpu=" 8 "), record_id=1),
        host("A.dc", "C", num_cpu="+4"),
        host("a.lan", "c", num_cpu="16.0"),
        host(None, "c", num_cpu="2"),
        host("b"),
    ]
    assert_job_output(
        spark,
        capacity.cluster_host_totals,
        [("c", 5, 2, 22, 4), (None, 1, 1, 0, 0)],
        host_info=hosts,
    )


def test_hardware_signature_census(spark):
    hardware = {"manufacturer": "Acme Inc.", "host_model": "Rack-X-G9", "cpu_num": 2}
    hosts = [
        host(name, cluster, **hardware)
        for name, cluster in zip("abcd", ["mixed", "pure", None, "pure"])
    ]
    hosts.append(
        host("D.dc", "mixed", manufacturer="VMware, Inc.", host_model="Nested")
    )
    expected = [
        ("acme", "g9", 2, None, 3, 2, 1, 0.75),
        (None, "nested", None, None, 1, 1, 1, 0.25),
    ]
    assert_job_output(
        spark, capacity.hardware_signature_census, expected, host_info=hosts
    )


def test_host_overcommit(spark):
    expected = [
        ("h1", "c", 2, 12, 60, 1.5, 0.6),
        ("h2", "c", 0, 0, 0, None, 0.0),
        ("h3", "solo", 0, 0, 0, None, None),
    ]
    assert_job_output(
        spark, capacity.host_overcommit, expected, host_info=HOSTS, vm_info=HOST_VMS
    )


def test_cluster_failover_headroom(spark):
    expected = [
        ("c", 2, 160, 100, 60, 0, True),
        ("solo", 1, 0, 0, 0, 0, False),
        ("ghost", 0, 0, 0, 3, -3, False),
    ]
    assert_job_output(
        spark,
        capacity.cluster_failover_headroom,
        expected,
        host_info=HOSTS,
        vm_info=HOST_VMS,
    )


def test_capacity_rollup(spark):
    expected = [
        ("host", None, "c", "h1", 2, 2, 12, 60, 7),
        ("host", None, "c", "h2", 1, 0, 1, 5, 0),
        ("host", "dc", "ghost", "unknown", 1, 1, 0, 3, 0),
        ("cluster", None, "c", None, 3, 2, 13, 65, 7),
        ("cluster", "dc", "ghost", None, 1, 1, 0, 3, 0),
        ("data_center", None, None, None, 3, 2, 13, 65, 7),
        ("data_center", "dc", None, None, 1, 1, 0, 3, 0),
        ("estate", None, None, None, 4, 3, 13, 68, 7),
    ]
    assert_job_output(spark, capacity.capacity_rollup, expected, vm_info=HOST_VMS)
    assert_job_output(
        spark,
        capacity.capacity_rollup,
        [("estate", None, None, None, 0, 0, 0, 0, 0)],
        vm_info=[],
    )


def test_cluster_capacity_coefficient(spark):
    vms = [
        vm("a", cluster_name="c", cpus=2, vm_memory_mb=3071),
        stopped("b", cluster_name="C", vm_memory_mb=3071),
        stopped("A", cluster_name="standby", cpus=64),
        vm(None, cpus=1, vm_memory_mb=-1),
    ]
    expected = [("c", 2, 2, 4, 3.0, 0.75), (None, 1, 1, 0, 1.0, 0.25)]
    assert_job_output(
        spark, capacity.cluster_capacity_coefficient, expected, vm_info=vms
    )
    assert_job_output(
        spark,
        capacity.cluster_capacity_coefficient,
        [(None, 1, 0, 0, 0.0, None)],
        vm_info=[vm("a")],
    )


def test_cluster_capacity_runway_ends_at_latest_export_and_excludes_powered_off_vms(
    spark,
):
    # The cluster's running VMs use 10, 20 and 30 MB of memory on the first three days of 2025.
    exports = [
        export("early", 300, "a", cluster_name="c", vm_memory_mb=10),
        export("middle", 367, "b", cluster_name="c", vm_memory_mb=10),
        export(
            "early",
            368,
            "a",
            cluster_name="c",
            vm_memory_mb=10,
            power_state="poweredOff",
        ),
        export("late", 368, "c", cluster_name="c", vm_memory_mb=20),
    ]
    job = partial(capacity.cluster_capacity_runway, trend_days=3)
    tables = {"host_info": HOSTS, "vm_info": exports}
    assert_job_output(
        spark, job, [("c", 30, 10.0, 3.0), ("solo", 0, None, 0.0)], **tables
    )
    assert_job_output(
        spark,
        partial(job, last_day=date(2025, 1, 1)),
        [("c", 50, 0.0, None), ("solo", 0, None, 0.0)],
        **tables,
    )


def test_vm_groups(spark):
    vms = [
        vm("a", os="Red Hat on WINDOWS", vm_memory_mb=4095),
        vm("b", os="red hat 9", vm_memory_mb=4096),
        *duplicate_record(vm("c", os="Red Hat 8", vm_memory_mb=16383), record_id=3),
        vm("d", os="", vm_memory_mb=16384),
        vm(None),
    ]
    lifecycle_rows = [
        entry("a", "Ordered"),
        entry("A", "Installed"),
        entry(None, "Retired"),
    ]
    expected = [
        ("windows", "installed", "small", 1),
        ("linux", None, "medium", 2),
        ("other", None, "large", 1),
    ]
    assert_job_output(
        spark,
        inventory.vm_groups,
        [*expected, (None, None, None, 1)],
        vm_info=vms,
        server_lifecycle=lifecycle_rows,
    )


def test_vm_resource_usage(spark):
    vms = [
        vm("a", cpus=2, vm_memory_mb=512, vm_provisioned_mb=-256),
        vm("b", cpus=1),
        vm(None, tag_customer=""),
    ]
    disks = [
        *duplicate_record(detail("a", "disk", disk_capacity_mb=256), record_id=1),
        detail("A", "disk"),
    ]
    disks += [
        detail(None, "disk", disk_capacity_mb=1),
        detail("b", "cpu", disk_capacity_mb=1),
    ]
    expected = [
        (None, None, 2, 3, 0.5, -0.25, 2, 0.25),
        ("", None, 1, 0, 0.0, 0.0, 0, 0.0),
    ]
    assert_job_output(
        spark, inventory.vm_resource_usage, expected, vm_info=vms, vm_details=disks
    )


def test_folder_capacity_tree(spark):
    vms = [
        vm("a", folder="/Prod /web/", cpus=1, vm_memory_mb=8),
        vm("b", folder="prod// ", cpus=2),
        vm("c", cpus=4),
    ]
    expected = [
        ("/", 0, 3, 1, 7, 8),
        ("/prod", 1, 2, 1, 3, 8),
        ("/prod/web", 2, 1, 1, 1, 8),
    ]
    assert_job_output(spark, inventory.folder_capacity_tree, expected, vm_info=vms)


def test_reclaimable_vms(spark):
    vms = [
        stopped("both", cpus=2),
        stopped("off"),
        stopped("image", template_flag="True"),
        stopped(None),
        vm("back"),
    ]
    lifecycle_rows = [
        entry("both", "Retired", support_group="Ops", checked_out_date=at())
    ]
    lifecycle_rows += [entry("back", "Retired"), entry("back", None)]
    expected = [
        ("both", "retired", "poweredoff", None, 2, None, None, "ops", at()),
        ("off", "powered_off", "poweredoff", None, None, None, None, None, None),
    ]
    assert_job_output(
        spark,
        inventory.reclaimable_vms,
        expected,
        vm_info=vms,
        server_lifecycle=lifecycle_rows,
    )


def test_tools_version_lag(spark):
    versions = [
        ("a", "99"),
        ("a", "12.09"),
        ("b", "12.9.0"),
        ("c", "12.10.1"),
        ("d", "1.2.3.4"),
        ("gone", "13"),
    ]
    assert_job_output(
        spark,
        inventory.tools_version_lag,
        [("x", "12.9.0", 2, 1), ("y", "12.10.1", 1, 0), ("y", None, 2, None)],
        vm_info=[
            vm(name, cluster_name=cluster) for name, cluster in zip("abcde", "xxyyy")
        ],
        vm_details=[
            detail(name, "tools", tools_version=version) for name, version in versions
        ],
    )


def test_hba_unpivot(spark):
    adapters = [
        {"host_name": "H", "device": "vmhba2", "adapter_status": "Online"},
        {"host_name": "h", "device": "VMHBA10", "worldwide_name": ""},
        {"host_name": "bare"},
    ]
    slot_values = {1: ["VMHBA10", "", None], 2: ["vmhba2", None, "Online"]}
    prefixes = ["vhba_device_", "vhba_worldwide_name_", "vhba_status_"]
    expected = [
        ("h", slot, f"{prefix}{slot}", value)
        for slot in slot_values
        for prefix, value in zip(prefixes, slot_values[slot])
    ]
    assert_job_output(spark, storage.hba_unpivot, expected, host_adapters=adapters)


def test_hba_path_redundancy(spark):
    adapters = [
        ("h1", "a", "online"),
        ("h1.dc", "A", "offline"),
        ("h1", "b", None),
        ("h1", "", "online"),
    ]
    adapters += [("h2", "a", "Online"), ("h2", "b", "online")]
    assert_job_output(
        spark,
        storage.hba_path_redundancy,
        [("h1", "c", 2, 1, 2), ("h3", "solo", 0, 0, 0)],
        host_adapters=[
            dict(zip(("host_name", "device", "adapter_status"), row))
            for row in adapters
        ],
        host_info=HOSTS,
        vm_info=HOST_VMS,
    )


def test_datastore_usage(spark):
    expected = [
        ("d1", 2, 1.5, 2.0, 0.75),
        ("d2", 2, 0.5, 0.0, None),
        ("unused", 0, 0.0, None, None),
    ]
    assert_job_output(
        spark,
        storage.datastore_usage,
        expected,
        datastores=DATASTORES,
        vm_info=DATASTORE_VMS,
    )


def test_storage_bay_capacity(spark):
    expected = [("bay1", 2, 2048, 9, 4, 2), ("", 1, 0, 0, 0, 0)]
    assert_job_output(
        spark,
        storage.storage_bay_capacity,
        expected,
        datastores=DATASTORES,
        vm_info=DATASTORE_VMS,
    )


def test_storage_failure_domains(spark):
    expected = [(cluster, "c1", 3, 3, 5) for cluster in ("c1", "c2", "c3")] + [
        ("c4", "c4", 1, 0, 2)
    ]
    assert_job_output(
        spark, storage.storage_failure_domains, expected, vm_info=DATASTORE_VMS
    )
