"""Test the service jobs against hand-calculated results."""

import pytest

from rackledger.plans import services
from tests.worked import assert_job_output, item, stopped, duplicate_record, vm

pytestmark = pytest.mark.side_by_side

# Dependency graph: shop depends on x, x and y form a cycle, y and report depend on db, and db depends on disk.
SERVICE_LINKS = [
    {
        "service_id": "X",
        "parent_service_ref": "shop",
        "child_service_ref": "y",
        "server_name": "a",
    },
    {
        "service_id": "y",
        "child_service_ref": "x ",
        "service_criticality": "2 - high",
        "server_name": "A",
    },
    *duplicate_record(
        {"service_id": "db", "parent_service_ref": "y", "child_service_ref": "disk"},
        record_id=3,
    ),
    {
        "service_id": "db",
        "parent_service_ref": "report",
        "service_criticality": "4 - low",
        "server_name": "b",
    },
    {"service_id": "shop", "service_criticality": "3 - medium"},
    {
        "service_id": "alone",
        "child_service_ref": "alone",
        "service_criticality": "unrated",
    },
]


def test_service_offering_join(spark):
    records = [
        *duplicate_record(
            {"service_id": "S", "parent_offering_id": "O1 "}, record_id=1
        ),
        {"parent_offering_id": "s1"},
        {},
    ]
    items = [
        item("o1", "Offering", "Mail", company="C"),
        item("O1", "offering", None),
        item("s1", "server", "box"),
    ]
    expected = [
        (1, "S", None, "O1 ", "o1", "Mail", "C"),
        (1, "S", None, "O1 ", "O1", None, None),
    ] * 2
    expected += [
        (3, None, None, "s1", None, None, None),
        (4, None, None, None, None, None, None),
    ]
    assert_job_output(
        spark,
        services.service_offering_join,
        expected,
        service_records=records,
        config_items=items,
    )


def test_service_resilience(spark):
    placements = [
        ("a", "h1.dc", "one"),
        ("b", "H1", "two"),
        ("c", "h2", "one"),
        ("d", None, None),
        (None, "h3", "two"),
    ]
    servers_by_service = {
        "lost": ["d", "gone", None],
        "single": ["a", "A", "b"],
        "local": ["a", "c"],
        "safe": ["b", "c"],
    }
    records = [
        {"service_id": service, "server_name": name}
        for service, names in servers_by_service.items()
        for name in names
    ]
    records += [
        {"service_id": "safe", "service_criticality": level}
        for level in ("3 - medium", "2", "0")
    ]
    ha_flags = [("one", "1"), ("one", "0"), ("two", "1")]
    expected = [
        ("lost", None, 1, 0, 0, "unknown"),
        ("single", None, 2, 1, 1, "single_host"),
        ("local", None, 2, 2, 0, "no_bisite"),
        ("safe", 2, 2, 2, 1, "spread"),
    ]
    assert_job_output(
        spark,
        services.service_resilience,
        expected,
        service_records=records,
        vm_info=[
            vm(name, host_name=host, cluster_name=cluster)
            for name, host, cluster in placements
        ],
        cluster_info=[
            {"cluster_name": name, "high_availability": flag} for name, flag in ha_flags
        ],
    )


def test_application_footprint(spark):
    server_app_pairs = [
        ("a", "Web"),
        ("A", "web"),
        ("a", None),
        ("b", "web"),
        ("gone", "old"),
        (None, "nowhere"),
    ]
    assert_job_output(
        spark,
        services.application_footprint,
        [("web", 2, 2, 1.5, 58.0), (None, 1, 1, 1.5, 50.0), ("old", 1, 0, 0.0, 0.0)],
        service_records=[
            {"server_name": server, "app_name": app} for server, app in server_app_pairs
        ],
        vm_info=[vm("a", cpus=3, vm_memory_mb=100), stopped("b", vm_memory_mb=8)],
    )


def test_service_dependency_closure(spark):
    chains = {
        "shop": "x y db disk",
        "x": "y db disk",
        "y": "db disk",
        "report": "db disk",
        "db": "disk",
    }
    expected = [
        (source, target, hops)
        for source, targets in chains.items()
        for hops, target in enumerate(targets.split(), start=1)
    ]
    assert_job_output(
        spark,
        services.service_dependency_closure,
        [*expected, ("y", "x", 1)],
        service_records=SERVICE_LINKS,
    )


def test_service_move_groups(spark):
    expected = [
        (service, "db", 6, 2) for service in ("shop", "x", "y", "db", "disk", "report")
    ]
    assert_job_output(
        spark,
        services.service_move_groups,
        [*expected, ("alone", "alone", 1, 0)],
        service_records=SERVICE_LINKS,
    )


def test_service_effective_criticality(spark):
    expected = [
        ("shop", 3, 3, False),
        ("x", None, 2, True),
        ("y", 2, 2, False),
        ("db", 4, 2, True),
        ("disk", None, 2, True),
        ("report", None, None, False),
        ("alone", None, None, False),
    ]
    assert_job_output(
        spark,
        services.service_effective_criticality,
        expected,
        service_records=SERVICE_LINKS,
    )


def test_service_dependency_cycles(spark):
    assert_job_output(
        spark,
        services.service_dependency_cycles,
        [("x", "x", 2), ("y", "x", 2)],
        service_records=SERVICE_LINKS,
    )


def test_service_startup_waves(spark):
    expected = [("alone", 0, 0), ("disk", 0, 0), ("db", 1, 1), ("report", 1, 2)]
    expected += [("y", 2, None), ("x", 1, None), ("shop", 1, None)]
    assert_job_output(
        spark, services.service_startup_waves, expected, service_records=SERVICE_LINKS
    )


def test_host_failure_impact(spark):
    vms = [
        stopped("a", host_name="H1.dc"),
        vm("b", host_name="h2"),
        vm("c", host_name="h2"),
        vm(None, host_name="h3"),
    ]
    expected = [("h1", 1, 2, 3), ("h2", 2, 1, 5), ("h3", 1, 0, 0)]
    assert_job_output(
        spark,
        services.host_failure_impact,
        expected,
        service_records=SERVICE_LINKS,
        vm_info=[*vms, vm("d")],
    )
