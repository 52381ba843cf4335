"""Tests for machine identity resolution."""

import pytest

from rackledger.plans.identity import machine_identity_resolution
from tests.support import assert_matches_sql, assert_rows, at, estate

pytestmark = pytest.mark.side_by_side


def export(object_id, name, created, exported=0, **overrides):
    timestamps = {"create_date": at(days=created), "exported_at": at(days=exported)}
    return {
        "object_id": object_id,
        "vm_name": name,
        "power_state": "poweredOn",
        **timestamps,
        **overrides,
    }


def test_resolves_renames_reused_names_standbys_and_misspellings(
    spark, either_grouping
):
    source = estate(
        spark,
        vm_info=[
            export("renamed", "web-1", -100),
            export("renamed", "shop-1", -100, exported=10),
            export("first", "db-2", -300),
            export("second", "DB-2 ", 15, exported=16),
            export("live", "app-3", -50),
            export("standby", "app-3", -50, power_state="poweredOff"),
            export("blank-a", "new-machine", -9, primary_ip_address="192.0.2.1"),
            export("blank-b", "new-machine", -8, primary_ip_address="192.0.2.2"),
            export(None, " shop-1", -100, exported=20),
            export(None, None, 0),
        ],
        vm_details=[
            {
                "detail_kind": "network",
                "vm_name": "new-machine",
                "ipv4_address": "192.0.2.1",
            },
            {"detail_kind": "disk", "vm_name": "app-3"},
        ],
        server_lifecycle=[
            {"vm_name": "shop-1", "created_date": at(days=-110)},
            {
                "vm_name": "db-2",
                "created_date": at(days=-305),
                "checked_out_date": at(days=12),
            },
            {"vm_name": "db-2", "created_date": at(days=10)},
            {
                "vm_name": "web-1",
                "created_date": at(days=-900),
                "hardware_status": "Retired",
            },
        ],
        config_items=[
            {"sys_id": "s1", "item_class": "server", "item_name": "db-2"},
            {"sys_id": "s2", "item_class": "hardware", "item_name": "hv-7"},
            {"sys_id": "s3", "item_class": "offering", "item_name": "web-1"},
        ],
        sustainability=[
            {"resource_name": name, "measured_at": at(days=day)}
            for name in ("db-2", "wb-1", "web-9", "hv-7.lan.example")
            for day in (1, 2, 20)
        ],
    )
    machines = [
        "renamed",
        "renamed",
        "first",
        "second",
        "live",
        "standby",
        "blank-a",
        "blank-b",
    ]
    expected = [
        *[
            ("vm_info", str(record_id), machine, "object_id")
            for record_id, machine in enumerate(machines, start=1)
        ],
        ("vm_info", "9", "renamed", "name"),
        ("vm_info", "10", None, "unnamed"),
        ("vm_details", "1", "blank-a", "address"),
        ("vm_details", "2", "live", "time"),
        ("server_lifecycle", "1", "renamed", "name"),
        ("server_lifecycle", "2", "first", "time"),
        ("server_lifecycle", "3", "second", "time"),
        ("server_lifecycle", "4", "lifecycle:4", "predecessor"),
        ("config_items", "s1", "second", "time"),
        ("config_items", "s2", "name:hv-7", "unexported"),
        ("sustainability", "db-2", "first", "time"),
        ("sustainability", "db-2", "second", "time"),
        ("sustainability", "wb-1", "renamed", "name"),
        ("sustainability", "web-9", "name:web-9", "unexported"),
        ("sustainability", "hv-7.lan.example", "name:hv-7", "unexported"),
    ]
    links_df = machine_identity_resolution(spark, source)
    assert_rows(
        links_df.select("source_table", "record_key", "machine_id", "matched_by"),
        expected,
    )


def test_matches_on_any_listed_ip_address_regardless_of_order(spark):
    ip_lists = [
        "192.0.2.1, 198.51.100.9",
        "198.51.100.9, 192.0.2.1",
        "192.0.2.3",
        "192.0.2.1,192.0.2.2",
        "192.0.2.7",
    ]
    source = estate(
        spark,
        vm_info=[
            export("a", "x", -9, primary_ip_address="192.0.2.7, 192.0.2.1, 192.0.2.3"),
            export("b", "x", -8, primary_ip_address="192.0.2.2, 192.0.2.7"),
        ],
        vm_details=[
            {"detail_kind": "network", "vm_name": "x", "ipv4_address": ip_list}
            for ip_list in ip_lists
        ],
        server_lifecycle=[],
        config_items=[],
        sustainability=[],
    )
    links_df = machine_identity_resolution(spark, source).filter(
        "source_table = 'vm_details'"
    )
    expected = [(key, "a", "address") for key in "123"] + [
        (key, "b", "time") for key in "45"
    ]
    assert_rows(links_df.select("record_key", "machine_id", "matched_by"), expected)


def test_every_messy_record_is_linked_exactly_once(spark, messy_folder):
    sql = """
    SELECT 'vm_info' AS source_table, record_id::VARCHAR AS record_key FROM vm_info
    UNION SELECT 'vm_details', record_id::VARCHAR FROM vm_details
    UNION SELECT 'server_lifecycle', record_id::VARCHAR FROM server_lifecycle
    UNION SELECT 'config_items', sys_id FROM config_items WHERE lower(rtrim(item_class, ' ')) IN ('hardware', 'server')
    """
    links_df = machine_identity_resolution(spark, messy_folder).filter(
        "source_table <> 'sustainability'"
    )
    assert_matches_sql(links_df.select("source_table", "record_key"), sql, messy_folder)
