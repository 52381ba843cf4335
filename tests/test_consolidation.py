"""Tests that the consolidation plan satisfies its placement constraints when its moves are applied."""

import random
from zlib import crc32

import pytest
from pyspark.sql.functions import xxhash64

from rackledger.estate.entities_sql import HOSTS, SERVICE_ROWS, VMS
from rackledger.plans import consolidation
from rackledger.plans.consolidation import PlacementLimits, vm_consolidation_plan
from tests.support import assert_rows, estate, frame, run_sql

pytestmark = pytest.mark.side_by_side


@pytest.mark.parametrize("hosts_per_pod", [32, 6])
def test_plan_drains_hosts_and_preserves_headroom_and_service_spread(
    spark, sample_folder, hosts_per_pod
):
    plan = vm_consolidation_plan(
        spark, sample_folder, PlacementLimits(hosts_per_pod=hosts_per_pod)
    )
    moves = plan.toPandas().set_index("vm_name", verify_integrity=True)
    hosts = run_sql(f"WITH {HOSTS} FROM hosts", sample_folder).df().set_index("host")
    vms = run_sql(f"WITH {VMS} FROM vms", sample_folder).df().set_index("vm_name")
    vms["after"] = moves.to_host.reindex(vms.index).fillna(vms.host)
    running = vms[vms.power_state == "poweredon"]

    assert moves.from_host.nunique() >= len(hosts) / 10
    assert (vms.host[moves.index] == moves.from_host).all()
    assert not vms.after.isin(moves.from_host).any()
    for host_names in (moves.from_host, moves.to_host):
        assert list(hosts.host_cluster[host_names]) == list(moves.cluster_name)

    usage = running.groupby("after")[["vm_memory_mb", "cpus"]].sum()
    target_hosts = hosts.loc[moves.to_host.unique()].join(usage, how="inner")
    assert (target_hosts.vm_memory_mb <= 0.9 * target_hosts.host_memory_mb).all()
    assert (target_hosts.cpus <= 4 * target_hosts.cpu_num * target_hosts.cpu_core).all()

    remaining_hosts = hosts.drop(moves.from_host.unique()).join(usage)
    for cluster in moves.cluster_name.unique():
        cluster_hosts = remaining_hosts[remaining_hosts.host_cluster == cluster]
        demand = max(
            cluster_hosts.vm_memory_mb.sum(),
            running.vm_memory_mb[running.cluster_name == cluster].sum(),
        )
        assert len(cluster_hosts) >= 2
        assert (
            cluster_hosts.host_memory_mb.sum() - cluster_hosts.host_memory_mb.max()
            >= demand
        )

    records = (
        run_sql(
            f"WITH {SERVICE_ROWS} SELECT service_id, server_name FROM records",
            sample_folder,
        )
        .df()
        .dropna()
    )
    hosts_per_service = (
        records.join(vms, on="server_name")
        .groupby("service_id")[["host", "after"]]
        .nunique()
    )
    assert (hosts_per_service.after >= hosts_per_service.host).all()


def make_three_host_source(spark, services=(), loads=(), small_vm_mb=10):
    host_defaults = {
        "host_cluster": "c",
        "cpu_num": 1,
        "cpu_core": 8,
        "host_memory_mb": 100,
    }
    vm_defaults = {"cluster_name": "c", "power_state": "poweredOn", "cpus": 2}
    hosts = [host_defaults | {"host_name": f"h{n}.dc"} for n in range(3)]
    vms = [
        vm_defaults | {"vm_name": f"v{n}", "host_name": f"h{n}", "vm_memory_mb": mb}
        for n, mb in enumerate([small_vm_mb, 30, 40])
    ]
    return estate(
        spark,
        host_info=hosts,
        vm_info=vms,
        service_records=[{"service_id": "s", "server_name": name} for name in services],
        sustainability=[{"resource_name": name, "cpu_pct": 79.0} for name in loads],
    )


@pytest.mark.parametrize(
    ("situation", "expected"),
    [
        ({}, [("v0", "h0", "h2")]),
        ({"services": ["v0", "v2"]}, [("v0", "h0", "h1")]),
        ({"loads": ["h2"]}, [("v0", "h0", "h1")]),
        ({"services": ["v0", "v1", "v2"]}, []),
        ({"small_vm_mb": 31}, []),
        ({"small_vm_mb": None}, []),
    ],
    ids=[
        "best fit",
        "shared service",
        "busy host",
        "service everywhere",
        "no headroom",
        "unknown size",
    ],
)
def test_moves_respect_placement_constraints(spark, situation, expected):
    plan = vm_consolidation_plan(spark, make_three_host_source(spark, **situation))
    assert_rows(plan.select("vm_name", "from_host", "to_host"), expected)


def test_moves_vm_with_many_services(spark):
    records = [
        {"service_id": f"s{n}", "server_name": name}
        for n in range(1800)
        for name in (f"v{n % 3}", "other")
    ]
    plan = vm_consolidation_plan(
        spark, make_three_host_source(spark) | estate(spark, service_records=records)
    )
    assert_rows(plan.select("vm_name", "from_host", "to_host"), [("v0", "h0", "h2")])


def test_drains_host_by_splitting_vms_across_two_hosts_in_other_pods(spark):
    def make_host(name, cores, memory):
        return {
            "host_name": name,
            "host_cluster": "c",
            "cpu_num": 1,
            "cpu_core": cores,
            "host_memory_mb": memory,
        }

    def make_vm(name, host_name, cpus, memory, state="poweredOn"):
        return {
            "vm_name": name,
            "host_name": host_name,
            "cpus": cpus,
            "vm_memory_mb": memory,
            "power_state": state,
        }

    # These filler hosts have no spare vCPUs, and their VMs do not fit on any other host.
    hosts = [make_host(f"full{n}", 100, 1000) for n in range(20)]
    vms = [make_vm(f"big{n}", f"full{n}", 400, 10) for n in range(20)]
    hosts += [
        make_host("leaving", 100, 1000),
        make_host("has-cpus", 130, 100),
        make_host("has-memory", 101, 1000),
    ]
    vms += [
        make_vm("stays1", "has-cpus", 400, 10),
        make_vm("stays2", "has-memory", 400, 10),
    ]
    vms += [
        make_vm("wide", "leaving", 100, 1),
        make_vm("deep", "leaving", 1, 800),
        make_vm("off", "leaving", 9, 9, "poweredOff"),
    ]
    source = estate(
        spark, host_info=hosts, vm_info=vms, service_records=[], sustainability=[]
    )
    plan = vm_consolidation_plan(
        spark, source, PlacementLimits(unmetered_vm_load=0.0, hosts_per_pod=2)
    )
    moves = {move.vm_name: move.to_host for move in plan.collect()}
    assert moves.pop("off") != "leaving"
    assert moves == {"wide": "has-cpus", "deep": "has-memory"}


def test_prunes_candidates_with_unplaceable_vms(spark):
    resource_ddl = "memory bigint, vcpus bigint, load bigint, services array<string>"
    hosts = [
        ("c", "has-memory", 900, 2, 50, ["everywhere", "rare"]),
        ("c", "has-cpus", 10, 64, 50, ["everywhere"]),
        ("c", "overloaded", 900, 64, -1, []),
        ("other", "roomy", 900, 64, 50, []),
    ]
    demands = {
        "fits two hosts exactly": [(900, 2, 50, []), (10, 64, 0, ["rare"])],
        "needs memory and cpus": [(1, 1, 1, []), (11, 3, 1, [])],
        "too busy": [(1, 1, 51, [])],
        "pinned": [(1, 1, 1, ["everywhere"])],
    }
    candidate_rows = [
        ("c", name, [service for vm in vms for service in vm[3]], vms)
        for name, vms in demands.items()
    ]
    candidate_rows += [
        ("full", "empty", [], []),
        ("full", "stuck", [], [(0, 0, 0, [])]),
    ]
    key_ddl = "cluster_name string, host_name string"
    candidates = frame(
        spark,
        f"{key_ddl}, services array<string>, guests array<struct<{resource_ddl}>>",
        candidate_rows,
    )
    feasible = consolidation._prune_infeasible_candidates(
        candidates, frame(spark, f"{key_ddl}, {resource_ddl}", hosts)
    )
    assert_rows(feasible.select("host_name"), [("fits two hosts exactly",), ("empty",)])


def test_eligible_hosts_are_limited_to_top_k_per_vm_across_pods(spark):
    rng = random.Random(6)

    def sample_resources(upper_bound):
        return (
            *[rng.randrange(upper_bound) for _ in range(3)],
            rng.sample("abcdefgh", 1),
        )

    hosts = [("c", f"h{n}", n % 20, *sample_resources(12)) for n in range(200)]
    candidate_rows = [
        ("c", f"h{n}", 20, [sample_resources(8) for _ in range(n % 4)])
        for n in (3, 4, 42, 107)
    ]
    resource_ddl = "memory long, vcpus long, load long, services array<string>"
    key_ddl = "cluster_name string, host_name string"
    candidates = frame(
        spark,
        f"{key_ddl}, pods long, guests array<struct<{resource_ddl}>>",
        candidate_rows,
    )
    pairs = frame(
        spark,
        "a string, b string",
        [(row[1], host[1]) for row in candidate_rows for host in hosts],
    )
    pair_hashes = {
        (a, b): pair_hash
        for a, b, pair_hash in pairs.select("*", xxhash64("a", "b")).collect()
    }
    expected = []
    for _, name, pods, vms in candidate_rows:
        ordered_hosts = sorted(
            hosts, key=lambda host: crc32(f"{host[1]} {name}".encode())
        )
        for vm_index, vm in enumerate(vms):
            with_capacity = [
                host
                for host in ordered_hosts
                if all(free >= demand for free, demand in zip(host[3:6], vm))
            ]
            eligible = [
                host for host in with_capacity if host[1] != name and host[6] != vm[3]
            ]
            by_pod = [
                [host[1] for host in eligible if host[2] == pod][: len(vms)]
                for pod in range(pods)
            ]
            top_k = sorted(
                (pair_hashes[name, host], host)
                for pod_hosts in by_pod
                for host in pod_hosts
            )[: len(vms)]
            expected += [
                (name, vm_index, len(vms), host, pair_hash) for pair_hash, host in top_k
            ]
    assert_rows(
        consolidation._find_eligible_hosts(
            candidates, frame(spark, f"{key_ddl}, pod long, {resource_ddl}", hosts)
        ),
        expected,
    )


def test_eligible_hosts_exclude_current_host(spark):
    resource_ddl = "memory long, vcpus long, load long, services array<string>"
    key_ddl = "cluster_name string, host_name string"
    candidates = frame(
        spark,
        f"{key_ddl}, pods long, guests array<struct<{resource_ddl}>>",
        [("c", "a", 2, [(1, 1, 1, [])] * 2)],
    )
    hosts = frame(
        spark,
        f"{key_ddl}, pod long, {resource_ddl}",
        [("c", "a", 0, 9, 9, 9, []), ("c", "b", 1, 9, 9, 9, [])],
    )
    assert_rows(
        consolidation._find_eligible_hosts(candidates, hosts).select(
            "guest", "host_name"
        ),
        [(0, "b"), (1, "b")],
    )


@pytest.mark.parametrize("tables", ["messy_folder", "empty_folder"])
def test_source_and_target_hosts_are_disjoint_on_messy_or_empty_data(
    spark, folders, tables
):
    moves = vm_consolidation_plan(spark, folders[tables]).collect()
    assert not {move.from_host for move in moves} & {move.to_host for move in moves}
