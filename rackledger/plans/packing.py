"""Emptying hosts within one pod, a bounded part of a cluster. This runs inside tasks.

A host's row holds what it has left of the `RESOURCES`, its `services` and, if it may be emptied, its `guests`: what
each of its VMs needs, and its `services`.
"""

from collections import defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# What a VM needs and a host offers: megabytes of memory, virtual CPUs, and thousandths of a core of measured load.
RESOURCES = ("memory", "vcpus", "load")
_LOT_SEED = 42
_MOVE = pa.struct(
    {
        "vm_name": pa.string(),
        "is_rest": pa.bool_(),
        "to_host": pa.string(),
        "services": pa.list_(pa.string()),
    }
    | dict.fromkeys(RESOURCES, pa.int64())
)
PROPOSALS = pa.schema(
    dict.fromkeys(("cluster_name", "host_name"), pa.string())
    | dict.fromkeys(
        ("host_memory_mb", "used_mb", "headroom_mb", "spare_hosts"), pa.int64()
    )
    | {"moves": pa.list_(_MOVE)}
)
OFFERS = pa.schema(
    {
        "candidate": pa.string(),
        "guest": pa.int64(),
        "guests": pa.int64(),
        "host_name": pa.string(),
        "lot": pa.int64(),
    }
)


def plan_pod(pod: pa.Table) -> pa.Table:
    """Propose to empty as many of a pod's hosts as fit, least loaded first, within the cluster's reserves.

    A host is emptied completely or not at all, and one that has taken in VMs stays. So no VM moves twice, and any
    proposal can be turned down without spoiling the others.
    """
    hosts = {row["host_name"]: row for row in _build_host_records(pod)}
    proposals, freed_mb = [], 0
    for name in sorted(hosts, key=lambda name: (hosts[name]["used_mb"], name)):
        host = hosts[name]
        is_needed = (
            len(proposals) >= host["spare_hosts"]
            or freed_mb + host["host_memory_mb"] > host["headroom_mb"]
        )
        if host["guests"] is None or is_needed:
            continue
        others = {other: row for other, row in hosts.items() if other != name}
        if (moves := _place(host["guests"], others)) is not None:
            hosts, freed_mb = others, freed_mb + host["host_memory_mb"]
            proposals.append(host | {"moves": moves})
    return pa.Table.from_pylist(proposals, PROPOSALS)


def offer_hosts(candidates: pa.Table, hosts: pa.Table) -> pa.Table:
    """For each guest of each candidate, some of the hosts that fit it, each with the `lot` that it drew.

    As many as the candidate has guests are enough: the other guests cannot use them all up. Each `pod` puts forward
    that many, and of all those only that many with the lowest lots leave the task.
    """
    if not (len(candidates) and len(hosts)):
        return OFFERS.empty_table()
    hosts = hosts.sort_by([("pod", "ascending"), ("host_name", "ascending")])
    names = [name.encode() for name in hosts["host_name"].to_pylist()]
    pods = hosts["pod"].to_numpy()
    room = {kind: hosts[kind].to_numpy() for kind in RESOURCES}
    pod_starts = pods.searchsorted(pods)
    running = defaultdict(list)
    for host, service in _find_shared_services(hosts, candidates["guests"]):
        running[service].append(host)

    checksums, offers = {}, []
    for candidate in candidates.to_pylist():
        name, guests = candidate["host_name"].encode(), candidate["guests"]
        fits = np.tile(
            pc.not_equal(hosts["host_name"], candidate["host_name"]).to_numpy(),
            (len(guests), 1),
        )
        for kind in RESOURCES:
            fits &= np.less_equal.outer([vm[kind] for vm in guests], room[kind])
        for fitting, vm in zip(fits, guests):
            fitting[
                [host for service in vm["services"] for host in running[service]]
            ] = False

        # Each candidate tries a pod's hosts in an order of its own, so that few compete for the same ones: by the
        # checksum of both names. A CRC is linear, so the hosts' part is computed once per length of name.
        blank = bytes(len(name))
        if blank not in checksums:
            checksums[blank] = np.array(
                [crc32(host + b" " + blank) ^ crc32(blank) for host in names]
            )
        order = (pods << 32 | checksums[blank] ^ crc32(name)).argsort(kind="stable")
        fits = fits.take(order, axis=1)
        earlier = fits.cumsum(axis=1, dtype=np.int32) - fits
        fits &= earlier - earlier.take(pod_starts, axis=1) < len(guests)

        wanted = np.flatnonzero(fits.any(axis=0))
        lots = _hash_hosts(name, [names[host] for host in order[wanted].tolist()])
        wanted, lots = wanted[lots.argsort()], np.sort(lots)
        fits = fits.take(wanted, axis=1)
        guest, place = (fits & (fits.cumsum(axis=1) <= len(guests))).nonzero()
        asker, size = (
            pa.repeat(value, len(guest))
            for value in (candidate["host_name"], len(guests))
        )
        offered = hosts["host_name"].take(order[wanted[place]])
        offers.append(
            pa.table([asker, guest, size, offered, lots[place]], schema=OFFERS)
        )
    return pa.concat_tables(offers).combine_chunks()


def _hash_hosts(candidate: bytes, hosts: list[bytes]) -> np.ndarray:
    seed = xxhash.xxh64_intdigest(candidate, _LOT_SEED)
    return np.array(
        [xxhash.xxh64_intdigest(host, seed) for host in hosts], np.uint64
    ).view(np.int64)


def _find_shared_services(
    hosts: pa.Table, guests: pa.ChunkedArray
) -> list[tuple[int, str]]:
    """Each host's position with each service that it shares with any of the guests. No other can hinder a move."""
    listed = hosts["services"].combine_chunks()
    services = pc.list_flatten(listed)
    is_shared = pc.is_in(
        services, pc.list_flatten(guests.combine_chunks().flatten().field("services"))
    )
    positions = pc.list_parent_indices(listed).filter(is_shared)
    return list(
        zip(positions.to_numpy().tolist(), services.filter(is_shared).to_pylist())
    )


def _build_host_records(pod: pa.Table) -> list[dict]:
    hosts = [
        row | {"services": set()} for row in pod.drop_columns("services").to_pylist()
    ]
    for host, service in _find_shared_services(pod, pod["guests"]):
        hosts[host]["services"].add(service)
    return hosts


def _can_place_vm(vm: dict, host: dict) -> bool:
    has_room = (
        host["memory"] >= vm["memory"]
        and host["vcpus"] >= vm["vcpus"]
        and host["load"] >= vm["load"]
    )
    return has_room and host["services"].isdisjoint(vm["services"])


def _place(vms: list[dict], hosts: dict[str, dict]) -> list[dict] | None:
    """Book each VM, largest first, into the fullest of `hosts` that fits it; None if one fits nowhere."""
    moves = []
    for vm in sorted(
        vms, key=lambda vm: (-vm["memory"], vm["is_rest"], repr(vm["vm_name"]))
    ):
        fitting = [
            (host["memory"], name)
            for name, host in hosts.items()
            if _can_place_vm(vm, host)
        ]
        if not fitting:
            return None
        _, target = min(fitting)
        host = hosts[target]
        left = {kind: host[kind] - vm[kind] for kind in RESOURCES}
        hosts[target] = (
            host
            | left
            | {"services": host["services"].union(vm["services"]), "guests": None}
        )
        moves.append(vm | {"to_host": target})
    return moves
