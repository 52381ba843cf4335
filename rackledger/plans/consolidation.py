"""Plan VM migrations within each cluster to drain whole hosts."""

from dataclasses import dataclass
from functools import reduce
from itertools import count
from operator import and_

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_union,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    exists,
    explode,
    flatten,
    floor,
    forall,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    min_by,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from rackledger.estate.hosts import get_latest_hosts
from rackledger.estate.readings import deduplicate_readings, has_valid_cpu_load
from rackledger.estate.services import get_service_servers
from rackledger.estate.vms import get_current_vms, is_powered_on
from rackledger.functions.identifiers import host_key
from rackledger.functions.numbers import zero_if_null
from rackledger.operators.graph import checkpoint_iteration
from rackledger.operators.ordered import OrderedGroups, apply_per_group, sum_before
from rackledger.operators.relational import union_by_name, zero_fill
from rackledger.operators.skew import skew_join
from rackledger.plans import packing
from rackledger.plans.packing import RESOURCES
from rackledger.sources.storage import materialize, store_table
from rackledger.sources.tables import Source, read_tables

# Pickle the packing module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(packing)

_MIN_HOSTS = 2
_LOAD_PER_CORE = 1000
# Number of candidates and pods evaluated per task. Neither value affects the resulting plan.
_CANDIDATES_PER_BLOCK = 256
_PODS_PER_BAND = 32


@dataclass(frozen=True)
class PlacementLimits:
    """Host utilization limits and the number of hosts per bin-packing task."""

    memory_fill: float = 0.9
    vcpus_per_core: float = 4.0
    cpu_load: float = 0.8
    unmetered_vm_load: float = 0.25
    hosts_per_pod: int = 128


DEFAULT_LIMITS = PlacementLimits()


def vm_consolidation_plan(
    spark: SparkSession, source: Source, limits: PlacementLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Propose VM moves within each cluster that drain whole hosts, one row per move.

    Once all moves are applied and the drained hosts are powered off:

    - no target host exceeds the `limits` on memory, virtual CPUs or measured CPU load;
    - the cluster keeps at least two hosts, and its running VMs still fit in memory if the largest host fails;
    - no moved VM shares a host with another VM of the same service, so each service spans as many hosts as before.

    Only running VMs consume capacity; the others are moved without reserving any. Hosts of unknown size, or with a
    running VM of unknown size, are skipped. Large clusters are partitioned into pods that are packed in parallel.
    Planning repeats until no further host can be drained onto the other hosts in its cluster.
    """
    vm_info, host_info, sustainability, service_records = read_tables(
        spark, source, "vm_info", "host_info", "sustainability", "service_records"
    )
    readings = deduplicate_readings(
        sustainability.where(has_valid_cpu_load()), "resource_name", "cpu_pct"
    )
    # A decimal average is independent of summation order, which keeps the plan deterministic.
    mean_load = (
        (avg(col("cpu_pct").cast("decimal(5, 2)")) / 100)
        .cast("double")
        .alias("measured")
    )
    loads = materialize(readings.groupBy("resource_name").agg(mean_load))
    vms = materialize(
        _with_anti_affinity_services(
            materialize(_compute_vm_demand(vm_info, loads, limits)), service_records
        )
    )
    hosts = materialize(
        _with_cluster_reserves(
            materialize(_compute_host_free_capacity(host_info, vms, loads, limits)), vms
        )
    )
    drained_hosts = _plan_host_drains(
        store_table(_with_guest_vms(hosts, vms), "hosts"), limits.hosts_per_pod
    )

    moves = drained_hosts.select("cluster_name", "host_name", inline("moves"))
    placeholder_moves = moves.where("is_rest").select(
        "cluster_name", "host_name", "to_host"
    )
    unconstrained_moves = skew_join(
        vms.where(_has_no_requirements()).select("vm_name", "host_name"),
        placeholder_moves,
        "host_name",
        "inner",
    )
    all_moves = union_by_name(moves.where(~col("is_rest")), unconstrained_moves)
    return all_moves.select(
        "cluster_name", "vm_name", col("host_name").alias("from_host"), "to_host"
    )


def _compute_vm_demand(
    vm_info: DataFrame, loads: DataFrame, limits: PlacementLimits
) -> DataFrame:
    vms = get_current_vms(
        vm_info, "host_name", "cluster_name", "power_state", "cpus", "vm_memory_mb"
    )
    load = (
        col("cpus")
        * coalesce("measured", lit(limits.unmetered_vm_load))
        * _LOAD_PER_CORE
    )
    demands = {
        "memory": col("vm_memory_mb"),
        "vcpus": col("cpus").cast("bigint"),
        "load": ceil(load),
    }
    has_valid_size = coalesce((col("cpus") > 0) & (col("vm_memory_mb") > 0), lit(False))
    return vms.join(
        loads.withColumnRenamed("resource_name", "vm_name"), "vm_name", "left"
    ).select(
        "vm_name",
        "cluster_name",
        host_key("host_name").alias("host_name"),
        (is_powered_on() & ~has_valid_size).alias("unsized"),
        *[
            greatest(when(is_powered_on(), demand), lit(0)).alias(name)
            for name, demand in demands.items()
        ],
    )


def _with_anti_affinity_services(
    vms: DataFrame, service_records: DataFrame
) -> DataFrame:
    """Add each VM's `services` that span multiple VMs, since only those can block a move."""
    instances = get_service_servers(service_records)
    multi_vm_services = instances.groupBy("service_id").count().where("count > 1")
    services_by_vm = skew_join(
        instances, multi_vm_services, "service_id", "inner"
    ).groupBy("vm_name")
    vms_with_services = vms.join(
        services_by_vm.agg(collect_set("service_id").alias("services")),
        "vm_name",
        "left",
    )
    return vms_with_services.withColumn("services", coalesce("services", array()))


def _has_no_requirements() -> Column:
    return greatest(*RESOURCES, F.size("services")) == 0


def _compute_host_free_capacity(
    host_info: DataFrame, vms: DataFrame, loads: DataFrame, limits: PlacementLimits
) -> DataFrame:
    """Return each clustered host's free capacity and the resources `used` by its VMs."""
    host_usage = vms.groupBy("host_name").agg(
        count_if("unsized").alias("unsized"),
        *[F.sum(name).alias(name) for name in RESOURCES],
    )
    hosts = (
        get_latest_hosts(
            host_info, "host_cluster", "cpu_num", "cpu_core", "host_memory_mb"
        )
        .where(isnotnull("host_cluster"))
        .join(host_usage, "host_name", "left")
        .join(
            loads.withColumnRenamed("resource_name", "host_name"), "host_name", "left"
        )
    )
    hosts = zero_fill(
        hosts,
        [name for name in hosts.columns if name not in ("host_name", "host_cluster")],
    )
    cores = col("cpu_num").cast("double") * col("cpu_core")
    full_load = cores * _LOAD_PER_CORE
    return hosts.select(
        "host_name",
        "host_memory_mb",
        col("host_cluster").alias("cluster_name"),
        struct(*RESOURCES).alias("used"),
        (
            (least("cpu_num", "cpu_core", "host_memory_mb") > 0) & (col("unsized") == 0)
        ).alias("plannable"),
        floor(col("host_memory_mb") * limits.memory_fill - col("memory")).alias(
            "memory"
        ),
        floor(cores * limits.vcpus_per_core - col("vcpus")).alias("vcpus"),
        floor(
            full_load * limits.cpu_load - greatest(full_load * col("measured"), "load")
        ).alias("load"),
    )


def _with_cluster_reserves(hosts: DataFrame, vms: DataFrame) -> DataFrame:
    """Return the plannable hosts with their cluster's `headroom_mb` and `spare_hosts`.

    A host is `drainable` unless its VMs' demand for a resource exceeds the combined free capacity of the other hosts.
    """
    cluster_demand = vms.groupBy("cluster_name").agg(
        F.sum("memory").alias("claimed_mb")
    )
    free_capacity = {
        name: when(col("plannable"), greatest(name, lit(0)).cast("decimal(28, 0)"))
        for name in RESOURCES
    }
    cluster_capacity = hosts.groupBy("cluster_name").agg(
        (count_if("plannable") - _MIN_HOSTS).alias("spare_hosts"),
        (F.sum("host_memory_mb") - F.max("host_memory_mb")).alias("surviving_mb"),
        F.sum("used.memory").alias("hosted_mb"),
        struct(
            *[F.sum(free).alias(name) for name, free in free_capacity.items()]
        ).alias("free"),
    )
    # A VM's cluster can differ from its host's cluster; both must reserve capacity for it.
    headroom = col("surviving_mb") - greatest("hosted_mb", "claimed_mb")
    clusters = (
        cluster_capacity.join(cluster_demand, "cluster_name", "left")
        .withColumn("headroom_mb", headroom)
        .where("headroom_mb > 0")
    )
    is_drainable = reduce(
        and_,
        [
            col("used")[name] <= col("free")[name] - free
            for name, free in free_capacity.items()
        ],
    )
    return skew_join(
        hosts.where("plannable"), clusters, "cluster_name", "inner"
    ).select(
        *(
            "cluster_name",
            "headroom_mb",
            "spare_hosts",
            "host_name",
            "host_memory_mb",
            *RESOURCES,
        ),
        col("used.memory").alias("used_mb"),
        is_drainable.alias("drainable"),
    )


def _with_guest_vms(hosts: DataFrame, vms: DataFrame) -> DataFrame:
    """Add each host's `services` and, if drainable, its `guests`. VMs with no requirements share one placeholder."""
    movable_vms = skew_join(
        vms, hosts.where("drainable").select("host_name"), "host_name", "inner"
    )
    guest_name = when(~_has_no_requirements(), col("vm_name")).alias("vm_name")
    guest = struct(
        guest_name, _has_no_requirements().alias("is_rest"), "services", *RESOURCES
    )
    guests = movable_vms.groupBy("host_name").agg(collect_set(guest).alias("guests"))
    services_by_host = vms.select(
        "host_name", explode("services").alias("service")
    ).groupBy("host_name")
    enriched_hosts = hosts.join(guests, "host_name", "left").join(
        services_by_host.agg(collect_set("service").alias("services")),
        "host_name",
        "left",
    )
    filled_columns = {
        "guests": when(col("drainable"), coalesce("guests", array())),
        "services": coalesce("services", array()),
    }
    return enriched_hosts.withColumns(filled_columns).drop("drainable")


def _plan_host_drains(hosts: DataFrame, hosts_per_pod: int) -> DataFrame:
    """Plan host drains iteratively and return the accepted proposals.

    A cluster that fits in one pod takes a single pass. Larger clusters are rehashed into pods, carrying over their
    remaining reserves, as long as each pass drains a host. When a pass drains none, candidates that are still
    feasible given cluster-wide capacity are evaluated against every pod.
    """
    accepted = []
    # Derive the cluster size from `spare_hosts` so that pod assignment needs no count or join.
    num_pods = ceil((col("spare_hosts") + _MIN_HOSTS) / hosts_per_pod)
    for iteration in count():
        assigned_hosts = hosts.withColumns(
            {
                "pods": num_pods,
                "pod": pmod(xxhash64("host_name", lit(iteration)), num_pods),
            }
        )
        multi_pod_hosts = assigned_hosts.where("pods > 1")
        candidates = multi_pod_hosts.where(
            "guests IS NOT NULL AND spare_hosts > 0 AND host_memory_mb <= headroom_mb"
        )
        proposals, num_proposals = _propose_within_pods(
            assigned_hosts, "cluster_name", "pod"
        )
        if not num_proposals and not candidates.isEmpty():
            feasible_candidates = store_table(
                _prune_infeasible_candidates(candidates, multi_pod_hosts), "candidates"
            )
            if not feasible_candidates.isEmpty():
                proposals, num_proposals = _propose_across_pods(
                    feasible_candidates, multi_pod_hosts
                )
        accepted.append(_accept_within_reserves(proposals, num_proposals))
        # A cluster's first proposal is always within its reserves, so any pass with a proposal drains a host.
        if not num_proposals or candidates.isEmpty():
            return union_by_name(*accepted)
        hosts = store_table(
            _apply_moves(accepted[-1], multi_pod_hosts.drop("pod", "pods")), "hosts"
        )


def _propose_within_pods(hosts: DataFrame, *pod: str) -> tuple[DataFrame, int]:
    """Pack each pod independently and return the drain proposals and their count."""
    return checkpoint_iteration(
        _repartition_and_group(hosts, *pod).applyInArrow(
            packing.plan_pod, from_arrow_schema(packing.PROPOSALS)
        ),
        0,
    )


def _repartition_and_group(rows: DataFrame, *keys: str) -> GroupedData:
    """Group rows across all cores. Packing is CPU-bound, but Spark would coalesce its small input into few tasks."""
    return rows.repartition(
        rows.sparkSession.sparkContext.defaultParallelism, *keys
    ).groupBy(*keys)


def _has_capacity() -> Column:
    return least(*RESOURCES) >= 0


def _prune_infeasible_candidates(candidates: DataFrame, hosts: DataFrame) -> DataFrame:
    """Drop candidates with a VM that provably fits on no host, without comparing hosts pairwise.

    Hosts with capacity are bucketed by the bit length of their free vCPUs and load, giving at most a few thousand
    buckets for a cluster of any size. A VM cannot fit in a bucket if it exceeds the bucket's maximum for any
    resource, and cannot be placed at all if one of its services already runs on every host with capacity.
    """
    targets = hosts.where(_has_capacity())
    buckets = targets.groupBy(
        "cluster_name", length(F.bin("vcpus")), length(F.bin("load"))
    )
    bucket_maxima = buckets.agg(
        struct(*[F.max(name).alias(name) for name in RESOURCES]).alias("room")
    )
    capacities = bucket_maxima.groupBy("cluster_name").agg(
        collect_list("room").alias("rooms")
    )

    def may_fit(vm: Column) -> Column:
        return exists(
            "rooms",
            lambda capacity: reduce(
                and_, [vm[name] <= capacity[name] for name in RESOURCES]
            ),
        )

    def explode_services(rows: DataFrame) -> DataFrame:
        return rows.select(
            "cluster_name", "host_name", explode("services").alias("service")
        )

    service_host_counts = (
        explode_services(targets).groupBy("cluster_name", "service").count()
    )
    services_on_all_targets = skew_join(
        service_host_counts,
        targets.groupBy("cluster_name").count(),
        ["cluster_name", "count"],
        "left_semi",
    )
    blocked = skew_join(
        explode_services(candidates),
        services_on_all_targets,
        ["cluster_name", "service"],
        "left_semi",
    )
    unblocked = candidates.join(
        blocked.select("host_name").distinct(), "host_name", "left_anti"
    )
    return (
        skew_join(unblocked, capacities, "cluster_name")
        .where(forall("guests", may_fit))
        .drop("rooms")
    )


def _find_eligible_hosts(candidates: DataFrame, hosts: DataFrame) -> DataFrame:
    """Find target hosts for each candidate's VMs. Each task checks one block of candidates against one band of pods."""

    def explode_range(size: Column) -> Column:
        return explode(sequence(lit(0), size - 1))

    block_counts = candidates.groupBy("cluster_name").agg(
        ceil(F.count("*") / _CANDIDATES_PER_BLOCK).alias("blocks")
    )
    block_id = pmod(xxhash64("host_name"), "blocks").alias("block")
    band_id = floor(col("pod") / _PODS_PER_BAND).alias("band")
    replicated_candidates = skew_join(
        candidates, block_counts, "cluster_name", "inner"
    ).select(
        "cluster_name",
        block_id,
        explode_range(ceil(col("pods") / _PODS_PER_BAND)).alias("band"),
        "host_name",
        "guests",
    )
    replicated_targets = skew_join(
        hosts.where(_has_capacity()), block_counts, "cluster_name", "inner"
    ).select(
        "cluster_name",
        explode_range(col("blocks")).alias("block"),
        band_id,
        "pod",
        "host_name",
        "services",
        *RESOURCES,
    )
    grouped = [
        _repartition_and_group(df.toDF(*df.columns), "cluster_name", "block", "band")
        for df in (replicated_candidates, replicated_targets)
    ]
    return (
        grouped[0]
        .cogroup(grouped[1])
        .applyInArrow(packing.offer_hosts, from_arrow_schema(packing.OFFERS))
    )


def _propose_across_pods(
    candidates: DataFrame, hosts: DataFrame
) -> tuple[DataFrame, int]:
    """Pack each candidate's VMs onto eligible hosts cluster-wide. The least loaded candidate wins a host conflict.

    Returns the winning proposals and the proposal count before conflict resolution.
    """
    eligible_hosts = _find_eligible_hosts(candidates, hosts)
    target_rank = row_number().over(
        Window.partitionBy("candidate", "guest").orderBy("lot")
    )
    selected_targets = eligible_hosts.withColumn("choice", target_rank).where(
        "choice <= guests"
    )
    pod_members = selected_targets.select(
        "candidate", explode(array("candidate", "host_name")).alias("host_name")
    ).distinct()
    candidate_guests = when(col("host_name") == col("candidate"), col("guests"))
    pod_hosts = skew_join(pod_members, hosts, "host_name", "inner").withColumn(
        "guests", candidate_guests
    )
    proposals, num_proposals = _propose_within_pods(pod_hosts, "candidate")

    involved_host = explode(array_append("moves.to_host", col("host_name"))).alias(
        "involved"
    )
    host_claims = proposals.select("host_name", "used_mb", involved_host)
    winners = host_claims.groupBy("involved").agg(
        min_by("host_name", struct("used_mb", "host_name")).alias("winner")
    )
    rejected = skew_join(host_claims, winners, "involved").where("winner <> host_name")
    return (
        materialize(
            proposals.join(rejected.select("host_name"), "host_name", "left_anti")
        ),
        num_proposals,
    )


def _accept_within_reserves(proposals: DataFrame, max_group_size: int) -> DataFrame:
    """Accept each cluster's proposals, least loaded host first, until its headroom or spare hosts run out."""
    scans = {
        "freed_mb": sum_before("host_memory_mb"),
        "freed_hosts": sum_before(lit(1)),
    }

    def add_running_totals(rows: DataFrame, clusters: OrderedGroups) -> DataFrame:
        return clusters.scan(rows, ["used_mb", "host_name"], scans)

    with_totals = apply_per_group(
        proposals, ["cluster_name"], add_running_totals, largest=max_group_size
    )
    return store_table(
        with_totals.where(
            "freed_mb + host_memory_mb <= headroom_mb AND freed_hosts < spare_hosts"
        ),
        "moves",
    )


def _apply_moves(accepted: DataFrame, hosts: DataFrame) -> DataFrame:
    """Return the hosts remaining after the accepted moves, with updated free capacity and cluster reserves."""
    drained_totals = accepted.groupBy("cluster_name").agg(
        F.sum("host_memory_mb").alias("mb"), F.count("*").alias("hosts")
    )
    incoming_aggs = [F.sum(name).alias(name) for name in RESOURCES] + [
        flatten(collect_set("services")).alias("services")
    ]
    moves_by_target = accepted.select(inline("moves")).groupBy(
        col("to_host").alias("host_name")
    )
    remaining_hosts = hosts.join(accepted.select("host_name"), "host_name", "left_anti")
    with_incoming = remaining_hosts.join(
        moves_by_target.agg(struct(*incoming_aggs).alias("gained")), "host_name", "left"
    )
    updated_columns = {
        name: col(name) - zero_if_null(f"gained.{name}") for name in RESOURCES
    } | {
        "services": coalesce(array_union("services", "gained.services"), "services"),
        "guests": when(isnull("gained"), col("guests")),
        "headroom_mb": col("headroom_mb") - zero_if_null("mb"),
        "spare_hosts": col("spare_hosts") - zero_if_null("hosts"),
    }
    return (
        skew_join(with_incoming, drained_totals, "cluster_name")
        .withColumns(updated_columns)
        .select(*hosts.columns)
    )
