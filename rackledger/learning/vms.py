"""Predict VM attributes that are missing from the inventory."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expm1,
    get,
    greatest,
    lit,
    log1p,
    nullif,
    regexp_substr,
    split,
    struct,
    when,
    year,
)

from rackledger.estate.readings import deduplicate_readings, can_compute_power
from rackledger.estate.vms import RETIRED, get_current_vms, get_latest_lifecycle_entries
from rackledger.functions.identifiers import os_family
from rackledger.functions.numbers import zero_if_null, safe_divide
from rackledger.functions.text import ColumnOrName
from rackledger.functions.times import SECONDS_PER_HOUR, timestamp_literal
from rackledger.learning.counting import (
    compute_out_of_fold_totals,
    smoothed_mean,
    predict_by_weighted_vote,
)
from rackledger.sources.tables import Source, read_table, read_tables

# VMs created at or after this time are held out of training and used to evaluate accuracy.
HOLDOUT_FROM = datetime(2023, 7, 1)


def os_family_imputation(
    spark: SparkSession, source: Source, holdout_from: datetime = HOLDOUT_FROM
) -> DataFrame:
    """Predict each VM's OS family from its role and the OS reported by its guest tools."""
    vms = get_current_vms(
        read_table(spark, source, "vm_info"),
        "record_id",
        "create_date",
        "os",
        "os_tools",
    )
    predictions = _classify(
        vms,
        os_family(nullif("os", lit(""))),
        ["os_tools", _extract_vm_role()],
        holdout_from,
    )
    renamed = predictions.withColumnsRenamed(
        {"known": "known_family", "prediction": "predicted_family"}
    )
    return renamed.fillna({"predicted_family": "other"})


def customer_tag_suggestion(
    spark: SparkSession, source: Source, holdout_from: datetime = HOLDOUT_FROM
) -> DataFrame:
    """Suggest each VM's customer from the tags of the VMs that share its network, cluster and top-level folder."""
    columns = (
        "record_id",
        "create_date",
        "tag_customer",
        "network1",
        "cluster_name",
        "folder",
    )
    vms = get_current_vms(read_table(spark, source, "vm_info"), *columns)
    features = ["network1", "cluster_name", regexp_substr("folder", lit("[^/]+"))]
    predictions = _classify(
        vms, nullif("tag_customer", lit("")), features, holdout_from
    )
    return predictions.withColumnsRenamed(
        {"known": "known_customer", "prediction": "suggested_customer"}
    )


def unmetered_power_estimate(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each VM's mean power from other metered VMs, and include its measured power where available.

    The target is log-transformed watts per CPU, which limits the influence of outliers from faulty meters. Means are
    smoothed hierarchically (global, then role, then role and size), so sparse groups fall back to the broader mean.
    """
    vm_info, sustainability = read_tables(spark, source, "vm_info", "sustainability")
    readings = deduplicate_readings(
        sustainability.filter(can_compute_power()),
        "resource_name",
        "energy_wh",
        "interval_s",
    )
    watts = (
        F.sum(col("energy_wh").cast("double")) * SECONDS_PER_HOUR / F.sum("interval_s")
    )
    metered = readings.groupBy(col("resource_name").alias("vm_name")).agg(
        watts.alias("measured_watts")
    )
    vms = get_current_vms(vm_info, "record_id", "cpus", "vm_memory_mb").join(
        metered, "vm_name", "left"
    )

    cpus = greatest("cpus", lit(1))
    features = {
        "estate": lit(""),
        "role": _extract_vm_role(),
        "shape": struct(_extract_vm_role(), "cpus", "vm_memory_mb"),
    }
    target_stats = compute_out_of_fold_totals(
        vms,
        "record_id",
        log1p(col("measured_watts") / cpus),
        features,
        ["measured_watts", "cpus"],
    )
    global_mean = zero_if_null(safe_divide("estate.total", "estate.count"))
    role_mean = smoothed_mean("role", prior=global_mean, prior_weight=1)
    role_size_mean = smoothed_mean("shape", prior=role_mean, prior_weight=2)
    return target_stats.select(
        "record_id",
        "measured_watts",
        (expm1(role_size_mean) * cpus).alias("estimated_watts"),
    )


def vm_retirement_risk(spark: SparkSession, source: Source) -> DataFrame:
    """Score each VM's similarity to retired VMs, to rank candidates for decommissioning.

    Uses naive Bayes over creation year, power state and environment, trained out of fold to avoid target leakage.
    """
    vm_info, lifecycle = read_tables(spark, source, "vm_info", "server_lifecycle")
    labels = get_latest_lifecycle_entries(lifecycle, "hardware_status").withColumn(
        "retired", col("hardware_status") == RETIRED
    )
    columns = ("record_id", "create_date", "power_state", "tag_environment")
    vms = get_current_vms(vm_info, *columns).join(labels, "vm_name", "left")
    features = {
        "age": year("create_date"),
        "power": "power_state",
        "environment": "tag_environment",
    }
    target_stats = compute_out_of_fold_totals(
        vms,
        "record_id",
        col("retired").cast("int"),
        {"estate": lit(""), **features},
        ["retired"],
    )

    base_rate = smoothed_mean("estate", prior=0.5, prior_weight=2)
    odds = _odds(base_rate)
    for feature in features:
        odds *= _odds(smoothed_mean(feature, prior=base_rate, prior_weight=20)) / _odds(
            base_rate
        )
    return target_stats.select(
        "record_id", "retired", (odds / (odds + 1)).alias("retirement_score")
    )


def _classify(
    vms: DataFrame,
    known: Column,
    features: Sequence[ColumnOrName],
    holdout_from: datetime,
) -> DataFrame:
    is_held_out = col("create_date") >= timestamp_literal(holdout_from)
    data_split = (
        when(known.isNull(), "predict").when(is_held_out, "test").otherwise("train")
    )
    labelled = vms.withColumns({"known": known, "data_role": data_split})
    train_label = when(col("data_role") == "train", col("known"))
    return predict_by_weighted_vote(
        labelled, "record_id", train_label, features, ["known", "data_role"]
    )


def _extract_vm_role() -> Column:
    """Extract the role from a VM name of the form `environment-role-number`."""
    return get(split("vm_name", "-", 3), 1)


def _odds(probability: Column) -> Column:
    return probability / (1 - probability)
