"""Physical hosts and their hardware."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_join, col, count_distinct

from rackledger.functions.identifiers import host_key, model_suffix, vendor
from rackledger.functions.numbers import total
from rackledger.functions.text import fold
from rackledger.operators.cleaning import coerce_measures
from rackledger.operators.relational import get_latest_records

SIGNATURE_PARTS = ("first_word", "last_two_segments", "cpu_num", "cpu_core")


def get_latest_hosts(host_info: DataFrame, *columns: str) -> DataFrame:
    """Return the latest record for each host, keyed by `host_name` without the domain, with strings normalized."""
    return get_latest_records(host_info, "host_name", host_key("host_name"), columns)


def extract_vendor(hosts: DataFrame) -> DataFrame:
    """Add `first_word`, the vendor parsed from `manufacturer`; null for a nested (virtualized) host."""
    return hosts.withColumn("first_word", vendor("manufacturer"))


def extract_model_suffix(hosts: DataFrame) -> DataFrame:
    """Add `last_two_segments`, which despite its name holds only the last segment of `host_model`."""
    return hosts.withColumn("last_two_segments", model_suffix("host_model"))


def hardware_signature(hosts: DataFrame) -> DataFrame:
    """Add `hardware_signature`: vendor, model suffix, sockets and cores joined by dashes, with nulls left empty."""
    parts = array(*[col(name).cast("string") for name in SIGNATURE_PARTS])
    return hosts.withColumn(
        "hardware_signature", array_join(parts, "-", null_replacement="")
    )


def host_totals(
    host_info: DataFrame,
    *,
    by_signature: bool = True,
    fold_case: bool = True,
    strict: bool = False
) -> DataFrame:
    """Sum CPUs (`nb_cpu`) and count distinct hosts (`nb_hosts`) per `cluster_key` and, by default, hardware signature.

    A host listed twice contributes its CPUs twice but counts as one host.
    """
    hosts = coerce_measures(host_info, {"num_cpu": "int"}, strict=strict)
    cluster_key = fold("host_cluster", fold_case).alias("cluster_key")
    measures = [
        total("num_cpu").alias("nb_cpu"),
        count_distinct(fold("host_name", fold_case)).alias("nb_hosts"),
    ]
    if not by_signature:
        return hosts.groupBy(cluster_key).agg(*measures)
    string_columns = ("first_word", "last_two_segments")
    grouped = extract_model_suffix(extract_vendor(hosts)).groupBy(
        cluster_key,
        *[fold(name, fold_case) for name in string_columns],
        "cpu_num",
        "cpu_core"
    )
    totals = grouped.agg(
        *measures, *[F.min(name).alias(name) for name in string_columns]
    )
    return hardware_signature(
        totals.select("cluster_key", "nb_cpu", "nb_hosts", *SIGNATURE_PARTS)
    )
