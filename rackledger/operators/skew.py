"""Skew detection and joins on skewed keys."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

SKEW_THRESHOLD_CONF = "spark.rackledger.hotGroupRows"
_DEFAULT_SKEW_THRESHOLD_ROWS = 200_000
# Fewer rows than this do not justify the overhead of a separate task.
_MIN_TASK_ROWS = 2_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_skew_threshold(spark: SparkSession) -> int:
    """Return the row count above which a group is considered too large for a single task."""
    return int(spark.conf.get(SKEW_THRESHOLD_CONF, str(_DEFAULT_SKEW_THRESHOLD_ROWS)))


def fingerprint(keys: Sequence[str]) -> Column:
    """Return a 64-bit hash of the group key. It is only used to route rows, so collisions never affect results."""
    return xxhash64(lit(0), *keys)


def compute_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Return a partition count for `row_count` rows that uses every core and keeps tasks within the skew threshold."""
    parallelism = spark.sparkContext.defaultParallelism
    return parallelism * max(
        1,
        ceil(row_count / max(get_skew_threshold(spark), _MIN_TASK_ROWS) / parallelism),
    )


def repartition_by_row_count(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition `df` by `keys`, using its approximate `row_count` to bound the rows per partition.

    By default, Spark sizes partitions by compressed bytes. That can mean millions of narrow rows, which every sort
    and aggregation in the task then buffers again.
    """
    spark = df.sparkSession
    if row_count <= max(get_skew_threshold(spark), _MIN_TASK_ROWS):
        return df.repartition(*keys)
    return df.repartition(compute_num_partitions(spark, row_count), *keys)


def measure_group_skew(
    df: DataFrame, keys: Sequence[str]
) -> tuple[dict[int, int], int]:
    """Return the sizes of the skewed groups, keyed by fingerprint, and the total row count.

    Skewed groups are the largest ones above `spark.rackledger.hotGroupRows` rows, at most one per shuffle partition.
    Any group beyond that limit is smaller than an average partition and does not need splitting.
    """
    spark = df.sparkSession
    group_sizes = df.groupBy(fingerprint(keys).alias("fingerprint")).count()
    # Every group counts toward the total under a null key; a skewed group also counts under its own fingerprint.
    total_key = array(lit(None))
    count_keys = when(
        col("count") > get_skew_threshold(spark), array(lit(None), "fingerprint")
    ).otherwise(total_key)
    counts = (
        group_sizes.select(explode(count_keys).alias("tally"), "count")
        .groupBy("tally")
        .agg(F.sum("count").alias("n"))
    )
    skewed_sizes = dict(
        counts.orderBy(desc("n"), "tally")
        .limit(get_shuffle_partitions(spark) + 1)
        .collect()
    )
    row_count = skewed_sizes.pop(None, 0)
    return skewed_sizes, row_count


def find_skewed_groups(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the fingerprints of the skewed groups found by `measure_group_skew`, largest group first."""
    return list(measure_group_skew(df, keys)[0])


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Perform an equi-join that tolerates skewed join keys in `df`, including null.

    No broadcast is forced: Spark broadcasts automatically when a side is small enough. For larger inputs, adaptive
    query execution (AQE) splits a skewed partition across tasks, but only if both sides come directly from a shuffle
    and nothing downstream relies on the output partitioning. A lookup just aggregated to one row per key breaks that
    condition. Adding the key's fingerprint to the join keys forces dedicated shuffles, so the split always applies.
    If AQE skew handling is disabled, the skewed keys are detected and salted instead.

    `how` is `left`, `inner`, `left_semi` or `left_anti`.
    """
    keys = [on] if isinstance(on, str) else list(on)
    left_shuffle_key = lookup_shuffle_key = fingerprint(keys)
    if not _is_aqe_skew_join_enabled(df.sparkSession) and (
        skewed_fingerprints := find_skewed_groups(df, keys)
    ):
        left_shuffle_key, lookup_shuffle_key = _build_salt_columns(
            df, keys, skewed_fingerprints, get_shuffle_partitions(df.sparkSession)
        )
    left_df = df.withColumn("_route", left_shuffle_key)
    lookup_df = lookup_df.withColumn("_route", lookup_shuffle_key)
    if not nulls_match:
        return left_df.join(lookup_df, ["_route", *keys], how).drop("_route")
    lookup_aliases = {name: f"_lookup_{name}" for name in ("_route", *keys)}
    join_conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in lookup_aliases.items()
    ]
    return left_df.join(
        lookup_df.withColumnsRenamed(lookup_aliases), join_conditions, how
    ).drop("_route", *lookup_aliases.values())


def size_aware_skew_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Like `skew_join`, but bound the rows per task at the cost of an extra scan of the keys in `df`.

    Intended for the largest tables, where millions of rows for one key can compress to below Spark's skew threshold.
    """
    spark = df.sparkSession
    skewed_sizes, row_count = measure_group_skew(df, [key])
    if row_count <= get_skew_threshold(spark):
        return skew_join(df, lookup_df, key, how)
    left_salt, lookup_salt = _build_salt_columns(
        df, [key], list(skewed_sizes), compute_num_partitions(spark, row_count)
    )
    left_df = repartition_by_row_count(
        df.withColumn("_route", left_salt), row_count, "_route", key
    )
    lookup_df = repartition_by_row_count(
        lookup_df.withColumn("_route", lookup_salt), row_count, "_route", key
    )
    return left_df.join(lookup_df, ["_route", key], how).drop("_route")


def _build_salt_columns(
    df: DataFrame, keys: Sequence[str], skewed_fingerprints: list[int], num_salts: int
) -> tuple[Column, Column]:
    """Build columns that give each row of a skewed key one of `num_salts` salts and replicate its matches per salt."""
    salt_count = when(fingerprint(keys).isin(skewed_fingerprints), num_salts).otherwise(
        1
    )
    return pmod(F.hash(df["*"]), salt_count), explode(sequence(lit(0), salt_count - 1))


def _is_aqe_skew_join_enabled(spark: SparkSession) -> bool:
    settings = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")
    return all(spark.conf.get(setting).lower() == "true" for setting in settings)
