"""Two count-based models: a weighted voting classifier and out-of-fold target encoding.

A feature is any row-level expression, such as the network or the combination of role and size. Training is an
aggregation and scoring is a join, so feature and label cardinality are not limited by a single machine.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    col,
    collect_list,
    count,
    lit,
    max_by,
    pmod,
    posexplode,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from rackledger.functions.numbers import zero_if_null, total
from rackledger.functions.text import ColumnOrName, as_column
from rackledger.operators.skew import skew_join
from rackledger.sources.storage import materialize

NUM_FOLDS = 10


def predict_by_weighted_vote(
    df: DataFrame,
    key: str,
    label: Column,
    features: Sequence[ColumnOrName],
    keep_cols: Sequence[str],
) -> DataFrame:
    """Predict a label for every row, training on the rows where `label` is not null.

    Each feature value votes for its most frequent label, weighted by the smoothed odds that the label is correct,
    so rare values have low weight. The overall majority class also gets a vote, so rows with unseen feature values
    still receive a prediction. Returns the unique `key`, `keep_cols`, `prediction` and `confidence`. Confidence is
    the predicted label's odds divided by (total odds + 1); the extra 1 accounts for all votes being wrong.
    """
    examples = _explode_features(
        df, [key, *keep_cols, label.alias("_label")], [lit(""), *features]
    )
    label_counts = (
        examples.dropna(subset=["_label", "_value"])
        .groupBy("_clue", "_value", "_label")
        .count()
    )
    rules = label_counts.groupBy("_clue", "_value").agg(
        max_by("_label", struct("count", "_label")).alias("label"),
        (F.max("count") / (F.sum("count") - F.max("count") + 1)).alias("odds"),
    )
    with_votes = _collect_features(
        skew_join(examples, rules, ["_clue", "_value"]),
        [key, *keep_cols],
        "label",
        "odds",
    )
    votes = F.filter("_gathered", lambda vote: vote.label.isNotNull())

    def sum_odds(vote_array: Column) -> Column:
        return aggregate(vote_array, lit(0.0), lambda acc, vote: acc + vote.odds)

    def score_label(vote: Column) -> Column:
        matching_votes = F.filter(votes, lambda other: other.label == vote.label)
        return struct(sum_odds(matching_votes).alias("odds"), vote.label.alias("label"))

    scored = with_votes.withColumn("_winner", array_max(transform(votes, score_label)))
    confidence = zero_if_null(col("_winner.odds") / (sum_odds(votes) + 1))
    return scored.select(
        key,
        *keep_cols,
        col("_winner.label").alias("prediction"),
        confidence.alias("confidence")
    )


def compute_out_of_fold_totals(
    df: DataFrame,
    key: str,
    target: Column,
    features: Mapping[str, ColumnOrName],
    keep_cols: Sequence[str],
) -> DataFrame:
    """Compute the out-of-fold `total` and `count` of `target` for each row's feature values.

    Rows are assigned to folds by hashing their unique `key`. A row's statistics come only from the other folds, which
    prevents target leakage. Returns the key, `keep_cols` and one struct per feature. Null is its own feature value.
    """
    fold_id = pmod(xxhash64(key), lit(NUM_FOLDS)).alias("_fold")
    # Decimal sums are exact, so subtracting a row's own fold cannot leak its target through rounding error.
    decimal_target = target.cast("decimal(18, 6)").alias("_target")
    examples = _explode_features(
        df, [key, *keep_cols, fold_id, decimal_target], list(features.values())
    )
    group_keys = ["_clue", "_value", "_fold"]
    fold_totals = examples.groupBy(*group_keys).agg(
        total("_target").alias("total"), count("_target").alias("count")
    )
    window = Window.partitionBy("_clue", "_value")
    out_of_fold_cols = [
        (F.sum(name).over(window) - col(name)).cast("double").alias(name)
        for name in ("total", "count")
    ]
    joined = skew_join(
        examples,
        fold_totals.select(*group_keys, *out_of_fold_cols),
        group_keys,
        nulls_match=True,
    )
    feature_cols = [
        col("_gathered")[index].alias(name) for index, name in enumerate(features)
    ]
    return _collect_features(joined, [key, *keep_cols], "total", "count").select(
        key, *keep_cols, *feature_cols
    )


def smoothed_mean(stats_col: str, prior: Column | float, prior_weight: float) -> Column:
    """Return the target mean from a `compute_out_of_fold_totals` struct, smoothed toward `prior`.

    `prior_weight` is the number of pseudo-observations assigned to the prior.
    """
    return (col(stats_col)["total"] + prior * prior_weight) / (
        col(stats_col)["count"] + prior_weight
    )


def _explode_features(
    df: DataFrame, columns: Sequence[ColumnOrName], features: Sequence[ColumnOrName]
) -> DataFrame:
    values = array(*[as_column(feature).cast("string") for feature in features]).alias(
        "_values"
    )
    return materialize(df.select(*columns, values)).select(
        "*", posexplode("_values").alias("_clue", "_value")
    )


def _collect_features(df: DataFrame, keys: Sequence[str], *fields: str) -> DataFrame:
    """Aggregate exploded rows back to one row per key, with an array of structs in feature order."""
    return df.groupBy(*keys).agg(
        sort_array(collect_list(struct("_clue", *fields))).alias("_gathered")
    )
