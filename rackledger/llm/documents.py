"""Document helpers shared by all operators. A document is a row with `doc_id` and `text`; null text counts as empty."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    nullif,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from rackledger.llm.frames import sortable_columns, unique_column_name
from rackledger.operators.skew import fingerprint, get_shuffle_partitions

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def document_text() -> Column:
    """Return the document text, with null replaced by an empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    """Return the document text as UTF-8 bytes."""
    return document_text().cast("binary")


def document_key(*extra_cols: Column) -> Column:
    """Build a compact join key that identifies a document even if ids are null or shared by different texts."""
    # Match the nullability of a stored key. Otherwise joining with one needs a cast, which adds a shuffle.
    version = nullif(xxhash64(document_text(), *extra_cols), lit(0))
    return struct("doc_id", version.alias("version"))


def join_documents(
    docs: DataFrame,
    decisions: DataFrame,
    key: Column,
    skewed_groups: Sequence[int] = (),
) -> tuple[DataFrame, str]:
    """Deduplicate `docs` by `key` and inner join them with `decisions` on that key.

    Returns the document columns plus a struct column holding the decision, and the name of that column.
    `skewed_groups` holds the `find_skewed_groups` fingerprints of keys with very many decisions; those keys are salted
    across all partitions.
    """
    key_col, rank_col, decision_col = (
        unique_column_name(docs, name) for name in ("key", "copy", "decision")
    )
    window = Window.partitionBy(key_col).orderBy(*sortable_columns(docs))
    deduped = (
        docs.withColumn(key_col, key)
        .withColumn(rank_col, row_number().over(window))
        .filter(col(rank_col) == 1)
    )
    decision_structs = decisions.select(
        col("key").alias(key_col), struct("*").alias(decision_col)
    )
    is_skewed = fingerprint([key_col]).isin(list(skewed_groups))
    joined = deduped.filter(~is_skewed).join(
        decision_structs.filter(~is_skewed), key_col
    )
    if skewed_groups:
        joined = joined.union(
            _salted_join(
                deduped.filter(is_skewed), decision_structs.filter(is_skewed), key_col
            )
        )
    return joined.drop(key_col, rank_col), decision_col


def _salted_join(small_df: DataFrame, large_df: DataFrame, key: str) -> DataFrame:
    """Inner join on `key`, salting `large_df` across all partitions and replicating `small_df` for each salt."""
    salt_col = unique_column_name(small_df, "salt")
    num_partitions = get_shuffle_partitions(small_df.sparkSession)
    replicated = small_df.withColumn(
        salt_col, explode(sequence(lit(0), lit(num_partitions - 1)))
    )
    salted = large_df.withColumn(
        salt_col, pmod(xxhash64(*large_df.columns), lit(num_partitions)).cast("int")
    )
    # Pin the partition count, or Spark would coalesce the narrow rows of `large_df` before the join adds the text.
    return replicated.join(
        salted.repartition(num_partitions, key, salt_col), [key, salt_col]
    ).drop(salt_col)


def filter_documents_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of `docs`, with all its columns, for each `key` in `keys`."""
    matched, decision_col = join_documents(docs, keys.select("key"), document_key())
    return matched.drop(decision_col)
