"""Deterministic shuffling of a corpus into shards of equal row count."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from rackledger.llm.feistel import permute
from rackledger.llm.frames import (
    checkpoint_to_table,
    sortable_columns,
    unique_column_name,
)
from rackledger.llm.ranges import add_prefix_sum
from rackledger.operators.skew import find_skewed_groups


def assign_shards(docs: DataFrame, shards: int, *, seed: int = 0) -> DataFrame:
    """Add `shard` and `slot` columns. Slots are contiguous from 0, and shard sizes differ by at most one row.

    Rows are numbered in `doc_id` order and a Feistel permutation maps each row number to a position. The shard is
    `position % shards` and the slot is `position // shards`. The result depends only on the rows and the seed, not on
    partitioning, and the shuffled order is the same for any shard count. Texts are shuffled once.

    Null ids sort first, and a content hash breaks ties within an id. Duplicate rows each get their own slot, and
    heavily duplicated rows are spread across tasks. Texts pass through unchanged. Existing `shard` and `slot` columns
    are replaced. Empty input returns an empty DataFrame.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    position_col = unique_column_name(docs, "position")
    numbered, row_count = _number_rows(docs, position_col)

    @arrow_udf("long")
    def permute_positions(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permute(row_numbers.to_numpy(), row_count, seed))

    shard_cols = {
        "shard": (col(position_col) % shards).cast("int"),
        "slot": expr(f"{position_col} div {shards}"),
    }
    return (
        numbered.withColumn(position_col, permute_positions(position_col))
        .withColumns(shard_cols)
        .drop(position_col)
    )


def _number_rows(docs: DataFrame, output_col: str) -> tuple[DataFrame, int]:
    hash_col = unique_column_name(docs, "content")
    id_col = unique_column_name(docs, "copy")
    columns = sortable_columns(docs)
    # Put the hash first so it breaks ties the same way whether or not it is part of the sort key.
    hashed = docs.select(xxhash64(*columns, *map(isnull, columns)).alias(hash_col), "*")
    keys = ["doc_id"]
    if find_skewed_groups(docs, keys):
        # Checkpointed row ids let a range boundary split identical rows. Which row gets which id is not observable.
        hashed = checkpoint_to_table(
            hashed.withColumn(id_col, monotonically_increasing_id()), "rows"
        )
        keys = [*keys, hash_col, id_col]
    numbered, row_count = add_prefix_sum(hashed, struct(*keys), lit(1), output_col)
    return numbered.drop(hash_col, id_col), row_count


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the result of `assign_shards` to a new directory as Parquet, partitioned by `shard=<n>`.

    A large shard is written by several tasks. Reading its files in filename order yields the rows in slot order.
    """
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)
