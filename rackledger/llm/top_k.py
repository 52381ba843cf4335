"""Exact top-k maximum inner product search over vectors bucketed by norm.

Vectors are sharded by descending norm and queries are partitioned into blocks; each task searches one shard for one
block. Every query searches the first shard to get a score threshold, and then only the shards containing a vector
whose norm is large enough to reach it. Neither side is broadcast or has to fit in a single task.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    forall,
    isnotnull,
    lit,
    log,
    map_values,
    pmod,
    row_number,
    sequence,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from rackledger.llm.frames import collection_literal, checkpoint_to_table
from rackledger.llm.norm_buckets import NO_FLOOR, Vectors, search_shard
from rackledger.operators.skew import get_shuffle_partitions

# Norms within a band differ by at most this factor, so 64-bit integer vectors span at most about 2,500 bands.
_BAND_RATIO = 1.02
_ROUNDING_MARGIN = 1 + 1e-9
_QUERY_BATCH_SIZE = 256


def quantize(vector: Column, scale: int) -> Column:
    """Scale and floor each component. Return null if the vector is null or has a null or non-finite component."""
    all_finite = forall(vector, lambda x: isnotnull(x) & (F.abs(x) < float("inf")))
    return when(
        all_finite, transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame, vectors: DataFrame, k: int, *, block_rows: int = 1 << 14
) -> DataFrame:
    """Return each query's top k vectors by inner product, excluding its own id: `query_id`, `rank`, `vec_id`, `score`.

    Both inputs need an integer `vec_id` and an integer array `vector`; other columns are ignored. Ties go to the
    smaller id. Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded, and scores are
    clamped to the 64-bit range. Duplicate vectors match once per row, while queries are deduplicated by id, keeping
    the smallest vector. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    sharded, bands = _shard_by_norm(
        checkpoint_to_table(_prepare_vectors(vectors), "vectors"), block_rows
    )
    deduplicated = (
        _prepare_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min(struct("vector", "norm")).alias("query"))
    )
    unique_queries = checkpoint_to_table(
        deduplicated.select(col("vec_id").alias("query_id"), "query.*"), "queries"
    )
    num_blocks = max(1, -(-unique_queries.count() // block_rows))

    initial_probes = unique_queries.withColumns(
        {"shard": lit(0).cast("long"), "floor": lit(NO_FLOOR)}
    )
    initial_matches = checkpoint_to_table(
        _search(initial_probes, sharded.filter(col("shard") == 0), num_blocks, k),
        "matches",
    )
    thresholds = initial_matches.groupBy("query_id").agg(
        when(count("*") == k, F.min("score")).alias("floor")
    )
    with_thresholds = unique_queries.join(thresholds, "query_id", "left").withColumn(
        "floor", coalesce("floor", lit(NO_FLOOR))
    )
    candidate_bands = F.filter(
        bands,
        lambda band: band["longest"] * col("norm") * _ROUNDING_MARGIN >= col("floor"),
    )
    pending_queries = with_thresholds.withColumn(
        "last_shard", array_max(candidate_bands["last_shard"])
    ).filter(col("last_shard") > 0)
    matches = initial_matches
    if last_shard := pending_queries.agg(F.max("last_shard")).first()[0]:
        probes = pending_queries.withColumn(
            "shard", explode(sequence(lit(1), "last_shard"))
        )
        matches = initial_matches.union(
            _search(
                probes,
                sharded.filter(col("shard").between(1, last_shard)),
                num_blocks,
                k,
            )
        )

    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return typed.withColumn("norm", sqrt(squared_norm)).dropna()


def _shard_by_norm(vectors: DataFrame, shard_rows: int) -> tuple[DataFrame, Column]:
    """Assign each vector a `shard`. Also return the maximum norm (`longest`) and `last_shard` of every norm band.

    Each band gets one slot per row and hashes ids across its slots, so a large band spans many shards.
    """
    band = floor(log(_BAND_RATIO, col("norm") + 1)).cast("string")
    band_stats = vectors.groupBy(band.alias("band")).agg(
        count("*").alias("rows"), F.max("norm").alias("longest")
    )
    bands, start = {}, 0
    for band_id, row_count, max_norm in sorted(
        band_stats.collect(), key=lambda row: -row.longest
    ):
        bands[band_id] = {
            "start": start,
            "rows": row_count,
            "longest": max_norm,
            "last_shard": (start + row_count - 1) // shard_rows,
        }
        start += row_count
    layout = collection_literal(
        bands,
        "map<string, struct<start: long, rows: long, longest: double, last_shard: long>>",
    )
    with_slots = vectors.withColumn(
        "place", layout[band]["start"] + pmod(xxhash64("vec_id"), layout[band]["rows"])
    )
    return with_slots.withColumn("shard", expr(f"place div {shard_rows}")), map_values(
        layout
    )


def _search(
    probes: DataFrame, sharded: DataFrame, num_blocks: int, k: int
) -> DataFrame:
    """Return the top matches for each query in `probes` within its assigned `shard`."""

    def search_block(block: pa.Table, shard: pa.Table) -> pa.Table:
        dim = max(
            pc.max(pc.list_value_length(table["vector"])).as_py() or 0
            for table in (block, shard)
        )
        queries = _arrow_to_vectors(block, "query_id", dim)
        vectors = _arrow_to_vectors(shard, "vec_id", dim)
        thresholds = block["floor"].to_numpy()
        matches = [np.empty((3, 0), np.int64)]
        for start in range(0, len(block), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            matches.append(
                search_shard(queries.take(batch), thresholds[batch], vectors, k)
            )
        return pa.table(list(np.hstack(matches)), ["query_id", "vec_id", "score"])

    def group_by_shard_and_block(df: DataFrame, block: Column, *columns: str):
        # Re-alias the columns to avoid ambiguous references when both sides come from the same table.
        aliased = df.select(
            block.alias("block"),
            *(col(name).alias(name) for name in ("shard", *columns)),
        )
        return aliased.repartition(
            get_shuffle_partitions(df.sparkSession), "shard", "block"
        ).groupBy("shard", "block")

    query_groups = group_by_shard_and_block(
        probes,
        pmod(F.hash("query_id"), lit(num_blocks)),
        "query_id",
        "vector",
        "norm",
        "floor",
    )
    vector_groups = group_by_shard_and_block(
        sharded,
        explode(sequence(lit(0), lit(num_blocks - 1))),
        "vec_id",
        "vector",
        "norm",
    )
    return query_groups.cogroup(vector_groups).applyInArrow(
        search_block, "query_id long, vec_id long, score long"
    )


def _arrow_to_vectors(table: pa.Table, id_column: str, dim: int) -> Vectors:
    list_array = table["vector"].combine_chunks()
    values = np.zeros((len(table), dim), np.int64)
    values[np.arange(dim) < list_array.value_lengths().to_numpy()[:, None]] = (
        list_array.flatten().to_numpy()
    )
    return Vectors(table[id_column].to_numpy(), values, table["norm"].to_numpy())
