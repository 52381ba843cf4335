"""Mix sources according to target weights, in blocks of a fixed number of words.

Each source's documents are concatenated and split into blocks. Each output shard samples how many of its slots go to
each source, a per-source permutation maps those draws to block indexes, and a join on the index fetches the blocks.
All of this operates on word counts; text is only shuffled when requested. Rows are partitioned by id range and by
block, so a large source is distributed across tasks like any other.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from rackledger.llm.documents import (
    WORD_PATTERN,
    document_key,
    join_documents,
    document_text,
)
from rackledger.llm.frames import evaluate_once, checkpoint_to_table
from rackledger.llm.mixing_plan import (
    SLOTS_SCHEMA,
    BlockSchedule,
    compute_capped_targets,
)
from rackledger.llm.ranges import add_prefix_sum
from rackledger.operators.skew import (
    find_skewed_groups,
    get_shuffle_partitions,
    skew_join,
)

Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]

# One size and weight per source are collected and broadcast, so mixtures with more sources than this are rejected.
MAX_SOURCES = 1_000_000


@dataclass(frozen=True)
class Mixture:
    """A weighted mixture of `docs`, as returned by `mix_sources`.

    Each row of `spans` assigns `words` words of the document identified by `key`, starting at `first_word`, to a
    `shard` and `slot`, for one `epoch` of its source. Spans within a slot are ordered by the document's `start`.
    """

    docs: DataFrame
    placed: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's `doc_id`, `size` and words `taken`, with its source's `source_size` and `target`."""
        sampled_counts = self.spans.groupBy("start", "size").agg(
            F.sum("words").alias("taken")
        )
        doc_usage = skew_join(self.placed, sampled_counts, ["start", "size"]).fillna(
            {"taken": 0}
        )
        return doc_usage.select("key.doc_id", "size", "source_size", "target", "taken")

    def blocks(self) -> DataFrame:
        """Return the `words` and `source` for each `shard` and `slot`."""
        slices = self.spans.groupBy("key", "start").agg(
            _collect_slices("first_word", "words", "shard", "slot", "start")
        )
        joined, info_col = self._fetch(
            self.docs.select("doc_id", "text", "source"), slices
        )
        word_slices = joined.select(
            "source", inline(_slice_words(col(info_col)["cuts"]))
        )
        ordered_words = sort_array(collect_list(struct("start", "words")))["words"]
        return word_slices.groupBy("shard", "slot", "source").agg(
            flatten(ordered_words).alias("words")
        )

    def documents(self) -> DataFrame:
        """Return the mixture as input rows, with each document appearing once per epoch that samples any part of it.

        If an epoch samples only some of a document's blocks, `text` holds the sampled words joined with spaces.
        """
        is_whole = (F.sum("words") == col("size")).alias("whole")
        slices = self.spans.groupBy("key", "start", "size", "epoch").agg(
            is_whole, _collect_slices("first_word", "words")
        )
        joined, info_col = self._fetch(self.docs, slices)
        excerpt = array_join(flatten(_slice_words(col(info_col)["cuts"])["words"]), " ")
        return joined.withColumn(
            "text", when(col(info_col)["whole"], col("text")).otherwise(excerpt)
        ).drop(info_col)

    def _fetch(self, docs: DataFrame, slices: DataFrame) -> tuple[DataFrame, str]:
        return join_documents(
            docs, slices, _key(), find_skewed_groups(self.placed, ["key"])
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    share: float = 1.0,
    max_epochs: float = 1.0,
    block_words: int = 1024,
    shard_blocks: int = 8192,
    seed: int = 0,
) -> Mixture:
    """Sample `share` times the word count of `docs`, weighted by `source` and capped at `max_epochs` per source.

    `weights` is either a mapping from source to weight (0 if missing) or a function that receives all sources in code
    point order, nulls last. Every source meets its target to the nearest word. The result depends on the rows and the
    seed, not on partitioning.

    Null is treated as a separate source. Null, empty and blank texts have no words and are never sampled; long texts
    span multiple blocks. Duplicate rows and rows with null ids all count as documents. Other columns do not affect
    sampling, and `Mixture.documents` returns them unchanged. Empty input returns an empty mixture.
    """
    spark = docs.sparkSession
    source = col("source").cast("string").cast("binary").alias("source")
    word_count = (
        regexp_count(document_text(), lit(WORD_PATTERN)).cast("long").alias("size")
    )
    # The checkpointed id only distinguishes duplicate rows, so their offsets need not be computed by a single task.
    row_id = monotonically_increasing_id().alias("copy")
    doc_sizes = checkpoint_to_table(
        docs.select(_key().alias("key"), row_id, source, word_count), "sizes"
    )
    sources = _plan_sources(doc_sizes, weights, share, max_epochs)
    sizes = sources["source_size"].to_numpy()
    targets = sources["target"].to_numpy()
    schedule = BlockSchedule(
        sizes, targets.round().astype(np.int64), block_words, shard_blocks, seed
    )

    joined = doc_sizes.join(
        broadcast(spark.createDataFrame(sources)), col("source").eqNullSafe(col("name"))
    )
    sort_key = struct("source_number", "key", "copy")
    doc_offsets, _ = add_prefix_sum(
        joined.drop("source", "name"), sort_key, col("size"), "start"
    )
    doc_offsets = checkpoint_to_table(doc_offsets.drop("copy"), "placed")

    def generate_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            schedule.slots(shard)
            for batch in batches
            for shard in batch["id"].to_pylist()
        )

    shards = spark.range(
        0,
        schedule.shards,
        1,
        max(1, min(schedule.shards, get_shuffle_partitions(spark))),
    )
    # Force a sort-merge join: Spark would estimate the slots to be as small as the shard list and broadcast them.
    slots = shards.mapInArrow(generate_slots, SLOTS_SCHEMA).hint("merge")
    return Mixture(docs, doc_offsets, _join_blocks(doc_offsets, slots, block_words))


def _plan_sources(
    doc_sizes: DataFrame, weights: Weights, share: float, max_epochs: float
) -> pa.Table:
    totals = (
        doc_sizes.groupBy("source").agg(F.sum("size")).limit(MAX_SOURCES + 1).collect()
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"a mix takes at most {MAX_SOURCES} sources")
    totals.sort(key=lambda row: (row.source is None, row.source))
    names = [
        None if name is None else name.decode(errors="replace") for name, _ in totals
    ]
    sizes = [size for _, size in totals]
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    columns = {
        "name": pa.array([name for name, _ in totals], pa.binary()),
        "source_number": pa.array(range(len(sizes)), pa.int64()),
        "source_size": pa.array(sizes, pa.int64()),
        "source_start": pa.array(list(accumulate(sizes, initial=0))[:-1], pa.int64()),
        "target": pa.array(
            compute_capped_targets(
                sizes, source_weights, share * sum(sizes), max_epochs
            ),
            pa.float64(),
        ),
    }
    return pa.table(columns)


def _join_blocks(
    doc_offsets: DataFrame, slots: DataFrame, block_words: int
) -> DataFrame:
    """Split documents at their source's block boundaries and join each span to the slots of its block."""
    non_empty = doc_offsets.filter(col("size") > 0).withColumn(
        "offset", col("start") - col("source_start")
    )
    block_ids = sequence(
        expr(f"offset div {block_words}"),
        expr(f"(offset + size - 1) div {block_words}"),
    )
    joined = non_empty.withColumn("block", explode(block_ids)).join(
        slots, ["source_number", "block"]
    )
    block_start = col("block") * block_words - col("offset")
    first_word = greatest(block_start, lit(0))
    word_count = least(block_start + col("block_words"), "size") - first_word
    spans = joined.withColumns(
        {"first_word": first_word.cast("int"), "words": word_count.cast("int")}
    )
    return spans.filter("words > 0").select(
        "shard", "slot", "epoch", "key", "start", "size", "first_word", "words"
    )


def _key() -> Column:
    return document_key(col("source"), isnull("source"))


def _collect_slices(*fields: str) -> Column:
    return sort_array(collect_list(struct(*fields))).alias("cuts")


def _slice_words(slices: Column) -> Column:
    """Replace the word count in each of a document's `slices` with the corresponding array of words."""

    def extract_slices(words: Column) -> Column:
        return transform(
            slices,
            lambda x: x.withField(
                "words", F.slice(words, x["first_word"] + 1, x["words"])
            ),
        )

    return evaluate_once(
        regexp_extract_all(document_text(), lit(WORD_PATTERN), 0), extract_slices
    )
