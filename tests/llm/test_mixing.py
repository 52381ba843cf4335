"""Tests for source mixing: capped targets, the block schedule, and the usage, block and document outputs."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from rackledger.llm import queries
from rackledger.llm.mixing import mix_sources
from rackledger.llm.mixing_plan import BlockSchedule, compute_capped_targets
from rackledger.operators.skew import SKEW_THRESHOLD_CONF
from tests.llm.support import documents, make_edge_case_rows, with_extra_values
from tests.support import assert_rows, get_physical_plan, settings

pytestmark = pytest.mark.side_by_side

# Each word encodes its document ID and position so it can be traced in the mixed output.
ROWS = [
    (
        n,
        " ".join(f"{n}:{pos}" for pos in range(n % 41)),
        ["hot", "hot", "b", None, "off"][n % 5],
    )
    for n in range(300)
]
WEIGHTS = {"hot": 1, "b": 5, None: 2}


def run_mix_sources(spark, rows=ROWS, **options):
    return mix_sources(
        documents(spark, rows),
        WEIGHTS,
        max_epochs=2.5,
        block_words=16,
        shard_blocks=50,
        **options,
    )


def test_excess_is_redistributed_until_no_target_exceeds_its_cap():
    assert compute_capped_targets(
        [10, 30, 1000, 1000], [3, 2, 1, 1], 200, 2
    ) == pytest.approx([20, 60, 60, 60])
    assert compute_capped_targets([0, 10, 10], [1, 1, 0], 100, 2) == [0, 20, 0]
    assert compute_capped_targets([], [], 0, 2) == []


def test_independently_sampled_shards_sum_to_full_epochs():
    schedule = BlockSchedule(
        np.array([100_003, 0, 5, 50_000]),
        np.array([150_000, 0, 10, 20_001]),
        10,
        100,
        seed=3,
    )
    slots = pa.Table.from_batches(
        map(schedule.slots, range(schedule.shards))
    ).to_pandas()
    assert sorted(slots.shard * 100 + slots.slot) == list(range(len(slots)))
    assert not slots.duplicated(["source_number", "epoch", "block"]).any()
    words_per_epoch = (
        slots.groupby(["source_number", "epoch"]).block_words.sum().to_dict()
    )
    assert words_per_epoch == {
        (0, 0): 100_003,
        (0, 1): 49_997,
        (2, 0): 5,
        (2, 1): 5,
        (3, 0): 20_001,
    }
    partial_epoch = slots[slots.source_number == 3]
    assert partial_epoch.block.mean() == pytest.approx(2500, rel=0.05)
    fraction = len(partial_epoch) / len(slots)
    assert partial_epoch.groupby("shard").size().std() == pytest.approx(
        (100 * fraction * (1 - fraction)) ** 0.5, rel=0.4
    )


def test_usage_blocks_and_documents_are_consistent(spark):
    mixture = run_mix_sources(spark)
    usage = mixture.usage().collect()
    blocks = mixture.blocks().collect()
    mixed_docs = mixture.documents().collect()
    word_counts = Counter(word for block in blocks for word in block.words)
    assert word_counts == Counter(
        word for row in mixed_docs for word in row.text.split()
    )
    assert Counter(
        int(word.split(":")[0]) for word in word_counts.elements()
    ) == Counter({r[0]: r.taken for r in usage})
    assert max(word_counts.values()) == 3
    assert sorted(block.shard * 50 + block.slot for block in blocks) == list(
        range(len(blocks))
    )
    assert sum(len(block.words) != 16 for block in blocks) <= 7
    assert all(
        ROWS[int(word.split(":")[0])][2] == block.source
        for block in blocks
        for word in block.words
    )

    sampled_by_source, targets = Counter(), {}
    for row in usage:
        sampled_by_source[ROWS[row.doc_id][2]] += row.taken
        targets[ROWS[row.doc_id][2]] = row.target
    assert dict(sampled_by_source) == pytest.approx(targets, abs=0.5)
    assert (targets["off"], targets[None]) == (0, pytest.approx(2 * targets["hot"]))
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in usage))


def test_mix_depends_on_seed_but_not_partitioning(spark):
    baseline = [tuple(row) for row in run_mix_sources(spark).usage().collect()]
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_rows(run_mix_sources(spark, ROWS[::-1]).usage(), baseline)
    assert set(map(tuple, run_mix_sources(spark, seed=1).usage().collect())) != set(
        baseline
    )


def test_slots_are_not_broadcast_and_text_is_shuffled_once(spark):
    assert "SortMergeJoin [source_number" in get_physical_plan(
        run_mix_sources(spark).usage()
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "hashpartitioning(cast(" not in get_physical_plan(
            run_mix_sources(spark).documents()
        )


def test_two_epoch_mix_samples_edge_case_rows_twice(spark):
    docs_df = documents(spark, make_edge_case_rows())
    mixture = mix_sources(
        docs_df, lambda sources: [1] * len(sources), share=2, max_epochs=2
    )
    sizes = [
        (row[0], len((row[1] or "").encode().split())) for row in make_edge_case_rows()
    ]
    assert_rows(
        mixture.usage().select("doc_id", "size", "taken"),
        [(doc_id, size, 2 * size) for doc_id, size in sizes],
    )
    assert_rows(
        mixture.documents(),
        [tuple(row) for row in docs_df.collect() if row.text and row.text.strip()] * 2,
    )


def test_blocks_include_words_from_every_duplicate_row(spark, either_grouping):
    rows = ROWS + [(7, "one two three", "hot")] * 2000
    mixture = mix_sources(
        documents(spark, rows), lambda sources: [1] * len(sources), block_words=16
    )
    word_counts = Counter(
        word for block in mixture.blocks().collect() for word in block.words
    )
    assert word_counts == Counter(word for _, text, _ in rows for word in text.split())


def test_text_join_spreads_heavily_duplicated_row_across_partitions(spark):
    rows = ROWS + [(None, "one two three", "hot")] * 2000
    with settings(
        spark,
        {SKEW_THRESHOLD_CONF: "1000", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        mixed_df = mix_sources(
            documents(spark, rows), lambda sources: [1] * len(sources)
        ).documents()
        result_rows = mixed_df.withColumn("task", spark_partition_id()).collect()
    assert Counter(row[:-1] for row in result_rows) == Counter(
        with_extra_values(row for row in rows if row[1])
    )
    assert max(Counter(row.task for row in result_rows).values()) < 1200


def test_handles_empty_input_and_null_text(spark):
    assert run_mix_sources(spark, []).usage().isEmpty()
    assert_rows(run_mix_sources(spark, [(1, None, "b")]).usage(), [(1, 0, 0, 0.0, 0)])


def test_default_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    rows = [
        (n, "w " * 100, source)
        for n, source in enumerate(["B", "a", "\uffff", "😀", None])
    ]
    doc_ids_by_usage = defaultdict(list)
    for row in (
        queries.source_mix(spark, {"documents": documents(spark, rows)})
        .orderBy("doc_id")
        .collect()
    ):
        doc_ids_by_usage[row.target, row.taken].append(row.doc_id)
    assert doc_ids_by_usage == {(200, 200): [0, 3], (87.5, 88): [1, 4], (175, 175): [2]}
