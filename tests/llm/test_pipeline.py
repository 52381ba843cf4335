"""Tests for the pipeline stages on a small synthetic corpus with low-quality and duplicate documents."""

from collections import Counter

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from rackledger.llm.bpe import BytePairCodec
from rackledger.llm.frames import checkpoint_to_table
from tests.llm.support import documents, make_edge_case_rows, generate_text
from tests.support import frame

pytestmark = pytest.mark.side_by_side

CLEAN_ROWS = [
    (doc_id, generate_text(doc_id, 150), f"source{doc_id % 4}")
    for doc_id in range(10, 160)
] + [(160, generate_text(0, 3000), "")]
LOW_QUALITY_ROWS = [
    (doc_id, "!! ".join(generate_text(doc_id, 80).upper().split()), "source0")
    for doc_id in range(200, 280)
]
DUPLICATE_ROWS = [
    (300, CLEAN_ROWS[0][1].replace(" ", ""), "source1"),
    (301, CLEAN_ROWS[-1][1] + " more", "source1"),
]


def small_corpus(spark):
    labels = [(row[0], 1) for row in CLEAN_ROWS[:120]] + [
        (row[0], 0) for row in LOW_QUALITY_ROWS[:60]
    ]
    docs_df = documents(
        spark, CLEAN_ROWS + LOW_QUALITY_ROWS + DUPLICATE_ROWS + make_edge_case_rows()
    ).withColumn("n_chars", length("text").cast("long"))
    return {
        "documents": docs_df,
        "labels": frame(spark, "doc_id bigint, quality int", labels),
    }


def test_each_stage_processes_previous_stage_output(spark):
    corpus = small_corpus(spark)
    docs_df, stage_outputs = corpus["documents"], []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == corpus["documents"].dtypes
        docs_df = checkpoint_to_table(stage(spark, docs_df, corpus), name)
        stage_outputs.append(docs_df.collect())
    filtered, exact_deduped, near_deduped, _, _ = (
        Counter(row.doc_id for row in rows) for rows in stage_outputs
    )
    assert not filtered.keys() & {row[0] for row in LOW_QUALITY_ROWS}
    assert (
        filtered[300],
        exact_deduped[300],
        filtered[-5],
        exact_deduped[-5],
        exact_deduped[301],
        near_deduped[301],
    ) == (1, 0, 2, 1, 1, 0)
    assert near_deduped.keys() >= {row[0] for row in CLEAN_ROWS}

    words_before_mix, words_after_mix = (
        sum(len((row.text or "").encode().split()) for row in rows)
        for rows in stage_outputs[2:4]
    )
    assert words_after_mix == pytest.approx(1.5 * words_before_mix, abs=5)
    assert all(row.n_chars == len(row.text) for row in stage_outputs[3])
    codec = BytePairCodec()
    expected_tokens = Counter(
        (row.doc_id, *codec.encode(row.text).tolist()) for row in stage_outputs[3]
    )
    assert (
        Counter((row.doc_id, *row.token_ids) for row in stage_outputs[4])
        == expected_tokens
    )


@pytest.mark.parametrize(
    ("stage", "ids"),
    [
        (corpus_pipeline.drop_exact_copies, [-3, -4, -5, -6, -6, None, 2**62]),
        (corpus_pipeline.drop_near_copies, [-3, -4, -5, -6, -6, None, 2**62]),
        (corpus_pipeline.encode_tokens, [row[0] for row in make_edge_case_rows()]),
    ],
    ids=["exact copies", "near copies", "tokens"],
)
def test_stage_handles_uncleaned_edge_case_rows(spark, stage, ids):
    result_df = stage(
        spark, documents(spark, make_edge_case_rows()), small_corpus(spark)
    )
    assert Counter(row.doc_id for row in result_df.collect()) == Counter(ids)


def test_mixing_edge_case_rows_excludes_blank_documents(spark):
    mixed_docs = corpus_pipeline.mix_to_weights(
        spark, documents(spark, make_edge_case_rows()), small_corpus(spark)
    ).collect()
    word_counts = [len(row.text.encode().split()) for row in mixed_docs]
    assert min(word_counts) > 0
    assert sum(word_counts) == pytest.approx(
        1.5
        * sum(len((row[1] or "").encode().split()) for row in make_edge_case_rows()),
        abs=3,
    )


def test_empty_corpus_produces_empty_output(spark):
    corpus = small_corpus(spark)
    assert corpus_pipeline.run(
        spark, corpus | {"documents": corpus["documents"].limit(0)}
    ).isEmpty()
