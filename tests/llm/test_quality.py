"""Tests for the quality classifier on held-out documents. The low-quality examples defined here are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from rackledger.llm import queries
from rackledger.llm.quality import (
    QualitySettings,
    extract_hashed_features,
    train_quality_model,
)
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_extra_values,
)
from tests.support import assert_rows, get_data_dir, frame, get_physical_plan, settings

pytestmark = pytest.mark.side_by_side

LABELS_SCHEMA = "doc_id bigint, quality int"


def make_document_text(doc_id):
    words = generate_text(doc_id, 60).split()
    low_quality_variants = {
        0: "!! ".join(words).upper(),
        1: " ".join(words[:1] * 30 + words[1:2] * 30),
    }
    return low_quality_variants.get(doc_id % 6, " ".join(words))


ROWS = [(doc_id, make_document_text(doc_id), "a") for doc_id in range(600)]
LABEL_ROWS = [(doc_id, int(doc_id % 6 > 1)) for doc_id in range(480)]


def test_averaged_model_keeps_exactly_the_high_quality_held_out_documents(spark):
    multi_learner_settings = QualitySettings(examples_per_learner=150, max_examples=450)
    model = train_quality_model(
        documents(spark, ROWS),
        frame(spark, LABELS_SCHEMA, LABEL_ROWS),
        multi_learner_settings,
    )
    filtered_df = model.keep_good(documents(spark, ROWS[480:]), 0.3)
    assert_rows(
        filtered_df, with_extra_values(row for row in ROWS[480:] if row[0] % 6 > 1)
    )
    assert "hashpartitioning" not in get_physical_plan(filtered_df)

    invalid_labels = [(480, None), (None, 0), (481, 0), (481, 1), (482, 7)]
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        labels_df = frame(
            spark, LABELS_SCHEMA, LABEL_ROWS[::-1] + LABEL_ROWS[:9] + invalid_labels
        )
        retrained_model = train_quality_model(
            documents(spark, ROWS[::-1] + ROWS[:9]), labels_df, multi_learner_settings
        )
    assert (retrained_model.weights == model.weights).all()


def test_edge_case_scores_match_sigmoid_of_full_text_dot_product(spark):
    rows = make_edge_case_rows() + [
        (-9, make_edge_case_rows()[3][1] + " !!" * 3000, "b")
    ]
    labels_df = frame(spark, LABELS_SCHEMA, LABEL_ROWS + [(-1, 0), (-4, 1), (-6, 1)])
    model = train_quality_model(documents(spark, ROWS + rows), labels_df)
    scored_rows = model.score(documents(spark, rows)).collect()
    assert len(scored_rows) == len(rows)
    for row in scored_rows:
        indices, values = extract_hashed_features(
            (row.text or "").encode(), model.settings
        )
        assert row.score == pytest.approx(
            1 / (1 + np.exp(-model.weights[indices] @ values))
        )
    scores_by_id = {row.doc_id: row.score for row in scored_rows}
    assert scores_by_id[-9] < scores_by_id[-4]
    assert model.score(documents(spark, [])).isEmpty()


def test_score_is_one_half_with_empty_training_set(spark):
    model = train_quality_model(documents(spark, []), frame(spark, LABELS_SCHEMA, []))
    assert_rows(model.score(documents(spark, ROWS[:1])).select("score"), [(0.5,)])


def test_predicts_held_out_labels_without_leakage(spark):
    corpus = {
        table: queries.read_corpus(spark, get_data_dir("sf0.01"), table)
        for table in ("documents", "labels")
    }
    scores = queries.quality_scores(spark, corpus).toPandas().set_index("doc_id")
    labels = corpus["labels"].toPandas().join(scores, "doc_id")
    held_out = labels[labels.held_out]
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.9

    flipped_label = when(
        col("doc_id").isin(held_out.doc_id.tolist()), 1 - col("quality")
    ).otherwise(col("quality"))
    rescored_df = queries.quality_scores(
        spark,
        corpus | {"labels": corpus["labels"].withColumn("quality", flipped_label)},
    )
    assert_rows(rescored_df.select("doc_id", "score"), scores.score.items())
