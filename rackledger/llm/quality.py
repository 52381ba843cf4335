"""A quality classifier: logistic regression on hashed word n-grams, trained by FTRL-Proximal (McMahan et al., 2013)."""

import re
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    isnotnull,
    lit,
    pmod,
    xxhash64,
)

from rackledger.llm.documents import text_bytes
from rackledger.llm.feistel import splitmix64_hash
from rackledger.llm.frames import share

# Punctuation runs are separate tokens and case is preserved, because both are strong quality signals.
_WORD_PATTERN = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[^0-9A-Za-z\x80-\xff\s]+")
_REPEAT_DISTANCES = (1, 2)
# Weights are quantized to this step so that their sum does not depend on task completion order.
_WEIGHT_STEP = 2.0**-24


@dataclass(frozen=True)
class QualitySettings:
    """Feature extraction and training hyperparameters.

    Training samples at most `max_examples` labelled documents by id hash and partitions them across learners, with
    about `examples_per_learner` each. `alpha`, `beta`, `l1` and `l2` are the FTRL-Proximal hyperparameters.
    """

    hash_bits: int = 20
    ngram_words: int = 2
    max_examples: int = 32_768
    examples_per_learner: int = 2_048
    epochs: int = 4
    alpha: float = 4.0
    beta: float = 1.0
    l1: float = 0.1
    l2: float = 0.05


def extract_hashed_features(
    text: bytes, settings: QualitySettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return sparse feature indices and values: the square root of each n-gram's relative frequency, then a bias term.

    Short n-grams that begin and end with the same word also count towards one shared feature per length. Otherwise
    word repetition would have to be learned separately for every word.
    """
    tokens = np.fromiter(map(crc32, _WORD_PATTERN.findall(text)), np.uint64)
    ngrams = [splitmix64_hash(tokens)]
    for offset in range(1, settings.ngram_words):
        ngrams.append(splitmix64_hash(ngrams[-1][:-1] + tokens[offset:]))
    for offset in _REPEAT_DISTANCES:
        ngrams.append(
            splitmix64_hash(
                np.full(
                    np.count_nonzero(tokens[offset:] == tokens[:-offset]),
                    offset,
                    np.uint64,
                )
            )
        )
    hashed = (np.concatenate(ngrams) >> (64 - settings.hash_bits)).astype(np.int32)
    indices, counts = np.unique(hashed, return_counts=True)
    return np.append(indices, 1 << settings.hash_bits), np.append(
        np.sqrt(counts / max(len(hashed), 1)), 0.25
    )


@dataclass(frozen=True)
class QualityModel:
    """A linear model with one weight per hashed feature: 8 MB with default settings, regardless of corpus size."""

    weights: np.ndarray
    settings: QualitySettings

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a `score` column in [0, 1], computed only from each row's full text. Does not shuffle.

        Null and empty texts are scored on the bias term alone. Duplicate rows and null ids are scored normally. An
        existing `score` is replaced and other columns are preserved. Empty input returns an empty DataFrame.
        """
        return docs.withColumn("score", self._score_column(docs))

    def keep_good(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Filter to rows that score at least `threshold`, leaving all columns unchanged."""
        return docs.filter(self._score_column(docs) >= threshold)

    def _score_column(self, docs: DataFrame) -> Column:
        weights = share(docs.sparkSession, self.weights)
        settings = self.settings

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            features = (
                extract_hashed_features(text.as_py(), settings) for text in texts
            )
            return pa.array(
                _logistic(
                    np.array(
                        [
                            (weights.value[idx] * values).sum()
                            for idx, values in features
                        ]
                    )
                )
            )

        return quality_score(text_bytes())


def train_quality_model(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Train a model on the documents whose `doc_id` has a binary `quality` label (0 or 1) in `labels`.

    Learners train in parallel and their weights are averaged. The result does not depend on partitioning. Null labels,
    null ids and conflicting labels are dropped, and duplicate ids yield a single example. With no training examples,
    every text scores 0.5.
    """
    labels_by_doc = labels.filter(
        isnotnull("doc_id") & col("quality").isin(0, 1)
    ).groupBy("doc_id")
    consistent_labels = labels_by_doc.agg(avg("quality").alias("label")).filter(
        col("label").isin(0, 1)
    )
    sampled_labels = consistent_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        settings.max_examples
    )
    num_learners = max(1, -(-sampled_labels.count() // settings.examples_per_learner))
    examples = docs.select("doc_id", text_bytes().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    partitioned = examples.withColumn(
        "learner", pmod(F.hash("doc_id"), lit(num_learners))
    ).repartition(num_learners, "learner")
    deduped = partitioned.groupBy("learner", "doc_id", "label").agg(
        F.max("text").alias("text")
    )
    trained = deduped.groupBy("learner").applyInArrow(
        lambda table: _train_learner(table, settings), "feature long, weight double"
    )
    weight_sums = (
        trained.groupBy("feature").agg(F.sum("weight").alias("weight")).toArrow()
    )
    weights = np.zeros((1 << settings.hash_bits) + 1)
    weights[weight_sums["feature"].to_numpy()] = (
        weight_sums["weight"].to_numpy() / num_learners
    )
    return QualityModel(weights, settings)


def _train_learner(examples: pa.Table, settings: QualitySettings) -> pa.Table:
    """Train one online learner, updating after every example, and return its non-zero weights."""
    examples = examples.sort_by("doc_id")
    features = [
        extract_hashed_features(text.as_py(), settings) for text in examples["text"]
    ]
    labels = examples["label"].to_numpy()
    # Per-feature FTRL accumulators: z is the sum of adjusted gradients, sqrt_n the root of the sum of squared gradients.
    z, sqrt_n = np.zeros((2, (1 << settings.hash_bits) + 1))

    def compute_weights(z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        return (z.clip(-settings.l1, settings.l1) - z) / (
            (settings.beta + sqrt_n) / settings.alpha + settings.l2
        )

    for epoch in range(settings.epochs):
        for i in np.random.default_rng(epoch).permutation(len(labels)):
            indices, values = features[i]
            old_z, old_sqrt_n = z[indices], sqrt_n[indices]
            weights = compute_weights(old_z, old_sqrt_n)
            gradient = (_logistic((weights * values).sum()) - labels[i]) * values
            sqrt_n[indices] = new_sqrt_n = np.sqrt(old_sqrt_n**2 + gradient**2)
            z[indices] = (
                old_z + gradient - (new_sqrt_n - old_sqrt_n) / settings.alpha * weights
            )
    weights = np.round(compute_weights(z, sqrt_n) / _WEIGHT_STEP) * _WEIGHT_STEP
    nonzero_indices = np.flatnonzero(weights)
    return pa.table({"feature": nonzero_indices, "weight": weights[nonzero_indices]})


def _logistic(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
