"""Training corpus pipeline: quality filtering, exact and near deduplication, source mixing and tokenization.

Each stage takes a session, the previous stage's output and the corpus location. All stages but the last preserve
their input columns, regardless of column names. Null text is treated as empty, other nulls pass through, long texts
are processed in full, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from rackledger.llm import exact_dedup, queries, simhash
from rackledger.llm.frames import checkpoint_to_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the corpus labels. Duplicate rows get the same result."""
    return queries.train_corpus_quality_model(spark, sf_dir).keep_good(
        docs, queries.QUALITY_THRESHOLD
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, the one with the smallest id, per connected component of SimHash near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the standard source mix, truncating partially sampled ones to the selected words.

    Duplicate rows count separately, texts with no words are dropped, and `n_chars` is recomputed from the text.
    """
    mixed = queries.build_standard_mix(docs).documents()
    if "n_chars" not in docs.columns:
        return mixed
    return mixed.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, returning token ids, their count, and id and decoded-text digests."""
    return queries.tokenize(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, checkpointing each result as Parquet in the shared directory."""
    docs = queries.read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint_to_table(stage(spark, docs, sf_dir), name)
    return docs
