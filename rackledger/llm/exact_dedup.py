"""Sort-based exact deduplication, using only built-in Spark functions.

Texts are duplicates if they are identical after removing spaces, tabs and line breaks. The normalised bytes are
range-partitioned by sampled splitters, Spark's external sort makes duplicates adjacent, and each text is compared in
full with the previous one. Splitters end in an id, so a large duplicate group can be split across many tasks. The
runs at the range boundaries are then compared in full again to merge such groups.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    char_length,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lag,
    lead,
    regexp_replace,
    row_number,
    sha2,
    struct,
    substring,
    when,
)

from rackledger.llm.documents import (
    WHITESPACE_PATTERN,
    document_key,
    filter_documents_by_key,
    document_text,
)
from rackledger.llm.frames import checkpoint_to_table
from rackledger.llm.ranges import range_partition_id

# A splitter holds a text prefix of this many bytes plus a digest of the full text, so it stays small for long texts.
_SPLITTER_BYTES = 16


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return each document's `doc_id`, `keep_id`, `group_size`, `kept` and the normalised text's `text_sha256`.

    Each group keeps the document with the most code points before normalisation; ties go to the smallest id, nulls
    last. Null, empty and blank texts form one group. Texts are compared in full regardless of length. Duplicate rows
    all count, and exactly one row per group is `kept`. Other columns are ignored. Empty input returns an empty
    DataFrame.
    """
    return _build_duplicate_groups(docs).select(
        "key.doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as `kept`, with all columns unchanged."""
    return filter_documents_by_key(docs, _build_duplicate_groups(docs).filter("kept"))


def _build_duplicate_groups(docs: DataFrame) -> DataFrame:
    runs = checkpoint_to_table(_assign_sorted_runs(docs), "runs")
    boundary_runs = (
        runs.filter(isnotnull("content"))
        .select("range", "run", "content", "best", "run_size")
        .distinct()
    )
    window = Window.partitionBy("content")
    group_aggs = [
        F.min("best").over(window).alias("group_best"),
        F.sum("run_size").over(window).alias("group_size"),
    ]
    # Safe to broadcast: at most two rows per range.
    merged_runs = broadcast(boundary_runs.select("range", "run", *group_aggs))
    best = coalesce("group_best", "best")
    return runs.join(merged_runs, ["range", "run"], "left").select(
        "key",
        best["doc_id"].alias("keep_id"),
        coalesce("group_size", "run_size").alias("group_size"),
        ((best["range"] == col("range")) & (best["place"] == col("place"))).alias(
            "kept"
        ),
        "text_sha256",
    )


def _normalise_documents(docs: DataFrame) -> DataFrame:
    return docs.select(
        document_key().alias("key"),
        (-char_length(document_text())).alias("shortness"),
        regexp_replace(document_text(), WHITESPACE_PATTERN, "")
        .cast("binary")
        .alias("content"),
    ).withColumns(
        {
            "head": substring("content", 1, _SPLITTER_BYTES),
            "text_sha256": sha2("content", 256),
        }
    )


def _assign_sorted_runs(docs: DataFrame) -> DataFrame:
    """Assign each row to a `run` of equal texts in its `range`. Only a range's first and last rows keep `content`."""
    range_id = range_partition_id(
        docs, struct("head", "text_sha256", "key"), _normalise_documents
    )
    with_range = _normalise_documents(docs).withColumn("range", range_id)
    content_window = Window.partitionBy("range").orderBy(
        "head", "text_sha256", "content", "key"
    )
    prev_content = lag("content").over(content_window)
    is_last = lead("head").over(content_window).isNull()
    flagged = with_range.withColumns(
        {
            "place": row_number().over(content_window),
            "opens_run": ~col("content").eqNullSafe(prev_content),
            "content": when(prev_content.isNull() | is_last, col("content")),
        }
    )
    with_run = flagged.withColumn(
        "run", count_if("opens_run").over(Window.partitionBy("range").orderBy("place"))
    )
    run_window = Window.partitionBy("range", "run")
    aggs = [
        F.min(_dedup_priority()).over(run_window).alias("best"),
        count("*").over(run_window).alias("run_size"),
    ]
    return with_run.select(
        "key", "text_sha256", "range", "place", "run", "content", *aggs
    )


def _dedup_priority() -> Column:
    return struct(
        "shortness",
        isnull("key.doc_id").alias("nameless"),
        "key.doc_id",
        "range",
        "place",
    )
