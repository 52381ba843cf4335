"""Exact substring deduplication using suffix arrays over shards of a corpus.

A *window* is a substring of the minimum passage length. A suffix array only finds duplicate windows within its own
shard, so the corpus is sharded by content. A window's *anchor* (its minimizer) is the smallest hash among its
substrings of a fixed shorter length, so equal windows have equal anchors. Consecutive windows with the same anchor form
a *chunk*, and chunks are partitioned by anchor. No duplicates are missed at shard boundaries. Anchor hashes are only
used for partitioning; matching compares the actual bytes.

An anchor that occurs once cannot be part of a duplicate, so its chunk is never shuffled. Identical chunks are
deduplicated and shuffled with a count. An anchor can still be skewed, with too much text for one shard, for example
when a common passage appears in many contexts. Its chunks are then salted across several shards, each of which finds
its local duplicates and forwards one copy of every distinct window. The forwarded windows are searched recursively with
longer anchors, until the anchors are as long as the windows themselves.
"""

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    get,
    inline,
    isnull,
    length,
    lit,
    pmod,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from rackledger.llm.documents import document_key, text_bytes
from rackledger.llm.frames import evaluate_once, map_rows, checkpoint_to_table
from rackledger.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from rackledger.operators.skew import get_shuffle_partitions, skew_join

_HASH_BASE = 0x9E3779B97F4A7C15
_POSITION_BITS = (1 << 24) - 1
_WINDOWS_AT_ONCE = 1 << 14
_REFINEMENT = 20
_ALLOCATOR_HINT_BYTES = 24 << 20
_SPANS = pa.schema(
    {"digest": pa.binary(), "start": pa.int32(), "end": pa.int32(), "data": pa.binary()}
)


def remove_repeated_passages(
    docs: DataFrame, *, min_bytes: int = 400, shard_bytes: int = 1 << 18
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` bytes that occurs more than once in the corpus.

    Returns each row's `doc_id`, the UTF-8 bytes `kept`, and the maximal `removed` spans as [`start`, `end`). All
    occurrences are removed, including overlapping ones within a document; matches never cross documents. `kept` is
    binary because a span may end mid-character. `shard_bytes` bounds task memory and does not affect the result.

    Nothing is removed from null, empty or short texts, and long texts are not truncated. Duplicate rows match each
    other and each produce an output row. Ids may be null or non-unique. Other columns are ignored. Empty input returns
    an empty DataFrame.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    texts = docs.select(document_key().alias("key"), text_bytes().alias("data"))
    spans = _find_repeated_spans(texts, min_bytes, min_bytes * 3 // 4, shard_bytes)
    with_spans = texts.join(spans, "key", "left").withColumn(
        "removed", coalesce("spans", array())
    )

    def remove_spans(data: Column) -> Column:
        starts = array_prepend("removed.end", 0)
        ends = array_append("removed.start", length(data))
        gaps = zip_with(
            starts,
            ends,
            lambda start, end: substring(data, start + 1, end - start).cast("string"),
        )
        return array_join(gaps, "").cast("binary")

    return with_spans.select(
        "key.doc_id", evaluate_once(col("data"), remove_spans).alias("kept"), "removed"
    )


def _find_repeated_spans(
    texts: DataFrame, min_bytes: int, slack: int, shard_bytes: int
) -> DataFrame:
    """Return the `spans` of `data` covered by repeated windows, grouped by `key`."""
    chunks = _extract_candidate_chunks(texts, min_bytes, slack)
    deduped = chunks.groupBy("anchor", "digest", "data").agg(count("*").alias("copies"))
    loads = (
        chunks.select("anchor", "digest", "size")
        .distinct()
        .groupBy("anchor")
        .agg(F.sum("size").alias("load"))
    )
    num_salts = ceil(col("load") / shard_bytes).alias("parts")
    skewed = checkpoint_to_table(
        loads.select("anchor", num_salts).where((col("parts") > 1) & lit(slack > 0)),
        "anchors",
    )
    salted = skew_join(deduped, skewed, "anchor").withColumn(
        "part", pmod(xxhash64("digest"), "parts")
    )
    shard_results = checkpoint_to_table(
        _search(salted, min_bytes, shard_bytes), "windows"
    )
    matches = shard_results.where(isnull("data")).drop("data")
    if not skewed.isEmpty():
        forwarded = shard_results.select(struct("digest", "start").alias("key"), "data")
        cross_shard_spans = _find_repeated_spans(
            forwarded, min_bytes, slack // _REFINEMENT, shard_bytes
        )
        shifted = [col("key.start") + col(bound) for bound in ("start", "end")]
        matches = matches.union(
            cross_shard_spans.select("key", inline("spans")).select(
                "key.digest", *shifted
            )
        )

    doc_matches = skew_join(
        chunks.select("key", "offset", "digest"), matches, "digest", "inner"
    )
    span = struct(
        *((col("offset") + col(bound)).alias(bound) for bound in ("start", "end"))
    )
    return checkpoint_to_table(
        doc_matches.groupBy("key").agg(_merge_spans(collect_set(span)).alias("spans")),
        "spans",
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans.

    Starts and ends are sorted independently, so a start greater than the previous end marks a gap.
    """

    def merge_sorted(pairs: Column) -> Column:
        first = F.filter(
            pairs,
            lambda span, i: coalesce(
                get(pairs, i - 1)["end"] < span["start"], lit(True)
            ),
        )
        last = F.filter(
            pairs,
            lambda span, i: coalesce(
                span["end"] < get(pairs, i + 1)["start"], lit(True)
            ),
        )
        return zip_spans(first["start"], last["end"])

    def zip_spans(starts: Column, ends: Column) -> Column:
        return zip_with(
            starts,
            ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    return evaluate_once(
        zip_spans(sort_array(spans["start"]), sort_array(spans["end"])), merge_sorted
    )


def _extract_candidate_chunks(
    texts: DataFrame, min_bytes: int, slack: int
) -> DataFrame:
    """Extract the chunks whose anchor occurs more than once. Anchors are `slack` bytes shorter than a window.

    Anchors are counted without their text, which is then joined back for the repeated anchors only.
    """
    texts = texts.where(length("data") >= min_bytes)
    schema = (
        "anchor array<long>, offset array<int>, size array<int>, occurrences array<int>"
    )
    chunked = checkpoint_to_table(
        map_rows(texts, ["key"], ["data"], _AnchorChunker(min_bytes, slack), schema),
        "anchors",
    )
    chunk_metadata = chunked.select(
        "key", inline(arrays_zip("anchor", "offset", "size", "occurrences"))
    )
    repeated_anchors = (
        chunk_metadata.groupBy("anchor")
        .agg(F.sum("occurrences").alias("times"))
        .where("times > 1")
    )
    candidates = skew_join(
        chunk_metadata, repeated_anchors.select("anchor"), "anchor", "left_semi"
    ).groupBy("key")
    slices = candidates.agg(
        sort_array(collect_set(struct("offset", "size", "anchor"))).alias("cuts")
    )

    def slice_chunks(data: Column) -> Column:
        return transform(
            "cuts",
            lambda x: x.withField("data", substring(data, x["offset"] + 1, x["size"])),
        )

    chunks = skew_join(texts, slices, "key", "inner").select(
        "key", inline(evaluate_once(col("data"), slice_chunks))
    )
    return checkpoint_to_table(
        chunks.withColumn("digest", unhex(sha2("data", 256))), "pieces"
    )


class _AnchorChunker:
    """Splits a text into chunks and returns their anchors, offsets, sizes and anchor occurrence counts."""

    def __init__(self, min_bytes: int, slack: int):
        self.min_bytes, self.slack = min_bytes, slack
        self.powers, self.inverses = (
            np.full(
                _WINDOWS_AT_ONCE + min_bytes,
                pow(_HASH_BASE, exponent, 1 << 64),
                np.uint64,
            ).cumprod()
            for exponent in (1, -1)
        )

    def __call__(self, data: bytes) -> tuple[np.ndarray, ...]:
        batches = [
            self._pieces(data, start)
            for start in range(0, len(data) - self.min_bytes + 1, _WINDOWS_AT_ONCE)
        ]
        anchors, *int_columns = map(np.concatenate, zip(*batches))
        return anchors.view(np.int64), *(
            column.astype(np.int32) for column in int_columns
        )

    def _pieces(self, data: bytes, start: int) -> tuple[np.ndarray, ...]:
        buffer = np.frombuffer(
            b"\0" + data[start : start + _WINDOWS_AT_ONCE + self.min_bytes - 1],
            np.uint8,
        )
        prefix_sums = (buffer * self.powers[: len(buffer)]).cumsum()
        width = self.min_bytes - self.slack
        hashes = (prefix_sums[width:] - prefix_sums[:-width]) * self.inverses[
            : len(prefix_sums) - width
        ]
        # Pack each hash's position into its low bits so the sliding minimum also yields the anchor's position.
        minima = hashes & ~np.uint64(_POSITION_BITS) | np.arange(
            len(hashes), dtype=np.uint64
        )
        covered = 1
        while step := min(covered, self.slack + 1 - covered):
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        minimizer_bounds = _run_bounds(minima)
        anchors = hashes[minima[minimizer_bounds[:-1]] & _POSITION_BITS]
        anchor_bounds = _run_bounds(anchors)
        window_bounds = minimizer_bounds[anchor_bounds]
        sizes = window_bounds[1:] - window_bounds[:-1] + self.min_bytes - 1
        return (
            anchors[anchor_bounds[:-1]],
            window_bounds[:-1] + start,
            sizes,
            anchor_bounds[1:] - anchor_bounds[:-1],
        )


def _run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the exclusive end of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return is_boundary.nonzero()[0]


def _search(pieces: DataFrame, min_bytes: int, shard_bytes: int) -> DataFrame:
    """Pack distinct chunks into shards, co-locating those with the same `anchor` and `part`, and search each shard."""

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Once it has freed one large block, the C allocator keeps smaller ones for reuse instead of unmapping them.
        np.empty(_ALLOCATOR_HINT_BYTES, np.uint8)
        shard, buffered_bytes, last_group = [], 0, None
        for batch in batches:
            for anchor, salt, data, copies in zip(
                *(column.to_pylist() for column in batch.columns)
            ):
                if buffered_bytes >= shard_bytes and (anchor, salt) != last_group:
                    yield from _search_shard(*zip(*shard), min_bytes)
                    shard, buffered_bytes = [], 0
                shard.append((data, copies, salt is not None))
                buffered_bytes = buffered_bytes + len(data)
                last_group = (anchor, salt)
        if shard:
            yield from _search_shard(*zip(*shard), min_bytes)

    keys = ["anchor", "part"]
    partitioned = pieces.select(*keys, "data", "copies").repartition(
        get_shuffle_partitions(pieces.sparkSession), *keys
    )
    return partitioned.sortWithinPartitions(*keys).mapInArrow(
        search_shards, from_arrow_schema(_SPANS)
    )


def _search_shard(
    pieces: tuple, copies: tuple, is_skewed: tuple, min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of a shard's repeated windows, then the spans and `data` to forward to the cross-shard search."""
    data = b"".join(pieces)
    sizes = np.array([len(chunk) for chunk in pieces])
    suffixes = build_suffix_array(data)
    window_id_by_pos = np.empty(len(data), np.int32)
    window_id_by_pos[suffixes] = (
        (compute_permuted_lcp(data, suffixes) < min_bytes)
        .take(suffixes)
        .cumsum(dtype=np.int32)
    )

    # Count only windows contained in a single chunk, weighted by that chunk's frequency in the corpus.
    chunk_ids = np.arange(len(pieces)).repeat(sizes - min_bytes + 1)
    starts = np.arange(len(chunk_ids)) + chunk_ids * (min_bytes - 1)
    window_ids = window_id_by_pos.take(starts)
    offsets = sizes.cumsum() - sizes
    repeat_mask = (
        np.bincount(window_ids, np.take(copies, chunk_ids)).take(window_ids) > 1
    )
    skewed_indices = np.flatnonzero(np.take(is_skewed, chunk_ids))
    forward_mask = np.zeros(len(chunk_ids), bool)
    forward_mask[
        skewed_indices[np.unique(window_ids[skewed_indices], return_index=True)[1]]
    ] = True

    for mask in (repeat_mask, forward_mask):
        bounds = _run_bounds(np.where(mask, chunk_ids, -1))
        runs = np.flatnonzero(mask[bounds[:-1]])
        chunk_idx = chunk_ids[bounds[runs]]
        start, end = (
            starts[bounds[runs]] - offsets[chunk_idx],
            starts[bounds[runs + 1] - 1] - offsets[chunk_idx] + min_bytes,
        )
        slices = [
            pieces[i][low:high] if mask is forward_mask else None
            for i, low, high in zip(chunk_idx, start, end)
        ]
        columns = [[sha256(pieces[i]).digest() for i in chunk_idx], start, end, slices]
        yield pa.record_batch(list(map(pa.array, columns, _SPANS.types)), _SPANS)
