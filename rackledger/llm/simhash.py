"""Near-duplicate detection using SimHash fingerprints and exact Hamming distance search with vantage-point trees."""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnull, lit, min_by, pmod, struct, xxhash64
from xxhash import xxh64_intdigest

from rackledger.llm.documents import document_key, filter_documents_by_key, text_bytes
from rackledger.llm.frames import map_rows, checkpoint_to_table, share
from rackledger.llm.vantage_trees import VantageForest, cluster_fingerprints
from rackledger.operators.graph import connected_components
from rackledger.operators.skew import get_shuffle_partitions, skew_join

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = (1 << 16) - 1
_SAMPLES_PER_SHARD = 256
_MAX_SAMPLE = 1 << 21
# Tree traversal cost is largely independent of the number of fingerprints, so amortize it over several batches.
_BATCHES_PER_TRAVERSAL = 32
_SHARDS_PER_BATCH = 1024


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash, setting each bit that is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than `shingle_words` words forms a
    single shingle, and a text with no words returns 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def find_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the smallest id in its connected component).

    Fingerprints are linked when their Hamming distance is at most `max_distance`. Null, empty and blank texts have
    fingerprint 0, which is linked like any other. Long texts are not truncated. Duplicate rows each produce an output
    row. `component_id` is null only if every id in the component is null. Other columns are ignored. Empty input
    returns an empty DataFrame.
    """
    members = _assign_components(docs, shingle_words, max_distance)
    component_ids = members.groupBy("component").agg(
        F.min("key.doc_id").alias("component_id")
    )
    return skew_join(members, component_ids, "component").select(
        "key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one full row per `find_near_duplicates` component, choosing the smallest id (nulls last)."""
    min_key = min_by("key", struct(isnull("key.doc_id"), "key")).alias("key")
    return filter_documents_by_key(
        docs,
        _assign_components(docs, shingle_words, max_distance)
        .groupBy("component")
        .agg(min_key),
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    def hash_text(text: bytes) -> tuple[int]:
        return (fingerprint(text, shingle_words),)

    hashed = checkpoint_to_table(
        map_rows(
            docs,
            [document_key().alias("key")],
            [text_bytes()],
            hash_text,
            "fingerprint long",
        ),
        "simhash",
    )
    components = connected_components(
        checkpoint_to_table(build_spanning_edges(hashed, max_distance), "links")
    )
    labelled = skew_join(
        hashed, components.withColumnRenamed("node", "fingerprint"), "fingerprint"
    )
    return checkpoint_to_table(
        labelled.withColumn("component", coalesce("component", "fingerprint")),
        "components",
    )


def build_spanning_edges(
    fingerprints: DataFrame, max_distance: int, *, shard_rows: int = 1 << 15
) -> DataFrame:
    """Return (`src`, `dst`) edges spanning the exact components formed by `fingerprint` pairs within `max_distance`.

    Fingerprints are deduplicated first, then routed to overlapping shards by vantage-point trees built from a sample
    (at most half the fingerprints, capped at about two million). The sample only affects load balance. Each shard holds
    about `shard_rows` fingerprints or 1/8,192 of the total, whichever is larger. It finds close pairs with its own
    local trees and emits one edge per fingerprint instead of every pair.
    """
    if not 0 <= max_distance <= 64:
        raise ValueError("max_distance must be from 0 to 64")
    spark = fingerprints.sparkSession
    deduped = fingerprints.select("fingerprint").distinct()
    stride = max(
        2, shard_rows // _SAMPLES_PER_SHARD, -(-fingerprints.count() // _MAX_SAMPLE)
    )
    sample = _fingerprints_as_uint64(
        deduped.filter(pmod(xxhash64("fingerprint"), lit(stride)) == 0).toArrow()
    )
    leaf_size = min(_SAMPLES_PER_SHARD, -(-shard_rows // 2))
    forest = share(spark, VantageForest(np.sort(sample), max_distance, leaf_size))

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while buffered_batches := list(islice(batches, _BATCHES_PER_TRAVERSAL)):
            points = _fingerprints_as_uint64(pa.Table.from_batches(buffered_batches))
            cells = forest.value.cells(points)
            while cell_batch := list(islice(cells, _SHARDS_PER_BATCH)):
                shard_ids, members = zip(*cell_batch)
                routed = points[np.concatenate(members)].view(np.int64)
                yield pa.record_batch(
                    {
                        "fingerprint": routed,
                        "shard": np.repeat(shard_ids, list(map(len, members))),
                    }
                )

    def build_shard_edges(shard: pa.Table) -> pa.Table:
        points = np.sort(_fingerprints_as_uint64(shard))
        roots = points[cluster_fingerprints(points, max_distance)]
        non_root_mask = points != roots
        return pa.table(
            {
                "src": points[non_root_mask].view(np.int64),
                "dst": roots[non_root_mask].view(np.int64),
            }
        )

    shards = deduped.mapInArrow(
        route_to_shards, "fingerprint long, shard long"
    ).repartition(get_shuffle_partitions(spark), "shard")
    return (
        shards.groupBy("shard")
        .applyInArrow(build_shard_edges, "src long, dst long")
        .distinct()
    )


def _fingerprints_as_uint64(table: pa.Table) -> np.ndarray:
    return table["fingerprint"].to_numpy().view(np.uint64)
