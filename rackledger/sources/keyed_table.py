"""A Parquet table with upserts by key, whose cost scales with batch size rather than table size."""

import json
from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    rank,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from rackledger.operators.skew import skew_join
from rackledger.sources.storage import StoragePath, empty_table

_VERSION, _BUCKET = "table_version", "key_bucket"
_COMMIT_MARKER = "_COMMITTED"
_CHANGES, _MERGED = "changes", "merged"
_HASH_BITS = 40


class _BucketSegment(NamedTuple):
    """Metadata for a run: the directory written for one bucket by one upsert or compaction."""

    version: int
    kind: str
    bucket: int
    size: int


class KeyedTable:
    """A single-writer, merge-on-read table, hash-bucketed by the `lookup` columns, which default to the keys.

    Each bucket consists of runs (directories of changed rows), and the latest run containing a key holds its current
    rows. An upsert writes only its own rows, then commits by writing a marker that lists the table's active runs, so
    an interrupted write leaves the previous version readable. When a bucket has more than `max_runs` runs, its small
    recent runs are compacted. The base run is rewritten only when the changes reach half its size, and the bucket is
    then split if it exceeds `bucket_bytes`. Buckets unaffected by a batch are neither read nor written.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        *,
        lookup: Sequence[str] = (),
        max_runs: int = 16,
        bucket_bytes: int = 64 << 20,
    ):
        self._spark = spark
        self._folder = StoragePath(spark, path)
        self._schema = StructType.fromDDL(schema)
        self._keys = list(keys)
        self._lookup = list(lookup or keys)
        self._max_runs = max_runs
        self._bucket_bytes = bucket_bytes
        self._last_needed: dict[int, int] = {}

    def version(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        return self._committed()[0]

    def read(self) -> DataFrame:
        """Read the table's current rows."""
        runs = self._committed()[1]
        stored_df = self._stored(runs)
        return (
            self._newest(stored_df)
            if len(runs) > len({run.bucket for run in runs})
            else stored_df.drop(_VERSION)
        )

    def read_matching(self, df: DataFrame) -> DataFrame:
        """Read the current rows that match `df` on the `lookup` columns, which must never change for a key."""
        runs, lookup_df = self._committed()[1], df.select(*self._lookup).distinct()
        if len(buckets := {run.bucket for run in runs}) > 1:
            matching_buckets = {
                bucket
                for (bucket,) in df.select(self._bucket_of(buckets))
                .distinct()
                .collect()
            }
            runs = [run for run in runs if run.bucket in matching_buckets]
        return self._newest(
            skew_join(
                self._stored(runs),
                lookup_df,
                self._lookup,
                "left_semi",
                nulls_match=True,
            )
        )

    def upsert(self, df: DataFrame) -> None:
        """Upsert `df`, replacing all stored rows for each key it contains."""
        runs, version = self._committed()[1], max(self._numbers(), default=0) + 1
        new_runs = self._write(
            df.select(*self._schema.names),
            version,
            _CHANGES,
            {run.bucket for run in runs} or {1},
        )
        runs = self._compact(runs + [run for run in new_runs if run.size], version)
        (self._version_folder(version) / _COMMIT_MARKER).write_text(json.dumps(runs))
        self._remove_own_leftovers(version, {run.version for run in runs if run.size})

    def superseded(self) -> list[str]:
        """List the directories that the table no longer references, so storage retention policies can expire them."""
        latest, active_runs = self._committed()
        writes = [
            (version, kind)
            for version in self._numbers()
            if version <= latest
            for kind in (_CHANGES, _MERGED)
        ]
        written_runs = {run for write in writes for run in self._runs_in(*write)}
        return [
            self._run_folder(run).path
            for run in sorted(written_runs - set(active_runs))
        ]

    def _compact(
        self, runs: list[_BucketSegment], version: int
    ) -> list[_BucketSegment]:
        """Compact eligible runs in the buckets changed by `version`, and return the table's active runs."""
        runs_by_bucket = defaultdict(list)
        runs_to_compact = set()
        target_buckets = set()
        for run in runs:
            runs_by_bucket[run.bucket].append(run)
        for bucket, (*older_runs, latest_run) in runs_by_bucket.items():
            exceeds_max_runs = len(older_runs) >= self._max_runs
            candidates = (
                [latest_run, older_runs.pop()] if exceeds_max_runs else [latest_run]
            )
            while older_runs and older_runs[-1].size <= 2 * sum(
                run.size for run in candidates
            ):
                candidates.append(older_runs.pop())
            split_bits = (
                0
                if older_runs
                else (
                    sum(run.size for run in candidates) // self._bucket_bytes
                ).bit_length()
            )
            split_bits = min(split_bits, _HASH_BITS + 1 - bucket.bit_length())
            if latest_run.version == version and (exceeds_max_runs or split_bits):
                runs_to_compact.update(candidates)
                target_buckets.update(
                    range(bucket << split_bits, (bucket + 1) << split_bits)
                )
        if not runs_to_compact:
            return runs
        compacted_runs = self._write(
            self._newest(self._stored(runs_to_compact)),
            version,
            _MERGED,
            target_buckets,
        )
        return [run for run in runs if run not in runs_to_compact] + compacted_runs

    def _write(
        self, df: DataFrame, version: int, kind: str, buckets: Collection[int]
    ) -> list[_BucketSegment]:
        """Write `df` partitioned by bucket and return one run per bucket, with size 0 if it received no rows."""
        bucketed_df = df.withColumn(_BUCKET, self._bucket_of(buckets))
        rebalanced_df = (
            bucketed_df.hint("rebalance", _BUCKET) if len(buckets) > 1 else bucketed_df
        )
        sorted_df = rebalanced_df.sortWithinPartitions(_BUCKET, *self._lookup)
        sorted_df.write.partitionBy(_BUCKET).parquet(
            (self._version_folder(version) / f"run={kind}").path
        )
        written_runs = {run.bucket: run for run in self._runs_in(version, kind)}
        return [
            written_runs.get(bucket, _BucketSegment(version, kind, bucket, 0))
            for bucket in buckets
        ]

    def _bucket_of(self, buckets: Iterable[int]) -> Column:
        """Build the bucket ID expression. In binary, a bucket ID is a 1 followed by its rows' shared hash prefix."""
        lookup_hash = shiftrightunsigned(xxhash64(*self._lookup), 64 - _HASH_BITS) + (
            1 << _HASH_BITS
        )
        by_shift = defaultdict(list)
        for bucket in buckets:
            by_shift[_HASH_BITS + 1 - bucket.bit_length()].append(bucket)
        *shifts, default = sorted(by_shift, key=lambda shift: len(by_shift[shift]))
        prefixes = {shift: shiftright(lookup_hash, shift) for shift in by_shift}
        return coalesce(
            *[when(prefixes[s].isin(by_shift[s]), prefixes[s]) for s in shifts],
            prefixes[default],
        )

    def _remove_own_leftovers(self, version: int, active_versions: set[int]) -> None:
        """Delete unreferenced versions this instance wrote, after a grace period of `max_runs` upserts for readers."""
        self._last_needed[version] = version
        for tracked_version, last_needed in list(self._last_needed.items()):
            if tracked_version in active_versions:
                self._last_needed[tracked_version] = version
            elif version - last_needed > self._max_runs:
                self._version_folder(tracked_version).delete()
                del self._last_needed[tracked_version]

    def _committed(self) -> tuple[int, list[_BucketSegment]]:
        for version in reversed(self._numbers()):
            marker = self._version_folder(version) / _COMMIT_MARKER
            manifest = marker.read_text() if marker.exists() else ""
            # A partially written commit marker is missing its closing bracket.
            if manifest.endswith(("]]", "[]")):
                return version, [_BucketSegment(*run) for run in json.loads(manifest)]
        return 0, []

    def _numbers(self) -> list[int]:
        names = self._folder.names()
        return sorted(
            int(name.partition("=")[2])
            for name in names
            if name.startswith(f"{_VERSION}=")
        )

    def _runs_in(self, version: int, kind: str) -> list[_BucketSegment]:
        folder = self._version_folder(version) / f"run={kind}"
        names = [name for name in folder.names() if name.startswith(f"{_BUCKET}=")]
        return [
            _BucketSegment(
                version, kind, int(name.partition("=")[2]), (folder / name).size()
            )
            for name in names
        ]

    def _version_folder(self, version: int) -> StoragePath:
        return self._folder / f"{_VERSION}={version}"

    def _run_folder(self, run: _BucketSegment) -> StoragePath:
        return (
            self._version_folder(run.version)
            / f"run={run.kind}"
            / f"{_BUCKET}={run.bucket}"
        )

    def _stored(self, runs: Iterable[_BucketSegment]) -> DataFrame:
        schema = StructType(list(self._schema.fields)).add(_VERSION, "long")
        if not (paths := [self._run_folder(run).path for run in runs if run.size]):
            return empty_table(self._spark, schema)
        reader = self._spark.read.schema(schema).option("basePath", self._folder.path)
        return reader.parquet(*paths).select(*schema.names)

    def _newest(self, stored_df: DataFrame) -> DataFrame:
        version_rank = rank().over(
            Window.partitionBy(*self._keys).orderBy(desc(_VERSION))
        )
        return (
            stored_df.withColumn("_age", version_rank)
            .filter(col("_age") == 1)
            .select(*self._schema.names)
        )
