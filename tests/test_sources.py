"""Test schema validation on read, sinks and table storage."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import (
    assert_true,
    col,
    count,
    count_distinct,
    lit,
    md5,
    spark_partition_id,
)

from rackledger.sources import sinks, storage
from rackledger.sources.keyed_table import KeyedTable
from rackledger.sources.ledger import WriteAheadLog, AppendOnlyTable
from rackledger.sources.tables import SchemaError, read_table
from tests.support import assert_rows, frame, source_table

MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


def inject_write_failure(df):
    """Return a DataFrame that fails when evaluated inside the write job."""
    return df.repartition(2).filter(
        assert_true(spark_partition_id() < 0, "stopped").isNull()
    )


@pytest.fixture
def companies(spark):
    return source_table(spark, "companies", [{"sys_id": "c1", "company_name": "Alpha"}])


def test_schema_error_reports_missing_columns_and_type_mismatches(
    spark, companies, tmp_path
):
    companies.drop("company_code").withColumn("sys_id", lit(1)).write.parquet(
        str(tmp_path / "companies.parquet")
    )
    with pytest.raises(
        SchemaError,
        match=r"companies\.sys_id is int, not string; companies\.company_code is missing",
    ):
        read_table(spark, str(tmp_path), "companies")


def test_extra_columns_are_accepted_and_optionally_preserved(spark, companies):
    source = {"companies": companies.select(lit(1).alias("extra"), "*")}
    assert read_table(spark, source, "companies").columns == companies.columns
    assert read_table(spark, source, "companies", keep_extra=True).columns == [
        "extra",
        *companies.columns,
    ]


def test_catalog_tables_can_be_overwritten_and_read(spark, companies):
    sinks.replace_snapshot(companies.union(companies), "catalog:default.companies")
    sinks.replace_snapshot(companies, "catalog:default.companies")
    assert_rows(
        read_table(spark, "catalog:default", "companies"), [("c1", "Alpha", None, None)]
    )


def test_snapshot_overwrite_is_atomic_and_preserves_unrelated_files(spark, tmp_path):
    target = str(tmp_path)
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("keep")
    sinks.replace_snapshot(spark.range(5), target)
    assert_rows(sinks.replace_snapshot(spark.range(2), target), [(0,), (1,)])
    with pytest.raises(Exception, match="stopped"):
        sinks.replace_snapshot(inject_write_failure(spark.range(9)), target)
    assert_rows(sinks.read_snapshot(spark, target), [(0,), (1,)])
    sinks.replace_snapshot(spark.range(0), target)
    assert_rows(sinks.read_snapshot(spark, target), [])
    assert unrelated_file.read_text() == "keep"


def test_overwrites_only_partitions_present_in_input(spark, tmp_path):
    schema, target = "day date, n int", str(tmp_path)
    sinks.replace_partitions(
        frame(spark, schema, [(MONDAY, 1), (TUESDAY, 2)]), target, "day"
    )
    sinks.replace_partitions(frame(spark, schema, [(TUESDAY, 3)]), target, "day")
    assert_rows(
        sinks.read_partitions(spark, target, schema), [(MONDAY, 1), (TUESDAY, 3)]
    )


def test_append_only_table_deduplicates_records(spark, tmp_path):
    schema = "id int, day date"
    table = AppendOnlyTable(spark, str(tmp_path / "ledger"), schema, "id", "day")
    table.append_new(frame(spark, schema, [(1, MONDAY), (1, MONDAY), (2, None)]))
    affected_days = table.append_new(frame(spark, schema, [(2, None), (3, TUESDAY)]))
    assert_rows(table.read(), [(1, MONDAY), (2, None), (3, TUESDAY)])
    assert_rows(table.read(affected_days), [(2, None), (3, TUESDAY)])


def test_write_ahead_log_replays_records_from_interrupted_merge(spark, tmp_path):
    schema = "id int, day date"
    wal = WriteAheadLog(spark, str(tmp_path), schema, "id", "day")
    wal.admit(frame(spark, schema, [(1, MONDAY)]), version=0)
    assert_rows(
        wal.admit(frame(spark, schema, [(2, TUESDAY)]), version=0),
        [(1, MONDAY), (2, TUESDAY)],
    )
    assert_rows(
        wal.admit(frame(spark, schema, [(1, MONDAY), (3, MONDAY)]), version=1),
        [(3, MONDAY)],
    )


def test_keyed_table_replaces_all_rows_per_key_and_ignores_failed_upsert(
    spark, tmp_path
):
    schema = "k string, v int"
    table = KeyedTable(spark, str(tmp_path), schema, ["k"])
    table.upsert(frame(spark, schema, [("a", 1), ("a", 2), (None, 3), ("b", 4)]))
    with pytest.raises(Exception, match="stopped"):
        table.upsert(inject_write_failure(frame(spark, schema, [("b", 0)])))
    assert table.version() == 1
    table.upsert(frame(spark, schema, [("a", 5), (None, 6)]))
    assert_rows(table.read(), [("a", 5), (None, 6), ("b", 4)])
    assert_rows(
        table.read_matching(frame(spark, "k string", [(None,), ("c",)])), [(None, 6)]
    )


def test_compaction_preserves_rows_and_deletes_only_files_from_same_writer(
    spark, tmp_path
):
    schema = "k int, v int"
    KeyedTable(spark, str(tmp_path), schema, ["k"]).upsert(
        frame(spark, schema, [(9, 9)])
    )
    table = KeyedTable(spark, str(tmp_path), schema, ["k"], max_runs=1)
    for value in range(4):
        table.upsert(frame(spark, schema, [(value % 2, value)]))
    assert_rows(table.read(), [(9, 9), (0, 2), (1, 3)])
    assert sorted(folder.name for folder in tmp_path.iterdir()) == [
        f"table_version={version}" for version in (1, 4, 5)
    ]
    stale_paths = [
        Path(folder).parent.relative_to(tmp_path).as_posix()
        for folder in table.superseded()
    ]
    expected_runs = [(1, "changes"), (4, "changes"), (4, "merged"), (5, "changes")]
    assert stale_paths == [
        f"table_version={version}/run={run_type}" for version, run_type in expected_runs
    ]


def test_small_upserts_do_not_read_or_rewrite_other_buckets_or_base_files(
    spark, tmp_path
):
    def list_files():
        return {
            file.as_uri().replace("%3D", "=") for file in tmp_path.rglob("*.parquet")
        }

    def get_buckets(paths):
        return {Path(path).parent.name for path in paths}

    table = KeyedTable(
        spark,
        str(tmp_path),
        "k bigint, v string",
        ["k"],
        max_runs=3,
        bucket_bytes=200_000,
    )
    base_df = spark.range(30_000).select(
        col("id").alias("k"), md5(col("id").cast("string")).alias("v")
    )
    table.upsert(base_df)
    base_files = set(table.read().inputFiles())
    initial_files = list_files()
    assert len(get_buckets(base_files)) == 8
    for value in "abcde":
        batch_df = frame(spark, "k bigint, v string", [(7, value)])
        table.upsert(batch_df)
    matched_df = table.read_matching(batch_df)
    assert_rows(matched_df, [(7, "e")])
    assert (
        len(
            get_buckets(matched_df.inputFiles())
            | get_buckets(list_files() - initial_files)
        )
        == 1
    )
    assert len(matched_df.inputFiles()) <= 3
    assert base_files < set(table.read().inputFiles())

    table.upsert(base_df.withColumn("k", col("k") + 20_000))
    assert len(get_buckets(table.read().inputFiles())) == 16
    assert_rows(table.read().agg(count("*"), count_distinct("k")), [(50_000, 50_000)])
    assert_rows(table.read_matching(batch_df), [(7, "e")])


def test_truncated_commit_marker_is_ignored(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "k int", ["k"])
    for rows in ([], [(1,)], [(2,)]):
        table.upsert(frame(spark, "k int", rows))
    marker = storage.StoragePath(
        spark, str(tmp_path / "table_version=3" / "_COMMITTED")
    )
    marker.write_text(marker.read_text()[:-1])
    assert (table.version(), table.read().collect()) == (2, [(1,)])


def test_scratch_paths_are_under_shared_dir(spark):
    assert storage.new_scratch_path(spark, "test").startswith(
        storage.get_shared_dir(spark)
    )


def test_missing_shared_dir_raises_on_cluster():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=storage.CHECKPOINT_DIR_CONF):
        storage.get_shared_dir(mock_spark)
