"""Tests for the relational, cleaning and reshaping operators."""

from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import asc, lit

from rackledger.operators import cleaning, relational, reshape
from rackledger.plans import steps
from tests.support import assert_rows, frame

pytestmark = pytest.mark.side_by_side


def test_keep_first_per_group_groups_null_keys_and_is_idempotent(spark):
    df = frame(
        spark,
        "k string, v int",
        [("a", 2), ("a", 1), ("a", 1), (None, 5), (None, None), ("", 3)],
    )
    deduplicated_df = relational.keep_first_per_group(df, ["k"], [asc("v")])
    assert_rows(deduplicated_df, [("a", 1), (None, None), ("", 3)])
    assert_rows(
        relational.keep_first_per_group(deduplicated_df, ["k"], [asc("v")]),
        map(tuple, deduplicated_df.collect()),
    )


def test_lookup_join_fans_out_and_lookup_enrich_preserves_row_count(spark):
    df = frame(spark, "name string", [("A ",), ("b",), (None,)])
    lookup_df = frame(spark, "name string, size int", [("a", 1), ("A", 2), (None, 9)])
    join_keys = ("name", "name")
    unmatched = [("b", None), (None, None)]
    assert_rows(
        relational.lookup_join(df, lookup_df, join_keys, ["size"]),
        [("A ", 1), ("A ", 2), *unmatched],
    )
    assert_rows(
        relational.lookup_enrich(df, lookup_df, join_keys, ["size"], [asc("size")]),
        [("A ", 1), *unmatched],
    )
    case_sensitive_df = relational.lookup_enrich(
        df, lookup_df, join_keys, ["size"], [asc("size")], fold_case=False
    )
    assert_rows(case_sensitive_df, [("A ", 2), *unmatched])


def test_append_columns_rejects_case_insensitive_name_collision(spark):
    with pytest.raises(ValueError, match="client"):
        relational.append_columns(frame(spark, "Client string", []), {"client": lit(1)})


def test_deduplicate_with_counts_keeps_min_original_value_per_column(spark):
    df = frame(
        spark,
        "a string, b string, n int",
        [("x", "Y", 1), ("X ", "y", 1), ("x", "y", 2), (None, "", 1)],
    )
    assert_rows(
        relational.deduplicate_with_counts(df, df.columns),
        [("X ", "Y", 1, 2), ("x", "y", 2, 1), (None, "", 1, 1)],
    )


def test_group_totals_distinguish_composite_keys_by_null_position(spark):
    rows = [("x", None, 1), ("x", None, 2), (None, "x", 4), (None, None, None)]
    df = frame(spark, "a string, b string, n int", rows)
    totals_df = relational.add_group_totals(df, ["a", "b"], {"total": "n"})
    assert_rows(totals_df.select("n", "total"), [(1, 3), (2, 3), (4, 4), (None, None)])


def test_share_is_null_when_total_is_zero(spark):
    assert_rows(
        relational.add_share_of_total(
            frame(spark, "n int", [(1,), (-1,)]), "share", "n"
        ),
        [(1, None), (-1, None)],
    )


def test_mb_to_gb_conversion_depends_on_input_type(spark):
    df = frame(spark, "a_mb int, b_mb double, c_mb string", [(1536, 1536.0, "1536")])
    assert cleaning.convert_mb_to_gb(df, df.columns).first().asDict() == {
        "a_gb": 1,
        "b_gb": 1.5,
        "c_gb": 1,
    }


def test_strict_cleaning_reports_invalid_values_and_accepts_nulls(spark):
    valid_df = frame(spark, "host string, n string", [("a.b", " 4"), (None, None)])
    invalid_df = frame(spark, "host string, n string", [("bare", "4.5")])
    shortened_df = cleaning.shorten_host_names(valid_df, ["host"], strict=True)
    cleaned_df = cleaning.coerce_measures(shortened_df, {"n": "int"}, strict=True)
    assert_rows(cleaned_df, [("A", 4), (None, None)])
    with pytest.raises(SparkRuntimeException, match="cannot parse host: 'bare'"):
        cleaning.shorten_host_names(invalid_df, ["host"], strict=True).collect()
    with pytest.raises(SparkRuntimeException, match=r"cannot parse n: '4\.5'"):
        cleaning.coerce_measures(invalid_df, {"n": "int"}, strict=True).collect()


def test_import_date_defaults_to_same_current_timestamp_for_all_rows(spark):
    ((import_time,),) = (
        cleaning.add_import_date(spark.range(1000))
        .select("import_date")
        .distinct()
        .collect()
    )
    assert abs(import_time - datetime.now()).days < 1


def test_number_slots_follows_sort_order_with_nulls_first(spark, either_grouping):
    values = [None, None, "a", "a", "a", "b", *[f"c{n:02}" for n in range(30)]]
    df = frame(
        spark,
        "k string, v string",
        [(key, value) for key in ("x", None) for value in reversed(values)],
    )
    expected = [
        (key, value, slot)
        for key in ("x", None)
        for slot, value in enumerate(values, start=1)
    ]
    assert_rows(reshape.number_slots(df, ["k"], ["v"]), expected)


def test_number_slots_assigns_consecutive_slots_to_duplicates_in_skewed_group(
    spark, hot_groups_split
):
    duplicates_df = spark.range(25_001).select(
        lit("host").alias("k"), lit("same").alias("v")
    )
    numbered_df = reshape.number_slots(duplicates_df, ["k"], ["v"])
    assert sorted(row.slot for row in numbered_df.collect()) == list(range(1, 25_002))


def test_pivot_and_unpivot_produce_same_cells(spark):
    numbered_df = frame(
        spark,
        "k string, slot int, a string, b string",
        [("x", 1, "p", None), ("x", 2, "q", "r")],
    )
    value_columns = {"left": "a", "right": "b"}
    wide_df = reshape.pivot_max(numbered_df, ["k"], "slot", value_columns, [1, 2])
    assert wide_df.columns == ["k", "left_1", "right_1", "left_2", "right_2"]
    long_df = reshape.unpivot_slots(numbered_df, ["k"], value_columns)
    assert (
        dict(long_df.select("cell_name", "cell_value").collect())
        == wide_df.drop("k").first().asDict()
    )


def test_adapter_status_pivot_includes_every_slot_on_messy_data(spark, messy_folder):
    wide_df = steps.pivot_max(spark, messy_folder)
    expected = {}
    for adapter in steps.number_slots(spark, messy_folder).collect():
        statuses = expected.setdefault(
            adapter.host_key, [None] * (len(wide_df.columns) - 1)
        )
        statuses[adapter.slot - 1] = adapter.adapter_status
    assert_rows(wide_df, [(host, *statuses) for host, statuses in expected.items()])
