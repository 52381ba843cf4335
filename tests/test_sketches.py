"""Test sketch-based estimates against exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import explode, lit, sequence

from rackledger.estate.entities_sql import HOSTS, READINGS
from rackledger.plans import sketches
from rackledger.plans.reports_sql import CLUSTER_VM_COUNTS
from tests.support import assert_rows, at, estate, run_sql, source_table


@pytest.fixture(params=["sample_folder", "messy_folder", "empty_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_within_tolerance(estimates, exact, slack):
    assert estimates.keys() == exact.keys()
    for key, (count, *approx_counts) in estimates.items():
        assert count == exact[key][0]
        for estimate, expected in zip(approx_counts, exact[key][1:], strict=True):
            assert abs(estimate - expected) <= (
                max(0.05 * expected, slack) if expected else 0
            )


def test_vm_counts(spark, folder):
    columns = "os_total, nb_vm, os_windows, os_linux, os_others"
    sql = f"""
    SELECT false, cluster_key, {columns} FROM ({CLUSTER_VM_COUNTS})
    UNION ALL
    SELECT true, NULL, coalesce(max(COLUMNS(*)), 0) FROM (
        WITH vm_info AS (SELECT * REPLACE ('all' AS cluster_name) FROM main.vm_info)
        SELECT {columns} FROM ({CLUSTER_VM_COUNTS})
    )"""
    exact = {row[:2]: row[2:] for row in run_sql(sql, folder).fetchall()}
    assert_within_tolerance(
        {
            row[:2]: row[2:]
            for row in sketches.approx_vm_counts(spark, folder).collect()
        },
        exact,
        slack=1,
    )


def test_vm_counts_are_accurate_at_high_cardinality(spark):
    seed_df = source_table(spark, "vm_info", [{"os": "Windows"}])
    vms_df = seed_df.withColumn(
        "vm_name", explode(sequence(lit(1), lit(200_000)).cast("array<string>"))
    )
    for row in sketches.approx_vm_counts(spark, {"vm_info": vms_df}).collect():
        assert (row.os_windows, row.os_linux) == (pytest.approx(200_000, rel=0.05), 0)


def test_cpu_percentiles(spark, folder):
    sql = f"""
    WITH {HOSTS}, {READINGS}
    SELECT grouping(host_cluster) = 1, host_cluster, list(cpu_pct ORDER BY cpu_pct)
    FROM hosts JOIN readings ON resource_name = host WHERE cpu_pct BETWEEN 0 AND 100
    GROUP BY ROLLUP (host_cluster)"""
    exact = {row[:2]: row[2] or [] for row in run_sql(sql, folder).fetchall()}
    estimates = sketches.approx_cluster_cpu_percentiles(spark, folder).collect()
    assert {row[:2]: row.readings for row in estimates} == {
        key: len(loads) for key, loads in exact.items()
    }
    for row in estimates:
        loads, tolerance = exact[row[:2]], 0.005 * row.readings + 1
        if not loads:
            assert row == (True, None, 0, None, None, None)
            continue
        for value, quantile in ((row.p50, 0.5), (row.p95, 0.95), (row.p99, 0.99)):
            assert value in loads
            assert (
                bisect_left(loads, value) + 1 - tolerance
                <= quantile * len(loads)
                <= bisect_right(loads, value) + tolerance
            )


def test_active_resources(spark, folder):
    sql = """
    WITH days AS (
        SELECT measured_at::DATE AS day, lower(rtrim(resource_name, ' ')) AS name FROM sustainability
        WHERE day IS NOT NULL AND name IS NOT NULL
    )
    SELECT day, count(*), count(DISTINCT name),
           (SELECT count(DISTINCT name) FROM days WHERE day BETWEEN d.day - 6 AND d.day),
           (SELECT count(DISTINCT name) FROM days WHERE day <= d.day)
    FROM days d GROUP BY day"""
    exact = {row[0]: row[1:] for row in run_sql(sql, folder).fetchall()}
    assert_within_tolerance(
        {
            row[0]: row[1:]
            for row in sketches.approx_active_resources(spark, folder).collect()
        },
        exact,
        slack=2,
    )


def test_multi_day_counts_use_only_stored_sketches(spark, tmp_path):
    for day, name in ((0, "a"), (6, ""), (7, "A ")):
        source = estate(
            spark, sustainability=[{"resource_name": name, "measured_at": at(days=day)}]
        )
        counts_df = sketches.approx_active_resources(spark, source, str(tmp_path))
    assert_rows(
        counts_df.drop("reading_date"), [(1, 1, 1, 1), (1, 1, 2, 2), (1, 1, 2, 2)]
    )


def test_dominant_names(spark, folder):
    heavy_hitters = {
        row[:2]: row[2:]
        for row in sketches.approx_dominant_names(spark, folder).collect()
    }
    for table, columns in sketches.JOIN_COLUMNS.items():
        for column in columns:
            sql = f"SELECT lower(rtrim({column}, ' ')), count(*) FROM {table} WHERE {column} IS NOT NULL GROUP BY ALL"
            counts = dict(run_sql(sql, folder).fetchall())
            total_rows = sum(counts.values())
            for value, count in counts.items():
                estimate = heavy_hitters.pop((f"{table}.{column}", value), None)
                if estimate is None:
                    assert count < 0.01 * total_rows
                else:
                    assert count >= 0.005 * total_rows
                    assert estimate == (
                        pytest.approx(count, abs=0.0025 * total_rows),
                        total_rows,
                    )
    assert not heavy_hitters
