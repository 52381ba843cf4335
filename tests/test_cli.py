"""Tests for the CLI, run in-process against the test Spark session."""

import pyarrow.parquet as pq
import pytest

from rackledger import cli
from rackledger.plans.refresh import read_report
from rackledger.sources.sinks import read_snapshot
from tests.support import make_arrow_table, assert_rows, at, write_source_tables


@pytest.fixture
def source(spark, tmp_path):
    project_vm = {
        "project_ref": "a-b-c",
        "vm_cpus": "2",
        "vm_memory_gb": "4",
        "install_status": "Installed",
    }
    return write_source_tables(
        tmp_path,
        vm_info=[{"vm_name": "v", "data_center": "DC", "cpus": 3}],
        project_vms=[project_vm],
    )


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for command, jobs in {
        "run": cli.JOBS,
        "step": cli.STEPS,
        "merge": cli.MERGES,
        "stream": cli.STREAMS,
    }.items():
        for args in ([command], *[[command, name] for name in jobs]):
            with pytest.raises(SystemExit, match="0"):
                parser.parse_args([*args, "--help"])
            assert args[-1] in capsys.readouterr().out


def test_refresh_accepts_report_parameters(spark, source):
    options = ["--run-id", "r1", "--weights-cpu", "10", "--import-time", "2024-01-02"]
    cli.main(["refresh", "--source", source, "--target", f"{source}/out", *options])
    assert (
        read_report(spark, f"{source}/out", "project_resource_summary")
        .first()
        .capacity_score
        == 21
    )
    assert read_report(
        spark, f"{source}/out", "vm_enrichment"
    ).first().import_date == at(days=1)


def test_run_writes_output_snapshot(spark, source):
    options = ["--by", "data_center", "vm_name"]
    cli.main(
        [
            "run",
            "vm_resource_usage",
            "--source",
            source,
            "--output",
            f"{source}/out",
            *options,
        ]
    )
    assert read_snapshot(spark, f"{source}/out").first()[:4] == ("dc", "v", 1, 3)


def test_merge_and_stream_populate_target_tables(spark, source, tmp_path):
    cli.main(
        ["merge", "vm_snapshot", "--source", source, "--target", f"{source}/merged"]
    )
    assert_rows(
        cli.VmSnapshot(spark, f"{source}/merged").read().select("vm_name", "records"),
        [("v", 1)],
    )

    (tmp_path / "landing").mkdir()
    pq.write_table(
        make_arrow_table("service_records", [{"server_name": "S"}]),
        tmp_path / "landing" / "a.parquet",
    )
    location = f"service_records={tmp_path}/landing"
    cli.main(
        [
            "stream",
            "clean_services",
            "--source",
            source,
            "--location",
            location,
            "--target",
            f"{source}/streamed",
        ]
    )
    assert_rows(
        cli.CleanServices(spark, f"{source}/streamed").read().select("server_name"),
        [("s",)],
    )


def test_schema_mismatch_exits_with_error_message(source):
    with pytest.raises(SystemExit, match=r"host_info\.record_id is missing"):
        cli.main(
            [
                "step",
                "host_totals",
                "--source",
                source,
                "--location",
                f"host_info={source}/companies.parquet",
            ]
        )
