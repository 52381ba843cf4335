"""Tests for CSV export ingestion. The malformed rows are synthetic."""

import pytest
from pyspark.errors import StreamingQueryException

from rackledger.sources.schemas import SCHEMAS
from rackledger.streaming.export_files import ExportFileLoad
from tests.support import assert_rows

COLUMNS = SCHEMAS["vm_info"].names


def make_csv_line(record_id, **overrides):
    fields = {
        "record_id": str(record_id),
        "exported_at": "2024-01-01 00:00:00",
    } | overrides
    return ",".join(fields.get(name, "") for name in COLUMNS)


@pytest.fixture
def load(spark, tmp_path):
    (tmp_path / "landing").mkdir()

    def load_file(filename, *lines, header=COLUMNS, newline="\n"):
        (tmp_path / "landing" / filename).write_bytes(
            newline.join([",".join(header), *lines, ""]).encode()
        )
        job = ExportFileLoad(spark, str(tmp_path / "target"))
        job.catch_up({"vm_info": str(tmp_path / "landing")})
        return job

    return load_file


def test_preserves_empty_values_and_special_characters(load):
    cases = {
        "": None,
        '""': "",
        " a\t ": " a\t ",
        '"a,""b""\\"': 'a,"b"\\',
        '"a\nb\r\nc"': "a\nb\r\nc",
        "検証": "検証",
    }
    job = load(
        "a.csv",
        *[
            make_csv_line(record_id, vm_name=text)
            for record_id, text in enumerate(cases)
        ]
    )
    assert_rows(job.read().select("record_id", "vm_name"), enumerate(cases.values()))


def test_quarantines_malformed_rows_and_deduplicates_records(load):
    load(
        "a.csv",
        make_csv_line(1, cpus="2"),
        make_csv_line(1, cpus="2"),
        make_csv_line(2, cpus="n/a", boot_time="soon"),
        make_csv_line(3) + ",extra",
    )
    job = load(
        "b.csv",
        make_csv_line(1, cpus="2"),
        make_csv_line(4, exported_at=""),
        make_csv_line(5),
        newline="\r\n",
    )
    assert job.read().schema.simpleString() == SCHEMAS["vm_info"].simpleString()
    expected_outcomes = [
        (1, True, 3, 2),
        (2, False, 1, None),
        (3, False, 1, None),
        (4, False, 1, None),
        (5, True, 1, None),
    ]
    assert_rows(
        job.outcomes().select("record_id", "accepted", "copies", "cpus"),
        expected_outcomes,
    )
    quarantined_df = job.quarantined().selectExpr(
        "record_id", "right(source_file, 5)", "array_join(problems, '; ')"
    )
    expected_errors = [
        ("2", "a.csv", "cpus; boot_time"),
        ("3", "a.csv", "number of fields"),
        ("4", "b.csv", "exported_at"),
    ]
    assert_rows(quarantined_df, expected_errors)


def test_header_mismatch_fails_load(load):
    with pytest.raises(StreamingQueryException, match="header"):
        load("a.csv", make_csv_line(1), header=COLUMNS[::-1])
