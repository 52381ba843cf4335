"""Tests for column expressions against hand-computed expected values."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import struct

from rackledger.functions import identifiers, numbers, text, times
from tests.support import frame

pytestmark = pytest.mark.side_by_side

TEXT_CASES = {
    text.fold: {"Ab  ": "ab", " Ab": " ab", "É\t": "é\t", "": "", None: None},
    text.name_key: {" Ab ": "ab", "\tAb": "\tab"},
    numbers.parse_integer: {
        " 4 ": 4,
        "+4": 4,
        "": 0,
        " ": 0,
        "4.5": None,
        "\t4": None,
        "2147483648": None,
        None: None,
    },
    numbers.parse_decimal: {
        "4.5": 4.5,
        "8E+00": 8,
        ".5": 0.5,
        "": 0,
        "NaN": None,
        "1e999": None,
        "1d": None,
    },
    identifiers.host_key: {
        "HV1.dc.example": "hv1",
        "hv1": "hv1",
        "hv1 .dc": "hv1",
        ".dc": "",
    },
    identifiers.vendor: {
        "Acme Inc.": "Acme",
        "Globex": "Globex",
        " Acme": "",
        "VMWARE, Inc.": None,
        None: None,
    },
    identifiers.model_suffix: {
        "RX-200-M5": "M5",
        "Rack 740": "Rack 740",
        "RX-": "",
        "vmware7,1": None,
    },
    identifiers.datastore_of: {
        "[ds 1] a/[b].cfg": "ds 1",
        "[] a": "",
        "ds1] a": "ds1",
        "a.cfg": None,
        "] [a]": None,
    },
    identifiers.storage_bay: {
        "naa.60000000000000001007ffff": "1007",
        "nfs01": "",
        None: None,
    },
    identifiers.project_id: {
        "a-b-c-d-e": "d-e",
        "a-b-c-d-e-f": "d-e-f",
        "a-b-c-d-ef ": "d-ef",
        "a-b-c": "a-b-c",
        "a-b-c-d": None,
        "a-b": None,
        "": None,
        None: "-",
    },
    identifiers.site_type: {"0": "Monosite", "1 ": "Bisite", " 1": None, "yes": None},
    identifiers.os_family: {
        "WINDOWS on red hat": "windows",
        "Red Hat": "linux",
        "Other Linux": "other",
        None: None,
    },
    identifiers.criticality_level: {
        "1 - critical": 1,
        "4": 4,
        "5": None,
        " 1": None,
        "": None,
    },
    identifiers.ipv4_addresses: {
        "192.0.2.1 , 192.0.2.01,0.0.0.0,192.0.2.256": ["192.0.2.1"],
        "unknown": [],
    },
    identifiers.version_numbers: {
        "12.9": [12, 9, 0],
        "012.10.1 ": [12, 10, 1],
        "1.2.3.4": None,
        "none": None,
    },
}


def evaluate(spark, dtype, function, values):
    df = frame(spark, f"value {dtype}", [(value,) for value in values])
    return dict(df.select("value", function("value")).collect())


@pytest.mark.parametrize("function", TEXT_CASES, ids=lambda function: function.__name__)
def test_string_functions_return_expected_values(spark, function):
    assert (
        evaluate(spark, "string", function, TEXT_CASES[function])
        == TEXT_CASES[function]
    )


def test_whole_gb_truncates_toward_zero_without_precision_loss(spark):
    cases = {1536: 1, -1536: -1, 1023: 0, 2**63 - 1: 2**53 - 1, None: None}
    assert evaluate(spark, "bigint", numbers.whole_gb, cases) == cases


def test_time_functions_ignore_session_timezone_dst_gap(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 0, 5)

    def derive_time_fields(time):
        midnight = times.timestamp_literal(date(2024, 3, 10))
        return struct(
            times.truncate_to_hour(time),
            times.truncate_to_month(time),
            times.micros_between(midnight, time),
        )

    expected = (datetime(2024, 3, 10, 2), date(2024, 3, 1), 9_000_000_005)
    assert evaluate(spark, "timestamp_ntz", derive_time_fields, [dst_gap_time]) == {
        dst_gap_time: expected
    }


def test_time_buckets_have_fixed_width_across_epoch(spark):
    cases = {
        datetime(1969, 12, 31, 23, 59, 59, 999999): -1,
        datetime(1970, 1, 1): 0,
        datetime(1970, 1, 1, 1): 1,
    }
    assert (
        evaluate(
            spark, "timestamp_ntz", lambda time: times.time_bucket(time, 3600), cases
        )
        == cases
    )
