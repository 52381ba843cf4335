"""Test the ownership, energy and metering jobs against hand-calculated results."""

from datetime import date
from functools import partial
from uuid import uuid4

import pytest

from rackledger.estate.ownership import SharedHosting
from rackledger.plans import catalog, metering, reports
from tests.support import at
from tests.worked import (
    assert_job_output,
    export,
    host,
    item,
    reading,
    stopped,
    duplicate_record,
    vm,
)

pytestmark = pytest.mark.side_by_side

OWNERSHIP_TABLES = {
    "companies": [
        {
            "sys_id": "co0001",
            "company_name": "Provider",
            "company_cluster": "North",
            "company_code": "P",
        },
        {"sys_id": "co2", "company_name": "Twin", "company_cluster": "South"},
        {"sys_id": "co3", "company_name": "twin"},
    ],
    "config_items": [
        item("1", "hardware", "Box", company="CO0001"),
        item(
            "2",
            "server",
            "box",
            company="co0001",
            environment="shared",
            user_company="TWIN",
            display_company="x",
        ),
        item("3", "server", "lone", display_company="Provider"),
        item(
            "4",
            "server",
            "lone",
            company="co0001",
            environment="Shared",
            display_company="Provider",
        ),
        item("5", "offering", "title", company="co2"),
    ],
}


def loads(name, cpu_pcts):
    return [reading(name, cpu_pct=float(cpu_pct)) for cpu_pct in cpu_pcts]


def test_catalog_view_deployment_is_idempotent_and_persists_view(spark):
    readings = duplicate_record(
        reading("box", 5, received_at=at(seconds=-1)), reading_id=1
    )
    readings += [reading("BOX", -1), reading(None, None)]
    expected = [
        ("initial", "twin", cluster, 2, 1, 10) for cluster in ("north", "south")
    ]
    expected += [
        ("appended", "twin", cluster, 3, 2, 9) for cluster in ("north", "south")
    ]
    job = partial(catalog.catalog_view_deployment, database="deployed", view="clients")
    for _ in range(2):
        assert_job_output(
            spark,
            job,
            [*expected, ("appended", None, None, 1, 1, 0)],
            sustainability=readings,
            **OWNERSHIP_TABLES,
        )
    assert spark.newSession().catalog.getTable("deployed.clients").tableType == "VIEW"


@pytest.mark.parametrize(
    "hosting", [SharedHosting("Shared", "co0001"), SharedHosting("it's", "{back}\\")]
)
def test_persistent_view_matches_temp_view_when_case_sensitive(
    spark, messy_folder, hosting
):
    publish = partial(
        reports.publish_client_mapping, spark, messy_folder, hosting, fold_case=False
    )
    view_name = f"default.clients_{uuid4().hex}"
    publish(f"catalog:{view_name}")
    persistent_rows = spark.newSession().table(view_name).collect()
    # Compare rows by repr because some contain NaN.
    assert sorted(map(repr, persistent_rows)) == sorted(
        map(repr, publish("passing").collect())
    )


def test_hourly_energy_profile(spark):
    readings = [
        *duplicate_record(reading("a", 40, 0.5, interval_s=7200), reading_id=1),
        reading(None, 7, 1, interval_s=3600),
        reading("a", 9, interval_s=0),
        reading("a", 9, interval_s=86401),
    ]
    expected = [(at(), 1, 10.0), (at(hours=1), 2, 27.0), (at(hours=2), 1, 10.0)]
    assert_job_output(
        spark, metering.hourly_energy_profile, expected, sustainability=readings
    )


def test_reading_gaps(spark):
    intervals = [(0, 10), (1, 1), (11, 1), (13, 0), (14, 1)]
    readings = [
        reading("A", -1, start_hour, interval_s=3600 * hours)
        for start_hour, hours in intervals
    ]
    assert_job_output(
        spark,
        metering.reading_gaps,
        [("a", at(hours=12), at(hours=14), 7200)],
        sustainability=readings,
    )


def test_underutilized_vms(spark):
    readings = duplicate_record(reading("few", cpu_pct=1.0), reading_id=1) + loads(
        "few", [1] * 12 + [-1, 255]
    )
    readings += (
        loads("idle", [1] * 18 + [2, 100])
        + loads("at limit", [10] * 14)
        + loads("off", [1] * 14)
    )
    vms = [vm("Idle", cpus=4), vm("few"), vm("at limit"), stopped("off")]
    expected = [("idle", None, 4, None, 20, 6.0, 2.0)]
    assert_job_output(
        spark,
        metering.underutilized_vms,
        expected,
        vm_info=vms,
        sustainability=readings,
    )


def test_vm_rightsizing(spark):
    scenarios = {
        "busy": (4, 71),
        "right": (4, 70),
        "half": (8, 35),
        "idle": (2, 0),
        "unsized": (None, 50),
    }
    assert_job_output(
        spark,
        metering.vm_rightsizing,
        [
            ("busy", None, 4, 71.0, 5),
            ("half", None, 8, 35.0, 4),
            ("idle", None, 2, 0.0, 1),
        ],
        vm_info=[vm(name, cpus=cpus) for name, (cpus, _) in scenarios.items()],
        sustainability=[
            row
            for name, (_, cpu_pct) in scenarios.items()
            for row in loads(name, [cpu_pct] * 14)
        ],
    )


def test_energy_outliers(spark, either_grouping):
    # The lower median is 100 Wh and the median absolute deviation is 0, so deviations over 10 Wh are flagged.
    readings = [
        reading("A", energy)
        for energy in [111, 110, 89, *[100] * 7, 101, 101, 101, 101]
    ]
    readings += [
        reading("a", energy, interval_s=60) for energy in [9999, -1, *[1] * 12]
    ]
    expected = [(1, "a", at(), 111, 100, 0), (3, "a", at(), 89, 100, 0)]
    assert_job_output(
        spark, metering.energy_outliers, expected, sustainability=readings
    )


def test_host_power_model(spark):
    samples = [
        ("a", 0, 50),
        ("b", 50, 100),
        ("a", 100, 150),
        ("a", 255, 9),
        ("a.dc", 5, 9),
        ("c", 10, 1),
        ("c", 10, 2),
    ]
    assert_job_output(
        spark,
        metering.host_power_model,
        [("m", 2, 3, 100.0, 2.0), (None, 1, 2, None, None)],
        host_info=[host("a.dc", host_model="M"), host("b", host_model="m"), host("c")],
        sustainability=[
            reading(name, energy, cpu_pct=float(cpu_pct), interval_s=1800)
            for name, cpu_pct, energy in samples
        ],
    )
