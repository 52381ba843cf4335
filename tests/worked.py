"""Row builders and an assertion helper for tests with hand-calculated results. All data is synthetic."""

from collections import Counter

from tests.support import at, estate


def vm(name, **columns):
    return {"vm_name": name, "power_state": "poweredOn", **columns}


def stopped(name, **columns):
    return vm(name, power_state="poweredOff", **columns)


def export(object_id, day, name="any", **columns):
    return vm(name, object_id=object_id, exported_at=at(days=day), **columns)


def host(name, cluster=None, **columns):
    return {"host_name": name, "host_cluster": cluster, **columns}


def detail(name, kind, **columns):
    return {"vm_name": name, "detail_kind": kind, **columns}


def entry(name, status, **columns):
    return {"vm_name": name, "hardware_status": status, **columns}


def item(sys_id, kind, name, **columns):
    return {"sys_id": sys_id, "item_class": kind, "item_name": name, **columns}


def booking(name, project, **columns):
    return {
        "vm_name": name,
        "project_ref": project,
        "install_status": "Installed",
        **columns,
    }


def reading(name, energy=0, hour=0, **columns):
    return {
        "resource_name": name,
        "energy_wh": energy,
        "measured_at": at(hours=hour),
        **columns,
    }


def duplicate_record(row, **id_columns):
    """Return the row twice with the same ID to simulate a duplicate delivery."""
    return [row | id_columns] * 2


def assert_job_output(spark, job, expected, **tables):
    """Run the job on only the given tables and assert its output, ignoring row order and rounding floats to six places."""
    rows = job(spark, estate(spark, **tables)).collect()
    rounded_rows = [
        tuple(round(value, 6) if isinstance(value, float) else value for value in row)
        for row in rows
    ]
    assert Counter(rounded_rows) == Counter(expected)
