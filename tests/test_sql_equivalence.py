"""Test that every job with a reference SQL query returns exactly the same result as that query."""

import importlib
import importlib.util
import re

import pytest

from rackledger.cli import JOBS, STEPS
from rackledger.operators.skew import SKEW_THRESHOLD_CONF
from rackledger.plans import refresh, reports_sql
from tests.support import assert_matches_sql, get_physical_plan, settings

pytestmark = pytest.mark.side_by_side

# Maps each input dataset to the Spark session settings used to read it.
EQUIVALENCE_SCENARIOS = {
    "sample_folder": {},
    "messy_folder": {
        SKEW_THRESHOLD_CONF: "4",
        "spark.sql.files.maxPartitionBytes": "16k",
    },
    "empty_folder": {},
}


def get_job_sql_pairs():
    """Yield (job, SQL) pairs, looking up each job's uppercased name in its sibling ``_sql`` module."""
    yield refresh.refresh_with_restart, reports_sql.REPORT_SIZES
    for name, job in (JOBS | STEPS).items():
        module = f"{job.__module__}_sql"
        if importlib.util.find_spec(module) and (
            sql := getattr(importlib.import_module(module), name.upper(), None)
        ):
            yield job, sql


SQL_BY_JOB = dict(get_job_sql_pairs())


@pytest.mark.parametrize("tables", EQUIVALENCE_SCENARIOS)
@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, folders, job, tables):
    with settings(spark, EQUIVALENCE_SCENARIOS[tables]):
        result_df = job(spark, folders[tables])
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(result_df)
        )
        assert_matches_sql(result_df, SQL_BY_JOB[job], folders[tables])
