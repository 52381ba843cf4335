"""Test quarantining of unparsable rows."""

import pytest

from rackledger.plans import validation
from rackledger.sources.sinks import read_snapshot
from rackledger.sources.tables import read_table
from tests.support import assert_rows

pytestmark = pytest.mark.side_by_side


def test_union_of_clean_and_quarantined_rows_equals_input(
    spark, messy_folder, tmp_path
):
    validation.strict_input_quarantine(spark, messy_folder, str(tmp_path))
    clean_tables = {
        table: read_snapshot(spark, f"{tmp_path}/clean/{table}")
        for table in validation.parse_failures()
    }
    for table, clean_df in clean_tables.items():
        quarantined_df = read_snapshot(spark, f"{tmp_path}/quarantine/{table}").filter(
            "size(offences) > 0"
        )
        input_rows = read_table(spark, messy_folder, table).collect()
        assert_rows(
            clean_df.union(quarantined_df.drop("offences")), map(tuple, input_rows)
        )
    assert validation.strict_input_quarantine(
        spark, clean_tables, strict=True
    ).isEmpty()


def test_strict_mode_fails_before_writing(spark, messy_folder, tmp_path):
    with pytest.raises(validation.UnparsableInput, match="vm_info"):
        validation.strict_input_quarantine(
            spark, messy_folder, str(tmp_path), strict=True
        )
    assert not list(tmp_path.iterdir())
