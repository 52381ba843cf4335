"""Tests for holdout accuracy and label leakage in the ML models."""

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from rackledger.estate.entities_sql import READINGS, REGISTER, VMS
from rackledger.functions.text import fold
from rackledger.functions.times import timestamp_literal
from rackledger.learning import sizes, vms
from rackledger.sources.schemas import SCHEMAS
from rackledger.sources.tables import resolve_table_location, read_table
from tests.support import assert_matches_sql, assert_rows, at, estate, run_sql, settings

pytestmark = pytest.mark.side_by_side


def override_source_column(spark, folder, table, column, condition, value):
    """Return the source tables in `folder`, with one column set to `value` in rows matching `condition`."""
    df = read_table(spark, folder, table).withColumn(
        column, when(condition, value).otherwise(col(column))
    )
    return {name: resolve_table_location(folder, name) for name in SCHEMAS} | {
        table: df
    }


def collect_by_record_id(df):
    return df.toPandas().set_index("record_id", verify_integrity=True).sort_index()


def get_vm_name(folder, record_id):
    return run_sql(
        f"WITH {VMS} SELECT vm_name FROM vms WHERE record_id = {record_id}", folder
    ).fetchall()[0][0]


@pytest.mark.parametrize(
    ("job", "label", "accuracy"),
    [
        (vms.os_family_imputation, "os", 0.85),
        (vms.customer_tag_suggestion, "tag_customer", 0.7),
    ],
)
def test_classifiers_meet_holdout_accuracy_without_label_leakage(
    spark, sample_folder, job, label, accuracy
):
    result = collect_by_record_id(job(spark, sample_folder))
    label_col, _, prediction_col, _ = result.columns
    holdout = result[result.data_role == "test"]
    assert len(holdout) >= 200
    assert (holdout[label_col] == holdout[prediction_col]).mean() >= accuracy

    is_holdout = col("create_date") >= timestamp_literal(vms.HOLDOUT_FROM)
    relabelled = collect_by_record_id(
        job(
            spark,
            override_source_column(
                spark, sample_folder, "vm_info", label, is_holdout, "windows"
            ),
        )
    )
    assert relabelled[[prediction_col, "confidence"]].equals(
        result[[prediction_col, "confidence"]]
    )


@pytest.mark.parametrize("job", [vms.os_family_imputation, vms.customer_tag_suggestion])
def test_classifiers_predict_for_every_vm_on_messy_data(spark, messy_folder, job):
    result = job(spark, messy_folder)
    assert_matches_sql(
        result.select("record_id"),
        f"WITH {VMS} SELECT record_id FROM vms",
        messy_folder,
    )
    labels, split, predictions, confidence = (
        column for _, column in collect_by_record_id(result).items()
    )
    assert set(predictions) <= set(labels[split == "train"])
    assert (labels.isna() == (split == "predict")).all()
    assert confidence.between(0, 1).all()


def test_models_return_defaults_without_training_data(spark):
    source = estate(
        spark,
        vm_info=[{"os": " ", "tag_customer": ""}],
        sustainability=[],
        server_lifecycle=[],
    )
    assert_rows(
        vms.os_family_imputation(spark, source), [(1, None, "predict", "other", 0.0)]
    )
    assert_rows(
        vms.customer_tag_suggestion(spark, source), [(1, None, "predict", None, 0.0)]
    )
    assert_rows(vms.unmetered_power_estimate(spark, source), [(1, None, 0.0)])
    assert_rows(vms.vm_retirement_risk(spark, source), [(1, None, 0.5)])
    assert_rows(sizes.vm_size_profiles(spark, source), [])


def test_power_estimates_beat_median_baseline_without_label_leakage(
    spark, sample_folder
):
    result = collect_by_record_id(vms.unmetered_power_estimate(spark, sample_folder))
    measured, estimated = (column for _, column in result.dropna().items())
    assert len(measured) >= 200
    assert (estimated - measured).abs().mean() <= 0.65 * (
        measured - measured.median()
    ).abs().mean()

    record_id = measured.index[0]
    is_target_vm = fold("resource_name") == get_vm_name(sample_folder, record_id)
    perturbed = override_source_column(
        spark, sample_folder, "sustainability", "energy_wh", is_target_vm, 2**62
    )
    assert (
        collect_by_record_id(
            vms.unmetered_power_estimate(spark, perturbed)
        ).estimated_watts[record_id]
        == estimated[record_id]
    )


def test_retirement_scores_meet_auc_threshold_without_label_leakage(
    spark, sample_folder
):
    labelled = collect_by_record_id(
        vms.vm_retirement_risk(spark, sample_folder)
    ).dropna()
    positives, negatives = (
        labelled.retirement_score[labelled.retired == label] for label in (True, False)
    )
    pairwise_signs = np.sign(positives.to_numpy()[:, None] - negatives.to_numpy())
    assert (pairwise_signs.mean() + 1) / 2 >= 0.7

    record_id = positives.index[0]
    is_target_vm = fold("vm_name") == get_vm_name(sample_folder, record_id)
    relabelled = override_source_column(
        spark,
        sample_folder,
        "server_lifecycle",
        "hardware_status",
        is_target_vm,
        "Installed",
    )
    assert tuple(
        collect_by_record_id(vms.vm_retirement_risk(spark, relabelled)).loc[record_id]
    ) == (False, positives[record_id])


def test_scores_are_in_range_and_labels_match_sql_on_messy_data(spark, messy_folder):
    power = vms.unmetered_power_estimate(spark, messy_folder)
    risk = vms.vm_retirement_risk(spark, messy_folder)
    watts_sql = f"""
    WITH {VMS}, {READINGS}
    SELECT record_id, 3600 * sum(energy_wh) / sum(interval_s) AS measured_watts
    FROM vms LEFT JOIN (FROM readings WHERE interval_s > 0 AND energy_wh >= 0) ON resource_name = vm_name
    GROUP BY ALL"""
    retired_sql = f"""
    WITH {VMS}, {REGISTER}
    SELECT vms.record_id, hardware_status = 'retired' AS retired FROM vms LEFT JOIN register USING (vm_name)"""
    assert_matches_sql(
        power.where("estimated_watts BETWEEN 0 AND 1e300").drop("estimated_watts"),
        watts_sql,
        messy_folder,
    )
    assert_matches_sql(
        risk.where("retirement_score BETWEEN 0 AND 1").drop("retirement_score"),
        retired_sql,
        messy_folder,
    )


def test_size_profiles_use_nearest_centroid_and_are_compact_and_deterministic(
    spark, sample_folder
):
    result = collect_by_record_id(sizes.vm_size_profiles(spark, sample_folder))
    sql = f"""
    WITH {VMS} SELECT log2(cpus), log2(vm_memory_mb), log2(vm_provisioned_mb) FROM vms
    WHERE cpus > 0 AND vm_memory_mb > 0 AND vm_provisioned_mb > 0 ORDER BY record_id"""
    points = np.array(run_sql(sql, sample_folder).fetchall())
    centroids = result.drop_duplicates().sort_values("profile")
    assert list(centroids.pop("profile")) == [1, 2, 3, 4, 5, 6]
    squared_distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert np.allclose(
        squared_distances[np.arange(len(points)), result.profile - 1],
        squared_distances.min(axis=1),
    )
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.3 * ((points - points.mean(axis=0)) ** 2).sum()
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert collect_by_record_id(
            sizes.vm_size_profiles(spark, sample_folder)
        ).profile.equals(result.profile)


@pytest.mark.parametrize(("distinct", "profiles"), [(1, 1), (4, 4), (7, 6)])
def test_profile_count_is_min_of_k_and_distinct_sizes(spark, distinct, profiles):
    storage = [2**60, 2**30, *range(10**6, 10**6 + 5)][:distinct] * 2
    rows = [
        {"vm_name": f"v{n}", "cpus": 1, "vm_memory_mb": 1, "vm_provisioned_mb": mb}
        for n, mb in enumerate(storage)
    ]
    assert (
        collect_by_record_id(
            sizes.vm_size_profiles(spark, estate(spark, vm_info=rows))
        ).profile.nunique()
        == profiles
    )
