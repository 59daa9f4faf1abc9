"""Tests that driver memory, task memory and per-row cost stay bounded as tables grow."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from natalytics import Study
from natalytics.features.labs import lab_recency_windows
from natalytics.models import augmentation
from natalytics.monitoring.infusions import vitals_during_infusion
from natalytics.monitoring.vitals import shock_index_peaks
from natalytics.operators import skew
from natalytics.operators.staging import stage
from natalytics.plans import release
from natalytics.plans.freeze import diff_tables
from natalytics.plans.matrix import assemble_matrix
from natalytics.plans.study_run import run_study
from natalytics.quality.integrity import source_reference_audit
from natalytics.session import fits_broadcast, is_small_on_disk
from tests.comparing import assert_same_rows, collect_rows
from tests.conftest import NO_BROADCAST_SETTINGS
from tests.executed import get_final_plan

MAX_TASK_ROWS_SETTING = "spark.natalytics.maxTaskRows"


def get_physical_plan(df):
    return df._jdf.queryExecution().sparkPlan().toString()


def get_max_requested_partitions(df):
    """Return the largest explicit repartition count in the plan, or 0 if there is none."""
    return max(
        map(int, re.findall(r"(\d+)\), REPARTITION_BY_NUM", get_physical_plan(df))),
        default=0,
    )


def test_study_does_not_broadcast_highly_compressed_table(spark, tmp_path):
    session = spark.newSession()
    path = f"{tmp_path}/flags"
    Study(session, {})
    session.range(1_000_000).withColumns(
        {f"flag{i}": F.lit(0) for i in range(8)}
    ).write.parquet(path)
    flags = session.read.parquet(path)
    assert is_small_on_disk(flags) and not fits_broadcast(flags)
    assert "Broadcast" not in get_physical_plan(session.range(10**9).join(flags, "id"))


def test_diff_tables_does_not_broadcast(spark):
    snapshot = spark.range(3).withColumn("value", F.lit(1))
    changes = diff_tables(
        snapshot, snapshot.withColumn("value", F.col("id").cast("int")), "id"
    )
    assert "Broadcast" not in get_final_plan(changes)
    assert sorted(row.id for row in changes.collect()) == [0, 2]


def test_reference_audit_broadcasts_only_the_dictionary(generated, study_of):
    plan = get_physical_plan(source_reference_audit.on(study_of(generated)))
    assert (plan.count("BroadcastHashJoin"), plan.count("SortMergeJoin")) == (2, 4)


def test_release_crosswalk_is_not_broadcast(generated, study_of, monkeypatch):
    deliveries = study_of(generated).deliveries
    staged = []
    monkeypatch.setattr(release, "stage", lambda df, _: staged.append(df) or df)
    demographics = {"pat_age": F.col("age")} | dict.fromkeys(
        ("race", "ethnicity", "insurance"), F.lit("any")
    )
    release.pseudonymize_rows(
        deliveries.drop("pat_id").withColumns(demographics),
        release.build_crosswalk(deliveries, "x"),
        11,
    )
    [masked] = staged
    assert "SortMergeJoin" in get_physical_plan(
        masked
    ) and "BroadcastHashJoin" not in get_physical_plan(masked)


def test_stored_stages_use_bucketed_joins_even_when_small(hostile, study_of, tmp_path):
    study = study_of(hostile)
    plan = get_physical_plan(
        assemble_matrix(run_study(study, str(tmp_path)), study.site)
    )
    assert plan.count("SortMergeJoin") == 18 and "Broadcast" not in plan


def test_imputer_batches_adjacent_rows_with_same_missing_pattern_without_changing_draws(
    monkeypatch,
):
    rng = np.random.default_rng(0)
    keys = np.arange(600)
    covariates = np.ones((600, 1))
    values = rng.normal(size=(600, 3))
    values[:300, :2] = values[300:, 2] = np.nan
    imputer = augmentation._make_imputer(
        {1: augmentation._RegressionParams(rng.normal(size=(1, 3)), np.eye(3) + 0.5)},
        [0],
    )

    def impute_in_order(order):
        return np.vstack(
            [draws for _, _, draws in imputer(keys[order], covariates, values[order])]
        )

    interleaved = keys.reshape(2, -1).T.ravel()
    unbatched = impute_in_order(interleaved)
    monkeypatch.setattr(
        np.linalg, "solve", lambda *_: pytest.fail("a row was solved on its own")
    )
    batched = impute_in_order(keys)
    assert np.allclose(batched[interleaved], unbatched, rtol=0, atol=1e-12)
    assert (batched == values)[~np.isnan(values)].all()


def test_partition_by_missing_pattern_groups_rows_without_skew(spark):
    values = F.array(F.when(F.col("id") % 10 == 0, 1.0), F.lit(2.0))
    df = augmentation._partition_by_missing_pattern(
        spark.range(4000).withColumn("values", values), "id"
    )
    result = df.select(
        F.col("values")[0].isNull().alias("gap"), F.spark_partition_id().alias("task")
    ).toPandas()
    assert np.count_nonzero(np.diff(result["gap"])) == 1
    assert (
        result["task"].value_counts().max()
        < 2 * 4000 / spark.sparkContext.defaultParallelism
    )


def test_distinct_by_key_deduplicates_null_and_hot_keys(spark, either_path):
    key = F.when(F.col("id") < 50, 0).when(F.col("id") < 190, F.col("id") % 70)
    df = spark.range(200).select(key.alias("key"), (F.col("id") % 2).alias("value"))
    assert_same_rows(
        collect_rows(skew.distinct_by_key(df, ["key"], census=df)),
        collect_rows(df.distinct()),
    )


def assert_partitions_scale_with_rows(job, study, settings):
    baseline = job.on(study)
    expected = collect_rows(baseline)
    settings({MAX_TASK_ROWS_SETTING: 500})
    repartitioned = job.on(study)
    assert get_max_requested_partitions(repartitioned) > max(
        get_max_requested_partitions(baseline), 30
    )
    assert_same_rows(collect_rows(repartitioned), expected)


def test_shock_index_partitions_scale_with_rows(generated, study_of, settings):
    assert_partitions_scale_with_rows(shock_index_peaks, study_of(generated), settings)


def test_lab_window_partitions_scale_with_rows(spark, generated, settings):
    settings(NO_BROADCAST_SETTINGS)
    assert_partitions_scale_with_rows(
        lab_recency_windows, Study.open(spark, generated), settings
    )


def test_stage_caps_rows_per_file_regardless_of_compression(spark):
    staged = stage(
        spark.range(1_200_000, numPartitions=1).select(F.lit(0).alias("flag")), "flags"
    )
    rows_per_file = staged.groupBy(F.input_file_name()).count()
    assert sorted(row["count"] for row in rows_per_file.collect()) == [
        200_000,
        500_000,
        500_000,
    ]


def test_study_lowers_partition_sizes_unless_set_by_user(spark):
    scan_setting = "spark.sql.files.maxPartitionBytes"
    shuffle_setting = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    session = spark.newSession()
    session.conf.set(scan_setting, "1g")
    Study(session, {})
    assert (session.conf.get(scan_setting), session.conf.get(shuffle_setting)) == (
        "1g",
        "16m",
    )


@pytest.mark.parametrize("hot_rows", [0, 1000])
def test_salted_join_partitions_scale_with_rows(hot_rows, spark, settings):
    settings(NO_BROADCAST_SETTINGS | {MAX_TASK_ROWS_SETTING: 40})
    df = spark.range(4000).withColumn("key", F.greatest("id", F.lit(hot_rows)))
    joined = skew.salted_join(df, spark.range(4000).toDF("key"), "key")
    assert get_max_requested_partitions(joined) == 100
    assert sorted(collect_rows(joined)) == [
        (max(row_id, hot_rows), row_id) for row_id in range(4000)
    ]


def test_infusion_vitals_partitions_scale_with_rows(generated, study_of, settings):
    assert_partitions_scale_with_rows(
        vitals_during_infusion, study_of(generated), settings
    )


def test_study_caps_codegen_method_size_at_jit_limit_unless_set_by_user(spark):
    setting = "spark.sql.codegen.hugeMethodLimit"
    session = spark.newSession()
    Study(session, {})
    assert session.conf.get(setting) == "8000"
    session.conf.set(setting, "20000")
    Study(session, {})
    assert session.conf.get(setting) == "20000"
