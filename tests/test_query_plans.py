"""Test the physical plan properties required to run at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from natalytics import Study
from natalytics.analysis.follow_up import readmission_curve
from natalytics.analysis.outcomes import hemorrhage_outcomes
from natalytics.analysis.sampling import chart_review_sample
from natalytics.features import labs
from natalytics.features.flowsheet import admission_vitals, blood_loss_totals
from natalytics.features.medications import administration_intervals
from natalytics.monitoring.vitals import hourly_vitals_grid
from natalytics.operators.ordered import row_position, scan
from natalytics.operators.skew import MAX_GROUP_ROWS, join_summary, skew_safe_semi_join
from natalytics.plans.stages import STAGES
from tests.executed import get_final_plan


@pytest.fixture
def too_large_to_broadcast(settings):
    """Simulate large tables by disabling automatic broadcast joins and lowering the skew threshold to a few KB."""
    settings(
        {
            "spark.sql.shuffle.partitions": 64,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
    )


@pytest.fixture
def hot_rows(spark):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    return spark.range(60_000, numPartitions=8).withColumn("key", key)


@pytest.mark.parametrize("name", STAGES)
def test_stages_use_only_equi_joins_and_no_python_udfs(name, spark, empty):
    study = Study(spark, Study.open(spark, empty).tables, staging="lazy")
    plan = STAGES[name].on(study)._jdf.queryExecution().sparkPlan()
    assert "Join" in plan.toString()
    assert not re.search("Cartesian|NestedLoop|Python|Pandas|InArrow", plan.toString())


def test_item_filters_are_pushed_down_and_columns_pruned(generated, study_of, settings):
    settings({"spark.sql.maxMetadataStringLength": 1000})
    plan = get_final_plan(blood_loss_totals.on(study_of(generated)))
    [scan_line] = [line for line in plan.splitlines() if "flowsheet_meas" in line]
    assert "In(flo_meas_id" in scan_line
    assert (
        "ReadSchema: struct<pat_enc_csn_id:bigint,flo_meas_id:string,meas_value:string>"
        in scan_line
    )


@pytest.mark.parametrize(
    ("job", "time"),
    [
        (labs.pregnancy_labs, "order_inst"),
        (labs.predelivery_labs, "order_inst"),
        (labs.predelivery_labs_numeric, "order_inst"),
        (labs.postpartum_labs, "result_date"),
        (hourly_vitals_grid, "entry_time"),
        (hemorrhage_outcomes, "entry_time"),
        (hemorrhage_outcomes, "taken_time"),
    ],
)
def test_both_time_bounds_are_pushed_down(job, time, generated, study_of, settings):
    settings({"spark.sql.maxMetadataStringLength": 2000})
    plan = job.on(study_of(generated))._jdf.queryExecution().sparkPlan().toString()
    pushed_filters = " ".join(re.findall("PushedFilters: (.*), ReadSchema", plan))
    assert (
        f"GreaterThanOrEqual({time}," in pushed_filters
        and f"LessThan({time}," in pushed_filters
    )


def test_administration_intervals_avoids_self_join(generated, study_of):
    assert "Join" not in get_final_plan(
        administration_intervals.on(study_of(generated))
    )


@pytest.mark.parametrize("job", [chart_review_sample, readmission_curve])
def test_rank_limits_apply_before_the_shuffle(job, generated, study_of):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_final_plan(job.on(study_of(generated)))
    )


def test_study_forces_skew_join_optimization_unless_already_configured(spark):
    conf_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    session = spark.newSession()
    session.conf.unset(conf_key)
    Study(session, {})
    assert session.conf.get(conf_key) == "true"
    session.conf.set(conf_key, "false")
    Study(session, {})
    assert session.conf.get(conf_key) == "false"


def test_skewed_stay_is_split_when_cohort_cannot_be_broadcast(
    spark, hostile, study_of, too_large_to_broadcast
):
    tables = dict(study_of(hostile).tables)
    tables["flowsheet_meas"] = tables["flowsheet_meas"].repartition(8)
    assert "skew=true" in get_final_plan(admission_vitals.on(Study(spark, tables)))


def test_hot_key_is_split_when_joined_to_its_own_aggregate(
    hot_rows, too_large_to_broadcast
):
    summary_df = hot_rows.groupBy("key").count()
    assert "skew=true" not in get_final_plan(hot_rows.join(summary_df, "key"))
    assert "skew=true" in get_final_plan(join_summary(hot_rows, summary_df, "key"))
    assert "skew=true" in get_final_plan(
        skew_safe_semi_join(hot_rows, hot_rows.select("key"))
    )


def test_window_over_hot_key_is_distributed_across_tasks(
    hot_rows, settings, too_large_to_broadcast
):
    settings({MAX_GROUP_ROWS.setting: 2000})
    result = scan(hot_rows, ["key"], ["id"], {"place": row_position()})
    result = result.withColumn("task", F.spark_partition_id()).toPandas()
    hot_key_pdf = result[result["key"] == 0]
    assert (hot_key_pdf["place"] == hot_key_pdf["id"] // 3 + 1).all()
    assert hot_key_pdf["task"].value_counts(normalize=True).max() < 0.25
