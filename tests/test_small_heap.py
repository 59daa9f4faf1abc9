"""Test the safeguards that allow repeated study runs in a Spark session with limited driver memory."""

from __future__ import annotations

import re
import threading
import time

import pytest

from natalytics import Study, Warehouse, session
from natalytics.operators import bloom
from natalytics.operators.selective import KeyFilter
from natalytics.plans import study_run
from natalytics.plans.stages import STAGES, order_stages
from natalytics.sources.schemas import HOSPITAL_SCHEMAS
from tests.executed import get_final_plan
from tests.warehouses import write_warehouse


@pytest.mark.parametrize(("heap", "threads"), [(512 << 20, 2), (2 << 30, 8)])
def test_job_concurrency_is_limited_by_driver_heap(heap, threads, spark, monkeypatch):
    def run_task(item):
        time.sleep(0.1)
        return item, threading.get_ident()

    monkeypatch.setattr(session, "driver_heap", lambda _: heap, raising=False)
    items, thread_ids = zip(*session.run_concurrently(spark, run_task, range(24)))
    assert items == tuple(range(24)) and len(set(thread_ids)) <= threads


def test_bloom_filter_shrinks_with_heap_without_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(bloom, "driver_heap", lambda _: 64 << 10, raising=False)
    keys_df = spark.range(3000)
    bloom_filter = bloom.BloomFilter.of(keys_df, "id", 3000)
    assert (
        bloom_filter.blocks.count() == 8
        and bloom_filter.sift(keys_df, "id").count() == 3000
    )


def test_large_selection_is_not_broadcast_when_only_keys_are_used(spark, settings):
    session.configure_compression_sizing(spark)
    settings({"spark.sql.autoBroadcastJoinThreshold": 100_000})
    selected_df = spark.range(5000).selectExpr(
        "id", "sha2(string(id), 256) AS label", "md5(string(id)) AS note"
    )
    facts_df = spark.range(20_000).selectExpr("id", "md5(string(id)) AS fact")
    joined_df = KeyFilter(selected_df, "id").join(facts_df).select("id", "fact")
    assert (
        not re.search("BroadcastHashJoin .*Inner", get_final_plan(joined_df))
        and joined_df.count() == 5000
    )


def test_versions_match_per_table_fingerprints(spark, tmp_path):
    source = Warehouse(spark, write_warehouse(tmp_path))
    (tmp_path / "no_files.parquet").mkdir()
    table_names = [*HOSPITAL_SCHEMAS, "no_files"]
    assert source.versions(table_names) == {
        name: source.fingerprint([name]) for name in table_names
    }
    assert source.versions([]) == {}


def test_unchanged_rerun_launches_fewer_spark_jobs_than_tables(spark, tmp_path):
    study = Study.open(spark, write_warehouse(tmp_path / "source"))
    sc = spark.sparkContext
    run = study_run.StudyRun(study, str(tmp_path))
    row_counts = {
        name: row_count for row_count, name in enumerate([*STAGES, study_run.MATRIX])
    }
    for name, row_count in row_counts.items():
        run.table(name).replace(spark.range(row_count, numPartitions=1), run.tags[name])

    sc.setLocalProperty("spark.jobGroup.id", "rerun")
    try:
        report_df = study_run.study_selective_rerun.on(study, output=str(tmp_path))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup("rerun")) < len(row_counts)
    assert {row.stage: row.row_count for row in report_df.collect()} == row_counts


def test_first_scheduled_stages_depend_on_different_extracts():
    order = order_stages(STAGES)
    assert order[:4] == [
        "blood_loss_totals",
        "pregnancy_labs",
        "medication_flags",
        "delivery_cohort",
    ]
    assert sorted(order) == sorted(STAGES)
