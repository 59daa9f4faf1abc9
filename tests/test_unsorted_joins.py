"""Test that large tables are joined to a cohort without buffering and sorting their partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from natalytics import session
from natalytics.operators.selective import KeyFilter
from natalytics.operators.skew import salted_join
from natalytics.operators.staging import stage
from tests.comparing import assert_same_rows, collect_rows
from tests.conftest import NO_BROADCAST_SETTINGS
from tests.executed import get_final_plan


@pytest.mark.parametrize("hot_rows", [0, 500])
def test_scanned_facts_are_joined_without_a_sort(hot_rows, spark, settings):
    session.configure_compression_sizing(spark)
    settings(NO_BROADCAST_SETTINGS)
    facts = stage(
        spark.range(2000).withColumn("key", F.greatest("id", F.lit(hot_rows))), "facts"
    )
    cohort_keys = spark.range(0, 2000, 2).toDF("key")
    joined = KeyFilter(cohort_keys, "key").join(facts)
    plan = get_final_plan(joined)
    assert "Sort" not in plan and ("_salt" in plan) == bool(hot_rows)
    assert_same_rows(collect_rows(joined), collect_rows(facts.join(cohort_keys, "key")))


def test_oversized_lookup_falls_back_to_sort_merge_join(spark):
    joined = salted_join(
        spark.range(100), spark.range(10**10), "id", strategy="shuffle_hash"
    )
    assert "SortMergeJoin" in joined._jdf.queryExecution().sparkPlan().toString()


def test_only_unshuffled_file_scans_have_deterministic_order(spark):
    scanned = stage(spark.range(10), "scanned")
    dfs = (
        scanned.where("id > 1"),
        scanned.repartition(2),
        scanned.union(spark.range(1)),
    )
    assert list(map(session.has_fixed_order, dfs)) == [True, False, False]
