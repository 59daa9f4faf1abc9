"""The feature matrix completeness profile keeps only a few bytes per delivery, regardless of column count."""

from __future__ import annotations

from pyspark.sql import functions as F

from natalytics.plans.matrix import REPEATING_COLUMNS
from natalytics.quality.cohort_checks import profile_matrix
from tests.comparing import assert_same_rows, collect_rows
from tests.executed import measured


def test_aggregates_deliveries_before_unpivoting(spark):
    csn, steps = F.col("id") % 100, range(1, 41)
    columns = {"csn": csn, "delivery_time": F.lit(None).cast("timestamp_ntz")}
    columns |= {f"every_{step}": F.when(csn % step == 0, 0) for step in steps}
    columns |= dict.fromkeys(
        REPEATING_COLUMNS, F.when(F.col("id").between(20, 149), "")
    )
    profile_df = profile_matrix(spark.range(200).withColumns(columns).drop("id"))

    counts = {"delivery_time": (0, 0)} | dict.fromkeys(REPEATING_COLUMNS, (100, 70))
    counts |= {f"every_{step}": (len(range(0, 100, step)), 0) for step in steps}
    expected = [
        (name, "unknown", 100, non_null, non_null / 100, varying)
        for name, (non_null, varying) in counts.items()
    ]
    assert measured(profile_df, "GenerateExec", "numOutputRows") == len(expected)
    assert_same_rows(collect_rows(profile_df), expected)
