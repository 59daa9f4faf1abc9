"""Test shuffle volume when pivoting measures from long to wide format."""

from __future__ import annotations

from natalytics.operators.measures import PivotSpec, pivot_measures
from tests.comparing import assert_same_rows, collect_rows
from tests.executed import count_shuffled_rows


def test_pivot_shuffles_one_row_per_key_regardless_of_code_count(spark):
    columns = (
        "id DIV 20 AS stay",
        "string(id % 10) AS code",
        "string(id) AS text",
        "-id AS time",
    )
    df = spark.range(1000, numPartitions=2).selectExpr(*columns)
    offsets = {"first_text": 10, "last_text": 0, "min_number": 0, "max_number": 10}
    specs = {
        f"{agg_name}_{code}": PivotSpec(str(code), agg_name)
        for code in range(10)
        for agg_name in offsets
    }
    wide_df = pivot_measures(df, ["stay"], "code", "text", ["time"], specs)

    def get_expected_value(stay, spec):
        value = 20 * stay + int(spec.code) + offsets[spec.figure]
        return str(value) if spec.figure.endswith("text") else value

    assert count_shuffled_rows(wide_df) == 50
    assert_same_rows(
        collect_rows(wide_df),
        [
            (stay, *(get_expected_value(stay, spec) for spec in specs.values()))
            for stay in range(50)
        ],
    )
