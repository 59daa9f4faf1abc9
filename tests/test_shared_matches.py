"""Test that feature conditions on the same array column are merged into one predicate."""

from __future__ import annotations

from natalytics.functions.matching import matches, matches_any
from tests.comparing import collect_rows
from tests.warehouses import make_df


def test_matches_any_merges_array_predicates_without_changing_results(spark):
    tags = [None, [], [None], ["a"], [None, "c"], ["d"], ["d"], ["x"]]
    df = make_df(spark, list(enumerate(tags)), "id int, tags array<string>")
    alternatives = [{"tags": {"has": target}} for target in ("a", ["b", "c"], [])]
    alternatives += [{"tags": {"has": "d"}, "id": 5}, {"any": [{"id": 0}]}]
    merged_predicate = matches_any(alternatives)
    assert (
        str(merged_predicate).count("arrays_overlap"),
        str(merged_predicate).count("array_contains"),
    ) == (1, 1)
    assert collect_rows(df.where(merged_predicate)) == collect_rows(
        df.where(matches({"any": alternatives}))
    )
    assert [row.id for row in df.where(merged_predicate).collect()] == [0, 3, 4, 5]
    assert [df.where(matches_any(conditions)).count() for conditions in ([], [{}])] == [
        0,
        8,
    ]
