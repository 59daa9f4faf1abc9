"""Select the index events that make up a study cohort."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from natalytics.functions.clock import in_window
from natalytics.functions.columns import ColumnOrName, named


def build_cohort(
    events_df: DataFrame,
    key: str,
    aggregations: Mapping[str, ColumnOrName],
    *,
    time: str,
    start: date | None = None,
    end: date | None = None,
    required: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Aggregate the events in ``[start, end)`` to one row per non-null ``key``.

    ``required`` maps a join key to a table that must contain its value exactly once; that table's columns are
    added and can serve as later join keys. The joins run after the aggregation, so they cannot fan out rows.
    """
    filtered_df = events_df.where(in_window(time, start, end)).dropna(subset=key)
    cohort_df = filtered_df.groupBy(key).agg(*named(aggregations))
    for join_key, required_df in (required or {}).items():
        cohort_df = cohort_df.join(required_df, join_key)
    return cohort_df
