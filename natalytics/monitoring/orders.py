"""Jobs for transfusion time series and parent-child order chains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalytics.features.blood_bank import get_red_cell_units
from natalytics.functions.clock import interval_literal
from natalytics.functions.columns import any_of, named
from natalytics.operators.hierarchy import find_roots
from natalytics.operators.intervals import count_in_trailing_windows
from natalytics.study import Study, job

# Massive transfusion thresholds: window length in hours -> minimum number of red cell units.
_MASSIVE_UNITS_BY_HOURS = {1: 4, 24: 10}


@job
def massive_transfusion(study: Study) -> DataFrame:
    """Return each encounter's peak red cell units in any 1 and 24 hours, and when the transfusion became massive."""
    windows = {
        f"units_{hours}h": interval_literal(hours, "hour")
        for hours in _MASSIVE_UNITS_BY_HOURS
    }
    is_massive = any_of(
        F.col(f"units_{hours}h") >= min_units
        for hours, min_units in _MASSIVE_UNITS_BY_HOURS.items()
    )
    return (
        count_in_trailing_windows(
            get_red_cell_units(study), ["csn"], "started", windows
        )
        .groupBy("csn")
        .agg(
            F.sum("events").alias("units"),
            *(F.max(name).alias(f"max_{name}") for name in windows),
            F.min(F.when(is_massive, F.col("started"))).alias("massive_time"),
        )
    )


@job
def order_chain_roots(study: Study) -> DataFrame:
    """Resolve every order to its root order, so that repeat orders can be grouped."""
    roots_df = find_roots(study["order_proc"], "order_proc_id", "parent_order_id")
    columns = {
        "root_order_id": "root",
        "chain_depth": F.col("depth").cast("int"),
        "chain_state": "state",
    }
    return roots_df.select("order_proc_id", *named(columns))
