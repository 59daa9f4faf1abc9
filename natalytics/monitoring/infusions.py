"""Time series jobs for infusions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalytics.features.flowsheet import (
    FLOWSHEET_SORT_COLUMNS,
    select_flowsheet_rows,
    is_flowsheet_item,
    has_encounter_and_time,
)
from natalytics.features.medications import LABOR_INFUSIONS, build_infusion_intervals
from natalytics.functions.columns import flag, named, ratio
from natalytics.functions.numbers import number
from natalytics.operators.intervals import (
    assign_overlap_groups,
    aggregate_within_intervals,
)
from natalytics.operators.selective import KeyFilter
from natalytics.operators.skew import distinct_by_key
from natalytics.operators.staging import stage
from natalytics.study import Study, job


@job
def infusion_courses(study: Study) -> DataFrame:
    """Merge an encounter's overlapping or adjacent infusions of the same generic drug into courses, across orders."""
    aggregations = {
        "start_time": F.min("start_time"),
        "end_time": F.max("end_time"),
        "interval_count": F.count("*"),
        "order_count": F.count_distinct("order_med_id"),
        "peak_rate": F.max("infusion_rate"),
    }
    groups_df = assign_overlap_groups(
        build_infusion_intervals(study),
        ["csn", "generic_code"],
        identity=["order_med_id", "line_no"],
    )
    return (
        groups_df.groupBy("csn", "generic_code", "chain")
        .agg(*named(aggregations))
        .drop("chain")
    )


@job
def vitals_during_infusion(study: Study) -> DataFrame:
    """Summarize heart rate, respiratory rate and oxygen saturation per oxytocin or magnesium infusion interval."""
    items = study.site.chart
    key_cols = ["order_med_id", "line_no", "csn", "start_time", "end_time"]
    intervals_df = stage(
        build_infusion_intervals(study, LABOR_INFUSIONS).select(*key_cols), "infusions"
    )
    vitals_df = select_flowsheet_rows(
        study["flowsheet_meas"], [*items.heart_rates, items.respirations, items.oxygen]
    )
    vitals_df = vitals_df.where(has_encounter_and_time()).select(
        "csn", *FLOWSHEET_SORT_COLUMNS, "flo_meas_id", "meas_value"
    )
    filtered_df = KeyFilter(intervals_df.select("csn").distinct(), "csn").sift(
        vitals_df
    )
    parsed_df = filtered_df.withColumn("reading", number("meas_value")).drop(
        "meas_value"
    )
    readings_df = distinct_by_key(parsed_df, ["csn"], census=vitals_df)
    reading = F.col("reading")
    heart_rate = F.when(is_flowsheet_item(*items.heart_rates), reading)
    points_df = readings_df.withColumns(
        {
            "heart_readings": flag(heart_rate.isNotNull()),
            "heart_total": heart_rate,
            "min_respirations": F.when(is_flowsheet_item(items.respirations), reading),
            "min_o2sat": F.when(is_flowsheet_item(items.oxygen), reading),
        }
    )
    aggregations = {
        "heart_readings": F.sum,
        "heart_total": F.sum,
        "min_respirations": F.min,
        "min_o2sat": F.min,
    }
    return aggregate_within_intervals(
        intervals_df, points_df, "csn", "entry_time", aggregations
    ).select(
        *key_cols,
        F.zeroifnull("heart_readings").alias("heart_readings"),
        ratio("heart_total", "heart_readings").alias("mean_heart_rate"),
        "min_respirations",
        "min_o2sat",
    )
