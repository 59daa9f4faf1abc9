"""Time series jobs for vital signs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from natalytics.features.flowsheet import (
    FLOWSHEET_SORT_COLUMNS,
    select_flowsheet_rows,
    is_flowsheet_item,
    has_encounter_and_time,
    extract_primary_value,
)
from natalytics.functions.aggregates import last_row
from natalytics.functions.clock import elapsed, interval_literal
from natalytics.functions.columns import named, ratio
from natalytics.functions.numbers import (
    is_number_pair,
    number,
    split_pair,
    whole_number,
)
from natalytics.operators.intervals import assign_run_ids
from natalytics.operators.ordered import running_max, scan
from natalytics.operators.rows import union_all
from natalytics.operators.skew import distinct_by_key
from natalytics.study import Study, job

_GRID_HOURS = 12
_FORWARD_FILL_HOURS = 4

_PLAUSIBLE_HEART_RATE = (20, 250)
_PLAUSIBLE_SYSTOLIC = (40, 300)
_PAIRING_MINUTES = 15

# Severe hypertension episodes: thresholds in mmHg, minimum duration, and maximum gap between readings.
_SEVERE_SYSTOLIC, _SEVERE_DIASTOLIC = 160, 110
_SUSTAINED_MINUTES = 15
_MAX_GAP_MINUTES = 60


@job
def hourly_vitals_grid(study: Study) -> DataFrame:
    """Resample vital signs to an hourly grid from 12 hours before to 12 hours after each delivery.

    Readings are forward-filled for up to four hours and never backfilled.
    """
    items = study.site.chart
    vitals = {
        "pulse": items.pulse,
        "sbp": items.pressure,
        "o2sat": items.oxygen,
        "temperature": items.temperature,
    }
    hour_offset = F.ceil(elapsed("delivery_time", "entry_time", "hour"))
    flowsheet_df = study.scan(
        "flowsheet_meas", study.near_deliveries("entry_time", 1, 1)
    ).drop("load_time")
    readings_df = (
        study.scanned_during_stay(select_flowsheet_rows(flowsheet_df, vitals.values()))
        .withColumn("hour_offset", hour_offset)
        .where(
            F.col("hour_offset").between(
                -_GRID_HOURS - _FORWARD_FILL_HOURS, _GRID_HOURS
            )
        )
        .withColumn("reading", number(extract_primary_value(items)))
    )
    grid_offsets = F.explode(F.sequence(F.lit(-_GRID_HOURS), F.lit(_GRID_HOURS))).alias(
        "hour_offset"
    )
    grid_df = study.deliveries.where(F.col("delivery_time").isNotNull()).select(
        "csn", "delivery_time", grid_offsets
    )
    has_reading = F.col("reading").isNotNull()
    latest = {
        name: last_row(
            FLOWSHEET_SORT_COLUMNS,
            "reading",
            where=is_flowsheet_item(item) & has_reading,
        )
        for name, item in vitals.items()
    }
    # Pre-aggregate to one row per encounter and hour, so window partitions stay small however frequent the readings.
    hourly_df = (
        union_all(readings_df, grid_df)
        .groupBy("csn", "delivery_time", "hour_offset")
        .agg(*named(latest))
    )

    running_window = Window.partitionBy("csn").orderBy("hour_offset")
    grid_time = F.col("delivery_time") + interval_literal(1, "hour") * F.col(
        "hour_offset"
    )
    fill_cutoff = grid_time - interval_literal(_FORWARD_FILL_HOURS, "hour")
    filled_vitals = {
        name: F.when(
            F.col(f"{name}.entry_time") >= fill_cutoff, F.col(f"{name}.reading")
        )
        for name in vitals
    }
    return (
        hourly_df.withColumns(
            {name: F.max(name).over(running_window) for name in vitals}
        )
        .where(F.col("hour_offset") >= -_GRID_HOURS)
        .select(
            "csn",
            F.col("hour_offset").cast("int"),
            grid_time.alias("grid_time"),
            *named(filled_vitals),
        )
    )


@job
def shock_index_peaks(study: Study) -> DataFrame:
    """Report each encounter's peak shock index (heart rate / systolic pressure), an early sign of bleeding.

    Each heart rate is paired with the latest pressure at most 15 minutes before it. This as-of join
    sorts both kinds of reading into one sequence and forward-fills the pressure.
    """
    items = study.site.chart
    vitals_df = select_flowsheet_rows(
        study["flowsheet_meas"], [items.pressure, *items.heart_rates]
    ).where(has_encounter_and_time())
    is_heart_rate = F.col("is_rate")
    reading = F.col("reading")
    parsed_cols = {
        "is_rate": is_flowsheet_item(*items.heart_rates),
        "reading": whole_number(extract_primary_value(items)),
    }
    readings_df = distinct_by_key(
        vitals_df.select("csn", *FLOWSHEET_SORT_COLUMNS, *named(parsed_cols)),
        ["csn"],
        census=vitals_df,
    )
    pressure = F.when(
        ~is_heart_rate & reading.between(*_PLAUSIBLE_SYSTOLIC),
        F.struct(*FLOWSHEET_SORT_COLUMNS, reading),
    )
    pressure_first_order = ["entry_time", "is_rate", "fsd_id", "line_no"]
    filled_df = scan(
        readings_df,
        ["csn"],
        pressure_first_order,
        {"pressure": running_max(pressure)},
        census=vitals_df,
    )

    is_recent = F.col("pressure.entry_time") >= F.col("entry_time") - interval_literal(
        _PAIRING_MINUTES, "minute"
    )
    shock_index = ratio(reading, "pressure.reading")
    aggregations = {
        "pair_count": F.count("*"),
        "peak_index": F.max(shock_index),
        "high_pairs": F.count_if(shock_index >= 1),
        "first_high_time": F.min(F.when(shock_index >= 1, F.col("entry_time"))),
    }
    pairs_df = filled_df.where(
        is_heart_rate & reading.between(*_PLAUSIBLE_HEART_RATE) & is_recent
    )
    return pairs_df.groupBy("csn").agg(*named(aggregations))


@job
def severe_pressure_episodes(study: Study) -> DataFrame:
    """Find runs of severely high blood pressure that last 15 minutes or more, to confirm hypertension."""
    bp_df = select_flowsheet_rows(
        study["flowsheet_meas"], [study.site.chart.pressure]
    ).where(has_encounter_and_time())
    systolic, diastolic = (whole_number(part) for part in split_pair("meas_value"))
    valid_df = (
        bp_df.where(is_number_pair("meas_value"))
        .select("csn", *FLOWSHEET_SORT_COLUMNS, "meas_value")
        .distinct()
    )
    readings_df = valid_df.select(
        "csn", *FLOWSHEET_SORT_COLUMNS, systolic.alias("sbp"), diastolic.alias("dbp")
    )
    is_severe = (F.col("sbp") >= _SEVERE_SYSTOLIC) | (F.col("dbp") >= _SEVERE_DIASTOLIC)
    aggregations = {
        "start_time": F.min("entry_time"),
        "end_time": F.max("entry_time"),
        "readings": F.count("*"),
        "max_sbp": F.max("sbp"),
        "max_dbp": F.max("dbp"),
    }
    return (
        assign_run_ids(
            readings_df,
            ["csn"],
            FLOWSHEET_SORT_COLUMNS,
            is_severe,
            interval_literal(_MAX_GAP_MINUTES, "minute"),
            census=bp_df,
        )
        .groupBy("csn", "run")
        .agg(*named(aggregations))
        .where(
            F.col("end_time")
            >= F.col("start_time") + interval_literal(_SUSTAINED_MINUTES, "minute")
        )
        .drop("run")
    )
