"""Streaming jobs for flowsheet measurements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalytics.cohort import REGISTRIES
from natalytics.config import FlowsheetItems
from natalytics.features.flowsheet import (
    FLOWSHEET_SORT_COLUMNS,
    select_flowsheet_rows,
    is_flowsheet_item,
    has_encounter_and_time,
    extract_primary_value,
    split_blood_pressures,
    get_vital_sign_codes,
)
from natalytics.functions.aggregates import first_row, last_row
from natalytics.functions.clock import (
    to_calendar_date,
    to_time_ordinal,
    interval_literal,
)
from natalytics.functions.columns import named
from natalytics.functions.labels import classify, recode
from natalytics.functions.numbers import number, whole_number
from natalytics.operators.extents import find_covering_ranges, in_ranges
from natalytics.operators.ordered import row_position, running_sum, scan
from natalytics.operators.staging import stage
from natalytics.sources.stored import StoredTable
from natalytics.streaming.sinks import StreamRun
from natalytics.study import Study, job

_MAX_LATENESS_HOURS = 48
_ALERT_LEVELS_ML = [500, 1000, 1500]
_ALERT_SCHEMA = "csn bigint, level_ml int, alert_time timestamp_ntz, loss_at_alert bigint, entries bigint"
_VITALS_SCHEMA = """
    csn bigint, measure string, first struct<entry_time: timestamp_ntz, fsd_id: bigint, line_no: int, reading: int>,
    min_reading int, max_reading int"""

# Thresholds for abnormal vital signs, and the number of abnormal readings in an hour that triggers a warning.
_HIGHEST_HEART_RATE = 120
_LOWEST_SYSTOLIC = 90
_LOWEST_OXYGEN = 95
_MIN_ABNORMAL_FOR_WARNING = 2


@job
def stream_flowsheet_ingest(
    study: Study, *, output: str | None = None, every: str | None = None
) -> DataFrame:
    """Ingest the flowsheet stream into a deduplicated table and return daily ingestion metrics.

    Stateful deduplication would make the streaming state as large as the table. Duplicates share a load
    time, so each micro-batch is instead anti-joined against the stored rows in its load time ranges.
    """
    run = StreamRun(study.spark, output, every)
    stream_df = study.source.feed("flowsheet_meas")
    table = run.table(
        "measurements", stream_df.schema, place=to_time_ordinal("load_time", "minute")
    )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        if minute_ranges := find_covering_ranges(batch_df, table.place):
            existing_df = table.read(extents=minute_ranges)
            table.add(
                batch_df.distinct().join(
                    existing_df, ["fsd_id", "line_no"], "left_anti"
                ),
                tag,
                extents=minute_ranges,
            )

    run.consume(stream_df, process_batch)
    aggregates = {
        "measurements": F.count("*"),
        "encounters": F.count_distinct("pat_enc_csn_id"),
        "late_rows": F.count_if(
            F.col("load_time")
            > F.col("entry_time") + interval_literal(_MAX_LATENESS_HOURS, "hour")
        ),
        "untimed_rows": F.count_if(F.col("entry_time").isNull()),
    }
    return (
        table.read()
        .groupBy(to_calendar_date("load_time").alias("load_date"))
        .agg(*named(aggregates))
    )


@job
def stream_blood_loss_alerts(
    study: Study, *, output: str | None = None, every: str | None = None
) -> DataFrame:
    """Track cumulative blood loss per encounter and alert when it reaches 500, 1000 and 1500 mL.

    A late-arriving entry can only move alerts earlier. Entries after the highest threshold is reached are
    therefore discarded, and each micro-batch recomputes the affected encounters from the few that remain.
    """
    run = StreamRun(study.spark, output, every)
    stream_df = (
        select_flowsheet_rows(
            study.source.feed("flowsheet_meas"), study.site.chart.losses
        )
        .select(
            "csn", *FLOWSHEET_SORT_COLUMNS, whole_number("meas_value").alias("loss")
        )
        .where(has_encounter_and_time() & (F.col("loss") > 0))
    )
    entries_table = run.table(
        "entries", stream_df.schema, key=["csn", "fsd_id", "line_no"], place="csn"
    )
    alerts_table = run.table("alerts", _ALERT_SCHEMA, key=["csn", "level_ml"])

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        batch_df = stage(batch_df.distinct(), "losses")
        csn_ranges = find_covering_ranges(batch_df, "csn")
        if not csn_ranges:
            return
        entries_df = entries_table.read(
            matching=batch_df.select("csn"), extents=csn_ranges
        ).unionByName(batch_df)
        running_aggs = {"loss_at_alert": running_sum("loss"), "entries": row_position()}
        total = F.col("loss_at_alert")
        previous_total = F.col("loss_at_alert") - F.col("loss")
        totals_df = scan(
            entries_df.distinct(),
            ["csn"],
            FLOWSHEET_SORT_COLUMNS,
            running_aggs,
            census=entries_df,
        )
        retained_df = stage(
            totals_df.where(previous_total < max(_ALERT_LEVELS_ML)), "running-losses"
        )
        crossed_levels = F.filter(
            F.lit(_ALERT_LEVELS_ML),
            lambda level: (previous_total < level) & (level <= total),
        )
        alert_cols = named(
            {"level_ml": F.explode(crossed_levels), "alert_time": "entry_time"}
        )
        entries_table.add(
            retained_df.select(*stream_df.columns), tag, extents=csn_ranges
        )
        alerts_table.add(retained_df.select("csn", *alert_cols, *running_aggs), tag)

    run.consume(stream_df, process_batch)
    return alerts_table.read()


@job
def stream_latest_vitals(
    study: Study, *, output: str | None = None, every: str | None = None
) -> DataFrame:
    """Maintain each patient's latest vital signs and body measurements for lookup at admission."""
    key = ["pat_id", "flo_meas_id"]
    latest_df = (
        select_flowsheet_rows(
            study.source.feed("flowsheet_meas"), study.site.chart.measurements
        )
        .dropna(subset=["pat_id", "entry_time", "meas_value"])
        .groupBy(*key)
        .agg(last_row(FLOWSHEET_SORT_COLUMNS, "meas_value", "csn").alias("last"))
        .select(
            *key,
            *(
                f"last.{name}"
                for name in ("meas_value", "entry_time", "csn", "fsd_id", "line_no")
            ),
        )
    )
    return StreamRun(study.spark, output, every).keep_current(
        "latest_vitals", latest_df, key
    )


def _aggregate_vitals(
    flowsheet_df: DataFrame, deliveries_df: DataFrame, items: FlowsheetItems
) -> DataFrame:
    """Compute the first, minimum and maximum reading per delivery and vital sign, up to the delivery time."""
    vitals_df = (
        select_flowsheet_rows(flowsheet_df, items.vitals)
        .drop("pat_id", "load_time")
        .distinct()
        .join(deliveries_df, "csn")
    )
    measure = recode(
        "flo_meas_id",
        {sign: [code] for sign, code in get_vital_sign_codes(items).items()},
    )
    aggregates = {
        "first": first_row(FLOWSHEET_SORT_COLUMNS, "reading"),
        "min_reading": F.min("reading"),
        "max_reading": F.max("reading"),
    }
    return (
        split_blood_pressures(
            vitals_df.where(F.col("entry_time") <= F.col("delivery_time")), items
        )
        .withColumns({"measure": measure, "reading": whole_number("meas_value")})
        .dropna(subset="reading")
        .groupBy("csn", "measure")
        .agg(*named(aggregates))
    )


def _sync_cohort(
    study: Study, cohort_table: StoredTable, vitals_table: StoredTable
) -> None:
    """If the registries have changed, refresh the stored deliveries and recompute vitals for those that changed."""
    registry_fingerprint = study.source.fingerprint(REGISTRIES)
    if cohort_table.tag == registry_fingerprint:
        return
    study = study.reopened()
    deliveries_df = study.deliveries.select("csn", "delivery_time")
    if vitals_table.exists:
        previous_df = cohort_table.read()
        changed_df = stage(
            deliveries_df.subtract(previous_df)
            .unionByName(previous_df.subtract(deliveries_df))
            .select("csn"),
            "changed",
        )
        if csn_ranges := find_covering_ranges(changed_df, "csn"):
            flowsheet_df = study["flowsheet_meas"].where(
                in_ranges("pat_enc_csn_id", csn_ranges)
            )
            recomputed_df = _aggregate_vitals(
                flowsheet_df,
                deliveries_df.join(changed_df, "csn", "left_semi"),
                study.site.chart,
            )
            if vitals_table.read(matching=changed_df, extents=csn_ranges).isEmpty():
                vitals_table.add(recomputed_df, extents=csn_ranges)
            else:
                vitals_table.replace(
                    vitals_table.read()
                    .join(changed_df, "csn", "left_anti")
                    .unionByName(recomputed_df)
                )
    cohort_table.replace(deliveries_df, registry_fingerprint)


@job
def stream_delivery_vitals(
    study: Study, *, output: str | None = None, every: str | None = None
) -> DataFrame:
    """Maintain the first, minimum and maximum parseable value of each vital sign before a delivery.

    Vital signs are usually charted before the birth record exists, so at startup and before each micro-batch the job
    detects inserted, updated and deleted deliveries and backfills their encounters from the flowsheet. Each
    micro-batch uses a batch join, because Spark splits skewed join keys in batch queries but not in stateful streams.
    """
    items = study.site.chart
    run = StreamRun(study.spark, output, every)
    cohort_table = run.table("deliveries")
    vitals_table = run.table(
        "delivery_vitals", _VITALS_SCHEMA, key=["csn", "measure"], place="csn"
    )
    merge_aggs = {
        "first": F.min("first"),
        "min_reading": F.min("min_reading"),
        "max_reading": F.max("max_reading"),
    }

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        _sync_cohort(study, cohort_table, vitals_table)
        if csn_ranges := find_covering_ranges(batch_df, "pat_enc_csn_id"):
            vitals_table.merge(
                _aggregate_vitals(batch_df, cohort_table.read(), items),
                merge_aggs,
                tag,
                extents=csn_ranges,
            )

    _sync_cohort(study, cohort_table, vitals_table)
    stream_df = study.source.feed("flowsheet_meas").where(
        is_flowsheet_item(*items.vitals)
    )
    run.consume(stream_df.drop("pat_id", "load_time"), process_batch)
    first_reading_cols = named(
        {"first_reading": "first.reading", "first_time": "first.entry_time"}
    )
    return vitals_table.read().select(
        *vitals_table.key, *first_reading_cols, "min_reading", "max_reading"
    )


@job
def stream_early_warning_windows(
    study: Study, *, output: str | None = None, every: str | None = None
) -> DataFrame:
    """Flag one-hour windows, sliding every 30 minutes, in which an encounter has repeated abnormal vital signs.

    The stream is stateless. Abnormal rows are stored clustered by event time, and each micro-batch recomputes
    the affected windows from them, so a late-arriving row can still trigger a warning.
    """
    items = study.site.chart
    reading = number(extract_primary_value(items))
    abnormal_conditions = {
        "fast_heart": is_flowsheet_item(*items.heart_rates)
        & (reading > _HIGHEST_HEART_RATE),
        "low_pressure": is_flowsheet_item(items.pressure)
        & (reading < _LOWEST_SYSTOLIC),
        "low_oxygen": is_flowsheet_item(items.oxygen) & (reading < _LOWEST_OXYGEN),
    }
    vitals_df = select_flowsheet_rows(
        study.source.feed("flowsheet_meas"),
        [*items.heart_rates, items.pressure, items.oxygen],
    )
    stream_df = vitals_df.select(
        "csn", *FLOWSHEET_SORT_COLUMNS, classify(abnormal_conditions).alias("sign")
    ).dropna()

    def count_by_window(abnormal_df: DataFrame) -> DataFrame:
        windows = abnormal_df.distinct().groupBy(
            "csn", F.window("entry_time", "1 hour", "30 minutes")
        )
        counts_df = windows.agg(
            *(
                F.count_if(F.col("sign") == sign).alias(sign)
                for sign in abnormal_conditions
            )
        )
        return counts_df.select(
            "csn", F.col("window.start").alias("window_start"), *abnormal_conditions
        )

    run = StreamRun(study.spark, output, every)
    abnormal_table = run.table(
        "abnormal", stream_df.schema, place=to_time_ordinal("entry_time", "hour")
    )
    warnings_table = run.table(
        "windows", count_by_window(stream_df).schema, key=["csn", "window_start"]
    )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        batch_df = stage(batch_df.distinct(), "abnormal")
        if hour_ranges := find_covering_ranges(batch_df, abnormal_table.place):
            abnormal_table.add(batch_df, tag, extents=hour_ranges)
            nearby_df = abnormal_table.read(
                matching=batch_df.select("csn"),
                extents=[(low - 1, high + 1) for low, high in hour_ranges],
            )
            affected_df = count_by_window(nearby_df).join(
                count_by_window(batch_df), warnings_table.key, "left_semi"
            )
            warnings_table.add(
                affected_df.where(
                    sum(map(F.col, abnormal_conditions)) >= _MIN_ABNORMAL_FOR_WARNING
                ),
                tag,
            )

    run.consume(stream_df, process_batch)
    return warnings_table.read()
