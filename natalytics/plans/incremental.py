"""Incrementally update stored tables as study periods are added and flowsheet loads arrive."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalytics.cohort import find_deliveries
from natalytics.config import FlowsheetItems, StudyPeriod
from natalytics.features.flowsheet import select_flowsheet_rows, is_flowsheet_item
from natalytics.functions.aggregates import count_distinct_lines
from natalytics.functions.clock import (
    from_time_ordinal,
    timestamp_literal,
    to_time_ordinal,
)
from natalytics.functions.columns import named
from natalytics.functions.labels import classify
from natalytics.functions.numbers import whole_number
from natalytics.operators.assembly import assemble_features
from natalytics.operators.extents import find_covering_ranges, in_ranges
from natalytics.operators.staging import stage
from natalytics.sources.intake import taking_in
from natalytics.sources.scratch import new_scratch_path
from natalytics.sources.stored import StoredTable
from natalytics.study import Study, job

_DEFAULT_PERIODS = (
    StudyPeriod(date(2023, 7, 6), date(2023, 11, 1)),
    StudyPeriod(date(2023, 10, 1), date(2024, 2, 1)),
)


def _get_or_create_run_number(runs: StoredTable, period: StudyPeriod) -> int:
    """Return the period's run number, registering the next number if the period is new."""
    run_by_period = (
        {StudyPeriod(row.start, row.end): row.run for row in runs.read().collect()}
        if runs.exists
        else {}
    )
    if period not in run_by_period:
        run_by_period[period] = len(run_by_period) + 1
        entry = {
            "run": F.lit(run_by_period[period]),
            "start": F.lit(period.start),
            "end": F.lit(period.end),
        }
        runs.add(runs.spark.range(1, numPartitions=1).select(*named(entry)))
    return run_by_period[period]


def upsert_period(
    study: Study, cohort: StoredTable, period: StudyPeriod, run: int
) -> None:
    """Upsert the period's deliveries into a table keyed by ``csn``, recording each delivery's first and last run."""
    deliveries = find_deliveries(study.tables, study.site.registry, period).select(
        "csn",
        "pat_id",
        "delivery_time",
        "recorded_loss",
        "gestation",
        F.col("birth_count").cast("int"),
    )
    first_run = F.lit(run)
    if cohort.exists:
        deliveries = deliveries.join(
            cohort.read().select("csn", "first_run"), "csn", "left"
        )
        first_run = F.least("first_run", first_run)
    cohort.add(deliveries.withColumns({"first_run": first_run, "last_run": F.lit(run)}))


@job
def study_period_upsert(
    study: Study,
    *,
    periods: Sequence[StudyPeriod] = _DEFAULT_PERIODS,
    output: str | None = None,
) -> DataFrame:
    """Upsert overlapping periods into a stored cohort; later periods update matching deliveries.

    Run numbers are persisted in ``<output>/runs``, so the result is the same whether the periods are passed in one
    call or several.
    """
    output = output or new_scratch_path(study.spark, "upsert")
    cohort = StoredTable(study.spark, f"{output}/cohort", key=["csn"])
    runs = StoredTable(study.spark, f"{output}/runs")
    for period in periods:
        upsert_period(study, cohort, period, _get_or_create_run_number(runs, period))
    return cohort.read()


def _compute_chart_features(
    deliveries: DataFrame, flowsheet: DataFrame, items: FlowsheetItems
) -> DataFrame:
    """Compute chart features for the ``deliveries`` that have rows in ``flowsheet``."""
    line_block, line_count = count_distinct_lines("line_no")
    # Keep row-level detail for blood loss and pulse readings. Other rows are only counted, per block of lines.
    detail = F.struct(
        "line_no",
        "flo_meas_id",
        "entry_time",
        whole_number("meas_value").alias("reading"),
    )
    preaggregated = (
        select_flowsheet_rows(flowsheet)
        .groupBy(
            "csn",
            "fsd_id",
            line_block,
            F.when(is_flowsheet_item(items.pulse, *items.losses), detail).alias(
                "detail"
            ),
        )
        .agg(
            line_count.alias("lines"),
            F.min("load_time").alias("first_load"),
            F.max("load_time").alias("last_load"),
        )
        .select("csn", "lines", "first_load", "last_load", "detail.*")
    )
    is_predelivery_pulse = is_flowsheet_item(items.pulse) & (
        F.col("entry_time") <= F.col("delivery_time")
    )
    features = {
        "measurements": F.sum("lines"),
        "charted_loss": F.zeroifnull(
            F.sum(F.when(is_flowsheet_item(*items.losses), F.col("reading")))
        ),
        "max_pulse": F.max(F.when(is_predelivery_pulse, F.col("reading"))),
        "first_load_time": F.min("first_load"),
        "last_load_time": F.max("last_load"),
    }
    return (
        preaggregated.join(deliveries, "csn")
        .groupBy("csn", "delivery_time")
        .agg(*named(features))
    )


def _rebuild_features(
    study: Study, deliveries: DataFrame, flowsheet: DataFrame
) -> DataFrame:
    """Compute features for all ``deliveries``, zero-filling the totals of those without flowsheet rows."""
    deliveries = deliveries.select("csn", "delivery_time")
    chart_features = _compute_chart_features(
        deliveries, flowsheet, study.site.chart
    ).drop("delivery_time")
    return assemble_features(
        deliveries, "csn", [chart_features], zero_fill=["measurements", "charted_loss"]
    )


def refresh_features(
    study: Study,
    features: StoredTable,
    flowsheet: DataFrame,
    new_rows: DataFrame | None,
) -> None:
    """Incrementally update a table keyed by ``csn`` to match a full rebuild from ``flowsheet``.

    ``new_rows`` must include every row not yet reflected in the table. Deliveries that are new, have new rows or
    have a corrected time are recomputed and replaced, which prevents double counting. Only their encounters are
    read, starting from their first load. Deliveries no longer in the cohort are deleted.
    """
    stored = features.read().withColumnRenamed("delivery_time", "stored_time")
    new_loads = select_flowsheet_rows(
        flowsheet.limit(0) if new_rows is None else new_rows
    )
    new_loads = new_loads.groupBy("csn").agg(F.min("load_time").alias("first_new_load"))
    matches_stored = F.col("measurements").isNotNull() & F.col(
        "stored_time"
    ).eqNullSafe(F.col("delivery_time"))
    first_day = F.when(
        matches_stored,
        to_time_ordinal(F.least("first_load_time", "first_new_load"), "day"),
    )
    to_refresh = assemble_features(
        study.deliveries.select("csn", "delivery_time"), "csn", [stored, new_loads]
    )
    to_refresh = to_refresh.where(~matches_stored | F.col("first_new_load").isNotNull())
    to_refresh = stage(
        to_refresh.select("csn", "delivery_time", first_day.alias("first_day")),
        "due-deliveries",
    )

    if encounter_ranges := find_covering_ranges(to_refresh, "csn"):
        earliest_day, null_day_count = to_refresh.agg(
            F.min("first_day"), F.count_if(F.isnull("first_day"))
        ).first()
        source_df = (
            flowsheet
            if null_day_count
            else flowsheet.where(
                F.col("load_time") >= from_time_ordinal(earliest_day, "day")
            )
        )
        features.add(
            _rebuild_features(
                study,
                to_refresh,
                source_df.where(in_ranges("pat_enc_csn_id", encounter_ranges)),
            )
        )
    if not stored.join(study.deliveries, "csn", "left_anti").isEmpty():
        features.replace(features.read(matching=study.deliveries.select("csn")))
    features.tidy()


@job
def late_row_feature_refresh(
    study: Study, *, since: date = date(2023, 11, 1), output: str | None = None
) -> DataFrame:
    """Refresh stored per-delivery chart features and report which changed on or after ``since``.

    The first call stores features from data loaded before that date, then merges in the remaining loads. Later calls
    ingest new flowsheet files regardless of their rows' entry and load times. If the flowsheet is a view,
    they rebuild the features when its version has changed.
    """
    output = output or new_scratch_path(study.spark, "refresh")
    start = timestamp_literal(since)
    features = StoredTable(study.spark, f"{output}/features", key=["csn"])
    with taking_in(
        study.source, "flowsheet_meas", StoredTable(study.spark, f"{output}/files")
    ) as batch:
        flowsheet, new_rows = batch.all_rows, batch.new_rows
        if batch.rewritten or not features.exists:
            features.replace(
                _rebuild_features(
                    study, study.deliveries, flowsheet.where(F.col("load_time") < start)
                )
            )
            new_rows = flowsheet.where(F.col("load_time") >= start)
        refresh_features(study, features, flowsheet, new_rows)
    state_conditions = {
        "inserted": F.col("first_load_time") >= start,
        "unchanged": F.col("last_load_time") < start,
    }
    charted = features.read().where(F.col("measurements") > 0)
    return charted.withColumn(
        "refresh_state", classify(state_conditions, "updated")
    ).drop("delivery_time", "first_load_time")
