"""Lab features around each delivery. Results are joined by patient, regardless of the ordering encounter."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalytics.functions.clock import (
    Counting,
    compute_expiry_time,
    interval_literal,
    is_within_time_limit,
)
from natalytics.functions.columns import flag, named
from natalytics.functions.labels import classify
from natalytics.functions.numbers import number
from natalytics.operators.anchored import highest, latest
from natalytics.operators.codes import match_rules
from natalytics.operators.pushdown import Between, Condition, OneOf, filter_all
from natalytics.operators.selective import join_where_all
from natalytics.operators.specification import Specification
from natalytics.operators.specified import compute_features
from natalytics.operators.staging import stage
from natalytics.study import Study, job

# Sort results by order time, with tie-breakers that make the ordering deterministic.
LAB_SORT_COLUMNS = ("order_inst", "order_proc_id", "line_no")

# Features of the 'lab' rule set that each get an output column.
ANALYTES = tuple("""
    hemoglobin hematocrit mch mchc mcv rdwcv rdwsd wbc anc platelet
    na k bicarb cl bun creat ast alt ap bili ca ica ldh uric_acid up24h glucose
    """.split())

# Inclusive range, in hour boundaries crossed since delivery, in which a blood count reflects blood loss.
POSTPARTUM_HOURS = (4, 48)
POSTPARTUM_DAYS = math.ceil(POSTPARTUM_HOURS[1] / 24)

# Lookback windows for pregnancy screening tests, routine tests, and glucose (which changes quickly).
_PREGNANCY_LOOKBACK = (9, "month")
_MONTH_LOOKBACK = (1, "month")
_DAY_LOOKBACK = (24, "hour")
_LOOKBACKS = {
    "9 months": _PREGNANCY_LOOKBACK,
    "1 month": _MONTH_LOOKBACK,
    "24 hours": _DAY_LOOKBACK,
}
# Upper bounds in days on the two month-based lookbacks, valid for either counting mode.
_PREGNANCY_DAYS, RECENT_DAYS = (
    31 * (months + 1) for months, _ in (_PREGNANCY_LOOKBACK, _MONTH_LOOKBACK)
)

# Key in `study.tables` for an optional pre-joined extract used by `get_lab_results`.
MATERNAL_RESULTS_KEY = "mothers_results"


def is_component(*components: str) -> Column:
    """Check whether a result belongs to one of the given lab components."""
    return F.col("component_id").isin(*components)


def build_component_filter(*components: str) -> OneOf:
    """Build the pushdown filter equivalent of `is_component`."""
    return OneOf("component_id", components)


def mothers_orders(study: Study, *conditions: Condition) -> DataFrame:
    """Return ``order_proc_id``, ``pat_id`` and ``order_inst`` for the study mothers' orders matching the conditions."""
    orders = study.scan("order_proc", *conditions).select(
        "order_proc_id", "pat_id", "order_inst"
    )
    return study.anchors.relevant(study.mothers.sift(orders))


def get_lab_results(study: Study, *conditions: Condition) -> DataFrame:
    """Return the study mothers' lab results matching the conditions, with ``pat_id`` and ``order_inst``."""
    extract = study.tables.get(MATERNAL_RESULTS_KEY)
    if extract is not None:
        return filter_all(extract, conditions)
    scan_results = partial(study.scan, "order_results")
    scan_orders = partial(mothers_orders, study)
    return join_where_all(scan_results, scan_orders, "order_proc_id", conditions)


def get_analytes_by_component(study: Study) -> DataFrame:
    """Map each observed ``component_id`` that matches the 'lab' rule set to an array of ``analytes``."""
    matches = match_rules(
        study["order_results"].select("component_id").distinct(),
        "component_id",
        study.rules("lab"),
    )
    return stage(
        matches.groupBy("component_id").agg(F.collect_set("feature").alias("analytes")),
        "analytes",
    )


def build_recent_order_filter(study: Study) -> Between:
    """Build a filter for orders that could fall in the month of any delivery or the preceding month."""
    return study.near_deliveries("order_inst", RECENT_DAYS, 0)


def build_postpartum_result_filter(study: Study) -> Between:
    """Build a filter for results that could fall within `POSTPARTUM_HOURS` of any delivery."""
    return study.near_deliveries("result_date", 0, POSTPARTUM_DAYS)


def _get_latest_recent_results(study: Study, counting: Counting) -> DataFrame:
    """Return the latest result within the lookback window per delivery, component and ``analyte``."""
    analytes = get_analytes_by_component(study)
    results = get_lab_results(study, build_recent_order_filter(study)).join(
        analytes, "component_id", "left_semi"
    )
    aggregations = {"last": latest(LAB_SORT_COLUMNS, "ord_value")}
    horizon = interval_literal(RECENT_DAYS, "day")
    latest_results = study.anchors.as_of(
        results,
        aggregations,
        time="order_inst",
        at="delivery_time",
        by=["component_id"],
        horizon=horizon,
    )
    return (
        latest_results.where(
            is_within_time_limit(
                "last.order_inst", "anchor_time", *_MONTH_LOOKBACK, counting
            )
        )
        .join(analytes, "component_id")
        .withColumn("analyte", F.explode("analytes"))
        .where(
            (F.col("analyte") != "glucose")
            | is_within_time_limit(
                "last.order_inst", "anchor_time", *_DAY_LOOKBACK, counting
            )
        )
        .select("csn", "analyte", "last.ord_value")
    )


def _build_merged_analyte_spec(counting: Counting, reported: bool) -> Specification:
    """Build a spec for each analyte's maximum over its components' latest values, plus ``_drawn`` for any recent test."""

    def build_lookback_options(limit: int, unit: str) -> dict[str, object]:
        window = {
            "farthest": limit,
            "unit": unit,
            "counting": counting,
            "known": "result_date" if reported else None,
        }
        return {"on": "entity", "window": window}

    merge_options = {
        "latest_per": ["component_id", "analytes"],
        "ties": LAB_SORT_COLUMNS[1:],
        "reduce": "max",
        "value": "ord_value",
    }
    analyte_features = [
        {"name": name, "match": {"analytes": {"has": name}}}
        | build_lookback_options(
            *(_DAY_LOOKBACK if name == "glucose" else _MONTH_LOOKBACK)
        )
        | merge_options
        for name in ANALYTES
    ]
    return Specification.parse(
        [
            {"name": "_drawn"} | build_lookback_options(*_MONTH_LOOKBACK),
            *analyte_features,
        ]
    )


@job
def pregnancy_labs(study: Study, *, counting: Counting = "boundary") -> DataFrame:
    """Return each pregnancy's group B strep status and latest glucose tolerance results.

    Only tests ordered within nine months before the delivery are included. Any positive strep screen
    takes precedence over negative ones.
    """
    codes = study.site.labs
    strep_text_by_status = {1: codes.strep_positive, 0: codes.strep_negative}
    aggregations = {"last": latest(LAB_SORT_COLUMNS, "ord_value")}
    for status, text in strep_text_by_status.items():
        has_status = is_component(codes.strep) & (
            study.site.comparable("ord_value") == text
        )
        aggregations[f"screen_{status}"] = highest(
            F.when(has_status, F.col("order_inst"))
        )
    screening_filter = build_component_filter(
        codes.strep, *codes.glucose_tolerance.values()
    )
    latest_results = study.anchors.as_of(
        get_lab_results(
            study,
            screening_filter,
            study.near_deliveries("order_inst", _PREGNANCY_DAYS, 0),
        ),
        aggregations,
        time="order_inst",
        at="delivery_time",
        by=["component_id"],
        inclusive=False,
        horizon=interval_literal(_PREGNANCY_DAYS, "day"),
    )

    def is_during_pregnancy(time: str) -> Column:
        return is_within_time_limit(time, "anchor_time", *_PREGNANCY_LOOKBACK, counting)

    columns = {
        "gbs": F.max(
            classify(
                {
                    status: is_during_pregnancy(f"screen_{status}")
                    for status in strep_text_by_status
                }
            )
        )
    }
    for name, code in codes.glucose_tolerance.items():
        columns[name] = F.max(F.when(is_component(code), F.col("last.ord_value")))
    return (
        latest_results.where(is_during_pregnancy("last.order_inst"))
        .groupBy("csn", "pat_id")
        .agg(*named(columns))
    )


@job
def predelivery_labs(
    study: Study,
    *,
    numeric: bool = False,
    reported: bool = False,
    counting: Counting = "boundary",
) -> DataFrame:
    """Return the latest predelivery value of 26 analytes from the delivery month or the preceding month.

    A site has several components per analyte. Their latest results are merged by lexicographic maximum,
    so '9.8' ranks above '10.2'; set ``numeric`` to use the numeric maximum instead. A test is included
    from its order time or, with ``reported``, only once its result is also available.
    """
    time_filters = [
        build_recent_order_filter(study),
        *([study.near_deliveries("result_date", None, 0)] if reported else []),
    ]
    results = get_lab_results(study, *time_filters).join(
        get_analytes_by_component(study), "component_id", "left"
    )
    if numeric:
        results = results.withColumn("ord_value", number("ord_value"))
    spec = _build_merged_analyte_spec(counting, reported)
    features = compute_features(
        study.anchors,
        results,
        spec,
        time="order_inst",
        at="delivery_time",
        having="_drawn",
    )
    return features.drop("delivery_time")


@job
def predelivery_labs_numeric(
    study: Study, *, counting: Counting = "boundary"
) -> DataFrame:
    """List numeric and text aggregates of the `predelivery_labs` analytes, and flag where the two maxima disagree."""
    analyte_stats = (
        _get_latest_recent_results(study, counting)
        .withColumn("number", number("ord_value"))
        .groupBy("csn", "analyte")
        .agg(
            F.count("*").alias("components"),
            F.max("ord_value").alias("text_max"),
            F.min("number").alias("number_min"),
            F.max("number").alias("number_max"),
        )
    )
    numeric_max = F.col("number_max")
    return analyte_stats.withColumn(
        "misleading",
        flag(numeric_max.isNotNull() & ~numeric_max.eqNullSafe(number("text_max"))),
    )


@job
def postpartum_labs(study: Study, *, numeric: bool = False) -> DataFrame:
    """List hemoglobin and hematocrit for each result time 4 to 48 hours after a delivery.

    Results sharing a timestamp are reduced to the lexicographic minimum or, with ``numeric``, the numeric
    minimum. A timestamp that only has results for other tests yields a row with null values.
    """
    codes = study.site.labs
    value = number("ord_value") if numeric else F.col("ord_value")
    columns = {
        "pp_hemoglobin": F.min(F.when(is_component(*codes.hemoglobin), value)),
        "pp_hematocrit": F.min(F.when(is_component(*codes.hematocrit), value)),
    }
    draws = (
        get_lab_results(study, build_postpartum_result_filter(study))
        .groupBy("pat_id", "result_date")
        .agg(*named(columns))
    )
    postpartum_draws = study.anchors.events_between(
        draws, *POSTPARTUM_HOURS, "hour", time="result_date", at="delivery_time"
    )
    return postpartum_draws.select("csn", "result_date", "pat_id", *columns)


@job
def lab_recency_windows(study: Study) -> DataFrame:
    """Count the results in each lookback window, measured by calendar boundaries and by elapsed time."""
    counting_modes: tuple[Counting, ...] = ("boundary", "elapsed")
    results = (
        get_lab_results(study)
        .select("order_proc_id", "line_no", "component_id", "pat_id", "order_inst")
        .distinct()
        .join(get_analytes_by_component(study), "component_id")
        .select("pat_id", "order_inst", F.explode("analytes").alias("analyte"))
    )
    expiry_times = {
        f"{counting} {label}": compute_expiry_time("order_inst", *lookback, counting)
        for label, lookback in _LOOKBACKS.items()
        for counting in counting_modes
    }
    window_counts = study.anchors.count_current(
        results, expiry_times, time="order_inst", at="delivery_time", by=["analyte"]
    )

    def summarize_lookback(label: str) -> Column:
        counts = {counting: F.col(f"{counting} {label}") for counting in counting_modes}
        pair_counts = {
            f"{counting}_pairs": F.sum(count) for counting, count in counts.items()
        }
        delivery_counts = {
            f"{counting}_deliveries": F.count_if(count > 0)
            for counting, count in counts.items()
        }
        return F.struct(
            F.lit(label).alias("lookback"), *named(pair_counts | delivery_counts)
        )

    summaries = F.array(*(summarize_lookback(label) for label in _LOOKBACKS))
    return (
        window_counts.groupBy("analyte")
        .agg(summaries.alias("lines"))
        .select("analyte", F.inline("lines"))
    )
