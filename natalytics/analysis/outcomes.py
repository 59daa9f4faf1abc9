"""Hemorrhage outcome definitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalytics.features.blood_bank import get_transfused_units
from natalytics.features.diagnoses import get_encounters_with_codes, get_icd_codes
from natalytics.features.flowsheet import FLOWSHEET_SORT_COLUMNS, select_flowsheet_rows
from natalytics.features.labs import (
    POSTPARTUM_DAYS,
    POSTPARTUM_HOURS,
    RECENT_DAYS,
    get_lab_results,
    build_component_filter,
)
from natalytics.features.medications import get_administered_doses
from natalytics.functions.aggregates import first_row
from natalytics.functions.clock import (
    interval_literal,
    truncate_time,
    is_within_time_limit,
)
from natalytics.functions.columns import flag, named, ratio
from natalytics.functions.labels import classify
from natalytics.functions.numbers import number, whole_number
from natalytics.operators.anchored import latest
from natalytics.operators.assembly import assemble_features, build_presence_flag
from natalytics.operators.staging import stage
from natalytics.study import Study, job

# Blood loss in mL, within 24 hours of delivery, that defines a postpartum hemorrhage.
HEMORRHAGE_THRESHOLD_ML = 1000

SECOND_LINE_DRUGS = ("methergine", "hemabate", "cytotec")
# Hemoglobin in g/dL: the physiologically plausible range, and the drop that suggests heavy bleeding.
_VALID_HEMOGLOBIN_RANGE = (2, 25)
_HEMOGLOBIN_DROP_THRESHOLD = 2


def is_case() -> Column:
    """Return whether the recorded blood loss meets the hemorrhage threshold, or null if none was recorded."""
    return F.col("recorded_loss") >= HEMORRHAGE_THRESHOLD_ML


def outcome_group() -> Column:
    """Classify a delivery as 'case' or 'control', or as 'unknown' if no blood loss was recorded."""
    return classify({"case": is_case(), "control": ~is_case()}, "unknown")


def get_deliveries_with_blood_loss(study: Study) -> DataFrame:
    """Return deliveries with a recorded blood loss, which can be classified as cases or controls."""
    return study.deliveries.where(F.col("recorded_loss").isNotNull())


def build_case_aggregates(*names: str) -> list[Column]:
    """Build the requested aggregate expressions over deliveries; ``rate`` is ``cases`` divided by ``measured``."""
    aggs = {
        "deliveries": F.count("*"),
        "measured": F.count("recorded_loss"),
        "cases": F.count_if(is_case()),
        "rate": ratio(F.count_if(is_case()), F.count("recorded_loss")),
        "mean_loss": ratio(F.sum("recorded_loss"), F.count("recorded_loss")),
    }
    return named({name: aggs[name] for name in names})


def filter_first_24h_postpartum(
    study: Study, events: DataFrame, time_col: str
) -> DataFrame:
    """Filter to events of the delivery stay between the delivery time and 24 hours later, inclusive."""
    delivery_time = F.col("delivery_time")
    events = events.where(study.near_deliveries(time_col, 0, 1).holds)
    return study.during_stay(events).where(
        F.col(time_col).between(
            delivery_time, delivery_time + interval_literal(24, "hour")
        )
    )


def get_blood_loss_entries(study: Study) -> DataFrame:
    """Return deduplicated flowsheet ``loss`` entries from the first 24 hours postpartum, in whole millilitres."""
    flowsheet = study.scan("flowsheet_meas", study.near_deliveries("entry_time", 0, 1))
    entries = study.stays.sift(
        select_flowsheet_rows(flowsheet, study.site.chart.losses)
    )
    deduplicated = entries.select(
        "csn", *FLOWSHEET_SORT_COLUMNS, whole_number("meas_value").alias("loss")
    ).distinct()
    return filter_first_24h_postpartum(study, deduplicated, "entry_time")


def compute_charted_blood_loss(study: Study) -> DataFrame:
    """Sum the deduplicated entries of the first 24 hours postpartum into ``charted_loss``, per delivery with any."""
    return (
        get_blood_loss_entries(study)
        .groupBy("csn")
        .agg(F.sum("loss").alias("charted_loss"))
    )


@job
def hemorrhage_outcomes(study: Study) -> DataFrame:
    """Label every delivery for all-cause hemorrhage and for hemorrhage from uterine atony.

    All-cause means at least 1000 mL recorded or charted, or a red cell transfusion, in the first 24 hours. The
    hemorrhage is atonic if a second-line uterotonic was given in that window or the stay is coded for atony.
    """
    rbc_units = filter_first_24h_postpartum(
        study, get_transfused_units(study, "rbc"), "blood_start_instant"
    )
    doses = get_administered_doses(study, SECOND_LINE_DRUGS)
    atony_codes = get_icd_codes(study).where(
        study.site.comparable("icd_code") == study.site.registry.atony_code
    )
    features = assemble_features(
        study.deliveries.select("csn", "recorded_loss"),
        "csn",
        [
            compute_charted_blood_loss(study),
            rbc_units.groupBy("csn").agg(
                F.count_distinct("blood_unit_num").alias("rbc_units")
            ),
            build_presence_flag(
                filter_first_24h_postpartum(study, doses, "taken_time"),
                "csn",
                "second_line",
            ),
            build_presence_flag(
                get_encounters_with_codes(study, atony_codes), "csn", "atony_coded"
            ),
        ],
        zero_fill=["rbc_units", "second_line", "atony_coded"],
    )
    has_hemorrhage = (
        is_case()
        | (F.col("charted_loss") >= HEMORRHAGE_THRESHOLD_ML)
        | (F.col("rbc_units") > 0)
    )
    has_atony = (F.col("second_line") == 1) | (F.col("atony_coded") == 1)
    return features.withColumns(
        {"all_cause": flag(has_hemorrhage), "atonic": flag(has_hemorrhage & has_atony)}
    )


@job
def hemoglobin_drop(study: Study) -> DataFrame:
    """Compute the hemoglobin drop across each delivery to detect bleeding missed by the recorded blood loss.

    The baseline is the latest pre-delivery value from the delivery month or the previous month; the nadir is the
    lowest value 4 to 48 hours after delivery. Deliveries missing either value are excluded.
    """
    order_cols = ("result_date", "order_proc_id", "line_no")
    time_filter = study.near_deliveries("result_date", RECENT_DAYS, POSTPARTUM_DAYS)
    results = get_lab_results(
        study, build_component_filter(*study.site.labs.hemoglobin), time_filter
    )
    results = results.select("pat_id", *order_cols, number("ord_value").alias("hgb"))
    results = stage(
        results.where(F.col("hgb").between(*_VALID_HEMOGLOBIN_RANGE)).distinct(),
        "hemoglobin",
    )

    baselines = study.anchors.as_of(
        results,
        {"baseline": latest(order_cols, "hgb")},
        time="result_date",
        at="delivery_time",
    )
    baselines = baselines.where(
        is_within_time_limit("baseline.result_date", "anchor_time", 1, "month")
    )
    # The window is aligned to clock hours, so results can be pre-aggregated to hourly minimums.
    by_hour = results.groupBy(
        "pat_id", truncate_time("result_date", "hour").alias("hour")
    )
    hourly_mins = by_hour.agg(first_row(["hgb", "result_date"]).alias("low"))
    nadirs = (
        study.anchors.events_between(
            hourly_mins, *POSTPARTUM_HOURS, "hour", time="hour", at="delivery_time"
        )
        .groupBy("csn", "recorded_loss")
        .agg(F.min("low").alias("nadir"))
    )
    hgb_drop = (F.col("baseline.hgb") - F.col("nadir.hgb")).cast("decimal(18,6)")
    columns = {
        "baseline_hgb": "baseline.hgb",
        "baseline_time": "baseline.result_date",
        "nadir_hgb": "nadir.hgb",
        "nadir_time": "nadir.result_date",
        "hgb_drop": hgb_drop,
        "hidden_bleeding": flag(
            (hgb_drop >= _HEMOGLOBIN_DROP_THRESHOLD) & (outcome_group() != "case")
        ),
    }
    return baselines.join(nadirs, "csn").select("csn", *named(columns))
