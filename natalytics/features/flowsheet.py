"""Features from nursing flowsheets: vital signs, body measurements, blood loss and the risk checklist."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalytics.config import FlowsheetItems, ChecklistQuestion, Site
from natalytics.functions.aggregates import aggregate_answers, sum_by_code
from natalytics.functions.clock import is_within_time_limit
from natalytics.functions.columns import ColumnOrName, named
from natalytics.functions.numbers import number, split_pair, whole_number
from natalytics.operators.anchored import latest
from natalytics.operators.measures import (
    PivotSpec,
    collect_map_by_code,
    pivot_measures,
    split_paired_values,
    summarize_values,
)
from natalytics.study import Study, job

# Sort key that orders flowsheet values chronologically and breaks ties deterministically.
FLOWSHEET_SORT_COLUMNS = ("entry_time", "fsd_id", "line_no")

_KILOGRAMS_PER_OUNCE = "0.0283495"
_BODY_MEASURE_LOOKBACK_MONTHS = 1


def select_flowsheet_rows(
    flowsheet_df: DataFrame, item_ids: Iterable[str] | None = None
) -> DataFrame:
    """Rename the encounter ID to ``csn`` and optionally filter to ``item_ids``. Also supports streaming input."""
    df = flowsheet_df.withColumnRenamed("pat_enc_csn_id", "csn")
    return df if item_ids is None else df.where(is_flowsheet_item(*item_ids))


def is_flowsheet_item(*item_ids: str) -> Column:
    """Return a predicate for flowsheet rows whose item is in ``item_ids``."""
    return F.col("flo_meas_id").isin(*sorted(set(item_ids)))


def has_encounter_and_time() -> Column:
    """Return a predicate for flowsheet rows with a non-null encounter ID and entry time."""
    return F.col("csn").isNotNull() & F.col("entry_time").isNotNull()


def get_flowsheet_before_delivery(study: Study, item_ids: Iterable[str]) -> DataFrame:
    """Return rows for ``item_ids`` entered during a delivery encounter, at or before the delivery time."""
    flowsheet_df = study.scan(
        "flowsheet_meas", study.near_deliveries("entry_time", None, 0)
    ).drop("load_time")
    return study.scanned_during_stay(
        select_flowsheet_rows(flowsheet_df, item_ids)
    ).where(F.col("entry_time") <= F.col("delivery_time"))


def get_vital_sign_codes(items: FlowsheetItems) -> dict[str, str]:
    """Map each vital sign to its item code in the output of `split_blood_pressures`."""
    return {
        "sbp": "systolic",
        "dbp": "diastolic",
        "pulse": items.pulse,
        "hr": items.monitor_rate,
        "rr": items.respirations,
        "o2sat": items.oxygen,
        "temp": items.temperature,
    }


def split_blood_pressures(df: DataFrame, items: FlowsheetItems) -> DataFrame:
    """Split each blood pressure row into two rows with item codes 'systolic' and 'diastolic'."""
    return split_paired_values(
        df, "flo_meas_id", "meas_value", items.pressure, ("systolic", "diastolic")
    )


def extract_primary_value(items: FlowsheetItems) -> Column:
    """Return the systolic value for blood pressure rows and ``meas_value`` for all other rows."""
    systolic, _ = split_pair("meas_value")
    return F.when(is_flowsheet_item(items.pressure), systolic).otherwise(
        F.col("meas_value")
    )


def build_checklist_aggregate(question: ChecklistQuestion, site: Site) -> Column:
    """Build the aggregate expression that derives a checklist feature from an encounter's flowsheet rows."""
    answer = (
        "meas_value" if question.reading == "text" else site.comparable("meas_value")
    )
    return aggregate_answers(
        answer, is_flowsheet_item(question.item), question.reading, question.answers
    )


def _ounces_to_kilograms(ounces: ColumnOrName, whole: bool) -> Column:
    parsed_ounces = whole_number(ounces) if whole else number(ounces)
    return (parsed_ounces * F.lit(_KILOGRAMS_PER_OUNCE).cast("decimal(7,7)")).cast(
        "double"
    )


@job
def blood_loss_totals(study: Study, *, whole: bool = True) -> DataFrame:
    """Sum each of the six types of charted blood loss over the delivery encounter, in mL.

    Unparseable entries are ignored and rows are not deduplicated. Entries are rounded to the nearest
    mL before summing, unless ``whole`` is False.
    """
    volumes = study.site.chart.volumes
    entries_df = study.stays.sift(
        select_flowsheet_rows(study["flowsheet_meas"], volumes.values())
    )
    entries_df = entries_df.withColumn(
        "volume", whole_number("meas_value") if whole else number("meas_value")
    )
    totals_df = entries_df.groupBy("csn").agg(
        *sum_by_code("flo_meas_id", "volume", volumes)
    )
    return study.during_stay(totals_df).select("csn", "pat_id", *volumes)


@job
def admission_vitals(study: Study, *, whole: bool = True) -> DataFrame:
    """Aggregate the encounter's vital signs up to the delivery time into first, max, min and last values.

    First and last values are the raw charted text, even if unparseable. Min and max are rounded to integers
    (a temperature of 98.6 becomes 99) unless ``whole`` is False. Weight is converted to kilograms.
    """
    items = study.site.chart
    pivot_specs = {
        "first_height": PivotSpec(items.height, "first_text"),
        "first_weight": PivotSpec(items.weight, "first_text"),
        "first_bmi": PivotSpec(items.bmi, "first_text"),
    }
    for vital, code in get_vital_sign_codes(items).items():
        pivot_specs[f"first_{vital}"] = PivotSpec(code, "first_text")
        pivot_specs[f"max_{vital}"] = PivotSpec(code, "max_number")
        pivot_specs[f"min_{vital}"] = PivotSpec(code, "min_number")
    pivot_specs |= {
        name: PivotSpec(code, "last_text") for name, code in items.observations.items()
    }

    vitals_df = get_flowsheet_before_delivery(
        study, [*items.measurements, *items.observations.values()]
    )
    parser = whole_number if whole else number
    vitals_df = split_blood_pressures(vitals_df, items)
    wide_df = pivot_measures(
        vitals_df,
        ["csn", "pat_id"],
        "flo_meas_id",
        "meas_value",
        FLOWSHEET_SORT_COLUMNS,
        pivot_specs,
        parser,
    )
    return wide_df.withColumn(
        "first_weight", _ounces_to_kilograms("first_weight", whole)
    )


@job
def preadmission_vitals(study: Study, *, whole: bool = True) -> DataFrame:
    """Return the latest height, weight and BMI charted in any encounter before each delivery admission.

    These are fallbacks for values missing from the delivery encounter. Height has no lookback limit; weight and
    BMI change during pregnancy, so they must come from the month of admission or the previous month.
    """
    items = study.site.chart
    flowsheet_df = study.scan(
        "flowsheet_meas", study.until_admissions("entry_time")
    ).drop("pat_enc_csn_id", "load_time")
    entries_df = study.mothers.sift(
        flowsheet_df.where(is_flowsheet_item(items.height, items.weight, items.bmi))
    )
    measures = {"last": latest(FLOWSHEET_SORT_COLUMNS, "meas_value")}
    latest_df = study.anchors.as_of(
        entries_df,
        measures,
        time="entry_time",
        at="hosp_admsn_time",
        by=["flo_meas_id"],
        inclusive=False,
    )
    is_usable = is_flowsheet_item(items.height) | is_within_time_limit(
        "last.entry_time", "anchor_time", _BODY_MEASURE_LOOKBACK_MONTHS, "month"
    )
    wide_df = collect_map_by_code(
        latest_df,
        ["csn", "pat_id"],
        "flo_meas_id",
        F.when(is_usable, F.col("last.meas_value")),
        "texts",
    )
    values_by_item = F.col("texts")
    return wide_df.select(
        "csn",
        "pat_id",
        values_by_item[items.height].alias("first_height"),
        _ounces_to_kilograms(values_by_item[items.weight], whole).alias("first_weight"),
        values_by_item[items.bmi].alias("first_bmi"),
    )


@job
def nursing_checklist(study: Study) -> DataFrame:
    """Pivot the pre-delivery nursing risk checklist into 18 flag, grade and text features."""
    questions = study.site.checklist.questions
    answers_df = get_flowsheet_before_delivery(
        study, [question.item for question in questions.values()]
    )
    aggregations = {
        name: build_checklist_aggregate(question, study.site)
        for name, question in questions.items()
    }
    return answers_df.groupBy("csn", "pat_id").agg(*named(aggregations))


@job
def blood_pressure_readings(study: Study) -> DataFrame:
    """Split every charted blood pressure into a systolic and a diastolic row; unparseable values become null."""
    items = study.site.chart
    pressures_df = (
        select_flowsheet_rows(study["flowsheet_meas"], [items.pressure])
        .drop("pat_id", "load_time")
        .distinct()
    )
    return split_blood_pressures(pressures_df, items).select(
        "fsd_id",
        "line_no",
        F.col("flo_meas_id").alias("measure"),
        "csn",
        "entry_time",
        whole_number("meas_value").alias("reading"),
    )


@job
def encounter_item_summary(study: Study) -> DataFrame:
    """Aggregate the full flowsheet into counts and first, last, min and max values per encounter and item."""
    valid_df = select_flowsheet_rows(study["flowsheet_meas"]).where(
        has_encounter_and_time() & F.col("flo_meas_id").isNotNull()
    )
    deduplicated_df = valid_df.drop("pat_id", "load_time").distinct()
    return summarize_values(
        deduplicated_df, ["csn", "flo_meas_id"], "meas_value", FLOWSHEET_SORT_COLUMNS
    )
