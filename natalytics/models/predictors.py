"""Predictors shared by the models.

Numeric predictors are centered on typical late-pregnancy values rather than sample means, so preprocessing
cannot leak test data into training. A value outside the site's limits is clipped and flagged with an
indicator, since it may reflect either a data entry error or a very sick patient.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalytics.features.flowsheet import (
    FLOWSHEET_SORT_COLUMNS,
    get_flowsheet_before_delivery,
    extract_primary_value,
)
from natalytics.functions.numbers import is_number, number
from natalytics.models.linear import Term
from natalytics.operators.measures import PivotSpec, pivot_measures
from natalytics.study import Study

# Default train/test split date: models train on deliveries before this date and score the rest.
TRAINING_END = date(2023, 12, 1)

# Numeric predictors, keyed by their names in `Site.limits`.
_HISTORY_TERMS = {
    "age": Term("age", "number", center=30, scale=5),
    "gestation": Term("gestation", "number", center=273, scale=14),
}
_BEDSIDE_TERMS = {
    "pulse": Term("last_pulse", "number", center=85, scale=15),
    "sbp": Term("last_sbp", "number", center=120, scale=15),
    "temp": Term("last_temperature", "number", center=98.4, scale=1),
    "bmi": Term("last_bmi", "number", center=30, scale=5),
}


def _apply_site_limits(study: Study, numeric_terms: Mapping[str, Term]) -> list[Term]:
    return [
        term
        for measure, base_term in numeric_terms.items()
        for term in base_term.limited(*study.site.limits[measure])
    ]


def factor_terms(study: Study) -> list[Term]:
    """Return one term for each feature in the 'diagnosis' rule set."""
    features = study.rules("diagnosis").select("feature").distinct().collect()
    return [Term(feature, "factor") for (feature,) in sorted(features)]


def history_terms(study: Study) -> list[Term]:
    """Return terms for the predictors known before admission: age, gestation and risk factors."""
    return [*_apply_site_limits(study, _HISTORY_TERMS), *factor_terms(study)]


def bedside_terms(study: Study) -> list[Term]:
    """Return terms for the last pulse, systolic pressure, temperature and BMI before delivery."""
    return _apply_site_limits(study, _BEDSIDE_TERMS)


def get_timed_deliveries(study: Study) -> DataFrame:
    """Return the deliveries with a non-null delivery time, which can be ordered relative to other events."""
    return study.deliveries.where(F.col("delivery_time").isNotNull())


def with_bedside_values(study: Study, deliveries: DataFrame) -> DataFrame:
    """Add the columns of `bedside_terms`: the stay's last numeric readings strictly before delivery."""
    chart_items = study.site.chart
    codes = (
        chart_items.pulse,
        chart_items.pressure,
        chart_items.temperature,
        chart_items.bmi,
    )
    pivot_specs = {
        term.name: PivotSpec(code, "last_text")
        for term, code in zip(_BEDSIDE_TERMS.values(), codes, strict=True)
    }
    readings = (
        get_flowsheet_before_delivery(study, codes)
        .withColumn("meas_value", extract_primary_value(chart_items))
        .where((F.col("entry_time") < F.col("delivery_time")) & is_number("meas_value"))
    )
    pivoted_df = pivot_measures(
        readings,
        ["csn"],
        "flo_meas_id",
        "meas_value",
        FLOWSHEET_SORT_COLUMNS,
        pivot_specs,
    )
    return deliveries.join(
        pivoted_df.withColumns({name: number(name) for name in pivot_specs}),
        "csn",
        "left",
    )
