"""Prefilter each of the three large source tables once into an extract shared by all study stages."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalytics.features.flowsheet import is_flowsheet_item
from natalytics.features.labs import (
    MATERNAL_RESULTS_KEY,
    build_postpartum_result_filter,
    build_recent_order_filter,
    mothers_orders,
    build_component_filter,
)
from natalytics.features.medications import STAY_ACTIONS_KEY, stay_actions
from natalytics.operators.selective import FilterBranch, join_where_any, prefilter_any
from natalytics.operators.staging import stage
from natalytics.session import fits_broadcast
from natalytics.study import Study


def chart_extract(study: Study) -> DataFrame:
    """Extract maternal body measurements from any encounter, delivery stay volumes, and other items up to delivery.

    The flowsheet is scanned once without a shuffle, so a few rows for other patients may remain. Only body
    measurements keep their ``pat_id``; all other rows are attributed to the patient of their stay.
    """
    items = study.site.chart
    checklist_items = (
        question.item for question in study.site.checklist.questions.values()
    )
    is_volume = is_flowsheet_item(*items.volumes.values())
    is_finding = is_flowsheet_item(
        *items.measurements, *items.observations.values(), *checklist_items
    )
    stay_filter = is_volume | (
        is_finding & study.near_deliveries("entry_time", None, 0).holds
    )
    maternal_filter = (
        is_flowsheet_item(items.height, items.weight, items.bmi)
        & study.until_admissions("entry_time").holds
    )
    branches = [
        FilterBranch(stay_filter, "pat_enc_csn_id", study.stays),
        FilterBranch(maternal_filter, "pat_id", study.mothers),
    ]
    df = prefilter_any(study["flowsheet_meas"], branches)
    delivery_times = study.deliveries.select("csn", "delivery_time")
    df = df.withColumn("pat_id", F.when(maternal_filter, F.col("pat_id")))
    if not fits_broadcast(delivery_times):
        return df
    # A broadcast join needs no shuffle, so also drop findings charted after each stay's own delivery.
    joined = df.join(delivery_times, F.col("pat_enc_csn_id") == F.col("csn"), "left")
    return joined.where(
        maternal_filter | is_volume | (F.col("entry_time") <= F.col("delivery_time"))
    ).select(*df.columns)


def lab_extract(study: Study) -> DataFrame:
    """Extract maternal lab results around delivery, plus blood types and screening results from any date."""
    labs = study.site.labs
    any_date_filter = build_component_filter(
        labs.strep,
        *labs.glucose_tolerance.values(),
        *labs.abo,
        *labs.rh,
        *labs.abo_with_rh,
    )
    scan_results = partial(study.scan, "order_results")
    scan_orders = partial(mothers_orders, study)
    return join_where_any(
        scan_results,
        scan_orders,
        "order_proc_id",
        [
            build_postpartum_result_filter(study),
            any_date_filter,
            build_recent_order_filter(study),
        ],
    )


_EXTRACT_BUILDERS = {
    "flowsheet_meas": chart_extract,
    MATERNAL_RESULTS_KEY: lab_extract,
    STAY_ACTIONS_KEY: stay_actions,
}
# Maps each table provided by `with_extracts` to the extract that replaces it.
EXTRACT_BY_SOURCE = {name: name for name in _EXTRACT_BUILDERS} | {
    "order_results": MATERNAL_RESULTS_KEY
}


class _LazyExtracts(Mapping[str, DataFrame]):
    """Stages each extract on first access, so study stages that need no extract are not blocked."""

    def __init__(self, study: Study, unused: Sequence[str]) -> None:
        self._study, self._unused = study, unused
        self._locks = {name: Lock() for name in _EXTRACT_BUILDERS}
        self._staged: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        name = EXTRACT_BY_SOURCE[table]
        with self._locks[name]:
            if name not in self._staged:
                self._staged[name] = stage(
                    _EXTRACT_BUILDERS[name](self._study).drop(*self._unused),
                    name,
                    self._study.staging,
                )
        return self._staged[name]

    def __iter__(self) -> Iterator[str]:
        return iter(EXTRACT_BY_SOURCE)

    def __len__(self) -> int:
        return len(EXTRACT_BY_SOURCE)


def with_extracts(study: Study, *, load_times: bool = False) -> Study:
    """Return the study with its flowsheet, lab results and medication actions filtered to the rows the 21 stages use.

    Stage results are unchanged, but other jobs may need rows that were filtered out. No stage reads ``load_time``, so
    that column is dropped unless ``load_times`` is set.
    """
    return study.with_facts(
        _LazyExtracts(study, unused=() if load_times else ("load_time",))
    )
