"""Blood type and transfusion features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalytics.config import Site
from natalytics.features.labs import (
    is_component,
    get_lab_results,
    build_component_filter,
)
from natalytics.functions.columns import flag
from natalytics.functions.labels import classify
from natalytics.operators.anchored import highest, latest, total
from natalytics.operators.assembly import assemble_features
from natalytics.operators.measures import count_distinct_by_code
from natalytics.operators.skew import join_summary
from natalytics.study import Study, job

# Groups are matched by prefix, so 'AB' must come before 'A'.
_ABO_GROUPS = ("AB", "A", "B", "O")


def _parse_abo_group(site: Site) -> Column:
    codes = site.labs
    text = site.comparable("ord_value")
    abo_group = classify({group: text.startswith(group) for group in _ABO_GROUPS})
    return F.when(is_component(*codes.abo, *codes.abo_with_rh), abo_group)


def _parse_rh_factor(site: Site) -> Column:
    codes = site.labs
    text = site.comparable("ord_value")
    rh_only = {"Negative": text.startswith("NEG"), "Positive": text.startswith("POS")}
    # Combined ABO/Rh results look like 'ON' or 'A POS'; 'NEG' together with 'GEL' refers to the antibody screen.
    combined = {
        "Negative": text.endswith("N") | (text.contains("NEG") & ~text.contains("GEL")),
        "Positive": text.endswith("P") | text.contains("POS"),
    }
    return F.when(is_component(*codes.rh), classify(rh_only)).when(
        is_component(*codes.abo_with_rh), classify(combined)
    )


def get_transfused_units(study: Study, product: str | None = None) -> DataFrame:
    """Return blood unit scans, optionally for one ``product``, excluding cancelled, future and standing orders."""
    codes = study.site.blood_bank
    is_performed = (F.col("order_status_c") != codes.cancelled_status) & F.col(
        "future_or_stand"
    ).isNull()
    orders_df = study["order_proc"].where(is_performed)
    if product is not None:
        orders_df = orders_df.where(F.col("proc_id") == codes.products[product])
    return orders_df.select(
        F.col("pat_enc_csn_id").alias("csn"), "proc_id", F.inline("blood_admin")
    )


def get_red_cell_units(study: Study) -> DataFrame:
    """Return one row per encounter and red cell unit number, with its earliest start time as ``started``."""
    scans_df = get_transfused_units(study, "rbc").dropna(
        subset=["csn", "blood_unit_num", "blood_start_instant"]
    )
    return scans_df.groupBy("csn", "blood_unit_num").agg(
        F.min("blood_start_instant").alias("started")
    )


def get_rh_before_delivery(study: Study) -> DataFrame:
    """Return the ``rh_factor`` per ``csn``, derived as in `blood_type` from results as of the delivery time."""
    results_df = get_lab_results(
        study, build_component_filter(*study.site.labs.rh, *study.site.labs.abo_with_rh)
    )
    measures = {"rh_factor": highest(_parse_rh_factor(study.site))}
    return study.anchors.as_of(
        results_df, measures, time="result_date", at="delivery_time"
    ).select("csn", *measures)


@job
def blood_type(study: Study) -> DataFrame:
    """Derive each mother's ABO group and Rh factor from free-text blood bank results of any date.

    Conflicts resolve to the lexicographically greatest label; `blood_type_before_delivery` reports such conflicts.
    """
    codes = study.site.labs
    types_df = (
        get_lab_results(
            study, build_component_filter(*codes.abo, *codes.rh, *codes.abo_with_rh)
        )
        .groupBy("pat_id")
        .agg(
            F.max(_parse_abo_group(study.site)).alias("blood_type"),
            F.max(_parse_rh_factor(study.site)).alias("rh_factor"),
        )
    )
    return join_summary(study.deliveries, types_df, "pat_id", "inner").select(
        "csn", "pat_id", "blood_type", "rh_factor"
    )


@job
def blood_type_before_delivery(study: Study) -> DataFrame:
    """Return the latest ABO group as of each delivery and flag mothers with conflicting results."""
    codes = study.site.labs
    sort_cols = ("result_date", "order_proc_id", "line_no")
    abo_results_df = (
        get_lab_results(study, build_component_filter(*codes.abo, *codes.abo_with_rh))
        .select("pat_id", *sort_cols, _parse_abo_group(study.site).alias("abo"))
        .where(F.col("abo").isNotNull())
        .distinct()
    )
    measures = {"typings": total(F.lit(1)), "last": latest(sort_cols, "abo")}
    summary_df = (
        study.anchors.as_of(
            abo_results_df, measures, time="result_date", at="delivery_time", by=["abo"]
        )
        .groupBy("csn")
        .agg(
            F.sum("typings").alias("typings"),
            F.max("last").alias("last"),
            F.collect_list("abo").alias("groups"),
        )
    )
    abo_groups = F.coalesce(F.sort_array("groups"), F.array().cast("array<string>"))
    return assemble_features(
        study.deliveries.select("csn"), "csn", [summary_df], zero_fill=["typings"]
    ).select(
        "csn",
        "typings",
        F.col("last.abo").alias("blood_type"),
        F.col("last.result_date").alias("typed_at"),
        abo_groups.alias("groups_seen"),
        flag(F.size(abo_groups) > 1).alias("conflicting"),
    )


@job
def transfusion_units(study: Study) -> DataFrame:
    """Count the distinct units of each blood product started at or after the delivery time."""
    units_df = study.during_stay(get_transfused_units(study)).where(
        F.col("blood_start_instant") >= F.col("delivery_time")
    )
    return count_distinct_by_code(
        units_df,
        ["csn", "pat_id"],
        "proc_id",
        "blood_unit_num",
        study.site.blood_bank.products,
    )
