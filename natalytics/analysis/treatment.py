"""Medication use before and after delivery, and its association with hemorrhage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from natalytics.analysis.outcomes import (
    build_case_aggregates,
    get_deliveries_with_blood_loss,
    filter_first_24h_postpartum,
)
from natalytics.features.births import with_delivery_mode
from natalytics.features.medications import (
    BLEEDING_DRUGS,
    get_drug_orders,
    is_drug,
    is_start_action,
    predelivery_doses,
)
from natalytics.functions.clock import elapsed
from natalytics.functions.columns import ratio
from natalytics.functions.labels import classify
from natalytics.operators.assembly import assemble_features
from natalytics.study import Study, job

# Inclusive upper bounds of the oxytocin dose bins, in units; the last bin is unbounded.
_DOSE_BIN_EDGES = (0, 2, 5, 10)


@job
def oxytocin_dose_response(study: Study) -> DataFrame:
    """Compute the hemorrhage rate by pre-delivery oxytocin dose, within each delivery mode."""
    deliveries = get_deliveries_with_blood_loss(study).where(
        F.col("delivery_time").isNotNull()
    )
    doses = predelivery_doses.on(study).select("csn", "oxytocin_total")
    features = assemble_features(
        with_delivery_mode(study, deliveries),
        "csn",
        [doses],
        zero_fill=["oxytocin_total"],
    )
    # Doses are compared at four decimals. Remove floating-point noise first so that exact halves round correctly.
    dose = F.round(F.round("oxytocin_total", 11), 4)
    dose_bin = classify(
        {index: dose <= edge for index, edge in enumerate(_DOSE_BIN_EDGES)},
        len(_DOSE_BIN_EDGES),
    )
    aggs = build_case_aggregates("deliveries", "cases", "rate", "mean_loss")
    bin_stats = features.groupBy("delivery_mode", dose_bin.alias("dose_band")).agg(
        *aggs
    )
    unexposed_rate = F.max(F.when(F.col("dose_band") == 0, F.col("rate"))).over(
        Window.partitionBy("delivery_mode")
    )
    return bin_stats.withColumn("risk_ratio", ratio("rate", unexposed_rate))


@job
def uterotonic_sequences(study: Study) -> DataFrame:
    """Count deliveries by the sequence of hemorrhage drugs started in the first 24 hours postpartum."""
    codes = study.site.pharmacy
    drug = classify({name: is_drug(codes, name) for name in BLEEDING_DRUGS})
    orders = get_drug_orders(study, BLEEDING_DRUGS).select(
        "order_med_id", "csn", drug.alias("drug")
    )
    starts = (
        study["mar_admin_info"]
        .where(is_start_action(codes))
        .select("order_med_id", "taken_time")
        .distinct()
    )
    drug_sequences = (
        filter_first_24h_postpartum(
            study, starts.join(orders, "order_med_id"), "taken_time"
        )
        .groupBy("csn", "drug")
        .agg(F.min("taken_time").alias("started"))
        .groupBy("csn")
        .agg(F.sort_array(F.collect_list(F.struct("started", "drug"))).alias("ladder"))
    )
    sequence_label = F.coalesce(F.array_join("ladder.drug", ">"), F.lit("none"))
    minutes_to_last = elapsed("delivery_time", F.array_max("ladder.started"), "minute")
    return (
        study.deliveries.where(F.col("delivery_time").isNotNull())
        .join(drug_sequences, "csn", "left")
        .groupBy(sequence_label.alias("drug_sequence"))
        .agg(
            *build_case_aggregates("deliveries", "cases"),
            F.avg(minutes_to_last).alias("mean_minutes_to_last"),
        )
    )
