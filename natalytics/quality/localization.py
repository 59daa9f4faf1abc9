"""Reports that help a site adapt the code sets to its own data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from natalytics.features.diagnoses import diagnosis_events, get_icd_codes
from natalytics.features.labs import get_analytes_by_component
from natalytics.features.medications import (
    LABOR_INFUSIONS,
    UTEROTONICS,
    get_drug_orders,
    is_drug,
    is_start_action,
    get_known_drugs,
)
from natalytics.functions.columns import named, ratio
from natalytics.functions.labels import matching_labels, classify
from natalytics.operators.assembly import assemble_features
from natalytics.operators.codes import match_rules
from natalytics.operators.rows import union_all
from natalytics.operators.staging import stage
from natalytics.study import Study, job


def _find_unmapped_code_uses(study: Study) -> dict[str, DataFrame]:
    """Return a single-column DataFrame for each code kind, with one row per use of an unmapped code."""
    codes = study.site.pharmacy
    actions = study["mar_admin_info"]
    unmapped_labs = study["order_results"].join(
        get_analytes_by_component(study), "component_id", "left_anti"
    )
    unmapped_actions = actions.where(~is_start_action(codes))
    unmapped_concentrations = study["order_med"].where(
        ~F.col("conc_name_c").isin(*codes.concentrations)
    )
    infusions = (
        actions.where(F.col("infusion_rate").isNotNull())
        .select("order_med_id")
        .distinct()
    )
    diagnoses = study["pat_enc"].select(
        F.explode(F.array_distinct("dx_ids")).alias("dx_id")
    )
    return {
        "component": unmapped_labs.select("order_proc_id", "line_no", "component_id")
        .distinct()
        .select("component_id"),
        "medication": study["order_med"]
        .select("medication_id")
        .join(get_known_drugs(study), "medication_id", "left_anti"),
        "action": unmapped_actions.select("order_med_id", "line_no", "mar_action_c")
        .distinct()
        .select("mar_action_c"),
        "concentration": unmapped_concentrations.join(
            infusions, "order_med_id", "left_semi"
        ).select("conc_name_c"),
        "diagnosis": diagnoses.join(get_icd_codes(study), "dx_id", "left_anti"),
    }


@job
def unmapped_code_report(study: Study) -> DataFrame:
    """Rank the site's unmapped lab test, drug, action, concentration and diagnosis codes by frequency."""
    uses_by_kind = _find_unmapped_code_uses(study).items()
    uses = union_all(
        *(
            df.toDF("code").withColumn("code_kind", F.lit(kind))
            for kind, df in uses_by_kind
        )
    )
    counts = (
        uses.where(F.col("code").isNotNull())
        .groupBy("code_kind", "code")
        .agg(F.count("*").alias("uses"))
    )
    counts = stage(counts, "uncovered-codes")
    # Rank the distinct counts to keep the window small: n uses yield at most sqrt(2n) distinct counts.
    rank_window = (
        Window.partitionBy("code_kind")
        .orderBy(F.desc("uses"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = F.zeroifnull(F.sum("count").over(rank_window)) + 1
    ranks = (
        counts.groupBy("code_kind", "uses")
        .count()
        .withColumn("use_rank", rank.cast("int"))
    )
    return counts.join(ranks, ["code_kind", "uses"]).select(
        "code_kind", "code", "uses", "use_rank"
    )


@job
def code_rule_coverage(study: Study) -> DataFrame:
    """Measure the coverage of each diagnosis and phenotype rule to identify dead and redundant rules.

    A rule is 'needed' if it matches a code in use that no other rule for the same feature matches.
    """
    rules = study.rules("diagnosis", "phenotype")
    usage = (
        diagnosis_events.on(study)
        .groupBy("icd_code", "pat_id")
        .agg(F.count("*").alias("events"))
    )
    usage = stage(usage, "code-usage")
    codes = usage.groupBy("icd_code").agg(F.sum("events").alias("events"))
    overlap_count = (
        F.count("*").over(Window.partitionBy("rule_set", "feature", "icd_code")) - 1
    )
    matches = match_rules(codes, "icd_code", rules).select(
        "rule_id", "icd_code", "events", overlap_count.alias("rivals")
    )
    matches = stage(matches, "rule-matches")

    match_counts = matches.groupBy("rule_id").agg(
        F.sum("events").alias("event_count"),
        F.count("*").alias("codes"),
        F.count_if(F.col("rivals") == 0).alias("sole_codes"),
    )
    patient_counts = (
        usage.join(matches, "icd_code")
        .groupBy("rule_id")
        .agg(F.count_distinct("pat_id").alias("patients"))
    )
    count_cols = ["event_count", "patients", "codes", "sole_codes"]
    verdict = classify(
        {"dead": F.col("codes") == 0, "redundant": F.col("sole_codes") == 0}, "needed"
    )
    coverage = assemble_features(
        rules, "rule_id", [match_counts, patient_counts], zero_fill=count_cols
    )
    return coverage.select(*rules.columns, *count_cols, verdict.alias("verdict"))


@job
def dose_unit_audit(study: Study) -> DataFrame:
    """List the units charted for single doses during delivery stays, for each drug that has a dose total.

    Dose totals are summed without unit conversion, so a drug with more than one unit here has mixed-unit
    totals. ``share`` is the fraction of the drug's doses charted in that unit. Duplicate rows count once.
    """
    codes = study.site.pharmacy
    drug_filters = {
        drug: is_drug(codes, drug) for drug in (*LABOR_INFUSIONS, *UTEROTONICS)
    }
    is_single_dose = (
        is_start_action(codes)
        & F.col("infusion_rate").isNull()
        & F.col("sig").isNotNull()
    )
    doses = (
        study["mar_admin_info"]
        .where(is_single_dose)
        .join(study.during_stay(get_drug_orders(study, drug_filters)), "order_med_id")
        .select(
            "order_med_id",
            "line_no",
            "csn",
            "dose_unit_c",
            "sig",
            F.explode(matching_labels(drug_filters)).alias("drug"),
        )
        .distinct()
    )
    metrics = {
        "doses": F.count("*"),
        "deliveries": F.count_distinct("csn"),
        "least_dose": F.min("sig"),
        "greatest_dose": F.max("sig"),
    }
    unit_stats = doses.groupBy("drug", "dose_unit_c").agg(*named(metrics))
    return unit_stats.withColumn(
        "share", ratio("doses", F.sum("doses").over(Window.partitionBy("drug")))
    )
