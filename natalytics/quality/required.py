"""Checks that a site has working rules for every feature in the wide table."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalytics.features.diagnoses import CONDITIONS, diagnosis_events
from natalytics.features.labs import ANALYTES
from natalytics.functions.columns import named
from natalytics.functions.labels import classify
from natalytics.operators.codes import match_rules
from natalytics.operators.rows import build_label_grid, union_all
from natalytics.operators.staging import stage
from natalytics.study import Study, job

_REQUIRED_FEATURES = {"diagnosis": CONDITIONS, "lab": ANALYTES}
_FEATURE_KEY = ["rule_set", "feature"]
_STATUS_MESSAGES = {
    "no_rules": "has no rules",
    "no_match": "matches nothing in the data",
}


class EmptyFeatureWarning(UserWarning):
    """Issued when a study feature will be all zeros or nulls, regardless of the patients' actual conditions."""


def _required_features_df(study: Study) -> DataFrame:
    return union_all(
        *(
            build_label_grid(study.spark, rule_set=[rule_set], feature=names)
            for rule_set, names in _REQUIRED_FEATURES.items()
        )
    )


def _flag_matchable_rules(study: Study) -> DataFrame:
    """Return the diagnosis and lab rules, with ``rules`` = 1 where the match kind is exact or prefix."""
    return study.rules(*_REQUIRED_FEATURES).withColumn(
        "rules", F.col("match_kind").isin("exact", "prefix").cast("long")
    )


def _warn_empty_features(features: DataFrame) -> None:
    for rule_set, feature, status in sorted(
        features.select(*_FEATURE_KEY, "status").collect()
    ):
        warnings.warn(
            f"the {rule_set} feature {feature} {_STATUS_MESSAGES[status]}",
            EmptyFeatureWarning,
            stacklevel=3,
        )


def warn_on_missing_rules(study: Study) -> None:
    """Emit an `EmptyFeatureWarning` for each required feature without rules. Reads only the rules table."""
    missing = _required_features_df(study).join(
        _flag_matchable_rules(study).where(F.col("rules") > 0),
        _FEATURE_KEY,
        "left_anti",
    )
    _warn_empty_features(missing.withColumn("status", F.lit("no_rules")))


def _summarize_matched_codes(
    study: Study, rule_set: str, events: DataFrame, fold: bool
) -> DataFrame:
    """Return one row per feature and matching code, with the code's count and last use in ``events`` (code, time)."""
    codes = (
        events.toDF("code", "time")
        .groupBy("code")
        .agg(F.count("*").alias("uses"), F.max("time").alias("last_used"))
    )
    return (
        match_rules(codes, "code", study.rules(rule_set), fold=fold)
        .select(*_FEATURE_KEY, *codes.columns)
        .distinct()
    )


@job
def required_feature_check(study: Study) -> DataFrame:
    """Report rule and match counts for each diagnosis flag and analyte, and warn if a required one has none.

    The study's 40 flags and 26 analytes are always listed, along with any other features in those two rule sets.
    Usage counts cover all patients and dates. Duplicate rows and overlapping rules count once.
    """
    events = diagnosis_events.on(study).select("icd_code", "event_time")
    lab_results = (
        study["order_results"]
        .select("order_proc_id", "line_no", "component_id", "result_date")
        .distinct()
    )
    combined = union_all(
        _required_features_df(study).withColumn("required", F.lit(True)),
        _flag_matchable_rules(study),
        _summarize_matched_codes(
            study, "diagnosis", events, fold=study.site.ignore_case
        ),
        _summarize_matched_codes(
            study, "lab", lab_results.select("component_id", "result_date"), fold=False
        ),
    )
    rule_count = F.zeroifnull(F.sum("rules"))
    use_count = F.zeroifnull(F.sum("uses"))
    status = classify(
        {
            "not_required": F.count("required") == 0,
            "no_rules": rule_count == 0,
            "no_match": use_count == 0,
        },
        "ok",
    )
    metrics = {
        "rules": rule_count,
        "uses": use_count,
        "codes": F.count("code"),
        "last_used": F.max("last_used"),
    }
    report = stage(
        combined.groupBy(*_FEATURE_KEY).agg(*named(metrics), status.alias("status")),
        "feature-check",
    )
    _warn_empty_features(report.where(F.col("status").isin(*_STATUS_MESSAGES)))
    return report
