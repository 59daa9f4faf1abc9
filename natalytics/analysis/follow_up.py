"""Follow-up analyses of hemorrhage: readmission and recurrence in later deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from natalytics.analysis.outcomes import (
    build_case_aggregates,
    is_case,
    get_deliveries_with_blood_loss,
    outcome_group,
)
from natalytics.cohort import find_deliveries
from natalytics.features.history import is_inpatient_admission
from natalytics.functions.clock import to_calendar_date, timestamp_literal, steps
from natalytics.functions.columns import flag, named, ratio
from natalytics.operators.anchored import Anchors
from natalytics.operators.ordered import lag_value, running_sum, scan
from natalytics.study import Study, job

_FOLLOW_UP_DAYS = 42
_MAX_PRIOR_CASES = 2


@job
def hemorrhage_recurrence(study: Study) -> DataFrame:
    """Compute hemorrhage recurrence rates over each patient's full delivery history.

    Deliveries are grouped by the previous delivery's outcome and by the number of prior hemorrhages,
    capped at 2.
    """
    deliveries = find_deliveries(study.tables, study.site.registry, period=None)
    history_exprs = {
        "previous_status": lag_value(outcome_group()),
        "previous_date": lag_value("delivery_date"),
        "earlier_cases": running_sum(flag(is_case()), before=True),
    }
    order_cols = ["delivery_date", "csn"]
    histories = scan(
        deliveries.select("pat_id", *order_cols, "recorded_loss"),
        ["pat_id"],
        order_cols,
        history_exprs,
    )
    group_keys = {
        "previous_status": F.coalesce("previous_status", F.lit("none")),
        "earlier_cases": F.least(
            F.zeroifnull("earlier_cases"), F.lit(_MAX_PRIOR_CASES)
        ).cast("int"),
    }
    return histories.groupBy(*named(group_keys)).agg(
        *build_case_aggregates("deliveries", "measured", "cases", "rate"),
        F.avg(steps("previous_date", "delivery_date", "day")).alias("mean_gap_days"),
    )


def _get_first_readmissions(study: Study, discharged: DataFrame) -> DataFrame:
    """Return the first ``readmission_day`` for each delivery with a readmission within six weeks of discharge."""
    admissions = (
        study["pat_enc"]
        .where(
            is_inpatient_admission(study.site.registry)
            & (F.col("hosp_admsn_time") < timestamp_literal(study.period.end))
        )
        .select(
            "pat_id",
            *named({"other_csn": "pat_enc_csn_id", "admitted": "hosp_admsn_time"}),
        )
    )
    # The last two admissions per patient and day suffice: if any qualifies, so does the last or, if that is the
    # delivery stay itself, the one before. Spark applies this limit in each input partition before the shuffle.
    daily_window = Window.partitionBy("pat_id", to_calendar_date("admitted")).orderBy(
        F.desc("admitted"), "other_csn"
    )
    candidates = admissions.withColumn(
        "place", F.row_number().over(daily_window)
    ).where(F.col("place") <= 2)
    return (
        Anchors(discharged, key="csn", entity="pat_id")
        .events_between(
            candidates, 0, _FOLLOW_UP_DAYS, "day", time="admitted", at="hosp_disch_time"
        )
        .where(
            (F.col("other_csn") != F.col("csn"))
            & (F.col("admitted") > F.col("hosp_disch_time"))
        )
        .groupBy("csn")
        .agg(
            F.min(steps("hosp_disch_time", "admitted", "day")).alias("readmission_day")
        )
    )


@job
def readmission_curve(study: Study) -> DataFrame:
    """Compute Kaplan-Meier curves of readmission in the six weeks after discharge, for cases and controls.

    Follow-up is censored on the last day of the study period.
    """
    period_end = timestamp_literal(study.period.end)
    discharged = get_deliveries_with_blood_loss(study).where(
        F.col("hosp_disch_time") < period_end
    )
    last_day = F.coalesce(
        "readmission_day", steps("hosp_disch_time", period_end, "day") - 1
    )
    exit_counts = (
        discharged.join(_get_first_readmissions(study, discharged), "csn", "left")
        .groupBy(
            *named(
                {
                    "outcome_group": outcome_group(),
                    "last_day": F.least(last_day, F.lit(_FOLLOW_UP_DAYS)),
                }
            )
        )
        .agg(
            F.count("*").alias("leaving"), F.count("readmission_day").alias("returning")
        )
    )
    day = F.col("day_no")
    life_table = (
        exit_counts.withColumn(
            "day_no", F.explode(F.sequence(F.lit(0), F.lit(_FOLLOW_UP_DAYS)))
        )
        .groupBy("outcome_group", "day_no")
        .agg(
            F.sum(F.col("leaving") * flag(F.col("last_day") >= day)).alias("at_risk"),
            F.sum(F.col("returning") * flag(F.col("last_day") == day)).alias(
                "readmitted"
            ),
        )
    )
    daily_survival = 1 - F.zeroifnull(ratio("readmitted", "at_risk"))
    cumulative_window = Window.partitionBy("outcome_group").orderBy(day)
    return life_table.withColumn(
        "not_readmitted", F.product(daily_survival).over(cumulative_window)
    )
