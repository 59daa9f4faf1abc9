"""Time from hemorrhage onset to treatment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalytics.analysis.outcomes import (
    HEMORRHAGE_THRESHOLD_ML,
    SECOND_LINE_DRUGS,
    get_blood_loss_entries,
    filter_first_24h_postpartum,
)
from natalytics.features.blood_bank import get_red_cell_units
from natalytics.features.medications import get_administered_doses, is_drug
from natalytics.functions.clock import elapsed
from natalytics.functions.columns import named
from natalytics.functions.labels import matching_labels
from natalytics.operators.ordered import running_sum, scan
from natalytics.operators.rows import union_all
from natalytics.operators.skew import join_summary
from natalytics.operators.staging import stage
from natalytics.study import Study, job

_DRUG_RESPONSES = {"second_line": SECOND_LINE_DRUGS, "txa": ("txa",)}
_RESPONSES = (*_DRUG_RESPONSES, "red_cells")


def _get_first_response_times(study: Study) -> DataFrame:
    """Return the earliest time of each of `_RESPONSES`, per delivery treated in the first 24 hours postpartum."""
    drug_conditions = {
        name: is_drug(study.site.pharmacy, *drugs)
        for name, drugs in _DRUG_RESPONSES.items()
    }
    doses = get_administered_doses(study, sum(_DRUG_RESPONSES.values(), ()))
    responses = union_all(
        doses.select(
            "csn",
            F.col("taken_time").alias("started"),
            F.explode(matching_labels(drug_conditions)).alias("response"),
        ),
        get_red_cell_units(study).withColumn("response", F.lit("red_cells")),
    )
    first_times = {
        name: F.min(F.when(F.col("response") == name, F.col("started")))
        for name in _RESPONSES
    }
    return (
        filter_first_24h_postpartum(study, responses, "started")
        .groupBy("csn")
        .agg(*named(first_times))
    )


@job
def hemorrhage_response_times(study: Study) -> DataFrame:
    """Compute each hemorrhage's time to, and blood loss at, second-line drugs, tranexamic acid and red cells.

    Onset is when cumulative charted loss reaches 1000 mL within 24 hours of delivery. Each such delivery has one row
    per response type, with nulls if it was not given in that window and negative minutes if it preceded onset.
    """
    entries = get_blood_loss_entries(study).where(F.col("loss") > 0)
    loss_by_time = stage(
        entries.groupBy("csn", "entry_time").agg(F.sum("loss").alias("loss")), "losses"
    )
    running_totals = scan(
        loss_by_time,
        ["csn"],
        ["entry_time"],
        {"lost": running_sum("loss")},
        census=loss_by_time,
    )
    entry_time = F.col("entry_time")
    cumulative_loss = F.col("lost")
    aggs = {
        f"lost_by_{name}": F.zeroifnull(
            F.max(F.when(entry_time <= F.col(name), cumulative_loss))
        )
        for name in _RESPONSES
    }
    aggs["onset_time"] = F.min(
        F.when(cumulative_loss >= HEMORRHAGE_THRESHOLD_ML, entry_time)
    )
    summary = (
        join_summary(running_totals, _get_first_response_times(study), "csn")
        .groupBy("csn", *_RESPONSES)
        .agg(*named(aggs))
    )

    def build_response_struct(name: str) -> Column:
        columns = {
            "response": F.lit(name),
            "onset_time": F.col("onset_time"),
            "response_time": F.col(name),
            "minutes_after_onset": elapsed("onset_time", name, "minute"),
            "loss_at_response": F.when(
                F.col(name).isNotNull(), F.col(f"lost_by_{name}")
            ),
        }
        return F.struct(*named(columns))

    return summary.dropna(subset="onset_time").select(
        "csn", F.inline(F.array(*map(build_response_struct, _RESPONSES)))
    )
