"""Pseudonymize the wide table for sharing with other sites."""

from __future__ import annotations

import warnings

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalytics.functions.clock import interval_literal
from natalytics.functions.columns import flag, named
from natalytics.operators.skew import join_summary
from natalytics.operators.staging import stage
from natalytics.plans.matrix import delivery_feature_table
from natalytics.sources.layout import Layout
from natalytics.sources.scratch import new_scratch_path
from natalytics.sources.stored import StoredTable
from natalytics.study import Study, job

# For trial runs only: this secret is public, so anyone can recompute the tokens.
EXAMPLE_SECRET = "release-1"
# Key validation repartitions and sorts by token, so file layout and row order leak nothing about the original IDs.
RELEASE_LAYOUT = Layout(("delivery_token",))

_TIMESTAMP_COLUMNS = ("delivery_time", "hosp_admsn_time", "hosp_disch_time")
_QUASI_IDENTIFIERS = ("age_band", "race", "ethnicity", "insurance")
_REPLACEMENT_COLUMNS = {
    "csn": "delivery_token",
    "pat_mrn_id": "patient_token",
    "pat_age": "age_band",
}
_MAX_SHIFT_DAYS = 365
_AGE_BAND_YEARS = 5


def validate_secret(secret: str) -> None:
    """Raise if the secret is empty, and warn if it is the example secret."""
    if not secret:
        raise ValueError("a release needs a secret")
    if secret == EXAMPLE_SECRET:
        warnings.warn(
            "this release uses the example secret and must not be shared", stacklevel=3
        )


def build_crosswalk(deliveries: DataFrame, secret: str) -> DataFrame:
    """Map each delivery's original IDs to its tokens and its patient's backward date shift in days."""
    # Use a scalar subquery: a literal would expose the secret in query plans and therefore in event logs.
    secret_col = deliveries.sparkSession.createDataFrame(
        pa.table({"secret": [secret]})
    ).scalar()

    def tokenize(namespace: str, column: str) -> Column:
        return F.sha2(
            F.concat(secret_col, F.lit(f":{namespace}:"), F.col(column).cast("string")),
            256,
        )

    shift = (
        1
        + F.conv(F.left(tokenize("shift", "pat_id"), F.lit(8)), 16, 10).cast("long")
        % _MAX_SHIFT_DAYS
    )
    columns = {
        "delivery_token": tokenize("csn", "csn"),
        "patient_token": tokenize("pat", "pat_id"),
        "shift_days": shift,
    }
    return deliveries.select("csn", "pat_id", "pat_mrn_id", *named(columns))


def _suppress_rare_groups(df: DataFrame, least_patients: int) -> DataFrame:
    # Wrap the quasi-identifiers in a struct to make the join key null-safe.
    df = df.withColumn("traits", F.struct(*_QUASI_IDENTIFIERS))
    is_rare = flag(F.count_distinct("patient_token") < least_patients).alias(
        "suppressed"
    )
    flagged = join_summary(df, df.groupBy("traits").agg(is_rare), "traits").drop(
        "traits"
    )
    return flagged.withColumns(
        {
            name: F.when(F.col("suppressed") == 0, F.col(name))
            for name in _QUASI_IDENTIFIERS
        }
    )


def pseudonymize_rows(
    wide_df: DataFrame, crosswalk: DataFrame, least_patients: int
) -> DataFrame:
    """Pseudonymize the rows of `delivery_feature_table` for sharing; see `pseudonymized_study_release`."""
    mask_exprs = {
        name: F.col(name) - interval_literal(1, "day") * F.col("shift_days")
        for name in _TIMESTAMP_COLUMNS
    }
    mask_exprs["age_band"] = F.col("pat_age") - F.pmod(
        "pat_age", F.lit(_AGE_BAND_YEARS)
    )
    columns = [_REPLACEMENT_COLUMNS.get(name, name) for name in wide_df.columns]
    masked = (
        wide_df.join(crosswalk.drop("pat_mrn_id").hint("merge"), "csn")
        .withColumns(mask_exprs)
        .select(*columns)
    )
    return _suppress_rare_groups(stage(masked, "masked"), least_patients)


@job
def pseudonymized_study_release(
    study: Study,
    *,
    secret: str = EXAMPLE_SECRET,
    least_patients: int = 11,
    output: str | None = None,
    crosswalk: str | None = None,
) -> DataFrame:
    """Write `delivery_feature_table` with tokenized IDs, shifted timestamps, age bands and rare groups suppressed.

    Tokens are hashes of ``secret`` and the ID. All of a patient's timestamps are shifted back by the same 1 to 365
    days. If fewer than ``least_patients`` share an age band, race, ethnicity and insurance, those four columns are
    set to null and the row is flagged ``suppressed``. Other columns, including free text, are unchanged. The table
    to share is ``<output>/release``. The token-to-ID mapping, which must not be shared, is written to ``crosswalk``
    (default ``<output>/crosswalk``). Returns the release's masked columns and the blood loss.
    """
    validate_secret(secret)
    output = output or new_scratch_path(study.spark, "release")
    crosswalk_table = StoredTable(study.spark, crosswalk or f"{output}/crosswalk")
    crosswalk_table.replace(build_crosswalk(study.deliveries, secret))
    release_table = StoredTable(study.spark, f"{output}/release")
    release_df = pseudonymize_rows(
        delivery_feature_table.on(study), crosswalk_table.read(), least_patients
    )
    release_table.replace(release_df, write=RELEASE_LAYOUT.write)
    output_cols = (
        "delivery_token",
        "patient_token",
        *_TIMESTAMP_COLUMNS,
        *_QUASI_IDENTIFIERS,
        "suppressed",
        "ob_del_blood_loss",
    )
    return release_table.read().select(*output_cols)
