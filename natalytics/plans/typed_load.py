"""Load the raw flowsheet into a typed table and a quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalytics.features.flowsheet import is_flowsheet_item
from natalytics.functions.clock import to_calendar_date
from natalytics.functions.columns import any_of
from natalytics.functions.labels import classify
from natalytics.functions.numbers import is_number, is_number_pair, number, split_pair
from natalytics.operators.rows import deduplicate_with_counts, repeat_rows, union_all
from natalytics.operators.staging import stage
from natalytics.sources.scratch import new_scratch_path
from natalytics.sources.stored import StoredTable
from natalytics.study import Study, job

_REQUIRED_COLUMNS = ("pat_enc_csn_id", "flo_meas_id", "meas_value", "entry_time")


def validate_rows(study: Study) -> DataFrame:
    """Return the flowsheet with a validation ``outcome`` for each row. Does not check for duplicates."""
    items = study.site.chart
    flowsheet = study["flowsheet_meas"]
    # Unknown encounters are usually few enough to broadcast, unlike the known ones.
    encounters = flowsheet.select("pat_enc_csn_id").distinct()
    unknown_encounters = stage(
        encounters.join(study["pat_enc"], "pat_enc_csn_id", "left_anti"),
        "unknown-encounters",
    )

    is_pressure = is_flowsheet_item(items.pressure)
    is_numeric = (
        is_flowsheet_item(*items.vitals, items.weight, *items.volumes.values())
        & ~is_pressure
    )
    error_conditions = {
        "missing_field": any_of(F.col(name).isNull() for name in _REQUIRED_COLUMNS),
        "unknown_encounter": F.col("unknown"),
        "bad_pressure": is_pressure & ~is_number_pair("meas_value"),
        "bad_number": is_numeric & ~is_number("meas_value"),
    }
    flagged = flowsheet.join(
        unknown_encounters.withColumn("unknown", F.lit(True)), "pat_enc_csn_id", "left"
    )
    return flagged.select(
        *flowsheet.columns, classify(error_conditions, "loaded").alias("outcome")
    )


def load_flowsheet(study: Study, target: StoredTable, quarantine: StoredTable) -> None:
    """Overwrite both tables so that together they contain every raw row exactly as many times as the source.

    Each loaded row records its source occurrence count in ``copies``. Quarantined duplicates are rebuilt
    from that count, so the flowsheet is shuffled only once.
    """
    raw_cols = study["flowsheet_meas"].columns
    validated_df = validate_rows(study)
    is_valid = F.col("outcome") == "loaded"
    valid_df = deduplicate_with_counts(validated_df.where(is_valid).drop("outcome"))
    systolic, diastolic = split_pair(
        F.when(is_flowsheet_item(study.site.chart.pressure), F.col("meas_value"))
    )
    typed_cols = {
        "number": number("meas_value"),
        "systolic": number(systolic),
        "diastolic": number(diastolic),
    }
    typed_df = valid_df.withColumns(typed_cols | {"entry_year": F.year("entry_time")})
    target.replace(
        typed_df,
        write=lambda df, path: df.write.parquet(path, partitionBy="entry_year"),
    )

    invalid_df = deduplicate_with_counts(validated_df.where(~is_valid))
    duplicated_df = union_all(target.read(), invalid_df).where(F.col("copies") > 1)
    extra_copies = duplicated_df.select(
        *raw_cols,
        F.lit("repeat").alias("outcome"),
        (F.col("copies") - 1).alias("times"),
    )
    quarantine.replace(
        invalid_df.drop("copies").unionByName(repeat_rows(extra_copies, "times"))
    )


@job
def flowsheet_typed_load(study: Study, *, output: str | None = None) -> DataFrame:
    """Write valid flowsheet rows with parsed numeric values, quarantine the rest, and count both per load date."""
    output = output or new_scratch_path(study.spark, "typed-load")
    target, quarantine = (
        StoredTable(study.spark, f"{output}/{name}")
        for name in ("loaded", "quarantine")
    )
    load_flowsheet(study, target, quarantine)
    return (
        union_all(
            target.read().withColumn("outcome", F.lit("loaded")), quarantine.read()
        )
        .groupBy(to_calendar_date("load_time").alias("load_date"), "outcome")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("pat_enc_csn_id").alias("encounters"),
        )
    )
