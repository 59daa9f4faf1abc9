"""Snapshot the wide table as of a data freeze and report changes caused by later loads."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, NumericType, StringType, StructField

from natalytics.functions.clock import timestamp_literal
from natalytics.functions.columns import named
from natalytics.functions.labels import classify
from natalytics.operators.staging import stage
from natalytics.plans.extracts import EXTRACT_BY_SOURCE, with_extracts
from natalytics.plans.matrix import assemble_matrix, compute_stages
from natalytics.plans.stages import LARGE_SOURCE_STAGES, DELIVERY_KEY
from natalytics.sources.layout import Layout
from natalytics.sources.scratch import new_scratch_path
from natalytics.sources.stored import StoredTable
from natalytics.study import Study, job

_VERSIONS = ("frozen", "current")
_TOLERANCE = 1e-6


def _column_diff(field: StructField) -> Column:
    """Return a struct describing how a field differs between ``frozen`` and ``current``, or null if unchanged."""
    values = {version: F.col(version)[field.name] for version in _VERSIONS}
    frozen, current = values.values()
    is_changed = ~frozen.eqNullSafe(current)
    if isinstance(field.dataType, DoubleType):
        is_changed = F.coalesce(F.abs(frozen - current) > _TOLERANCE, is_changed)
    columns = {"column_name": F.lit(field.name)}
    columns["change_kind"] = classify(
        {"filled": frozen.isNull(), "cleared": current.isNull()}, "changed"
    )
    for suffix, source_type, output_type in (
        ("text", StringType, "string"),
        ("number", NumericType, "double"),
    ):
        for version, value in values.items():
            columns[f"{version}_{suffix}"] = (
                value if isinstance(field.dataType, source_type) else F.lit(None)
            ).cast(output_type)
    return F.when(is_changed, F.struct(*named(columns)))


def diff_tables(frozen: DataFrame, current: DataFrame, key: str) -> DataFrame:
    """Compare two tables with the same keys and columns, returning one row per ``key`` and changed column."""
    joined = frozen.select(key, F.struct(*current.columns).alias("frozen"))
    joined = joined.join(
        current.select(key, F.struct("*").alias("current")).hint("merge"), key
    )
    changes = F.array_compact(
        F.array(*(_column_diff(field) for field in current.schema if field.name != key))
    )
    return joined.where(F.col("frozen") != F.col("current")).select(
        key, F.inline(changes)
    )


@job
def data_freeze_changes(
    study: Study, *, freeze: datetime = datetime(2024, 2, 1), output: str | None = None
) -> DataFrame:
    """Write `delivery_feature_table` from data loaded before ``freeze``, and return each value changed since.

    Only the flowsheet, lab results and medication actions have load times, so both versions have the same deliveries
    and share the other stages and a single scan of those three tables. Changes are 'filled', 'cleared' or 'changed';
    doubles are compared with a tolerance of 1e-6. The table ``<output>/frozen`` also includes ``freeze_time``.
    """
    current_study = with_extracts(study, load_times=True)
    stages = compute_stages(current_study)
    frozen_study = current_study.with_facts(
        {
            name: current_study[name].where(
                F.col("load_time") < timestamp_literal(freeze)
            )
            for name in EXTRACT_BY_SOURCE
        }
    )
    frozen = assemble_matrix(
        stages | compute_stages(frozen_study, LARGE_SOURCE_STAGES),
        study.site,
        single_row=True,
    )
    table = StoredTable(
        study.spark, f"{output or new_scratch_path(study.spark, 'freeze')}/frozen"
    )
    table.replace(
        frozen.withColumn("freeze_time", timestamp_literal(freeze)),
        write=Layout(DELIVERY_KEY).write,
    )
    return diff_tables(
        table.read(),
        stage(assemble_matrix(stages, study.site, single_row=True), "current"),
        "csn",
    )
