"""Publish study results as catalog tables that can be queried without this library."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalytics.functions.clock import format_year_month
from natalytics.functions.columns import named
from natalytics.operators.rows import union_all
from natalytics.operators.staging import stage
from natalytics.plans.matrix import assemble_matrix
from natalytics.plans.release import (
    EXAMPLE_SECRET,
    RELEASE_LAYOUT,
    validate_secret,
    build_crosswalk,
    pseudonymize_rows,
)
from natalytics.plans.stages import DELIVERY_KEY
from natalytics.plans.study_run import MATRIX, StudyRun, fingerprint
from natalytics.sources.layout import Layout
from natalytics.sources.named import (
    NamedTables,
    validate_publish_target,
    publish_external_table,
)
from natalytics.sources.scratch import new_scratch_path
from natalytics.study import Study, job


def _monthly_fill_rates(df: DataFrame, dataset: str, key_col: str) -> DataFrame:
    non_null_count = F.size(
        F.array_remove(F.array(*(F.isnotnull(name) for name in df.columns)), False)
    )
    month = F.coalesce(format_year_month("delivery_time"), F.lit("unknown"))
    metrics = {
        "row_count": F.count("*"),
        "deliveries": F.count_distinct(key_col),
        "filled_cells": F.sum(non_null_count),
    }
    return df.groupBy(*named({"dataset": F.lit(dataset), "delivery_month": month})).agg(
        *named(metrics)
    )


@job
def catalog_study_publication(
    study: Study,
    *,
    matrix_name: str = "delivery_feature_matrix",
    release_name: str = "study_release",
    secret: str = EXAMPLE_SECRET,
    least_patients: int = 11,
    output: str | None = None,
) -> DataFrame:
    """Run or resume the study, and publish its wide table and pseudonymized release as catalog tables.

    Each is an external table over one directory of plain Parquet files under ``output``. The tables are repointed only
    after both datasets are fully written, so an interrupted run leaves the previous versions readable. An existing
    table that this library did not publish is rejected as a target. Only ``<output>/release`` may be shared: the
    stages, the wide table and ``<output>/crosswalk`` contain original IDs. See `pseudonymized_study_release` for
    ``secret`` and ``least_patients``.

    Returns monthly row, delivery and non-null cell counts for both datasets, read back from the catalog.
    ``input_version`` is the version declared on `NamedTables`, falling back to the wide table's fingerprint.
    """
    spark = study.spark
    table_names = {"matrix": matrix_name, "release": release_name}
    if matrix_name.lower() == release_name.lower():
        raise ValueError("the wide table and the release need different names")
    validate_secret(secret)
    for name in table_names.values():
        validate_publish_target(spark, name)

    run = StudyRun(study, output or new_scratch_path(spark, "study"))
    stages = run.stages()
    tag = fingerprint(run.tags[MATRIX], secret, least_patients)

    def build_release() -> DataFrame:
        cohort = stages["delivery_cohort"]
        crosswalk = run.refresh(
            "crosswalk",
            tag,
            lambda: build_crosswalk(cohort, secret),
            Layout(DELIVERY_KEY),
        )
        return pseudonymize_rows(
            assemble_matrix(stages, study.site, single_row=True),
            crosswalk.read(),
            least_patients,
        )

    tables = {
        "matrix": run.matrix(stages),
        "release": run.refresh("release", tag, build_release, RELEASE_LAYOUT),
    }
    for dataset, name in table_names.items():
        publish_external_table(spark, tables[dataset].folder, name)

    declared_version = (
        study.tables.version if isinstance(study.tables, NamedTables) else None
    )
    version = F.lit(
        declared_version if isinstance(declared_version, str) else run.tags[MATRIX]
    ).alias("input_version")
    matrix_stats = _monthly_fill_rates(spark.table(matrix_name), "matrix", "csn")
    release_stats = _monthly_fill_rates(
        spark.table(release_name), "release", "delivery_token"
    )
    return stage(
        union_all(matrix_stats, release_stats).select(version, "*"), "published"
    )
