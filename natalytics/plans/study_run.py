"""Resumable study runs that write every table and recompute only stale or incomplete ones."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from natalytics.functions.columns import nested_literal
from natalytics.operators.codebook import codebook
from natalytics.operators.rows import count_changes, build_label_grid, union_all
from natalytics.plans.extracts import with_extracts
from natalytics.plans.matrix import MATRIX_KEY, assemble_matrix
from natalytics.plans.stages import STAGES, order_stages
from natalytics.quality.required import warn_on_missing_rules
from natalytics.session import run_concurrently
from natalytics.sources import files
from natalytics.sources.layout import Layout, read_parquet_folder
from natalytics.sources.schemas import HOSPITAL_SCHEMAS
from natalytics.sources.scratch import new_scratch_path
from natalytics.sources.stored import StoredTable
from natalytics.study import Study, job

MATRIX = "delivery_feature_matrix"
CODEBOOK = "codebook"

_REPORT_SCHEMA = """
    array<struct<run_no: int, stage: string, action: string, row_count: bigint, rows_added: bigint,
                 rows_removed: bigint, version: string>>"""


def fingerprint(*inputs: object) -> str:
    """Hash plain Python values into a digest usable as a table tag."""
    return hashlib.sha256(repr(inputs).encode()).hexdigest()[:32]


def fingerprints(study: Study) -> dict[str, str]:
    """Fingerprint the exact dependencies of each stage, the wide table and its codebook.

    A stage depends on the study period and its own sources and settings. A derived table includes the fingerprints
    of its upstream tables, so a change invalidates exactly the tables downstream of it.
    """
    versions = study.source.versions(HOSPITAL_SCHEMAS)
    site = study.site
    stage_tags = {
        name: fingerprint(
            study.period,
            {table: versions[table] for table in stage.sources},
            stage.settings(site),
        )
        for name, stage in STAGES.items()
    }
    matrix_tag = fingerprint(stage_tags, site.wording, site.ignore_case)
    return stage_tags | {MATRIX: matrix_tag, CODEBOOK: fingerprint(matrix_tag)}


class StudyRun:
    """Refreshes a study's ``<output>/<name>`` tables from its current sources.

    Sources are validated before anything is written. A table is reused if it was committed with its current
    fingerprint and replaced otherwise, so the same call resumes an interrupted run and picks up source changes.
    Duplicate keys in the new rows raise `DuplicateKeyError` and leave that table unchanged.
    """

    def __init__(self, study: Study, output: str) -> None:
        fresh_study = study.reopened()
        fresh_study.source.validate(HOSPITAL_SCHEMAS)
        self.tags = fingerprints(fresh_study)
        # Reopen after fingerprinting, so the data can be newer than its fingerprints but never older.
        self.study, self.output = study.reopened(), output
        warn_on_missing_rules(self.study)

    def table(self, name: str) -> StoredTable:
        """Return a handle to the named output table, which may not exist yet."""
        return StoredTable(self.study.spark, f"{self.output}/{name}")

    def refresh(
        self, name: str, tag: str, build: Callable[[], DataFrame], layout: Layout
    ) -> StoredTable:
        """Return the table, first overwriting it with ``build()`` unless it was committed with ``tag``."""
        table = self.table(name)
        if table.tag != tag:
            table.replace(build(), tag, write=layout.write)
        return table

    def stages(self) -> dict[str, DataFrame]:
        """Refresh and read the 21 stages, preserving bucketing. Sources used only by up-to-date stages are not read."""
        self._refresh_stages()
        return self._stored_stages()

    def matrix(self, stages: dict[str, DataFrame] | None = None) -> StoredTable:
        """Refresh and return the wide table using only stored stages, which are not read if it is up to date."""
        if not stages:
            self._refresh_stages()

        def build_matrix() -> DataFrame:
            return assemble_matrix(stages or self._stored_stages(), self.study.site)

        return self.refresh(MATRIX, self.tags[MATRIX], build_matrix, Layout(MATRIX_KEY))

    def _refresh_stages(self) -> None:
        if stale := [
            name for name in STAGES if self.table(name).tag != self.tags[name]
        ]:
            study = with_extracts(self.study)

            def refresh_stage(name: str) -> None:
                self.refresh(
                    name,
                    self.tags[name],
                    lambda: STAGES[name].on(study),
                    STAGES[name].layout(study),
                )

            run_concurrently(study.spark, refresh_stage, order_stages(stale))

    def _stored_stages(self) -> dict[str, DataFrame]:
        spark = self.study.spark
        stage_dfs = run_concurrently(
            spark,
            lambda name: read_parquet_folder(spark, self.table(name).folder),
            STAGES,
        )
        return dict(zip(STAGES, stage_dfs, strict=True))


def run_study(study: Study, output: str) -> dict[str, DataFrame]:
    """Write each stage to ``<output>/<stage>`` and return the stored tables; see `StudyRun`."""
    return StudyRun(study, output).stages()


@job
def study_run_manifest(study: Study, *, output: str | None = None) -> DataFrame:
    """Run or resume the study, write its 21 stages, and report row and patient counts for each."""
    stages = run_study(study, output or new_scratch_path(study.spark, "study"))
    labeled_dfs = [
        df.select(F.lit(name).alias("stage"), "pat_id", F.lit(1).alias("row"))
        for name, df in stages.items()
    ]
    return (
        union_all(build_label_grid(study.spark, stage=list(stages)), *labeled_dfs)
        .groupBy("stage")
        .agg(
            F.count("row").alias("row_count"),
            F.count_distinct("pat_id").alias("patients"),
        )
    )


@job
def study_dataset_run(study: Study, *, output: str | None = None) -> DataFrame:
    """Run or resume the whole study, from the sources to the stored wide table, and return its codebook.

    In addition to the 21 stages, ``output`` contains ``delivery_feature_matrix``, assembled only from the stored
    stages, and ``codebook``, which describes each column of the stored matrix.
    """
    run = StudyRun(study, output or new_scratch_path(study.spark, "study"))
    matrix = run.matrix()
    return run.refresh(
        CODEBOOK, run.tags[CODEBOOK], lambda: codebook(matrix.read(), ["csn"]), Layout()
    ).read()


def _row_counts(
    spark: SparkSession, tables: Mapping[str, StoredTable]
) -> dict[str, int]:
    """Count the rows of each stored table in a single query that reads no columns."""
    reader = spark.read.schema(StructType())
    labeled_dfs = (
        reader.parquet(table.folder).select(F.lit(name).alias("table"))
        for name, table in tables.items()
    )
    return dict.fromkeys(tables, 0) | dict(
        union_all(*labeled_dfs).groupBy("table").count().collect()
    )


def _diff_against_version(
    spark: SparkSession,
    table: StoredTable,
    row_count: int,
    previous_version: str | None,
) -> dict[str, object]:
    """Summarize the changes to a table since ``previous_version``, the name of one of its subdirectories."""
    folder = table.folder
    previous_folder = f"{table.path}/{previous_version}"
    if folder == previous_folder:
        added, removed = 0, 0
    elif previous_version is None:
        added, removed = row_count, 0
    elif files.exists(spark, previous_folder):
        added, removed = count_changes(
            spark.read.parquet(previous_folder), spark.read.parquet(folder)
        )
    else:
        added = removed = None
    metrics = {"row_count": row_count, "rows_added": added, "rows_removed": removed}
    return {
        "action": "reused" if folder == previous_folder else "computed",
        "version": folder.split("/")[-1],
    } | metrics


@job
def study_selective_rerun(study: Study, *, output: str | None = None) -> DataFrame:
    """Recompute only the stored tables whose sources or settings have changed, and return the full run log.

    ``output`` holds the 21 stages and the wide table; see `StudyRun`. Each call appends one entry per table to
    ``<output>/runs``: whether it was 'computed' or 'reused' since the last completed call, its row count, and the
    rows added and removed, comparing all columns. The last two are null if the previous version has been deleted.
    """
    spark = study.spark
    run = StudyRun(study, output or new_scratch_path(study.spark, "study"))
    run.matrix()
    run_log = run.table("runs")
    last_run = int(run_log.tag or 0)
    versions = {}
    if last_run:
        versions = dict(
            run_log.read()
            .where(F.col("run_no") == last_run)
            .select("stage", "version")
            .collect()
        )
    tables = {name: run.table(name) for name in (*STAGES, MATRIX)}
    row_counts = _row_counts(spark, tables)

    def build_log_entry(name: str) -> dict[str, object]:
        return {"run_no": last_run + 1, "stage": name} | _diff_against_version(
            spark, tables[name], row_counts[name], versions.get(name)
        )

    log_entries = nested_literal(
        run_concurrently(spark, build_log_entry, tables), _REPORT_SCHEMA
    )
    run_log.add(
        spark.range(1, numPartitions=1).select(F.inline(log_entries)), str(last_run + 1)
    )
    return run_log.read()
