"""The study context shared by all jobs, and the decorator that turns a function of a study into a job."""

from __future__ import annotations

import inspect
from collections import ChainMap
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from datetime import date
from functools import cached_property, wraps
from typing import Any, Protocol, runtime_checkable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalytics.cohort import find_deliveries
from natalytics.config import Site, StudyPeriod
from natalytics.functions.clock import to_time_ordinal
from natalytics.operators.anchored import Anchors
from natalytics.operators.pushdown import Between, Condition, filter_all
from natalytics.operators.selective import KeyFilter
from natalytics.operators.skew import salted_join
from natalytics.operators.staging import StagingMode, stage
from natalytics.session import (
    configure_compression_sizing,
    configure_codegen,
    enable_skew_handling,
)
from natalytics.sources.schemas import SCHEMAS, declared_types
from natalytics.sources.source import Frames, SourceTables
from natalytics.sources.warehouse import Warehouse

# Cached properties derived from the delivery cohort.
_COHORT_DEPENDENT_ATTRS = ("deliveries", "anchors", "stays", "mothers", "_figures")


def _ordinal_to_date(ordinal: int | None, offset_days: int) -> date | None:
    """Convert a day ordinal from `to_time_ordinal`, plus an offset, to a date. Return None if null or out of range."""
    is_valid = ordinal is not None and 0 <= ordinal + offset_days < date.max.toordinal()
    return date.fromordinal(ordinal + offset_days + 1) if is_valid else None


@dataclass(frozen=True, eq=False)
class Study:
    """The source tables, study period and site-specific codes that jobs run against.

    ``tables`` is a `Warehouse`, `NamedTables`, or any mapping of DataFrames with the declared columns. Jobs that run
    on the same study share its deliveries, which are computed once and materialized according to ``staging``. A study
    is therefore a snapshot: open a new one to pick up changes to the sources.
    """

    spark: SparkSession
    tables: Mapping[str, DataFrame]
    period: StudyPeriod = field(default_factory=StudyPeriod)
    site: Site = field(default_factory=Site)
    staging: StagingMode = "table"

    def __post_init__(self) -> None:
        enable_skew_handling(self.spark)
        configure_compression_sizing(self.spark)
        configure_codegen(self.spark)

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        folder: str,
        period: StudyPeriod | None = None,
        site: Site | None = None,
    ) -> Study:
        """Open a study over the Parquet tables in ``folder``."""
        return cls(
            spark, Warehouse(spark, folder), period or StudyPeriod(), site or Site()
        )

    def reopened(self) -> Study:
        """Return a copy of this study that reads the current state of the sources."""
        return replace(self, tables=self.source.reopened())

    def __getitem__(self, table: str) -> DataFrame:
        return self.scan(table)

    def scan(self, table: str, *conditions: Condition) -> DataFrame:
        """Read a table's declared columns, using ``conditions`` to prune partitions and filter rows."""
        df = self.tables[table]
        undeclared_cols = (
            set(df.columns) - declared_types(table).keys()
            if table in SCHEMAS
            else set()
        )
        if table in self.site.partitions:
            df = self.site.partitions[table].prune(df, conditions)
        df = filter_all(df, conditions)
        return df.drop(*undeclared_cols) if undeclared_cols else df

    @property
    def source(self) -> SourceTables:
        """The tables as `SourceTables`, for schema validation, change detection and streaming reads."""
        return (
            self.tables
            if isinstance(self.tables, SourceTables)
            else Frames(self.spark, self.tables)
        )

    @cached_property
    def deliveries(self) -> DataFrame:
        """The deliveries in the study period, one row per ``csn``; see `find_deliveries`."""
        return stage(
            find_deliveries(self.tables, self.site.registry, self.period),
            "deliveries",
            self.staging,
        )

    @cached_property
    def anchors(self) -> Anchors:
        """The deliveries as anchor events on each patient's timeline."""
        return Anchors(self.deliveries, key="csn", entity="pat_id")

    @cached_property
    def stays(self) -> KeyFilter:
        """A key filter that restricts large tables to delivery ``csn`` values, with ``pat_id`` and ``delivery_time``."""
        return KeyFilter(
            self.deliveries.select("csn", "pat_id", "delivery_time"), "csn"
        )

    @cached_property
    def mothers(self) -> KeyFilter:
        """A key filter that restricts large tables to the mothers' ``pat_id`` values."""
        return KeyFilter(self.deliveries.select("pat_id").distinct(), "pat_id")

    @cached_property
    def _figures(self) -> dict[str, int | None]:
        birth_day = to_time_ordinal("delivery_time", "day")
        admit_day = to_time_ordinal("hosp_admsn_time", "day")
        aggs = {
            "size": F.count("*"),
            "first": F.min(birth_day),
            "last": F.max(birth_day),
            "last_admitted": F.max(admit_day),
        }
        return dict(zip(aggs, self.deliveries.agg(*aggs.values()).first(), strict=True))

    @property
    def size(self) -> int:
        """The number of deliveries."""
        return self._figures["size"]

    def prepare(self) -> None:
        """Eagerly compute shared state. Call this before running jobs concurrently or inside a scratch scope."""
        _ = self.anchors.crowded, [
            getattr(self, name) for name in _COHORT_DEPENDENT_ATTRS
        ]

    def with_facts(self, tables: Mapping[str, DataFrame]) -> Study:
        """Return a study with the same cohort, where ``tables`` adds or overrides tables that do not define it."""
        self.prepare()
        study = replace(self, tables=ChainMap(tables, self.tables))
        vars(study).update({name: vars(self)[name] for name in _COHORT_DEPENDENT_ATTRS})
        return study

    def near_deliveries(
        self, time_col: str, days_before: int | None, days_after: int
    ) -> Between:
        """Build a scan predicate that covers every row within the given number of days of any delivery.

        The bounds come from the actual delivery times, which may fall outside the study period.
        """
        start = (
            None
            if days_before is None
            else _ordinal_to_date(self._figures["first"], -days_before)
        )
        return Between(
            time_col, start, _ordinal_to_date(self._figures["last"], days_after + 1)
        )

    def until_admissions(self, time_col: str) -> Between:
        """Build a scan predicate that covers every row through the day of the latest delivery admission."""
        return Between(
            time_col, None, _ordinal_to_date(self._figures["last_admitted"], 1)
        )

    def during_stay(self, events_df: DataFrame) -> DataFrame:
        """Join events to delivery encounters on ``csn``, adding the delivery's ``pat_id`` and ``delivery_time``."""
        return salted_join(events_df.drop("pat_id"), self.stays.rows, "csn")

    def scanned_during_stay(self, df: DataFrame) -> DataFrame:
        """Like `during_stay`, for direct reads of a large table: other encounters are filtered out at the scan."""
        return self.stays.join(df.drop("pat_id"))

    def dictionary(self, category: str) -> DataFrame:
        """Return the ``master_code`` rows for one category."""
        return self["master_code"].where(F.col("category") == category)

    def rules(self, *rule_sets: str) -> DataFrame:
        """Return the ``code_rule`` rows for the given rule sets."""
        return self["code_rule"].where(F.col("rule_set").isin(*rule_sets))


@runtime_checkable
class Job(Protocol):
    """A job that runs on a folder as ``job(spark, folder)`` or on an open study as ``job.on(study)``."""

    __name__: str
    on: Callable[..., DataFrame]

    def __call__(
        self, spark: SparkSession, folder: str, **options: Any
    ) -> DataFrame: ...


def job(build: Callable[..., DataFrame]) -> Job:
    """Create a `Job` from a function that takes a `Study` and keyword options and returns a DataFrame."""

    @wraps(build)
    def run(
        spark: SparkSession,
        folder: str,
        *,
        period: StudyPeriod | None = None,
        site: Site | None = None,
        **options: Any,
    ) -> DataFrame:
        return build(Study.open(spark, folder, period, site), **options)

    run.__signature__ = inspect.signature(run, follow_wrapped=False)
    run.on = build
    return run
