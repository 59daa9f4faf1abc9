"""Join a large table to a selection of rows without shuffling its unmatched rows.

The selected join keys filter the table's scan in two ways: as a few ranges, which let Parquet skip row groups, and
as a broadcast of the keys themselves or, if there are too many, of their Bloom filter.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache
from threading import Lock
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from natalytics.functions.columns import any_of
from natalytics.operators.bloom import BloomFilter
from natalytics.operators.extents import ValueRange, find_covering_ranges, in_ranges
from natalytics.operators.pushdown import Condition, disjoint_branches
from natalytics.operators.rows import union_all
from natalytics.operators.skew import salted_join
from natalytics.operators.staging import stage_with_metrics
from natalytics.session import fits_broadcast, is_small_on_disk

# Reads a table, filtered by the conditions passed as arguments.
Scan = Callable[..., DataFrame]

_MAX_RANGES = 8


class _KeySummary(NamedTuple):
    rows: DataFrame
    extents: list[ValueRange] | None
    bloom: BloomFilter | None


class KeyFilter:
    """Filters other tables at scan time by the ``key`` values of the selected ``rows``.

    The rows are staged and summarized once, when the first large table is filtered. Tables of a few
    megabytes are not worth the overhead and are left unfiltered.
    """

    def __init__(self, rows: DataFrame, key: str) -> None:
        self.rows, self.key = rows, key
        self._lock = Lock()
        self._prepared: _KeySummary | None = None

    def in_range(self, on: str) -> Column:
        """Return a pushdown predicate that every selected key satisfies. Most effective with sequential IDs."""
        ranges = self._prepare().extents
        return F.col(on).isNotNull() if ranges is None else in_ranges(on, ranges)

    def sift(self, facts: DataFrame, on: str | None = None) -> DataFrame:
        """Prefilter ``facts`` by column ``on`` (default: the key) without a shuffle. May keep false positives."""
        if is_small_on_disk(facts):
            return facts
        on, (selected, _, bloom) = on or self.key, self._prepare()
        facts = facts.where(self.in_range(on))
        if bloom is not None:
            return bloom.sift(facts, on)
        return facts.join(
            selected.select(F.col(self.key).alias("_chosen")),
            F.col(on) == F.col("_chosen"),
            "left_semi",
        )

    def mark(self, facts: DataFrame, on: str, flag_col: str) -> DataFrame:
        """Add ``flag_col``, which is true where ``on`` is a selected key, with rare false positives."""
        selected, _, bloom = self._prepare()
        if bloom is not None:
            return bloom.mark(facts, on, flag_col)
        keys_df = selected.select(F.col(self.key).alias(flag_col)).distinct()
        return facts.join(keys_df, F.col(on) == F.col(flag_col), "left").withColumn(
            flag_col, F.col(flag_col).isNotNull()
        )

    def join(self, facts: DataFrame) -> DataFrame:
        """Return the exact inner join with the selected rows. ``facts`` should be a scan and may have hot keys."""
        if fits_broadcast(facts) or (
            is_small_on_disk(facts) and fits_broadcast(self.rows)
        ):
            return facts.join(self.rows, self.key)
        selected, _, bloom = self._prepare()
        facts = (
            facts.where(self.in_range(self.key)) if bloom is None else self.sift(facts)
        )
        return salted_join(
            facts, selected, self.key, census=facts, strategy="shuffle_hash"
        )

    def _prepare(self) -> _KeySummary:
        with self._lock:
            if self._prepared is None:
                staged, metrics = stage_with_metrics(
                    self.rows, "chosen", count=F.count(self.key)
                )
                is_integer = isinstance(staged.schema[self.key].dataType, IntegralType)
                ranges = (
                    find_covering_ranges(staged, self.key, _MAX_RANGES)
                    if is_integer
                    else None
                )
                bloom = (
                    None
                    if fits_broadcast(staged)
                    else BloomFilter.of(staged, self.key, metrics["count"])
                )
                self._prepared = _KeySummary(staged, ranges, bloom)
        return self._prepared


class FilterBranch(NamedTuple):
    """One branch of an OR filter: matches facts that satisfy ``condition`` and whose ``on`` is a key in ``chosen``."""

    condition: Column
    on: str
    chosen: KeyFilter


def prefilter_any(facts: DataFrame, branches: Sequence[FilterBranch]) -> DataFrame:
    """Keep facts matching any branch in a single scan. May keep false positives that only satisfy a condition."""
    if is_small_on_disk(facts):
        return facts.where(any_of(branch.condition for branch in branches))
    candidates = facts.where(
        any_of(
            branch.condition & branch.chosen.in_range(branch.on) for branch in branches
        )
    )
    branch_by_flag = {f"_route{index}": branch for index, branch in enumerate(branches)}
    for name, branch in branch_by_flag.items():
        candidates = branch.chosen.mark(candidates, branch.on, name)
    return candidates.where(
        any_of(
            branch.condition & F.col(name) for name, branch in branch_by_flag.items()
        )
    ).drop(*branch_by_flag)


def _join_branches(
    scan_facts: Scan,
    scan_lookup: Scan,
    on: str,
    branches: Sequence[Sequence[Condition]],
) -> DataFrame:
    lookup_cols = scan_lookup().columns
    get_key_filter = cache(lambda conditions: KeyFilter(scan_lookup(*conditions), on))

    def join_branch(branch: Sequence[Condition]) -> DataFrame:
        lookup_conditions = tuple(
            condition for condition in branch if condition.column in lookup_cols
        )
        return get_key_filter(lookup_conditions).join(
            scan_facts(
                *(
                    condition
                    for condition in branch
                    if condition not in lookup_conditions
                )
            )
        )

    return union_all(*map(join_branch, branches))


def join_where_all(
    scan_facts: Scan, scan_lookup: Scan, on: str, conditions: Sequence[Condition]
) -> DataFrame:
    """Return the joined rows that match all conditions, pushing each down to the scan that has its column."""
    return _join_branches(scan_facts, scan_lookup, on, [conditions])


def join_where_any(
    scan_facts: Scan, scan_lookup: Scan, on: str, conditions: Sequence[Condition]
) -> DataFrame:
    """Return the joined rows that match at least one condition.

    An OR that spans both sides of a join cannot be pushed down. It is rewritten as a union of disjoint branches,
    each an AND that splits into one filter per side. Put the least selective condition first, so that
    later branches skip the rows it has already read.
    """
    return _join_branches(scan_facts, scan_lookup, on, disjoint_branches(conditions))
