"""Join feature blocks to a spine without dropping or adding anchors."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Spark disables whole-stage code generation for rows with more columns than this.
_MAX_UNPACKED_COLUMNS = 100


def build_presence_flag(related_df: DataFrame, key: str, flag_col: str) -> DataFrame:
    """Build a feature block with ``flag_col`` = 1 for each distinct key in ``related_df``."""
    return related_df.select(key).distinct().withColumn(flag_col, F.lit(1))


def _join_all(
    spine_df: DataFrame, key: str, feature_dfs: Iterable[DataFrame]
) -> DataFrame:
    for feature_df in feature_dfs:
        spine_df = spine_df.join(feature_df, key, "left")
    return spine_df


def _join_all_as_structs(
    spine_df: DataFrame, key: str, feature_dfs: Sequence[DataFrame]
) -> DataFrame:
    """Run `_join_all` with each DataFrame's columns packed into a struct, which a join copies whole, not per field."""
    dfs_by_name = {
        f"_packed{idx}": df for idx, df in enumerate((spine_df, *feature_dfs))
    }
    packed_dfs = (
        df.select(key, F.struct(*df.drop(key).columns).alias(name))
        for name, df in dfs_by_name.items()
    )
    return _join_all(next(packed_dfs), key, packed_dfs).select(
        key, *(f"{name}.*" for name in dfs_by_name)
    )


def assemble_features(
    spine_df: DataFrame,
    key: str,
    feature_dfs: Sequence[DataFrame],
    zero_fill: Sequence[str] = (),
) -> DataFrame:
    """Left-join the feature blocks to the spine on ``key``, filling nulls in the ``zero_fill`` columns with 0.

    A block with several rows per key fans out the spine row. Blocks that were aggregated by the
    key are already partitioned for the join, so the spine is shuffled once for all of them.
    """
    col_counts = Counter(
        name for df in (spine_df, *feature_dfs) for name in df.columns if name != key
    )
    duplicate_cols = sorted(name for name, count in col_counts.items() if count > 1)
    if duplicate_cols:
        raise ValueError(
            f"these columns come from more than one block: {', '.join(duplicate_cols)}"
        )
    # Each join copies the row built so far, so join the widest blocks last.
    feature_dfs = sorted(feature_dfs, key=lambda df: len(df.columns))
    spine_df = (
        _join_all_as_structs(spine_df, key, feature_dfs)
        if len(col_counts) >= _MAX_UNPACKED_COLUMNS
        else _join_all(spine_df, key, feature_dfs)
    )
    return spine_df.fillna(0, subset=list(zero_fill)) if zero_fill else spine_df


def add_exists_flag(
    spine_df: DataFrame, key: str, related_df: DataFrame, flag_col: str
) -> DataFrame:
    """Add ``flag_col``: 1 if the row's key exists in ``related_df``, otherwise 0."""
    return assemble_features(
        spine_df,
        key,
        [build_presence_flag(related_df, key, flag_col)],
        zero_fill=[flag_col],
    )
