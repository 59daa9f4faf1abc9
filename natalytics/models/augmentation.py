"""Multiple imputation by data augmentation under a multivariate normal model (Schafer, 1997).

Each imputation has its own chain, which alternates two steps. Tasks draw the missing values of their rows
and add up the cross products; from those sums new parameters are drawn. All chains share each pass.

A chain must run until it has forgotten its start. To see when that is, chain 0 gets the same random numbers as
chain 1 but starts far from it; the two then differ only by what they remember (Johnson, 1996).
"""

from __future__ import annotations

import warnings
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalytics.models.sums import sum_by_model
from natalytics.operators.skew import num_tasks_for_rows
from natalytics.operators.staging import stage

# The chains have converged once the twins' moments differ by this share of what they did after the first pass.
_MAX_START_DEPENDENCE = 0.02
# The arrays of so many rows stay in the processor's cache while all chains work on them.
_BLOCK_ROWS = 512
# From so many rows with the same gaps on, inverting their system once is cheaper than solving it for each.
_MIN_PATTERN_ROWS = 4

_Imputer = Callable[
    [np.ndarray, np.ndarray, np.ndarray], Iterator[tuple[int, slice, np.ndarray]]
]


class ConvergenceWarning(UserWarning):
    """The imputations still depend on the values that their chains started from."""


class _RegressionParams(NamedTuple):
    """The regression of the values on the covariates, and the inverse covariance of its residuals."""

    slopes: np.ndarray
    precision: np.ndarray


def _make_imputer(chains: Mapping[int, _RegressionParams], seed: list[int]) -> _Imputer:
    """A function that draws the missing ``values`` of some rows, given their other values and covariates.

    It goes through the rows block by block, and yields each chain's number, the block and its completed values.
    A row's random numbers are a hash of its key, so neither partitioning nor a retried task changes them. Nor does
    the order of the rows, but neighbours with the same gaps share most of the work.
    """
    parameters = {
        chain: (*pair, np.linalg.cholesky(pair.precision).T)
        for chain, pair in chains.items()
    }
    salts = {
        max(chain, 1): np.random.default_rng([*seed, max(chain, 1)]).integers(
            2**64, size=(2, 1, len(pair.precision)), dtype=np.uint64
        )
        for chain, pair in chains.items()
    }

    def normal_noise(keys: np.ndarray, salt: np.ndarray) -> np.ndarray:
        # The SplitMix64 finalizer gives uniform numbers, which the Box-Muller transform makes normal.
        bits = keys.astype(np.uint64)[:, None] + salt
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            bits ^= bits >> shift
            bits *= factor
        bits ^= bits >> 31
        bits >>= 12
        radius, angle = (bits.view(np.int64) + 0.5) * 2.0**-52
        return np.sqrt(-2 * np.log(radius)) * np.cos(2 * np.pi * angle)

    def solver(missing: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        starts = np.flatnonzero(np.r_[True, (missing[1:] != missing[:-1]).any(axis=1)])
        lengths = np.diff(starts, append=len(missing))
        is_shared = lengths >= _MIN_PATTERN_ROWS
        runs = [
            (slice(start, start + length), np.flatnonzero(missing[start]))
            for start, length in zip(starts[is_shared], lengths[is_shared])
        ]
        # Other rows with equally many gaps have equally large systems to solve, which NumPy takes in one call.
        gaps = np.where(np.repeat(is_shared, lengths), 0, missing.sum(axis=1))
        others = []
        for size in np.unique(gaps[gaps > 0]):
            rows = np.flatnonzero(gaps == size)
            others.append(
                (rows[:, None], np.nonzero(missing[rows])[1].reshape(-1, size))
            )

        def solve(precision: np.ndarray, pull: np.ndarray) -> np.ndarray:
            deviations = np.zeros_like(pull)
            for rows, columns in runs:
                deviations[rows, columns] = pull[rows, columns] @ np.linalg.inv(
                    precision[columns][:, columns]
                )
            for rows, columns in others:
                systems = precision[columns[:, :, None], columns[:, None, :]]
                deviations[rows, columns] = np.linalg.solve(
                    systems, pull[rows, columns, None]
                )[:, :, 0]
            return deviations

        return solve

    def fill(
        keys: np.ndarray, covariates: np.ndarray, values: np.ndarray
    ) -> Iterator[tuple[int, slice, np.ndarray]]:
        for start in range(0, len(keys), _BLOCK_ROWS):
            block = slice(start, start + _BLOCK_ROWS)
            missing = np.isnan(values[block])
            solve = solver(missing)
            noise = {
                chain: normal_noise(keys[block], salt) for chain, salt in salts.items()
            }
            known = np.where(missing, 0.0, values[block])
            is_gap = 1.0 * missing
            is_known = 1.0 - missing
            for chain, (slopes, precision, root) in parameters.items():
                expected = covariates[block] @ slopes
                pull = (
                    noise[max(chain, 1)] @ root
                    - (known - expected * is_known) @ precision
                )
                yield chain, block, known + expected * is_gap + solve(precision, pull)

    return fill


def _draw_parameters(
    products: np.ndarray, covariates: int, random: np.random.Generator
) -> _RegressionParams:
    """A draw from the posterior, under a prior worth one row that keeps every matrix invertible."""
    rows = products[0, 0]
    products = products + np.eye(len(products))
    (own, cross), (_, values) = (
        np.hsplit(half, [covariates]) for half in np.vsplit(products, [covariates])
    )
    slopes = np.linalg.solve(own, cross)
    width = len(values)
    # Bartlett's decomposition of a Wishart matrix.
    diagonal = np.sqrt(random.chisquare(rows + width - np.arange(width)))
    triangle = np.tril(random.standard_normal((width, width)), -1) + np.diag(diagonal)
    root = np.linalg.cholesky(np.linalg.inv(values - cross.T @ slopes)) @ triangle
    scatter = (
        np.linalg.cholesky(np.linalg.inv(own))
        @ random.standard_normal(slopes.shape)
        @ np.linalg.inv(root)
    )
    return _RegressionParams(slopes + scatter, root @ root.T)


def _cross_products(rows: DataFrame, fill: _Imputer, chains: int) -> np.ndarray:
    """For each chain, the flattened cross products of the covariates and the completed values."""

    def term(
        _: int, keys: np.ndarray, covariates: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        covariates, split = covariates.astype(float, copy=False), covariates.shape[1]
        sums = np.zeros((chains, split + values.shape[1], split + values.shape[1]))
        sums[:, :split, :split] = covariates.T @ covariates
        for chain, block, completed in fill(keys, covariates, values):
            sums[chain, :split, split:] += covariates[block].T @ completed
            sums[chain, split:, split:] += completed.T @ completed
        sums[:, split:, :split] = sums[:, :split, split:].mT
        return sums

    inputs = rows.select(F.lit([0]).alias("models"), "hash", "covariates", "values")
    return sum_by_model(inputs, term)[0].reshape(chains, -1)


def _partition_by_missing_pattern(rows: DataFrame, key: str) -> DataFrame:
    """The rows in even shares, at least one per core, in which those with the same gaps are neighbours."""
    marked = rows.withColumn("_gaps", F.xxhash64(F.transform("values", F.isnull)))
    shares = marked.repartitionByRange(
        num_tasks_for_rows(rows.sparkSession, rows.count()), "_gaps", key
    )
    return shares.sortWithinPartitions("_gaps", key).drop("_gaps")


def impute(
    rows: DataFrame,
    key: str,
    shape: tuple[int, int],
    *,
    imputations: int,
    passes: int,
    seed: int,
) -> DataFrame:
    """For each ``imputation``, from 1, every row's ``key`` with its array ``values`` completed.

    ``rows`` have an array ``covariates`` without nulls that starts with a constant 1, and an array of
    standardized ``values`` with nulls. ``shape`` gives the two lengths. The chains run until they have
    ``converged``, but at most for ``passes``; stopping before that gives a `ConvergenceWarning`.
    """
    covariates, width = shape
    chains = dict.fromkeys(
        range(imputations + 1), _RegressionParams(np.zeros(shape), np.eye(width))
    )
    chains[0] = _RegressionParams(
        np.outer(np.arange(covariates) == 0, np.ones(width)), np.eye(width)
    )
    spread = stage(_partition_by_missing_pattern(rows, key), "incomplete").withColumn(
        "hash", F.xxhash64(key)
    )
    gaps = []
    converged = not width or spread.isEmpty()
    while not converged and (step := len(gaps)) < passes:
        products = _cross_products(
            spread, _make_imputer(chains, [seed, step]), len(chains)
        )
        for chain, sums in enumerate(products):
            random = np.random.default_rng([seed, step, max(chain, 1), 1])
            chains[chain] = _draw_parameters(
                sums.reshape(covariates + width, -1), covariates, random
            )
        gaps.append(np.linalg.norm(products[0] - products[1]))
        converged = bool(gaps[-1] <= _MAX_START_DEPENDENCE * gaps[0])
    if not converged:
        warnings.warn(
            f"the imputations have not converged in {passes} passes",
            ConvergenceWarning,
            stacklevel=2,
        )
    fill = _make_imputer(
        {chain: chains[chain] for chain in range(1, imputations + 1)}, [seed, passes]
    )

    def complete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known, values = (
                batch[name]
                .flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(len(batch), -1)
                for name in ("covariates", "values")
            )
            draws = np.empty((imputations, *values.shape))
            for chain, block, drawn in fill(batch["hash"].to_numpy(), known, values):
                draws[chain - 1, block] = drawn
            for chain, drawn in enumerate(draws, 1):
                lists = pa.ListArray.from_arrays(
                    np.arange(len(batch) + 1) * width, drawn.ravel()
                )
                number = np.full(len(batch), chain, dtype=np.int32)
                yield pa.record_batch(
                    {key: batch[key], "imputation": number, "values": lists}
                )

    completed = spread.mapInArrow(
        complete, rows.select(key, F.lit(1).alias("imputation"), "values").schema
    )
    return completed.withColumn("converged", F.lit(converged))
