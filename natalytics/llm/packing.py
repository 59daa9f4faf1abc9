"""Bin packing of document pieces into sequences of bounded length, using the linear grouping scheme.

Large pieces are sorted and split into groups of equal cardinality, and each length is rounded up to its group's maximum.
For these few sizes, a linear program determines how often to use each configuration (a combination of sizes that fits
in one sequence). The actual pieces are then assigned to the resulting slots, and the small ones are packed by best fit.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from natalytics.llm.frames import hash_bucket
from natalytics.llm.tasks import ship_library
from natalytics.llm.text import counts_to_offsets, segment_ids
from natalytics.operators.ordered import row_position, scan
from natalytics.operators.staging import stage

_TOLERANCE = 1e-7
# The simplex method stops once its solution is provably within this many sequences of the optimum.
_OPTIMALITY_GAP = 0.01
# Pairs of (fraction of the capacity above which a piece is large, number of groups for rounding large pieces). Longer
# configurations are far more numerous, so they get fewer sizes. A fraction of 1 makes no piece large: plain best fit.
PACKING_SCHEMES = ((1 / 3, 128), (1 / 6, 64), (1.0, 1))


def _solve_unbounded_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return, for each size, the item counts of the highest-value configuration that includes it."""
    remainders = np.arange(capacity - sizes.min() + 1)[:, None] - sizes
    values, choices = np.zeros(len(remainders)), []
    for _ in range(capacity // sizes.min() - 1):
        candidate_values = np.where(
            remainders >= 0, values[remainders.clip(0)] + prices, 0
        )
        values = candidate_values.max(axis=1).clip(0)
        choices.append(np.where(values > 0, candidate_values.argmax(axis=1), -1))
    counts = np.eye(len(sizes))
    free_space = capacity - sizes
    for choice in reversed(choices):
        active_rows = np.flatnonzero(choice[free_space] >= 0)
        added_items = choice[free_space[active_rows]]
        counts[active_rows, added_items] += 1
        free_space[active_rows] -= sizes[added_items]
    return counts


def plan_configurations(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the configuration LP, minimizing the number of sequences needed to meet ``demands``.

    Returns the configurations, as rows of counts per size, and the fractional usage of each. Uses the revised simplex
    method with column generation: the knapsack subproblem finds configurations worth more than one sequence at the
    current dual prices, and each is pivoted into the basis.
    """
    basis = np.diag(capacity // sizes).astype(float)
    basis_inv = np.diag(1 / basis.diagonal())
    # Perturb the demands: equal demands would cause degenerate pivots, and the method could cycle.
    usage = basis_inv @ (
        demands + np.random.default_rng(0).uniform(0, 1e-4, len(sizes))
    )
    objective = np.inf
    while usage.sum() < objective:
        objective = usage.sum()
        prices = basis_inv.sum(axis=0)
        candidates = _solve_unbounded_knapsack(sizes, prices, capacity)
        values = candidates @ prices
        # The current objective divided by the highest configuration value is a lower bound on the optimum.
        if (
            objective * (1 - 1 / values.max()) < _OPTIMALITY_GAP
            or values.max() <= 1 + _TOLERANCE
        ):
            break
        for candidate in candidates[np.argsort(-values)]:
            if (gain := candidate @ prices - 1) > _TOLERANCE:
                direction = basis_inv @ candidate
                positive = np.flatnonzero(direction > _TOLERANCE)
                nonzero = np.flatnonzero(direction)
                leaving = positive[(usage[positive] / direction[positive]).argmin()]
                pivot_row = basis_inv[leaving] / direction[leaving]
                step = usage[leaving] / direction[leaving]
                basis_inv[nonzero] -= np.outer(direction[nonzero], pivot_row)
                usage -= direction * step
                basis[leaving], basis_inv[leaving], usage[leaving], prices = (
                    candidate,
                    pivot_row,
                    step,
                    prices - gain * pivot_row,
                )
    return basis.astype(int), (basis_inv @ demands).clip(0)


class _SizeIndex:
    """A sorted multimap from size to item ids that pops the nearest item at least or at most a given size."""

    def __init__(self, sizes: np.ndarray) -> None:
        self._sizes: list[int] = []
        self._numbers: dict[int, list[int]] = defaultdict(list)
        for item_id, size in enumerate(sizes.tolist()):
            self.put(size, item_id)

    def put(self, size: int, item_id: int) -> None:
        if not self._numbers[size]:
            insort(self._sizes, size)
        self._numbers[size].append(item_id)

    def take_at_least(self, size: int) -> tuple[int, int] | None:
        return self._take(bisect_left(self._sizes, size))

    def take_at_most(self, size: int) -> tuple[int, int] | None:
        return self._take(bisect_right(self._sizes, size) - 1)

    def _take(self, index: int) -> tuple[int, int] | None:
        if not 0 <= index < len(self._sizes):
            return None
        size = self._sizes[index]
        if len(self._numbers[size]) == 1:
            del self._sizes[index]
        return size, self._numbers[size].pop()


def _assign_large_pieces(
    lengths: np.ndarray, capacity: int, n_groups: int
) -> np.ndarray:
    """Return a sequence id for each length (sorted descending), or -1 if the rounded-down LP solution leaves it out.

    Each slot takes the longest unassigned piece that fits in the slot plus the slack its sequence has so far. This
    recovers the capacity lost by rounding lengths up.
    """
    group_size = -(-len(lengths) // n_groups)
    sizes, demands = np.unique(
        lengths[np.arange(len(lengths)) // group_size * group_size], return_counts=True
    )
    configurations, usage = plan_configurations(sizes, demands, capacity)
    slot_sizes = [sizes.repeat(counts)[::-1].tolist() for counts in configurations]
    unassigned = _SizeIndex(lengths)
    sequence_ids = np.full(len(lengths), -1)
    for sequence_id, configuration in enumerate(
        segment_ids(np.floor(usage + _TOLERANCE).astype(int)).tolist()
    ):
        slack = capacity - sum(slot_sizes[configuration])
        for size in slot_sizes[configuration]:
            slack += size
            if best_fit := unassigned.take_at_most(slack):
                slack, sequence_ids[best_fit[1]] = slack - best_fit[0], sequence_id
    sequence_ids[sequence_ids >= 0] = np.unique(
        sequence_ids[sequence_ids >= 0], return_inverse=True
    )[1]
    return sequence_ids


def _assign_best_fit(
    lengths: np.ndarray, sequence_ids: np.ndarray, capacity: int
) -> None:
    """Assign each unassigned piece to the fullest sequence it fits in, or a new one. Updates ``sequence_ids`` in place."""
    loads = np.bincount(
        sequence_ids[sequence_ids >= 0], lengths[sequence_ids >= 0]
    ).astype(int)
    open_sequences = _SizeIndex(capacity - loads)
    new_ids = count(len(loads))
    unassigned = np.flatnonzero(sequence_ids < 0)
    for piece, length in zip(unassigned.tolist(), lengths[unassigned].tolist()):
        free_space, sequence_ids[piece] = open_sequences.take_at_least(length) or (
            capacity,
            next(new_ids),
        )
        open_sequences.put(free_space - length, sequence_ids[piece])


def assign_sequences(
    lengths: np.ndarray, capacity: int, n_groups: int, large_fraction: float
) -> np.ndarray:
    """Return a sequence id for each length (sorted descending). Ids are contiguous from 0."""
    sequence_ids = np.full(len(lengths), -1)
    is_large = (lengths > large_fraction * capacity) & (lengths < capacity)
    if is_large.any():
        sequence_ids[is_large] = _assign_large_pieces(
            lengths[is_large], capacity, n_groups
        )
    _assign_best_fit(lengths, sequence_ids, capacity)
    return sequence_ids


def find_best_assignment(
    lengths: np.ndarray,
    capacity: int,
    schemes: Sequence[tuple[float, int]] = PACKING_SCHEMES,
) -> np.ndarray:
    """Return the first `assign_sequences` result with the fewest sequences. No scheme suits all length distributions."""
    assignments = []
    for large_fraction, n_groups in schemes:
        assignments.append(
            assign_sequences(lengths, capacity, n_groups, large_fraction)
        )
        if assignments[-1].max(initial=0) * capacity < lengths.sum():
            break
    return min(assignments, key=lambda sequence_ids: sequence_ids.max(initial=0))


def _assign_shards(staged: DataFrame, n_shards: int, most: int) -> DataFrame:
    """Return each piece's ``shard`` and full ``row``, salting duplicate ids if a shard would exceed ``most`` rows."""
    key_columns = ["doc_id", "piece"]
    row = F.struct("*").alias("row")
    shard_col = hash_bucket(n_shards, *key_columns).alias("shard")
    if (
        n_shards == 1
        or staged.groupBy(shard_col).count().agg(F.max("count")).first()[0] <= most
    ):
        return staged.select(shard_col, *key_columns, "length", row)
    # The file position only breaks ties between pieces with the same id and length, which are interchangeable.
    metadata = staged.metadataColumn("_metadata")
    with_position = staged.select(
        *key_columns,
        "length",
        row,
        F.struct(metadata["file_name"], metadata["row_index"]).alias("place"),
    )
    numbered = scan(
        with_position,
        key_columns,
        ["length", "place"],
        {"copy": row_position()},
        census=staged,
    )
    return numbered.select(
        hash_bucket(n_shards, *key_columns, "copy").alias("shard"),
        *key_columns,
        "length",
        "row",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    schemes: Sequence[tuple[float, int]] = PACKING_SCHEMES,
    pieces_per_shard: int = 50_000,
) -> DataFrame:
    """Assign each piece (``doc_id``, ``piece``, ``length``) a ``sequence_id`` and an ``offset``, contiguous from 0.

    A scheme specifies the fraction of ``capacity`` above which a piece is large, and the number of sizes large pieces
    are rounded to. The ``schemes`` are tried until one wastes less than a full sequence, and the best is kept. Pieces
    are hash-partitioned by id into shards of about ``pieces_per_shard``, which have the same length distribution and
    are packed independently; each may leave one sequence partly empty. Ties in length are broken by id, so the result
    does not depend on the input partitioning. Any number of duplicate rows and rows with a null id are packed like other
    rows. Empty input gives empty output, and existing columns with an output name are overwritten. Raises `ValueError`
    if a length is null, negative or greater than ``capacity``; `tokenize_and_chunk` never produces such lengths.
    """
    if not schemes or not all(
        0 < large_fraction <= 1 and n_groups >= 1
        for large_fraction, n_groups in schemes
    ):
        raise ValueError(
            "packing needs schemes, each with a share above 0 and at most 1, and with at least one group"
        )
    ship_library(pieces.sparkSession)
    pieces = stage(pieces.drop("sequence_id", "offset"), "pieces")
    n_total, n_valid = pieces.agg(
        F.count("*"), F.count_if(F.col("length").between(0, capacity))
    ).first()
    if n_valid < n_total:
        raise ValueError(
            f"{n_total - n_valid} pieces have no length from 0 to {capacity}"
        )
    n_shards = n_total // pieces_per_shard + 1

    def pack_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
        )
        sequence_ids = find_best_assignment(
            shard["length"].to_numpy(), capacity, schemes
        )
        shard = shard.take(np.argsort(sequence_ids, kind="stable"))
        sequence_ids = np.sort(sequence_ids)
        shard_offsets = counts_to_offsets(shard["length"].to_numpy())
        offsets = (
            shard_offsets[:-1]
            - shard_offsets[np.searchsorted(sequence_ids, sequence_ids)]
        )
        return pa.table(
            {
                "row": shard["row"],
                "sequence_id": sequence_ids * n_shards + key[0].as_py(),
                "offset": offsets,
            }
        )

    sharded = _assign_shards(pieces, n_shards, most=2 * pieces_per_shard)
    schema = (
        StructType()
        .add("row", pieces.schema)
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return (
        sharded.groupBy("shard")
        .applyInArrow(pack_shard, schema)
        .select("row.*", "sequence_id", "offset")
    )


def build_training_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its pieces' concatenated token ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )
