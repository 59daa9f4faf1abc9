"""Exact grouping of near duplicates by the Jaccard similarity of their word shingles.

Every shingle is XORed into one segment of its document's parity sketch, so two sketches differ in no more
segments, or bits, than the sets differ in shingles. Similar sets of n shingles differ in at most d(n) of them, so
by the pigeonhole principle two similar documents agree in one of the first d(n) + 1 segments of each, under any
common ordering (prefix filtering). Documents are joined on those segments within bands of set sizes; the rarest
segments come first, so that shared boilerplate does not make unrelated documents candidates.

Candidate pairs are never materialized. Documents that share a segment form a neighbourhood, keyed by their smallest
id (the pivot). Each neighbourhood is split into size-bounded blocks, and a tile is one block or a pair of blocks
compared in a single task. Tasks filter by bit sketch, verify the remaining sets exactly, and emit either a spanning
set of links or each document's link count. When a neighbourhood has several blocks, only the sketches are shuffled
to every block pair, and a full text is sent only to the tiles where it passed the sketch filter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from natalytics.llm.components import LINK_SCHEMA, connected_components
from natalytics.llm.frames import (
    broadcast_if_small,
    hash_bucket,
    select_docs_with_id,
    build_notes_lookup,
    with_lookup,
)
from natalytics.llm.tasks import (
    to_list_array,
    map_groups,
    to_struct_array,
    sum_arrays,
    make_text_udf,
)
from natalytics.llm.text import (
    counts_to_offsets,
    mix64,
    segment_ids,
    concat_ranges,
    compute_shingle_sets,
    iter_batch_slices,
)
from natalytics.operators.skew import Threshold, join_summary
from natalytics.operators.staging import stage

# Bytes of text per neighbourhood block. A task compares up to two blocks at a time.
MAX_BLOCK_BYTES = Threshold("spark.natalytics.maxBlockBytes", 4 << 20)

# Fixed overhead added to each text's size, which also bounds the number of documents per block.
_DOCUMENT_BYTES = 4096
_NUM_COUNTERS = 1 << 20
# Frequency assigned to empty segments, which can occur in any document.
_UBIQUITOUS_SENTINEL = np.uint32(0xFFFFFFFF)
# A segment whose estimated frequency exceeds the collision noise by this many documents is a hot key, and is never
# shuffled to a single task.
_LARGE_GROUP_THRESHOLD = 200
# One in this many documents is replicated to a second block, to connect the blocks of a neighbourhood.
_BRIDGE_INTERVAL = 8
# Sketch bits per allowed difference, high enough that few differences collide and cancel out.
_BITS_PER_DIFFERENCE = 32


class _SetIntersector:
    """Computes one-to-many intersection sizes for sets stored consecutively in the flat array ``values``."""

    def __init__(self, values: np.ndarray, sizes: np.ndarray) -> None:
        distinct, self._numbers = np.unique(values, return_inverse=True)
        self._sizes = sizes
        self._bounds = counts_to_offsets(sizes)
        self._marks = np.full(len(distinct), -1)

    def between(self, index: int, others: np.ndarray) -> np.ndarray:
        """Return the size of the intersection of set ``index`` with each set in ``others``."""
        self._marks[self._numbers[self._bounds[index] : self._bounds[index + 1]]] = (
            index
        )
        is_shared = (
            self._marks[
                self._numbers[concat_ranges(self._bounds[others], self._sizes[others])]
            ]
            == index
        )
        return np.diff(
            counts_to_offsets(is_shared)[counts_to_offsets(self._sizes[others])]
        )


def _iter_tile_bounds(batch: pa.RecordBatch) -> Iterator[tuple[int, int]]:
    return pairwise(
        [*np.unique(batch["tile"].to_numpy(), return_index=True)[1], len(batch)]
    )


def _fold_sketches(sketches: pa.ListArray) -> np.ndarray:
    """XOR-fold all sketches to the length of the shortest, and return one row per sketch."""
    word_counts = sketches.value_lengths().to_numpy()
    chunks = (
        sketches.flatten().to_numpy().view(np.uint64).reshape(-1, word_counts.min())
    )
    return np.bitwise_xor.reduceat(
        chunks, counts_to_offsets(word_counts // word_counts.min())[:-1]
    )


@dataclass(frozen=True)
class _JaccardSimilarity:
    """Two texts are similar if their sets of ``width``-word shingles have a Jaccard index of ``least`` or more."""

    width: int
    least: Fraction

    def _allowance(self, size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference between a set of this size and a similar set."""
        return (
            size
            * (self.least.denominator - self.least.numerator)
            // self.least.numerator
        )

    def _allows(self, difference: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        """Return whether two sets with this symmetric difference and combined size meet the threshold."""
        numerator = self.least.numerator
        denominator = self.least.denominator
        return difference * (denominator + numerator) <= size_sum * (
            denominator - numerator
        )

    def count_shingles(self, counters: np.ndarray, batch: pa.RecordBatch) -> None:
        """Add the batch's shingles to a fixed-size array of hashed frequency counters."""
        for batch_slice in iter_batch_slices(batch["text"]):
            shingles, _ = compute_shingle_sets(batch["text"][batch_slice], self.width)
            np.add.at(counters, (shingles % _NUM_COUNTERS).view(np.int64), 1.0)

    def signatures(
        self, counters: np.ndarray, hot_threshold: float, batch: pa.Array
    ) -> pa.StructArray:
        """Return each text's set size and its rarest segments as join keys. Potential hot keys have the low bit set.

        Band b holds the set sizes with bit length b. A pair is joined in the band of its smaller set, so a text is
        also sketched for every lower band that could hold a similar set. A segment's document frequency is at most
        the minimum of its shingles' ``counters``.
        """
        shingles, sizes = compute_shingle_sets(batch, self.width)
        min_band = np.frexp(-(-sizes * self.least.numerator // self.least.denominator))[
            1
        ]
        band_counts = np.where(sizes > 0, np.frexp(sizes)[1] - min_band + 1, 0)
        text_idx = segment_ids(band_counts)
        band = concat_ranges(min_band, band_counts)
        band_max_diff = self._allowance((1 << band) - 1)
        n_segments = band_max_diff * 3 // 2 + 1
        n_keys = np.minimum(self._allowance(sizes[text_idx]), band_max_diff) + 1

        shingles = shingles[
            concat_ranges(counts_to_offsets(sizes)[text_idx], sizes[text_idx])
        ]
        starts = counts_to_offsets(n_segments)[:-1]
        segment_idx = (
            (shingles >> 33).view(np.int64) * n_segments.repeat(sizes[text_idx]) >> 31
        ) + starts.repeat(sizes[text_idx])
        parity = mix64(concat_ranges(band << 40, n_segments).view(np.uint64))
        frequency = np.full(n_segments.sum(), _UBIQUITOUS_SENTINEL)
        np.bitwise_xor.at(parity, segment_idx, mix64(shingles))
        np.minimum.at(
            frequency, segment_idx, counters[(shingles % _NUM_COUNTERS).view(np.int64)]
        )

        rarest = np.argsort(segment_ids(n_segments) << 32 | frequency, kind="stable")[
            concat_ranges(starts, n_keys)
        ]
        keys = parity[rarest].view(np.int64) & ~1 | (frequency[rarest] > hot_threshold)
        return to_struct_array(
            n_shingles=sizes,
            keys=to_list_array(
                keys, np.diff(counts_to_offsets(n_keys)[counts_to_offsets(band_counts)])
            ),
        )

    def _bit_sketches(self, sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
        """Build one row of 64-bit words per set, in which each shingle toggles one bit."""
        shingles = np.concatenate(sets)
        n_words = int(self._allowance(sizes.max())) * _BITS_PER_DIFFERENCE // 64 + 1
        sketches = np.zeros((len(sets), n_words), np.uint64)
        word_idx = (
            segment_ids(sizes) * n_words + (shingles >> 6).view(np.int64) % n_words
        )
        np.bitwise_xor.at(sketches.ravel(), word_idx, np.uint64(1) << (shingles & 63))
        return sketches

    def foldable_sketches(self, batch: pa.Array) -> pa.StructArray:
        """Return each text's set ``size`` and its bit ``sketch``, whose length in words is a power of two.

        XORing the two halves of a sketch gives the half-length sketch, so any two sketches can be compared.
        """
        shingles, sizes = compute_shingle_sets(batch, self.width)
        word_counts = 1 << np.frexp(
            self._allowance(sizes) * _BITS_PER_DIFFERENCE // 64
        )[1].astype(np.int64)
        sketches = np.zeros(word_counts.sum(), np.uint64)
        word_idx = counts_to_offsets(word_counts)[:-1].repeat(sizes) + (
            shingles >> 6
        ).view(np.int64) % word_counts.repeat(sizes)
        np.bitwise_xor.at(sketches, word_idx, np.uint64(1) << (shingles & 63))
        return to_struct_array(
            size=sizes, sketch=to_list_array(sketches.view(np.int64), word_counts)
        )

    def screen_tiles(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Keep the documents that pass the sketch filter against a document of another group in the same tile."""
        sizes = batch["size"].to_numpy()
        groups = batch["group"].to_numpy()
        is_candidate = np.zeros(len(batch), bool)
        for start, end in _iter_tile_bounds(batch):
            _, group_idx, group_sizes = np.unique(
                groups[start:end], return_inverse=True, return_counts=True
            )
            # Sort groups by ascending size, and compare each document only with the groups after its own.
            sort_key = group_sizes[group_idx] * len(group_sizes) + group_idx
            order = np.argsort(sort_key)
            group_ends = np.searchsorted(sort_key[order], sort_key[order], "right")
            sketches = _fold_sketches(batch["sketch"][start:end])[order].T.copy()
            tile_sizes = sizes[start + order]
            for i, group_end in enumerate(group_ends[group_ends < len(order)]):
                distances = np.bitwise_count(
                    sketches[:, group_end:] ^ sketches[:, i, None]
                ).sum(axis=0, dtype=np.int64)
                matches = order[group_end:][
                    self._allows(distances, tile_sizes[i] + tile_sizes[group_end:])
                ]
                if len(matches):
                    is_candidate[start + matches] = is_candidate[start + order[i]] = (
                        True
                    )
        return batch.select(["doc_id", "tile", "group"]).filter(is_candidate)

    def _verify(self, left: np.ndarray, right: np.ndarray) -> bool:
        merged = np.sort(np.concatenate([left, right]), kind="stable")
        return self._allows(
            len(merged) - 2 * np.count_nonzero(merged[1:] == merged[:-1]), len(merged)
        )

    def _spanning_links(
        self, sets: list[np.ndarray], groups: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the edges of a spanning forest that connects the groups with similar sets.

        Components are traversed one at a time. Each visited set is compared only with unvisited sets, so a tile
        of duplicates needs a single pass.
        """
        sizes = np.array([len(shingles) for shingles in sets])
        sketches = self._bit_sketches(sets, sizes)
        unvisited = np.arange(len(sets))
        unvisited_sketches = sketches
        frontier = []
        while len(unvisited):
            if frontier:
                current, new_groups = frontier.pop(), set()
                distances = np.bitwise_count(
                    unvisited_sketches ^ sketches[current]
                ).sum(axis=1, dtype=np.int64)
                for other in unvisited[
                    self._allows(distances, sizes[current] + sizes[unvisited])
                ]:
                    if groups[other] not in new_groups and self._verify(
                        sets[current], sets[other]
                    ):
                        new_groups.add(groups[other])
                        yield groups[other], groups[current]
            else:
                new_groups = {groups[unvisited[0]]}
            if new_groups:
                is_reached = np.isin(groups[unvisited], list(new_groups), kind="sort")
                frontier += unvisited[is_reached].tolist()
                unvisited = unvisited[~is_reached]
                unvisited_sketches = unvisited_sketches[~is_reached]

    def link_tiles(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return the spanning links between the document groups within each tile."""
        shingles, sizes = compute_shingle_sets(batch["text"], self.width)
        sets = np.split(shingles, counts_to_offsets(sizes)[1:-1])
        groups = batch["group"].to_numpy()
        links = [
            link
            for a, b in _iter_tile_bounds(batch)
            for link in self._spanning_links(sets[a:b], groups[a:b])
        ]
        return pa.record_batch(
            list(np.array(links, np.int64).reshape(-1, 2).T), ["node", "parent"]
        )

    def count_in_tiles(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """For each text in a tile, sum the ``copies`` of the similar texts on a different ``side``.

        Pairs that share an ``earlier`` neighbourhood are skipped to avoid double counting.
        """
        shingles, sizes = compute_shingle_sets(batch["text"], self.width)
        sets = np.split(shingles, counts_to_offsets(sizes)[1:-1])
        shingle_overlap = _SetIntersector(shingles, sizes)
        pivot_overlap = _SetIntersector(
            batch["earlier"].flatten().to_numpy(),
            batch["earlier"].value_lengths().to_numpy(),
        )
        sides = batch["side"].to_numpy()
        copies = batch["copies"].to_numpy()
        link_counts = np.zeros(len(batch), np.int64)
        for start, end in _iter_tile_bounds(batch):
            sketches = self._bit_sketches(sets[start:end], sizes[start:end])
            for i in range(start, end):
                others = np.flatnonzero(sides[start:end] > sides[i])
                distances = np.bitwise_count(
                    sketches[others] ^ sketches[i - start]
                ).sum(axis=1, dtype=np.int64)
                others = (
                    start
                    + others[self._allows(distances, sizes[i] + sizes[start + others])]
                )
                others = others[pivot_overlap.between(i, others) == 0]
                size_sum = sizes[i] + sizes[others]
                others = others[
                    self._allows(
                        size_sum - 2 * shingle_overlap.between(i, others), size_sum
                    )
                ]
                link_counts[i] += copies[others].sum()
                link_counts[others] += copies[i]
        return pa.record_batch(
            {"doc_id": batch["doc_id"], "links": link_counts}
        ).filter(link_counts > 0)


def _compute_signatures(docs: DataFrame, similarity: _JaccardSimilarity) -> DataFrame:
    """Compute signatures in two passes: count shingle frequencies, then select each document's rarest segments."""
    counters = sum_arrays(docs.select("text"), similarity.count_shingles, _NUM_COUNTERS)
    low_quantile, median = np.quantile(counters, [0.001, 0.5])
    signature_fn = partial(
        similarity.signatures,
        counters.clip(max=_UBIQUITOUS_SENTINEL).astype(np.uint32),
        2 * median - low_quantile + _LARGE_GROUP_THRESHOLD,
    )
    signature_udf = make_text_udf(
        docs.sparkSession, signature_fn, "n_shingles long, keys array<long>"
    )
    return stage(
        docs.select("doc_id", signature_udf("text").alias("found")).select(
            "doc_id", "found.*"
        ),
        "signatures",
    )


def _build_neighbourhoods(signatures: DataFrame) -> DataFrame:
    """Return a ``doc_id`` and ``pivot`` row per shared segment, where the pivot is the segment's smallest id."""
    # The window only drops the many keys that occur once. Hot keys are salted to avoid skew, and always kept.
    postings = signatures.select("doc_id", F.explode("keys").alias("key"))
    postings = postings.withColumn(
        "salt", F.when(F.col("key") % 2 != 0, F.col("doc_id"))
    )
    is_shared = F.col("salt").isNotNull() | (
        F.count("*").over(Window.partitionBy("key", "salt")) > 1
    )
    postings = stage(
        postings.withColumn("shared", is_shared)
        .where("shared")
        .select("key", "doc_id"),
        "shared-segments",
    )
    pivots = postings.groupBy("key").agg(
        F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last")
    )
    pivots = pivots.where(F.col("pivot") < F.col("last"))
    return join_summary(postings, pivots, "key", "inner").select("doc_id", "pivot")


def _count_required_blocks(members: DataFrame, condition: Column) -> Column:
    """Return an aggregate expression for the number of blocks needed by the members matching ``condition``."""
    total_bytes = F.sum(
        F.when(condition, F.col("bytes") + _DOCUMENT_BYTES).otherwise(0)
    )
    return F.ceil(total_bytes / MAX_BLOCK_BYTES.of(members.sparkSession))


def _build_intra_block_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block, replicating a sample of block b to block b // 2 to connect large duplicate groups."""
    block = hash_bucket("blocks", "doc_id")
    bridge_block = F.when(
        hash_bucket(_BRIDGE_INTERVAL, "pivot", "doc_id") == 0, F.shiftright(block, 1)
    ).otherwise(block)
    assigned = members.withColumn(
        "block", F.explode(F.array_distinct(F.array(block, bridge_block)))
    )
    return assigned.select(
        F.xxhash64("pivot", "block").alias("tile"),
        F.col("doc_id").alias("group"),
        "text",
    )


def _build_cross_block_tiles(members: DataFrame, components: DataFrame) -> DataFrame:
    """Build the tiles that compare a split neighbourhood's outliers with each other and with all other members.

    An outlier (``strays`` in the plan) is a member outside the neighbourhood's current largest component. Outliers
    are assigned to the first blocks. Identical texts in the same component are deduplicated.
    """
    with_groups = members.join(components.toDF("doc_id", "group"), "doc_id", "left")
    by_text = with_groups.groupBy(
        "pivot", F.coalesce("group", "doc_id").alias("group"), "digest", "bytes"
    )
    members = stage(
        by_text.agg(F.min("doc_id").alias("doc_id")).drop("digest"), "members"
    )
    group_sizes = members.groupBy("pivot", "group").count()
    largest = group_sizes.groupBy("pivot").agg(
        F.max(F.struct("count", "group"))["group"].alias("largest")
    )
    members = stage(join_summary(members, largest, "pivot"), "strays")
    is_outlier = F.col("group") != F.col("largest")

    block_aggs = _count_required_blocks(members, is_outlier).alias(
        "strays"
    ), _count_required_blocks(members, ~is_outlier).alias("rest")
    block_counts = members.groupBy("pivot").agg(*block_aggs)
    block = F.when(is_outlier, hash_bucket("strays", "doc_id")).otherwise(
        F.col("strays") + hash_bucket("rest", "doc_id")
    )
    n_partners = F.col("strays") + F.when(is_outlier, F.col("rest")).otherwise(0)
    assigned = join_summary(
        members, block_counts.where(F.col("strays") > 0), "pivot", "inner"
    )
    assigned = assigned.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_partners - 1))
    )
    tile = F.xxhash64("pivot", F.least(block, "partner"), F.greatest(block, "partner"))
    return assigned.select("doc_id", tile.alias("tile"), "group")


def _screened(
    tiles: DataFrame, candidates: DataFrame, similarity: _JaccardSimilarity
) -> DataFrame:
    """Keep the tile assignments for which the sketch filter cannot rule out a new link."""
    sketch_udf = make_text_udf(
        tiles.sparkSession,
        similarity.foldable_sketches,
        "size long, sketch array<long>",
    )
    assigned = candidates.drop("notes").join(
        build_notes_lookup(tiles, "tiles"), "doc_id"
    )
    assigned = assigned.withColumn("found", sketch_udf("text")).select(
        "doc_id", F.inline("notes"), "found.*"
    )
    return map_groups(
        assigned, "tile", similarity.screen_tiles, "doc_id long, tile long, group long"
    )


def _select_candidates(docs: DataFrame, signatures: DataFrame) -> DataFrame:
    """Return one row per document that belongs to a neighbourhood, with its pivots in ``notes``."""
    candidates = docs.join(
        build_notes_lookup(_build_neighbourhoods(signatures), "neighbourhoods"),
        "doc_id",
    )
    metadata_cols = {"bytes": F.octet_length("text"), "digest": F.md5("text")}
    return stage(
        candidates.dropDuplicates(["doc_id"]).withColumns(metadata_cols), "candidates"
    )


def _find_components(
    candidates: DataFrame, similarity: _JaccardSimilarity
) -> DataFrame:
    """Return each ``node`` that is connected to a smaller id, with its component's smallest id as ``parent``."""
    find_links = partial(
        map_groups, key="tile", compute=similarity.link_tiles, schema=LINK_SCHEMA
    )
    members = candidates.select("doc_id", "text", "bytes", "digest", F.inline("notes"))
    block_counts = members.groupBy("pivot").agg(
        _count_required_blocks(members, F.lit(True)).alias("blocks")
    )
    split_pivots = stage(
        block_counts.where(F.col("blocks") > 1), "split-neighbourhoods"
    )
    split_count = split_pivots.count()
    members = members.join(
        broadcast_if_small(split_pivots, split_count), "pivot", "left"
    )

    components = connected_components(
        find_links(_build_intra_block_tiles(members.fillna({"blocks": 1})))
    )
    if not split_count:
        return components
    tiles = _build_cross_block_tiles(members.dropna(subset="blocks"), components)
    tiles = build_notes_lookup(_screened(tiles, candidates, similarity), "close-tiles")
    assigned = (
        candidates.drop("notes").join(tiles, "doc_id").select(F.inline("notes"), "text")
    )
    return connected_components(components.union(find_links(assigned)))


def _build_all_pairs_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block pair of a neighbourhood. In a self-paired block, each member has its own ``side``."""
    block_counts = members.groupBy("pivot").agg(
        _count_required_blocks(members, F.lit(True)).alias("blocks")
    )
    assigned = join_summary(members, block_counts, "pivot", "inner")
    block = hash_bucket("blocks", "doc_id")
    assigned = assigned.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    tile = F.xxhash64("pivot", F.least(block, "partner"), F.greatest(block, "partner"))
    side = F.when(block == F.col("partner"), F.col("doc_id")).otherwise(block)
    return assigned.withColumns({"tile": tile, "side": side})


def _count_links(candidates: DataFrame, similarity: _JaccardSimilarity) -> DataFrame:
    """Compute each candidate's ``n_links``. Identical texts are deduplicated and weighted by their copy count."""
    distinct_texts = candidates.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
    )
    distinct_texts = stage(distinct_texts, "distinct-texts")
    members = candidates.join(distinct_texts.drop("digest"), "doc_id").select(
        "*", F.inline("notes")
    )
    earlier_pivots = F.filter(
        "notes.pivot", lambda pivot: pivot < F.col("pivot")
    ).alias("earlier")
    tiles = _build_all_pairs_tiles(members).select(
        "tile", "side", "doc_id", "copies", earlier_pivots, "text"
    )
    partial_counts = map_groups(
        tiles, "tile", similarity.count_in_tiles, "doc_id long, links long"
    )
    totals = distinct_texts.join(
        partial_counts.groupBy("doc_id").agg(F.sum("links").alias("links")),
        "doc_id",
        "left",
    )
    totals = totals.select(
        "digest", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    )
    return candidates.join(totals, "digest").select("doc_id", "n_links")


def _build_similarity(width: int, threshold: float) -> _JaccardSimilarity:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "width must be at least 1, and threshold above 0 and at most 1"
        )
    return _JaccardSimilarity(width, Fraction(threshold).limit_denominator(1_000_000))


def find_near_duplicate_groups(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, count_links: bool = False
) -> DataFrame:
    """Return each ``doc_id`` with its set size ``n_shingles`` and ``component_id``, its component's smallest id.

    Texts are split on ASCII whitespace, and A-Z is lowercased. A document's set is the distinct ``width``-word
    shingles of its full text, as 64-bit hashes; a shorter text has its whole word sequence as its only shingle.
    Two documents are linked if their Jaccard index is at least ``threshold``, with no false negatives.
    Null and blank texts have empty sets and are never linked. Duplicate rows count as one document and each get
    its result. Rows with a null id are dropped, other columns are ignored, and empty input gives empty output.

    A group of duplicates of any size takes linear time. Only the sketch comparison of distinct texts that resemble
    a large group without linking to it is quadratic, and it runs in blocks.

    ``count_links`` adds ``n_links``, the exact number of other ids that a document is directly linked to. Identical
    texts still take linear time, but every similar pair of distinct texts must then be verified, in blocks.
    """
    similarity = _build_similarity(width, threshold)
    docs = select_docs_with_id(docs)
    signatures = _compute_signatures(docs, similarity)
    candidates = _select_candidates(docs, signatures)
    sizes = signatures.select("doc_id", "n_shingles")
    components = _find_components(candidates, similarity)
    groups = with_lookup(
        sizes, components, lambda parent: {"component_id": F.coalesce(parent, "doc_id")}
    )
    if not count_links:
        return groups
    link_counts = _count_links(candidates, similarity)
    return with_lookup(
        groups, link_counts, lambda n_links: {"n_links": F.coalesce(n_links, F.lit(0))}
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the rows with the smallest id in each group from `find_near_duplicate_groups`, and rows with a null id."""
    similarity = _build_similarity(width, threshold)
    texts = select_docs_with_id(docs)
    candidates = _select_candidates(texts, _compute_signatures(texts, similarity))
    duplicate_ids = _find_components(candidates, similarity).select(
        F.col("node").alias("doc_id")
    )
    duplicate_ids = broadcast_if_small(duplicate_ids, duplicate_ids.count())
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )
