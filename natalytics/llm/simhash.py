"""SimHash near-duplicate detection using a self-join of binary tries.

The join traverses a trie in node pairs and prunes a pair as soon as the Hamming distance between their prefixes
exceeds the maximum. To distribute the traversal, the 64 bits are split into ``distance + 1`` blocks. By the pigeonhole
principle, two matching fingerprints agree on a whole block, so they fall in the same *subtrie* keyed by its bits.
A subtrie that is too large for one task is split recursively in the same way, on the bits that still vary within it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from natalytics.llm.components import LINK_SCHEMA, connected_components, stars
from natalytics.llm.frames import select_docs_with_id
from natalytics.llm.phrases import TokenizedBatch
from natalytics.llm.splitting import split_oversized_blocks
from natalytics.llm.tasks import map_groups, make_text_udf
from natalytics.llm.text import TextBuffer, segment_ids
from natalytics.operators.skew import Threshold, salted_join
from natalytics.operators.staging import stage

# Maximum number of distinct fingerprints per subtrie.
MAX_TRIE_FINGERPRINTS = Threshold("spark.natalytics.maxTrieFingerprints", 4096)

_FINGERPRINT_BITS = 64
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1
# Maximum node pairs processed per step, and the number of edges buffered before they are contracted.
_PAIR_BATCH_SIZE = 1 << 16


def compute_simhashes(batch: pa.Array, width: int, seed: int) -> np.ndarray:
    """Compute each text's fingerprint as the bitwise majority vote over the XXH64 hashes of its shingles."""
    texts = TextBuffer.of(batch)
    words = TokenizedBatch.of(texts, texts.words())
    shingles, counts = words.phrases(words.counts.clip(1, width))
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(seed)), "<u8", counts.sum()
    )
    bin_offsets = 256 * segment_ids(counts)
    histograms = (
        np.bincount(bin_offsets + byte, minlength=256 * len(batch))
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    )
    votes = np.hstack(
        [histogram.reshape(-1, 256) @ _BYTE_TO_BITS for histogram in histograms]
    )
    return np.packbits(2 * votes > counts[:, None], bitorder="little").view("<i8")


class CompressedTries:
    """A path-compressed binary trie for each group of sorted unsigned 64-bit ``values``.

    Node i is the leaf for value i, and node ``len(values) + i`` is the branch node where values i and i + 1 diverge.
    All values below a node match its ``path`` except in the lowest ``height`` bits. Values must be unique per group.
    """

    def __init__(self, groups: np.ndarray, values: np.ndarray) -> None:
        size = len(values)
        branch_indices = np.flatnonzero(groups[1:] == groups[:-1])
        self.forks = size + branch_indices
        self.path = np.tile(values, 2)
        self.height = np.zeros(2 * size, np.uint8)
        self.children = np.zeros((2, 2 * size), np.int64)
        diff_bits = values[branch_indices] ^ values[branch_indices + 1]
        for shift in (1, 2, 4, 8, 16, 32):
            diff_bits |= diff_bits >> shift
        heights = self.height[self.forks] = np.bitwise_count(diff_bits)

        # Build bottom-up. `roots` holds the highest node so far whose value range starts or ends at each index.
        roots = np.arange(size)
        first = np.tile(np.arange(size), 2)
        last = np.tile(np.arange(size), 2)
        for height in np.unique(heights):
            indices = branch_indices[heights == height]
            nodes = size + indices
            left = roots[indices]
            right = roots[indices + 1]
            self.children[:, nodes], first[nodes], last[nodes] = (
                (left, right),
                first[left],
                last[right],
            )
            roots[first[nodes]] = roots[last[nodes]] = nodes

    def close_pairs(self, max_distance: int) -> Iterator[np.ndarray]:
        """Yield 2 x n index arrays listing, once each, the same-group pairs within Hamming distance ``max_distance``.

        The traversal starts from the two children of every branch node and runs depth-first to keep the stack small.
        """
        stack = [self.children[:, self.forks]]
        while stack:
            pairs = stack.pop()
            if pairs.shape[1] > _PAIR_BATCH_SIZE:
                stack.extend(np.array_split(pairs, 2, axis=1))
                continue
            upper, lower = np.where(
                self.height[pairs[0]] >= self.height[pairs[1]], pairs, pairs[::-1]
            )
            height = self.height[upper]
            within_distance = (
                np.bitwise_count((self.path[upper] ^ self.path[lower]) >> height)
                <= max_distance
            )
            if (is_match := within_distance & (height == 0)).any():
                yield pairs[:, is_match]
            if (should_expand := within_distance & (height > 0)).any():
                stack.append(
                    np.stack(
                        [
                            self.children[:, upper[should_expand]].ravel(),
                            np.tile(lower[should_expand], 2),
                        ]
                    )
                )


def _spanning_links(batch: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Return a spanning forest of the matching pairs in these subtries, with at most one edge per fingerprint."""
    members = np.unique(
        np.column_stack([batch["block"], batch["fingerprint"]]).view(np.uint64), axis=0
    )
    tries = CompressedTries(*members.T)
    fingerprints = members[:, 1].astype(np.int64)
    edges = [pa.table({"node": fingerprints[:0], "parent": fingerprints[:0]})]
    num_buffered = 0
    for left, right in tries.close_pairs(max_distance):
        edges.append(
            pa.table({"node": fingerprints[left], "parent": fingerprints[right]})
        )
        if (num_buffered := num_buffered + len(left)) > _PAIR_BATCH_SIZE:
            edges = [stars(pa.concat_tables(edges))]
            num_buffered = 0
    forest = stars(pa.concat_tables(edges))
    return pa.record_batch(
        {name: forest[name].combine_chunks() for name in forest.column_names}
    )


def _split_bits_round_robin(bits: Column, num_masks: int) -> Column:
    """Distribute the set bits of ``bits`` round-robin into an array of ``num_masks`` bitmasks."""
    set_bits = F.filter(
        F.lit(np.left_shift(1, np.arange(_FINGERPRINT_BITS, dtype=np.int64))),
        lambda bit: bit.bitwiseAND(bits) != 0,
    )

    def build_mask(mask_index: int) -> Column:
        assigned_bits = F.filter(set_bits, lambda _, i: i % num_masks == mask_index)
        return F.aggregate(
            assigned_bits, F.lit(0).cast("long"), lambda mask, bit: mask.bitwiseOR(bit)
        )

    return F.array(*map(build_mask, range(num_masks)))


def _partition_into_subtries(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Assign each ``fingerprint`` to small subtries, keyed by ``block``, so every matching pair shares at least one."""

    def assign_blocks(df: DataFrame, masks: Column) -> DataFrame:
        exploded = df.withColumn("mask", F.explode(masks)).withColumn(
            "fixed", F.col("fixed").bitwiseOR(F.col("mask"))
        )
        block = F.xxhash64("fixed", F.col("fingerprint").bitwiseAND(F.col("fixed")))
        return exploded.select("fingerprint", "fixed", block.alias("block"))

    def split_blocks(df: DataFrame, masks: Column) -> DataFrame:
        # Fixing the same bits in a different order yields the same subtrie, so deduplicate to avoid double counting.
        return assign_blocks(df, masks).distinct()

    num_masks = max_distance + 1
    initial_masks = np.array(
        [
            sum(1 << bit for bit in range(i, _FINGERPRINT_BITS, num_masks))
            for i in range(num_masks)
        ],
        np.uint64,
    )
    members = assign_blocks(
        fingerprints.withColumn("fixed", F.lit(0).cast("long")),
        F.lit(initial_masks.view(np.int64)),
    )
    varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
    # Over 2 ** max_distance fingerprints vary in over max_distance bits, so every mask gets a bit and splits the block.
    max_block_size = max(
        MAX_TRIE_FINGERPRINTS.of(fingerprints.sparkSession), 1 << max_distance
    )
    return split_oversized_blocks(
        members,
        max_block_size,
        split_blocks,
        plan=_split_bits_round_robin(varying_bits, num_masks),
    ).select("block", "fingerprint")


def find_fingerprint_components(
    fingerprints: DataFrame, distance: int = 3
) -> DataFrame:
    """Find connected components of the long column ``fingerprint``, linking values within Hamming ``distance``.

    Returns ``node`` and ``parent`` as in `connected_components`. Fingerprints are deduplicated first.
    """
    if not 0 <= distance <= 16:
        raise ValueError("the distance must be from 0 to 16 bits")
    subtries = _partition_into_subtries(
        stage(
            fingerprints.select("fingerprint").dropna().distinct(), "distinct-prints"
        ),
        distance,
    )
    edges = map_groups(
        subtries, "block", lambda batch: _spanning_links(batch, distance), LINK_SCHEMA
    )
    return connected_components(edges)


def find_simhash_groups(
    docs: DataFrame, width: int = 5, distance: int = 3, seed: int = 42
) -> DataFrame:
    """Return each row's ``doc_id``, its ``fingerprint`` as 16 hexadecimal digits, and its ``component_id``.

    Texts are split on ASCII whitespace and A-Z is lowercased. A shingle is ``width`` words, or the whole text if it
    is shorter. Every occurrence of a shingle votes, and ties give a 0 bit. Fingerprints match if they differ in at
    most ``distance`` bits, and ``component_id`` is the smallest id in the connected component. No match is missed.

    Texts are not truncated. Null or blank texts get fingerprint 0, which matches like any other. Rows with a null
    id are dropped, and rows with duplicate ids are each fingerprinted from their own text. Other columns are ignored,
    and empty input gives empty output. Texts are read once and never shuffled.
    """
    if width < 1:
        raise ValueError("a shingle has at least one word")
    simhash_udf = make_text_udf(
        docs.sparkSession,
        lambda batch: pa.array(compute_simhashes(batch, width, seed)),
        "long",
    )
    fingerprints = stage(
        select_docs_with_id(docs).select(
            "doc_id", simhash_udf("text").alias("fingerprint")
        ),
        "fingerprints",
    )
    roots = find_fingerprint_components(fingerprints, distance).toDF(
        "fingerprint", "root"
    )
    with_roots = salted_join(
        fingerprints, roots, "fingerprint", "left", census=fingerprints
    )
    with_roots = stage(
        with_roots.withColumn("root", F.coalesce("root", "fingerprint")), "rooted"
    )
    component_ids = stage(
        with_roots.groupBy("root").agg(F.min("doc_id").alias("component_id")),
        "component-ids",
    )
    hex_fingerprint = F.lpad(
        F.lower(F.hex("fingerprint")), _FINGERPRINT_BITS // 4, "0"
    ).alias("fingerprint")
    return salted_join(with_roots, component_ids, "root", census=with_roots).select(
        "doc_id", hex_fingerprint, "component_id"
    )


def drop_simhash_duplicates(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Drop the rows whose id `find_simhash_groups` grouped with a smaller id, leaving all other rows unchanged."""
    duplicate_ids = stage(
        groups.where(F.col("doc_id") != F.col("component_id"))
        .select("doc_id")
        .distinct(),
        "surplus",
    )
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )
