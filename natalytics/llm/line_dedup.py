"""Line-level deduplication: remove boilerplate lines using an index that supports document inserts and deletes."""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from natalytics.llm.cuckoo import SLOTS_PER_BUCKET, CuckooFilter
from natalytics.llm.frames import (
    hash_bucket,
    unpack_struct,
    select_docs_with_id,
    build_notes_lookup,
    with_lookup,
)
from natalytics.llm.patched import PatchedTable
from natalytics.llm.tasks import (
    to_list_array,
    ship_library,
    to_struct_array,
    make_text_udf,
)
from natalytics.operators.skew import Threshold, salted_join
from natalytics.operators.staging import stage

# Maximum total size of the cuckoo filters that may be broadcast to executors.
MAX_BROADCAST_FILTER_BYTES = Threshold(
    "spark.natalytics.maxBroadcastFilterBytes", 64 << 20
)

# The two 64-bit halves of a line's 128-bit digest.
_KEY_COLUMNS = ["high", "low"]
_SCHEMAS = {
    "holders": "high long, low long, doc_id long",
    "counts": "high long, low long, n_docs long, keeper long",
    "filters": "shard long, content binary",
}
_MAX_LOAD_FACTOR = 0.8
_PROBES_PER_TASK = 1_000_000


@dataclass(frozen=True)
class BoilerplateRule:
    """Thresholds for classifying a line as boilerplate.

    A line is boilerplate if its key has at least ``min_length`` code points and occurs in at least ``min_docs``
    documents. The key is the line with leading and trailing ASCII whitespace stripped and A-Z lowercased.
    """

    min_length: int = 40
    min_docs: int = 5

    def _digest(self, line: bytes) -> bytes | None:
        key = line.strip().lower()
        long_enough = (
            len(key) >= 4 * self.min_length
            or len(key.decode(errors="replace")) >= self.min_length
        )
        return xxh3_128_digest(key) if long_enough else None

    def keys(self, batch: pa.Array) -> pa.ListArray:
        """Return, for each text, the distinct digests of the lines that meet ``min_length``."""
        texts = batch.cast(pa.large_binary()).fill_null(b"").to_pylist()
        text_digests = [
            b"".join(sorted(set(map(self._digest, text.split(b"\n"))) - {None}))
            for text in texts
        ]
        high, low = np.frombuffer(b"".join(text_digests), "<i8").reshape(-1, 2).T
        return to_list_array(
            to_struct_array(high=high, low=low),
            [len(digests) // 16 for digests in text_digests],
        )

    def without(self, batch: pa.Array, keys: pa.ListArray) -> pa.StructArray:
        """Remove the lines matching each text's ``keys``, returning the text with its total and dropped line counts."""
        halves = np.column_stack([half.to_numpy() for half in keys.flatten().flatten()])
        digests = iter(halves.astype("<i8").view("V16").ravel().tolist())
        texts = batch.cast(pa.large_binary()).to_pylist()
        n_lines = []
        n_dropped = []
        for i, n_keys in enumerate(keys.value_lengths().to_pylist()):
            kept_lines = lines = (texts[i] or b"").split(b"\n")
            if n_keys:
                digests_to_drop = {next(digests) for _ in range(n_keys)}
                kept_lines = [
                    line for line in lines if self._digest(line) not in digests_to_drop
                ]
                texts[i] = b"\n".join(kept_lines)
            n_lines.append(len(lines))
            n_dropped.append(len(lines) - len(kept_lines))
        return to_struct_array(
            text=pa.array(texts, pa.binary()).view(pa.string()),
            n_lines=n_lines,
            n_dropped=n_dropped,
        )


def _stage_distinct_doc_ids(docs: DataFrame) -> DataFrame:
    return stage(
        docs.select(F.col("doc_id").cast("long")).dropna().distinct(), "line-documents"
    )


def _update_line_counts(counts: DataFrame, postings: DataFrame) -> DataFrame:
    """Merge new ``postings`` into ``counts``, updating each key's document count and keeper."""
    increments = postings.select(
        *_KEY_COLUMNS, F.lit(1).alias("n_docs"), F.col("doc_id").alias("keeper")
    )
    aggregates = F.sum("n_docs").alias("n_docs"), F.max("keeper").alias("keeper")
    return stage(
        counts.unionByName(increments).groupBy(*_KEY_COLUMNS).agg(*aggregates),
        "line-counts",
    )


@dataclass(frozen=True)
class LineIndex:
    """An immutable inverted index from lines to documents. Inserts and deletes return a new index.

    ``holders`` contains the postings, one row per key and document. ``counts`` contains each key's exact reference
    count and its keeper, the largest ``doc_id`` containing it. ``filters`` contains one cuckoo filter per shard with
    the current boilerplate keys: a key is added when its count reaches the threshold and removed when it falls below.
    The filters reject nearly all other lines before the join with the exact counts, which removes false positives.

    Texts are never stored or modified, so deleting documents restores the lines they had caused to be dropped. A small
    update scans the postings and counts, but shuffles only the affected rows and writes them as a patch.
    """

    rule: BoilerplateRule
    buckets: int
    shards: int
    _holders: PatchedTable
    _counts: PatchedTable
    filters: DataFrame

    @property
    def holders(self) -> DataFrame:
        """The postings: key (``high``, ``low``) and ``doc_id`` for each distinct indexed line of each document."""
        return self._holders.rows

    @property
    def counts(self) -> DataFrame:
        """One row per indexed key, with its ``n_docs`` and ``keeper``."""
        return self._counts.rows

    @classmethod
    def _of(
        cls, rule: BoilerplateRule, buckets: int, shards: int, **tables: DataFrame
    ) -> LineIndex:
        postings = PatchedTable(["doc_id"], tables["holders"])
        counts = PatchedTable(_KEY_COLUMNS, tables["counts"])
        return cls(rule, buckets, shards, postings, counts, tables["filters"])

    @classmethod
    def empty(
        cls,
        spark: SparkSession,
        rule: BoilerplateRule | None = None,
        buckets: int = 1 << 14,
    ) -> LineIndex:
        """Create an empty index. Each filter has ``buckets`` buckets; shards are added as the filters fill up."""
        ship_library(spark)
        tables = {
            name: spark.createDataFrame([], schema).limit(0)
            for name, schema in _SCHEMAS.items()
        }
        return cls._of(rule or BoilerplateRule(), buckets, shards=4, **tables)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LineIndex:
        """Load an index that `save` wrote to ``path``."""
        ship_library(spark)
        settings = json.loads(spark.read.text(f"{path}/settings").first()[0])
        tables = {
            name: spark.read.schema(schema).parquet(f"{path}/{name}")
            for name, schema in _SCHEMAS.items()
        }
        return cls._of(BoilerplateRule(**settings.pop("rule")), **settings, **tables)

    def save(self, path: str) -> None:
        """Write the index to a new directory. Settings are written last, so a partial save cannot be loaded."""
        for name in _SCHEMAS:
            getattr(self, name).write.parquet(f"{path}/{name}")
        settings = json.dumps(
            {"rule": asdict(self.rule), "buckets": self.buckets, "shards": self.shards}
        )
        self.counts.sparkSession.range(1, numPartitions=1).select(
            F.lit(settings)
        ).write.text(f"{path}/settings")

    def insert(self, docs: DataFrame) -> LineIndex:
        """Add documents to the index. Inserts are idempotent; to update a document's text, delete it first."""
        keys_udf = make_text_udf(
            docs.sparkSession, self.rule.keys, "array<struct<high: long, low: long>>"
        )
        postings = select_docs_with_id(docs).select(
            F.inline(keys_udf("text")), "doc_id"
        )
        if self.holders.isEmpty():
            new_postings = stage(postings.distinct(), "line-holders")
            old_counts = self.counts.limit(0)
        else:
            existing = self.holders.join(
                _stage_distinct_doc_ids(docs), "doc_id", "left_semi"
            )
            new_postings = stage(
                postings.distinct().join(existing, postings.columns, "left_anti"),
                "line-holders",
            )
            old_counts = self._counts_of(new_postings)
        return self._changed(
            self._holders.changed(new_postings),
            old_counts,
            _update_line_counts(old_counts, new_postings),
        )

    def delete(self, docs: DataFrame) -> LineIndex:
        """Remove documents by ``doc_id``, as if they had never been inserted."""
        deleted_ids = _stage_distinct_doc_ids(docs)
        postings = self._holders.changed(dropped=deleted_ids)
        old_counts = self._counts_of(
            self.holders.join(deleted_ids, "doc_id", "left_semi")
        )
        remaining = salted_join(
            postings.rows, old_counts.select(_KEY_COLUMNS), _KEY_COLUMNS, "left_semi"
        )
        return self._changed(
            postings, old_counts, _update_line_counts(old_counts.limit(0), remaining)
        )

    def clean(self, docs: DataFrame) -> DataFrame:
        """Remove boilerplate lines from the ``text`` of indexed documents, retaining each line only in its keeper.

        Adds ``n_lines`` (counted before removal) and ``n_dropped``. Texts of documents not in the index are unchanged.
        """
        boilerplate = stage(self._boilerplate(self.counts), "boilerplate")
        matches = salted_join(
            self._suspects(), boilerplate, _KEY_COLUMNS, census=self.holders
        )
        lines_to_drop = matches.where(F.col("doc_id") != F.col("keeper")).select(
            "doc_id", *_KEY_COLUMNS
        )
        drop_lines_udf = make_text_udf(
            docs.sparkSession,
            self.rule.without,
            "text string, n_lines long, n_dropped long",
        )
        return with_lookup(
            docs,
            build_notes_lookup(lines_to_drop, "dropped-lines"),
            lambda keys: unpack_struct(
                drop_lines_udf("text", keys), "text", "n_lines", "n_dropped"
            ),
        )

    def _shard(self) -> Column:
        return F.pmod("high", F.lit(self.shards)).alias("shard")

    def _counts_of(self, postings: DataFrame) -> DataFrame:
        """Return the current counts for the keys in ``postings``."""
        affected_keys = stage(postings.select(_KEY_COLUMNS).distinct(), "line-keys")
        return stage(
            self.counts.join(affected_keys, _KEY_COLUMNS, "left_semi"), "line-counts"
        )

    def _boilerplate(self, counts: DataFrame) -> DataFrame:
        return counts.where(F.col("n_docs") >= self.rule.min_docs)

    def _changed(
        self, postings: PatchedTable, old_counts: DataFrame, new_counts: DataFrame
    ) -> LineIndex:
        """Return a new index over ``postings``, with ``old_counts`` replaced by ``new_counts``."""
        index = replace(
            self,
            _holders=postings,
            _counts=self._counts.changed(new_counts, old_counts.select(_KEY_COLUMNS)),
        )
        min_shards = math.ceil(
            self._boilerplate(index.counts).count()
            / (_MAX_LOAD_FACTOR * SLOTS_PER_BUCKET * self.buckets)
        )
        if min_shards > self.shards:
            index = replace(index, shards=2 * min_shards, filters=self.filters.limit(0))
            old_counts = old_counts.limit(0)
            new_counts = index.counts
        return replace(
            index,
            filters=stage(
                index._updated_filters(old_counts, new_counts), "line-filters"
            ),
        )

    def _updated_filters(
        self, old_counts: DataFrame, new_counts: DataFrame
    ) -> DataFrame:
        """Return the filters with the boilerplate keys of ``old_counts`` replaced by those of ``new_counts``."""
        additions = self._boilerplate(new_counts).withColumn("change", F.lit(1))
        deltas = additions.unionByName(
            self._boilerplate(old_counts).withColumn("change", F.lit(-1))
        )
        net_changes = (
            deltas.groupBy(*_KEY_COLUMNS)
            .agg(F.sum("change").alias("change"))
            .where(F.col("change") != 0)
        )
        buckets = self.buckets

        def update_filter(
            key: tuple[pa.Scalar, ...], stored_filter: pa.Table, changes: pa.Table
        ) -> pa.Table:
            cuckoo = CuckooFilter(buckets, *stored_filter["content"].to_pylist())
            hashes = changes["low"].to_numpy()
            is_added = changes["change"].to_numpy() > 0
            cuckoo.remove(hashes[~is_added])
            cuckoo.add(np.sort(hashes[is_added]))
            return pa.table({"shard": [key[0].as_py()], "content": [cuckoo.to_bytes()]})

        changes_by_shard = net_changes.select(self._shard(), "low", "change").groupBy(
            "shard"
        )
        return (
            self.filters.groupBy("shard")
            .cogroup(changes_by_shard)
            .applyInArrow(update_filter, _SCHEMAS["filters"])
        )

    def _suspects(self) -> DataFrame:
        """Return the postings whose keys pass the filters. Broadcast small filters; otherwise shuffle keys by shard."""
        filter_bytes = (
            self.filters.agg(F.sum(F.octet_length("content"))).first()[0] or 0
        )
        can_broadcast = filter_bytes <= MAX_BROADCAST_FILTER_BYTES.of(
            self.filters.sparkSession
        )
        return (
            self._probe_in_place()
            if can_broadcast
            else self.holders.join(self._probe_by_shard(), _KEY_COLUMNS, "left_semi")
        )

    def _probe_in_place(self) -> DataFrame:
        filters_by_shard = dict(self.filters.collect())
        buckets = self.buckets

        def might_contain(shards: pa.Array, hashes: pa.Array) -> pa.Array:
            shards, hashes, mask = (
                shards.to_numpy(),
                hashes.to_numpy(),
                np.zeros(len(shards), bool),
            )
            for shard in filters_by_shard.keys() & np.unique(shards).tolist():
                mask[shards == shard] = CuckooFilter(
                    buckets, filters_by_shard[shard]
                ).contains(hashes[shards == shard])
            return pa.array(mask)

        return self.holders.where(
            F.arrow_udf(might_contain, "boolean")(self._shard(), "low")
        )

    def _probe_by_shard(self) -> DataFrame:
        n_parts = self.counts.count() // (self.shards * _PROBES_PER_TASK) + 1
        buckets = self.buckets

        def probe_filter(stored_filter: pa.Table, keys: pa.Table) -> pa.Table:
            cuckoo = CuckooFilter(buckets, *stored_filter["content"].to_pylist())
            return keys.select(_KEY_COLUMNS).filter(
                cuckoo.contains(keys["low"].to_numpy())
            )

        keys = self.counts.select(
            *_KEY_COLUMNS, self._shard(), hash_bucket(n_parts, "high").alias("part")
        ).groupBy("shard", "part")
        filters = self.filters.withColumn(
            "part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_parts - 1)))
        )
        candidate_keys = (
            filters.groupBy("shard", "part")
            .cogroup(keys)
            .applyInArrow(probe_filter, "high long, low long")
        )
        return stage(candidate_keys, "suspect-lines")


def drop_repeated_lines(
    docs: DataFrame, min_length: int = 40, min_docs: int = 5
) -> DataFrame:
    """Remove each boilerplate line (see `BoilerplateRule`) from ``text``, except in the largest ``doc_id`` that has it.

    Adds ``n_lines`` (counted before removal) and ``n_dropped``. Texts are split on line feeds and never truncated. A
    null or empty text counts as one empty line and is unchanged; a text with all lines removed becomes empty. A line
    counts once per id, so duplicate rows count once and are cleaned identically. Rows with a null id are not cleaned.
    Empty input gives empty output, and existing columns with an output name are overwritten. Counts are aggregated
    before the shuffle and hot keys are salted, so a line may occur in any number of documents.
    """
    return (
        LineIndex.empty(docs.sparkSession, BoilerplateRule(min_length, min_docs))
        .insert(docs)
        .clean(docs)
    )
