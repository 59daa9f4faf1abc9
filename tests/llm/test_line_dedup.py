"""Test line deduplication against a brute-force reference, including after inserts and deletes."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest

from natalytics.llm.cuckoo import CuckooFilter
from natalytics.llm.frames import MAX_BROADCAST_RECORDS
from natalytics.llm.line_dedup import (
    MAX_BROADCAST_FILTER_BYTES,
    LineIndex,
    BoilerplateRule,
    drop_repeated_lines,
)
from natalytics.llm.patched import PatchedTable
from natalytics.operators.staging import stage
from natalytics.sources.scratch import get_checkpoint_dir
from tests.comparing import collect_rows
from tests.conftest import NO_BROADCAST_SETTINGS
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, add_conflicting_columns

RESULT_COLUMNS = ["doc_id", "text", "n_lines", "n_dropped"]


def brute_force_line_dedup(rows, min_length, min_docs):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)] |= {doc_id} - {None}
    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        boilerplate = {
            key
            for key in map(normalize, lines)
            if len(key) >= min_length and len(doc_ids_by_line[key]) >= min_docs
        }
        retained_lines = [
            line
            for line in lines
            if normalize(line) not in boilerplate
            or doc_id in (None, max(doc_ids_by_line[normalize(line)]))
        ]
        results.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return Counter(results)


def generate_random_rows(count):
    rng = random.Random(0)
    formatters = (str, str.upper, " {}\r".format, " {}".format)
    lines = [
        formatter(f"é line {number}")
        for number in range(150)
        for formatter in formatters
    ] + ["", "short"]
    return [
        (doc_id - 5, "\n".join(rng.choices(lines, k=rng.randint(1, 12))))
        for doc_id in range(count)
    ]


@pytest.mark.parametrize("count", [900, 1100])
def test_cuckoo_filter_has_no_false_negatives_even_over_capacity(count):
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63, 50_000)
    cuckoo = CuckooFilter(256)
    cuckoo.add(hashes[:count])
    cuckoo = CuckooFilter(256, cuckoo.to_bytes())
    assert (
        cuckoo.contains(hashes[:count]).all()
        and cuckoo.contains(hashes[count:]).mean() < 0.001
    )
    cuckoo.remove(hashes[:500])
    assert cuckoo.contains(hashes[500:count]).all()
    cuckoo.remove(hashes[500:count])
    assert cuckoo.to_bytes() == CuckooFilter(256).to_bytes()


def test_min_length_and_min_docs_boundaries(spark):
    long = "é" * 40
    short = "😀" * 39
    rare = "r" * 40
    texts = [f"{long}\n{short}\n{rare}\n{rare}\n\t{long} "] * 4 + [
        f"{short}\n{long}\n{long}"
    ]
    cleaned_rows = drop_repeated_lines(documents(spark, texts)).sort("doc_id").collect()
    assert [row.text for row in cleaned_rows] == [f"{short}\n{rare}\n{rare}"] * 4 + [
        texts[4]
    ]


@pytest.mark.parametrize("broadcast", [True, False])
def test_handles_edge_case_rows_and_line_shared_by_all_documents(
    broadcast, spark, settings
):
    if not broadcast:
        settings(
            NO_BROADCAST_SETTINGS
            | {MAX_BROADCAST_FILTER_BYTES.setting: 0, MAX_BROADCAST_RECORDS.setting: 0}
        )
    rows = [
        (doc_id, f"{text}\nin all documents")
        for doc_id, text in generate_random_rows(150)
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, 200),
        (None, rows[0][1]),
        *[(300, "only in one document")] * 3,
        rows[1],
    ]
    rows += [(-9, "in all documents"), (-8, "in all documents\nstays\n" * 60_000)]
    docs = add_conflicting_columns(
        documents(spark, rows), "n_lines", "notes", "high", "keeper"
    )
    cleaned_df = drop_repeated_lines(docs, min_length=8, min_docs=3)
    assert Counter(
        collect_rows(cleaned_df.select(RESULT_COLUMNS))
    ) == brute_force_line_dedup(rows, 8, 3)
    assert cleaned_df.columns == [*docs.columns, "n_dropped"]


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(documents(spark, [])).collect() == []


def test_index_matches_current_documents_after_inserts_and_deletes(spark, tmp_path):
    def assert_index_matches(index, rows):
        assert Counter(
            collect_rows(index.clean(documents(spark, rows)).select(RESULT_COLUMNS))
        ) == brute_force_line_dedup(rows, 8, 3)
        occupied_slots = sum(
            np.count_nonzero(np.frombuffer(row.content, "<u2"))
            for row in index.filters.collect()
        )
        assert occupied_slots == index.counts.where("n_docs >= 3").count()

    rows = generate_random_rows(200)
    initial_index = LineIndex.empty(spark, BoilerplateRule(8, 3), buckets=8).insert(
        documents(spark, rows[:60])
    )
    initial_index.save(str(tmp_path / "index"))
    updated_index = LineIndex.load(spark, str(tmp_path / "index")).insert(
        documents(spark, rows[40:])
    )
    assert updated_index.shards > initial_index.shards
    assert_index_matches(updated_index, rows)
    assert_index_matches(
        updated_index.delete(documents(spark, [*rows[60:], (999, "never inserted")])),
        rows[:60],
    )
    assert_index_matches(initial_index, rows[:60])


def test_incremental_updates_write_only_affected_lines(spark):
    rows = [
        (doc_id, f"the own line of {doc_id}\nshared by trio {doc_id // 3}")
        for doc_id in range(3000)
    ]
    index = LineIndex.empty(spark, BoilerplateRule(8, 3)).insert(documents(spark, rows))
    checkpoint_dir = Path(urlparse(get_checkpoint_dir(spark)).path)
    existing_files = set(checkpoint_dir.rglob("part-*.parquet"))

    # Trio 0's shared line drops below min_docs. In trio 1, document 5, which retained the line, is replaced by the updated document 2.
    updated_row = (2, "shared by trio 1")
    index = index.delete(documents(spark, [rows[2], rows[5]])).insert(
        documents(spark, [updated_row, rows[7]])
    )
    index = index.delete(documents(spark, []))
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in set(checkpoint_dir.rglob("part-*.parquet")) - existing_files
        )
        < 100
    )

    remaining_rows = [updated_row, *(row for row in rows if row[0] not in (2, 5))]
    assert Counter(
        collect_rows(
            index.clean(documents(spark, remaining_rows)).select(RESULT_COLUMNS)
        )
    ) == brute_force_line_dedup(remaining_rows, 8, 3)
    assert (
        sum(
            np.count_nonzero(np.frombuffer(row.content, "<u2"))
            for row in index.filters.collect()
        )
        == 999
    )


def test_patches_are_compacted_when_cumulative_cost_reaches_table_size(spark):
    def stage_range(start, end):
        return stage(spark.range(start, end, numPartitions=1), "numbers")

    table, expected, has_patch = (
        PatchedTable(["id"], stage_range(0, 10)),
        set(range(10)),
        [],
    )
    for added, dropped in (
        ((0, 0), (0, 0)),
        ((1, 2), (0, 2)),
        ((10, 12), (1, 2)),
        ((0, 1), (11, 12)),
    ):
        table = table.changed(stage_range(*added), stage_range(*dropped))
        expected = expected - set(range(*dropped)) | set(range(*added))
        assert sorted(row.id for row in table.rows.collect()) == sorted(expected)
        has_patch.append(table.patch is not None)
    assert has_patch == [True, True, True, False]
