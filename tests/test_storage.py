"""Tests for configuration, sources, scratch space and stored tables."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from natalytics import Site, StoredTable, StudyPeriod
from natalytics.cli import main
from natalytics.operators.extents import find_covering_ranges
from natalytics.operators.staging import stage
from natalytics.sources.scratch import (
    CHECKPOINT_DIR_SETTING,
    scratch_scope,
    get_checkpoint_dir,
)
from tests.comparing import assert_matches_sql
from tests.warehouses import make_df


def test_rejects_invalid_study_periods():
    with pytest.raises(ValueError, match="start before"):
        StudyPeriod(date(2024, 1, 1), date(2024, 1, 1))
    with pytest.raises(TypeError):
        StudyPeriod(datetime(2023, 7, 6, 12), date(2024, 1, 1))


def test_site_config_overrides_only_specified_settings():
    site = Site.from_json(
        '{"chart": {"pulse": "88"}, "pharmacy": {"drugs": {"txa": {"generics": ["1"]}}}}'
    )
    assert (site.chart.pulse, site.pharmacy.drugs["txa"].generics) == ("88", ("1",))
    assert (site.labs, site.pharmacy.drugs["insulin"]) == (
        Site().labs,
        Site().pharmacy.drugs["insulin"],
    )


@pytest.mark.parametrize(
    "text",
    [
        '{"chart": {"puls": "8"}}',
        '{"chart": {"losses": "1221"}}',
        '{"chart": {"pulse": 8}}',
    ],
)
def test_rejects_invalid_site_settings(text):
    with pytest.raises(ValueError, match="chart"):
        Site.from_json(text)


def make_stub_cluster_session(settings):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_cluster_requires_shared_checkpoint_dir():
    assert (
        get_checkpoint_dir(
            make_stub_cluster_session({CHECKPOINT_DIR_SETTING: "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        get_checkpoint_dir(make_stub_cluster_session({}))


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def create_staged_file():
        return Path(urlparse(stage(spark.range(1), "rows").inputFiles()[0]).path)

    unscoped_file = create_staged_file()
    with scratch_scope(spark):
        scoped_file = create_staged_file()
        assert scoped_file.exists()
    assert unscoped_file.exists() and not scoped_file.exists()


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, values, "id int, value int")


def content(table, **filters):
    return dict(table.read(**filters).collect())


def test_upsert_inserts_updates_and_preserves_other_rows(spark, tmp_path, rows):
    table = StoredTable(spark, tmp_path, key=["id"])
    table.add(rows((1, 10), (2, 20)))
    snapshot = table.read()
    table.add(rows((2, None), (3, 30)))
    assert content(StoredTable(spark, tmp_path, key=["id"])) == {1: 10, 2: None, 3: 30}
    assert content(table, matching=rows((2, 0), (2, 0)).select("id")) == {2: None}
    assert dict(snapshot.collect()) == {1: 10, 2: 20}


def test_table_key_is_persisted(spark, tmp_path, rows):
    StoredTable(spark, tmp_path, key=["id"]).add(rows((1, 10), (2, 20)))
    StoredTable(spark, tmp_path).add(rows((2, 21)))
    assert sorted(StoredTable(spark, tmp_path).read().collect()) == [(1, 10), (2, 21)]
    with pytest.raises(ValueError, match="has the key"):
        StoredTable(spark, tmp_path, key=["value"]).read()


def test_covering_ranges_isolate_outliers(spark):
    ids = spark.range(10**6, 10**6 + 50_000).union(spark.range(-3, -1))
    assert find_covering_ranges(ids, "id") == [(-3, -2), (10**6, 10**6 + 49_999)]
    assert find_covering_ranges(
        spark.range(5).selectExpr("id * id AS id"), "id", most=3
    ) == [(0, 4), (9, 9), (16, 16)]
    assert find_covering_ranges(ids.limit(0), "id") == []


def test_late_row_lookup_reads_few_files_and_rows_after_many_writes(spark, tmp_path):
    table = StoredTable(spark, tmp_path, place="id", sole_writer=True)
    for start in range(0, 1000, 10):
        table.add(
            spark.range(start, start + 10, numPartitions=1),
            extents=[(start, start + 9)],
        )
        table.tidy()
        assert len(table.read().inputFiles()) <= 9
    pruned = table.read(extents=[(5, 5), (998, 999)])
    assert len(pruned.inputFiles()) <= 2 and sorted(pruned.collect()) == [
        (5,),
        (998,),
        (999,),
    ]
    assert sorted(StoredTable(spark, tmp_path).read().collect()) == [
        (row_id,) for row_id in range(1000)
    ]


def test_incremental_compaction_keeps_latest_row_per_key(spark, tmp_path, rows):
    table = StoredTable(spark, tmp_path, key=["id"], place="id")
    for value in range(11):
        table.add(rows((value // 2, value), (-1, value)))
        table.tidy()
    assert sorted(StoredTable(spark, tmp_path).read().collect()) == [
        *enumerate([10, 1, 3, 5, 7, 9, 10], -1)
    ]


def test_merge_is_idempotent_per_tag_after_compaction(spark, tmp_path, rows):
    table = StoredTable(spark, tmp_path, key=["id"])
    for tag in ("a", "b", "b"):
        table.merge(rows((1, 5)), {"value": F.sum("value")}, tag)
        table.compact()
    assert content(table) == {1: 10}
    assert len(table.obsolete_folders()) == 2


def test_failed_write_leaves_table_unchanged(spark, tmp_path, rows):
    table = StoredTable(spark, tmp_path, key=["id"])
    table.add(rows((1, 10)))
    failing_df = (
        rows((1, 11), (2, 0))
        .repartition(2)
        .where(F.assert_true(F.col("value") > 0, "stopped").isNull())
    )
    with pytest.raises(Exception, match="stopped"):
        table.replace(failing_df)
    assert content(table) == {1: 10}
    table.replace(rows((2, 20)))
    assert content(table) == {2: 20}


def test_read_skips_appends_outside_requested_range(spark, tmp_path, rows):
    table = StoredTable(spark, tmp_path)
    table.add(rows((-5, 0), (1, 0)), extents=[(-5, 1)])
    table.add(rows((7, 0)), extents=[(7, 7)])
    table.add(rows((9, 0)))
    assert set(content(table, extents=[(1, 6)])) == {-5, 1, 9}


def test_reading_unwritten_table_requires_schema(spark, tmp_path, rows):
    assert content(StoredTable(spark, tmp_path, schema=rows().schema)) == {}
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, tmp_path).read()


def test_cli_runs_job_with_options(spark, hostile, tmp_path, monkeypatch):
    monkeypatch.setattr("natalytics.cli.build_session", lambda: spark)
    periods = ["2023-07-06/2023-11-01", "2023-10-01/2024-02-01"]
    path_args = ["--output", f"{tmp_path}/kept", "--result", f"{tmp_path}/r"]
    main(["study_period_upsert", hostile, *path_args, "--periods", *periods])
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/r"), "study_period_upsert", hostile
    )
    assert StoredTable(spark, f"{tmp_path}/kept/cohort").exists


def test_cli_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "bootstrap_rate_intervals" in capsys.readouterr().out
