"""Streams give the batch answer whatever the order of arrival, the batches and the restarts."""

from __future__ import annotations

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from natalytics import StoredTable, Study, Warehouse
from natalytics.sources import files
from natalytics.streaming import flowsheet, orders
from tests.comparing import assert_matches_sql
from tests.hostile import generate_adversarial_tables
from tests.warehouses import (
    append_table_file,
    at,
    make_birth_record,
    make_delivery,
    drug_order,
    mother,
    make_flowsheet,
    write_warehouse,
)

# Each job with its feeds and the table that it writes last in a batch.
STREAMING_CASES = [
    (flowsheet.stream_flowsheet_ingest, ["flowsheet_meas"], "measurements"),
    (flowsheet.stream_blood_loss_alerts, ["flowsheet_meas"], "alerts"),
    (flowsheet.stream_latest_vitals, ["flowsheet_meas"], "latest_vitals"),
    (flowsheet.stream_delivery_vitals, ["flowsheet_meas"], "delivery_vitals"),
    (flowsheet.stream_early_warning_windows, ["flowsheet_meas"], "windows"),
    (orders.stream_low_hemoglobin, ["order_proc", "order_results"], "alerts"),
    (orders.stream_infusion_totals, ["mar_admin_info"], "totals"),
]


@pytest.mark.parametrize(
    ("job", "feeds", "table"),
    STREAMING_CASES,
    ids=[job.__name__ for job, _, _ in STREAMING_CASES],
)
def test_shuffled_batches_with_crashes_between(
    job, feeds, table, spark, tmp_path, monkeypatch, settings
):
    settings({"spark.sql.shuffle.partitions": 2})
    tables = generate_adversarial_tables(seed=2)
    arrivals = {
        name: random.Random(name).sample(tables[name], len(tables[name]))
        for name in feeds
    }
    folder = write_warehouse(
        tmp_path / "source",
        tables | {name: rows[::3] for name, rows in arrivals.items()},
    )
    touch = files.touch

    def run():
        return job.on(
            Study(spark, Warehouse(spark, folder, files_per_batch=1)),
            output=str(tmp_path / "output"),
        )

    def crash(after_commit):
        def commit(session, path):
            is_last_write = f"/output/{table}/" in path
            if after_commit or not is_last_write:
                touch(session, path)
            if is_last_write:
                raise OSError("stopped")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(files, "touch", commit)
            run()

    assert_matches_sql(run(), job.__name__, folder)
    for name, rows in arrivals.items():
        append_table_file(folder, name, rows[1::3])
        append_table_file(folder, name, rows[2::3])
    crash(after_commit=False)
    crash(after_commit=True)
    assert assert_matches_sql(run(), job.__name__, folder) > 0
    reopened = StoredTable(spark, tmp_path / "output" / table)
    assert (
        reopened.read().count()
        == reopened.read().dropDuplicates(reopened.key or None).count()
    )
    assert bool(reopened.key) == (
        job not in (flowsheet.stream_flowsheet_ingest, orders.stream_low_hemoglobin)
    )


def test_vitals_charted_before_there_is_a_birth_record_count_once_there_is(
    spark, tmp_path
):
    def pulses():
        found = flowsheet.stream_delivery_vitals(
            spark, folder, output=str(tmp_path / "output")
        )
        assert_matches_sql(found, "stream_delivery_vitals", folder)
        return [(row.csn, row.min_reading, row.max_reading) for row in found.collect()]

    stay = make_delivery(7, "A", "2023-08-10 12:00")
    chart = make_flowsheet(
        1, 7, [("8", "70", "2023-08-10 10:00"), ("8", "130", "2023-08-10 11:30")]
    )
    folder = write_warehouse(
        tmp_path / "source", mother("A"), chart, pat_enc=stay["pat_enc"]
    )
    assert pulses() == []
    append_table_file(folder, "ob_delivery", stay["ob_delivery"])
    assert pulses() == [(7, 70, 130)]
    append_table_file(
        folder,
        "ob_delivery",
        make_birth_record(7, "2023-08-10 11:00", record=71)["ob_delivery"],
    )
    assert pulses() == [(7, 70, 70)]


def test_actions_that_come_before_their_order_count_once_it_is_there(spark, tmp_path):
    def totals():
        found = orders.stream_infusion_totals(
            spark, folder, output=str(tmp_path / "output")
        )
        return [(row.order_med_id, row.infused_total) for row in found.collect()]

    actions = [
        ("6", "2023-08-10 10:00", "30", None),
        ("8", "2023-08-10 12:00", None, None),
    ]
    order = drug_order(5, 7, "1", actions, conc_name_c="81")
    folder = write_warehouse(
        tmp_path / "source", mar_admin_info=order["mar_admin_info"]
    )
    assert totals() == []
    path = append_table_file(folder, "order_med", order["order_med"])
    assert totals() == [(5, 120)]
    path.write_bytes(
        append_table_file(
            tmp_path, "order_med", drug_order(5, 7, "1", [])["order_med"]
        ).read_bytes()
    )
    assert totals() == [(5, 60)]


def test_a_late_abnormal_row_completes_a_warning_without_any_stream_state(
    spark, tmp_path
):
    def warnings():
        return flowsheet.stream_early_warning_windows(
            spark, folder, output=str(tmp_path / "output")
        ).collect()

    first = make_flowsheet(
        1, 7, [("8", "121", "2023-08-10 11:00"), ("8", "150", "2024-01-01 00:00")]
    )
    folder = write_warehouse(tmp_path / "source", first)
    assert warnings() == []
    late = make_flowsheet(2, 7, [("10", "94", "2023-08-10 10:30")])
    append_table_file(
        folder, "flowsheet_meas", late["flowsheet_meas"] + first["flowsheet_meas"]
    )
    assert warnings() == [(7, at("2023-08-10 10:30"), 1, 0, 1)]
    assert not (tmp_path / "output" / "_progress" / "state").exists()


def test_a_late_entry_brings_alerts_forward(spark, tmp_path):
    def alerts():
        found = flowsheet.stream_blood_loss_alerts(
            spark, folder, output=str(tmp_path / "output")
        )
        return sorted(tuple(row)[1:] for row in found.collect())

    early, noon, late = (f"2023-08-10 {hour}:00" for hour in (11, 12, 13))
    folder = write_warehouse(
        tmp_path / "source",
        make_flowsheet(1, 7, [("1221", "400", noon), ("8605", "1200", late)]),
    )
    assert alerts() == [(level, at(late), 1600, 2) for level in (500, 1000, 1500)]
    append_table_file(
        folder,
        "flowsheet_meas",
        make_flowsheet(2, 7, [("1221", "600", early)])["flowsheet_meas"],
    )
    assert alerts() == [
        (500, at(early), 600, 1),
        (1000, at(noon), 1000, 2),
        (1500, at(late), 2200, 3),
    ]


def test_a_file_counts_however_old_it_looks(spark, tmp_path):
    def ingested():
        days = flowsheet.stream_flowsheet_ingest(
            spark, folder, output=str(tmp_path / "output")
        )
        return days.first().measurements

    folder = write_warehouse(
        tmp_path / "source", make_flowsheet(1, 7, [("8", "70", None)])
    )
    assert ingested() == 1
    os.utime(
        append_table_file(
            folder,
            "flowsheet_meas",
            make_flowsheet(2, 7, [("8", "80", None)])["flowsheet_meas"],
        ),
        (0, 0),
    )
    assert ingested() == 2


def test_with_an_interval_a_job_keeps_running_until_it_is_stopped(spark, tmp_path):
    folder = write_warehouse(
        tmp_path / "source",
        make_flowsheet(1, 7, [("8", "70", "2023-08-10 11:00")], "A"),
    )
    later = append_table_file(
        tmp_path,
        "flowsheet_meas",
        make_flowsheet(2, 7, [("8", "80", "2023-08-10 12:00")], "A")["flowsheet_meas"],
    )
    with ThreadPoolExecutor(1) as pool:
        running = pool.submit(
            flowsheet.stream_latest_vitals, spark, folder, every="100 milliseconds"
        )
        while not (spark.streams.active or running.done()):
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            query.processAllAvailable()
            os.link(later, f"{folder}/flowsheet_meas.parquet/later.parquet")
            # The first wait may be ended by a look for files that was already under way.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
        assert [row.meas_value for row in running.result().collect()] == ["80"]
