"""Extracts contain only the data that downstream stages read."""

from __future__ import annotations

from natalytics import Study
from natalytics.plans.extracts import with_extracts
from tests.comparing import assert_same_rows, collect_rows
from tests.warehouses import make_delivery, mother, make_flowsheet, write_warehouse


def test_flowsheet_extract_drops_load_time_and_keeps_pat_id_only_for_body_measures(
    spark, tmp_path
):
    flowsheet = make_flowsheet(
        1, 1, [("11", "64", "2023-08-01"), ("8", "80", "2023-08-10 11:00")], "A"
    )
    study = Study.open(
        spark,
        write_warehouse(
            tmp_path, mother("A"), make_delivery(1, "A", "2023-08-10 12:00"), flowsheet
        ),
    )
    extract_df = with_extracts(study)["flowsheet_meas"]
    assert "load_time" not in extract_df.columns
    assert_same_rows(
        collect_rows(extract_df.select("flo_meas_id", "pat_id")),
        [("11", "A"), ("8", None)],
    )
    assert (
        "load_time" in with_extracts(study, load_times=True)["flowsheet_meas"].columns
    )
