"""Test data builders for the hand-computed cases. All patients, codes and values are synthetic."""

from __future__ import annotations

from datetime import timedelta

from tests.warehouses import at, make_delivery, make_master_code, mother

NOON = "2023-08-10 12:00"


def after_noon(hours=0, minutes=0, seconds=0):
    """Return the timestamp string at the given offset from `NOON`, the default birth time."""
    return str(at(NOON) + timedelta(hours=hours, minutes=minutes, seconds=seconds))


def born(csn, encounter_overrides=None, **record):
    """Build a delivery at `NOON` and the mother's patient record, using ``csn`` as her patient ID."""
    return mother(str(csn)) | make_delivery(
        csn, str(csn), NOON, encounter_overrides, **record
    )


def drug(generic_id, name="a generic"):
    """Build the ``master_code`` rows for a generic drug and its medication ``m<generic_id>``."""
    datasets = make_master_code("generic", generic_id, name), make_master_code(
        "medication", f"m{generic_id}", "a drug", generic_id
    )
    return {
        "master_code": [row for dataset in datasets for row in dataset["master_code"]]
    }


def make_problem_list(*entries):
    """Build problem list rows from (patient ID, diagnosis ID, entry time) tuples."""
    rows = [
        {"pat_id": pat_id, "dx_id": dx_id, "date_of_entry": time and at(time)}
        for pat_id, dx_id, time in entries
    ]
    return {
        "problem_list": [
            {"problem_list_id": problem_id} | row
            for problem_id, row in enumerate(rows, 1)
        ]
    }
