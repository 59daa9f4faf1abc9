"""Test the scorecard's metrics against a row-by-row recomputation, and its performance on a temporal holdout."""

from __future__ import annotations

from datetime import date
from itertools import count

import numpy as np
import pytest

from natalytics import StoredTable
from natalytics.models.imputation import MEASURES, delivery_measures
from natalytics.models.scorecard import bedside_scorecard
from tests.comparing import collect_rows
from tests.warehouses import at, make_delivery, mother, write_warehouse


def meets_threshold(row, criterion):
    factor = criterion.variable.removeprefix("dx:")
    value = (
        row.measures[MEASURES.index(factor)]
        if factor == criterion.variable
        else int(factor in row.risk_factors)
    )
    return value is not None and (value >= float(criterion.threshold)) == (
        criterion.comparison == ">="
    )


def test_scorecard_meets_auc_threshold_and_matches_recomputed_metrics(
    spark, data_dir, study_of, tmp_path
):
    study = study_of(str(data_dir / "sf0.1"))
    scorecard = bedside_scorecard.on(study, output=str(tmp_path)).collect()
    rows = delivery_measures(study).collect()
    assert 1 <= len(scorecard) <= 15 and all(
        1 <= criterion.points <= 10 for criterion in scorecard
    )
    assert (
        len({criterion[:3] for criterion in scorecard}) == len(scorecard)
        and len({criterion[-3:] for criterion in scorecard}) == 1
    )
    medium_cutoff, high_cutoff, auc = scorecard[0][-3:]

    scores = {
        row.csn: sum(
            criterion.points
            for criterion in scorecard
            if meets_threshold(row, criterion)
        )
        for row in rows
    }
    labeled_rows = [
        row for row in rows if row.delivery_time and row.recorded_loss is not None
    ]
    train_rows = [row for row in labeled_rows if row.delivery_time < at("2023-12-01")]
    for criterion in scorecard:
        losses = [
            row.recorded_loss for row in train_rows if meets_threshold(row, criterion)
        ]
        assert (criterion.train_deliveries, criterion.train_cases) == (
            len(losses),
            sum(loss >= 1000 for loss in losses),
        )
    for cutoff, percent in ((medium_cutoff, 30), (high_cutoff, 10)):
        flagged_counts = (
            sum(scores[row.csn] >= min_score for row in train_rows)
            for min_score in count()
        )
        assert cutoff == next(
            min_score
            for min_score, size in enumerate(flagged_counts)
            if 100 * size <= percent * len(train_rows)
        )
    holdout_rows = [
        row for row in labeled_rows if row.delivery_time >= at("2023-12-01")
    ]
    cases, controls = (
        [
            scores[row.csn]
            for row in holdout_rows
            if (row.recorded_loss >= 1000) == label
        ]
        for label in (1, 0)
    )
    assert auc == pytest.approx(
        (np.sign(np.subtract.outer(cases, controls)).mean() + 1) / 2
    )
    assert len(cases) >= 100 and auc > 0.74
    tier_names = ["low", "medium", "high"]
    expected = [
        (csn, total, tier_names[(total >= medium_cutoff) + (total >= high_cutoff)])
        for csn, total in scores.items()
    ]
    assert sorted(
        collect_rows(StoredTable(spark, tmp_path / "scores").read())
    ) == sorted(expected)


def test_two_deliveries_yield_one_criterion_and_single_class_yields_none(
    spark, tmp_path, study_of
):
    older_mother = mother("A", "1980-01-01") | make_delivery(
        1, "A", "2023-08-10 12:00", loss="1000"
    )
    younger_mother = mother("B", "2000-01-01") | make_delivery(
        2, "B", "2023-09-10 12:00", loss="999"
    )
    study = study_of(write_warehouse(tmp_path / "source", older_mother, younger_mother))
    output_dir = str(tmp_path)
    assert collect_rows(bedside_scorecard.on(study, output=output_dir)) == [
        ("age", ">=", 35, 10, 1, 1, 11, 11, None)
    ]
    assert (
        bedside_scorecard.on(study, split=date(2023, 9, 1), output=output_dir).collect()
        == []
    )
    assert sorted(collect_rows(StoredTable(spark, tmp_path / "scores").read())) == [
        (1, 0, None),
        (2, 0, None),
    ]
