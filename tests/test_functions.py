"""Tests for column expressions against known expected values."""

from __future__ import annotations

import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from natalytics.functions.clock import (
    completed_years,
    elapsed,
    compute_expiry_time,
    timestamp_literal,
    truncate_time,
    steps,
    is_within_time_limit,
)
from natalytics.functions.contingency import ContingencyTable
from natalytics.functions.doses import concentration_factor, infusion_stop_time
from natalytics.functions.labels import (
    classify,
    collapse_labels,
    normalize_code,
    recode,
)
from natalytics.functions.numbers import number, split_pair, whole_number
from tests.warehouses import at


@pytest.fixture
def evaluate(spark):
    return lambda *columns: tuple(
        spark.range(1, numPartitions=1).select(*columns).first()
    )


def time(text):
    return timestamp_literal(at(text)) if text else F.lit(None).cast("timestamp_ntz")


@pytest.mark.parametrize(
    ("text", "exact", "whole"),
    [
        ("98.6", "98.6", 99),
        (" 72 ", "72", 72),
        ("+0.5", "0.5", 1),
        ("-2.5", "-2.5", -3),
        ("0.499999", "0.499999", 0),
        ("999999999.999999", "999999999.999999", 10**9),
    ],
)
def test_parses_exact_decimals_and_rounded_integers(evaluate, text, exact, whole):
    assert evaluate(number(F.lit(text)), whole_number(F.lit(text))) == (
        Decimal(exact),
        whole,
    )


def test_invalid_numbers_parse_to_null(evaluate):
    # Synthetic malformed values.
    texts = [
        "",
        " ",
        "refused",
        "98,6",
        "1e2",
        "\t72",
        "72\n",
        "７２",
        ".5",
        "5.",
        "1234567890",
        "1.1234567",
        None,
    ]
    columns = [
        parse(F.lit(text).cast("string"))
        for text in texts
        for parse in (number, whole_number)
    ]
    assert set(evaluate(*columns)) == {None}


@pytest.mark.parametrize(
    ("text", "halves"),
    [
        ("120/80", ("120", "80")),
        ("120", (None, None)),
        ("122/78/93", ("122", "78/93")),
        ("/", ("", "")),
    ],
)
def test_split_pair_uses_first_separator(evaluate, text, halves):
    assert evaluate(*split_pair(F.lit(text))) == halves


@pytest.mark.parametrize(
    ("start", "end", "unit", "expected"),
    [
        ("2023-08-10 10:59", "2023-08-10 11:00", "hour", 1),
        ("2023-08-10 10:00", "2023-08-10 10:59:59.999999", "hour", 0),
        ("2023-08-10 10:01", "2023-08-10 10:00:59", "minute", -1),
        ("2023-12-31 23:59", "2024-01-01 00:00", "month", 1),
        ("1969-12-31 23:30", "1970-01-01 00:30", "day", 1),
        ("2023-03-12 01:30", "2023-03-12 02:30", "minute", 60),
        ("2023-11-05 00:30", "2023-11-05 02:30", "hour", 2),
    ],
)
def test_steps_counts_wall_clock_boundaries(evaluate, start, end, unit, expected):
    assert evaluate(steps(time(start), time(end), unit)) == (expected,)


def test_elapsed_time_is_fractional_and_ignores_dst(evaluate):
    assert evaluate(
        elapsed(time("2023-11-05 00:30"), time("2023-11-05 03:00:36"), "hour")
    ) == (2.51,)


def test_boundary_and_elapsed_counting_differ_at_month_end(evaluate):
    start = time("2023-12-31 12:00")
    end = time("2024-02-01 00:00")
    assert evaluate(
        is_within_time_limit(start, end, 1, "month"),
        is_within_time_limit(start, end, 1, "month", "elapsed"),
    ) == (False, True)
    assert evaluate(
        compute_expiry_time(start, 1, "month"),
        compute_expiry_time(start, 1, "month", "elapsed"),
    ) == (
        at("2024-02-01"),
        at("2024-02-29 12:00"),
    )
    assert evaluate(truncate_time(time("2023-03-12 02:59:59.999999"), "hour")) == (
        at("2023-03-12 02:00"),
    )


@pytest.mark.parametrize(
    ("born", "day", "age"),
    [
        ("2000-02-29", "2023-02-28", 23),
        ("2000-02-29", "2024-02-28", 23),
        ("2000-08-10 12:00", "2023-08-10 11:59", 22),
        ("2000-08-10 12:00", "2023-08-10 12:00", 23),
        (None, "2023-08-10", None),
    ],
)
def test_completed_years(evaluate, born, day, age):
    assert evaluate(completed_years(time(born), time(day))) == (age,)


def test_labels(evaluate):
    groups = {"low": [1, 2], "high": [2, 3]}
    assert evaluate(*(recode(F.lit(code), groups) for code in (2, 3, 4))) == (
        "low",
        "high",
        None,
    )
    assert evaluate(
        classify({"never": F.lit(None).cast("boolean")}, "else"), classify({}, 7)
    ) == ("else", 7)
    label_arrays = [
        F.lit(labels).cast("array<string>")
        for labels in (["a", None, "a"], ["a", "b"], [])
    ]
    assert evaluate(*map(collapse_labels, label_arrays)) == ("a", "Multiple", None)
    assert evaluate(normalize_code(F.lit("  o72.é\t "))) == ("O72.é\t",)


@pytest.mark.parametrize(
    ("successor", "end", "clip", "expected"),
    [
        ("11:00", "10:30", "12:00", "11:00"),
        ("13:00", "10:30", "12:00", "10:30"),
        ("13:00", "09:00", "12:00", "12:00"),
        (None, None, "12:00", "12:00"),
        ("13:00", "10:30", None, "13:00"),
        (None, "10:30", None, "10:30"),
        (None, "09:00", None, "10:00"),
    ],
)
def test_infusion_stop_time(evaluate, successor, end, clip, expected):
    def make_timestamp(time_of_day):
        return time(time_of_day and f"2023-08-10 {time_of_day}")

    stop_time = infusion_stop_time(
        make_timestamp("10:00"),
        make_timestamp(successor),
        make_timestamp(end),
        make_timestamp(clip) if clip else None,
    )
    assert evaluate(stop_time) == (at(f"2023-08-10 {expected}"),)


def test_concentration_factor_defaults_to_one(evaluate):
    factors = (
        concentration_factor(F.lit(code).cast("string"), {"83": 0.06})
        for code in ("83", "12", None)
    )
    assert evaluate(*factors) == (Decimal("0.06"), 1, 1)


def test_contingency_table_statistics(evaluate):
    table = ContingencyTable(*map(F.lit, (20, 5, 10, 15)))
    assert evaluate(
        table.agreement(), table.kappa(), *table.accuracy()
    ) == pytest.approx((0.7, 0.4, 2 / 3, 0.75, 0.8))
    ci_factor = math.exp(1.96 * math.sqrt(1 / 20 + 1 / 5 + 1 / 10 + 1 / 15))
    assert evaluate(*table.odds_ratio()) == pytest.approx(
        (6, 6 / ci_factor, 6 * ci_factor)
    )
    assert evaluate(
        ContingencyTable(*map(F.lit, (0, 1, 1, 1))).odds_ratio()[0]
    ) == pytest.approx((1 / 3,))
    assert evaluate(ContingencyTable(*map(F.lit, (0, 0, 0, 9))).kappa()) == (None,)
    assert evaluate(
        ContingencyTable(*map(F.lit, (10**12, 0, 0, 10**12))).kappa()
    ) == (1.0,)
