"""Test declarative features against a brute-force reference, and check that invalid specifications are rejected."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from itertools import product

import pytest

from natalytics import Specification
from natalytics.cli import main
from natalytics.functions.matching import matches
from natalytics.operators.anchored import Anchors
from natalytics.operators.specification import Feature, SpecificationError, Window
from natalytics.operators.specified import (
    compute_features,
    derive_features,
    join_matching_events,
)
from natalytics.operators.staging import stage
from tests.comparing import assert_same_rows, collect_by_key, collect_rows
from tests.warehouses import at, make_df, write_warehouse

ANCHORS_SCHEMA = "anchor long, entity string, at timestamp_ntz"
EVENTS_SCHEMA = (
    "anchor long, entity string, time timestamp_ntz, kind string, rank int, value long"
)
WINDOWS = [
    None,
    {"side": "before"},
    {"side": "before", "inclusive": False, "farthest": 1, "unit": "month"},
    {"side": "before", "nearest": 1, "farthest": 25, "unit": "hour"},
    {"side": "after", "inclusive": False},
    {"side": "after", "nearest": 1, "farthest": 2, "unit": "day"},
]
REDUCTIONS = ["flag", "count", "sum", "min", "max", "first", "last", "list"]


@pytest.fixture(scope="module")
def log():
    """Generate anchors and events with tied and boundary timestamps, nulls and duplicates. Entity 'a' is a hot key."""
    rng = random.Random(0)
    gaps = [
        timedelta(0),
        timedelta(microseconds=1),
        timedelta(minutes=59),
        timedelta(1),
        timedelta(2),
        timedelta(31),
    ]
    times = [
        None,
        *(
            at(day) + sign * gap
            for day in ("2023-03-01", "2023-03-31")
            for sign in (1, -1)
            for gap in gaps
        ),
    ]
    entities = ["a", "a", "a", "a", None, *"bcdefghij"]
    anchors = [
        (anchor_id, rng.choice(entities), rng.choice(times)) for anchor_id in range(36)
    ]
    choices = [
        [None, *range(40)],
        entities,
        times,
        ["x", "y", "z", None],
        [None, 1, 2],
        [None, -4, 1, 2, 7],
    ]
    events = [tuple(map(rng.choice, choices)) for _ in range(700)]
    return anchors, events + events[:60]


def is_in_window(window, event_time, anchor_time):
    if window is None or event_time is None or anchor_time is None:
        return window is None

    def to_unit_index(timestamp):
        if window.unit == "month":
            return 12 * timestamp.year + timestamp.month
        return (timestamp - datetime.min) // timedelta(**{f"{window.unit}s": 1})

    earlier, later = (
        (event_time, anchor_time)
        if window.side == "before"
        else (anchor_time, event_time)
    )
    offset = to_unit_index(later) - to_unit_index(earlier)
    in_order = earlier < later or (earlier == later and window.inclusive)
    return (
        in_order
        and window.nearest <= offset
        and (window.farthest is None or offset <= window.farthest)
    )


def select_matching_events(feature, anchor, events):
    key_index = ["anchor", "entity"].index(feature.on)
    in_scope = [
        event
        for event in events
        if event[key_index] is not None and event[key_index] == anchor[key_index]
    ]
    return [
        event
        for event in in_scope
        if event[3] in ("x", "y") and is_in_window(feature.window, event[2], anchor[2])
    ]


def brute_force_feature(feature, anchor, events):
    matched = select_matching_events(feature, anchor, events)
    matched.sort(
        key=lambda event: [
            (field is not None, field) for field in (event[2], *event[4:])
        ]
    )
    if feature.latest_per:
        latest_index_by_kind = {event[3]: index for index, event in enumerate(matched)}
        matched = [matched[index] for index in sorted(latest_index_by_kind.values())]
    values = [event[5] for event in matched]
    non_null_values = sorted(value for value in values if value is not None)
    results = {
        "flag": int(bool(matched)),
        "count": len(matched),
        "list": non_null_values,
    }
    if values:
        results |= {"first": values[0], "last": values[-1]}
    if non_null_values:
        results |= {
            "sum": sum(non_null_values),
            "min": non_null_values[0],
            "max": non_null_values[-1],
        }
    return results.get(feature.reduce)


def test_all_scopes_windows_and_reductions_match_brute_force(spark, log, either_path):
    def make_entry(index, on, window, reduce, item_cols):
        spec = {
            "on": on,
            "window": window,
            "reduce": reduce,
            "latest_per": item_cols,
            "match": {"kind": ["x", "y"]},
        }
        return {
            "name": f"f{index}",
            "ties": "rank",
            "value": None if reduce in ("flag", "count") else "value",
        } | spec

    cases = [
        *product(["entity"], WINDOWS, REDUCTIONS, [[]]),
        *product(["entity"], WINDOWS, ["count", "sum", "first"], [["kind"]]),
        *product(["anchor"], WINDOWS[::2], ["flag", "last", "list"], [[], ["kind"]]),
    ]
    specification = Specification.parse(
        json.dumps([make_entry(index, *case) for index, case in enumerate(cases)])
    )
    anchors = Anchors(
        stage(make_df(spark, log[0], ANCHORS_SCHEMA), "anchors"), "anchor", "entity"
    )
    events = make_df(spark, log[1], EVENTS_SCHEMA)
    actual = collect_by_key(
        compute_features(anchors, events, specification, time="time", at="at"), "anchor"
    )
    assert len(actual) == len(log[0])
    for feature, anchor in product(specification.features, log[0]):
        assert actual[anchor[0]][feature.name] == brute_force_feature(
            feature, anchor, log[1]
        ), (feature, anchor)


@pytest.mark.parametrize(
    ("on", "window"), [("anchor", 0), ("entity", 1), ("entity", 2), ("entity", 5)]
)
def test_join_matching_events_preserves_duplicates(on, window, spark, log):
    feature = Feature(
        "wanted",
        on,
        WINDOWS[window] and Window(**WINDOWS[window]),
        {"kind": ["x", "y"]},
    )
    anchors = Anchors(make_df(spark, log[0], ANCHORS_SCHEMA), "anchor", "entity")
    pairs = join_matching_events(
        anchors, make_df(spark, log[1], EVENTS_SCHEMA), feature, time="time", at="at"
    )
    expected = [
        (*anchor, *event[2:])
        for anchor in log[0]
        for event in select_matching_events(feature, anchor, log[1])
    ]
    assert_same_rows(
        collect_rows(
            pairs.select("anchor", "entity", "at", "time", "kind", "rank", "value")
        ),
        expected,
    )


def test_latest_event_respects_elapsed_window_and_availability_time(spark, either_path):
    df = make_df(
        spark,
        [(anchor_id, "a", at("2023-08-10 12:10")) for anchor_id in range(4)],
        ANCHORS_SCHEMA,
    )
    event_rows = [
        ("a", at("2023-08-10 10:50"), at("2023-08-10 12:10"), 1),
        ("a", at("2023-08-10 10:55"), None, 2),
    ]
    events = make_df(
        spark,
        event_rows,
        "entity string, time timestamp_ntz, reported timestamp_ntz, value int",
    )
    hour = {"farthest": 1, "unit": "hour"}
    elapsed = {"counting": "elapsed"}
    windows = {
        "steps": hour,
        "elapsed": hour | elapsed,
        "known": hour | elapsed | {"known": "reported"},
    }
    specs = [
        {"name": name, "window": window, "reduce": "last", "value": "value"}
        for name, window in windows.items()
    ]
    actual = compute_features(
        Anchors(df, "anchor", "entity"),
        events,
        Specification.parse(specs),
        time="time",
        at="at",
    )
    assert collect_rows(actual.select(*windows)) == [(None, 2, 1)] * 4


def test_features_in_same_scope_share_one_join_and_one_aggregate(spark, log):
    sums = [
        {"name": f"f{n}", "window": window, "reduce": "sum", "value": "value"}
        for n, window in enumerate(WINDOWS)
    ]
    anchors = Anchors(make_df(spark, log[0], ANCHORS_SCHEMA), "anchor", "entity")
    df = compute_features(
        anchors,
        make_df(spark, log[1], EVENTS_SCHEMA),
        Specification.parse(sums),
        time="time",
        at="at",
    )
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert (plan.count("Join "), plan.count("Aggregate ")) == (1, 1)


@pytest.mark.parametrize(
    ("match", "kept"),
    [
        ({}, [0, 1, 2, 3]),
        ({"name": "red"}, [1]),
        ({"name": {"prefix": ["red", "x"]}}, [0, 1]),
        ({"name": {"contains": "ed", "not_in": "red"}}, [0, 2]),
        ({"name": {"not_in": []}, "id": {"at_least": 1, "below": 9}}, [1, 2]),
        ({"any": [{"name": {"null": True}}, {"tags": {"has": ["b", "c"]}}]}, [0, 3]),
        ({"tags": {"empty": True}}, [1]),
        ({"tags": {"empty": False}}, [0, 2]),
        ({"any": []}, []),
    ],
)
def test_matches(match, kept, spark):
    rows = [
        (0, "red bolt", ["a", "b"]),
        (1, "red", []),
        (2, "Red", [None]),
        (3, None, None),
    ]
    rows = make_df(spark, rows, "id int, name string, tags array<string>")
    assert [row.id for row in rows.where(matches(match)).collect()] == kept


def test_derived_features_chain_and_drop_helper_columns(spark):
    specification = Specification.parse(
        [
            {"name": "_either", "on": "row", "first_of": ["a", "b"]},
            {"name": "large", "on": "row", "match": {"_either": {"at_least": 5}}},
        ]
    )
    actual = derive_features(
        make_df(spark, [(1, 9), (None, 9), (None, None)], "a int, b int"), specification
    )
    assert collect_rows(actual) == [(1, 9, 0), (None, 9, 1), (None, None, 0)]


@pytest.mark.parametrize(
    ("entries", "complaint"),
    [
        ([{"name": "a"}, {"name": "A"}], "name a is repeated"),
        (
            [{"name": "a", "match": {"any": [{"knid": "x"}]}}],
            "feature a: unknown column knid",
        ),
        ([{"name": "a", "reduce": "max", "value": "price"}], "unknown column price"),
        (
            [
                {"name": "a", "on": "row", "first_of": "b"},
                {"name": "b", "on": "row", "first_of": "at"},
            ],
            "column b",
        ),
        ([{"name": "entity"}], "such a column already"),
        ([{"name": "a b"}], "only letters"),
        ([{"name": "a", "reduce": "mean", "value": "value"}], "reduce must be one of"),
        ([{"name": "a", "reduce": "max"}], "no value"),
        ([{"name": "a", "scope": "entity"}], "scope"),
        ([{"name": "a", "match": {"kind": {"like": "x"}}}], "a test must be one of"),
        (
            [{"name": "a", "window": {"nearest": 3, "farthest": 2}}],
            "from 0 to farthest",
        ),
        (
            [{"name": "a", "reduce": "count", "window": {"counting": "elapsed"}}],
            "latest event",
        ),
    ],
)
def test_rejects_invalid_specifications(entries, complaint, spark):
    anchors = Anchors(make_df(spark, [], ANCHORS_SCHEMA), "anchor", "entity")
    with pytest.raises(SpecificationError, match=complaint):
        compute_features(
            anchors,
            make_df(spark, [], EVENTS_SCHEMA),
            Specification.parse(entries),
            time="time",
            at="at",
        )


def test_cli_computes_order_features_from_specification_file(
    spark, tmp_path, monkeypatch
):
    orders = [
        {"o_orderkey": key, "o_custkey": 7, "o_orderdate": at(f"1996-0{key}-01")}
        for key in (1, 2)
    ]
    line_items = [
        {"l_orderkey": 1, "l_partkey": part, "l_shipdate": at("1996-01-15")}
        for part in (1, 1, 2, 3)
    ]
    parts = [{"p_partkey": 1, "p_size": 10}, {"p_partkey": 2, "p_size": 1}]
    folder = write_warehouse(
        tmp_path / "shop", orders=orders, lineitem=line_items, part=parts
    )
    bulk_spec = {
        "name": "bulk",
        "window": {"farthest": 30},
        "reduce": "sum",
        "value": "p_size",
        "default": 0,
    }
    (tmp_path / "features.json").write_text(json.dumps([bulk_spec]))
    monkeypatch.setattr("natalytics.cli.build_session", lambda: spark)
    main(
        [
            "specified_order_features",
            folder,
            "--features",
            f"{tmp_path}/features.json",
            "--result",
            f"{tmp_path}/out",
        ]
    )
    assert sorted(collect_rows(spark.read.parquet(f"{tmp_path}/out"))) == [
        (1, 0),
        (2, 21),
    ]
