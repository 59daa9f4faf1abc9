"""Test generic operators against brute-force Python implementations on random data with nulls, ties and a hot key."""

from __future__ import annotations

import itertools
import random
import statistics
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from natalytics.functions.aggregates import count_distinct_lines
from natalytics.functions.clock import interval_literal
from natalytics.operators import anchored, ordered
from natalytics.operators.assembly import assemble_features, add_exists_flag
from natalytics.operators.codes import (
    CodedColumn,
    lookup_labels,
    match_rules,
    rollup_labels,
)
from natalytics.operators.hierarchy import find_roots
from natalytics.operators.intervals import (
    assign_overlap_groups,
    aggregate_within_intervals,
    count_in_trailing_windows,
)
from natalytics.operators.itemsets import find_frequent_itemsets
from natalytics.operators.measures import (
    PivotSpec,
    count_distinct_by_code,
    pivot_measures,
    split_paired_values,
)
from natalytics.operators.quantiles import describe_exact
from natalytics.operators.rows import (
    deduplicate_with_counts,
    select_one_per_group,
    repeat_rows,
    union_events,
)
from natalytics.operators.skew import find_hot_keys
from natalytics.operators.staging import stage
from tests.comparing import assert_same_rows, collect_rows
from tests.warehouses import at, make_df

START = at("2023-11-04 22:00")


@pytest.fixture
def dice():
    return random.Random(7)


def random_skewed_key(dice):
    return dice.choice([0] * 20 + list(range(1, 40)))


def random_timestamp(dice, minutes):
    return START + timedelta(
        minutes=dice.randrange(minutes), microseconds=dice.choice([0, 0, 1])
    )


def group_rows(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row[0]].append(row)
    return groups


def test_scan(spark, dice, either_path):
    keys = [dice.choice([random_skewed_key(dice)] * 5 + [None]) for _ in range(300)]
    rows = [
        (key, dice.randrange(3), line, dice.choice([None, -2, 1, 5]))
        for line, key in enumerate(keys)
    ]
    first_pass = {
        "place": ordered.row_position(),
        "before": ordered.running_sum("value", before=True),
        "least": ordered.running_min("value"),
        "next": ordered.lead_value("value"),
        "previous": ordered.lag_value("value"),
    }
    second_pass = {"peak": ordered.running_max("before")}
    df = make_df(spark, rows, "key int, time int, line int, value int")
    result = ordered.scan(df, ["key"], ["time", "line"], first_pass, second_pass)

    expected = []
    for group in group_rows(rows).values():
        group.sort(key=lambda row: row[1:3])
        values, sums = [row[3] for row in group], []
        padded = [None, *values, None]
        for i, row in enumerate(group):
            preceding, through_current = (
                [value for value in values[:end] if value is not None]
                for end in (i, i + 1)
            )
            sums += [sum(preceding)] if preceding else []
            running = (
                sum(preceding) if preceding else None,
                min(through_current, default=None),
            )
            expected.append(
                (
                    *row,
                    i + 1,
                    *running,
                    padded[i + 2],
                    padded[i],
                    max(sums, default=None),
                )
            )
    assert_same_rows(collect_rows(result), expected)


def test_find_hot_keys_splits_input_without_losing_rows(spark):
    df = spark.range(300_000).select(
        F.when(F.col("id") >= 100_000, F.col("id")).alias("key")
    )
    hot_keys = find_hot_keys(df, ["key"], limit=20_000)
    assert (hot_keys.heavy(df).count(), hot_keys.light(df).count()) == (
        100_000,
        200_000,
    )
    assert hot_keys.estimated_rows == pytest.approx(100_000, rel=0.2)
    assert find_hot_keys(df, ["key"], limit=250_000) is None


@pytest.fixture
def timeline(spark, dice):
    anchors = [
        (
            key,
            random_skewed_key(dice),
            dice.choice([random_timestamp(dice, 30)] * 9 + [None]),
        )
        for key in range(40)
    ]
    events = [
        (
            random_skewed_key(dice),
            dice.choice(["a", None]),
            random_timestamp(dice, 30),
            line,
            dice.choice([None, 1, 2, 3]),
        )
        for line in range(300)
    ]
    anchor_frame = anchored.Anchors(
        make_df(spark, anchors, "id int, who int, at timestamp_ntz"), "id", "who"
    )
    null_time_events = [(0, "a", None, -1, 9)]
    events_df = make_df(
        spark,
        events + null_time_events,
        "who int, kind string, time timestamp_ntz, line int, value int",
    )
    return anchors, events, anchor_frame, events_df


def get_events_as_of(anchors, events, inclusive=True):
    """Yield the events as of each anchor's timestamp, grouped by anchor and event kind."""
    for anchor, kind in itertools.product(anchors, ("a", None)):
        _, entity_id, anchor_time = anchor
        entity_events = [
            row for row in events if anchor_time and row[:2] == (entity_id, kind)
        ]
        as_of_events = [
            row
            for row in entity_events
            if row[2] < anchor_time or (inclusive and row[2] == anchor_time)
        ]
        if as_of_events:
            yield (*anchor, kind), as_of_events


@pytest.mark.parametrize("inclusive", [True, False])
def test_as_of(either_path, timeline, inclusive):
    anchors, events, anchor_frame, events_df = timeline
    measures = {
        "sum": anchored.total("value"),
        "kinds": anchored.distinct_count("value"),
        "first": anchored.earliest(["time", "line"]),
        "last": anchored.latest(["time", "line"], "value"),
    }
    result = anchor_frame.as_of(
        events_df, measures, time="time", at="at", by=["kind"], inclusive=inclusive
    )
    expected = []
    for group_key, as_of_events in get_events_as_of(anchors, events, inclusive):
        values = [row[4] for row in as_of_events if row[4] is not None]
        expected.append(
            (
                *group_key,
                sum(values) if values else None,
                len(set(values)),
                min(as_of_events)[3],
                max(as_of_events)[4],
            )
        )
    assert_same_rows(
        collect_rows(
            result.withColumns(
                {"first": F.col("first.line"), "last": F.col("last.value")}
            )
        ),
        expected,
    )


def test_count_current(either_path, timeline):
    anchors, events, anchor_frame, events_df = timeline
    expiries = {
        f"last {minutes}": F.col("time") + interval_literal(minutes, "minute")
        for minutes in (1, 10)
    }
    result = anchor_frame.count_current(
        events_df, expiries, time="time", at="at", by=["kind"]
    )
    expected = [
        (
            *group_key,
            *(
                sum(
                    group_key[2] < row[2] + timedelta(minutes=minutes)
                    for row in as_of_events
                )
                for minutes in (1, 10)
            ),
        )
        for group_key, as_of_events in get_events_as_of(anchors, events)
    ]
    assert_same_rows(collect_rows(result), expected)


def test_events_between(timeline):
    anchors, events, anchor_frame, events_df = timeline
    result = anchor_frame.events_between(
        events_df, -2, 4, "minute", time="time", at="at"
    )
    expected = [
        (key, row[3])
        for (key, entity_id, anchor_time), row in itertools.product(anchors, events)
        if anchor_time
        and row[0] == entity_id
        and -2 <= row[2].minute - anchor_time.minute <= 4
    ]
    assert_same_rows(collect_rows(result.select("id", "line")), expected)


def test_overlapping_and_adjacent_intervals_share_a_group(spark, either_path):
    intervals = [
        (0, 10),
        (1, 2),
        (3, 4),
        (10, 11),
        (12, 13),
        (12, 20),
        (12, 13),
        (19, 21),
        (22, 23),
    ]
    rows = [(0, line, *bounds) for line, bounds in enumerate(intervals)]
    result = assign_overlap_groups(
        make_df(spark, rows, "key int, line int, start_time int, end_time int"),
        ["key"],
        ["line"],
    )
    assert [row.chain for row in result.sort("line").collect()] == [
        1,
        1,
        1,
        1,
        2,
        2,
        2,
        2,
        3,
    ]


def test_count_in_trailing_windows(spark, dice, either_path):
    events = [(random_skewed_key(dice), random_timestamp(dice, 40)) for _ in range(200)]
    df = make_df(spark, events, "key int, time timestamp_ntz")
    result = count_in_trailing_windows(
        df, ["key"], "time", {"recent": interval_literal(5, "minute")}
    )
    expected = [
        (
            key,
            time,
            count,
            sum(
                key == event_key and time - timedelta(minutes=5) < event_time <= time
                for event_key, event_time in events
            ),
        )
        for (key, time), count in Counter(events).items()
    ]
    assert_same_rows(collect_rows(result), expected)


def test_aggregate_within_intervals_from_a_microsecond_to_days(
    spark, dice, either_path
):
    times = [random_timestamp(dice, dice.choice([200, 9000])) for _ in range(3000)]
    points = [(dice.randrange(2), time, dice.randrange(999)) for time in times]
    durations = [
        timedelta.resolution,
        *(timedelta(minutes=minutes) for minutes in (1, 10, 25, 1440, 5000)),
    ]
    starts = [
        at("2023-11-05"),
        at("2023-11-04 23:50"),
        *(random_timestamp(dice, 200) for _ in range(20)),
    ]
    intervals = list(
        {
            (key, start, start + duration)
            for key in range(3)
            for start in starts
            for duration in durations
        }
    )
    result = aggregate_within_intervals(
        make_df(
            spark,
            intervals,
            "key int, start_time timestamp_ntz, end_time timestamp_ntz",
        ),
        make_df(spark, points, "key int, time timestamp_ntz, total int").withColumn(
            "least", F.col("total")
        ),
        "key",
        "time",
        {"total": F.sum, "least": F.min},
    )
    expected = []
    for key, start, end in intervals:
        values = [
            value
            for point_key, time, value in points
            if point_key == key and start <= time < end
        ]
        expected.append(
            (
                key,
                start,
                end,
                sum(values) if values else None,
                min(values, default=None),
            )
        )
    assert_same_rows(collect_rows(result), expected)


def test_describe_exact(spark, dice, either_path):
    rows = [
        (random_skewed_key(dice), dice.choice([None, 5.0, dice.uniform(-1e3, 1e3)]))
        for _ in range(200)
    ]
    result = describe_exact(
        make_df(spark, rows, "key int, x double"),
        ["key"],
        "x",
        {"p25": 0.25, "p99": 0.99},
    )
    expected = []
    for key, group in group_rows(rows).items():
        values = [x for _, x in group if x is not None]
        stddev = statistics.stdev(values) if len(values) > 1 else None
        stats = [None] * 6
        if values:
            stats = [
                statistics.mean(values),
                stddev,
                min(values),
                max(values),
                *np.quantile(values, [0.25, 0.99]),
            ]
        expected.append((key, len(values), len(group) - len(values), *stats))
    assert_same_rows(collect_rows(result), expected)


def test_find_frequent_itemsets(spark, dice):
    item_lists = [sorted(dice.sample("abcdefgh", dice.randrange(7))) for _ in range(60)]
    baskets = [(items, dice.randrange(1, 4), dice.randrange(2)) for items in item_lists]
    baskets.append((list("uvwxy"), 12, 3))
    df = make_df(spark, baskets, "items array<string>, weight int, hits int")
    result = find_frequent_itemsets(df, "items", ["weight", "hits"], 12)
    weights, hits = Counter(), Counter()
    for items, weight, hit_count in baskets:
        for size in range(1, len(items) + 1):
            weights.update(dict.fromkeys(itertools.combinations(items, size), weight))
            hits.update(dict.fromkeys(itertools.combinations(items, size), hit_count))
    expected = [
        (list(items), weight, hits[items])
        for items, weight in weights.items()
        if weight >= 12
    ]
    assert_same_rows(collect_rows(result), expected)


def test_find_roots_handles_deep_hierarchies_and_cycles(spark):
    parents = {0: None} | {node: node - 1 for node in range(1, 300)}
    parents |= {
        400: 999,
        401: 400,
        402: 401,
        500: 500,
        501: 500,
        600: 601,
        601: 602,
        602: 600,
        603: 602,
    }
    result = find_roots(
        make_df(spark, list(parents.items()), "id long, above long"), "id", "above"
    )
    expected = [(node, 0, node, "complete") for node in range(300)]
    expected += [(400 + depth, 400, depth, "broken") for depth in range(3)]
    expected += [(node, None, None, "loop") for node in parents if node >= 500]
    assert_same_rows(collect_rows(result), expected)


def test_rules_match_exactly_or_by_prefix_without_wildcards(spark):
    rules = [
        ("exact", "O72"),
        ("prefix", "O72."),
        ("prefix", ""),
        ("prefix", "O_2"),
        ("like", "O72"),
    ]
    rules_df = make_df(spark, rules, "match_kind string, match_text string")
    codes_df = make_df(
        spark, [("O72",), ("O72.1",), (" o72.1",), ("",), (None,)], "code string"
    )
    strict_matches = [
        ("O72", *rules[0]),
        ("O72.1", *rules[1]),
        *((code, *rules[2]) for code in ("O72", "O72.1", " o72.1", "")),
    ]
    assert_same_rows(
        collect_rows(match_rules(codes_df, "code", rules_df)), strict_matches
    )
    assert_same_rows(
        collect_rows(match_rules(codes_df, "code", rules_df, fold=True)),
        [*strict_matches, (" o72.1", *rules[1])],
    )


def test_label_lookup_and_rollup(spark):
    entries = [
        ("tear", "1", "b & c"),
        ("tear", "2", "A"),
        ("tear", "3", None),
        ("other", "9", "x"),
    ]
    lookup_df = make_df(
        spark, entries, "category string, code string, code_name string"
    )
    rows = [(1, ["1", "2", None, "1"]), (2, ["9", "3"]), (3, []), (4, None)]
    df = make_df(spark, rows, "id int, codes array<string>")
    coded_columns = {"names": CodedColumn("codes", "tear")}
    unlabeled_rows = [(2, None), (3, None), (4, None)]
    assert_same_rows(
        collect_rows(rollup_labels(df, ["id"], lookup_df, coded_columns)),
        [(1, "A;b & c;b & c"), *unlabeled_rows],
    )
    label_arrays_df = rollup_labels(
        df, ["id"], lookup_df, coded_columns, separator=None
    )
    assert_same_rows(
        collect_rows(label_arrays_df), [(1, ["A", "b & c", "b & c"]), *unlabeled_rows]
    )
    first_label_df = lookup_labels(
        df, lookup_df, {"name": CodedColumn(F.get("codes", 0), "tear")}
    )
    assert_same_rows(
        collect_rows(first_label_df.drop("codes")), [(1, "b & c"), *unlabeled_rows]
    )


def test_pivot_measures_from_long_to_wide(spark):
    facts = [
        (1, "bp", "120/80", 1),
        (1, "bp", "90/palp", 2),
        (1, "hr", None, 1),
        (1, "hr", "9.5", 2),
        (2, "x", "1", 1),
    ]
    df = make_df(
        spark, [*facts, facts[0]], "id int, code string, text string, time int"
    )
    specs = {
        "a": PivotSpec("top", "min_number"),
        "b": PivotSpec("low", "last_text"),
        "c": PivotSpec("hr", "first_text"),
    }
    split_df = split_paired_values(df, "code", "text", "bp", ("top", "low"))
    wide_df = pivot_measures(split_df, ["id"], "code", "text", ["time"], specs)
    assert collect_rows(wide_df) == [(1, 90, "palp", None)]
    counts_df = count_distinct_by_code(
        df, ["id"], "code", "text", {"a": "bp", "b": "hr"}
    )
    assert_same_rows(collect_rows(counts_df), [(1, 2, 1), (2, 0, 0)])


def test_select_one_per_group_sorts_nulls_first(spark):
    df = make_df(
        spark, [(1, None, 7), (1, 5, 8), (1, 5, 9)], "id int, time int, line int"
    )
    assert collect_rows(
        select_one_per_group(df, ["id"], ["time", "line"], "first")
    ) == [(1, None, 7)]
    assert collect_rows(select_one_per_group(df, ["id"], ["time", "line"], "last")) == [
        (1, 5, 9)
    ]


def test_union_events_adds_source_flags(spark):
    sources = {
        "left": make_df(spark, [(1,), (1,), (2,)], "id int"),
        "right": make_df(spark, [(2,), (3,)], "id int"),
    }
    assert_same_rows(
        collect_rows(union_events(sources)), [(1, 1, 0), (2, 1, 1), (3, 0, 1)]
    )


def test_deduplicate_with_counts_and_repeat_rows_round_trip(spark):
    df = spark.range(250_003).select(
        F.when(F.col("id") < 3, F.col("id") > 0).alias("value")
    )
    result = deduplicate_with_counts(repeat_rows(deduplicate_with_counts(df), "copies"))
    assert_same_rows(collect_rows(result), [(None, 250_000), (True, 2), (False, 1)])


def test_count_distinct_lines_ignores_duplicates(spark):
    lines = [-(2**31), -65, -64, -1, 0, 0, 1, 63, 63, 64, 127, 2**31 - 1]
    bucket, count = count_distinct_lines("line")
    counts_df = (
        make_df(spark, [(line,) for line in lines], "line int")
        .groupBy(bucket)
        .agg(count)
    )
    assert sum(count for _, count in counts_df.collect()) == len(set(lines))


def test_assembly_preserves_spine_rows_and_rejects_duplicate_columns(spark):
    spine_df = make_df(spark, [(1,), (2,)], "id int")
    features_df = make_df(spark, [(1, 5, 6), (3, 7, 8)], "id int, a int, b int")
    assert_same_rows(
        collect_rows(assemble_features(spine_df, "id", [features_df], zero_fill=["a"])),
        [(1, 5, 6), (2, 0, None)],
    )
    assert_same_rows(
        collect_rows(
            add_exists_flag(spine_df, "id", features_df.union(features_df), "seen")
        ),
        [(1, 1), (2, 0)],
    )
    with pytest.raises(ValueError, match="a, b"):
        assemble_features(spine_df, "id", [features_df, features_df])


@pytest.mark.parametrize("mode", ["table", "cache", "lazy"])
def test_staging_preserves_rows(spark, mode):
    rows = [(1, at("0001-01-01"), ["a", None]), (1, None, None)]
    staged_df = stage(
        make_df(spark, rows, "id int, time timestamp_ntz, list array<string>"),
        "rows",
        mode,
    )
    assert_same_rows(collect_rows(staged_df), rows)
    staged_df.unpersist()
