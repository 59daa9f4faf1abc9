"""Tests for joins to a cohort too large to broadcast: scan pruning, shuffle volume and skew."""

from __future__ import annotations

import re
from collections import Counter
from datetime import date
from functools import partial
from itertools import product
from statistics import median

import pytest
from pyspark.sql import functions as F

from natalytics import Site, Study
from natalytics.features.flowsheet import (
    admission_vitals,
    get_flowsheet_before_delivery,
)
from natalytics.features.medications import (
    anesthesia_administrations,
    medication_flags,
    predelivery_doses,
)
from natalytics.monitoring.vitals import hourly_vitals_grid
from natalytics.operators.anchored import Anchors, total
from natalytics.operators.bloom import MAX_FILTER_BYTES, BloomFilter
from natalytics.operators.pushdown import (
    Between,
    Not,
    OneOf,
    TimePartitioning,
    filter_all,
)
from natalytics.operators.selective import (
    KeyFilter,
    FilterBranch,
    join_where_any,
    prefilter_any,
)
from natalytics.operators.skew import MAX_JOIN_ROWS, salted_join
from natalytics.operators.staging import stage
from natalytics.plans.extracts import chart_extract, lab_extract
from natalytics.session import needs_shuffle
from tests.comparing import assert_same_rows, collect_rows
from tests.conftest import NO_BROADCAST_SETTINGS
from tests.executed import measured, count_shuffled_rows
from tests.warehouses import (
    at,
    make_delivery,
    drug_order,
    make_master_code,
    make_df,
    mother,
    make_flowsheet,
    write_warehouse,
)

NOON = "2023-08-10 12:00"
BROADCAST_THRESHOLD_SETTING = "spark.sql.autoBroadcastJoinThreshold"
COALESCE_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.enabled"


def get_pushed_filters(df, table):
    """Return the filters pushed down to each scan of a table, in plan order."""
    scans = [
        line
        for line in df._jdf.queryExecution().sparkPlan().toString().splitlines()
        if f"{table}." in line
    ]
    return [re.search("PushedFilters: (.*), ReadSchema", scan)[1] for scan in scans]


def test_bloom_filter_keeps_all_keys_with_few_false_positives_and_no_shuffle(spark):
    keys = spark.range(0, 200_000, 10).select(F.col("id").cast("int").alias("key"))
    bloom = BloomFilter.of(
        keys.union(make_df(spark, [(None,)], "key int")), "key", 20_000
    )
    probes = spark.range(200_000).union(make_df(spark, [(None,), (2**40,)], "id long"))
    filtered = bloom.sift(probes, "id")
    matches = {key for (key,) in collect_rows(filtered)}
    assert (
        set(range(0, 200_000, 10)) <= matches
        and len(matches) < 20_000 + 0.003 * 180_000
        and None not in matches
    )
    assert count_shuffled_rows(filtered) == 0
    assert {
        key for key, found in collect_rows(bloom.mark(probes, "id", "found")) if found
    } == matches


def test_size_capped_bloom_filter_has_more_false_positives_but_join_is_exact(
    spark, settings
):
    settings({BROADCAST_THRESHOLD_SETTING: -1, MAX_FILTER_BYTES.setting: 640})
    keys = spark.range(0, 9000, 3)
    facts = spark.range(9000)
    assert BloomFilter.of(keys, "id", 3000).blocks.count() == 10
    assert KeyFilter(keys, "id").sift(facts).count() > 6000
    assert sorted(collect_rows(KeyFilter(keys, "id").join(facts))) == [
        (key,) for key in range(0, 9000, 3)
    ]
    assert KeyFilter(keys.where("id < 0"), "id").join(facts).collect() == []


@pytest.mark.parametrize("threshold", [-1, 20_000], ids=["by filter", "by keys"])
def test_key_ranges_skip_row_groups_despite_outlier_key(threshold, spark, settings):
    facts = stage(
        spark.range(100_000, numPartitions=20).withColumn(
            "name", F.col("id").cast("string")
        ),
        "facts",
    )
    settings({BROADCAST_THRESHOLD_SETTING: threshold})
    id_filter = KeyFilter(
        spark.range(5000, 6000, 2, 1).union(spark.range(99_000, 99_001, 1, 1)), "id"
    )
    filtered = id_filter.sift(facts)
    assert measured(filtered, "FileSourceScanExec", "numOutputRows", "name") <= 10_000
    assert 501 <= filtered.count() <= 510 and id_filter.join(facts).count() == 501

    name_filter = KeyFilter(
        make_df(spark, [("7",), ("8",), ("70000",)], "name string"), "name"
    )
    branches = [
        FilterBranch(F.col("id") % 4 == 0, "id", id_filter),
        FilterBranch(F.col("id") < 100, "name", name_filter),
    ]
    matches = {key for key, _ in collect_rows(prefilter_any(facts, branches))}
    assert {7, 8, 99_000, *range(5000, 6000, 4)} <= matches and len(matches) <= 256


def test_join_where_any_matches_plain_or_filter_including_duplicates(spark):
    times = [None, at("2023-01-31 23:59"), at("2023-02-01"), at("2023-03-01")]
    combinations = list(product(range(5), [None, "a", "b"], times))
    facts = make_df(spark, 2 * combinations, "id long, code string, seen timestamp_ntz")
    lookup = make_df(spark, list(enumerate(times)), "id long, asked timestamp_ntz")
    february = date(2023, 2, 1), date(2023, 3, 1)
    predicates = [
        Between("asked", *february),
        OneOf("code", ("a",)),
        Between("seen", *february),
    ]
    joined = join_where_any(
        lambda *c: filter_all(facts, c),
        lambda *c: filter_all(lookup, c),
        "id",
        predicates,
    )
    expected = [
        row
        for row in collect_rows(facts.join(lookup, "id"))
        if row[1] == "a" or times[2] in row
    ]
    assert_same_rows(collect_rows(joined), expected)


def test_extracts_push_down_filters_in_every_branch(generated, study_of, settings):
    settings({"spark.sql.maxMetadataStringLength": 4000})
    extract = lab_extract(study_of(generated))
    postpartum, long_term, recent = get_pushed_filters(extract, "order_results")
    assert (
        "GreaterThanOrEqual(result_date," in postpartum
        and "LessThan(result_date," in postpartum
    )
    assert "In(component_id," in long_term and "Or(IsNull(result_date)" in long_term
    assert "Not(In(component_id," in recent and "Or(IsNull(result_date)" in recent
    orders = get_pushed_filters(extract, "order_proc")[-1]
    assert (
        "GreaterThanOrEqual(order_inst," in orders and "LessThan(order_inst," in orders
    )
    [chart] = get_pushed_filters(chart_extract(study_of(generated)), "flowsheet_meas")
    assert "In(flo_meas_id," in chart and "LessThan(entry_time," in chart


def test_non_cohort_rows_are_filtered_before_shuffle(spark, tmp_path, settings):
    def build_study(non_cohort_ratio):
        # Interleave cohort and non-cohort IDs so that range pruning cannot separate them.
        doses = [("1", f"2023-08-10 0{hour}:00", None, "1") for hour in range(5)]
        stays = [
            100 * stay + offset
            for stay in range(20)
            for offset in range(non_cohort_ratio + 1)
        ]
        folder = write_warehouse(
            tmp_path / str(non_cohort_ratio),
            *(
                mother(f"P{csn}") | make_delivery(csn, f"P{csn}", NOON)
                for csn in range(0, 2000, 100)
            ),
            *(drug_order(csn, csn, "m", doses) for csn in stays),
            *(
                make_flowsheet(
                    csn,
                    csn,
                    [("11", "64", "2023-08-01"), ("8", "80", "2023-08-01")],
                    f"P{csn}",
                )
                for csn in stays
            ),
            make_master_code("medication", "m", parent="4417"),
            make_master_code("generic", "4417", "oxytocin"),
        )
        return Study.open(spark, folder)

    settings({BROADCAST_THRESHOLD_SETTING: -1})
    small, large = build_study(9), build_study(90)
    for job, row_count in (
        (predelivery_doses, 20),
        (medication_flags, 20),
        (anesthesia_administrations, 100),
    ):
        result = job.on(large)
        assert (
            count_shuffled_rows(result)
            <= 1.25 * count_shuffled_rows(job.on(small))
            < 1000
            and len(result.collect()) == row_count
        )
    extract = chart_extract(large)
    assert count_shuffled_rows(extract) == 0 and 40 <= len(extract.collect()) <= 50


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_plain_join(how, spark, settings):
    settings(NO_BROADCAST_SETTINGS)
    keys = [1] * 300 + [None] * 200 + [2] * 100 + list(range(40))
    df = make_df(
        spark, [(key, i % 3) for i, key in enumerate(keys)], "key long, value int"
    ).repartition(3)
    lookup = make_df(
        spark,
        [(1, "a"), (1, "b"), (None, "c"), (5, "d"), (99, "e")],
        "key long, label string",
    )
    salted = salted_join(df, lookup, "key", how)
    assert "_salt" in salted._jdf.queryExecution().sparkPlan().toString()
    assert_same_rows(collect_rows(salted), collect_rows(df.join(lookup, "key", how)))


def test_salted_join_handles_composite_keys_with_nulls(spark, settings):
    settings(NO_BROADCAST_SETTINGS)
    keys = [(1, "a")] * 300 + [(1, None)] * 200 + [(1, "b"), (2, "a"), (None, "a")]
    df = stage(make_df(spark, keys, "number long, letter string"), "rows")
    labels = [(1, "a", "hot"), (1, "a", "twice"), (1, None, "never"), (2, "a", "cold")]
    lookup = stage(
        make_df(spark, labels, "number int, letter string, label string"), "lookup"
    )
    salted = salted_join(df, lookup, ["number", "letter"], "left")
    assert "_salt" in salted._jdf.queryExecution().sparkPlan().toString()
    assert Counter(row.label for row in salted.collect()) == {
        "hot": 300,
        "twice": 300,
        "cold": 1,
        None: 202,
    }


def test_input_is_staged_for_skew_detection_only_if_it_needs_a_shuffle(spark, settings):
    settings({BROADCAST_THRESHOLD_SETTING: -1})
    scanned = stage(spark.range(50), "scanned")
    lookup = spark.range(5)
    assert not needs_shuffle(scanned.join(F.broadcast(lookup), "id"))
    for df, is_staged in ((scanned, False), (scanned.distinct(), True)):
        assert (
            any(
                "unsalted" in file
                for file in salted_join(df, lookup, "id").inputFiles()
            )
            == is_staged
        )


def test_anchor_joins_spread_hot_key_across_partitions(spark, settings):
    settings(
        {
            BROADCAST_THRESHOLD_SETTING: -1,
            "spark.sql.shuffle.partitions": 16,
            COALESCE_PARTITIONS_SETTING: "false",
            MAX_JOIN_ROWS.setting: 1000,
        }
    )
    noon = F.lit(NOON).cast("timestamp_ntz")
    anchor_df = spark.range(2000).select(
        "id", F.col("id").alias("entity"), noon.alias("at")
    )
    anchors = Anchors(stage(anchor_df, "anchors"), key="id", entity="entity")
    entity = (
        F.when(F.col("id") < 20_000, F.col("id") % 2000).otherwise(0).alias("entity")
    )
    events = stage(
        spark.range(30_000).select(
            entity, (noon - F.expr("INTERVAL 1 HOUR")).alias("time")
        ),
        "events",
    )

    window_events = anchors.events_between(events, -2, 0, "hour", time="time", at="at")
    for joined in (
        window_events,
        anchors.earlier_linked(events, "entity", time="time", at="at"),
    ):
        sizes = Counter(collect_rows(joined.select(F.spark_partition_id()))).values()
        assert joined.columns == ["entity", "id", "at", "time"]
        assert sum(sizes) == 30_000 and max(sizes) <= 3 * median(sizes)
    counts = anchors.as_of(events, {"events": total(F.lit(1))}, time="time", at="at")
    assert "_salt" in counts._jdf.queryExecution().sparkPlan().toString()
    assert Counter(row.events for row in counts.collect()) == {10: 1999, 10_010: 1}


def test_salts_are_independent_of_input_row_order(spark, settings):
    settings(NO_BROADCAST_SETTINGS | {COALESCE_PARTITIONS_SETTING: "false"})

    def get_assignments(values):
        df = make_df(
            spark, [(0, value) for value in values], "id long, value int"
        ).coalesce(1)
        joined = salted_join(df, spark.range(1), "id", census=df)
        return Counter(collect_rows(joined.select("value", F.spark_partition_id())))

    values = [i % 50 for i in range(500)]
    assert (
        get_assignments(values) == get_assignments(values[::-1])
        and len({partition for _, partition in get_assignments(values)}) > 4
    )


def test_partitions_stay_balanced_when_one_duplicated_row_is_a_third_of_flowsheet(
    spark, generated, settings
):
    study = Study.open(spark, generated)
    items = study.site.chart.measurements
    flowsheet = study["flowsheet_meas"]
    sample = get_flowsheet_before_delivery(study, items).first()
    row_df = flowsheet.where(
        (F.col("fsd_id") == sample.fsd_id) & (F.col("line_no") == sample.line_no)
    ).limit(1)
    duplicates = row_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(flowsheet.count() // 2)))
    ).drop("copy")
    study = study.with_facts(
        {"flowsheet_meas": stage(flowsheet.union(duplicates), "flowsheet")}
    )
    settings(
        {
            BROADCAST_THRESHOLD_SETTING: -1,
            "spark.sql.shuffle.partitions": 16,
            COALESCE_PARTITIONS_SETTING: "false",
        }
    )

    def compute_skew_ratio():
        sizes = Counter(
            collect_rows(
                get_flowsheet_before_delivery(study, items).select(
                    F.spark_partition_id()
                )
            )
        ).values()
        return max(sizes) / median(sizes)

    assert compute_skew_ratio() <= 3
    settings({MAX_JOIN_ROWS.setting: 10**9})
    assert compute_skew_ratio() > 10


def test_partition_pruning_reads_only_months_around_deliveries(spark, tmp_path):
    readings = [
        ("8", str(60 + month), f"2023-{month:02d}-10 11:00") for month in range(1, 13)
    ]
    chart = make_flowsheet(1, 1, [*readings, ("8", "200", None)], "A")
    baseline = Study.open(
        spark,
        write_warehouse(
            tmp_path / "plain", mother("A"), make_delivery(1, "A", NOON), chart
        ),
    )
    for table in ("patient", "pat_enc", "ob_delivery"):
        baseline[table].write.parquet(f"{tmp_path}/monthly/{table}.parquet")
    monthly = baseline["flowsheet_meas"].withColumn(
        "month", F.date_format(F.col("entry_time").cast("date"), "yyyy-MM")
    )
    monthly.write.parquet(
        f"{tmp_path}/monthly/flowsheet_meas.parquet", partitionBy="month"
    )
    site = Site.from_json('{"partitions": {"flowsheet_meas": {"column": "month"}}}')
    undeclared, declared = (
        Study.open(spark, tmp_path / "monthly", site=site) for site in (None, site)
    )

    count_files_read = partial(
        measured, kind="FileSourceScanExec", metric="numFiles", mentioning="flo_meas_id"
    )
    for job, expected_files in ((hourly_vitals_grid, 1), (admission_vitals, 8)):
        assert (
            count_files_read(job.on(undeclared)),
            count_files_read(job.on(declared)),
        ) == (13, expected_files)
        assert_same_rows(collect_rows(job.on(declared)), collect_rows(job.on(baseline)))
    assert declared["flowsheet_meas"].columns == baseline["flowsheet_meas"].columns


@pytest.mark.parametrize(
    ("pattern", "kind", "kept"),
    [
        ("yyyy", "int", 4),
        ("yyyyMM", "int", 2),
        ("yyyy-MM", "date", 2),
        ("yyyy-MM-dd", "string", 1),
    ],
)
def test_partition_pruning_handles_any_granularity_and_type(pattern, kind, kept, spark):
    days = ["2022-12-31", "2023-01-31", "2023-02-01", "2023-02-28 23:59", "2023-03-01"]
    df = make_df(spark, [(at(day),) for day in days], "time timestamp_ntz")
    df = df.withColumn(
        "part", F.date_format(F.col("time").cast("date"), pattern).cast(kind)
    )
    partitioning = TimePartitioning("time", "part", pattern)
    bounds = Between("time", date(2023, 2, 2), date(2023, 3, 1))
    assert partitioning.prune(df, [bounds]).count() == kept
    assert (
        partitioning.prune(df, [Not(bounds), Between("other", bounds.start)]).count()
        == 5
    )


def test_partition_pattern_must_sort_chronologically():
    with pytest.raises(ValueError, match="do not sort"):
        Site.from_json(
            '{"partitions": {"order_proc": {"column": "month", "pattern": "MM-yyyy"}}}'
        )
