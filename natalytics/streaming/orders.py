"""Streaming jobs for lab orders, lab results and medication administrations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalytics.config import PharmacyCodes
from natalytics.features.labs import is_component
from natalytics.features.medications import is_start_action, with_next_action_time
from natalytics.functions.aggregates import any_flag
from natalytics.functions.clock import steps
from natalytics.functions.columns import named
from natalytics.functions.doses import (
    concentration_factor,
    infused_sixtieths,
    sum_infused_amount,
)
from natalytics.functions.numbers import number
from natalytics.operators.extents import ValueRange, find_covering_ranges, in_ranges
from natalytics.operators.rows import union_all
from natalytics.operators.skew import skew_safe_semi_join
from natalytics.operators.staging import stage
from natalytics.sources.intake import taking_in
from natalytics.streaming.sinks import StreamRun
from natalytics.study import Study, job

# Critical hemoglobin range in g/dL (lower bound inclusive, upper exclusive). Lower values are treated as errors.
_CRITICAL_FROM, _CRITICAL_BELOW = 2, 8

_ORDER_TOTALS_SCHEMA = """
    order_med_id bigint, actions bigint, single_total double, infused_total double,
    last_time timestamp_ntz, running int"""


def _build_hemoglobin_alerts(results: DataFrame, orders: DataFrame) -> DataFrame:
    turnaround = steps("order_inst", "result_date", "minute").alias(
        "turnaround_minutes"
    )
    return results.join(orders, "order_proc_id").select(
        "order_proc_id",
        "line_no",
        "pat_id",
        "csn",
        "hemoglobin",
        "order_inst",
        "result_date",
        turnaround,
    )


@job
def stream_low_hemoglobin(
    study: Study, *, output: str | None = None, every: str | None = None
) -> DataFrame:
    """Emit one alert per critically low hemoglobin result, with the patient and lab turnaround time.

    A result may arrive before or after its order, with unbounded delay. A stream-stream join would keep
    every order in state indefinitely, so both sides are stored as tables instead, and each micro-batch
    joins only the affected order ID ranges.
    """
    run = StreamRun(study.spark, output, every)
    hemoglobin = F.col("hemoglobin")
    streams = {
        "results": (
            study.source.feed("order_results")
            .where(is_component(*study.site.labs.hemoglobin))
            .select(
                "order_proc_id",
                "line_no",
                "result_date",
                number("ord_value").alias("hemoglobin"),
            )
            .where((hemoglobin >= _CRITICAL_FROM) & (hemoglobin < _CRITICAL_BELOW))
        ),
        "orders": study.source.feed("order_proc").select(
            "order_proc_id",
            "pat_id",
            F.col("pat_enc_csn_id").alias("csn"),
            "order_inst",
        ),
    }
    input_tables = {
        side: run.table(side, df.schema, place="order_proc_id")
        for side, df in streams.items()
    }
    alerts_table = run.table(
        "alerts", _build_hemoglobin_alerts(**streams).schema, place="order_proc_id"
    )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        id_ranges = find_covering_ranges(batch_df, "order_proc_id")
        if not id_ranges:
            return
        for side, table in input_tables.items():
            table.add(
                batch_df.where(F.col("side") == side).select(*streams[side].columns),
                tag,
                extents=id_ranges,
            )
        alerts_df = _build_hemoglobin_alerts(
            input_tables["results"].read(extents=id_ranges).distinct(),
            input_tables["orders"].read(extents=id_ranges),
        )
        alerts_table.add(
            alerts_df.join(
                alerts_table.read(extents=id_ranges),
                ["order_proc_id", "line_no"],
                "left_anti",
            ),
            tag,
            extents=id_ranges,
        )

    run.consume(
        union_all(
            *(df.withColumn("side", F.lit(side)) for side, df in streams.items())
        ),
        process_batch,
    )
    return alerts_table.read()


def _aggregate_order_totals(
    actions_df: DataFrame, codes: PharmacyCodes, census: DataFrame
) -> DataFrame:
    is_start = is_start_action(codes)
    rate = F.col("infusion_rate")
    factor = concentration_factor("conc_name_c", codes.concentrations)
    infused = infused_sixtieths(rate, "taken_time", "next_time", factor)
    aggregates = {
        "actions": F.count("*"),
        "single_total": F.zeroifnull(
            F.sum(F.when(is_start & rate.isNull(), F.col("sig")))
        ).cast("double"),
        "infused_total": F.zeroifnull(sum_infused_amount(F.when(is_start, infused))),
        "last_time": F.max("taken_time"),
        "running": any_flag(F.col("next_time").isNull() & is_start & (rate > 0)),
    }
    return (
        with_next_action_time(actions_df, census)
        .groupBy("order_med_id")
        .agg(*named(aggregates))
    )


@job
def stream_infusion_totals(
    study: Study, *, output: str | None = None, every: str | None = None
) -> DataFrame:
    """Track the total amount administered per medication order and whether its infusion is still running.

    A late-arriving action splits an existing interval, so the actions are also stored and each micro-batch
    recomputes the affected orders. An action may also arrive before its order, so at startup and before
    each micro-batch the job detects new or changed orders and recomputes their totals.
    """
    run = StreamRun(study.spark, output, every)
    stream_df = (
        study.source.feed("mar_admin_info")
        .dropna(subset="taken_time")
        .drop("dose_unit_c", "load_time")
    )
    order_files_table = run.table("order_files")
    actions_table = run.table("actions", stream_df.schema, place="order_med_id")
    totals_table = run.table("totals", _ORDER_TOTALS_SCHEMA, key=["order_med_id"])

    def recompute_totals(
        orders: DataFrame, id_ranges: list[ValueRange] | None
    ) -> DataFrame:
        history_df = actions_table.read(extents=id_ranges)
        matched_df = history_df.join(
            orders.select("order_med_id", "conc_name_c"), "order_med_id"
        )
        return _aggregate_order_totals(
            matched_df, study.site.pharmacy, census=history_df
        )

    def sync_orders() -> DataFrame:
        with taking_in(study.source, "order_med", order_files_table) as orders:
            if actions_table.exists and orders.rewritten:
                totals_table.replace(recompute_totals(orders.all_rows, None))
            elif actions_table.exists and orders.new_rows is not None:
                totals_table.add(
                    recompute_totals(
                        orders.new_rows,
                        find_covering_ranges(orders.new_rows, "order_med_id"),
                    )
                )
        return orders.all_rows

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        orders_df = sync_orders()
        if id_ranges := find_covering_ranges(batch_df, "order_med_id"):
            actions_table.add(batch_df.distinct(), tag, extents=id_ranges)
            affected_df = skew_safe_semi_join(
                orders_df.where(in_ranges("order_med_id", id_ranges)),
                batch_df.select("order_med_id"),
            )
            totals_table.add(
                recompute_totals(
                    stage(
                        affected_df.select("order_med_id", "conc_name_c"),
                        "touched-orders",
                    ),
                    id_ranges,
                ),
                tag,
            )

    sync_orders()
    run.consume(stream_df, process_batch)
    return totals_table.read()
