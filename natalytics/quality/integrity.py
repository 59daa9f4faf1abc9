"""Checks for broken foreign keys and unparseable values, which silently drop rows from the study."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalytics.features.flowsheet import is_flowsheet_item
from natalytics.functions.columns import named, ratio
from natalytics.functions.numbers import is_number, is_number_pair, number
from natalytics.operators.codes import match_rules
from natalytics.operators.quantiles import describe_exact
from natalytics.operators.rows import build_label_grid, union_all
from natalytics.operators.skew import join_summary
from natalytics.operators.staging import stage
from natalytics.study import Study, job


class _ReferenceTarget(NamedTuple):
    """The target of a foreign key: a table keyed by its first column, or one category of the code dictionary."""

    table: str
    category: str | None = None


_FOREIGN_KEYS = {
    _ReferenceTarget("patient"): (
        "pat_enc.pat_id",
        "ob_delivery.ob_delivery_baby_id",
        "pat_history.pat_id",
        "problem_list.pat_id",
        "order_proc.pat_id",
    ),
    _ReferenceTarget("pat_enc"): (
        "ob_delivery.delivery_date_csn",
        "pat_history.hx_link_enc_csn_id",
        "flowsheet_meas.pat_enc_csn_id",
        "order_proc.pat_enc_csn_id",
        "order_med.pat_enc_csn_id",
    ),
    _ReferenceTarget("order_proc"): ("order_results.order_proc_id",),
    _ReferenceTarget("order_med"): ("mar_admin_info.order_med_id",),
    _ReferenceTarget("master_code", "dx"): ("problem_list.dx_id",),
    _ReferenceTarget("master_code", "medication"): ("order_med.medication_id",),
}

_QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def _check_foreign_key_values(
    study: Study, target: _ReferenceTarget, foreign_keys: tuple[str, ...]
) -> DataFrame:
    """Return one row per distinct foreign key value, with its row count (``uses``) and whether the target has it."""
    # Spark underestimates the size of a projected key column and would otherwise broadcast millions of keys.
    keys = (
        study.dictionary(target.category).select("code")
        if target.category
        else study[target.table].hint("merge")
    )
    value_dfs = (
        study[table].select(
            F.lit(f"{table}.{column}").alias("link"), F.col(column).alias("value")
        )
        for table, column in (foreign_key.split(".") for foreign_key in foreign_keys)
    )
    return (
        union_all(*value_dfs)
        .groupBy("link", "value")
        .agg(F.count("*").alias("uses"))
        .join(keys.select(keys[0].alias("key")), F.col("value") == F.col("key"), "left")
        .select(
            "link",
            "uses",
            F.col("value").isNull().alias("is_null"),
            F.col("key").isNotNull().alias("found"),
        )
    )


@job
def source_reference_audit(study: Study) -> DataFrame:
    """Count null and orphaned values for each of the 14 foreign keys in the source tables."""
    foreign_key_grid = build_label_grid(
        study.spark, link=[fk for fks in _FOREIGN_KEYS.values() for fk in fks]
    )
    is_orphan = ~F.col("is_null") & ~F.col("found")
    conditions = {
        "row_count": F.lit(True),
        "null_rows": F.col("is_null"),
        "orphan_rows": is_orphan,
    }
    row_counts = {
        name: F.zeroifnull(F.sum(F.when(condition, F.col("uses"))))
        for name, condition in conditions.items()
    }
    return (
        union_all(
            foreign_key_grid,
            *(
                _check_foreign_key_values(study, target, fks)
                for target, fks in _FOREIGN_KEYS.items()
            ),
        )
        .groupBy("link")
        .agg(*named(row_counts), F.count_if(is_orphan).alias("orphan_values"))
    )


def _union_measurement_values(
    flowsheet: DataFrame, lab_results: DataFrame
) -> DataFrame:
    """Union flowsheet rows and lab results under a common schema, dropping rows with a null code or value."""

    def to_common_schema(
        df: DataFrame, table: str, id_col: str, code_col: str, value_col: str
    ) -> DataFrame:
        columns = {
            "source_table": F.lit(table),
            "row_id": id_col,
            "code": code_col,
            "raw_value": value_col,
        }
        return df.select("line_no", *named(columns))

    return union_all(
        to_common_schema(
            flowsheet, "flowsheet_meas", "fsd_id", "flo_meas_id", "meas_value"
        ),
        to_common_schema(
            lab_results, "order_results", "order_proc_id", "component_id", "ord_value"
        ),
    ).where(F.col("code").isNotNull() & F.col("raw_value").isNotNull())


@job
def unreadable_value_report(study: Study) -> DataFrame:
    """List the unparseable values of numeric flowsheet items and lab analytes, with their frequency."""
    items = study.site.chart
    flowsheet = study["flowsheet_meas"].where(
        is_flowsheet_item(*items.measurements, *items.volumes.values())
    )
    keys = ["source_table", "code"]
    raw_values = _union_measurement_values(flowsheet, study["order_results"]).distinct()
    raw_values = stage(
        raw_values.groupBy(*keys, "raw_value").agg(F.count("*").alias("occurrences")),
        "texts",
    )

    is_flowsheet = F.col("source_table") == "flowsheet_meas"
    totals = raw_values.groupBy(*keys).agg(F.sum("occurrences").alias("checked"))
    analytes = (
        match_rules(totals.where(~is_flowsheet), "code", study.rules("lab"))
        .select(*totals.columns)
        .distinct()
    )
    is_pressure = is_flowsheet & (F.col("code") == items.pressure)
    unparseable = raw_values.where(
        ~F.when(is_pressure, is_number_pair("raw_value")).otherwise(
            is_number("raw_value")
        )
    )
    return join_summary(
        unparseable, totals.where(is_flowsheet).unionByName(analytes), keys, "inner"
    ).select(
        *keys,
        "raw_value",
        "occurrences",
        ratio("occurrences", "checked").alias("share"),
    )


@job
def approx_measure_quantiles(study: Study) -> DataFrame:
    """Profile the distribution of each numeric item and lab test, to help set limits and detect mixed units.

    Approximate quantiles would suffice, but the results are exact: charted values have such low cardinality
    that counting each distinct value is several times cheaper than adding every row to a sketch.
    """
    raw_values = _union_measurement_values(
        study["flowsheet_meas"], study["order_results"]
    )
    parsed_values = raw_values.withColumn("number", number("raw_value").cast("double"))
    metrics = {
        "value_count": "present",
        "min_number": "min_value",
        "max_number": "max_value",
    }
    return (
        describe_exact(parsed_values, ["source_table", "code"], "number", _QUANTILES)
        .where(F.col("present") > 0)
        .select("source_table", "code", *named(metrics), *_QUANTILES)
    )
