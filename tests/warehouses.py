"""Helpers for building small test warehouses. All patients, codes and values are synthetic."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from natalytics.sources.schemas import SCHEMAS

DEFAULT_LOAD_TIME = datetime(2024, 3, 1)


def at(text):
    """The wall-clock time written as ``2023-08-10 12:00``."""
    return datetime.fromisoformat(text)


def make_df(spark, rows, schema):
    """Create a DataFrame from row tuples and a DDL schema string."""
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row, strict=True)) for row in rows],
        to_arrow_schema(struct),
    )
    return spark.createDataFrame(table, struct)


def append_table_file(warehouse_dir, table, rows):
    """Append rows to the table as a new Parquet file and return the file's path. Omitted columns are null."""
    table_dir = Path(warehouse_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    assert all(
        row.keys() <= set(schema.names) for row in rows
    ), f"unknown column in {table}"
    file_path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, schema), file_path)
    return file_path


def write_warehouse(warehouse_dir, *datasets, **tables):
    """Write all source tables from mappings of table name to rows. Unspecified tables are written empty."""
    for table in SCHEMAS:
        append_table_file(
            warehouse_dir,
            table,
            [row for dataset in (*datasets, tables) for row in dataset.get(table, [])],
        )
    return str(warehouse_dir)


def mother(pat_id, date_of_birth="1990-05-05", **columns):
    """Build a patient record."""
    return {"patient": [{"pat_id": pat_id, "birth_date": at(date_of_birth), **columns}]}


def make_birth_record(csn, time, record=None, loss=None, **columns):
    """Build a birth record at ``time``, using its date as the delivery date."""
    row = {
        "summary_block_id": record or csn * 10,
        "delivery_date_csn": csn,
        "ob_del_epis_type_c": 10,
        "ob_delivery_date": at(time[:10]),
        "ob_del_birth_dttm": at(time),
        "ob_del_blood_loss": None if loss is None else Decimal(loss),
    }
    return {"ob_delivery": [row | columns]}


def make_delivery(csn, pat_id, time, encounter_overrides=None, **record):
    """Build an encounter with one birth record at ``time`` and admission at the start of that day."""
    day = at(time[:10])
    encounter = {
        "pat_enc_csn_id": csn,
        "pat_id": pat_id,
        "contact_date": day,
        "hosp_admsn_time": day,
    }
    return {"pat_enc": [encounter | (encounter_overrides or {})]} | make_birth_record(
        csn, time, **record
    )


def make_flowsheet(fsd_id, csn, entries, pat_id=None, loaded=DEFAULT_LOAD_TIME):
    """Build flowsheet rows from (item, value, time) entries."""
    rows = [
        {
            "line_no": line_no,
            "flo_meas_id": item,
            "meas_value": value,
            "entry_time": time and at(time),
        }
        for line_no, (item, value, time) in enumerate(entries, 1)
    ]
    common_fields = {
        "fsd_id": fsd_id,
        "pat_id": pat_id,
        "pat_enc_csn_id": csn,
        "load_time": loaded,
    }
    return {"flowsheet_meas": [row | common_fields for row in rows]}


def make_lab_order(order_id, pat_id, time, results):
    """Build a lab order with (component, value) results, ordered and reported at ``time``."""
    common_fields = {
        "order_proc_id": order_id,
        "result_date": at(time),
        "load_time": DEFAULT_LOAD_TIME,
    }
    return {
        "order_proc": [
            {"order_proc_id": order_id, "pat_id": pat_id, "order_inst": at(time)}
        ],
        "order_results": [
            {"line_no": line_no, "component_id": component, "ord_value": value}
            | common_fields
            for line_no, (component, value) in enumerate(results, 1)
        ],
    }


def drug_order(order_id, csn, medication, actions, **columns):
    """Build a medication order with (action, time, rate, dose) administration records."""
    rows = [
        {
            "order_med_id": order_id,
            "line_no": line_no,
            "mar_action_c": action,
            "taken_time": at(time),
            "infusion_rate": None if rate is None else Decimal(rate),
            "sig": None if dose is None else Decimal(dose),
            "load_time": DEFAULT_LOAD_TIME,
        }
        for line_no, (action, time, rate, dose) in enumerate(actions, 1)
    ]
    return {
        "order_med": [
            {
                "order_med_id": order_id,
                "pat_enc_csn_id": csn,
                "medication_id": medication,
                **columns,
            }
        ],
        "mar_admin_info": rows,
    }


def make_master_code(category, code, name=None, parent=None, mapped=None):
    """Build a row for the ``master_code`` lookup table."""
    row = {
        "category": category,
        "code": code,
        "code_name": name,
        "parent_code": parent,
        "mapped_codes": mapped,
    }
    return {"master_code": [row]}


def rules(*rule_specs):
    """Build ``code_rule`` rows from (rule set, feature, match kind, match text) tuples."""
    columns = ("rule_set", "feature", "match_kind", "match_text")
    return {
        "code_rule": [
            {"rule_id": rule_id, **dict(zip(columns, spec))}
            for rule_id, spec in enumerate(rule_specs, 1)
        ]
    }
