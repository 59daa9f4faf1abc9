"""Declared schemas of the source tables. Timestamps are wall-clock times without a time zone."""

from __future__ import annotations

from functools import cache

from pyspark.sql.types import StructType

# In flowsheet_meas, order_results and mar_admin_info, rows that match on the first two columns
# are exact duplicates. The other hospital tables have unique keys.
HOSPITAL_SCHEMAS = {
    "patient": """
        pat_id string, pat_mrn_id string, birth_date timestamp_ntz, ped_gest_age string,
        marital_status_c string, ethnic_group_c int, patient_race_c array<int>""",
    "pat_enc": """
        pat_enc_csn_id bigint, pat_id string, contact_date timestamp_ntz, episode_id bigint,
        hosp_admsn_time timestamp_ntz, hosp_disch_time timestamp_ntz, adt_pat_class_c string,
        adt_patient_stat_c int, payor_id string, dx_ids array<string>,
        or_logs array<struct<log_id: string, procedure_date: timestamp_ntz, or_proc_id: string>>""",
    "ob_delivery": """
        summary_block_id bigint, delivery_date_csn bigint, ob_del_preg_epi_id bigint,
        ob_delivery_baby_id string, ob_del_epis_type_c int, ob_delivery_date timestamp_ntz,
        ob_del_birth_dttm timestamp_ntz, ob_hx_gest_age int, ob_hx_outcome_c int,
        ob_del_deliv_meth_c string, ob_del_blood_loss decimal(18,2), ob_del_1st_stage_hr int,
        ob_del_1st_stage_m int, ob_del_2nd_stage_hr int, ob_del_2nd_stage_m int, ob_del_3rd_stage_m int,
        induction_c array<string>, augmentation_c array<string>, placenta_removal_c array<string>,
        presentation_c array<string>, episiotomy_c array<string>, laceration_c array<string>,
        anesthesia_c array<string>""",
    "pat_history": """
        hx_csn_id bigint, pat_id string, contact_date timestamp_ntz, hx_link_enc_csn_id bigint,
        social struct<edu_level_c: string, smoking_tob_use_c: string, ill_drug_user_c: string>,
        ob struct<ob_gravidity: int, ob_parity: int, ob_premature: int>""",
    "problem_list": "problem_list_id bigint, pat_id string, dx_id string, date_of_entry timestamp_ntz",
    "flowsheet_meas": """
        fsd_id bigint, line_no int, pat_id string, pat_enc_csn_id bigint, flo_meas_id string,
        meas_value string, entry_time timestamp_ntz, load_time timestamp_ntz""",
    "order_proc": """
        order_proc_id bigint, pat_id string, pat_enc_csn_id bigint, parent_order_id bigint, proc_id string,
        order_inst timestamp_ntz, order_status_c string, future_or_stand string,
        blood_admin array<struct<blood_unit_num: string, blood_start_instant: timestamp_ntz>>""",
    "order_results": """
        order_proc_id bigint, line_no int, component_id string, ord_value string,
        result_date timestamp_ntz, load_time timestamp_ntz""",
    "order_med": """
        order_med_id bigint, pat_enc_csn_id bigint, medication_id string, order_inst timestamp_ntz,
        order_end_time timestamp_ntz, conc_name_c string""",
    "mar_admin_info": """
        order_med_id bigint, line_no int, mar_action_c string, taken_time timestamp_ntz,
        infusion_rate decimal(18,4), sig decimal(18,4), dose_unit_c string, load_time timestamp_ntz""",
    "master_code": "category string, code string, code_name string, parent_code string, mapped_codes array<string>",
    "code_rule": "rule_id bigint, rule_set string, feature string, match_kind string, match_text string",
}

# Generic event log and retail order tables, which work with the same operators.
SCHEMAS = HOSPITAL_SCHEMAS | {
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double",
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp_ntz",
    "lineitem": """
        l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_quantity double, l_extendedprice double,
        l_discount double, l_returnflag string, l_linestatus string, l_shipdate timestamp_ntz""",
    "part": "p_partkey bigint, p_name string, p_brand string, p_type string, p_size int",
}


@cache
def declared_types(table: str) -> dict[str, str]:
    """Return a mapping of the table's declared column names to their types, in schema order."""
    return {
        column.name: column.dataType.simpleString()
        for column in StructType.fromDDL(SCHEMAS[table])
    }
