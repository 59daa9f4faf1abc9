"""Generate a random adversarial warehouse that satisfies only the source tables' guaranteed constraints.

All data, including the malformed strings, is synthetic. Values are drawn from small pools so that
ties, boundary values and duplicates are common. Keys are skewed: one patient, one encounter and one
drug order each account for about a third of the rows that can reference them.
"""

from __future__ import annotations

import random
from datetime import timedelta
from decimal import Decimal

from natalytics import Site
from tests.warehouses import at, make_master_code, rules

_SITE = Site()

# Study period boundaries, month ends, and the end of daylight saving time in Chicago.
_BASE_DATES = [
    at(day)
    for day in (
        "2023-07-06",
        "2023-08-31",
        "2023-10-31",
        "2023-11-05",
        "2023-12-01",
        "2024-01-31",
    )
]
_MINUTE_OFFSETS = [
    0,
    0,
    0,
    1,
    14,
    15,
    16,
    30,
    59,
    60,
    61,
    120,
    180,
    239,
    240,
    241,
    720,
    1439,
    1440,
    1441,
    1500,
    2880,
    2940,
]
_DAY_OFFSETS = [1, 29, 31, 42, 43, 61, 62, 174, 275, 305, 306, 900]
_MALFORMED_VALUES = (
    "| |refused|98,6|1e2| 72|72 |72\n|７２|+5|-0.5|.5|5.|1234567890|>200".split("|")
)
_BLOOD_PRESSURE_VALUES = (
    "120/80|170/80|160/109|150/110|165 / 111|85/50|90/palp|120|122/78/93|/|39/20".split(
        "|"
    )
)
_BLOOD_TYPE_VALUES = [
    "A",
    "AB",
    "B POS",
    "ON",
    "OP",
    "O NEG GEL",
    "NEG",
    "POS",
    "Pos",
    " A",
    "Positive",
    "Negative",
]
_LIST_FIELDS = (
    "induction",
    "augmentation",
    "placenta_removal",
    "presentation",
    "episiotomy",
    "laceration",
    "anesthesia",
)
_ICD_CODES = {
    "d1": ["O72.1"],
    "d2": ["O72.0", "D25.9", None],
    "d3": [" o72.1 "],
    "d4": ["I10", "I10"],
    "d5": [],
    "d6": None,
    "d7": ["O44", ""],
    "d8": ["é10", "O40.1"],
    "d9": [None],
}
_GENERIC_DRUG_NAMES = {
    "1": "oxytocin",
    "2": "Oxytocin",
    "3": "insulin x",
    "4": None,
    "957": "oxytocin-like",
    "1182": "m",
}
_GENERIC_DRUG_NAMES |= {
    "1185": "h",
    "2263": "t",
    "3015": "penicillin",
    "4417": "rocuronium",
}


def _build_master_codes():
    names = {
        "1": "General",
        "2": "Epidural; early",
        "3": "Frank Breech & é",
        "4": None,
        "5": "",
    }
    methods = {
        "1": "Repeat C-section",
        "2": "Vaginal, Spontaneous",
        "3": "C-SECTION, Vacuum",
        "4": None,
    }
    categories = (*_LIST_FIELDS, "edu_level", "smoking", "yes_no", "marital_status")
    entries = [
        make_master_code(category, code, name)
        for category in categories
        for code, name in names.items()
    ]
    entries += [
        make_master_code("delivery_type", code, name) for code, name in methods.items()
    ]
    entries += [
        make_master_code("payor", code, parent=payor_type)
        for code, payor_type in {"1": "1", "2": "3", "3": "4", "4": "77"}.items()
    ]
    entries += [
        make_master_code("dx", code, mapped=icd_codes)
        for code, icd_codes in _ICD_CODES.items()
    ]
    entries += [
        make_master_code("or_proc", "1", mapped=["59514", "59620"]),
        make_master_code("or_proc", "2", mapped=[None, "1"]),
    ]
    entries += [
        make_master_code("generic", code, name)
        for code, name in _GENERIC_DRUG_NAMES.items()
    ]
    groupers = {
        "4": ["4080000030", None, "4080100032"],
        "3015": ["4080000016"],
        "3": [None],
    }
    entries += [
        make_master_code(
            "medication", f"m{code}", f"drug {code}", code, groupers.get(code)
        )
        for code in (*_GENERIC_DRUG_NAMES, "0")
    ]
    entries += [
        make_master_code("medication", "126576", None, "4"),
        make_master_code("medication", "m", "no generic"),
    ]
    return [row for entry in entries for row in entry["master_code"]]


def _build_rules():
    return rules(
        ("diagnosis", "prior_hemorrhage", "prefix", "O72."),
        ("diagnosis", "prior_hemorrhage", "prefix", "O72."),
        ("diagnosis", "prior_atonic_hemorrhage", "exact", "O72.1"),
        ("diagnosis", "leiomyomas", "prefix", "D25"),
        ("diagnosis", "leiomyomas", "exact", "D25"),
        ("diagnosis", "chronic_hypertension", "exact", "I10"),
        ("diagnosis", "placenta_previa", "prefix", "O44"),
        ("diagnosis", "polyhydramnios", "prefix", "O4"),
        ("diagnosis", "asthma", "prefix", "%"),
        ("diagnosis", "gbs", "suffix", "I10"),
        ("diagnosis", "a factor. of `one` site", "exact", ""),
        ("phenotype", "anything", "prefix", " "),
        ("phenotype", "Atony", "exact", "o72.1 "),
        ("phenotype", "accent", "prefix", "É"),
        ("lab", "hemoglobin", "exact", "93"),
        ("lab", "hemoglobin", "prefix", "106"),
        ("lab", "hemoglobin", "exact", "10624"),
        ("lab", "hematocrit", "exact", "10629"),
        ("lab", "glucose", "prefix", "4"),
        ("lab", "local analyte", "exact", "244"),
    )["code_rule"]


class _RandomDataGenerator(random.Random):
    def pick(self, *values):
        return self.choice(values)

    def key(self, values):
        """Draw a skewed key: the first value with probability 1/3, otherwise a uniform choice."""
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def some(self, *values):
        return [self.choice(values) for _ in range(self.randrange(4))]

    def near(self, base_time):
        offset = (
            timedelta(minutes=self.choice(_MINUTE_OFFSETS))
            if self.random() < 0.85
            else timedelta(self.choice(_DAY_OFFSETS))
        )
        jitters = [*[timedelta(0)] * 8, timedelta.resolution, timedelta(seconds=-1)]
        return base_time + self.pick(1, -1) * offset + self.choice(jitters)

    def holes(self, **columns):
        """Return the columns with some values randomly replaced by nulls."""
        return {
            name: None if self.random() < 0.06 else value
            for name, value in columns.items()
        }

    def loaded(self, rows):
        """Add load times, inject duplicates and return the rows in random order."""
        rows = [row | {"load_time": self.near(at("2023-11-01"))} for row in rows]
        rows += self.choices(rows, k=len(rows) // 6) + [rows[0]] * 40
        return self.sample(rows, len(rows))


def _generate_registries(rng, patient_ids, stays):
    def generate_surgeries(day):
        return [
            rng.holes(
                log_id=rng.choice("abcd"),
                procedure_date=rng.near(day),
                or_proc_id=rng.choice("1129"),
            )
            for _ in range(3)
        ]

    birth_dates = [
        at(day)
        for day in (
            "1992-02-29",
            "1990-08-31",
            "1990-08-31 00:01",
            "1901-01-01",
            "2026-01-01",
        )
    ]
    patient = [
        {"pat_id": pat_id}
        | rng.holes(
            pat_mrn_id=f"mrn {pat_id}",
            birth_date=rng.key(birth_dates),
            marital_status_c=rng.pick("1", "4", "9"),
            ethnic_group_c=rng.pick(1, 2, 3),
            patient_race_c=rng.some(1, 2, 4, 9, 6, None),
        )
        for pat_id in patient_ids
    ]
    pat_enc = [
        {"pat_enc_csn_id": csn}
        | rng.holes(
            pat_id=pat_id,
            contact_date=day,
            episode_id=rng.randrange(6),
            hosp_admsn_time=rng.near(day),
            hosp_disch_time=rng.near(day),
            adt_pat_class_c=rng.pick("101", "104", "102"),
            adt_patient_stat_c=rng.pick(1, 1, 1, 6),
            payor_id=str(rng.randrange(6)),
            dx_ids=rng.some(*_ICD_CODES, "unknown", None),
            or_logs=rng.some(*generate_surgeries(day), None),
        )
        for csn, pat_id, day in stays[:-1]
    ]
    ob_delivery = []
    for record_id, (csn, _, day) in enumerate(
        [stays[0], *stays, *rng.choices(stays, k=12)]
    ):
        baby = rng.holes(birth_date=rng.near(day), ped_gest_age=rng.pick("9", "39 2/7"))
        patient.append({"pat_id": f"baby {record_id}"} | baby)
        fields = rng.holes(
            delivery_date_csn=csn,
            ob_del_preg_epi_id=rng.randrange(6),
            ob_delivery_baby_id=rng.pick(f"baby {record_id}", "unknown"),
            ob_del_epis_type_c=rng.pick(*[10] * 9, 2),
            ob_delivery_date=rng.pick(day, day, rng.near(day)),
            ob_del_birth_dttm=rng.pick(day, day, rng.near(day), None),
            ob_hx_gest_age=rng.pick(280, 274, 259, 258, 39, 309, -10),
            ob_hx_outcome_c=rng.pick(2, 3),
            ob_del_deliv_meth_c=str(rng.randrange(1, 6)),
            ob_del_blood_loss=Decimal(
                rng.pick("-5", "300", "500", "999.99", "1000", "1500")
            ),
            ob_del_1st_stage_hr=rng.randrange(3),
            **{
                f"{name}_c": rng.some("1", "2", "3", "4", "5", "9", None)
                for name in _LIST_FIELDS
            },
        )
        ob_delivery.append({"summary_block_id": record_id} | fields)
    # Ensure the hot-key encounter is always in the delivery cohort.
    csn, pat_id, day = stays[0]
    pat_enc[0] |= {"pat_id": pat_id}
    ob_delivery[0].update(
        delivery_date_csn=csn,
        ob_del_epis_type_c=10,
        ob_delivery_date=day,
        ob_del_birth_dttm=day,
    )
    return {"patient": patient, "pat_enc": pat_enc, "ob_delivery": ob_delivery}


def _generate_histories(rng, stays):
    pat_history, problem_list = [], []
    for record_id in range(120):
        csn, pat_id, day = rng.key(stays)
        social_cols = ("edu_level_c", "smoking_tob_use_c", "ill_drug_user_c")
        social = rng.holes(**{name: str(rng.randrange(6)) for name in social_cols})
        ob = rng.holes(
            **{
                name: rng.randrange(4)
                for name in ("ob_gravidity", "ob_parity", "ob_premature")
            }
        )
        contact = rng.holes(
            pat_id=pat_id,
            contact_date=rng.near(day),
            hx_link_enc_csn_id=csn,
            social=social,
            ob=ob,
        )
        pat_history.append({"hx_csn_id": record_id} | contact)
        problem = rng.holes(
            pat_id=pat_id,
            dx_id=rng.pick(*_ICD_CODES, "unknown"),
            date_of_entry=rng.near(day),
        )
        problem_list.append({"problem_list_id": record_id} | problem)
    return {"pat_history": pat_history, "problem_list": problem_list}


def _generate_flowsheet(rng, stays):
    chart = _SITE.chart
    questions = list(_SITE.checklist.questions.values())
    answers = ["Yes", "Yes", "No", "yes", "Placenta accreta;Placenta percreta"]
    rows = []
    for i in range(2500):
        csn, pat_id, day = rng.key(stays)
        question = rng.choice(questions)
        measure_id, values = rng.pick(
            *[(chart.pressure, _BLOOD_PRESSURE_VALUES)] * 2,
            (chart.pressure, _BLOOD_PRESSURE_VALUES[1:5]),
            *[
                (
                    rng.choice(chart.measurements),
                    "19 20 94.5 95 98.6 120 120.4 250.4 2400".split(),
                )
            ]
            * 4,
            (
                rng.choice(list(chart.volumes.values())),
                ["0", "0.4", "-50", "250", "499.5", "1600"],
            ),
            (
                rng.choice([*chart.observations.values(), "880002"]),
                ["2+", "note\n" * 500, "\U0001f476", "￮"],
            ),
            (question.item, [*answers, *question.answers]),
        )
        value = rng.choice(_MALFORMED_VALUES if rng.random() < 0.12 else values)
        fields = rng.holes(
            pat_id=pat_id,
            pat_enc_csn_id=csn,
            flo_meas_id=measure_id,
            meas_value=value,
            entry_time=rng.near(day),
        )
        rows.append({"fsd_id": i % 50, "line_no": i // 50} | fields)
    return {"flowsheet_meas": rng.loaded(rows)}


def _generate_lab_orders(rng, stays):
    order_proc, results = [], []
    for order_id in range(300):
        csn, pat_id, day = rng.key(stays)
        blood_scans = [
            rng.holes(
                blood_unit_num=f"unit {rng.randrange(40)}",
                blood_start_instant=rng.near(day),
            )
            for _ in range(3)
        ]
        fields = rng.holes(
            pat_id=pat_id,
            pat_enc_csn_id=csn,
            parent_order_id=rng.pick(
                *[order_id - 1] * 12, order_id, 0, rng.randrange(330)
            ),
            proc_id=rng.key([*_SITE.blood_bank.products.values(), "1"]),
            order_inst=rng.near(day),
            order_status_c=rng.pick("2", "2", "5", "4"),
            future_or_stand=rng.pick(*[None] * 6, "F"),
            blood_admin=rng.some(*blood_scans, None),
        )
        order_proc.append({"order_proc_id": order_id} | fields)
        for line_no in range(rng.randrange(8)):
            component_id, values = rng.pick(
                *[
                    (
                        rng.choice("93 10624 10629 244 4478 4573 77".split()),
                        "1.9 2 7.9 8 9.8 10.2 25".split(),
                    )
                ]
                * 2,
                (
                    rng.pick("13385", "13385", "1810065", "13413", "2519"),
                    _BLOOD_TYPE_VALUES,
                ),
            )
            value = rng.choice(_MALFORMED_VALUES if rng.random() < 0.12 else values)
            result = rng.holes(
                component_id=component_id, ord_value=value, result_date=rng.near(day)
            )
            results.append({"order_proc_id": order_id, "line_no": line_no} | result)
    return {"order_proc": order_proc[:-5], "order_results": rng.loaded(results)}


def _generate_drug_orders(rng, stays):
    orders = [(order_id, *rng.key(stays)) for order_id in range(160)]
    medications = [
        "m1",
        "126576",
        "126576",
        "m",
        "m0",
        "unknown",
        *(f"m{code}" for code in _GENERIC_DRUG_NAMES),
    ]
    order_med = [
        {"order_med_id": order_id}
        | rng.holes(
            pat_enc_csn_id=csn,
            medication_id=rng.key(medications),
            order_inst=rng.near(day),
            order_end_time=rng.near(day),
            conc_name_c=rng.pick("37", "81", "83", "83", "12"),
        )
        for order_id, csn, _, day in orders[:-3]
    ]
    mar_actions = []
    for line_no in range(800):
        order_id, _, _, day = rng.key(orders)
        fields = rng.holes(
            mar_action_c=rng.pick("1", "6", "9", "145", "8"),
            taken_time=rng.near(day),
            infusion_rate=rng.pick(
                None, None, Decimal(0), Decimal("0.3333"), Decimal(2), Decimal(-1)
            ),
            sig=Decimal(rng.pick("0.2", "2", "5")),
        )
        mar_actions.append({"order_med_id": order_id, "line_no": line_no} | fields)
    order_med[0] |= {"medication_id": "m1", "pat_enc_csn_id": orders[0][1]}
    return {"order_med": order_med, "mar_admin_info": rng.loaded(mar_actions)}


def _generate_events(rng):
    values = (1.5, 2.0, 7.25, float("nan"), float("inf"), float("-inf"))
    event_types = ("purchase", "view", "click", "error", "View")
    rows = [
        {"event_id": rng.randrange(9)}
        | rng.holes(
            ts=rng.near(at("2024-01-10")),
            user_id=rng.key(range(25)),
            event_type=rng.choice(event_types),
            value=rng.choice(values),
        )
        for _ in range(600)
    ]
    return {"events": rows + rows[:30]}


def _generate_retail_tables(rng):
    brands, quantities = ("Brand#1", "Brand#2", "Brand#3", "Brand#12"), (
        1.0,
        2.0,
        -3.5,
        float("nan"),
        float("inf"),
    )
    part = [
        {"p_partkey": key}
        | rng.holes(
            p_name=rng.pick("red bolt", "Red nut", "tan red", "blue"),
            p_brand=rng.choice(brands),
            p_type=rng.pick("PROMO", "promo", "SMALL"),
        )
        for key in range(14)
    ]
    orders = [
        {"o_orderkey": key}
        | rng.holes(
            o_custkey=rng.key(range(30)), o_orderdate=rng.near(rng.choice(_BASE_DATES))
        )
        for key in range(90)
    ]
    line_items = [
        {"l_orderkey": rng.key(range(95))}
        | rng.holes(
            l_partkey=rng.key(range(16)),
            l_quantity=rng.choice(quantities),
            l_returnflag=rng.pick("R", "r", "N"),
            l_shipdate=rng.near(rng.choice(_BASE_DATES)),
        )
        for _ in range(400)
    ]
    return {"part": part, "orders": orders, "lineitem": line_items + line_items[:40]}


def generate_adversarial_tables(seed):
    """Generate rows for every source table, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    patient_ids = ["placeholder", "", "P 1", "p 1", *(f"P{i}" for i in range(16))]
    stays = [
        (
            csn,
            rng.key([*patient_ids, "unknown"]) if csn else patient_ids[0],
            rng.choice(_BASE_DATES),
        )
        for csn in (0, -1, *range(1, 59))
    ]
    return {
        "master_code": _build_master_codes(),
        "code_rule": _build_rules(),
        **_generate_registries(rng, patient_ids, stays),
        **_generate_histories(rng, stays),
        **_generate_flowsheet(rng, stays),
        **_generate_lab_orders(rng, stays),
        **_generate_drug_orders(rng, stays),
        **_generate_events(rng),
        **_generate_retail_tables(rng),
    }
