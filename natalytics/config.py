"""Study and site configuration: the study period and each hospital's local codes.

Jobs do not hardcode local codes. A site overrides the defaults below with `Site.from_json`
or `dataclasses.replace`; the large diagnosis and lab code sets are stored in the ``code_rule`` table.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field, fields, is_dataclass, replace
from datetime import date, datetime
from typing import Any, get_args

from pyspark.sql import Column
from pyspark.sql import functions as F

from natalytics.functions.aggregates import AnswerMode
from natalytics.operators.pushdown import TimePartitioning

Codes = tuple[str, ...]


@dataclass(frozen=True)
class StudyPeriod:
    """Range of delivery dates in the study, from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date = date(2023, 7, 6)
    end: date = date(2024, 2, 1)

    def __post_init__(self) -> None:
        for day in (self.start, self.end):
            if not isinstance(day, date) or isinstance(day, datetime):
                raise TypeError(f"a study period is bounded by dates, not by {day!r}")
        if self.start >= self.end:
            raise ValueError(
                f"the study period must start before it ends: {self.start} to {self.end}"
            )

    @classmethod
    def parse(cls, text: str) -> StudyPeriod:
        """The period written as ``2023-07-06/2024-02-01``."""
        start, _, end = text.partition("/")
        return cls(date.fromisoformat(start), date.fromisoformat(end))


def _dict_field(entries: Mapping[str, Any]) -> Any:
    return field(default_factory=lambda: dict(entries))


@dataclass(frozen=True)
class RegistryCodes:
    """Codes used in the patient, encounter, surgery and birth registries."""

    delivery_episode_type: int = 10
    preterm_outcome: int = 3
    inpatient_classes: Codes = ("101", "104")
    not_admitted_status: int = 6
    # CPT codes for cesarean delivery.
    cesarean_procedures: Codes = ("59514", "59515", "59620")
    # ICD-10 codes for postpartum hemorrhage and uterine atony.
    hemorrhage_code_prefix: str = "O72."
    atony_code: str = "O72.1"
    # Payor financial classes, by insurance category.
    insurance: Mapping[str, Codes] = _dict_field(
        {
            "Private": ("1", "8", "10", "13", "103", "104", "108"),
            "Government": ("2", "3", "6", "7", "11", "100", "102", "105", "106", "109"),
            "Other": ("5", "9", "12", "101"),
            "Uninsured": ("4",),
        }
    )
    # Race and ethnicity codes, by reporting group.
    race: Mapping[str, tuple[int, ...]] = _dict_field(
        {
            "White": (1,),
            "Black": (2,),
            "American Indian": (3,),
            "Asian": (4, 9, 10, 11, 12, 13, 14, 19),
            "Native Hawaiian": (5, 15, 16, 17, 18, 20),
        }
    )
    ethnicity: Mapping[str, tuple[int, ...]] = _dict_field(
        {"Not Hispanic": (1,), "Hispanic": (2, 5, 6, 7, 8)}
    )


@dataclass(frozen=True)
class DeliveryModeKeywords:
    """Keywords matched against lookup table labels to classify a delivery. Case-sensitive by default."""

    cesarean: Codes = ("C-section",)
    spontaneous: Codes = ("Spontaneous",)
    instrumented: Codes = ("Forceps", "Vacuum")
    breech: Codes = ("Breech",)
    epidural: Codes = ("Epidural",)
    general_anesthesia: str = "General"


@dataclass(frozen=True)
class FlowsheetItems:
    """Flowsheet item IDs."""

    pressure: str = "5"
    temperature: str = "6"
    pulse: str = "8"
    respirations: str = "9"
    oxygen: str = "10"
    height: str = "11"
    weight: str = "14"
    bmi: str = "301070"
    monitor_rate: str = "301240"
    # Observations for which the latest value before delivery is reported.
    observations: Mapping[str, str] = _dict_field(
        {
            "fetal_heart_rate": "12012",
            "dtr_rue": "12301",
            "dtr_lue": "12302",
            "dtr_rle": "12303",
            "dtr_lle": "12305",
            "respiratory_support": "304005151",
            "flow_rate": "7922",
        }
    )
    # Volumes in mL, each summed separately.
    volumes: Mapping[str, str] = _dict_field(
        {
            "iu_tamponade_output": "1020001201",
            "satellite_tbl": "1020006075",
            "bc_tbl": "1028605",
            "ebl": "1221",
            "volume_removed": "25204",
            "tbl": "8605",
        }
    )
    # Volume items that are components of total blood loss and can be summed together.
    losses: Codes = ("1221", "8605", "1028605", "1020006075")

    @property
    def heart_rates(self) -> Codes:
        """Item IDs for maternal heart rate: pulse and monitor rate."""
        return (self.pulse, self.monitor_rate)

    @property
    def vitals(self) -> Codes:
        """Item IDs for maternal vital signs."""
        return (
            self.pressure,
            self.temperature,
            self.respirations,
            self.oxygen,
            *self.heart_rates,
        )

    @property
    def measurements(self) -> Codes:
        """Item IDs for vital signs and body measurements."""
        return (*self.vitals, self.height, self.weight, self.bmi)


@dataclass(frozen=True)
class ChecklistQuestion:
    """Rule for deriving one feature from a checklist item; see `aggregate_answers`."""

    item: str = ""
    reading: AnswerMode = "text"
    answers: Codes = ()

    def __post_init__(self) -> None:
        if self.reading not in get_args(AnswerMode):
            raise ValueError(
                f"unknown way of reading checklist item {self.item}: {self.reading!r}"
            )


@dataclass(frozen=True)
class RiskChecklist:
    """Item IDs and answer values for the nursing hemorrhage risk checklist."""

    questions: Mapping[str, ChecklistQuestion] = _dict_field(
        {
            "family_hx": ChecklistQuestion(
                "1020100679",
                "equals",
                ("First degree relative with history of postpartum hemorrhage",),
            ),
            "prior_vd": ChecklistQuestion("1020100677"),
            "prior_hemorrhage": ChecklistQuestion(
                "1020100679",
                "grade",
                (
                    "History of one postpartum hemorrhage",
                    "History of more than one postpartum hemorrhage",
                ),
            ),
            "prior_cd": ChecklistQuestion(
                "1020100676", "equals", ("Prior cesarean birth",)
            ),
            "prior_uterine_incision": ChecklistQuestion(
                "1020100676", "equals", ("Prior uterine incision",)
            ),
            "fibroids": ChecklistQuestion("1020100682"),
            "polyhydramnios": ChecklistQuestion("1020100685"),
            "placenta_previa": ChecklistQuestion(
                "1020100688", "grade", ("Placenta previa", "Low lying placenta")
            ),
            "active_bleeding": ChecklistQuestion("1020100686"),
            "placental_abruption": ChecklistQuestion("1020100691"),
            "placenta_accreta": ChecklistQuestion(
                "1020100687", "contains", ("Placenta accreta",)
            ),
            "placenta_percreta": ChecklistQuestion(
                "1020100687", "contains", ("Placenta percreta",)
            ),
            "fetal_demise": ChecklistQuestion("1020100831"),
            "chorio": ChecklistQuestion("1020100683"),
            "induction": ChecklistQuestion("1020100829"),
            "prolonged": ChecklistQuestion("1020100689"),
            "prolonged_2nd": ChecklistQuestion("1020100690"),
            "bleeding_disorder": ChecklistQuestion("1020100678"),
        }
    )
    # Diagnosis-coded risk factors that also appear on the checklist, with the answers that count as positive.
    counterparts: Mapping[str, ChecklistQuestion] = _dict_field(
        {
            "polyhydramnios": ChecklistQuestion("1020100685", "equals", ("Yes",)),
            "placental_abruption": ChecklistQuestion("1020100691", "equals", ("Yes",)),
            "fetal_demise": ChecklistQuestion("1020100831", "equals", ("Yes",)),
            "chorioamnionitis": ChecklistQuestion("1020100683", "equals", ("Yes",)),
            "leiomyomas": ChecklistQuestion("1020100682", "equals", ("Yes",)),
            "coagulopathy": ChecklistQuestion("1020100678", "equals", ("Yes",)),
            "placenta_previa": ChecklistQuestion(
                "1020100688", "equals", ("Placenta previa", "Low lying placenta")
            ),
        }
    )


@dataclass(frozen=True)
class LabCodes:
    """Component IDs for lab tests that are not looked up in ``code_rule``."""

    hemoglobin: Codes = ("93", "10624", "10477", "4570")
    hematocrit: Codes = ("244", "5510", "10629")
    # The group B strep screen and its two result values.
    strep: str = "13385"
    strep_positive: str = "Positive"
    strep_negative: str = "Negative"
    glucose_tolerance: Mapping[str, str] = _dict_field(
        {
            "glucose_50g": "4478",
            "glucose_1h": "4573",
            "glucose_2h": "4587",
            "glucose_3h": "4593",
        }
    )
    # Blood bank tests that report the ABO group, the Rh factor, or both in a single string.
    abo: Codes = ("1810065", "2512")
    rh: Codes = ("13421", "2519", "2513", "2521", "1511222", "1631699")
    abo_with_rh: Codes = ("13413",)


@dataclass(frozen=True)
class BloodBankCodes:
    """Procedure IDs for transfusion orders and the status code for a cancelled order."""

    products: Mapping[str, str] = _dict_field(
        {"rbc": "58666", "platelets": "58667", "ffp": "58669", "cryo": "58670"}
    )
    cancelled_status: str = "4"


@dataclass(frozen=True)
class DrugSet:
    """Drugs matching any name prefix, medication, generic or grouper, excluding ``except_generics``."""

    name_prefixes: Codes = ()
    medications: Codes = ()
    generics: Codes = ()
    groupers: Codes = ()
    except_generics: Codes = ()


@dataclass(frozen=True)
class PharmacyCodes:
    """Medication administration actions, concentrations and drugs of interest."""

    # Actions that administer a dose, and actions that resume an infusion or change its rate.
    given_actions: Codes = ("1", "6", "12", "13", "124")
    resuming_actions: Codes = ("7", "9", "114", "117", "143", "144", "145")
    # Units per mL by concentration code; unlisted codes default to 1.
    concentrations: Mapping[str, float] = _dict_field(
        {"37": 100.0, "81": 2.0, "83": 0.06}
    )
    drugs: Mapping[str, DrugSet] = _dict_field(
        {
            "insulin": DrugSet(name_prefixes=("insulin",)),
            "oxytocin": DrugSet(name_prefixes=("oxytocin",)),
            "magnesium": DrugSet(medications=("126576",)),
            "terbutaline": DrugSet(generics=("1692",)),
            "nifedipine": DrugSet(generics=("163", "11701")),
            "indomethacin": DrugSet(generics=("10591", "2807", "2808")),
            "steroid": DrugSet(generics=("2336",)),
            # Systemic antibiotics other than penicillin G.
            "antibiotic": DrugSet(
                groupers=("4080000030", "4080000016"),
                except_generics=("3015", "9766", "3011", "3014", "3010"),
            ),
            "anticoagulant": DrugSet(groupers=("4080100032",)),
            "cytotec": DrugSet(generics=("957",)),
            "methergine": DrugSet(generics=("1182",)),
            "hemabate": DrugSet(generics=("1185",)),
            "txa": DrugSet(generics=("2263", "11854")),
            # Muscle relaxants and gases used for general anesthesia.
            "anesthetic": DrugSet(
                generics=("11025", "11309", "1587", "8048", "4417", "4620", "1249")
            ),
        }
    )

    @property
    def starting_actions(self) -> Codes:
        """All action codes that start, resume or adjust a drug administration."""
        return self.given_actions + self.resuming_actions


# Plausible (min, max) maternal values, in charted units: years, days, inches, kilograms,
# mmHg, beats or breaths per minute, percent, degrees Fahrenheit and g/dL.
_VALID_RANGES = {
    "age": (12, 60),
    "gestation": (140, 308),
    "height": (36, 84),
    "weight": (25, 300),
    "bmi": (12, 90),
    "sbp": (40, 300),
    "dbp": (10, 200),
    "pulse": (20, 250),
    "hr": (20, 250),
    "rr": (2, 80),
    "o2sat": (30, 100),
    "temp": (86, 110),
    "hemoglobin": (2, 25),
    "hematocrit": (6, 75),
}

# Wide table columns mapped to their misspelled names in the study's legacy extracts.
_COLUMN_ALIASES = {"min_dbp": "in_dbp", "pp_hemoglobin": "pp_hemoblogin"}

# Large tables and the time column each may be partitioned on. Sites supply the partition column.
_PARTITIONS = {
    "flowsheet_meas": TimePartitioning("entry_time"),
    "order_proc": TimePartitioning("order_inst"),
    "order_results": TimePartitioning("result_date"),
    "mar_admin_info": TimePartitioning("taken_time"),
}


@dataclass(frozen=True)
class Site:
    """A hospital's local codes and settings.

    With ``ignore_case``, names, answers, results and ICD-10 codes are matched case-insensitively, as in
    a database with a case-insensitive collation. Output values keep their original case.
    ``limits`` are the valid value ranges used by the models; they do not filter the study's features.
    ``aliases`` map wide table columns to the names used by the site's existing analyses.
    ``partitions`` describe how the large tables are partitioned by time, which enables partition pruning.
    """

    ignore_case: bool = False
    registry: RegistryCodes = field(default_factory=RegistryCodes)
    wording: DeliveryModeKeywords = field(default_factory=DeliveryModeKeywords)
    chart: FlowsheetItems = field(default_factory=FlowsheetItems)
    checklist: RiskChecklist = field(default_factory=RiskChecklist)
    labs: LabCodes = field(default_factory=LabCodes)
    blood_bank: BloodBankCodes = field(default_factory=BloodBankCodes)
    pharmacy: PharmacyCodes = field(default_factory=PharmacyCodes)
    limits: Mapping[str, tuple[float, float]] = _dict_field(_VALID_RANGES)
    aliases: Mapping[str, str] = _dict_field(_COLUMN_ALIASES)
    partitions: Mapping[str, TimePartitioning] = _dict_field(_PARTITIONS)

    def comparable(self, column: str) -> Column:
        """Return a string column for comparisons, with a case-insensitive collation if ``ignore_case`` is set."""
        return F.collate(column, "UTF8_LCASE") if self.ignore_case else F.col(column)

    @classmethod
    def from_json(cls, text: str) -> Site:
        """The defaults, changed where the JSON document says, e.g. ``{"chart": {"pulse": "88"}}``."""
        return _apply_overrides(cls(), json.loads(text), "site")


def _apply_overrides(default: Any, override: Any, path: str) -> Any:
    is_nested = is_dataclass(default) or isinstance(default, Mapping)
    expected_type = (
        dict
        if is_nested
        else {tuple: list, float: int | float}.get(type(default), type(default))
    )
    if not isinstance(override, expected_type):
        raise ValueError(f"{path} takes a value like {default!r}, not {override!r}")
    if not is_nested:
        return tuple(override) if isinstance(override, list) else override
    if isinstance(default, Mapping):
        # A new entry must match the type of the existing entries, but does not inherit their values.
        sample = next(iter(default.values()))
        template = type(sample)() if is_dataclass(sample) else sample
        entries = dict(default)
        for key, value in override.items():
            entries[key] = _apply_overrides(
                default.get(key, template), value, f"{path}.{key}"
            )
        return entries
    unknown_keys = override.keys() - {setting.name for setting in fields(default)}
    if unknown_keys:
        raise ValueError(f"{path} has no setting {', '.join(sorted(unknown_keys))}")
    updates = {
        key: _apply_overrides(getattr(default, key), value, f"{path}.{key}")
        for key, value in override.items()
    }
    return replace(default, **updates)
