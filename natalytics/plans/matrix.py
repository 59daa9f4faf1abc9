"""The wide study table: 177 columns of risk factors and outcomes for every delivery."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalytics.config import Site
from natalytics.functions.aggregates import first_row
from natalytics.functions.columns import named
from natalytics.functions.matching import iter_predicates
from natalytics.functions.numbers import is_number, number
from natalytics.operators.assembly import assemble_features, build_presence_flag
from natalytics.operators.rows import repartition_across_cores
from natalytics.operators.specification import Specification
from natalytics.operators.specified import derive_features
from natalytics.operators.staging import stage
from natalytics.plans.extracts import with_extracts
from natalytics.plans.stages import DELIVERY_KEY, STAGES, order_stages
from natalytics.session import run_concurrently, fits_broadcast
from natalytics.sources.layout import Layout, get_bucket_count
from natalytics.study import Study, job

# Output columns in order, grouped by topic. When two sources report the same feature, the later column is
# prefixed with its source: dx_, delivery_ or checklist_.
_COLUMN_LAYOUT = {
    "identity": "pat_mrn_id csn pat_age delivery_time hosp_admsn_time hosp_disch_time",
    "mother": "height admission_weight admission_bmi race ethnicity",
    "pregnancies": "gest_age ob_parity prior_preterm_birth prior_hemorrhage family_hx prior_cd gbs",
    "social": "insurance marital_status education_level tobacco_use drug_use",
    "diagnoses": """
        chronic_hypertension gest_hypertension pree_nosf pree_sf eclampsia hellp chronic_dm gest_dm anemia obesity
        leiomyomas polyhydramnios multiple_gest placenta_previa placental_abruption placenta_accreta placenta_increta
        placenta_percreta antepartum_hemorrhage fetal_demise chorioamnionitis art small_for_gest_age large_for_gest_age
        seizure_disorder dx_tobacco_use dx_drug_use heart_disease thyroid_disease renal_disease asthma depression
        gi_disease thrombocytopenia coagulopathy breech prom""",
    "labor": """
        placenta_removal delivery_breech fetal_heart_rate prior_hosp induction augmentation spontaneous_labor
        ob_del_1st_stage_hr ob_del_1st_stage_m ob_del_2nd_stage_hr ob_del_2nd_stage_m epidural_analgesia
        dtr_rue dtr_lue dtr_rle respiratory_support episiotomy lacerations instrumented cesarean_delivery
        general_anesthesia""",
    "drugs": """
        insulin oxytocin oxytocin_total magnesium magnesium_total terbutaline nifedipine indomethacin steroid
        anticoagulant antibiotic cytotec""",
    "checklist": """
        prior_vd checklist_prior_hemorrhage checklist_prior_cd fibroids checklist_polyhydramnios
        checklist_placenta_previa checklist_placental_abruption invasive_placentation checklist_placenta_accreta
        checklist_placenta_percreta active_bleeding checklist_fetal_demise chorio checklist_induction prolonged
        prolonged_2nd bleeding_disorder""",
    "labs": """
        hemoglobin hematocrit mch mchc mcv rdwcv rdwsd wbc anc platelet na k bicarb cl bun creat ast alt ap bili ca
        max_glucose glucose_50g glucose_1h glucose_2h glucose_3h""",
    "blood type": "blood_type rh_factor",
    "vital signs": """
        first_sbp max_sbp min_sbp first_dbp max_dbp min_dbp first_pulse max_pulse min_pulse first_hr max_hr min_hr
        first_rr max_rr min_rr first_o2sat max_o2sat min_o2sat first_temp max_temp min_temp""",
    "outcomes": """
        ob_del_blood_loss iu_tamponade_output satellite_tbl bc_tbl ebl volume_removed tbl pp_hemoglobin pp_hematocrit
        methergine_total_postpartum hemabate_total_postpartum cytotec_total_postpartum oxytocin_total_postpartum
        txa_postpartum rbc ffp cryo platelets""",
}
COLUMN_GROUPS = {topic: tuple(names.split()) for topic, names in _COLUMN_LAYOUT.items()}
MATRIX_COLUMNS = tuple(name for names in COLUMN_GROUPS.values() for name in names)

# Columns that can have multiple values per delivery: one per baby, or one per postpartum blood draw.
_BIRTH_ATTRIBUTES = (
    "placenta_removal",
    "induction",
    "augmentation",
    "ob_del_1st_stage_hr",
    "ob_del_1st_stage_m",
    "ob_del_2nd_stage_hr",
    "ob_del_2nd_stage_m",
    "episiotomy",
    "lacerations",
)
_BIRTH_FLAGS = (
    "delivery_breech",
    "spontaneous_labor",
    "epidural_analgesia",
    "instrumented",
    "cesarean_delivery",
    "general_anesthesia",
)
_BLOOD_COUNTS = ("pp_hemoglobin", "pp_hematocrit")
REPEATING_COLUMNS = (*_BIRTH_ATTRIBUTES, *_BIRTH_FLAGS, *_BLOOD_COUNTS)
MATRIX_KEY = (*DELIVERY_KEY, *REPEATING_COLUMNS)

_CHECKLIST_OVERLAP_COLUMNS = (
    "prior_hemorrhage",
    "prior_cd",
    "polyhydramnios",
    "placenta_previa",
    "placental_abruption",
    "placenta_accreta",
    "placenta_percreta",
    "fetal_demise",
    "induction",
)

# Stages with at most one row per delivery, mapped to their column renames.
_SINGLE_ROW_STAGES = {
    "obstetric_history": {},
    "social_history": {},
    "prior_cesarean_count": {"prior_cd_cpt": "prior_cd"},
    "diagnosis_flags": {
        name: f"dx_{name}" for name in ("tobacco_use", "drug_use", "gbs")
    },
    "admission_vitals": {},
    "preadmission_vitals": {
        f"first_{name}": f"earlier_{name}" for name in ("height", "weight", "bmi")
    },
    "nursing_checklist": {
        name: f"checklist_{name}" for name in _CHECKLIST_OVERLAP_COLUMNS
    },
    "blood_loss_totals": {},
    "pregnancy_labs": {"gbs": "lab_gbs"},
    "predelivery_labs": {"glucose": "max_glucose"},
    "blood_type": {},
    "transfusion_units": {},
    "medication_flags": {},
    "predelivery_doses": {},
    "postpartum_doses": {},
}

# Feature specs for columns that no stage provides, derived after the join.
_BODY_MEASURES = {
    "height": {"first_of": ["first_height", "earlier_height"]},
    "admission_weight": {"first_of": ["first_weight", "earlier_weight"]},
    "admission_bmi": {"first_of": ["first_bmi", "earlier_bmi"]},
}
_DERIVED_FEATURES = _BODY_MEASURES | {
    "gest_age": {"first_of": ["gest_age_days_total"]},
    "prior_preterm_birth": {"match": {"ob_premature": {"at_least": 1}}},
    "gbs": {"match": {"any": [{"dx_gbs": 1}, {"lab_gbs": 1}]}},
    "invasive_placentation": {"match": {"checklist_placenta_accreta": {"at_least": 1}}},
}
# Output columns plus the inputs of derived features.
_USED_COLUMNS = {
    *MATRIX_COLUMNS,
    *(name for spec in _DERIVED_FEATURES.values() for name in spec.get("first_of", ())),
    *(
        name
        for spec in _DERIVED_FEATURES.values()
        for name, _ in iter_predicates(spec.get("match", {}))
    ),
}


def _block(name: str, df: DataFrame) -> DataFrame:
    return df.drop("pat_id", "delivery_time").withColumnsRenamed(
        _SINGLE_ROW_STAGES[name]
    )


def _add_missing_derived_features(
    df: DataFrame, features: Mapping[str, Mapping[str, Any]]
) -> DataFrame:
    """Derive the features that are not already columns of ``df``."""
    missing_specs = [
        {"name": name, "on": "row", **spec}
        for name, spec in features.items()
        if name not in df.columns
    ]
    return derive_features(df, Specification.parse(missing_specs))


def _build_birth_block(
    stages: Mapping[str, DataFrame], site: Site, single_row: bool
) -> DataFrame:
    anesthetized = build_presence_flag(
        stages["anesthesia_administrations"], "csn", "anesthetized"
    )
    terms = site.wording
    conditions = {
        "delivery_breech": {"presentation": {"contains": terms.breech}},
        "spontaneous_labor": {"delivery_method": {"contains": terms.spontaneous}},
        "epidural_analgesia": {"anesthesia_type": {"contains": terms.epidural}},
        "instrumented": {"delivery_method": {"contains": terms.instrumented}},
        "cesarean_delivery": {"delivery_method": {"contains": terms.cesarean}},
        "general_anesthesia": {
            "any": [{"anesthesia_type": terms.general_anesthesia}, {"anesthetized": 1}]
        },
    }
    normalized_cols = {
        name: site.comparable(name)
        for name in ("presentation", "delivery_method", "anesthesia_type")
    }
    births = assemble_features(
        stages["delivery_details"], "csn", [anesthetized]
    ).withColumns(normalized_cols)
    births = _add_missing_derived_features(
        births, {name: {"match": match} for name, match in conditions.items()}
    )
    births = births.select(
        "csn", "delivery_episode_id", *_BIRTH_ATTRIBUTES, *_BIRTH_FLAGS
    )
    if not single_row:
        return births.drop("delivery_episode_id").distinct()
    first_birth = first_row(["delivery_episode_id"], *_BIRTH_ATTRIBUTES)
    agg_exprs = {name: first_birth[name] for name in _BIRTH_ATTRIBUTES} | {
        name: F.max(name) for name in _BIRTH_FLAGS
    }
    return births.groupBy("csn").agg(*named(agg_exprs))


def _build_blood_count_block(draws: DataFrame, single_row: bool) -> DataFrame:
    if not single_row:
        return draws.select("csn", *_BLOOD_COUNTS).distinct()
    min_exprs = {
        name: first_row([number(name)], name, where=is_number(name))[name]
        for name in _BLOOD_COUNTS
    }
    return draws.groupBy("csn").agg(*named(min_exprs))


def assemble_matrix(
    stages: Mapping[str, DataFrame],
    site: Site,
    *,
    single_row: bool = False,
    own_admissions: bool = False,
) -> DataFrame:
    """Join the 21 stages, computed or read from a stored run, into the wide table.

    The two blocks that can have multiple rows per delivery are deduplicated before the join, which avoids
    deduplicating wide rows. ``single_row`` aggregates those blocks to one row per delivery instead. Columns
    that a stage already provides are not derived. See `delivery_feature_matrix` for ``own_admissions``.

    If the stages with one row per delivery are bucketed, the few narrow blocks built from the other stages are
    eagerly staged with the same bucketing. The join itself then needs no shuffle, sort or broadcast.
    """
    cohort = stages["delivery_cohort"]
    admissions = stages["prior_admissions"].select(
        F.col("csn" if own_admissions else "prior_csn").alias("csn")
    )
    narrow_blocks = [
        (cohort.join(stages["race_ethnicity"], "pat_id", "left"), ()),
        (build_presence_flag(admissions, "csn", "prior_hosp"), ()),
        (
            _build_birth_block(stages, site, single_row),
            () if single_row else (*_BIRTH_ATTRIBUTES, *_BIRTH_FLAGS),
        ),
        (
            _build_blood_count_block(stages["postpartum_labs"], single_row),
            () if single_row else _BLOOD_COUNTS,
        ),
    ]
    if num_buckets := get_bucket_count(cohort):
        layouts = [
            (df, Layout((*DELIVERY_KEY, *extra_keys), num_buckets))
            for df, extra_keys in narrow_blocks
        ]
        spine, *blocks = run_concurrently(
            cohort.sparkSession, lambda pair: pair[1].stage(pair[0], "block"), layouts
        )
    else:
        spine, *blocks = (df for df, _ in narrow_blocks)
        # The cohort is narrow, but the join widens and fans out its rows, so repartition across all cores.
        spine = repartition_across_cores(spine, "csn")
    blocks += [_block(name, stages[name]) for name in _SINGLE_ROW_STAGES]
    spine, *blocks = (
        df.drop(*set(df.columns) - _USED_COLUMNS) for df in (spine, *blocks)
    )
    if num_buckets:
        # Force a sort-merge join: flag blocks are tiny on disk at any row count, so size estimates are misleading.
        blocks = [block.hint("merge") for block in blocks]
    zero_fill_cols = [
        "prior_hosp",
        *(name for name in MATRIX_COLUMNS if name.endswith("_postpartum")),
    ]
    return _add_missing_derived_features(
        assemble_features(spine, "csn", blocks, zero_fill=zero_fill_cols),
        _DERIVED_FEATURES,
    ).select(*MATRIX_COLUMNS)


def compute_stages(
    study: Study,
    names: Collection[str] = tuple(STAGES),
    instead: Mapping[str, Callable[[Study], DataFrame]] | None = None,
) -> dict[str, DataFrame]:
    """Compute the named stages concurrently and materialize them according to ``study.staging``.

    ``instead`` overrides the builders of individual stages. With table staging, a cohort too large to broadcast
    gets the same bucketing and key validation as a stored run.
    """
    study.prepare()
    builders = {name: STAGES[name].on for name in names} | dict(instead or {})
    is_large = study.staging == "table" and not fits_broadcast(study.deliveries)

    def compute_stage(name: str) -> DataFrame:
        df = builders[name](study)
        return (
            STAGES[name].layout(study).stage(df, name)
            if is_large
            else stage(df, name, study.staging)
        )

    ordered_names = order_stages(names)
    stages = dict(
        zip(
            ordered_names,
            run_concurrently(study.spark, compute_stage, ordered_names),
            strict=True,
        )
    )
    return {name: stages[name] for name in names}


def build_measurement_table(study: Study) -> DataFrame:
    """Build the wide table's body measures, labs and vital signs, computing only the stages they need."""
    stages = compute_stages(
        study,
        [
            "admission_vitals",
            "preadmission_vitals",
            "pregnancy_labs",
            "predelivery_labs",
        ],
    )
    joined = assemble_features(
        study.deliveries.select("csn"),
        "csn",
        [_block(name, df) for name, df in stages.items()],
    )
    return _add_missing_derived_features(joined, _BODY_MEASURES).select(
        "csn", *_BODY_MEASURES, *COLUMN_GROUPS["labs"], *COLUMN_GROUPS["vital signs"]
    )


def _column_names(site: Site, aliased: bool) -> list[str]:
    aliases = site.aliases if aliased else {}
    if unknown_cols := aliases.keys() - set(MATRIX_COLUMNS):
        raise ValueError(
            f"the wide table has no column {', '.join(sorted(unknown_cols))}"
        )
    names = [aliases.get(name, name) for name in MATRIX_COLUMNS]
    if len({name.lower() for name in names}) < len(names):
        raise ValueError("the site's aliases give two columns the same name")
    return names


def _build_wide_table(
    study: Study, single_row: bool, aliased: bool, own_admissions: bool
) -> DataFrame:
    names = _column_names(study.site, aliased)
    stages = compute_stages(with_extracts(study))
    return assemble_matrix(
        stages, study.site, single_row=single_row, own_admissions=own_admissions
    ).toDF(*names)


@job
def delivery_feature_matrix(
    study: Study, *, aliased: bool = False, own_admissions: bool = False
) -> DataFrame:
    """Build the study's wide table of 177 risk factors and outcomes.

    A delivery has one row for each distinct combination of a baby's birth details and a postpartum
    blood count. `delivery_feature_table` has the same columns with exactly one row per delivery. With
    ``aliased``, columns are renamed using the site's ``aliases``.

    As in the study's earlier extracts, ``prior_hosp`` flags a stay that is itself a prior admission of another
    delivery, which is rare. With ``own_admissions`` it flags the deliveries that had a prior admission.
    """
    return _build_wide_table(
        study, single_row=False, aliased=aliased, own_admissions=own_admissions
    )


@job
def delivery_feature_table(
    study: Study, *, aliased: bool = False, own_admissions: bool = False
) -> DataFrame:
    """Build the wide table with exactly one row per delivery, for statistical analysis and modeling.

    Birth details come from the first record, birth flags are set if they are set for any baby, and
    postpartum hemoglobin and hematocrit are the lowest numeric values. See `delivery_feature_matrix`
    for the options.
    """
    return _build_wide_table(
        study, single_row=True, aliased=aliased, own_admissions=own_admissions
    )
