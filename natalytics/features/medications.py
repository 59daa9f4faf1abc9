"""Medication features for the delivery stay: exposures, doses and infusion intervals."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import compress

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from natalytics.config import DrugSet, PharmacyCodes
from natalytics.functions.aggregates import any_flag
from natalytics.functions.clock import steps
from natalytics.functions.columns import named
from natalytics.functions.doses import (
    concentration_factor,
    infused_sixtieths,
    infusion_stop_time,
    sum_infused_amount,
)
from natalytics.functions.matching import Match, matches
from natalytics.operators.ordered import WindowStep, lead_value, row_position, scan
from natalytics.operators.pushdown import Condition, filter_all
from natalytics.operators.rows import deduplicate_with_counts, repeat_rows
from natalytics.operators.selective import KeyFilter
from natalytics.operators.specification import Feature, Specification
from natalytics.operators.specified import compute_features, join_matching_events
from natalytics.study import Study, job

EXPOSURES = (
    "insulin",
    "oxytocin",
    "magnesium",
    "terbutaline",
    "nifedipine",
    "indomethacin",
    "steroid",
    "antibiotic",
    "anticoagulant",
    "cytotec",
)
LABOR_INFUSIONS = ("oxytocin", "magnesium")
UTEROTONICS = ("oxytocin", "methergine", "cytotec", "hemabate")
BLEEDING_DRUGS = (*UTEROTONICS, "txa")

# Sort an order's actions chronologically, with a tie-breaker that makes the ordering deterministic.
ACTION_SORT_COLUMNS = ("taken_time", "line_no")

# Key in `study.tables` for an optional pre-filtered extract used by `stay_actions`.
STAY_ACTIONS_KEY = "stay_actions"


def _build_drug_match(drug_set: DrugSet) -> Match:
    criteria = [
        {"generic_name": {"prefix": drug_set.name_prefixes}},
        {"medication_id": drug_set.medications},
        {"generic_code": drug_set.generics},
        {"groupers": {"has": drug_set.groupers}},
    ]
    configured_values = (
        drug_set.name_prefixes,
        drug_set.medications,
        drug_set.generics,
        drug_set.groupers,
    )
    exclusions = (
        {"generic_code": {"not_in": drug_set.except_generics}}
        if drug_set.except_generics
        else {}
    )
    return {"any": list(compress(criteria, configured_values))} | exclusions


def is_drug(codes: PharmacyCodes, *names: str) -> Column:
    """Check whether a row from `get_drug_orders` belongs to one of the site's named drug sets."""
    return matches({"any": [_build_drug_match(codes.drugs[name]) for name in names]})


def is_given(codes: PharmacyCodes) -> Column:
    """Check whether an action records an administered dose or a new infusion bag."""
    return F.col("mar_action_c").isin(*codes.given_actions)


def is_start_action(codes: PharmacyCodes) -> Column:
    """Check whether an action starts drug administration, including restarts and rate changes."""
    return F.col("mar_action_c").isin(*codes.starting_actions)


def get_known_drugs(study: Study) -> DataFrame:
    """Return the medications in the code dictionary that have a matching generic entry."""
    # Medications and generics share a table. Looking up the generic name with a window instead of a self-join
    # keeps the size estimate equal to the table's, which Spark uses to decide whether to broadcast it.
    is_generic = F.col("category") == "generic"
    generic_code = F.when(is_generic, F.col("code")).otherwise(F.col("parent_code"))
    generic = F.max(F.when(is_generic, F.struct("code_name"))).over(
        Window.partitionBy(generic_code)
    )
    entries = (
        study["master_code"]
        .where(F.col("category").isin("medication", "generic"))
        .withColumn("generic", generic)
    )
    columns = {
        "medication_id": "code",
        "medication_name": "code_name",
        "generic_code": "parent_code",
        "generic_name": study.site.comparable("generic.code_name"),
        "groupers": "mapped_codes",
    }
    return entries.where(~is_generic & F.col("generic").isNotNull()).select(
        *named(columns)
    )


def get_drug_orders(
    study: Study,
    drugs: Iterable[str] | None = None,
    source_orders: DataFrame | None = None,
) -> DataFrame:
    """Join ``source_orders`` (default: all orders) to `get_known_drugs`, optionally limited to the sets in ``drugs``."""
    known_drugs = get_known_drugs(study)
    orders = study["order_med"] if source_orders is None else source_orders
    if drugs is not None:
        known_drugs = known_drugs.where(is_drug(study.site.pharmacy, *drugs))
    return orders.withColumnRenamed("pat_enc_csn_id", "csn").join(
        known_drugs, "medication_id"
    )


def get_stay_orders(study: Study, drugs: Iterable[str] | None = None) -> DataFrame:
    """Return drug orders for the delivery stays. The filter is approximate; join to deliveries to drop other orders."""
    return get_drug_orders(
        study, drugs, study.stays.sift(study["order_med"], "pat_enc_csn_id")
    )


def stay_actions(study: Study, *conditions: Condition) -> DataFrame:
    """Return actions matching the conditions, with an approximate scan-time filter on the delivery stays' orders."""
    extract = study.tables.get(STAY_ACTIONS_KEY)
    if extract is not None:
        return filter_all(extract, conditions)
    orders = study.scanned_during_stay(
        study["order_med"].select("order_med_id", F.col("pat_enc_csn_id").alias("csn"))
    )
    return KeyFilter(orders.select("order_med_id"), "order_med_id").sift(
        study.scan("mar_admin_info", *conditions)
    )


def get_administered_doses(
    study: Study, drugs: Iterable[str] | None = None
) -> DataFrame:
    """Return each order from `get_stay_orders` once per distinct ``taken_time`` at which a dose was given."""
    doses = (
        stay_actions(study)
        .where(is_given(study.site.pharmacy))
        .select("order_med_id", "taken_time")
        .distinct()
    )
    return doses.join(get_stay_orders(study, drugs), "order_med_id")


def with_next_action_time(
    actions: DataFrame,
    census: DataFrame | None = None,
    extra_columns: WindowStep | None = None,
) -> DataFrame:
    """Deduplicate timestamped actions, adding their count as ``copies`` and the ``next_time`` on the same order.

    Every action ends the previous one, so filter by action type only after calling this. ``extra_columns``
    defines additional columns to compute in the same pass; see `scan` for ``census``.
    """
    distinct_actions = deduplicate_with_counts(
        actions.where(F.col("taken_time").isNotNull())
    )
    columns = {"next_time": lead_value("taken_time"), **(extra_columns or {})}
    return scan(
        distinct_actions, ["order_med_id"], ACTION_SORT_COLUMNS, columns, census=census
    )


def starting_actions(
    study: Study, action_log: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return the distinct start actions for ``orders``, with ``copies``, ``next_time`` and the order columns."""
    # Deduplicate before the join: duplicate rows compress too well for Spark to detect them as a skewed key.
    timestamped_actions = action_log.drop("dose_unit_c", "load_time").dropna(
        subset="taken_time"
    )
    actions = deduplicate_with_counts(timestamped_actions).join(orders, "order_med_id")
    sequenced_actions = scan(
        actions,
        ["order_med_id"],
        ACTION_SORT_COLUMNS,
        {"next_time": lead_value("taken_time")},
        census=action_log,
    )
    return sequenced_actions.where(is_start_action(study.site.pharmacy))


def build_infusion_intervals(
    study: Study, drugs: Iterable[str] | None = None
) -> DataFrame:
    """Return one row per constant-rate infusion interval, from ``start_time`` to ``end_time``."""
    orders = get_drug_orders(study, drugs).select(
        "order_med_id", "csn", "generic_code", "order_end_time"
    )
    return (
        starting_actions(
            study, study["mar_admin_info"], orders.where(F.col("csn").isNotNull())
        )
        .withColumns(
            {
                "start_time": F.col("taken_time"),
                "end_time": F.coalesce("next_time", "order_end_time"),
            }
        )
        .where((F.col("infusion_rate") > 0) & (F.col("end_time") > F.col("start_time")))
        .select(
            "order_med_id",
            "line_no",
            "csn",
            "generic_code",
            "start_time",
            "end_time",
            "infusion_rate",
        )
    )


def _compute_doses(study: Study, drugs: tuple[str, ...], clip: str | None) -> DataFrame:
    """Return the delivery stays' start actions, with a boolean per drug and the amount times 60 in ``sixtieths``."""
    codes = study.site.pharmacy
    orders = get_stay_orders(study, drugs).select(
        "order_med_id",
        "csn",
        "order_end_time",
        concentration_factor("conc_name_c", codes.concentrations).alias("factor"),
        *named({drug: is_drug(codes, drug) for drug in drugs}),
    )
    stop_time = infusion_stop_time("taken_time", "next_time", "order_end_time", clip)
    # Duplicate single doses all count. Duplicate infusion rows count once, as each immediately ends the previous one.
    single_dose_amount = F.col("sig") * (F.col("copies") * 60).cast("decimal(15,0)")
    infused_amount = infused_sixtieths(
        "infusion_rate", "taken_time", stop_time, F.col("factor")
    )
    actions = starting_actions(study, stay_actions(study), study.during_stay(orders))
    return actions.withColumn(
        "sixtieths",
        F.when(F.col("infusion_rate").isNull(), single_dose_amount).otherwise(
            infused_amount
        ),
    )


def _sum_drug_amount(drug: str) -> Column:
    return sum_infused_amount(F.when(F.col(drug), F.col("sixtieths")))


@job
def medication_flags(study: Study) -> DataFrame:
    """Flag exposure to ten drug sets administered during the stay, up to the delivery."""
    codes = study.site.pharmacy
    doses = stay_actions(study, study.near_deliveries("taken_time", None, 0)).where(
        is_given(codes)
    )
    first_doses = doses.groupBy("order_med_id").agg(
        F.min("taken_time").alias("first_dose")
    )
    exposures = {"_treated": {}} | {
        drug: _build_drug_match(codes.drugs[drug]) for drug in EXPOSURES
    }
    window_options = {"on": "anchor", "window": {"side": "before"}}
    spec = Specification.parse(
        [
            {"name": name, "match": match} | window_options
            for name, match in exposures.items()
        ]
    )
    orders = get_stay_orders(study).join(first_doses, "order_med_id")
    features = compute_features(
        study.anchors,
        orders,
        spec,
        time="first_dose",
        at="delivery_time",
        having="_treated",
    )
    return features.drop("delivery_time")


@job
def predelivery_doses(study: Study) -> DataFrame:
    """Sum the oxytocin and magnesium received before the delivery, clipping infusions at the delivery time."""
    doses = _compute_doses(study, LABOR_INFUSIONS, clip="delivery_time").where(
        F.col("taken_time") <= F.col("delivery_time")
    )
    return doses.groupBy("csn", "pat_id").agg(
        *named({f"{drug}_total": _sum_drug_amount(drug) for drug in LABOR_INFUSIONS})
    )


@job
def postpartum_doses(study: Study) -> DataFrame:
    """Sum four uterotonics and flag tranexamic acid given at or after the delivery, as indicators of bleeding."""
    doses = _compute_doses(study, BLEEDING_DRUGS, clip=None).where(
        F.col("taken_time") >= F.col("delivery_time")
    )
    totals = named(
        {f"{drug}_total_postpartum": _sum_drug_amount(drug) for drug in UTEROTONICS}
    )
    return doses.groupBy("csn", "pat_id").agg(
        *totals, any_flag(F.col("txa")).alias("txa_postpartum")
    )


@job
def anesthesia_administrations(study: Study) -> DataFrame:
    """List every dose of a general anesthesia agent during a delivery stay, including duplicates."""
    codes = study.site.pharmacy
    dose_counts = (
        stay_actions(study).where(is_given(codes)).groupBy("order_med_id").count()
    )
    anesthetic_feature = Feature(
        "anesthetic", on="anchor", match=_build_drug_match(codes.drugs["anesthetic"])
    )
    orders = join_matching_events(
        study.anchors,
        get_stay_orders(study),
        anesthetic_feature,
        time="order_inst",
        at="delivery_time",
    )
    columns = ["csn", "pat_id", "order_med_id", "order_inst", "medication_name"]
    return repeat_rows(
        orders.join(dose_counts, "order_med_id").select(*columns, "count"),
        times="count",
    )


@job
def administration_intervals(study: Study) -> DataFrame:
    """Pair each timestamped action on a drug order with the next one and compute the minutes between them."""
    action_log = study["mar_admin_info"]
    passthrough_columns = ["mar_action_c", "taken_time", "infusion_rate"]
    extra_columns = {
        "sequence_no": row_position(),
        "next_action_c": lead_value("mar_action_c"),
    }
    return with_next_action_time(
        action_log.select("order_med_id", "line_no", *passthrough_columns),
        action_log,
        extra_columns,
    ).select(
        "order_med_id",
        "line_no",
        F.col("sequence_no").cast("int"),
        *passthrough_columns,
        "next_time",
        "next_action_c",
        steps("taken_time", "next_time", "minute").alias("minutes"),
    )
