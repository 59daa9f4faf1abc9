"""Point-in-time features for non-clinical data, anchored on a purchase or an order instead of a delivery.

Both jobs define only their anchors and events. The features are declarative, so any other `Specification` over
the same columns can be passed instead.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalytics.functions.matching import matches
from natalytics.operators.anchored import Anchors
from natalytics.operators.cohorts import build_cohort
from natalytics.operators.skew import salted_join
from natalytics.operators.specification import Specification
from natalytics.operators.specified import compute_features
from natalytics.operators.staging import stage
from natalytics.study import Study, job

_PRIOR_VALUES_SPEC = {
    "window": {"side": "before"},
    "value": "value",
    "ties": "event_id",
}
_VIEWS_SPEC = _PRIOR_VALUES_SPEC | {
    "match": {"event_type": "view", "value": {"null": False}}
}
_CLICKS_SPEC = _PRIOR_VALUES_SPEC | {
    "match": {"event_type": "click", "value": {"null": False}}
}
_FOLLOW_UP_SPEC = {
    "window": {"side": "after", "nearest": 4, "farthest": 48, "unit": "hour"},
    "match": {"event_type": "purchase"},
}

PURCHASE_FEATURES = Specification.parse(
    [
        {"name": "first_view", "reduce": "first", **_VIEWS_SPEC},
        {"name": "last_view", "reduce": "last", **_VIEWS_SPEC},
        {"name": "min_view", "reduce": "min", **_VIEWS_SPEC},
        {"name": "max_view", "reduce": "max", **_VIEWS_SPEC},
        {"name": "_last_click", "reduce": "last", **_CLICKS_SPEC},
        {"name": "recent_value", "on": "row", "first_of": ["last_view", "_last_click"]},
        {
            "name": "recent_error",
            "window": {"farthest": 24, "unit": "hour"},
            "match": {"event_type": "error"},
        },
        {"name": "later_purchases", "reduce": "count", **_FOLLOW_UP_SPEC},
        {
            "name": "later_value",
            "reduce": "sum",
            "value": "value",
            "default": 0.0,
            **_FOLLOW_UP_SPEC,
        },
    ]
)

_HISTORY_SPEC = {
    "on": "entity",
    "window": {"side": "before", "inclusive": False, "farthest": 9, "unit": "month"},
}

ORDER_FEATURES = Specification.parse(
    [
        {
            "name": "merged_quantity",
            **_HISTORY_SPEC,
            "match": {"p_brand": ["Brand#1", "Brand#2", "Brand#3"]},
            "latest_per": "p_brand",
            "reduce": "max",
            "value": "l_quantity",
        },
        {
            "name": "exposed",
            **_HISTORY_SPEC,
            "match": {
                "any": [
                    {"p_name": {"prefix": "red"}},
                    {"p_type": "PROMO", "p_brand": {"not_in": "Brand#1"}},
                ]
            },
        },
        {
            "name": "returned_parts",
            "on": "anchor",
            "match": {"l_returnflag": "R"},
            "reduce": "list",
            "value": "l_partkey",
        },
        {
            "name": "flagged",
            "on": "row",
            "match": {"exposed": 1, "returned_parts": {"empty": False}},
        },
    ]
)


def _nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values in double columns with null."""
    double_cols = [name for name, dtype in df.dtypes if dtype == "double"]
    return df.withColumns(
        {name: F.when(F.abs(name) < float("inf"), F.col(name)) for name in double_cols}
    )


@job
def purchase_anchor_features(
    study: Study,
    *,
    since: date = date(2024, 1, 10),
    features: Specification = PURCHASE_FEATURES,
) -> DataFrame:
    """Compute each user's activity features around their first purchase on or after ``since``."""
    events_df = _nullify_non_finite(study["events"])
    purchases_df = events_df.where(F.col("event_type") == "purchase")
    cohort_df = stage(
        build_cohort(
            purchases_df, "user_id", {"anchor_ts": F.min("ts")}, time="ts", start=since
        ),
        "anchors",
    )
    anchors = Anchors(cohort_df, key="user_id", entity="user_id")
    return compute_features(anchors, events_df, features, time="ts", at="anchor_ts")


@job
def specified_order_features(
    study: Study, *, features: Specification = ORDER_FEATURES
) -> DataFrame:
    """Compute ``features`` for every dated order from its line items and its customer's shipment history.

    Each event is a line item joined to its part and timestamped by ship date. The default features are the maximum
    of three brands' latest quantities and an exposure flag, both over a nine-month lookback window, the list of
    the order's returned parts, and a flag for orders that are exposed and have returns.
    """
    orders_df = study["orders"]
    lines_df = _nullify_non_finite(study["lineitem"]).withColumnRenamed(
        "l_orderkey", "o_orderkey"
    )
    parts_df = study["part"].withColumnRenamed("p_partkey", "l_partkey")
    features.check(
        orders_df.columns, [*lines_df.columns, *parts_df.columns, "o_custkey"]
    )
    referenced_cols = {
        column for feature in features.reduced for column in feature.columns
    }
    unused_cols = {*lines_df.columns, *parts_df.columns} - {
        "o_orderkey",
        "l_partkey",
        "l_shipdate",
        *referenced_cols,
    }
    events_df = salted_join(
        lines_df.drop(*unused_cols),
        parts_df.drop(*unused_cols),
        "l_partkey",
        "left",
        census=lines_df,
    )
    events_df = events_df.where(
        matches({"any": [feature.match for feature in features.reduced]})
    )
    events_df = stage(
        salted_join(
            events_df, orders_df.drop("o_orderdate"), "o_orderkey", census=lines_df
        ),
        "order-lines",
    )
    anchors = Anchors(
        orders_df.dropna(subset="o_orderdate"), key="o_orderkey", entity="o_custkey"
    )
    features_df = compute_features(
        anchors, events_df, features, time="l_shipdate", at="o_orderdate"
    )
    return features_df.drop("o_custkey", "o_orderdate")
