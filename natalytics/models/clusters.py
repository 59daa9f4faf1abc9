"""K-means clustering of deliveries by their risk factors."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalytics.features.diagnoses import with_risk_factors
from natalytics.functions.columns import nested_literal
from natalytics.operators.staging import stage
from natalytics.study import Study, job

# A cluster's mean vector: the fraction of its deliveries that have each risk factor.
Center = dict[str, float]

# Stop once an iteration reduces the cost (the sum of squared distances) by less than this fraction.
_TOLERANCE = 0.005


def _squared_distances(centers: list[Center]) -> Column:
    """Return an array of squared distances from a row's multi-hot ``risk_factors`` vector to each center."""

    def squared_distance(center: Column) -> Column:
        # Start from the squared distance to the zero vector; each factor present replaces p**2 with (1 - p)**2.
        squared_norm = F.aggregate(
            F.map_values(center), F.lit(0.0), lambda acc, p: acc + p * p
        )
        prevalences = F.array_compact(
            F.transform("risk_factors", lambda factor: center[factor])
        )
        return F.aggregate(
            prevalences,
            squared_norm + F.size("risk_factors"),
            lambda acc, p: acc - 2 * p,
        )

    return F.transform(
        nested_literal(centers, "array<map<string, double>>"), squared_distance
    )


def _nearest_center(centers: list[Center]) -> Column:
    distances = _squared_distances(centers)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _update_centers(
    profiles: DataFrame, centers: list[Center]
) -> tuple[list[Center], float]:
    """Run one k-means iteration and return the updated centers and the sum of squared distances to them.

    The center of an empty cluster is left unchanged.
    """
    # Append a null sentinel factor to count the cluster size. Only one row per cluster and factor is collected.
    factor_col = F.explode(
        F.array_append("risk_factors", F.lit(None).cast("string"))
    ).alias("factor")
    assignments = profiles.withColumn("cluster", _nearest_center(centers)).select(
        "cluster", "count", factor_col
    )
    counts: dict[int, dict[str | None, int]] = defaultdict(dict)
    for cluster, factor, count in (
        assignments.groupBy("cluster", "factor").agg(F.sum("count")).collect()
    ):
        counts[cluster][factor] = count
    new_centers, costs = list(centers), []
    for cluster, factor_counts in counts.items():
        cluster_size = factor_counts.pop(None)
        new_centers[cluster] = {
            factor: factor_counts[factor] / cluster_size
            for factor in sorted(factor_counts)
        }
        costs += [
            count * (1 - count / cluster_size) for count in factor_counts.values()
        ]
    return new_centers, math.fsum(costs)


@job
def risk_profile_clusters(study: Study, *, clusters: int = 8) -> DataFrame:
    """Cluster deliveries by their risk factors using k-means, to discover patient subtypes.

    Runs on the distinct factor combinations, weighted by delivery count, with the most frequent as initial centers.
    The result is deterministic because there is no randomness and all distributed sums are over integers.
    """
    deliveries = stage(
        with_risk_factors(study, study.deliveries.select("csn")), "risk-factors"
    )
    profiles = stage(deliveries.groupBy("risk_factors").count(), "risk-profiles")
    top_profiles = (
        profiles.orderBy(F.desc("count"), "risk_factors").limit(clusters).collect()
    )
    new_centers = [dict.fromkeys(row.risk_factors, 1.0) for row in top_profiles]
    cost = math.inf
    while True:
        centers, previous_cost = new_centers, cost
        new_centers, cost = _update_centers(profiles, centers)
        if cost >= previous_cost * (1 - _TOLERANCE):
            break
    distance = F.greatest(
        F.get(_squared_distances(new_centers), "cluster_id"), F.lit(0.0)
    )
    return deliveries.withColumn("cluster_id", _nearest_center(centers)).select(
        "csn",
        F.size("risk_factors").alias("factor_count"),
        "cluster_id",
        distance.alias("squared_distance"),
    )
