"""Cluster organisations into peer groups by size and case mix for like-for-like comparison."""

import math

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, expr, lit, stddev_pop

from care_trends.functions.measures import department_total, emergency_total
from care_trends.storage import checkpoint

PROFILE_FEATURES = ("log_size", "type1_share", "over4_share", "admission_share")

# K-means can converge to a poor local optimum, so restart while the unexplained share of the
# variance exceeds this threshold.
_ACCEPTED_LOSS = 0.25
_MAX_INITIALISATIONS = 8

# Merging partial aggregates can give a constant column a standard deviation slightly above 0.
_VARIANCE_EPSILON = 1e-12


def case_mix_profiles(monthly: DataFrame) -> DataFrame:
    """Compute size and case mix features for every code that has attendances."""
    totals = monthly.groupBy("org_code").agg(
        count("*").alias("n_rows"),
        F.sum(department_total("att")).alias("attendances"),
        expr("sum(coalesce(att_type1, 0)) AS type1"),
        F.sum(department_total("att_over4")).alias("over4"),
        F.sum(emergency_total()).alias("admission"),
    )
    return totals.filter("attendances > 0").selectExpr(
        "org_code",
        "ln(attendances / n_rows) AS log_size",
        *(
            f"least(greatest({measure} / attendances, 0), 1) AS {measure}_share"
            for measure in ("type1", "over4", "admission")
        ),
    )


def assign_peer_groups(monthly: DataFrame, n_groups: int = 6) -> DataFrame:
    """Return the profiles with a ``peer_group`` from k-means on z-scores, numbered by ascending size."""
    profiles = checkpoint(case_mix_profiles(monthly))
    n_profiles, means, stddevs = profiles.agg(
        count("*"),
        array(*map(avg, PROFILE_FEATURES)),
        array(*map(stddev_pop, PROFILE_FEATURES)),
    ).first()
    z_score_exprs = [
        f"({name} - {mean:.17e}D) / {stddev:.17e}D"
        for name, mean, stddev in zip(PROFILE_FEATURES, means, stddevs)
        if n_profiles and stddev > _VARIANCE_EPSILON
    ]
    if not z_score_exprs:
        return profiles.withColumn("peer_group", lit(0))
    features = profiles.select(
        array_to_vector(array(*map(expr, z_score_exprs))).alias("features")
    )
    centroids = _fit_centroids(
        features, n_groups, total_variance=n_profiles * len(z_score_exprs)
    )
    return profiles.withColumn(
        "peer_group", _nearest_centroid(z_score_exprs, centroids)
    )


def _fit_centroids(
    features: DataFrame, n_groups: int, total_variance: float
) -> list[np.ndarray]:
    best_cost, best_centroids = math.inf, []
    for seed in range(_MAX_INITIALISATIONS):
        model = KMeans(k=n_groups, seed=seed, maxIter=30, tol=1e-2).fit(features)
        if model.summary.trainingCost < best_cost:
            best_cost = model.summary.trainingCost
            best_centroids = model.clusterCenters()
        if best_cost <= _ACCEPTED_LOSS * total_variance:
            break
    return sorted(best_centroids, key=tuple)


def _nearest_centroid(z_score_exprs: list[str], centroids: list[np.ndarray]) -> Column:
    distances = ", ".join(
        " + ".join(
            f"pow({z_score} - {value:.17e}D, 2)"
            for z_score, value in zip(z_score_exprs, centroid)
        )
        for centroid in centroids
    )
    return expr(
        f"int(array_position(array({distances}), array_min(array({distances})))) - 1"
    )
