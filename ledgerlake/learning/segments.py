"""Segment accounts with k-means on their spending distribution across categories.

Profiles are sparse: each lists only the categories in which the account spends. Only the cluster
centroids, a few mean profiles, are collected to the driver.
"""

import json

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.models.staging import expenses, filter_positive_expenses
from ledgerlake.operators.groups import with_row_number
from ledgerlake.operators.joins import lookup_join
from ledgerlake.schemas import EXACT_TOTAL, build_schema
from ledgerlake.storage.scratch import materialize

# Clustering has converged once at most this fraction of accounts is closer to another centroid.
CONVERGENCE_TOLERANCE = 0.01


def spending_profiles(transactions: DataFrame, categories: DataFrame) -> DataFrame:
    """Compute each account's ``spend_eur`` and (index, share) ``profile`` over indexed categories."""
    charges = filter_positive_expenses(transactions, "account")
    account_totals = (
        lookup_join(charges, categories, ["category"], "inner")
        .groupBy("account", "index")
        .agg(F.sum("amount_eur").alias("eur"))
        .groupBy("account")
        .agg(
            F.sum("eur").cast(EXACT_TOTAL).alias("spend_eur"),
            F.array_sort(F.collect_list(F.struct("index", "eur"))).alias("spending"),
        )
    )

    def to_share(entry: Column) -> Column:
        # Integers are exact as doubles, so proportional accounts get identical profiles.
        scaled_amount = entry.eur * 10_000
        scaled_total = F.col("spend_eur") * 10_000
        share = scaled_amount.cast("double") / scaled_total.cast("double")
        return F.struct(entry["index"].alias("index"), share.alias("share"))

    profile = F.transform("spending", to_share)
    return account_totals.select("account", "spend_eur", profile.alias("profile"))


def segment_accounts(
    transactions: DataFrame, taxonomy: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Assign each account a ``segment`` and its squared ``distance`` to the segment's centroid."""
    numbered = with_row_number(expenses(taxonomy), ["category"])
    index = (F.col("position") - 1).cast("int").alias("index")
    categories = materialize(numbered.select("category", index))
    profiles = materialize(spending_profiles(transactions, categories))
    if profiles.isEmpty():
        segment = F.lit(None).cast("int")
        distance = F.lit(None).cast("double")
    else:
        features = profiles.select(_sparse_vector(categories.count()).alias("features"))
        model = KMeans(k=num_segments, seed=seed).fit(features)
        centroids, means = _refine_centroids(
            profiles, np.array(model.clusterCenters()), num_segments
        )
        segment = _nearest_centroid(centroids)
        distance = _squared_distances(means)[segment]
    return profiles.select(
        "account", "spend_eur", segment.alias("segment"), distance.alias("distance")
    )


def _sparse_vector(size: int) -> Column:
    """Convert ``profile`` to an MLlib sparse vector; from_json is the only built-in that can."""
    profile = F.col("profile")
    fields = dict(
        type=F.lit(0), size=F.lit(size), indices=profile["index"], values=profile.share
    )
    vector = F.struct(*(field.alias(name) for name, field in fields.items())).alias(
        "vector"
    )
    return F.from_json(
        F.to_json(F.struct(vector)), build_schema(vector=VectorUDT())
    ).vector


def _refine_centroids(
    profiles: DataFrame, centroids: np.ndarray, num_segments: int
) -> tuple[np.ndarray, ...]:
    """Continue k-means until convergence, reseeding empty clusters where possible.

    MLlib guarantees neither. Each iteration lowers the total distance, so the loop terminates,
    usually after one. Returns the centroids used for assignment and the resulting cluster means.
    """
    while True:
        assigned = profiles.withColumn("segment", _nearest_centroid(centroids))
        means = _compute_centroids(assigned, centroids.shape)
        if len(means) < len(centroids):
            centroids = means
        elif (
            len(means) < num_segments
            and (outlier := _find_outlier_profile(assigned, means)) is not None
        ):
            centroids = np.vstack([means, outlier])
        else:
            distances = _squared_distances(means)
            would_reassign = F.array_min(distances) < distances[F.col("segment")] - 1e-9
            if (
                assigned.agg(F.avg(would_reassign.cast("int"))).first()[0]
                <= CONVERGENCE_TOLERANCE
            ):
                return centroids, means
            centroids = means


def _compute_centroids(assigned: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """Compute the mean profile of each non-empty segment."""
    sums = np.zeros(shape)
    shares = assigned.select("segment", F.inline("profile"))
    for segment, index, total in (
        shares.groupBy("segment", "index").sum("share").collect()
    ):
        sums[segment, index] = total
    sizes = sorted(assigned.groupBy("segment").count().collect())
    return np.array([sums[segment] / size for segment, size in sizes])


def _find_outlier_profile(assigned: DataFrame, means: np.ndarray) -> np.ndarray | None:
    """Return the farthest profile to seed a new segment; None if no segment has distinct profiles."""
    has_distinct_profiles = F.min(F.xxhash64("profile")) != F.max(F.xxhash64("profile"))
    summaries = assigned.groupBy("segment").agg(has_distinct_profiles).collect()
    splittable_segments = [
        segment for segment, is_splittable in summaries if is_splittable
    ]
    if not splittable_segments:
        return None
    candidates = assigned.filter(F.col("segment").isin(splittable_segments))
    farthest = candidates.orderBy(
        F.array_min(_squared_distances(means)).desc(), "account"
    ).first()
    indices, shares = zip(*farthest.profile)
    return np.bincount(indices, shares, minlength=means.shape[1])


def _squared_distances(centroids: np.ndarray) -> Column:
    """Compute the squared distance from ``profile`` to each centroid, each in O(profile length)."""

    def distance_to_centroid(centroid: Column, squared_norm: Column) -> Column:
        def sum_squares(values: Column) -> Column:
            return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x * x)

        centroid_values = F.transform(
            "profile", lambda entry: F.get(centroid, entry["index"])
        )
        diffs = F.transform(
            "profile", lambda entry: entry.share - F.get(centroid, entry["index"])
        )
        return sum_squares(diffs) + (squared_norm - sum_squares(centroid_values))

    # Sum in the same order as above so that a profile's distance to itself is exactly 0.
    squared_norms = np.cumsum(centroids * centroids, axis=1)[:, -1]
    centroid_array = F.from_json(
        F.lit(json.dumps(centroids.tolist())), "array<array<double>>"
    )
    return F.zip_with(
        centroid_array, F.lit(squared_norms.tolist()), distance_to_centroid
    )


def _nearest_centroid(centroids: np.ndarray) -> Column:
    distances = _squared_distances(centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
