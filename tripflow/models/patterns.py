"""City clustering and similar-day search based on 24-hour demand profiles."""

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, DoubleType, LongType, StringType

from tripflow import schemas
from tripflow.functions.amounts import weighted_mean
from tripflow.functions.times import utc_date, utc_hour
from tripflow.models.forecast import HOURS_PER_DAY
from tripflow.models.neighbors import nearest_by_cosine
from tripflow.scratch import materialize
from tripflow.sources.folder_tables import DatePartitionedTable

DAY_PATTERN = schemas.build_schema(
    city=StringType(),
    rides=LongType(),
    vector=ArrayType(DoubleType()),
    event_date=DateType(),
)

_SEED_TRIALS = 32


def _count_hourly_rides(rides: DataFrame, *key_cols: str) -> DataFrame:
    """Return the total `rides` per key and their `counts` by UTC hour of the day."""
    counts = F.array(
        *(F.count_if(F.col("hour") == hour) for hour in range(HOURS_PER_DAY))
    )
    return (
        rides.withColumn("hour", utc_hour("event_time"))
        .groupBy(*key_cols)
        .agg(F.count("*").alias("rides"), counts.alias("counts"))
    )


def _l2_norm(vector: Column) -> Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)))


def _divide_vector(vector: Column, divisor: Column) -> Column:
    # Keep the divisor outside the lambda so it is not re-evaluated for every element.
    return F.zip_with(
        vector, F.array_repeat(divisor, F.size(vector)), lambda x, y: x / y
    )


def store_day_patterns(rides: DataFrame, path: str) -> DatePartitionedTable:
    """Store each city's hourly counts per day as a unit `vector`, and return the table."""
    table = DatePartitionedTable(rides.sparkSession, path, DAY_PATTERN, "event_date")
    with_date = rides.withColumn("event_date", utc_date("event_time"))
    city_days = _count_hourly_rides(with_date, "city", "event_date")
    vectors = city_days.withColumn(
        "vector", _divide_vector(F.col("counts"), _l2_norm(F.col("counts")))
    )
    table.replace_days(vectors.hint("rebalance", "event_date"))
    return table


def find_similar_days(
    patterns: DataFrame, limit: int = 5, tolerance: float = 0.015
) -> DataFrame:
    """Match each city's pattern on the latest date to the most similar earlier days of any city."""
    latest_date = patterns.agg(F.max("event_date")).first()[0]
    queries = patterns.filter(F.col("event_date") == latest_date).select(
        "city", "vector"
    )
    candidates = patterns.filter(F.col("event_date") < latest_date).select(
        F.col("city").alias("match_city"),
        F.col("event_date").alias("match_date"),
        "vector",
    )
    return nearest_by_cosine(queries, candidates, limit, tolerance).select(
        "city", "sort_position", "match_city", "match_date", "similarity"
    )


def _init_centroids(profiles: DataFrame, num_clusters: int) -> np.ndarray:
    """Run parallel weighted k-means++ trials on all profiles and return the lowest-cost seeds.

    Without weighting, small cities with noisy, outlying profiles would each get their own cluster.
    Each pass adds one seed per trial by weighted sampling with exponential keys, where a profile's
    weight is its ride count times its squared distance to the nearest existing seed.
    """

    def squared_distance(seed: Column) -> Column:
        return F.pow(_l2_norm(F.zip_with("profile", seed, lambda a, b: a - b)), 2)

    min_sq_distance = F.coalesce(
        F.array_min(F.transform("seeds", squared_distance)), F.lit(1.0)
    )
    trials: list[list[list[float]]] = [[] for _ in range(_SEED_TRIALS)]
    while True:
        current_seeds = F.from_json(
            F.lit(json.dumps(trials)), "array<array<array<double>>>"
        )
        random_value = (
            F.shiftrightunsigned(F.xxhash64("city", "trial", F.size("seeds")), 12) + 0.5
        )
        sampling_key = F.try_divide(-F.log(random_value / 2.0**52), "cost")
        draws = (
            profiles.select("*", F.posexplode(current_seeds).alias("trial", "seeds"))
            .withColumn("cost", F.col("rides") * min_sq_distance)
            .groupBy("trial")
            .agg(
                F.round(F.sum("cost"), 9).alias("cost"),
                F.min_by("profile", sampling_key).alias("seed"),
            )
            .collect()
        )
        if not draws or draws[0].seed is None or len(trials[0]) == num_clusters:
            _, best_trial = min(
                ((draw.cost, draw.trial) for draw in draws), default=(0, 0)
            )
            return np.array(sorted(trials[best_trial])).reshape(-1, HOURS_PER_DAY)
        for draw in draws:
            trials[draw.trial].append(draw.seed)


def _assign_clusters(profiles: DataFrame, centroids: np.ndarray) -> DataFrame:
    distances = F.transform(
        F.array(*map(F.lit, centroids)).cast("array<array<double>>"),
        lambda centroid: _l2_norm(F.zip_with("profile", centroid, lambda a, b: a - b)),
    )
    return (
        profiles.withColumn("distances", distances)
        .withColumn("distance", F.array_min("distances"))
        .withColumn("cluster_id", F.array_position("distances", F.col("distance")) - 1)
    )


def _update_centroids(assignments: DataFrame, num_clusters: int) -> np.ndarray:
    """Return each cluster's weighted mean, reseeding empty clusters with the farthest profiles."""
    means = (
        assignments.select(
            "cluster_id", "rides", F.posexplode("profile").alias("hour", "share")
        )
        .groupBy("cluster_id", "hour")
        .agg(weighted_mean("share", "rides"))
    )
    centroids = np.zeros((num_clusters, HOURS_PER_DAY))
    for cluster, hour, share in means.collect():
        centroids[cluster, hour] = share
    is_empty = ~centroids.any(axis=1)
    if is_empty.any():
        farthest = assignments.orderBy(F.desc("distance"), "city").take(
            int(is_empty.sum())
        )
        centroids[is_empty] = [row.profile for row in farthest]
    return centroids


def cluster_cities(
    rides: DataFrame, num_clusters: int = 4, tolerance: float = 2e-4
) -> DataFrame:
    """Cluster cities by their share of rides per hour of the day, using ride-weighted k-means.

    Iterates until no centroid moves by more than `tolerance`. Each iteration collects only the
    centroids to the driver.
    """
    shares = _divide_vector(F.col("counts"), F.col("rides")).alias("profile")
    profiles = materialize(
        _count_hourly_rides(rides, "city").select("city", "rides", shares), "profiles"
    )
    centroids = _init_centroids(profiles, num_clusters)
    while True:
        assignments = _assign_clusters(profiles, centroids)
        prev_centroids = centroids
        centroids = _update_centroids(assignments, len(centroids))
        if np.all(np.linalg.norm(centroids - prev_centroids, axis=1) <= tolerance):
            return assignments.select("city", "rides", "cluster_id", "distance")
