"""Cluster lead sponsors by the phase, treatment type and outcome of their trials."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
)

from trialmart import views
from trialmart.codes import COMPLETED, PHASE3, TERMINATED
from trialmart.models.training import build_weighted_k_means
from trialmart.sources.scratch import materialize, materialize_with_metric
from trialmart.sources.store import Store
from trialmart.sources.tables import Tables

SHARE_COLUMNS = (
    "phase3_share",
    "biological_share",
    "completed_share",
    "terminated_share",
)

Centroid = list[float]


def build_sponsor_profiles(tables: Tables, min_trials: int) -> DataFrame:
    """Compute the `SHARE_COLUMNS` features for each sponsor that leads at least `min_trials` trials."""
    predicates = (
        col("phase") == PHASE3,
        col("primary_intervention_type") == "BIOLOGICAL",
        views.has_status(COMPLETED),
        views.has_status(TERMINATED),
    )
    shares = [
        (count_if(predicate) / count("*")).alias(name)
        for name, predicate in zip(SHARE_COLUMNS, predicates, strict=True)
    ]
    return (
        views.get_lead_sponsor_links(tables)
        .join(tables.trials, "nct_id")
        .groupBy("sponsor_id")
        .agg(count("*").alias("trial_count"), *shares)
        .filter(col("trial_count") >= min_trials)
        .drop("trial_count")
    )


def _find_nearest_centroid(centroids: list[Centroid]) -> Column:
    """Return a `(distance, segment)` struct for the centroid nearest to a profile, by squared Euclidean distance."""
    distances = [
        struct(
            sum(
                (col(name) - value) ** 2
                for name, value in zip(SHARE_COLUMNS, centroid, strict=True)
            ).alias("distance"),
            lit(segment).alias("segment"),
        )
        for segment, centroid in enumerate(centroids)
    ]
    return array_min(array(*distances))


def _fit_centroids(
    profiles: DataFrame, segment_count: int, seed: int
) -> list[Centroid]:
    """Return the centroids of `segment_count` non-empty clusters, or one per distinct profile if there are fewer."""
    distinct_profiles, distinct_count = materialize_with_metric(
        profiles.groupBy(*SHARE_COLUMNS).count(), count("*")
    )
    if distinct_count <= segment_count:
        return sorted(
            list(row) for row in distinct_profiles.select(*SHARE_COLUMNS).collect()
        )

    features_df = distinct_profiles.withColumn(
        "features", array_to_vector(array(*SHARE_COLUMNS))
    )
    model = build_weighted_k_means(segment_count, seed).fit(features_df)
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    # K-means can produce empty clusters. Reseed each one with the profile farthest from its nearest centroid.
    while True:
        assignments = distinct_profiles.select(
            array(*SHARE_COLUMNS).alias("profile"),
            inline(array(_find_nearest_centroid(centroids))),
        )
        non_empty_clusters = (
            assignments.groupBy("segment")
            .agg(F.max(struct("distance", "profile")).alias("farthest"))
            .collect()
        )
        centroids = sorted(centroids[row.segment] for row in non_empty_clusters)
        if len(centroids) == segment_count:
            return centroids
        centroids.append(max(row.farthest for row in non_empty_clusters).profile)


def segment_sponsors(
    tables: Tables,
    store: Store,
    segment_count: int = 5,
    min_trials: int = 5,
    seed: int = 1,
) -> DataFrame:
    """Return each lead sponsor's profile and `segment`. Also write each segment's size and mean profile to the store."""
    profiles = materialize(build_sponsor_profiles(tables, min_trials))
    centroids = _fit_centroids(profiles, segment_count, seed)
    segment = _find_nearest_centroid(centroids)["segment"] if centroids else lit(0)

    draft = store.draft()
    segmented = profiles.withColumn("segment", segment)
    draft.replace("sponsor_segments", segmented)
    means = [avg(name).alias(name) for name in SHARE_COLUMNS]
    draft.replace(
        "segments",
        segmented.groupBy("segment").agg(count("*").alias("sponsor_count"), *means),
    )
    return draft.commit().read("sponsor_segments")
