"""Cluster areas into segments by housing, parking and plug-in ownership."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbwatt.codes import IS_PLUGIN
from kerbwatt.errors import DataError
from kerbwatt.operators.relational import add_columns, aggregate_by
from kerbwatt.sources.store import materialize

PROFILE_FEATURES = {
    "mud_share": "avg(is_mud)",
    "public_share": "avg(p_public)",
    "plugin_share": f"avg(int({IS_PLUGIN}))",
}
# K-means can produce an empty cluster, in which case it is retried with a different initialisation.
MAX_STARTS = 10


def area_profiles(fleet_parking: DataFrame) -> DataFrame:
    """Compute the three ``PROFILE_FEATURES`` shares per area, using only vehicles with known parking."""
    return aggregate_by(
        fleet_parking.filter("p_public IS NOT NULL"), ["area_id"], **PROFILE_FEATURES
    )


def segment_areas(
    profiles: DataFrame, num_segments: int = 5, seed: int = 42
) -> DataFrame:
    """Add a zero-based ``segment`` column using k-means on the unscaled shares. All areas are weighted equally."""
    points = materialize(profiles, "area_profiles").withColumn(
        "features", array_to_vector(F.array(*PROFILE_FEATURES))
    )
    num_clusters = (
        points.select(*PROFILE_FEATURES).distinct().limit(num_segments).count()
    )
    if num_clusters < 2:
        return add_columns(points.drop("features"), segment="0")
    for attempt in range(MAX_STARTS):
        estimator = KMeans(
            k=num_clusters,
            predictionCol="segment",
            seed=seed + attempt,
            initSteps=2 + attempt,
        )
        model = estimator.setMaxIter(300).setTol(1e-5).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model.transform(points).drop("features")
    raise DataError(
        f"k-means left one of {num_clusters} segments empty in each of {MAX_STARTS} starts"
    )
