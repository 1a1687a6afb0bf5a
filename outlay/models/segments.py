"""K-means segmentation of suppliers by payment frequency, amount and regularity."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outlay.errors import DataQualityError
from outlay.functions.money import payment_aggregates, share, total
from outlay.operators.ranking import number_rows
from outlay.operators.skew import with_group_aggregates
from outlay.operators.star import MONTHLY, StarSchema, dated_facts
from outlay.sources.scratch import materialize, materialize_with_count

_NUM_FEATURES = 3
_CONVERGENCE_THRESHOLD = 0.98
_MAX_FIT_ATTEMPTS = 10


def aggregate_supplier_activity(star: StarSchema) -> DataFrame:
    """Aggregate dated, positive payments into a count, total and active months per supplier key."""
    payments = dated_facts(star).filter("amount > 0 AND supplier_key IS NOT NULL")
    monthly = payments.groupBy("supplier_key", *MONTHLY).agg(*payment_aggregates())
    return monthly.groupBy("supplier_key").agg(
        F.sum("payment_count").alias("payment_count"),
        total("total_spend").alias("total_spend"),
        F.count("*").alias("active_months"),
    )


def segment_suppliers(
    star: StarSchema, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return ``aggregate_supplier_activity`` with a k-means ``segment`` column.

    Segments are numbered from 1 by ascending payment frequency. The features are log payment count,
    log mean amount and active months, each standardised. If there are at most ``num_segments``
    distinct feature vectors, each gets its own segment.
    """
    activity = materialize(aggregate_supplier_activity(star), "activity")
    # Materialize because floating-point sums can differ in the last digit between evaluations.
    scaled = materialize(_with_scaled_features(activity), "located")
    points, num_points = materialize_with_count(
        scaled.groupBy("point").count(), "points"
    )
    if num_points <= num_segments:
        labelled = scaled.join(number_rows(points, "point", "segment"), "point")
    else:
        features = array_to_vector(F.col("point"))
        model = _fit_kmeans(points.withColumn("features", features), num_segments, seed)
        labelled = _assign_ordered_segments(
            model, scaled.withColumn("features", features)
        )
    return labelled.select(*activity.columns, F.col("segment").cast("int"))


def _assign_ordered_segments(model: KMeansModel, suppliers: DataFrame) -> DataFrame:
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = F.lit(
        [sorted(centroids).index(centroid) + 1 for centroid in centroids]
    )
    return model.transform(suppliers).withColumn(
        "segment", F.get(segment_ids, "cluster")
    )


def _with_scaled_features(activity: DataFrame) -> DataFrame:
    features = [
        F.log("payment_count"),
        F.log(share(F.col("total_spend") * 100, F.col("payment_count"))),
        F.col("active_months").cast("double"),
    ]
    with_stats = with_group_aggregates(
        activity,
        [],
        means=F.array(*map(F.avg, features)),
        spreads=F.array(
            *(F.when(F.max(col) > F.min(col), F.stddev_pop(col)) for col in features)
        ),
    )
    z_scores = (
        F.zeroifnull((feature - F.col("means")[i]) / F.col("spreads")[i])
        for i, feature in enumerate(features)
    )
    return with_stats.select(*activity.columns, F.array(*z_scores).alias("point"))


def _fit_kmeans(points: DataFrame, num_segments: int, seed: int) -> KMeansModel:
    """Fit k-means on weighted distinct points, retrying if it stops before converging."""
    kmeans = KMeans(
        k=num_segments,
        weightCol="count",
        predictionCol="cluster",
        maxIter=200,
        tol=0.01,
    )
    for attempt in range(_MAX_FIT_ATTEMPTS):
        model = kmeans.setSeed(seed + attempt).fit(points)
        if _has_converged(model.transform(points), num_segments):
            return model
        kmeans.setInitMode("random").setTol(0.0)
    raise DataQualityError(f"The suppliers do not settle into {num_segments} segments")


def _has_converged(clustered: DataFrame, num_segments: int) -> bool:
    """Check that no cluster is empty and nearly all suppliers are nearest their own centroid."""
    weight = F.col("count")
    features = [F.col("point")[i] for i in range(_NUM_FEATURES)]
    weighted_means = (F.sum(feature * weight) / F.sum(weight) for feature in features)
    centroids = sorted(clustered.groupBy("cluster").agg(*weighted_means).collect())
    if len(centroids) < num_segments:
        return False
    distances = F.array(
        *(
            sum((col - mean) ** 2 for col, mean in zip(features, means))
            for _, *means in centroids
        )
    )
    is_nearest = F.get(distances, "cluster") <= F.array_min(distances)
    return (
        clustered.agg(F.sum(F.when(is_nearest, weight)) / F.sum(weight)).first()[0]
        >= _CONVERGENCE_THRESHOLD
    )
