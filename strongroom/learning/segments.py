"""Segment customers with k-means on each customer's share of payments per category.

Categories are unvalidated text with unbounded cardinality, so they are indexed through a join and
profiles are sparse, holding only the categories in which the customer has payments.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrays_zip,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    from_json,
    inline,
    lit,
    sort_array,
    sqrt,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import StructType

from strongroom.analytics.payments import completed
from strongroom.functions.text import is_non_empty
from strongroom.operators.joins import skew_join
from strongroom.operators.ordered import row_number, with_window_measures
from strongroom.sources.scratch import materialize

MIN_PAYMENTS = 5


def segment_customers(payments: DataFrame, num_segments: int) -> DataFrame:
    """Return the segment and centroid distance of each customer with enough completed payments."""
    profiles = materialize(_build_category_profiles(payments))
    (max_index,) = profiles.agg(F.max(array_max("axes"))).first()
    if max_index is None:
        assignments = profiles.withColumn("segment", lit(0))
    else:
        vectors = profiles.withColumn("features", _sparse_vector(max_index + 1))
        kmeans = KMeans(
            k=num_segments, predictionCol="segment", initSteps=4, maxIter=100, seed=0
        )
        assignments = materialize(
            kmeans.fit(vectors).transform(vectors).drop("features")
        )
    return _with_distances(_fill_empty_segments(assignments, num_segments)).select(
        "customer_id", "payment_count", "segment", "centre_distance"
    )


def _build_category_profiles(payments: DataFrame) -> DataFrame:
    """Build each customer's sparse profile: sorted category indices (`axes`) and their `shares`."""
    counts = materialize(
        completed(payments)
        .filter(is_non_empty("category"))
        .groupBy("customer_id", "category")
        .count()
    )
    categories = counts.selectExpr("category", "0 as everything").distinct()
    numbered = with_window_measures(
        categories, ["everything"], ["category"], place=row_number()
    )
    category_indices = materialize(
        numbered.selectExpr("category", "int(place - 1) as axis")
    )
    shares = transform("counts.count", lambda n: n / col("payment_count")).alias(
        "shares"
    )
    return (
        skew_join(counts, category_indices, ["category"])
        .groupBy("customer_id")
        .agg(
            F.sum("count").alias("payment_count"),
            sort_array(collect_list(struct("axis", "count"))).alias("counts"),
        )
        .filter(col("payment_count") >= MIN_PAYMENTS)
        .select(
            "customer_id", "payment_count", col("counts.axis").alias("axes"), shares
        )
    )


def _sparse_vector(size: int) -> Column:
    # Spark has no built-in function to create a sparse vector, but it can parse one from JSON.
    fields = expr(
        f"struct(0 as type, {size} as size, axes as indices, shares as `values`)"
    )
    vector_json = to_json(struct(fields.alias("vector")))
    return from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]


def _with_distances(assignments: DataFrame) -> DataFrame:
    """Add `centre_distance`, the Euclidean distance from each profile to its segment's centroid.

    Dimensions missing from a sparse profile contribute the centroid's squared norm over them.
    """
    coordinates = assignments.select(
        "customer_id",
        "segment",
        inline(arrays_zip("axes", "shares")).alias("axis", "share"),
    )
    segment_sizes = broadcast(assignments.groupBy("segment").count())
    sums = coordinates.groupBy("segment", "axis").agg(F.sum("share").alias("total"))
    centroids = materialize(
        sums.join(segment_sizes, "segment").selectExpr(
            "segment", "axis", "total / count as centre"
        )
    )
    squared_norm = F.sum(col("centre") ** 2)
    centroid_stats = centroids.groupBy("segment").agg(
        squared_norm.alias("square"), count("*").alias("breadth")
    )
    partial_distances = (
        skew_join(coordinates, centroids, ["segment", "axis"])
        .groupBy("customer_id")
        .agg(
            F.sum((col("share") - col("centre")) ** 2).alias("apart"),
            squared_norm.alias("covered"),
        )
    )
    remaining_squared_norm = expr(
        "if(size(axes) = breadth, 0, greatest(square - covered, 0))"
    )
    return (
        assignments.join(partial_distances, "customer_id")
        .join(broadcast(centroid_stats), "segment")
        .select(
            *assignments.columns,
            sqrt(col("apart") + remaining_squared_norm).alias("centre_distance"),
        )
    )


def _fill_empty_segments(assignments: DataFrame, num_segments: int) -> DataFrame:
    """Fill each segment that k-means left empty with the profile farthest from its centroid."""
    (used_segments,) = assignments.agg(collect_set("segment")).first()
    for segment in sorted(set(range(num_segments)) - set(used_segments)):
        candidates = _with_distances(assignments).filter("centre_distance > 1e-9")
        (farthest,) = candidates.agg(
            F.max(struct("centre_distance", "axes", "shares"))
        ).first()
        if farthest is None:
            break
        is_same_profile = (col("axes") == lit(farthest.axes)) & (
            col("shares") == lit(farthest.shares)
        )
        new_segment = when(is_same_profile, segment).otherwise(col("segment"))
        assignments = assignments.withColumn("segment", new_segment)
    return assignments
