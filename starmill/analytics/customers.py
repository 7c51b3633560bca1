"""Customer account linking and RFM segmentation based on order history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    coalesce,
    count,
    datediff,
    expr,
    lit,
    to_date,
)

from starmill.operators.components import connected_components
from starmill.operators.joins import join_summary
from starmill.runtime import checkpoint

_FEATURES = (
    "log1p(recency_days)",
    "log1p(order_count)",
    "log1p(greatest(total_due, 0))",
)
_MIN_STDDEV = 1e-12


def group_customers_by_shared_card(order_headers: DataFrame) -> DataFrame:
    """Group customers transitively by shared card. Return each customer's group ID (lowest member ID) and size.

    Edges connect a card's users to its lowest customer ID, which avoids a pairwise explosion on heavily used cards.
    """
    card_customers = (
        order_headers.select("creditcardid", "customerid").dropna().distinct()
    )
    shared_cards = (
        card_customers.groupBy("creditcardid")
        .agg(F.min("customerid").alias("first_user"), count("*").alias("users"))
        .where("users > 1")
    )
    edges = join_summary(card_customers, shared_cards, ["creditcardid"])
    members = connected_components(edges.select("customerid", "first_user")).toDF(
        "customerid", "group_id"
    )
    group_sizes = members.groupBy("group_id").agg((count("*") + 1).alias("group_size"))
    customers = order_headers.select("customerid").dropna().distinct()
    grouped = customers.join(members, "customerid", "left").withColumn(
        "group_id", coalesce("group_id", "customerid")
    )
    with_sizes = join_summary(grouped, group_sizes, ["group_id"], "left")
    return with_sizes.selectExpr(
        "customerid", "group_id", "coalesce(group_size, 1) AS group_size"
    )


def compute_rfm_features(order_headers: DataFrame) -> DataFrame:
    """Compute RFM features for each customer with a dated order. Recency is relative to the latest order overall."""
    orders = order_headers.dropna(subset=["customerid", "orderdate"])
    latest_order_date = orders.select(to_date(F.max("orderdate"))).scalar()
    customer_stats = orders.groupBy("customerid").agg(
        expr("date(max(orderdate)) AS last_day"),
        expr("count(*) AS order_count"),
        expr("cast(coalesce(sum(totaldue), 0) AS decimal(38,4)) AS total_due"),
    )
    return customer_stats.select(
        "customerid",
        datediff(latest_order_date, "last_day").alias("recency_days"),
        "order_count",
        "total_due",
    )


def segment_customers(
    rfm: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Add `segment` using k-means on log-transformed, standardised RFM features. Segment 1 has the lowest spend."""
    rfm = checkpoint(rfm)
    feature_stats = rfm.selectExpr(
        *(f"struct(avg({feature}), stddev_pop({feature}))" for feature in _FEATURES)
    ).first()
    features = [
        (expr(feature) - mean) / stddev
        for feature, (mean, stddev) in zip(_FEATURES, feature_stats)
        if stddev and stddev > _MIN_STDDEV
    ]
    if not features:
        return rfm.withColumn("segment", lit(1))
    feature_vectors = rfm.select(array_to_vector(array(*features)).alias("features"))
    model = KMeans(k=num_segments, seed=seed, tol=0.01).fit(feature_vectors)

    def squared_distance(centroid: Sequence[float]) -> Column:
        return sum(
            (feature - float(coordinate)) ** 2
            for feature, coordinate in zip(features, centroid)
        )

    distances = array(
        *map(
            squared_distance,
            sorted(model.clusterCenters(), key=lambda centroid: centroid[-1]),
        )
    )
    return rfm.withColumn(
        "segment", array_position(distances, array_min(distances)).cast("int")
    )
