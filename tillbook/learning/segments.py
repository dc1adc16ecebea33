"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    datediff,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tillbook.operators.shaping import deduplicate
from tillbook.retail.orders import exclude_cancelled, exclude_walk_ins
from tillbook.workspace import checkpoint

_RFM_COLUMNS = ("idle_days", "order_count", "spend")


def compute_customer_rfm(orders: DataFrame, today: date) -> DataFrame:
    """Compute each customer's days since last order, order count and total spend."""
    valid_orders = deduplicate(
        exclude_cancelled(exclude_walk_ins(orders)),
        "order_id",
        "customer_id",
        "ts",
        "amount_total",
    )
    return valid_orders.groupBy("customer_id").agg(
        datediff(lit(today), F.max("ts").cast("date")).alias("idle_days"),
        count("*").alias("order_count"),
        F.sum("amount_total").alias("spend"),
    )


def _log_scale(col_name: str) -> Column:
    return log1p(greatest(col(col_name).cast("double"), lit(0.0)))


def segment_customers(
    orders: DataFrame, today: date, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return the output of `compute_customer_rfm` with a `segment` column, numbered from 1 for the lowest spenders.

    Segments are k-means clusters of the RFM features. The features are log-transformed and standardised so
    that a few large customers and the currency scale do not dominate the clustering.
    """
    rfm = checkpoint(compute_customer_rfm(orders, today))
    log_features = [_log_scale(col_name) for col_name in _RFM_COLUMNS]
    stats = rfm.agg(
        *(struct(avg(feature), stddev_pop(feature)) for feature in log_features)
    ).first()
    if stats[0][0] is None:
        return rfm.withColumn("segment", lit(None).cast("int"))

    scaled_features = array(
        *(
            (feature - mean) / (stddev or 1.0)
            for feature, (mean, stddev) in zip(log_features, stats)
        )
    )
    featurized = rfm.withColumn("point", array_to_vector(scaled_features))
    model = KMeans(
        featuresCol="point",
        predictionCol="cluster",
        k=num_segments,
        seed=seed,
        tol=0.02,
    ).fit(featurized)

    centroids = model.clusterCenters()
    clusters_by_spend = sorted(
        range(len(centroids)), key=lambda cluster: tuple(reversed(centroids[cluster]))
    )
    cluster_to_segment = lit(
        [clusters_by_spend.index(cluster) + 1 for cluster in range(len(centroids))]
    )
    return model.transform(featurized).select(
        *rfm.columns, cluster_to_segment[col("cluster")].alias("segment")
    )
