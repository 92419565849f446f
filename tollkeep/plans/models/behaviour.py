"""Customer clustering by billing and payment behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollkeep.functions.billing import is_late
from tollkeep.plans.current import current_bills
from tollkeep.runtime import materialize
from tollkeep.sources.interfaces import HistorySource

FEATURES = ("late_share", "unpaid_share", "log_amount")


def build_payment_features(histories: HistorySource) -> DataFrame:
    """Compute each customer's late share, unpaid share and log mean amount over bills with a positive amount."""
    bill_count = F.expr("count(*)")
    return (
        current_bills(histories)
        .filter("customer_id IS NOT NULL AND bill_amount > 0")
        .groupBy("customer_id")
        .agg(
            (F.count_if(is_late()) / bill_count).alias("late_share"),
            F.expr("count_if(payment_date IS NULL) / count(*) AS unpaid_share"),
            F.expr("ln(double(sum(bill_amount)) / count(*)) AS log_amount"),
        )
    )


def cluster_customers(histories: HistorySource, num_clusters: int = 4) -> DataFrame:
    """Run k-means on the standardised output of :func:`build_payment_features` and add a ``cluster_id``.

    Clusters are numbered in ascending order of their centroid's ``late_share``.
    """
    customers = materialize(build_payment_features(histories))
    feature_stats = customers.selectExpr(
        *(f"array(avg({name}), stddev_pop({name}))" for name in FEATURES)
    ).first()
    if not any(stddev for _, stddev in feature_stats):
        return customers.withColumn("cluster_id", F.lit(0))

    standardised = [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, feature_stats, strict=True)
    ]
    features_df = customers.withColumn(
        "features", array_to_vector(F.array(*standardised))
    )
    model = KMeans(k=num_clusters, seed=0, tol=0.01, maxIter=50).fit(features_df)
    centroids = model.clusterCenters()
    cluster_order = sorted(range(len(centroids)), key=lambda i: tuple(centroids[i]))
    cluster_id = F.array_position(F.lit(cluster_order), F.col("prediction")) - 1
    return model.transform(features_df).select(
        *customers.columns, cluster_id.cast("int").alias("cluster_id")
    )
