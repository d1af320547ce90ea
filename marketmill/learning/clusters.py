"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.operators.filters import filter_not_null
from marketmill.session import checkpoint


def cluster_customers(
    dim_customers: DataFrame, num_clusters: int = 5, seed: int = 7
) -> DataFrame:
    """Assign each customer with a non-null `last_order_date` to a k-means `cluster`.

    `recency_days` is relative to the latest order in the dataset. Order count and lifetime value are long-tailed,
    so they are log-transformed. All three features are standardized so that none dominates the others.
    """
    columns = ("customer_key", "last_order_date", "total_orders", "lifetime_value")
    buyers = checkpoint(
        filter_not_null(dim_customers, "last_order_date").select(*columns).distinct()
    )
    last_order_day = F.unix_date(F.to_date("last_order_date"))
    max_order_day = buyers.select(F.max(last_order_day)).first()[0]
    rfm = buyers.select(
        "customer_key",
        ((max_order_day or 0) - last_order_day).alias("recency_days"),
        *columns[2:]
    )
    if max_order_day is None:
        return rfm.withColumn("cluster", F.lit(0))

    log_value = F.log1p(F.greatest("lifetime_value", F.lit(0)))
    features = rfm.withColumn(
        "raw",
        array_to_vector(F.array("recency_days", F.log1p("total_orders"), log_value)),
    )
    scaled = (
        StandardScaler(withMean=True, inputCol="raw", outputCol="features")
        .fit(features)
        .transform(features)
    )
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=30, tol=0.01, predictionCol="cluster"
    ).fit(scaled)
    return model.transform(scaled).select(*rfm.columns, "cluster")
