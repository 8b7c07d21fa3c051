"""Models trained on order history: customer segmentation and repeat purchase prediction."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    floor,
    get,
    greatest,
    lit,
    log1p,
    stddev_pop,
    when,
)

from marketlens.functions.numbers import sum_money
from marketlens.operators.clustering import fit_k_means
from marketlens.plans.retail.marts import completed_sales
from marketlens.plans.retail.staging import COMPLETED, has_status
from marketlens.sources.workspace import materialize

_RFM_COLUMNS = ("recency_days", "completed_orders", "lifetime_revenue")

# Width, in standard deviations, of the grid cells used to bin customers for clustering.
_GRID_CELL_SIZE = 0.1


def purchase_profiles(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute RFM metrics per buyer. Recency is relative to the latest sale across all buyers."""
    sales = completed_sales(orders.dropna(subset=["customer_id", "order_date"]), items)
    buyers = materialize(
        sales.groupBy("customer_id").agg(
            F.max("order_date").alias("last_sale"),
            count_distinct("order_id").alias("completed_orders"),
            sum_money("amount").alias("lifetime_revenue"),
        ),
        "buyers",
    )
    recency = datediff(buyers.select(F.max("last_sale")).scalar(), "last_sale")
    return buyers.withColumn("recency_days", recency).select(
        "customer_id", *_RFM_COLUMNS
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, num_runs: int = 2
) -> DataFrame:
    """Add a ``cluster_id`` to ``purchase_profiles`` using k-means on standardised log features.

    The model is fitted on grid cells weighted by customer count, so iteration cost doesn't grow
    with the number of customers. Each customer is then assigned to the nearest centroid. Clusters
    are numbered by ascending revenue, so ids keep their meaning across runs.
    """
    log_features = [
        log1p(greatest(col(name).cast("double"), lit(0.0))) for name in _RFM_COLUMNS
    ]
    stats = profiles.select(
        *(array(avg(x), stddev_pop(x)) for x in log_features)
    ).first()
    if not any(stddev for _, stddev in stats):
        return profiles.withColumn("cluster_id", lit(0))
    z_scores = [
        (x - mean) / (stddev or 1.0) for x, (mean, stddev) in zip(log_features, stats)
    ]
    cells = profiles.groupBy(
        array(*(floor(x / _GRID_CELL_SIZE) for x in z_scores)).alias("cell")
    ).agg(
        array_to_vector(array(*map(avg, z_scores))).alias("features"),
        count("*").alias("size"),
    )
    cells = materialize(cells, "cells")
    num_features = lit(len(z_scores))
    model = fit_k_means(
        cells,
        "cell",
        num_features,
        num_runs,
        k=num_clusters,
        weightCol="size",
        tol=0.01,
    )
    features_df = profiles.withColumn("features", array_to_vector(array(*z_scores)))
    centroids = [tuple(centroid[::-1]) for centroid in model.clusterCenters()]
    cluster_ids = array(
        *(lit(sorted(centroids).index(centroid)) for centroid in centroids)
    )
    return model.transform(features_df).select(
        *profiles.columns, get(cluster_ids, "prediction").alias("cluster_id")
    )


def purchase_histories(orders: DataFrame, cutoff: date, months: int = 6) -> DataFrame:
    """Build per-customer features from completed orders before ``cutoff``, with a repeat label."""
    order_date = col("order_date")
    cutoff_date = lit(cutoff)
    completed = orders.filter(has_status(COMPLETED)).dropna(
        subset=["order_id", "customer_id", "order_date"]
    )
    days_before = when(order_date < cutoff_date, datediff(cutoff_date, order_date))
    per_order = completed.groupBy("customer_id", "order_id").agg(
        F.min(days_before).alias("days_before"),
        F.max(
            (order_date >= cutoff_date) & (order_date < add_months(cutoff_date, months))
        ).alias("is_repeat"),
    )
    histories = per_order.groupBy("customer_id").agg(
        count("days_before").alias("past_orders"),
        F.min("days_before").alias("recency_days"),
        F.max("days_before").alias("tenure_days"),
        count_if(col("days_before") <= 30 * months).alias("recent_orders"),
        F.max("is_repeat").alias("bought_again"),
    )
    return histories.filter(col("past_orders") > 0)


def predict_repeat_purchase(histories: DataFrame, is_held_out: Column) -> DataFrame:
    """Score ``purchase_histories`` with a logistic regression trained without the holdout set."""
    feature_cols = ("past_orders", "recent_orders", "recency_days", "tenure_days")
    dataset = materialize(histories.withColumn("is_held_out", is_held_out), "histories")
    dataset = dataset.withColumns(
        {
            "features": array_to_vector(array(*map(log1p, feature_cols))),
            "label": col("bought_again").cast("double"),
        }
    )
    train_df = dataset.filter(~col("is_held_out"))
    train_count, positive_count = train_df.select(
        count("*"), count_if("bought_again")
    ).first()
    if 0 < positive_count < train_count:
        dataset = (
            LogisticRegression(regParam=0.02, tol=1e-5).fit(train_df).transform(dataset)
        )
        probability = vector_to_array(col("probability"))[1]
    else:
        # Training needs both classes, so fall back to the Laplace-smoothed base rate.
        probability = lit((positive_count + 1) / (train_count + 2))
    return dataset.select(
        "customer_id",
        "past_orders",
        "recency_days",
        "bought_again",
        "is_held_out",
        probability.alias("repeat_probability"),
    )
