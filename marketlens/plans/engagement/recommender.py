"""Job title recommendations based on the clicks of similar job seekers.

Accounts are clustered by the titles they were shown. Each account is recommended the most clicked
titles in its cluster, excluding those it has already clicked. No account is scored against all
titles, so the cost is linear in the number of impressions.
"""

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    collect_set,
    count_if,
    explode,
    least,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from marketlens.operators.clustering import fit_k_means
from marketlens.operators.joins import LookupTable, get_shuffle_partitions, skew_join
from marketlens.operators.reports import rank_by_count, top_n_per_group
from marketlens.plans.engagement.clicks import is_click, filter_job_seeker_traffic
from marketlens.sources.workspace import materialize

_PAGE_SIZE = 1_000
_GLOBAL_CLUSTER_ID = -1


def recommend_titles(
    impressions: DataFrame,
    top_n: int = 10,
    tastes: int = 32,
    num_features: int = 1 << 14,
) -> DataFrame:
    """Recommend ``top_n`` ranked titles to each account with at least one click.

    Candidates are titles clicked only by other accounts. When the account's cluster has too few,
    the globally most clicked titles are used as a fallback. An account gets fewer than ``top_n``
    only when no candidates remain.

    ``tastes`` is the maximum number of clusters and must be at least 2. For clustering, titles are
    hashed into ``num_features`` dimensions, which should grow with the number of titles.
    """
    views = materialize(
        filter_job_seeker_traffic(impressions)
        .dropna(subset=["account_id", "title_id"])
        .groupBy("account_id", "title_id")
        .agg(F.max(is_click()).alias("is_click")),
        "title-views",
    )
    accounts = _cluster_accounts(views, tastes, num_features)
    clicks = views.filter("is_click").drop("is_click")
    clicker_counts = materialize(
        skew_join(clicks, accounts, ["account_id"])
        .withColumn("chart", explode(array("taste", lit(_GLOBAL_CLUSTER_ID))))
        .groupBy("chart", "title_id")
        .count(),
        "title-clickers",
    )
    rankings = LookupTable(
        rank_by_count(clicker_counts, "chart", "count", "title_id", "place")
    )
    ranking_sizes = (
        clicker_counts.groupBy("chart").count().toDF("taste", "chart_length")
    )
    ranks = _candidate_ranks(
        LookupTable(ranking_sizes, expands=False).join_to(accounts, ["taste"]), top_n
    )
    candidates = (
        rankings.join_to(ranks, ["chart", "place"])
        .join(clicks, ["account_id", "title_id"], "left_anti")
        .groupBy("account_id", "title_id")
        .agg(F.min("preference").alias("preference"))
    )
    top_titles = top_n_per_group(
        candidates, ["account_id"], [asc("preference")], top_n, "title_rank"
    )
    return top_titles.select("account_id", "title_rank", "title_id")


def _candidate_ranks(accounts: DataFrame, top_n: int) -> DataFrame:
    """Generate the popularity ranks to look up per account, with a ``preference`` sort key.

    Each clicked title excludes at most one candidate, so ``top_n + clicked_titles`` ranks always
    suffice. Ranks are generated in pages to spread a bot account's long list across many tasks.
    """
    max_rank = col("clicked_titles") + top_n
    cluster_id = col("taste")
    page_start = col("first")
    with_fallback = when(
        max_rank > col("chart_length"), array(cluster_id, lit(_GLOBAL_CLUSTER_ID))
    )
    preference = col("place") + when(col("chart") == cluster_id, 0).otherwise(max_rank)
    return (
        accounts.withColumn(
            "chart", explode(with_fallback.otherwise(array(cluster_id)))
        )
        .withColumn("first", explode(sequence(lit(1), max_rank, lit(_PAGE_SIZE))))
        .repartition(get_shuffle_partitions(accounts), "account_id", "first")
        .withColumn(
            "place",
            explode(sequence(page_start, least(page_start + _PAGE_SIZE - 1, max_rank))),
        )
        .select("account_id", "chart", "place", preference.alias("preference"))
    )


def _cluster_accounts(views: DataFrame, tastes: int, num_features: int) -> DataFrame:
    """Return the ``clicked_titles`` count and cluster id (``taste``) of each account with a click.

    Clusters come from k-means on the sets of viewed titles. Titles are hashed before they are
    collected, which bounds the vector size even for bot accounts.
    """
    accounts = materialize(
        views.groupBy("account_id")
        .agg(
            count_if("is_click").alias("clicked_titles"),
            collect_set(pmod(xxhash64("title_id"), num_features).cast("string")).alias(
                "titles"
            ),
        )
        .filter(col("clicked_titles") > 0),
        "account-titles",
    )
    clustered = _assign_clusters(accounts, tastes, num_features)
    return materialize(
        clustered.select("account_id", "clicked_titles", "taste"), "tastes"
    )


def _assign_clusters(accounts: DataFrame, tastes: int, num_features: int) -> DataFrame:
    if accounts.isEmpty():
        return accounts.withColumn("taste", lit(0))
    vocabulary = list(map(str, range(num_features)))
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "titles", "features", binary=True
    )
    features_df = vectorizer.transform(accounts)
    # With fewer than k distinct points, each point becomes its own cluster.
    kmeans_params = {
        "k": tastes,
        "distanceMeasure": "cosine",
        "initMode": "random",
        "tol": 1e-3,
    }
    model = fit_k_means(
        features_df, "account_id", size("titles"), attempts=2, **kmeans_params
    )
    return model.transform(features_df).withColumnRenamed("prediction", "taste")
