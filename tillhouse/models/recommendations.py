"""Cluster-based product recommendations.

Customers are clustered by the products they have bought. Each cluster ranks the whole catalogue by how many
of its members bought a product, and a customer is recommended the top products they have not bought. A customer
with n purchased products has at least ten new ones in the top n + 10, so no customer is ever scored against the
whole catalogue and the cost scales only with the purchase history.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import safe_divide
from tillhouse.models.training import repartition_deterministically
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import top_n_per_group, with_row_number
from tillhouse.runtime.scratch import materialize

NUM_RECOMMENDATIONS = 10
NUM_TASTE_CLUSTERS = 32
# Pseudo-count of average customers added to each cluster, shrinking small clusters towards global popularity.
_PRIOR_CUSTOMERS = 30


def recommend(
    history: DataFrame,
    top_n: int = NUM_RECOMMENDATIONS,
    num_clusters: int = NUM_TASTE_CLUSTERS,
    num_features: int = 1 << 15,
) -> DataFrame:
    """Recommend products from the history that each customer has not bought, ranked by ``place``.

    The ``score`` is the estimated share of similar customers who have bought the product. ``num_clusters`` is
    capped at the number of distinct purchase sets. For clustering, products are hashed into ``num_features``
    features, which bounds the size of a customer's vector however many products they have bought.
    """
    purchases = materialize(history.select("customer_id", "stock_code").distinct())
    assignments = materialize(_cluster_customers(purchases, num_clusters, num_features))
    rankings = _rank_products_by_cluster(purchases, assignments)

    candidate_ranks = F.sequence(F.lit(1), F.col("products") + top_n)
    candidates = assignments.select(
        "customer_id", "taste", F.explode(candidate_ranks).alias("rank")
    )
    scored = lookup_join(
        candidates, rankings, ["taste", "rank"], spread_by="customer_id"
    )
    top_products = top_n_per_group(
        scored.join(purchases, purchases.columns, "left_anti"),
        ["customer_id"],
        top_n,
        ["rank"],
    )
    return top_products.select("customer_id", "place", "stock_code", "score")


def evaluate_recommendations(
    recommendations: DataFrame, holdout: DataFrame
) -> DataFrame:
    """Return one row with the counts of ``suggestions`` and ``hits`` (bought in the holdout), and the ``hit_rate``."""
    purchases = holdout.select(
        "customer_id", "stock_code", F.lit(True).alias("is_hit")
    ).distinct()
    return recommendations.join(purchases, ["customer_id", "stock_code"], "left").agg(
        F.count("*").alias("suggestions"),
        F.count("is_hit").alias("hits"),
        safe_divide(F.count("is_hit"), F.count("*")).alias("hit_rate"),
    )


def _cluster_customers(
    purchases: DataFrame, num_clusters: int, num_features: int
) -> DataFrame:
    """Return each customer's cluster (``taste``) and number of ``products``, using k-means with cosine distance."""
    product_hash = F.pmod(F.xxhash64("stock_code"), 4 * num_features)
    customers = materialize(
        purchases.groupBy("customer_id").agg(
            F.collect_set(product_hash).alias("terms"), F.count("*").alias("products")
        )
    )
    vectors = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=num_features, binary=True
    ).transform(customers)
    # Deduplicate identical vectors into one weighted point, so the initial centroids are always distinct.
    distinct_vectors = vectors.groupBy("features").agg(
        F.count("*").alias("weight"), F.min("customer_id").alias("customer_id")
    )
    num_distinct = distinct_vectors.count()
    num_clusters = min(num_clusters, num_distinct)
    if num_clusters < 2:
        return customers.select("customer_id", "products", F.lit(0).alias("taste"))

    kmeans = KMeans(
        k=num_clusters,
        distanceMeasure="cosine",
        weightCol="weight",
        initMode="random",
        maxIter=8,
        seed=0,
    )
    clustered = kmeans.fit(
        repartition_deterministically(distinct_vectors, num_distinct, "customer_id")
    ).transform(vectors)
    return clustered.selectExpr("customer_id", "products", "prediction AS taste")


def _rank_products_by_cluster(
    purchases: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Compute every product's ``score`` and ``rank`` in each cluster."""
    # Safe to collect: at most one row per cluster.
    cluster_sizes = dict(assignments.groupBy("taste").count().collect()) or {0: 0}
    clustered = lookup_join(
        purchases,
        assignments.select("customer_id", "taste"),
        ["customer_id"],
        spread_by="stock_code",
    )
    counts = clustered.groupBy("stock_code", "taste").count()
    buyer_counts = counts.groupBy("stock_code").agg(
        F.map_from_entries(F.collect_list(F.struct("taste", "count"))).alias(
            "by_taste"
        ),
        F.sum("count").alias("all"),
    )
    size_by_cluster = F.map_from_arrays(
        F.lit(list(cluster_sizes)), F.lit(list(cluster_sizes.values()))
    )
    cluster_buyers = F.coalesce(F.try_element_at("by_taste", F.col("taste")), F.lit(0))
    prior_buyers = _PRIOR_CUSTOMERS * safe_divide(
        F.col("all"), F.lit(sum(cluster_sizes.values()))
    )
    scores = buyer_counts.select(
        "*", F.explode(size_by_cluster).alias("taste", "size")
    ).select(
        "taste",
        "stock_code",
        ((cluster_buyers + prior_buyers) / (F.col("size") + _PRIOR_CUSTOMERS)).alias(
            "score"
        ),
    )
    return with_row_number(
        scores, "rank", [F.desc("score"), "stock_code"], keys=["taste"]
    )
