"""Cluster users who repeatedly fail on the same products, using connected components.

A single product, user or cluster can account for a large share of the edges. Joins on these skewed keys are
null-safe, which lets Spark split them (see :func:`tillwatch.operators.joins.with_group_aggregates`).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.rules import is_failed, is_settled
from tillwatch.operators.joins import null_safe_join, with_group_aggregates
from tillwatch.sources.sinks import store, store_shared
from tillwatch.sources.storage import Location
from tillwatch.workspace import new_run_folder


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's minimum parent, if it has one."""
    min_parents = (
        edges.groupBy("node")
        .agg(F.min("parent").alias("lowest"))
        .withColumnRenamed("node", "parent")
    )
    joined = null_safe_join(edges, min_parents, ["parent"], "left")
    return joined.select(
        "node", F.coalesce("lowest", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent and make its other parents children of that minimum."""
    child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    with_min_parent = with_group_aggregates(
        edges, ["node"], F.min("parent").alias("lowest")
    )
    return with_min_parent.select(
        child.alias("node"), F.col("lowest").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has exactly one edge."""
    endpoints = edges.select(F.posexplode(F.array("node", "parent")).alias("end", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.count("*").alias("edges"), (F.min("end") == 0).alias("has_parent")
    )
    return degrees.filter(F.col("has_parent") & (F.col("edges") > 1)).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite distinct ``(node, parent)`` edges, with ``parent < node``, to point at each component's minimum node.

    Implements the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). The iteration count grows logarithmically with path length, the edge count never
    grows, and a hub's neighbours are reduced with ``min`` rather than collected. Each iteration is written
    to the shared directory, which truncates the lineage and gives the optimiser accurate size statistics.
    """
    spark = edges.sparkSession
    path = new_run_folder(spark, "components")
    edges = store(edges, path)
    while not _is_star_forest(edges):
        prev_path = path
        path = new_run_folder(spark, "components")
        edges = store(_small_star(_large_star(edges)), path)
        Location(spark, prev_path).remove()
    return edges


def build_failure_edges(purchases: DataFrame, min_failures: int) -> DataFrame:
    """Return the user-product pairs with at least ``min_failures`` failures and no successes."""
    return (
        purchases.filter(is_settled())
        .dropna(subset=["user_id", "product_id"])
        .groupBy("user_id", "product_id")
        .agg((F.bool_and(is_failed()) & (F.count("*") >= min_failures)).alias("linked"))
        .filter("linked")
        .drop("linked")
    )


def find_failure_clusters(purchases: DataFrame, min_failures: int = 3) -> DataFrame:
    """Return each user from :func:`build_failure_edges` with their cluster's size and ID (its minimum user ID).

    Each product is represented by its minimum user ID, to which its other users are connected. This gives
    the same components as connecting every pair of users, with at most one edge per user-product pair.
    """
    failure_edges = store_shared(
        build_failure_edges(purchases, min_failures), "failure-links"
    )
    product_roots = failure_edges.groupBy("product_id").agg(
        F.min("user_id").alias("parent")
    )
    user_edges = null_safe_join(failure_edges, product_roots, ["product_id"]).select(
        F.col("user_id").alias("node"), "parent"
    )
    components = connected_components(
        user_edges.filter(F.col("parent") < F.col("node")).distinct()
    )

    users = (
        failure_edges.select("user_id", F.lit(0).alias("products"))
        .unionByName(
            product_roots.select(
                F.col("parent").alias("user_id"), F.lit(1).alias("products")
            )
        )
        .groupBy("user_id")
        .agg(F.sum("products").alias("products"))
        .join(components.withColumnRenamed("node", "user_id"), "user_id", "left")
        .withColumn("cluster_id", F.coalesce("parent", "user_id"))
    )
    size_aggs = (
        F.count("*").alias("cluster_users"),
        F.sum("products").alias("cluster_products"),
    )
    return with_group_aggregates(users, ["cluster_id"], *size_aggs).drop(
        "products", "parent"
    )
