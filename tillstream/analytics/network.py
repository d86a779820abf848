"""Graph analytics on products linked by shared descriptions or shared customers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillstream.analytics.products import filter_product_sales
from tillstream.operators.components import find_connected_components
from tillstream.operators.walks import compute_personalized_pagerank
from tillstream.plans.joins import join_lookup
from tillstream.plans.scratch import checkpoint_frame
from tillstream.sources.dataset import load


def alias_groups(lines: DataFrame) -> DataFrame:
    """Link stock codes by shared title and label each with its connected component's minimum code and size."""
    listings = checkpoint_frame(
        filter_product_sales(lines).select("stock_code", "description").distinct()
    )
    # Linking each code to the minimum code for its title yields the same components as linking all pairs.
    shared_titles = (
        listings.where("description IS NOT NULL")
        .groupBy("description")
        .agg(expr("min(stock_code) AS smaller"), expr("count(*) AS codes"))
        .where("codes > 1")
    )
    edges = join_lookup(listings, shared_titles, ["description"]).selectExpr(
        "stock_code AS node", "smaller"
    )
    components = find_connected_components(edges.where("node != smaller")).toDF(
        "stock_code", "group_code"
    )
    group_sizes = components.groupBy("group_code").agg(
        expr("count(*) + 1 AS group_size")
    )
    candidate_groups = components.union(listings.select("stock_code", "stock_code"))
    groups = candidate_groups.groupBy("stock_code").agg(
        expr("min(group_code) AS group_code")
    )
    groups_with_sizes = join_lookup(
        groups, group_sizes, ["group_code"], "left", costly=True
    )
    return groups_with_sizes.selectExpr(
        "stock_code", "group_code", "coalesce(group_size, 1) AS group_size"
    )


def closeness_to_best_seller(
    lines: DataFrame, jump: float = 0.15, tolerance: float = 0.001
) -> DataFrame:
    """Compute personalised PageRank for products, seeded at the product with the most customers.

    At each step, the random walk restarts at the seed with probability `jump`. Otherwise it moves to one
    of the current product's customers and then to one of that customer's products. A product's `score`
    is its stationary probability, to within a relative error of `tolerance`.
    """
    sales = filter_product_sales(lines).where("customer_id IS NOT NULL")
    edges = sales.selectExpr("stock_code AS item", "customer_id AS holder").distinct()
    return compute_personalized_pagerank(edges, jump, tolerance).toDF(
        "stock_code", "customers", "score"
    )


def product_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stock codes in the landed table that are relistings of the same product."""
    return alias_groups(load(spark, data_dir, "landed_lines"))


def related_products_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products in the landed table by personalised PageRank seeded at the best seller."""
    return closeness_to_best_seller(load(spark, data_dir, "landed_lines"))
