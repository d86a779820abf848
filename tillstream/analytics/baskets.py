"""Market basket analysis. A basket is the set of distinct stock codes sold on one invoice."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from tillstream.analytics.products import filter_product_sales
from tillstream.operators.cooccurrence import find_frequent_pairs
from tillstream.operators.itemsets import find_frequent_itemsets
from tillstream.plans.scratch import checkpoint_frame
from tillstream.sources.dataset import load


def get_basket_items(lines: DataFrame) -> DataFrame:
    """Return one row per distinct (`basket`, `item`) pair."""
    invoiced_sales = filter_product_sales(lines).where("invoice_no IS NOT NULL")
    return invoiced_sales.selectExpr(
        "invoice_no AS basket", "stock_code AS item"
    ).distinct()


def pair_rules(lines: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Return product pairs found in at least `min_baskets` baskets, with confidence in both directions and lift."""
    pairs, total_baskets = find_frequent_pairs(get_basket_items(lines), min_baskets)
    return pairs.selectExpr(
        "item_a AS product_a",
        "item_b AS product_b",
        "baskets",
        "baskets / baskets_a AS confidence_ab",
        "baskets / baskets_b AS confidence_ba",
        f"double(baskets) * {total_baskets} / (double(baskets_a) * baskets_b) AS lift",
    )


def product_sets(
    lines: DataFrame, min_support: Fraction = Fraction(1, 200), min_baskets: int = 10
) -> DataFrame:
    """Return itemsets of two or more products that meet both `min_support` (a basket fraction) and `min_baskets`."""
    basket_items = checkpoint_frame(get_basket_items(lines))
    total_baskets = basket_items.select("basket").distinct().count()
    frequent_itemsets = find_frequent_itemsets(
        basket_items, max(math.ceil(min_support * total_baskets), min_baskets)
    )
    return frequent_itemsets.selectExpr(
        "items AS products",
        "size(items) AS set_size",
        "baskets",
        f"baskets / {total_baskets} AS support",
    )


def basket_pair_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return association rules for product pairs that are bought together, with confidence and lift."""
    return pair_rules(load(spark, data_dir, "landed_lines"))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of two or more products as candidates for bundles."""
    return product_sets(load(spark, data_dir, "landed_lines"))
