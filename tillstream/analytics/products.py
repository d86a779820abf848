"""Product dimension, price history and best-seller rankings derived from invoice lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillstream.functions.dates import utc_day, utc_month
from tillstream.functions.lines import IS_DATED, IS_SALE
from tillstream.functions.text import ascii_upper
from tillstream.operators.groups import compute_lower_median
from tillstream.plans.joins import join_large
from tillstream.plans.scratch import checkpoint_frame, new_run_folder
from tillstream.sinks.tables import save_table
from tillstream.sources.dataset import load


def filter_product_sales(lines: DataFrame) -> DataFrame:
    """Return sales with a non-null stock code."""
    return lines.where(f"stock_code IS NOT NULL AND {IS_SALE}")


def compute_median_prices(lines: DataFrame) -> DataFrame:
    """Compute the lower median sale price for each `stock_code`."""
    return compute_lower_median(
        filter_product_sales(lines), ["stock_code"], "unit_price", "usual_price"
    )


def product_table(lines: DataFrame) -> DataFrame:
    """Return one row per case-insensitive stock code, with its most frequent title and median price."""
    variants = checkpoint_frame(
        filter_product_sales(lines)
        .groupBy("stock_code", "description", "unit_price")
        .agg(expr("count(*) AS lines"), expr("sum(quantity) AS units"))
        .withColumn("product_code", ascii_upper("stock_code"))
    )
    titles = (
        variants.groupBy("product_code", "description")
        .agg(expr("sum(lines) AS lines"), expr("sum(units) AS units"))
        .groupBy("product_code")
        .agg(
            expr(
                "min(nvl2(description, struct(-lines, description), NULL)).description AS title"
            ),
            expr("count(description) AS title_variants"),
            expr("sum(lines) AS sale_lines"),
            expr("sum(units) AS units"),
        )
    )
    median_prices = compute_lower_median(
        variants, ["product_code"], "unit_price", "usual_price", weight="lines"
    )
    products = join_large(titles, median_prices, ["product_code"])
    return products.select(
        "product_code", "title", "title_variants", "usual_price", "sale_lines", "units"
    )


def price_periods(lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each product's most frequent daily price."""
    daily_prices = (
        filter_product_sales(lines)
        .where(IS_DATED)
        .groupBy("stock_code", utc_day("invoice_date").alias("day"), "unit_price")
        .count()
        .groupBy("stock_code", "day")
        .agg(expr("max(struct(count, unit_price)).unit_price AS unit_price"))
    )
    # Each window partition has at most one row per calendar day, regardless of sales volume.
    product_window = "OVER (PARTITION BY stock_code ORDER BY day)"
    return (
        daily_prices.selectExpr(
            "*",
            f"unit_price IS DISTINCT FROM lag(unit_price) {product_window} AS changed",
            f"row_number() {product_window} AS day_no",
            "count(*) OVER (PARTITION BY stock_code) + 1 AS end_no",
        )
        .where("changed")
        .selectExpr(
            "stock_code",
            "day AS valid_from",
            f"lead(day) {product_window} AS valid_to",
            "unit_price",
            f"coalesce(lead(day_no) {product_window}, end_no) - day_no AS selling_days",
        )
    )


def best_sellers(lines: DataFrame, places: int = 10) -> DataFrame:
    """Return the top `places` products by units sold per month and country, with their share of that group's units."""
    product_units = checkpoint_frame(
        filter_product_sales(lines)
        .where(IS_DATED)
        .groupBy(
            utc_month("invoice_date").alias("invoice_month"), "country", "stock_code"
        )
        .agg(expr("sum(quantity) AS units"))
        .selectExpr("struct(invoice_month, country) AS market", "stock_code", "units")
    )
    # Spark applies the rank limit in each task before the shuffle, so even a large market shuffles few rows.
    rank_sql = "row_number() OVER (PARTITION BY market ORDER BY units DESC, stock_code)"
    top_products = product_units.withColumn("product_rank", expr(rank_sql)).where(
        f"product_rank <= {places}"
    )
    market_totals = product_units.groupBy("market").agg(expr("sum(units) AS all_units"))
    ranked = join_large(top_products, market_totals, ["market"])
    return ranked.selectExpr(
        "market.*",
        "product_rank",
        "stock_code",
        "units",
        "units / all_units AS unit_share",
    )


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the product dimension, with a canonical title and median price for each stock code."""
    return save_table(
        product_table(load(spark, data_dir, "landed_lines")),
        new_run_folder(spark, "products") / "products",
    )


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save each product's price history as validity periods."""
    return save_table(
        price_periods(load(spark, data_dir, "landed_lines")),
        new_run_folder(spark, "prices") / "history",
    )


def top_products_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products per month and country, with their share of units sold."""
    return best_sellers(load(spark, data_dir, "landed_lines"))
