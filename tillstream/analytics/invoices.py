"""Invoice headers, revenue rollups and return-to-sale matching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, struct

from tillstream.functions.dates import DAY_MS, utc_month
from tillstream.functions.lines import (
    IS_DATED,
    IS_RETURN,
    IS_SALE,
    RETURNS_AMOUNT,
    SALES_AMOUNT,
)
from tillstream.operators.as_of import with_total_as_of
from tillstream.plans.scratch import checkpoint_frame
from tillstream.sources.dataset import load


def headers(lines: DataFrame) -> DataFrame:
    """Aggregate totals per invoice, flagging invoices with multiple customers or countries as `conflicting`."""
    conflict_condition = (
        "min(customer_id) != max(customer_id) OR min(country) != max(country)"
    )
    return (
        lines.where("invoice_no IS NOT NULL")
        .groupBy("invoice_no")
        .agg(
            expr("count(*) AS line_count"),
            expr("count(DISTINCT stock_code) AS products"),
            expr(f"sum({SALES_AMOUNT}) AS sales_amount"),
            expr(f"sum({RETURNS_AMOUNT}) AS returns_amount"),
            expr("min(invoice_date) AS first_invoice_date"),
            expr("min(customer_id) AS customer_id"),
            expr("min(country) AS country"),
            expr(f"coalesce({conflict_condition}, false) AS conflicting"),
        )
    )


def revenue(lines: DataFrame) -> DataFrame:
    """Roll up sales and returns with valid dates at three grains: `country` within month, `month` and `total`."""
    # Pre-aggregate per invoice so the rollup and its distinct counts don't expand every line.
    invoice_totals = (
        lines.where(f"{IS_DATED} AND ({IS_SALE} OR {IS_RETURN})")
        .groupBy(
            utc_month("invoice_date").alias("invoice_month"),
            "country",
            expr("if(quantity > 0, invoice_no, NULL) AS sold_on"),
            expr("if(quantity > 0, customer_id, NULL) AS sold_to"),
        )
        .agg(
            expr(f"sum({SALES_AMOUNT}) AS sold"),
            expr(f"sum({RETURNS_AMOUNT}) AS returned"),
        )
    )
    # A rollup of empty input has no grand total, so add a zero-valued row with a null month.
    zero_row = lines.sparkSession.range(1, numPartitions=1).selectExpr(
        "0D AS sold", "0D AS returned"
    )
    return (
        invoice_totals.unionByName(zero_row, allowMissingColumns=True)
        .rollup("invoice_month", "country")
        .agg(
            expr(
                "CASE grouping_id() WHEN 0 THEN 'country' WHEN 1 THEN 'month' ELSE 'total' END AS grain"
            ),
            expr("sum(sold) AS sales_amount"),
            expr("sum(returned) AS returns_amount"),
            expr("count(DISTINCT sold_on) AS invoices"),
            expr("count(DISTINCT sold_to) AS customers"),
        )
        .where("invoice_month IS NOT NULL OR grain = 'total'")
        .select(
            "grain",
            "invoice_month",
            "country",
            "sales_amount",
            "returns_amount",
            "invoices",
            "customers",
        )
    )


def match_returns(lines: DataFrame) -> DataFrame:
    """As-of join each return to the customer's latest purchase of that product at or before the return, if any."""
    join_keys = ["customer_id", "stock_code"]
    valid_lines = lines.dropna(subset=["invoice_no", *join_keys]).where(IS_DATED)
    returns = checkpoint_frame(
        valid_lines.where(IS_RETURN).select(
            "invoice_no", *join_keys, "quantity", "invoice_date"
        )
    )
    sales = valid_lines.where(IS_SALE).withColumn(
        "sale", struct("invoice_date", "invoice_no", "quantity", "unit_price")
    )
    return with_total_as_of(
        returns, sales, join_keys, "invoice_date", "max", "sale"
    ).selectExpr(
        *returns.columns,
        "sale.invoice_no AS sale_invoice_no",
        "sale.quantity AS sale_quantity",
        "sale.unit_price AS sale_price",
        f"CAST((invoice_date - sale.invoice_date) DIV {DAY_MS} AS INT) AS days_held",
    )


def invoice_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild invoice headers from the landed table's denormalised lines."""
    return headers(load(spark, data_dir, "landed_lines"))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the landed table's revenue by month and country, with subtotals."""
    return revenue(load(spark, data_dir, "landed_lines"))


def return_to_sale_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return in the landed table to its most likely original sale."""
    return match_returns(load(spark, data_dir, "landed_lines"))
