"""Customer RFM (recency, frequency, monetary) scoring and cohort retention."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, when

from tillstream.functions.dates import to_epoch_day, midnight_ms, utc_day
from tillstream.functions.lines import AMOUNT, INVOICE_DAY, IS_DATED, IS_SALE
from tillstream.plans.ordered import magnitude_block_sql, with_running_totals
from tillstream.plans.scratch import checkpoint_with_metrics
from tillstream.sources.dataset import load

# The day after the last date in the landed table.
REPORT_DAY = datetime.date(2023, 1, 1)


def filter_customer_sales(lines: DataFrame) -> DataFrame:
    """Return sales with a customer ID and a valid invoice date."""
    return lines.where(f"customer_id IS NOT NULL AND {IS_SALE} AND {IS_DATED}")


def compute_rfm_metrics(lines: DataFrame, as_of: datetime.date) -> DataFrame:
    """Compute each customer's days since last purchase, invoice count and total spend from sales before `as_of`."""
    return (
        filter_customer_sales(lines)
        .where(f"invoice_date < {midnight_ms(as_of)}")
        .groupBy("customer_id")
        .agg(
            F.expr(
                f"CAST({to_epoch_day(as_of)} - max({INVOICE_DAY}) AS INT) AS recency_days"
            ),
            F.expr("count(DISTINCT invoice_no) AS frequency"),
            F.expr(f"sum({AMOUNT}) AS monetary"),
        )
    )


def compute_rfm_scores(lines: DataFrame, as_of: datetime.date) -> DataFrame:
    """Return the output of `compute_rfm_metrics` with a quintile score from 1 to 5 for each metric.

    Ties get the same score. To avoid a global sort, cumulative counts are computed in blocks to find
    the minimum value for each score, and those fifteen thresholds are applied to every row.
    """
    rfm_metrics, counts = checkpoint_with_metrics(
        compute_rfm_metrics(lines, as_of), customers="count(*)"
    )
    ranking_exprs = {
        "r_score": f"double({to_epoch_day(as_of)} - recency_days)",
        "f_score": "double(frequency)",
        "m_score": "round(monetary, 4)",
    }
    stack_args = ", ".join(
        f"'{score_name}', {expr}" for score_name, expr in ranking_exprs.items()
    )
    value_counts = (
        rfm_metrics.selectExpr(f"stack(3, {stack_args}) AS (measure, merit)")
        .groupBy("measure", "merit")
        .count()
    )
    thresholds = (
        with_running_totals(
            value_counts,
            ["measure"],
            magnitude_block_sql("merit"),
            ["merit"],
            worse=("sum", "count"),
        )
        .where("worse > 0")
        .groupBy(
            F.expr(f"1 + 5 * worse DIV {max(counts['customers'], 1)} AS score"),
            "measure",
        )
        .agg(F.min("merit"))
        .collect()
    )
    score_columns = dict.fromkeys(ranking_exprs, lit(1))
    for score, score_name, threshold in sorted(thresholds):
        score_columns[score_name] = when(
            F.expr(ranking_exprs[score_name]) >= threshold, score
        ).otherwise(score_columns[score_name])
    return rfm_metrics.withColumns(score_columns)


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute monthly active customers and retention for cohorts defined by month of first purchase."""
    return (
        filter_customer_sales(lines)
        .withColumn("day", utc_day("invoice_date"))
        .groupBy("customer_id")
        # The collected set is bounded: valid invoice dates span at most 1,560 months.
        .agg(F.expr("collect_set(year(day) * 12 + month(day) - 1) AS months"))
        .selectExpr("array_min(months) AS cohort", "explode(months) AS month")
        .groupBy("cohort", "month")
        .agg(F.expr("count(*) AS active_customers"))
        .withColumn(
            "cohort_size", F.expr("max(active_customers) OVER (PARTITION BY cohort)")
        )
        .selectExpr(
            "format_string('%04d-%02d', cohort DIV 12, cohort % 12 + 1) AS cohort_month",
            "month - cohort AS months_since",
            "active_customers",
            "cohort_size",
            "active_customers / cohort_size AS retention",
        )
    )


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores from 1 to 5 for every customer as of the start of 2023."""
    return compute_rfm_scores(load(spark, data_dir, "landed_lines"), REPORT_DAY)


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly cohort retention for customers in the landed table."""
    return cohort_retention(load(spark, data_dir, "landed_lines"))
