"""Streaming aggregations over the topic, each maintained incrementally in a table.

Watermarks are deliberately omitted: invoice lines can arrive months late and must all be counted. State
is as large as the result, and each batch writes only the rows it changed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct, window

from tillstream.functions.lines import (
    AMOUNT,
    INVOICE_DAY,
    IS_DATED,
    IS_SALE,
    RETURNS_AMOUNT,
    SALES_AMOUNT,
)
from tillstream.operators.codec import decode_messages, decode_valid_lines
from tillstream.schema import SEND_ORDER
from tillstream.sinks.merging import UpsertTable, AggregateTable
from tillstream.sources.topics import Topic
from tillstream.storage import PathLike
from tillstream.streaming.jobs import TableJob
from tillstream.streaming.replay import run_on_snapshot


def _extract_dated_sales(messages: DataFrame, field: str) -> DataFrame:
    lines = decode_valid_lines(
        messages, [field, "quantity", "invoice_date", "unit_price"]
    )
    return lines.where(f"{IS_SALE} AND {IS_DATED}")


class RunningAggregate(TableJob):
    """A streaming aggregation whose changed rows are upserted into a table by `keys`."""

    output_mode = "update"
    keeps_state = True
    schema: str
    keys: tuple[str, ...]

    def __init__(self, topic: Topic, output: PathLike, checkpoint: PathLike, **options):
        super().__init__(topic, checkpoint, **options)
        self.table = UpsertTable(self.spark, output, self.schema, self.keys)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id)


class HourlyRevenue(RunningAggregate):
    """Aggregates sales by invoice hour and country. Late lines update their event-time window."""

    name = "hourly-revenue"
    schema = "window_start timestamp, country string, sale_lines bigint, units bigint, sales_amount double"
    keys = ("window_start", "country")

    def transform(self, messages: DataFrame) -> DataFrame:
        # Windowing adds its own filter, which may evaluate the timestamp before undated lines are dropped.
        sold_at = expr(f"timestamp_millis(if({IS_DATED}, invoice_date, NULL))")
        return (
            _extract_dated_sales(messages, "country")
            .withColumn("sold_at", sold_at)
            .groupBy(window("sold_at", "1 hour"), "country")
            .agg(
                expr("count(*) AS sale_lines"),
                expr("sum(quantity) AS units"),
                expr(f"sum({AMOUNT}) AS amount"),
            )
            .selectExpr(
                "window.start AS window_start",
                "country",
                "sale_lines",
                "units",
                "amount AS sales_amount",
            )
        )


class SlidingDemand(TableJob):
    """Aggregates sales per product over seven-day windows that slide by one day.

    Spark's sliding window would duplicate every line seven times and keep each window in both the state
    store and the table. Instead, each batch is pre-aggregated by day and added to the stored totals.
    """

    name = "sliding-demand"
    WINDOW_DAYS = 7

    def __init__(self, topic: Topic, output: PathLike, checkpoint: PathLike, **options):
        super().__init__(topic, checkpoint, **options)
        self.table = AggregateTable(
            self.spark,
            output,
            "window_start date, stock_code string, units bigint, sale_lines bigint",
            keys=["window_start", "stock_code"],
            totals={"units": "sum", "sale_lines": "sum"},
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        return _extract_dated_sales(messages, "stock_code").where(
            "stock_code IS NOT NULL"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        by_product_day = batch_df.groupBy(
            "stock_code", expr(f"int({INVOICE_DAY}) AS day")
        )
        windows_df = (
            by_product_day.agg(
                expr("sum(quantity) AS units"), expr("count(*) AS sale_lines")
            )
            # Each product now has one row per day. Repartition so its windows are summed without another shuffle.
            .repartition("stock_code")
            .selectExpr(
                "*",
                f"explode(sequence(day - {self.WINDOW_DAYS - 1}, day)) AS first_day",
            )
            .selectExpr(
                "date_from_unix_date(first_day) AS window_start",
                "stock_code",
                "units",
                "sale_lines",
            )
        )
        self.table.add(windows_df, batch_id)


class CustomerAccounts(RunningAggregate):
    """Maintains running totals per customer. The `last_` columns use send time, not arrival order."""

    name = "customer-accounts"
    schema = (
        "customer_id string, line_count bigint, sales_amount double, returns_amount double, "
        "last_invoice_no string, last_country string, last_sent_at timestamp"
    )
    keys = ("customer_id",)

    def transform(self, messages: DataFrame) -> DataFrame:
        fields = ["invoice_no", "quantity", "unit_price", "customer_id", "country"]
        return (
            decode_valid_lines(messages, fields, keep=SEND_ORDER)
            .where("customer_id IS NOT NULL")
            .groupBy("customer_id")
            .agg(
                expr("count(*) AS line_count"),
                expr(f"sum({SALES_AMOUNT}) AS sales_amount"),
                expr(f"sum({RETURNS_AMOUNT}) AS returns_amount"),
                F.max(struct(*SEND_ORDER, "invoice_no", "country")).alias("latest"),
            )
            .selectExpr(
                "*",
                *(
                    f"latest.{name} AS last_{name}"
                    for name in ("invoice_no", "country", "sent_at")
                ),
            )
            .drop("latest")
        )


class BadRateAlerts(RunningAggregate):
    """Tracks the hourly decode failure rate by send time. Tombstones are not errors and are excluded."""

    name = "bad-rate-alerts"
    schema = "window_start timestamp, messages bigint, bad_messages bigint, bad_share double, alert boolean"
    keys = ("window_start",)

    # Alert when an hour has at least MIN_MESSAGES messages and its failure rate exceeds MAX_BAD_PERCENT.
    MIN_MESSAGES = 10
    MAX_BAD_PERCENT = 10

    def transform(self, messages: DataFrame) -> DataFrame:
        return (
            decode_messages(messages.where("msg_value IS NOT NULL"), fields=())
            .groupBy(window("sent_at", "1 hour"))
            .agg(expr("count(*) AS messages"), expr("count(reason) AS bad_messages"))
            .selectExpr(
                "window.start AS window_start",
                "messages",
                "bad_messages",
                "bad_messages / messages AS bad_share",
                f"messages >= {self.MIN_MESSAGES} AND 100 * bad_messages > {self.MAX_BAD_PERCENT} * messages AS alert",
            )
        )


def stream_hourly_revenue(
    spark: SparkSession, data_dir: str, num_waves: int = 1
) -> DataFrame:
    """Stream the topic and return sales by invoice hour and country, including all late-arriving lines."""
    return run_on_snapshot(spark, data_dir, HourlyRevenue, num_waves).read()


def stream_sliding_product_demand(
    spark: SparkSession, data_dir: str, num_waves: int = 1
) -> DataFrame:
    """Stream the topic and return product demand over seven-day sliding windows, for restocking."""
    return run_on_snapshot(spark, data_dir, SlidingDemand, num_waves).read()


def stream_customer_totals_upsert(
    spark: SparkSession, data_dir: str, num_waves: int = 1
) -> DataFrame:
    """Stream the topic and return the upserted running totals, one row per customer."""
    return run_on_snapshot(spark, data_dir, CustomerAccounts, num_waves).read()


def stream_bad_rate_alerts(
    spark: SparkSession, data_dir: str, num_waves: int = 1
) -> DataFrame:
    """Stream the topic and return hourly decode failure rates, with an alert flag to catch faulty producers."""
    return run_on_snapshot(spark, data_dir, BadRateAlerts, num_waves).read()
