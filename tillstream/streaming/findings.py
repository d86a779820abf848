"""Jobs that append late-arriving lines and price anomalies to a side table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillstream.analytics.products import compute_median_prices
from tillstream.functions.dates import DAY_MS
from tillstream.functions.lines import IS_SALE
from tillstream.operators.codec import decode_valid_lines
from tillstream.operators.positions import partition_lookup_sql
from tillstream.plans.joins import join_lookup, checkpoint_with_size
from tillstream.plans.ordered import OFFSET_BLOCK_SQL, with_running_totals
from tillstream.plans.scratch import cached
from tillstream.schema import POSITION, POSITION_SCHEMA
from tillstream.sinks.tables import AppendTable
from tillstream.sources.dataset import load
from tillstream.sources.topics import Topic
from tillstream.storage import PathLike
from tillstream.streaming.jobs import TableJob
from tillstream.streaming.replay import run_on_snapshot


class LateArrivals(TableJob):
    """Flags lines dated more than a day before the latest date at any earlier offset in their partition.

    Dates that are null, negative or later than the message timestamp are ignored. Each partition's high
    watermark is committed together with the rows, so it survives restarts and rollbacks.
    """

    name = "late-arrivals"
    needs_offset_order = True
    ALLOWED_DELAY_MS = DAY_MS

    def __init__(self, topic: Topic, output: PathLike, checkpoint: PathLike, **options):
        super().__init__(topic, checkpoint, **options)
        schema = f"{POSITION_SCHEMA}, invoice_no string, invoice_date bigint, high_mark bigint, behind_ms bigint"
        self.table = AppendTable(self.spark, output, schema)

    def transform(self, messages_df: DataFrame) -> DataFrame:
        lines_df = decode_valid_lines(
            messages_df, ["invoice_no", "invoice_date"], keep=[*POSITION, "sent_at"]
        )
        return lines_df.where("invoice_date BETWEEN 0 AND unix_millis(sent_at)").drop(
            "sent_at"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df), self.table.commit(batch_id) as txn:
            watermarks = txn.receipt.setdefault("high_marks", {})
            last_offsets = txn.receipt.setdefault("last_offsets", {})
            late_df = (
                with_running_totals(
                    batch_df,
                    ["partition_no"],
                    OFFSET_BLOCK_SQL,
                    ["offset_no"],
                    high_mark=("max", "invoice_date"),
                )
                .withColumn(
                    "high_mark",
                    expr(f"greatest(high_mark, {partition_lookup_sql(watermarks)})"),
                )
                .withColumn("behind_ms", expr("high_mark - invoice_date"))
                .where(f"behind_ms > {self.ALLOWED_DELAY_MS}")
            )
            partition_stats_df = batch_df.groupBy("partition_no").agg(
                F.min("offset_no"), F.max("offset_no"), F.max("invoice_date")
            )
            for (
                partition_no,
                first_offset,
                last_offset,
                latest_date,
            ) in partition_stats_df.collect():
                partition = str(partition_no)
                if (
                    partition in last_offsets
                    and first_offset <= last_offsets[partition]
                ):
                    raise ValueError(
                        f"partition {partition} did not arrive in offset order at offset {first_offset}"
                    )
                watermarks[partition], last_offsets[partition] = (
                    max(latest_date, watermarks.get(partition, 0)),
                    last_offset,
                )
            late_df.write.parquet(str(txn.folder))


class PriceCheck(TableJob):
    """Flags sales of unknown products, and sales at more than four times or under a quarter of the usual price.

    `prices` is a static lookup of `usual_price` by `stock_code`. It is read once and never updated by the stream.
    """

    name = "price-check"
    FACTOR = 4

    def __init__(
        self,
        topic: Topic,
        output: PathLike,
        checkpoint: PathLike,
        prices: DataFrame,
        **options,
    ):
        super().__init__(topic, checkpoint, **options)
        schema = f"{POSITION_SCHEMA}, stock_code string, unit_price double, usual_price double, finding string"
        self.table = AppendTable(self.spark, output, schema)
        self.prices = checkpoint_with_size(prices.select("stock_code", "usual_price"))

    def transform(self, messages_df: DataFrame) -> DataFrame:
        lines_df = decode_valid_lines(
            messages_df, ["stock_code", "quantity", "unit_price"], keep=POSITION
        )
        return lines_df.where(f"stock_code IS NOT NULL AND {IS_SALE}").drop("quantity")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        finding_expr = f"""CASE WHEN usual_price IS NULL THEN 'unknown_product'
                           WHEN unit_price > usual_price * {self.FACTOR} THEN 'too_high'
                           WHEN unit_price * {self.FACTOR} < usual_price THEN 'too_low' END AS finding"""
        checked_df = join_lookup(
            batch_df, self.prices, ["stock_code"], "left", costly=True
        ).selectExpr("*", finding_expr)
        self.table.append(checked_df.where("finding IS NOT NULL"), batch_id)


def stream_late_arrivals(
    spark: SparkSession, data_dir: str, num_waves: int = 1
) -> DataFrame:
    """Return lines over a day behind their partition's watermark, to show which closed days need recomputing."""
    return run_on_snapshot(spark, data_dir, LateArrivals, num_waves).read()


def stream_price_check(
    spark: SparkSession, data_dir: str, num_waves: int = 1
) -> DataFrame:
    """Return sales on the topic whose product has no median price in the landed table or is priced far from it."""
    prices_df = compute_median_prices(load(spark, data_dir, "landed_lines"))
    return run_on_snapshot(
        spark, data_dir, partial(PriceCheck, prices=prices_df), num_waves
    ).read()
