"""Validate each return against the customer's recent purchases, regardless of message arrival order.

A stream-stream join would pair every return with every sale for the same customer and product, and
could bound its state only by dropping late data. This job stores aggregated purchases in a table instead.
Both of its tables are sorted by day, so each batch scans only the date ranges relevant to its lines.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set

from tillstream.functions.dates import DAY_MS, day_ranges_predicate
from tillstream.functions.lines import INVOICE_DAY, IS_DATED, IS_RETURN, IS_SALE, UNITS
from tillstream.operators.as_of import with_total_as_of
from tillstream.operators.codec import decode_valid_lines
from tillstream.plans.joins import join_lookup
from tillstream.plans.scratch import cached, checkpoint_with_metrics
from tillstream.schema import POSITION, POSITION_SCHEMA
from tillstream.sinks.merging import UpsertTable, AggregateTable
from tillstream.sources.topics import Topic
from tillstream.storage import PathLike
from tillstream.streaming.jobs import TableJob
from tillstream.streaming.replay import run_on_snapshot

# Length of the window in which a purchase covers returns. Both bounds are inclusive.
LOOKBACK_DAYS = 30
_LOOKBACK_MS = LOOKBACK_DAYS * DAY_MS

_JOIN_KEYS = ["customer_id", "stock_code"]
_LINE_KEYS = ["day", *_JOIN_KEYS, "invoice_date"]


class ReturnsCheck(TableJob):
    """Maintain one row per return with the units purchased in the preceding 30 days. Late sales update the row."""

    name = "returns-check"

    def __init__(self, topic: Topic, output: PathLike, checkpoint: PathLike, **options):
        super().__init__(topic, checkpoint, **options)
        line_schema = (
            "day bigint, customer_id string, stock_code string, invoice_date bigint"
        )
        self.table = UpsertTable(
            self.spark,
            output,
            f"{POSITION_SCHEMA}, {line_schema}, returned_units bigint, bought_units bigint, covered boolean",
            keys=POSITION,
            sort_by="day",
        )
        self.purchases = AggregateTable(
            self.spark,
            self.table.folder.sibling(".purchases"),
            f"{line_schema}, units bigint",
            keys=_LINE_KEYS,
            totals={"units": "sum"},
            sort_by="day",
        )
        self.side_tables = (self.purchases,)

    def transform(self, messages_df: DataFrame) -> DataFrame:
        lines_df = decode_valid_lines(
            messages_df,
            [*_JOIN_KEYS, "quantity", "invoice_date", "unit_price"],
            keep=POSITION,
        )
        valid_df = lines_df.dropna(subset=_JOIN_KEYS).where(
            f"{IS_DATED} AND ({IS_SALE} OR {IS_RETURN})"
        )
        return valid_df.selectExpr(
            *POSITION,
            *_JOIN_KEYS,
            "invoice_date",
            f"{INVOICE_DAY} AS day",
            f"{UNITS} AS units",
            "quantity > 0 AS sold",
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self.purchases.add(batch_df.where("sold"), batch_id)
            returns_df, metrics = checkpoint_with_metrics(
                self._returns_to_check(batch_df, batch_id), days="collect_set(day)"
            )
        recent_purchases_df = self.purchases.parts().where(
            day_ranges_predicate(
                "day", [(day - LOOKBACK_DAYS, day) for day in metrics["days"]]
            )
        )
        # Each purchase adds its units to the running total at purchase time and subtracts them on expiry.
        deltas_expr = (
            f"stack(2, invoice_date, units, invoice_date + {_LOOKBACK_MS + 1}, -units)"
        )
        deltas_df = recent_purchases_df.selectExpr(
            *_JOIN_KEYS, f"{deltas_expr} AS (invoice_date, bought_units)"
        )
        checked_df = (
            with_total_as_of(
                returns_df, deltas_df, _JOIN_KEYS, "invoice_date", "sum", "bought_units"
            )
            .fillna(0, "bought_units")
            .selectExpr("*", "bought_units >= returned_units AS covered")
        )
        self.table.upsert(checked_df, batch_id)

    def _returns_to_check(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Select this batch's returns, plus any stored returns that its sales may cover."""
        returns_df = batch_df.where("NOT sold").selectExpr(
            *POSITION, *_LINE_KEYS, "units AS returned_units"
        )
        if batch_id == 0:
            return returns_df
        sales_df = batch_df.where("sold")
        sale_days = sales_df.agg(collect_set("day")).first()[0]
        candidates_df = self.table.read(
            day_ranges_predicate(
                "day", [(day, day + LOOKBACK_DAYS) for day in sale_days]
            )
        )
        first_sales_df = sales_df.groupBy(*_JOIN_KEYS).agg(
            F.min("invoice_date").alias("first_sale")
        )
        recheck_df = join_lookup(
            candidates_df, first_sales_df, _JOIN_KEYS, costly=True
        ).where("first_sale <= invoice_date")
        return returns_df.union(recheck_df.select(*returns_df.columns))

    def read(self) -> DataFrame:
        return self.table.read().drop("day", "invoice_date")


def stream_returns_join(
    spark: SparkSession, data_dir: str, num_batches: int = 1
) -> DataFrame:
    """Check every return on the topic against the customer's purchases in the preceding 30 days."""
    return run_on_snapshot(spark, data_dir, ReturnsCheck, num_batches).read()
