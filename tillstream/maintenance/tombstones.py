"""Tombstone handling: log compaction of a keyed topic and erasure of deleted customers."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillstream.functions.lines import LOAD_MONTH
from tillstream.operators.groups import get_latest_per_key
from tillstream.plans.joins import join_lookup, checkpoint_with_size
from tillstream.plans.scratch import checkpoint_with_metrics, new_run_folder
from tillstream.schema import POSITION, SEND_ORDER
from tillstream.sinks.tables import save_table
from tillstream.sinks.working_copy import WorkingCopy
from tillstream.sources.dataset import load
from tillstream.sources.topics import MessageLog
from tillstream.storage import PathLike


def get_latest_messages(messages: DataFrame) -> DataFrame:
    """Return the latest message per key across all partitions, excluding null and tombstoned keys."""
    return get_latest_per_key(
        messages.where("msg_key IS NOT NULL"), ["msg_key"], SEND_ORDER
    ).where("msg_value IS NOT NULL")


def get_tombstoned_customers(messages: DataFrame) -> DataFrame:
    """Return the keys whose latest message is a tombstone, as `customer_id`."""
    keyed = messages.where("msg_key IS NOT NULL").selectExpr(
        "msg_key", *SEND_ORDER, "msg_value IS NULL AS tombstone"
    )
    tombstones = get_latest_per_key(keyed, ["msg_key"], SEND_ORDER).where("tombstone")
    return tombstones.selectExpr("CAST(msg_key AS STRING) AS customer_id")


class ErasureResult(NamedTuple):
    """The table after erasure, and the `erased_rows` count for each affected `customer_id`."""

    lines: DataFrame
    erased: DataFrame


def erase_customers(
    table: WorkingCopy, customers: DataFrame, audit_path: PathLike
) -> ErasureResult:
    """Hard-delete the customers' rows from the table, rewriting only the affected partitions.

    Per-customer row counts are written to `audit_path` before any rows are deleted.
    """
    customers = checkpoint_with_size(customers)
    rows_to_delete = join_lookup(
        table.partitioned(), customers, ["customer_id"], "semi"
    )
    counts, metrics = checkpoint_with_metrics(
        rows_to_delete.groupBy("customer_id", table.PARTITION).count(),
        partitions=f"collect_set({table.PARTITION})",
    )
    erased_counts = save_table(
        counts.groupBy("customer_id").agg(expr("sum(count) AS erased_rows")), audit_path
    )
    table.rewrite(
        metrics["partitions"],
        lambda df: join_lookup(df, customers, ["customer_id"], "anti"),
    )
    return ErasureResult(table.read(), erased_counts)


def topic_latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the invoice topic into a new log, preserving partitions and offsets, and return its messages."""
    snapshot = MessageLog(spark, new_run_folder(spark, "compacted-topic") / "log")
    snapshot.seed(get_latest_messages(load(spark, data_dir, "topic_messages")))
    return snapshot.read().select("msg_key", *POSITION, "sent_at", "msg_value")


def customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase tombstoned customers from a working copy of the landed table and return the remaining rows."""
    table = WorkingCopy(load(spark, data_dir, "landed_lines"), partition=LOAD_MONTH)
    tombstoned_customers = get_tombstoned_customers(
        load(spark, data_dir, "topic_messages")
    )
    return erase_customers(
        table, tombstoned_customers, new_run_folder(spark, "erasure") / "erased-rows"
    ).lines
