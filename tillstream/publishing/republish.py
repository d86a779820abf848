"""Backfill a topic from the landed table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, struct

from tillstream.functions.lines import LOAD_MONTH
from tillstream.operators.codec import clean_lines, decode_messages, encode_lines
from tillstream.plans.progress import ProgressLogger
from tillstream.plans.scratch import new_run_folder
from tillstream.schema import LINE_COLUMNS, POSITION
from tillstream.sources.dataset import load
from tillstream.sources.topics import MessageLog, WritableTopic

log = logging.getLogger(__name__)


def _get_publishable_lines(lines: DataFrame) -> DataFrame:
    return clean_lines(lines).dropna(subset=["invoice_no", "stock_code"])


def republish_lines(lines: DataFrame, topic: WritableTopic) -> int:
    """Publish lines with an invoice number and stock code in the producer's format and return the message count."""
    sent_count = topic.append(
        encode_lines(_get_publishable_lines(lines)), progress=ProgressLogger()
    )
    log.info("sent %d messages", sent_count)
    return sent_count


def simulate_republish(lines: DataFrame) -> DataFrame:
    """Compute message counts and sizes per processing month without publishing anything.

    Each message is also decoded as a round-trip check. `altered` counts messages that would differ
    from their source line after ingestion.
    """
    publishable_df = _get_publishable_lines(lines).withColumns(
        {"load_month": expr(LOAD_MONTH), "line": struct(*LINE_COLUMNS)}
    )
    round_trip_df = clean_lines(
        decode_messages(encode_lines(publishable_df, keep=["load_month", "line"]))
    )
    return round_trip_df.groupBy("load_month").agg(
        expr("count(*) AS messages"),
        expr("sum(octet_length(msg_key)) AS key_bytes"),
        expr("sum(octet_length(msg_value)) AS value_bytes"),
        expr("max(octet_length(msg_value)) AS largest_value"),
        count_if(col("line") != struct(*LINE_COLUMNS)).alias("altered"),
    )


def republish_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the expected topic size and serialization round-trip mismatches for the landed table."""
    return simulate_republish(load(spark, data_dir, "landed_lines"))


def table_republish_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the landed table to a new message log and return its messages."""
    topic = MessageLog(spark, new_run_folder(spark, "republish") / "log")
    republish_lines(load(spark, data_dir, "landed_lines"), topic)
    return topic.read().selectExpr(
        *POSITION, "CAST(msg_key AS STRING) AS msg_key", "msg_value"
    )
