"""Topic audits: malformed messages, producer conformance, replays, offset gaps and partition skew."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, struct

from tillstream.functions.lines import MESSAGE_KEY
from tillstream.operators.codec import clean_lines, decode_messages
from tillstream.plans.joins import join_lookup
from tillstream.plans.ordered import OFFSET_BLOCK_SQL, with_running_totals
from tillstream.plans.scratch import checkpoint_frame
from tillstream.plans.sieves import Sieve, narrow_hash
from tillstream.schema import POSITION, TEXT_COLUMNS
from tillstream.sources.dataset import load


def stop_points(messages: DataFrame) -> DataFrame:
    """Return each partition's first malformed offset and the valid message counts before and after it."""
    partition_errors_df = (
        decode_messages(messages, fields=())
        .groupBy("partition_no")
        .agg(
            expr("min(nvl2(reason, offset_no, NULL)) AS stop_offset"),
            expr("count(reason) AS bad_messages"),
        )
    )
    # The second pass reads only the partition and offset columns.
    return (
        join_lookup(messages.select(*POSITION), partition_errors_df, ["partition_no"])
        .groupBy("partition_no", "stop_offset", "bad_messages")
        .agg(
            expr("count_if(offset_no >= stop_offset) AS unread"),
            expr("count(*) AS total"),
        )
        .withColumns(
            {
                "readable": expr("total - unread"),
                "blocked": expr("unread - bad_messages"),
            }
        )
        .select("partition_no", "stop_offset", "readable", "blocked", "bad_messages")
    )


def conformance_findings(messages: DataFrame) -> DataFrame:
    """Check decodable messages against the producer's output format and return one row per violation."""
    decoded_df = decode_messages(messages, TEXT_COLUMNS).where("reason IS NULL")
    conditions = {
        "missing_required": "invoice_no IS NULL OR stock_code IS NULL",
        "unclean_text": " OR ".join(
            f"sent.{name} IS DISTINCT FROM {name}" for name in TEXT_COLUMNS
        ),
        "wrong_key": f"msg_key IS DISTINCT FROM CAST({MESSAGE_KEY} AS BINARY)",
        "not_canonical": "NOT canonical",
    }
    findings_sql = ", ".join(
        f"if({condition}, '{finding}', NULL)"
        for finding, condition in conditions.items()
    )
    return (
        clean_lines(decoded_df.withColumn("sent", struct(*TEXT_COLUMNS)))
        .selectExpr(*POSITION, f"explode(array({findings_sql})) AS finding")
        .where("finding IS NOT NULL")
    )


def replayed_ranges(messages: DataFrame, min_messages: int = 3) -> DataFrame:
    """Find runs of consecutive messages that each duplicate an earlier key and value in the same partition."""
    content_df = messages.where("msg_value IS NOT NULL").selectExpr(
        *POSITION, "struct(msg_key, msg_value) AS content"
    )
    content_hash = narrow_hash("partition_no", "content")
    candidates_df = checkpoint_frame(
        Sieve.of_repeats(content_df, content_hash).split(content_df, content_hash)[0]
    )
    originals_df = candidates_df.groupBy("partition_no", "content").agg(
        expr("min(offset_no) AS original")
    )
    replays_df = join_lookup(
        candidates_df, originals_df, ["partition_no", "content"]
    ).where("original < offset_no")
    flagged_df = checkpoint_frame(
        join_lookup(
            messages.select(*POSITION), replays_df.drop("content"), POSITION, "left"
        )
    )
    # Duplicates in the same run share the offset of the preceding non-duplicate message.
    prev_original = ("max", "if(original IS NULL, offset_no, NULL)")
    return (
        with_running_totals(
            flagged_df,
            ["partition_no"],
            OFFSET_BLOCK_SQL,
            ["offset_no"],
            follows=prev_original,
        )
        .where("original IS NOT NULL")
        .groupBy("partition_no", "follows")
        .agg(
            expr("min(offset_no) AS first_offset"),
            expr("max(offset_no) AS last_offset"),
            expr("count(*) AS messages"),
            expr("min_by(original, offset_no) AS original_offset"),
        )
        .where(f"messages >= {min_messages}")
        .drop("follows")
    )


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Find the missing offset ranges between messages in each partition."""
    offsets_df = messages.select(*POSITION)
    return (
        with_running_totals(
            offsets_df,
            ["partition_no"],
            OFFSET_BLOCK_SQL,
            ["offset_no"],
            below=("max", "offset_no"),
        )
        .selectExpr(
            "partition_no",
            "below + 1 AS first_missing",
            "offset_no - 1 AS last_missing",
        )
        .withColumn("missing", expr("last_missing - first_missing + 1"))
        .where("missing > 0")
    )


def partition_loads(messages: DataFrame) -> DataFrame:
    """Return each partition's load relative to the mean, distinct key count and most frequent key."""
    per_key = messages.groupBy("partition_no", "msg_key")
    per_key = per_key.agg(
        expr("count(*) AS sent"), expr("sum(octet_length(msg_value)) AS bytes")
    )
    partition_stats_df = per_key.groupBy("partition_no").agg(
        expr("sum(sent) AS messages"),
        expr("coalesce(sum(bytes), 0) AS value_bytes"),
        expr("sum(nvl2(msg_key, 0, sent)) AS null_keys"),
        expr("count(msg_key) AS distinct_keys"),
        expr("min(nvl2(msg_key, struct(-sent AS fewest, msg_key), NULL)) AS top"),
    )
    return partition_stats_df.selectExpr(
        "partition_no",
        "messages",
        "value_bytes",
        # This unpartitioned window processes only one row per topic partition.
        "messages / avg(messages) OVER () AS load_ratio",
        "null_keys",
        "distinct_keys",
        "top.msg_key AS top_key",
        "coalesce(-top.fewest, 0) AS top_key_messages",
    )


def split_keys(messages: DataFrame) -> DataFrame:
    """Find keys that span multiple partitions, and the partition with the most messages for each."""
    return (
        messages.where("msg_key IS NOT NULL")
        .groupBy("msg_key", "partition_no")
        .agg(expr("count(*) AS sent"))
        .groupBy("msg_key")
        .agg(
            expr("count(*) AS partitions"),
            expr("sum(sent) AS messages"),
            expr("min(struct(-sent, partition_no)).partition_no AS home_partition"),
            expr("sum(sent) - max(sent) AS stray_messages"),
        )
        .where("partitions > 1")
    )


def strict_reader_stop_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the invoice topic offsets where a fail-fast consumer would stop on a malformed message."""
    return stop_points(load(spark, data_dir, "topic_messages"))


def producer_conformance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report nonconforming messages on the invoice topic, which indicate another producer."""
    return conformance_findings(load(spark, data_dir, "topic_messages"))


def replayed_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the invoice topic offset ranges that contain messages resent by producer reruns."""
    return replayed_ranges(load(spark, data_dir, "topic_messages"))


def offset_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset gaps in the invoice topic."""
    return offset_gaps(load(spark, data_dir, "topic_messages"))


def partition_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the partition skew caused by keying the invoice topic by customer."""
    return partition_loads(load(spark, data_dir, "topic_messages"))


def split_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invoice topic keys that have no ordering guarantee because they span multiple partitions."""
    return split_keys(load(spark, data_dir, "topic_messages"))
