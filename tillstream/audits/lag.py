"""Consumer lag for each reader of the topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, expr

from tillstream.operators.positions import get_saved_offsets
from tillstream.plans.joins import join_lookup, checkpoint_with_size
from tillstream.plans.scratch import checkpoint_frame
from tillstream.sources.dataset import load


def compute_reader_lag(messages: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Compute the backlog per reader and partition, and flag saved offsets below the earliest retained offset.

    Messages are scanned once regardless of the number of readers. The saved offsets split each partition
    into offset ranges, and a reader's backlog is the sum of the ranges at or after its own offset.
    """
    saved_offsets = checkpoint_with_size(get_saved_offsets(checkpoints))
    boundaries = saved_offsets.frame.groupBy("partition_no").agg(
        expr("collect_set(next_offset) AS cuts")
    )
    offset_ranges = checkpoint_frame(
        join_lookup(
            messages, saved_offsets.bounding(boundaries), ["partition_no"], "left"
        )
        .withColumn(
            "next_offset", expr("array_max(filter(cuts, cut -> cut <= offset_no))")
        )
        .groupBy("partition_no", "next_offset")
        .agg(
            expr("count(*) AS messages"),
            expr("sum(octet_length(msg_value)) AS bytes"),
            expr("min(sent_at) AS oldest"),
            expr("min(offset_no) AS lowest"),
        )
    )
    reader_names = checkpoints.agg(collect_set("reader_name")).scalar()
    reader_partitions = (
        offset_ranges.select("partition_no")
        .distinct()
        .withColumn("names", reader_names)
    )
    reader_partitions = reader_partitions.selectExpr(
        "partition_no", "explode(names) AS reader_name"
    )
    backlog_window = (
        "OVER (PARTITION BY partition_no ORDER BY next_offset DESC NULLS LAST)"
    )
    return (
        join_lookup(
            reader_partitions, saved_offsets, ["reader_name", "partition_no"], "left"
        )
        .unionByName(offset_ranges, allowMissingColumns=True)
        .selectExpr(
            "reader_name",
            "partition_no",
            "next_offset",
            f"coalesce(sum(messages) {backlog_window}, 0) AS pending_messages",
            f"coalesce(sum(bytes) {backlog_window}, 0) AS pending_bytes",
            f"min(oldest) {backlog_window} AS oldest_pending_at",
            "coalesce(next_offset < min(lowest) OVER (PARTITION BY partition_no), false) AS overtaken",
        )
        .where("reader_name IS NOT NULL")
    )


def reader_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the backlog of every reader of the invoice topic."""
    return compute_reader_lag(
        load(spark, data_dir, "topic_messages"), load(spark, data_dir, "saved_offsets")
    )
