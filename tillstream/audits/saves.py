"""Reader checkpoint health and topic retention planning, based on the history of saved offsets."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, unix_millis

from tillstream.functions.dates import DAY_MS
from tillstream.operators.positions import get_saved_offsets
from tillstream.plans.joins import join_lookup
from tillstream.plans.ordered import with_running_totals
from tillstream.sources.dataset import load
from tillstream.streaming.supervision import MAX_TOLERATED_FAILURES

_READER_PARTITION_KEY = ("reader_name", "partition_no")


def compute_checkpoint_health(
    checkpoints: DataFrame, tolerated_failures: int = MAX_TOLERATED_FAILURES
) -> DataFrame:
    """Compute checkpoint failures, the longest interval between completions, and rewinds per reader and partition.

    A rewind is a completed checkpoint with a lower offset than the previous one. `over_tolerance` is true
    when consecutive failures exceed `tolerated_failures`.
    """
    timestamped = checkpoints.withColumn("saved_ms", unix_millis("saved_at"))
    last_completed = (
        "max",
        "if(completed, struct(saved_at, save_id, saved_ms, next_offset), NULL)",
    )
    # An interval covers the failures after a completed checkpoint, plus the next completed checkpoint.
    intervals = (
        with_running_totals(
            timestamped,
            _READER_PARTITION_KEY,
            f"saved_ms DIV {DAY_MS}",
            ["saved_at", "save_id"],
            last=last_completed,
        )
        .groupBy(*_READER_PARTITION_KEY, "last.save_id")
        .agg(
            expr("count(*) AS saves"),
            expr("count_if(NOT completed) AS failures"),
            expr("max(if(completed, saved_ms - last.saved_ms, NULL)) AS wait_ms"),
            expr("count_if(completed AND next_offset < last.next_offset) AS rewinds"),
        )
    )
    return intervals.groupBy(*_READER_PARTITION_KEY).agg(
        expr("sum(saves) AS saves"),
        expr("sum(failures) AS failed_saves"),
        expr("max(failures) AS most_failures_in_a_row"),
        expr(f"max(failures) > {tolerated_failures} AS over_tolerance"),
        expr("max(wait_ms) AS longest_wait_ms"),
        expr("sum(rewinds) AS rewinds"),
    )


def build_retention_plan(
    messages: DataFrame, checkpoints: DataFrame, ignored_readers: Collection[str] = ()
) -> DataFrame:
    """Compute the earliest offset to retain per partition, and how much data below it can be deleted.

    Each reader must be able to resume from both its latest completed checkpoint and its latest completed
    savepoint. `keep_from` is the lowest such offset and `held_by` is the reader that needs it. Both are
    null, and nothing can be deleted, until every reader has completed a checkpoint for the partition.
    Readers in `ignored_readers`, such as abandoned debugging jobs, do not affect retention.
    """
    checkpoints = checkpoints.where(~col("reader_name").isin(list(ignored_readers)))
    num_readers = checkpoints.select("reader_name").distinct().count()
    required_offsets = (
        get_saved_offsets(checkpoints)
        .union(get_saved_offsets(checkpoints.where("save_kind = 'savepoint'")))
        .groupBy("partition_no")
        .agg(
            expr("min(struct(next_offset, reader_name)) AS need"),
            expr("count(DISTINCT reader_name) AS readers"),
        )
        .where(f"readers = {num_readers}")
        .selectExpr(
            "partition_no",
            "need.next_offset AS keep_from",
            "need.reader_name AS held_by",
        )
    )
    return (
        join_lookup(messages, required_offsets, ["partition_no"], "left")
        .groupBy("partition_no", "keep_from", "held_by")
        .agg(
            expr("count(*) AS messages"),
            expr("count_if(offset_no < keep_from) AS droppable_messages"),
            expr(
                "coalesce(sum(if(offset_no < keep_from, octet_length(msg_value), 0)), 0) AS droppable_bytes"
            ),
        )
    )


def checkpoint_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report checkpoint reliability for each reader of the invoice topic."""
    return compute_checkpoint_health(load(spark, data_dir, "saved_offsets"))


def topic_retention_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of the invoice topic can be deleted without invalidating a reader's offset or savepoint."""
    return build_retention_plan(
        load(spark, data_dir, "topic_messages"), load(spark, data_dir, "saved_offsets")
    )
