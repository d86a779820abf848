"""Reshard a topic into a log with more partitions so that its consumers can scale out."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillstream.operators.positions import start_offset_filter_sql
from tillstream.plans.ordered import OFFSET_BLOCK_SQL, with_index
from tillstream.plans.scratch import new_run_folder
from tillstream.schema import MESSAGE_SCHEMA
from tillstream.sources.dataset import load
from tillstream.sources.topics import MessageLog
from tillstream.storage import PathLike

# Resharded messages retain their source partition and offset.
RESHARDED_SCHEMA = f"old_partition_no bigint, old_offset_no bigint, {MESSAGE_SCHEMA}"


def reshard_topic(
    messages: DataFrame, folder: PathLike, num_partitions: int
) -> MessageLog:
    """Copy messages to the log in `folder`, partitioning by key as a Kafka producer would.

    Messages with a null key are routed by source partition, and order within a source partition is preserved.
    Each run is a single commit that copies only messages beyond the previously copied offsets, so it can be
    retried after a failure or rerun to catch up just before producers cut over.
    """
    topic = MessageLog(
        messages.sparkSession, folder, num_partitions, partitioner="murmur2"
    )
    if (topic.partitions, topic.partitioner) != (num_partitions, "murmur2"):
        raise ValueError(
            f"{topic.path} is a log of {topic.partitions} partitions by {topic.partitioner}"
        )
    copied_by_partition = (
        topic.read(RESHARDED_SCHEMA)
        .dropna(subset="old_offset_no")
        .groupBy("old_partition_no")
    )
    start_offsets = dict(
        copied_by_partition.agg(expr("max(old_offset_no) + 1")).collect()
    )
    routed = messages.where(start_offset_filter_sql(start_offsets)).selectExpr(
        f"nvl2(msg_key, {topic.partition_of('msg_key')}, pmod(partition_no, {num_partitions})) AS partition_no",
        "partition_no AS old_partition_no",
        "offset_no",
        "sent_at",
        "msg_key",
        "msg_value",
    )
    block_sql = f"struct(old_partition_no, {OFFSET_BLOCK_SQL})"
    indexed = with_index(routed, ["partition_no"], block_sql, ["offset_no"], "_index")
    topic.append_placed(indexed.withColumnRenamed("offset_no", "old_offset_no"))
    return topic


def topic_reshard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshard the invoice topic to twice as many partitions and return each message with its old and new position."""
    messages = load(spark, data_dir, "topic_messages")
    num_partitions = max(2 * messages.select("partition_no").distinct().count(), 1)
    resharded = reshard_topic(
        messages, new_run_folder(spark, "reshard") / "log", num_partitions
    ).read(RESHARDED_SCHEMA)
    return resharded.toDF(
        "partition_no",
        "offset_no",
        "new_partition_no",
        "new_offset_no",
        *resharded.columns[4:],
    )
