"""Topic implementations: Kafka, a durable file-based message log, and a Parquet copy of either.

All return the columns of `schema.MESSAGE_SCHEMA`, so jobs can use them interchangeably.
"""

import json
import math
import os
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, expr, monotonically_increasing_id
from pyspark.sql.readwriter import DataFrameWriter

from tillstream.functions.partitioners import PARTITIONERS
from tillstream.operators.positions import start_offset_filter_sql, partition_lookup_sql
from tillstream.plans.ordered import with_index
from tillstream.plans.progress import ProgressLogger
from tillstream.plans.scratch import observe_metrics, staged
from tillstream.schema import MESSAGE_COLUMNS, MESSAGE_SCHEMA
from tillstream.session import get_parallelism, fallback_settings
from tillstream.sinks.tables import CommittedTable, PendingCommit
from tillstream.storage import PathLike, SharedPath

MAX_MESSAGES_PER_FILE = 1_000_000

# Default per-core batch limits, sized for a few seconds of work.
BATCH_MESSAGES_PER_CORE = 500_000
BATCH_BYTES_PER_CORE = 16 * 1024 * 1024

_MAX_OBSERVED_PARTITIONS = 32

_KAFKA_URI_PATTERN = re.compile(r"kafka://(?P<servers>[^/]*)/(?P<topic>[^/]+)")

# Disable dictionary encoding for high-cardinality columns, and statistics for payloads, which are never range-filtered.
_MESSAGE_FILE_OPTIONS = {
    "parquet.enable.dictionary#offset_no": "false",
    "parquet.enable.dictionary#sent_at": "false",
    "parquet.enable.dictionary#msg_value": "false",
    "parquet.column.statistics.enabled#msg_value": "false",
}

# Spark only pushes counts down to the file footers if Parquet is excluded from the V1 source list.
_AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.sql.sources.useV1SourceList": "avro,csv,json,kafka,orc,text",
}


class SendOrder(NamedTuple):
    """Names of the columns holding a message's source and its sequence number within that source."""

    source: str
    number: str


class StreamBatch(NamedTuple):
    """Identifies the micro-batch being appended, so that a log can detect replays."""

    stream_id: str
    number: int


def default_batch_messages(spark: SparkSession) -> int:
    return BATCH_MESSAGES_PER_CORE * spark.sparkContext.defaultParallelism


def default_batch_bytes(spark: SparkSession) -> int:
    return BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def create_message_writer(
    messages: DataFrame, file_messages: int | None = None
) -> DataFrameWriter:
    """Create a writer that writes at most `file_messages` messages per file."""
    return messages.write.options(
        **_MESSAGE_FILE_OPTIONS, maxRecordsPerFile=file_messages or 0
    )


class ParquetTopic:
    """A topic backed by a Parquet file or directory tree. Files added to the tree are read as new messages.

    `file_messages` is the maximum message count per file. If set, batch limits can be enforced without planning.
    """

    def __init__(
        self, spark: SparkSession, path: PathLike, file_messages: int | None = None
    ):
        self.spark = spark
        self.path = SharedPath(spark, path)
        self.file_messages = file_messages

    def read(self, schema: str = MESSAGE_SCHEMA) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            self.path.pattern, recursiveFileLookup=True
        )

    def share_per_batch(self, share: float) -> int:
        """Return a batch limit of `share` times the current message count, capped at the default limit."""
        with fallback_settings(self.spark, _AGGREGATE_PUSHDOWN_CONF):
            message_count = self.read().count()
        return min(
            max(math.ceil(message_count * share), 1), default_batch_messages(self.spark)
        )

    def fits_batches_of(self, max_messages: int | None) -> bool:
        """Return whether batches of whole files can stay within `max_messages`, or the default limit if None."""
        if max_messages is not None:
            return self.file_messages is not None and self.file_messages <= max_messages
        if not self.path.exists() or self.path.size() <= default_batch_bytes(
            self.spark
        ):
            return True
        return not self.path.is_file() and not self._holds_oversized_file()

    def _holds_oversized_file(self) -> bool:
        """Return whether any file exceeds both the default byte and message limits for a batch.

        Files within the byte limit are not opened.
        """
        large_files_df = self.read().where(
            f"_metadata.file_size > {default_batch_bytes(self.spark)}"
        )
        counts_df = large_files_df.groupBy("_metadata.file_path").count()
        return not counts_df.where(
            f"count > {default_batch_messages(self.spark)}"
        ).isEmpty()

    def file_stream(self, **limits: int) -> DataFrame:
        """Stream the messages with Spark's file source, passing `limits` as source options."""
        reader = self.spark.readStream.schema(MESSAGE_SCHEMA).options(
            recursiveFileLookup=True, **limits
        )
        # A backlog can span any period, and by default Spark ignores files a week older than the newest one seen.
        reader = reader.option("maxFileAge", "36500d")
        # The file source only accepts a single file if its path is a glob pattern.
        folder, _, name = self.path.pattern.rpartition("/")
        return reader.parquet(
            f"{folder}/{{{name}}}" if self.path.is_file() else self.path.pattern
        )

    def read_stream(
        self,
        reader_name: str,
        max_messages: int | None = None,
        start_offsets: Mapping[int, int] | None = None,
    ) -> DataFrame:
        """Stream bounded batches, starting each partition at its `start_offsets` entry or its earliest offset."""
        if max_messages is None:
            messages = self.file_stream(
                maxBytesPerTrigger=default_batch_bytes(self.spark)
            )
        elif self.fits_batches_of(max_messages):
            messages = self.file_stream(
                maxFilesPerTrigger=max_messages // self.file_messages
            )
        else:
            raise ValueError(
                f"{reader_name} takes files whole and so cannot keep to {max_messages} messages per batch: "
                f"a file of {self.path} may hold {self.file_messages or 'any number'}"
            )
        return (
            messages.where(start_offset_filter_sql(start_offsets))
            if start_offsets
            else messages
        )


class MessageLog(ParquetTopic):
    """A file-based topic with keyed messages, contiguous offsets and atomic appends. Requires no broker.

    `partitions`, `file_messages` and the `partitioner` name apply only to a new log. An existing log uses
    its stored settings.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: PathLike,
        partitions: int = 12,
        file_messages: int = MAX_MESSAGES_PER_FILE,
        partitioner: str = "xxhash",
    ):
        self._commits = CommittedTable(spark, folder)
        commit_metadata = self._commits.receipt()
        super().__init__(
            spark, folder, commit_metadata.get("file_messages", file_messages)
        )
        self.partitions = commit_metadata.get("partitions", partitions)
        self.partitioner = commit_metadata.get("partitioner", partitioner)
        self.path.make_folder()

    def partition_of(self, key: str) -> str:
        """Return the SQL expression that maps a key to its partition."""
        return f"pmod({PARTITIONERS[self.partitioner](f'CAST({key} AS BINARY)')}, {self.partitions})"

    def append(
        self,
        messages: DataFrame,
        order: SendOrder | None = None,
        batch: StreamBatch | None = None,
        progress: ProgressLogger | None = None,
    ) -> int:
        """Append `msg_key` and `msg_value`, with any extra columns as headers, and return the count written.

        Messages with the same key go to the same partition. With `order`, offsets preserve each source's order.
        """
        if (
            batch
            and self._commits.receipt().get("streams", {}).get(batch.stream_id, -1)
            >= batch.number
        ):
            return 0
        with self._commits.commit() as commit, self._numbered(
            messages, order
        ) as indexed_df:
            if batch:
                commit.receipt.setdefault("streams", {})[batch.stream_id] = batch.number
            timestamped_df = self._at_the_end(indexed_df, commit).withColumn(
                "sent_at", current_timestamp()
            )
            return self._write(
                progress.counting(timestamped_df) if progress else timestamped_df,
                commit,
            )

    def append_placed(self, messages: DataFrame) -> int:
        """Append messages that already have `sent_at`, `partition_no` and a contiguous per-partition `_index`."""
        with self._commits.commit() as commit:
            return self._write(self._at_the_end(messages, commit), commit)

    @staticmethod
    def _at_the_end(indexed_df: DataFrame, commit: PendingCommit) -> DataFrame:
        base_offset_sql = partition_lookup_sql(commit.receipt.get("next_offsets", {}))
        return indexed_df.selectExpr(
            f"coalesce({base_offset_sql}, 0) + _index AS offset_no", "* EXCEPT (_index)"
        )

    def seed(self, messages: DataFrame) -> int:
        """Initialize a new log with messages, preserving their partitions and offsets."""
        if self._commits.last_number() >= 0:
            raise FileExistsError(f"{self.path} holds messages already")
        with self._commits.commit() as commit:
            return self._write(
                messages.select(*MESSAGE_COLUMNS), commit, own_partitions=False
            )

    @contextmanager
    def _numbered(
        self, messages: DataFrame, order: SendOrder | None
    ) -> Iterator[DataFrame]:
        """Yield the messages with `partition_no` and a zero-based `_index` within each partition.

        A hot key skews its partition, so indices are computed in blocks spread across tasks.
        """
        partitioned_df = messages.selectExpr(
            f"{self.partition_of('msg_key')} AS partition_no",
            "CAST(msg_key AS BINARY) AS msg_key",
            "msg_value",
            *(name for name in messages.columns if name not in MESSAGE_COLUMNS),
        )
        if order is None:
            with staged(
                partitioned_df.withColumn("_row", monotonically_increasing_id())
            ) as staged_df:
                yield with_index(
                    staged_df,
                    ["partition_no"],
                    "shiftright(_row, 18)",
                    ["_row"],
                    "_index",
                ).drop("_row")
        else:
            num_buckets = self.spark.conf.get("spark.sql.shuffle.partitions")
            block_sql = f"struct(pmod(xxhash64({order.source}), {num_buckets}), shiftright({order.number}, 16))"
            yield with_index(
                partitioned_df, ["partition_no"], block_sql, order, "_index"
            )

    def _write(
        self, messages: DataFrame, commit: PendingCommit, own_partitions: bool = True
    ) -> int:
        """Write the messages to a commit, record each partition's end offset and return the message count.

        If the log assigned the partitions and there are few of them, the offsets are collected as observed
        metrics during the write. Otherwise they are read back from the written files.
        """
        if own_partitions and self.partitions <= _MAX_OBSERVED_PARTITIONS:
            end_offset_exprs = (
                f"max(if(partition_no = {partition}, offset_no + 1, NULL))"
                for partition in range(self.partitions)
            )
            messages, observation = observe_metrics(
                messages, ends=f"array({', '.join(end_offset_exprs)})", count="count(*)"
            )
            create_message_writer(messages, self.file_messages).parquet(
                str(commit.folder)
            )
            end_offsets, count = (
                dict(enumerate(observation.get["ends"])),
                observation.get["count"],
            )
        else:
            create_message_writer(messages, self.file_messages).parquet(
                str(commit.folder)
            )
            by_partition = (
                ParquetTopic(self.spark, commit.folder).read().groupBy("partition_no")
            )
            stats = by_partition.agg(expr("max(offset_no) + 1"), F.count("*")).collect()
            end_offsets, count = {partition: end for partition, end, _ in stats}, sum(
                row_count for _, _, row_count in stats
            )
        commit.receipt.update(
            partitions=self.partitions,
            file_messages=self.file_messages,
            partitioner=self.partitioner,
        )
        commit.receipt.setdefault("next_offsets", {}).update(
            {str(partition): end for partition, end in end_offsets.items() if end}
        )
        return count


class KafkaTopic:
    """A topic on a Kafka cluster. Requires Spark's `spark-sql-kafka-0-10` package.

    `partitions` is only required to start from saved offsets. `options` are passed to the connector unchanged.
    """

    CONNECTOR = "kafka"
    _EARLIEST = -2

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        topic: str,
        partitions: int | None = None,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.topic = topic
        self.partitions = partitions
        self.options = {"kafka.bootstrap.servers": servers, **(options or {})}

    def read_options(
        self,
        reader_name: str,
        max_messages: int | None = None,
        start_offsets: Mapping[int, int] | None = None,
    ) -> dict[str, str]:
        options = {
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            "groupIdPrefix": reader_name,
            # Lets Spark split a hot partition into offset ranges across multiple tasks.
            "minPartitions": str(get_parallelism(self.spark)),
            "maxOffsetsPerTrigger": str(
                max_messages or default_batch_messages(self.spark)
            ),
        }
        if start_offsets:
            if self.partitions is None:
                raise ValueError(
                    f"starting at saved offsets needs the number of partitions of {self.topic}"
                )
            offsets = {
                partition: start_offsets.get(partition, self._EARLIEST)
                for partition in range(self.partitions)
            }
            options["startingOffsets"] = json.dumps({self.topic: offsets})
        return {**options, **self.options}

    def write_options(self) -> dict[str, str]:
        producer_options = {
            "kafka.acks": "all",
            "kafka.enable.idempotence": "true",
            "kafka.linger.ms": "50",
        }
        return {"topic": self.topic, **producer_options, **self.options}

    @staticmethod
    def from_records(records: DataFrame) -> DataFrame:
        return records.selectExpr(
            "CAST(partition AS BIGINT) AS partition_no",
            "offset AS offset_no",
            "timestamp AS sent_at",
            "key AS msg_key",
            "value AS msg_value",
        )

    @staticmethod
    def to_records(messages: DataFrame, order: SendOrder | None = None) -> DataFrame:
        if order is not None:
            # Kafka only preserves order per producer, so one task sends all messages for each source and key.
            messages = messages.repartition(
                order.source, "msg_key"
            ).sortWithinPartitions(*order)
        return messages.selectExpr(
            "CAST(msg_key AS BINARY) AS key", "msg_value AS value"
        )

    def read(self) -> DataFrame:
        return self.from_records(
            self.spark.read.load(
                format=self.CONNECTOR, **self.read_options("batch-read")
            )
        )

    def read_stream(
        self,
        reader_name: str,
        max_messages: int | None = None,
        start_offsets: Mapping[int, int] | None = None,
    ) -> DataFrame:
        options = self.read_options(reader_name, max_messages, start_offsets)
        return self.from_records(
            self.spark.readStream.load(format=self.CONNECTOR, **options)
        )

    def append(
        self,
        messages: DataFrame,
        order: SendOrder | None = None,
        batch: StreamBatch | None = None,
        progress: ProgressLogger | None = None,
    ) -> int:
        """Send messages with at-least-once delivery. Unlike `MessageLog`, Kafka cannot detect a replayed `batch`."""
        records = self.to_records(messages, order)
        writer = (progress.counting(records) if progress else records).write
        writer.save(format=self.CONNECTOR, mode="append", **self.write_options())
        return messages.count()


Topic = ParquetTopic | KafkaTopic
WritableTopic = MessageLog | KafkaTopic


def open_writable_topic(spark: SparkSession, location: str) -> WritableTopic:
    """Open the Kafka topic at `kafka://servers/name`, or the message log in a directory (created if missing)."""
    if kafka_match := _KAFKA_URI_PATTERN.fullmatch(location):
        return KafkaTopic(
            spark,
            kafka_match["servers"] or os.environ["KAFKA_BOOTSTRAP_SERVERS"],
            kafka_match["topic"],
        )
    return MessageLog(spark, location)


def open_readable_topic(spark: SparkSession, location: str) -> Topic:
    """Open the Kafka topic at `kafka://servers/name`, or the message log or other Parquet messages at a path."""
    if _KAFKA_URI_PATTERN.fullmatch(location):
        return open_writable_topic(spark, location)
    return ParquetTopic(
        spark, location, CommittedTable(spark, location).receipt().get("file_messages")
    )
