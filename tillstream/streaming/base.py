"""Base class and helpers for streaming jobs: naming, checkpointing and query lifecycle."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillstream.session import fallback_settings
from tillstream.sinks.tables import CommittedTable
from tillstream.storage import PathLike
from tillstream.streaming.checkpoints import Checkpoint
from tillstream.streaming.tuning import get_stream_settings

CHECKPOINT_SECONDS = 5


class StreamJob(ABC):
    """A named streaming job with its own checkpoint directory, and therefore its own source offsets."""

    name: str
    output_mode = "append"

    def __init__(
        self, spark: SparkSession, checkpoint: PathLike, name: str | None = None
    ):
        self.spark = spark
        self.checkpoint = Checkpoint(spark, checkpoint)
        self.name = name or self.name
        self.feeding: StreamingQuery | None = None

    @abstractmethod
    def stream(self) -> DataFrame:
        """Return the streaming DataFrame to write to the sink."""

    @abstractmethod
    def deliver(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Configure the writer with the job's sink."""

    def feeder(self) -> StreamJob | None:
        """Return the upstream job that writes this job's input, if any.

        Its query is exposed as `feeding`, and starts and stops with this job.
        """
        return None

    def claim(self, *tables: CommittedTable) -> None:
        """Validate that the tables hold exactly this checkpoint's batches, and tag new commits with a batch digest."""
        last_completed = self.checkpoint.last_completed()
        last_planned = self.checkpoint.last_planned()
        for table in tables:
            last_committed = table.last_number()
            in_sync = last_completed <= last_committed <= last_planned
            if not in_sync or table.origin(
                last_committed
            ) != self.checkpoint.batch_digest(last_committed):
                raise ValueError(
                    f"the {last_committed + 1} batches in {table.folder} are not those of {self.checkpoint.folder}; "
                    "running them together would lose or repeat rows"
                )
            table.origin_of_commit = self.checkpoint.batch_digest

    def start(self, interval: float | None = CHECKPOINT_SECONDS) -> StreamingQuery:
        """Start the query, triggering every `interval` seconds. If None, process the available data and stop."""
        writer = (
            self.stream().writeStream.queryName(self.name).outputMode(self.output_mode)
        )
        writer = writer.option("checkpointLocation", str(self.checkpoint.folder))
        if interval is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{round(interval * 1000)} milliseconds"
            )
        with fallback_settings(self.spark, get_stream_settings(self.checkpoint.folder)):
            return self.deliver(writer).start()

    def catch_up(self) -> None:
        """Process all available input, then return."""
        with self.running(interval=None) as query:
            query.awaitTermination()

    @contextmanager
    def running(
        self, interval: float | None = CHECKPOINT_SECONDS
    ) -> Iterator[StreamingQuery]:
        """Run the job and its upstream job within the context. On exit, verify that the job has stopped."""
        # A file source keeps reading its configuration from the session that started it.
        with fallback_settings(
            self.spark, get_stream_settings(self.checkpoint.folder)
        ), ExitStack() as stack:
            upstream_job, self.feeding = self.feeder(), None
            if upstream_job and interval is None:
                upstream_job.catch_up()
            elif upstream_job:
                self.feeding = stack.enter_context(upstream_job.running(interval))
            query = self.start(interval)
            stack.callback(query.stop)
            yield query
        if self.name in get_running_jobs(self.spark):
            raise RuntimeError(f"{self.name} is still running after it was cancelled")


def get_running_jobs(spark: SparkSession) -> dict[str, str]:
    """Return the status message of each active streaming query in the session, keyed by name."""
    return {query.name: query.status["message"] for query in spark.streams.active}


def drain(query: StreamingQuery) -> None:
    """Block until a running query has processed all currently available input."""
    # The first call may return after a source poll that began before the latest input arrived.
    query.processAllAvailable()
    query.processAllAvailable()
