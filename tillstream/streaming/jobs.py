"""Topic-to-table streaming jobs with bounded micro-batches and exactly-once commits."""

from abc import abstractmethod
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tillstream.operators.positions import start_offset_filter_sql
from tillstream.sinks.merging import MergingTable
from tillstream.sinks.tables import AppendTable, CommittedTable
from tillstream.sources.topics import ParquetTopic, Topic, default_batch_messages
from tillstream.storage import PathLike
from tillstream.streaming.base import StreamJob
from tillstream.streaming.portions import ChunkPlanner


class TableJob(StreamJob):
    """Base class for jobs that stream a topic into a table.

    `max_messages` caps the input of a batch and defaults to the topic's limit. Any `side_tables` are
    committed before `table`, so a batch is complete exactly when it is committed to `table`.

    A Parquet topic is read through a `ChunkPlanner` if its files exceed the cap or the job sets
    `needs_offset_order`. Chunking is not supported for jobs that use Spark's state store (`keeps_state`).
    """

    table: AppendTable | MergingTable
    side_tables: tuple[CommittedTable, ...] = ()
    keeps_state = False
    needs_offset_order = False

    def __init__(
        self,
        topic: Topic,
        checkpoint: PathLike,
        name: str | None = None,
        max_messages: int | None = None,
    ):
        if max_messages is not None and max_messages < 1:
            raise ValueError("a batch must be allowed one message at least")
        super().__init__(topic.spark, checkpoint, name)
        self.topic = topic
        self.max_messages = max_messages

    @abstractmethod
    def transform(self, messages_df: DataFrame) -> DataFrame:
        """Transform messages into the rows passed to `write_batch`."""

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a batch to the table as commit `batch_id`."""
        self.table.append(batch_df, batch_id)

    def read(self) -> DataFrame:
        """Read the committed rows of the job's table."""
        return self.table.read()

    def first_offsets(self) -> Mapping[int, int]:
        """Return the job's starting offsets for partitions that are not read from the beginning."""
        return {}

    @cached_property
    def _wants_portions(self) -> bool:
        """Whether to read in chunks. Cached so a file arriving during startup cannot desync job and planner."""
        return self.needs_offset_order or not self.topic.fits_batches_of(
            self.max_messages
        )

    def feeder(self) -> ChunkPlanner | None:
        if self.keeps_state or not isinstance(self.topic, ParquetTopic):
            return None
        planner_dir = self.table.folder.sibling(".portions")
        # The checkpoint tracks processed files, so a restart must use the same source as the first run.
        if not planner_dir.exists() and (
            self.checkpoint.last_planned() >= 0 or not self._wants_portions
        ):
            return None
        max_messages = self.max_messages or default_batch_messages(self.spark)
        return ChunkPlanner(
            self.topic,
            planner_dir,
            max_messages,
            start_offset_filter_sql(self.first_offsets()),
            f"{self.name}-portions",
        )

    def stream(self) -> DataFrame:
        if planner := self.feeder():
            return planner.tickets()
        return self.transform(
            self.topic.read_stream(self.name, self.max_messages, self.first_offsets())
        )

    def deliver(self, writer: DataStreamWriter) -> DataStreamWriter:
        self.claim(self.table, *self.side_tables)
        planner = self.feeder()

        def write_idempotently(batch_df: DataFrame, batch_id: int) -> None:
            last_commit_id = self.table.last_number()
            owns_table = self.table.origin(
                last_commit_id
            ) == self.checkpoint.batch_digest(last_commit_id)
            if not owns_table or last_commit_id not in (batch_id - 1, batch_id):
                raise RuntimeError(
                    f"{self.table.folder} was taken over by another job while {self.name} was running"
                )
            if last_commit_id < batch_id:
                self.write_batch(
                    (
                        self.transform(planner.messages_of(batch_df))
                        if planner
                        else batch_df
                    ),
                    batch_id,
                )
            elif self.keeps_state:
                # The job stopped between the table commit and the checkpoint. Rerun the batch to rebuild its state.
                batch_df.write.format("noop").mode("append").save()

        return writer.foreachBatch(write_idempotently)
