"""Rate-limited archiving of a trusted topic, with no data cleaning."""

import time

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators.codec import decode_or_fail
from tillstream.plans.scratch import new_run_folder
from tillstream.schema import FROM_WIRE_NAMES, LINE_COLUMNS, TO_WIRE_NAMES, WIRE_SCHEMA
from tillstream.sinks.tables import SingleBucketTable
from tillstream.sources.dataset import load_topic
from tillstream.sources.topics import Topic
from tillstream.storage import PathLike
from tillstream.streaming.jobs import TableJob
from tillstream.streaming.supervision import Supervisor

# Minimum pause between checkpoints of a running archive, even when they overrun the trigger interval.
MIN_PAUSE_SECONDS = 2


class Archive(TableJob):
    """Stores every message's values unchanged under the wire field names, and fails on an invalid message.

    Each batch has at most `max_messages` messages and starts at least `min_pause` seconds after the previous one.
    """

    name = "topic-archive"

    def __init__(
        self,
        topic: Topic,
        output: PathLike,
        checkpoint: PathLike,
        max_messages: int,
        min_pause: float = 0,
        **options
    ):
        super().__init__(topic, checkpoint, max_messages=max_messages, **options)
        self.table = SingleBucketTable(self.spark, output, WIRE_SCHEMA)
        self.min_pause, self._resume_at = min_pause, 0.0

    def transform(self, messages: DataFrame) -> DataFrame:
        return (
            decode_or_fail(messages)
            .select(*LINE_COLUMNS)
            .withColumnsRenamed(TO_WIRE_NAMES)
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        time.sleep(max(self._resume_at - time.monotonic(), 0))
        super().write_batch(batch_df, batch_id)
        self._resume_at = time.monotonic() + self.min_pause

    def read(self) -> DataFrame:
        """Return the archived rows, with each row's bucket directory name in `bucket`."""
        archived_df = self.table.read().selectExpr(
            "*", "split_part(_metadata.file_path, '/', -3) AS bucket"
        )
        return archived_df.withColumnsRenamed(FROM_WIRE_NAMES)


def archive_topic(
    topic: Topic,
    output: PathLike,
    checkpoint: PathLike,
    max_messages: int,
    supervisor: Supervisor | None = None,
) -> Archive:
    """Archive a topic with at most `max_messages` messages per checkpoint.

    The default supervisor checkpoints every 5 seconds with a 60-second timeout and tolerates 3 failures.
    """
    supervisor = supervisor or Supervisor()
    job = Archive(
        topic,
        output,
        checkpoint,
        max_messages,
        min(MIN_PAUSE_SECONDS, supervisor.interval or 0),
    )
    supervisor.run(job)
    return job


def throttled_passthrough_archive(
    spark: SparkSession, data_dir: str, max_messages: int | None = None
) -> DataFrame:
    """Archive the entire trusted topic with a batch size limit. The default limit results in about three commits."""
    run_dir = new_run_folder(spark, "archive")
    topic = load_topic(spark, data_dir, "trusted_messages")
    max_messages = max_messages or topic.share_per_batch(0.4)
    return archive_topic(
        topic,
        run_dir / "archive",
        run_dir / "checkpoint",
        max_messages,
        Supervisor(interval=None),
    ).read()
