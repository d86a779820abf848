"""Replay a stored topic as a live stream to test a job across batches and restarts."""

from collections.abc import Callable, Iterator
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillstream.plans.joins import join_lookup
from tillstream.plans.scratch import new_run_folder
from tillstream.schema import MESSAGE_COLUMNS
from tillstream.session import fallback_settings
from tillstream.sources.dataset import load_topic
from tillstream.sources.topics import ParquetTopic, Topic, create_message_writer
from tillstream.storage import SharedPath
from tillstream.streaming.jobs import TableJob

Job = TypeVar("Job", bound=TableJob)


class StagedWaves:
    """Moves staged partitions `wave=0`, `wave=1`, ... into a watched directory one at a time."""

    def __init__(self, base_dir: SharedPath, count: int):
        self.held = base_dir / "held"
        self.watched = base_dir / "arrived"
        self.count = count
        self._waiting = list(range(count))
        self.watched.make_folder()

    def of(self, value_expr: str, min_value: str | int, max_value: str | int) -> str:
        """Return SQL that assigns a value to a wave by splitting its range into equal-width buckets."""
        fraction_expr = f"(double({value_expr}) - {min_value}) / (double({max_value}) - {min_value} + 1)"
        return f"CAST(least({fraction_expr} * {self.count}, {self.count - 1}) AS INT)"

    def deliver(self) -> None:
        """Move the next wave into the watched directory."""
        dir_name = f"wave={self._waiting.pop(0)}"
        if (self.held / dir_name).exists():
            (self.held / dir_name).rename(self.watched / dir_name)

    def __iter__(self) -> Iterator[None]:
        """Deliver the remaining waves, yielding after each one."""
        while self._waiting:
            self.deliver()
            yield


class TopicReplay(StagedWaves):
    """Replays all messages onto `topic` in waves, preserving offset order within each partition."""

    def __init__(self, messages_df: DataFrame, base_dir: SharedPath, waves: int):
        super().__init__(base_dir, waves)
        self.topic = ParquetTopic(messages_df.sparkSession, self.watched)
        offset_bounds_df = messages_df.groupBy("partition_no").agg(
            expr("min(offset_no) AS low"), expr("max(offset_no) AS high")
        )
        wave_expr = self.of("offset_no", "low", "high")
        waves_df = join_lookup(
            messages_df, offset_bounds_df, ["partition_no"]
        ).selectExpr(*MESSAGE_COLUMNS, f"{wave_expr} AS wave")
        # Keep a writer open per wave so that tasks can skip the sort before the partitioned write.
        with fallback_settings(
            messages_df.sparkSession,
            {"spark.sql.maxConcurrentOutputFileWriters": str(waves + 1)},
        ):
            create_message_writer(waves_df).partitionBy("wave").parquet(str(self.held))


def run_on_snapshot(
    spark: SparkSession,
    data_dir: str,
    job_factory: Callable[[Topic, SharedPath, SharedPath], Job],
    waves: int = 1,
) -> Job:
    """Stream a snapshot's invoice topic through a job, and return the finished job.

    `job_factory` takes the topic, an output directory and a checkpoint directory. The topic is read in place
    unless `waves` is greater than 1, in which case a copy is replayed and the job restarts for each wave.
    """
    run_dir = new_run_folder(spark, "stream")
    topic = load_topic(spark, data_dir)
    replay = range(1)
    if waves > 1:
        replay = TopicReplay(topic.read(), run_dir / "topic", waves)
        topic = replay.topic
    for _ in replay:
        job = job_factory(topic, run_dir / "output", run_dir / "checkpoint")
        job.catch_up()
    return job
