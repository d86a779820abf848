"""The main job: exactly-once ingestion of the invoice topic into a clean, typed Parquet table."""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from tillstream.operators.codec import clean_lines, decode_messages
from tillstream.operators.positions import SINK_READER, get_start_offsets
from tillstream.plans.scratch import observe_metrics, new_run_folder
from tillstream.schema import (
    FROM_SINK_NAMES,
    POSITION,
    POSITION_SCHEMA,
    SINK_SCHEMA,
    TEXT_COLUMNS,
    TO_SINK_NAMES,
)
from tillstream.sinks.tables import HourlyTable
from tillstream.sources.dataset import load, load_topic
from tillstream.sources.topics import Topic
from tillstream.storage import PathLike
from tillstream.streaming.base import drain, get_running_jobs
from tillstream.streaming.jobs import TableJob
from tillstream.streaming.replay import TopicReplay

COUNTERS = {
    "messages_read": "count(*)",
    "bytes_read": "coalesce(sum(value_bytes), 0)",
    "rows_written": "count_if(reason IS NULL)",
    "messages_dropped": "count(reason)",
    "prices_nulled": "count_if(price_nulled)",
    "rows_trimmed": "count_if(trimmed)",
}

log = logging.getLogger(__name__)


class Ingest(TableJob):
    """Decodes and cleans messages, drops invalid ones, and writes one directory per processing hour.

    `keep_positions` also stores each row's partition and offset. `start_offsets` apply to the first start
    only. `before_commit` is called with the batch ID once a batch is staged but not yet committed; if it
    raises, the job stops and readers never see that attempt.
    """

    name = "invoice-ingest"

    def __init__(
        self,
        topic: Topic,
        output: PathLike,
        checkpoint: PathLike,
        *,
        keep_positions: bool = False,
        start_offsets: Mapping[int, int] | None = None,
        before_commit: Callable[[int], None] | None = None,
        **options,
    ):
        super().__init__(topic, checkpoint, **options)
        self.positions = POSITION if keep_positions else ()
        schema = f"{POSITION_SCHEMA}, {SINK_SCHEMA}" if keep_positions else SINK_SCHEMA
        self.table = HourlyTable(self.spark, output, schema)
        self.start_offsets = start_offsets
        self.before_commit = before_commit

    def first_offsets(self) -> Mapping[int, int]:
        offsets_file = self.checkpoint.folder / "start-offsets.json"
        if (
            self.start_offsets
            and self.checkpoint.last_planned() < 0
            and not offsets_file.exists()
        ):
            offsets_file.write_json(list(self.start_offsets.items()))
        return dict(offsets_file.read_json()) if offsets_file.exists() else {}

    def transform(self, messages_df: DataFrame) -> DataFrame:
        """Decode and clean messages, keeping invalid ones, and add the columns used by the counters."""
        decoded_df = decode_messages(messages_df).withColumn(
            "sent", struct(*TEXT_COLUMNS, "unit_price")
        )
        return clean_lines(decoded_df).selectExpr(
            *self.carried_columns(),
            *(f"{name} AS {sink_name}" for name, sink_name in TO_SINK_NAMES.items()),
            "reason",
            "octet_length(msg_value) AS value_bytes",
            "sent.unit_price IS NOT NULL AND unit_price IS NULL AS price_nulled",
            " OR ".join(f"sent.{name} IS DISTINCT FROM {name}" for name in TEXT_COLUMNS)
            + " AS trimmed",
        )

    def carried_columns(self) -> tuple[str, ...]:
        """Return the passthrough column expressions to select alongside each decoded line."""
        return self.positions

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df, observation = observe_metrics(batch_df, **COUNTERS)
        with self.table.commit(batch_id) as txn:
            batch_df.where("reason IS NULL").select(
                *self.positions, *FROM_SINK_NAMES
            ).write.parquet(str(txn.folder))
            # The totals are committed with the rows, so restarts and rollbacks never count a message twice.
            txn.receipt.update(
                {
                    name: txn.receipt.get(name, 0) + count
                    for name, count in observation.get.items()
                }
            )
            if self.before_commit:
                self.before_commit(batch_id)
        log.info("%s: committed batch %d, totals %s", self.name, batch_id, txn.receipt)

    def counters(self) -> dict[str, int]:
        """Return totals across all committed batches. Any process can call this while the job is running."""
        commit_metadata = self.table.receipt()
        return {name: commit_metadata.get(name, 0) for name in COUNTERS}

    def read(self) -> DataFrame:
        return self.table.read().withColumnsRenamed(FROM_SINK_NAMES)


def topic_to_parquet_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the entire invoice topic and return the resulting table."""
    run_dir = new_run_folder(spark, "ingest")
    job = Ingest(
        load_topic(spark, data_dir),
        run_dir / "lines",
        run_dir / "checkpoint",
        name=run_dir.name,
    )
    job.catch_up()
    return job.read()


def resume_from_saved_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume from a stopped ingest job's latest completed savepoint and ingest only the backlog."""
    run_dir = new_run_folder(spark, "resume")
    start_offsets = get_start_offsets(
        load(spark, data_dir, "saved_offsets"), SINK_READER
    )
    job_args = load_topic(spark, data_dir), run_dir / "backlog", run_dir / "checkpoint"
    job = Ingest(
        *job_args, keep_positions=True, start_offsets=start_offsets, name=run_dir.name
    )
    job.catch_up()
    return job.read()


def ingest_progress_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log ingest progress while the topic is replayed in waves, and return the final counters as one row."""
    run_dir = new_run_folder(spark, "progress")
    replay = TopicReplay(
        load(spark, data_dir, "topic_messages"), run_dir / "topic", waves=3
    )
    job = Ingest(
        replay.topic, run_dir / "lines", run_dir / "checkpoint", name=run_dir.name
    )
    with job.running(interval=0) as query:
        for _ in replay:
            drain(query)
            log.info(
                "%s (%s): %s",
                job.name,
                get_running_jobs(spark)[job.name],
                job.counters(),
            )
    counter_exprs = (f"{total}L AS {name}" for name, total in job.counters().items())
    return spark.range(1, numPartitions=1).selectExpr(*counter_exprs)
