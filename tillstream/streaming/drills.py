"""Recovery drills for the ingest job: crash recovery, savepoint restore and the end-to-end runbook."""

import logging
from typing import NamedTuple

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tillstream.audits.folders import audit_folders
from tillstream.operators.positions import SINK_READER
from tillstream.plans.file_tasks import FileSet
from tillstream.plans.scratch import new_run_folder
from tillstream.publishing.exports import export_run
from tillstream.schema import LINE_COLUMNS
from tillstream.sources.dataset import load, extract_exports
from tillstream.sources.topics import MessageLog
from tillstream.storage import PathLike, SharedPath
from tillstream.streaming.base import StreamJob, drain
from tillstream.streaming.ingest import Ingest
from tillstream.streaming.readers import LengthProbe
from tillstream.streaming.replay import TopicReplay
from tillstream.streaming.savepoints import SavepointStore

log = logging.getLogger(__name__)


class DrillCrash(Exception):
    """Raised to fail a job after its output is written but before its checkpoint is committed."""


def crash_before_commit(number: int) -> None:
    raise DrillCrash(f"before commit {number}")


def run_until_crash(job: StreamJob) -> None:
    """Run a job until it catches up or hits a `DrillCrash`. Any other failure propagates."""
    try:
        job.catch_up()
    except StreamingQueryException as exc:
        if DrillCrash.__name__ not in str(exc):
            raise


def ingest_restart_after_crash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash the ingest job in its second batch, restart it after more messages arrive, and return its table."""
    run_dir = new_run_folder(spark, "crash-drill")
    replay = TopicReplay(
        load(spark, data_dir, "topic_messages"), run_dir / "topic", waves=3
    )
    job_args = replay.topic, run_dir / "lines", run_dir / "checkpoint"
    job = Ingest(*job_args, keep_positions=True, name=run_dir.name)
    replay.deliver()
    job.catch_up()
    replay.deliver()
    run_until_crash(
        Ingest(
            *job_args,
            keep_positions=True,
            name=run_dir.name,
            before_commit=crash_before_commit,
        )
    )
    replay.deliver()
    job.catch_up()
    return job.read()


def ingest_savepoint_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job past a savepoint, restore and catch up, then count the copies of each line in the table."""
    run_dir = new_run_folder(spark, "rewind-drill")
    replay = TopicReplay(
        load(spark, data_dir, "topic_messages"), run_dir / "topic", waves=3
    )
    savepoints = SavepointStore(spark, run_dir / "savepoints")
    job = Ingest(
        replay.topic, run_dir / "lines", run_dir / "checkpoint", name=run_dir.name
    )
    with job.running(interval=0) as query:
        replay.deliver()
        drain(query)
        savepoints.take(job.checkpoint, "first-wave")
        replay.deliver()
        drain(query)
    log.info("savepoints and their last batches: %s", savepoints.list())
    replay.deliver()
    restored_job = Ingest(
        replay.topic,
        run_dir / "lines",
        run_dir / "restored-checkpoint",
        name=run_dir.name,
    )
    savepoints.restore("first-wave", restored_job)
    restored_job.catch_up()
    return restored_job.read().groupBy(*LINE_COLUMNS).agg(count("*").alias("copies"))


def independent_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-partition row counts and offsets of the ingest job, which pauses, and the length probe."""
    run_dir = new_run_folder(spark, "readers-drill")
    replay = TopicReplay(
        load(spark, data_dir, "topic_messages"), run_dir / "topic", waves=2
    )
    ingest_job = Ingest(
        replay.topic,
        run_dir / "lines",
        run_dir / "checkpoint",
        keep_positions=True,
        name=SINK_READER,
    )
    probe = LengthProbe(replay.topic, run_dir / "lengths", name="length_probe")
    replay.deliver()
    with probe.running(interval=0.1) as probe_query:
        ingest_job.catch_up()
        replay.deliver()
        ingest_job.catch_up()
        drain(probe_query)
    # Emit a row for every reader and partition, even if the reader delivered nothing from that partition.
    partitions_df = replay.topic.read().select("partition_no").distinct()
    ingest_stats_df, probe_stats_df = (
        reader.read()
        .unionByName(partitions_df, allowMissingColumns=True)
        .groupBy(lit(reader.name).alias("reader_name"), "partition_no")
        .agg(
            count("offset_no").alias("rows_delivered"),
            F.min("offset_no").alias("first_offset"),
            F.max("offset_no").alias("last_offset"),
        )
        for reader in (ingest_job, probe)
    )
    return ingest_stats_df.union(probe_stats_df)


class RunBookResult(NamedTuple):
    """The number of messages sent, the audited `row_count` of each file, and the table's lines."""

    sent: int
    file_counts: DataFrame
    lines: DataFrame


def execute_runbook(exports: FileSet, output_dir: PathLike) -> RunBookResult:
    """Publish exports, ingest them through a savepoint, stop and restore cycle, and audit the table.

    The message log, table, checkpoints and savepoints are written under `output_dir`, which must not exist.
    About half of the files are published before the savepoint and the rest while the job is stopped. The
    run fails if the audited row count differs from the number of messages sent.
    """
    spark = exports.frame.sparkSession
    run_dir = SharedPath(spark, output_dir)
    if run_dir.exists():
        raise FileExistsError(str(run_dir))
    topic = MessageLog(spark, run_dir / "log")
    savepoints = SavepointStore(spark, run_dir / "savepoints")
    first_half_filter = "xxhash64(file_id) < 0"

    with export_run(exports) as run:
        sent_count = run.send(topic, files=first_half_filter)
        job = Ingest(topic, run_dir / "lines", run_dir / "checkpoint")
        with job.running(interval=0) as query:
            drain(query)
            savepoints.take(job.checkpoint, "midway")
        sent_count += run.send(topic, files=f"NOT ({first_half_filter})")

    restored_job = Ingest(topic, run_dir / "lines", run_dir / "restored-checkpoint")
    savepoints.restore("midway", restored_job)
    restored_job.catch_up()

    audit = audit_folders(spark, [restored_job.table.folder])
    audited_count = audit.totals.first()["total_rows"] or 0
    if audited_count != sent_count:
        raise RuntimeError(
            f"{sent_count} messages were sent, but {restored_job.table.folder} holds {audited_count} rows"
        )
    return RunBookResult(sent_count, audit.files, restored_job.read())


def csv_to_audited_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute the full runbook on the CSV exports and return the resulting table."""
    run_dir = new_run_folder(spark, "run-book")
    return execute_runbook(
        extract_exports(spark, data_dir, run_dir / "exports"), run_dir / "run"
    ).lines
