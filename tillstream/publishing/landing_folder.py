"""Streaming producer that watches a landing folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from tillstream.plans.file_tasks import FileSet
from tillstream.plans.scratch import new_run_folder
from tillstream.publishing.exports import export_run
from tillstream.session import get_parallelism
from tillstream.sinks.tables import AppendTable
from tillstream.sources.dataset import load, extract_files
from tillstream.sources.topics import (
    MessageLog,
    StreamBatch,
    WritableTopic,
    default_batch_bytes,
)
from tillstream.storage import PathLike, SharedPath
from tillstream.streaming.base import StreamJob
from tillstream.streaming.replay import StagedWaves


class FolderPublisher(StreamJob):
    """Publishes each new export in a folder once, and records the files aborted by an invalid record.

    Files must appear atomically: upload them under a name that starts with a dot, then rename them.
    """

    name = "folder-publisher"

    def __init__(
        self,
        landing: PathLike,
        topic: WritableTopic,
        aborted_files: PathLike,
        checkpoint: PathLike,
        **options,
    ):
        super().__init__(topic.spark, checkpoint, **options)
        self.landing = SharedPath(self.spark, landing)
        self.topic = topic
        self.aborted = AppendTable(
            self.spark,
            aborted_files,
            "file_id string, fault_record_no bigint, fault string",
        )

    def stream(self) -> DataFrame:
        """Stream the paths and sizes of new files. Their content is read by `read_exports`, which splits large ones."""
        return (
            self.spark.readStream.format("binaryFile")
            .schema(
                "path string, modificationTime timestamp, length bigint, content binary"
            )
            # Uploads may keep an old modification time, so raise maxFileAge to stop Spark from skipping them.
            .options(recursiveFileLookup=True, maxFileAge="36500d")
            .option("maxBytesPerTrigger", default_batch_bytes(self.spark))
            .load(self.landing.pattern)
            .selectExpr("path AS file_id", "path", "length AS size_bytes")
        )

    def deliver(self, writer: DataStreamWriter) -> DataStreamWriter:
        self.claim(self.aborted)
        return writer.foreachBatch(self.publish_batch)

    def publish_batch(self, files: DataFrame, batch_id: int) -> None:
        with export_run(FileSet.of(files.coalesce(get_parallelism(self.spark)))) as run:
            self.aborted.append(run.aborts.frame, batch_id)
            run.send(
                self.topic, batch=StreamBatch(self.checkpoint.stream_id(), batch_id)
            )


def stream_csv_folder_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the exports in waves, restarting between them, and return message, source file and byte counts per key."""
    work_dir = new_run_folder(spark, "landing")
    exports = load(spark, data_dir, "export_files")
    exports = exports.selectExpr(
        "file_id", "unix_seconds(arrived_at) AS at", "file_bytes"
    )
    first_arrival, last_arrival = exports.selectExpr(
        "coalesce(min(at), 0)", "coalesce(max(at), 0)"
    ).first()
    waves = StagedWaves(work_dir / "exports", 3)
    extract_files(
        exports,
        waves.held,
        f"concat('wave=', {waves.of('at', first_arrival, last_arrival)}, '/', file_id, '.csv')",
    )
    topic = MessageLog(spark, work_dir / "log")
    publisher = FolderPublisher(
        waves.watched, topic, work_dir / "aborted-files", work_dir / "checkpoint"
    )
    for _ in waves:
        publisher.catch_up()
    return (
        topic.read("msg_key binary, msg_value binary, file_id string")
        .groupBy(expr("CAST(msg_key AS STRING) AS msg_key"))
        .agg(
            expr("count(*) AS messages"),
            expr("count(DISTINCT file_id) AS files"),
            expr("sum(octet_length(msg_value)) AS value_bytes"),
        )
    )
