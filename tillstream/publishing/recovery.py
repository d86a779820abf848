"""Recovery of aborted producer runs by publishing the valid records that follow an invalid one."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillstream.operators.codec import encode_lines
from tillstream.plans.file_tasks import FileSet
from tillstream.plans.joins import join_lookup
from tillstream.plans.progress import LOG_INTERVAL_ROWS, ProgressLogger
from tillstream.plans.scratch import new_run_folder
from tillstream.publishing.exports import RECORD_ORDER, ExportRun, export_run
from tillstream.sinks.tables import AppendTable
from tillstream.sources.dataset import extract_exports
from tillstream.sources.topics import MessageLog, StreamBatch, WritableTopic
from tillstream.storage import PathLike

log = logging.getLogger(__name__)


class ExportRecovery:
    """Publishes each aborted file's remaining valid records and lists its invalid ones in the quarantine table `held`.

    That table also tracks which files have been processed, so a rerun skips them. A run first commits its
    quarantined records, then publishes and marks the batch as sent. If it fails between the two commits, the
    next run resends the same files, and a message log deduplicates the repeated batch.
    """

    def __init__(
        self,
        files: FileSet,
        topic: WritableTopic,
        quarantine: PathLike,
        progress_step: int = LOG_INTERVAL_ROWS,
    ):
        self.files = files
        self.topic = topic
        self.progress = ProgressLogger(progress_step)
        schema = f"file_id {dict(files.frame.dtypes)['file_id']}, record_no bigint, fault string, run_no int"
        self.held = AppendTable(topic.spark, quarantine, schema)

    def run(self) -> int:
        """Run the recovery and return the number of messages sent."""
        sent_count = 0
        if self.held.receipt().get("unsent"):
            interrupted = self.held.read().where(f"run_no = {self.held.last_number()}")
            with export_run(self._files(interrupted, "semi")) as run:
                sent_count += self._send(run)
        with export_run(self._files(self.held.read(), "anti")) as run:
            invalid_records = (
                run.stranded().where("status = 'faulty'").select(*RECORD_ORDER, "fault")
            )
            with self.held.commit() as txn:
                invalid_records.withColumn(
                    "run_no", lit(self.held.last_number() + 1)
                ).write.parquet(str(txn.folder))
                txn.receipt["unsent"] = True
            sent_count += self._send(run)
        log.info("sent %d messages", sent_count)
        return sent_count

    def _files(self, quarantined: DataFrame, how: str) -> FileSet:
        return self.files.narrowed(
            join_lookup(
                self.files.frame,
                quarantined.select("file_id").distinct(),
                ["file_id"],
                how,
            )
        )

    def _send(self, run: ExportRun) -> int:
        messages = encode_lines(
            run.stranded().where("status = 'good'"), keep=RECORD_ORDER
        )
        batch = StreamBatch(str(self.held.folder), self.held.last_number())
        sent_count = self.topic.append(messages, RECORD_ORDER, batch, self.progress)
        with self.held.commit() as txn:
            txn.receipt["unsent"] = False
        return sent_count


def aborted_export_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover aborted exports into a new message log and return each sent or quarantined record with its outcome."""
    work_dir = new_run_folder(spark, "export-recovery")
    topic = MessageLog(spark, work_dir / "log")
    recovery = ExportRecovery(
        extract_exports(spark, data_dir, work_dir / "exports"), topic, work_dir / "held"
    )
    recovery.run()
    messages = topic.read(
        "file_id bigint, record_no bigint, msg_key binary, msg_value binary"
    )
    sent = messages.selectExpr(
        *RECORD_ORDER,
        "'sent' AS outcome",
        "CAST(msg_key AS STRING) AS msg_key",
        "msg_value",
    )
    quarantined = recovery.held.read().selectExpr(*RECORD_ORDER, "'held' AS outcome")
    return sent.unionByName(quarantined, allowMissingColumns=True)
