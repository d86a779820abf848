"""The producer, which publishes CSV exports as keyed wire-format messages."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillstream.operators.codec import encode_lines
from tillstream.operators.validation import classify_records
from tillstream.plans.file_tasks import FileSet
from tillstream.plans.joins import join_large, join_lookup, checkpoint_with_size
from tillstream.plans.progress import LOG_INTERVAL_ROWS, ProgressLogger
from tillstream.plans.scratch import checkpoint_frame, new_run_folder, staged
from tillstream.schema import LINE_COLUMNS
from tillstream.sinks.tables import save_table
from tillstream.sources.csv_exports import read_exports
from tillstream.sources.dataset import extract_exports
from tillstream.sources.topics import MessageLog, SendOrder, StreamBatch, WritableTopic
from tillstream.storage import PathLike

RECORD_ORDER = SendOrder("file_id", "record_no")

log = logging.getLogger(__name__)


def _read_and_classify(files: FileSet) -> DataFrame:
    return classify_records(read_exports(files).drop("broken"))


class ExportRun:
    """The classified records of a set of CSV files. Each file aborts independently at its first invalid record."""

    def __init__(self, files: FileSet, records: DataFrame):
        self.files, self.records = files, records
        self.aborts = checkpoint_with_size(
            self.records.where("status = 'faulty'")
            .groupBy("file_id")
            .agg(
                expr("min(record_no) AS fault_record_no"),
                expr("min_by(fault, record_no) AS fault"),
            )
        )

    def _before_abort(self) -> DataFrame:
        records = join_lookup(
            self.records.drop("fault"), self.aborts, ["file_id"], "left"
        )
        return records.where("fault_record_no IS NULL OR record_no < fault_record_no")

    def stranded(self) -> DataFrame:
        """Return the records of each aborted file, starting at its first invalid record."""
        aborts = self.aborts.bounding(self.aborts.frame.drop("fault"))
        return join_lookup(self.records, aborts, ["file_id"]).where(
            "record_no >= fault_record_no"
        )

    def messages(self) -> DataFrame:
        """Return `file_id`, `record_no`, `msg_key` and `msg_value` for valid records before their file's first error."""
        return encode_lines(
            self._before_abort().where("status = 'good'"), keep=RECORD_ORDER
        )

    def send(
        self,
        topic: WritableTopic,
        files: str = "true",
        batch: StreamBatch | None = None,
    ) -> int:
        """Append the messages matching `files`, a SQL predicate on `file_id`, preserving file order per key."""
        sent_count = topic.append(
            self.messages().where(files), RECORD_ORDER, batch, ProgressLogger()
        )
        log.info("sent %d messages", sent_count)
        return sent_count

    def report(self) -> DataFrame:
        """Return one row per file with its status, sent and skipped counts, and the position and cause of any abort."""
        counts = (
            self._before_abort()
            .groupBy("file_id")
            .agg(
                expr("count_if(status = 'good') AS sent"),
                expr("count_if(status = 'skipped') AS skipped"),
            )
        )
        files = join_lookup(
            self.files.frame.select("file_id"), self.aborts, ["file_id"], "left"
        )
        return (
            join_large(files, counts, ["file_id"], "left")
            .fillna(0, ["sent", "skipped"])
            .selectExpr(
                "file_id",
                "if(fault IS NULL, 'finished', 'aborted') AS status",
                "sent",
                "skipped",
                f"sent DIV {LOG_INTERVAL_ROWS} AS progress_reports",
                "fault_record_no",
                "fault",
            )
        )


@contextmanager
def export_run(files: FileSet) -> Iterator[ExportRun]:
    """Read and validate CSV files once, staging the result for the duration of the `with` block."""
    with staged(_read_and_classify(files)) as records:
        run = ExportRun(files, records)
        if run.aborts.rows:
            log.warning(
                "%d of %d exports have a faulty record",
                run.aborts.rows,
                files.file_count,
            )
        yield run


def report_exports(files: FileSet) -> DataFrame:
    """Return the `ExportRun.report` for CSV files without publishing or storing any of their fields."""
    return ExportRun(
        files, checkpoint_frame(_read_and_classify(files).drop(*LINE_COLUMNS))
    ).report()


class PublishResult(NamedTuple):
    """The number of messages sent, and `file_id`, `fault_record_no` and `fault` of each aborted file."""

    sent: int
    aborted: DataFrame


def publish_exports(files: FileSet, topic: WritableTopic) -> PublishResult:
    """Publish CSV files, such as those from `list_exports`. Not idempotent: a rerun publishes them again."""
    with export_run(files) as run:
        return PublishResult(run.send(topic), run.aborts.frame)


class Scan(NamedTuple):
    """The raw records, and the `file_id` and `record_no` of each CSV quoting error."""

    records: DataFrame
    broken_files: DataFrame


def scan_exports(files: FileSet, output_path: PathLike) -> Scan:
    """Save CSV records as one table of raw strings, for inspection before any cleaning."""
    records = save_table(read_exports(files), f"{output_path}/records")
    broken_files = save_table(
        records.where("broken").select("file_id", "record_no"),
        f"{output_path}/broken-files",
    )
    return Scan(records.where("NOT broken").drop("broken"), broken_files)


def csv_publish_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the exports to a new message log and return each message with its source file and record number."""
    work_dir = new_run_folder(spark, "publish")
    topic = MessageLog(spark, work_dir / "log")
    result = publish_exports(
        extract_exports(spark, data_dir, work_dir / "exports"), topic
    )
    save_table(result.aborted, work_dir / "aborted-files")
    messages = topic.read(
        "file_id bigint, record_no bigint, msg_key binary, msg_value binary"
    )
    return messages.withColumn("msg_key", expr("CAST(msg_key AS STRING)"))


def publish_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the producer's dry-run report for the exports. Nothing is published."""
    return report_exports(
        extract_exports(spark, data_dir, new_run_folder(spark, "dry-run") / "exports")
    )


def csv_scan_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every export record as raw strings, parsing each file by its own header."""
    work_dir = new_run_folder(spark, "scan")
    return scan_exports(
        extract_exports(spark, data_dir, work_dir / "exports"), work_dir / "scan"
    ).records
