"""Backfill historical CSV exports directly into a table, bypassing the topic."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from tillstream.operators.codec import clean_lines
from tillstream.plans.file_tasks import FileSet
from tillstream.plans.joins import join_large, join_lookup
from tillstream.plans.scratch import checkpoint_frame, new_run_folder
from tillstream.publishing.exports import export_run
from tillstream.schema import FROM_SINK_NAMES, LINE_COLUMNS, SINK_SCHEMA, TO_SINK_NAMES
from tillstream.sinks.tables import AppendTable
from tillstream.sources.dataset import extract_exports
from tillstream.sources.folders import with_fingerprint
from tillstream.storage import PathLike


class BackfillResult(NamedTuple):
    """All lines loaded so far, and a ledger marking each processed file as `loaded`, `rejected` or `duplicate`."""

    lines: DataFrame
    ledger: DataFrame


def backfill_exports(files: FileSet, output: PathLike) -> BackfillResult:
    """Load each file atomically, rejecting the whole file if any record is invalid.

    Files are deduplicated by content, within and across runs, keeping the earliest arrival. Lines are
    written to `output/lines` and each file's outcome to `output/ledger`.
    """
    spark = files.frame.sparkSession
    file_id_ddl = f"file_id {dict(files.frame.dtypes)['file_id']}"
    table = AppendTable(spark, f"{output}/lines", f"{file_id_ddl}, {SINK_SCHEMA}")
    ledger = AppendTable(
        spark, f"{output}/ledger", f"{file_id_ddl}, fingerprint string, outcome string"
    )
    if table.last_number() == ledger.last_number() + 1:
        # A previous run failed between its two commits. Roll back, as files missing from the ledger are reloaded.
        table.rewind(ledger.last_number())

    processed_files = ledger.read()
    new_files = checkpoint_frame(
        join_large(
            with_fingerprint(files), processed_files, ["file_id", "fingerprint"], "anti"
        )
    )
    earliest_file = F.min(struct("arrived_at", "file_id", "path", "size_bytes"))
    deduplicated = new_files.groupBy("fingerprint").agg(earliest_file.alias("first"))
    unprocessed = join_large(
        deduplicated,
        processed_files.where("outcome != 'duplicate'"),
        ["fingerprint"],
        "anti",
    )
    files_to_load = FileSet.of(unprocessed.select("first.*"))
    with export_run(files_to_load) as run:
        valid_records = join_lookup(
            run.records.where("status = 'good'"), run.aborts, ["file_id"], "anti"
        )
        table.append(
            clean_lines(
                valid_records.select("file_id", *LINE_COLUMNS)
            ).withColumnsRenamed(TO_SINK_NAMES)
        )

    load_results = join_lookup(files_to_load.frame, run.aborts, ["file_id"], "left")
    load_results = load_results.selectExpr(
        "file_id", "nvl2(fault, 'rejected', 'loaded') AS outcome"
    )
    outcomes = join_large(new_files, load_results, ["file_id"], "left").fillna(
        "duplicate", "outcome"
    )
    ledger.append(outcomes.select("file_id", "fingerprint", "outcome"))
    return BackfillResult(
        table.read().withColumnsRenamed(FROM_SINK_NAMES), ledger.read()
    )


def csv_atomic_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all CSV exports and return the resulting table."""
    work_dir = new_run_folder(spark, "backfill")
    return backfill_exports(
        extract_exports(spark, data_dir, work_dir / "exports"), work_dir / "table"
    ).lines
