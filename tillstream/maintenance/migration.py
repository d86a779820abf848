"""Migrate files written by the current and legacy ingest jobs into a single table."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillstream.operators.codec import clean_lines, parse_text_dates
from tillstream.plans.file_tasks import repartition_by_file_size
from tillstream.plans.joins import join_lookup
from tillstream.plans.scratch import new_run_folder
from tillstream.schema import FROM_SINK_NAMES, LINE_COLUMNS, TO_SINK_NAMES
from tillstream.sinks.tables import save_table
from tillstream.sources.dataset import extract_sink_files
from tillstream.sources.folders import list_files
from tillstream.sources.parquet_files import (
    IS_DATA_FILE,
    inspect_files,
    read_row_groups,
    list_row_groups,
)
from tillstream.storage import PathLike


class MigrationResult(NamedTuple):
    """Migrated lines with sink column names, and the data files skipped as `unreadable` or `unknown_layout`."""

    lines: DataFrame
    left_out: DataFrame


def migrate_layouts(roots: DataFrame, output: PathLike) -> MigrationResult:
    """Write the cleaned rows of both layouts to one table, with their source `path` and `layout`.

    Legacy date strings are converted to epoch milliseconds. Invalid dates become null and set `date_rejected`.
    """
    files = inspect_files(list_files(roots).files.where(IS_DATA_FILE))

    def read_layout(layout: str) -> DataFrame:
        row_groups = repartition_by_file_size(
            list_row_groups(files.frame, layout), files, by=("path", "row_group")
        )
        return read_row_groups(row_groups, layout, keep=["path", "layout"])

    current_rows = read_layout("current").withColumn("date_rejected", lit(False))
    legacy_rows = parse_text_dates(read_layout("older"))
    lines = clean_lines(current_rows.unionByName(legacy_rows)).withColumnsRenamed(
        TO_SINK_NAMES
    )
    skipped_files = files.frame.where("layout IS NULL")
    skipped_files = skipped_files.selectExpr(
        "path", "nvl2(row_count, 'unknown_layout', 'unreadable') AS problem"
    )
    return MigrationResult(
        save_table(lines, f"{output}/lines"),
        save_table(skipped_files, f"{output}/left-out"),
    )


def mixed_layout_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate all output folders to one schema and return each row with its source file and layout."""
    work_dir = new_run_folder(spark, "migration")
    files = extract_sink_files(spark, data_dir, work_dir / "roots")
    lines = migrate_layouts(
        files.select("root").distinct(), work_dir / "table"
    ).lines.withColumnsRenamed(FROM_SINK_NAMES)
    return join_lookup(lines, files.drop("root"), ["path"]).select(
        "file_id", "layout", *LINE_COLUMNS, "date_rejected"
    )
