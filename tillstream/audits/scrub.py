"""Content checksums of committed Parquet files, to detect later corruption, data loss or faulty rewrites."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, expr, struct

from tillstream.functions.wire import to_wire
from tillstream.plans.file_tasks import repartition_by_file_size
from tillstream.plans.joins import join_large
from tillstream.plans.scratch import new_run_folder
from tillstream.schema import LINE_COLUMNS
from tillstream.sinks.tables import save_table
from tillstream.sources.dataset import ROOT_ID_SQL, extract_sink_files
from tillstream.sources.folders import list_files
from tillstream.sources.parquet_files import (
    IS_DATA_FILE,
    LAYOUTS,
    inspect_files,
    read_row_groups,
    list_row_groups,
)

_FILE_KEY = ["root", "rel_path"]
_CONTENT_COLUMNS = ["status", "row_count", "checksum"]


def build_content_manifest(roots: DataFrame) -> DataFrame:
    """Return the `status`, `row_count` and `checksum` of each data file under the roots. No files are modified.

    The status is `unreadable`, `current`, `older` or `other`. For the two known layouts, the checksum is the
    sum of the CRC-32 of each row in wire format. It is independent of row order and compression, and a
    merged file's checksum is the sum of its source files' checksums.
    """
    files = inspect_files(list_files(roots).files.where(IS_DATA_FILE))

    def compute_row_checksums(layout: str) -> DataFrame:
        row_groups = repartition_by_file_size(
            list_row_groups(files.frame, layout), files, by=("path", "row_group")
        )
        encoded_row = to_wire(dict(zip(LINE_COLUMNS, LAYOUTS[layout].values())))
        return read_row_groups(row_groups, layout, keep=_FILE_KEY).select(
            *_FILE_KEY, crc32(encoded_row).alias("crc")
        )

    file_checksums = (
        compute_row_checksums("current")
        .union(compute_row_checksums("older"))
        .groupBy(*_FILE_KEY)
        .agg(expr("sum(crc) AS total"))
    )
    return join_large(files.frame, file_checksums, _FILE_KEY, "left").selectExpr(
        *_FILE_KEY,
        "coalesce(layout, nvl2(row_count, 'other', 'unreadable')) AS status",
        "row_count",
        "nvl2(layout, coalesce(total, 0), NULL) AS checksum",
    )


def diff_manifests(old_manifest: DataFrame, new_manifest: DataFrame) -> DataFrame:
    """Return files that differ between two manifests, labelled `new`, `lost`, `no_longer_readable` or `changed`."""
    old_files, new_files = (
        df.select(*_FILE_KEY, struct(*_CONTENT_COLUMNS).alias(name))
        for df, name in ((old_manifest, "was"), (new_manifest, "now"))
    )
    change_type_sql = """CASE WHEN was IS NULL THEN 'new'
                     WHEN now IS NULL THEN 'lost'
                     WHEN now.status = 'unreadable' THEN 'no_longer_readable'
                     ELSE 'changed' END AS change"""
    changed_files = join_large(old_files, new_files, _FILE_KEY, "full").where(
        "was IS DISTINCT FROM now"
    )
    return changed_files.selectExpr(*_FILE_KEY, change_type_sql, "was", "now")


def parquet_content_scrub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save a manifest with the row count and content checksum of every data file in the output folders."""
    run_dir = new_run_folder(spark, "scrub")
    roots = (
        extract_sink_files(spark, data_dir, run_dir / "roots").select("root").distinct()
    )
    return save_table(build_content_manifest(roots), run_dir / "manifest").selectExpr(
        ROOT_ID_SQL, "rel_path", *_CONTENT_COLUMNS
    )
