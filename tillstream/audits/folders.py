"""Read-only audits of output folders. Audited files are never modified."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillstream.plans.file_tasks import FileSet
from tillstream.plans.joins import join_lookup
from tillstream.plans.scratch import checkpoint_frame, new_run_folder
from tillstream.sinks.tables import save_table
from tillstream.sources.dataset import ROOT_ID_SQL, load, extract_sink_files, with_root
from tillstream.sources.folders import list_files, create_roots_df, with_fingerprint
from tillstream.sources.parquet_files import IS_DATA_FILE, inspect_files
from tillstream.storage import PathLike


class FolderAudit(NamedTuple):
    """Audit results: `files` has each data file's `row_count` (null if unreadable); `totals` has one row per root.

    A root's `status` is `not_found`, `no_data_files`, `unreadable` or `ok`. `total_rows` is only set for `ok`.
    """

    files: DataFrame
    totals: DataFrame


def audit_roots(roots: DataFrame) -> FolderAudit:
    """Decode and count the rows of every committed Parquet file under the folders in the `root` column."""
    listing = list_files(roots)
    inspected_files = inspect_files(listing.files.where(IS_DATA_FILE))
    files = inspected_files.frame.selectExpr(
        "root", "rel_path", "name AS file_name", "row_count"
    )
    root_stats = (
        files.unionByName(listing.found, allowMissingColumns=True)
        .groupBy("root")
        .agg(
            expr("count(rel_path) AS files"),
            expr("count(row_count) AS readable"),
            expr("sum(row_count) AS total"),
        )
    )
    totals = roots.join(root_stats, "root", "left").selectExpr(
        *roots.columns,
        """CASE WHEN files IS NULL THEN 'not_found'
                WHEN files = 0 THEN 'no_data_files'
                WHEN readable < files THEN 'unreadable'
                ELSE 'ok' END AS status""",
        "coalesce(files, 0) AS data_files",
        "if(readable = files, total, NULL) AS total_rows",
    )
    return FolderAudit(files, totals)


def audit_folders(spark: SparkSession, folders: Iterable[PathLike]) -> FolderAudit:
    """Run `audit_roots` on one or more paths."""
    return audit_roots(create_roots_df(spark, folders))


def _find_duplicate_files(valid_files: FileSet) -> DataFrame:
    """Find exact copies of an earlier path in the same root. Only files with matching size and row count are read."""
    candidate_keys = ["root", "size_bytes", "row_count"]
    candidate_groups = (
        valid_files.frame.groupBy(*candidate_keys)
        .count()
        .where("count > 1")
        .drop("count")
    )
    hashed_files = checkpoint_frame(
        with_fingerprint(
            valid_files.narrowed(
                join_lookup(valid_files.frame, candidate_groups, candidate_keys, "semi")
            )
        )
    )
    content_keys = ["root", "fingerprint"]
    originals = hashed_files.groupBy(*content_keys).agg(
        expr("min(rel_path) AS original"), expr("count(*) AS holders")
    )
    return join_lookup(
        hashed_files, originals.where("holders > 1"), content_keys
    ).where("rel_path != original")


def find_leftover_files(roots: DataFrame) -> DataFrame:
    """Find files left under the roots by cancelled or restored jobs, and label each with the first matching `kind`.

    The kinds are `unfinished`, `foreign`, `zero_bytes`, `unreadable`, `zero_rows` and `copy`.
    """

    def label_files(files: DataFrame, kind_sql: str) -> DataFrame:
        return files.selectExpr("root", "rel_path", f"{kind_sql} AS kind", "size_bytes")

    files = list_files(roots).files
    inspected_files = inspect_files(files.where(IS_DATA_FILE))
    data_files = inspected_files.narrowed(
        inspected_files.frame.select(
            "root", "rel_path", "path", "size_bytes", "row_count"
        )
    )
    kind_by_content_sql = "nvl2(row_count, 'zero_rows', 'unreadable')"
    kind_by_name_sql = """CASE WHEN contains(name, '.inprogress') THEN 'unfinished'
                      WHEN NOT startswith(name, 'part-') THEN 'foreign'
                      ELSE 'zero_bytes' END"""
    return (
        label_files(files.frame.where(f"NOT {IS_DATA_FILE}"), kind_by_name_sql)
        .union(
            label_files(
                data_files.frame.where("coalesce(row_count, 0) = 0"),
                kind_by_content_sql,
            )
        )
        .union(
            label_files(
                _find_duplicate_files(data_files.where("row_count > 0")), "'copy'"
            )
        )
    )


def _audit_snapshot(spark: SparkSession, data_dir: str) -> FolderAudit:
    run_dir = new_run_folder(spark, "audit")
    extract_sink_files(spark, data_dir, run_dir / "roots")
    audit = audit_roots(
        with_root(load(spark, data_dir, "sink_roots"), run_dir / "roots")
    )
    return FolderAudit(audit.files, save_table(audit.totals, run_dir / "totals"))


def parquet_folder_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of every data file in the listed output folders, and save the per-folder totals."""
    return _audit_snapshot(spark, data_dir).files.selectExpr(
        ROOT_ID_SQL, "rel_path", "file_name", "row_count"
    )


def parquet_folder_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status and total row count of each listed output folder."""
    return _audit_snapshot(spark, data_dir).totals.drop("root")


def sink_leftover_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save a cleanup manifest for the output folders. Deleting the files is left to the folder owner."""
    run_dir = new_run_folder(spark, "leftovers")
    roots = (
        extract_sink_files(spark, data_dir, run_dir / "roots").select("root").distinct()
    )
    return save_table(find_leftover_files(roots), run_dir / "manifest").selectExpr(
        ROOT_ID_SQL, "rel_path", "kind", "size_bytes"
    )
