"""Compact the small files produced by frequent checkpoints into a few large files.

New files are staged and validated in a journal folder outside the roots, then committed there with the
list of files they replace. After the commit, all old files are hidden before any new file is moved in.
Readers may miss rows during the swap but never see a row twice. Old files are renamed in place to
`.<name>.retired-<run>`.

Compacted files have the same columns as the originals. A hidden sidecar index maps their rows to the
source hour folder and file, so `read_landed` returns the same table before and after compaction.
"""

import math
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, expr, lit

from tillstream.plans.file_tasks import FileSet, repartition_by_file_size
from tillstream.plans.joins import SizedFrame, join_lookup, checkpoint_with_size
from tillstream.plans.scratch import (
    checkpoint_frame,
    checkpoint_with_metrics,
    new_run_folder,
)
from tillstream.schema import SINK_SCHEMA, TO_SINK_NAMES
from tillstream.session import get_parallelism
from tillstream.sinks.tables import RETIRED_MARKER, CommittedTable
from tillstream.sources.dataset import ROOT_ID_SQL, extract_sink_files
from tillstream.sources.folders import list_files
from tillstream.sources.landed import (
    COMPACTED_PREFIX,
    IS_COMPACTED,
    ORIGINS_FOLDER,
    landing_location_exprs,
)
from tillstream.sources.parquet_files import (
    IS_DATA_FILE,
    inspect_files,
    read_row_groups,
    list_row_groups,
)
from tillstream.storage import PathLike, SharedPath
from tillstream.tasks import resolve_uri

TARGET_BYTES = 128 * 1024 * 1024

# Below this mean file size, each output file has too many input files for a single task to open.
TINY_FILE_BYTES = 256 * 1024


def rename_files(moves: DataFrame) -> None:
    """Rename each `source` to its `target` on the executors, skipping files that are already renamed."""

    def rename_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for move in batch.to_pylist():
                (file_system, source), (_, target) = resolve_uri(
                    move["source"]
                ), resolve_uri(move["target"])
                if file_system.get_file_info(target).type == FileType.NotFound:
                    file_system.create_dir(target.rpartition("/")[0])
                    file_system.move(source, target)
                elif file_system.get_file_info(source).type != FileType.NotFound:
                    raise FileExistsError(move["target"])
            yield batch

    repartitioned = moves.repartition(get_parallelism(moves.sparkSession), "source")
    repartitioned.mapInArrow(rename_partition, moves.schema).write.format("noop").mode(
        "append"
    ).save()


class Compactor:
    """Compacts output folders. The `journal` folder must be on the same file system, outside all of them."""

    def __init__(
        self, spark: SparkSession, journal: PathLike, target_bytes: int = TARGET_BYTES
    ):
        self.spark = spark
        self.target_bytes = target_bytes
        self.journal = CommittedTable(spark, journal)

    def run(self, roots: DataFrame, smaller_than: int | None = None) -> DataFrame:
        """Compact readable, current-layout files under each `root`, optionally only those below `smaller_than` bytes.

        Any interrupted run is completed first, and previously compacted files are skipped. Returns each
        root's file counts before and after, with the row count, total quantity and distinct invoice count
        computed from the new files.
        """
        self.swap()
        summary = self.prepare(roots, smaller_than)
        self.swap()
        return summary

    def prepare(self, roots: DataFrame, smaller_than: int | None = None) -> DataFrame:
        """Stage and validate the compacted files without making any changes visible to readers."""
        if self.journal.receipt().get("swap_pending"):
            raise RuntimeError(
                f"the compaction in {self.journal.folder} has to be swapped in first"
            )
        files = list_files(roots).files.where(f"{IS_DATA_FILE} AND NOT {IS_COMPACTED}")
        if smaller_than is not None:
            files = files.where(f"size_bytes < {smaller_than}")
        input_files = FileSet.of(inspect_files(files).frame.where("layout = 'current'"))
        plan = checkpoint_with_size(
            input_files.frame.groupBy("root").agg(
                expr("sha2(root, 256) AS root_key"),
                expr("count(*) AS files_before"),
                expr("sum(row_count) AS rows_before"),
                expr(
                    f"least(count(*), ceil(sum(size_bytes) / {self.target_bytes})) AS bins"
                ),
            )
        )
        with self.journal.commit() as txn:
            self._rewrite(input_files, plan, txn.folder)
            summary = self._checked_summary(plan, txn.folder / "new")
            input_files.frame.select("root", "path", "name").write.parquet(
                str(txn.folder / "old")
            )
            txn.receipt.update(swap_pending=True, run=uuid.uuid4().hex)
        return summary

    def _rewrite(
        self, input_files: FileSet, plan: SizedFrame, folder: SharedPath
    ) -> None:
        """Hash each root's row groups into bins, write each bin as one file in one task, and index the row origins."""
        num_tasks = max(
            math.ceil(input_files.total_bytes / self.target_bytes),
            get_parallelism(self.spark),
        )
        task_sql = f"CAST((pmod(xxhash64(root), {num_tasks}) + pmod(xxhash64(path, row_group), bins)) % {num_tasks} AS INT)"
        row_groups = join_lookup(
            list_row_groups(input_files.frame, "current"), plan, ["root"]
        ).withColumn("task", expr(task_sql))
        if input_files.total_bytes > input_files.file_count * TINY_FILE_BYTES:
            # The task that writes a bin also reads it, so only file names are shuffled.
            rows = read_row_groups(
                row_groups.repartitionById(num_tasks, "task"),
                "current",
                keep=["root_key", "rel_path"],
            )
        else:
            repartitioned = repartition_by_file_size(
                row_groups, input_files, by=("path", "row_group")
            )
            rows = read_row_groups(
                repartitioned, "current", keep=["root_key", "rel_path", "task"]
            )
            rows = rows.repartitionById(num_tasks, "task")
        sorted_rows = rows.sortWithinPartitions("root_key", "rel_path").drop(
            "task", "rel_path"
        )
        sorted_rows.withColumnsRenamed(TO_SINK_NAMES).write.partitionBy(
            "root_key"
        ).parquet(str(folder / "new"))

        end_row_sql = "sum(piece_rows) OVER (PARTITION BY root_key, task ORDER BY rel_path, row_group)"
        index_exprs = (
            "task AS file_no",
            f"{end_row_sql} - piece_rows AS first_row",
            "piece_rows AS row_count",
            *landing_location_exprs("path"),
        )
        origins = row_groups.selectExpr("root_key", *index_exprs).hint(
            "rebalance", "root_key"
        )
        origins.write.partitionBy("root_key").parquet(str(folder / "origins"))

    def _new_rows(self, folder: SharedPath) -> DataFrame:
        rows = self.spark.read.schema(f"{SINK_SCHEMA}, root_key string").parquet(
            folder.pattern
        )
        return rows.selectExpr("*", "_metadata.file_name AS name")

    def _checked_summary(self, plan: SizedFrame, folder: SharedPath) -> DataFrame:
        per_invoice = self._new_rows(folder).groupBy("root_key", "name", "invoiceNo")
        output_stats = (
            per_invoice.agg(expr("count(*) AS lines"), expr("sum(quantity) AS units"))
            .groupBy("root_key")
            .agg(
                expr("count(DISTINCT name) AS files_after"),
                expr("sum(lines) AS row_count"),
                expr("sum(units) AS quantity_sum"),
                expr("count(DISTINCT invoiceNo) AS invoices"),
            )
        )
        comparison = plan.frame.join(output_stats, "root_key", "left").fillna(0)
        summary, metrics = checkpoint_with_metrics(
            comparison, wrong_root="min(if(row_count = rows_before, NULL, root))"
        )
        if metrics["wrong_root"]:
            raise RuntimeError(
                f"the new files of {metrics['wrong_root']} don't hold as many rows as the old ones"
            )
        return summary.select(
            "root",
            "files_before",
            "files_after",
            "row_count",
            "quantity_sum",
            "invoices",
        )

    def swap(self) -> None:
        """Replace the original files with the staged files, if any. Idempotent."""
        metadata = self.journal.receipt()
        if not metadata.get("swap_pending"):
            return
        staging_dir = self.journal.commit_folder(self.journal.last_number())
        input_files = self.spark.read.schema(
            "root string, path string, name string"
        ).parquet((staging_dir / "old").pattern)
        retired_path_sql = f"concat(left(path, length(path) - length(name)), '.', name, '{RETIRED_MARKER}{metadata['run']}')"
        rename_files(
            input_files.selectExpr("path AS source", f"{retired_path_sql} AS target")
        )

        target_dir_sql = (
            f"concat(root, '/{COMPACTED_PREFIX}{metadata['run']}/') AS home"
        )
        target_dirs = checkpoint_with_size(
            input_files.selectExpr(
                target_dir_sql, "sha2(root, 256) AS root_key"
            ).distinct()
        )
        # Move the index files first, prefixed so that audits don't mistake them for data files.
        for subdir, prefix in (("origins", f"{ORIGINS_FOLDER}/of-"), ("new", "")):
            staged_files = self.spark.read.format("binaryFile").load(
                (staging_dir / subdir).pattern, recursiveFileLookup=True
            )
            root_key_sql = (
                "substring_index(split_part(path, '/', -2), '=', -1) AS root_key"
            )
            pending_files = checkpoint_frame(
                staged_files.selectExpr(
                    root_key_sql, "split_part(path, '/', -1) AS name"
                )
            )
            source = concat(
                lit(f"{staging_dir}/{subdir}/root_key="), "root_key", lit("/"), "name"
            ).alias("source")
            target = concat("home", lit(prefix), "name").alias("target")
            rename_files(
                join_lookup(pending_files, target_dirs, ["root_key"]).select(
                    source, target
                )
            )
        with self.journal.commit() as txn:
            txn.receipt["swap_pending"] = False


def small_file_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a copy of each output folder and return the per-root summary."""
    work_dir = new_run_folder(spark, "compaction")
    roots = (
        extract_sink_files(spark, data_dir, work_dir / "roots")
        .select("root")
        .distinct()
    )
    return (
        Compactor(spark, work_dir / "journal")
        .run(roots)
        .selectExpr(ROOT_ID_SQL, "* EXCEPT (root)")
    )
