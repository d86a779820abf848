"""Distributed recursive file listing.

Spark's built-in listing is collected on the driver and skips empty files and names starting with a
dot or underscore, all of which audits need to see.
"""

import hashlib
from collections import deque
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, explode, expr, lit

from tillstream.plans.file_tasks import FileSet, repartition_by_file_size
from tillstream.plans.scratch import checkpoint_with_metrics
from tillstream.session import get_parallelism
from tillstream.storage import PathLike, SharedPath
from tillstream.tasks import resolve_uri, open_file, register_pickle_by_value

# Maximum folders a task lists per starting path. The rest are redistributed in the next pass.
MAX_FOLDERS_PER_WALK = 512

# Fingerprints depend on this block size, so changing it invalidates stored fingerprints.
FINGERPRINT_BLOCK_BYTES = 16 * 1024 * 1024

_ENTRY_SCHEMA = (
    "root string, rel_path string, kind string, size_bytes bigint, modified_ns bigint"
)
_ENTRY_TYPES = (pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64())


class FileListing(NamedTuple):
    """Result of a recursive file listing.

    `files` has root, rel_path, name, path, size_bytes and modified_at. `found` contains the roots that exist.
    """

    files: FileSet
    found: DataFrame


def create_roots_df(spark: SparkSession, folders: Iterable[PathLike]) -> DataFrame:
    """Create the input DataFrame for `list_files`, with one `root` row per distinct folder."""
    roots = sorted({str(SharedPath(spark, folder)) for folder in folders})
    return spark.range(1, numPartitions=1).select(
        explode(lit(roots).cast("array<string>")).alias("root")
    )


def _walk(root: str, start: str, budget: int) -> Iterator[list[tuple]]:
    file_system, base_path = resolve_uri(root)
    if not start:
        if file_system.get_file_info(base_path).type != FileType.Directory:
            return
        yield [(root, "", "root", None, None)]
    queue = deque([start])
    while queue and budget:
        folder, budget = queue.popleft(), budget - 1
        entries = file_system.get_file_info(
            FileSelector(f"{base_path}/{folder}", allow_not_found=True)
        )
        queue.extend(
            f"{folder}{entry.base_name}/"
            for entry in entries
            if entry.type == FileType.Directory
        )
        yield [
            (root, folder + file.base_name, "file", file.size, file.mtime_ns)
            for file in entries
            if file.is_file
        ]
    yield [(root, folder, "unlisted", None, None) for folder in queue]


def _make_walker(budget: int):
    def walk_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                for entries in filter(
                    None, _walk(row["root"], row["rel_path"], budget)
                ):
                    columns = [
                        pa.array(values, data_type)
                        for values, data_type in zip(zip(*entries), _ENTRY_TYPES)
                    ]
                    yield pa.record_batch(
                        columns,
                        ["root", "rel_path", "kind", "size_bytes", "modified_ns"],
                    )

    return walk_folders


def list_files(
    roots: DataFrame, folders_per_walk: int = MAX_FOLDERS_PER_WALK
) -> FileListing:
    """Recursively list all files under the fully qualified paths in column `root`. The listing is eager."""
    num_partitions = get_parallelism(roots.sparkSession)
    pending_df = roots.selectExpr("root", "'' AS rel_path")
    pass_dfs = []
    pass_metrics = []
    while not pass_metrics or pass_metrics[-1]["unlisted"]:
        listing_df = pending_df.repartition(
            num_partitions, "root", "rel_path"
        ).mapInArrow(_make_walker(folders_per_walk), _ENTRY_SCHEMA)
        entries_df, metrics = checkpoint_with_metrics(
            listing_df, unlisted="count_if(kind = 'unlisted')", **FileSet.MEASURES
        )
        pass_dfs.append(entries_df)
        pass_metrics.append(metrics)
        pending_df = entries_df.where("kind = 'unlisted'").select("root", "rel_path")
    entries_df = reduce(DataFrame.union, pass_dfs)
    files_df = entries_df.where("kind = 'file'").selectExpr(
        "root",
        "rel_path",
        "substring_index(rel_path, '/', -1) AS name",
        "concat(root, '/', rel_path) AS path",
        "size_bytes",
        "timestamp_micros(modified_ns DIV 1000) AS modified_at",
    )
    return FileListing(
        FileSet.measured_in_parts(files_df, pass_metrics),
        entries_df.where("kind = 'root'").select("root"),
    )


def with_fingerprint(files: FileSet) -> DataFrame:
    """Add a SHA-256 `fingerprint` of each file's content. Large files are hashed in blocks across tasks."""
    block_bytes = FINGERPRINT_BLOCK_BYTES

    def hash_blocks(paths: pa.Array, starts: pa.Array) -> pa.Array:
        digests = []
        for path, start in zip(paths.to_pylist(), starts.to_pylist()):
            with open_file(path) as file:
                digests.append(
                    hashlib.sha256(
                        file.read_at(min(block_bytes, file.size() - start), start)
                    ).hexdigest()
                )
        return pa.array(digests, pa.string())

    blocks_df = files.frame.selectExpr(
        "*",
        f"explode(sequence(0, greatest(size_bytes - 1, 0), {block_bytes})) AS _start",
    )
    return (
        repartition_by_file_size(blocks_df, files, by=("path", "_start"))
        .withColumn("_digest", arrow_udf(hash_blocks, "string")("path", "_start"))
        .groupBy(*files.frame.columns)
        .agg(expr("sort_array(collect_list(struct(_start, _digest))) AS _blocks"))
        .selectExpr(
            *files.frame.columns,
            "sha2(array_join(_blocks._digest, ''), 256) AS fingerprint",
        )
    )


register_pickle_by_value(__name__)
