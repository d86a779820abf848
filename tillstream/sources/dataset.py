"""Load dataset snapshots, which store topics, exports, offsets and output folders as one Parquet table each.

Every job has a `(spark, data_dir)` entry point that runs against a snapshot and writes to a new
folder on shared storage, so jobs can be tested without touching live data.
"""

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, expr, lit

from tillstream.plans.file_tasks import FileSet
from tillstream.schema import FIELDS, LANDED_SCHEMA, MESSAGE_SCHEMA
from tillstream.sources.topics import ParquetTopic
from tillstream.storage import SharedPath
from tillstream.tasks import resolve_uri

TABLE_SCHEMAS = {
    "topic_messages": MESSAGE_SCHEMA,
    "trusted_messages": MESSAGE_SCHEMA,
    "saved_offsets": "save_id bigint, reader_name string, save_kind string, saved_at timestamp, completed boolean, "
    "partition_no bigint, next_offset bigint",
    "export_files": "file_id bigint, file_name string, arrived_at timestamp, file_bytes binary",
    "export_rows": "row_id bigint, "
    + ", ".join(f"{field.name} string" for field in FIELDS),
    "landed_lines": LANDED_SCHEMA,
    "sink_files": "file_id bigint, root_id bigint, rel_path string, modified_at timestamp, file_bytes binary",
    "sink_roots": "root_id bigint, root_path string",
}

# Extracted output folders are named after their `root_id`.
ROOT_ID_SQL = "CAST(substring_index(root, '/', -1) AS BIGINT) AS root_id"


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from a dataset folder using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(
        SharedPath(spark, f"{data_dir}/{table}.parquet").pattern
    )


def load_topic(
    spark: SparkSession, data_dir: str, table: str = "topic_messages"
) -> ParquetTopic:
    """Load a message table as a topic that jobs can stream from."""
    return ParquetTopic(spark, f"{data_dir}/{table}.parquet")


def extract_files(
    archive_df: DataFrame, folder: SharedPath, rel_path_expr: str
) -> FileSet:
    """Write each row's `file_bytes` under a new folder, at the path given by the SQL expression `rel_path_expr`.

    Return the rows with `path` and `size_bytes` in place of `file_bytes`.
    """
    if folder.exists():
        raise FileExistsError(str(folder))
    staging_uri = f"{folder}.staging"
    SharedPath(folder.spark, staging_uri).make_folder()
    folder.make_folder()
    base_uri = str(folder)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for target_uri, content in zip(
                batch["path"].to_pylist(), batch["file_bytes"]
            ):
                if {"", ".", ".."} & set(
                    target_uri.removeprefix(f"{base_uri}/").split("/")
                ):
                    raise ValueError(f"not a plain path below the folder: {target_uri}")
                # Write to a temporary path first so a retried task never exposes a partial file.
                file_system, temp_path = resolve_uri(
                    f"{staging_uri}/{uuid.uuid4().hex}"
                )
                with file_system.open_output_stream(
                    temp_path, compression=None
                ) as file:
                    file.write(content.as_buffer())
                _, path = resolve_uri(target_uri)
                file_system.create_dir(path.rpartition("/")[0])
                file_system.move(temp_path, path)
            yield batch.drop_columns("file_bytes")

    files_df = archive_df.withColumn(
        "path", concat(lit(f"{base_uri}/"), expr(rel_path_expr))
    )
    files_df = files_df.withColumn(
        "size_bytes", expr("bigint(octet_length(file_bytes))")
    )
    return FileSet.of(
        files_df.mapInArrow(write_files, files_df.drop("file_bytes").schema)
    )


def extract_exports(spark: SparkSession, data_dir: str, folder: SharedPath) -> FileSet:
    """Extract the snapshot's CSV exports to a folder. Files are named by ID because source names are not unique."""
    return extract_files(
        load(spark, data_dir, "export_files").drop("file_name"),
        folder,
        "concat(file_id, '.csv')",
    )


def extract_sink_files(
    spark: SparkSession, data_dir: str, folder: SharedPath
) -> DataFrame:
    """Extract the snapshot's output folder trees and return each file's `file_id`, `root` and `path`."""
    files = extract_files(
        load(spark, data_dir, "sink_files").drop("modified_at"),
        folder,
        "concat(root_id, '/', rel_path)",
    )
    return with_root(files.frame, folder).select("file_id", "root", "path")


def with_root(df: DataFrame, folder: SharedPath) -> DataFrame:
    """Add the `root` folder that `extract_sink_files` uses for each row's `root_id`."""
    return df.withColumn("root", concat(lit(f"{folder}/"), "root_id"))
