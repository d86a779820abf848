"""Read CSV exports as numbered records of raw strings.

Spark's CSV reader applies one header to all files, normalizes quoted line breaks, ignores malformed
quoting, and reads each multiline file in a single task. This module instead fetches raw byte blocks
on the executors and parses them into records and fields with Spark SQL.
"""

import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, decode, explode, expr, lit

from tillstream.plans.file_tasks import FileSet, repartition_by_file_size
from tillstream.schema import FIELDS
from tillstream.sources import csv_blocks
from tillstream.sources.csv_blocks import (
    BROKEN,
    FIELD_PATTERN,
    INSIDE,
    OUTSIDE,
    RECORD_PATTERN,
    SCAN_SCHEMA,
)
from tillstream.sources.folders import list_files, create_roots_df
from tillstream.storage import PathLike, SharedPath

BLOCK_BYTES = 4 * 1024 * 1024
DATASET_PATH_ENV_VAR = "DATASET_PATH"


def list_exports(spark: SparkSession, location: PathLike | None = None) -> FileSet:
    """List a single CSV file or all non-hidden files under a folder, using each path as `file_id`.

    `location` defaults to the `DATASET_PATH` environment variable.
    """
    if not (location := location or os.environ.get(DATASET_PATH_ENV_VAR)):
        raise ValueError(
            f"give the location of the exports, or set {DATASET_PATH_ENV_VAR}"
        )
    location = SharedPath(spark, location)
    if not location.exists():
        raise FileNotFoundError(str(location))
    if location.is_file():
        file_df = spark.read.format("binaryFile").load(location.pattern)
        metadata_df = file_df.selectExpr(
            "length AS size_bytes", "modificationTime AS modified_at"
        )
        files = FileSet.of(metadata_df.withColumn("path", lit(str(location))))
    else:
        files = list_files(create_roots_df(spark, [location])).files.where(
            "rel_path NOT RLIKE '(^|/)[._]'"
        )
    return files.narrowed(
        files.frame.selectExpr(
            "path AS file_id", "path", "size_bytes", "modified_at AS arrived_at"
        )
    )


def _split_into_record_ranges(files: FileSet, block_bytes: int) -> DataFrame:
    """Split large files into record-aligned byte ranges without a sequential scan.

    Whether a line break is inside quotes depends on the preceding text. Each block is therefore scanned
    for both cases, and window functions over the small per-block summaries resolve which one applies.
    """

    def scan_blocks(paths: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        scan_type = pa.struct(
            {"state": pa.int32(), "records": pa.int64(), "records_end": pa.int64()}
        )
        scans = map(
            csv_blocks.scan_block,
            paths.to_pylist(),
            starts.to_pylist(),
            ends.to_pylist(),
        )
        return pa.array(list(scans), pa.list_(scan_type))

    blocks_df = files.frame.selectExpr(
        "file_id",
        "path",
        "size_bytes",
        f"explode(sequence(0, size_bytes - 1, {block_bytes})) AS block",
    ).withColumn("block_end", expr(f"least(block + {block_bytes}, size_bytes)"))
    scans_col = explode(
        array(arrow_udf(scan_blocks, SCAN_SCHEMA)("path", "block", "block_end"))
    )
    scanned_df = repartition_by_file_size(
        blocks_df, files, by=("path", "block")
    ).withColumn("scans", scans_col)

    # A block either preserves the parser state, flips it, or resets it to a fixed value. Its initial state
    # is therefore the state after the most recent reset, toggled once for each flipping block since then.
    preceding_window = "OVER (PARTITION BY path ORDER BY block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    state_from_outside = f"scans[{OUTSIDE}].state"
    state_from_inside = f"scans[{INSIDE}].state"
    flips_state = (
        f"({state_from_outside} = {INSIDE} AND {state_from_inside} = {OUTSIDE})"
    )
    preserves_state = (
        f"({state_from_outside} = {OUTSIDE} AND {state_from_inside} = {INSIDE})"
    )
    reset_state = f"if({flips_state} OR {preserves_state}, NULL, least({state_from_outside}, {state_from_inside}) + flips)"
    initial_state = f"CAST((coalesce(last({reset_state}, true) {preceding_window}, {OUTSIDE}) + flips) % 2 AS INT)"
    return (
        scanned_df.selectExpr(
            "*", f"count_if({flips_state}) {preceding_window} AS flips"
        )
        .selectExpr("*", f"scans[{initial_state}] AS scan")
        .selectExpr(
            "file_id",
            "path",
            f"coalesce(max(scan.records_end) {preceding_window}, 0) AS start",
            "scan.records_end AS end",
            f"coalesce(sum(scan.records) {preceding_window}, 0) AS records_before",
            f"scan.state = {BROKEN} OR (scan.state = {INSIDE} AND block_end = size_bytes) AS ends_broken",
            f"count_if(scan.state = {BROKEN}) {preceding_window} AS breaks_before",
        )
        .where("breaks_before = 0 AND (end IS NOT NULL OR ends_broken)")
        .selectExpr(
            "file_id",
            "path",
            "start",
            "coalesce(end, start) AS end",
            "records_before",
            "ends_broken",
        )
    )


def _fields(record_col: str) -> str:
    unquote_expr = """if(startswith(field, '"'), replace(regexp_extract(field, '(?s)"(.*)"'), '""', '"'), field)"""
    return f"""
        if(contains({record_col}, '"'),
           transform(regexp_extract_all(concat({record_col}, ','), r'({FIELD_PATTERN}),'), field -> {unquote_expr}),
           split({record_col}, ','))"""


def read_headers(files: FileSet) -> DataFrame:
    """Add each file's `column_names`. The array is empty for an empty file or a header with malformed quoting."""

    def read_header_records(paths: pa.Array) -> pa.Array:
        return pa.array(
            [csv_blocks.read_header_record(path) for path in paths.to_pylist()],
            pa.binary(),
        )

    header_col = decode(arrow_udf(read_header_records, "binary")("path"), "ISO-8859-1")
    headers_df = repartition_by_file_size(
        files.frame, files, read_whole=False
    ).withColumn("header", header_col)
    return headers_df.selectExpr(
        "* EXCEPT (header)", f"coalesce({_fields('header')}, array()) AS column_names"
    )


def read_exports(files: FileSet, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Parse ISO-8859-1 CSV files into one row per record: `file_id`, `record_no`, `broken` and the eight fields.

    Columns are resolved by exact name from each file's header. Records are numbered from 1, excluding the
    header and empty lines. Fields are unquoted but otherwise unchanged, and are null only if missing from
    the header or record. Malformed quoting ends the file with a row that has `broken` set and null fields.
    """
    ranges_df = files.frame.where(f"size_bytes BETWEEN 1 AND {block_bytes}").selectExpr(
        "file_id",
        "path",
        "0L AS start",
        "size_bytes AS end",
        "0L AS records_before",
        "false AS ends_broken",
    )
    if files.largest_bytes > block_bytes:
        ranges_df = ranges_df.union(
            _split_into_record_ranges(
                files.where(f"size_bytes > {block_bytes}"), block_bytes
            )
        )
    id_type = dict(files.frame.dtypes)["file_id"]
    blocks_df = repartition_by_file_size(
        ranges_df, files, by=("path", "start")
    ).mapInArrow(
        csv_blocks.read_blocks,
        f"file_id {id_type}, records_before bigint, header binary, body binary, ends_broken boolean",
    )
    # Search the header in reverse so a duplicate column name resolves to its last occurrence.
    index_exprs = [
        f"CAST(size(names) - nullif(array_position(names, '{field.wire_name}'), 0) AS INT)"
        for field in FIELDS
    ]
    records_expr = f"""
        concat(regexp_extract_all(decode(body, 'ISO-8859-1'), r'{RECORD_PATTERN}', 0),
               if(ends_broken, array(CAST(NULL AS STRING)), array()))"""
    return (
        blocks_df.withColumn("header", decode("header", "ISO-8859-1"))
        .selectExpr("*", f"reverse({_fields('header')}) AS names")
        .selectExpr("*", f"array({', '.join(index_exprs)}) AS places")
        .selectExpr(
            "file_id",
            "records_before",
            "places",
            f"posexplode({records_expr}) AS (position, record)",
        )
        .where("records_before + position > 0 OR record IS NULL")
        .selectExpr("*", f"explode(array({_fields('record')})) AS fields")
        .selectExpr(
            "file_id",
            "greatest(records_before + position, 1) AS record_no",
            "fields IS NULL AS broken",
            *(
                f"get(fields, places[{index}]) AS {field.name}"
                for index, field in enumerate(FIELDS)
            ),
        )
    )
