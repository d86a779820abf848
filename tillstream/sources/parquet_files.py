"""Validate and read Parquet files of unknown integrity and layout from a DataFrame of paths.

Spark's Parquet reader requires all paths on the driver and a single schema for all files, and it
either fails on a corrupt file or skips it without reporting which one.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, expr, inline

from tillstream.plans.file_tasks import FileSet, repartition_by_file_size
from tillstream.schema import FIELDS, LINE_COLUMNS
from tillstream.tasks import open_file, register_pickle_by_value

# Matches finalized output files. Only the file name is checked, not its parent directories.
IS_DATA_FILE = "(startswith(name, 'part-') AND NOT contains(name, '.inprogress') AND size_bytes > 0)"

# The stored column names and types of each layout, in wire order.
LAYOUTS = {
    "current": {field.sink_name: field.type for field in FIELDS},
    "older": {field.wire_name: field.type for field in FIELDS}
    | {"InvoiceDate": "string"},
}

# A file gets one additional inspection task for each multiple of this size.
INSPECTION_BYTES = 32 * 1024 * 1024

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
}
_STORED_TYPES = {
    ("BYTE_ARRAY", "String"): "string",
    ("INT32", "None"): "int",
    ("INT32", "Int(bitWidth=32, isSigned=true)"): "int",
    ("INT64", "None"): "bigint",
    ("INT64", "Int(bitWidth=64, isSigned=true)"): "bigint",
    ("DOUBLE", "None"): "double",
}
_MAGIC = b"PAR1"
_TAIL_BYTES = 64 * 1024
_BATCH_ROWS = 10_000


def _read_footer(file: pa.NativeFile) -> pq.FileMetaData | None:
    """Read the Parquet footer, or return None if it is missing or corrupt.

    Bytes are fetched before parsing so that a storage error fails the task and triggers a retry.
    """
    size = file.size()
    tail = file.read_at(min(size, _TAIL_BYTES), max(size - _TAIL_BYTES, 0))
    footer_size = int.from_bytes(tail[-8:-4], "little") + 8
    if not tail.endswith(_MAGIC) or footer_size + len(_MAGIC) > size:
        return None
    footer = (
        tail[-footer_size:]
        if footer_size <= len(tail)
        else file.read_at(footer_size, size - footer_size)
    )
    try:
        return pq.read_metadata(pa.BufferReader(_MAGIC + footer))
    except (pa.ArrowException, OSError):
        return None


def _get_stored_type(column: pq.ColumnSchema) -> str | None:
    return _STORED_TYPES.get((column.physical_type, str(column.logical_type)))


def _detect_layout(footer: pq.FileMetaData) -> str | None:
    stored_columns = sorted(
        (column.path, _get_stored_type(column) or "") for column in footer.schema
    )
    return next(
        (
            name
            for name, columns in LAYOUTS.items()
            if stored_columns == sorted(columns.items())
        ),
        None,
    )


class _ErrorTrackingFile:
    """File wrapper that records storage errors, which Arrow would report the same way as corruption."""

    def __init__(self, file: pa.NativeFile):
        self._file, self.outage = file, None
        self.closed = False
        self.seek = file.seek
        self.tell = file.tell

    def read(self, size: int) -> bytes:
        try:
            return self._file.read(size)
        except OSError as error:
            self.outage = error
            raise


def _can_decode_pages(
    file: pa.NativeFile, footer: pq.FileMetaData, row_groups: Sequence[int]
) -> bool:
    tracked_file = _ErrorTrackingFile(file)
    try:
        reader = pq.ParquetFile(
            tracked_file, metadata=footer, page_checksum_verification=True
        )
        row_count = sum(
            len(batch)
            for batch in reader.iter_batches(_BATCH_ROWS, row_groups, use_threads=False)
        )
    except (pa.ArrowException, OSError) as error:
        if tracked_file.outage or isinstance(error, MemoryError):
            raise
        return False
    return row_count == sum(footer.row_group(group).num_rows for group in row_groups)


def inspect_part(
    file: pa.NativeFile, part: int, num_parts: int
) -> tuple[list[int] | None, str | None]:
    """Return the row count of each row group and the file's layout.

    Both are None if the footer or any row group assigned to this part cannot be decoded.
    """
    footer = _read_footer(file)
    if footer is None or not _can_decode_pages(
        file, footer, list(range(part, footer.num_row_groups, num_parts))
    ):
        return None, None
    return [
        footer.row_group(group).num_rows for group in range(footer.num_row_groups)
    ], _detect_layout(footer)


def inspect_files(files: FileSet) -> FileSet:
    """Add each file's `row_count`, `group_rows` and `layout`, all null if any page fails to decode.

    The row groups of a large file are split across tasks. A storage error fails the task rather than
    marking the file as corrupt.
    """

    def inspect_parts(
        paths: pa.Array, part_indices: pa.Array, part_counts: pa.Array
    ) -> pa.Array:
        results = []
        for path, part, num_parts in zip(
            paths.to_pylist(), part_indices.to_pylist(), part_counts.to_pylist()
        ):
            with open_file(path) as file:
                results.append(inspect_part(file, part, num_parts))
        return pa.array(
            results,
            pa.struct({"group_rows": pa.list_(pa.int64()), "layout": pa.string()}),
        )

    num_parts_sql = f"size_bytes DIV {INSPECTION_BYTES} + 1"
    parts_df = files.frame.selectExpr(
        "*", f"explode(sequence(0, {num_parts_sql} - 1)) AS part"
    )
    metadata = arrow_udf(inspect_parts, "group_rows array<bigint>, layout string")(
        "path", "part", expr(num_parts_sql)
    )
    inspected_df = repartition_by_file_size(
        parts_df, files, by=("path", "part")
    ).select(*files.frame.columns, inline(array(metadata)))
    if files.largest_bytes >= INSPECTION_BYTES:
        all_parts_valid = "count(group_rows) = count(*)"
        agg_exprs = (
            f"if({all_parts_valid}, first({name}), NULL) AS {name}"
            for name in ("group_rows", "layout")
        )
        inspected_df = inspected_df.groupBy(*files.frame.columns).agg(
            *map(expr, agg_exprs)
        )
    row_count_sql = (
        "aggregate(group_rows, 0L, (total, rows) -> total + rows) AS row_count"
    )
    return FileSet.of(inspected_df.selectExpr("*", row_count_sql))


def list_row_groups(files: DataFrame, layout: str) -> DataFrame:
    """List each non-empty `row_group` of the inspected files with this layout, with its row count as `piece_rows`."""
    explode_sql = "posexplode(group_rows) AS (row_group, piece_rows)"
    return (
        files.where(f"layout = '{layout}'")
        .selectExpr("*", explode_sql)
        .where("piece_rows > 0")
        .drop("group_rows")
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate batches from small files, since each batch passed to Spark has a fixed overhead."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= _BATCH_ROWS:
            yield pa.concat_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def read_row_groups(pieces: DataFrame, layout: str, keep: Sequence[str]) -> DataFrame:
    """Read the row groups from `list_row_groups` on the executors.

    The result has the `keep` columns followed by the eight invoice line fields.
    """
    stored_types = LAYOUTS[layout]
    line_schema = pa.schema(
        zip(LINE_COLUMNS, (_ARROW_TYPES[dtype] for dtype in stored_types.values()))
    )

    def read_row_group(split: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        with open_file(split["path"][0].as_py()) as file:
            row_groups = split["row_group"].to_pylist()
            for batch in pq.ParquetFile(file).iter_batches(
                _BATCH_ROWS, row_groups, use_threads=False
            ):
                passthrough_arrays = [
                    pa.repeat(split[name][0], len(batch)) for name in keep
                ]
                line_arrays = [
                    batch[name].cast(dtype)
                    for name, dtype in zip(stored_types, line_schema.types)
                ]
                yield pa.record_batch(
                    [*passthrough_arrays, *line_arrays], [*keep, *line_schema.names]
                )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splits = (
            batch.slice(index, 1) for batch in batches for index in range(len(batch))
        )
        return _coalesce_batches(
            batch for split in splits for batch in read_row_group(split)
        )

    column_types = dict(pieces.dtypes) | dict(zip(LINE_COLUMNS, stored_types.values()))
    schema = ", ".join(
        f"{name} {column_types[name]}" for name in (*keep, *LINE_COLUMNS)
    )
    return pieces.select(*dict.fromkeys([*keep, "path", "row_group"])).mapInArrow(
        read_partition, schema
    )


register_pickle_by_value(__name__)
