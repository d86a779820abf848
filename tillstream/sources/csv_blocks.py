"""CSV grammar and byte-level block readers that run on executors."""

import re
from collections.abc import Iterator

import pyarrow as pa

from tillstream.tasks import open_file, register_pickle_by_value

# CSV grammar as regexes valid in both Python and Java. Whitespace may follow a closing quote.
OPEN_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
FIELD_PATTERN = (
    rf'(?:[^",\r\n][^,\r\n]*+|{OPEN_QUOTED_FIELD_PATTERN}"[ \t\x0b\x0c\x1c-\x1f]*+)?+'
)
RECORD_PATTERN = rf"(?=[^\r\n]){FIELD_PATTERN}(?:,{FIELD_PATTERN})*+"

# Parser state after a line-aligned block: between records, inside a quoted field, or malformed quoting.
OUTSIDE, INSIDE, BROKEN = range(3)

SCAN_SCHEMA = "array<struct<state int, records bigint, records_end bigint>>"

_RECORD_RE = re.compile(RECORD_PATTERN.encode())
_COMPLETE_RECORDS_RE = re.compile(
    rf"(?:[\r\n]++|{RECORD_PATTERN}(?:[\r\n]|\Z))*+".encode()
)
_PARTIAL_RECORD_RE = re.compile(
    rf"(?:{FIELD_PATTERN},)*+{OPEN_QUOTED_FIELD_PATTERN}".encode()
)
_FIRST_RECORD_RE = re.compile(rf"[\r\n]*+({RECORD_PATTERN})[\r\n]".encode())
_QUOTE_RE = re.compile(b'"')
_LINE_BREAK_RE = re.compile(rb"[\r\n]")
_PEEK_BYTES = 16 * 1024
_BATCH_BYTES = 1024 * 1024


def _find_byte(
    file: pa.NativeFile, pattern: re.Pattern, offset: int, limit: int
) -> int:
    """Return the position of the first byte matching `pattern` in `[offset, limit)`, or `limit` if none does."""
    for chunk_start in range(offset, limit, _PEEK_BYTES):
        if match := pattern.search(file.read_at(_PEEK_BYTES, chunk_start)):
            return min(chunk_start + match.start(), limit)
    return limit


def _find_line_start(file: pa.NativeFile, offset: int, limit: int) -> int:
    """Return the first line start in `[offset, limit)`, or `limit` if there is none."""
    return (
        min(_find_byte(file, _LINE_BREAK_RE, offset - 1, limit) + 1, limit)
        if offset
        else 0
    )


def _find_complete_records_end(data: bytes) -> int:
    return _COMPLETE_RECORDS_RE.match(data).end() if b'"' in data else len(data)


def _scan_records(data: bytes, start: int) -> dict:
    end = _find_complete_records_end(data)
    state = (
        OUTSIDE
        if end == len(data)
        else INSIDE if _PARTIAL_RECORD_RE.fullmatch(data, end) else BROKEN
    )
    return {
        "state": state,
        "records": len(_RECORD_RE.findall(data, 0, end)),
        "records_end": start + end if end else None,
    }


def scan_block(path: str, start: int, end: int) -> list[dict]:
    """Scan the lines starting in a byte range once per initial parser state: outside quotes, then inside."""
    with open_file(path) as file:
        line_start = _find_line_start(file, start, end)
        data = (
            file.read_at(
                _find_line_start(file, end, file.size()) - line_start, line_start
            )
            if line_start < end
            else b""
        )
    return [_scan_records(data, line_start), _scan_records(b'"' + data, line_start - 1)]


def _parse_header(file: pa.NativeFile) -> bytes | None:
    """Parse the header from a growing file prefix, stopping early once it cannot be a valid record."""
    length = _PEEK_BYTES
    while length < file.size():
        prefix = file.read_at(length, 0).lstrip(b"\r\n")
        if match := _FIRST_RECORD_RE.match(prefix):
            return match[1]
        if _PARTIAL_RECORD_RE.fullmatch(prefix):
            if _find_byte(file, _QUOTE_RE, length, file.size()) == file.size():
                return None
        elif prefix and not _RECORD_RE.fullmatch(prefix):
            return None
        length *= 4
    match = _FIRST_RECORD_RE.match(file.read_at(file.size(), 0) + b"\n")
    return match and match[1]


def read_header_record(path: str) -> bytes | None:
    """Return the header, or None if the file has no records or the first record has malformed quoting."""
    with open_file(path) as file:
        return _parse_header(file)


def _read_block(
    path: str, start: int, end: int, records_before: int, ends_broken: bool
) -> tuple[bytes, bytes, bool]:
    with open_file(path) as file:
        data = file.read_at(end - start, start)
        complete_records = data[: _find_complete_records_end(data)]
        is_malformed = ends_broken or len(complete_records) < len(data)
        if records_before:
            return _parse_header(file), complete_records, is_malformed
        if header_match := _RECORD_RE.search(complete_records):
            return header_match[0], complete_records, is_malformed
        # A malformed header is reported as a malformed first record.
        return b"", b"", is_malformed


def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read each byte range into a row with the file header, complete records and a trailing malformed-quoting flag."""
    for batch in batches:
        byte_ranges = batch.drop_columns("file_id").to_pylist()
        blocks, buffered_bytes = [], 0
        for ranges_read, byte_range in enumerate(byte_ranges, 1):
            blocks.append(_read_block(**byte_range))
            buffered_bytes += len(blocks[-1][1])
            if buffered_bytes >= _BATCH_BYTES or ranges_read == len(byte_ranges):
                keys = batch.select(["file_id", "records_before"]).slice(
                    ranges_read - len(blocks), len(blocks)
                )
                columns = [
                    *keys.columns,
                    *(pa.array(values) for values in zip(*blocks)),
                ]
                yield pa.record_batch(
                    columns, [*keys.schema.names, "header", "body", "ends_broken"]
                )
                blocks, buffered_bytes = [], 0


register_pickle_by_value(__name__)
