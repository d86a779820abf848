"""In-memory and on-disk test datasets, and a generator of retail edge cases. All data is synthetic."""

import datetime
import io
import math
import random
import struct
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.formats import (
    DAY_MS,
    HEADER,
    Line,
    clean,
    decode,
    encode,
    judge,
    validate_file,
    varint,
)

EPOCH = datetime.datetime(1970, 1, 1, tzinfo=datetime.UTC)
START_OF_2022 = 1_640_995_200_000
MINUTE_MS = 60_000

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_LINE_TYPES = (
    pa.string(),
    pa.string(),
    pa.string(),
    pa.int32(),
    pa.int64(),
    pa.float64(),
    pa.string(),
    pa.string(),
)
_MESSAGE_SCHEMA = {
    "partition_no": pa.int64(),
    "offset_no": pa.int64(),
    "sent_at": _TIMESTAMP_TYPE,
    "msg_key": pa.binary(),
    "msg_value": pa.binary(),
}
SCHEMAS = {
    "topic_messages": _MESSAGE_SCHEMA,
    "trusted_messages": _MESSAGE_SCHEMA,
    "saved_offsets": {
        "save_id": pa.int64(),
        "reader_name": pa.string(),
        "save_kind": pa.string(),
        "saved_at": _TIMESTAMP_TYPE,
        "completed": pa.bool_(),
        "partition_no": pa.int64(),
        "next_offset": pa.int64(),
    },
    "export_files": {
        "file_id": pa.int64(),
        "file_name": pa.string(),
        "arrived_at": _TIMESTAMP_TYPE,
        "file_bytes": pa.binary(),
    },
    "export_rows": {"row_id": pa.int64(), **dict.fromkeys(Line._fields, pa.string())},
    "landed_lines": {
        **dict(zip(Line._fields, _LINE_TYPES)),
        "hour_folder": pa.string(),
        "file_name": pa.string(),
    },
    "sink_files": {
        "file_id": pa.int64(),
        "root_id": pa.int64(),
        "rel_path": pa.string(),
        "modified_at": _TIMESTAMP_TYPE,
        "file_bytes": pa.binary(),
    },
    "sink_roots": {"root_id": pa.int64(), "root_path": pa.string()},
}
SINK_COLUMN_NAMES = (
    "invoiceNo",
    "stockCode",
    "description",
    "quantity",
    "invoiceDate",
    "unitPrice",
    "customerId",
    "country",
)
CURRENT_SINK_SCHEMA = dict(zip(SINK_COLUMN_NAMES, _LINE_TYPES))
LEGACY_SINK_SCHEMA = dict(zip(HEADER, _LINE_TYPES)) | {"InvoiceDate": pa.string()}


class Message(NamedTuple):
    partition_no: int
    offset_no: int
    sent_at: datetime.datetime
    msg_key: bytes | None
    msg_value: bytes | None

    @property
    def position(self):
        return self.partition_no, self.offset_no

    @property
    def send_order(self):
        return self.sent_at, self.partition_no, self.offset_no

    @property
    def sent_ms(self):
        return (self.sent_at - EPOCH) // datetime.timedelta(milliseconds=1)


def epoch_ms_to_datetime(epoch_ms):
    return EPOCH + datetime.timedelta(milliseconds=epoch_ms)


def to_arrow_table(rows, columns):
    arrays = [
        pa.array([row[index] for row in rows], dtype)
        for index, dtype in enumerate(columns.values())
    ]
    return pa.table(arrays, list(columns))


def to_parquet_bytes(rows, columns=CURRENT_SINK_SCHEMA, **options):
    buffer = io.BytesIO()
    pq.write_table(to_arrow_table(rows, columns), buffer, **options)
    return buffer.getvalue()


def corrupt_row_group(content, row_group=0):
    """Return the Parquet bytes with the start of one row group corrupted and the footer intact."""
    column = pq.read_metadata(io.BytesIO(content)).row_group(row_group).column(0)
    start = column.dictionary_page_offset or column.data_page_offset
    return content[:start] + b"\xff" * 20 + content[start + 20 :]


def to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def write_dataset(directory, **tables):
    """Write a dataset directory with one Parquet file per table. Omitted tables are written empty."""
    Path(directory).mkdir(parents=True, exist_ok=True)
    for name, columns in SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), columns), f"{directory}/{name}.parquet"
        )
    return Dataset(directory)


class Dataset:
    """Exposes the tables in a dataset directory as lists of tuples."""

    def __init__(self, directory):
        self.folder = str(directory)

    def rows(self, table_name):
        return to_tuples(
            pq.read_table(
                f"{self.folder}/{table_name}.parquet", columns=list(SCHEMAS[table_name])
            )
        )

    def sql(self, statement):
        with duckdb.connect() as connection:
            for name in SCHEMAS:
                connection.register(
                    name, pq.read_table(f"{self.folder}/{name}.parquet")
                )
            return connection.sql(statement).to_arrow_table()

    @cached_property
    def topic(self):
        return sorted(
            map(Message._make, self.rows("topic_messages")),
            key=lambda message: message.position,
        )

    @cached_property
    def trusted(self):
        return [
            (message, decode(message.msg_value))
            for message in map(Message._make, self.rows("trusted_messages"))
        ]

    @cached_property
    def decoded(self):
        return [(message, decode(message.msg_value)) for message in self.topic]

    @cached_property
    def topic_lines(self):
        return [
            (message, clean(line))
            for message, line in self.decoded
            if isinstance(line, Line)
        ]

    @cached_property
    def landed(self):
        return [Line(*row[:8]) for row in self.rows("landed_lines")]

    @cached_property
    def file_runs(self):
        return {
            file_id: validate_file(data)
            for file_id, _, _, data in self.rows("export_files")
        }

    @cached_property
    def published(self):
        runs = self.file_runs.items()
        return [
            (file_id, record_no, line)
            for file_id, run in runs
            for record_no, status, _, line in run
            if status == "good"
        ]


QUANTITY_TEXTS = (
    "6",
    "+4",
    "-3",
    "007",
    " 12\t",
    "",
    " ",
    "2147483647",
    "-2147483648",
    "2147483648",
    "9223372036854775807",
    "9223372036854775808",
    "6.0",
    "1e2",
    "1,200",
    "+",
    "5\x85",
    "0" * 30 + "1",
)
PRICE_TEXTS = (
    "2.55",
    "3",
    "3.",
    ".75",
    "1.2E1",
    "-0",
    "1.5d",
    "0.1f",
    "0x1.8p1",
    "0X.8P+2f",
    "0x1.p0",
    "NaN",
    "-NaN",
    "+Infinity",
    "-Infinity",
    "1e400",
    "1e-400",
    "\xa04.2 ",
    "",
    "nan",
    "inf",
    "NaNd",
    "2,45",
    ".",
    "0x1.8",
    "1e",
    "1_0",
    "1.5dd",
    "4.9e-324",
    "0x1p9999",
)
DATE_TEXTS = (
    "12/1/2010 8:26",
    "2/30/2011 8:05",
    "2/30/2012 8:05",
    "2/29/1900 0:00",
    "4/31/2011 24:00",
    "12/31/2011 24:00",
    "001/01/2011 008:05",
    " 1/1/1969 0:00 ",
    "1/1/0001 0:00",
    "10/10/1582 1:00",
    "1/1/+02011 8:05",
    "",
    "2/32/2011 8:05",
    "1/1/2011 24:01",
    "1/1/2011 8:5",
    "1/1/11 8:05",
    "1/1/12011 8:05",
    "1/1/+2011 8:05",
    "1/1/0000 8:05",
    "1/1/2011 8:05:00",
    "13/1/2011 8:05",
    "0/1/2011 8:05",
    "1/0/2011 8:05",
    "1/1/2011 8:60",
    "1/1/2011  8:05",
    "2011-01-01 08:05",
    "1/1/2011 25:00",
)
CSV_HEADER = ",".join(HEADER).encode()


class EdgeCaseGenerator:
    """Generates rows skewed towards one customer, one product and one partition, with edge cases in every field."""

    # These two characters sort differently by code point than by UTF-16 code unit.
    WIDE = ("\N{FULLWIDTH DIGIT ONE}", "\N{GRINNING FACE}")
    CUSTOMERS = ("7", "007", "7.0", "null", "b", *WIDE)
    CODES = ("85a", "85A", "7", "\xe9x", "\xc9X", "P1", "P2", "P3", "P4", *WIDE)

    def __init__(self, seed):
        self.random = random.Random(seed)

    def mostly(self, default, *alternatives, share=0.15):
        return (
            self.random.choice(alternatives)
            if self.random.random() < share
            else default
        )

    def line(self):
        choice = self.random.choice
        code = self.mostly("P0", *self.CODES, share=0.7)
        invoice_ms = (
            START_OF_2022
            + choice((0, 1, 30, 31, 60, 190, 250, 272, 273, 275, 280, 362, 363, 365))
            * DAY_MS
        )
        invoice_ms += choice(
            (
                0,
                1,
                30 * MINUTE_MS,
                60 * MINUTE_MS,
                90 * MINUTE_MS + 1,
                -1,
                -29 * MINUTE_MS,
            )
        )
        edge_case_descriptions = (
            f"title {code}",
            f"{code}\nB",
            code + "x" * 255,
            f"{code}\N{REPLACEMENT CHARACTER}",
        )
        edge_case_dates = (
            0,
            -1,
            invoice_ms // 1000,
            invoice_ms * 1000,
            4_102_444_800_000,
            4_102_444_799_999,
            2**63 - 1,
            -(2**63),
        )
        return Line(
            self.mostly(str(self.random.randrange(40)), None, "C1", "c1"),
            self.mostly(code, None, share=0.05),
            self.mostly(f"TITLE {code}", None, *edge_case_descriptions),
            self.mostly(choice((1, 2, 3, 12, -1, -4)), None, 0, 2**31 - 1, -(2**31)),
            self.mostly(invoice_ms, None, *edge_case_dates),
            self.mostly(
                choice((1.25, 2.5, 2.5, 10.0)),
                None,
                0.0,
                -0.0,
                -1.0,
                250.0,
                0.5,
                0.625,
                math.nan,
                math.inf,
            ),
            self.mostly("big", None, None, *self.CUSTOMERS, share=0.65),
            self.mostly("Veldmark", None, "NA", "veldmark", "\\N", share=0.3),
        )

    def unclean_line(self):
        def maybe_pad_or_blank(text):
            variants = (
                f" {text}",
                f"\N{IDEOGRAPHIC SPACE}{text}\x1c",
                f"{text}\x85",
                "",
                "\xa0",
            )
            return self.mostly(text, *variants, share=0.06)

        return Line(
            *(
                maybe_pad_or_blank(value) if isinstance(value, str) else value
                for value in self.line()
            )
        )

    def value(self, line):
        """Encode a line as a message value, deliberately corrupting it at random."""
        encoded = encode(line)
        pos = self.random.randrange(len(encoded))
        return self.mostly(
            encoded,
            None,
            b"",
            bytes(8),
            encoded[:pos],
            encoded + b"\x01\x02",
            encoded[:pos] + self.random.randbytes(2) + encoded[pos + 2 :],
            encoded[:pos] + b"\xff" * 11 + encoded[pos:],
            b'{"InvoiceNo": "1"}',
            b"\x00\x00\x00\x00\x01" + encoded,
            b"\x02" + varint(-3) + encoded,
            bytes([encoded[0] | 0x80, 0]) + encoded[1:],
            encode(line._replace(invoice_date=self.random.choice(DATE_TEXTS))),
            encode(line._replace(description=b"caf\xe9 \xed\xa0\x80 \xf0\x9f")),
            encode(
                line._replace(
                    unit_price=struct.unpack("<d", bytes.fromhex("010000000000f8ff"))[0]
                )
            ),
            share=0.3,
        )

    def topic(self, lines):
        messages = []
        next_offsets = {0: 0, 3: 2**31 - 50, 7: 65_500}
        for line in lines:
            partition = self.mostly(7, 0, 3, share=0.5)
            key = self.mostly(
                (clean(line).key or "").encode(), None, b"", b"\xff\xfe", b"\x7f"
            )
            batch = [(key, self.value(line))]
            if self.random.random() < 0.04:
                already_sent = [
                    message[3:]
                    for message in messages
                    if message.partition_no == partition
                ]
                batch += already_sent[-self.random.randrange(2, 9) :]
            for key, value in batch:
                sent_ms = (
                    START_OF_2022 + self.random.choice((2, 200, 300, 300, 400)) * DAY_MS
                )
                sent_ms += self.random.randrange(3) * 40 * MINUTE_MS
                messages.append(
                    Message(
                        partition,
                        next_offsets[partition],
                        epoch_ms_to_datetime(sent_ms),
                        key,
                        value,
                    )
                )
                next_offsets[partition] += self.mostly(1, 2, 70_000, share=0.03)
        last_sent_at = epoch_ms_to_datetime(START_OF_2022 + 500 * DAY_MS)
        deleted_keys = b"007", b"1", b"\xff\xfe", b"b"
        tombstones = [
            Message(9, offset, last_sent_at, key, None)
            for offset, key in enumerate(deleted_keys)
        ]
        return [
            *messages,
            *tombstones,
            Message(9, 4, last_sent_at, b"b", b""),
            Message(11, 5, last_sent_at, None, bytes(8)),
        ]

    def saves(self, messages):
        saved_offsets = [
            (
                0,
                "never_completed",
                "savepoint",
                epoch_ms_to_datetime(0),
                False,
                7,
                70_000,
            )
        ]
        saved_offsets += [
            (1, "overtaken", "checkpoint", epoch_ms_to_datetime(0), True, 3, 5)
        ]
        saved_offsets += [
            (2, "overtaken", "checkpoint", epoch_ms_to_datetime(0), True, 99, 5)
        ]
        saved_offsets += [
            (3, "ahead", "checkpoint", epoch_ms_to_datetime(0), True, 0, 2**40)
        ]
        for save_id in range(4, 60):
            message = self.random.choice(messages)
            reader = self.mostly(
                "parquet_sink", "Parquet_Sink", "length_probe", share=0.4
            )
            kind = self.random.choice(("savepoint", "checkpoint"))
            saved_at = epoch_ms_to_datetime(self.random.randrange(4) * DAY_MS)
            position = message.partition_no, message.offset_no + self.random.randrange(
                2
            )
            saved_offsets.append(
                (save_id, reader, kind, saved_at, self.random.random() < 0.7, *position)
            )
        return saved_offsets

    def record(self, share):
        line = self.unclean_line()
        raw_record = Line(*("" if value is None else str(value) for value in line))
        return raw_record._replace(
            quantity=self.mostly("2", *QUANTITY_TEXTS, share=share),
            invoice_date=self.mostly("3/4/2022 9:30", *DATE_TEXTS, share=share),
            unit_price=self.mostly("2.50", *PRICE_TEXTS, share=share),
        )

    def export_file(self):
        def format_csv_field(text):
            skip_quoting = (
                not text.startswith('"')
                and not set(text) & set(",\r\n")
                and self.random.random() < 0.8
            )
            return (
                text
                if skip_quoting
                else '"' + text.replace('"', '""') + '"' + self.mostly("", " ", "\t")
            )

        column_names = self.random.sample([*HEADER, "Till"], 9)
        rows = [column_names]
        for _ in range(self.random.randrange(1, 25)):
            record = self.record(share=0.02)
            description = self.mostly(
                record.description, 'A "B", C', '7" PLATE', "X\r\nY\rZ", "\\", '"'
            )
            record = record._replace(description=description)
            rows.append(
                [dict(zip(HEADER, record)).get(name, "x") for name in column_names]
            )
            rows[-1] = self.mostly(
                rows[-1], rows[-1][:4], [*rows[-1], "more"], [], share=0.04
            )
        line_ending = self.random.choice(("\r\n", "\n", "\r"))
        text = line_ending.join(
            ",".join(map(format_csv_field, row)) for row in rows
        ) + self.random.choice(("", line_ending))
        return text.encode("latin-1", errors="replace")

    def export_files(self):
        valid_row = b"1,A,T,1,1/1/2022 1:00,1.5,7,NA\n"
        files = [self.export_file() for _ in range(14)]
        files += [
            files[0],
            files[1],
            files[0],
            b"",
            b"",
            b"\r\n",
            CSV_HEADER,
            b"\n\n" + CSV_HEADER + b"\n" + valid_row * 3,
        ]
        # Deliberately malformed CSV files.
        files += [
            b"\xef\xbb\xbf" + CSV_HEADER + b"\n" + valid_row,
            CSV_HEADER + b"\n" + valid_row + b'2,B,"cut off\nhere',
            CSV_HEADER + b"\n" + valid_row + b',B,"a"b,1\n' + valid_row,
            CSV_HEADER + b",Quantity\n" + valid_row.strip() + b",9\n" + valid_row,
            CSV_HEADER.replace(b"Country", b"country") + b"\n,x\n1,\n" + valid_row,
            CSV_HEADER + b'\n""\n \n' + valid_row,
            b'"InvoiceNo","Stock',
        ]
        return [
            (
                100 - index,
                "export 1.csv",
                epoch_ms_to_datetime(index % 4 * DAY_MS),
                data,
            )
            for index, data in enumerate(files)
        ]

    def landed(self, lines):
        rows = []
        for line in lines:
            hour_folder = f"2022-{self.random.choice(('01', '02', '11'))}-01--0{self.random.randrange(2)}"
            location = hour_folder, f"part-{self.random.randrange(3)}"
            rows += [(*line, *location)] * self.mostly(1, 2, 3)
        sale_fields = 1, START_OF_2022, 1.0
        edges = [
            (f"K{(link + step) * 7 % 23:02}", f"LINK {link}")
            for link in range(20)
            for step in (0, 1)
        ]
        connected_lines = [
            Line("9", code, description, *sale_fields) for code, description in edges
        ]
        isolated_lines = [
            Line("70", "ALONE", None, *sale_fields, "hermit"),
            Line("71", "", "", *sale_fields, "", ""),
        ]
        return rows + [
            (*line, "2022-12-31--23", "part-0")
            for line in connected_lines + isolated_lines
        ]

    def sink_files(self):
        def make_part_file(row_count, **options):
            return to_parquet_bytes(
                [clean(self.line()) for _ in range(row_count)], **options
            )

        legacy_lines = [
            self.unclean_line()._replace(invoice_date=text)
            for text in (*DATE_TEXTS, None)
        ]
        duplicate_content = make_part_file(5)
        files = [
            (1, "2022-01-01--00/part-0", duplicate_content),
            (1, "2022-01-01--01/part-0", duplicate_content),
            (1, "_moved/by hand/part-1.parquet", make_part_file(40, row_group_size=7)),
            (1, "run.inprogress/a=b/50% [x]/part-2.gz", make_part_file(3)),
            (1, "part-old/part-3", make_part_file(0)),
            (1, "bucket-0/part-4", to_parquet_bytes(legacy_lines, LEGACY_SINK_SCHEMA)),
            (1, "part-5", to_parquet_bytes([(1,), (2,)], {"other": pa.int64()})),
            (1, "part-6", b""),
            (1, "PART-7", make_part_file(2)),
            (1, ".part-0.crc", b"crc"),
            (1, ".part-8.inprogress.1", make_part_file(2)[:-9]),
            (2, "part-0", duplicate_content),
            (2, "x/part-1", make_part_file(4)[:-20]),
            (2, "x/part-2", b"PAR1" + bytes(20) + b"\x08\x00\x00\x00PAR1"),
            (2, "x/part-3", b"P"),
            (3, "part-0.inprogress", make_part_file(1)),
            (6, "part-0", duplicate_content),
            (
                6,
                "part-1",
                corrupt_row_group(
                    to_parquet_bytes([Line("1")] * 4, row_group_size=2), row_group=1
                ),
            ),
            (
                6,
                "part-2",
                to_parquet_bytes(
                    [Line("1", quantity=2)],
                    CURRENT_SINK_SCHEMA | {"quantity": pa.int16()},
                ),
            ),
            (5, "part-0", make_part_file(0)),
            (11, "part-0.INPROGRESS", to_parquet_bytes([Line(), Line()])),
            (99, "part-0", make_part_file(2)),
        ]
        return [
            (file_id, root_id, path, epoch_ms_to_datetime(0), data)
            for file_id, (root_id, path, data) in enumerate(files)
        ]


def write_edge_case_dataset(directory, seed=1):
    generator = EdgeCaseGenerator(seed)
    sent_lines = [generator.unclean_line() for _ in range(700)]
    messages = generator.topic(sent_lines)
    records = [generator.record(share=0.4) for _ in range(400)]
    records += [
        generator.record(share=0)._replace(**{name: None}) for name in Line._fields
    ]
    records += [Line("", None), Line(None, "")]
    records += records[:20]
    valid_lines = [line for status, _, line in map(judge, records) if status == "good"]
    values = [
        encode(line) for line in valid_lines[10:] + valid_lines[-5:] + sent_lines[:40]
    ] + [bytes(9), encode(Line(b"\xff"))]
    tables = {
        "topic_messages": messages,
        "trusted_messages": [
            Message(i % 2, 10 + i, epoch_ms_to_datetime(0), b"k", value)
            for i, value in enumerate(values)
        ],
        "saved_offsets": generator.saves(messages),
        "export_files": generator.export_files(),
        "export_rows": [(row_id, *record) for row_id, record in enumerate(records)],
        "landed_lines": generator.landed(
            [
                *map(clean, sent_lines[:300] + sent_lines[:60]),
                *(generator.unclean_line() for _ in range(300)),
            ]
        ),
        "sink_files": generator.sink_files(),
        "sink_roots": [
            (1, "lake/a"),
            (2, "lake/a b"),
            (3, "unfinished"),
            (4, "gone"),
            (5, "no rows"),
            (11, "lake"),
        ],
    }
    tables["sink_roots"].append((6, "damaged pages"))
    for rows in tables.values():
        generator.random.shuffle(rows)
    return write_dataset(directory, **tables)
