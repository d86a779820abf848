"""Small synthetic invoice lines, topics and files for unit tests."""

from pathlib import Path

import pyarrow.parquet as pq

from tests.support.formats import Line, encode
from tests.support.shop import (
    CSV_HEADER,
    SCHEMAS,
    START_OF_2022,
    Message,
    to_arrow_table,
    epoch_ms_to_datetime,
)
from tillstream.sources.topics import ParquetTopic

# Deliberately corrupted: the declared length of the first string exceeds the payload size.
MALFORMED_PAYLOAD = b"\x02\x10ab"


def sale(invoice_no):
    return Line(str(invoice_no), "A", "TITLE", 1, START_OF_2022, 1.5, "7", "NA")


def make_sales(*invoice_numbers):
    return [sale(invoice_no) for invoice_no in invoice_numbers]


def export(*invoice_numbers):
    """Return the `make_sales` rows for these invoice numbers as CSV bytes. None produces an invalid quantity."""
    records = [
        f"{invoice_no},A,TITLE,{'x' if invoice_no is None else 1},1/1/2022 0:00,1.5,7,NA"
        for invoice_no in invoice_numbers
    ]
    return b"\n".join([CSV_HEADER, *map(str.encode, records)])


def write_files(directory, contents):
    for name, content in contents.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(content)
    return directory


def read_files_recursively(directory):
    return {
        str(path.relative_to(directory)): path.read_bytes()
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def frame(spark, rows, schema):
    return spark.createDataFrame([tuple(row) for row in rows], schema)


def plan_of(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


class FakeTopic(ParquetTopic):
    """A single-partition topic that tests populate one file at a time."""

    def __init__(self, spark, directory, file_messages=None):
        directory.mkdir()
        super().__init__(spark, directory, file_messages)
        self.folder, self.sent = directory, 0

    def send(self, *items):
        """Append `Line` records or raw message values to the topic as one Parquet file."""
        values = [encode(item) if isinstance(item, Line) else item for item in items]
        sent_at = epoch_ms_to_datetime(2 * START_OF_2022)
        messages = [
            Message(0, offset, sent_at, b"7", value)
            for offset, value in enumerate(values, self.sent)
        ]
        pq.write_table(
            to_arrow_table(messages, SCHEMAS["topic_messages"]), self.folder / ".draft"
        )
        (self.folder / ".draft").rename(self.folder / f"{self.sent}.parquet")
        self.sent += len(messages)
        return self
