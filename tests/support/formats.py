"""Pure-Python reference implementations of the wire format, CSV parsing and the producer's validation rules."""

import calendar
import datetime
import math
import re
import struct
import unicodedata
from typing import NamedTuple

HEADER = (
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
)
FIELD_TYPES = ("text", "text", "text", "int", "long", "double", "text", "text")
TEXT_DATE_FIELD_TYPES = (
    "text",
    "text",
    "text",
    "int",
    "text",
    "double",
    "text",
    "text",
)
DAY_MS = 86_400_000


class Line(NamedTuple):
    invoice_no: str | None = None
    stock_code: str | None = None
    description: str | None = None
    quantity: int | str | None = None
    invoice_date: int | str | None = None
    unit_price: float | str | None = None
    customer_id: str | None = None
    country: str | None = None

    @property
    def key(self):
        return self.invoice_no if self.customer_id is None else self.customer_id

    @property
    def priced(self):
        return (
            self.quantity is not None
            and self.unit_price is not None
            and 0 < self.unit_price < math.inf
        )

    @property
    def is_sale(self):
        return self.priced and self.quantity > 0

    @property
    def is_return(self):
        return self.priced and self.quantity < 0

    @property
    def dated(self):
        return (
            self.invoice_date is not None and 0 <= self.invoice_date < 4_102_444_800_000
        )

    @property
    def amount(self):
        return abs(self.quantity) * self.unit_price


WHITESPACE_CHARS = "".join(
    chr(code_point)
    for code_point in range(0x10000)
    if 0x09 <= code_point <= 0x0D
    or 0x1C <= code_point <= 0x1F
    or unicodedata.category(chr(code_point)).startswith("Z")
)


def trim(text):
    return None if text is None else text.strip(WHITESPACE_CHARS)


def finite_or_none(number):
    return number if number is not None and math.isfinite(number) else None


def clean(line):
    return Line(
        *(
            (
                trim(v) or None
                if isinstance(v, str)
                else finite_or_none(v) if isinstance(v, float) else v
            )
            for v in line
        )
    )


def varint(number):
    remaining = 2 * number if number >= 0 else -2 * number - 1
    encoded = b""
    while remaining >= 128:
        encoded = encoded + bytes([remaining % 128 + 128])
        remaining = remaining // 128
    return encoded + bytes([remaining])


def encode(line):
    encoded = b""
    for value in line:
        if value is None:
            encoded += varint(0)
        elif isinstance(value, float):
            encoded += varint(1) + struct.pack("<d", value)
        elif isinstance(value, int):
            encoded += varint(1) + varint(value)
        else:
            data = value.encode() if isinstance(value, str) else value
            encoded += varint(1) + varint(len(data)) + data
    return encoded


class DecodeFailure(NamedTuple):
    reason: str
    field_name: str | None


def decode(payload, field_types=FIELD_TYPES):
    """Decode a message value into a `Line`, or return a `DecodeFailure` with the reason."""
    if payload is None:
        return DecodeFailure("null_value", None)
    pos = 0

    def read_bytes(count):
        nonlocal pos
        if count < 0:
            raise ValueError("negative_length")
        if pos + count > len(payload):
            raise ValueError("ends_early")
        pos += count
        return payload[pos - count : pos]

    def read_varint(bits):
        zigzag = 0
        for byte_index in range(math.ceil(bits / 7)):
            byte = read_bytes(1)[0]
            zigzag += byte % 128 * 128**byte_index
            if byte < 128:
                break
        if byte >= 128 or zigzag >= 2**bits:
            raise ValueError("too_wide")
        return -(zigzag + 1) // 2 if zigzag % 2 else zigzag // 2

    readers = {
        "text": lambda: read_bytes(read_varint(64)).decode(errors="replace"),
        "int": lambda: read_varint(32),
        "long": lambda: read_varint(64),
        "double": lambda: struct.unpack("<d", read_bytes(8))[0],
    }
    fields = []
    for name, field_type in zip(Line._fields, field_types):
        try:
            branch = read_varint(32)
            if branch not in (0, 1):
                return DecodeFailure("bad_branch", name)
            fields.append(readers[field_type]() if branch else None)
        except ValueError as error:
            return DecodeFailure(str(error), name)
    return Line(*fields)


def parse_integer(text, bits):
    if text is None or not re.fullmatch(r"[-+]?\d+", text, re.ASCII):
        return None
    return int(text) if -(2 ** (bits - 1)) <= int(text) < 2 ** (bits - 1) else None


def price(text):
    if not text or not text.isascii():
        return None
    sign = -1.0 if text[0] == "-" else 1.0
    unsigned = text[1:] if text[0] in "+-" else text
    if unsigned in ("NaN", "Infinity"):
        return math.nan if unsigned == "NaN" else sign * math.inf
    unsigned = unsigned[:-1] if unsigned.endswith(tuple("fFdD")) else unsigned
    if (
        not unsigned
        or set(unsigned.lower()) - set("0123456789abcdefxp.+-")
        or unsigned[0] in "+-"
    ):
        return None
    try:
        return sign * (
            float.fromhex(unsigned)
            if unsigned[:2].lower() == "0x" and "p" in unsigned.lower()
            else float(unsigned)
        )
    except OverflowError:
        return sign * math.inf
    except ValueError:
        return None


def date(text):
    """Parse a date into (epoch milliseconds, whether it was adjusted), or (None, None) if it is invalid."""
    match = re.fullmatch(
        r"(\d+)/(\d+)/(\d{4}|\+\d{5,19}) (\d+):(\d\d)", text or "", re.ASCII
    )
    if not match:
        return None, None
    month, day, year, hour, minute = map(int, match.groups())
    if not (
        1 <= month <= 12
        and 1 <= day <= 31
        and year >= 1
        and minute < 60
        and hour * 60 + minute <= 1440
    ):
        return None, None
    reference_year = 2000 if calendar.isleap(year) else 2001
    last_day = calendar.monthrange(reference_year, month)[1]
    days_into_year = (
        datetime.date(reference_year, month, min(day, last_day))
        - datetime.date(reference_year, 1, 1)
    ).days
    millis = (
        (year - 1970) * 365 + calendar.leapdays(1970, year) + days_into_year
    ) * DAY_MS + (hour * 60 + minute) * 60_000
    return (millis, day > last_day or hour == 24) if millis < 2**63 else (None, None)


def judge(record):
    """Validate a `Line` of raw strings and return its status, failure reason and typed line."""
    trimmed = Line(*map(trim, record))
    if trimmed.invoice_no == "" or (
        trimmed.invoice_no is not None and trimmed.stock_code == ""
    ):
        return "skipped", None, Line()
    if None in trimmed:
        return "faulty", "layout", Line()
    parsed = {
        "quantity": parse_integer(trimmed.quantity, 32),
        "invoice_date": date(trimmed.invoice_date)[0],
        "unit_price": price(trimmed.unit_price),
    }
    for name, value in parsed.items():
        if value is None and getattr(trimmed, name):
            return "faulty", name, Line()
    return "good", None, Line(*(field or None for field in trimmed))._replace(**parsed)


def parse_csv_records(data):
    """Parse CSV bytes into lists of strings. Malformed quoting stops parsing and adds a final None."""
    text = data.decode("latin-1") + "\n"
    pos = 0
    records = []
    while pos < len(text):
        if text[pos] in "\r\n":
            pos += 1
            continue
        fields, end_of_record = [], False
        while not end_of_record:
            field = ""
            if text[pos] == '"':
                pos += 1
                while text[pos : pos + 1] != '"' or text[pos + 1] == '"':
                    if pos == len(text):
                        return [*records, None]
                    field += text[pos]
                    pos += 2 if text[pos] == '"' else 1
                pos += 1
                while text[pos] in " \t\x0b\x0c\x1c\x1d\x1e\x1f":
                    pos += 1
                if text[pos] not in ",\r\n":
                    return [*records, None]
            while text[pos] not in ",\r\n":
                field, pos = field + text[pos], pos + 1
            fields.append(field)
            end_of_record, pos = text[pos] != ",", pos + 1
        records.append(fields)
    return records


def scan(data):
    """Return a raw `Line` for each record after the header, or None for a record with malformed quoting."""
    header, *records = parse_csv_records(data) or [[]]
    if header is None:
        return [None]
    column_indexes = {name: index for index, name in enumerate(header)}
    return [
        fields
        and Line(
            *(dict(enumerate(fields)).get(column_indexes.get(name)) for name in HEADER)
        )
        for fields in records
    ]


def validate_file(data):
    """Return (record number, status, failure reason, line) per record, up to and including the first faulty one."""
    results = []
    for record_no, record in enumerate(scan(data), 1):
        results.append((record_no, *judge(record or Line())))
        if results[-1][1] == "faulty":
            break
    return results


def murmur2(data):
    """Compute the hash that a Kafka producer uses to partition by key, with the sign bit cleared."""
    multiplier = 0x5BD1E995
    aligned_length = len(data) // 4 * 4
    state = 0x9747B28C ^ len(data)
    for (word,) in struct.iter_unpack("<I", data[:aligned_length]):
        word = word * multiplier % 2**32
        state = (state * multiplier ^ (word ^ word >> 24) * multiplier) % 2**32
    if data[aligned_length:]:
        state = (
            (state ^ int.from_bytes(data[aligned_length:], "little"))
            * multiplier
            % 2**32
        )
    state = (state ^ state >> 13) * multiplier % 2**32
    return (state ^ state >> 15) % 2**31
