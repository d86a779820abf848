"""Tests for the codec: Apache Avro compatibility, parity with a byte-by-byte reference decoder, and round trips."""

import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import formats
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.formats import DecodeFailure, Line, varint
from tests.support.samples import frame, plan_of, sale
from tests.support.shop import SCHEMAS, EdgeCaseGenerator, to_arrow_table
from tillstream.functions import avro_arrays
from tillstream.functions.wire import AVRO_SCHEMA, WIRE_FIELD_TYPES
from tillstream.operators.codec import decode_messages, encode_lines, decode_valid_lines
from tillstream.schema import LINE_COLUMNS, LINE_SCHEMA
from tillstream.sources.dataset import load

TEXT_STRATEGY = st.none() | st.text(max_size=80)
LINE_STRATEGY = st.builds(
    Line,
    TEXT_STRATEGY,
    TEXT_STRATEGY,
    TEXT_STRATEGY,
    st.none() | st.integers(-(2**31), 2**31 - 1),
    st.none() | st.integers(-(2**63), 2**63 - 1),
    st.none() | st.floats(allow_nan=False),
    TEXT_STRATEGY,
    TEXT_STRATEGY,
)
PROPERTY_SETTINGS = settings(deadline=None, database=None, derandomize=True)


@st.composite
def garbled_values(draw):
    """Generate corrupted payloads by replacing a few bytes of a valid payload with arbitrary bytes."""
    payload = formats.encode(draw(LINE_STRATEGY))
    offset = draw(st.integers(0, len(payload)))
    return (
        payload[:offset]
        + draw(st.binary(max_size=12))
        + payload[offset + draw(st.integers(0, 4)) :]
    )


def encoded(lines):
    types = {name: SCHEMAS["landed_lines"][name] for name in LINE_COLUMNS}
    return avro_arrays.encode(
        [column.combine_chunks() for column in to_arrow_table(lines, types).columns]
    ).to_pylist()


def decoded(payloads):
    results = []
    for record in avro_arrays.decode(
        pa.array(payloads, pa.binary()), WIRE_FIELD_TYPES, LINE_COLUMNS
    ).to_pylist():
        fields = (record[name] for name in LINE_COLUMNS)
        line = Line(
            *(
                field.decode(errors="replace") if isinstance(field, bytes) else field
                for field in fields
            )
        )
        results.append(
            DecodeFailure(record["reason"], record["field_name"])
            if record["reason"]
            else line
        )
    return results


@PROPERTY_SETTINGS
@given(st.lists(LINE_STRATEGY, max_size=8))
def test_round_trip_preserves_arbitrary_lines(lines):
    assert encoded(lines) == [formats.encode(line) for line in lines]
    assert decoded(encoded(lines)) == lines


@PROPERTY_SETTINGS
@given(LINE_STRATEGY)
def test_detects_truncation_at_any_byte(line):
    payload = formats.encode(line)
    assert {
        result.reason
        for result in decoded([payload[:end] for end in range(len(payload))])
    } == {"ends_early"}


@PROPERTY_SETTINGS
@given(st.lists(st.none() | st.binary(max_size=30) | garbled_values(), max_size=12))
def test_batch_decoding_matches_reference_decoder_on_arbitrary_bytes(payloads):
    assert repr(decoded(payloads)) == repr(
        [formats.decode(payload) for payload in payloads]
    )


@pytest.mark.parametrize(
    ("value", "outcome"),
    [
        (bytes(8), Line()),
        (bytes(8) + b"trailing", Line()),
        (b"\x80\x80\x80\x80\x00" + bytes(7), Line()),
        (bytes(3) + b"\x02\xff\xff\xff\xff\x0f" + bytes(4), Line(quantity=-(2**31))),
        (None, DecodeFailure("null_value", None)),
        (b"", DecodeFailure("ends_early", "invoice_no")),
        (bytes(7), DecodeFailure("ends_early", "country")),
        (b"\x02" + varint(2**62) + bytes(9), DecodeFailure("ends_early", "invoice_no")),
        (b"\x00\x04" + bytes(8), DecodeFailure("bad_branch", "stock_code")),
        (
            b"\x00\x00\x02\x01" + bytes(8),
            DecodeFailure("negative_length", "description"),
        ),
        (
            b"\x80\x80\x80\x80\x80\x00" + bytes(7),
            DecodeFailure("too_wide", "invoice_no"),
        ),
        (
            bytes(3) + b"\x02" + varint(2**31) + bytes(4),
            DecodeFailure("too_wide", "quantity"),
        ),
        (
            bytes(4) + b"\x02" + varint(2**63) + bytes(3),
            DecodeFailure("too_wide", "invoice_date"),
        ),
    ],
)
def test_decodes_wire_format_edge_cases(value, outcome):
    assert decoded([value]) == [outcome]


def test_apache_avro_reads_the_same_fields_and_writes_the_same_bytes(spark):
    avro = spark._jvm.org.apache.avro
    generator = EdgeCaseGenerator(seed=2)
    schema = avro.Schema.Parser().parse(json.dumps(AVRO_SCHEMA))
    reader = avro.generic.GenericDatumReader(schema)
    writer = avro.generic.GenericDatumWriter(schema)
    decoder_factory = avro.io.DecoderFactory.get()
    encoder_factory = avro.io.EncoderFactory.get()
    lines = [generator.unclean_line() for _ in range(60)]
    messages = encode_lines(frame(spark, lines, LINE_SCHEMA))
    avro_rows = []
    for _, payload in collect_rows(messages):
        record = reader.read(None, decoder_factory.binaryDecoder(payload, None))
        fields = [record.get(name) for name in formats.HEADER]
        avro_rows.append(
            [
                field.toString() if hasattr(field, "toString") else field
                for field in fields
            ]
        )
        output_stream = spark._jvm.java.io.ByteArrayOutputStream()
        writer.write(record, encoder_factory.directBinaryEncoder(output_stream, None))
        assert output_stream.toByteArray() == payload
    assert_same_rows(avro_rows, lines)
    assert_same_rows(decode_messages(messages).select(*LINE_COLUMNS), lines)


def test_long_string_is_not_truncated():
    line = sale(1)._replace(description="\N{GRINNING FACE} " * 300_000)
    assert decoded(encoded([line, sale(2)])) == [line, sale(2)]


def test_filtered_query_decodes_once_and_scans_only_value_column(spark, odd_shop):
    plan = plan_of(
        decode_valid_lines(load(spark, odd_shop.folder, "topic_messages")).where(
            "quantity > 0"
        )
    )
    assert plan.count("ArrowEvalPython") == 1
    assert "ReadSchema: struct<msg_value:binary>" in plan
    assert "Exchange" not in plan
