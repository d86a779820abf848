"""Invoice line wire format: a raw Avro binary record of eight fields, each a null-first union."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr

from tillstream.functions.avro_arrays import decode, encode
from tillstream.schema import FIELDS, LINE_COLUMNS

WIRE_FIELD_TYPES = {field.name: field.type for field in FIELDS}

# Equivalent Avro schema for external producers and consumers of the topic.
_AVRO_TYPES = {"bigint": {"type": "long", "logicalType": "timestamp-millis"}}
AVRO_SCHEMA = {
    "type": "record",
    "name": "InvoiceLine",
    "fields": [
        {
            "name": field.wire_name,
            "type": ["null", _AVRO_TYPES.get(field.type, field.type)],
            "default": None,
        }
        for field in FIELDS
    ],
}

# Legacy producers sent the invoice date as a string in the export format.
TEXT_DATE_WIRE_FIELD_TYPES = {**WIRE_FIELD_TYPES, "invoice_date": "string"}


def to_wire(schema: Mapping[str, str] = WIRE_FIELD_TYPES) -> Column:
    """Serialize the invoice line in the current row to an Avro message value."""

    def encode_line(*columns: pa.Array) -> pa.Array:
        return encode(columns)

    return arrow_udf(encode_line, "binary")(
        *(expr(f"CAST({name} AS {dtype})") for name, dtype in schema.items())
    )


def from_wire(
    value: Column | str,
    fields: Sequence[str] = LINE_COLUMNS,
    schema: Mapping[str, str] = WIRE_FIELD_TYPES,
) -> Column:
    """Deserialize a message value to a struct of the selected fields (strings as bytes) and three diagnostic fields.

    The whole record is validated regardless of which fields are selected. For a malformed value the data
    fields are null, `reason` gives the first decoding error and `field_name` the field where it occurred.
    `minimal` is true if the value has neither padded varints nor trailing bytes.
    """

    def decode_line(payloads: pa.Array) -> pa.Array:
        return decode(payloads, schema, fields)

    column_defs = [
        f"{name} {'binary' if schema[name] == 'string' else schema[name]}"
        for name in fields
    ]
    return_type = ", ".join(
        [*column_defs, "reason string", "field_name string", "minimal boolean"]
    )
    # Mark the UDF nondeterministic so Catalyst does not inline it into downstream filters and evaluate it twice.
    return arrow_udf(decode_line, return_type).asNondeterministic()(value)
