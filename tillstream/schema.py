"""Schemas and column name mappings for the eight invoice line fields."""

from typing import NamedTuple


class Field(NamedTuple):
    name: str
    wire_name: str
    sink_name: str
    type: str


# In wire order: DataFrame column, name in CSV headers and Avro, name in Parquet, Spark type.
FIELDS = (
    Field("invoice_no", "InvoiceNo", "invoiceNo", "string"),
    Field("stock_code", "StockCode", "stockCode", "string"),
    Field("description", "Description", "description", "string"),
    Field("quantity", "Quantity", "quantity", "int"),
    Field("invoice_date", "InvoiceDate", "invoiceDate", "bigint"),
    Field("unit_price", "UnitPrice", "unitPrice", "double"),
    Field("customer_id", "CustomerID", "customerId", "string"),
    Field("country", "Country", "country", "string"),
)

LINE_COLUMNS = tuple(field.name for field in FIELDS)
TEXT_COLUMNS = tuple(field.name for field in FIELDS if field.type == "string")

TO_SINK_NAMES = {field.name: field.sink_name for field in FIELDS}
TO_WIRE_NAMES = {field.name: field.wire_name for field in FIELDS}
FROM_SINK_NAMES = {field.sink_name: field.name for field in FIELDS}
FROM_WIRE_NAMES = {field.wire_name: field.name for field in FIELDS}

LINE_SCHEMA = ", ".join(f"{field.name} {field.type}" for field in FIELDS)
SINK_SCHEMA = ", ".join(f"{field.sink_name} {field.type}" for field in FIELDS)
WIRE_SCHEMA = ", ".join(f"{field.wire_name} {field.type}" for field in FIELDS)

# The landed table also records each line's processing-hour folder and file name.
LANDED_SCHEMA = f"{LINE_SCHEMA}, hour_folder string, file_name string"

# Messages are uniquely identified by partition and offset, and ordered chronologically by SEND_ORDER.
POSITION = ("partition_no", "offset_no")
SEND_ORDER = ("sent_at", *POSITION)
POSITION_SCHEMA = "partition_no bigint, offset_no bigint"
MESSAGE_COLUMNS = (*POSITION, "sent_at", "msg_key", "msg_value")
MESSAGE_SCHEMA = (
    f"{POSITION_SCHEMA}, sent_at timestamp, msg_key binary, msg_value binary"
)
