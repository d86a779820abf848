"""Encode and decode invoice line messages. All operators support both batch and streaming DataFrames."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr, isnull

from tillstream.functions.dates import parse_invoice_date
from tillstream.functions.lines import MESSAGE_KEY
from tillstream.functions.numbers import finite_or_null
from tillstream.functions.text import clean_text
from tillstream.functions.wire import WIRE_FIELD_TYPES, from_wire, to_wire
from tillstream.schema import LINE_COLUMNS, TEXT_COLUMNS

_DECODE_ERROR_MESSAGE = "Undecodable message"
_DECODE_STATUS_COLUMNS = ("reason", "field_name", "canonical")


def decode_messages(
    messages: DataFrame,
    fields: Sequence[str] = LINE_COLUMNS,
    layout: Mapping[str, str] = WIRE_FIELD_TYPES,
) -> DataFrame:
    """Decode `fields` from `msg_value` into columns, unmodified except that invalid UTF-8 becomes U+FFFD.

    Malformed messages are kept with null fields, a `reason` and the offending `field_name`. `canonical` is
    true if the value uses the shortest encoding of its fields and the selected text fields are valid UTF-8.
    """
    decoded = messages.withColumn(
        "_record", from_wire("msg_value", fields, layout)
    ).selectExpr("*", "_record.*")
    text_fields = [name for name in fields if layout[name] == "string"]
    return decoded.selectExpr(
        *(f"`{name}`" for name in messages.columns),
        *(
            (
                f"make_valid_utf8(CAST({name} AS STRING)) AS {name}"
                if name in text_fields
                else name
            )
            for name in fields
        ),
        "reason",
        "field_name",
        " AND ".join(
            [
                "minimal",
                *(
                    f"is_valid_utf8(CAST({name} AS STRING)) IS NOT FALSE"
                    for name in text_fields
                ),
            ]
        )
        + " AS canonical",
    )


def clean_lines(lines: DataFrame) -> DataFrame:
    """Trim the text fields, and replace blank text and non-finite prices with null."""
    columns = lines.columns
    cleaned_cols = {name: clean_text(name) for name in TEXT_COLUMNS if name in columns}
    if "unit_price" in columns:
        cleaned_cols["unit_price"] = finite_or_null("unit_price")
    return lines.withColumns(cleaned_cols) if cleaned_cols else lines


def parse_text_dates(lines: DataFrame) -> DataFrame:
    """Parse `invoice_date` from the export format to epoch milliseconds. Flag invalid text in `date_rejected`."""
    # A generator keeps Catalyst from inlining the parser into downstream filters.
    parsed = lines.withColumn(
        "_date", explode(array(parse_invoice_date("invoice_date")))
    )
    is_rejected = clean_text("invoice_date").isNotNull() & isnull("_date")
    return parsed.withColumns(
        {"invoice_date": col("_date"), "date_rejected": is_rejected}
    ).drop("_date")


def decode_valid_lines(
    messages: DataFrame, fields: Sequence[str] = LINE_COLUMNS, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the `keep` columns followed by the decoded, cleaned fields, dropping malformed messages."""
    return clean_lines(
        decode_messages(messages, fields).where("reason IS NULL").select(*keep, *fields)
    )


def decode_or_fail(
    messages: DataFrame, fields: Sequence[str] = LINE_COLUMNS
) -> DataFrame:
    """Decode `fields` without cleaning. A malformed message fails the job with its partition, offset and reason."""
    error_message_sql = f"""
        format_string('{_DECODE_ERROR_MESSAGE} in partition %s at offset %s: %s',
                      partition_no, offset_no, concat_ws(' in ', reason, field_name))"""
    validated = decode_messages(messages, fields).where(
        f"if(reason IS NULL, true, raise_error({error_message_sql}))"
    )
    return validated.drop(*_DECODE_STATUS_COLUMNS)


def is_decode_error(error: Exception) -> bool:
    """Return whether `decode_or_fail` raised the error, ignoring errors that only quote it in a query plan."""
    return f"[USER_RAISED_EXCEPTION] {_DECODE_ERROR_MESSAGE}" in str(error)


def encode_lines(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Encode each line as `msg_key` and `msg_value`, preceded by the `keep` columns."""
    return lines.select(
        *keep, expr(f"{MESSAGE_KEY} AS msg_key"), to_wire().alias("msg_value")
    )
