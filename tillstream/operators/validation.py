"""The producer's validation rules for export records."""

from pyspark.sql import DataFrame

from tillstream.functions.dates import parse_invoice_date
from tillstream.functions.numbers import parse_int, parse_price
from tillstream.functions.text import trimmed
from tillstream.schema import LINE_COLUMNS

# Order matters: the first column that fails to parse is the one reported.
_PARSERS = {
    "quantity": parse_int,
    "invoice_date": parse_invoice_date,
    "unit_price": parse_price,
}


def classify_records(records: DataFrame) -> DataFrame:
    """Add `status` and `fault` to records of eight string fields, and parse the fields of valid records.

    A null field is treated as missing. A record is `skipped` if its invoice number is blank, or it has
    one and its stock code is blank, regardless of its other fields. Otherwise it is `faulty` if a field is
    missing (`layout`) or its quantity, date or price is invalid (reported by column name), and else `good`.
    In valid records, strings are trimmed, blanks become null, and NaN and infinite prices are preserved;
    the fields of all other records are null. Extra columns pass through.
    """
    passthrough_columns = [
        f"`{name}`" for name in records.columns if name not in LINE_COLUMNS
    ]
    parsed = records.select(
        *passthrough_columns,
        *(trimmed(name).alias(name) for name in LINE_COLUMNS),
        *(parse(name).alias(f"_{name}") for name, parse in _PARSERS.items()),
    )
    has_missing_field = " OR ".join(f"{name} IS NULL" for name in LINE_COLUMNS)
    parse_error_cases = " ".join(
        f"WHEN {name} != '' AND _{name} IS NULL THEN '{name}'" for name in _PARSERS
    )
    classification_sql = f"""
        CASE WHEN invoice_no = '' OR (invoice_no IS NOT NULL AND stock_code = '') THEN 'skipped'
             WHEN {has_missing_field} THEN 'layout'
             {parse_error_cases}
             ELSE 'good' END"""
    typed_columns = {
        name: f"_{name}" if name in _PARSERS else f"nullif({name}, '')"
        for name in LINE_COLUMNS
    }
    # The explode stops Catalyst from inlining all the parsers into downstream filters on the status.
    return parsed.selectExpr(
        "*", f"explode(array({classification_sql})) AS _verdict"
    ).selectExpr(
        *passthrough_columns,
        "if(_verdict IN ('good', 'skipped'), _verdict, 'faulty') AS status",
        "if(_verdict IN ('good', 'skipped'), NULL, _verdict) AS fault",
        *(
            f"if(_verdict = 'good', {expr}, NULL) AS {name}"
            for name, expr in typed_columns.items()
        ),
    )
