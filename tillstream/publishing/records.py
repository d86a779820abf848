"""The producer's validation rules, applied to export records that are already split into string fields."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, struct

from tillstream.functions.dates import is_adjusted_date, parse_invoice_date
from tillstream.functions.lines import MESSAGE_KEY
from tillstream.functions.numbers import finite_or_null, parse_long, parse_price
from tillstream.functions.text import clean_text
from tillstream.operators.validation import classify_records
from tillstream.plans.scratch import new_run_folder
from tillstream.schema import LINE_COLUMNS
from tillstream.sinks.tables import save_table
from tillstream.sources.dataset import load
from tillstream.storage import PathLike


class ValidationResult(NamedTuple):
    """Every record's validation status, the typed valid rows, and the quarantined rows with their original text."""

    verdicts: DataFrame
    good: DataFrame
    quarantine: DataFrame


def validate_records(records: DataFrame, output_path: PathLike) -> ValidationResult:
    """Validate every record without aborting, and write the results in one pass, partitioned by status.

    `status=good` is the typed table and `status=faulty` is the quarantine. Both are committed together.
    """
    classified = classify_records(
        records.withColumn("original", struct(*LINE_COLUMNS))
    ).withColumns(
        {
            "msg_key": expr(MESSAGE_KEY),
            "original": expr("if(status = 'faulty', original, NULL)"),
        }
    )
    stored = save_table(classified, output_path, partition_by=["status"])
    return ValidationResult(
        stored.select("row_id", "status", "fault", "msg_key", *LINE_COLUMNS),
        stored.where("status = 'good'").select("row_id", "msg_key", *LINE_COLUMNS),
        stored.where("status = 'faulty'").select("row_id", "fault", "original.*"),
    )


def classify_dates(records: DataFrame) -> DataFrame:
    """Parse each record's date to a timestamp and classify it as blank, invalid, silently adjusted or exact."""
    parsed = records.select(
        "row_id",
        clean_text("invoice_date").isNull().alias("blank"),
        is_adjusted_date("invoice_date").alias("adjusted"),
        parse_invoice_date("invoice_date").alias("epoch_ms"),
    )
    return parsed.selectExpr(
        "row_id",
        """CASE WHEN blank THEN 'blank'
                WHEN epoch_ms IS NULL THEN 'invalid'
                WHEN adjusted THEN 'adjusted'
                ELSE 'exact' END AS outcome""",
        "epoch_ms",
        "timestamp_micros(try_multiply(epoch_ms, 1000)) AS invoice_ts",
    )


def coerce_numbers(records: DataFrame) -> DataFrame:
    """Parse quantity and price leniently: invalid, out-of-range and non-finite values become null."""
    parsed = records.withColumns(
        {"quantity_long": parse_long("quantity"), "price": parse_price("unit_price")}
    )
    quantity_int = expr("try_cast(quantity_long AS INT) AS quantity_int")
    return parsed.select(
        "row_id",
        quantity_int,
        "quantity_long",
        finite_or_null("price").alias("unit_price"),
    )


def export_rows_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status, fault, message key and typed fields of every export record."""
    return validate_records(
        load(spark, data_dir, "export_rows"),
        new_run_folder(spark, "validation") / "records",
    ).verdicts


def invoice_date_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every export record's date as a timestamp, and whether parsing silently adjusted or rejected it."""
    return classify_dates(load(spark, data_dir, "export_rows"))


def lenient_number_coercion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every export record's quantity and price as numbers, or null if invalid, out of range or non-finite."""
    return coerce_numbers(load(spark, data_dir, "export_rows"))
