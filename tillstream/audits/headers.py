"""Audit of CSV export headers to detect schema drift: columns renamed, dropped or added upstream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, count, lit

from tillstream.plans.file_tasks import FileSet
from tillstream.plans.scratch import new_run_folder
from tillstream.schema import FIELDS
from tillstream.sources.csv_exports import read_headers
from tillstream.sources.dataset import extract_exports


def summarize_header_variants(files: FileSet) -> DataFrame:
    """Return each distinct header with its file count, first and last arrival, and missing or extra columns."""
    expected_columns = lit([field.wire_name for field in FIELDS])
    return (
        read_headers(files)
        .groupBy("column_names")
        .agg(
            count("*").alias("files"),
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
        )
        .withColumn("missing_columns", array_except(expected_columns, "column_names"))
        .withColumn("extra_columns", array_except("column_names", expected_columns))
    )


def export_header_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distinct headers found in the CSV exports."""
    return summarize_header_variants(
        extract_exports(spark, data_dir, new_run_folder(spark, "headers") / "exports")
    )
