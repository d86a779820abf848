"""Data quality profiles of the landed table, to detect stalled feeds and missing or corrupt values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillstream.functions.lines import IS_DATED, IS_PRICED, LOAD_MONTH
from tillstream.schema import LINE_COLUMNS, TEXT_COLUMNS
from tillstream.sources.dataset import load

# Conditions that flag suspect values. Text is suspect if it is too long or has a control or replacement character.
_SUSPECT_CONDITIONS = (
    *(
        rf"length({name}) > 255 OR {name} RLIKE r'[\x00-\x1f\x{{fffd}}]'"
        for name in TEXT_COLUMNS
    ),
    "quantity = 0",
    f"NOT {IS_PRICED}",
    f"NOT {IS_DATED}",
)


def profile_fields(lines: DataFrame) -> DataFrame:
    """Compute row, null, exact distinct and suspect counts per processing month and field in a single scan."""
    field_name_sql = (
        "CASE "
        + " ".join(f"WHEN grouping({name}) = 0 THEN '{name}'" for name in LINE_COLUMNS)
        + " END"
    )
    # Each row holds one distinct value of one field; the other seven fields are null.
    value_counts = (
        lines.selectExpr(f"{LOAD_MONTH} AS load_month", *LINE_COLUMNS)
        .groupingSets(
            [["load_month", name] for name in LINE_COLUMNS], "load_month", *LINE_COLUMNS
        )
        .agg(expr(f"{field_name_sql} AS field_name"), expr("count(*) AS copies"))
    )
    non_null_condition = " OR ".join(f"{name} IS NOT NULL" for name in LINE_COLUMNS)
    return value_counts.groupBy("load_month", "field_name").agg(
        expr("sum(copies) AS row_count"),
        expr(f"sum(if({non_null_condition}, 0, copies)) AS null_count"),
        expr(f"count_if({non_null_condition}) AS distinct_count"),
        expr(
            f"sum(if({' OR '.join(_SUSPECT_CONDITIONS)}, copies, 0)) AS suspect_count"
        ),
    )


def profile_hours(lines: DataFrame) -> DataFrame:
    """Compute file and row counts for each processing hour, and the number of idle hours preceding it."""
    epoch_hour_sql = "unix_seconds(try_to_timestamp(concat(hour_folder, 'Z'), 'yyyy-MM-dd--HHX')) DIV 3600"
    return (
        lines.groupBy("hour_folder", "file_name")
        .agg(expr("count(*) AS lines"))
        .groupBy("hour_folder")
        .agg(
            expr("count(*) AS files"),
            expr("sum(lines) AS row_count"),
            expr("min(lines) AS smallest_file_rows"),
            expr("max(lines) AS largest_file_rows"),
        )
        .withColumn("hour_no", expr(epoch_hour_sql))
        # The unpartitioned window processes only one row per calendar hour.
        .withColumn(
            "idle_hours_before",
            expr("hour_no - lag(hour_no) OVER (ORDER BY hour_no) - 1"),
        )
        .drop("hour_no")
    )


def hour_folder_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly ingestion volume and gaps for the landed table."""
    return profile_hours(load(spark, data_dir, "landed_lines"))


def column_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly null, distinct and suspect counts for each landed field, to detect feed quality issues."""
    return profile_fields(load(spark, data_dir, "landed_lines"))
