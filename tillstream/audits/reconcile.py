"""Reconciliation of export records against the topic they were published to."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillstream.operators.codec import clean_lines, decode_valid_lines
from tillstream.operators.validation import classify_records
from tillstream.schema import LINE_COLUMNS
from tillstream.sources.dataset import load


def reconcile(records: DataFrame, messages: DataFrame) -> DataFrame:
    """Return cleaned lines whose export and topic counts differ, labelled `lost`, `unexpected` or `duplicated`."""
    valid_records = classify_records(records).where("status = 'good'")
    exported = clean_lines(valid_records.selectExpr(*LINE_COLUMNS, "true AS in_export"))
    published = decode_valid_lines(messages).selectExpr("*", "false AS in_export")
    mismatch_type_sql = "CASE WHEN published < exported THEN 'lost' WHEN exported = 0 THEN 'unexpected' ELSE 'duplicated' END"
    return (
        exported.unionByName(published)
        .groupBy(*LINE_COLUMNS)
        .agg(
            expr("count_if(in_export) AS exported"),
            expr("count_if(NOT in_export) AS published"),
        )
        .where("exported != published")
        .withColumn("verdict", expr(mismatch_type_sql))
    )


def export_topic_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between the export records and the trusted topic."""
    return reconcile(
        load(spark, data_dir, "export_rows"), load(spark, data_dir, "trusted_messages")
    )
