"""Full rewrites of the landed table: deduplication after restores and repartitioning by invoice month."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when

from tillstream.functions.dates import utc_month
from tillstream.functions.lines import IS_DATED
from tillstream.plans.joins import join_lookup
from tillstream.plans.scratch import checkpoint_frame, new_run_folder
from tillstream.plans.sieves import Sieve, narrow_hash
from tillstream.schema import LINE_COLUMNS
from tillstream.sinks.tables import save_table
from tillstream.sources.dataset import load
from tillstream.storage import PathLike


class DeduplicationResult(NamedTuple):
    """The deduplicated table and the removed duplicates, both read back from storage."""

    kept: DataFrame
    removed: DataFrame


def deduplicate_across_files(lines: DataFrame, output: PathLike) -> DeduplicationResult:
    """Deduplicate lines across files, keeping all occurrences in the first file that contains each line.

    Retained and removed rows are written to the `outcome=kept` and `outcome=removed` partitions,
    and are published only if their combined row count matches the input.
    """
    # Duplicates are rare, so shuffle only the candidate duplicates.
    line_hash = narrow_hash(*LINE_COLUMNS)
    candidates, unique_lines = Sieve.of_repeats(lines, line_hash).split(
        lines, line_hash
    )
    file_key = struct("hour_folder", "file_name")
    extra_columns = [name for name in lines.columns if name not in LINE_COLUMNS]
    candidates = checkpoint_frame(
        candidates.select(struct(*LINE_COLUMNS).alias("line"), *extra_columns)
    )
    first_files = candidates.groupBy("line").agg(F.min(file_key).alias("first_file"))
    outcome_col = (
        when(file_key == col("first_file"), "kept")
        .otherwise("removed")
        .alias("outcome")
    )
    classified = join_lookup(candidates, first_files, ["line"]).select(
        "line.*", *extra_columns, outcome_col
    )
    classified = unique_lines.withColumn("outcome", lit("kept")).unionByName(classified)
    stored = save_table(
        classified, output, partition_by=["outcome"], expected_rows=lines.count()
    )
    return DeduplicationResult(
        *(
            stored.where(f"outcome = '{outcome}'").drop("outcome")
            for outcome in DeduplicationResult._fields
        )
    )


def partition_by_invoice_month(lines: DataFrame, output: PathLike) -> DataFrame:
    """Write all rows partitioned by `invoice_month`, with undated rows in `unknown`. Reruns overwrite the output."""
    month = when(expr(IS_DATED), utc_month("invoice_date")).otherwise("unknown")
    by_month = lines.withColumn("invoice_month", month)
    # Rebalancing coalesces a small month into one file and splits a large month across tasks.
    return save_table(
        by_month.hint("rebalance", "invoice_month"),
        output,
        partition_by=["invoice_month"],
    )


def restore_duplicates_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed table without the duplicates written by restores and reruns."""
    return deduplicate_across_files(
        load(spark, data_dir, "landed_lines"),
        new_run_folder(spark, "cleanup") / "lines",
    ).kept


def invoice_month_repartition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition the landed table by invoice month and return per-partition statistics."""
    stored = partition_by_invoice_month(
        load(spark, data_dir, "landed_lines"),
        new_run_folder(spark, "by-month") / "lines",
    )
    return stored.groupBy("invoice_month").agg(
        expr("count(*) AS row_count"),
        expr("count(DISTINCT hour_folder) AS source_folders"),
        expr("min(invoice_date) AS min_invoice_date"),
        expr("max(invoice_date) AS max_invoice_date"),
    )
