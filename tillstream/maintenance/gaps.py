"""Detect and backfill lines that the ingest job consumed but never wrote to its table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, struct

from tillstream.operators.codec import decode_valid_lines
from tillstream.operators.positions import (
    SINK_READER,
    get_reader_offsets,
    offset_range_filter_sql,
)
from tillstream.plans.joins import join_lookup
from tillstream.plans.ordered import OFFSET_BLOCK_SQL, with_index
from tillstream.plans.scratch import (
    checkpoint_frame,
    checkpoint_with_metrics,
    new_run_folder,
)
from tillstream.plans.sieves import Sieve, narrow_hash
from tillstream.schema import LANDED_SCHEMA, LINE_COLUMNS, POSITION
from tillstream.sinks.tables import AppendTable, current_hour
from tillstream.sources.dataset import load


def get_consumed_messages(
    messages: DataFrame, saved_offsets: DataFrame, reader_name: str = SINK_READER
) -> DataFrame:
    """Return the messages below a reader's latest committed offsets."""
    offsets = get_reader_offsets(saved_offsets, reader_name).collect()
    return messages.where(
        offset_range_filter_sql(
            {partition: (None, offset - 1) for partition, offset in offsets}
        )
    )


def find_missing_lines(messages: DataFrame, landed: DataFrame) -> DataFrame:
    """Return the partition, offset and decoded line of each message missing from the table.

    If a line occurs m times in the table, the first m messages with that line are treated as landed.
    """
    line_struct = struct(*LINE_COLUMNS).alias("line")
    consumed = checkpoint_frame(
        decode_valid_lines(messages, keep=POSITION).select(*POSITION, line_struct)
    )
    possible_matches, _ = Sieve(consumed.select(narrow_hash("line"))).split(
        landed.select(line_struct), narrow_hash("line")
    )
    shortfalls = (
        consumed.unionByName(possible_matches, allowMissingColumns=True)
        .groupBy("line")
        .agg(
            expr("count(offset_no) AS consumed"),
            expr("count_if(offset_no IS NULL) AS held"),
        )
        .where("consumed > held")
    )
    candidates = checkpoint_frame(join_lookup(consumed, shortfalls, ["line"]))
    indexed = with_index(
        candidates,
        ["line"],
        f"struct(partition_no, {OFFSET_BLOCK_SQL})",
        ["offset_no"],
        "earlier",
    )
    return indexed.where("earlier >= held").select(*POSITION, "line.*")


def backfill_missing_lines(table: AppendTable, messages: DataFrame) -> DataFrame:
    """Append the result of `find_missing_lines` to a landed table in one commit and return it. Idempotent."""
    missing, metrics = checkpoint_with_metrics(
        find_missing_lines(messages, table.read()), lines="count(*)"
    )
    if metrics["lines"]:
        location_exprs = (
            f"'{current_hour()}' AS hour_folder",
            f"'gap-fill-{table.last_number() + 1}' AS file_name",
        )
        table.append(missing.selectExpr(*LINE_COLUMNS, *location_exprs))
    return missing


def topic_table_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a working copy of the landed table up to the ingest job's offsets and return the appended lines."""
    working_copy = AppendTable(
        spark, new_run_folder(spark, "gap-fill") / "lines", LANDED_SCHEMA
    )
    working_copy.append(load(spark, data_dir, "landed_lines"))
    consumed = get_consumed_messages(
        load(spark, data_dir, "topic_messages"), load(spark, data_dir, "saved_offsets")
    )
    return backfill_missing_lines(working_copy, consumed)
