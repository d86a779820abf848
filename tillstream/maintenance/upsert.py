"""Upserts into a current-state table keyed by invoice and product. Corrections overwrite; resends are idempotent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct

from tillstream.operators.codec import decode_valid_lines
from tillstream.operators.groups import get_latest_per_key
from tillstream.plans.joins import join_large
from tillstream.plans.scratch import new_run_folder, staged
from tillstream.plans.sieves import Sieve, narrow_hash
from tillstream.schema import (
    LINE_COLUMNS,
    LINE_SCHEMA,
    POSITION,
    POSITION_SCHEMA,
    SEND_ORDER,
)
from tillstream.sinks.tables import AppendTable, SnapshotTable
from tillstream.sources.dataset import load
from tillstream.storage import PathLike

_KEY_COLUMNS = ("invoice_no", "stock_code")
_VALUE_COLUMNS = tuple(name for name in LINE_COLUMNS if name not in _KEY_COLUMNS)
_HAS_KEY = "invoice_no IS NOT NULL AND stock_code IS NOT NULL"


class CurrentLinesTable:
    """Current-state table in `folder/lines`. Lines with a null invoice number or stock code go to `folder/keyless`."""

    def __init__(self, spark: SparkSession, folder: PathLike):
        self.table = SnapshotTable(spark, f"{folder}/lines")
        self.keyless = AppendTable(
            spark, f"{folder}/keyless", f"{POSITION_SCHEMA}, {LINE_SCHEMA}"
        )

    def start_from(self, landed: DataFrame) -> None:
        """Bootstrap the table with each key's row from the latest landed file that contains it."""
        self.keyless.append(
            landed.where(f"NOT ({_HAS_KEY})").select(*LINE_COLUMNS), number=0
        )
        latest_rows = get_latest_per_key(
            landed.where(_HAS_KEY),
            _KEY_COLUMNS,
            ["hour_folder", "file_name", *_VALUE_COLUMNS],
        )
        self.table.replace(
            latest_rows.selectExpr(*LINE_COLUMNS, "'kept' AS merge_action")
        )

    def merge(self, messages: DataFrame) -> None:
        """Upsert the latest message for each key. The merge becomes visible to readers atomically."""
        decoded = decode_valid_lines(messages, keep=SEND_ORDER).withColumn(
            "has_key", expr(_HAS_KEY)
        )
        with staged(decoded, split_by="has_key") as lines:
            keyless = lines.where("NOT has_key").drop("sent_at", "has_key")
            self.keyless.append(
                join_large(
                    keyless,
                    self.keyless.read().select(*POSITION).dropna(),
                    POSITION,
                    "anti",
                )
            )
            changes = lines.where("has_key").drop("has_key")
            # Rows that cannot match an incoming key bypass the aggregation and are copied unchanged.
            existing_rows = self.table.read().drop("merge_action")
            key_hash = narrow_hash(*_KEY_COLUMNS)
            possible_matches, unmatched_rows = Sieve(changes.select(key_hash)).split(
                existing_rows, key_hash
            )
            # Existing rows have no send time, so any message takes precedence. One aggregation performs the merge.
            combined = changes.unionByName(possible_matches, allowMissingColumns=True)
            action_sql = "CASE count(offset_no) WHEN 0 THEN 'kept' WHEN count(*) THEN 'inserted' ELSE 'updated' END"
            latest_record = F.max(struct(*SEND_ORDER, *_VALUE_COLUMNS))
            merged = combined.groupBy(*_KEY_COLUMNS).agg(
                latest_record.alias("winner"), expr(action_sql).alias("merge_action")
            )
            merged = merged.select(
                *_KEY_COLUMNS,
                *(f"winner.{name}" for name in _VALUE_COLUMNS),
                "merge_action",
            )
            self.table.replace(
                merged.unionByName(
                    unmatched_rows.withColumn("merge_action", lit("kept"))
                )
            )

    def read(self) -> DataFrame:
        """Return the eight line columns and the last merge's `merge_action`: `inserted`, `updated` or `kept`."""
        return self.table.read()


def invoice_line_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the invoice topic into a snapshot of the landed table and return the current state."""
    table = CurrentLinesTable(spark, new_run_folder(spark, "upsert"))
    table.start_from(load(spark, data_dir, "landed_lines"))
    table.merge(load(spark, data_dir, "topic_messages"))
    return table.read()
