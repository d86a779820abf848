"""Quarantine messages that the ingest job would drop, and recover those in a known alternative format."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillstream.functions.wire import TEXT_DATE_WIRE_FIELD_TYPES
from tillstream.operators.codec import (
    clean_lines,
    decode_messages,
    decode_valid_lines,
    parse_text_dates,
)
from tillstream.operators.groups import get_latest_per_key
from tillstream.plans.joins import join_large
from tillstream.plans.scratch import cached, checkpoint_frame, new_run_folder
from tillstream.schema import LINE_COLUMNS, LINE_SCHEMA, POSITION, POSITION_SCHEMA
from tillstream.sinks.tables import AppendTable, HourlyTable, save_table
from tillstream.sources.dataset import load
from tillstream.sources.topics import Topic
from tillstream.storage import PathLike
from tillstream.streaming.ingest import Ingest
from tillstream.streaming.replay import run_on_snapshot

_DEAD_LETTER_COLUMNS = (*POSITION, "msg_key", "msg_value", "reason", "field_name")
_DEAD_LETTER_SCHEMA = f"{POSITION_SCHEMA}, msg_key binary, msg_value binary, reason string, field_name string"
_RECOVERED_SCHEMA = f"{POSITION_SCHEMA}, repair string, {LINE_SCHEMA}"

# The schema registry wire format prefixes each record with a zero magic byte and a four-byte schema ID.
_FRAME_HEADER_BYTES = 5


class QuarantiningIngest(Ingest):
    """Ingest job that writes each invalid message unchanged to a quarantine table, with its rejection reason."""

    name = "quarantining-ingest"

    def __init__(
        self,
        topic: Topic,
        output: PathLike,
        checkpoint: PathLike,
        quarantine: PathLike | None = None,
        **options,
    ):
        super().__init__(topic, output, checkpoint, **options)
        quarantine_dir = quarantine or self.table.folder.sibling(".quarantine")
        self.quarantine = HourlyTable(self.spark, quarantine_dir, _DEAD_LETTER_SCHEMA)
        self.side_tables = (self.quarantine,)

    def carried_columns(self) -> tuple[str, ...]:
        invalid_payload_exprs = (
            f"if(reason IS NULL, NULL, {name}) AS {name}"
            for name in ("msg_key", "msg_value")
        )
        return (*POSITION, *invalid_payload_exprs, "field_name")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self.quarantine.append(
                batch_df.where("reason IS NOT NULL").select(*_DEAD_LETTER_COLUMNS),
                batch_id,
            )
            super().write_batch(batch_df, batch_id)


def repair_messages(invalid_df: DataFrame) -> DataFrame:
    """Return a cleaned line and `repair` type for each recoverable message, preferring `framed` to `text_date`."""
    unframed_df = invalid_df.where("startswith(msg_value, X'00')")
    unframed_df = unframed_df.selectExpr(
        *POSITION, f"substring(msg_value, {_FRAME_HEADER_BYTES + 1}) AS msg_value"
    )
    framed_lines_df = decode_valid_lines(unframed_df, keep=POSITION).selectExpr(
        "*", "true AS framed"
    )
    text_date_lines_df = (
        parse_text_dates(
            decode_messages(
                invalid_df.select(*POSITION, "msg_value"),
                layout=TEXT_DATE_WIRE_FIELD_TYPES,
            )
        )
        .where("reason IS NULL AND NOT date_rejected")
        .selectExpr(*POSITION, *LINE_COLUMNS, "false AS framed")
    )
    repaired_df = get_latest_per_key(
        framed_lines_df.unionByName(clean_lines(text_date_lines_df)),
        POSITION,
        ["framed"],
    )
    return repaired_df.selectExpr(
        *POSITION, "if(framed, 'framed', 'text_date') AS repair", *LINE_COLUMNS
    )


class RecoveryResult(NamedTuple):
    """All lines recovered so far, and the messages that remain in quarantine."""

    recovered: DataFrame
    quarantine: DataFrame


def recover_dead_letters(
    messages_df: DataFrame, output_dir: PathLike
) -> RecoveryResult:
    """Recover repairable invalid messages from a topic or quarantine table. Reruns are idempotent."""
    validated_df = decode_messages(
        messages_df.select(*POSITION, "msg_key", "msg_value"), fields=()
    )
    invalid_df = checkpoint_frame(
        validated_df.where("reason IS NOT NULL").select(*_DEAD_LETTER_COLUMNS)
    )
    recovered_table = AppendTable(
        messages_df.sparkSession, f"{output_dir}/recovered", _RECOVERED_SCHEMA
    )

    def exclude_recovered(df: DataFrame) -> DataFrame:
        return join_large(
            df, recovered_table.read().select(*POSITION), POSITION, "anti"
        )

    recovered_table.append(repair_messages(exclude_recovered(invalid_df)))
    return RecoveryResult(
        recovered_table.read(),
        save_table(exclude_recovered(invalid_df), f"{output_dir}/quarantine"),
    )


def dead_letter_quarantine(
    spark: SparkSession, data_dir: str, num_waves: int = 1
) -> DataFrame:
    """Ingest the invoice topic and return the quarantined messages."""
    return run_on_snapshot(
        spark, data_dir, QuarantiningIngest, num_waves
    ).quarantine.read()


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that can be recovered from the invoice topic's invalid messages."""
    return recover_dead_letters(
        load(spark, data_dir, "topic_messages"), new_run_folder(spark, "recovery")
    ).recovered
