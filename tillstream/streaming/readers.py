"""Readers for inspecting a topic: payload sizes, summary lines, and raw typed rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillstream.operators.codec import decode_or_fail
from tillstream.plans.scratch import cached, new_run_folder
from tillstream.schema import (
    FROM_WIRE_NAMES,
    LINE_COLUMNS,
    POSITION,
    POSITION_SCHEMA,
    TO_WIRE_NAMES,
    WIRE_SCHEMA,
)
from tillstream.sinks.tables import AppendTable
from tillstream.sources.dataset import load_topic
from tillstream.sources.topics import Topic
from tillstream.storage import PathLike, SharedPath
from tillstream.streaming.base import CHECKPOINT_SECONDS, StreamJob
from tillstream.streaming.checkpoints import Checkpoint
from tillstream.streaming.jobs import TableJob

SUMMARY_FIELDS = ("invoice_no", "stock_code", "quantity", "customer_id", "country")
SUMMARY_LINE = f"format_string('invoice=%s, stock=%s, qty=%s, customer=%s, country=%s', {', '.join(SUMMARY_FIELDS)})"
LENGTH_LINE = "concat('len=', octet_length(msg_value))"


def print_lines(df: DataFrame, line_expr: str = "line") -> None:
    """Print a string expression for every row, fetching one partition at a time."""
    for (text,) in df.selectExpr(f"coalesce({line_expr}, 'null')").toLocalIterator():
        print(text)


class LineReader(StreamJob):
    """Writes one text line per message to the console, or to `output` as JSON Lines with partition and offset."""

    def __init__(
        self,
        topic: Topic,
        checkpoint: PathLike,
        output: PathLike | None = None,
        name: str | None = None,
    ):
        super().__init__(topic.spark, checkpoint, name)
        self.topic = topic
        self.output = None if output is None else SharedPath(self.spark, output)

    def lines_folder(self) -> SharedPath:
        return self.output

    def deliver(self, writer: DataStreamWriter) -> DataStreamWriter:
        if self.output is None:
            return writer.foreachBatch(lambda batch_df, _: print_lines(batch_df))
        return writer.format("json").option("path", str(self.lines_folder()))

    def read(self) -> DataFrame:
        """Read the lines written to `output`."""
        return self.spark.read.schema(f"{POSITION_SCHEMA}, line string").json(
            str(self.lines_folder())
        )


class SummaryReader(LineReader):
    """Shows each message's invoice, stock code, quantity, customer and country. Fails on an invalid message."""

    name = "summary-reader"

    def stream(self) -> DataFrame:
        decoded_df = decode_or_fail(self.topic.read_stream(self.name), SUMMARY_FIELDS)
        return decoded_df.selectExpr(*POSITION, f"{SUMMARY_LINE} AS line")


class LengthProbe(LineReader):
    """Reports payload sizes without decoding, to confirm that messages are arriving.

    Each run starts from the earliest message and writes to its own directory under `output`.
    """

    name = "length-probe"

    def __init__(
        self, topic: Topic, output: PathLike | None = None, name: str | None = None
    ):
        super().__init__(topic, new_run_folder(topic.spark, "probe"), output, name)

    def start(self, interval: float | None = CHECKPOINT_SECONDS) -> StreamingQuery:
        if self.checkpoint.folder.exists():
            self.checkpoint = Checkpoint(
                self.spark, new_run_folder(self.spark, "probe")
            )
        return super().start(interval)

    def lines_folder(self) -> SharedPath:
        return self.output / self.checkpoint.folder.name

    def stream(self) -> DataFrame:
        return self.topic.read_stream(self.name).selectExpr(
            *POSITION, f"{LENGTH_LINE} AS line"
        )


class TypedRowReader(TableJob):
    """Stores each message's position and raw fields under their wire names. Fails on an invalid message.

    If `echo` is set, also prints a summary line for every row.
    """

    name = "typed-row-reader"

    def __init__(
        self,
        topic: Topic,
        output: PathLike,
        checkpoint: PathLike,
        *,
        echo: bool = False,
        **options,
    ):
        super().__init__(topic, checkpoint, **options)
        self.table = AppendTable(
            self.spark, output, f"{POSITION_SCHEMA}, {WIRE_SCHEMA}"
        )
        self.echo = echo

    def transform(self, messages_df: DataFrame) -> DataFrame:
        return (
            decode_or_fail(messages_df)
            .select(*POSITION, *LINE_COLUMNS)
            .withColumnsRenamed(TO_WIRE_NAMES)
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.echo:
            return super().write_batch(batch_df, batch_id)
        with cached(batch_df):
            print_lines(batch_df.withColumnsRenamed(FROM_WIRE_NAMES), SUMMARY_LINE)
            return super().write_batch(batch_df, batch_id)


def topic_debug_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary line per message in the trusted topic."""
    run_dir = new_run_folder(spark, "summaries")
    reader = SummaryReader(
        load_topic(spark, data_dir, "trusted_messages"),
        run_dir / "checkpoint",
        run_dir / "lines",
    )
    reader.catch_up()
    return reader.read()


def topic_payload_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `len=<bytes>` for each message in the invoice topic, or null for a tombstone."""
    probe = LengthProbe(load_topic(spark, data_dir), new_run_folder(spark, "lengths"))
    probe.catch_up()
    return probe.read()


def topic_typed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message in the trusted topic as a typed row, without cleaning."""
    run_dir = new_run_folder(spark, "typed-rows")
    reader = TypedRowReader(
        load_topic(spark, data_dir, "trusted_messages"),
        run_dir / "rows",
        run_dir / "checkpoint",
    )
    reader.catch_up()
    return reader.read().withColumnsRenamed(FROM_WIRE_NAMES)
