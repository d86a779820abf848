"""Incremental sessionization of customer orders, with no limit on how late data can arrive.

Spark's session windows either drop lines behind the watermark or emit every session in every batch, and
they merge all of a customer's lines in one task. This job pre-aggregates into 30-minute slots instead. Lines
in a slot always belong to the same session, and the time range bounds the number of slots per customer.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillstream.functions.dates import DAY_MS, MINUTE_MS, day_ranges_predicate
from tillstream.functions.lines import INVOICE_DAY, IS_DATED
from tillstream.operators.codec import decode_valid_lines
from tillstream.plans.joins import join_lookup
from tillstream.plans.scratch import checkpoint_with_metrics
from tillstream.sinks.merging import UpsertTable, AggregateTable
from tillstream.sources.topics import Topic
from tillstream.storage import PathLike
from tillstream.streaming.jobs import TableJob
from tillstream.streaming.replay import run_on_snapshot

# A gap longer than this between a customer's consecutive lines starts a new session.
SESSION_GAP_MS = 30 * MINUTE_MS

# Sentinel day number for long sessions, which cannot be pruned by their start day.
_LONG_SESSION_PARTITION = -1


def _compute_slot_spans(visits_df: DataFrame) -> DataFrame:
    """Compute the first and last event time for each customer and slot."""
    return (
        visits_df.groupBy("customer_id", "slot")
        .agg(expr("min(first_ms) AS first_ms"), expr("max(last_ms) AS last_ms"))
        .selectExpr("customer_id", "first_ms", "last_ms", "false AS stored")
    )


def _merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge spans into new or updated sessions, each with the start times of the stored sessions it replaces."""
    window_prefix = "PARTITION BY customer_id ORDER BY first_ms, stored ROWS BETWEEN UNBOUNDED PRECEDING AND"
    return (
        spans_df.selectExpr(
            "*",
            f"first_ms - max(last_ms) OVER ({window_prefix} 1 PRECEDING) > {SESSION_GAP_MS} AS opens",
        )
        .selectExpr(
            "*", f"count_if(opens) OVER ({window_prefix} CURRENT ROW) AS session_no"
        )
        .groupBy("customer_id", "session_no")
        .agg(
            expr("min(first_ms) AS start_ms"),
            expr("max(last_ms) AS end_ms"),
            expr("collect_list(if(stored, first_ms, NULL)) AS absorbed"),
            expr("bool_and(stored) AS unchanged"),
        )
        .where("NOT unchanged")
        .drop("session_no", "unchanged")
    )


def _session_partition_expr(start_ms_col: str) -> str:
    """Return SQL for a session's start day, or `_LONG_SESSION_PARTITION` if the changed session exceeds a day."""
    return f"if(end_ms - start_ms > {DAY_MS}, {_LONG_SESSION_PARTITION}, {start_ms_col} DIV {DAY_MS}) AS filed_under"


class CustomerSessions(TableJob):
    """Maintain one row per session, merging two sessions when a line bridges the gap between them.

    A side table tracks the invoices in each slot so that distinct counts stay exact after a merge. Both tables
    are sorted by day, so each batch scans only the days around its lines, plus the few very long sessions.
    """

    name = "customer-sessions"

    def __init__(self, topic: Topic, output: PathLike, checkpoint: PathLike, **options):
        super().__init__(topic, checkpoint, **options)
        self.table = UpsertTable(
            self.spark,
            output,
            "customer_id string, session_start timestamp, session_end timestamp, line_count bigint, invoices bigint, "
            "filed_under bigint",
            keys=["customer_id", "session_start"],
            sort_by="filed_under",
        )
        self.visits = AggregateTable(
            self.spark,
            self.table.folder.sibling(".visits"),
            "day bigint, slot bigint, customer_id string, invoice_no string, line_count bigint",
            keys=["day", "slot", "customer_id", "invoice_no"],
            totals={"line_count": "sum"},
            sort_by="day",
        )
        self.side_tables = (self.visits,)

    def transform(self, messages_df: DataFrame) -> DataFrame:
        lines_df = decode_valid_lines(
            messages_df, ["invoice_no", "invoice_date", "customer_id"]
        )
        valid_df = lines_df.where(f"customer_id IS NOT NULL AND {IS_DATED}")
        return valid_df.selectExpr(
            "*", f"{INVOICE_DAY} AS day", f"invoice_date DIV {SESSION_GAP_MS} AS slot"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        visits_df, visit_metrics = checkpoint_with_metrics(
            batch_df.groupBy(*self.visits.keys).agg(
                expr("count(*) AS line_count"),
                expr("min(invoice_date) AS first_ms"),
                expr("max(invoice_date) AS last_ms"),
            ),
            days="collect_set(day)",
        )
        self.visits.add(visits_df, batch_id)
        spans_df = _compute_slot_spans(visits_df)
        if batch_id > 0:
            spans_df = spans_df.unionByName(
                self._stored_spans(visits_df, visit_metrics["days"])
            )
        changed_sessions_df, session_metrics = checkpoint_with_metrics(
            _merge_spans(spans_df),
            days=f"collect_set(array(start_ms DIV {DAY_MS}, end_ms DIV {DAY_MS}))",
        )
        superseded_keys_df = changed_sessions_df.selectExpr(
            "*", "explode(array_remove(absorbed, start_ms)) AS old_ms"
        ).selectExpr(
            "customer_id",
            "timestamp_millis(old_ms) AS session_start",
            _session_partition_expr("old_ms"),
        )
        self.table.upsert(
            self._counted(changed_sessions_df, session_metrics["days"]),
            batch_id,
            removed_keys=superseded_keys_df,
        )

    def _stored_spans(self, visits_df: DataFrame, days: Sequence[int]) -> DataFrame:
        """Return the time spans of stored sessions that this batch's customers may extend on the given days."""
        candidates_df = self.table.read(
            day_ranges_predicate(
                "filed_under",
                [
                    (_LONG_SESSION_PARTITION, _LONG_SESSION_PARTITION),
                    *((day - 2, day + 1) for day in days),
                ],
            )
        )
        stored_sessions_df = join_lookup(
            candidates_df,
            visits_df.select("customer_id").distinct(),
            ["customer_id"],
            "semi",
            costly=True,
        )
        span_exprs = (
            "unix_millis(session_start) AS first_ms",
            "unix_millis(session_end) AS last_ms",
        )
        return stored_sessions_df.selectExpr(
            "customer_id", *span_exprs, "true AS stored"
        )

    def _counted(
        self, changed_sessions_df: DataFrame, day_ranges: Sequence[Sequence[int]]
    ) -> DataFrame:
        """Build output rows for the changed sessions, counting lines and distinct invoices across their slots."""
        slots_df = changed_sessions_df.selectExpr(
            "customer_id",
            f"explode(sequence(start_ms DIV {SESSION_GAP_MS}, end_ms DIV {SESSION_GAP_MS})) AS slot",
            "timestamp_millis(start_ms) AS session_start",
            "timestamp_millis(end_ms) AS session_end",
            _session_partition_expr("start_ms"),
        )
        return (
            join_lookup(
                self.visits.parts().where(day_ranges_predicate("day", day_ranges)),
                slots_df,
                ["customer_id", "slot"],
            )
            .groupBy("customer_id", "session_start", "session_end", "filed_under")
            .agg(
                expr("sum(line_count) AS line_count"),
                expr("count(DISTINCT invoice_no) AS invoices"),
            )
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("filed_under")


def stream_customer_sessions(
    spark: SparkSession, data_dir: str, num_batches: int = 1
) -> DataFrame:
    """Sessionize each customer's orders on the topic, splitting on gaps longer than 30 minutes."""
    return run_on_snapshot(spark, data_dir, CustomerSessions, num_batches).read()
