"""Ingest a large backlog in bounded commits, recording each commit's offset ranges in a ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillstream.plans.ordered import OFFSET_BLOCK_SQL, with_running_totals
from tillstream.plans.scratch import cached, checkpoint_frame, new_run_folder
from tillstream.schema import POSITION
from tillstream.sinks.tables import AppendTable
from tillstream.sources.dataset import load_topic
from tillstream.sources.topics import Topic
from tillstream.storage import PathLike
from tillstream.streaming.ingest import Ingest
from tillstream.streaming.supervision import Supervisor

_LEDGER_SCHEMA = "partition_no bigint, commit_no bigint, first_offset bigint, last_offset bigint, messages bigint"


class BacklogIngest(Ingest):
    """Ingests each partition in offset order. `ledger` records the offset ranges per commit, numbered from 1."""

    name = "backlog-ingest"
    needs_offset_order = True

    def __init__(self, topic: Topic, output: PathLike, checkpoint: PathLike, **options):
        super().__init__(topic, output, checkpoint, keep_positions=True, **options)
        self.ledger = AppendTable(
            self.spark, self.table.folder.sibling(".ledger"), _LEDGER_SCHEMA
        )
        self.side_tables = (self.ledger,)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            offset_ranges_df = batch_df.groupBy("partition_no").agg(
                expr(f"{batch_id + 1}L AS commit_no"),
                expr("min(offset_no) AS first_offset"),
                expr("max(offset_no) AS last_offset"),
                expr("count(*) AS messages"),
            )
            self.ledger.append(offset_ranges_df.coalesce(1), batch_id)
            super().write_batch(batch_df, batch_id)

    def trace(self) -> DataFrame:
        """Return each message's `commit_no` (null if not yet ingested) and output row count, `rows_landed`."""
        committed_df = self.ledger.read().where(
            f"commit_no <= {self.table.last_number() + 1}"
        )
        range_starts_df = committed_df.selectExpr(
            "partition_no", "first_offset AS offset_no", "commit_no", "last_offset"
        )
        combined_df = (
            self.topic.read()
            .selectExpr(*POSITION, "true AS retained")
            .unionByName(
                self.table.read().selectExpr(*POSITION, "true AS landed"),
                allowMissingColumns=True,
            )
            .unionByName(range_starts_df, allowMissingColumns=True)
        )
        agg_exprs = (
            "max(retained) AS retained",
            "count(landed) AS rows_landed",
            "max(commit_no) AS begun",
        )
        positions_df = checkpoint_frame(
            combined_df.groupBy(*POSITION).agg(
                *map(expr, agg_exprs), expr("max(last_offset) AS reaches")
            )
        )
        running_aggs = {"commit_no": ("max", "begun"), "read_up_to": ("max", "reaches")}
        traced_df = with_running_totals(
            positions_df,
            ["partition_no"],
            OFFSET_BLOCK_SQL,
            ["offset_no"],
            inclusive=True,
            **running_aggs,
        )
        commit_no_sql = "if(offset_no <= read_up_to, commit_no, NULL) AS commit_no"
        return traced_df.where("retained").selectExpr(
            *POSITION, commit_no_sql, "rows_landed"
        )


def ingest_backlog_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic, at most a quarter per batch, and return the commit that ingested each message."""
    run_dir = new_run_folder(spark, "backlog")
    topic = load_topic(spark, data_dir)
    max_messages = topic.share_per_batch(0.25)
    job = BacklogIngest(
        topic,
        run_dir / "lines",
        run_dir / "checkpoint",
        name=run_dir.name,
        max_messages=max_messages,
    )
    Supervisor(interval=None).run(job)
    return job.trace()
