"""Read a Parquet topic by offset range, like a message broker.

Spark's file source reads only whole files, in modification time order. A planner therefore streams just the
partitions and offsets in new files, and writes a small manifest for each future commit, listing its offset
ranges and source files. The main job then streams the manifests one at a time. No messages are copied.
"""

import json
import time
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct, to_json
from pyspark.sql.streaming import DataStreamWriter

from tillstream.operators.positions import offset_range_filter_sql
from tillstream.schema import MESSAGE_SCHEMA, POSITION
from tillstream.sinks.tables import CommittedTable
from tillstream.sources.topics import ParquetTopic
from tillstream.storage import SharedPath
from tillstream.streaming.base import StreamJob

# Offsets are grouped into blocks of 1/BLOCKS_PER_CHUNK of a chunk, so a chunk may be about a block under its cap.
BLOCKS_PER_CHUNK = 16


def plan_chunks(positions_df: DataFrame, max_messages: int) -> DataFrame:
    """Return each chunk's ID (`portion`) and JSON manifest (`ticket`) from positions, `file` and `written_at`.

    Older files come first where each partition's offset order allows. Window functions process one row per block.
    """
    block_size = max(max_messages // BLOCKS_PER_CHUNK, 1)
    blocks_df = positions_df.groupBy(
        "partition_no", expr(f"offset_no - pmod(offset_no, {block_size}) AS block")
    ).agg(
        expr("count(*) AS messages"),
        expr("min(offset_no) AS first_offset"),
        expr("max(offset_no) AS last_offset"),
        expr("collect_set(file) AS files"),
        expr("max(written_at) AS written_at"),
    )
    scheduled_df = blocks_df.selectExpr(
        "*", "max(written_at) OVER (PARTITION BY partition_no ORDER BY block) AS due"
    )
    cumulative_df = scheduled_df.selectExpr(
        "*",
        "sum(messages) OVER (ORDER BY due, partition_no, block) - messages AS before",
    )
    files_expr = expr("array_distinct(flatten(collect_set(files))) AS files")
    offset_ranges = cumulative_df.groupBy(
        expr(f"before DIV {max_messages - block_size + 1} AS portion"), "partition_no"
    )
    offset_ranges = offset_ranges.agg(
        files_expr, expr("array(min(first_offset), max(last_offset)) AS ends")
    )
    offsets_expr = expr(
        "map_from_entries(collect_list(struct(partition_no, ends))) AS offsets"
    )
    return offset_ranges.groupBy("portion").agg(
        to_json(struct(files_expr, offsets_expr)).alias("ticket")
    )


class ChunkPlanner(StreamJob):
    """Writes chunk manifests and a checkpoint under `base_dir`. A new cap applies only to unplanned files."""

    def __init__(
        self,
        topic: ParquetTopic,
        base_dir: SharedPath,
        max_messages: int,
        filter_sql: str,
        name: str,
    ):
        super().__init__(topic.spark, base_dir / "checkpoint", name)
        self.topic = topic
        self.max_messages = max_messages
        self.wanted = filter_sql
        self.plans = CommittedTable(self.spark, base_dir / "tickets")

    def stream(self) -> DataFrame:
        # All pending files are planned together, since any of them may hold a partition's next offset.
        file_metadata_exprs = (
            "_metadata.file_path AS file",
            "_metadata.file_modification_time AS written_at",
        )
        return (
            self.topic.file_stream()
            .where(self.wanted)
            .selectExpr(*POSITION, *file_metadata_exprs)
        )

    def deliver(self, writer: DataStreamWriter) -> DataStreamWriter:
        self.claim(self.plans)
        return writer.foreachBatch(self._write_tickets)

    def _write_tickets(self, positions_df: DataFrame, batch_id: int) -> None:
        if batch_id <= self.plans.last_number():
            return
        with self.plans.commit(batch_id) as txn:
            mtime_ms = max(time.time_ns() // 1_000_000, txn.receipt.get("stamp", 0))
            for chunk_id, manifest_json in sorted(
                plan_chunks(positions_df, self.max_messages).collect()
            ):
                # Strictly increasing modification times ensure that manifests are read in order.
                manifest_file, mtime_ms = (
                    txn.folder / f"{chunk_id:010d}.json",
                    mtime_ms + 1,
                )
                manifest_file.write_json(json.loads(manifest_json))
                manifest_file.set_time(mtime_ms)
            txn.receipt["stamp"] = mtime_ms

    def tickets(self) -> DataFrame:
        """Return a stream of chunk manifests, one per batch."""
        self.plans.folder.make_folder()
        reader = self.spark.readStream.options(
            recursiveFileLookup=True, maxFilesPerTrigger=1
        )
        return reader.text(self.plans.folder.pattern)

    def messages_of(self, manifests_df: DataFrame) -> DataFrame:
        """Read the messages referenced by a batch of manifests."""
        reader = manifests_df.sparkSession.read.schema(MESSAGE_SCHEMA)
        messages_df = reader.parquet().where("false")
        for manifest in (json.loads(text) for (text,) in manifests_df.collect()):
            paths = (
                SharedPath(self.spark, unquote(file_uri)).pattern
                for file_uri in manifest["files"]
            )
            messages_df = messages_df.union(
                reader.parquet(*paths).where(
                    offset_range_filter_sql(manifest["offsets"])
                )
            )
        return messages_df
