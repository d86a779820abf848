"""Deterministic shuffling and sharding in pure Spark SQL, using a Feistel permutation of global row numbers.

Rows are numbered by content, so the result is independent of file layout, partitioning and cluster size.
The permutation maps each row number to a position, from which the shard and slot are derived. Changing the
seed changes the permutation but not the row numbers.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    broadcast,
    call_function,
    col,
    first,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    to_json,
    transform,
    when,
    xxhash64,
)

from tillstream.llm.corpus import load, pack_columns, unpacked
from tillstream.plans.scratch import checkpoint_with_metrics
from tillstream.storage import PathLike

FEISTEL_ROUNDS = 8

# Rows are sorted within hash buckets. The bucket count is capped because one row per bucket is broadcast.
BUCKETS_PER_TASK = 16
MAX_BUCKET_BITS = 20

# Only duplicate rows can skew a bucket. They are counted instead of sorted, then re-expanded in chunks of this size.
RUN_ROWS = 50_000


def permute_index(index: Column, count: int, seed: int) -> Column:
    """Map `index` through a seeded permutation of [0, `count`).

    The Feistel network permutes the smallest near-square grid that covers the range. Out-of-range results
    are handled by cycle walking, which takes at most as many steps as the grid has unused cells.
    """
    height = math.isqrt(max(count, 1) - 1) + 1
    width = -(-max(count, 1) // height)

    def apply_round(cell: Column, round_no: Column) -> Column:
        left = call_function("div", cell, lit(width))
        right = cell % width
        return (
            right * height
            + (left + pmod(xxhash64(lit(seed), round_no, right), lit(height))) % height
        )

    def apply_feistel(cell: Column) -> Column:
        return aggregate(sequence(lit(1), lit(FEISTEL_ROUNDS)), cell, apply_round)

    def cycle_walk(cell: Column) -> Column:
        steps = array_repeat(
            lit(True), when(cell < count, 0).otherwise(height * width - count)
        )
        return aggregate(
            steps,
            cell,
            lambda acc, _: when(acc < count, acc).otherwise(apply_feistel(acc)),
        )

    return transform(array(apply_feistel(index.cast("bigint"))), cycle_walk)[0]


def _get_content_key(df: DataFrame) -> Column:
    """Return a key for hashing, grouping and sorting `row`. Prefer `row` itself, to avoid shuffling a copy."""
    row_type = df.schema["row"].dataType.simpleString()
    return to_json("row") if "map<" in row_type or "variant" in row_type else col("row")


def _number_skewed_rows(
    df: DataFrame, bucket_window: Window, chunk_size: int
) -> DataFrame:
    """Number the rows of skewed buckets in sort order, without shuffling all duplicates to one partition."""
    counts_df = df.groupBy(
        "bucket", "before", "digest", _get_content_key(df).alias("content")
    ).agg(first("row").alias("row"), F.count("*").alias("repeats"))
    ends_df = counts_df.select(
        "row",
        "repeats",
        (col("before") + F.sum("repeats").over(bucket_window)).alias("end"),
    )
    chunks_df = ends_df.selectExpr(
        "row",
        "end",
        f"explode(sequence(end - repeats, end - 1, {chunk_size})) AS first",
    )
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row_no_expr = (
        f"explode(sequence(first, least(first + {chunk_size}, end) - 1)) AS row_no"
    )
    return chunks_df.repartition(n_partitions, "first").selectExpr("row", row_no_expr)


def _numbered(df: DataFrame, chunk_size: int) -> tuple[DataFrame, int]:
    """Assign each packed `row` a contiguous, zero-based `row_no`. Return the result and the row count."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_bits = min((n_partitions * BUCKETS_PER_TASK).bit_length(), MAX_BUCKET_BITS)
    df = df.withColumn("digest", xxhash64(_get_content_key(df)))
    df = df.withColumn("bucket", shiftright("digest", 64 - bucket_bits))
    stats_df = (
        df.groupBy("bucket")
        .agg(F.count("*").alias("held"))
        .selectExpr(
            "*",
            "sum(held) OVER (ORDER BY bucket) - held AS before",
            f"held > {chunk_size} + {BUCKETS_PER_TASK} * sum(held) OVER () / {2**bucket_bits} AS crowded",
        )
    )
    stats_df, metrics = checkpoint_with_metrics(
        stats_df, rows="coalesce(sum(held), 0)", crowded="count_if(crowded)"
    )
    joined_df = df.join(broadcast(stats_df), "bucket")
    bucket_window = Window.partitionBy("bucket").orderBy("digest", _get_content_key(df))
    row_no = col("before") + row_number().over(bucket_window) - 1
    numbered_df = joined_df.where("NOT crowded").select("row", row_no.alias("row_no"))
    if metrics["crowded"]:
        numbered_df = numbered_df.union(
            _number_skewed_rows(joined_df.where("crowded"), bucket_window, chunk_size)
        )
    return numbered_df, metrics["rows"]


def assign_shards(
    df: DataFrame, shards: int = 16, seed: int = 0, chunk_size: int = RUN_ROWS
) -> DataFrame:
    """Assign each row a `shard` and a contiguous, zero-based `slot` in it. Shard sizes differ by at most one row.

    Nulls and texts of any length are supported, and each duplicate row gets its own slot. Empty input gives
    empty output. Existing `shard` and `slot` columns are overwritten. The input is read twice and shuffled once.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    numbered_df, n_rows = _numbered(pack_columns(df), chunk_size)
    permuted_df = numbered_df.select(
        "row", permute_index(col("row_no"), n_rows, seed).alias("position")
    )
    sharded_df = permuted_df.selectExpr(
        "row", f"int(position % {shards}) AS shard", f"position DIV {shards} AS slot"
    )
    return unpacked(sharded_df, "shard", "slot")


def write_shards(sharded_df: DataFrame, output_dir: PathLike) -> None:
    """Write a new Parquet dataset partitioned by `shard`. Reading a shard's files in name order gives slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(str(output_dir))


def feistel_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by row count, and return each one's shard, slot, size and checksum."""
    return assign_shards(load(spark, data_dir), shards=16).selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 1L AS size",
        "crc32(binary(coalesce(text, ''))) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )
