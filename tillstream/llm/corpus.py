"""Corpus table schemas and loading, plus helpers for passing a caller's columns through operators."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    make_valid_utf8,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tillstream.plans.scratch import checkpoint_frame
from tillstream.storage import SharedPath

TABLE_COLUMNS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "labels": {"doc_id": "bigint", "quality": "int"},
    "benchmark": {"item_id": "bigint", "text": "string"},
}


def load(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    """Read only the declared columns of a corpus table, cast to their declared types."""
    raw_df = spark.read.parquet(
        SharedPath(spark, f"{data_dir}/{table}.parquet").pattern
    )
    return raw_df.select(
        *(col(name).cast(data_type) for name, data_type in TABLE_COLUMNS[table].items())
    )


def get_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def sanitize_utf8(column: str) -> Column:
    """Replace invalid UTF-8, which Spark accepts but Python cannot decode, with U+FFFD."""
    return make_valid_utf8(col(column).cast("string"))


def sample_by_hash(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` distinct rows by hash, so the result is deterministic and few extra rows are shuffled."""
    hashed_df = df.withColumn("draw", shiftrightunsigned(xxhash64(*df.columns), 1))
    candidates_df = hashed_df.where(
        col("draw") / 2.0**63 <= 4 * max_rows / max(df.count(), 1)
    ).distinct()
    return checkpoint_frame(candidates_df.orderBy("draw").limit(max_rows)).drop("draw")


def pack_columns(df: DataFrame, **working_columns: Column) -> DataFrame:
    """Pack all input columns into a `row` struct to avoid name collisions with the added working columns."""
    return df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in working_columns.items()),
    )


def unpacked(df: DataFrame, *result_columns: str) -> DataFrame:
    """Undo `pack_columns` and append the result columns, which replace original columns of the same name."""
    original_columns = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_columns
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in original_columns), *result_columns
    )
