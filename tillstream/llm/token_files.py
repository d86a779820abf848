"""Store a corpus as one sequence of token ids, in bit-packed files that give training jobs random access.

Documents are range-partitioned and sorted by id, and each task encodes and writes its own partition. A
manifest, written last, lists the files and their start offsets in the sequence.
"""

import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillstream.llm.arrays import to_binary_array, slice_by_weight
from tillstream.llm.corpus import load, get_tokenizer_path, sanitize_utf8
from tillstream.llm.encoding import TextEncoder
from tillstream.llm.packed_ids import PackedReader, PackedWriter, get_bit_width
from tillstream.llm.workers import broadcast_per_worker, set_default_batch_size
from tillstream.plans.ordered import with_running_totals
from tillstream.plans.scratch import checkpoint_frame, new_run_folder
from tillstream.storage import PathLike, SharedPath
from tillstream.tasks import resolve_uri, open_file, register_pickle_by_value

MANIFEST = "manifest"
MANIFEST_SCHEMA = "file_name string, n_documents bigint, n_ids bigint, start bigint"
IDS_PER_FILE = 2**27

# Per-task batch sizes: bytes of text to encode, and token ids to read.
ENCODE_BYTES = 256 * 1024
IDS_PER_READ = 1024 * 1024

EncodedBatch = tuple[pa.Array, np.ndarray, np.ndarray]


def _encode_batches(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder, end_id: int
) -> Iterator[EncodedBatch]:
    for batch in batches:
        for chunk in slice_by_weight(
            pc.binary_length(batch["text"]).to_numpy(), ENCODE_BYTES
        ):
            ids, lengths = encoder.encode(batch["text"][chunk])
            yield batch["doc_id"][chunk], np.insert(
                ids, np.cumsum(lengths), end_id
            ), lengths + 1


def _write_file(
    uri: str, parts: Iterator[EncodedBatch], bits: int, file_ids: int
) -> PackedWriter:
    """Write from `parts` until the file reaches `file_ids` ids. The write is atomic and idempotent on task retry."""
    file_system, path = resolve_uri(uri)
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        writer = PackedWriter(stream, bits)
        for part in parts:
            writer.append(*part)
            if writer.n_ids >= file_ids:
                break
        writer.finish()
    file_system.move(temp_path, path)
    return writer


class TokenFiles:
    """A folder of packed token ids on shared storage."""

    def __init__(self, spark: SparkSession, folder: PathLike):
        self.spark = spark
        self.folder = SharedPath(spark, folder)

    def write(
        self,
        documents: DataFrame,
        tokenizer_path: str,
        end_id: int,
        file_ids: int = IDS_PER_FILE,
    ) -> None:
        """Tokenize each full `text`, append `end_id`, and write in `doc_id` order. The folder must not exist yet.

        Null or empty text produces only `end_id`. Rows with the same `doc_id` are ordered by text hash, and
        null ids sort last. Empty input produces no token files. Other columns are ignored. The writer rolls
        over to a new file after reaching `file_ids` ids, but never splits a document across files.
        """
        if self.folder.exists():
            raise FileExistsError(str(self.folder))
        set_default_batch_size(self.spark)
        encoder = TextEncoder(tokenizer_path)
        bits = get_bit_width(max(encoder.vocabulary_size, end_id + 1))
        get_encoder = broadcast_per_worker(self.spark, encoder)
        folder = str(self.folder)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partition_id = TaskContext.get().partitionId()
            parts = _encode_batches(batches, get_encoder(), end_id)
            for file_index, first_part in enumerate(parts):
                name = f"tokens-{partition_id:07d}-{file_index:05d}.ids"
                file = _write_file(
                    f"{folder}/{name}", chain([first_part], parts), bits, file_ids
                )
                yield pa.record_batch(
                    {
                        "file_name": [name],
                        "n_documents": [file.n_documents],
                        "n_ids": [file.n_ids],
                    }
                )

        # The last two keys spread a skewed doc_id across partitions, even when its rows are exact duplicates.
        sort_keys = col("doc_id").asc_nulls_last(), "digest", "origin"
        df = documents.select(
            col("doc_id").cast("bigint"), sanitize_utf8("text").alias("text")
        ).fillna("", "text")
        df = df.selectExpr(
            "*", "xxhash64(text) AS digest", "spark_partition_id() AS origin"
        )
        sorted_df = (
            df.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .select("doc_id", "text")
        )
        self.folder.make_folder()
        files_df = checkpoint_frame(
            sorted_df.mapInArrow(
                write_partition, "file_name string, n_documents bigint, n_ids bigint"
            )
        )
        bucket_expr = "left(file_name, 11)"
        manifest_df = with_running_totals(
            files_df.withColumn("corpus", lit(0)),
            ["corpus"],
            bucket_expr,
            ["file_name"],
            start=("sum", "n_ids"),
        )
        manifest_df.drop("corpus").fillna(0, "start").write.parquet(
            str(self.folder / MANIFEST)
        )

    def manifest(self) -> DataFrame:
        """Read each file's name, document count, token count and `start` offset in the global sequence."""
        return self.spark.read.schema(MANIFEST_SCHEMA).parquet(
            (self.folder / MANIFEST).pattern
        )

    def documents(self) -> DataFrame:
        """Read each document's `doc_id`, `start`, `n_tokens` and `ids` (encoded as little-endian uint32)."""
        folder = str(self.folder)

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
                with open_file(f"{folder}/{entry['file_name']}") as file:
                    reader = PackedReader(file)
                    for chunk in slice_by_weight(np.diff(reader.bounds), IDS_PER_READ):
                        offsets = reader.bounds[chunk.start : chunk.stop + 1]
                        yield pa.record_batch(
                            {
                                "doc_id": reader.doc_ids[chunk],
                                "start": entry["start"] + offsets[:-1],
                                "n_tokens": np.diff(offsets),
                                "ids": to_binary_array(
                                    reader.read(offsets[0], offsets[-1]),
                                    offsets - offsets[0],
                                ),
                            }
                        )

        files_df = self.manifest().repartition(
            int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        )
        return files_df.mapInArrow(
            read_files, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        )

    def window(self, start: int, count: int) -> np.ndarray:
        """Return up to `count` ids from global offset `start`, reading only the blocks that contain them."""
        files_df = self.manifest().where(
            (col("start") < start + count) & (col("start") + col("n_ids") > start)
        )
        parts = [np.empty(0, np.uint32)]
        for entry in sorted(files_df.collect(), key=lambda entry: entry.start):
            with open_file(f"{self.folder}/{entry.file_name}") as file:
                file_offset = start - entry.start
                parts.append(
                    PackedReader(file).read(
                        max(file_offset, 0), min(file_offset + count, entry.n_ids)
                    )
                )
        return np.concatenate(parts)


def packed_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as packed token ids, and read back each one's offset, length and checksum."""
    token_files = TokenFiles(spark, new_run_folder(spark, "token-ids"))
    token_files.write(
        load(spark, data_dir), get_tokenizer_path("word_bpe_49k.json"), end_id=1
    )
    return token_files.documents().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


register_pickle_by_value(__name__)
