"""Benchmark decontamination: find exact and fuzzy matches of benchmark items in documents.

Each item-sized window of a document is looked up in LSH tables built from the items' CGK embeddings,
and each collision is verified by exact edit distance. The benchmark is broadcast in blocks of bounded
size, so documents are searched in their input partitions without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_sort,
    arrow_udf,
    col,
    collect_list,
    expr,
    posexplode,
    sha2,
    size,
    unhex,
)

from tillstream.llm.arrays import concat_ranges, slice_texts
from tillstream.llm.cgk import find_best_match, calibrate_hasher
from tillstream.llm.corpus import load, pack_columns, unpacked, sanitize_utf8
from tillstream.llm.words import TextBytes, compute_window_hashes
from tillstream.llm.workers import broadcast_per_worker, set_default_batch_size
from tillstream.plans.joins import SizedFrame, join_lookup, checkpoint_with_size
from tillstream.plans.scratch import checkpoint_frame, checkpoint_with_metrics
from tillstream.plans.sieves import join_with_bloom_filter
from tillstream.tasks import register_pickle_by_value

# Longer items are split into passages. Each passage is indexed by the widest window that fits within it.
PASSAGE_WORDS = 64
WINDOW_WIDTHS = (1, 3, 5, 8, 12, 18, 27, 40)

# Bytes of benchmark text per broadcast index, and number of windows embedded per batch.
BLOCK_BYTES = 2 * 1024 * 1024
WINDOW_BATCH_SIZE = 256

LEAK_TYPE = pa.struct(
    {"item_id": pa.int64(), "edits": pa.int32(), "end_word": pa.int64()}
)


@dataclass(frozen=True)
class MatchTolerance:
    """Thresholds for fuzzy matching.

    A passage has leaked if a document contains it with at most `edit_percent` percent of its words edited.
    `recall` is the target recall for matches with that many edits at random positions. Recall is higher with
    fewer edits, and exact matches are always found. Items with fewer than `least_words` words never match,
    since such short phrases could appear in any text.
    """

    edit_percent: int = 20
    recall: float = 0.99
    least_words: int = 5
    seed: int = 0


def hash_normalized_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words, ignoring case and punctuation, and the offsets delimiting each text."""
    text = TextBytes(pc.utf8_lower(texts))
    data = text.data
    is_word_byte = text.between("a", "z") | text.between("0", "9") | (data >= 0x80)
    # Treat U+0080 to U+00BF, U+2000 to U+2FFF and U+3000 to U+303F (spaces, quotes and symbols) as separators.
    wide_starts = np.flatnonzero((data >= 0xE2) & (data <= 0xE9))
    symbol_starts = wide_starts[
        (data[wide_starts] == 0xE2)
        | (data[wide_starts] == 0xE3) & (data[wide_starts + 1] == 0x80)
    ]
    is_word_byte[np.flatnonzero(data == 0xC2)[:, None] + np.arange(2)] = False
    is_word_byte[symbol_starts[:, None] + np.arange(3)] = False
    # Chinese and Japanese are written without spaces, so treat each of their characters as a word.
    words = text.runs(
        is_word_byte, breaks=np.concatenate([wide_starts, wide_starts + 3])
    )
    return text.hashes(words.starts, words.ends), words.bounds


class HashFilter:
    """Fast approximate membership filter for hashes, with no false negatives and about 1% false positives."""

    def __init__(self, hashes: np.ndarray):
        self.shift = 64 - min(len(hashes).bit_length() + 6, 24)
        self.flags = np.zeros(2 ** (64 - self.shift), bool)
        self.flags[hashes >> self.shift] = True

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        return self.flags[(hashes >> self.shift).view(np.int64)]


class Passage(NamedTuple):
    item_id: int | None
    words: np.ndarray
    edits: int


class Collision(NamedTuple):
    text_no: int
    passage: Passage
    start: int


class WindowTable:
    """LSH tables for the passages that share a window width."""

    def __init__(self, width: int, passages: list[Passage], tolerance: MatchTolerance):
        self.width, self.passages = width, passages
        worst_case = max(
            passages,
            key=lambda passage: (passage.edits / len(passage.words), passage.edits),
        )
        self.hasher = calibrate_hasher(
            width,
            len(worst_case.words),
            worst_case.edits,
            tolerance.recall,
            tolerance.seed,
        )
        windows = np.array([passage.words[:width] for passage in passages])
        batches = np.split(
            windows, range(WINDOW_BATCH_SIZE, len(windows), WINDOW_BATCH_SIZE)
        )
        keys = np.concatenate(
            [self.hasher.keys(batch) for batch in batches], axis=2
        ).ravel()
        order = np.argsort(keys)
        self.keys = keys[order]
        self.owners = (order % len(passages)).astype(np.int32)
        self.known_keys = HashFilter(keys)
        # An edit breaks at most two bigrams, so a match has at least `least_pairs` known bigrams within `span` words.
        self.least_pairs = min(
            len(passage.words) - 1 - 2 * passage.edits for passage in passages
        )
        self.span = max(len(passage.words) + passage.edits for passage in passages)

    def collisions(
        self, words: np.ndarray, offsets: np.ndarray, starts: np.ndarray
    ) -> Iterator[Collision]:
        """Yield a collision for each window at `starts` and each passage that shares an LSH key with it."""
        for batch_offset in range(0, len(starts), WINDOW_BATCH_SIZE):
            batch = starts[batch_offset : batch_offset + WINDOW_BATCH_SIZE]
            text_indices = np.searchsorted(offsets, batch, side="right") - 1
            positions = batch[:, None] + np.arange(self.width)
            windows = np.where(
                positions < offsets[text_indices + 1, None],
                words.take(positions, mode="clip"),
                0,
            )
            keys = self.hasher.keys(windows).ravel()
            candidates = np.flatnonzero(self.known_keys.passes(keys))
            low, high = (
                np.searchsorted(self.keys, keys[candidates], side)
                for side in ("left", "right")
            )
            pairs = self.owners[concat_ranges(low, high - low)] * len(
                batch
            ) + np.repeat(candidates % len(batch), high - low)
            for pair in np.unique(pairs).tolist():
                passage_idx, window_idx = divmod(pair, len(batch))
                yield Collision(
                    int(text_indices[window_idx]),
                    self.passages[passage_idx],
                    int(batch[window_idx]),
                )


class BenchmarkIndex:
    """Search index over one block of benchmark items."""

    def __init__(self, items: pa.Table, tolerance: MatchTolerance):
        words, offsets = hash_normalized_words(items["text"].combine_chunks())
        by_width: dict[int, list[Passage]] = {}
        for item_id, (start, end) in zip(
            items["item_id"].to_pylist(), pairwise(offsets.tolist())
        ):
            if end - start >= max(tolerance.least_words, 1):
                for chunk in np.array_split(
                    words[start:end], -((start - end) // PASSAGE_WORDS)
                ):
                    passage = Passage(
                        item_id, chunk, len(chunk) * tolerance.edit_percent // 100
                    )
                    by_width.setdefault(
                        max(width for width in WINDOW_WIDTHS if width <= len(chunk)), []
                    ).append(passage)
        self.tables = [
            WindowTable(width, passages, tolerance)
            for width, passages in by_width.items()
        ]
        self.known_pairs = HashFilter(compute_window_hashes(words, 2))

    def _collisions(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> Iterator[Collision]:
        """Yield LSH collisions, pruning windows that have too few known bigrams to match any passage."""
        is_known_bigram = self.known_pairs.passes(compute_window_hashes(words, 2))
        prefix_sums = np.cumsum(
            np.pad(is_known_bigram, (1, 2 * PASSAGE_WORDS)), dtype=np.int32
        )
        for table in self.tables:
            bigram_counts = (
                prefix_sums[table.span :][: len(words)] - prefix_sums[: len(words)]
            )
            yield from table.collisions(
                words, offsets, np.flatnonzero(bigram_counts >= table.least_pairs)
            )

    def search(self, texts: pa.Array) -> pa.ListArray:
        """Return the best verified match of each item in each text."""
        words, offsets = hash_normalized_words(texts)
        best_matches: list[dict] = [{} for _ in range(len(texts))]
        verified = set()
        for text_idx, passage, start in self._collisions(words, offsets):
            # Adjacent windows collide with the same passage, so verify each segment and its context only once.
            text_start = int(offsets[text_idx])
            segment_size = len(passage.words) + passage.edits
            segment_idx = (start - text_start) // segment_size
            if (text_idx, id(passage), segment_idx) in verified:
                continue
            verified.add((text_idx, id(passage), segment_idx))
            context_start = max(segment_idx - 1, 0) * segment_size
            passage_words = passage.words.tolist()
            context = words[text_start : offsets[text_idx + 1]][
                context_start : (segment_idx + 2) * segment_size
            ].tolist()
            if len(set(passage_words).difference(context)) <= passage.edits:
                edits, end = find_best_match(passage_words, context)
                if edits <= passage.edits:
                    match = edits, context_start + end
                    best_matches[text_idx][passage.item_id] = min(
                        match, best_matches[text_idx].get(passage.item_id, match)
                    )
        return pa.array(
            [
                [(item_id, *match) for item_id, match in items.items()]
                for items in best_matches
            ],
            pa.list_(LEAK_TYPE),
        )


def _find_block_leaks(spark: SparkSession, index: BenchmarkIndex, text: str) -> Column:
    set_default_batch_size(spark)
    get_index = broadcast_per_worker(spark, index)

    @arrow_udf("array<struct<item_id bigint, edits int, end_word bigint>>")
    def search(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [get_index().search(batch) for batch in slice_texts(texts)]
        )

    return search(sanitize_utf8(text))


def _build_block_indexes(
    benchmark: DataFrame, tolerance: MatchTolerance
) -> tuple[int, Iterator[BenchmarkIndex]]:
    """Hash-partition the benchmark into blocks and return the block count and a lazy iterator of their indexes."""
    items = benchmark.select(
        col("item_id").cast("bigint"), sanitize_utf8("text").alias("text")
    )
    items = items.where("text IS NOT NULL").distinct()
    items, metrics = checkpoint_with_metrics(
        items, size_bytes="coalesce(sum(octet_length(text)), 0)"
    )
    num_blocks = metrics["size_bytes"] // BLOCK_BYTES + 1
    block_dfs = (
        items.where(f"pmod(xxhash64(item_id, text), {num_blocks}) = {block}")
        for block in range(num_blocks)
    )
    return num_blocks, (
        BenchmarkIndex(block.toArrow(), tolerance) for block in block_dfs
    )


def _plan_search_passes(
    documents: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance
) -> tuple[DataFrame, Column, SizedFrame | None]:
    """Return the packed rows with a text `digest`, the last block's search column, and the `earlier` leaks by digest.

    Each earlier block gets its own pass so that a worker holds one index at a time. Only its matches are checkpointed.
    """
    spark, (num_blocks, indexes) = documents.sparkSession, _build_block_indexes(
        benchmark, tolerance
    )
    packed_df = pack_columns(documents, digest=unhex(sha2(sanitize_utf8("text"), 256)))
    match_dfs = []
    for index in islice(indexes, num_blocks - 1):
        match_dfs.append(
            checkpoint_frame(
                packed_df.select(
                    "digest", posexplode(_find_block_leaks(spark, index, "row.text"))
                ).distinct()
            )
        )
    last_block_leaks = _find_block_leaks(spark, next(indexes), "row.text")
    if not match_dfs:
        return packed_df, last_block_leaks, None
    by_digest = reduce(DataFrame.union, match_dfs).groupBy("digest")
    return (
        packed_df,
        last_block_leaks,
        checkpoint_with_size(by_digest.agg(collect_list("col").alias("earlier"))),
    )


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
) -> DataFrame:
    """Return `doc_id` and `leaks` for each row. Each leak has an `item_id` and its best match's `edits` and `end_word`.

    Case, punctuation and whitespace don't count as edits. Long texts are searched in full. Null or empty texts
    and items never match, and an empty benchmark yields no leaks. Duplicate rows get the same result, and
    ids, including nulls, are passed through. Empty input gives empty output, and other columns are ignored.
    """
    packed_df, last_block_leaks, earlier_leaks = _plan_search_passes(
        documents.select("doc_id", "text"), benchmark, tolerance
    )
    leaks_df = packed_df.select("row.doc_id", "digest", last_block_leaks.alias("leaks"))
    if earlier_leaks:
        leaks_df = join_lookup(leaks_df, earlier_leaks, ["digest"], "left", costly=True)
        leaks_df = leaks_df.withColumn(
            "leaks", expr("concat(leaks, coalesce(earlier, array()))")
        )
    return leaks_df.select("doc_id", array_sort("leaks").alias("leaks"))


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
) -> DataFrame:
    """Return the rows for which `find_leaks` reports no leaks, with all columns unchanged."""
    packed_df, last_block_leaks, earlier_leaks = _plan_search_passes(
        documents, benchmark, tolerance
    )
    if earlier_leaks:
        packed_df = join_with_bloom_filter(
            packed_df,
            earlier_leaks.bounding(earlier_leaks.frame.select("digest")),
            ["digest"],
            "anti",
        )
    return unpacked(packed_df.where(size(last_block_leaks) == 0))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, matching benchmark items and minimum edit distance."""
    return find_leaks(
        load(spark, data_dir), load(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(leaks)) AS n_items",
        "array_join(leaks.item_id, ',') AS items",
        "array_min(leaks.edits) AS least_edits",
    )


register_pickle_by_value(__name__)
