"""Convert texts to sets of word shingles, ordered so that each set's rarest shingles come first."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillstream.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    sum_by_group,
    concat_ranges,
    slice_texts,
)
from tillstream.llm.words import TextBytes, compute_window_hashes, get_window_starts
from tillstream.tasks import register_pickle_by_value

# Corpus-wide shingle frequencies are estimated with a sketch of this many counters, aggregated by stripe.
SKETCH_CELLS = 2**22
SKETCH_STRIPES = 256

_HASH_BITS = 56


@dataclass(frozen=True)
class SimilarityConfig:
    """The shingle size (`words`) and the minimum Jaccard similarity (`percent`) for two texts to match."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word at least, and the threshold must lie above 0 and up to 100"
            )


def compute_shingle_hashes(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes, including duplicates, and per-text offsets. ASCII letters are lowercased first."""
    text = TextBytes(pc.ascii_lower(texts))
    words = text.words()
    word_counts = np.diff(words.bounds)
    # Pad non-empty texts with fewer than `width` words so that they produce one shingle.
    offsets = counts_to_offsets(
        np.where(word_counts > 0, np.maximum(word_counts, width), 0)
    )
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], word_counts)] = text.hashes(
        words.starts, words.ends
    )
    starts, shingle_counts = get_window_starts(offsets, width)
    return compute_window_hashes(padded, width)[starts], counts_to_offsets(
        shingle_counts
    )


def _get_sketch_indices(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (SKETCH_CELLS - 1)


def _stripes_to_batch(stripes: np.ndarray) -> pa.RecordBatch:
    nonempty_ids = np.flatnonzero(stripes.any(axis=1))
    counts = to_binary_array(
        stripes[nonempty_ids].ravel(),
        np.arange(len(nonempty_ids) + 1) * stripes.shape[1],
    )
    return pa.record_batch({"stripe": nonempty_ids, "counts": counts})


def _sum_stripe_counts(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    """Sum the partial counts by stripe, saturating at the uint32 maximum."""
    stripes = np.zeros((SKETCH_STRIPES, SKETCH_CELLS // SKETCH_STRIPES), np.uint32)
    for batch in batches:
        for stripe, counts in zip(batch["stripe"].to_pylist(), batch["counts"]):
            stripes[stripe] += np.minimum(
                np.frombuffer(counts.as_buffer(), np.uint32), ~stripes[stripe]
            )
    return stripes


@dataclass(frozen=True)
class ShingleOrder:
    """A global shingle ordering: by quantized frequency (level) in a sketch of the corpus, then by hash.

    Each shingle is encoded as a token with its level in the high bits and its hash in the low bits, so tokens
    sort numerically. The ordering does not affect results; this one keeps boilerplate out of set prefixes.
    """

    width: int
    levels: np.ndarray

    @classmethod
    def of(cls, documents: DataFrame, width: int) -> "ShingleOrder":
        """Build the ordering from all shingles in `text`. Only a fixed-size sketch is collected to the driver."""

        def count_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(SKETCH_CELLS, np.uint32)
            for batch in batches:
                for texts in slice_texts(batch["text"]):
                    np.add.at(
                        counts,
                        _get_sketch_indices(compute_shingle_hashes(texts, width)[0]),
                        np.uint32(1),
                    )
            yield _stripes_to_batch(counts.reshape(SKETCH_STRIPES, -1))

        schema = "stripe bigint, counts binary"
        counts_df = (
            documents.select("text")
            .mapInArrow(count_shingles, schema)
            .repartition("stripe")
        )
        totals_df = counts_df.mapInArrow(
            lambda batches: iter([_stripes_to_batch(_sum_stripe_counts(batches))]),
            schema,
        )
        counts = (
            _sum_stripe_counts(totals_df.toArrow().to_batches())
            .ravel()
            .astype(np.float32)
        )
        median_count = np.median(counts)
        # Quantize finely within the noise around the median count, and logarithmically above it.
        levels = 64 + 8 * np.arcsinh(
            (counts - median_count) / np.sqrt(median_count + 1)
        )
        return cls(width, levels.clip(0, 255).astype(np.uint8))

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's deduplicated tokens in ascending order, and per-text offsets."""
        hashes, offsets = compute_shingle_hashes(texts, self.width)
        tokens = self.levels[_get_sketch_indices(hashes)].astype(
            np.uint64
        ) << _HASH_BITS | hashes & (2**_HASH_BITS - 1)
        for start, end in pairwise(offsets.tolist()):
            tokens[start:end].sort()
        is_first = np.ones(len(tokens) + 1, bool)
        is_first[1:-1] = tokens[1:] != tokens[:-1]
        is_first[offsets] = True
        return tokens[is_first[:-1]], counts_to_offsets(sum_by_group(is_first, offsets))


register_pickle_by_value(__name__)
