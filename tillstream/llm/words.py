"""Vectorized tokenization of text batches into UTF-8 byte spans and 64-bit hashes."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstream.llm.arrays import counts_to_offsets, concat_ranges, splitmix64
from tillstream.tasks import register_pickle_by_value

_BYTE_PREFIX_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_WINDOW_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


class Spans(NamedTuple):
    """Byte ranges ordered by text. The spans of text i are at indices `bounds[i]:bounds[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class TextBytes:
    """A contiguous byte buffer of non-null texts, each terminated by a newline."""

    def __init__(self, texts: pa.Array):
        terminated = pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
        self.offsets = counts_to_offsets(pc.binary_length(terminated).to_numpy())
        size = self.offsets[-1]
        padded = np.zeros(size + 8, np.uint8)
        padded[:size] = np.frombuffer(terminated.buffers()[2] or b"", np.uint8, size)
        self.data = padded[:size]
        self._eight_from = np.ndarray(size + 1, "<u8", padded, strides=(1,))

    def runs(self, mask: np.ndarray, breaks: np.ndarray | None = None) -> Spans:
        """Return the maximal runs of bytes selected by `mask`, split before each byte index in `breaks`."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        if breaks is not None:
            continues_run[breaks] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        last_indices = np.flatnonzero(mask & ~continues_run[1:])
        return Spans(starts, last_indices + 1, np.searchsorted(starts, self.offsets))

    def words(self, breaks: np.ndarray | None = None) -> Spans:
        """Return the word spans delimited by ASCII whitespace."""
        return self.runs((self.data != 0x20) & ~self.between("\t", "\r"), breaks)

    def distinct(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[list[str], np.ndarray]:
        """Dictionary-encode byte ranges, returning the distinct strings and each range's index into them."""
        offsets = np.zeros(2 * len(starts) + 1, np.int32)
        offsets[1::2], offsets[2::2] = starts, ends
        with_gaps = pa.StringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(self.data)
        )
        encoded = with_gaps.take(
            np.arange(1, len(with_gaps), 2, np.int32)
        ).dictionary_encode()
        return (
            encoded.dictionary.to_numpy(zero_copy_only=False).tolist(),
            encoded.indices.to_numpy(),
        )

    def between(self, first: str, last: str) -> np.ndarray:
        """Return a mask of the bytes within an inclusive ASCII range."""
        return self.data - np.uint8(ord(first)) <= ord(last) - ord(first)

    def among(self, characters: str) -> np.ndarray:
        """Return a mask of the bytes that match any of a small set of ASCII characters."""
        return np.logical_or.reduce([self.data == code for code in characters.encode()])

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by `mask` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash the full contents of each byte range in 8-byte chunks."""
        lengths = ends - starts
        hashes = splitmix64(self._read(starts, lengths))
        long_idx = np.flatnonzero(lengths > 8)
        if len(long_idx):
            extra_chunks = (lengths[long_idx] - 1) // 8
            offsets = 8 * concat_ranges(np.ones_like(extra_chunks), extra_chunks)
            chunks = self._read(
                np.repeat(starts[long_idx], extra_chunks) + offsets,
                np.repeat(lengths[long_idx], extra_chunks) - offsets,
            )
            hashes[long_idx] += np.add.reduceat(
                splitmix64(chunks ^ splitmix64(offsets)),
                counts_to_offsets(extra_chunks)[:-1],
            )
        return splitmix64(hashes + lengths.astype(np.uint64))

    def heads(self, spans: Spans, num_chunks: int) -> list[np.ndarray]:
        """Return each span's prefix as `num_chunks` zero-padded 64-bit integers."""
        starts = (
            np.minimum(spans.starts + 8 * i, spans.ends) for i in range(num_chunks)
        )
        return [self._read(start, spans.ends - start) for start in starts]

    def _read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self._eight_from[starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]


def compute_window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` consecutive hashes, ignoring text boundaries."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:num_windows].copy()
    for shift in range(1, width):
        combined *= _WINDOW_HASH_MULTIPLIER
        combined += hashes[shift : shift + num_windows]
    return splitmix64(combined)


def get_window_starts(bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first word index of each window contained in a single text, and the window count per text."""
    counts = np.maximum(np.diff(bounds) - width + 1, 0)
    return concat_ranges(bounds[:-1], counts), counts


register_pickle_by_value(__name__)
