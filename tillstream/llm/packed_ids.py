"""File format for bit-packed token ids, using the minimum bit width for the vocabulary.

All numbers are little-endian. A file contains these sections, in order:

    blocks      up to IDS_PER_BLOCK ids each, packed LSB-first and padded to a byte boundary
    offsets     int64: the start offset of each block, then the end offset of the last one
    checksums   int64: the CRC-32 of each block
    doc_ids     int64 per document; documents with a null id come last and are stored as 0
    bounds      int64: the token offset of each document, then the total token count
    footer      bits per id, ids per block, block count, document count, non-null doc id count, magic bytes
"""

import struct
import zlib
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from tillstream.llm.arrays import counts_to_offsets
from tillstream.tasks import register_pickle_by_value

IDS_PER_BLOCK = 65_536
MAGIC = b"TILLIDS1"
_FOOTER_FORMAT = "<5q8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)


def get_bit_width(vocabulary_size: int) -> int:
    return max(vocabulary_size - 1, 1).bit_length()


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Bit-pack ids of up to 32 bits. 64 ids fill exactly `bits` words, so each of the 64 lanes has a fixed shift."""
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"id {ids.max()} needs more than {bits} bits")
    lanes = np.pad(ids.astype("<u8"), (0, -len(ids) % 64)).reshape(-1, 64).T
    words = np.zeros((bits, lanes.shape[1]), "<u8")
    for lane_index, lane in enumerate(lanes):
        word_index, shift = divmod(lane_index * bits, 64)
        words[word_index] |= lane << shift
        if shift + bits > 64:
            words[word_index + 1] |= lane >> (64 - shift)
    return words.T.tobytes()[: -(-len(ids) * bits // 8)]


def unpack_ids(data: bytes, bits: int, start: int, end: int) -> np.ndarray:
    """Unpack the ids at positions `[start, end)`."""
    unaligned_words = np.ndarray(len(data) + 1, "<i8", data + bytes(8), strides=(1,))
    bit_offsets = np.arange(start * bits, end * bits, bits)
    return (
        (unaligned_words[bit_offsets >> 3] >> (bit_offsets & 7)) & ((1 << bits) - 1)
    ).astype("<u4")


class PackedWriter:
    """Appends documents to a stream, buffering one block and the index in memory."""

    def __init__(self, stream: BinaryIO, bits: int, block_ids: int = IDS_PER_BLOCK):
        self.stream = stream
        self.bits = bits
        self.block_ids = block_ids
        self.n_ids = self.n_documents = self._with_id = 0
        self._pending = np.empty(0, np.uint32)
        self._block_sizes = []
        self._checksums = []
        self._doc_ids = []
        self._lengths = []

    def append(self, doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> None:
        self._doc_ids.append(doc_ids.fill_null(0).to_numpy().copy())
        self._lengths.append(lengths)
        self.n_ids += len(ids)
        self.n_documents += len(doc_ids)
        self._with_id += len(doc_ids) - doc_ids.null_count
        self._pending = np.concatenate([self._pending, ids])
        while len(self._pending) >= self.block_ids:
            self._write_block()

    def _write_block(self) -> None:
        block, self._pending = (
            pack_ids(self._pending[: self.block_ids], self.bits),
            self._pending[self.block_ids :],
        )
        self.stream.write(block)
        self._block_sizes.append(len(block))
        self._checksums.append(zlib.crc32(block))

    def finish(self) -> None:
        if len(self._pending):
            self._write_block()
        doc_offsets = counts_to_offsets(
            np.concatenate([np.empty(0, np.int64), *self._lengths])
        )
        for values in (
            counts_to_offsets(self._block_sizes),
            self._checksums,
            *self._doc_ids,
            doc_offsets,
        ):
            self.stream.write(np.asarray(values, "<i8").tobytes())
        counts = len(self._checksums), self.n_documents, self._with_id
        self.stream.write(
            struct.pack(_FOOTER_FORMAT, self.bits, self.block_ids, *counts, MAGIC)
        )


class PackedReader:
    """Random-access reader for a finished file. Reads only the index and the requested blocks."""

    def __init__(self, file: pa.NativeFile):
        self.file = file
        index_end = file.size() - _FOOTER_BYTES
        if index_end < 0 or not (
            footer := file.read_at(_FOOTER_BYTES, index_end)
        ).endswith(MAGIC):
            raise ValueError("not a finished file of packed ids")
        self.bits, self.block_ids, n_blocks, n_documents, n_with_id, _ = struct.unpack(
            _FOOTER_FORMAT, footer
        )
        section_ends = np.cumsum([n_blocks + 1, n_blocks, n_documents, n_documents + 1])
        index = np.frombuffer(
            file.read_at(8 * section_ends[-1], index_end - 8 * section_ends[-1]), "<i8"
        )
        self.offsets, self.checksums, doc_ids, self.bounds = np.split(
            index, section_ends[:-1]
        )
        self.doc_ids = pa.array(doc_ids, mask=np.arange(n_documents) >= n_with_id)

    def read(self, start: int, end: int) -> np.ndarray:
        """Read the ids at positions `[start, end)`."""
        if not 0 <= start <= end <= self.bounds[-1]:
            raise IndexError(f"the file has no ids from {start} to {end}")
        chunks = [np.empty(0, "<u4")]
        for block in range(start // self.block_ids, -(-end // self.block_ids)):
            data = self.file.read_at(
                self.offsets[block + 1] - self.offsets[block], self.offsets[block]
            )
            if zlib.crc32(data) != self.checksums[block]:
                raise ValueError(f"block {block} is damaged")
            block_start = block * self.block_ids
            chunks.append(
                unpack_ids(
                    data,
                    self.bits,
                    max(start - block_start, 0),
                    min(end - block_start, self.block_ids),
                )
            )
        return np.concatenate(chunks)


register_pickle_by_value(__name__)
