"""Vectorized codec for raw Avro records with nullable fields, processing an Arrow batch one field at a time.

Spark's Avro module is an optional dependency, and it can neither report why a record is malformed nor
distinguish a malformed record from one whose fields are all null.
"""

from collections.abc import Collection, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstream.tasks import register_pickle_by_value

ERROR_REASONS = (
    None,
    "null_value",
    "ends_early",
    "bad_branch",
    "negative_length",
    "too_wide",
)
_SOUND, _NULL_VALUE, _ENDS_EARLY, _BAD_BRANCH, _NEGATIVE_LENGTH, _TOO_WIDE = range(
    len(ERROR_REASONS)
)


class _BatchReader:
    """Tracks a read cursor for each payload in a batch. `rows` arguments select which cursors advance."""

    def __init__(self, payloads: pa.Array):
        payloads = payloads.cast(pa.large_binary())
        self.size = len(payloads)
        _, offsets, self.buffer = payloads.buffers()
        bounds = np.frombuffer(offsets, np.int64, self.size + 1, 8 * payloads.offset)
        self.bytes = np.frombuffer(self.buffer, np.uint8)
        self.at, self.end = bounds[:-1].copy(), bounds[1:]
        self.reason = np.where(
            np.asarray(payloads.is_null()), _NULL_VALUE, _SOUND
        ).astype(np.int8)
        self.padded = np.zeros(self.size, bool)

    def sound(self, mask: np.ndarray | bool = True) -> np.ndarray:
        """Return the indices of rows selected by `mask` that have no decoding error so far."""
        return np.flatnonzero((self.reason == _SOUND) & mask)

    def reject(
        self, rows: np.ndarray, is_invalid: np.ndarray, reason: int
    ) -> np.ndarray:
        """Record an error for the rows flagged by `is_invalid` and return the remaining row indices."""
        if not is_invalid.any():
            return rows
        self.reason[rows[is_invalid]] = reason
        return rows[~is_invalid]

    def varint(self, rows: np.ndarray, max_bits: int) -> np.ndarray:
        """Read a zigzag varint of at most `max_bits` bits. Each row leaves the loop after its varint's last byte."""
        zigzag = np.zeros(self.size, np.uint64)
        for shift in range(0, max_bits, 7):
            rows = self.reject(rows, (self.at >= self.end)[rows], _ENDS_EARLY)
            positions = self.at[rows]
            byte = self.bytes[positions]
            self.at[rows] = positions + 1
            zigzag[rows] |= (byte & 0x7F).astype(np.uint64) << np.uint64(shift)
            if shift:
                self.padded[rows[byte == 0]] = True
            if max_bits - shift < 7:
                self.reject(rows, byte >> (max_bits - shift) != 0, _TOO_WIDE)
            rows = rows[byte >= 0x80]
            if not rows.size:
                break
        return (zigzag >> np.uint64(1)).view(np.int64) ^ -(zigzag & np.uint64(1)).view(
            np.int64
        )

    def double(self, rows: np.ndarray) -> np.ndarray:
        rows = self.reject(rows, (self.end - self.at)[rows] < 8, _ENDS_EARLY)
        values = np.zeros(self.size)
        values[rows] = (
            self.bytes[self.at[rows, None] + np.arange(8)].view("<f8").ravel()
        )
        self.at[rows] += 8
        return values

    def text_bounds(self, rows: np.ndarray) -> np.ndarray:
        """Advance past a length-prefixed string and return each row's start and end offsets, interleaved."""
        length = self.varint(rows, 64)
        self.reason[self.sound(length < 0)] = _NEGATIVE_LENGTH
        self.reason[self.sound(length > self.end - self.at)] = _ENDS_EARLY
        start = self.at
        self.at = start + np.where(self.reason == _SOUND, length, 0)
        return np.column_stack([start, self.at]).ravel()

    def field(self, spark_type: str) -> tuple[np.ndarray, np.ndarray]:
        """Read one field and return its non-null mask along with its values or string offsets."""
        branch = self.varint(self.sound(), 32)
        is_present = branch == 1
        self.reason[self.sound(~is_present & (branch != 0))] = _BAD_BRANCH
        rows = self.sound(is_present)
        if spark_type == "string":
            return is_present, self.text_bounds(rows)
        if spark_type == "double":
            return is_present, self.double(rows)
        return is_present, (
            self.varint(rows, 32).astype(np.int32)
            if spark_type == "int"
            else self.varint(rows, 64)
        )

    def column(
        self, spark_type: str, is_present: np.ndarray, values: np.ndarray
    ) -> pa.Array:
        null_mask = ~is_present | (self.reason != _SOUND)
        if spark_type != "string":
            return pa.array(values, mask=null_mask)
        # The offsets split the batch buffer into slices; the even-indexed slices are the string values.
        offsets = pa.py_buffer(np.append(values, len(self.bytes)))
        slices = pa.Array.from_buffers(
            pa.large_binary(), len(values), [None, offsets, self.buffer]
        )
        return slices.take(pa.array(np.arange(0, len(values), 2), mask=null_mask)).cast(
            pa.binary()
        )


def decode(
    payloads: pa.Array, field_types: Mapping[str, str], selected_fields: Collection[str]
) -> pa.StructArray:
    """Decode payloads into the selected fields (strings as bytes), then `reason`, `field_name` and `minimal`."""
    reader = _BatchReader(payloads)
    fields_attempted = np.zeros(reader.size, np.int8)
    raw_fields = {}
    for name, spark_type in field_types.items():
        fields_attempted += reader.reason == _SOUND
        raw_fields[name] = reader.field(spark_type)
    columns = {
        name: reader.column(field_types[name], *raw_fields[name])
        for name in selected_fields
    }
    columns["reason"] = pa.array(ERROR_REASONS).take(reader.reason)
    columns["field_name"] = pa.array([None, *field_types]).take(
        fields_attempted * (reader.reason != _SOUND)
    )
    columns["minimal"] = pa.array(~reader.padded & (reader.at == reader.end))
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def _encode_varints(numbers: pa.Array) -> pa.Array:
    signed = np.asarray(numbers.fill_null(0), np.int64)
    zigzag = ((signed << 1) ^ (signed >> 63)).view(np.uint64)
    remaining = zigzag[:, None] >> np.arange(
        0, int(zigzag.max(initial=1)).bit_length(), 7, dtype=np.uint64
    )
    byte_mask = remaining != 0
    byte_mask[:, 0] = True
    varint_bytes = (remaining.astype(np.uint8) & 0x7F) | (
        (remaining > 0x7F).astype(np.uint8) << 7
    )
    return _to_binary_array(varint_bytes[byte_mask], byte_mask.sum(axis=1))


def _encode_doubles(numbers: pa.Array) -> pa.Array:
    values = np.asarray(numbers.drop_null())
    return _to_binary_array(
        np.where(np.isnan(values), np.nan, values).astype("<f8"),
        8 * np.asarray(numbers.is_valid()),
    )


def encode(columns: Sequence[pa.Array]) -> pa.Array:
    """Encode each row as an Avro payload, using minimal-length varints and a canonical NaN."""
    parts = []
    for column in columns:
        is_present = column.is_valid()
        parts.append(pc.if_else(is_present, b"\x02", b"\x00"))
        if pa.types.is_floating(column.type):
            parts.append(_encode_doubles(column))
        elif pa.types.is_integer(column.type):
            parts.append(pc.if_else(is_present, _encode_varints(column), b""))
        else:
            parts += [
                pc.if_else(is_present, _encode_varints(pc.binary_length(column)), b""),
                column.cast(pa.binary()),
            ]
    return pc.binary_join_element_wise(*parts, b"", null_handling="replace")


register_pickle_by_value(__name__)
