"""Varint and length-prefixed string primitives shared by the Avro and Protobuf codecs.

All operations are vectorized over an Arrow batch inside a Spark task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from netsluice.functions.batches import register_pickle_by_value

_MAX_VARINT_BYTES = 10

register_pickle_by_value(__name__)


class MessageReader:
    """Vectorized reader for a batch of messages, with one read position per message.

    Methods take the indices of the messages to advance, in ascending order. A failed read sets the
    message's `ok` flag to false, and any values read from that message afterwards are undefined.
    """

    def __init__(self, messages: pa.Array):
        messages = messages.cast(pa.large_binary())
        _, offsets_buffer, self._buffer = messages.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[messages.offset :][
            : len(messages) + 1
        ]
        self._bytes = np.frombuffer(
            self._buffer if self._buffer.size else b"\0", np.uint8
        )
        self.position = offsets[:-1].copy()
        self.end = offsets[1:]
        self.ok = np.array(messages.is_valid())

    def require(self, indices: np.ndarray, condition: np.ndarray) -> None:
        """Mark the messages at `indices` that fail `condition` as malformed."""
        self.ok[indices[~condition]] = False

    def varint(self, indices: np.ndarray) -> np.ndarray:
        """Read one unsigned varint of at most 64 bits from each message."""
        starts = self.position[indices]
        byte = self._bytes.take(starts, mode="clip")
        values = (byte & 0x7F).astype(np.uint64)
        stops = starts + 1
        pending = np.flatnonzero(byte >= 0x80)
        for byte_index in range(1, _MAX_VARINT_BYTES):
            if not len(pending):
                break
            byte = self._bytes.take(stops[pending], mode="clip")
            values[pending] |= (byte & 0x7F).astype(np.uint64) << np.uint64(
                7 * byte_index
            )
            stops[pending] += 1
            if byte_index == _MAX_VARINT_BYTES - 1:
                self.require(indices[pending], byte <= 1)
            pending = pending[byte >= 0x80]
        # Detect varints that overrun into the next message here, which is cheaper than a bounds check per byte.
        message_ends = self.end[indices]
        self.require(indices, stops <= message_ends)
        self.position[indices] = np.minimum(stops, message_ends)
        return values

    def skip(
        self, indices: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Skip `lengths` bytes in each message and return the start and stop offsets of the skipped ranges."""
        lengths = lengths.astype(np.int64)
        starts = self.position[indices]
        in_bounds = (lengths >= 0) & (lengths <= self.end[indices] - starts)
        self.require(indices, in_bounds)
        stops = starts + np.where(in_bounds, lengths, 0)
        self.position[indices] = stops
        return starts, stops

    def text(
        self, indices: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> pa.Array:
        """Decode the bytes between `starts` and `stops` in each message as UTF-8."""
        # Build one array over the original buffer in which the requested slices alternate with the gaps between them.
        offsets = np.append(np.column_stack([starts, stops]), self._buffer.size)
        interleaved = pa.Array.from_buffers(
            pa.large_binary(),
            2 * len(indices),
            [None, pa.py_buffer(offsets), self._buffer],
        )
        slices = interleaved.take(np.arange(0, len(interleaved), 2))
        try:
            return slices.cast(pa.string())
        except pa.ArrowInvalid:
            valid = np.array(pc.string_is_ascii(slices.view(pa.large_string())))
            valid[~valid] = [
                _is_utf8(data) for data in slices.filter(~valid).to_pylist()
            ]
            self.require(indices, valid)
            return pc.if_else(valid, slices, b"").cast(pa.string())

    def records(self, fields: dict[str, pa.Array]) -> pa.StructArray:
        """Build one struct per message, with null for messages that failed to decode."""
        return pa.StructArray.from_arrays(
            list(fields.values()), list(fields), mask=pa.array(~self.ok)
        )


def _is_utf8(data: bytes) -> bool:
    try:
        data.decode()
    except UnicodeDecodeError:
        return False
    return True


def write_varints(values: np.ndarray) -> pa.Array:
    """Encode each unsigned 64-bit value as a minimal-length varint."""
    max_bytes = max(1, -(-int(values.max(initial=0)).bit_length() // 7))
    shifted = values[:, None] >> np.arange(0, 7 * max_bytes, 7, dtype=np.uint64)
    emit_mask = shifted > 0
    emit_mask[:, 0] = True
    groups = shifted[emit_mask]
    data = groups.astype(np.uint8) & 0x7F | (groups > 0x7F).view(np.uint8) << 7
    offsets = np.append(0, np.cumsum(emit_mask.sum(axis=1))).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(values), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def concatenate(*parts: pa.Array | bytes) -> pa.Array:
    """Concatenate binary columns and constants element-wise."""
    return pc.binary_join_element_wise(*parts, b"")
