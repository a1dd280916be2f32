"""Words and hashes of many texts at once, as flat NumPy arrays, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from netsluice.functions.batches import register_pickle_by_value
from netsluice.llm.arrays import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    expand_counts,
    mix64,
    slice_by_size,
    to_utf8_buffer,
)

register_pickle_by_value(__name__)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Work arrays take some tens of bytes for each byte of text, so texts are handled this many bytes at a time.
CHUNK_BYTES = 2**20

# For each byte value, whether it belongs to a word.
NON_WHITESPACE_TABLE = bytes(not bytes([value]).isspace() for value in range(256))
ALPHANUMERIC_TABLE = bytes(
    value > 127 or bytes([value]).isalnum() for value in range(256)
)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows whose `text` takes about `chunk_bytes`."""
    for batch in batches:
        for rows in slice_by_size(
            np.diff(to_utf8_buffer(batch["text"], copy=False)[1]), chunk_bytes
        ):
            yield batch[rows]


class TokenizedTexts:
    """The words of some texts: `starts` and `ends` in `data`, and the `bounds` of each text among the words."""

    def __init__(self, texts: pa.Array, alphabet: bytes = NON_WHITESPACE_TABLE):
        data, offsets = to_utf8_buffer(texts)
        self.data = data + bytes(8)
        self._inside = np.frombuffer(data.translate(alphabet), np.bool_)
        joined = np.zeros(len(data) + 1, np.bool_)
        np.logical_and(self._inside[1:], self._inside[:-1], out=joined[1 : len(data)])
        joined[offsets] = False
        self.starts = np.flatnonzero(self._inside > joined[:-1])
        self.ends = np.flatnonzero(self._inside > joined[1:]) + 1
        self.offsets, self.bounds = offsets, np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.bounds)

    def strings(self) -> pa.Array:
        letters = np.frombuffer(self.data, np.uint8, len(self._inside))[self._inside]
        offsets = counts_to_offsets(self.ends - self.starts).astype(np.int32)
        return pa.StringArray.from_buffers(
            len(self.starts), pa.py_buffer(offsets), pa.py_buffer(letters)
        )

    def stems(self, width: int) -> np.ndarray:
        """The first `width` bytes, at most 8, of each word, read as a number."""
        return self._read(self.starts, np.minimum(self.ends - self.starts, width))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word."""
        lengths = self.ends - self.starts
        hashes = (
            mix64(self._read(self.starts, np.minimum(lengths, 8)))
            + lengths.view(np.uint64) * GOLDEN_GAMMA
        )
        long = np.flatnonzero(lengths > 8)
        word, step = expand_counts((lengths[long] - 1) // 8)
        word, skipped = long[word], 8 * step + 8
        rest = self._read(
            self.starts[word] + skipped, np.minimum(lengths[word] - skipped, 8)
        )
        np.add.at(hashes, word, mix64(mix64(rest) + skipped.view(np.uint64)))
        return mix64(hashes)

    def _read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        at_every_byte = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        spare = (64 - 8 * lengths).view(np.uint64)
        return at_every_byte[starts] << spare >> spare


class RollingHash:
    """Polynomial hashes of any runs of a sequence of word hashes, each in constant time."""

    def __init__(self, hashes: np.ndarray, base: int = int(GOLDEN_GAMMA)):
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(
            hashes * np.cumprod(np.full(len(hashes), base, np.uint64)),
            out=self._sums[1:],
        )
        self._undo = np.cumprod(
            np.full(len(hashes) + 1, pow(base, -1, 2**64), np.uint64)
        )

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._undo[starts])
