"""Helpers for functions that process Arrow batches inside Spark tasks."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle

# Bounds per-task memory usage regardless of partition size.
CHUNK_ROWS = 1_000_000


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so executors do not need the library installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_rows: int
) -> Iterator[pa.Table]:
    """Rechunk a partition's batches into non-empty tables of at most `chunk_rows` rows."""
    buffered = None
    for batch in batches:
        batch_table = pa.Table.from_batches([batch])
        buffered = (
            batch_table
            if buffered is None
            else pa.concat_tables([buffered, batch_table])
        )
        while len(buffered) >= chunk_rows:
            yield buffered[:chunk_rows]
            buffered = buffered[chunk_rows:]
    if buffered:
        yield buffered


register_pickle_by_value(__name__)
