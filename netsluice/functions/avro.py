"""Avro encoding and decoding for flow records, with optional schema registry framing.

Spark's Avro functions require a separate package and accept invalid UTF-8 and out-of-range
integers, so the payload is handled by vectorized Arrow UDFs instead.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from netsluice.functions.batches import register_pickle_by_value
from netsluice.functions.wire import MessageReader, concatenate, write_varints
from netsluice.schemas import BINARY, FLOW_FIELDS, INT, RECORD, TEXT

# The frame header is this magic byte followed by a 4-byte big-endian schema ID.
_MAGIC_BYTE = b"\x00"
_FRAME_HEADER_BYTES = 5

register_pickle_by_value(__name__)


def frame_header(schema_id: int) -> bytes:
    """Build the 5-byte schema registry header that precedes the payload."""
    if not 0 <= schema_id < 2**32:
        raise ValueError(f"schema_id must fit in four unsigned bytes, not {schema_id}")
    return _MAGIC_BYTE + schema_id.to_bytes(4, "big")


def is_framed(value: Column) -> Column:
    """Check whether a message starts with a schema registry header; false for a null message."""
    return (
        value.isNotNull()
        & (F.length(value) >= _FRAME_HEADER_BYTES)
        & (F.substring(value, 1, 1) == F.lit(_MAGIC_BYTE))
    )


def frame_schema_id(value: Column) -> Column:
    """Return the message's schema ID, or null if it is unframed."""
    return F.when(
        is_framed(value), F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("long")
    )


def frame_body(value: Column) -> Column:
    """Return the message payload, stripping the schema registry header if present."""
    return F.when(
        is_framed(value), F.substr(value, F.lit(_FRAME_HEADER_BYTES + 1))
    ).otherwise(value)


def decode_avro(value: Column) -> Column:
    """Decode a framed or unframed message into a record struct, or null if it is malformed."""
    # Mark the UDF as non-deterministic so Spark does not re-evaluate it for every filter.
    return F.arrow_udf(_read_records, RECORD).asNondeterministic()(frame_body(value))


def encode_avro(schema_id: int) -> Column:
    """Encode the row's eight record fields as a framed message, or null if any field is null."""
    return F.concat(
        F.lit(frame_header(schema_id)),
        F.arrow_udf(_write_records, BINARY)(*FLOW_FIELDS),
    )


def _read_records(payloads: pa.Array) -> pa.Array:
    reader = MessageReader(payloads)
    indices = np.arange(len(payloads))
    fields = {}
    for field in RECORD:
        zigzag = reader.varint(indices)
        decoded = (zigzag >> 1).view(np.int64) ^ -(zigzag & 1).view(np.int64)
        if field.dataType == TEXT:
            fields[field.name] = reader.text(indices, *reader.skip(indices, decoded))
        elif field.dataType == INT:
            reader.require(indices, zigzag < 2**32)
            fields[field.name] = pa.array(decoded.astype(np.int32))
        else:
            fields[field.name] = pa.array(decoded)
    return reader.records(fields)


def _write_records(*fields: pa.Array) -> pa.Array:
    encoded_parts = []
    for field, values in zip(RECORD, fields):
        if field.dataType == TEXT:
            encoded_parts += [
                _write_zigzag(pc.binary_length(values)),
                values.cast(pa.binary()),
            ]
        else:
            encoded_parts.append(_write_zigzag(values))
    return concatenate(*encoded_parts)


def _write_zigzag(values: pa.Array) -> pa.Array:
    signed = values.fill_null(0).to_numpy().astype(np.int64)
    return pc.if_else(
        values.is_valid(),
        write_varints(((signed << 1) ^ (signed >> 63)).view(np.uint64)),
        None,
    )
