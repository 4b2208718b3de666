"""Exchange of numpy records between tasks, packed by shard.

A task packs its records into one binary value per shard; the task that owns
the shard unpacks them as one array.  That moves a fraction of the bytes of
one row per record.  The number of shards follows the size of the input, so a
shard stays about the same size however large the input is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PACKED = "shard int, records binary"


def text_bytes(docs: DataFrame, column: str = "text") -> int:
    return docs.agg(F.sum(F.octet_length(column))).first()[0] or 0


def shard_count(docs: DataFrame, text_bytes_each: int = 24 << 20) -> int:
    """Shards for records gathered from ``docs``, each from about so many bytes of text."""
    return text_bytes(docs) // text_bytes_each + 1


def pack(shard: np.ndarray, records: np.ndarray) -> pa.RecordBatch:
    """One row per shard that has records."""
    order = np.argsort(shard, kind="stable")
    shard, data = shard[order], np.ascontiguousarray(records[order])
    firsts = np.flatnonzero(np.diff(shard, prepend=-1))
    offsets = np.append(firsts, len(shard)) * data.dtype.itemsize
    blobs = pa.Array.from_buffers(pa.binary(), len(firsts), [
        None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data.view(np.uint8))])
    return pa.record_batch([pa.array(shard[firsts].astype(np.int32)), blobs],
                           names=["shard", "records"])


def unpack(table: pa.Table, dtype: np.dtype, column: str = "records") -> np.ndarray:
    parts = [np.frombuffer(blob.as_buffer(), dtype) for blob in table[column] if blob.is_valid]
    return np.concatenate(parts) if parts else np.zeros(0, dtype)
