"""Pack many small numeric records into a few compressed rows to reduce shuffle size.

One Spark row per shingle would be several times larger than the corpus itself. Instead, each task emits one row per
bucket, with the records transposed into byte planes so that similar bytes are adjacent and compress well.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillbook.llm.arrays import run_offsets

PACKED_SCHEMA = "bucket bigint, records bigint, payload binary"


def pack(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Compress a structured array into one row per bucket, preserving record order within each bucket."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    planes = (
        records.view(np.uint8)
        .reshape(len(records), records.itemsize)
        .take(order, axis=0)
        .T
    )
    buckets = buckets[order]
    codec = pa.Codec("zstd", 1)
    offsets = run_offsets(buckets)
    payloads = [
        codec.compress(planes[:, start:end].tobytes(), asbytes=True)
        for start, end in pairwise(offsets.tolist())
    ]
    columns = {
        "bucket": buckets[offsets[:-1]],
        "records": np.diff(offsets),
        "payload": pa.array(payloads, pa.binary()),
    }
    return pa.RecordBatch.from_pydict(columns)


def unpack(packed_rows: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Decompress packed rows into a single structured array of the given dtype."""
    codec = pa.Codec("zstd")
    counts = packed_rows["records"].to_pylist()
    records = np.empty((sum(counts), dtype.itemsize), np.uint8)
    offset = 0
    for count, payload in zip(counts, packed_rows["payload"].to_pylist(), strict=True):
        planes = np.frombuffer(
            codec.decompress(payload, count * dtype.itemsize), np.uint8
        )
        records[offset : offset + count] = planes.reshape(dtype.itemsize, count).T
        offset += count
    return records.reshape(-1).view(dtype)
