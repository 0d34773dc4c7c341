"""Shuffle many small integer records as compressed packets, avoiding the overhead of one Spark row per record.

Records are the columns of an ``int64`` matrix. A packet is a single row holding records of one ``kind`` that a task
sends to one ``shard``. Spark partitions, shuffles, sorts and stores packets like any other rows.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from tillwise.llm.arrays import hash_columns, run_start_mask, mix64

PACKET_SCHEMA = "shard int, kind int, records int, payload binary"

# Unpacked records are buffered until they reach this count, which bounds the receiving task's memory use.
_RECORDS_PER_BATCH = 500_000
_MAX_PACKET_RECORDS = 100_000
_OVERFLOW_SENTINEL = 2**24 - 1

RecordStreams = Iterator[tuple[int, Iterator[np.ndarray]]]


def assign_shards(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Hash-partition keys evenly across the shards."""
    return (mix64(keys) % num_shards).astype(np.min_scalar_type(num_shards))


def sum_by_key(records: np.ndarray) -> np.ndarray:
    """Sum the first field of the records, grouping by all other fields."""
    group_ids, keys = pd.factorize(hash_columns(records[1:]))
    representative_indices = np.empty(len(keys), np.int64)
    representative_indices[group_ids] = np.arange(len(group_ids))
    aggregated = records.take(representative_indices, axis=1)
    aggregated[0] = np.bincount(group_ids, records[0], len(keys))
    return aggregated


def pack_records(
    kind: int, shard_ids: np.ndarray, records: np.ndarray
) -> pa.RecordBatch:
    """Pack records into packets by shard id, preserving their order within each shard."""
    order = np.argsort(shard_ids, kind="stable")
    shard_ids = shard_ids[order]
    records = records.take(order, axis=1)
    is_packet_start = run_start_mask(shard_ids)
    is_packet_start[::_MAX_PACKET_RECORDS] = True
    starts = np.flatnonzero(is_packet_start)
    chunks = np.split(records, starts, axis=1)[1:]
    compressor = zstandard.ZstdCompressor(level=1)
    return pa.record_batch(
        {
            "shard": shard_ids[starts].astype(np.int32),
            "kind": np.full(len(starts), kind, np.int32),
            "records": np.array([chunk.shape[1] for chunk in chunks], np.int32),
            "payload": pa.array(
                [
                    compressor.compress(_encode_payload(chunk.ravel()))
                    for chunk in chunks
                ],
                pa.binary(),
            ),
        }
    )


def unpack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Unpack packets of a single kind, yielding their records in chunks of bounded size."""
    return _unpack_rows(_rows(batches))


def shuffle_and_apply(
    packets: DataFrame,
    process_shard: Callable[[int, RecordStreams], Iterator[pa.RecordBatch]],
    schema: str = PACKET_SCHEMA,
) -> DataFrame:
    """Shuffle packets by shard and stream each shard's records to ``process_shard``, grouped by ascending kind."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard, rows in groupby(_rows(batches), itemgetter("shard")):
            yield from process_shard(
                shard,
                (
                    (kind, _unpack_rows(group))
                    for kind, group in groupby(rows, itemgetter("kind"))
                ),
            )

    return (
        packets.repartition("shard")
        .sortWithinPartitions("shard", "kind")
        .mapInArrow(process_partition, schema)
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 16):
            yield from batch[start : start + 16].to_pylist()


def _unpack_rows(rows: Iterable[dict]) -> Iterator[np.ndarray]:
    decompressor = zstandard.ZstdDecompressor()
    chunks = []
    num_buffered = 0
    for row in rows:
        chunks.append(
            _decode_payload(decompressor.decompress(row["payload"])).reshape(
                -1, row["records"]
            )
        )
        num_buffered += row["records"]
        if num_buffered >= _RECORDS_PER_BATCH:
            records = np.hstack(chunks)
            chunks = []
            num_buffered = 0
            yield records
    if chunks:
        yield np.hstack(chunks)


def _encode_payload(values: np.ndarray) -> bytes:
    """Encode values as three byte planes, which compress well, preceded by the few overflow values as 64-bit ints."""
    clamped = np.minimum(values.view(np.uint64), _OVERFLOW_SENTINEL).astype("<u4")
    overflow = values[clamped == _OVERFLOW_SENTINEL]
    return (
        np.append(len(overflow), overflow).astype("<i8").tobytes()
        + clamped.view(np.uint8).reshape(-1, 4).T[:3].tobytes()
    )


def _decode_payload(payload: bytes) -> np.ndarray:
    overflow = np.frombuffer(
        payload, "<i8", int.from_bytes(payload[:8], "little"), offset=8
    )
    low, middle, high = (
        np.frombuffer(payload, np.uint8, offset=8 + overflow.nbytes)
        .reshape(3, -1)
        .astype(np.int32)
    )
    clamped = low | middle << 8 | high << 16
    values = clamped.astype(np.int64)
    values[clamped == _OVERFLOW_SENTINEL] = overflow
    return values
