"""Sharded n-gram tables for a backoff language model, and the recursive lookup that scores tokens against them.

There is one table per n-gram order. It is sharded by context (the n-gram without its last word), so a single shard
holds both an n-gram's count and the backoff weight to use if it is unseen. Two bounded broadcast tables mitigate
skew: the n-grams of hot contexts (``busy``) are spread across all shards, and ``frequent`` n-grams are resolved
map-side, without a shuffle.

A *lookup* record requests an n-gram for an owner, such as a document. Its fields are the occurrence count, the
owner id, and the word ids. A table *entry* holds an n-gram's count and its word ids.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tillwise.llm.arrays import hash_columns
from tillwise.llm.parcels import (
    PACKET_SCHEMA,
    RecordStreams,
    shuffle_and_apply,
    pack_records,
    assign_shards,
    sum_by_key,
)

# Packet kinds, in the order a shard receives them.
CONTEXTS, ENTRIES, QUESTIONS, SUMS = range(4)

# Maps n-gram counts and probabilities (0 and the backoff weight for unseen n-grams) to the metrics to sum.
MetricFn = Callable[[np.ndarray, np.ndarray], Sequence[np.ndarray]]


@dataclass(frozen=True)
class TableMetadata:
    """Metadata for one table, broadcast to every task.

    ``busy`` holds the ``total`` and ``backoff`` of the hot contexts, and ``frequent`` holds the ``count`` and
    ``probability`` of the frequent n-grams. Both are indexed by hash key.
    """

    shards: int
    discounts: np.ndarray
    busy: pd.DataFrame
    frequent: pd.DataFrame


@dataclass(frozen=True)
class NGramTable:
    """Packed n-gram ``entries``, the ``total`` and ``backoff`` per ``context``, and the broadcast table metadata."""

    entries: DataFrame
    contexts: DataFrame
    directory: Broadcast


def assign_ngram_shards(
    ngrams: np.ndarray, hot_contexts: pd.Index, num_shards: int
) -> np.ndarray:
    """Return each n-gram's shard id, keyed by its context or, for hot contexts, by the full n-gram."""
    context_keys = hash_columns(ngrams[:-1])
    return assign_shards(
        np.where(
            hot_contexts.get_indexer(context_keys) < 0,
            context_keys,
            hash_columns(ngrams),
        ),
        num_shards,
    )


def apply_discounts(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    """Return the discounted counts. The last discount applies to all larger counts."""
    return counts * discounts.take(counts, mode="clip")


def evaluate_lookups(
    tables: Sequence[NGramTable],
    df: DataFrame,
    build_lookups: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
    measure: MetricFn,
    metric_names: Sequence[str],
) -> DataFrame:
    """Return partial sums per ``owner`` of the metrics that ``measure`` computes for the lookups built from ``df``.

    ``tables`` must run from unigrams up to the order of the lookups. An n-gram missing from its table incurs its
    context's backoff weight and is looked up again, without its first word, in the next lower-order table.
    """
    metadata_broadcasts = [table.directory for table in tables]

    def route_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lookups in build_lookups(batches):
            yield from _route_lookups(metadata_broadcasts[-1].value, measure, lookups)

    def aggregate_shard(
        shard: int, deliveries: RecordStreams
    ) -> Iterator[pa.RecordBatch]:
        for _, chunks in deliveries:
            for sums in chunks:
                owners, totals = _sum_by_owner(sums[0], sums[1:].view(np.float64))
                yield pa.record_batch([owners, *totals], ["owner", *metric_names])

    resolved_df = _back_off(
        tables, measure, df.mapInArrow(route_partition, PACKET_SCHEMA)
    )
    return shuffle_and_apply(
        resolved_df,
        aggregate_shard,
        ", ".join(["owner bigint", *(f"{name} double" for name in metric_names)]),
    )


def _back_off(
    tables: Sequence[NGramTable], measure: MetricFn, packets: DataFrame
) -> DataFrame:
    """Resolve lookup packets until only partial sums remain, using one shuffle per table, highest order first."""
    if not tables:
        return packets
    *lower_tables, table = tables
    contexts = table.contexts.mapInArrow(
        partial(_pack_contexts, table.directory), PACKET_SCHEMA
    )
    resolve = partial(
        _resolve_lookups,
        table.directory,
        lower_tables[-1].directory if lower_tables else None,
        measure,
    )
    return _back_off(
        lower_tables,
        measure,
        shuffle_and_apply(packets.union(table.entries).union(contexts), resolve),
    )


def _pack_contexts(
    directory: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        records = np.stack(
            [
                batch[name].to_numpy().view(np.int64)
                for name in ("context", "total", "backoff")
            ]
        )
        records = records[:, directory.value.busy.index.get_indexer(records[0]) < 0]
        yield pack_records(
            CONTEXTS, assign_shards(records[0], directory.value.shards), records
        )


def _route_lookups(
    directory: TableMetadata, measure: MetricFn, lookups: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Resolve lookups for frequent n-grams map-side and route the rest to their shards."""
    frequent = directory.frequent
    indices = frequent.index.get_indexer(hash_columns(lookups[2:]))
    matched = frequent.take(indices[indices >= 0])
    metrics = measure(matched["count"].to_numpy(), matched["probability"].to_numpy())
    yield _pack_results(directory, lookups[:2].compress(indices >= 0, axis=1), metrics)
    unmatched = sum_by_key(lookups.compress(indices < 0, axis=1))
    yield pack_records(
        QUESTIONS,
        assign_ngram_shards(unmatched[2:], directory.busy.index, directory.shards),
        unmatched,
    )


def _resolve_lookups(
    own: Broadcast,
    shorter: Broadcast | None,
    measure: MetricFn,
    shard: int,
    deliveries: RecordStreams,
) -> Iterator[pa.RecordBatch]:
    """Load one table shard into memory and hash join the streamed lookups against it."""
    metadata = own.value
    contexts = metadata.busy
    counts = pd.Series([], np.array([], np.int64), np.int64)
    for kind, chunks in deliveries:
        if kind == CONTEXTS:
            keys, totals, backoffs = np.hstack(list(chunks))
            contexts = pd.concat(
                [
                    contexts,
                    pd.DataFrame(
                        {"total": totals, "backoff": backoffs.view(float)}, keys
                    ),
                ]
            )
        elif kind == ENTRIES:
            counts = pd.concat(
                pd.Series(entries[0].copy(), hash_columns(entries[1:]))
                for entries in chunks
            )
        elif kind == QUESTIONS:
            for lookups in chunks:
                count = counts.reindex(
                    hash_columns(lookups[2:]), fill_value=0
                ).to_numpy()
                context = contexts.reindex(hash_columns(lookups[2:-1]), fill_value=1)
                probability = (
                    apply_discounts(count, metadata.discounts)
                    / context["total"].to_numpy()
                )
                yield _pack_results(
                    metadata,
                    lookups,
                    measure(count, np.where(count, probability, context["backoff"])),
                )
                if shorter:
                    yield from _route_lookups(
                        shorter.value,
                        measure,
                        np.delete(lookups[:, count == 0], 2, axis=0),
                    )
        else:
            for sums in chunks:
                yield _pack_sums(metadata, sums[0], sums[1:].view(np.float64))


def _pack_results(
    directory: TableMetadata, lookups: np.ndarray, metrics: Sequence[np.ndarray]
) -> pa.RecordBatch:
    return _pack_sums(
        directory, lookups[1], [lookups[0] * metric for metric in metrics]
    )


def _pack_sums(
    directory: TableMetadata, owners: np.ndarray, metrics: Sequence[np.ndarray]
) -> pa.RecordBatch:
    owners, totals = _sum_by_owner(owners, metrics)
    return pack_records(
        SUMS,
        assign_shards(owners, directory.shards),
        np.vstack([owners, totals.view(np.int64)]),
    )


def _sum_by_owner(
    owners: np.ndarray, metrics: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    group_ids, unique_owners = pd.factorize(owners)
    return unique_owners, np.array(
        [np.bincount(group_ids, metric, len(unique_owners)) for metric in metrics],
        np.float64,
    )
