"""Text scoring with a Katz backoff n-gram model (Katz, 1987) trained on a full corpus.

    P(w | h) = d(c(h w)) c(h w) / c(h)   if h w was seen,
               a(h) P(w | h shortened)   otherwise,

where d is the Good-Turing discount and the backoff weight a(h) is the mass left over by discounting, divided by the
mass that the lower-order context assigns to words never seen after h. Each context's probabilities therefore sum to
exactly 1 over the vocabulary, the end-of-text token and one unknown token, which gets the leftover unigram mass.
A context with no leftover mass has its count incremented by one. No n-grams are pruned.

Tokens are ASCII-lowercased words plus one end-of-text token. Words and n-grams are identified by 64-bit hashes.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    nullif,
    octet_length,
)

from tillwise.llm.arrays import hash_columns, lengths_to_offsets, concat_ranges
from tillwise.llm.ngram_tables import (
    ENTRIES,
    TableMetadata,
    NGramTable,
    apply_discounts,
    evaluate_lookups,
    assign_ngram_shards,
)
from tillwise.llm.parcels import (
    PACKET_SCHEMA,
    RecordStreams,
    shuffle_and_apply,
    unpack_batches,
    pack_records,
    sum_by_key,
)
from tillwise.llm.tasks import (
    compute_num_partitions,
    chunk_slices,
    broadcast_model,
    materialize_to_storage,
    sanitize_text,
)
from tillwise.llm.words import Words, hash_strings

# Id of the end-of-text token, also used as padding before the start of a text. Word ids are never 0.
_BOUNDARY = 0
_INT64_MIN = -(2**63)
_BOUNDARY_ONLY_INDEX = pd.Index([_BOUNDARY])


@dataclass(frozen=True)
class KatzSettings:
    """The model's ``order`` and the largest count to discount. The other settings affect data layout, not results."""

    order: int = 2
    max_discounted: int = 5
    frequent_grams: int = 2**19
    text_bytes_per_shard: int = 12 * 2**20


@dataclass(frozen=True)
class KatzModel:
    """A fitted model: its n-gram tables in shared storage, and the total and distinct training token counts."""

    tables: Sequence[NGramTable]
    frequent_words: Broadcast
    tokens: int
    distinct_tokens: int

    @classmethod
    def fit(
        cls, docs: DataFrame, settings: KatzSettings = KatzSettings()
    ) -> "KatzModel":
        """Fit the model on all n-grams in ``text``. Nulls are treated as empty, and rows are not deduplicated."""
        spark = docs.sparkSession
        texts = docs.select(sanitize_text().alias("text"))
        text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
        num_shards = compute_num_partitions(
            spark, text_bytes, settings.text_bytes_per_shard
        )

        entries = _count_ngrams(
            texts,
            1,
            broadcast_model(spark, _BOUNDARY_ONLY_INDEX),
            _BOUNDARY_ONLY_INDEX,
            num_shards,
        )
        contexts, metadata, histogram = _estimate_backoff_model(
            entries, [], _BOUNDARY_ONLY_INDEX, num_shards, settings
        )
        num_tokens = int(histogram["tokens"].sum())
        vocab_size = int(histogram["grams"].sum())

        # From here on, encode frequent words by rank instead of hash, which makes shuffle packets much smaller.
        ranked = metadata.frequent.sort_index().sort_values(
            "count", ascending=False, kind="stable"
        )
        word_index = _BOUNDARY_ONLY_INDEX.append(
            ranked.index.drop(_BOUNDARY, errors="ignore")
        )
        metadata = replace(
            metadata, frequent=ranked.set_axis(word_index.get_indexer(ranked.index))
        )
        frequent_words = broadcast_model(spark, word_index)
        tables = [NGramTable(entries, contexts, broadcast_model(spark, metadata))]

        for order in range(2, settings.order + 1):
            hot_contexts = metadata.frequent.index[
                metadata.frequent["count"] > num_tokens / num_shards / 20
            ].union(_BOUNDARY_ONLY_INDEX)
            entries = _count_ngrams(
                texts, order, frequent_words, hot_contexts, num_shards
            )
            contexts, metadata, _ = _estimate_backoff_model(
                entries, tables, hot_contexts, num_shards, settings
            )
            tables.append(
                NGramTable(entries, contexts, broadcast_model(spark, metadata))
            )
        return cls(tables, frequent_words, num_tokens, vocab_size)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``n_tokens``, ``n_known`` (in-vocabulary tokens) and two log10 text probabilities per ``doc_id``.

        ``score`` comes from the Katz model, and ``base_score`` from a unigram baseline with add-one smoothing.
        A null or empty text has only the end-of-text token. Rows with duplicate or null ids are scored separately and
        summed. Other columns are ignored. A model fitted on an empty corpus gives every text probability 1.
        """
        texts = docs.select(
            coalesce(col("doc_id").cast("bigint"), lit(_INT64_MIN)), sanitize_text()
        )
        frequent_words = self.frequent_words
        order = len(self.tables)
        smoothed_total = self.tokens + self.distinct_tokens + 1
        model_scores = evaluate_lookups(
            self.tables,
            texts,
            lambda batches: _build_lookups(batches, order, frequent_words.value),
            lambda _, probabilities: [np.log10(probabilities)],
            ["score"],
        )
        unigram_scores = evaluate_lookups(
            self.tables[:1],
            texts,
            lambda batches: _build_lookups(batches, 1, frequent_words.value),
            lambda counts, _: [
                counts >= 0,
                counts > 0,
                np.log10((counts + 1) / smoothed_total),
            ],
            ["n_tokens", "n_known", "base_score"],
        )
        return (
            model_scores.unionByName(unigram_scores, allowMissingColumns=True)
            .groupBy(nullif("owner", lit(_INT64_MIN)).alias("doc_id"))
            .agg(
                *[
                    F.sum(name).cast("bigint").alias(name)
                    for name in ("n_tokens", "n_known")
                ],
                *[F.sum(name).alias(name) for name in ("base_score", "score")],
            )
        )


def good_turing_discounts(
    counts_of_counts: pd.Series, max_discounted: int
) -> np.ndarray:
    """Return the Katz discount for each count from 0 to ``max_discounted``, followed by 1 for all larger counts.

    A count is left undiscounted if its estimated discount is not between 0 and 1, as can happen in tiny corpora.
    """
    counts = np.arange(max_discounted + 2)
    mass = counts * counts_of_counts.reindex(counts, fill_value=0).to_numpy(float)
    with np.errstate(divide="ignore", invalid="ignore"):
        correction = mass[-1] / mass[1]
        discounts = (mass[1:] / mass[:-1] - correction) / (1 - correction)
    return np.append(np.where((discounts > 0) & (discounts < 1), discounts, 1), 1)


def _extract_ngrams(
    texts: pa.Array, order: int, frequent_words: pd.Index
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each token, and the token count of each text."""
    words = Words.of(pc.ascii_lower(texts))
    hashes = hash_strings(words.distinct) | _INT64_MIN
    ranks = frequent_words.get_indexer(hashes)
    offsets = lengths_to_offsets(words.lengths + order)
    padded = np.full(offsets[-1], _BOUNDARY)
    padded[concat_ranges(offsets[:-1] + order - 1, words.lengths)] = np.where(
        ranks < 0, hashes, ranks
    )[words.codes]
    ngram_starts = concat_ranges(offsets[:-1], words.lengths + 1)
    return (
        np.stack([padded[shift:][ngram_starts] for shift in range(order)]),
        words.lengths + 1,
    )


def _build_lookups(
    batches: Iterator[pa.RecordBatch], order: int, frequent_words: pd.Index
) -> Iterator[np.ndarray]:
    for ids, texts in (batch.columns for batch in batches):
        for chunk in chunk_slices(texts):
            ngrams, lengths = _extract_ngrams(texts[chunk], order, frequent_words)
            yield np.vstack(
                [
                    np.ones_like(ngrams[0]),
                    np.repeat(ids[chunk].to_numpy(), lengths),
                    ngrams,
                ]
            )


def _count_ngrams(
    texts: DataFrame,
    order: int,
    frequent_words: Broadcast,
    hot_contexts: pd.Index,
    num_shards: int,
) -> DataFrame:
    """Count and materialize the n-grams of one order, pre-aggregating per text chunk and then merging per shard."""

    def count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch["text"]):
                ngrams, _ = _extract_ngrams(
                    batch["text"][chunk], order, frequent_words.value
                )
                entries = sum_by_key(np.vstack([np.ones_like(ngrams[0]), ngrams]))
                yield pack_records(
                    ENTRIES,
                    assign_ngram_shards(entries[1:], hot_contexts, num_shards),
                    entries,
                )

    def merge_counts(shard: int, streams: RecordStreams) -> Iterator[pa.RecordBatch]:
        for _, stream in streams:
            entries = sum_by_key(next(stream))
            for records in stream:
                entries = sum_by_key(np.hstack([entries, records]))
            by_context = np.argsort(hash_columns(entries[1:-1]))
            yield pack_records(
                ENTRIES,
                np.full(len(by_context), shard),
                entries.take(by_context, axis=1),
            )

    return materialize_to_storage(
        shuffle_and_apply(texts.mapInArrow(count_chunks, PACKET_SCHEMA), merge_counts)
    )


def _estimate_backoff_model(
    entries: DataFrame,
    lower_order_tables: Sequence[NGramTable],
    hot_contexts: pd.Index,
    num_shards: int,
    settings: KatzSettings,
) -> tuple[DataFrame, TableMetadata, pd.DataFrame]:
    """Return the materialized contexts, table metadata and count histogram for the given n-gram counts."""
    histogram = _count_histogram(entries, settings.max_discounted + 1)
    discounts = good_turing_discounts(histogram["grams"], settings.max_discounted)
    contexts = materialize_to_storage(
        _compute_backoff_weights(entries, lower_order_tables, discounts)
    )

    eligible_counts = histogram.index[
        histogram["grams"].cumsum() <= settings.frequent_grams
    ]
    frequent = _collect_frequent_ngrams(entries, min(eligible_counts, default=np.inf))
    context_keys = entries.sparkSession.createDataFrame(
        pa.table({"context": np.union1d(hot_contexts, frequent["context"])})
    )
    context_stats = (
        contexts.join(broadcast(context_keys), "context")
        .toArrow()
        .to_pandas()
        .set_index("context")
    )
    totals = context_stats["total"].reindex(frequent.pop("context")).to_numpy()
    frequent["probability"] = (
        apply_discounts(frequent["count"].to_numpy(), discounts) / totals
    )
    return (
        contexts,
        TableMetadata(
            num_shards,
            discounts,
            context_stats.reindex(hot_contexts, fill_value=1),
            frequent,
        ),
        histogram,
    )


def _count_histogram(entries: DataFrame, exact_up_to: int) -> pd.DataFrame:
    """Return ``grams`` and ``tokens`` totals by descending count. Large counts are truncated to 4 significant bits."""

    def compute_partial_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for records in unpack_batches(batches):
            counts, num_ngrams = np.unique(records[0], return_counts=True)
            dropped_bits = np.maximum(np.frexp(counts)[1] - 4, 0) * (
                counts > 2 * exact_up_to
            )
            rounded = counts >> dropped_bits << dropped_bits
            yield pa.record_batch(
                {"count": rounded, "grams": num_ngrams, "tokens": counts * num_ngrams}
            )

    partial_df = entries.mapInArrow(
        compute_partial_histograms, "count bigint, grams bigint, tokens bigint"
    )
    histogram = partial_df.groupBy("count").agg(
        F.sum("grams").alias("grams"), F.sum("tokens").alias("tokens")
    )
    return (
        histogram.toArrow().to_pandas().set_index("count").sort_index(ascending=False)
    )


def _collect_frequent_ngrams(entries: DataFrame, min_count: float) -> pd.DataFrame:
    """Collect the ``context`` and ``count`` of n-grams seen at least ``min_count`` times, indexed by key."""

    def filter_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in unpack_batches(batches):
            frequent = records.compress(records[0] >= min_count, axis=1)
            yield pa.record_batch(
                {
                    "key": hash_columns(frequent[1:]),
                    "context": hash_columns(frequent[1:-1]),
                    "count": frequent[0],
                }
            )

    return (
        entries.mapInArrow(filter_frequent, "key bigint, context bigint, count bigint")
        .toArrow()
        .to_pandas()
        .set_index("key")
    )


def _compute_backoff_weights(
    entries: DataFrame, lower_order_tables: Sequence[NGramTable], discounts: np.ndarray
) -> DataFrame:
    """Compute each context's ``total`` count and the ``backoff`` weight that makes its probabilities sum to 1."""

    def sum_by_context(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in unpack_batches(batches):
            group_ids, contexts = pd.factorize(hash_columns(records[1:-1]))
            leftover_mass = np.bincount(
                group_ids, records[0] - apply_discounts(records[0], discounts)
            )
            yield pa.record_batch(
                {
                    "owner": contexts,
                    "seen": np.bincount(group_ids, records[0]),
                    "freed": leftover_mass,
                }
            )

    def build_backoff_lookups(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[np.ndarray]:
        for records in unpack_batches(batches):
            yield np.vstack(
                [np.ones_like(records[0]), hash_columns(records[1:-1]), records[2:]]
            )

    partial_sums = entries.mapInArrow(
        sum_by_context, "owner bigint, seen double, freed double"
    ).withColumn("covered", lit(0.0))
    if lower_order_tables:
        lower_order_mass = evaluate_lookups(
            lower_order_tables,
            entries,
            build_backoff_lookups,
            lambda _, probabilities: [probabilities],
            ["covered"],
        )
        partial_sums = partial_sums.unionByName(
            lower_order_mass, allowMissingColumns=True
        )
    pseudocount = (F.sum("freed") == 0).cast("int")
    total = F.sum("seen").cast("bigint") + pseudocount
    backoff = (
        (F.sum("freed") + pseudocount)
        / total
        / greatest(1 - F.sum("covered"), lit(np.finfo(float).eps.item()))
    )
    return partial_sums.groupBy(col("owner").alias("context")).agg(
        total.alias("total"), backoff.alias("backoff")
    )
