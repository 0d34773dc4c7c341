"""Predefined queries over a data directory with the tables ``documents``, ``labels``, ``pages`` and ``embeddings``."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lit, lower, lpad

from tillwise.llm import piece_codec
from tillwise.llm.adaptive_search import VectorIndex
from tillwise.llm.extraction import fit_weights, with_main_text
from tillwise.llm.impact_search import exact_top_k
from tillwise.llm.katz import KatzModel
from tillwise.llm.mixing import Mixture, round_robin_weights, with_size_and_weight
from tillwise.llm.piece_model import PieceModel
from tillwise.llm.quality import QualityClassifier
from tillwise.llm.simhash import near_duplicate_groups
from tillwise.llm.tasks import materialize_to_storage
from tillwise.llm.token_counts import with_token_counts
from tillwise.llm.toxicity import ToxicityClassifier
from tillwise.sources.tables import get_table_path


@dataclass(frozen=True)
class HoldOut:
    """Deterministic train/holdout split that holds out documents where ``crc32(doc_id) % modulus == remainder``."""

    modulus: int
    remainder: int

    def column(self) -> Column:
        """Return the boolean ``held_out`` column, which is false for a null ``doc_id``."""
        checksum = crc32(col("doc_id").cast("string").cast("binary"))
        return (checksum % self.modulus).eqNullSafe(self.remainder).alias("held_out")

    def training(self, df: DataFrame) -> DataFrame:
        """Return the rows in the training split."""
        return df.filter(~self.column())


LANGUAGE_HOLD_OUT = HoldOut(7, 2)
QUALITY_HOLD_OUT = HoldOut(5, 0)
TOXICITY_HOLD_OUT = HoldOut(3, 1)
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7
SOURCE_WEIGHTS = round_robin_weights(1, 2, 3)


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def train_quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Train a classifier on the quality labels, excluding the holdout set."""
    labels = QUALITY_HOLD_OUT.training(read(spark, data_dir, "labels"))
    return QualityClassifier.fit(read(spark, data_dir, "documents"), labels)


def train_toxicity_classifier(spark: SparkSession, data_dir: str) -> ToxicityClassifier:
    """Train a classifier on the toxicity labels, excluding the holdout set."""
    labels = TOXICITY_HOLD_OUT.training(read(spark, data_dir, "labels"))
    return ToxicityClassifier.fit(read(spark, data_dir, "documents"), labels)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def katz_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's baseline score and log10 probability under a Katz bigram model fit on 6/7 of the corpus."""
    docs = read(spark, data_dir, "documents")
    model = KatzModel.fit(LANGUAGE_HOLD_OUT.training(docs))
    return model.score(docs).select(
        "doc_id",
        LANGUAGE_HOLD_OUT.column(),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its predicted label (1 means keep)."""
    scored = train_quality_classifier(spark, data_dir).score(
        read(spark, data_dir, "documents")
    )
    return scored.select(
        "doc_id",
        QUALITY_HOLD_OUT.column(),
        "score",
        _predicted_label(QUALITY_THRESHOLD),
    )


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids, and whether they round-trip and match the reference library."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return piece_codec.encode(docs, PieceModel.load()).drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a corpus-sized mixture with source weights cycling through 1, 2, 3."""
    docs = read(spark, data_dir, "documents").select("doc_id", "source", "text")
    doc_stats = materialize_to_storage(with_size_and_weight(docs).drop("text"))
    allocations = Mixture.plan(doc_stats, SOURCE_WEIGHTS).allot(doc_stats)
    return allocations.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source", "weight"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and the length and score of its best unigram segmentation."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return with_token_counts(docs, PieceModel.load()).drop("text")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text, with boilerplate removed."""
    pages = read(spark, data_dir, "pages").select("page_id", "url", "html")
    extracted = with_main_text(pages, fit_weights(pages))
    n_chars = length("text").cast("bigint").alias("n_chars")
    return extracted.select(
        "page_id", "url", "text", n_chars, "n_blocks", "n_kept_blocks"
    )


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 other vectors by integer inner product for each vector whose id is divisible by 50."""
    vectors = read(spark, data_dir, "embeddings")
    return exact_top_k(vectors, vectors.filter(col("vec_id") % 50 == 0), k=5)


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 20 approximate nearest neighbours per vector whose id is divisible by 20, with the measured ``recall``."""
    vectors = read(spark, data_dir, "embeddings")
    neighbours, recall = VectorIndex.build(vectors).checked_search(
        vectors.filter(col("vec_id") % 20 == 0), k=20
    )
    return neighbours.withColumn("recall", lit(recall))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label (1 means drop), and supporting terms and examples."""
    scored = train_toxicity_classifier(spark, data_dir).score(
        read(spark, data_dir, "documents")
    )
    predicted = _predicted_label(TOXICITY_THRESHOLD)
    return scored.select(
        "doc_id", TOXICITY_HOLD_OUT.column(), "score", predicted, "terms", "neighbours"
    )


def _predicted_label(threshold: float) -> Column:
    return (col("score") >= threshold).cast("int").alias("predicted")
