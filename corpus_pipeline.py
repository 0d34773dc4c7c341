"""Build a tokenized training mix from raw documents: filter, deduplicate, mix and encode.

Each stage takes a SparkSession, the previous stage's output, and the data directory, whose labelled
documents are used to train the classifiers. Run it with ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_PATH``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwise.llm import piece_codec, queries, simhash
from tillwise.llm.mixing import SamplingSpec, Mixture, with_size_and_weight
from tillwise.llm.piece_model import PieceModel
from tillwise.llm.tasks import materialize_to_storage
from tillwise.runtime import make_unique_name
from tillwise.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the quality threshold, including all whose text is null or has no words."""
    score_col = make_unique_name("quality")
    scored_df = queries.train_quality_classifier(spark, sf_dir).score(docs, score_col)
    return scored_df.filter(col(score_col) >= queries.QUALITY_THRESHOLD).drop(score_col)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts are treated as non-toxic."""
    prefix = make_unique_name("toxicity")
    scored_df = queries.train_toxicity_classifier(spark, sf_dir).score(docs, prefix)
    non_toxic_df = scored_df.filter(col(f"{prefix}score") < queries.TOXICITY_THRESHOLD)
    return non_toxic_df.drop(
        *(name for name in scored_df.columns if name.startswith(prefix))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates using SimHash, keeping one row with the smallest id per group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, emitting zero to three copies of each row. Null is treated as a separate source."""
    spec = SamplingSpec(
        size=make_unique_name("size"), weight=make_unique_name("weight")
    )
    weighted_df = with_size_and_weight(docs, spec.size, spec.weight)
    return (
        Mixture.plan(weighted_df, queries.SOURCE_WEIGHTS, draw=spec)
        .sample(weighted_df)
        .drop(spec.size, spec.weight)
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its SentencePiece token ids, with a round-trip check. Null text yields no ids."""
    return piece_codec.encode(docs, PieceModel.load()).drop("text")


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the encoded training mix.

    Intermediate results are materialized as Parquet in shared storage and read back by the next stage. All stages
    pass extra columns through and return an empty DataFrame for empty input.
    """
    docs = queries.read(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        docs = materialize_to_storage(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_path", help="a new folder for the encoded mix")
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.output_path)
