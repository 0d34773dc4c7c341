"""Bounded sampling of labelled documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from tillwise.llm.tasks import sanitize_text


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Return at most ``limit`` rows of ``doc_id``, ``label`` and ``text``, sampled deterministically by id hash.

    Labels other than 0 or 1 and labels with no matching document are dropped. Rows are deduplicated by id, keeping
    the maximum label and the lexicographically greatest text.
    """
    valid_labels = labels.select(
        "doc_id", col(label_col).try_cast("int").alias("label")
    ).filter(col("label").isin(0, 1))
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    return labelled_docs.groupBy("doc_id", "label").agg(
        F.max(sanitize_text()).alias("text")
    )
