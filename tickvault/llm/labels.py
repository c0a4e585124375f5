"""Join documents with their training labels.

Each label row has a ``doc_id`` and a binary (0 or 1) label column. Rows with a null label or id are ignored. Multiple
labels for a document are resolved by majority vote, with ties resolved to 1.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, xxhash64

from tickvault.execution import lookup, materialize
from tickvault.llm.tasks import sanitized_text


def document_labels(labels_df: DataFrame, label_col: str) -> DataFrame:
    """Return one ``(doc_id, label)`` row per labelled document."""
    valid_df = labels_df.where(col("doc_id").isNotNull() & col(label_col).isNotNull())
    return valid_df.groupBy("doc_id").agg(
        (avg(col(label_col).cast("int")) >= 0.5).cast("int").alias("label")
    )


def sample_labelled_documents(
    documents: DataFrame, labels_df: DataFrame, max_rows: int
) -> DataFrame:
    """Return a deterministic, hash-based sample of at most ``max_rows`` rows of ``doc_id``, ``label`` and ``text``.

    Sampling uses only ids, so only the sampled texts are shuffled. Duplicate ids resolve to their minimum text.
    """
    matched_df = materialize(
        labels_df.join(documents.select("doc_id").distinct(), "doc_id", "semi")
    )
    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
    # Prefilter to bound the input of the single ranking task, regardless of the number of partitions.
    candidates_df = matched_df.where(
        sample_key * matched_df.count() < 2 * max_rows + 100
    )
    sampled_df = candidates_df.orderBy(sample_key, "doc_id").limit(max_rows)
    texts_df = documents.select("doc_id", "text").join(lookup(sampled_df), "doc_id")
    return texts_df.groupBy("doc_id", "label").agg(
        F.min(sanitized_text()).alias("text")
    )
