"""Predefined queries that apply each operator to a full table in a corpus directory.

The directory contains ``documents``, ``labels`` and ``embeddings`` as ``<name>.parquet``. Each model excludes one fold
of the documents from training and flags it as ``held_out`` so that its accuracy can be evaluated.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, sha2

from tickvault.execution import spread, work_folder
from tickvault.llm.chunked_bpe import encode_documents
from tickvault.llm.language import fit_languages, identify_language
from tickvault.llm.mixing import copies_per_row, plan_mix
from tickvault.llm.near_duplicates import near_duplicate_classes
from tickvault.llm.quality_classifier import fit_quality_model, score_quality
from tickvault.llm.quality_rules import (
    QualityRules,
    apply_quality_rules,
    fit_quality_rules,
)
from tickvault.llm.search import quantize, top_inner_products
from tickvault.llm.token_files import PackingConfig, read_token_files, write_token_files
from tickvault.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from tickvault.session import configure

QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.5

# Each fold is given as (number of folds, index of the held-out fold).
_QUALITY_FOLD = _LANGUAGE_FOLD = 4, 2
_TOXICITY_FOLD = 5, 0


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Configure the session and read one table from a corpus directory."""
    return configure(spark).read.parquet(f"{data_dir}/{table_name}.parquet")


def fit_corpus_quality_rules(spark: SparkSession, data_dir: str) -> QualityRules:
    """Calibrate the quality rules on the corpus labels."""
    return fit_quality_rules(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "labels")
    )


def fit_corpus_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the corpus labels, holding out one of five folds."""
    train_labels = read_corpus(spark, data_dir, "labels").where(
        ~_is_held_out(*_TOXICITY_FOLD)
    )
    return fit_toxicity_model(read_corpus(spark, data_dir), train_labels)


def plan_standard_mix(documents: DataFrame) -> DataFrame:
    """Plan a mix of 1.5x the word count, cycling source weights 3, 1 and 2, with at most two copies per document."""
    return plan_mix(documents, weights=(3, 1, 2), share=1.5, max_copies=2)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 hashes of its token ids and decoded text."""
    encoded = encode_documents(
        spread(read_corpus(spark, data_dir)), form="packed_ids", decode=True
    )
    return encoded.select(
        "doc_id",
        expr("octet_length(packed_ids) div 4").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, using gradient-boosted trees."""
    documents = read_corpus(spark, data_dir)
    held_out = _is_held_out(*_QUALITY_FOLD)
    model = fit_quality_model(
        documents, read_corpus(spark, data_dir, "labels").where(~held_out)
    )
    return _select_predictions(
        score_quality(spread(documents), model), held_out, QUALITY_THRESHOLD
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using cross-parsing."""
    documents = read_corpus(spark, data_dir)
    held_out = _is_held_out(*_LANGUAGE_FOLD)
    predictions = identify_language(
        spread(documents), fit_languages(documents.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, using sparse logistic regression."""
    scored = score_toxicity(
        spread(read_corpus(spark, data_dir)), fit_corpus_toxicity_model(spark, data_dir)
    )
    return _select_predictions(
        scored, _is_held_out(*_TOXICITY_FOLD), TOXICITY_THRESHOLD
    )


def top_embedding_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 inner-product neighbours of every twentieth embedding, after quantizing to steps of 1/64."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 64).alias("vector")
    )
    return top_inner_products(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return near_duplicate_classes(spread(read_corpus(spark, data_dir)))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix, with its source's size and target."""
    plan = copies_per_row(plan_standard_mix(read_corpus(spark, data_dir)))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each document's start offset, token count and checksum."""
    output_dir = work_folder(spark, "tokens")
    write_token_files(read_corpus(spark, data_dir), output_dir, PackingConfig(end_id=2))
    return read_token_files(spark, output_dir, form="packed_ids").select(
        "doc_id",
        "start",
        expr("octet_length(packed_ids) div 4").alias("n_tokens"),
        crc32("packed_ids").alias("ids_crc32"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule counts and whether it passes the quality rules."""
    documents = spread(read_corpus(spark, data_dir).select("doc_id", "text"))
    return apply_quality_rules(
        documents, fit_corpus_quality_rules(spark, data_dir)
    ).drop("text")


def _is_held_out(n_folds: int, fold_index: int) -> Column:
    """Return whether a document is in the given fold. Documents with a null id belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold_index)


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)
