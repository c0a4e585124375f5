"""Pipeline that turns raw documents into token ids for a training data mix.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory, whose labelled
documents are used to train the two filters. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size

from tickvault import configure
from tickvault.execution import spread, work_folder
from tickvault.llm.chunked_bpe import encode_documents
from tickvault.llm.mixing import apply_mix
from tickvault.llm.near_duplicates import drop_near_duplicates
from tickvault.llm.quality_rules import apply_quality_rules
from tickvault.llm.queries import (
    TOXICITY_THRESHOLD,
    fit_corpus_quality_rules,
    fit_corpus_toxicity_model,
    read_corpus,
    plan_standard_mix,
)
from tickvault.llm.tasks import row_struct
from tickvault.llm.toxicity import score_toxicity


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    evaluated_df = apply_quality_rules(
        docs.select("text", row_struct(docs)), fit_corpus_quality_rules(spark, sf_dir)
    )
    return evaluated_df.where("kept").select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null text is scored as empty; without labels, no rows are dropped."""
    scored_df = score_toxicity(
        docs.select("text", row_struct(docs)), fit_corpus_toxicity_model(spark, sf_dir)
    )
    return scored_df.where(col("score") < TOXICITY_THRESHOLD).select("row.*")


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate repeated rows and exact or near-duplicate texts, keeping one row with the lowest id per class."""
    configure(spark)
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents using the standard mix plan. A document sampled twice yields two identical rows."""
    configure(spark)
    return apply_mix(docs, plan_standard_mix(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and whether they decode to the original text. Null text yields no tokens."""
    configure(spark)
    encoded_df = encode_documents(docs.select("doc_id", "source", "text"), decode=True)
    round_trips = (col("decoded_text") == coalesce("text", lit(""))).alias(
        "round_trips"
    )
    n_tokens = size("token_ids").cast("long").alias("n_tokens")
    return encoded_df.select("doc_id", "source", n_tokens, "token_ids", round_trips)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_per_class),
    ("mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each output as Parquet to the shared work directory."""
    docs = read_corpus(spark, sf_dir)
    work_dir = work_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, spread(docs), sf_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs
