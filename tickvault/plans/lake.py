"""Plans for inspecting the lake and exporting data to it."""

from pyspark.sql import DataFrame, SparkSession

from tickvault.execution import work_folder
from tickvault.operators import documents, feeds
from tickvault.sources.datasets import read_table
from tickvault.sources.tables import overwrite_table

# Sorts before the ID of every document ingested on or after 2025-02-22.
SAVED_CURSOR = "67b913800000000000000000"


def lake_scan_since(
    spark: SparkSession, data_dir: str, cursor: str | None = SAVED_CURSOR
) -> DataFrame:
    """Return the headers of documents ingested after ``cursor``, in order, with the next cursor."""
    headers = read_table(spark, data_dir, "lake_documents").select(
        "doc_id", "source", "fetched_at", documents.element_count().alias("elements")
    )
    return documents.documents_since(headers, cursor).select(
        "doc_id", "position", "source", "fetched_at", "elements", "next_cursor"
    )


def lake_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lake's document count and its latest document by fetch time and by ingestion order."""
    return documents.preview(read_table(spark, data_dir, "lake_documents"))


def lake_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents, declared and actual quotes, and distinct assets per source and day."""
    return documents.record_counts(read_table(spark, data_dir, "lake_documents"))


def reconcile_lake_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document's warehouse load is complete, partial, duplicated or missing."""
    return documents.reconcile(
        read_table(spark, data_dir, "lake_documents"),
        read_table(spark, data_dir, "quotes"),
    )


def unify_price_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union live, backfill, test and second-provider prices into one feed."""
    return feeds.unify_feeds(
        read_table(spark, data_dir, "lake_documents"),
        read_table(spark, data_dir, "flat_records"),
    )


def build_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the quote table as one nested envelope per poll and summarise each envelope."""
    envelopes = documents.build_envelopes(read_table(spark, data_dir, "quotes"))
    return documents.envelope_summaries(
        overwrite_table(envelopes, work_folder(spark, "envelopes"))
    )
