"""Ingestion plans that load provider responses into the lake and backfill gaps."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    lit,
    spark_partition_id,
)

from tickvault.execution import run_concurrently, work_folder
from tickvault.jobs import backfill as backfill_jobs
from tickvault.jobs import collections, ingest
from tickvault.operators import backfill, responses
from tickvault.operators.documents import element_count
from tickvault.operators.feeds import records_to_documents
from tickvault.plans.clock import RESUMED_AT
from tickvault.sources.datasets import (
    read_payloads,
    read_rows,
    read_table,
    stream_table,
    resolve_table_location,
)
from tickvault.sources.lake import (
    open_envelope_lake,
    open_flat_collection,
    import_documents,
)
from tickvault.sources.tables import Table, get_companion_location
from tickvault.sources.warehouse import (
    read_recent_quotes,
    next_quote_id,
    open_quote_table,
)


def ingest_listings_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the listing responses and return the stored envelopes with their asset IDs in order."""
    lake = work_folder(spark, "lake")
    ingest.ingest_listings(read_payloads(spark, data_dir, "listing_responses"), lake)
    asset_ids = array_join("raw_data.id", ",").alias("asset_ids")
    return read_rows(spark, lake).select(
        "response_id", "doc_id", "source", "fetched_at", "data_points", asset_ids
    )


def ingest_flat_feed_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the second provider's responses and return the stored records."""
    lake = work_folder(spark, "flat-lake")
    ingest.ingest_flat_feed(read_payloads(spark, data_dir, "flat_responses"), lake)
    return read_rows(spark, lake).select(
        "response_id",
        "pos",
        "doc_id",
        "id",
        "symbol",
        "name",
        "priceusd",
        "ingestion_timestamp",
    )


def batch_flat_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all flat records in one batch and return the price table."""
    table_path = work_folder(spark, "prices")
    ingest.flat_etl(read_table(spark, data_dir, "flat_records"), table_path)
    return read_rows(spark, table_path)


def flat_feed_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load existing flat records and new responses into a copy of the quote table and return the appended quotes."""
    quotes, records = (
        read_table(spark, data_dir, name) for name in ("quotes", "flat_records")
    )
    quote_table = open_quote_table(spark, work_folder(spark, "quotes"))
    collection = open_flat_collection(spark, work_folder(spark, "collection"))
    existing_documents = collection.conform(records_to_documents(records))
    run_concurrently(
        spark,
        lambda: quote_table.append(quotes),
        lambda: collection.append(existing_documents),
    )
    collections.load_flat_feed(
        read_payloads(spark, data_dir, "flat_responses"),
        collection.location,
        quote_table.location,
    )
    appended = read_rows(spark, quote_table.location).where(
        col("id") >= next_quote_id(quote_table)
    )
    return appended.select(
        "id", "asset_id", "symbol", "name", "price_usd", "ingestion_timestamp"
    )


def follow_document_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load a growing collection by cursor and summarise loaded and rejected quotes per document."""
    lake, table_path, checkpoint_dir = (
        work_folder(spark, name) for name in ("lake", "quotes", "progress")
    )
    documents = read_table(spark, data_dir, "lake_documents")
    id_partitions = (
        documents.select("doc_id")
        .repartitionByRange(3, "doc_id")
        .groupBy(spark_partition_id())
    )
    for max_doc_id in sorted(
        max_doc_id for _, max_doc_id in id_partitions.agg(F.max("doc_id")).collect()
    ):
        collections.follow_collection(
            documents.where(col("doc_id") <= max_doc_id),
            lake,
            checkpoint_dir,
            table_path,
        )
    collections.follow_collection(documents, lake, checkpoint_dir, table_path)

    load_metrics = count("*").alias("loaded"), F.sum("price_usd").alias("price_sum")
    quarantine = Table(
        spark, get_companion_location(table_path, "lake_quarantine")
    ).create("doc_id string")
    return (
        read_rows(spark, lake)
        .join(
            open_quote_table(spark, table_path)
            .read()
            .groupBy("doc_id")
            .agg(*load_metrics),
            "doc_id",
            "left",
        )
        .join(
            quarantine.read().groupBy("doc_id").agg(count("*").alias("rejected")),
            "doc_id",
            "left",
        )
        .fillna(0, ["loaded", "rejected"])
        .select("doc_id", "source", "fetched_at", "loaded", "rejected", "price_sum")
    )


def scheduled_ingestion_cycle(
    spark: SparkSession, data_dir: str, now: datetime = RESUMED_AT
) -> DataFrame:
    """Run one ingestion cycle on a copy of the lake and summarise the lake per source."""
    lake = work_folder(spark, "lake")
    checkpoint_dir = work_folder(spark, "progress")
    import_documents(read_table(spark, data_dir, "lake_documents"), lake)
    ingest.ingestion_cycle(
        _read_latest_quotes(spark, data_dir),
        read_payloads(spark, data_dir, "history_responses"),
        stream_table(spark, data_dir, "listing_responses", checkpoint_dir),
        lake,
        checkpoint_dir,
        now,
        assets=None,
    )
    return (
        read_rows(spark, lake)
        .groupBy("source")
        .agg(
            count("*").alias("documents"),
            count("response_id").alias("added"),
            F.sum(element_count()).alias("elements"),
            F.sum(coalesce("data_points", lit(0))).alias("data_points"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )


def auto_backfill(
    spark: SparkSession, data_dir: str, now: datetime = RESUMED_AT
) -> DataFrame:
    """Backfill all assets with history from the quote table's high-water mark to ``now`` and return the new quotes."""
    lake = work_folder(spark, "lake")
    histories = read_payloads(spark, data_dir, "history_responses")
    backfill_jobs.auto_backfill(
        _read_latest_quotes(spark, data_dir), histories, lake, now, assets=None
    )
    return _read_backfilled_quotes(spark, lake)


def manual_backfill(spark: SparkSession, data_dir: str, days: int = 1) -> DataFrame:
    """Backfill the last ``days`` days of every history response and return the new quotes."""
    lake = work_folder(spark, "lake")
    backfill_jobs.manual_backfill(
        read_payloads(spark, data_dir, "history_responses"), lake, days
    )
    return _read_backfilled_quotes(spark, lake)


def repair_gaps_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the gaps in each asset's quotes and return the inserted history points."""
    histories = read_payloads(spark, data_dir, "history_responses")
    return backfill_jobs.repair_gaps(
        read_table(spark, data_dir, "quotes"), histories, work_folder(spark, "lake")
    )


def gap_plan(
    spark: SparkSession, data_dir: str, now: datetime = RESUMED_AT
) -> DataFrame:
    """Return the number of days of history to fetch per default asset to bring the quote table up to date."""
    return backfill.plan_backfill(_read_latest_quotes(spark, data_dir), now)


def asset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than 15 minutes in each asset's quote history."""
    return backfill.find_asset_gaps(read_table(spark, data_dir, "quotes"))


def history_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the timestamped prices from all history responses."""
    return responses.extract_history_points(
        responses.parse_histories(read_payloads(spark, data_dir, "history_responses"))
    )


def top_n_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 assets by market cap for each poll, across its pages and retries."""
    return responses.rank_assets_per_poll(
        read_payloads(spark, data_dir, "listing_responses")
    )


def infer_listing_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types observed in raw quotes, with first-seen and last-seen timestamps."""
    return responses.profile_listing_fields(
        read_payloads(spark, data_dir, "listing_responses")
    )


def provider_call_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise provider API call outcomes per hour."""
    table_names = ("listing_responses", "history_responses", "flat_responses")
    return responses.summarise_call_health(
        *(read_payloads(spark, data_dir, name) for name in table_names)
    )


def _read_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_recent_quotes(spark, resolve_table_location(spark, data_dir, "quotes"))


def _read_backfilled_quotes(spark: SparkSession, lake: str) -> DataFrame:
    quote = col("raw_data")[0]
    value_cols = (
        quote[name].alias(name)
        for name in ("symbol", "name", "current_price", "market_cap", "total_volume")
    )
    envelopes = open_envelope_lake(spark, lake).read()
    return envelopes.select(
        "response_id",
        "pos",
        "source",
        "fetched_at",
        quote["id"].alias("asset_id"),
        *value_cols
    )
