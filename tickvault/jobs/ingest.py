"""Ingest provider responses into the lake. Rejected responses are written to ``<lake_path>_rejected``."""

import logging
from collections.abc import Collection
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from tickvault.execution import run_concurrently, materialize, spread
from tickvault.jobs.backfill import auto_backfill
from tickvault.operators import responses as landed
from tickvault.operators.backfill import DEFAULT_ASSETS
from tickvault.operators.feeds import cast_flat_records
from tickvault.sources.lake import LAKE_LAYOUT, append_documents, open_envelope_lake
from tickvault.sources.tables import TableLayout, LoadId, Table, get_companion_location
from tickvault.streaming.batches import for_each_batch

log = logging.getLogger(__name__)

PRICE_LAYOUT = TableLayout(day_of="timestamp", sort=("asset_id", "timestamp"))


class IngestReport(NamedTuple):
    inserted: int
    failed: int = 0
    malformed: int = 0


class CycleReport(NamedTuple):
    backfilled: int
    backfill_error: str | None
    live: IngestReport


class FlatEtlReport(NamedTuple):
    records: int
    preview: list[Row]


def ingest_listings(
    responses: DataFrame, lake_path: str, load_id: LoadId | None = None
) -> IngestReport:
    """Append one envelope per valid listing response, including retried pages and empty lists."""
    envelopes = landed.build_listing_envelopes(landed.parse_listings(responses))
    rejected_responses = landed.get_rejected_responses(
        landed.parse_listings(responses, element="boolean")
    )
    return append_to_lake(
        open_envelope_lake(responses.sparkSession, lake_path),
        envelopes,
        rejected_responses,
        load_id,
    )


def ingest_flat_feed(
    responses: DataFrame, lake_path: str, load_id: LoadId | None = None
) -> IngestReport:
    """Append one timestamped record per asset in the second provider's valid responses."""
    feed = landed.parse_flat_feed(responses)
    lake_table = Table(responses.sparkSession, lake_path, LAKE_LAYOUT)
    return append_to_lake(
        lake_table,
        landed.flat_records(feed),
        landed.get_rejected_responses(feed),
        load_id,
    )


def ingestion_cycle(
    quotes: DataFrame,
    histories: DataFrame,
    listings: DataFrame,
    lake_path: str,
    checkpoint_path: str,
    now: datetime,
    assets: Collection[str] | None = DEFAULT_ASSETS,
) -> CycleReport:
    """Run one scheduled cycle: backfill any gap, then ingest the live responses even if the backfill failed.

    ``listings`` is a streaming DataFrame, so each cycle resumes from the offset saved in ``checkpoint_path``.
    """
    backfilled_count, backfill_error = 0, None
    try:
        backfilled_count = auto_backfill(quotes, histories, lake_path, now, assets)
    except Exception as exc:
        log.exception("the backfill failed; going on with the live polls")
        backfill_error = str(exc)
    reports = [IngestReport(0)]
    for_each_batch(
        listings,
        checkpoint_path,
        lambda batch_df, load_id: reports.append(
            ingest_listings(spread(batch_df), lake_path, load_id)
        ),
    )
    return CycleReport(
        backfilled_count, backfill_error, IngestReport(*map(sum, zip(*reports)))
    )


def flat_etl(records: DataFrame, table: str, preview_rows: int = 5) -> FlatEtlReport:
    """Cast all flat records and append them to a price table. Not idempotent: a rerun appends them again."""
    prices = cast_flat_records(records).drop("doc_id")
    appended_count = Table(records.sparkSession, table, PRICE_LAYOUT).append(prices)
    report = FlatEtlReport(appended_count, prices.take(preview_rows))
    log.info("appended to %s: %s", table, report)
    return report


def append_to_lake(
    lake_table: Table,
    documents: DataFrame,
    rejected_responses: DataFrame,
    load_id: LoadId | None = None,
) -> IngestReport:
    """Append documents with newly assigned ids and quarantine the rejected responses."""

    def write_rejected() -> dict[str, int]:
        responses = materialize(rejected_responses)
        Table(
            lake_table.spark, get_companion_location(lake_table.location, "rejected")
        ).append(responses, load_id)
        return dict(responses.groupBy("reason").count().collect())

    inserted_count, counts_by_reason = run_concurrently(
        lake_table.spark,
        lambda: append_documents(lake_table, documents, load_id),
        write_rejected,
    )
    report = IngestReport(inserted_count, **counts_by_reason)
    log.info("landed responses: %s", report)
    return report
