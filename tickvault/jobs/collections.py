"""Load document collections into the quote table: envelopes by cursor, and the second provider's flat documents."""

import logging
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tickvault import schemas
from tickvault.execution import run_concurrently, materialize
from tickvault.jobs.ingest import append_to_lake
from tickvault.operators import responses as landed
from tickvault.operators.conversion import (
    accepted,
    quotes_from_flat_records,
    quotes_from_lake,
    rejected,
)
from tickvault.operators.feeds import documents_to_records
from tickvault.operators.ranking import number_rows
from tickvault.sources.lake import open_envelope_lake, open_flat_collection
from tickvault.sources.tables import LoadId, Table, get_companion_location
from tickvault.sources.versions import AtomicJsonValue
from tickvault.sources.warehouse import next_quote_id, open_quote_table

log = logging.getLogger(__name__)


class LoadReport(NamedTuple):
    read: int
    appended: int
    rejected: int


def follow_collection(
    collection: DataFrame,
    lake_path: str,
    checkpoint_path: str,
    table: str | None = None,
) -> int:
    """Copy envelopes after the saved cursor to the lake, load their quotes into ``table`` and return the number copied.

    Each run checkpoints its id range before copying. After an interruption, the next run retries that range with the
    same load id before processing new documents. Rejected elements are written to ``<table>_lake_quarantine``.
    """
    checkpoint = AtomicJsonValue(collection.sparkSession, checkpoint_path)
    state = checkpoint.value or {
        "writer": uuid.uuid4().hex,
        "number": 0,
        "cursor": None,
        "done": True,
    }
    copied_count = 0

    def get_documents_after(cursor: str | None) -> DataFrame:
        return (
            collection if cursor is None else collection.where(col("doc_id") > cursor)
        )

    def process_batch(state: dict) -> int:
        documents = materialize(
            get_documents_after(state["after"]).where(col("doc_id") <= state["cursor"])
        )
        count = _copy_envelopes(
            documents, lake_path, table, LoadId(state["writer"], state["number"])
        )
        checkpoint.save(state | {"done": True})
        return count

    open_envelope_lake(collection.sparkSession, lake_path)
    if not state["done"]:
        copied_count += process_batch(state)
    if (
        max_doc_id := get_documents_after(state["cursor"])
        .agg(F.max("doc_id"))
        .first()[0]
    ) is not None:
        next_batch = {
            "number": state["number"] + 1,
            "after": state["cursor"],
            "cursor": max_doc_id,
            "done": False,
        }
        copied_count += process_batch(checkpoint.save(state | next_batch))
    log.info("copied %d documents into %s", copied_count, lake_path)
    return copied_count


def load_flat_feed(
    responses: DataFrame, collection_path: str, table: str
) -> LoadReport:
    """Ingest the second provider's responses, then append its entire collection to the shared quote table.

    Rejected responses go to ``<collection_path>_rejected`` and rejected records to ``<table>_flat_quarantine``. Like
    ``ingest.flat_etl``, this job has no checkpoint and is not idempotent: a rerun appends everything again.
    """
    collection_table = open_flat_collection(responses.sparkSession, collection_path)
    feed = landed.parse_flat_feed(responses)
    append_to_lake(
        collection_table,
        landed.build_flat_documents(feed),
        landed.get_rejected_responses(feed),
    )
    report = _load_converted(
        quotes_from_flat_records(documents_to_records(collection_table.read())),
        table,
        "flat_quarantine",
    )
    log.info("appended to %s: %s", table, report)
    return report


def _copy_envelopes(
    documents: DataFrame, lake_path: str, table: str | None, load_id: LoadId
) -> int:
    lake_table = open_envelope_lake(documents.sparkSession, lake_path)
    actions = [lambda: lake_table.append(lake_table.conform(documents), load_id)]
    if table:
        actions.append(
            lambda: _load_converted(
                quotes_from_lake(documents), table, "lake_quarantine", load_id
            )
        )
    return run_concurrently(documents.sparkSession, *actions)[0]


def _load_converted(
    converted_df: DataFrame,
    table: str,
    quarantine_suffix: str,
    load_id: LoadId | None = None,
) -> LoadReport:
    spark = converted_df.sparkSession
    quote_table = open_quote_table(spark, table, schemas.QUOTES_WITH_LINEAGE_SCHEMA)
    numbered_df = number_rows(converted_df, "id", start=next_quote_id(quote_table))
    appended_count, rejected_count = run_concurrently(
        spark,
        lambda: quote_table.append(quote_table.conform(accepted(numbered_df)), load_id),
        lambda: Table(spark, get_companion_location(table, quarantine_suffix)).append(
            rejected(numbered_df, "doc_id"), load_id
        ),
    )
    return LoadReport(appended_count + rejected_count, appended_count, rejected_count)
