"""Tests that compare each SQL-expressible query with its reference SQL on realistic, edge-case and empty datasets."""

from collections.abc import Iterator
from functools import partial
from importlib import import_module

import pytest

from tests.support.comparison import assert_matches_sql
from tests.support.tables import values
from tickvault.execution import run_concurrently
from tickvault.plans import ingestion, ingestion_sql, transport, transport_sql
from tickvault.plans.catalog import all_queries


def queries_with_sql() -> Iterator:
    for name, query in all_queries().items():
        if sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None):
            yield pytest.param(query, sql, id=name)


@pytest.fixture(scope="module")
def sessions(spark, sample_data, awkward_data, empty_data):
    """Create one session per dataset in a non-UTC time zone, which must not affect query results."""
    sessions_by_dataset = {
        data_dir: spark.newSession()
        for data_dir in (sample_data, awkward_data, empty_data)
    }
    for session in sessions_by_dataset.values():
        session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    return sessions_by_dataset


@pytest.mark.parametrize(("query", "sql"), list(queries_with_sql()))
def test_query_matches_reference_sql(spark, sessions, query, sql):
    def check_dataset(data_dir: str) -> None:
        assert_matches_sql(query(sessions[data_dir], data_dir), sql, data_dir)

    run_concurrently(
        spark, *(partial(check_dataset, data_dir) for data_dir in sessions)
    )


def test_ingested_listings_match_reference_sql_with_ids_in_response_order(
    spark, data_dir
):
    envelopes_df = ingestion.ingest_listings_to_lake(spark, data_dir)

    assert_matches_sql(
        envelopes_df.drop("doc_id"), ingestion_sql.LANDED_LISTINGS, data_dir
    )
    doc_ids = values(envelopes_df.orderBy("response_id"), "doc_id")
    assert doc_ids == sorted(set(doc_ids))


def test_ingested_flat_records_match_reference_sql_with_ids_in_position_order(
    spark, data_dir
):
    records_df = ingestion.ingest_flat_feed_to_lake(spark, data_dir)

    assert_matches_sql(
        records_df.drop("doc_id"), ingestion_sql.LANDED_FLAT_RECORDS, data_dir
    )
    doc_ids = values(records_df.orderBy("response_id", "pos"), "doc_id")
    assert doc_ids == sorted(set(doc_ids))


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (ingestion.flat_feed_to_warehouse, ingestion_sql.APPENDED_FLAT_QUOTES),
        (transport.stream_quotes_to_database, transport_sql.QUOTES_IN_DATABASE),
    ],
    ids=["flat feed", "database"],
)
def test_loaded_quotes_match_reference_sql_with_unique_non_null_ids(
    spark, sessions, query, sql
):
    def check_dataset(data_dir: str) -> None:
        quotes_df = query(sessions[data_dir], data_dir)
        assert_matches_sql(quotes_df.drop("id"), sql, data_dir)
        ids = values(quotes_df, "id")
        assert len(ids) == len(set(ids) - {None})

    run_concurrently(
        spark, *(partial(check_dataset, data_dir) for data_dir in sessions)
    )
