"""Tests for the SQLite sink used on clusters without a database server. Quotes and messages are synthetic."""

import sqlite3

import pytest

from tests.support.comparison import assert_matches_sql
from tests.support.tables import at, values
from tickvault.plans import transport, transport_sql

FAIL_AFTER_SEVEN_ROWS_SQL = """
CREATE TRIGGER stop BEFORE INSERT ON quotes WHEN (SELECT count(*) FROM quotes) = 7
BEGIN SELECT RAISE(ABORT, 'stopped for the test'); END
"""


def test_cluster_loads_entire_topic_without_database_server(
    spark, data_dir, tmp_path, monkeypatch
):
    session = spark.newSession()
    monkeypatch.setattr(session.sparkContext, "master", "yarn")
    monkeypatch.setattr("tickvault.execution.shared_folder", lambda _: str(tmp_path))

    loaded_df = transport.stream_quotes_to_database(session, data_dir)

    assert_matches_sql(loaded_df.drop("id"), transport_sql.QUOTES_IN_DATABASE, data_dir)
    ids = values(loaded_df, "id")
    assert len(ids) == len(set(ids) - {None})
