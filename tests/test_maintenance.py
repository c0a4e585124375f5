"""Tests for the output of table maintenance jobs, including failure recovery and idempotency."""

from collections import Counter
from contextlib import suppress
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col

from tests.support.comparison import assert_same_rows
from tests.support.stops import InjectedFailure, stopping
from tests.support.tables import at, make_df, quote, make_quotes_df, values
from tickvault.jobs import bars, maintenance, retention
from tickvault.operators.repairs import split_copies
from tickvault.sources.datasets import read_rows
from tickvault.sources.tables import (
    LoadId,
    RowCountError,
    Table,
    get_companion_location,
)
from tickvault.sources.warehouse import open_quote_table


def make_single_document_df(spark, *elements: dict | None):
    return make_df(
        spark,
        "lake_documents",
        [{"doc_id": "d", "fetched_at": at(), "raw_data": list(elements)}],
    )


def test_rebuild_overwrites_table_and_assigns_contiguous_ids_to_valid_rows(
    spark, table
):
    maintenance.rebuild_quotes(
        make_single_document_df(spark, {"id": "old"}, {"symbol": "s" * 21}), table
    )
    elements = [
        {"id": "a", "ath": float("nan")},
        {"id": "b"},
        {"id": "c", "ath": 1e16},
        None,
    ]

    assert maintenance.rebuild_quotes(
        make_single_document_df(spark, *elements), table
    ) == (2, 2)

    assert sorted(values(read_rows(spark, table), "id", "pos", "asset_id")) == [
        (1, 1, "b"),
        (2, 3, None),
    ]
    assert sorted(
        values(
            read_rows(spark, get_companion_location(table, "lake_quarantine")),
            "asset_id",
            "field",
            "reason",
        )
    ) == [
        ("a", "ath", "not_finite"),
        ("c", "ath", "overflow"),
    ]


def test_merge_is_atomic_and_idempotent(spark, table):
    quotes_df = make_quotes_df(
        spark,
        quote("a", at(), 0),
        quote("a", at(), 0),
        quote("a", at(days=1), 7, id=40),
    )
    open_quote_table(spark, table).append(quotes_df)
    documents_df = make_single_document_df(
        spark,
        {"id": "a", "current_price": 1.0},
        {"id": "a"},
        {"id": "b", "current_price": 2.0},
    )

    with stopping(after_versions=0), pytest.raises(InjectedFailure):
        maintenance.merge_lake(documents_df, table)
    assert_same_rows(read_rows(spark, table).toArrow(), quotes_df.toArrow())

    changes_df = maintenance.merge_lake(documents_df, table)
    assert sorted(values(changes_df)) == [
        (1, "updated"),
        (2, "updated"),
        (41, "inserted"),
    ]

    assert maintenance.merge_lake(documents_df, table).isEmpty()
    assert sorted(values(read_rows(spark, table), "id", "price_usd")) == [
        (1, None),
        (2, None),
        (40, 7),
        (41, 2),
    ]


def test_deduplication_recovers_from_failure_and_is_idempotent(spark, table):
    open_quote_table(spark, table).append(
        make_quotes_df(spark, *[quote("a", at())] * 3, *[quote(None, at())] * 2)
    )

    with stopping(after_versions=2), pytest.raises(InjectedFailure):
        maintenance.deduplicate(spark, table, table)
    assert (
        read_rows(spark, table).count(),
        read_rows(spark, get_companion_location(table, "removed")).count(),
    ) == (5, 2)
    maintenance.deduplicate(spark, table, table)
    files_before = read_rows(spark, table).inputFiles()

    assert maintenance.deduplicate(spark, table, table) == 0
    assert read_rows(spark, table).inputFiles() == files_before
    assert sorted(
        values(maintenance.read_deduplicated(spark, table), "id", "copies")
    ) == [(3, 3), (4, 1), (5, 1)]
    assert sorted(
        values(
            read_rows(spark, get_companion_location(table, "removed")), "id", "kept_id"
        )
    ) == [(1, 3), (2, 3)]


def test_deduplication_accumulates_copy_counts_and_skips_unaffected_partitions(
    spark, table
):
    open_quote_table(spark, table).append(
        make_quotes_df(spark, *[quote("a", at())] * 2, quote("a", at(days=1)))
    )
    maintenance.deduplicate(spark, table, table)
    quote_table = Table(spark, table)
    files_before = set(quote_table.read().inputFiles())
    quote_table.append(make_quotes_df(spark, quote("a", at(), id=4)))

    assert maintenance.deduplicate(spark, table, table) == 1

    assert sorted(
        values(maintenance.read_deduplicated(spark, table), "id", "copies")
    ) == [(3, 1), (4, 3)]
    assert len(files_before & set(read_rows(spark, table).inputFiles())) == 1


def test_deduplication_preserves_concurrent_appends(spark, table, monkeypatch):
    open_quote_table(spark, table).append(
        make_quotes_df(spark, *[quote("a", at())] * 2)
    )

    def split_with_concurrent_append(quotes_df):
        open_quote_table(spark, table).append(
            make_quotes_df(spark, quote("b", at(), id=3))
        )
        return split_copies(quotes_df)

    monkeypatch.setattr(
        "tickvault.operators.repairs.split_copies", split_with_concurrent_append
    )
    maintenance.deduplicate(spark, table, table)

    assert sorted(values(read_rows(spark, table), "id")) == [2, 3]


def test_symbol_repair_leaves_other_data_unchanged(spark, table):
    backfilled_quote = quote(
        "bitcoin",
        at(),
        5,
        symbol="bit",
        name="Bitcoin",
        market_cap_usd=0,
        volume_24h_usd=0,
        doc_id="d",
    )
    other_quotes = [
        quote("bitcoin", at(), symbol="xbt", name="Old", market_cap_usd=9),
        quote("bitcoin", at(days=1), symbol="btc", name="New", market_cap_usd=9),
        backfilled_quote | {"asset_id": "bitless"},
    ]
    open_quote_table(spark, table).append(
        make_quotes_df(spark, backfilled_quote, *other_quotes)
    )

    report_df = maintenance.repair_backfill_symbols(spark, table)

    assert sorted(values(report_df, "id", "changed")) == [(1, True), (4, False)]
    expected_df = make_quotes_df(
        spark, backfilled_quote | {"symbol": "btc", "name": "New"}, *other_quotes
    )
    assert_same_rows(read_rows(spark, table).toArrow(), expected_df.toArrow())


def test_validation_routes_each_quote_to_exactly_one_table(spark, table):
    open_quote_table(spark, table).append(
        make_quotes_df(
            spark, quote("a", at()), quote(None, at(), -1), quote("a", at(), -2)
        )
    )

    violation_counts = maintenance.validate(spark, table, table)

    assert {rule: count for rule, count in violation_counts.items() if count} == {
        "missing_asset_id": 1,
        "negative_price": 2,
    }
    assert values(read_rows(spark, table), "id") == [1]
    assert sorted(
        values(
            read_rows(spark, get_companion_location(table, "invalid")), "id", "rules"
        )
    ) == [
        (2, ["missing_asset_id", "negative_price"]),
        (3, ["negative_price"]),
    ]


def test_retention_archives_rows_exactly_once_after_failure(spark, table, tmp_path):
    archive_location = str(tmp_path / "archive")
    quotes_df = make_quotes_df(
        spark, *(quote("a", at(hours=hour)) for hour in (-30, 5, 6, 7, 90))
    )
    open_quote_table(spark, table).append(quotes_df)

    with stopping(after_versions=2), pytest.raises(InjectedFailure):
        retention.archive_before(Table(spark, table), archive_location, at(hours=6))
    assert (
        read_rows(spark, table).count(),
        read_rows(spark, archive_location).count(),
    ) == (5, 2)

    reports = [
        retention.archive_before(Table(spark, table), archive_location, at(hours=7))
        for _ in range(2)
    ]

    assert reports == [(4, 3, 1), (1, 0, 1)]
    assert sorted(values(read_rows(spark, table), "id")) == [4, 5]
    assert_same_rows(
        read_rows(spark, table).union(read_rows(spark, archive_location)).toArrow(),
        quotes_df.toArrow(),
    )


def test_retention_deletes_nothing_on_row_count_mismatch(
    spark, table, tmp_path, monkeypatch
):
    archive_location = str(tmp_path / "archive")
    original_append = Table.append
    open_quote_table(spark, table).append(make_quotes_df(spark, quote("a", at())))
    monkeypatch.setattr(
        Table, "append", lambda self, df, load: original_append(self, df.limit(0), load)
    )

    with pytest.raises(RowCountError):
        retention.archive_before(Table(spark, table), archive_location, at(days=1))

    assert read_rows(spark, table).count() == 1


def test_year_before_handles_leap_day():
    assert retention.year_before(datetime(2024, 2, 29, 6, tzinfo=UTC)) == datetime(
        2023, 2, 28, 6, tzinfo=UTC
    )


def test_late_arriving_load_writes_only_affected_bar_and_is_idempotent(spark, table):
    initial_quotes = (
        quote("a", at(hours=5), 5),
        quote("b", at(), 2),
        quote("a", at(days=1), 6),
    )
    quotes_df = make_quotes_df(spark, *initial_quotes, quote("a", at(hours=1), 9))
    bars.update_daily_bars(quotes_df.where(col("id") < 4), table, LoadId("monday"))
    files_before = set(read_rows(spark, table).inputFiles())

    for _ in range(2):
        bars.update_daily_bars(
            quotes_df.where(col("id") == 4), table, LoadId("backfill")
        )

    assert sorted(values(bars.read_bars(spark, table))) == [
        ("a", at().date(), 9, 9, 5, 5, 2),
        ("a", at(days=1).date(), 6, 6, 6, 6, 1),
        ("b", at().date(), 2, 2, 2, 2, 1),
    ]
    assert (
        spark.read.parquet(
            *set(read_rows(spark, table).inputFiles()) - files_before
        ).count()
        == 1
    )


@pytest.mark.parametrize("target", ["table", "clean"])
def test_validation_rerun_preserves_quarantined_rows(spark, table, tmp_path, target):
    open_quote_table(spark, table).append(
        make_quotes_df(spark, quote("a", at()), quote(None, at()), quote("a", at(), -2))
    )

    for _ in range(2):
        maintenance.validate(spark, table, f"{tmp_path}/{target}")

    assert values(read_rows(spark, f"{tmp_path}/{target}"), "id") == [1]
    assert sorted(values(read_rows(spark, f"{tmp_path}/{target}_invalid"), "id")) == [
        2,
        3,
    ]


def test_rows_reconcile_across_rebuilds_loads_and_failures(spark, table):
    def get_prices_by_destination() -> dict[str, list]:
        tables = {
            destination: Table(spark, location)
            for destination, location in maintenance.get_maintenance_paths(
                table
            ).items()
        }
        return {
            destination: sorted(values(output_table.read(), "price_usd"))
            for destination, output_table in tables.items()
            if output_table.exists
        }

    def rebuild(base_price: int) -> set[int]:
        """Rebuild with one row per destination and return their prices, which identify them as IDs 1-4 are reused."""
        polls = {
            "old": (at(days=-400), [base_price]),
            "recent": (at(), [-base_price, base_price + 1, base_price + 2]),
        }
        documents = [
            {
                "doc_id": doc_id,
                "fetched_at": fetched_at,
                "raw_data": [{"id": "a", "current_price": price} for price in prices],
            }
            for doc_id, (fetched_at, prices) in polls.items()
        ]
        maintenance.rebuild_quotes(make_df(spark, "lake_documents", documents), table)
        return {base_price, -base_price, base_price + 1, base_price + 2}

    loaded_prices = rebuild(10)
    assert maintenance.maintain(spark, table, at()) == {
        "live": 1,
        "quarantine": 1,
        "archive": 1,
        "duplicate": 1,
    }
    loaded_prices = loaded_prices - {12} | rebuild(20) | {30}
    quote_table = Table(spark, table)
    quote_table.append(
        quote_table.conform(make_quotes_df(spark, quote("a", at(), 30, id=5)))
    )

    for _ in range(6):
        with stopping(after_versions=1, just_before_next=False), suppress(
            InjectedFailure
        ):
            maintenance.maintain(spark, table, at())
        assert set().union(*get_prices_by_destination().values()) == loaded_prices

    maintenance.maintain(spark, table, at(), loaded=len(loaded_prices))
    assert get_prices_by_destination() == {
        "live": [30],
        "quarantine": [-20, -10],
        "archive": [10, 20],
        "duplicate": [11, 21, 22],
    }
    with pytest.raises(RowCountError):
        maintenance.maintain(spark, table, at(), loaded=len(loaded_prices) + 1)


def test_maintenance_routes_rows_with_null_timestamps_duplicate_ids_or_multiple_violations(
    spark, table
):
    expired_timestamp = at(days=-400)
    rows_by_destination = {
        "live": [
            *[quote("a", at(), id=2)] * 2,
            quote("a", at(), id=None),
            quote("a", None, id=4),
            quote("a", None, id=5),
            quote("a", retention.year_before(at(hours=6)), id=6),
        ],
        "quarantine": [
            quote("a", at(), -1, id=0),
            quote("a", at(), None, id=3),
            quote("a", expired_timestamp, -1, id=7),
            *[quote(None, None, id=8)] * 2,
        ],
        "archive": [
            quote("a", expired_timestamp, id=9),
            quote("a", expired_timestamp, id=10),
            quote("a", retention.year_before(at()), id=11),
        ],
        "duplicate": [quote("a", at(), id=1)] * 2,
    }
    open_quote_table(spark, table).append(
        make_quotes_df(
            spark, *(row for rows in rows_by_destination.values() for row in rows)
        )
    )

    for _ in range(2):
        maintenance.maintain(spark, table, at(hours=6))

        for destination, location in maintenance.get_maintenance_paths(table).items():
            assert Counter(values(read_rows(spark, location), "id")) == Counter(
                row["id"] for row in rows_by_destination[destination]
            )
    assert read_rows(spark, get_companion_location(table, "invalid")).columns == [
        *read_rows(spark, table).columns,
        "rules",
    ]
