"""Tests for dashboard panel parameters, row ordering and refresh publishing."""

from pathlib import Path

import pytest

from tests.support.stops import InjectedFailure, stopping
from tests.support.tables import at, quote, make_quotes_df, values
from tickvault.jobs import dashboard
from tickvault.operators import panels
from tickvault.plans.dashboard import price_history
from tickvault.sources.warehouse import open_quote_table


@pytest.fixture(scope="module")
def snapshot(spark):
    return make_quotes_df(
        spark,
        quote("up", at(), 1, symbol="b", change_percent_24h=5, rank=2),
        quote("unknown", at(), None, symbol=None, change_percent_24h=None, rank=None),
        quote("down", at(), 3, symbol="a", change_percent_24h=-3, rank=0),
    )


def test_top_gainers_sorts_nulls_first_unless_dropped(snapshot):
    assert values(panels.top_gainers(snapshot), "asset_id") == ["unknown", "up", "down"]
    assert values(
        panels.top_gainers(snapshot, count=1, drop_nulls=True), "asset_id"
    ) == ["up"]
    assert values(panels.top_losers(snapshot), "asset_id") == ["down", "up", "unknown"]


def test_market_overview_is_sorted_by_rank(snapshot):
    assert values(panels.market_overview(snapshot), "position", "band") == [
        (1, "red"),
        (2, "green"),
        (3, None),
    ]


@pytest.mark.parametrize(
    ("symbols", "expected"),
    [
        (None, [("a", False), ("b", True), (None, False)]),
        (["a", "B"], [("a", True)]),
        ([], []),
    ],
)
def test_symbol_filter_matches_all_when_unset_and_nothing_when_empty(
    snapshot, symbols, expected
):
    assert (
        values(panels.current_price(snapshot, symbols), "symbol", "displayed")
        == expected
    )


def test_price_history_has_inclusive_bounds_and_is_sorted_by_time(spark):
    quotes_df = make_quotes_df(
        spark,
        *(quote("a", at(hours=h), h, symbol="ab"[h == 3]) for h in (4, 0, 2, 5, 3, 1)),
    )

    assert values(panels.get_price_history(quotes_df), "value") == [2, 3, 4, 5]
    assert values(panels.get_price_history(quotes_df, end=at(hours=4)), "value") == [
        1,
        2,
        3,
        4,
    ]
    assert values(
        panels.get_price_history(quotes_df, ["a"], at(hours=2), at(hours=4)), "value"
    ) == [2, 4]


def test_row_exactly_ten_minutes_old_is_stale(snapshot):
    assert values(panels.compute_freshness(snapshot, at(minutes=10))) == [
        (3, at(), 0, True)
    ]
    assert values(
        panels.compute_freshness(snapshot, at(minutes=10, microseconds=-1))
    ) == [(3, at(), 3, False)]


def test_refresh_replaces_panels_atomically(spark, snapshot, table, tmp_path):
    location = str(tmp_path / "dashboard")
    quote_table = open_quote_table(spark, table)
    quote_table.append(snapshot)
    dashboard.refresh(spark, table, location)
    quote_table.append(
        make_quotes_df(
            spark,
            *(quote("new", at(hours=hour), symbol="n", id=hour) for hour in (71, 73)),
        )
    )

    with stopping(after_versions=0), pytest.raises(InjectedFailure):
        dashboard.refresh(spark, table, location)
    assert set(values(dashboard.read_displayed_quotes(spark, location), "id")) == {
        1,
        2,
        3,
    }

    dashboard.refresh(spark, table, location)
    assert (
        sorted(values(dashboard.read_displayed_quotes(spark, location), "id"))
        == [71] + [73] * 6
    )
    assert sorted(values(dashboard.read_panel(spark, location, "symbols"))) == list(
        enumerate([*"abn", None], 1)
    )


def test_price_history_prunes_day_partitions(spark, tmp_path):
    open_quote_table(spark, f"{tmp_path}/quotes").append(
        make_quotes_df(spark, *(quote("a", at(days=day)) for day in range(6)))
    )

    def get_scanned_days(**time_range) -> list[int]:
        files = price_history(spark, str(tmp_path), **time_range).inputFiles()
        return sorted(int(Path(file).parent.name[-2:]) for file in files)

    assert get_scanned_days() == [5, 6]
    assert get_scanned_days(end=at(days=2, hours=1)) == [2, 3]
    assert get_scanned_days(start=at(days=3)) == [4, 5, 6]


def test_refresh_reads_symbols_from_changed_partitions_only(spark, table, tmp_path):
    location = str(tmp_path / "dashboard")
    quote_table = open_quote_table(spark, table)
    quote_table.append(
        make_quotes_df(
            spark,
            *(
                quote("a", at(days=day), symbol=symbol)
                for day, symbol in enumerate("abcd")
            ),
        )
    )
    dashboard.refresh(spark, table, location)
    for file in Path(table).glob("*/*/day=2025-02-01/*.parquet"):
        file.write_bytes(b"damaged on purpose")
    quote_table.replace(
        make_quotes_df(spark, quote("a", at(days=1), symbol="x")), [at(days=1).date()]
    )

    dashboard.refresh(spark, table, location, start=at(days=1), end=at(days=2))

    assert sorted(
        values(dashboard.read_panel(spark, location, "symbols"), "symbol")
    ) == [*"acdx"]
    assert sorted(
        values(dashboard.read_panel(spark, location, "history"), "metric")
    ) == ["c", "x"]
