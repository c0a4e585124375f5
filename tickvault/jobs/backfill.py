"""Backfill gaps from price history. Points are appended to the lake as envelopes and loaded by the regular pipeline."""

import logging
from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, to_date, unix_micros

from tickvault.execution import materialize
from tickvault.functions.text import matches_selection
from tickvault.operators.backfill import (
    DEFAULT_ASSETS,
    build_backfill_envelopes,
    filter_points_in_asset_gaps,
    filter_points_in_last_days,
    find_table_gap,
)
from tickvault.operators.responses import extract_history_points, parse_histories
from tickvault.schemas import AUTO_BACKFILL_SOURCE, MANUAL_BACKFILL_SOURCE
from tickvault.sources.lake import append_documents, open_envelope_lake
from tickvault.sources.tables import get_companion_location, overwrite_table

log = logging.getLogger(__name__)


def auto_backfill(
    quotes: DataFrame,
    histories: DataFrame,
    lake_path: str,
    now: datetime,
    assets: Collection[str] | None = DEFAULT_ASSETS,
) -> int:
    """If the quote table lags behind ``now``, append the missing points to the lake and return their count.

    Points already in the lake from an earlier run are skipped, even if they have not been loaded into the table yet.
    """
    watermark_cols = unix_micros("high_water_mark"), to_date("high_water_mark")
    gap = find_table_gap(quotes, now).select(*watermark_cols, "days_to_fetch").first()
    if gap is None:
        log.info("the quote table has no gap")
        return 0
    watermark_micros, first_day, days_to_fetch = gap
    points = extract_history_points(
        parse_histories(histories.where(matches_selection("asset_id", assets)))
    )
    missing_points = filter_points_in_last_days(points, now, days_to_fetch).where(
        unix_micros("ts") > watermark_micros
    )
    lake_table = open_envelope_lake(quotes.sparkSession, lake_path)
    if recent_days := lake_table.days(first_day):
        envelopes = lake_table.read(recent_days).where(
            col("source") == AUTO_BACKFILL_SOURCE
        )
        existing_points = envelopes.selectExpr(
            "response_id", "pos", "get(raw_data.id, 0) AS asset_id", "fetched_at AS ts"
        )
        missing_points = missing_points.join(
            existing_points, existing_points.columns, "anti"
        )
    return _append_backfill_points(missing_points, lake_path, AUTO_BACKFILL_SOURCE)


def manual_backfill(
    histories: DataFrame, lake_path: str, days: int | str = 1, assets: str | None = None
) -> DataFrame:
    """Append points from the last ``days`` days before each history request, even if they are already loaded.

    ``assets`` is a comma-separated list, or ``None`` for all assets. The ``injected`` and ``failed_responses`` counts
    per asset are written to ``<lake_path>_backfill_report`` and returned.
    """
    selected_histories = histories.where(
        matches_selection("asset_id", assets.split(",") if assets else None)
    )
    parsed = materialize(parse_histories(selected_histories).drop("body"))
    points = filter_points_in_last_days(
        extract_history_points(parsed, "requested_at"),
        col("requested_at"),
        _normalize_day_count(days),
    )
    _append_backfill_points(points, lake_path, MANUAL_BACKFILL_SOURCE)
    report = (
        points.select("asset_id", "ts")
        .unionByName(parsed.select("asset_id", "problem"), allowMissingColumns=True)
        .groupBy("asset_id")
        .agg(count("ts").alias("injected"), count("problem").alias("failed_responses"))
    )
    return overwrite_table(report, get_companion_location(lake_path, "backfill_report"))


def repair_gaps(quotes: DataFrame, histories: DataFrame, lake_path: str) -> DataFrame:
    """Append and return the history points that fall within gaps in each asset's quotes."""
    points = materialize(
        filter_points_in_asset_gaps(
            extract_history_points(parse_histories(histories)), quotes
        )
    )
    _append_backfill_points(points, lake_path, AUTO_BACKFILL_SOURCE)
    return points.select("asset_id", "ts", "price", "gap_start", "gap_end")


def _append_backfill_points(points: DataFrame, lake_path: str, source: str) -> int:
    appended_count = append_documents(
        open_envelope_lake(points.sparkSession, lake_path),
        build_backfill_envelopes(points, source),
    )
    log.info("injected %d points as %s", appended_count, source)
    return appended_count


def _normalize_day_count(days: int | str) -> int:
    text = str(days).strip()
    if text.isdecimal() and int(text) > 0:
        return int(text)
    log.warning("%r is not a positive number of days; using 1", days)
    return 1
