"""Quote table maintenance jobs: rebuild, merge, deduplicate, repair and validate.

Every job is safe to rerun after an interruption at any point, and preserves the table schema.
"""

import logging
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from tickvault import schemas
from tickvault.execution import run_concurrently
from tickvault.functions.times import as_utc
from tickvault.jobs.moves import RowTransfer
from tickvault.jobs.retention import is_expired, split_expired, year_before
from tickvault.operators import repairs
from tickvault.operators.conversion import quotes_from_lake, rejected
from tickvault.operators.quality import (
    CONSISTENCY_RULES,
    violates_rules,
    split_by_rules,
)
from tickvault.operators.quotes import TIME_COLUMN
from tickvault.operators.ranking import number_rows
from tickvault.sources.datasets import read_rows
from tickvault.sources.tables import (
    TableLayout,
    LoadId,
    RowCountError,
    Table,
    get_companion_location,
)
from tickvault.sources.versions import get_qualified_path
from tickvault.sources.warehouse import QUOTE_LAYOUT, next_quote_id, open_quote_table

log = logging.getLogger(__name__)

# Writer names under which a table records the last version processed by each job.
_DEDUPLICATED = "deduplicated"
_MAINTAINED = "maintained"


class RebuildReport(NamedTuple):
    accepted: int
    rejected: int


def rebuild_quotes(documents: DataFrame, table: str) -> RebuildReport:
    """Overwrite the quote table with a full reload from the lake.

    Rejected elements are written to ``<table>_lake_quarantine`` with the failing field and reason. The table is
    overwritten only if the accepted and rejected counts add up to the lake's element count.
    """
    spark = documents.sparkSession
    quote_table = open_quote_table(spark, table, schemas.QUOTES_WITH_LINEAGE_SCHEMA)
    quarantine_table = Table(spark, get_companion_location(table, "lake_quarantine"))
    headers = repairs.validate_documents(documents)
    numbered_df, rejected_count, element_count = run_concurrently(
        spark,
        lambda: repairs.extract_lake_quotes_with_ids(documents, headers),
        lambda: quarantine_table.replace(rejected(quotes_from_lake(headers), "doc_id")),
        lambda: headers.agg(F.sum("elements")).first()[0] or 0,
    )
    accepted_count = quote_table.replace(
        quote_table.conform(numbered_df), expected_rows=element_count - rejected_count
    )
    log.info(
        "rebuilt %s: %d accepted, %d rejected", table, accepted_count, rejected_count
    )
    return RebuildReport(accepted_count, rejected_count)


def merge_lake(documents: DataFrame, table: str) -> DataFrame:
    """Upsert the lake's quotes into the table, and return the ``id`` and ``action`` of the rows that changed.

    Only date partitions covered by the lake are read, and only those with updates are rewritten. Missing quotes are
    appended afterwards, so that streaming readers of the table receive them.
    """
    quote_table = open_quote_table(documents.sparkSession, table)
    lake_days = quote_table.days_of(
        documents.select(col("fetched_at").alias("ingestion_timestamp"))
    )
    corrections, missing_quotes = repairs.find_lake_corrections(
        quote_table.read(lake_days), documents
    )
    affected_days = quote_table.days_of(corrections)
    merged_df = repairs.apply_corrections(quote_table.read(affected_days), corrections)
    if affected_days:
        quote_table.replace(merged_df.drop("changed"), affected_days)
    inserts = number_rows(missing_quotes, "id", start=next_quote_id(quote_table))
    if not inserts.isEmpty():
        quote_table.append(quote_table.conform(inserts))
    updates = merged_df.where("changed").select("id", lit("updated").alias("action"))
    return updates.union(inserts.select("id", lit("inserted")))


def repair_backfill_symbols(spark: SparkSession, table: str) -> DataFrame:
    """Replace placeholder symbols and names in backfill rows with the real values, and return each row's outcome."""
    quote_table = Table(spark, table)
    identities = repairs.get_latest_identities(quote_table.read())
    repaired_df = repairs.repair_backfill_identities(
        quote_table.read().where(repairs.is_backfill()), identities
    )
    if affected_days := quote_table.days_of(repaired_df.where("changed")):
        quote_table.replace(
            quote_table.conform(
                repairs.repair_backfill_identities(
                    quote_table.read(affected_days), identities
                )
            ),
            affected_days,
        )
    return repaired_df.select(
        "id", "asset_id", "old_symbol", "symbol", "name", "changed"
    )


def deduplicate(spark: SparkSession, source: str, table: str) -> int:
    """Deduplicate ``source`` into ``table`` by asset and timestamp, and return the number of rows removed.

    Duplicates are first appended to ``<table>_removed``. When deduplicating in place, only the date partitions
    modified since the last run are scanned.
    """
    quote_table = Table(spark, table, QUOTE_LAYOUT)
    duplicate_table = Table(spark, get_maintenance_paths(table)["duplicate"])
    if _is_same_path(spark, source, table):
        transfer = RowTransfer(quote_table, duplicate_table)
        scanned_version = quote_table.version
        changed_days = _days_changed_since_last_run(quote_table, _DEDUPLICATED)
        split = repairs.split_copies(quote_table.read(changed_days))
        removed_count = transfer.resumed + transfer.run(
            split.undisturbed, split.removed, scattered=split.compared
        )
        quote_table.record(LoadId(_DEDUPLICATED, scanned_version))
    else:
        split = repairs.split_copies(read_rows(spark, source))
        removed_count = _write_split(
            quote_table, duplicate_table, split.kept, split.removed
        )
    log.info("compacted into %s: %d copies removed", table, removed_count)
    return removed_count


def read_deduplicated(spark: SparkSession, table: str) -> DataFrame:
    """Read a deduplicated table, adding each row's count before deduplication as ``copies``."""
    return repairs.with_copy_counts(
        read_rows(spark, table),
        read_rows(spark, get_maintenance_paths(table)["duplicate"]),
    )


def validate(
    spark: SparkSession,
    source: str,
    table: str,
    rules: dict[str, str] = CONSISTENCY_RULES,
) -> dict[str, int]:
    """Write the valid quotes from ``source`` to ``table``, and return the violation count for each rule.

    Invalid quotes are first appended to ``<table>_invalid``, which retains rows from earlier runs.
    """
    quote_table = Table(spark, table, QUOTE_LAYOUT)
    quarantine_table = Table(spark, get_maintenance_paths(table)["quarantine"])
    if _is_same_path(spark, source, table):
        transfer = RowTransfer(quote_table, quarantine_table)
        valid_df, invalid_df = split_by_rules(quote_table.read(), rules)
        transfer.run(valid_df, invalid_df)
    else:
        valid_df, invalid_df = split_by_rules(read_rows(spark, source), rules)
        _write_split(quote_table, quarantine_table, valid_df, invalid_df)
    violations = invalid_df.select(explode("rules").alias("rule"))
    counts = dict.fromkeys(rules, 0) | dict(
        violations.groupBy("rule").count().collect()
    )
    log.info("validated %s; broken rules: %s", table, counts)
    return counts


def maintain(
    spark: SparkSession, table: str, now: datetime, loaded: int | None = None
) -> dict[str, int]:
    """Validate, archive and deduplicate a table, and return row counts for the tables in ``get_maintenance_paths``.

    Only date partitions modified since the last run or at least a year old are processed, and each is rewritten at
    most once. The counts must add up to ``loaded`` (the total rows ever loaded) or, if omitted, to the total before
    the run.
    """
    layouts = {"archive": QUOTE_LAYOUT}
    tables = {
        name: Table(spark, location, layouts.get(name, TableLayout()))
        for name, location in get_maintenance_paths(table).items()
    }
    live = tables["live"]
    cutoff = year_before(as_utc(now))
    transfer = RowTransfer(*tables.values())

    def count_rows_by_table() -> dict[str, int]:
        count_actions = {
            name: tbl.read().count for name, tbl in tables.items() if tbl.exists
        }
        return dict(
            zip(count_actions, run_concurrently(spark, *count_actions.values()))
        )

    expected_count = sum(count_rows_by_table().values()) if loaded is None else loaded
    scanned_version = live.version
    # A transfer evaluates the outgoing rows twice, so they must not depend on a full table scan. Expired rows are read
    # from the old partitions only, and invalid rows are captured during the deduplication scan.
    old_days = live.days(last=cutoff.date())
    is_invalid = violates_rules()
    old_valid_df, _ = split_by_rules(live.read(old_days))
    _, expired_df = split_expired(old_valid_df, TIME_COLUMN, cutoff)
    unarchived_df = live.read(
        {*_days_changed_since_last_run(live, _MAINTAINED), *old_days}
    ).where(is_invalid | ~is_expired(TIME_COLUMN, cutoff))
    split = repairs.split_copies(unarchived_df, set_aside=is_invalid)
    _, invalid_df = split_by_rules(split.set_aside)
    transfer.run(
        split.undisturbed,
        invalid_df,
        expired_df,
        split.removed,
        scattered=split.compared,
    )
    live.record(LoadId(_MAINTAINED, scanned_version))

    counts = count_rows_by_table()
    if sum(counts.values()) != expected_count:
        raise RowCountError(
            f"{table} should account for {expected_count} rows, but holds {counts}"
        )
    return counts


def get_maintenance_paths(table: str) -> dict[str, str]:
    """Return the paths of the live table and its quarantine, archive and duplicate tables."""
    return {
        "live": table,
        "quarantine": get_companion_location(table, "invalid"),
        "archive": get_companion_location(table, "archive"),
        "duplicate": get_companion_location(table, "removed"),
    }


def _days_changed_since_last_run(table: Table, job: str) -> list[date]:
    return [
        day
        for day, version in table.day_versions().items()
        if version > table.last_load(job)
    ]


def _write_split(
    table: Table, companion_table: Table, retained_df: DataFrame, outgoing_df: DataFrame
) -> int:
    """Overwrite ``table`` with the retained rows and append any outgoing rows missing from ``companion_table``.

    The source is not modified.
    """
    new_rows = (
        outgoing_df
        if companion_table.is_empty
        else outgoing_df.exceptAll(companion_table.read().select(outgoing_df.columns))
    )
    return run_concurrently(
        table.spark,
        lambda: companion_table.append(new_rows),
        lambda: table.replace(retained_df),
    )[0]


def _is_same_path(spark: SparkSession, left: str, right: str) -> bool:
    return get_qualified_path(spark, left) == get_qualified_path(spark, right)
