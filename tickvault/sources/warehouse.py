"""The typed quote table."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tickvault import schemas
from tickvault.functions.times import as_utc
from tickvault.sources.tables import TableLayout, Table

# Partitioning by day speeds up time-range reads. Sorting by symbol within a day speeds up filters on symbol, and
# also on rank, since an asset's rank barely changes in a day.
QUOTE_LAYOUT = TableLayout(
    day_of="ingestion_timestamp", sort=("symbol", "ingestion_timestamp"), serial="id"
)


def open_quote_table(
    spark: SparkSession, location: str, schema: str = schemas.QUOTES_SCHEMA
) -> Table:
    """Open the quote table, creating it if it does not exist."""
    return Table(spark, location, QUOTE_LAYOUT).create(schema)


def next_quote_id(table: Table) -> int:
    """Return the next id after the highest one ever written to the table."""
    return (table.last_serial or 0) + 1


class QuoteSnapshot:
    """A snapshot of a quote table. Versioned tables use partition pruning; plain Parquet requires a full scan."""

    def __init__(self, spark: SparkSession, location: str):
        self.table = Table(spark, location)
        self._plain = (
            None
            if self.table.exists
            else spark.read.schema(schemas.QUOTES_SCHEMA).parquet(location)
        )

    def all(self) -> DataFrame:
        return self._read(None)

    def newest(self) -> DataFrame:
        """Read the partitions covering at least the table's last 24 hours."""
        return self._read(self.table.days()[-2:])

    def covering(self, start: datetime, end: datetime | None = None) -> DataFrame:
        """Read the partitions covering ``start`` to ``end``. The result may include quotes outside that range."""
        return self._read(
            self.table.days(
                as_utc(start).date(), as_utc(end).date() if end else date.max
            )
        )

    def _read(self, days: list[date] | None) -> DataFrame:
        return self.table.read(days) if self.table.exists else self._plain


def read_recent_quotes(spark: SparkSession, location: str) -> DataFrame:
    """Read the latest partitions of a quote table, for jobs that start from the high-water mark."""
    return QuoteSnapshot(spark, location).newest()
