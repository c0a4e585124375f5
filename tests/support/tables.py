"""Helpers for building small input tables from Python rows."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickvault.schemas import INPUT_SCHEMAS

START = datetime(2025, 2, 1, tzinfo=UTC)


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from 2025-02-01 00:00 UTC."""
    return START + timedelta(**offset)


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named input schema. Missing columns are null. Requires an active SparkSession."""
    schema = to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[table_name]))
    decimal_cols = {field.name for field in schema if pa.types.is_decimal(field.type)}
    typed_rows = [
        {
            key: (
                Decimal(str(value))
                if key in decimal_cols and value is not None
                else value
            )
            for key, value in row.items()
        }
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, schema)


def make_df(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_dataset(output_dir: Path, **tables: Iterable[dict]) -> str:
    """Write every input table as Parquet and return the directory. Unspecified tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for table_name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)


def quote(
    asset: str | None, timestamp: datetime, price: object = 1, **fields: object
) -> dict:
    return {
        "asset_id": asset,
        "ingestion_timestamp": timestamp,
        "price_usd": price,
        **fields,
    }


def make_quotes_df(spark: SparkSession, *quotes: dict) -> DataFrame:
    """Build a quotes DataFrame, defaulting each row's ID to its 1-based position."""
    return make_df(
        spark,
        "quotes",
        [{"id": quote_id} | row for quote_id, row in enumerate(quotes, 1)],
    )


def message(message_id: int, value: dict | str | bytes | None) -> dict:
    payload = json.dumps(value) if isinstance(value, dict) else value
    return {
        "message_id": message_id,
        "topic_partition": 0,
        "topic_offset": message_id,
        "published_at": at(days=1, seconds=message_id),
        "value": payload.encode() if isinstance(payload, str) else payload,
    }


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows in order as tuples, or as scalars for a single column. Timestamps are in UTC."""
    rows = (df.select(*columns) if columns else df).toArrow().to_pylist()
    return [
        next(iter(row.values())) if len(row) == 1 else tuple(row.values())
        for row in rows
    ]
