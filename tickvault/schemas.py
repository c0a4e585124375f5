"""The platform's data model: quote field definitions and the schema of each layer."""

from typing import NamedTuple

from pyspark.sql.types import DataType, DecimalType, IntegerType, StringType

# Source tags that identify how an envelope was ingested into the lake.
LIVE_SOURCE = "CoinGecko"
AUTO_BACKFILL_SOURCE = "CoinGecko-Backfill"
MANUAL_BACKFILL_SOURCE = "Manual-Backfill"

PRICE_TYPE = DecimalType(24, 8)
AMOUNT_TYPE = DecimalType(24, 2)
PERCENT_TYPE = DecimalType(10, 4)


class QuoteField(NamedTuple):
    """Mapping from a quote field's name in JSON and the lake to its column in the quote table."""

    wire: str
    column: str
    type: DataType
    max_length: int | None = None

    @property
    def wire_type(self) -> str:
        return (
            "double" if isinstance(self.type, DecimalType) else self.type.simpleString()
        )


# The fourteen quote fields, in column order.
TEXT_FIELDS = (
    QuoteField("id", "asset_id", StringType(), max_length=100),
    QuoteField("symbol", "symbol", StringType(), max_length=20),
    QuoteField("name", "name", StringType(), max_length=100),
)
DECIMAL_FIELDS = (
    QuoteField("current_price", "price_usd", PRICE_TYPE),
    QuoteField("market_cap", "market_cap_usd", AMOUNT_TYPE),
    QuoteField("total_volume", "volume_24h_usd", AMOUNT_TYPE),
    QuoteField("price_change_percentage_24h", "change_percent_24h", PERCENT_TYPE),
    QuoteField("high_24h", "high_24h", PRICE_TYPE),
    QuoteField("low_24h", "low_24h", PRICE_TYPE),
    QuoteField("ath", "ath", PRICE_TYPE),
    QuoteField("ath_change_percentage", "ath_change_percentage", PERCENT_TYPE),
    QuoteField("circulating_supply", "circulating_supply", AMOUNT_TYPE),
    QuoteField("total_supply", "total_supply", AMOUNT_TYPE),
)
RANK_FIELD = QuoteField("market_cap_rank", "rank", IntegerType())
NUMBER_FIELDS = (*DECIMAL_FIELDS, RANK_FIELD)
QUOTE_FIELDS = (*TEXT_FIELDS, *NUMBER_FIELDS)
QUOTE_VALUE_COLUMNS = tuple(field.column for field in QUOTE_FIELDS)

_STORED_FIELDS_DDL = ", ".join(
    f"{field.column} {field.type.simpleString()}" for field in QUOTE_FIELDS
)
_WIRE_FIELDS_DDL = ", ".join(
    f"{field.wire} {field.wire_type}" for field in QUOTE_FIELDS
)

QUOTES_SCHEMA = (
    f"id bigint, {_STORED_FIELDS_DDL}, ingestion_timestamp timestamp, doc_id string"
)

# Quote schema with lineage columns for each row's source message and list position.
QUOTES_WITH_LINEAGE_SCHEMA = f"{QUOTES_SCHEMA}, message_id bigint, pos int"

# Schema for the initial JSON parse. Numeric fields stay variants so each loader can decide which values are valid.
JSON_QUOTE_SCHEMA = "struct<{}>".format(
    ", ".join(
        f"{field.wire} {'string' if field in TEXT_FIELDS else 'variant'}"
        for field in QUOTE_FIELDS
    )
)

LAKE_ELEMENT_SCHEMA = f"struct<{_WIRE_FIELDS_DDL}, ingestion_timestamp timestamp>"

DOCUMENTS_SCHEMA = f"doc_id string, source string, fetched_at timestamp, data_points int, raw_data array<{LAKE_ELEMENT_SCHEMA}>"

# Lake schema written by the jobs. ``raw_data`` holds the known fields, typed for queries; ``raw_json`` is the
# provider's list verbatim, including unknown fields. ``response_id`` and ``pos`` provide lineage to the landed response.
DOCUMENTS_WITH_LINEAGE_SCHEMA = (
    f"{DOCUMENTS_SCHEMA}, raw_json string, response_id bigint, pos int"
)

# The second provider's collection: JSON documents with varying fields. Imported documents have no response lineage.
FLAT_DOCUMENTS_SCHEMA = "doc_id string, document string, response_id bigint, pos int"

MESSAGES_SCHEMA = "message_id bigint, topic_partition int, topic_offset bigint, published_at timestamp, value binary"

# Schemas of a dataset's input tables, keyed by table name.
INPUT_SCHEMAS = {
    "quotes": QUOTES_SCHEMA,
    "lake_documents": DOCUMENTS_SCHEMA,
    "topic_messages": MESSAGES_SCHEMA,
    "listing_responses": "response_id bigint, fetched_at timestamp, page int, status_code int, body string",
    "history_responses": (
        "response_id bigint, asset_id string, days_asked int, requested_at timestamp, status_code int, body string"
    ),
    "flat_responses": "response_id bigint, fetched_at timestamp, status_code int, body string",
    "flat_records": "doc_id string, id string, symbol string, name string, priceusd string, ingestion_timestamp string",
    "health_samples": "ts timestamp, job string, instance string, up int",
    "alert_rules": (
        "alertname string, comparator string, threshold double, every_seconds int, hold_seconds int, "
        "no_data_state string, error_state string, severity string, summary string, description string"
    ),
    "rule_evaluations": "alertname string, instance string, job string, eval_ts timestamp, value double, error string",
    "alert_posts": (
        "post_id bigint, alertname string, instance string, job string, "
        "received_at timestamp, starts_at timestamp, ends_at timestamp"
    ),
    "log_lines": "path string, line_no int, line string",
}
