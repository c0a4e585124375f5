"""Parse, validate and flatten landed provider responses.

The ``parse_*`` functions keep every response and add ``payload`` and ``problem``. The problem is ``failed`` for
any status other than 200, ``malformed`` if the body is not complete JSON of the expected type, and null otherwise.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count_if,
    create_map,
    desc,
    explode,
    expr,
    get,
    inline,
    lit,
    map_concat,
    map_filter,
    posexplode,
    timestamp_millis,
    to_json,
    try_parse_json,
    when,
)

from tickvault.execution import once
from tickvault.functions.times import HOUR, floor_time, format_time
from tickvault.functions.variants import (
    double_sql,
    int_sql,
    json_type,
    with_parsed_json,
)
from tickvault.operators.ranking import top_n_per_group
from tickvault.schemas import (
    DECIMAL_FIELDS,
    JSON_QUOTE_SCHEMA,
    LIVE_SOURCE,
    QUOTE_FIELDS,
    RANK_FIELD,
    TEXT_FIELDS,
)

# HTTP status codes.
_HTTP_OK = 200
_HTTP_TOO_MANY_REQUESTS = 429

# The first and last millisecond of the years 1 to 9999.
_EPOCH_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def parse_listings(responses: DataFrame, element: str = JSON_QUOTE_SCHEMA) -> DataFrame:
    """Parse listing bodies as arrays of quotes, each with the DDL type ``element``."""
    return _parse(responses, f"array<{element}>", col("payload"))


def parse_flat_feed(responses: DataFrame) -> DataFrame:
    """Parse the second provider's bodies, which have the form ``{"data": [asset, ...]}``."""
    return _parse(responses, "struct<data array<variant>>", col("payload.data"))


def parse_histories(responses: DataFrame) -> DataFrame:
    """Parse price-history bodies of the form ``{"prices": [[epoch milliseconds, price], ...]}``; the list is optional."""
    return _parse(responses, "struct<prices array<array<double>>>", col("payload"))


def get_rejected_responses(parsed_responses: DataFrame) -> DataFrame:
    """Return failed and malformed responses with their original columns and a rejection ``reason``."""
    return (
        parsed_responses.where(col("problem").isNotNull())
        .drop("payload")
        .withColumnRenamed("problem", "reason")
    )


def build_listing_envelopes(listings: DataFrame) -> DataFrame:
    """Build one lake envelope per valid response from ``parse_listings``."""
    fields_sql = ", ".join(
        [
            *(f"quote.{field.wire} AS {field.wire}" for field in TEXT_FIELDS),
            *(
                f"{double_sql(f'quote.{field.wire}')} AS {field.wire}"
                for field in DECIMAL_FIELDS
            ),
            f"{int_sql(f'quote.{RANK_FIELD.wire}')} AS {RANK_FIELD.wire}",
            "cast(NULL AS timestamp) AS ingestion_timestamp",
        ]
    )
    return listings.where(col("problem").isNull()).select(
        "response_id",
        lit(0).alias("pos"),
        lit(LIVE_SOURCE).alias("source"),
        "fetched_at",
        array_size("payload").alias("data_points"),
        expr(
            f"transform(payload, quote -> if(quote IS NULL, NULL, struct({fields_sql})))"
        ).alias("raw_data"),
        col("body").alias("raw_json"),
    )


def flat_records(feed: DataFrame) -> DataFrame:
    """Explode ``parse_flat_feed`` into one timestamped record per asset object. ``raw_json`` retains unknown fields."""
    asset_schema = "struct<id string, symbol string, name string, priceUsd string>"
    return (
        feed.select(
            "response_id",
            "fetched_at",
            posexplode("payload.data").alias("pos", "element"),
        )
        .withColumn("asset", once(col("element").try_cast(asset_schema)))
        .where(col("asset").isNotNull())
        .select(
            "response_id",
            "pos",
            "asset.id",
            "asset.symbol",
            "asset.name",
            col("asset.priceUsd").alias("priceusd"),
            format_time(col("fetched_at"), "T").alias("ingestion_timestamp"),
            "fetched_at",
            to_json("element").alias("raw_json"),
        )
    )


def build_flat_documents(feed: DataFrame) -> DataFrame:
    """Serialize each asset from ``parse_flat_feed`` as a JSON ``document`` with all fields plus its ingestion time."""
    fields = try_parse_json("raw_json").cast("map<string, variant>")
    timestamp_field = create_map(
        lit("ingestion_timestamp"), col("ingestion_timestamp").cast("variant")
    )
    merged_fields = map_concat(
        map_filter(fields, lambda name, _: name != "ingestion_timestamp"),
        timestamp_field,
    )
    return flat_records(feed).select(
        "response_id", "pos", to_json(merged_fields).alias("document")
    )


def extract_history_points(histories: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Extract timestamped prices from ``parse_histories``, skipping entries without a valid time or a second value."""
    epoch_millis = get("pair", 0)
    return (
        histories.select(
            "response_id",
            "asset_id",
            *passthrough_cols,
            posexplode("payload.prices").alias("pos", "pair"),
        )
        .where((array_size("pair") >= 2) & epoch_millis.between(*_EPOCH_MILLIS_RANGE))
        .select(
            "response_id",
            "pos",
            "asset_id",
            timestamp_millis(epoch_millis.try_cast("bigint")).alias("ts"),
            get("pair", 1).alias("price"),
            *passthrough_cols,
        )
    )


def profile_listing_fields(responses: DataFrame) -> DataFrame:
    """Profile the provider's quotes: occurrence count and first and last seen times per field and JSON type."""
    return (
        parse_listings(responses, element="map<string, variant>")
        .select("fetched_at", explode("payload").alias("quote"))
        .select("fetched_at", explode("quote").alias("field", "value"))
        .groupBy("field", json_type(col("value")).alias("json_type"))
        .agg(
            F.count("*").alias("occurrences"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
        .withColumn("known", col("field").isin([field.wire for field in QUOTE_FIELDS]))
    )


def rank_assets_per_poll(
    responses: DataFrame, count: int = 100, page: int = 1
) -> DataFrame:
    """Return one page of each poll's assets ranked by market cap. Duplicate assets keep their largest market cap."""
    market_caps = (
        parse_listings(responses, element="struct<id string, market_cap variant>")
        .select("fetched_at", inline("payload"))
        .select(
            "fetched_at",
            col("id").alias("asset_id"),
            expr(double_sql("market_cap")).alias("market_cap"),
        )
        .dropna()
        .groupBy("fetched_at", "asset_id")
        .agg(F.max("market_cap").alias("market_cap"))
    )
    return (
        top_n_per_group(
            market_caps, ["fetched_at"], [desc("market_cap"), "asset_id"], count * page
        )
        .where(col("position") > count * (page - 1))
        .select("fetched_at", "position", "asset_id", "market_cap")
    )


def summarise_call_health(
    listings: DataFrame, histories: DataFrame, flat_feed: DataFrame
) -> DataFrame:
    """Count total, timed-out, rate-limited, failed and malformed API calls per call type and hour."""
    parsed_by_kind = {
        "listing": parse_listings(listings, element="boolean"),
        "history": parse_histories(histories).withColumnRenamed(
            "requested_at", "fetched_at"
        ),
        "flat": parse_flat_feed(flat_feed),
    }
    calls = (
        parsed.select(lit(kind).alias("kind"), "fetched_at", "status_code", "problem")
        for kind, parsed in parsed_by_kind.items()
    )
    status = col("status_code")
    return (
        reduce(DataFrame.union, calls)
        .groupBy("kind", floor_time("fetched_at", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("calls"),
            count_if(status.isNull()).alias("timed_out"),
            count_if(status == _HTTP_TOO_MANY_REQUESTS).alias("rate_limited"),
            count_if(~status.isin(_HTTP_OK, _HTTP_TOO_MANY_REQUESTS)).alias("failed"),
            count_if(col("problem") == "malformed").alias("malformed"),
        )
    )


def _parse(responses: DataFrame, schema: str, required_field: Column) -> DataFrame:
    succeeded = col("status_code").eqNullSafe(_HTTP_OK)
    problem = when(~succeeded, "failed").when(required_field.isNull(), "malformed")
    return with_parsed_json(
        responses, "payload", when(succeeded, col("body")), schema
    ).withColumn("problem", problem)
