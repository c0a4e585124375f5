"""Parse the secondary provider's flat records and compare them with the primary provider's quotes."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    explode,
    last,
    lit,
    posexplode,
    sequence,
    struct,
    to_json,
    trim,
    try_parse_json,
    try_variant_get,
    when,
)

from tickvault.execution import once
from tickvault.functions.numbers import parse_number, percent_change
from tickvault.functions.times import HOUR, MINUTE, floor_time, parse_time
from tickvault.operators.joins import join_summary
from tickvault.operators.quotes import (
    TIME_COLUMN,
    filter_asset_quotes,
    deduplicate_by_timestamp,
)

POLL_INTERVAL = 3 * MINUTE


def cast_flat_records(records: DataFrame) -> DataFrame:
    """Cast the price and timestamp of flat records. Unparseable values become null."""
    return records.select(
        "doc_id",
        col("id").alias("asset_id"),
        "symbol",
        "name",
        parse_number(col("priceusd")).alias("price_usd"),
        parse_time(trim("ingestion_timestamp"), "T").alias("timestamp"),
    )


def records_to_documents(records: DataFrame) -> DataFrame:
    """Serialize flat records to JSON documents, omitting null fields."""
    return records.select(
        "doc_id", to_json(struct(*records.drop("doc_id").columns)).alias("document")
    )


def documents_to_records(documents: DataFrame) -> DataFrame:
    """Parse JSON documents into flat records, tolerating missing or extra fields.

    Imported documents may store the price as ``priceusd`` instead of ``priceUsd``.
    """

    def get_field(name: str) -> Column:
        return try_variant_get("fields", f"$.{name}", "string").alias(name)

    price = coalesce(
        get_field("priceUsd"), when(col("response_id").isNull(), get_field("priceusd"))
    ).alias("priceusd")
    parsed = documents.withColumn("fields", once(try_parse_json("document")))
    return parsed.select(
        "doc_id",
        get_field("id"),
        get_field("symbol"),
        get_field("name"),
        price,
        get_field("ingestion_timestamp"),
    )


def unify_feeds(documents: DataFrame, records: DataFrame) -> DataFrame:
    """Union envelope elements and flat records into one price feed, without filtering or deduplicating."""
    envelope_feed = documents.select(
        "doc_id",
        "source",
        "fetched_at",
        posexplode(
            arrays_zip(
                *(
                    f"raw_data.{name}"
                    for name in ("id", "symbol", "current_price", "market_cap")
                )
            )
        ),
    ).select(
        lit("envelope").alias("feed"),
        "doc_id",
        "pos",
        "source",
        col("col.id").alias("asset_id"),
        "col.symbol",
        col("col.current_price").alias("price_usd"),
        "col.market_cap",
        col("fetched_at").alias("observed_at"),
    )
    flat_feed = cast_flat_records(records).select(
        lit("flat").alias("feed"),
        "doc_id",
        lit(0).alias("pos"),
        "asset_id",
        "symbol",
        "price_usd",
        col("timestamp").alias("observed_at"),
    )
    return envelope_feed.unionByName(flat_feed, allowMissingColumns=True)


def compute_provider_spread(
    records: DataFrame, quotes: DataFrame, max_age: timedelta = 10 * MINUTE
) -> DataFrame:
    """Compare each flat price with the asset's latest quote as of that time, ignoring quotes older than ``max_age``.

    The as-of join sorts the distinct timestamps of both sides together, partitioned by asset and time slice (an hour,
    or ``max_age`` if longer). A quote that is still valid at the start of the next slice is replicated into it, so
    slices can be processed independently.
    """
    flat_prices = _filter_priced_records(records).select(
        "doc_id",
        "asset_id",
        col("timestamp").alias("observed_at"),
        col("price_usd").alias("flat_price"),
    )
    slice_length = max(HOUR, max_age)
    valid_slices = sequence(
        floor_time(TIME_COLUMN, slice_length),
        col(TIME_COLUMN) + lit(max_age),
        lit(slice_length),
    )
    candidate_quotes = deduplicate_by_timestamp(
        filter_asset_quotes(quotes, "price_usd"), "id", "price_usd"
    ).select(
        "asset_id",
        explode(valid_slices).alias("slice"),
        col(TIME_COLUMN).alias("observed_at"),
        struct(TIME_COLUMN, "id", "price_usd").alias("offer"),
    )
    probe_keys = flat_prices.select(
        "asset_id",
        floor_time("observed_at", slice_length).alias("slice"),
        "observed_at",
    )
    as_of_window = (
        Window.partitionBy("asset_id", "slice")
        .orderBy("observed_at", col("offer").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matches = (
        candidate_quotes.unionByName(probe_keys.distinct(), allowMissingColumns=True)
        .withColumn("quote", last("offer", ignorenulls=True).over(as_of_window))
        .where(
            col("offer").isNull()
            & (col("quote")[TIME_COLUMN] >= col("observed_at") - lit(max_age))
        )
        .selectExpr(
            "asset_id",
            "observed_at",
            "quote.id AS quote_id",
            "quote.price_usd AS quote_price",
        )
    )
    spread = percent_change(col("flat_price"), col("quote_price"))
    return join_summary(
        flat_prices, matches, ["asset_id", "observed_at"], "left"
    ).withColumn("spread_percent", spread)


def union_provider_prices(
    quotes: DataFrame, records: DataFrame, interval: timedelta = POLL_INTERVAL
) -> DataFrame:
    """Union both providers' valid prices as single-row partial totals for ``combine_totals``. Supports streaming."""
    primary_prices = filter_asset_quotes(quotes, "price_usd").select(
        "asset_id",
        floor_time(TIME_COLUMN, interval).alias("interval_start"),
        lit(1).alias("quotes"),
        col("price_usd").alias("quote_total"),
    )
    secondary_prices = _filter_priced_records(records).select(
        "asset_id",
        floor_time("timestamp", interval).alias("interval_start"),
        lit(1).alias("records"),
        col("price_usd").alias("flat_total"),
    )
    return primary_prices.unionByName(secondary_prices, allowMissingColumns=True)


def combine_totals(totals: DataFrame) -> DataFrame:
    """Aggregate each provider's price count and sum per asset and interval. Both are null if it has no prices yet."""
    return totals.groupBy("asset_id", "interval_start").agg(
        F.sum("quotes").alias("quotes"),
        F.sum("records").alias("records"),
        F.sum("quote_total").cast("decimal(38, 8)").alias("quote_total"),
        F.sum("flat_total").alias("flat_total"),
    )


def compute_interval_spread(totals: DataFrame) -> DataFrame:
    """Compute mean prices and their ratio from ``combine_totals`` output, where both providers have reported."""
    quote_price = col("quote_total").cast("double") / col("quotes")
    flat_price = col("flat_total") / col("records")
    return totals.dropna(subset=["quotes", "records"]).select(
        "asset_id",
        "interval_start",
        "quotes",
        "records",
        quote_price.alias("quote_price"),
        flat_price.alias("flat_price"),
        (flat_price / quote_price).alias("price_ratio"),
    )


def _filter_priced_records(records: DataFrame) -> DataFrame:
    return filter_asset_quotes(cast_flat_records(records), "price_usd").where(
        col("timestamp").isNotNull()
    )
