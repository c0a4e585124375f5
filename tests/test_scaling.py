"""Tests for the physical plan properties that determine whether the operators scale."""

import re

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, timestamp_seconds

from tests.support.tables import at, make_df, quote, make_quotes_df, values
from tickvault import configure
from tickvault.execution import lookup, materialize
from tickvault.jobs import maintenance
from tickvault.operators.alerts import with_pending_at
from tickvault.operators.intraday import compute_rolling_metrics
from tickvault.operators.joins import (
    join_summary,
    prune_to_batch_keys,
    split_by_bloom_filter,
)
from tickvault.plans import (
    alerting,
    analytics,
    dashboard,
    ingestion,
    lake,
    operations,
    transport,
)
from tickvault.sources.tables import TableLayout, Table, overwrite_table
from tickvault.sources.warehouse import open_quote_table


@pytest.fixture
def cramped(spark) -> SparkSession:
    """Return a session with low AQE thresholds, so hundreds of KB behave like hundreds of MB on a cluster."""
    session = configure(spark.newSession())
    session.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "2k")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "100k"
    )
    session.conf.set("spark.sql.shuffle.partitions", "40")
    return session


@pytest.fixture
def hourly_copies(spark, table) -> str:
    """Create a table of 48 hourly polls of 50 assets, with one duplicate of the first asset in each poll."""
    polls = [
        quote(f"asset-{asset}", at(hours=hour))
        for hour in range(48)
        for asset in (*range(50), 0)
    ]
    open_quote_table(spark, table).append(make_quotes_df(spark, *polls))
    return table


def track_shuffled_quotes(spark: SparkSession, monkeypatch) -> dict[str, int]:
    """Patch DataFrame to count the full-width quote rows joined on asset and timestamp, and those rebalanced by day."""
    df_class = type(spark.range(0))
    shuffle_counts = {"joined": 0, "gathered": 0}
    original_join = df_class.join
    original_hint = df_class.hint

    def spy_join(df, other, on, *how):
        if "total_supply" in df.columns and on == ["asset_id", "ingestion_timestamp"]:
            shuffle_counts["joined"] += df.count()
        return original_join(df, other, on, *how)

    def spy_hint(df, name, *parameters):
        if name == "rebalance":
            shuffle_counts["gathered"] += df.count()
        return original_hint(df, name, *parameters)

    monkeypatch.setattr("tickvault.operators.repairs.lookup", materialize)
    monkeypatch.setattr(df_class, "join", spy_join)
    monkeypatch.setattr(df_class, "hint", spy_hint)
    return shuffle_counts


def make_skewed_df(spark: SparkSession) -> DataFrame:
    return spark.range(150_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS id", "if(id % 3 = 0, 0, id) AS key"
    )


def final_plan(df: DataFrame, capsys) -> str:
    df.collect()
    df.explain("formatted")
    tree, _, details = capsys.readouterr().out.partition("\n\n\n")
    return tree.partition("== Initial Plan ==")[0] + details


def test_join_summary_splits_skewed_partitions(cramped, capsys):
    skewed_df = make_skewed_df(cramped)

    joined_df = join_summary(skewed_df, skewed_df.groupBy("key").count(), ["key"]).agg(
        F.max(col("id") % col("count"))
    )

    assert "skew=true" in final_plan(joined_df, capsys)


def test_long_series_is_sorted_across_multiple_tasks(cramped):
    evaluations_df = cramped.range(150_000, numPartitions=8).selectExpr(
        "'hot' AS key", "timestamp_seconds(id * 2) AS time", "id % 100 < 7 AS breach"
    )

    partition_counts_df = (
        with_pending_at(evaluations_df, ["key"], "time")
        .groupBy(spark_partition_id())
        .agg(count("pending_at"))
    )

    assert (
        max(row_count for _, row_count in partition_counts_df.collect()) < 150_000 / 5
    )


def test_rolling_metrics_use_one_shuffle_and_no_broadcast(spark, sample_data, capsys):
    result_df = analytics.rolling_24h_metrics(spark, sample_data)
    result_df.collect()
    result_df.explain()

    plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange hashpartitioning\(asset_id#\d+, slice#", plan)


def test_rolling_metrics_spread_duplicate_timestamps_across_partitions(cramped):
    quotes_df = make_skewed_df(cramped).selectExpr(
        "id",
        "'hot' AS asset_id",
        "timestamp_seconds(key * 10) AS ingestion_timestamp",
        "1 + pmod(id, 99) AS price_usd",
    )

    partition_counts = values(
        materialize(compute_rolling_metrics(quotes_df))
        .groupBy(spark_partition_id())
        .count(),
        "count",
    )

    assert sum(partition_counts) == 150_000
    assert max(partition_counts) < 150_000 / 5


def test_rolling_metrics_partition_count_scales_with_duplicates(spark):
    polls = [quote("a", at(hours=hour)) for hour in range(100)]

    base_partitions, tripled_partitions = (
        compute_rolling_metrics(
            make_quotes_df(spark, *polls * factor)
        ).rdd.getNumPartitions()
        for factor in (1, 3)
    )

    assert tripled_partitions == 3 * base_partitions


def test_lookup_is_broadcast_only_within_size_limit(cramped, capsys):
    skewed_df = make_skewed_df(cramped)
    counts_df = skewed_df.groupBy("key").count()

    def get_join_plan(lookup_df: DataFrame) -> str:
        joined_df = skewed_df.join(lookup(lookup_df, max_bytes=100_000), "key", "left")
        return final_plan(joined_df.agg(F.max("id"), F.max("count")), capsys)

    assert "BroadcastHashJoin" in get_join_plan(counts_df.where("count > 1"))
    assert "SortMergeJoin(skew=true)" in get_join_plan(counts_df)


@pytest.mark.parametrize(("limit", "remaining"), [(3, 3), (2, 100)])
def test_table_is_pruned_only_when_batch_keys_fit_broadcast_limit(
    spark, monkeypatch, limit, remaining
):
    monkeypatch.setattr("tickvault.operators.joins.MAX_BROADCAST_KEYS", limit)

    assert (
        prune_to_batch_keys(spark.range(100), spark.range(3), ["id"]).count()
        == remaining
    )


def test_configure_preserves_user_tuning_but_forces_utc(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "9m")
    session.conf.set("spark.sql.session.timeZone", "Europe/Paris")

    settings = configure(session).conf

    assert settings.get("spark.sql.files.openCostInBytes") == "9m"
    assert settings.get("spark.sql.session.timeZone") == "UTC"
    assert settings.get("spark.sql.autoBroadcastJoinThreshold") == "-1"


def test_skewed_day_partition_is_written_by_multiple_tasks(cramped, table):
    skewed_df = make_skewed_df(cramped).withColumn(
        "time", timestamp_seconds(col("key") % 30 * 86_400)
    )

    files = overwrite_table(skewed_df, table, TableLayout(day_of="time")).inputFiles()

    assert sum("day=1970-01-01" in file for file in files) > 2


def test_latest_timestamp_filter_is_pushed_down(spark, sample_data, capsys):
    plan = final_plan(dashboard.top_gainers(spark, sample_data), capsys)

    assert "TakeOrderedAndProject" in plan
    assert re.search(r"PushedFilters: .*EqualTo\(ingestion_timestamp", plan)
    assert "price_usd" not in plan


@pytest.mark.parametrize(
    "query",
    [
        lake.lake_preview,
        lake.lake_record_counts,
        lake.reconcile_lake_warehouse,
        lake.unify_price_feeds,
    ],
)
def test_lake_queries_prune_unused_nested_fields(spark, sample_data, capsys, query):
    assert not re.search(
        "ReadSchema: .*total_supply", final_plan(query(spark, sample_data), capsys)
    )


@pytest.mark.parametrize(
    "query",
    [
        ingestion.history_points,
        ingestion.top_n_universe,
        transport.approx_ingestion_latency,
    ],
)
def test_json_is_parsed_once(spark, sample_data, capsys, query):
    query(spark, sample_data).explain()

    assert capsys.readouterr().out.count("parseJson") == 1


@pytest.mark.parametrize(
    "query", [dashboard.latest_quote, analytics.daily_top_ten, analytics.max_drawdown]
)
def test_window_group_limit_is_applied_before_shuffle(
    spark, sample_data, capsys, query
):
    query(spark, sample_data).explain()

    assert re.search("WindowGroupLimit .*Partial", capsys.readouterr().out)


@pytest.mark.parametrize(
    "query",
    [alerting.alert_states, operations.service_availability, analytics.dominance_share],
)
def test_shared_input_reuses_exchange(spark, sample_data, capsys, query):
    assert "ReusedExchange" in final_plan(query(spark, sample_data), capsys)


@pytest.mark.parametrize(
    ("job", "wide_column", "shuffles"),
    [
        # One shuffle to deduplicate the lake quotes, and one for the existing rows in day partitions with corrections.
        (maintenance.merge_lake, "total_supply", 2),
        (maintenance.rebuild_quotes, "raw_data|total_supply", 1),
        (
            lambda df, table: maintenance.repair_backfill_symbols(
                df.sparkSession, table
            ),
            "total_supply",
            1,
        ),
        (
            lambda df, table: maintenance.deduplicate(df.sparkSession, table, table),
            "total_supply",
            1,
        ),
    ],
    ids=["merge", "rebuild", "repair", "deduplicate"],
)
def test_full_rows_are_shuffled_once_per_input_without_broadcasts(
    spark, table, monkeypatch, capsys, job, wide_column, shuffles
):
    backfilled = quote(
        "bitcoin", at(), symbol="bit", market_cap_usd=0, volume_24h_usd=0
    )
    live = quote("bitcoin", at(), symbol="btc", name="Bitcoin", market_cap_usd=1)
    open_quote_table(spark, table).append(make_quotes_df(spark, backfilled, live))
    documents_df = make_df(
        spark,
        "lake_documents",
        [{"doc_id": "d", "fetched_at": at(), "raw_data": [{"id": "bitcoin"}]}],
    )
    original_checkpoint = type(documents_df).checkpoint
    original_write = Table._write_files
    monkeypatch.setattr("tickvault.operators.repairs.lookup", materialize)
    monkeypatch.setattr(
        type(documents_df),
        "checkpoint",
        lambda df: df.explain("formatted") or original_checkpoint(df),
    )
    monkeypatch.setattr(
        Table,
        "_write_files",
        lambda self, df, *args: df.explain("formatted")
        or original_write(self, df, *args),
    )

    job(documents_df, table)

    assert (
        len(
            re.findall(
                rf"\) Exchange\nInput .*({wide_column})#", capsys.readouterr().out
            )
        )
        == shuffles
    )


@pytest.mark.parametrize(("words", "most_passing"), [(2**20, 1_010), (1, 20_001)])
def test_bloom_filter_split_preserves_all_rows_even_when_saturated(
    spark, monkeypatch, words, most_passing
):
    monkeypatch.setattr("tickvault.operators.joins._SIEVE_WORDS", words)
    df = spark.range(-1, 20_000).selectExpr("id", "nullif(id, -1) AS key")

    candidate_ids, unmatched_ids = (
        values(split_df, "id")
        for split_df in split_by_bloom_filter(df, df.where("key % 20 = 0"), ["key"])
    )

    assert sorted(candidate_ids + unmatched_ids) == list(range(-1, 20_000))
    assert set(range(0, 20_000, 20)) <= set(candidate_ids)
    assert len(candidate_ids) <= most_passing


def test_maintenance_shuffles_only_duplicated_quotes(spark, hourly_copies, monkeypatch):
    shuffle_counts = track_shuffled_quotes(spark, monkeypatch)

    counts = maintenance.maintain(spark, hourly_copies, at(days=2))

    assert counts == {"live": 2_400, "quarantine": 0, "archive": 0, "duplicate": 48}
    assert sorted(values(Table(spark, hourly_copies).read(), "id")) == [
        n for n in range(1, 2_449) if n % 51 != 1
    ]
    assert shuffle_counts == {"joined": 96, "gathered": 48}


def test_maintenance_writes_side_tables_without_rescanning_recent_partitions(
    spark, hourly_copies, monkeypatch
):
    invalid = quote("a", at(), -1, id=3_000)
    expired = quote("a", at(days=-400), id=3_001)
    Table(spark, hourly_copies).append(make_quotes_df(spark, invalid, expired))
    original_append, scanned_days = Table.append, {}

    def spy_append(side_table, df, load):
        scanned_days[side_table.location.rpartition("_")[2]] = {
            re.search("day=([^/]+)", file)[1] for file in df.inputFiles()
        }
        return original_append(side_table, df, load)

    monkeypatch.setattr(Table, "append", spy_append)
    counts = maintenance.maintain(spark, hourly_copies, at(days=2))

    assert counts == {"live": 2_400, "quarantine": 1, "archive": 1, "duplicate": 48}
    assert scanned_days == {
        "invalid": set(),
        "archive": {"2023-12-29"},
        "removed": set(),
    }


def test_deduplication_and_duplicate_counts_join_only_duplicated_quotes(
    spark, hourly_copies, monkeypatch
):
    shuffle_counts = track_shuffled_quotes(spark, monkeypatch)
    compacted_path = f"{hourly_copies}-compacted"

    maintenance.deduplicate(spark, hourly_copies, compacted_path)
    counts_by_id = dict(
        values(maintenance.read_deduplicated(spark, compacted_path), "id", "copies")
    )

    assert counts_by_id == {
        n: 1 if n % 51 else 2 for n in range(1, 2_449) if n % 51 != 1
    }
    assert shuffle_counts == {"joined": 96 + 48, "gathered": 2_400}
