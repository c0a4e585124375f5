"""End-to-end tests that run and chain jobs through the CLI."""

import json
import os

import pytest

from tests.support.tables import at, quote, values, write_dataset
from tickvault.cli import main
from tickvault.jobs.dashboard import read_panel
from tickvault.sources.datasets import read_rows
from tickvault.sources.tables import Table


def test_cli_options_are_passed_to_job(spark, sample_data, table):
    main(
        [
            "price-crash",
            f"{sample_data}/quotes.parquet",
            table,
            "--assets",
            "bitcoin,solana",
            "--hold",
            "0",
        ]
    )

    episodes_df = read_rows(spark, table)
    assert set(values(episodes_df, "asset_id")) == {"bitcoin", "solana"}
    assert values(episodes_df, "firing_at") == values(episodes_df, "pending_at")


def test_scheduled_evaluations_update_alert_states(spark, tmp_path, table, progress):
    data_dir = write_dataset(
        tmp_path / "data", quotes=[quote("a", at(), id=1, change_percent_24h=-3)]
    )
    input_paths = [f"{data_dir}/quotes.parquet", f"{data_dir}/health_samples.parquet"]

    for minute in (9, 10, 10, 15):
        main(
            [
                "evaluate-rules",
                *input_paths,
                f"{tmp_path}/evaluations",
                "--now",
                at(minutes=minute).isoformat(),
            ]
        )
    main(
        [
            "track-alert-states",
            f"{tmp_path}/evaluations",
            table,
            progress,
            "--every",
            "once",
        ]
    )

    assert read_rows(spark, f"{tmp_path}/evaluations").count() == 9
    assert sorted(values(read_rows(spark, table), "alertname", "eval_ts", "state")) == [
        ("IngestionLagging", at(minutes=9), "pending"),
        ("IngestionLagging", at(minutes=15), "firing"),
        ("IngestionStalled", at(minutes=10), "pending"),
        ("IngestionStalled", at(minutes=15), "firing"),
    ]


def test_query_writes_result_to_table(spark, sample_data, table):
    main(["query", "top_gainers", sample_data, "--table", table])

    assert sorted(values(read_rows(spark, table), "position")) == [1, 2, 3, 4, 5]
