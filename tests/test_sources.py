"""Tests for landing files, external stores and the shared directory. Addresses and file contents are synthetic."""

import json
import os
from pathlib import Path
from unittest.mock import MagicMock, call

import pytest

from tests.support.tables import at, values
from tickvault.execution import materialize, shared_folder
from tickvault.sources import landed
from tickvault.sources.lake import next_doc_id_prefix
from tickvault.sources.tables import Table


def write_landing_files(landing_dir: Path, files: dict[str, str]) -> str:
    """Write files in the given order, with modification times one minute apart."""
    for minute, (name, text) in enumerate(files.items()):
        path = landing_dir / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
        os.utime(path, (at(minutes=minute).timestamp(),) * 2)
    return str(landing_dir)


def test_listing_files_are_numbered_in_arrival_order(spark, tmp_path):
    landing_dir = write_landing_files(
        tmp_path, {"z.json": "[\n]", "status=503/page=2/a.json": "busy"}
    )

    assert sorted(
        values(landed.to_poll_responses(landed.read_files(spark, landing_dir)))
    ) == [
        (1, at(), 1, 200, "[\n]"),
        (2, at(minutes=1), 2, 503, "busy"),
    ]


def test_history_asset_id_is_parsed_from_partition_path(spark, tmp_path):
    landing_dir = write_landing_files(
        tmp_path / "with space", {"asset_id=usd coin+/days=3/1.json": "{}"}
    )

    responses_df = landed.to_history_responses(landed.read_files(spark, landing_dir))

    assert values(responses_df) == [(1, "usd coin+", 3, at(), 200, "{}")]


@pytest.mark.parametrize(
    "last_id",
    ["", "67b913800000000000000000", "fffffff0aa", "ffffffffaa", "zebra", "é"],
)
def test_new_document_ids_sort_after_existing_ids(last_id):
    assert next_doc_id_prefix(last_id) + "0" > last_id


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    session = MagicMock()
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None

    session.conf.get.return_value = "hdfs:///shared/"
    assert shared_folder(session) == "hdfs:///shared"

    session.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session)


@pytest.mark.parametrize(
    ("in_use", "moved"),
    [(None, True), ("file:/elsewhere/1", True), ("hdfs://a/shared/1", False)],
)
def test_materialize_uses_configured_checkpoint_dir(in_use, moved):
    mock_df = MagicMock()
    mock_df.sparkSession.conf.get.return_value = "hdfs:///shared"
    spark_context = mock_df.sparkSession.sparkContext
    spark_context.getCheckpointDir.return_value = in_use

    materialize(mock_df)

    assert (
        spark_context.setCheckpointDir.call_args_list
        == [call("hdfs:///shared")] * moved
    )
