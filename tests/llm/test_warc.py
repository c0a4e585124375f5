"""Tests for WARC round trips and fixity audits. All pages and file corruption are synthetic."""

import gzip
import shutil
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from tests.llm.support import prose
from tests.support.tables import at, values
from tickvault.llm.fixity import (
    audit_replica,
    build_trees,
    locate_corruption,
    read_trees,
)
from tickvault.llm.warc import index_warc, read_warc, write_warc

EDGE_CASE_PAGES = [
    (1, "https://example.com/é?q=a%20b", "<p>é</p>"),
    (2, "https://example.com/a b\r\nWARC-Type: forged", "\r\n\r\nWARC/1.1\r\n\r\n"),
    (3, "", ""),
    (4, "urn:x-unknown", prose(1, 300_000)),
    (5, "<https://example.com/>", None),
    *[(None, None, None)] * 2,
    *[(6, "https://example.com/", "twice")] * 2,
]


def make_pages_df(spark, pages):
    schema = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})
    pages_df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, page)) for page in pages], schema)
    )
    return pages_df.withColumns(
        dict.fromkeys(["serial", "file", "status"], lit("extra"))
    )


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    """Write five WARC files of about 1,000 records each and return their directory and catalog."""
    archive_dir = tmp_path_factory.mktemp("archive")
    pages = [
        (page_id, f"https://example.com/{page_id}", prose(page_id, 5))
        for page_id in range(5000)
    ]
    return archive_dir, write_warc(
        make_pages_df(spark, pages).repartition(5), str(archive_dir), at()
    )


@pytest.fixture
def replica(archive, tmp_path):
    return Path(shutil.copytree(archive[0], tmp_path / "replica"))


def flip(path: Path, offset: int) -> None:
    content = bytearray(path.read_bytes())
    content[offset] ^= 1
    path.write_bytes(content)


@pytest.mark.parametrize("pages", [EDGE_CASE_PAGES, []], ids=["odd", "none"])
def test_pages_round_trip_and_pass_audit(spark, table, pages):
    catalog_df = write_warc(
        make_pages_df(spark, pages).repartition(2), table, at(), file_bytes=500
    )

    assert Counter(
        values(read_warc(catalog_df, table), "page_id", "url", "html")
    ) == Counter(pages)
    assert len(set(values(catalog_df, "record_id"))) == len(pages)
    assert Counter(values(index_warc(spark, table))) == Counter(values(catalog_df))
    assert values(audit_replica(catalog_df, table, table), "status") == [
        "intact"
    ] * len(pages)


def test_writes_standard_records_and_reads_third_party_files(spark, tmp_path, table):
    [file_name] = values(
        write_warc(make_pages_df(spark, EDGE_CASE_PAGES[:1]), table, at()), "file"
    )
    header, block = gzip.decompress((Path(table) / file_name).read_bytes()).split(
        b"\r\n\r\n", 1
    )
    assert header.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:"
    )
    assert b"\r\nWARC-Date: 2025-02-01T00:00:00Z\r\n" in header
    assert header.endswith(b"Content-Length: %d" % (len(block) - 4))

    def make_record(warc_type: bytes, content: bytes) -> bytes:
        fields = (
            b"warc-type: %b\r\nWARC-Record-ID: <urn:%b>\r\nWARC-Target-URI: <http://example.org/>"
            % (warc_type, warc_type)
        )
        template = b"WARC/1.0\r\n%b\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n"
        return gzip.compress(template % (fields, len(content), content))

    (tmp_path / "crawl").mkdir()
    records = make_record(b"warcinfo", b"software: other"), make_record(
        b"response", b"HTTP/1.0 200 OK\r\n\r\nhi \xff"
    )
    (tmp_path / "crawl/a b.warc.gz").write_bytes(b"".join(records))
    catalog_df = index_warc(spark, f"{tmp_path}/crawl")
    assert values(catalog_df, "offset", "length") == [
        (0, len(records[0])),
        (len(records[0]), len(records[1])),
    ]
    assert values(read_warc(catalog_df, f"{tmp_path}/crawl"), "url", "html") == [
        ("http://example.org/", "hi �")
    ]


def test_audit_matches_byte_for_byte_comparison(spark, archive, replica):
    original_dir, catalog_df = archive
    corrupted_file, truncated_file, extended_file, missing_file, _ = sorted(
        replica.glob("*.warc.gz")
    )
    for offset in (0, 50_000, 50_001, -1):
        flip(corrupted_file, offset)
    truncated_file.write_bytes(truncated_file.read_bytes()[:-1000])
    extended_file.write_bytes(extended_file.read_bytes() + b"surplus")
    missing_file.unlink()
    contents = {
        path: path.read_bytes()
        for root in (original_dir, replica)
        for path in root.glob("*.warc.gz")
    }

    def get_expected_status(file_name: str, offset: int, length: int) -> str:
        original_bytes, replica_bytes = (
            contents.get(root / file_name, b"")[offset : offset + length]
            for root in (original_dir, replica)
        )
        return (
            "intact"
            if replica_bytes == original_bytes
            else {0: "missing", length: "altered"}.get(len(replica_bytes), "truncated")
        )

    null_offset_df = catalog_df.limit(1).withColumns(
        {"file": lit("elsewhere"), "offset": lit(None), "length": lit(1)}
    )
    audit_df = audit_replica(
        catalog_df.union(null_offset_df), str(original_dir), str(replica)
    )

    expected = [
        (*location, get_expected_status(*location))
        for location in values(catalog_df, "file", "offset", "length")
    ]
    expected += [
        (extended_file.name, len(contents[extended_file]) - 7, 7, "surplus"),
        ("elsewhere", None, 1, "unplaced"),
    ]
    assert Counter(values(audit_df, "file", "offset", "length", "status")) == Counter(
        expected
    )
    assert len({row[-1] for row in expected}) == 6


def test_file_absent_from_both_replicas_is_reported_missing(spark, table, tmp_path):
    catalog_df = write_warc(make_pages_df(spark, EDGE_CASE_PAGES[:2]), table, at())

    assert (
        values(
            audit_replica(catalog_df, f"{tmp_path}/gone", f"{tmp_path}/lost"), "status"
        )
        == ["missing"] * 2
    )


def test_merkle_traversal_visits_only_mismatched_branches(
    spark, archive, replica, tmp_path
):
    original_dir, catalog_df = archive
    file_name, offset = min(
        values(catalog_df.where("record_no = 300"), "file", "offset")
    )
    flip(replica / file_name, offset)
    build_trees(catalog_df, str(original_dir), f"{tmp_path}/kept")
    trusted_trees = read_trees(spark, f"{tmp_path}/kept")
    replica_trees = build_trees(catalog_df, str(replica), f"{tmp_path}/trees")
    assert trusted_trees.height == 3
    assert values(
        locate_corruption(trusted_trees, replica_trees), "file", "record_no"
    ) == [(file_name, 300)]

    # Corrupt every leaf digest: only leaves under the single mismatched branch should be detected.
    corrupted_nodes_df = replica_trees.nodes.withColumn(
        "digest", when(col("level") > 0, col("digest")).otherwise(lit(b""))
    )
    detected = values(
        locate_corruption(
            trusted_trees, replica_trees._replace(nodes=corrupted_nodes_df)
        ),
        "file",
        "record_no",
    )
    assert sorted(detected) == [(file_name, record_no) for record_no in range(288, 304)]
