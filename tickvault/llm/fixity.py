"""Fixity audits of WARC replicas using Merkle trees.

Each file in a replica has its own tree. A leaf is the SHA-256 of one record's offset, length and stored bytes. A parent
node hashes up to 16 consecutive children, so it covers a byte range. Two replicas are compared from the roots down,
descending only into nodes that differ. Trees are Parquet tables of a few dozen bytes per record, so they can be built
close to the replica or saved at write time, and compared without access to the files.
"""

import hashlib
import struct
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    floor,
    lit,
    sequence,
    sha2,
    sort_array,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tickvault.execution import run_concurrently, lookup, materialize, work_folder
from tickvault.llm.files import exists, open_file
from tickvault.llm.tasks import iter_rows, prepare_workers
from tickvault.llm.warc import batch_catalog_records
from tickvault.sources.versions import get_qualified_path

FAN_OUT = 16

# Tasks hash batches of 256 consecutive records, each forming a complete subtree of this height.
_SUBTREE_HEIGHT = 2
# Domain separation prefixes, so that a leaf cannot be mistaken for an internal node.
_LEAF, _BRANCH = b"\x00", b"\x01"
_READ_BYTES = 8 * 2**20
_NODE_SCHEMA = pa.schema(
    {
        "level": pa.int32(),
        "file": pa.string(),
        "node": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "digest": pa.binary(),
        "file_bytes": pa.int64(),
    }
)


class MerkleTrees(NamedTuple):
    """Merkle tree nodes for all files. Level 0 has one leaf per record, and level ``height`` has one root per file.

    Every node also stores the actual file size in ``file_bytes``, which is null if the file is missing.
    """

    nodes: DataFrame
    height: int

    def level(self, level_number: int) -> DataFrame:
        return self.nodes.where(col("level") == level_number).drop("level")


def build_trees(
    catalog_df: DataFrame, replica_path: str, output_path: str
) -> MerkleTrees:
    """Build Merkle trees for the catalogued records in ``replica_path`` and write them to a new ``output_path``.

    Stored bytes are hashed without parsing, so corruption never fails the job. Catalog rows with a null location field
    are skipped, and duplicate rows count once.
    """
    spark = catalog_df.sparkSession
    prepare_workers(spark)
    replica_path, catalog_df = get_qualified_path(
        spark, replica_path
    ), _select_record_locations(catalog_df)
    height = _tree_height(catalog_df.agg(F.max("record_no")).first()[0] or 0)

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_subtree(replica_path, row["file"], row["records"])
            for row in iter_rows(batches)
        )

    subtrees_df = batch_catalog_records(
        catalog_df, FAN_OUT**_SUBTREE_HEIGHT
    ).mapInArrow(hash_partition, from_arrow_schema(_NODE_SCHEMA))
    subtrees_df.write.partitionBy("level").parquet(output_path)
    for level in range(_SUBTREE_HEIGHT, height):
        _build_parent_nodes(
            _load_trees(spark, output_path, height).level(level)
        ).write.parquet(f"{output_path}/level={level + 1}")
    return _load_trees(spark, output_path, height)


def read_trees(spark: SparkSession, path: str) -> MerkleTrees:
    """Read trees previously written by ``build_trees``."""
    trees = _load_trees(spark, path, _SUBTREE_HEIGHT)
    return trees._replace(
        height=trees.nodes.agg(F.max("level")).first()[0] or _SUBTREE_HEIGHT
    )


def locate_corruption(
    trusted_trees: MerkleTrees, replica_trees: MerkleTrees
) -> DataFrame:
    """Return the replica's corrupt ranges as ``file``, ``record_no``, ``offset``, ``length`` and ``status``.

    Both sets of trees must be built from the same catalog. A corrupt record is ``missing`` if its file is absent or
    ends before it, ``truncated`` if the file ends within it, and ``altered`` otherwise. Bytes past the end of the
    trusted file are reported as a ``surplus`` range with a null record number.
    """
    if trusted_trees.height != replica_trees.height:
        raise ValueError("the trees were built from different catalogs")

    def join_level(level: int, candidates_df: DataFrame | None = None) -> DataFrame:
        trusted_df, replica_df = trusted_trees.level(level), replica_trees.level(level)
        if candidates_df is not None:
            trusted_df, replica_df = (
                df.join(candidates_df, ["file", "node"], "semi")
                for df in (trusted_df, replica_df)
            )
        found_df = replica_df.select(
            "file",
            "node",
            col("digest").alias("found"),
            col("file_bytes").alias("found_bytes"),
        )
        return trusted_df.join(found_df, ["file", "node"])

    # Also check the file size: digests still match when both replicas have lost the same bytes.
    found_bytes = coalesce("found_bytes", lit(0))
    is_corrupt = (col("digest") != col("found")) | (found_bytes < col("end"))
    roots_df = materialize(join_level(trusted_trees.height))
    corrupt_df = roots_df.where(is_corrupt)
    for level in reversed(range(trusted_trees.height)):
        children = explode(
            sequence(col("node") * FAN_OUT, (col("node") + 1) * FAN_OUT - 1)
        )
        child_nodes_df = lookup(corrupt_df.select("file", children.alias("node")))
        corrupt_df = join_level(level, child_nodes_df).where(is_corrupt)

    status = when(found_bytes <= col("start"), "missing").when(
        found_bytes < col("end"), "truncated"
    )
    findings_df = corrupt_df.select(
        _finding_columns(
            col("node"), col("start"), col("end"), status.otherwise("altered")
        )
    )
    oversized_df = roots_df.where("found_bytes > file_bytes")
    return findings_df.union(
        oversized_df.select(
            _finding_columns(lit(None), col("file_bytes"), found_bytes, lit("surplus"))
        )
    )


def audit_replica(
    catalog_df: DataFrame, trusted_path: str, replica_path: str
) -> DataFrame:
    """Compare the files in ``replica_path`` with ``trusted_path``, and add or replace each catalog row's ``status``.

    The status is ``intact``, a status from ``locate_corruption``, or ``unplaced`` if a location field is null. Surplus
    ranges are appended as separate rows. An empty catalog returns no rows.
    """
    spark = catalog_df.sparkSession
    prepare_workers(spark)
    work_dir = work_folder(spark, "fixity")
    trees = run_concurrently(
        spark,
        lambda: build_trees(catalog_df, trusted_path, f"{work_dir}/trusted"),
        lambda: build_trees(catalog_df, replica_path, f"{work_dir}/replica"),
    )
    findings_df = lookup(locate_corruption(*trees))
    joined_df = catalog_df.drop("status").join(
        findings_df.drop("offset", "length"), ["file", "record_no"], "left"
    )
    status = when(_has_record_location(), coalesce("status", lit("intact"))).otherwise(
        "unplaced"
    )
    return joined_df.withColumn("status", status).unionByName(
        findings_df.where("record_no IS NULL"), allowMissingColumns=True
    )


def _has_record_location() -> Column:
    return expr(
        "file IS NOT NULL AND record_no IS NOT NULL AND `offset` IS NOT NULL AND length IS NOT NULL"
    )


def _select_record_locations(catalog_df: DataFrame) -> DataFrame:
    return catalog_df.where(_has_record_location()).select(
        "file", "record_no", "offset", "length"
    )


def _tree_height(max_record_no: int) -> int:
    height = _SUBTREE_HEIGHT
    while max_record_no >= FAN_OUT**height:
        height += 1
    return height


def _load_trees(spark: SparkSession, path: str, height: int) -> MerkleTrees:
    return MerkleTrees(
        spark.read.schema(from_arrow_schema(_NODE_SCHEMA)).parquet(path), height
    )


def _finding_columns(
    record_no: Column, start: Column, end: Column, status: Column
) -> list[Column]:
    location_cols = (
        record_no.alias("record_no"),
        start.alias("offset"),
        (end - start).alias("length"),
    )
    return [col("file"), *location_cols, status.alias("status")]


def _build_parent_nodes(nodes_df: DataFrame) -> DataFrame:
    ordered_digests = sort_array(collect_list(F.struct("node", "digest")))["digest"]
    hash_input = aggregate(
        ordered_digests,
        lit(_BRANCH),
        lambda acc, child_digest: concat(acc, child_digest),
    )
    parents_df = nodes_df.groupBy(
        "file", floor(col("node") / FAN_OUT).alias("parent")
    ).agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        unhex(sha2(hash_input, 256)).alias("digest"),
        F.max("file_bytes").alias("file_bytes"),
    )
    return parents_df.withColumnRenamed("parent", "node")


def _build_subtree(
    replica_path: str, filename: str, records: list[dict]
) -> pa.RecordBatch:
    """Build the lowest tree levels for one batch of consecutive records."""
    file_exists = exists(f"{replica_path}/{filename}")
    with (
        open_file(f"{replica_path}/{filename}") if file_exists else pa.BufferReader(b"")
    ) as file:
        file_metadata = {
            "file": filename,
            "file_bytes": file.size() if file_exists else None,
        }
        levels = [[_build_leaf(file, **record) for record in records]]
    for _ in range(_SUBTREE_HEIGHT):
        children_by_parent = {}
        for node in levels[-1]:
            children_by_parent.setdefault(node["node"] // FAN_OUT, []).append(node)
        levels.append(
            [
                _build_branch(parent_index, children)
                for parent_index, children in children_by_parent.items()
            ]
        )
    nodes = [
        node | file_metadata | {"level": level}
        for level, level_nodes in enumerate(levels)
        for node in level_nodes
    ]
    return pa.RecordBatch.from_pylist(nodes, _NODE_SCHEMA)


def _build_leaf(file: pa.NativeFile, record_no: int, offset: int, length: int) -> dict:
    hasher = hashlib.sha256(_LEAF + struct.pack(">qq", offset, length))
    end = min(offset + length, file.size())
    for start in range(offset, end, _READ_BYTES):
        hasher.update(file.read_at(min(_READ_BYTES, end - start), start))
    return {
        "node": record_no,
        "start": offset,
        "end": offset + length,
        "digest": hasher.digest(),
    }


def _build_branch(node_index: int, children: list[dict]) -> dict:
    digest = hashlib.sha256(
        _BRANCH + b"".join(child["digest"] for child in children)
    ).digest()
    return {
        "node": node_index,
        "start": children[0]["start"],
        "end": children[-1]["end"],
        "digest": digest,
    }
