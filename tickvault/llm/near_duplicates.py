"""Near-duplicate detection by weighted Jaccard similarity of word shingles, using BagMinHash LSH.

Two texts share an edge if their shingle multisets meet the similarity threshold, and each connected component is a
duplicate class. Texts whose signatures match in a band share a bucket. Every pair in a bucket is either connected or
ruled out exactly, without ever materializing all of the bucket's pairs:

1. Exact duplicates are collapsed into one node.
2. Each bucket member is compared with the bucket's minimum node, which resolves near-identical groups in linear time.
3. If the other members still span multiple components, they are compared in bounded-size tiles, which emit only the
   edges that merge components. Members of a bucket's largest component are not compared with each other.
4. A bucket that would need many tiles, e.g. because many unrelated texts share a passage, is first split into
   families (sub-buckets) by an exact prefix filter.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from tickvault.execution import lookup, materialize
from tickvault.llm.arrays import RaggedArray
from tickvault.llm.bagminhash import (
    band_keys,
    occurrences,
    hash_shingles,
    compute_signatures,
)
from tickvault.llm.copies import digest, repeat_rows, row_key
from tickvault.llm.tasks import Columns, sanitized_text, with_computed_columns
from tickvault.operators.components import connected_components
from tickvault.operators.joins import join_summary

# Per-text overhead added to the shingle count when sizing blocks, so the number of short texts is also bounded.
_TEXT_WEIGHT = 256
_MAX_UNSPLIT_BLOCKS = 4
_LINKS_PER_TASK = 2**19


class SimilarityConfig(NamedTuple):
    """Similarity threshold and LSH search parameters.

    With the defaults, the LSH false negative rate is 1 in 150,000 for a pair exactly at the threshold and 1 in
    40 million at similarity 0.85. A tile compares two blocks of about ``block_shingles`` shingles each.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 30
    slots_per_band: int = 5
    block_shingles: int = 2**18

    def sets(self, texts: pa.Array) -> RaggedArray:
        return occurrences(hash_shingles(texts, self.shingle_words))

    def reached(
        self, overlap: np.ndarray, left_size: np.ndarray, right_size: np.ndarray
    ) -> np.ndarray:
        return overlap / (left_size + right_size - overlap) >= self.threshold


def near_duplicate_classes(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``(doc_id, class_id)`` for each input row, where ``class_id`` is the minimum ``doc_id`` in the class.

    Words are split on ASCII whitespace and compared without normalization. A text shorter than one shingle matches
    only texts with the same words, so null, empty and blank texts form one class. Duplicate rows are preserved. An id
    with multiple texts may belong to multiple classes, and a class whose ids are all null has a null ``class_id``.
    """
    return _classified_rows(documents, similarity).select("doc_id", "class_id")


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row with the minimum id from each of the ``near_duplicate_classes``, preserving all columns."""
    is_canonical = col("leads_class") & col("doc_id").eqNullSafe(col("class_id"))
    copy_plan = (
        _classified_rows(documents, similarity)
        .groupBy(
            row_key([col("doc_id"), col("content")]).alias("key"),
            is_canonical.cast("int").alias("copies"),
        )
        .agg(count("*").alias("rows"))
    )
    return repeat_rows(
        documents, row_key([col("doc_id"), digest(sanitized_text())]), copy_plan
    )


def find_spanning_edges(
    sets: RaggedArray, components: np.ndarray, similarity: SimilarityConfig
) -> list[tuple[int, int]]:
    """Return the edges of a spanning forest over the ``components`` connected by similar ``sets``."""
    codes = pd.factorize(sets.values)[0]
    owners = np.repeat(components, sets.lengths)
    any_owner = np.empty_like(owners)
    is_shared = np.zeros(len(codes), bool)
    any_owner[codes] = owners
    is_shared[codes[any_owner[codes] != owners]] = True
    # Only shingles shared across components can overlap, so prune texts with too few of them to reach the threshold.
    shared = RaggedArray(codes, sets.offsets).where(is_shared[codes])
    candidates = np.flatnonzero(
        similarity.reached(shared.lengths, sets.lengths, shared.lengths)
    )
    if not len(candidates):
        return []
    shared = shared.take(candidates)
    sizes = sets.lengths[candidates]
    labels = components[candidates]
    _, first_rows, member_counts = np.unique(
        labels, return_index=True, return_counts=True
    )
    largest_component_row = first_rows[member_counts.argmax()]
    in_current_set = np.zeros(len(codes), bool)
    edges = []

    for row, elements in enumerate(shared):
        if labels[row] == labels[largest_component_row]:
            continue
        in_current_set[elements] = True
        is_similar = similarity.reached(
            shared.sums(in_current_set.take(shared.values)), sizes, sizes[row]
        )
        in_current_set[elements] = False
        labels_to_merge = np.setdiff1d(labels[is_similar], labels[row])
        edges += [(labels[row], other) for other in labels_to_merge]
        labels[np.isin(labels, labels_to_merge)] = labels[row]
    return edges


def find_component_roots(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of a ``(2, n)`` edge array and the minimum node of each one's connected component."""
    nodes, (left, right) = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return nodes, nodes[roots]


def _classified_rows(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's ``doc_id``, ``content`` digest, ``class_id`` and canonical-text flag ``leads_class``."""
    rows = documents.select("doc_id", sanitized_text().alias("text")).withColumn(
        "content", digest(col("text"))
    )
    bucketed = materialize(_with_lsh_buckets(rows, similarity))
    # Number distinct texts in order of minimum doc_id, so a component's minimum node carries its class id.
    nodes = materialize(
        bucketed.groupBy("content", "size", "buckets")
        .agg(F.min("doc_id").alias("first_id"))
        .orderBy(asc_nulls_last("first_id"), "content")
        .withColumn("node", monotonically_increasing_id())
    )
    roots = nodes.select(col("node").alias("root"), col("first_id").alias("root_id"))
    with_roots = nodes.join(
        _find_duplicate_components(rows, nodes, similarity).join(roots, "root"),
        "node",
        "left",
    )
    class_id = coalesce("root_id", "first_id")
    is_root = col("root").isNull()
    classes = with_roots.select(
        "content", class_id.alias("class_id"), is_root.alias("leads_class")
    )
    return bucketed.select("doc_id", "content").join(classes, "content")


def _with_lsh_buckets(rows: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def compute_buckets(texts: pa.Array) -> Columns:
        bags = hash_shingles(texts, similarity.shingle_words)
        bands = similarity.bands
        keys = band_keys(
            compute_signatures(bags, bands * similarity.slots_per_band), bands
        )
        buckets = RaggedArray(keys.ravel(), np.arange(len(bags) + 1) * bands)
        return {"size": bags.lengths, "buckets": buckets.to_lists(np.int64)}

    return with_computed_columns(
        rows, "size long, buckets array<long>", compute_buckets, col("text")
    ).drop("text")


def _find_duplicate_components(
    rows: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``(node, root)`` for each node that is not the minimum of its connected component."""
    members = nodes.select("node", "size", explode("buckets").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("peer"), count("*").alias("members")
    )
    shared_buckets = lookup(buckets.where("members > 1").drop("members"))
    candidates = materialize(
        members.join(shared_buckets, "bucket").where("node != peer")
    )

    candidate_nodes = candidates.select(
        explode(array("node", "peer")).alias("node")
    ).distinct()
    node_keys = lookup(
        nodes.join(candidate_nodes, "node").select(
            "node", "first_id", col("content").alias("held")
        )
    )
    join_condition = col("doc_id").eqNullSafe(col("first_id")) & (
        col("content") == col("held")
    )
    texts = materialize(
        rows.join(node_keys, join_condition).select("node", "text").distinct()
    )

    components = _contract_and_find_components(
        _verify_candidate_pairs(
            candidates.select("node", "peer").distinct(), texts, similarity
        )
    )
    assigned = candidates.join(components, "node", "left").withColumn(
        "component", coalesce("root", "node")
    )
    unresolved = _unresolved_bucket_members(assigned, similarity)
    max_blocks = unresolved.agg(F.max("other_blocks")).first()[0]
    if max_blocks is None:
        return components
    if max_blocks > _MAX_UNSPLIT_BLOCKS:
        oversized = col("other_blocks") > _MAX_UNSPLIT_BLOCKS
        families = _unresolved_bucket_members(
            _split_into_families(unresolved.where(oversized), texts, similarity),
            similarity,
        )
        unresolved = unresolved.where(~oversized).unionByName(families)
    return _contract_and_find_components(
        _find_edges_in_tiles(unresolved, texts, similarity).union(components)
    )


def _contract_and_find_components(links: DataFrame) -> DataFrame:
    """Run ``connected_components``, first contracting edges within bounded-size partitions to save iterations."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            nodes, roots = find_component_roots(
                np.array(pa.concat_batches(batches).columns)
            )
            yield pa.record_batch({"node": nodes, "peer": roots})

    links = materialize(links)
    partitioned = links.repartition(1 + links.count() // _LINKS_PER_TASK)
    return connected_components(
        partitioned.mapInArrow(contract_partition, "node long, peer long")
    )


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``(node, peer)`` pairs whose exact weighted Jaccard similarity meets the threshold."""

    def verify(left_texts: pa.Array, right_texts: pa.Array) -> Columns:
        peers = right_texts.dictionary_encode()
        left = similarity.sets(left_texts)
        right = similarity.sets(peers.dictionary).take(peers.indices)
        overlap = np.array(
            [
                len(np.intersect1d(*pair, assume_unique=True))
                for pair in zip(left, right)
            ]
        )
        return {"near": similarity.reached(overlap, left.lengths, right.lengths)}

    # Join the peer texts last: the rows are wide by then, so AQE can detect skew on a hot peer key.
    text_pairs = pairs.join(texts, "node").join(texts.toDF("peer", "peer_text"), "peer")
    checked = with_computed_columns(
        text_pairs, "near boolean", verify, col("text"), col("peer_text")
    )
    return checked.where("near").select("node", "peer")


def _unresolved_bucket_members(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the members of multi-component buckets, with the largest (``main``) component and the block counts."""
    members = members.select("bucket", "node", "size", "component")
    component_weights = members.groupBy("bucket", "component").agg(
        F.sum(col("size") + _TEXT_WEIGHT).alias("weight")
    )
    buckets = component_weights.groupBy("bucket").agg(
        F.max(struct("weight", "component"))["component"].alias("main"),
        ceil(F.max("weight") / similarity.block_shingles).alias("main_blocks"),
        ceil((F.sum("weight") - F.max("weight")) / similarity.block_shingles).alias(
            "other_blocks"
        ),
    )
    return materialize(
        join_summary(members, buckets.where("other_blocks > 0"), ["bucket"])
    )


def _split_into_families(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Split each bucket into one sub-bucket per family using prefix filtering. No edges are lost.

    With shingles ordered from rarest to most frequent, a text's prefix is one shingle longer than the number it could
    lose without falling below the threshold. Similar texts must share a prefix shingle (Chaudhuri, Ganti and Kaushik,
    2006). A family is a component of texts connected by prefix shingles.
    """

    def compute_shingles(text_batch: pa.Array) -> Columns:
        return {"elements": similarity.sets(text_batch).to_lists(np.int64)}

    member_texts = texts.join(members.select("node", "size").distinct(), "node")
    sets = with_computed_columns(
        member_texts, "elements array<long>", compute_shingles, col("text")
    )
    shingles = sets.select("node", "size", explode("elements").alias("element"))
    doc_freqs = shingles.groupBy("element").agg(
        count("*").alias("holders"), F.min("node").alias("peer")
    )
    freq_rank = row_number().over(
        Window.partitionBy("node").orderBy(desc("holders"), "element")
    )
    ranked = join_summary(
        shingles, doc_freqs.where("holders > 1"), ["element"]
    ).withColumn("place", freq_rank)
    prefixes = ranked.where(col("place") >= floor(col("size") * similarity.threshold))
    assigned = members.join(
        _contract_and_find_components(prefixes.select("node", "peer")), "node", "left"
    )
    return assigned.withColumn("bucket", xxhash64("bucket", coalesce("root", "node")))


def _find_edges_in_tiles(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find edges by comparing each pair of blocks in a bucket, skipping pairs within its main component."""

    def hash_to_block(num_blocks_col: str) -> Column:
        return pmod(xxhash64("node"), col(num_blocks_col))

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        sets = similarity.sets(tile["text"].combine_chunks())
        edges = np.array(
            find_spanning_edges(sets, tile["component"].to_numpy(), similarity),
            np.int64,
        ).reshape(-1, 2)
        return pa.table({"node": edges[:, 0], "peer": edges[:, 1]})

    in_main = col("component") == col("main")
    main_blocks = col("main_blocks")
    block = when(in_main, hash_to_block("main_blocks")).otherwise(
        main_blocks + hash_to_block("other_blocks")
    )
    partner_blocks = sequence(
        when(in_main, main_blocks).otherwise(0), main_blocks + col("other_blocks") - 1
    )
    replicated = members.join(texts, "node").withColumn(
        "partner", explode(array_remove(partner_blocks, block))
    )
    tile_keys = least(block, "partner").alias("low"), greatest(block, "partner").alias(
        "high"
    )
    tiles = replicated.select("bucket", *tile_keys, "component", "text").groupBy(
        "bucket", "low", "high"
    )
    return tiles.applyInArrow(find_tile_edges, "node long, peer long")
