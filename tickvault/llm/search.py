"""Exact top-k inner-product search, pruned by norms and rotated partial inner products (after Li et al., 2017).

Candidates are scanned in descending norm order, and the Cauchy-Schwarz inequality gives two pruning rules:

- a query terminates early once its norm times the next candidate's norm is below its k-th best score;
- a pair is skipped if its leading partial inner product, plus the product of the residual norms, is below that score.

Spark searches the candidates in norm buckets of increasing size, largest norms first. Each bucket receives only the
active queries, each with its current k-th best score, so it returns only matches that can still enter the top k.

Within a bucket, queries and candidates are hash-partitioned into blocks, and a task searches one tile: a query block
paired with a candidate block. It rotates both by the candidates' singular vectors, which preserves inner products and
concentrates most of the energy in the leading dimensions. Unpruned pairs are scored with integer arithmetic.
"""

import math
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    greatest,
    least,
    lit,
    percentile_approx,
    pmod,
    sequence,
    sqrt,
    transform,
    when,
    xxhash64,
)

from tickvault.execution import materialize, once
from tickvault.llm.arrays import RaggedArray, positions_in_runs, run_starts
from tickvault.llm.tasks import prepare_workers
from tickvault.operators.ranking import top_n_per_group

_LEADING_ENERGY = 0.9
_WAVE_GROWTH = 8
_FIRST_SLAB, _LARGEST_SLAB = 32, 256
_EXACT_COMPONENTS = 2**17
# Tolerance relative to the product of the two norms, well above the rounding error of a rotated inner product.
_ROUNDING = 1e-9
_LONG = np.iinfo(np.int64)


class Matches(NamedTuple):
    """Scored pairs of query row index and candidate id."""

    query: np.ndarray
    candidate: np.ndarray
    score: np.ndarray

    def best(self, k: int) -> Self:
        """Return the top ``k`` matches per query, sorted by query, descending score and candidate id."""
        order = np.lexsort((self.candidate, ~self.score, self.query))
        order = order[positions_in_runs(run_starts(self.query[order])) < k]
        return Matches(*(column[order] for column in self))


class _NormBucket(NamedTuple):
    """The candidates within a norm range, with their count and maximum norm."""

    candidates: DataFrame
    size: int
    longest: float


class _Tiling(NamedTuple):
    """The padded vector width and the numbers of query and candidate blocks for one norm bucket."""

    width: int
    query_blocks: int
    candidate_blocks: int

    @classmethod
    def of(
        cls,
        width: int,
        n_queries: int,
        n_candidates: int,
        block_rows: int,
        n_cores: int,
    ) -> Self:
        candidate_blocks = math.ceil(n_candidates / block_rows)
        # Split the queries across idle cores, since smaller candidate blocks would prune less effectively.
        query_parallelism = min(n_cores // candidate_blocks, n_queries // 64)
        return cls(
            width,
            max(math.ceil(4 * n_queries / block_rows), query_parallelism),
            candidate_blocks,
        )


class _RotatedVectors(NamedTuple):
    """Vectors and their norms. ``bounds`` holds the leading rotated components, residual norm and rounding margin."""

    ids: np.ndarray
    exact: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, ids: np.ndarray, vectors: np.ndarray, basis: np.ndarray, n_leading: int
    ) -> Self:
        rotated = vectors @ basis
        norms = np.linalg.norm(rotated, axis=1)
        residuals = np.linalg.norm(rotated[:, n_leading:], axis=1)
        return cls(
            ids,
            vectors,
            norms,
            np.column_stack(
                [rotated[:, :n_leading], residuals, norms * _ROUNDING**0.5]
            ),
        )


def quantize(vector: Column, scale: int) -> Column:
    """Map each component x to ``floor(scale * x)``, or null if x is null, non-finite or the result overflows a long."""
    scaled = transform(vector, lambda component: component.cast("double") * scale)
    return transform(
        scaled, lambda component: when(F.abs(component) < 2.0**63, floor(component))
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_components: int = 2**20,
    skip_own_id: bool = True,
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as ``query_id, rank, vec_id, score``.

    Both inputs have a ``vec_id`` and an integer ``vector``. Ties are broken by ascending id. Rows with a null id,
    vector or component are dropped. Shorter vectors are zero-padded, and scores are clamped to the range of a long.
    Duplicate candidates are ranked separately, and queries with the same id share one result list.

    A candidate block holds about ``block_components`` vector components, and a query block a quarter of that.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = candidates.sparkSession
    prepare_workers(spark)
    queries = _filter_valid_vectors(queries, True)
    candidates = _filter_valid_vectors(candidates, False)
    n_queries, n_candidates, width, max_copies = _compute_input_stats(
        queries.union(candidates), k
    )
    if max_copies > k:
        queries = _limit_duplicates(queries, k)
        candidates = _limit_duplicates(candidates, k)
    block_rows = max(block_components // max(width, 64), 4)

    top_k = spark.range(0).selectExpr(
        "id AS query_id", "id AS vec_id", "id AS score", "int(id) AS position"
    )
    active_queries = queries.withColumn("to_reach", lit(-math.inf))
    for bucket_index, bucket in enumerate(
        _bucket_by_norm(candidates, n_candidates, block_rows)
    ):
        if bucket_index:
            top_k = materialize(top_k)
            active_queries = materialize(
                _filter_active_queries(active_queries, top_k, k, bucket.longest)
            )
            n_queries = active_queries.count()
        if not n_queries:
            break
        tiling = _Tiling.of(
            width,
            n_queries,
            bucket.size,
            block_rows,
            spark.sparkContext.defaultParallelism,
        )
        hits = search_tiles(active_queries, bucket.candidates, tiling, k, skip_own_id)
        top_k = top_n_per_group(
            hits.unionByName(top_k.drop("position")),
            ["query_id"],
            [desc("score"), "vec_id"],
            k,
        )
    return top_k.select("query_id", col("position").alias("rank"), "vec_id", "score")


def search_tiles(
    asking: DataFrame, candidates: DataFrame, tiling: _Tiling, k: int, skip_own_id: bool
) -> DataFrame:
    """Return each query's top ``k`` matches per candidate block that meet its ``to_reach`` score threshold."""
    width, query_blocks, candidate_blocks = tiling

    def assign_blocks(is_own_side: Column, n_blocks: int) -> Column:
        """Hash a row to one block on its own side, or replicate it to every block on the other side."""
        block_id = pmod(xxhash64("vec_id", "vector"), lit(n_blocks))
        return explode(
            when(is_own_side, array(block_id)).otherwise(
                sequence(lit(0).cast("long"), lit(n_blocks - 1))
            )
        )

    def search_tile(tile: pa.Table) -> pa.Table:
        query_rows = tile.filter(tile["is_query"])
        candidate_rows = tile.filter(pc.invert(tile["is_query"]))
        query_ids, vectors = _to_matrix(query_rows, width)
        hits = search_top_k(
            query_ids,
            vectors,
            *_to_matrix(candidate_rows, width),
            k,
            skip_own_id,
            query_rows["to_reach"].to_numpy(),
        )
        return pa.table(
            {
                "query_id": query_ids[hits.query],
                "vec_id": hits.candidate,
                "score": hits.score,
            }
        )

    n_tasks = min(query_blocks * candidate_blocks, 2**20)
    tile_id = col("query_block") * candidate_blocks + col("candidate_block")
    task_id = (tile_id % n_tasks).cast("int")
    return (
        asking.unionByName(candidates, allowMissingColumns=True)
        .withColumn("query_block", assign_blocks(col("is_query"), query_blocks))
        .withColumn(
            "candidate_block", assign_blocks(~col("is_query"), candidate_blocks)
        )
        .select(
            "vec_id",
            "vector",
            "is_query",
            "to_reach",
            tile_id.alias("tile"),
            task_id.alias("task"),
        )
        .repartitionById(n_tasks, "task")
        .groupBy("task", "tile")
        .applyInArrow(search_tile, "query_id long, vec_id long, score long")
    )


def search_top_k(
    query_ids: np.ndarray,
    query_vectors: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
    skip_own_id: bool,
    min_score: np.ndarray | float = -np.inf,
) -> Matches:
    """For each row of ``query_vectors``, return the top ``k`` rows of ``vectors`` scoring at least ``min_score``."""
    basis, n_leading = _singular_basis(vectors.astype(np.float64))
    norm_order = _candidates_by_descending_norm(ids, vectors, k + 1)
    queries = _RotatedVectors.of(query_ids, query_vectors, basis, n_leading)
    candidates = _RotatedVectors.of(
        ids[norm_order], vectors[norm_order], basis, n_leading
    )

    hits = [Matches(*np.empty((3, 0), np.int64))]
    n_unmerged = 0
    thresholds = np.full(len(query_vectors), min_score, np.float64)
    start, batch_size = 0, max(_FIRST_SLAB, k + 1)
    while start < len(candidates.ids):
        active = np.flatnonzero(
            queries.lengths * candidates.lengths[start] * (1 + _ROUNDING) >= thresholds
        )
        if not len(active):
            break
        upper_bounds = (
            queries.bounds[active] @ candidates.bounds[start : start + batch_size].T
        )
        query_rows, candidate_rows = np.nonzero(
            upper_bounds >= thresholds[active, None]
        )
        query_rows = active[query_rows]
        candidate_rows = start + candidate_rows
        scores = exact_scores(queries, query_rows, candidates, candidate_rows)
        is_hit = scores >= thresholds[query_rows]
        if skip_own_id:
            is_hit &= queries.ids[query_rows] != candidates.ids[candidate_rows]
        hits.append(
            Matches(
                query_rows[is_hit],
                candidates.ids[candidate_rows[is_hit]],
                scores[is_hit],
            )
        )
        start = start + batch_size
        batch_size = min(2 * batch_size, _LARGEST_SLAB)

        # Amortize the sort by merging only when there are enough new matches to change the top k substantially.
        if (n_unmerged := n_unmerged + is_hit.sum()) >= len(query_vectors) * k / 2:
            top_k = _merge_top_k(hits, k)
            is_kth = (positions_in_runs(run_starts(top_k.query)) == k - 1) & (
                top_k.score > _LONG.min
            )
            thresholds[top_k.query[is_kth]] = top_k.score[is_kth]
            hits, n_unmerged = [top_k], 0
    return _merge_top_k(hits, k)


def exact_scores(
    left: _RotatedVectors,
    left_rows: np.ndarray,
    right: _RotatedVectors,
    right_rows: np.ndarray,
) -> np.ndarray:
    """Compute the integer inner products of row pairs in bounded batches."""
    scores = np.empty(len(left_rows), np.int64)
    batch_size = max(_EXACT_COMPONENTS // left.exact.shape[1], 1)
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(scores), batch_size)
    ):
        left_batch = left.exact[left_rows[batch]]
        right_batch = right.exact[right_rows[batch]]
        scores[batch] = np.einsum("ij,ij->i", left_batch, right_batch)
        may_overflow = (
            left.lengths[left_rows[batch]] * right.lengths[right_rows[batch]] > 2.0**62
        )
        if may_overflow.any():
            unclamped = (
                left_batch[may_overflow].astype(object)
                * right_batch[may_overflow].astype(object)
            ).sum(axis=1)
            scores[batch][may_overflow] = unclamped.clip(_LONG.min, _LONG.max)
    return scores


def _filter_valid_vectors(vectors: DataFrame, is_query: bool) -> DataFrame:
    df = vectors.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    is_valid = col("vec_id").isNotNull() & forall(
        "vector", lambda component: component.isNotNull()
    )
    return df.where(is_valid).withColumn("is_query", lit(is_query))


def _compute_input_stats(df: DataFrame, k: int) -> tuple[int, int, int, int]:
    """Return the query and candidate counts (up to ``k`` copies per row), max width and max copies of any row."""
    copy_counts = df.groupBy(
        "is_query", F.size("vector").alias("width"), xxhash64("vec_id", "vector")
    ).count()
    totals = (
        F.sum(when(col("is_query") == side, least("count", lit(k))))
        for side in (True, False)
    )
    n_queries, n_candidates, width, max_copies = copy_counts.agg(
        *totals, F.max("width"), F.max("count")
    ).first()
    return n_queries or 0, n_candidates or 0, width or 1, max_copies or 0


def _limit_duplicates(df: DataFrame, k: int) -> DataFrame:
    """Keep at most ``k`` copies of each row. Extra copies cannot enter the top k and would skew one block."""
    repeats = explode(sequence(lit(1), least("count", lit(k))))
    return materialize(
        df.groupBy(df.columns).count().withColumn("repeat", repeats).select(df.columns)
    )


def _vector_norm() -> Column:
    return sqrt(
        aggregate("vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )


def _bucket_by_norm(
    candidates: DataFrame, size: int, block_rows: int
) -> list[_NormBucket]:
    """Bucket candidates by descending norm, starting with about one block and growing by a factor of eight.

    Bucket boundaries are approximate, which affects performance but not the results.
    """
    if size <= block_rows:
        return [_NormBucket(candidates, size, math.inf)] if size else []
    steps = range(math.ceil(math.log(size / block_rows, _WAVE_GROWTH)))
    percentiles = [
        max(1 - block_rows * _WAVE_GROWTH**step / size, 0.0) for step in steps
    ]
    boundaries = candidates.agg(percentile_approx(_vector_norm(), percentiles)).first()[
        0
    ]
    with_norm = candidates.withColumn("length", once(_vector_norm()))
    bucketed = with_norm.withColumn(
        "wave", sum((col("length") <= boundary).cast("int") for boundary in boundaries)
    )
    return [
        _NormBucket(
            bucketed.where(col("wave") == bucket_id).select(candidates.columns),
            n_rows,
            max_norm,
        )
        for bucket_id, n_rows, max_norm in sorted(
            bucketed.groupBy("wave").agg(count("*"), F.max("length")).collect()
        )
    ]


def _filter_active_queries(
    asking: DataFrame, top_k: DataFrame, k: int, max_norm: float
) -> DataFrame:
    """Update the ``to_reach`` thresholds and keep queries whose top k a candidate of norm ``max_norm`` could enter."""
    # Scores below the minimum long are clamped to it and tie with it, so it cannot be used as a threshold.
    kth_matches = top_k.where((col("position") == k) & (col("score") > _LONG.min))
    joined = asking.join(
        kth_matches.select(col("query_id").alias("vec_id"), "score"), "vec_id", "left"
    )
    updated = joined.withColumn(
        "to_reach", greatest("to_reach", col("score").cast("double"))
    ).drop("score")
    return updated.where(_vector_norm() * max_norm * (1 + _ROUNDING) >= col("to_reach"))


def _to_matrix(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    vectors = RaggedArray.of_lists(table["vector"].combine_chunks())
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < vectors.lengths[:, None]] = vectors.values
    return table["vec_id"].to_numpy(), matrix


def _candidates_by_descending_norm(
    ids: np.ndarray, vectors: np.ndarray, copies: int
) -> np.ndarray:
    """Return row indices by descending norm. Identical vectors tie, so only their ``copies`` smallest ids are kept."""
    groups = np.unique(
        np.ascontiguousarray(vectors).view(f"V{8 * vectors.shape[1]}").ravel(),
        return_inverse=True,
    )[1]
    order = np.lexsort((ids, groups, -np.linalg.norm(vectors, axis=1)))
    dense_ranks = run_starts(groups[order], ids[order]).cumsum()
    return order[
        dense_ranks - np.maximum.accumulate(dense_ranks * run_starts(groups[order]))
        < copies
    ]


def _singular_basis(vectors: np.ndarray) -> tuple[np.ndarray, int]:
    """Return the right singular vectors as columns, and the number of leading ones that capture most of the energy."""
    basis, energy, _ = np.linalg.svd(vectors.T @ vectors, hermitian=True)
    return (
        basis,
        int(np.searchsorted(energy.cumsum(), _LEADING_ENERGY * energy.sum())) + 1,
    )


def _merge_top_k(partial_results: list[Matches], k: int) -> Matches:
    return Matches(*map(np.concatenate, zip(*partial_results))).best(k)
