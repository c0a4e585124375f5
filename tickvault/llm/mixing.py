"""Mix sources to target weights using pivotal dependent rounding (Deville and Tillé, 1998).

A source sampled at a rate of 1.3 includes every document once, and a second time with probability 0.3. Independent
Bernoulli sampling would miss the target word count by the accumulated noise of all draws. Instead, pairs of undecided
documents exchange probability mass, preserving their expected word count, until one reaches 0 or 1. The other is
paired again at the next level of a reduction tree, until at most one document per source is undecided.

The tree and all random draws are derived from document hashes, so the result does not depend on partitioning or
retries. Group sizes are bounded regardless of source size, and the groups contain no text.
"""

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    expr,
    floor,
    least,
    lit,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from tickvault.execution import lookup, materialize
from tickvault.llm.arrays import (
    RaggedArray,
    positions_in_runs,
    run_starts,
    splitmix64,
    uniform,
)
from tickvault.llm.copies import explode_repeats, repeat_rows, row_key
from tickvault.llm.tasks import sanitized_text, with_computed_columns
from tickvault.llm.words import count_words
from tickvault.operators.ranking import number_rows

# Either a mapping from source name to weight (0 if missing), or a sequence of weights cycled over the sorted sources.
Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    fan_in: int = 1024,
) -> DataFrame:
    """Compute each document's copy count so that per-source word counts are proportional to ``weights``.

    The total target is ``share`` times the corpus word count. Each source's target is capped at ``max_copies`` times
    its size, and the excess is redistributed to the others by weight. A sequence of weights is cycled over the
    ``source`` values in code point order; null is treated as a regular source and sorts last.

    Returns one row per ``key``, which identifies input rows with the same id, source and text. The other columns are
    ``doc_id``, ``source``, ``size`` (in words), ``source_size``, ``target``, ``rows`` (the input row count) and
    ``copies`` (the total for those rows). Documents are never split, and a source misses its target by at most half a
    document. Null or empty texts have size 0 and are sampled independently at their source's rate. Empty input
    produces an empty plan.
    """

    def compute_sizes(texts: pa.Array) -> dict[str, np.ndarray]:
        return {"size": count_words(RaggedArray.of_bytes(texts))}

    sized = with_computed_columns(
        documents.select("doc_id", "source", "text"),
        "size long",
        compute_sizes,
        sanitized_text(),
    )
    units = materialize(
        sized.groupBy(_document_key().alias("key"), "doc_id", "source", "size").agg(
            count("*").alias("rows")
        )
    )
    sources = units.groupBy("source").agg(
        expr("sum(size * rows) AS source_size"), count("*").alias("units")
    )
    sources = number_rows(sources, "source_no", [asc_nulls_last("source")], start=0)
    sources = _with_targets(
        sources.withColumn("weight", _source_weight(weights)), share, max_copies
    )

    expected_copies = coalesce(try_divide("target", "source_size"), lit(0.0)) * col(
        "rows"
    )
    source_targets = lookup(sources.withColumnRenamed("source", "name").drop("weight"))
    units = units.join(source_targets, col("source").eqNullSafe(col("name")))
    units = units.withColumns(
        {
            "copies": floor(expected_copies),
            "chance": expected_copies - floor(expected_copies),
            "coin": xxhash64("key", lit(seed)),
            "group": pmod(xxhash64(lit(seed), "key"), ceil(col("units") / fan_in)),
        }
    )
    max_units = sources.agg(F.max("units")).first()[0] or 0
    rounded = _round_hierarchically(
        units.drop("name", "units"), math.ceil(max_units / fan_in), fan_in
    )
    return rounded.select(
        "key", "doc_id", "source", "size", "source_size", "target", "rows", "copies"
    )


def copies_per_row(plan: DataFrame) -> DataFrame:
    """Expand a plan to one row per input row, distributing copies as evenly as possible across duplicates."""
    exploded = explode_repeats(plan, "rows")
    return exploded.withColumn("copies", expr("(copies + place) div rows")).drop(
        "key", "rows", "place"
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``documents`` by its copy count in ``plan``, preserving all columns."""
    return repeat_rows(documents, _document_key(), plan)


def pivotal_round(
    groups: np.ndarray, sizes: np.ndarray, probs: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Round probabilities to 0 or 1, leaving at most one fractional value in each run of ``groups``.

    Preserves the expectation of each probability and each group's sum of size times probability. Adjacent undecided
    rows are paired in successive rounds until no pairs remain.
    """
    probs = np.where(sizes == 0, uniform(splitmix64(seeds)) < probs, probs)
    while True:
        undecided = np.flatnonzero((probs > 0) & (probs < 1))
        pair_ends = np.flatnonzero(positions_in_runs(run_starts(groups[undecided])) % 2)
        if not len(pair_ends):
            return probs
        left = undecided[pair_ends - 1]
        right = undecided[pair_ends]
        mass = sizes[left] * probs[left] + sizes[right] * probs[right]
        left_max = np.minimum(mass, sizes[left])
        left_min = np.maximum(mass - sizes[right], 0)
        draw = uniform(splitmix64(splitmix64(seeds[left]) + seeds[right]))
        left_wins = draw * (left_max - left_min) < sizes[left] * probs[left] - left_min
        winner = np.where(left_wins, left, right)
        loser = np.where(left_wins, right, left)
        probs[winner] = np.minimum(mass / sizes[winner], 1)
        probs[loser] = ((mass - sizes[winner]) / sizes[loser]).clip(0, 1)


def _document_key() -> Column:
    return row_key([col("doc_id"), col("source"), xxhash64("text")])


def _source_weight(weights: Weights) -> Column:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or not all(0 <= weight < math.inf for weight in values):
        raise ValueError("there must be weights, all finite and none negative")
    if not isinstance(weights, Mapping):
        return lit(values)[(col("source_no") % len(values)).cast("int")]
    cases = (
        when(col("source").eqNullSafe(name), weight)
        for name, weight in zip(weights, values)
    )
    return coalesce(*cases, lit(0.0))


def _with_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until uncapped sources absorb the excess."""
    cap = col("source_size").cast("double") * max_copies
    # Use decimals so the sum does not depend on aggregation order.
    weight = col("weight").cast("decimal(38, 18)")
    level = 0.0
    while True:
        capped = col("weight") * level > cap
        sums = (
            F.sum("source_size"),
            F.sum(when(capped, col("source_size"))),
            F.sum(when(~capped, weight)),
        )
        total_words, capped_words, free_weight = (
            float(total or 0) for total in sources.agg(*sums).first()
        )
        if (
            not free_weight
            or (
                next_level := (share * total_words - max_copies * capped_words)
                / free_weight
            )
            <= level
        ):
            return sources.withColumn("target", least(col("weight") * level, cap))
        level = next_level


def _round_hierarchically(units: DataFrame, max_groups: int, fan_in: int) -> DataFrame:
    """Round each sampling unit's ``chance`` and add it to ``copies``. Each source has at most ``max_groups`` groups."""
    keys = ["source_no", "group"]
    partitioned = units.repartition(*keys).sortWithinPartitions(*keys, "coin", "key")
    rounded = partitioned.mapInArrow(_pivotal_round_groups, units.schema)
    if max_groups <= 1:
        # Round each source's last undecided document to the nearest integer.
        return rounded.withColumn(
            "copies", col("copies") + (col("chance") >= 0.5).cast("long")
        )
    rounded = materialize(rounded)
    is_undecided = expr("chance > 0 AND chance < 1")
    decided = rounded.where(~is_undecided).withColumn(
        "copies", col("copies") + col("chance").cast("long")
    )
    undecided = rounded.where(is_undecided).withColumn(
        "group", floor(col("group") / fan_in)
    )
    return decided.union(
        _round_hierarchically(undecided, math.ceil(max_groups / fan_in), fan_in)
    )


def _pivotal_round_groups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in _align_batches_to_groups(batches):
        sizes, probs, seeds = (
            batch[name].to_numpy() for name in ("size", "chance", "coin")
        )
        rounded = pivotal_round(
            _group_starts(batch).cumsum(), sizes, probs, seeds.view(np.uint64)
        )
        yield batch.set_column(
            batch.schema.get_field_index("chance"),
            batch.schema.field("chance"),
            pa.array(rounded),
        )


def _align_batches_to_groups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no group spans a batch boundary."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        last_start = np.flatnonzero(_group_starts(batch)).max(initial=0)
        yield batch[:last_start]
        pending = [batch[last_start:]]
    yield from pending


def _group_starts(batch: pa.RecordBatch) -> np.ndarray:
    return run_starts(batch["source_no"].to_numpy(), batch["group"].to_numpy())
