"""BagMinHash (Ertl, 2018): signatures whose per-slot collision probability equals the weighted Jaccard similarity.

Each text is a bag (multiset) of word shingles weighted by frequency, giving integer weight levels 1, 2, 3 and so on.
Every level of a shingle generates points from a rate-1 Poisson process, and each point is assigned to a random slot.
A slot stores the earliest point from any level covered by the bag's weights. Two bags match in a slot if and only if
the earliest point of their union comes from a level that both cover.

Rather than simulating each level separately, the range is repeatedly halved into the processes (0, 1], (1, 2], (2, 4],
(4, 8] and so on, each with a rate equal to its width. A point's hash bits select its level within that interval. A
weight w therefore needs about log w processes, and each stops once it passes the latest point in the signature.
"""

import numpy as np
import pyarrow as pa

from tickvault.llm.arrays import (
    RaggedArray,
    positions_in_runs,
    run_starts,
    splitmix64,
    uniform,
)
from tickvault.llm.words import split_words

# Use integer ticks for arrival times so that their sums do not depend on the sampling batch size.
_TICKS_PER_UNIT = 2**44
_INFINITE_TICKS = np.iinfo(np.int64).max
_POINTS_PER_STEP = 2**16
_MAX_BURST = 256


def hash_shingles(texts: pa.Array, shingle_size: int) -> RaggedArray:
    """Return the sorted 64-bit hashes of each text's ``shingle_size``-word shingles, including duplicates.

    Shorter texts, including empty ones, are padded to a single shingle.
    """
    word_hashes = split_words(RaggedArray.of_bytes(texts)).hashes()
    lengths = np.maximum(word_hashes.lengths, shingle_size)
    padded = np.insert(
        word_hashes.values,
        np.repeat(word_hashes.offsets[1:], lengths - word_hashes.lengths),
        0,
    )
    hashes = splitmix64(padded)
    for shift in range(1, shingle_size):
        hashes = splitmix64(hashes[:-1] + padded[shift:])
    ends = lengths.cumsum()
    rows = [
        np.sort(hashes[start : end - shingle_size + 1])
        for start, end in zip(ends - lengths, ends)
    ]
    return RaggedArray.of_lengths(
        np.concatenate([hashes[:0], *rows]), lengths - shingle_size + 1
    )


def occurrences(bags: RaggedArray) -> RaggedArray:
    """Convert bags to sets by making each occurrence of a shingle a distinct element.

    The Jaccard similarity of these sets equals the weighted Jaccard similarity of the bags.
    """
    occurrence_idx = positions_in_runs(run_starts(bags.row_numbers(), bags.values))
    return RaggedArray(bags.values + occurrence_idx.view(np.uint64), bags.offsets)


def compute_signatures(bags: RaggedArray, num_slots: int) -> np.ndarray:
    """Compute a signature of ``num_slots`` 64-bit values for each sorted bag from ``hash_shingles``."""
    bag_idx, seed, rate, num_levels = _poisson_processes(bags)
    min_times = np.full((len(bags), num_slots), _INFINITE_TICKS)
    last_time = np.zeros(len(bag_idx), np.int64)
    num_drawn = 0
    while len(bag_idx):
        # Short texts have few processes that each need many points, so sample the points in batches.
        batch_size = min(max(_POINTS_PER_STEP // len(bag_idx), 1), _MAX_BURST)
        time_hashes = splitmix64(
            seed
            + np.arange(num_drawn, num_drawn + batch_size, dtype=np.uint64)[:, None]
        )
        times = last_time + (
            np.log(uniform(time_hashes)) * (-_TICKS_PER_UNIT / rate)
        ).astype(np.int64).cumsum(axis=0)
        placement_hashes = splitmix64(time_hashes)
        level = placement_hashes.view(np.int64) & (rate - 1)
        slot = (((placement_hashes >> 32) * np.uint64(num_slots)) >> 32).view(np.int64)
        np.minimum.at(
            min_times.ravel(),
            (bag_idx * num_slots + slot).ravel(),
            np.where(level < num_levels, times, _INFINITE_TICKS).ravel(),
        )

        active = np.flatnonzero(times[-1] < min_times.max(axis=1)[bag_idx])
        bag_idx = bag_idx[active]
        seed = seed[active]
        rate = rate[active]
        num_levels = num_levels[active]
        last_time = times[-1, active]
        num_drawn += batch_size
    return splitmix64(min_times.view(np.uint64))


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into ``num_bands`` equal LSH bands and hash each with its index to a signed 64-bit key."""
    keys = np.arange(num_bands, dtype=np.uint64)
    for slot_values in np.moveaxis(
        signatures.reshape(len(signatures), num_bands, -1), 2, 0
    ):
        keys = splitmix64(keys + slot_values)
    return keys.view(np.int64)


def _poisson_processes(bags: RaggedArray) -> list[np.ndarray]:
    """Return the bag index, seed, rate and number of covered levels for each process that the weights require."""
    row_indices = bags.row_numbers()
    first_indices = np.flatnonzero(run_starts(row_indices, bags.values))
    bag_idx = row_indices[first_indices]
    seed = bags.values[first_indices]
    weight = np.diff(first_indices, append=len(row_indices))
    processes, lower_bound = [], 0
    while not processes or len(bag_idx):
        seed, rate = splitmix64(seed), max(lower_bound, 1)
        processes.append(
            (bag_idx, seed, np.full(len(bag_idx), rate), weight - lower_bound)
        )
        lower_bound += rate
        above_bound = weight > lower_bound
        bag_idx = bag_idx[above_bound]
        seed = ~seed[above_bound]
        weight = weight[above_bound]
    return [np.concatenate(column) for column in zip(*processes)]
