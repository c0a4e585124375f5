"""BPE encoding with chunk-level deduplication across documents, and BPE decoding.

1. Split each text using content-defined chunking with a rolling hash, so that a shared passage produces the same
   chunks regardless of its position.
2. Count chunk digests across the corpus. Encode each chunk shared by different texts once, and join its token ids back
   to those texts.
3. The same join co-locates duplicate texts, which is cheaper than shuffling token ids to them. Each block of texts then
   deduplicates and encodes its remaining chunks.
4. Concatenate the token ids of each text's chunks and repair the chunk boundaries.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from tickvault.execution import lookup, materialize
from tickvault.llm.arrays import RaggedArray
from tickvault.llm.tasks import (
    Columns,
    iter_block_slices,
    row_struct,
    sanitized_text,
    with_computed_columns,
)
from tickvault.llm.tokenizer import (
    ID_FORMATS,
    ByteBpe,
    broadcast_tokenizer,
    ids_column,
    load_tokenizer,
    find_split_points,
)
from tickvault.operators.joins import join_summary

_MIN_CHUNK_BYTES, _MAX_CHUNK_BYTES = 128, 4096
# On average, one position in 512 is a candidate chunk boundary.
_CUT_BELOW = 2**32 // 512
_WINDOW_BYTES = 16
_HASH_BASE = 0x9E3779B1
_DIGEST = "S16"
_BLOCK_BYTES = 2 * 2**20
_SIEVE_WORDS = 2**20


class SharedChunks(NamedTuple):
    """Lookup table of shared chunks: their 128-bit digests in ascending order and their token ids."""

    digests: np.ndarray
    ids: RaggedArray

    @classmethod
    def of(cls, shared_lists: pa.Array) -> Self:
        """Build the lookup table from a block of the ``shared`` column returned by ``with_shared_chunks``."""
        digests, ids = shared_lists.flatten().sort(by="digest").flatten()
        return cls(
            RaggedArray.of_bytes(digests, _DIGEST).values,
            RaggedArray.of_bytes(ids, np.int32),
        )

    def find(self, digests: np.ndarray) -> np.ndarray:
        """Return the row index of each digest, or -1 if it is not found."""
        if not len(self.digests):
            return np.full(len(digests), -1)
        indices = np.searchsorted(self.digests, digests)
        return np.where(self.digests.take(indices, mode="clip") == digests, indices, -1)


def encode_documents(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    form: str = "token_ids",
    decode: bool = False,
) -> DataFrame:
    """Add or replace token ids, matching ``tokenizers`` output for the full ``text`` without special tokens.

    ``form`` is the output column name and must be in ``tokenizer.ID_FORMATS``. If ``decode`` is set, the same pass also
    adds ``decoded_text``, as ``decode_documents`` does. Null text is treated as empty and yields no ids. Duplicate rows
    are preserved, each with its ids.
    """
    tokenizer_broadcast = broadcast_tokenizer(documents.sparkSession, tokenizer_path)

    def encode_batch(texts: pa.Array, shared_lists: pa.Array) -> Columns:
        tokenizer = load_tokenizer(tokenizer_broadcast.value)
        ids = encode_chunked(
            RaggedArray.of_bytes(texts), tokenizer, SharedChunks.of(shared_lists)
        )
        return {form: ids_column(ids, form)} | (
            {"decoded_text": tokenizer.decode(ids)} if decode else {}
        )

    output_fields = {form: ID_FORMATS[form]} | (
        {"decoded_text": "string"} if decode else {}
    )
    schema = ", ".join(map(" ".join, output_fields.items()))
    input_df = with_shared_chunks(documents.drop(*output_fields), tokenizer_broadcast)
    encoded_df = with_computed_columns(
        input_df,
        schema,
        encode_batch,
        sanitized_text("row.text"),
        col("shared"),
        block=_BLOCK_BYTES,
    )
    return encoded_df.select("row.*", *output_fields)


def decode_documents(
    encoded_df: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Add or replace ``decoded_text`` by decoding ``token_ids``, including special tokens.

    Null lists are treated as empty, null and out-of-vocabulary ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    tokenizer_broadcast = broadcast_tokenizer(encoded_df.sparkSession, tokenizer_path)

    def decode_batch(ids: pa.Array) -> Columns:
        return {
            "decoded_text": load_tokenizer(tokenizer_broadcast.value).decode(
                RaggedArray.of_lists(ids, null=-1)
            )
        }

    return with_computed_columns(
        encoded_df, "decoded_text string", decode_batch, col("token_ids")
    )


def with_shared_chunks(
    documents: DataFrame, tokenizer_broadcast: Broadcast[str]
) -> DataFrame:
    """Return each document as ``row``, with the ``digest`` and ``ids`` of any chunks ``shared`` with other texts.

    Texts are keyed by a 64-bit hash, ``holder``. Collisions are harmless: a text just receives chunks it does not use.
    """
    keyed_df = documents.select(row_struct(documents), xxhash64("text").alias("holder"))
    digests_df = with_computed_columns(
        keyed_df, "digests array<binary>", _list_digests, sanitized_text("row.text")
    )
    chunks_df = materialize(
        digests_df.select("holder", explode("digests").alias("digest"))
    )
    chunk_counts_df = chunks_df.groupBy("digest").agg(
        count("*").alias("uses"),
        F.min("holder").alias("owner"),
        F.max("holder").alias("last"),
    )
    duplicate_chunks_df = materialize(chunk_counts_df.where("uses > 1"))
    shared_chunks_df = lookup(
        duplicate_chunks_df.where("owner != last").select("digest", "owner")
    )
    chunk_refs_df = materialize(chunks_df.join(shared_chunks_df, "digest").distinct())

    def encode_owned_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (
            batch[block_slice]
            for batch in batches
            for block_slice in iter_block_slices(batch["text"], size=_BLOCK_BYTES)
        ):
            chunks = split_chunks(RaggedArray.of_bytes(block["text"]))
            owned_digests = block["owned"].flatten()
            _, owned_indices, _ = np.intersect1d(
                _digests(chunks),
                RaggedArray.of_bytes(owned_digests, _DIGEST).values,
                return_indices=True,
            )
            chunks = chunks.take(owned_indices)
            ids = load_tokenizer(tokenizer_broadcast.value).encode(chunks)
            yield pa.record_batch(
                {"digest": _digest_column(chunks), "ids": ids_column(ids, "packed_ids")}
            )

    # Extract each shared chunk from just one of the texts that contain it, its owner.
    owned_chunks_df = chunk_refs_df.where("holder = owner").select("holder", "digest")
    owner_texts_df = (
        _mark_bitmap_matches(keyed_df, owned_chunks_df)
        .where("passed")
        .select("holder", sanitized_text("row.text").alias("text"))
    )
    encoded_chunks_df = (
        owner_texts_df.unionByName(owned_chunks_df, allowMissingColumns=True)
        .groupBy("holder")
        .agg(collect_set("text").alias("texts"), collect_list("digest").alias("owned"))
        .select(explode("texts").alias("text"), "owned")
        .mapInArrow(encode_owned_chunks, "digest binary, ids binary")
    )

    # A text that shares chunks only with its exact duplicates gets an empty list, so the join still co-locates them.
    duplicate_keys_df = duplicate_chunks_df.select(col("owner").alias("holder"))
    text_chunks_df = chunk_refs_df.join(encoded_chunks_df, "digest").select(
        "holder", struct("digest", "ids").alias("chunk")
    )
    text_chunks_df = text_chunks_df.unionByName(
        duplicate_keys_df, allowMissingColumns=True
    )
    shared_lists_df = text_chunks_df.groupBy("holder").agg(
        collect_list("chunk").alias("shared")
    )
    keyed_df = _mark_bitmap_matches(
        keyed_df, chunk_refs_df.select("holder").union(duplicate_keys_df)
    )
    joined_df = join_summary(
        keyed_df.where("passed"), shared_lists_df.hint("merge"), ["holder"], "left"
    )
    return joined_df.unionByName(
        keyed_df.where("NOT passed"), allowMissingColumns=True
    ).select("row", "shared")


def split_chunks(texts: RaggedArray) -> RaggedArray:
    """Split texts at character boundaries where the rolling hash of the previous 16 bytes is below a threshold.

    Chunks are 128 to 4,096 bytes long, about 640 on average. Only the last chunk of a text may be shorter.
    """
    data = texts.values
    # Vectorized polynomial hash over all windows. Each iteration doubles the window size.
    hashes = data * np.uint32(_HASH_BASE)
    window_size = 1
    while window_size < _WINDOW_BYTES:
        hashes[window_size:] += hashes[:-window_size] * np.uint32(
            pow(_HASH_BASE, window_size, 2**32)
        )
        window_size *= 2
    candidates = np.flatnonzero(hashes[:-1] < _CUT_BELOW) + 1
    candidates = candidates[~_is_utf8_continuation(data[candidates])]

    boundaries = [0]
    text_ends = set(texts.offsets.tolist())
    for offset in np.union1d(candidates, texts.offsets)[1:].tolist():
        while offset - boundaries[-1] > _MAX_CHUNK_BYTES:
            forced_boundary = boundaries[-1] + _MAX_CHUNK_BYTES
            while _is_utf8_continuation(data[forced_boundary]):
                forced_boundary -= 1
            boundaries.append(forced_boundary)
        if offset - boundaries[-1] >= _MIN_CHUNK_BYTES or offset in text_ends:
            boundaries.append(offset)
    return RaggedArray(data, np.array(boundaries))


def encode_chunked(
    texts: RaggedArray, tokenizer: ByteBpe, shared_chunks: SharedChunks
) -> RaggedArray:
    """Return each text's token ids by looking up shared chunks, encoding the rest and repairing chunk boundaries."""
    chunks = split_chunks(texts)
    digests, first_indices, inverse_indices = np.unique(
        _digests(chunks), return_index=True, return_inverse=True
    )
    shared_indices = shared_chunks.find(digests)
    hits = np.flatnonzero(shared_indices >= 0)
    misses = np.flatnonzero(shared_indices < 0)
    ids = _interleave(
        (hits, shared_chunks.ids.take(shared_indices[hits])),
        (misses, tokenizer.encode(chunks.take(first_indices[misses]))),
    )
    return repair_chunk_boundaries(
        texts, ids.take(inverse_indices).values, chunks.offsets, tokenizer
    )


def repair_chunk_boundaries(
    texts: RaggedArray,
    draft_ids: np.ndarray,
    chunk_offsets: np.ndarray,
    tokenizer: ByteBpe,
) -> RaggedArray:
    """Convert ``draft_ids``, the concatenated token ids of all chunks, into the token ids of the full texts.

    A window around each chunk boundary is re-encoded and expanded until its first and last tokens match the draft.
    Windows start and end at safe split points, so a match is not accidental and the draft is exact outside them.
    """
    split_points = find_split_points(texts)
    token_ends = np.cumsum(tokenizer.token_lengths[draft_ids])
    # A window is a pair of split point indices. Chunk boundaries between the same two split points share a window.
    next_split = np.searchsorted(split_points, chunk_offsets)
    window_ends = np.unique(next_split[split_points[next_split] != chunk_offsets])
    window_starts = window_ends - 1
    text_bounds = np.searchsorted(split_points, texts.offsets)
    window_to_text = np.searchsorted(text_bounds, window_ends) - 1

    def encode_windows(starts: np.ndarray, ends: np.ndarray) -> RaggedArray:
        return tokenizer.encode(
            _extract_spans(texts.values, split_points[starts], split_points[ends])
        )

    def count_tokens_before(split_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(token_ends, split_points[split_indices], side="right")

    pending = np.arange(len(window_ends))
    while len(pending):
        starts, ends, text_idx = (
            window_starts[pending],
            window_ends[pending],
            window_to_text[pending],
        )
        ids = encode_windows(starts, ends)
        expand_left = (
            ids.values[ids.offsets[:-1]] != draft_ids[count_tokens_before(starts)]
        ) & (starts > text_bounds[text_idx])
        expand_right = (
            ids.values[ids.offsets[1:] - 1] != draft_ids[count_tokens_before(ends) - 1]
        ) & (ends < text_bounds[text_idx + 1])
        window_starts[pending], window_ends[pending] = (
            starts - expand_left,
            ends + expand_right,
        )
        pending = pending[expand_left | expand_right]

    # Each segment between adjacent edges is either fully inside a window or fully outside all windows.
    edges = np.unique(np.concatenate([window_starts, window_ends, text_bounds]))
    in_window = np.searchsorted(
        np.sort(window_starts), edges[:-1], "right"
    ) > np.searchsorted(np.sort(window_ends), edges[:-1], "right")
    reused = np.flatnonzero(~in_window)
    reencoded = np.flatnonzero(in_window)
    segments = _interleave(
        (reused, RaggedArray(draft_ids, count_tokens_before(edges)).take(reused)),
        (reencoded, encode_windows(edges[reencoded], edges[reencoded + 1])),
    )
    return RaggedArray(
        segments.values, segments.offsets[np.searchsorted(edges, text_bounds)]
    )


def _mark_bitmap_matches(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Flag rows whose ``holder`` may be in ``keys_df`` as ``passed``, so that the rest can skip the shuffle.

    The filter is a broadcast bitmap of at most 2**26 bits. Its false positive rate grows as more bits are set.
    """
    word_index = pmod(shiftright("holder", 6), lit(_SIEVE_WORDS)).alias("word")
    bit_mask = expr("shiftleft(1L, int(holder & 63))")
    bitmap_df = broadcast(
        keys_df.groupBy(word_index).agg(bit_or(bit_mask).alias("bits"))
    )
    is_match = col("bits").bitwiseAND(bit_mask).eqNullSafe(bit_mask)
    return (
        df.select("*", word_index)
        .join(bitmap_df, "word", "left")
        .select(*df.columns, is_match.alias("passed"))
    )


def _is_utf8_continuation(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 == 0x80


def _digests(chunks: RaggedArray) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, chunks)), _DIGEST)


def _digest_column(chunks: RaggedArray) -> pa.Array:
    return pa.array(map(xxhash.xxh3_128_digest, chunks), pa.binary())


def _list_digests(column: pa.Array) -> Columns:
    texts = RaggedArray.of_bytes(column)
    chunks = split_chunks(texts)
    list_offsets = np.searchsorted(chunks.offsets, texts.offsets).astype(np.int32)
    return {"digests": pa.ListArray.from_arrays(list_offsets, _digest_column(chunks))}


def _extract_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> RaggedArray:
    """Return one row per span of ``data``. Spans may overlap."""
    offsets = np.append(0, np.cumsum(ends - starts))
    return RaggedArray(
        data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)],
        offsets,
    )


def _interleave(*parts: tuple[np.ndarray, RaggedArray]) -> RaggedArray:
    """Merge ``(indices, array)`` pairs into one array, placing each row at its output index."""
    indices, arrays = zip(*parts)
    concatenated = pa.concat_arrays([array.to_binary() for array in arrays])
    return RaggedArray.of_bytes(
        concatenated.take(np.argsort(np.concatenate(indices))), np.int32
    )
