"""Batched byte-level BPE that produces the same token ids as the tokenizers library.

A byte-level BPE tokenizer pre-tokenizes text with a regex and never merges across the splits. Some *split points* hold
regardless of context: where whitespace follows non-whitespace, and where punctuation follows a letter. The segments
between split points can be encoded independently, so the library only has to encode each distinct segment once.
"""

import json
import os
import string
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tickvault.llm.arrays import RaggedArray
from tickvault.llm.words import WHITESPACE, build_byte_mask_table, translate

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Supported output columns for token ids: an array, or packed little-endian unsigned 32-bit integers.
ID_FORMATS = {"token_ids": "array<int>", "packed_ids": "binary"}

_MAX_FILE_BYTES = 64 * 2**20
# Segment cache limit; enough for about 800,000 words and their ids.
_MAX_REMEMBERED_BYTES = 32 * 2**20
# The library's results use about 1 KB of memory per segment.
_PIECES_PER_CALL = 4096

_PUNCTUATION = b".,;:!?"
_OPENS_PIECE = build_byte_mask_table(WHITESPACE + _PUNCTUATION)
_IS_WHITESPACE = build_byte_mask_table(WHITESPACE)
_IS_LETTER = build_byte_mask_table(string.ascii_letters.encode())


class ByteBpe:
    """A tokenizer built from its JSON definition. Truncation and padding settings in the definition are ignored."""

    def __init__(self, definition: str):
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = Tokenizer.from_str(definition)
        self._library.no_truncation()
        self._library.no_padding()
        self._pieces = self._piece_ids = pa.array([], pa.large_binary())
        self._spellings = _spellings(self._library)
        self.token_lengths = self._spellings.lengths

    @property
    def size(self) -> int:
        return len(self._spellings)

    def encode(self, texts: RaggedArray) -> RaggedArray:
        """Encode each UTF-8 text as 32-bit token ids, without adding special tokens."""
        split_points = find_split_points(texts)
        segments = (
            RaggedArray(texts.values, split_points).to_binary().dictionary_encode()
        )
        ids = self._encode_distinct(segments.dictionary).take(segments.indices)
        return RaggedArray(
            ids.values, ids.offsets[np.searchsorted(split_points, texts.offsets)]
        )

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode each row, including special tokens. Unknown ids are skipped and invalid UTF-8 becomes U+FFFD."""
        if ids.values.min(initial=0) < 0 or ids.values.max(initial=0) >= self.size:
            ids = ids.where((ids.values >= 0) & (ids.values < self.size))
        tokens = self._spellings.take(ids.values)
        texts = RaggedArray(tokens.values, tokens.offsets[ids.offsets])
        return pa.array(
            [str(text.data, "utf-8", "replace") for text in texts], pa.string()
        )

    def _encode_distinct(self, segments: pa.Array) -> RaggedArray:
        """Look up each distinct segment's token ids in the cache, encoding and adding any cache misses first."""
        # The cache is large, so build the hash table on the input segments and probe it with the cached ones.
        matches = pc.index_in(self._pieces, segments)
        cache_indices = np.full(len(segments), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
        self._piece_ids = pa.concat_arrays(
            [self._piece_ids, *self._ask_library(segments.take(misses))]
        )
        self._pieces = pa.concat_arrays([self._pieces, segments.take(misses)])
        ids = RaggedArray.of_bytes(self._piece_ids.take(cache_indices), np.int32)

        # Frequent segments tend to be cached early, so evict the newest entries.
        while self._pieces.nbytes + self._piece_ids.nbytes > _MAX_REMEMBERED_BYTES:
            num_retained = len(self._pieces) * 7 // 8
            self._pieces, self._piece_ids = (
                self._pieces[:num_retained],
                self._piece_ids[:num_retained],
            )
        return ids

    def _ask_library(self, segments: pa.Array) -> Iterator[pa.Array]:
        for texts in batched(
            segments.cast(pa.large_string()).to_numpy(zero_copy_only=False),
            _PIECES_PER_CALL,
        ):
            id_lists = [
                encoding.ids
                for encoding in self._library.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ]
            ids = np.fromiter(chain.from_iterable(id_lists), np.int32)
            yield RaggedArray.of_lengths(ids, list(map(len, id_lists))).to_binary()


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast[str]:
    """Broadcast a tokenizer file of at most 64 MB. Defaults to the one in the ``TOKENIZER_DIR`` directory.

    Raises ``ValueError`` if the tokenizer is not guaranteed to split at the split points.
    """
    file = Path(path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER)
    if file.stat().st_size > _MAX_FILE_BYTES:
        raise ValueError(f"{file} is too large for a tokenizer")
    definition = file.read_text(encoding="utf-8")
    if not _supports_split_points(definition):
        raise ValueError(f"{file} is not a plain byte-level BPE tokenizer")
    return spark.sparkContext.broadcast(definition)


@lru_cache(maxsize=1)
def load_tokenizer(definition: str) -> ByteBpe:
    """Load the tokenizer once per worker, so its segment cache is reused across tasks."""
    return ByteBpe(definition)


def ids_column(ids: RaggedArray, id_format: str) -> pa.Array:
    """Convert token ids to an Arrow array in one of the ``ID_FORMATS``."""
    if id_format == "token_ids":
        return ids.to_lists(np.int32)
    return (
        RaggedArray(ids.values.astype("<i4", copy=False), ids.offsets)
        .to_binary()
        .cast(pa.binary())
    )


def find_split_points(texts: RaggedArray) -> np.ndarray:
    """Return the sorted byte offsets where the tokenizer always splits, including the start and end of each text."""
    data = texts.values
    candidates = np.flatnonzero(translate(data, _OPENS_PIECE).view(bool))
    prev1, prev2, prev3 = (
        data.take(candidates - lag, mode="clip") for lag in (1, 2, 3)
    )
    # Non-ASCII whitespace is a two-byte sequence starting with C2, or a three-byte one starting with E1, E2 or E3.
    after_visible = (prev1 > 0x20) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    is_split = np.where(
        translate(data[candidates], _IS_WHITESPACE),
        after_visible,
        translate(prev1, _IS_LETTER).view(bool),
    )
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[candidates] = is_split
    split_mask[texts.offsets] = True
    return np.flatnonzero(split_mask)


@lru_cache(maxsize=1)
def _supports_split_points(definition: str) -> bool:
    config = json.loads(definition)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    special_tokens = RaggedArray.of_bytes(
        pa.array([token["content"] for token in added_tokens], pa.string())
    )
    return (
        (
            model["type"],
            pre_tokenizer.get("type"),
            (config["decoder"] or {}).get("type"),
        )
        == ("BPE", "ByteLevel", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (
            config["normalizer"]
            or model.get("dropout")
            or pre_tokenizer["add_prefix_space"]
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and len(find_split_points(special_tokens)) == len(added_tokens) + 1
        and not translate(special_tokens.values, _IS_WHITESPACE).any()
    )


def _spellings(tokenizer: Tokenizer) -> RaggedArray:
    """Return the bytes of each token id. The vocabulary keeps printable bytes as is and maps the rest to U+0100 and up."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    char_to_byte = {chr(byte): byte for byte in printable}
    char_to_byte |= {
        chr(0x100 + index): byte
        for index, byte in enumerate(sorted(set(range(256)) - set(printable)))
    }
    vocabulary = tokenizer.get_vocab()
    token_bytes = [b""] * (max(vocabulary.values()) + 1)
    for token, token_id in vocabulary.items():
        token_bytes[token_id] = (
            bytes(map(char_to_byte.get, token))
            if char_to_byte.keys() >= set(token)
            else token.encode()
        )
    return RaggedArray.of_bytes(pa.array(token_bytes, pa.large_binary()))
