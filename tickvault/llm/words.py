"""Word tokenization for blocks of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tickvault.llm.arrays import RaggedArray

WHITESPACE = b" \t\n\v\f\r"

_ASCII_NON_ALNUM_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)


class TokenizedTexts(NamedTuple):
    """Each text's words, dictionary-encoded: ``codes`` index into the block's ``vocabulary`` of distinct words."""

    codes: RaggedArray
    vocabulary: pa.Array

    def hashes(self) -> RaggedArray:
        """Return each text's words as 64-bit hashes, which, unlike the codes, are stable across blocks."""
        vocab_hashes = np.fromiter(
            map(
                xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
            ),
            np.uint64,
        )
        return RaggedArray(vocab_hashes[self.codes.values], self.codes.offsets)


def build_byte_mask_table(members: bytes) -> bytes:
    """Build a lookup table for ``translate`` that maps the bytes in ``members`` to 1 and all others to 0."""
    return bytes(byte in members for byte in range(256))


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table; several times faster than array indexing."""
    return np.frombuffer(bytearray(data.data).translate(table), np.uint8)


def count_words(texts: RaggedArray) -> np.ndarray:
    """Count the words in each text, using ASCII whitespace as the delimiter."""
    return texts.sums(_compute_word_masks(texts)[1])


def split_words(texts: RaggedArray) -> TokenizedTexts:
    """Split each text into words on ASCII whitespace."""
    in_word, is_start = _compute_word_masks(texts)
    word_bytes = texts.values[in_word]
    words = (
        RaggedArray(
            word_bytes, np.append(np.flatnonzero(is_start[in_word]), len(word_bytes))
        )
        .to_binary()
        .dictionary_encode()
    )
    return TokenizedTexts(
        RaggedArray.of_lengths(words.indices.to_numpy(), texts.sums(is_start)),
        words.dictionary,
    )


def normalize_texts(texts: pa.Array) -> RaggedArray:
    """Lowercase the texts and replace each character that is not a letter, combining mark or digit with a space."""
    lowered = RaggedArray.of_bytes(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " ")
    )
    return RaggedArray(
        translate(lowered.values, _ASCII_NON_ALNUM_TO_SPACE), lowered.offsets
    )


def _compute_word_masks(texts: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return two boolean masks: whether each byte is part of a word, and whether it starts one."""
    in_word = translate(texts.values, build_byte_mask_table(WHITESPACE)) == 0
    is_start = in_word.copy()
    is_start[1:] &= ~in_word[:-1]
    text_starts = texts.offsets[:-1][texts.lengths > 0]
    is_start[text_starts] = in_word[text_starts]
    return in_word, is_start
