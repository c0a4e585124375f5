"""Exact per-document text statistics and the derived ratios used for quality scoring."""

import string
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickvault.llm.arrays import RaggedArray
from tickvault.llm.tasks import sanitized_text, with_computed_columns
from tickvault.llm.words import WHITESPACE, split_words, translate

Counts = Mapping[str, np.ndarray]
Ratio = tuple[str, str]

# Each byte is counted in the first class that contains it. Non-ASCII characters are counted by their leading byte only.
_CHARACTER_CLASSES = {
    "n_spaces": WHITESPACE,
    "n_lower": string.ascii_lowercase.encode(),
    "n_upper": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_symbols": b"#*$%&|<>",
    "n_stops": b".,;:",
    "n_other_marks": bytes(range(128)),
    "n_non_ascii": bytes(range(0xC0, 0x100)),
}
_BYTE_TO_CLASS = bytes(
    next(
        (
            index
            for index, members in enumerate(_CHARACTER_CLASSES.values())
            if byte in members
        ),
        len(_CHARACTER_CLASSES),
    )
    for byte in range(256)
)
_SHORT_WORD, _LONG_WORD = 3, 20

COUNT_COLUMNS = (
    *_CHARACTER_CLASSES,
    "n_marks",
    "word_chars",
    "n_words",
    "n_distinct_words",
    "n_short_words",
    "n_long_words",
    "n_doubled_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
)


def with_counts(documents: DataFrame) -> DataFrame:
    """Add the ``COUNT_COLUMNS`` computed from ``text``. Null text is treated as empty, so all its counts are 0."""
    return with_computed_columns(
        documents,
        ", ".join(f"{name} long" for name in COUNT_COLUMNS),
        count_text,
        sanitized_text(),
    )


def collect_counts(sample: DataFrame) -> Counts:
    """Collect the counts and ``label`` of a ``sample_labelled_documents`` result as arrays, sorted by ``doc_id``."""
    table = with_counts(sample).drop("text").toArrow().sort_by("doc_id")
    return {name: table[name].to_numpy() for name in (*COUNT_COLUMNS, "label")}


def count_text(texts: pa.Array) -> Counts:
    """Compute the ``COUNT_COLUMNS`` for a block of texts.

    Words are delimited by ASCII whitespace, and ``word_chars`` counts their code points. ``n_repeat_words`` counts the
    words covered by a trigram that occurs more than once in the text. Lines are split on line feeds, ignoring blank
    ones; ``n_dup_lines`` counts duplicates of an earlier line. Words and lines are compared by value, never by hash.
    """
    text_bytes = RaggedArray.of_bytes(texts)
    return (
        _count_characters(text_bytes) | _count_words(text_bytes) | _count_lines(texts)
    )


def compute_ratios(counts: Counts, ratios: Sequence[Ratio]) -> np.ndarray:
    """Return a matrix with one row per text and one column per (numerator, denominator) pair, treating 0/0 as 0."""
    return np.column_stack(
        [
            counts[numerator] / np.maximum(counts[denominator], 1)
            for numerator, denominator in ratios
        ]
    )


def _count_characters(texts: RaggedArray) -> dict[str, np.ndarray]:
    n_classes = len(_CHARACTER_CLASSES) + 1
    bins = np.repeat(np.arange(len(texts)) * n_classes, texts.lengths)
    bins += translate(texts.values, _BYTE_TO_CLASS)
    counts = dict(
        zip(
            _CHARACTER_CLASSES,
            np.bincount(bins, minlength=len(texts) * n_classes)
            .reshape(-1, n_classes)
            .T,
        )
    )
    n_marks = counts["n_symbols"] + counts["n_stops"] + counts["n_other_marks"]
    return counts | {
        "n_marks": n_marks,
        "word_chars": sum(counts.values()) - counts["n_spaces"],
    }


def _count_words(texts: RaggedArray) -> dict[str, np.ndarray]:
    words, vocabulary = split_words(texts)
    text_indices = words.row_numbers()
    total_words = len(words.values)
    word_lengths = pc.utf8_length(vocabulary.cast(pa.large_string())).to_numpy()[
        words.values
    ]
    # Encode (text, word) pairs so that equal words share a code only within the same text.
    codes, unique_keys = pd.factorize(text_indices * total_words + words.values)

    bigrams = pd.factorize(codes[:-1] * total_words + codes[1:])[0]
    trigrams = pd.factorize(bigrams[:-1] * total_words + codes[2:])[0]
    repeated_trigram_starts = np.flatnonzero(np.bincount(trigrams)[trigrams] > 1)
    in_repeated_trigram = np.zeros(total_words, bool)
    for offset in range(3):
        in_repeated_trigram[repeated_trigram_starts + offset] = True

    return {
        "n_words": words.lengths,
        "n_distinct_words": np.bincount(
            unique_keys // max(total_words, 1), minlength=len(texts)
        ),
        "n_short_words": words.sums(word_lengths <= _SHORT_WORD),
        "n_long_words": words.sums(word_lengths >= _LONG_WORD),
        "n_doubled_words": words.sums(np.diff(codes, prepend=-1) == 0),
        "n_repeat_words": words.sums(in_repeated_trigram),
    }


def _count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    non_blank = (
        pc.binary_length(pc.ascii_trim(lines, WHITESPACE.decode())).to_numpy() > 0
    )
    text_indices = pc.list_parent_indices(lines_by_text).to_numpy()[non_blank]
    is_duplicate = pd.Index(
        text_indices * len(lines)
        + lines.dictionary_encode().indices.to_numpy()[non_blank]
    ).duplicated()
    return {
        "n_lines": np.bincount(text_indices, minlength=len(texts)),
        "n_dup_lines": np.bincount(text_indices[is_duplicate], minlength=len(texts)),
    }
