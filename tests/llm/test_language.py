"""Tests for cross-parsing (against brute force) and language identification edge cases, using synthetic languages."""

from random import Random

import numpy as np
import pytest

from tests.llm.support import make_documents_df, prose
from tests.support.tables import values
from tickvault.llm.language import (
    Automaton,
    fit_languages,
    identify_language,
    build_suffix_automaton,
)

TO_GREEK = str.maketrans("abcdefghiklmnoprstu", "αβψδεφγηικλμνοπρστθ")


def greedy_phrase_starts(text: bytes, reference: bytes) -> list[int]:
    starts = [0]
    for offset in range(1, len(text)):
        if text[starts[-1] : offset + 1] not in reference:
            starts.append(offset)
    return starts


@pytest.mark.parametrize(
    ("reference", "text"),
    [
        (prose(1, 500).encode(), prose(2, 900).encode()),
        (
            bytes(Random(1).choices(b"ab", k=300)),
            bytes(Random(2).choices(b"aaaabbbbc", k=5000)),
        ),
        (b"a" * 7, b"a" * 4321),
        (prose(3, 600).encode(), prose(3, 600).encode() * 2),
        (b"x", b"y"),
    ],
    ids=[
        "prose",
        "few letters",
        "lanes that never meet",
        "phrases longer than lanes",
        "nothing in common",
    ],
)
def test_automaton_parse_matches_greedy_parse(reference, text):
    automaton = Automaton("any", len(reference), build_suffix_automaton(reference))

    starts = automaton.phrase_starts(np.frombuffer(text, np.uint8))

    assert np.flatnonzero(starts).tolist() == greedy_phrase_starts(text, reference)
    assert len(automaton.edges) <= 3 * len(reference)


def test_prediction_uses_full_text_without_bias_toward_tiny_references(spark):
    training_texts = [
        prose(1, 3000),
        prose(2, 300).lower().translate(TO_GREEK),
        "an",
        "123",
        prose(3),
    ]
    automata = fit_languages(
        make_documents_df(
            spark, training_texts, lang=["latin", "greek", "tiny", "digits", None]
        )
    )
    mostly_greek = prose(4, 2000) + prose(5, 20_000).lower().translate(TO_GREEK)

    predictions_df = identify_language(
        make_documents_df(
            spark, [prose(6, 30).upper(), mostly_greek, None, "", "1 + 1 ²"]
        ),
        automata,
    )

    assert [automaton.language for automaton in automata] == ["greek", "latin", "tiny"]
    assert values(predictions_df, "lang_pred") == [
        "latin",
        "greek",
        "und",
        "und",
        "und",
    ]
    assert values(predictions_df, "score") == pytest.approx([1, 1, 0, 0, 0])


def test_ties_break_alphabetically_and_references_are_bounded(spark):
    training_df = make_documents_df(spark, [prose(1, 2000)] * 3, lang=["b", "a", "a"])

    automata = fit_languages(training_df, passages_per_language=4)

    assert all(900 < automaton.reference_bytes < 1100 for automaton in automata)
    assert set(
        values(identify_language(training_df, automata), "lang_pred", "score")
    ) == {("a", 0.5)}
    assert set(values(identify_language(training_df, []), "lang_pred")) == {"und"}
    with pytest.raises(ValueError, match="more than 1"):
        fit_languages(training_df, max_languages=1)
