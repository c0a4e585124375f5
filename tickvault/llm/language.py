"""Language identification by cross-parsing entropy (Ziv and Merhav, 1993).

Each language has a reference text and a suffix automaton that accepts all its substrings. A document is greedily
parsed, left to right, into the longest phrases found in the reference. The predicted language is the one that needs
the fewest phrases, adjusted for reference length because longer references produce longer matches by chance.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    ceil,
    col,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    shiftrightunsigned,
    xxhash64,
)

from tickvault.execution import lookup, once
from tickvault.llm.arrays import RaggedArray
from tickvault.llm.tasks import (
    Columns,
    prepare_workers,
    sanitized_text,
    with_computed_columns,
)
from tickvault.llm.words import normalize_texts, translate
from tickvault.operators.ranking import top_n_per_group

UNDETERMINED = "und"

_PASSAGE_CHARACTERS = 256
_LANE_BYTES = 1000
_BLOCK_BYTES = 2 * 2**20
# Bits to encode a phrase's length, in addition to its offset into the reference.
_LENGTH_BITS = 8
_SPACE = ord(" ")
# Never occurs in valid UTF-8, so no phrase can span it.
_SEPARATOR = 0xFF


class Automaton(NamedTuple):
    """Suffix automaton for one language's reference text. Each row of ``edges`` is (state, byte, next state)."""

    language: str
    reference_bytes: int
    edges: np.ndarray

    @property
    def bits_per_phrase(self) -> float:
        return np.log2(self.reference_bytes) + _LENGTH_BITS

    def phrase_starts(self, stream: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes that start a phrase. A byte missing from the reference is its own phrase.

        The stream is split into lanes for a vectorized scan, each beginning in the start state. Each lane is then
        rescanned from the previous lane's true final state until the two scans converge, so the result is exact.
        """
        table, alphabet = self._walking_table()
        symbols = np.pad(translate(stream, alphabet), (0, -len(stream) % _LANE_BYTES))
        states = symbols.reshape(-1, _LANE_BYTES).T.astype(np.int32, order="C")
        state = np.zeros(states.shape[1], np.int32)
        for step in states:
            step[:] = state = table.take((state >> 1) + step)
        states = states.T.ravel()

        table_buf = table.data
        state_buf = states.data
        symbol_buf = symbols.data
        for pos in range(_LANE_BYTES, len(stream), _LANE_BYTES):
            actual = state_buf[pos - 1]
            while pos < len(stream) and state_buf[pos] != (
                actual := table_buf[(actual >> 1) + symbol_buf[pos]]
            ):
                state_buf[pos] = actual
                pos += 1
        return (states[: len(stream)] & 1).astype(bool)

    def _walking_table(self) -> tuple[np.ndarray, bytes]:
        """Build a dense transition table and the mapping from byte to table column.

        Each entry is twice the offset of the next state's row, plus 1 if the transition starts a new phrase.
        """
        source, byte, target = self.edges.T
        present = np.bincount(byte, minlength=256) > 0
        alphabet = present.cumsum() * present
        width = int(present.sum()) + 1
        column, from_start = alphabet[byte], source == 0
        restart_row = np.ones(width, np.int32)
        restart_row[column[from_start]] += 2 * width * target[from_start]
        table = np.tile(restart_row, target.max() + 1)
        table[source * width + column] = 2 * width * target + from_start
        return table, alphabet.astype(np.uint8).tobytes()


def fit_languages(
    examples: DataFrame,
    label: str = "lang",
    passages_per_language: int = 256,
    max_languages: int = 256,
) -> list[Automaton]:
    """Build one automaton per non-null ``label`` value from the ``text`` of its examples, on the executors.

    Each reference is a sample of at most ``passages_per_language`` 256-character passages, spread over as many
    distinct texts as possible; the default yields an automaton of about 2 MB. Texts are deduplicated, and those with
    no letters are ignored. Raises ``ValueError`` if there are more than ``max_languages`` labels.
    """
    prepare_workers(examples.sparkSession)
    texts = examples.select(
        col(label).cast("string").alias("language"), sanitized_text().alias("text")
    )
    texts = texts.where(col("language").isNotNull() & col("text").rlike(r"\p{L}"))

    def build_automaton(key: tuple[pa.Scalar, ...], passages: pa.Table) -> pa.Table:
        reference = _stream(
            pa.array([" ".join(sorted(passages["passage"].to_pylist()))])
        ).values[:-1]
        edges = build_suffix_automaton(reference.tobytes())
        return pa.table(
            {
                "language": [key[0].as_py()],
                "size": [len(reference)],
                "edges": [edges.tobytes()],
            }
        )

    by_language = _sample_passages(texts, passages_per_language).groupBy("language")
    automata = by_language.applyInArrow(
        build_automaton, "language string, size long, edges binary"
    )
    rows = automata.orderBy("language").limit(max_languages + 1).collect()
    if len(rows) > max_languages:
        raise ValueError(f"{label} has more than {max_languages} values")
    return [
        Automaton(name, size, np.frombuffer(edges, np.int32).reshape(-1, 3))
        for name, size, edges in rows
    ]


def identify_language(documents: DataFrame, automata: list[Automaton]) -> DataFrame:
    """Add or replace ``lang_pred``, ``score`` and ``bits_per_byte`` by parsing each row's full ``text``.

    ``bits_per_byte`` is the cross-entropy under the predicted language. ``score`` is its normalized probability,
    assuming each extra phrase halves a language's likelihood. Ties are broken by language name. Null texts, texts
    with no letters, and all texts if ``automata`` is empty, get ``und``, score 0 and a null entropy. Duplicate rows
    are preserved.
    """
    broadcast = documents.sparkSession.sparkContext.broadcast(automata)
    schema = "lang_pred string, score double, bits_per_byte double"
    return with_computed_columns(
        documents,
        schema,
        lambda texts: _predict_languages(texts, broadcast.value),
        sanitized_text(),
        block=_BLOCK_BYTES,
    )


def build_suffix_automaton(reference: bytes) -> np.ndarray:
    """Return the edges of the minimal suffix automaton, built online in linear time (Blumer et al., 1985)."""
    transitions = [{}]
    links = [-1]
    lengths = [0]
    last = 0

    def add_state(edges: dict[int, int], suffix_link: int, length: int) -> int:
        transitions.append(edges)
        links.append(suffix_link)
        lengths.append(length)
        return len(transitions) - 1

    for byte in reference:
        state, last = last, add_state({}, 0, lengths[last] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = links[state]
        if state < 0:
            continue
        links[last] = target = transitions[state][byte]
        if lengths[target] > lengths[state] + 1:
            links[last] = links[target] = add_state(
                dict(transitions[target]), links[target], lengths[state] + 1
            )
            while state >= 0 and transitions[state][byte] == target:
                transitions[state][byte] = links[last]
                state = links[state]
    return np.array(
        [
            (state, *edge)
            for state, edges in enumerate(transitions)
            for edge in edges.items()
        ],
        np.int32,
    )


def _sample_passages(texts: DataFrame, num_passages: int) -> DataFrame:
    """Take ``num_passages`` per language, round-robin from hash-sampled texts. Other texts are never shuffled."""
    keys = ["language", "fingerprint"]
    texts = texts.withColumn("fingerprint", shiftrightunsigned(xxhash64("text"), 1))
    # Oversample to about twice as many distinct texts as passages needed, regardless of the language's size.
    fraction = 2 * num_passages / approx_count_distinct("fingerprint")
    hash_thresholds = lookup(
        texts.groupBy("language").agg((fraction * 2.0**63).alias("below"))
    )
    chunks = regexp_extract_all("text", lit(f"(?s).{{1,{_PASSAGE_CHARACTERS}}}"), 0)
    passages = (
        texts.join(hash_thresholds, "language")
        .where("fingerprint < below")
        .distinct()
        .withColumn("passages", once(ceil(F.length("text") / _PASSAGE_CHARACTERS)))
        .select(*keys, "passages", posexplode(chunks).alias("place", "passage"))
    )
    round_idx = pmod(col("place") + pmod("fingerprint", "passages"), col("passages"))
    return top_n_per_group(
        passages.withColumn("turn", round_idx),
        ["language"],
        ["turn", "fingerprint"],
        num_passages,
    )


def _stream(texts: pa.Array) -> RaggedArray:
    """Normalize each text, pad it with a space on each side, collapse repeated spaces and append a separator."""
    prefix, suffix, delimiter = (
        pa.scalar(text, texts.type) for text in (" ", "  ", "")
    )
    stream = normalize_texts(
        pc.binary_join_element_wise(prefix, texts, suffix, delimiter)
    )
    stream.values[stream.offsets[1:] - 1] = _SEPARATOR
    is_space = stream.values == _SPACE
    return stream.where(~(is_space & np.roll(is_space, 1)))


def _predict_languages(texts: pa.Array, automata: list[Automaton]) -> Columns:
    predictions = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    entropies = np.zeros(len(texts))
    scorable = pc.match_substring_regex(texts, r"\pL").to_numpy(
        zero_copy_only=False
    ) & bool(automata)
    if scorable.any():
        stream = _stream(texts.filter(scorable))
        # Subtract the trailing separator, which parses as a phrase in every language but is not part of the text.
        phrase_counts = np.array(
            [
                stream.sums(automaton.phrase_starts(stream.values)) - 1
                for automaton in automata
            ]
        )
        bits_per_phrase = np.array(
            [[automaton.bits_per_phrase] for automaton in automata]
        )
        bits = phrase_counts * bits_per_phrase
        predictions[scorable] = np.array(
            [automaton.language for automaton in automata], object
        )[bits.argmin(axis=0)]
        scores[scorable] = 1 / np.exp2(
            (bits.min(axis=0) - bits) / bits_per_phrase.mean()
        ).sum(axis=0)
        entropies[scorable] = bits.min(axis=0) / (stream.lengths - 1)
    return {
        "lang_pred": predictions,
        "score": scores,
        "bits_per_byte": pa.array(entropies, mask=~scorable),
    }
