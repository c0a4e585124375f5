"""Tests comparing shared-chunk BPE with whole-text encoding by the tokenizers library."""

import hashlib
from collections import Counter
from itertools import groupby
from random import Random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    make_documents_df,
    library_ids,
    library_tokenizer,
    prose,
    read_corpus_rows,
    tokenizer_file,
)
from tests.support.tables import values
from tickvault.execution import materialize
from tickvault.llm import chunked_bpe, queries
from tickvault.llm.arrays import RaggedArray
from tickvault.llm.tokenizer import broadcast_tokenizer, load_tokenizer

# Fragments whose tokenization depends on the surrounding text.
EDGE_CASE_FRAGMENTS = [
    *"ab1 \n\t'.,!é×  　\u0085日😀\x1c",
    "'s",
    "'ll",
    " the",
    "ing",
    "  ",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer(tokenizer_file().read_text())


def to_ragged_array(*texts: str) -> RaggedArray:
    return RaggedArray.of_bytes(pa.array(texts, pa.string()))


def test_round_trip_matches_library_for_every_document(spark, corpus):
    def build_expected_row(doc_id: int, text: str | None) -> tuple:
        ids = library_ids(text)
        decoded = library_tokenizer().decode(ids, skip_special_tokens=False)
        digests = (
            hashlib.sha256(content).hexdigest()
            for content in (np.array(ids, "<u4"), decoded.encode())
        )
        return doc_id, len(ids), *digests

    actual = values(queries.bpe_round_trip(spark, corpus))

    assert Counter(actual) == Counter(
        build_expected_row(row["doc_id"], row["text"])
        for row in read_corpus_rows(corpus)
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
        max_size=4,
    ),
    st.integers(0, 99),
)
def test_repairs_arbitrary_chunk_boundaries(tokenizer, texts, seed):
    rng, chunks = Random(seed), []
    for text in texts:
        while text:
            size = rng.choice([1, 2, 3, 9])
            chunks, text = [*chunks, text[:size]], text[size:]
    draft_ids = tokenizer.encode(to_ragged_array(*chunks)).values

    repaired = chunked_bpe.repair_chunk_boundaries(
        to_ragged_array(*texts), draft_ids, to_ragged_array(*chunks).offsets, tokenizer
    )

    assert [ids.tolist() for ids in repaired] == [library_ids(text) for text in texts]


def test_repair_cost_is_linear_for_long_text_without_split_points(tokenizer):
    text = "日本語" * 20_000
    empty_chunks = chunked_bpe.SharedChunks(
        np.empty(0, "S16"), tokenizer.encode(to_ragged_array())
    )

    with patch.object(tokenizer, "encode", wraps=tokenizer.encode) as encode_spy:
        ids = chunked_bpe.encode_chunked(to_ragged_array(text), tokenizer, empty_chunks)

    assert ids[0].tolist() == library_ids(text)
    assert sum(
        len(call.args[0].values) for call in encode_spy.call_args_list
    ) < 4 * len(text.encode())


def test_cache_eviction_does_not_change_token_ids(tokenizer, monkeypatch):
    monkeypatch.setattr("tickvault.llm.tokenizer._MAX_REMEMBERED_BYTES", 2000)

    for text in map(prose, [1, 2, 1, 3]):
        assert tokenizer.encode(to_ragged_array(text))[0].tolist() == library_ids(text)


def test_chunking_is_stable_across_passage_offsets():
    passage = prose(1, 3000)

    first, second = (
        list(
            map(bytes, chunked_bpe.split_chunks(to_ragged_array(prose(seed) + passage)))
        )
        for seed in (2, 3)
    )

    assert sum(map(len, set(first) & set(second))) > 0.9 * len(passage.encode())
    assert all(128 <= len(chunk) <= 4096 for chunk in first[:-1])


def test_shared_chunks_are_not_reencoded(spark, tokenizer):
    texts = [prose(seed, 20) + prose(1, 5000) for seed in (2, 3)]
    chunked_df = chunked_bpe.with_shared_chunks(
        make_documents_df(spark, [*texts, prose(4)]), broadcast_tokenizer(spark)
    )
    shared_chunks = (
        chunked_df.orderBy("row.doc_id").toArrow()["shared"].combine_chunks()
    )

    with patch.object(tokenizer, "encode", wraps=tokenizer.encode) as encode_spy:
        ids = chunked_bpe.encode_chunked(
            to_ragged_array(texts[0]),
            tokenizer,
            chunked_bpe.SharedChunks.of(shared_chunks[:1]),
        )

    assert shared_chunks.is_null().to_pylist() == [False, False, True]
    assert ids[0].tolist() == library_ids(texts[0])
    assert sum(
        len(call.args[0].values) for call in encode_spy.call_args_list
    ) < 0.2 * len(texts[0])


def test_duplicate_texts_are_adjacent_and_encoded_once(spark, tokenizer):
    texts = [prose(seed % 5, 2000) for seed in range(40)]
    chunked_df = chunked_bpe.with_shared_chunks(
        make_documents_df(spark, texts).repartition(7), broadcast_tokenizer(spark)
    )
    ordered_texts, shared_chunks = (
        column.combine_chunks()
        for column in chunked_df.select("row.text", "shared").toArrow().columns
    )

    with patch.object(tokenizer, "encode", wraps=tokenizer.encode) as encode_spy:
        chunked_bpe.encode_chunked(
            RaggedArray.of_bytes(ordered_texts),
            tokenizer,
            chunked_bpe.SharedChunks.of(shared_chunks),
        )

    assert [
        len(list(duplicates)) for _, duplicates in groupby(ordered_texts.to_pylist())
    ] == [8] * 5
    assert len(encode_spy.call_args_list[0].args[0].values) == sum(
        len(text.encode()) for text in set(texts)
    )


def test_shuffle_joins_and_saturated_prefilter_do_not_change_token_ids(
    spark, monkeypatch
):
    monkeypatch.setattr(chunked_bpe, "_SIEVE_WORDS", 1)
    monkeypatch.setattr(chunked_bpe, "lookup", materialize)
    texts = [prose(seed, 50) + prose(seed % 2, 2000) for seed in range(6)] + [
        prose(0, 2000),
        "",
        None,
    ]
    texts += [prose(seed % 150, 9) for seed in range(250)]

    encoded_df = chunked_bpe.encode_documents(make_documents_df(spark, texts))

    decoded_df = chunked_bpe.decode_documents(encoded_df)
    assert sorted(values(decoded_df, "doc_id", "token_ids", "decoded_text")) == [
        (doc_id, library_ids(text), text or "") for doc_id, text in enumerate(texts)
    ]


def test_decoding_arbitrary_ids_matches_library(spark):
    id_lists = [
        list(range(50_257)),
        *(Random(seed).choices(range(256), k=40) for seed in range(50)),
    ]
    tokens_df = spark.createDataFrame(
        enumerate([*id_lists, None, [None, -1, 64, 99_999]]),
        "doc_id long, token_ids array<int>",
    )

    decoded = [
        text
        for _, text in sorted(
            values(chunked_bpe.decode_documents(tokens_df), "doc_id", "decoded_text")
        )
    ]

    assert decoded == [
        *library_tokenizer().decode_batch(id_lists, skip_special_tokens=False),
        "",
        "a",
    ]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        broadcast_tokenizer(spark, str(tokenizer_file("word_bpe_49k.json")))
