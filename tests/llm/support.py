"""Helpers for building small test corpora. All texts are synthetic."""

import os
from collections.abc import Iterable
from functools import cache
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tickvault.llm.tokenizer import DEFAULT_TOKENIZER

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "Score",
    "kept",
    "label",
    "row",
    "key",
    "rows",
    "copies",
    "size",
    "node",
    "content",
    "col",
    "token_ids",
    "a.`b`",
)

_SYLLABLES = (
    "an",
    "be",
    "cor",
    "da",
    "el",
    "fin",
    "go",
    "hu",
    "is",
    "ka",
    "lo",
    "mer",
    "no",
    "pa",
    "ri",
    "sté",
    "tu",
)


def prose(seed: int, words: int = 120) -> str:
    """Generate synthetic sentences deterministically from a seed."""
    rng = Random(seed)
    word_list = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    ]
    sentences = [
        " ".join(word_list[start : start + 11]).capitalize() + "."
        for start in range(0, words, 11)
    ]
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "12 + 34 = 46",
    "a b c a b c a b\n\nline\nline \nline\n \n \n#*$%&|<>",
    "no break wide　space\u0085next\x1cfile\x00nul  \n",
    "日本語のテキスト😀👩‍👩‍👧 İß" * 700,
    "it's   we'll'  <|endoftext|> <|endoftext|>.x",
    "x" * 20_000,
    prose(0, 200_000),
)


def edge_case_documents() -> list[dict]:
    """Return rows with edge-case texts, then regular documents, a duplicate row, an id with two texts, and nulls."""
    texts = [*EDGE_CASE_TEXTS, *(prose(seed) for seed in range(1, 31))]
    languages = ("aa", "bb", None)
    sources = ("b", None, "é", "Z")
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": languages[doc_id % 3],
            "source": sources[doc_id % 4],
        }
        for doc_id, text in enumerate(texts)
    ]
    return [
        *rows,
        rows[-1],
        rows[-2] | {"text": prose(99)},
        {"text": prose(100)},
        {},
        {},
    ]


def write_corpus(corpus_dir: Path, **tables: Iterable[dict]) -> str:
    """Write a Parquet corpus, leaving omitted tables empty. Every table gets extra columns with conflicting names."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(list(tables.get(name, [])), schema)
        for column_name in CONFLICTING_COLUMN_NAMES:
            table = table.append_column(
                column_name, pa.array(["extra"] * len(table), pa.string())
            )
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def read_corpus_rows(corpus_dir: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(f"{corpus_dir}/{table_name}.parquet").to_pylist()


def make_documents_df(
    spark: SparkSession, texts: Iterable[str | None], **columns: Iterable
) -> DataFrame:
    """Build a documents DataFrame. Ids are sequential from 0 unless ``doc_id`` is provided."""
    data = {"text": list(texts)} | {
        name: list(column) for name, column in columns.items()
    }
    rows = [
        {"doc_id": doc_id} | dict(zip(data, row))
        for doc_id, row in enumerate(zip(*data.values()))
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMAS["documents"]))


def make_labels_df(
    spark: SparkSession, column: str, labels: Iterable[int | None]
) -> DataFrame:
    rows = [{"doc_id": doc_id, column: label} for doc_id, label in enumerate(labels)]
    return spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMAS["labels"]))


def tokenizer_file(name: str = DEFAULT_TOKENIZER) -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / name


@cache
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_file()))


@cache
def library_ids(text: str | None) -> list[int]:
    return library_tokenizer().encode(text or "", add_special_tokens=False).ids
