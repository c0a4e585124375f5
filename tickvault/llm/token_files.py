"""Read and write token ids as Arrow files of fixed-length sequences that a training job can memory-map and index.

Documents are packed contiguously. Each file uses the Arrow IPC file format, with one sequence per row:

- ``input_ids``: a fixed-size list of token ids, stored as uint16 if the vocabulary fits and uint32 otherwise;
- ``attention_mask``: a fixed-size list that is false only for the padding at the end of the file;
- ``document_start``: a fixed-size list that is true where a document begins, since the EOS id may also occur in text;
- ``doc_ids``: the ids of the documents that begin in the sequence.

Every batch except a file's last has the same number of sequences, so locating one takes a division and a footer
lookup. Documents never span files. The ``_manifest`` Parquet table lists the files with their global token offsets.
"""

from collections.abc import Iterator
from contextlib import ExitStack
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    spark_partition_id,
    xxhash64,
)

from tickvault.execution import materialize
from tickvault.llm.arrays import RaggedArray
from tickvault.llm.files import StagedFile, open_file
from tickvault.llm.tasks import (
    iter_block_slices,
    iter_rows,
    prepare_workers,
    sanitized_text,
)
from tickvault.llm.tokenizer import (
    ID_FORMATS,
    broadcast_tokenizer,
    ids_column,
    load_tokenizer,
)
from tickvault.operators.ranking import with_running_total
from tickvault.sources.versions import get_qualified_path

_MANIFEST = "_manifest"
_WRITTEN_FILES_SCHEMA = "file string, n_documents long, n_sequences long, n_tokens long"
_BLOCK_BYTES = 2 * 2**20


class PackingConfig(NamedTuple):
    """Sequence packing settings. A file rolls over after the document block that takes it to ``file_tokens`` tokens."""

    end_id: int
    sequence_length: int = 2048
    sequences_per_batch: int = 256
    file_tokens: int = 2**27
    padding_id: int = 0


class TokenSequence(NamedTuple):
    """A single sequence. All three fields are zero-copy views of the file; the masks remain bit-packed."""

    input_ids: np.ndarray
    attention_mask: pa.BooleanArray
    document_start: pa.BooleanArray


class TokenFile(ExitStack):
    """Context manager for random access to the sequences in one file. Does not require Spark."""

    def __init__(self, path: str):
        super().__init__()
        self._location = path

    def __enter__(self) -> Self:
        self._reader = pa.ipc.open_file(self.enter_context(open_file(self._location)))
        self._per_batch = int(self._reader.schema.metadata[b"sequences_per_batch"])
        return self

    def __len__(self) -> int:
        last_batch_index = self._reader.num_record_batches - 1
        return last_batch_index * self._per_batch + len(
            self._reader.get_batch(last_batch_index)
        )

    def __getitem__(self, index: int) -> TokenSequence:
        batch, row = divmod(range(len(self))[index], self._per_batch)
        ids, *masks = (
            column[row].values
            for column in self._reader.get_batch(batch).select(TokenSequence._fields)
        )
        return TokenSequence(ids.to_numpy(), *masks)

    def batches(self) -> Iterator[pa.RecordBatch]:
        return map(self._reader.get_batch, range(self._reader.num_record_batches))


def write_token_files(
    documents: DataFrame,
    output_dir: str,
    config: PackingConfig,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each ``text`` in full, append the EOS id, and write to ``output_dir`` in ascending ``doc_id`` order.

    Returns the manifest, where ``start`` is each file's global token offset. Null or empty text produces only the EOS
    id. Rows with duplicate ids are all written, ordered by a hash of their text, and null ids sort last. Empty input
    produces no token files. Raises an error if the directory already contains a manifest.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    tokenizer_broadcast, output_dir = broadcast_tokenizer(
        spark, tokenizer_path
    ), get_qualified_path(spark, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, file_index = None, 0
        for block in (
            batch[rows]
            for batch in batches
            for rows in iter_block_slices(batch["text"], size=_BLOCK_BYTES)
        ):
            tokenizer = load_tokenizer(tokenizer_broadcast.value)
            writer = writer or _FileWriter(output_dir, config, tokenizer.size)
            writer.add(
                block["doc_id"], tokenizer.encode(RaggedArray.of_bytes(block["text"]))
            )
            if writer.n_tokens >= config.file_tokens:
                yield writer.finish(file_index)
                writer, file_index = None, file_index + 1
        if writer:
            yield writer.finish(file_index)

    texts = documents.select(col("doc_id").cast("long"), sanitized_text().alias("text"))
    # Salt with the source partition id so that heavily duplicated rows can span several range partitions.
    salted = texts.withColumn("origin", spark_partition_id())
    ordered = salted.orderBy(asc_nulls_last("doc_id"), xxhash64("text"), "origin").drop(
        "origin"
    )
    files = with_running_total(
        materialize(ordered.mapInArrow(write_partition, _WRITTEN_FILES_SCHEMA)),
        "end",
        "n_tokens",
        ["file"],
    )
    start = (col("end") - col("n_tokens")).alias("start")
    files.select("file", start, "n_tokens", "n_sequences", "n_documents").write.parquet(
        f"{output_dir}/{_MANIFEST}"
    )
    return read_manifest(spark, output_dir)


def read_manifest(spark: SparkSession, input_dir: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/{_MANIFEST}/*.parquet")


def read_token_files(
    spark: SparkSession, input_dir: str, form: str = "token_ids"
) -> DataFrame:
    """Read each document as ``doc_id``, ``start`` (its global token offset) and its token ids, including the EOS id.

    ``form`` sets the name and format of the token id column, and must be one of ``tokenizer.ID_FORMATS``.
    """
    prepare_workers(spark)
    input_dir, manifest = get_qualified_path(spark, input_dir), read_manifest(
        spark, input_dir
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in iter_rows(batches):
            with TokenFile(f"{input_dir}/{entry['file']}") as file:
                offset = entry["start"]
                for doc_ids, ids in _unpack(file):
                    doc_starts, offset = offset + ids.offsets[:-1], offset + len(
                        ids.values
                    )
                    yield pa.record_batch(
                        {
                            "doc_id": doc_ids,
                            "start": doc_starts,
                            form: ids_column(ids, form),
                        }
                    )

    n_files, n_tokens = manifest.agg(count("*"), F.sum("n_tokens")).first()
    n_partitions = min(
        n_files,
        max(2 * spark.sparkContext.defaultParallelism, (n_tokens or 0) // 2**26),
    )
    schema = f"doc_id long, start long, {form} {ID_FORMATS[form]}"
    return manifest.repartition(max(n_partitions, 1)).mapInArrow(read_partition, schema)


class _FileWriter:
    """Packs documents into one file, buffering only the tokens that do not yet fill a batch."""

    def __init__(self, output_dir: str, config: PackingConfig, vocabulary_size: int):
        fits_uint16 = max(vocabulary_size - 1, config.end_id, config.padding_id) < 2**16
        self._packing = config
        self._ids = np.empty(0, np.uint16 if fits_uint16 else np.uint32)
        self._starts = np.empty(0, np.int64)
        self._doc_ids = pa.array([], pa.int64())
        mask_type = pa.list_(pa.bool_(), config.sequence_length)
        self._schema = pa.schema(
            {
                "input_ids": pa.list_(
                    pa.from_numpy_dtype(self._ids.dtype), config.sequence_length
                ),
                "attention_mask": mask_type,
                "document_start": mask_type,
                "doc_ids": pa.list_(pa.int64()),
            },
            metadata={name: str(value) for name, value in config._asdict().items()},
        )
        self._file = StagedFile(output_dir)
        self._writer = pa.ipc.new_file(self._file, self._schema)
        self.n_tokens = self._n_documents = 0

    def add(self, doc_ids: pa.Array, ids: RaggedArray) -> None:
        ids_with_eos = np.insert(
            ids.values.astype(self._ids.dtype), ids.offsets[1:], self._packing.end_id
        )
        self._starts = np.append(
            self._starts, len(self._ids) + ids.offsets[:-1] + np.arange(len(ids))
        )
        self._ids = np.append(self._ids, ids_with_eos)
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self.n_tokens += len(ids_with_eos)
        self._n_documents += len(ids)
        while len(self._ids) >= (
            batch_tokens := self._packing.sequence_length
            * self._packing.sequences_per_batch
        ):
            self._write_batch(batch_tokens)

    def finish(self, file_index: int) -> pa.RecordBatch:
        """Commit the file as the task's part ``file_index`` and return its manifest row. Names sort by ``doc_id``."""
        if len(self._ids):
            self._write_batch(len(self._ids))
        self._writer.close()
        return pa.record_batch(
            {
                "file": [self._file.publish_part(file_index, ".arrow")],
                "n_documents": [self._n_documents],
                "n_sequences": [-(-self.n_tokens // self._packing.sequence_length)],
                "n_tokens": [self.n_tokens],
            }
        )

    def _write_batch(self, n_tokens: int) -> None:
        seq_len = self._packing.sequence_length
        ids = np.pad(
            self._ids[:n_tokens],
            (0, -n_tokens % seq_len),
            constant_values=self._packing.padding_id,
        )
        doc_offsets = np.searchsorted(
            self._starts, np.arange(0, len(ids) + 1, seq_len)
        ).astype(np.int32)
        attention_mask, start_mask = np.zeros((2, len(ids)), bool)
        attention_mask[:n_tokens], start_mask[self._starts[: doc_offsets[-1]]] = (
            True,
            True,
        )
        columns = [
            pa.FixedSizeListArray.from_arrays(values, seq_len)
            for values in (ids, attention_mask, start_mask)
        ]
        doc_ids = pa.ListArray.from_arrays(
            doc_offsets, self._doc_ids[: doc_offsets[-1]]
        )
        self._writer.write_batch(
            pa.record_batch([*columns, doc_ids], schema=self._schema)
        )
        self._ids, self._starts = (
            self._ids[n_tokens:],
            self._starts[doc_offsets[-1] :] - n_tokens,
        )
        self._doc_ids = self._doc_ids[doc_offsets[-1] :]


def _unpack(file: TokenFile) -> Iterator[tuple[pa.Array, RaggedArray]]:
    """Yield document ids and token ids per batch, buffering the last document since it may continue in the next."""
    ids = np.empty(0, np.int32)
    doc_ids = pa.array([], pa.int64())
    for batch in file.batches():
        n_tokens = batch["attention_mask"].flatten().true_count
        doc_starts = np.flatnonzero(
            batch["document_start"].flatten().to_numpy(zero_copy_only=False)
        )
        offsets = np.union1d(0, len(ids) + doc_starts)
        ids = np.concatenate(
            [ids, batch["input_ids"].flatten().to_numpy()[:n_tokens]], dtype=np.int32
        )
        doc_ids = pa.concat_arrays([doc_ids, batch["doc_ids"].flatten()])
        yield doc_ids[:-1], RaggedArray(ids[: offsets[-1]], offsets)
        ids, doc_ids = ids[offsets[-1] :], doc_ids[-1:]
    yield doc_ids, RaggedArray.of_lengths(ids, [len(ids)])
