"""Helpers for running vectorised Python on DataFrame columns in blocks of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import closing
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tickvault.execution import work_folder
from tickvault.llm.arrays import run_starts

Columns = Mapping[str, np.ndarray | pa.Array | list]

# Intermediate arrays use a few dozen bytes per byte of text, and are fastest when they fit in the CPU cache.
BLOCK_BYTES = 2**20

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_DIR = Path(__file__).parent.parent
_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size, unless already configured, and ship this package to the Python workers.

    The package is shipped once per application. If it runs from a zip file, the workers already have it.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, 4 * BLOCK_BYTES)
    sc = spark.sparkContext
    if sc in _prepared_contexts or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    zip_path = f"{work_folder(spark, 'library')}.zip"
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(zip_path)
    with closing(
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).create(hadoop_path)
    ) as stream:
        stream.write(buffer.getvalue())
    sc.addPyFile(zip_path)
    _prepared_contexts.add(sc)


def sanitized_text(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(coalesce(col(name), lit("")))


def iter_block_slices(*columns: pa.Array, size: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield row slices that split text or list columns into blocks of about ``size`` bytes or elements."""
    # Add a fixed per-row overhead so that blocks of empty rows are also bounded.
    cumulative_sizes = np.cumsum(sum(map(_lengths, columns)) + 64)
    boundaries = [
        *np.flatnonzero(run_starts(cumulative_sizes // size)).tolist(),
        len(cumulative_sizes),
    ]
    return (slice(start, end) for start, end in pairwise(boundaries))


def iter_rows(
    batches: Iterator[pa.RecordBatch], chunk_size: int = 64
) -> Iterator[dict]:
    """Yield a task's rows as dictionaries, for per-file or per-record processing."""
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            yield from batch.slice(start, chunk_size).to_pylist()


def with_computed_columns(
    df: DataFrame,
    schema: str,
    compute: Callable[..., Columns],
    *inputs: Column,
    block: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to Arrow blocks of ``inputs``.

    Existing columns with the same names are replaced. Only the inputs are sent to Python, and no shuffle is needed.
    """
    prepare_workers(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    @arrow_udf(output_schema)
    def compute_udf(*columns: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.struct(fields))]
        for row_slice in iter_block_slices(*columns, size=block):
            result = compute(*(column[row_slice] for column in columns))
            arrays = [pa.array(result[field.name], field.type) for field in fields]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=fields))
        return pa.concat_arrays(chunks)

    passthrough_columns = [
        _quoted_column(name) for name in df.drop(*output_schema.names).columns
    ]
    # Wrap the UDF in a generator so that predicate pushdown does not duplicate it into filters on its results.
    return df.select(*passthrough_columns, inline(array(compute_udf(*inputs))))


def row_struct(df: DataFrame) -> Column:
    """Pack all columns into a single ``row`` struct to avoid name collisions with columns added later."""
    return struct(*map(_quoted_column, df.columns)).alias("row")


def _quoted_column(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def _lengths(column: pa.Array) -> np.ndarray:
    lengths = (
        pc.list_value_length(column)
        if pa.types.is_list(column.type)
        else pc.binary_length(column)
    )
    return lengths.fill_null(0).to_numpy().astype(np.int64)
