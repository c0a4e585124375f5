"""Batch and streaming readers for plain Parquet and the library's stored tables.

A *dataset* is a directory containing some of the tables in ``schemas.INPUT_SCHEMAS``, each as the stored table
``<name>`` or as the Parquet file or directory ``<name>.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickvault.execution import batch_bytes, spread
from tickvault.schemas import INPUT_SCHEMAS
from tickvault.session import configure
from tickvault.sources.tables import StartingPosition, Table


def read_rows(
    spark: SparkSession, location: str, schema: str | None = None
) -> DataFrame:
    """Read a stored table or a Parquet file or directory, selecting only the columns in ``schema`` if given."""
    table = Table(spark, location)
    if table.exists:
        return _select_schema_columns(table.read(), schema)
    return (spark.read.schema(schema) if schema else spark.read).parquet(location)


def stream_rows(
    spark: SparkSession,
    location: str,
    progress_dir: str | None = None,
    schema: str | None = None,
    in_order: bool = False,
    starting_position: StartingPosition = "earliest",
) -> DataFrame:
    """Read the same sources as ``read_rows``, as a stream.

    For a stored table, ``starting_position`` is recorded in ``progress_dir``; see ``Table.stream``. Plain Parquet is
    always read from the beginning. A backlog is split into micro-batches by file, which does not preserve row order.
    ``in_order`` delivers the entire backlog in one batch, for ``batches.for_each_range`` to split instead.
    """
    table = Table(spark, location)
    options = get_file_source_options(spark, in_order)
    if table.exists:
        if not progress_dir:
            raise ValueError(
                f"a stream of the stored table {location} needs its progress folder"
            )
        return _select_schema_columns(
            table.stream(progress_dir, starting_position, **options), schema
        )
    if starting_position != "earliest":
        raise ValueError(f"{location} is plain Parquet, which has no end to start from")
    reader = spark.readStream.schema(
        schema or spark.read.parquet(location).schema
    ).options(**options)
    # The file source rejects a single-file path unless it is written as a glob.
    parent, separator, basename = table.location.rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{basename}}}")


def resolve_table_location(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Return the location of a dataset's input table. Also configures the session as a side effect."""
    table = Table(configure(spark), f"{data_dir}/{table_name}")
    return table.location if table.exists else f"{table.location}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from a dataset."""
    return read_rows(
        spark,
        resolve_table_location(spark, data_dir, table_name),
        INPUT_SCHEMAS[table_name],
    )


def read_payloads(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table of JSON payloads with enough partitions to parse them on all cores."""
    return spread(read_table(spark, data_dir, table_name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    progress_dir: str,
    in_order: bool = False,
) -> DataFrame:
    """Read an input table from a dataset as a stream."""
    return stream_rows(
        spark,
        resolve_table_location(spark, data_dir, table_name),
        progress_dir,
        INPUT_SCHEMAS[table_name],
        in_order,
    )


def get_file_source_options(
    spark: SparkSession, in_order: bool = False
) -> dict[str, str]:
    """Return the reader options shared by all streaming file sources."""
    # By default Spark would skip a file that is moved in with a modification time of over a week ago.
    options = {"maxFileAge": "36500d"}
    if not in_order:
        options["maxBytesPerTrigger"] = str(batch_bytes(spark))
    return options


def _select_schema_columns(df: DataFrame, schema: str | None) -> DataFrame:
    return df.select(StructType.fromDDL(schema).names) if schema else df
