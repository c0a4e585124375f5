"""``foreachBatch`` helpers for processing a stream in micro-batches.

Backfills deliver rows that are weeks late and must still be processed, so no watermark could safely evict state from
Spark's state store. These streams keep their state in day-partitioned tables instead, where old state adds no
processing cost until a late row touches its partition.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, octet_length
from pyspark.sql.streaming import StreamingQuery

from tickvault.execution import batch_bytes, work_folder
from tickvault.sources.tables import LoadId
from tickvault.sources.versions import VersionedFolder

DEFAULT_INTERVAL = "10 seconds"

_MAX_RANGES = 2**20


def for_each_batch(
    stream_df: DataFrame,
    checkpoint_location: str,
    handler: Callable[[DataFrame, LoadId], object],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Call ``handler(batch_df, load)`` for each micro-batch, resuming from ``checkpoint_location``.

    With a ``trigger_interval`` such as ``"10 seconds"``, return the running query. Without one, process all available
    data and return the terminated query. A batch replayed after a restart has the same ``load``, so tables that
    already committed it skip the write. If the query terminates without ever having committed a batch, ``handler``
    is called with an empty one so that the output tables are created.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Like batch ids, the query id persists for the lifetime of the checkpoint.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, LoadId(query_id, batch_id))

    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_location
    )
    if trigger_interval:
        return writer.trigger(processingTime=trigger_interval).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if not VersionedFolder(stream_df.sparkSession, checkpoint_location).find(
        f"{checkpoint_location}/commits/*"
    ):
        handler(
            stream_df.sparkSession.createDataFrame([], stream_df.schema).limit(0),
            LoadId(query.id, -1),
        )
    return query


def for_each_range(
    messages: DataFrame,
    checkpoint_location: str,
    handler: Callable[[DataFrame, LoadId], object],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Like ``for_each_batch``, for jobs that need ordered messages and therefore read the whole backlog in one batch.

    A backlog larger than the target batch size is split into ``message_id`` ranges. The ranges are processed in order
    as separate loads, so a failure loses at most one range's work.
    """

    def process_ranges(batch_df: DataFrame, load: LoadId) -> None:
        spark = batch_df.sparkSession
        base_load_number = load.number * _MAX_RANGES
        min_id, max_id, total_bytes = batch_df.agg(
            F.min("message_id"), F.max("message_id"), F.sum(octet_length("value"))
        ).first()
        num_ranges = min(-(-(total_bytes or 0) // batch_bytes(spark)), _MAX_RANGES)
        if num_ranges <= 1:
            handler(batch_df, LoadId(load.writer, base_load_number))
            return
        backlog_path = work_folder(spark, "backlog")
        with_range_df = batch_df.withColumn(
            "id_range",
            expr(f"(message_id - {min_id}) div {(max_id - min_id) // num_ranges + 1}"),
        )
        with_range_df.write.partitionBy("id_range").parquet(backlog_path)
        backlog_df = spark.read.schema(with_range_df.schema).parquet(backlog_path)
        for range_index in range(num_ranges):
            range_df = backlog_df.where(col("id_range") == range_index).drop("id_range")
            handler(range_df, LoadId(load.writer, base_load_number + range_index))

    return for_each_batch(
        messages, checkpoint_location, process_ranges, trigger_interval
    )
