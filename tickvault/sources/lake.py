"""The raw lake: provider documents stored as received, with ids that sort in arrival order."""

import re
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, lower, lpad

from tickvault import schemas
from tickvault.sources.tables import TableLayout, LoadId, Table

LAKE_LAYOUT = TableLayout(day_of="fetched_at", sort=("doc_id",), serial="doc_id")
_SIGN_BIT = -(2**63)


def open_envelope_lake(spark: SparkSession, location: str) -> Table:
    """Open the envelope lake, creating it if it does not exist."""
    return Table(spark, location, LAKE_LAYOUT).create(
        schemas.DOCUMENTS_WITH_LINEAGE_SCHEMA
    )


def open_flat_collection(spark: SparkSession, location: str) -> Table:
    """Open the second provider's collection of JSON documents, creating it if it does not exist."""
    return Table(spark, location, TableLayout(serial="doc_id")).create(
        schemas.FLAT_DOCUMENTS_SCHEMA
    )


def import_documents(documents: DataFrame, location: str) -> int:
    """Append envelopes that already have ids, such as those exported from another lake."""
    lake = open_envelope_lake(documents.sparkSession, location)
    return lake.append(lake.conform(documents))


def append_documents(
    lake: Table, documents: DataFrame, load_id: LoadId | None = None
) -> int:
    """Append documents with new ids that sort after all existing ids, ordered by ``response_id`` and ``pos``.

    Fields vary by document type; missing fields are stored as null.
    """
    documents = documents.withColumn(
        "doc_id", _build_document_id(next_doc_id_prefix(lake.last_serial))
    )
    return lake.append(lake.create(documents.schema).conform(documents), load_id)


def next_doc_id_prefix(last_id: str | None) -> str:
    """Return a new load's id prefix: epoch seconds in hex, advanced if needed so new ids sort after ``last_id``."""
    timestamp_hex = f"{int(time.time()):08x}"
    if last_id is None or timestamp_hex > last_id:
        return timestamp_hex
    if re.match("(?!f{8})[0-9a-f]{8}", last_id):
        return f"{int(last_id[:8], 16) + 1:08x}"
    return last_id


def _build_document_id(prefix: str) -> Column:
    # Flip the sign bit so that negative numbers sort before positive ones when hex-encoded.
    sortable_response_id = col("response_id").bitwiseXOR(lit(_SIGN_BIT))
    hex_suffix = concat(
        lpad(F.hex(sortable_response_id), 16, "0"), lpad(F.hex("pos"), 8, "0")
    )
    return concat(lit(prefix), lower(hex_suffix))
