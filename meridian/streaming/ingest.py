"""Resumable, incremental load of landed page files into a stored table.

A file-source stream picks up only files it has not seen, and the keys already
stored are kept as the stream's state, so a batch looks up its own keys and never
reads the stored table. Files, state and output are committed together: a replayed
batch stores nothing twice, a restart resumes from the checkpoint, and a run with
no new files adds no rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def ingest_files(spark: SparkSession, source: str, table: str, checkpoint: str, keys: Sequence[str],
                 schema: StructType | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet file or folder ``source`` into ``table``, keeping one row per key.

    Runs until every available file is processed (``availableNow``), then
    returns the stored table.
    """
    schema = schema or spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fresh = reader.parquet(source).dropDuplicates(list(keys))
    before = spark.conf.get(STATE_STORE)
    # RocksDB keeps the keys on disk, so their number isn't bound by memory.
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        query = (fresh.writeStream.format("parquet")
                 .option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True)
                 .start(table))
    finally:
        spark.conf.set(STATE_STORE, before)
    query.awaitTermination()
    return spark.read.schema(schema).parquet(table)
