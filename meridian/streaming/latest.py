"""One stored row per key, kept up to date as files arrive."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from meridian.sources.tables import materialize_once, newest_version


def keep_latest(spark: SparkSession, source: str, summarize: Callable[[DataFrame], DataFrame], table: str, checkpoint: str) -> DataFrame:
    """Bring the rows of new Parquet files under ``source`` into a stored summary, and return it.

    ``summarize`` groups the stream by a key; its aggregates are the state that Spark keeps in ``checkpoint``. So a
    restart goes on where the last run stopped, and a run without new files writes nothing. Each batch stores the whole
    summary as a new version of ``table``. A batch that is repeated after a failure stores the same rows once more.
    """
    rows = spark.readStream.schema(spark.read.parquet(source).schema).parquet(source)

    def store(summary: DataFrame, _: int) -> None:
        materialize_once(lambda: summary, table, summary.sparkSession, refresh=True)

    query = summarize(rows).writeStream.outputMode("complete").foreachBatch(store).option("checkpointLocation", checkpoint)
    query.trigger(availableNow=True).start().awaitTermination()
    return spark.read.parquet(newest_version(spark, table))
