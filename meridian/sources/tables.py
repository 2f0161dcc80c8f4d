"""Parquet tables: reading the landed tables and storing results."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_with_position(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its stored order as ``_file`` and ``_row``.

    Parquet's row index is stable under any split of the file, so "first row
    as stored" is well defined on every cluster layout.
    """
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return df.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a new Parquet folder and return it read back.

    Reading back cuts the lineage: later steps start from stored files, so a
    lost executor only redoes the work after the write.
    """
    if partition_by:
        # Cluster rows by the partition values into advisory-size tasks first, so each task
        # writes a few large files instead of one small file per value it happens to hold.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def _versions(spark: SparkSession, path: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        m = re.fullmatch(r"version=(\d+)", status.getPath().getName())
        if m and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(m.group(1)))
    return sorted(found)


def newest_version(spark: SparkSession, path: str) -> str:
    """The folder of the newest complete build under ``path``."""
    return f"{path}/version={_versions(spark, path)[-1]}"


def materialize_once(
    build, path: str, spark: SparkSession, refresh: bool = False,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Build a dataset only when it is not stored yet, or when ``refresh``.

    Each build goes to a new ``version=N`` folder under ``path`` and readers
    take the newest complete one, so a refresh never deletes earlier data.
    ``build`` is a zero-argument callable returning the DataFrame.
    """
    versions = _versions(spark, path)
    if versions and not refresh:
        return spark.read.parquet(f"{path}/version={versions[-1]}")
    return write_table(build(), f"{path}/version={max(versions, default=0) + 1}", partition_by)


def export_once(build, path: str, spark: SparkSession, schema: str, refresh: bool = False) -> DataFrame:
    """Like :func:`materialize_once`, for a dataset that is kept as CSV with a header row and read with ``schema``."""
    versions = _versions(spark, path)
    if refresh or not versions:
        versions.append(max(versions, default=0) + 1)
        sink_csv(build(), f"{path}/version={versions[-1]}", compression=None)
    return spark.read.csv(f"{path}/version={versions[-1]}", schema=schema, header=True)


def sink_csv(df: DataFrame, path: str, compression: str | None = "gzip") -> str:
    """Write CSV with a header row; gzip by default."""
    writer = df.write.mode("errorifexists").option("header", True)
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(path)
    return path
