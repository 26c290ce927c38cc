"""Loading the named Parquet tables that jobs read."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder holding one ``<name>.parquet`` per table."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream(spark: SparkSession, path: str, reader: DataStreamReader) -> DataFrame:
    """The rows of the Parquet table at ``path`` as they are added to it.

    A table is a folder of files or a single file. Streams watch folders only, so for a
    single file the folder around it is watched for files of that name.
    """
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory():
        return reader.parquet(path)
    folder, name = posixpath.split(path)
    return reader.option("pathGlobFilter", name).parquet(folder)
