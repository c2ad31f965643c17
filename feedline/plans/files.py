"""Questions about files that any of Spark's file systems can answer."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    located = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return located.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), located


def path_exists(spark: SparkSession, path: str) -> bool:
    files, located = _located(spark, path)
    return files.exists(located)


def bytes_below(spark: SparkSession, path: str) -> int:
    files, located = _located(spark, path)
    return int(files.getContentSummary(located).getLength()) if files.exists(located) else 0
