"""Landing-area sources.

A landing area is described by two DataFrames:

* ``deliveries``: one row per landed file (``delivery_id``, ``file_path``,
  ``size_bytes``, ``modified_at``, ``header_line``), the manifest;
* ``readings``: one row per data line of a file (``delivery_id``, ``line_no``
  and the header's columns as raw text; columns a file's header lacks are NULL).
  If the landing is ``parsed``, they also have the columns that ``rows.annotate`` adds,
  and their files hold one run date each.

Both are read from Parquet tables; any Hadoop URI works.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from feedline.contract import TOWER_FEED, FeedContract

MANIFEST_COLUMNS = ("delivery_id", "file_path", "size_bytes", "modified_at", "header_line")


@dataclass(frozen=True)
class Landing:
    deliveries: DataFrame
    readings: DataFrame
    contract: FeedContract = TOWER_FEED
    parsed: bool = False


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_landing_tables(
    spark: SparkSession, folder: str, contract: FeedContract = TOWER_FEED
) -> Landing:
    """The manifest and lines of a landing area kept as ``deliveries`` and ``readings`` tables."""
    deliveries = read_table(spark, folder, "deliveries").select(*MANIFEST_COLUMNS)
    readings = read_table(spark, folder, "readings").select(
        "delivery_id", "line_no", *contract.required_columns, *contract.optional_columns
    )
    return Landing(deliveries, readings, contract)
