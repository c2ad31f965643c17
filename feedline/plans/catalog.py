"""Catalog tables over the warehouse's layers: how readers find a partition's files.

Every layer is a partitioned table, created when it is first used and kept current by
every write. Writes replace files in the layer's own folder, ``column=value`` below its
path, so that folder always holds a partition's current rows. Compaction points the
table at a copy in fewer files, and the next write of the partition points it back.
A catalog that forgets its tables with the session finds all partitions again.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.plans.files import path_exists

#: An unquoted empty field is NULL and a quoted one ("") the empty string, so the mark
#: for NULL is a character that never occurs in the files.
CSV_OPTIONS = {
    "header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\u0001", "emptyValue": "",
}

#: Where each application has found its tables, to notice two warehouses under one name.
_OPENED: dict[tuple[str, str], str] = {}


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def open_table(spark: SparkSession, layer) -> str:
    """The name of the layer's table, created with all partitions on disk if it is absent."""
    known = (spark.sparkContext.applicationId, layer.table)
    if not spark.catalog.tableExists(layer.table):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in layer.schema.fields)
        options = ", ".join(f"'{k}' '{v}'" for k, v in CSV_OPTIONS.items()) if layer.fmt == "csv" else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer.table.split('.')[0]}`")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {layer.table} ({columns}) USING {layer.fmt} "
            + (f"OPTIONS ({options}) " if options else "")
            + f"PARTITIONED BY (`{layer.partition}`) LOCATION {_text(layer.path)} COMMENT {_text(layer.comment)}"
        )
        if path_exists(spark, layer.path):
            spark.sql(f"ALTER TABLE {layer.table} RECOVER PARTITIONS")
        _OPENED[known] = layer.path
    elif known not in _OPENED:
        described = spark.sql(f"DESCRIBE TABLE EXTENDED {layer.table}").where("col_name = 'Location'").first()
        bare = lambda path: path.removeprefix("file:").rstrip("/").replace("//", "/")
        _OPENED[known] = layer.path if bare(described.data_type) == bare(layer.path) else described.data_type
    if _OPENED[known] != layer.path:
        raise ValueError(f"{layer.table} lies in {_OPENED[known]}: give the warehouse in {layer.path} another prefix")
    spark.catalog.refreshTable(layer.table)
    held = spark.table(layer.table).columns
    if added := [f"`{f.name}` {f.dataType.simpleString()}" for f in layer.schema.fields if f.name not in held]:
        spark.sql(f"ALTER TABLE {layer.table} ADD COLUMNS ({', '.join(added)})")
    return layer.table


def use_own_files(spark: SparkSession, layer, values: Iterable[str]) -> None:
    """Point partitions that were compacted back to the layer's folder, which holds the same rows."""
    if path_exists(spark, layer.compacted):
        table = open_table(spark, layer)
        held = {row.partition for row in spark.sql(f"SHOW PARTITIONS {table}").collect()}
        for value in set(values):
            if f"{layer.partition}={value}" in held:
                set_location(spark, layer, value, f"{layer.path}/{layer.partition}={value}")


def set_location(spark: SparkSession, layer, value: str, location: str) -> None:
    spark.sql(
        f"ALTER TABLE {layer.table} PARTITION (`{layer.partition}` = {_text(value)}) SET LOCATION {_text(location)}"
    )


def add_partitions(spark: SparkSession, layer, values: Iterable[str]) -> None:
    """Let the table know the partitions that a write has made."""
    table = open_table(spark, layer)
    if specs := " ".join(f"PARTITION (`{layer.partition}` = {_text(value)})" for value in sorted(values)):
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {specs}")
        spark.catalog.refreshTable(table)


def list_partitions(spark: SparkSession, warehouse) -> DataFrame:
    """``table_name``, ``partition`` and ``rows`` of every partition with rows, read through the tables."""
    counts = [
        spark.table(open_table(spark, layer))
        .groupBy(F.col(layer.partition).cast("string").alias("partition"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(layer.table.removeprefix(warehouse.prefix)).alias("table_name"), "partition", "rows")
        for layer in warehouse.layers
    ]
    return reduce(DataFrame.union, counts)
