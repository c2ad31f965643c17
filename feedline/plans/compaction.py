"""Small-file compaction of a layer's partitions.

A partition's rows are rewritten into about ``ceil(bytes / target_file_bytes)`` files: rows
are salted by a hash into that many buckets per partition, so even a very large partition is
written by many tasks. The copy is complete before the catalog table points at it, one
partition after the other, so readers see either the old files or the new ones. The layer's
own files stay as they are: see ``feedline.plans.catalog``.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.plans.catalog import open_table, set_location
from feedline.plans.files import bytes_below
from feedline.plans.warehouse import Warehouse, _partition_text, read_layer

TARGET_FILE_BYTES = 128 * 1024 * 1024


def compact_layer(
    spark: SparkSession, warehouse: Warehouse, layer_name: str, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact every partition of ``layer_name`` ('bronze' or 'silver'); return rows per partition."""
    layer = getattr(warehouse, layer_name)
    rows, column = read_layer(spark, layer), F.col(layer.partition)
    values = [_partition_text(row[0]) for row in rows.select(column).distinct().collect()]
    if values:
        files = {
            value: max(1, math.ceil(bytes_below(spark, f"{layer.path}/{layer.partition}={value}") / target_file_bytes))
            for value in values
        }
        version = f"{layer.compacted}/{os.urandom(6).hex()}"
        buckets = F.create_map(*[F.lit(x) for pair in files.items() for x in pair])
        salt = F.pmod(F.xxhash64(*[f.name for f in layer.data_schema.fields]), F.element_at(buckets, column.cast("string")))
        rows.repartition(sum(files.values()), column, salt).write.format(layer.fmt).partitionBy(layer.partition).save(version)
        for value in values:
            set_location(spark, layer, value, f"{version}/{layer.partition}={value}")
    return spark.table(open_table(spark, layer)).groupBy(column.cast("string").alias("partition")).agg(
        F.count(F.lit(1)).alias("rows")
    )
