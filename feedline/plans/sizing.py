"""Size-checked broadcasts and lineage cuts.

A side is broadcast only after it has been materialised and measured: small
tables derived from aggregates look as large as their input to the static
planner, and a broadcast whose size grows with the data would eventually fail.
Above the limit the join stays a shuffle join, where adaptive execution
splits skewed partitions. Sides that meet every delivered line have a limit of
their own, since a shuffle join would move and sort all lines.
"""

from __future__ import annotations

import logging
import os
import tempfile

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)

# Rough bytes per value of each type, used to size a materialised table.
_WIDTH = {
    T.BooleanType: 1, T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.DateType: 4,
    T.LongType: 8, T.DoubleType: 8, T.FloatType: 4, T.TimestampType: 8, T.TimestampNTZType: 8,
    T.DecimalType: 16,
}
_DEFAULT_WIDTH = 32  # strings, arrays, maps, structs

#: Most bytes of a measured table that is sent to every executor instead of moving all lines.
LINE_JOIN_BYTES = 128 << 20


def row_width(schema: T.StructType) -> int:
    return 16 + sum(_WIDTH.get(type(f.dataType), _DEFAULT_WIDTH) for f in schema.fields)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    On a local master with no folder configured (tests, a laptop), a fresh
    temporary folder is set; on a cluster the setting is required.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="feedline-ckpt-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir()


def broadcast_limit(spark: SparkSession) -> int:
    """Byte limit for a broadcast side: the session's auto-broadcast threshold."""
    raw = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")
    try:
        value = int(raw)
    except ValueError:
        value = _parse_bytes(raw)
    return max(value, 0)


def line_join_limit(spark: SparkSession) -> int:
    """Byte limit for a measured side that every line is joined to; 0 if the session broadcasts nothing.

    The session's threshold is for sizes that the planner guesses, so it may be passed here.
    """
    limit = broadcast_limit(spark)
    return max(limit, LINE_JOIN_BYTES) if limit else 0


def _parse_bytes(text: str) -> int:
    units = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}
    t = text.strip().lower()
    for suffix in sorted(units, key=len, reverse=True):
        if t.endswith(suffix):
            return int(float(t[: -len(suffix)]) * units[suffix])
    return int(t)


def materialize(df: DataFrame, name: str = "table") -> tuple[DataFrame, int]:
    """Write ``df`` as a Parquet table in the checkpoint folder and read it back.

    The row count is observed while writing, so measuring costs no extra job.
    The written table cuts the lineage and survives the loss of executors.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, name)
    observation = Observation(f"{name}_{os.urandom(4).hex()}")
    df.observe(observation, F.count(F.lit(1)).alias("rows")).write.parquet(path)
    rows = int(observation.get["rows"])
    return spark.read.schema(df.schema).parquet(path), rows


def sized_broadcast(
    df: DataFrame, name: str = "table", limit_bytes: int | None = None
) -> tuple[DataFrame, bool]:
    """Materialise ``df``; hint it for broadcast only if it is measurably small."""
    spark = df.sparkSession
    table, rows = materialize(df, name)
    limit = broadcast_limit(spark) if limit_bytes is None else limit_bytes
    size = rows * row_width(table.schema)
    small = limit > 0 and size <= limit
    log.info("materialised %s: %d rows (~%d bytes); broadcast=%s", name, rows, size, small)
    return table, small


def one_task_per_core(scan: DataFrame) -> DataFrame:
    """Spread a plain scan that has fewer splits than the cluster has cores, and so is small enough to move."""
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return scan.repartition(cores) if scan.rdd.getNumPartitions() < cores else scan


def rows_per_task(spark: SparkSession, rows: int, most: int = 1_000_000, least: int = 100_000) -> int:
    """How many of ``rows`` one task should sort: few enough for its memory, and for every core to have some."""
    return min(most, max(least, rows // (3 * spark.sparkContext.defaultParallelism)))


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the checkpoint root for a job's own tables."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{os.urandom(6).hex()}"
