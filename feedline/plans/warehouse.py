"""The warehouse: layer folders, partition replacement and row-count logging.

Every layer write replaces whole partitions and never appends, so a rerun
of any load converges to the same tables:

* partitions present in the new rows are replaced with Spark's dynamic
  partition overwrite;
* partitions that must end empty (a date whose rows all went away) are
  overwritten with an empty frame, since dynamic overwrite leaves untouched
  any partition the new rows do not mention.

Row counts per partition are observed during the write itself
(``DataFrame.observe``), so logging them never rereads the data.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedline.operators.events import EVENT_SCHEMA
from feedline.operators.gold import DAILY_COLUMNS, HOURLY_COLUMNS
from feedline.plans.catalog import add_partitions, open_table, use_own_files
from feedline.plans.files import path_exists

RAW_STRING_FIELDS = ("tower_id", "region", "timestamp", "signal_strength", "data_volume_mb")

BRONZE_SCHEMA = T.StructType(
    [T.StructField("delivery_id", T.LongType()), T.StructField("line_no", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in RAW_STRING_FIELDS]
    + [T.StructField("_source_file", T.StringType()), T.StructField("_ingested_at", T.TimestampType()),
       T.StructField("_run_date", T.StringType())]
)
QUARANTINE_SCHEMA = T.StructType(
    [T.StructField("delivery_id", T.LongType()), T.StructField("line_no", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in RAW_STRING_FIELDS]
    + [T.StructField("_source_file", T.StringType()), T.StructField("_dq_reason", T.StringType()),
       T.StructField("_run_date", T.StringType())]
)
SILVER_SCHEMA = T.StructType([
    T.StructField("tower_id", T.IntegerType()),
    T.StructField("region", T.StringType()),
    T.StructField("unix_timestamp", T.LongType()),
    T.StructField("signal_strength", T.DoubleType()),
    T.StructField("data_volume_mb", T.DoubleType()),
    T.StructField("is_volume_anomaly", T.BooleanType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("event_hour", T.IntegerType()),
    T.StructField("_source_file", T.StringType()),
    T.StructField("_ingested_at", T.TimestampType()),
    T.StructField("event_date", T.DateType()),
])
_GOLD_TYPES = {
    "event_date": T.DateType(), "event_hour": T.IntegerType(), "region": T.StringType(),
    "total_data_volume_mb": T.DoubleType(), "avg_signal_strength": T.DoubleType(),
    "measurement_count": T.LongType(), "active_towers": T.LongType(), "anomalous_measurements": T.LongType(),
}


def _gold_schema(columns) -> T.StructType:
    ordered = [c for c in columns if c != "event_date"] + ["event_date"]
    return T.StructType([T.StructField(c, _GOLD_TYPES[c]) for c in ordered])


HOURLY_SCHEMA = _gold_schema(HOURLY_COLUMNS)
DAILY_SCHEMA = _gold_schema(DAILY_COLUMNS)
PAIRS_SCHEMA = T.StructType([
    T.StructField("event_date", T.DateType()), T.StructField("settings", T.StringType()),
    T.StructField("_run_date", T.StringType()),
])
JUDGED_SCHEMA = T.StructType([
    T.StructField("delivery_id", T.LongType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("tower_id", T.IntegerType()), T.StructField("region", T.StringType()),
    T.StructField("unix_timestamp", T.LongType()), T.StructField("signal_strength", T.DoubleType()),
    T.StructField("data_volume_mb", T.DoubleType()), T.StructField("is_volume_anomaly", T.BooleanType()),
    T.StructField("run_date", T.DateType()), T.StructField("event_date", T.DateType()),
    T.StructField("_source_file", T.StringType()), T.StructField("_run_date", T.StringType()),
])
ROW_COUNT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("layer", T.StringType()),
    T.StructField("partition", T.StringType()), T.StructField("rows", T.LongType()),
])


@dataclass(frozen=True)
class Layer:
    name: str
    path: str
    partition: str
    schema: T.StructType
    table: str
    comment: str
    fmt: str = "parquet"

    @property
    def data_schema(self) -> T.StructType:
        return T.StructType([f for f in self.schema.fields if f.name != self.partition])

    @property
    def compacted(self) -> str:
        """Where compaction puts its copies."""
        return f"{self.path}-compacted"


@dataclass(frozen=True)
class Warehouse:
    """Folders and tables of one warehouse; any Hadoop URI works as ``root``.

    Users find the layers as tables such as ``silver.network_metrics``. ``prefix`` stands
    before the database names, to keep several warehouses in one catalog apart.
    ``optional_columns`` are those of the feed's contract, kept from bronze to silver.
    """

    root: str
    prefix: str = ""
    optional_columns: tuple[str, ...] = ()

    @classmethod
    def apart(cls, root: str) -> Warehouse:
        """A warehouse with database names of its own."""
        return cls(root, f"w{os.urandom(6).hex()}_")

    def _with_optional(self, schema: T.StructType) -> T.StructType:
        added = [T.StructField(name, T.StringType()) for name in self.optional_columns]
        return T.StructType([*schema.fields[:-1], *added, schema.fields[-1]])

    def _layer(self, name: str, database: str, table: str, *others) -> Layer:
        return Layer(name, self._p(database, table), *others[:2], f"{self.prefix}{database}.{table}", *others[2:])

    @property
    def layers(self) -> tuple[Layer, ...]:
        """Those that users query."""
        return self.bronze, self.quarantine, self.silver, self.gold_hourly, self.gold_daily

    def _p(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def bronze(self) -> Layer:
        return self._layer("bronze", "bronze", "network_metrics", "_run_date", self._with_optional(BRONZE_SCHEMA),
                           "Delivered lines as text, by the run date that their file names")

    @property
    def quarantine(self) -> Layer:
        return self._layer("quarantine", "quarantine", "network_metrics", "_run_date", QUARANTINE_SCHEMA,
                           "Lines that break a row rule, with all reasons", "csv")

    @property
    def silver(self) -> Layer:
        return self._layer("silver", "silver", "network_metrics", "event_date", self._with_optional(SILVER_SCHEMA),
                           "One typed reading for each tower, region and second")

    @property
    def gold_hourly(self) -> Layer:
        return self._layer("gold_hourly", "gold", "region_hourly_metrics", "event_date", HOURLY_SCHEMA,
                           "Traffic and signal of each region by hour")

    @property
    def gold_daily(self) -> Layer:
        return self._layer("gold_daily", "gold", "region_daily_summary", "event_date", DAILY_SCHEMA,
                           "Traffic, signal and volume outliers of each region by day")

    @property
    def pairs(self) -> Layer:
        """Event dates each run date's lines fall on (state for rebuilds)."""
        return self._layer("pairs", "state", "run_event_dates", "_run_date", PAIRS_SCHEMA,
                           "Event dates that the accepted rows of each run date fall on")

    @property
    def judged(self) -> Layer:
        """Valid readings, outliers marked, from which silver takes its rows (state for rebuilds)."""
        return self._layer("judged", "state", "valid_readings", "_run_date", self._with_optional(JUDGED_SCHEMA),
                           "Every copy of the valid readings of accepted deliveries")

    def reports(self, kind: str) -> str:
        return self._p("reports", kind)

    @property
    def events(self) -> str:
        return self._p("events")

    @property
    def row_counts(self) -> str:
        return self._p("state", "row_counts")

    def applied(self, name: str) -> str:
        return self._p("state", name)

    @property
    def withdrawn(self) -> str:
        return self._p("state", "withdrawn_deliveries")


def read_layer(spark: SparkSession, layer: Layer) -> DataFrame:
    """The layer's current rows, found through its catalog table; none if nothing was written."""
    return spark.table(open_table(spark, layer))


def _partition_text(value) -> str:
    return value.isoformat() if isinstance(value, date) else str(value)


def _writer(df: DataFrame, layer: Layer):
    w = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    if layer.fmt == "csv":
        # Values are written exactly as delivered: no trimming, NULL kept distinct from ''.
        w = (w.option("header", True).option("ignoreLeadingWhiteSpace", False)
             .option("ignoreTrailingWhiteSpace", False))
    return w.format(layer.fmt).partitionBy(layer.partition)


def replace_partitions(
    df: DataFrame, layer: Layer, values: list, counts: dict[str, int] | None = None, order: str | None = None,
    by_value: bool = False,
) -> dict[str, int]:
    """Make each partition in ``values`` hold exactly the rows of ``df`` for it, in few files.

    Files are sorted by the column ``order``, if given, so that readers can skip parts of them.
    Rows of which each task has those of few partitions already (``by_value``) are not moved again.

    ``df`` must only hold rows of those partitions. The write observes which of them
    got rows; the others are emptied. Returns the rows per partition: ``counts`` if the caller
    knows them, else those in the footers of the written files.
    """
    spark = df.sparkSession
    texts = sorted(set(map(_partition_text, values)))
    if not texts:
        return {}
    use_own_files(spark, layer, texts)
    obs = Observation(f"{layer.name}_{os.urandom(4).hex()}")
    rows = df.select(*[f.name for f in layer.schema.fields])
    written = F.collect_set(F.col(layer.partition).cast("string")).alias("written")
    if not by_value:
        # Without it every task would write a file into every partition.
        rows = rows.hint("rebalance", layer.partition)
    if order is not None:
        rows = rows.sortWithinPartitions(layer.partition, order)
    _writer(rows.observe(obs, written), layer).save(layer.path)
    filled = set(obs.get["written"])
    clear_partitions(spark, layer.data_schema, layer.fmt, layer.path, layer.partition, set(texts) - filled)
    add_partitions(spark, layer, filled)
    if counts is None:
        found = read_layer(spark, layer).where(F.col(layer.partition).isin(list(values)))
        counts = {_partition_text(row[0]): row[1] for row in found.groupBy(layer.partition).count().collect()}
    return {text: int(counts.get(text, 0)) for text in texts}


def clear_partitions(spark: SparkSession, schema: T.StructType, fmt: str, path: str, column: str, values: set[str]) -> None:
    """Leave existing partitions without rows; a dynamic overwrite skips those that it gets none for."""
    for text in sorted(values):
        target = f"{path}/{column}={text}"
        if path_exists(spark, target):
            writer = spark.createDataFrame([], schema).write.mode("overwrite")
            (writer.option("header", True) if fmt == "csv" else writer).format(fmt).save(target)


def append_events(events: DataFrame, warehouse: Warehouse) -> None:
    """Append one run's events as JSON lines; earlier runs' files are never touched."""
    events.select(*[f.name for f in EVENT_SCHEMA.fields]).write.mode("append").json(warehouse.events)


def read_events(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    if not path_exists(spark, warehouse.events):
        return spark.createDataFrame([], EVENT_SCHEMA)
    return spark.read.schema(EVENT_SCHEMA).json(warehouse.events)


def log_row_counts(spark: SparkSession, warehouse: Warehouse, run_id: str, rows: list[tuple]) -> None:
    """Record observed counts: one row per (layer, partition) written, a few per date."""
    if rows:
        spark.createDataFrame(rows, ROW_COUNT_SCHEMA).write.mode("append").json(warehouse.row_counts)


def read_row_counts(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    if not path_exists(spark, warehouse.row_counts):
        return spark.createDataFrame([], ROW_COUNT_SCHEMA)
    return spark.read.schema(ROW_COUNT_SCHEMA).json(warehouse.row_counts)


WITHDRAWN_SCHEMA = T.StructType([
    T.StructField("delivery_id", T.LongType()), T.StructField("run_id", T.StringType()),
    T.StructField("withdrawn_at", T.TimestampType()),
])


REJUDGED_SCHEMA = T.StructType([
    T.StructField("delivery_id", T.LongType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("reason", T.StringType()), T.StructField("replayed_at", T.TimestampType()),
])


def read_rejudged(spark: SparkSession, warehouse: Warehouse) -> DataFrame | None:
    """The latest reason that quarantine replays gave to lines, if there were any replays."""
    path = warehouse.applied("rejudged_lines")
    if not path_exists(spark, path):
        return None
    lines = spark.read.schema(REJUDGED_SCHEMA).parquet(path)
    return lines.groupBy("delivery_id", "line_no").agg(F.max_by("reason", F.struct("replayed_at", "reason")).alias("reason"))


def read_withdrawn(spark: SparkSession, warehouse: Warehouse) -> list[int]:
    """Ids of withdrawn deliveries (a short list kept as state)."""
    if not path_exists(spark, warehouse.withdrawn):
        return []
    return sorted(r[0] for r in spark.read.schema(WITHDRAWN_SCHEMA).json(warehouse.withdrawn)
                  .select("delivery_id").distinct().collect())


def read_corrections(spark: SparkSession, warehouse: Warehouse) -> DataFrame | None:
    """All corrections merged so far, if there were any."""
    path = warehouse.applied("corrections")
    return spark.read.parquet(path) if path_exists(spark, path) else None
