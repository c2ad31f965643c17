"""Which stages a load has finished, so that a load that stopped can go on where it was."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from feedline.plans.files import path_exists

COMPLETE = "complete"
_SCHEMA = "load string, stage string, run_id string, at timestamp"


class Journal:
    """The stages of one ``load``, a text that tells loads of other dates or deliveries apart.

    With ``resume``, stages finished since the load was last complete need not be run again.
    """

    def __init__(self, spark: SparkSession, path: str, load: str, run_id: str, resume: bool = False):
        self.spark, self.path, self.load, self.run_id = spark, path, load, run_id
        self.finished: set[str] = set()
        if resume and path_exists(spark, path):
            entries = spark.read.schema(_SCHEMA).json(path).where(F.col("load") == load).orderBy("at").collect()
            for entry in entries:
                self.finished = set() if entry.stage == COMPLETE else self.finished | {entry.stage}

    def needs(self, stage: str) -> bool:
        return stage not in self.finished

    def done(self, stage: str) -> None:
        row = (self.load, stage, self.run_id, datetime.now(timezone.utc))
        self.spark.createDataFrame([row], _SCHEMA).coalesce(1).write.mode("append").json(self.path)
