"""The checked view of a set of deliveries, declared once and shared by jobs.

``FeedBatch`` wires the operators together:

    manifest checks -> landed lines -> typed + reasons -> per-delivery profile
        -> gate -> volume statistics -> flagged valid rows -> survivors -> silver

Two small tables are materialised on the way: the manifest checks (one row
per file) and the delivery x region profile (one row per delivery and
region). Each is written to the checkpoint folder, and what lines are joined to
is measured and broadcast up to a fixed size, so the large reading scans join it
without a shuffle; above it the joins stay shuffle joins. Everything else is lazy.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedline.contract import TOWER_FEED, FeedContract
from feedline.operators import checks as chk
from feedline.operators import deliveries as dlv
from feedline.operators import refine, rows
from feedline.plans.sizing import line_join_limit, materialize, one_task_per_core, rows_per_task, sized_broadcast
from feedline.sources.landing import Landing

RAW_FIELDS = ("tower_id", "region", "timestamp", "signal_strength", "data_volume_mb")
LINEAGE = ("_source_file", "_run_date")


class FeedBatch:
    """Checks, flags and de-duplicates the current deliveries of a landing.

    ``run_dates`` (``yyyyMMdd`` strings) restricts the batch to deliveries
    named for those run dates; ``exclude`` drops delivery ids as if they had
    never arrived. ``contract`` carries every rule and threshold. ``rejudged``
    gives lines (``delivery_id``, ``line_no``) the ``reason`` that a quarantine replay
    left them, '' for those that it let pass. ``keep_lines`` writes the parsed lines for the
    steps that read them; without it each step parses them again, which is cheaper for one
    that only counts, such as the gate.
    """

    def __init__(
        self,
        landing: Landing,
        contract: FeedContract | None = None,
        run_dates: list[str] | None = None,
        exclude: list[int] | None = None,
        ingested_at: datetime | None = None,
        materialize: bool = True,
        each_current: bool = False,
        rejudged: DataFrame | None = None,
        keep_lines: bool = True,
    ):
        self.landing = landing
        self.contract = contract or landing.contract or TOWER_FEED
        self.run_dates = sorted(set(run_dates)) if run_dates is not None else None
        self.exclude = sorted(set(int(x) for x in exclude)) if exclude else []
        self.ingested_at = ingested_at or datetime.now(timezone.utc).replace(microsecond=0)
        self.materialize = materialize
        self.each_current = each_current
        self.rejudged = rejudged
        self.keep_lines = keep_lines
        # Whether tasks hold lines as their files do: none were moved, for a join or to use more cores.
        self.in_place = rejudged is None

    def over(self, lines: DataFrame, rejudged: DataFrame | None = None, parsed: bool = False) -> FeedBatch:
        """The same batch with its lines read from elsewhere; the manifest's verdicts are reused."""
        landing = Landing(self.landing.deliveries, lines, self.landing.contract, parsed)
        other = FeedBatch(
            landing, self.contract, self.run_dates, self.exclude, self.ingested_at, self.materialize,
            self.each_current, rejudged, self.keep_lines,
        )
        other.__dict__["_checks_table"] = self._checks_table
        return other

    @property
    def spark(self):
        return self.landing.deliveries.sparkSession

    # ---- manifest ---------------------------------------------------------

    @cached_property
    def all_checks(self) -> DataFrame:
        """File-level verdicts of every delivery row (current or not).

        Withdrawn deliveries (``exclude``) are removed after the current
        upload of each path is chosen, so withdrawing a current upload does
        not bring back the one it superseded.
        """
        checks = dlv.delivery_checks(self.landing.deliveries, self.contract, self.each_current)
        if self.exclude:
            checks = checks.where(~F.col("delivery_id").isin(self.exclude))
        return checks

    @cached_property
    def _checks_table(self) -> tuple[DataFrame, int]:
        # One row per file: written once so every later plan reads a small
        # table instead of re-deriving the verdicts.
        if not self.materialize:
            return self.all_checks, 0
        return materialize(self.all_checks, "manifest")

    @property
    def checks(self) -> DataFrame:
        return self._checks_table[0]

    def _in_scope(self, df: DataFrame) -> DataFrame:
        if self.run_dates is None:
            return df
        return df.where(F.col("run_date_text").isin(self.run_dates))

    @cached_property
    def landed_deliveries(self) -> DataFrame:
        """Current, correctly named deliveries: the files bronze lands."""
        return self._in_scope(
            self.checks.where(F.col("is_current") & (F.col("name_status") == "PASS"))
        )

    @cached_property
    def processed(self) -> DataFrame:
        """Landed deliveries whose header names every required column."""
        return self.landed_deliveries.where("is_processed")

    # ---- lines ------------------------------------------------------------

    def _lines_of(self, manifest: DataFrame) -> DataFrame:
        side = manifest.select(
            "delivery_id",
            F.col("base_name").alias("_source_file"),
            F.col("run_date_text").alias("_run_date"),
            "run_date",
        )
        # Only these few columns of the deliveries in scope are measured for a broadcast.
        small = False
        if self.materialize:
            side, small = sized_broadcast(side, "deliveries-in-scope", line_join_limit(self.spark))
            side = F.broadcast(side) if small else side
        columns = ["delivery_id", "line_no", *RAW_FIELDS, *self.contract.optional_columns]
        if self.landing.parsed:
            scan = readings = self.landing.readings.select(*columns, *rows.annotations(self.contract))
        else:
            scan = self.landing.readings.select(*columns)
            readings = one_task_per_core(scan)
        self.in_place = self.in_place and small and readings is scan
        return readings.join(side, "delivery_id", "inner")

    @cached_property
    def landed_lines(self) -> DataFrame:
        """Raw lines of landed deliveries with lineage, values as delivered."""
        return self._lines_of(self.landed_deliveries)

    @cached_property
    def annotated(self) -> DataFrame:
        """Lines of processed deliveries with typed helpers and ``reason``."""
        lines = self._lines_of(self.processed)
        if not self.landing.parsed:
            lines = rows.annotate(lines, self.contract)
        if self.rejudged is not None:
            reason = F.coalesce("replayed_reason", "reason")
            lines = (
                lines.join(self.rejudged.withColumnRenamed("reason", "replayed_reason"), ["delivery_id", "line_no"], "left")
                .withColumns({"is_valid": reason == "", "reason": reason})
                .drop("replayed_reason")
            )
        return lines

    @cached_property
    def checked(self) -> DataFrame:
        """The annotated lines, parsed once and written for all the steps that read them.

        Valid lines keep only what those steps need: their typed values and the region's text.
        """
        if self.landing.parsed or not (self.materialize and self.keep_lines):
            return self.annotated
        text = {c: F.when(~F.col("is_valid"), F.col(c)) for c in RAW_FIELDS if c != "region"}
        return materialize(self.annotated.withColumns(text), "checked-lines")[0]

    @cached_property
    def profile(self) -> DataFrame:
        profile = chk.delivery_region_profile(self.checked)
        return materialize(profile, "profile")[0] if self.materialize else profile

    # ---- delivery checks --------------------------------------------------

    @cached_property
    def row_summary(self) -> DataFrame:
        return chk.row_check_summary(self.processed, self.profile)

    @cached_property
    def gate(self) -> DataFrame:
        return chk.rejected_fraction_gate(self.row_summary, self.contract)

    @cached_property
    def accepted(self) -> DataFrame:
        return self.gate.where("passed").select("delivery_id", "run_date")

    @cached_property
    def rejected(self) -> DataFrame:
        """Rejected lines (gate failures included), typed helpers dropped."""
        lines = self.checked if "checked" in vars(self) else self.annotated
        return lines.where(~F.col("is_valid"))

    @cached_property
    def quarantine(self) -> DataFrame:
        return self.rejected.select(
            "delivery_id", "line_no", *RAW_FIELDS, *LINEAGE, F.col("reason").alias("_dq_reason")
        )

    @cached_property
    def reject_counts(self) -> DataFrame:
        return chk.reject_counts_by_reason(self.profile, self.processed)

    @cached_property
    def stats(self) -> DataFrame:
        """Volume statistics of accepted deliveries, broadcast when they measured small."""
        stats = chk.region_volume_stats(self.profile, self.accepted)
        if not self.materialize:
            return stats
        stats, small = sized_broadcast(stats, "volume-stats", line_join_limit(self.spark))
        self.in_place = self.in_place and small
        return F.broadcast(stats) if small else stats

    # ---- valid rows -------------------------------------------------------

    @cached_property
    def flagged(self) -> DataFrame:
        """Valid rows of accepted deliveries with ``z`` and ``is_volume_anomaly``."""
        valid = self.checked.where("is_valid").select(
            *rows.valid_projection(), *self.contract.optional_columns, "_source_file"
        )
        return chk.flag_volume_anomalies(valid, self.stats, self.contract)

    @cached_property
    def valid(self) -> DataFrame:
        return self.flagged.select(
            "delivery_id", "line_no", "tower_id", "region", "unix_timestamp",
            "signal_strength", "data_volume_mb", "run_date",
        )

    @cached_property
    def key_profile(self) -> DataFrame:
        keys = chk.key_profile(self.flagged, self.contract)
        return materialize(keys, "key-profile")[0] if self.materialize else keys

    @cached_property
    def duplicates(self) -> DataFrame:
        return chk.duplicate_surplus_count(self.key_profile, self.accepted)

    @cached_property
    def multi_region(self) -> DataFrame:
        return chk.multi_region_towers(self.key_profile, self.accepted)

    @cached_property
    def anomalies(self) -> DataFrame:
        return chk.anomaly_count(self.key_profile, self.accepted, self.contract)

    # ---- silver -----------------------------------------------------------

    def ingested_at_column(self) -> Column:
        return F.lit(self.ingested_at).cast("timestamp")

    @cached_property
    def survivor_tasks(self) -> int | None:
        """Tasks that choose survivors: more for more lines, so that none of them needs more memory."""
        if not self.materialize:
            return None
        lines = self.profile.agg(F.sum("rows")).first()[0] or 0
        return max(1, -(-lines // rows_per_task(self.spark, lines)))

    @cached_property
    def silver(self) -> DataFrame:
        return refine.silver_rows(self.flagged, self.ingested_at_column(), self.contract, self.survivor_tasks)

    @cached_property
    def survivors(self) -> DataFrame:
        return refine.dedup_measurements(self.valid, self.contract)
