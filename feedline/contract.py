"""The declarative feed contract.

A contract names the raw columns a delivery must carry, the file naming
convention, the fields with their types and limits, the row rules, the measurement key used for
de-duplication and the thresholds of the dataset checks. Operators read their
column names and limits from it, so another feed is another contract.
"""

from __future__ import annotations

from dataclasses import dataclass, replace


# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z: the
# timestamps a reading may carry.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799


LARGEST_DOUBLE = 1.7976931348623157e308


@dataclass(frozen=True)
class Field:
    """A raw column, the type its text must parse to and the limits of its values (inclusive)."""

    name: str
    kind: str  # int, bigint, double or string
    low: float | None = None
    high: float | None = None

    @property
    def limits(self) -> tuple[float, float]:
        """Where no limit is declared, the largest finite values: NaN and infinity lie above them."""
        return (
            -LARGEST_DOUBLE if self.low is None else self.low,
            LARGEST_DOUBLE if self.high is None else self.high,
        )


@dataclass(frozen=True)
class Rule:
    """A named fault: ``test`` is one of the tests in ``feedline.operators.rows``."""

    name: str
    field: str
    test: str


TOWER_FIELDS = (
    Field("tower_id", "int"),
    Field("region", "string"),
    Field("timestamp", "bigint", MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS),
    Field("signal_strength", "double", -120.0, -30.0),
    Field("data_volume_mb", "double", 0.0),
)

TOWER_RULES = (
    Rule("tower_id_not_castable", "tower_id", "unreadable"),
    Rule("tower_id_null", "tower_id", "absent"),
    Rule("region_null", "region", "blank"),
    Rule("timestamp_invalid", "timestamp", "unusable"),
    Rule("signal_strength_null", "signal_strength", "without value"),
    Rule("signal_strength_out_of_range", "signal_strength", "outside limits"),
    Rule("data_volume_null", "data_volume_mb", "without value"),
    Rule("data_volume_negative", "data_volume_mb", "too low"),
    Rule("data_volume_not_finite", "data_volume_mb", "too high"),
)


@dataclass(frozen=True)
class FeedContract:
    """What a delivery of the feed must look like and how it is checked."""

    name: str = "network_metrics"
    # Columns every delivery header must name, in this order.
    required_columns: tuple[str, ...] = (
        "tower_id",
        "region",
        "timestamp",
        "signal_strength",
        "data_volume_mb",
    )
    # Columns that files may carry besides, kept as text exactly as delivered.
    optional_columns: tuple[str, ...] = ()
    # Whole-name pattern of a delivered file; group 1 holds the run date.
    file_name_pattern: str = r"\Anetwork_metrics_([0-9]{8})\.csv\z"
    file_name_template: str = "network_metrics_{date}.csv"
    run_date_format: str = "yyyyMMdd"
    # Header names starting with this prefix never count as extra columns.
    private_prefix: str = "_"
    max_rejected_fraction: float = 0.10
    anomaly_zscore: float = 3.0
    # Measurement key of silver, after the region is trimmed.
    key: tuple[str, ...] = ("tower_id", "region", "unix_timestamp")
    # The daily run starts at this hour (UTC) of the day after the run date
    # and waits this many hours for the file.
    run_start_hour_utc: int = 6
    file_wait_hours: int = 4
    # Decimal places used to sum measures exactly before rounding.
    exact_scale: int = 12
    report_decimals: int = 2
    fields: tuple[Field, ...] = TOWER_FIELDS
    # In the order they are reported in a reject reason.
    rules: tuple[Rule, ...] = TOWER_RULES

    def field(self, name: str) -> Field:
        return next(field for field in self.fields if field.name == name)

    def with_bounds(self, field: str, low: float, high: float) -> "FeedContract":
        """The same contract with other limits for one field's values."""
        changed = (replace(f, low=float(low), high=float(high)) if f.name == field else f for f in self.fields)
        return replace(self, fields=tuple(changed))

    def with_signal_bounds(self, low: float, high: float) -> "FeedContract":
        return self.with_bounds("signal_strength", low, high)

    def with_column(self, name: str) -> "FeedContract":
        """The same contract with one more optional column."""
        return replace(self, optional_columns=(*self.optional_columns, name))

    def with_threshold(self, max_rejected_fraction: float) -> "FeedContract":
        return replace(self, max_rejected_fraction=float(max_rejected_fraction))

    @property
    def deadline_hours_after_run_date(self) -> int:
        """Hours from midnight of the run date to the end of the file wait."""
        return 24 + self.run_start_hour_utc + self.file_wait_hours


TOWER_FEED = FeedContract()
