"""feedline: a Spark-native pipeline for daily measurement feeds.

Raw deliveries land in bronze with lineage, are checked file by file and row
by row, rejected rows are quarantined with their reasons, and the accepted
rows are typed, flagged for volume outliers and de-duplicated into silver.
Gold holds hourly and daily regional aggregates with CSV reports, and every
check leaves a structured validation event.

Every step is a ``DataFrame -> DataFrame`` operator built from Spark's own
functions; only the modules under ``feedline.plans`` and ``feedline.streaming``
run actions or write files.
"""

from feedline.contract import TOWER_FEED, FeedContract

__all__ = ["FeedContract", "TOWER_FEED"]
