"""Taking a new column of the files into a loaded warehouse."""

from dataclasses import replace

import pytest

from feedline.contract import TOWER_FEED
from feedline.operators.deliveries import header_drift_check
from landings import  HEADER, good, landing


def test_an_adopted_column_is_no_drift(spark):
    files = spark.createDataFrame([(1, HEADER + ",band")], "delivery_id long, header_line string")
    status = lambda contract: header_drift_check(files, contract).first().status
    assert (status(TOWER_FEED), status(TOWER_FEED.with_column("band"))) == ("WARN", "PASS")
