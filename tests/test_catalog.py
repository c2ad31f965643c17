"""The layers as catalog tables: current after every write, and in few files."""

import pytest
from pyspark.sql import functions as F

from feedline.plans.catalog import list_partitions
from feedline.plans.daily import load_run_dates
from feedline.plans.warehouse import Warehouse
from landings import FIFTH, FOURTH, good, landing


def rows(df, layer):
    return sorted(map(repr, df.select([f.name for f in layer.schema.fields]).collect()))


def same_by_name_and_by_path(spark, warehouse):
    for layer in warehouse.layers:
        if layer.fmt == "parquet":
            files = spark.read.schema(layer.schema).option("basePath", layer.path).parquet(layer.path)
            assert rows(spark.table(layer.table), layer) == rows(files, layer), layer.name


def test_a_catalog_that_forgot_its_tables_finds_them_again(spark, tmp_path):
    warehouse = Warehouse.apart(str(tmp_path / "lake"))
    load_run_dates(spark, landing(spark, [(1, FOURTH, 1)], good(1)), warehouse)
    before = sorted(map(tuple, list_partitions(spark, warehouse).collect()))
    for layer in warehouse.layers:
        spark.sql(f"DROP TABLE {layer.table}")
    assert sorted(map(tuple, list_partitions(spark, warehouse).collect())) == before
    with pytest.raises(ValueError, match="prefix"):
        list_partitions(spark, Warehouse(str(tmp_path / "other"), warehouse.prefix))


def test_each_date_is_written_in_few_files(spark, tmp_path):
    warehouse = Warehouse.apart(str(tmp_path / "lake"))
    source = landing(spark, [(1, FOURTH, 1), (2, FIFTH, 2)], [*good(1, towers=range(900)), *good(2, 1, range(900))])
    source = type(source)(source.deliveries, source.readings.repartition(40))
    load_run_dates(spark, source, warehouse)
    for layer in warehouse.layers:
        files = spark.table(layer.table).select(layer.partition, F.input_file_name().alias("file")).distinct()
        assert all(row["count"] <= 2 for row in files.groupBy(layer.partition).count().collect())
