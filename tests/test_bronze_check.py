"""The schema check of many Bronze files. The ledger rows are made up."""

from __future__ import annotations

import os

import pytest

from tallyspark.schemas import BRONZE_LEDGER
from tallyspark.sources import bronze
from tallyspark.sources.bronze import SchemaDriftError, read_bronze


def land(spark, folder, files, name="load", change=lambda df: df):
    rows = spark.createDataFrame([("GL-1",) + (None,) * (len(BRONZE_LEDGER.fields) - 1)] * files, BRONZE_LEDGER)
    change(rows).coalesce(1).write.option("maxRecordsPerFile", 1).mode("append").parquet(f"{folder}/{name}")


def jobs_of(spark, action):
    group = f"check-{os.urandom(4).hex()}"
    spark.sparkContext.setJobGroup(group, group)
    try:
        action()
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
    finally:
        spark.sparkContext.setJobGroup("", "")


def test_the_number_of_jobs_does_not_grow_with_the_files(spark, scratch):
    land(spark, f"{scratch}/few", 12)
    land(spark, f"{scratch}/many", 120)
    few, many = (jobs_of(spark, lambda n=n: read_bronze(spark, f"{scratch}/{n}/load")) for n in ("few", "many"))
    assert few == many
    assert read_bronze(spark, f"{scratch}/many/load").count() == 120


def test_one_drifted_file_among_many_is_named(spark, scratch):
    land(spark, scratch, 20)
    before = set(os.listdir(f"{scratch}/load"))
    land(spark, scratch, 1, change=lambda df: df.withColumnRenamed("description", "note"))
    drifted = next(f for f in os.listdir(f"{scratch}/load") if f not in before and f.endswith(".parquet") and f[0] != ".")
    with pytest.raises(SchemaDriftError, match=drifted):
        read_bronze(spark, f"{scratch}/load")


def test_files_found_right_are_not_checked_again(spark, scratch):
    land(spark, scratch, 10)
    checked = f"{scratch}/checked"
    assert bronze._new_files(spark, f"{scratch}/load", checked).count() == 10
    assert read_bronze(spark, f"{scratch}/load", checked=checked).count() == 10
    assert bronze._new_files(spark, f"{scratch}/load", checked).count() == 0
    land(spark, scratch, 3)
    assert bronze._new_files(spark, f"{scratch}/load", checked).count() == 3
    assert read_bronze(spark, f"{scratch}/load", checked=checked).count() == 13
    land(spark, scratch, 1, change=lambda df: df.drop("description"))
    for _ in range(2):
        with pytest.raises(SchemaDriftError, match="missing column description"):
            read_bronze(spark, f"{scratch}/load", checked=checked)


def test_files_that_only_spark_can_open_are_left_to_spark():
    names = [f"strange://host/{k}" for k in range(3)]
    batch = bronze.pa.RecordBatch.from_pydict({"path": names})
    assert next(bronze._layouts(iter([batch]))).column("layout").to_pylist() == names
