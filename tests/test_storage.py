"""Tests for stored tables, marker files and scratch storage."""

from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from edgemeter.errors import InvalidArgumentError
from edgemeter.storage.location import Location
from edgemeter.storage.scratch import create_scratch_folder, materialize_as_parquet
from edgemeter.storage.table import AccumulatingTable, StoredTable
from tests.support.faults import SimulatedCrash, interrupt_before_marker
from tests.support.inputs import make_df
from tests.support.results import assert_rows

SCHEMA = "key string, amount bigint"


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(Location(spark, tmp_path), SCHEMA)


def add(table, change_id, *rows):
    table.merge(
        change_id,
        make_df(table.location.spark, SCHEMA, *rows),
        partition=F.col("key"),
        combine=lambda df: df.groupBy("key").agg(F.sum("amount").alias("amount")),
    )


def test_merge_rewrites_only_affected_partitions(table):
    add(table, "one", ("a", 1), ("b", 2))
    unaffected_files = table.read(["b"]).inputFiles()
    add(table, "two", ("a", 10), ("c", 3))
    add(table, "nothing")
    add(table, "two", ("a", 10), ("c", 3))
    assert_rows(table.read(), ("a", 11), ("b", 2), ("c", 3))
    assert table.read(["b"]).inputFiles() == unaffected_files
    assert table.applied_changes() == ["one", "two", "nothing"]


def test_interrupted_merge_preserves_committed_state_and_can_be_retried(table):
    add(table, "one", ("a", 1))
    with interrupt_before_marker("commits"), pytest.raises(SimulatedCrash):
        add(table, "two", ("a", 10))
    assert_rows(table.read(), ("a", 1))
    add(table, "two", ("a", 10))
    assert_rows(table.read(), ("a", 11))
    (current_file,) = table.read().inputFiles()
    superseded = table.superseded_folders()
    assert len(superseded) == 2
    assert not any(folder in current_file for folder in superseded)


def test_accumulating_table_writes_incrementally_and_compacts_periodically(
    spark, tmp_path
):
    def open_table():
        return AccumulatingTable(
            Location(spark, tmp_path),
            SCHEMA,
            lambda df: df.groupBy("key").agg(F.sum("amount").alias("amount")),
        )

    table = open_table()
    table.add(
        "large", spark.range(1000).selectExpr("string(id) AS key", "id AS amount")
    )
    for i in range(8):
        table.add(f"small-{i}", make_df(spark, SCHEMA, ("0", 1)))
    open_table().add("small-0", make_df(spark, SCHEMA, ("0", 1)))
    assert list(open_table().parts.partitions()) == ["added-8", "added-9"]
    assert_rows(table.parts.read(["added-9"]), ("0", 1))
    assert_rows(table.read().filter("key IN ('0', '999')"), ("0", 8), ("999", 999))
    assert max((tmp_path / "commits").glob("0*.json")).read_text().count("small") == 1


def test_marker_cannot_be_overwritten(spark, tmp_path):
    marker = Location(spark, tmp_path) / "marker.json"
    assert marker.read_json() is None
    marker.write_json({"name": "é"})
    with pytest.raises(FileExistsError):
        marker.write_json({})
    assert marker.read_json() == {"name": "é"}


def test_scratch_storage_uses_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_dir in create_scratch_folder(spark, "test").path
    assert all(
        checkpoint_dir in path
        for path in materialize_as_parquet(spark.range(3)).inputFiles()
    )


def test_scratch_storage_requires_checkpoint_dir_on_cluster():
    spark_context = Mock(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InvalidArgumentError, match="spark.checkpoint.dir"):
        create_scratch_folder(Mock(sparkContext=spark_context, conf={}), "test")
    spark_context.setCheckpointDir.assert_not_called()
