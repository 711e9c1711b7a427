"""Tests for reading and querying input tables and resolving scratch paths."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException
from keelwatch.schemas import POLL
from keelwatch.sources.scratch import new_scratch_path, materialize, workspace
from keelwatch.sources.tables import SchemaError, read_sources, read_table
from tests.helpers import row_multiset, make_df, shipment


def test_missing_table_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_sources(spark, str(tmp_path))


@pytest.mark.parametrize(
    "schema, problem",
    [
        ("location_id long", "name is missing"),
        ("location_id string, name string", "not bigint"),
    ],
)
def test_schema_mismatch_raises(spark, tmp_path, schema, problem):
    make_df(spark, schema).write.parquet(str(tmp_path / "ports.parquet"))
    with pytest.raises(SchemaError, match=problem):
        read_table(spark, str(tmp_path), "ports")


def test_extra_columns_and_narrower_ids_are_accepted(spark, tmp_path):
    ports_df = make_df(
        spark, "country string, name string, location_id int", [("X", "Bay", 1)]
    )
    ports_df.write.parquet(str(tmp_path / "ports.parquet"))
    assert row_multiset(read_table(spark, str(tmp_path), "ports")) == row_multiset(
        [(1, "Bay")]
    )


def test_partitioned_table_preserves_column_order(spark, tmp_path):
    polls_df = make_df(spark, POLL, [shipment("EM1", 1), shipment("EM1", 2)])
    polls_df.write.parquet(
        str(tmp_path / "shipment_snapshots.parquet"), partitionBy="cycle_id"
    )
    assert row_multiset(
        read_table(spark, str(tmp_path), "shipment_snapshots")
    ) == row_multiset(polls_df)


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "label")
    second_path = new_scratch_path(spark, "label")
    assert first_path != second_path
    assert first_path.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_workspace_cleans_up_only_its_own_tables(spark):
    original_conf = spark.conf.getAll
    with workspace(spark, "steps") as materialize_temp:
        intermediate_df = materialize_temp(spark.range(3))
        result_df = materialize(intermediate_df, "result")
    assert row_multiset(result_df) == row_multiset(range(3))
    assert not any(
        Path(urlparse(file).path).exists() for file in intermediate_df.inputFiles()
    )
    assert all(spark.conf.get(name) == value for name, value in original_conf.items())


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "label")


def test_local_session_gets_default_checkpoint_dir():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    scratch_path = new_scratch_path(
        SimpleNamespace(conf={}, sparkContext=context), "label"
    )
    assert scratch_path.startswith(checkpoint_dirs[-1])
