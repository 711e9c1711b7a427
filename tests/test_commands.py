"""End-to-end tests for the command-line interfaces."""

import json
from pathlib import Path

import pytest

from keelwatch import admin, cli
from keelwatch.jobs import state
from keelwatch.queries.__main__ import main as run_query
from keelwatch.queries.definitions import get_query_sql
from tests.helpers import assert_same_table, row_multiset, run_sql


@pytest.fixture
def tables(samples):
    return samples / "sf0.001"


@pytest.mark.parametrize(
    "arguments", [[], ["purge"], ["monitor", "--policy", "lenient"]]
)
def test_cli_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(arguments)
    assert exc_info.value.code == 2


def test_admin_catch_up_and_maintenance_commands(store, tables, capsys):
    state_dir = store.root.path
    common_args = ["--state", state_dir, "--archive", str(tables)]
    admin.main(["import", *common_args, "--poll", "first"])
    admin.main(["catch-up", *common_args, "--sources", str(tables)])
    admin.main(["compact", "--folder", state_dir])
    code = store.read(state.LOG).first().process_code
    admin.main(
        ["history", "--folder", state_dir, "--output", f"{state_dir}-history", code]
    )
    history_df = store.spark.read.parquet(f"{state_dir}-history")
    assert row_multiset(history_df) == row_multiset(
        store.read(state.LOG).filter(f"process_code = '{code}'")
    )
    admin.main(["reset", "--state", state_dir])
    assert_same_table(
        store.read(state.LOG), run_sql(tables, get_query_sql("monitor_catch_up"))
    )
    assert state.read_snapshot(store).isEmpty()

    admin.main(["cycles", "--state", state_dir])
    outcomes = [
        json.loads(line)["outcome"] for line in capsys.readouterr().out.splitlines()
    ]
    assert outcomes == ["compared"] * 15 + ["imported"]
    admin.main(["unused", "--folder", state_dir, "--keep-commits", "1"])
    unused_paths = capsys.readouterr().out.splitlines()
    assert unused_paths and all(Path(path).is_dir() for path in unused_paths)


def test_query_runs_by_name(spark, tables, tmp_path):
    run_query(
        ["cycle_summary", "--data", str(tables), "--output", str(tmp_path / "result")]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 16
